"""Versioned table state for streaming jobs that rewrite whole tables.

A micro-batch reads the state committed by the newest earlier batch, writes
its own tables to a fresh attempt folder, and then appends one commit row
(batch id, highest ``seq`` applied, table folders).  Readers always follow
the newest commit, so they see a batch only once all of its tables are
complete.  A replayed batch (after a failure or restart) recomputes from
the same predecessor and commits again with identical content; nothing is
overwritten or deleted.  Each batch also keeps the messages it applied, so a
copy is known by its ``seq`` and a late message can be put in its place.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "batch_id bigint, max_seq bigint, tables map<string,string>"
INITIAL_BATCH = -1
MESSAGES = "_messages"
MERGED = "_merged"


@dataclass(frozen=True)
class Commit:
    batch_id: int
    max_seq: int | None
    tables: dict[str, str]


class VersionedState:
    """Tables kept under ``root``: attempt folders plus a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commit_log = f"{self.root}/_commits"

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commit_log)
        except Exception as exc:  # the log does not exist before the first commit
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def latest(self, before: int | None = None) -> Commit | None:
        """The newest commit, optionally of a batch earlier than ``before``."""
        commits = self._commits()
        if commits is None:
            return None
        if before is not None:
            commits = commits.filter(F.col("batch_id") < before)
        row = commits.orderBy(F.col("batch_id").desc()).limit(1).collect()
        if not row:
            return None
        r = row[0]
        return Commit(r["batch_id"], r["max_seq"], dict(r["tables"]))

    def history(self, table: str, before: int | None = None) -> DataFrame | None:
        """The rows that all batches (earlier than ``before``) wrote to ``table``, from the
        latest one on that wrote it whole."""
        commits = self._commits().filter(F.lit(before is None) | (F.col("batch_id") < (before or 0)))
        folders: dict[int, str] = {}
        for row in sorted(commits.collect(), key=lambda r: r["batch_id"]):
            if MERGED in row["tables"]:
                folders = {}
            if table in row["tables"]:
                folders[row["batch_id"]] = row["tables"][table]  # one attempt per batch
        return self.spark.read.parquet(*folders.values()) if folders else None

    def read(self, commit: Commit, table: str) -> DataFrame:
        return self.spark.read.parquet(commit.tables[table])

    def commit(
        self,
        batch_id: int,
        frames: dict[str, DataFrame],
        max_seq: int | None,
        merged: bool = False,
        partitioned: Mapping[str, str] = MappingProxyType({}),
    ) -> Commit:
        """Write every table of the batch, then record the commit.  ``merged`` says that the
        tables are whole; ``partitioned`` names a column to write a table by."""
        attempt = uuid.uuid4().hex[:12]
        paths = {}
        for name, df in frames.items():
            path = f"{self.root}/batch={batch_id}/attempt={attempt}/{name}"
            by = partitioned.get(name)
            writer = df.repartition(by).write.partitionBy(by) if by else df.write
            writer.mode("errorifexists").parquet(path)
            paths[name] = path
        if merged:
            paths[MERGED] = ""
        row = self.spark.createDataFrame([(batch_id, max_seq, paths)], COMMIT_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.commit_log)
        return Commit(batch_id, max_seq, paths)
