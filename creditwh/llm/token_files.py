"""Corpora of token ids in compressed files, and what the files say of them.

A corpus is a Parquet folder without compression of its own, one row per block:

* part, block, first (the ids of the part before the block), tokens;
* doc_ids and lengths, little-endian unsigned 64-bit and 32-bit integers;
* data, the ids of those documents, as `range_coder` writes them.

Parts follow each other in ascending doc_id order, and so do the blocks and the
documents in them.  Spark's writer commits whole parts, so a lost executor
leaves no half-written file, and any file system that Spark writes to will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditwh.llm.range_coder import MOST, decode_block, encode_block
from creditwh.llm.token_ids import word_encoder

#: Ids of a block; a longer document has a block of its own.
BLOCK = 1 << 20
#: Characters of the texts that are encoded together, about.
AT_ONCE = 1 << 24
_BLOCKS = (
    "part int, block int, first long, tokens long, doc_ids binary, lengths binary, data array<binary>"
)


def write_token_ids(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 2) -> None:
    """Write the ids of every row of `docs` (doc_id, text; other columns are
    ignored) in ascending doc_id order, each document closed by `end_id`.

    NULL and empty texts hold the end id alone.  Rows that repeat a doc_id follow
    each other by text; rows without a doc_id are left out.  An empty input
    writes no block.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer_file)
        part, block, first = TaskContext.get().partitionId(), 0, 0
        held: list[tuple[int, np.ndarray]] = []
        size = 0

        def packed() -> pd.DataFrame:
            ids = np.concatenate([ids for _, ids in held])
            row = {
                "part": part,
                "block": block,
                "first": first,
                "tokens": size,
                "doc_ids": np.array([doc_id for doc_id, _ in held], "<i8").tobytes(),
                "lengths": np.array([len(ids) for _, ids in held], "<u4").tobytes(),
                "data": [encode_block(ids[i : i + MOST]) for i in range(0, len(ids), MOST)],
            }
            return pd.DataFrame([row])

        for batch in batches:
            characters = np.cumsum([len(text or "") for text in batch["text"]])
            for _, some in batch.groupby(characters // AT_ONCE):
                for doc_id, ids in zip(some["doc_id"], encoder.encode_all(some["text"])):
                    ids = np.append(ids, np.uint32(end_id))
                    if held and size + len(ids) > BLOCK:
                        yield packed()
                        block, first, held, size = block + 1, first + size, [], 0
                    held.append((doc_id, ids))
                    size += len(ids)
        if held:
            yield packed()

    ordered = docs.filter("doc_id IS NOT NULL").select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(encode, _BLOCKS).write.option("compression", "none").parquet(folder)


def read_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a corpus: doc_id, start (the ids of all documents
    before it), n_tokens and ids (little-endian unsigned 32-bit integers)."""
    return _documents(spark, folder, "ids binary", lambda ids: ids)


def token_id_digests(spark: SparkSession, folder: str) -> DataFrame:
    """As `read_token_ids`, with the unsigned crc32 of the ids in their place."""
    return _documents(spark, folder, "ids_crc32 long", zlib.crc32)


def _documents(spark: SparkSession, folder: str, column: str, of_ids) -> DataFrame:
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = np.concatenate([decode_block(data) for data in row.data]).astype("<u4").tobytes()
                lengths = np.frombuffer(row.lengths, "<u4").astype(np.int64)
                ends = np.cumsum(lengths)
                starts = ends - lengths
                yield pd.DataFrame(
                    {
                        "doc_id": np.frombuffer(row.doc_ids, "<i8"),
                        "start": row.start + starts,
                        "n_tokens": lengths,
                        column.split()[0]: [of_ids(ids[4 * a : 4 * b]) for a, b in zip(starts, ends)],
                    }
                )

    blocks = spark.read.schema(_BLOCKS).parquet(folder)
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("ids_before"))
    placed = blocks.join(parts, "part").withColumn("start", F.col("ids_before") + F.col("first"))
    return placed.select("start", "doc_ids", "lengths", "data").mapInPandas(
        decode, f"doc_id long, start long, n_tokens long, {column}"
    )
