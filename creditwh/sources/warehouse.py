"""The warehouse namespace: catalog tables and views backed by Parquet folders.

Parquet tables cannot be updated in place, and a query may not overwrite a
table it reads.  Every write therefore goes to a fresh, versioned folder and
the catalog entry is then pointed at it (``ALTER TABLE ... SET LOCATION``), so
a job can replace a table it is computed from, and views defined over a table
name always see its newest version.  Tables are external: dropping a catalog
entry never deletes data, and nothing here removes files.
"""

from __future__ import annotations

import json
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEFAULT_DATABASE = "credit_warehouse"
#: Database property that names finished table versions which are not published yet.
FINISHED = "finished_versions"
#: Database property that names the rows of a delivery which is being appended.
ARRIVED = "arrived_rows"


def _new_id() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def session_storage_root(spark: SparkSession) -> str:
    """The session's table storage root (``spark.sql.warehouse.dir``)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the session names it.

    Reads ``spark.checkpoint.dir``.  Only when the session names none is one
    set, below the session's warehouse directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{session_storage_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir().rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """`df` written once to a fresh folder below `checkpoint_root` and read back.

    Cuts the lineage like a checkpoint, but keeps sizes known to the planner and
    lets later reads skip columns.  Every executor sees the files.
    """
    folder = f"{checkpoint_root(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class Warehouse:
    """A catalog namespace whose tables live under ``root/<run>/tables``.

    One instance is one run: it owns a fresh run folder, so rebuilding never
    touches the files of an earlier run.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = DEFAULT_DATABASE):
        self.spark = spark
        self.database = database
        self.run_folder = f"{root.rstrip('/')}/{database}/{_new_id()}"

    @classmethod
    def for_session(cls, spark: SparkSession, database: str = DEFAULT_DATABASE) -> "Warehouse":
        """A warehouse stored below the session's warehouse directory."""
        return cls(spark, session_storage_root(spark), database)

    # -- namespace -----------------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def reset(self) -> "Warehouse":
        """Drop and recreate the namespace, so nothing of an earlier build remains.

        Tables are external, so the drop removes catalog entries only.
        """
        self.spark.sql(f"DROP DATABASE IF EXISTS `{self.database}` CASCADE")
        self.ensure()
        return self

    def ensure(self) -> "Warehouse":
        """Create the namespace if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` "
            f"LOCATION '{self.run_folder}/catalog'"
        )
        return self

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    # -- tables --------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def _stage(self, df: DataFrame, name: str) -> str:
        path = f"{self.run_folder}/tables/{name}/{_new_id()}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def _publish(self, name: str, path: str) -> DataFrame:
        # Parquet stores every top-level column as nullable.
        written_schema = self.spark.read.parquet(path).schema
        qualified = self.qualified(name)
        if self.exists(name) and self.table(name).schema == written_schema:
            self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {qualified}")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
            self.spark.sql(f"DROP VIEW IF EXISTS {qualified}")
            self.spark.catalog.createTable(
                f"{self.database}.{name}", path=path, source="parquet", schema=written_schema
            )
        return self.table(name)

    def write_table(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` as the new version of table ``name`` and return it.

        ``df`` may read the table it replaces: the new version is written to
        its own folder before the catalog entry moves.
        """
        self.ensure()
        return self._publish(name, self._stage(df, name))

    def write_tables(self, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables, publishing none until all are written."""
        self.ensure()
        staged = {name: self._stage(df, name) for name, df in frames.items()}
        return {name: self._publish(name, path) for name, path in staged.items()}

    def write_together(self, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Like :meth:`write_tables`, for tables that are only right together.

        All new versions are first noted in the catalog, in one step.  A job that dies
        while it publishes them has thereby finished: `complete_publishing` does the rest."""
        self.ensure()
        self._note(FINISHED, {name: self._stage(df, name) for name, df in frames.items()})
        return self.complete_publishing()

    def _note(self, kind: str, folders: dict[str, str]) -> None:
        text = json.dumps(folders).replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"ALTER DATABASE `{self.database}` SET DBPROPERTIES ('{kind}' = '{text}')")

    def _noted(self, kind: str) -> dict[str, str]:
        self.ensure()
        described = self.spark.sql(f"DESCRIBE DATABASE EXTENDED `{self.database}`").filter("info_name = 'Properties'")
        noted = re.search(rf"\({kind},(\{{[^{{}}]+\}})\)", "".join(row["info_value"] for row in described.collect()))
        return json.loads(noted[1]) if noted else {}

    def complete_publishing(self) -> dict[str, DataFrame]:
        """Publish what :meth:`write_together` noted, if anything is left, and return it."""
        noted = self._noted(FINISHED)
        tables = {name: self._publish(name, path) for name, path in noted.items()}
        if noted:
            self._note(FINISHED, {})
        return tables

    def append_table(self, df: DataFrame, name: str) -> DataFrame:
        """Append rows to an existing table, matching columns by name."""
        target = self.table(name)
        df.select(*target.columns).write.insertInto(f"{self.database}.{name}")
        self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        return self.table(name)

    def stage_arrivals(self, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write new rows of several tables beside them and note them in the catalog.

        They count as delivered from then on: :meth:`arrivals` names them until
        :meth:`settle_arrivals`, so a later run can finish what a dead one began."""
        self._note(ARRIVED, {name: self._stage(df, f"{name}_arrived") for name, df in frames.items()})
        return self.arrivals()

    def arrivals(self) -> dict[str, DataFrame]:
        """The noted rows per table; empty if nothing is left to append."""
        return {name: self.spark.read.parquet(path) for name, path in self._noted(ARRIVED).items()}

    def settle_arrivals(self) -> None:
        """Declare the noted rows appended."""
        self._note(ARRIVED, {})

    # -- views ---------------------------------------------------------------
    def create_view(self, name: str, select_sql: str) -> DataFrame:
        """Register a view that is evaluated against current tables on each read."""
        self.ensure()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {select_sql}")
        return self.table(name)
