"""Tables by account that a stream keeps current, writing only what it touches.

Spark's state store holds running totals per account, merged with each batch, and
the ids of all loan messages seen; postings are compared with those stored.  A batch yields the new totals of the accounts it
touches.  From those and the accounts' rows of before the stream, their new rows are
worked out and appended; the current table has each account's newest rows.  Totals
do not depend on the order of messages, so a late one changes its own account only.

Rows without an account are never replaced.  Every `MERGED_AFTER` batches the current
tables are written whole, so that reading them never takes more batches than that.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from creditwh.operators import analytics, maintenance, marts
from creditwh.operators.cleanse import normalize_posting_dates
from creditwh.operators.conform import conform_postings
from creditwh.schemas import SUMMARY_TABLE, WIDE_TABLE
from creditwh.sources.extracts import RAW_SCHEMAS
from creditwh.sources.warehouse import stored
from creditwh.streaming.state import INITIAL_BATCH, VersionedState

MERGED_AFTER = 100
#: Folders, by a hash of the account, for the rows of before the stream.
BUCKETS = 64
BUCKET = f"pmod(hash(account_id), {BUCKETS})"

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: (starting tables of the touched accounts, their new totals) to their new rows by table.
Rebuild = Callable[[dict[str, DataFrame], DataFrame], dict[str, DataFrame]]
#: Starting tables of all accounts to the tables before any message.
Begin = Callable[[dict[str, DataFrame]], dict[str, DataFrame]]


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Queries started here keep their state on disk, not in the executors' heaps."""
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ON_DISK)
    try:
        yield
    finally:
        spark.conf.unset(PROVIDER) if before is None else spark.conf.set(PROVIDER, before)


def _of_batch(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn("batch", F.lit(batch_id).cast("long"))


def _newest(rows: DataFrame) -> DataFrame:
    """Of each account, the rows of its latest batch."""
    named = rows.filter("account_id IS NOT NULL").selectExpr("*", "max(batch) OVER (PARTITION BY account_id) AS latest")
    return named.filter("batch = latest").drop("latest").unionByName(rows.filter("account_id IS NULL"))


def current_accounts(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The table as of the newest batch for which all tables are complete."""
    return _newest(VersionedState(spark, root).history(table)).drop("batch")


def _keep_current(
    totals: DataFrame, root: str, start: dict[str, DataFrame], begin: Begin, rebuild: Rebuild, available_now: bool
) -> StreamingQuery:
    """Start the query that turns running `totals` into tables.

    `start` holds what `rebuild` needs of every account, and `begin` makes the tables before
    any message of it.  Both are stored when the stream starts for the first time only, and
    `start` is worked out once."""
    spark = totals.sparkSession
    state = VersionedState(spark, root)
    if state.latest() is None:
        start = {name: stored(df) for name, df in start.items()}
        first = begin(start)
        by_bucket = {f"start-{name}": df.withColumn("bucket", F.expr(BUCKET)) for name, df in start.items()}
        tables = {name: _of_batch(df, INITIAL_BATCH) for name, df in first.items()}
        state.commit(INITIAL_BATCH, tables | by_bucket, None, partitioned={name: "bucket" for name in by_bucket})
    seed = state.latest(before=INITIAL_BATCH + 1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = stored(batch)  # read several times, and written so that a lost executor takes none of it away
        keys = batch.select("account_id").distinct()
        buckets = [row[0] for row in keys.select(F.expr(BUCKET)).distinct().collect()]  # at most BUCKETS numbers
        touched = {}
        for name in start:
            rows = state.read(seed, f"start-{name}").filter(F.col("bucket").isin(buckets)).drop("bucket")
            touched[name] = rows.join(keys, "account_id", "left_semi")
        changed = {name: _of_batch(df, batch_id) for name, df in rebuild(touched, batch).items()}
        merged = batch_id % MERGED_AFTER == MERGED_AFTER - 1
        if merged:
            changed = {name: _newest(state.history(name, before=batch_id).unionByName(df)) for name, df in changed.items()}
        state.commit(batch_id, changed, None, merged=merged)

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", f"{state.root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with _state_on_disk(spark):
        return writer.foreachBatch(handle).start()


def stream_new_loans(
    feed: DataFrame, wide: DataFrame, summary: DataFrame, root: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the wide table and summary current from the loan feed stream.

    ``wide`` and ``summary`` are the starting state, used only when ``root`` holds none
    yet.  Both end as in :func:`creditwh.operators.maintenance.propagate_new_loans`.
    """
    start = {WIDE_TABLE: wide, SUMMARY_TABLE: summary}

    def rebuild(before: dict[str, DataFrame], totals: DataFrame) -> dict[str, DataFrame]:
        new = maintenance.propagate_loan_totals(before[WIDE_TABLE], before[SUMMARY_TABLE], totals)
        return dict(zip((WIDE_TABLE, SUMMARY_TABLE), new))

    return _keep_current(maintenance.loan_totals(feed), root, start, dict, rebuild, available_now)


def _posting_schema(spark: SparkSession) -> StructType:
    return conform_postings(normalize_posting_dates(spark.createDataFrame([], RAW_SCHEMAS["postings"]))).schema


def stored_postings(spark: SparkSession, root: str) -> DataFrame:
    """The postings that a stream has stored, each once."""
    return spark.read.schema(_posting_schema(spark)).parquet(f"{root}/postings")


def _repeated(ids: DataFrame, before: DataFrame) -> DataFrame:
    """Each trans_id that `ids` holds several times or that is among those of `before` too,
    as `id`, with `old` for the latter.  Of `before`, only ids in the range of `ids` are read."""
    first, last = ids.agg(F.min("trans_id"), F.max("trans_id")).first()
    near = before.filter(F.col("trans_id").between(first, last) | F.col("trans_id").isNull())
    every = ids.select("trans_id", F.lit(False).alias("old")).unionByName(near.select("trans_id", F.lit(True).alias("old")))
    seen = every.groupBy("trans_id").agg(F.count(F.lit(1)).alias("n"), F.max("old").alias("old"))
    return stored(seen.filter("n > 1").select(F.col("trans_id").alias("id"), "old"))


def store_new_postings(arrivals: DataFrame, accounts: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Store arriving postings, cleansed and typed as the load does, each trans_id once.

    What is stored already is left out, so a batch that died half-way is completed when it
    runs again.  A posting on an account that is not loaded stops the stream; it goes on from
    there once the account is loaded.  A posting without an account is stored.
    """
    spark, folder = arrivals.sparkSession, f"{root}/postings"
    spark.createDataFrame([], _posting_schema(spark)).write.mode("ignore").parquet(folder)

    def handle(batch: DataFrame, _: int) -> None:
        ids = stored(batch.select("trans_id", "account_id"))  # a batch is read whole each time, these are not
        repeated, same = _repeated(ids, stored_postings(spark, root)), F.col("trans_id").eqNullSafe(F.col("id"))
        new = ids.filter("account_id IS NOT NULL").join(repeated.filter("old"), same, "left_anti")
        named = new.groupBy("account_id").agg(F.min("trans_id").alias("trans_id"))
        unknown = named.join(accounts, "account_id", "left_anti").first()
        if unknown:
            raise ValueError(f"unknown account {unknown.account_id} in posting {unknown.trans_id}")
        # Only postings that came several times are shuffled whole.
        once, copied = batch.join(repeated, same, "left_anti"), repeated.filter("NOT old")
        if not copied.isEmpty():
            once = once.unionByName(batch.join(copied, same, "left_semi").dropDuplicates(["trans_id"]))
        conform_postings(normalize_posting_dates(once)).write.mode("append").parquet(folder)

    writer = arrivals.writeStream.option("checkpointLocation", f"{root}/_postings_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.foreachBatch(handle).start()


def stream_new_postings(tables: dict[str, DataFrame], root: str, available_now: bool = True) -> StreamingQuery:
    """Keep the wide table and summary current from the postings that
    :func:`store_new_postings` stores below ``root``.

    ``tables`` are the other seven loaded tables.  The tables end as a full build over all
    eight gives them; postings of earlier batches are not read again.
    """
    spark = tables["accounts"].sparkSession
    schema = _posting_schema(spark)
    flows = analytics.posting_flows(spark.readStream.schema(schema).parquet(f"{root}/postings"))
    none = analytics.posting_flows(spark.createDataFrame([], schema))

    def rebuild(before: dict[str, DataFrame], totals: DataFrame) -> dict[str, DataFrame]:
        new = analytics.wide_rows(before["rows"], totals)
        return {WIDE_TABLE: new, SUMMARY_TABLE: marts.account_activity_summary(new)}

    start = {"rows": analytics.account_rows(tables)}
    return _keep_current(flows, root, start, lambda before: rebuild(before, none), rebuild, available_now)
