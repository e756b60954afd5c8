"""The stream of wide-table changes, and the reading of feeds as streams.

:func:`stream_wide_changes` reads the wide-table change log as a stream and applies
:func:`creditwh.operators.maintenance.apply_change_log` to the summary.  Streams of
loans and postings, whose order does not matter, are in
:mod:`creditwh.streaming.accounts`.

Progress lives in the query's checkpoint; table state is versioned per batch
(:mod:`creditwh.streaming.state`), so a stop and restart at any point, or a
batch delivered twice, neither loses nor double-applies a message.  A repeated
message (same ``seq``) counts once.  Messages may arrive in any order: a batch
that holds one older than those already applied starts again from the initial
tables with all messages so far, in ``seq`` order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditwh.operators.maintenance import apply_change_log
from creditwh.schemas import SUMMARY_TABLE
from creditwh.streaming.state import INITIAL_BATCH, MESSAGES, VersionedState


#: What a batch takes of a feed.  Every batch has fixed costs, so their number follows the
#: size of a feed and not the number of its files.
BATCH_BYTES = 8 * 2**30


def read_feed_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over ``path``: one Parquet file, or a folder of part files,
    also in folders below it.  A batch takes files of `BATCH_BYTES` together, or
    ``files_per_batch`` files."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")  # as a pattern, a path may also name a file


def _seed(state: VersionedState, frames: dict[str, DataFrame]) -> None:
    if state.latest() is None:
        state.commit(INITIAL_BATCH, frames, None)


def _apply_batch(
    state: VersionedState,
    batch: DataFrame,
    batch_id: int,
    advance: Callable[[dict[str, DataFrame], DataFrame], dict[str, DataFrame]],
) -> None:
    """Apply a batch's new messages to the tables of the commit before it."""
    previous, applied = state.latest(before=batch_id), state.history(MESSAGES, before=batch_id)
    messages = batch.dropDuplicates(["seq"])
    if applied is not None:
        messages = messages.join(applied.select("seq"), "seq", "left_anti").select(*batch.columns)
    messages = messages.persist()
    try:
        first, last = messages.agg(F.min("seq"), F.max("seq")).first()
        start, pending = previous, messages
        if first is not None and previous.max_seq is not None and first < previous.max_seq:
            start, pending = state.latest(before=INITIAL_BATCH + 1), applied.unionByName(messages)
        tables = {name: state.read(start, name) for name in start.tables if name != MESSAGES}
        top = max((seq for seq in (last, previous.max_seq) if seq is not None), default=None)
        state.commit(batch_id, advance(tables, pending) | {MESSAGES: messages}, top)
    finally:
        messages.unpersist()


def _run(stream: DataFrame, checkpoint: str, handle, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_wide_changes(
    changes: DataFrame, summary: DataFrame, state_root: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the summary current from the wide-table change stream."""
    spark = changes.sparkSession
    state = VersionedState(spark, state_root)
    _seed(state, {SUMMARY_TABLE: summary})

    def advance(tables: dict[str, DataFrame], log: DataFrame) -> dict[str, DataFrame]:
        return {SUMMARY_TABLE: apply_change_log(tables[SUMMARY_TABLE], log)}

    def handle(batch: DataFrame, batch_id: int) -> None:
        _apply_batch(state, batch, batch_id, advance)

    return _run(changes, f"{state.root}/_checkpoint", handle, available_now)


def current_table(spark: SparkSession, state_root: str, table: str) -> DataFrame:
    """The newest complete version of a streamed table."""
    state = VersionedState(spark, state_root)
    return state.read(state.latest(), table)

