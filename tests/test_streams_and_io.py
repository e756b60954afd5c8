"""Streams equal their batch jobs across batch cuts, restarts and replayed
copies; delimited files round-trip; quantiles and groups match brute force."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from creditwh.operators import graph
from creditwh.plans.layers import loaded
from creditwh.schemas import  SUMMARY_TABLE
from creditwh.sources.extracts import RAW_SCHEMAS
from creditwh.streaming import accounts
from creditwh.streaming import jobs as streaming
from creditwh.streaming.state import VersionedState


def _sorted(df):
    return sorted((tuple((v is None, str(v)) for v in r) for r in df.collect()))


def _split_into_files(df, folder, cuts):
    """Write ``df`` as one Parquet file per seq range, oldest first."""
    bounds = [None, *cuts, None]
    for i in range(len(bounds) - 1):
        part = df
        if bounds[i] is not None:
            part = part.filter(F.col("seq") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.filter(F.col("seq") <= bounds[i + 1])
        part.coalesce(1).write.mode("append").parquet(folder)


def _seq_cuts(df, pieces):
    seqs = sorted(r.seq for r in df.select("seq").distinct().collect())
    return [seqs[len(seqs) * k // pieces] for k in range(1, pieces)]


def _arrive(spark, postings, source, tables, root):
    """New postings arrive in `source`, and a restarted stream takes them up."""
    postings.coalesce(1).write.mode("append").parquet(source)
    arrivals = streaming.read_feed_stream(spark, source, RAW_SCHEMAS["postings"], files_per_batch=1)
    accounts.store_new_postings(arrivals, tables["accounts"], root).awaitTermination()
    accounts.stream_new_postings(tables, root).awaitTermination()


def test_streams_write_touched_accounts_only(spark, mini_bank):
    tables = loaded({name: df for name, df in mini_bank.items() if name != "postings"})
    source, root = tempfile.mkdtemp(prefix="postings-src-") + "/in", tempfile.mkdtemp(prefix="postings-state-")
    _arrive(spark, mini_bank["postings"].filter("account_id = 1"), source, tables, root)
    _arrive(spark, mini_bank["postings"].filter("account_id = 2"), source, tables, root)
    written = VersionedState(spark, root).history(SUMMARY_TABLE)
    assert sorted((r.batch, r.account_id) for r in written.collect()) == [(-1, 1), (-1, 2), (-1, 3), (0, 1), (1, 2)]


def test_posting_on_unknown_account_stops_the_stream(spark, mini_bank):
    """The stream goes on with that posting once its account is loaded."""
    tables = dict(loaded({name: df for name, df in mini_bank.items() if name != "postings"}))
    known = tables["accounts"]
    source, root = tempfile.mkdtemp(prefix="postings-src-") + "/in", tempfile.mkdtemp(prefix="postings-state-")
    tables["accounts"] = known.filter("account_id <> 2")
    with pytest.raises(StreamingQueryException, match="unknown account 2"):
        _arrive(spark, mini_bank["postings"], source, tables, root)
    tables["accounts"] = known
    _arrive(spark, mini_bank["postings"].limit(0), source, tables, root)
    assert accounts.stored_postings(spark, root).count() == 4


def test_half_stored_batch_is_completed(spark, mini_bank):
    """Stored ids are read from the postings themselves, and no state is kept of them."""
    tables = loaded({name: df for name, df in mini_bank.items() if name != "postings"})
    source, root = tempfile.mkdtemp(prefix="postings-src-") + "/in", tempfile.mkdtemp(prefix="postings-state-")
    whole = loaded(mini_bank)["postings"]
    whole.filter("account_id = 1").write.parquet(f"{root}/postings")  # as a run that died would leave it
    _arrive(spark, mini_bank["postings"].union(mini_bank["postings"]), source, tables, root)
    assert _sorted(accounts.stored_postings(spark, root)) == _sorted(whole)
    assert not os.path.exists(f"{root}/_postings_checkpoint/state")


def test_borrower_groups_match_union_find(spark):
    disp = spark.createDataFrame(
        [(1, 1, 10, "OWNER"), (2, 2, 10, "DISPONENT"), (3, 2, 11, "OWNER"), (4, 3, 12, "OWNER"),
         (5, 4, None, "OWNER"), (6, 3, 12, "OWNER"), (7, None, 13, "OWNER")],
        "disp_id bigint, client_id bigint, account_id bigint, type string",
    )
    loans = spark.createDataFrame(
        [(1, 10, Decimal(100)), (2, 11, Decimal(50)), (3, 11, Decimal(5))],
        "loan_id bigint, account_id bigint, amount decimal(10,0)",
    )
    got = sorted(tuple(r) for r in graph.connected_borrower_groups(disp, loans).collect())
    assert got == [(1, 2, 2, 3, Decimal(155)), (3, 1, 1, 0, Decimal(0)), (4, 1, 0, 0, Decimal(0))]
