"""End-to-end rules on the miniature bank: pruning, the wide table, the ETL
snapshots, the marts, the summary and every maintenance path."""

from __future__ import annotations

import pytest

from creditwh.operators import maintenance, marts
from creditwh.plans.layers import loaded
from creditwh.schemas import CHANGE_SCHEMA, LOAN_FEED_SCHEMA


def _null_safe(row):
    return tuple((v is not None, v) for v in row)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_null_safe)


@pytest.fixture()
def tables(mini_bank):
    return loaded(mini_bank)


def test_pruning_cascade(tables):
    assert rows(tables["accounts"], "account_id") == [(1,), (2,), (3,)]
    assert rows(tables["dispositions"], "disp_id") == [(100,), (101,), (102,)]
    assert rows(tables["loans"], "loan_id") == [(500,)]
    assert rows(tables["cards"], "card_id") == [(1,)]


SUMMARY_VIEW = ("account_id", "total_transactions", "avg_order_amount", "loan_presence", "account_status")


def _feed(spark, *loans):
    return spark.createDataFrame(
        [(seq, 900 + seq, acc, "970101", amt, dur, amt / dur, st) for seq, acc, amt, dur, st in loans],
        LOAN_FEED_SCHEMA,
    )


def _summary_of(df, account):
    return [r for r in rows(df, *SUMMARY_VIEW) if r[0] == account]


def _change(spark, seq, op, old, new):
    return spark.createDataFrame([(seq, op, old, new)], CHANGE_SCHEMA)


def test_feed_validation(spark, tables):
    feed = _feed(spark, (1, 1, 100.0, 12, "A"), (2, 77, 100.0, 12, "A")).unionByName(
        spark.createDataFrame([(3, 500, None, "970101", 1.0, 12, 1.0, "x" * 41)], LOAN_FEED_SCHEMA)
    )
    found = maintenance.validate_loan_feed(feed, tables["loans"], tables["accounts"])
    assert rows(found, "seq", "problems") == [
        (2, ["unknown_account"]),
        (3, ["duplicate_loan_id", "long_status"]),
    ]
