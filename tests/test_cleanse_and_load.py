"""Date decoding, district markers, conformance, pruning edge cases and the
checked load."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from creditwh.functions.dates import birth_number_date, card_issue_date, yymmdd_to_date
from creditwh.functions.labels import gender_from_birth_number, loan_status_label, transaction_direction
from creditwh.operators import cleanse, conform, prune
from creditwh.sources.warehouse import Warehouse
from tests.conftest import raw_frame


def one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def test_two_century_rules(spark):
    df = one_column(spark, ["680101", "690101", "50101", "930231", "21230", "", None, "1234567", "99 123"])
    got = [r[0] for r in df.select(yymmdd_to_date("v")).collect()]
    assert got == [date(2068, 1, 1), date(1969, 1, 1), date(2005, 1, 1), None, date(2002, 12, 30),
                   None, None, None, None]


def test_birth_numbers(spark):
    df = one_column(spark, ["706213", "450204", "50312", "308", None])
    out = df.select(gender_from_birth_number("v").alias("g"), birth_number_date("v").alias("d")).collect()
    assert [(r.g, r.d) for r in out] == [
        ("Female", date(1970, 12, 13)),
        ("Male", date(1945, 2, 4)),
        ("Male", date(1905, 3, 12)),
        ("Male", date(1900, 3, 8)),
        (None, None),
    ]
    with pytest.raises(PySparkException):
        one_column(spark, ["930231"]).select(birth_number_date("v")).collect()
    with pytest.raises(PySparkException):
        one_column(spark, ["12a456"]).select(gender_from_birth_number("v")).collect()


def test_card_stamps(spark):
    assert one_column(spark, ["931107 00:00:00"]).select(card_issue_date("v")).first()[0] == date(1993, 11, 7)
    with pytest.raises(PySparkException):
        one_column(spark, ["930231 00:00:00"]).select(card_issue_date("v")).collect()


def test_labels_ignore_case_but_not_spaces(spark):
    df = one_column(spark, ["A", "b", "C", "d", " A", "E", None])
    assert [r[0] for r in df.select(loan_status_label("v")).collect()] == [
        "No problems", "Loan not paid", "Running, OK", "Client in debt", "No Loan", "No Loan", "No Loan"
    ]
    df = one_column(spark, ["PRIJEM", "Vydaj", "CASH", None])
    assert [r[0] for r in df.select(transaction_direction("v")).collect()] == ["Credit", "Debit", None, None]


def test_district_markers_and_rounding(spark, mini_bank):
    cleaned = cleanse.clean_district_stats(mini_bank["districts"])
    assert [r.a12 for r in cleaned.orderBy("a1").collect()] == [0.29, None]
    loaded = conform.conform_districts(cleaned).orderBy("a1").collect()
    assert [(r.a10, r.a12, r.a13) for r in loaded] == [
        (Decimal(47), Decimal(0), Decimal(3)),
        (Decimal(51), None, Decimal(7)),
    ]
    bad = mini_bank["districts"].withColumn("a15", F.lit("many"))
    with pytest.raises(PySparkException):
        cleanse.clean_district_stats(bad).collect()


def test_posting_conformance(spark):
    postings = raw_frame(
        spark,
        "postings",
        [(1, 1, "950105", "VYDAJ", "", 10.5, -10.5, " ", "", "123"), (2, 1, "950105", "X", "memo", 1.0, 1.0, "", "AB", "")],
    )
    out = conform.conform_postings(cleanse.normalize_posting_dates(postings)).orderBy("trans_id").collect()
    assert (out[0].amount, out[0].balance, out[0].k_symbol, out[0].operation_desc, out[0].account) == (
        Decimal(11), Decimal(-11), " ", None, Decimal(123))
    assert (out[1].operation_desc, out[1].k_symbol, out[1].bank, out[1].account) == ("memo", None, "AB", None)
    too_big = postings.withColumn("amount", F.lit(12345678901.0))
    with pytest.raises(PySparkException):
        conform.conform_postings(too_big).collect()
    too_long = postings.withColumn("operation", F.lit("x" * 256))
    with pytest.raises(PySparkException):
        conform.conform_postings(too_long).collect()


def test_pruning_keeps_null_references_unless_parent_empty(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 99)], "id bigint, ref bigint")
    parent = spark.createDataFrame([(10,)], "pk bigint")
    assert sorted(r.id for r in prune.prune_orphans(child, "ref", parent, "pk").collect()) == [1, 2]
    empty = parent.filter("false")
    assert prune.prune_orphans(child, "ref", empty, "pk").count() == 0
    once = prune.prune_orphans(child, "ref", parent, "pk")
    assert sorted(r.id for r in prune.prune_orphans(once, "ref", parent, "pk").collect()) == [1, 2]


def test_disposition_with_null_client_and_unknown_account_is_dropped(spark, mini_bank):
    disp = mini_bank["dispositions"].unionByName(
        raw_frame(spark, "dispositions", [(105, None, 77, "OWNER"), (106, None, 1, "OWNER")])
    )
    kept = prune.prune_dispositions(disp, mini_bank["persons"], mini_bank["accounts"])
    assert {r.disp_id for r in kept.collect()} >= {106} and 105 not in {r.disp_id for r in kept.collect()}


def test_quarantine_names_the_failed_reference(mini_bank):
    report = prune.pruned_rows_report(mini_bank)
    assert sorted(tuple(r) for r in report.collect()) == [
        ("accounts", 4, "district_id"),
        ("cards", 2, "disp_id"),
        ("dispositions", 103, "account_id"),
        ("dispositions", 104, "client_id"),
        ("loans", 501, "account_id"),
    ]


def test_declared_tables_accept_a_load(spark, mini_bank):
    from creditwh.plans.build import create_warehouse
    from creditwh.plans.layers import loaded

    warehouse = Warehouse.for_session(spark, "declared")
    declared = create_warehouse(warehouse)
    assert sorted(declared) == sorted(mini_bank)
    assert all(df.count() == 0 for df in declared.values())
    assert str(declared["loans"].schema["amount"].dataType) == "DecimalType(10,0)"
    tables = loaded(mini_bank)
    after = warehouse.append_table(tables["accounts"], "accounts")
    assert sorted(r.account_id for r in after.collect()) == [1, 2, 3]
