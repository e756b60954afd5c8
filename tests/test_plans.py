"""Plan shape: no cartesian products, nested-loop joins or row-at-a-time
Python in the analytical plans, even when nothing may be broadcast."""

from __future__ import annotations

import pytest

from creditwh.plans import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

PURE_SPARK_JOBS = (
    "wide_table",
    "loan_analysis_mart",
    "transaction_summary_mart",
    "client_demographics_mart",
    "account_activity_summary",
    "loan_summary_etl",
    "account_context",
    "repayment_by_demographics",
    "repayment_by_client_age",
    "posting_amount_quantiles_by_region",
    "route_new_loans",
    "check_foreign_keys",
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("name", PURE_SPARK_JOBS)
def test_no_cross_products_or_python(no_broadcast, data_dir, name):
    plan = _plan(getattr(jobs, name)(no_broadcast, f"{data_dir}/sf0.001"))
    for operator in FORBIDDEN:
        assert operator not in plan, f"{name} plans {operator}"


def test_summary_fold_uses_python_only_for_the_ordered_step(no_broadcast, data_dir):
    plan = _plan(jobs.summary_on_update(no_broadcast, f"{data_dir}/sf0.001"))
    assert "MapInPandas" in plan
    for operator in FORBIDDEN:
        assert operator not in plan
