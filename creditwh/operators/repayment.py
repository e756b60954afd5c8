"""How borrowers behaved before their loans, and who falls behind with instalments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditwh.functions.labels import direction_rank, loan_status_label
from creditwh.operators.insight import home_regions, owners_of_accounts
from creditwh.schemas import UNKNOWN_REGION

BEHAVIOUR = """
SELECT l.loan_id, l.account_id, l.loan_date, l.loan_status,
       coalesce(sum(d.n), 0L) AS n_postings,
       CAST(coalesce(sum(d.credits), 0) AS DECIMAL(32,0)) AS credit_total,
       CAST(coalesce(sum(d.debits), 0) AS DECIMAL(32,0)) AS debit_total,
       min(d.lowest) AS min_balance,
       max_by(d.last_balance, d.date) AS last_balance
FROM {loans} l LEFT JOIN {days} d ON d.account_id = l.account_id AND d.date < l.loan_date
GROUP BY l.loan_id, l.account_id, l.loan_date, l.loan_status
"""


def account_behaviour_before_loan(loans: DataFrame, postings: DataFrame) -> DataFrame:
    """Per loan with an account and a date: what its account's postings of earlier days
    come to.  Postings of the loan's own day or without a date don't count.

    Postings are first reduced to days.  The busiest account then has a row per day,
    and only those meet its loans, so neither the shuffle nor the join sees its postings.
    """
    rank = direction_rank("type")
    days = (
        postings.filter("account_id IS NOT NULL AND date IS NOT NULL")
        .groupBy("account_id", "date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(rank == 1, F.col("amount"))).alias("credits"),
            F.sum(F.when(rank == 2, F.col("amount"))).alias("debits"),
            F.min("balance").alias("lowest"),
            F.max_by("balance", "trans_id").alias("last_balance"),
        )
    )
    dated = loans.filter("account_id IS NOT NULL AND date IS NOT NULL").select(
        "loan_id", "account_id", F.col("date").alias("loan_date"), loan_status_label("status").alias("loan_status")
    )
    return loans.sparkSession.sql(BEHAVIOUR, loans=dated, days=days)


def missed_payments_by_demographics(
    missed: DataFrame, dispositions: DataFrame, persons: DataFrame, districts: DataFrame
) -> DataFrame:
    """Per owner's home region and gender: accounts with instalments due, months due and
    short, and the sum that was missing.

    `missed` is the result of :func:`creditwh.operators.insight.missed_loan_payments`.
    An account counts in full for each of its owners; without one, it counts as region
    'Unknown' without a gender."""
    people = home_regions(persons, districts).select("client_id", "region", "gender")
    owners = owners_of_accounts(dispositions).distinct().join(people, "client_id", "left")
    grouped = (
        missed.join(owners, "account_id", "left")
        .groupBy(F.coalesce("region", F.lit(UNKNOWN_REGION)).alias("client_region"), F.col("gender").alias("client_gender"))
        .agg(
            F.count(F.lit(1)).alias("n_accounts"),
            F.sum("months_due").alias("months_due"),
            F.sum("months_short").alias("months_short"),
            F.sum("shortfall").cast("decimal(38,0)").alias("shortfall"),
        )
    )
    rate = (F.col("months_short") / F.col("months_due")).alias("short_rate")
    return grouped.select("client_region", "client_gender", "n_accounts", "months_due", "months_short", rate, "shortfall")
