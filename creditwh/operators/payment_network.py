"""Which accounts the money reaches: a ranking over the network of payments.

Every account hands its score on to those it pays, in proportion to the sums, and
everyone gets a small equal share.  Accounts that pay nobody hand theirs to all
equally; that only scales all scores alike, so it is left out and the scores are
scaled to a sum of 1 at the end.

Only accounts that both pay and are paid take part in the repeated steps: those that are
never paid keep the equal share, and what reaches those that pay nobody goes no further.
The latter get their scores in one last step.

The result is certain, not just settled: if one more step changes no score by more than
`error` times the equal share, every score is within that fraction of the exact one,
because all further steps can only add up to the same fraction of the score itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditwh.functions.labels import CREDIT_CODE, DEBIT_CODE
from creditwh.sources.warehouse import stored

#: Steps between two tests; they are planned as one job.
STEPS = 4

# A node is the account number, followed by the bank unless it is the warehouse's own.
LINKS = f"""
SELECT payer, payee, CAST(sum(amount) AS DOUBLE) AS amount
FROM (
    SELECT CAST(account_id AS STRING) AS payer, concat(CAST(account_to AS BIGINT), ' ', bank_to) AS payee, amount
    FROM {{orders}}
    UNION ALL
    SELECT IF(upper(type) = '{DEBIT_CODE}', own, partner), IF(upper(type) = '{DEBIT_CODE}', partner, own), amount
    FROM (SELECT type, amount, CAST(account_id AS STRING) AS own, concat(CAST(account AS BIGINT), ' ', bank) AS partner
          FROM {{postings}} WHERE upper(type) IN ('{DEBIT_CODE}', '{CREDIT_CODE}'))
)
WHERE payer IS NOT NULL AND payee IS NOT NULL AND amount > 0
GROUP BY payer, payee
"""
# `paid` and `pays` tell whether the payer is ever paid, and the payee ever pays.
SHARES = """
WITH nodes AS (
    SELECT node, sum(paid_out) AS total, max(received) AS paid
    FROM (
        SELECT payer AS node, amount AS paid_out, false AS received FROM {links}
        UNION ALL
        SELECT payee, NULL, true FROM {links}
    )
    GROUP BY node HAVING total IS NOT NULL
)
SELECT l.payer, l.payee, l.amount / p.total AS share, p.paid, q.node IS NOT NULL AS pays
FROM {links} l JOIN nodes p ON l.payer = p.node LEFT JOIN (SELECT node FROM nodes WHERE paid) q ON l.payee = q.node
"""
# What accounts between others have from the equal share and from those that are never paid.
START = """
SELECT payee AS node, 1 + sum(IF(paid, 0, {follow} * share)) AS base FROM {shares} WHERE pays GROUP BY payee
"""
STEP = """
SELECT node, sum(base) AS base, sum(score) AS score, sum(earlier) AS earlier
FROM (
    SELECT node, base, base AS score, score AS earlier FROM {scores}
    UNION ALL
    SELECT payee, 0D, {follow} * share * score, 0D FROM {between} JOIN {scores} ON payer = node
)
GROUP BY node
"""
LAST_STEP = """
SELECT payee AS node, 1 + sum({follow} * share * coalesce(score, 1)) AS score
FROM {shares} LEFT JOIN {scores} ON payer = node GROUP BY payee
UNION ALL
SELECT DISTINCT payer, 1D FROM {shares} WHERE NOT paid
"""


def payment_network_ranking(
    orders: DataFrame, postings: DataFrame, follow: float = 0.85, error: float = 2e-4
) -> DataFrame:
    """(bank, account, score) of every account that pays or is paid; bank is NULL for own
    accounts.  Scores sum to 1, and each is within twice `error` of the exact one.

    Standing orders and debits pay the partner, credits the own account.  Rows without
    either account, without a partner bank or with no amount above 0 don't count.

    Payments are summed per pair first, so a busy account has one row per partner; if
    those are still many, Spark splits them while it joins."""
    spark = orders.sparkSession
    links = stored(spark.sql(LINKS, orders=orders, postings=postings))
    shares = stored(spark.sql(SHARES, links=links))
    between = stored(shares.filter("paid AND pays").select("payer", "payee", "share"))
    scores = stored(spark.sql(START, shares=shares, follow=follow).withColumn("score", F.col("base")))
    change = None
    while change is None or change > error:
        for _ in range(STEPS):
            scores = spark.sql(STEP, scores=scores, between=between, follow=follow)
        scores = stored(scores)
        change = scores.agg(F.coalesce(F.max(F.abs(F.col("score") - F.col("earlier"))), F.lit(0.0))).first()[0]
    scores = stored(spark.sql(LAST_STEP, scores=scores, shares=shares, follow=follow))
    total = scores.agg(F.sum("score")).first()[0]
    return scores.select(
        F.expr("IF(contains(node, ' '), substring(node, instr(node, ' ') + 1), NULL)").alias("bank"),
        F.expr("CAST(substring_index(node, ' ', 1) AS BIGINT)").alias("account"),
        (F.col("score") / F.lit(total)).alias("score"),
    )
