"""Loan instalments settled with an account's payments, and how fast loans fall behind."""

from __future__ import annotations

from pyspark.sql import DataFrame

from creditwh.functions.labels import DEBIT_CODE
from creditwh.operators.insight import LOAN_PAYMENT, instalments_due

# An instalment is paid in the first month by which the account has paid as much as was
# due up to and including it.  Days, then months, stand for the payments, so the window
# of a busy account holds its months and not its postings.
LEDGER = f"""
WITH days AS (
    SELECT account_id, date, sum(amount) AS amount FROM {{postings}}
    WHERE upper(type) = '{DEBIT_CODE}' AND lower(k_symbol) = '{LOAN_PAYMENT}' AND amount > 0
    GROUP BY account_id, date
),
months AS (
    SELECT account_id, trunc(d.date, 'month') AS month, sum(amount) AS amount
    FROM days d JOIN (SELECT account_id, min(date) AS first FROM {{due}} GROUP BY account_id) f USING (account_id)
    WHERE d.date >= f.first GROUP BY account_id, trunc(d.date, 'month')
),
totals AS (
    SELECT account_id, loan_id, instalment_no, month AS due_month, payments AS amount_due, CAST(NULL AS DATE) AS paid,
           sum(payments) OVER (PARTITION BY account_id ORDER BY month, loan_id) AS upto
    FROM {{due}}
    UNION ALL
    SELECT account_id, NULL, NULL, NULL, NULL, month, sum(amount) OVER (PARTITION BY account_id ORDER BY month) FROM months
),
settled AS (
    SELECT *, min(paid) OVER (PARTITION BY account_id ORDER BY upto DESC) AS paid_month FROM totals
)
SELECT loan_id, instalment_no, account_id, due_month, amount_due, paid_month,
       CASE WHEN paid_month <= due_month THEN 'on time' WHEN paid_month > due_month THEN 'late' ELSE 'missed' END AS state,
       CAST(greatest(months_between(paid_month, due_month), IF(paid_month IS NULL, NULL, 0)) AS INT) AS months_late
FROM settled WHERE loan_id IS NOT NULL
"""

CURVES = """
WITH starts AS (
    SELECT loan_id, min(IF(state = 'on time', NULL, instalment_no)) AS behind FROM {ledger} GROUP BY loan_id
),
steps AS (
    SELECT year(l.date) AS grant_year, i.instalment_no, count(*) AS n_at_risk,
           count_if(i.instalment_no = s.behind) AS n_first_behind
    FROM {ledger} i JOIN starts s USING (loan_id) JOIN {loans} l USING (loan_id)
    WHERE s.behind IS NULL OR i.instalment_no <= s.behind
    GROUP BY year(l.date), i.instalment_no
)
SELECT grant_year, instalment_no, n_at_risk, n_first_behind,
       aggregate(collect_list(1 - n_first_behind / n_at_risk) OVER (PARTITION BY grant_year ORDER BY instalment_no),
                 1D, (product, share) -> product * share) AS never_behind_share
FROM steps
"""


def instalment_ledger(loans: DataFrame, postings: DataFrame) -> DataFrame:
    """One row per instalment due: when it was due, when it was paid in full, and whether
    that was on time, late or never (`missed`).

    An account's loan payments since its first such loan settle its instalments in order
    of month, then loan.  Money left over pays later ones in advance."""
    return loans.sparkSession.sql(LEDGER, due=instalments_due(loans, postings), postings=postings)


def loan_vintage_curves(ledger: DataFrame, loans: DataFrame) -> DataFrame:
    """Per year of granting and number of instalments: loans that had never been behind
    before, those that now are, and the share that never fell behind so far.

    Loans that are too young for an instalment leave the count without being behind
    (the product-limit estimate), so years of different age can be compared."""
    return loans.sparkSession.sql(CURVES, ledger=ledger, loans=loans)
