"""Marts and the account activity summary over the wide table.

Each mart is one Spark SQL ``SELECT`` over a placeholder ``{wide}``.  The same
text is run against a DataFrame (``spark.sql(text, wide=df)``) and published
as a catalog view over the stored wide table, so the job and the view can
never disagree.

Averages are decimals with four places: inputs are widened to
``decimal(32,0)`` first, and Spark's decimal ``avg`` then yields
``decimal(36,4)`` rounded half away from zero.  Counts count wide rows, not
distinct loans or clients, and label maxima are alphabetical ('No Loan'
beats 'Has Loan', 'Inactive' beats 'Active').
"""

from __future__ import annotations

from pyspark.sql import DataFrame

LOAN_ANALYSIS_SQL = """
SELECT account_id,
       loan_status,
       COUNT(*) AS loan_count,
       AVG(CAST(loan_amount AS DECIMAL(32,0))) AS avg_loan_amount,
       AVG(CAST(loan_duration AS DECIMAL(32,0))) AS avg_loan_duration,
       COUNT_IF(loan_status = 'Client in debt') AS clients_in_debt
FROM {wide}
GROUP BY account_id, loan_status
"""

TRANSACTION_SUMMARY_SQL = """
SELECT account_id,
       transaction_type,
       COUNT(transaction_type) AS transaction_count,
       AVG(CAST(transaction_total AS DECIMAL(32,0))) AS avg_transaction_amount
FROM {wide}
GROUP BY account_id, transaction_type
"""

CLIENT_DEMOGRAPHICS_SQL = """
SELECT client_region,
       COUNT(client_id) AS total_clients,
       AVG(CAST(average_salary AS DECIMAL(32,0))) AS avg_salary,
       AVG(CAST(unemployment_rate_1995 AS DECIMAL(32,0))) AS avg_unemployment_rate_1995,
       AVG(CAST(unemployment_rate_1996 AS DECIMAL(32,0))) AS avg_unemployment_rate_1996,
       AVG(CAST(urban_inhabitants AS DECIMAL(32,0))) AS avg_urban_inhabitants_ratio
FROM {wide}
GROUP BY client_region
"""

ACTIVITY_SUMMARY_SQL = """
SELECT account_id,
       account_creation_date,
       account_frequency,
       CAST(SUM(transaction_total) AS DECIMAL(38,0)) AS total_transactions,
       AVG(CAST(order_total_amount AS DECIMAL(32,0))) AS avg_order_amount,
       IF(bool_and(coalesce(loan_amount > 0, false)), 'Has Loan', 'No Loan') AS loan_presence,
       IF(bool_and(coalesce(transaction_total > 0, false)), 'Active', 'Inactive') AS account_status
FROM {wide}
GROUP BY account_id, account_creation_date, account_frequency
"""

# View name -> mart query, as published over the stored wide table.
MART_VIEWS = {
    "loan_analysis_view": LOAN_ANALYSIS_SQL,
    "transaction_summary_view": TRANSACTION_SUMMARY_SQL,
    "client_demographics_view": CLIENT_DEMOGRAPHICS_SQL,
}


def _over(sql: str, wide: DataFrame) -> DataFrame:
    return wide.sparkSession.sql(sql, wide=wide)


def loan_analysis_mart(wide: DataFrame) -> DataFrame:
    """Per (account, loan status): wide rows, mean loan amount and duration,
    and rows labelled 'Client in debt'."""
    return _over(LOAN_ANALYSIS_SQL, wide)


def transaction_summary_mart(wide: DataFrame) -> DataFrame:
    """Per (account, transaction type): typed wide rows and mean transaction total."""
    return _over(TRANSACTION_SUMMARY_SQL, wide)


def client_demographics_mart(wide: DataFrame) -> DataFrame:
    """Per client region: client rows and mean salary, unemployment and urban ratio."""
    return _over(CLIENT_DEMOGRAPHICS_SQL, wide)


def account_activity_summary(wide: DataFrame) -> DataFrame:
    """Per (account, opening date, frequency): summed totals, mean order amount,
    loan presence and activity status."""
    return _over(ACTIVITY_SUMMARY_SQL, wide)


def view_sql(view: str, wide_table: str) -> str:
    """The ``SELECT`` of a published mart view over a stored wide table."""
    return MART_VIEWS[view].format(wide=wide_table)


def exact_avg4_sql(expr: str) -> str:
    """DuckDB SQL for a mean rounded half away from zero to four places,
    computed on integers so no binary fraction can tip a tie."""
    total = f"CAST(sum({expr}) AS HUGEINT)"
    n = f"nullif(count({expr}), 0)"
    units = f"sign({total}) * ((2 * abs({total}) * 10000 + {n}) // (2 * {n}))"
    return f"CAST(CAST({units} AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(36,4))"


# Reference SQL (DuckDB) for the marts and the summary, over the ``wide`` CTE.
LOAN_ANALYSIS_REFERENCE_SQL = f"""
SELECT account_id, loan_status, count(*) AS loan_count,
       {exact_avg4_sql("loan_amount")} AS avg_loan_amount,
       {exact_avg4_sql("loan_duration")} AS avg_loan_duration,
       count(*) FILTER (WHERE loan_status = 'Client in debt') AS clients_in_debt
FROM wide GROUP BY account_id, loan_status
"""

TRANSACTION_SUMMARY_REFERENCE_SQL = f"""
SELECT account_id, transaction_type, count(transaction_type) AS transaction_count,
       {exact_avg4_sql("transaction_total")} AS avg_transaction_amount
FROM wide GROUP BY account_id, transaction_type
"""

CLIENT_DEMOGRAPHICS_REFERENCE_SQL = f"""
SELECT client_region, count(client_id) AS total_clients,
       {exact_avg4_sql("average_salary")} AS avg_salary,
       {exact_avg4_sql("unemployment_rate_1995")} AS avg_unemployment_rate_1995,
       {exact_avg4_sql("unemployment_rate_1996")} AS avg_unemployment_rate_1996,
       {exact_avg4_sql("urban_inhabitants")} AS avg_urban_inhabitants_ratio
FROM wide GROUP BY client_region
"""

ACTIVITY_SUMMARY_REFERENCE_SQL = f"""
SELECT account_id, account_creation_date, account_frequency,
       CAST(sum(transaction_total) AS DECIMAL(38,0)) AS total_transactions,
       {exact_avg4_sql("order_total_amount")} AS avg_order_amount,
       if(count(*) = count_if(loan_amount > 0), 'Has Loan', 'No Loan') AS loan_presence,
       if(count(*) = count_if(transaction_total > 0), 'Active', 'Inactive') AS account_status
FROM wide GROUP BY account_id, account_creation_date, account_frequency
"""
