"""Business labels derived from raw codes.

Codes are compared ignoring case (the warehouse's collation is
case-insensitive) but never trimmed: ``' A'`` is not ``'A'``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditwh.functions.dates import birth_month_digits, checked_birth_number, gender_sql

# Loan status codes and their repayment labels; anything else reads NO_LOAN.
LOAN_STATUS_LABELS = {
    "A": "No problems",
    "B": "Loan not paid",
    "C": "Running, OK",
    "D": "Client in debt",
}
NO_LOAN = "No Loan"

# Posting type codes and their directions; anything else has no direction.
CREDIT_CODE = "PRIJEM"
DEBIT_CODE = "VYDAJ"
CREDIT = "Credit"
DEBIT = "Debit"
NO_TRANSACTIONS = "No Transactions"

# Statuses that mark a bad loan: finished unpaid and running in debt.
BAD_STATUS_CODES = ("B", "D")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quoted(c: str) -> str:
    """SQL for a column name; a dotted name addresses a struct field."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in c.split("."))


def loan_status_label_sql(value_sql: str) -> str:
    """SQL for :func:`loan_status_label` over an SQL value expression."""
    cases = " ".join(f"WHEN '{code}' THEN '{label}'" for code, label in LOAN_STATUS_LABELS.items())
    return f"CASE upper({value_sql}) {cases} ELSE '{NO_LOAN}' END"


def transaction_direction_sql(value_sql: str) -> str:
    """SQL for :func:`transaction_direction` over an SQL value expression."""
    return (
        f"CASE upper({value_sql}) WHEN '{CREDIT_CODE}' THEN '{CREDIT}' "
        f"WHEN '{DEBIT_CODE}' THEN '{DEBIT}' END"
    )


def loan_status_label(status: Column | str) -> Column:
    """Readable repayment label of a one-letter status; 'No Loan' otherwise."""
    if isinstance(status, str):
        return F.expr(loan_status_label_sql(_quoted(status)))
    code = F.upper(_col(status))
    expr = None
    for letter, label in LOAN_STATUS_LABELS.items():
        expr = (F.when if expr is None else expr.when)(code == letter, F.lit(label))
    return expr.otherwise(F.lit(NO_LOAN))


def transaction_direction(type_code: Column | str) -> Column:
    """'Credit' for PRIJEM, 'Debit' for VYDAJ, NULL for anything else."""
    if isinstance(type_code, str):
        return F.expr(transaction_direction_sql(_quoted(type_code)))
    code = F.upper(_col(type_code))
    return F.when(code == CREDIT_CODE, F.lit(CREDIT)).when(code == DEBIT_CODE, F.lit(DEBIT))


def direction_rank(type_code: str) -> Column:
    """2 for a debit, 1 for a credit, 0 for anything else.  A maximum over
    numbers is hash-aggregated, one over labels would sort all postings."""
    code = F.upper(F.col(type_code))
    return F.when(code == DEBIT_CODE, 2).when(code == CREDIT_CODE, 1).otherwise(0)


def ranked_direction(rank: Column | str) -> Column:
    """The label of a :func:`direction_rank`; NULL for 0."""
    return F.when(_col(rank) == 2, F.lit(DEBIT)).when(_col(rank) == 1, F.lit(CREDIT))


def is_bad_status(status: Column | str) -> Column:
    """True for B (finished unpaid) and D (running in debt), ignoring case."""
    return F.upper(_col(status)).isin(*BAD_STATUS_CODES)


def gender_from_birth_number(birth_number: Column | str) -> Column:
    """'Female' when the month digits exceed 50, else 'Male'; NULL stays NULL.

    A birth number that is not one to six digits fails the job.
    """
    if isinstance(birth_number, str):
        return F.expr(gender_sql(birth_number))
    checked = checked_birth_number(birth_number)
    month = birth_month_digits(checked)
    return F.when(checked.isNull(), F.lit(None).cast("string")).when(
        month > 50, F.lit("Female")
    ).otherwise(F.lit("Male"))


def equals_ignore_case(c: Column | str, value: str) -> Column:
    """Case-insensitive equality with a constant, without trimming."""
    return F.lower(_col(c)) == value.lower()


# Reference SQL (DuckDB, over the raw extracts as views) for the label jobs.
LOAN_STATUS_LABELS_SQL = """
SELECT loan_id, status,
       CASE upper(status) WHEN 'A' THEN 'No problems' WHEN 'B' THEN 'Loan not paid'
            WHEN 'C' THEN 'Running, OK' WHEN 'D' THEN 'Client in debt' ELSE 'No Loan' END AS loan_status
FROM loans
"""

TRANSACTION_DIRECTIONS_SQL = """
SELECT trans_id, type,
       CASE upper(type) WHEN 'PRIJEM' THEN 'Credit' WHEN 'VYDAJ' THEN 'Debit' END AS direction
FROM postings
"""
