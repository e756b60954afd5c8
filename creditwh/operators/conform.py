"""Conformance jobs: coerce cleansed extracts to the warehouse's declared types.

Identifiers are 64-bit.  Money, payments, balances, district rates and the
posting partner account become whole-number ``decimal(10,0)`` values,
rounded half away from zero.  Text is limited to 255 characters, or 40 for
loan status and order bank.  Empty text becomes NULL only in the posting
memo, symbol, bank and partner account columns (district markers are
handled by cleansing).  Violations fail the job while it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditwh.functions.conform import (
    CODE_LIMIT,
    TEXT_LIMIT,
    bounded_text,
    bounded_text_sql,
    empty_to_null_sql,
    whole_units,
    whole_units_sql,
)


def conform_districts(districts: DataFrame) -> DataFrame:
    """Whole-number rates and urban ratio; bounded name and region text."""
    return districts.withColumns(
        {
            "a2": bounded_text("a2", name="a2"),
            "a3": bounded_text("a3", name="a3"),
            "a10": whole_units("a10", "a10"),
            "a12": whole_units("a12", "a12"),
            "a13": whole_units("a13", "a13"),
        }
    )


def conform_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.withColumn("frequency", bounded_text("frequency", name="frequency"))


def conform_persons(persons: DataFrame) -> DataFrame:
    return persons.withColumn("gender", bounded_text("gender", name="gender"))


def conform_dispositions(dispositions: DataFrame) -> DataFrame:
    return dispositions.withColumn("type", bounded_text("type", name="type"))


def conform_loans(loans: DataFrame) -> DataFrame:
    return loans.withColumns(
        {
            "amount": whole_units("amount", "amount"),
            "payments": whole_units("payments", "payments"),
            "status": bounded_text("status", CODE_LIMIT, "status"),
        }
    )


def conform_payment_orders(orders: DataFrame) -> DataFrame:
    """Whole-number amounts; purpose codes kept exactly (' ' and '' survive)."""
    return orders.withColumns(
        {
            "bank_to": bounded_text("bank_to", CODE_LIMIT, "bank_to"),
            "amount": whole_units("amount", "amount"),
            "k_symbol": bounded_text("k_symbol", name="k_symbol"),
        }
    )


def conform_postings(postings: DataFrame) -> DataFrame:
    """Rename ``operation`` to ``operation_desc``, NULL the exact empty string in
    the four free-text columns, round money and type the partner account."""
    return postings.select(
        "trans_id",
        "account_id",
        "date",
        bounded_text("type", name="type").alias("type"),
        F.expr(bounded_text_sql(empty_to_null_sql("operation"), TEXT_LIMIT, "operation_desc")).alias("operation_desc"),
        whole_units("amount", "amount").alias("amount"),
        whole_units("balance", "balance").alias("balance"),
        F.expr(bounded_text_sql(empty_to_null_sql("k_symbol"), TEXT_LIMIT, "k_symbol")).alias("k_symbol"),
        F.expr(bounded_text_sql(empty_to_null_sql("bank"), TEXT_LIMIT, "bank")).alias("bank"),
        F.expr(whole_units_sql(empty_to_null_sql("account"), "account")).alias("account"),
    )


def conform_cards(cards: DataFrame) -> DataFrame:
    return cards.withColumn("type", bounded_text("type", name="type"))


CONFORMERS = {
    "districts": conform_districts,
    "accounts": conform_accounts,
    "persons": conform_persons,
    "dispositions": conform_dispositions,
    "loans": conform_loans,
    "payment_orders": conform_payment_orders,
    "postings": conform_postings,
    "cards": conform_cards,
}


def conform_tables(cleansed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Conform each cleansed extract to its declared types."""
    return {name: CONFORMERS[name](df) for name, df in cleansed.items() if name in CONFORMERS}
