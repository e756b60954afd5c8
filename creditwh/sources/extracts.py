"""Reading the raw extracts and change feeds from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from creditwh.schemas import CHANGE_SCHEMA, EXTRACTS, LOAN_FEED_SCHEMA

# Column layout of each raw extract as delivered.
RAW_SCHEMAS = {
    "districts": "a1 bigint, a2 string, a3 string, a4 bigint, a5 int, a6 int, a7 int, a8 int, "
    "a9 int, a10 double, a11 int, a12 string, a13 double, a14 int, a15 string, a16 int",
    "accounts": "account_id bigint, district_id bigint, frequency string, date date",
    "persons": "client_id bigint, birth_number string, district_id bigint",
    "dispositions": "disp_id bigint, client_id bigint, account_id bigint, type string",
    "loans": "loan_id bigint, account_id bigint, date string, amount double, duration int, "
    "payments double, status string",
    "payment_orders": "order_id bigint, account_id bigint, bank_to string, account_to bigint, "
    "amount double, k_symbol string",
    "postings": "trans_id bigint, account_id bigint, date string, type string, operation string, "
    "amount double, balance double, k_symbol string, bank string, account string",
    "cards": "card_id bigint, disp_id bigint, type string, issued string",
    "loan_feed": LOAN_FEED_SCHEMA,
    "analytics_changes": CHANGE_SCHEMA,
}


def extract_path(folder: str, name: str) -> str:
    """Location of one extract inside an extract folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one extract; columns are pruned and filters pushed by Spark.

    Fails when a declared column is missing, which would otherwise read as NULL.
    """
    stored = read_as_stored(spark, folder, name)
    if name not in RAW_SCHEMAS:
        return stored
    declared = spark.read.schema(RAW_SCHEMAS[name]).parquet(extract_path(folder, name))
    missing = {column.lower() for column in declared.columns} - {column.lower() for column in stored.columns}
    if missing:
        raise ValueError(f"{name} lacks the columns {', '.join(sorted(missing))}")
    return declared


def read_as_stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One extract with the columns and types of its files."""
    return spark.read.parquet(extract_path(folder, name))


def read_extracts(
    spark: SparkSession, folder: str, names: Iterable[str] = EXTRACTS
) -> dict[str, DataFrame]:
    """Read several extracts into a name -> DataFrame mapping (lazy)."""
    return {name: read_extract(spark, folder, name) for name in names}
