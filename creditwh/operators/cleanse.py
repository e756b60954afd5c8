"""Cleansing jobs: turn raw extract encodings into analysable columns.

Each job maps a whole table to a whole table with built-in expressions; no
row is dropped.  Jobs that must fail on bad input do so while the data is
processed (``raise_error``), so no extra pass over the data is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditwh.functions.dates import birth_number_date, card_issue_date, yymmdd_to_date
from creditwh.functions.labels import gender_from_birth_number


def derive_client_gender(persons: DataFrame) -> DataFrame:
    """Add ``gender``, decoded from the birth number (women have month + 50)."""
    return persons.withColumn("gender", gender_from_birth_number("birth_number"))


def decode_birth_dates(persons: DataFrame) -> DataFrame:
    """Replace the encoded birth number by its calendar date (year always 19YY).

    Run after :func:`derive_client_gender`, which needs the encoded month.
    """
    return persons.withColumn("birth_number", birth_number_date("birth_number"))


def normalize_dates(df: DataFrame, column: str = "date") -> DataFrame:
    """Turn ``YYMMDD`` text into dates; invalid values become NULL."""
    return df.withColumn(column, yymmdd_to_date(column))


def normalize_loan_dates(loans: DataFrame) -> DataFrame:
    """Loan dates from ``YYMMDD`` text; invalid values become NULL."""
    return normalize_dates(loans, "date")


def normalize_posting_dates(postings: DataFrame) -> DataFrame:
    """Posting dates from ``YYMMDD`` text; invalid values become NULL."""
    return normalize_dates(postings, "date")


def normalize_card_dates(cards: DataFrame) -> DataFrame:
    """Replace the ``issued`` stamp by the ``issue`` date; invalid stamps fail."""
    columns = [
        card_issue_date("issued").alias("issue") if c == "issued" else F.col(c)
        for c in cards.columns
    ]
    return cards.select(*columns)


def clean_district_stats(districts: DataFrame) -> DataFrame:
    """Type the 1995 unemployment rate (a12) and crime count (a15) as numbers.

    The markers '?' and '' become NULL; any other non-numeric text fails.
    """
    return districts.withColumns(
        {
            "a12": F.expr(marked_number_sql("a12", "double")),
            "a15": F.expr(marked_number_sql("a15", "bigint")),
        }
    )


#: Numbers as the extracts write them; a plain cast also takes NaN, Infinity and 1.5d.
NUMBER_PATTERN = "^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$"


def marked_number_sql(name: str, type_name: str) -> str:
    """SQL: '?', '' and NULL to NULL, other text cast to ``type_name`` or fail."""
    c = f"`{name}`"
    value = f"try_cast({c} AS {type_name})"
    return (
        f"CASE WHEN {c} IS NULL OR {c} IN ('?', '') THEN CAST(NULL AS {type_name}) "
        f"WHEN {value} IS NULL OR NOT rlike({c}, '{NUMBER_PATTERN}') THEN raise_error(concat('{name} is not a number: ', {c})) "
        f"ELSE {value} END"
    )


def cleanse_persons(persons: DataFrame) -> DataFrame:
    """Gender first, then the decoded birth date."""
    return decode_birth_dates(derive_client_gender(persons))


CLEANSERS = {
    "persons": cleanse_persons,
    "loans": normalize_loan_dates,
    "postings": normalize_posting_dates,
    "cards": normalize_card_dates,
    "districts": clean_district_stats,
}


def cleanse_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Apply the cleansing jobs; tables without one pass through unchanged."""
    return {name: CLEANSERS.get(name, lambda df: df)(df) for name, df in raw.items()}


def invalid_date_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Per cleansed table: input rows and raw dates that decode to NULL.

    A NULL or empty raw date is not invalid.  Persons, cards and districts
    cannot hold an invalid date that survives cleansing (they fail instead),
    so they report 0.  One aggregate per table, unioned; each reads only the
    columns it needs.
    """
    parts = []
    for name in ("persons", "loans", "postings", "cards", "districts"):
        df = raw[name]
        if name in ("loans", "postings"):
            raw_date = F.col("date")
            invalid = F.count_if(
                raw_date.isNotNull() & (raw_date != "") & yymmdd_to_date(raw_date).isNull()
            )
        else:
            invalid = F.lit(0).cast("bigint")
        parts.append(
            df.agg(
                F.lit(name).alias("table"),
                F.count(F.lit(1)).alias("rows"),
                invalid.alias("invalid_dates"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
