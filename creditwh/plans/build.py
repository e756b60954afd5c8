"""The full warehouse build and its stored steps.

``build_warehouse`` runs, on a freshly reset namespace: cleansing (stored in
a separate staging namespace), the checked load of the eight operational
tables, the two ETL snapshots, the wide table, the three mart views and the
activity summary.  Every step reads what the previous one stored, so the
build is rerunnable and two runs over the same input give identical tables.
The summary is recomputed after every rebuild of the wide table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditwh.operators import analytics, cleanse, conform, maintenance, marts
from creditwh.operators.cleanse import invalid_date_counts
from creditwh.operators.prune import quarantined_rows
from creditwh.plans.layers import cleansed, loaded
from creditwh.plans.load import check_delivery, load_operational_layer
from creditwh.schemas import EXTRACTS, PRIMARY_KEYS, SUMMARY_TABLE, WIDE_TABLE
from creditwh.sources.extracts import RAW_SCHEMAS
from creditwh.sources.warehouse import Warehouse

CLEANSED_TABLES = ("persons", "loans", "postings", "cards", "districts")


def staging_area(warehouse: Warehouse) -> Warehouse:
    """The namespace beside the warehouse that holds cleansed extracts."""
    return Warehouse(warehouse.spark, warehouse.run_folder, f"{warehouse.database}_cleansed")


def quarantine_area(warehouse: Warehouse) -> Warehouse:
    """The namespace beside the warehouse that holds pruned rows for review."""
    return Warehouse(warehouse.spark, warehouse.run_folder, f"{warehouse.database}_quarantine")


def _count_rows(frames: dict[str, DataFrame], label: str) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(label), "rows")
        for name, df in frames.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def cleanse_extracts(
    raw: dict[str, DataFrame], warehouse: Warehouse
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Store the cleansed extracts; accounts, dispositions and payment orders
    pass through unchanged.  Returns the cleansed tables and the report
    (table, rows, invalid_dates)."""
    area = staging_area(warehouse).ensure()
    frames = cleansed(raw)
    stored = area.write_tables({name: frames[name] for name in CLEANSED_TABLES})
    tables = {name: stored.get(name, raw[name]) for name in raw}
    return tables, invalid_date_counts(raw)


def store_wide_table(wide: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the stored wide table, then refresh the summary from it."""
    stored = warehouse.write_table(wide, WIDE_TABLE)
    refresh_summary(warehouse)
    return stored


def refresh_summary(warehouse: Warehouse) -> DataFrame:
    """Discard the stored activity summary and recompute it from the stored
    wide table; idempotent."""
    summary = marts.account_activity_summary(warehouse.table(WIDE_TABLE))
    return warehouse.write_table(summary, SUMMARY_TABLE)


def publish_marts(warehouse: Warehouse) -> DataFrame:
    """Register the three mart views over the stored wide table and report
    (view_name, rows) for each."""
    wide_name = warehouse.qualified(WIDE_TABLE)
    views = {
        name: warehouse.create_view(name, marts.view_sql(name, wide_name))
        for name in marts.MART_VIEWS
    }
    return _count_rows(views, "view_name")


def quarantine_pruned_rows(raw: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Store every pruned raw row with all its columns and the failed
    reference, and return (table_name, row_key, missing_reference)."""
    area = quarantine_area(warehouse).ensure()
    stored = area.write_tables(quarantined_rows(raw))
    parts = [
        rows.select(
            F.lit(name).alias("table_name"),
            F.col(raw[name].columns[0]).cast("bigint").alias("row_key"),
            "missing_reference",
        )
        for name, rows in stored.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def store_analysis(tables: dict[str, DataFrame], warehouse: Warehouse) -> None:
    """Store everything that is computed from the operational tables."""
    warehouse.write_tables(
        {
            "loan_summary": analytics.loan_summary(
                tables["loans"], tables["accounts"], tables["dispositions"]
            ),
            "disposition_analysis": analytics.disposition_analysis(tables["dispositions"]),
        }
    )
    store_wide_table(analytics.financial_analytics(tables), warehouse)


def build_warehouse(raw: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Rebuild everything from raw extracts; report (table, rows) per object left."""
    warehouse.reset()
    cleansed_tables, _ = cleanse_extracts(raw, warehouse)
    tables, _ = load_operational_layer(cleansed_tables, warehouse)
    store_analysis(tables, warehouse)
    publish_marts(warehouse)
    names = [
        *EXTRACTS,
        "loan_summary",
        "disposition_analysis",
        WIDE_TABLE,
        *marts.MART_VIEWS,
        SUMMARY_TABLE,
    ]
    return _count_rows({name: warehouse.table(name) for name in names}, "table")


def _counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    return {row["table"]: row["rows"] for row in _count_rows(tables, "table").collect()}


def _append_arrivals(arrived: dict[str, DataFrame], warehouse: Warehouse, begun: bool) -> None:
    """Append the noted rows, without those that a run which has `begun` it had appended."""
    for name, rows in arrived.items():
        if begun:
            key = PRIMARY_KEYS[name]
            there = warehouse.table(name).select(key).join(rows.select(key), key)
            rows = rows.join(there, key, "left_anti")
        warehouse.append_table(rows, name)
    store_analysis({name: warehouse.table(name) for name in EXTRACTS}, warehouse)
    warehouse.settle_arrivals()


def append_delivery(raw: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Add a later delivery of extracts to the stored tables, and bring the ETL
    snapshots, the wide table and the summary up to date.

    Returns (table, rows_before, rows_in, rows_appended, rows_pruned).  Stored rows are
    neither changed nor written again.  A delivery that breaks a constraint or repeats a
    stored key raises :class:`~creditwh.plans.load.LoadError` before anything is written.

    A run that dies after its checks has delivered its rows: the next one appends what
    is missing first.
    """
    unfinished = warehouse.arrivals()
    if unfinished:
        _append_arrivals(unfinished, warehouse, begun=True)
    stored = {name: warehouse.table(name) for name in EXTRACTS}
    before, delivered = _counts(stored), _counts({name: raw[name] for name in EXTRACTS})
    arrived = warehouse.stage_arrivals(check_delivery(cleansed(raw), stored))
    appended = _counts(arrived)
    _append_arrivals(arrived, warehouse, begun=False)
    report = [(n, before[n], delivered[n], appended[n], delivered[n] - appended[n]) for n in EXTRACTS]
    columns = ("rows_before", "rows_in", "rows_appended", "rows_pruned")
    return warehouse.spark.createDataFrame(report, "table string, " + ", ".join(f"{c} bigint" for c in columns))


def quarantine_feed(checked_feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store feed messages that pass every check apart from those that fail,
    and return (seq, loan_id, problems) for the rejected ones."""
    area = quarantine_area(warehouse).ensure()
    stored = area.write_tables(
        {
            "loan_feed_accepted": checked_feed.filter(F.size("problems") == 0).drop("problems"),
            "loan_feed_rejected": checked_feed.filter(F.size("problems") > 0),
        }
    )
    return stored["loan_feed_rejected"].select("seq", "loan_id", "problems")


def register_new_loans(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the feed's valid loans to the stored loans, wide table and summary, and
    return the loans.  Rejected ones go to the quarantine with their problems.

    The three tables change together, also when the job dies while it publishes them: the
    next run completes that first.  A loan that is already stored is rejected and changes
    nothing, so any run can be repeated.
    """
    warehouse.complete_publishing()
    quarantine_feed(maintenance.feed_problems(feed, warehouse.table("loans"), warehouse.table("accounts")), warehouse)
    accepted = quarantine_area(warehouse).table("loan_feed_accepted")
    loans = warehouse.table("loans")
    added = conform.conform_loans(cleanse.normalize_loan_dates(accepted)).select(*loans.columns)
    wide, summary = maintenance.propagate_new_loans(
        warehouse.table(WIDE_TABLE), warehouse.table(SUMMARY_TABLE), accepted
    )
    changed = {"loans": loans.unionByName(added), WIDE_TABLE: wide, SUMMARY_TABLE: summary}
    return warehouse.write_together(changed)["loans"]


def operational_schemas(spark: SparkSession) -> dict[str, StructType]:
    """The declared schema of each operational table, taken from the load's
    own plans over empty extracts, so declarations and loads cannot drift."""
    empty = {name: spark.createDataFrame([], RAW_SCHEMAS[name]) for name in EXTRACTS}
    tables = loaded(empty)
    return {name: tables[name].schema for name in EXTRACTS}


def create_warehouse(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Reset the namespace and declare the eight operational tables, empty
    and typed, ready for :meth:`Warehouse.append_table`."""
    warehouse.reset()
    spark = warehouse.spark
    return warehouse.write_tables(
        {name: spark.createDataFrame([], schema) for name, schema in operational_schemas(spark).items()}
    )
