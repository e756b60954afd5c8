"""Runnable jobs: each takes a Spark session and the folder holding the raw
extracts, and returns the job's result as a DataFrame.

Jobs that only compute are lazy: the result is a plan over the extracts and
nothing runs until it is read.  Jobs whose purpose is to store something
(the load, the build, the ETL snapshots, the wide table, the summary, the
published views, the quarantine) write into the session's warehouse
namespace and return a DataFrame over what they stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from creditwh.functions.labels import loan_status_label, transaction_direction
from creditwh.operators import (
    analytics,
    cleanse,
    conform,
    distributions,
    graph,
    insight,
    instalments,
    integrity,
    maintenance,
    marts,
    payment_network,
    prune,
    repayment,
    risk,
    standing_orders,
)
from creditwh.plans import build
from creditwh.plans.layers import cleansed, loaded, wide_table_inputs
from creditwh.plans.load import load_operational_layer as load_layer
from creditwh.sources.delimited import load_csv_by_position, write_csv
from creditwh.sources.extracts import RAW_SCHEMAS, extract_path, read_as_stored, read_extract, read_extracts
from creditwh.schemas import CHANGE_SCHEMA, EXTRACTS, LOAN_FEED_SCHEMA, SUMMARY_TABLE
from creditwh.sources.warehouse import Warehouse, checkpoint_root, stored
from creditwh.streaming import accounts
from creditwh.streaming import jobs as streaming


def _loaded(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return loaded(read_extracts(spark, folder))


def _wide(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.financial_analytics(wide_table_inputs(read_extracts(spark, folder)))


# -- cleansing -----------------------------------------------------------------
def derive_client_gender(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.derive_client_gender(read_extract(spark, folder, "persons"))


def decode_birth_dates(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.cleanse_persons(read_extract(spark, folder, "persons"))


def normalize_loan_dates(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.normalize_loan_dates(read_extract(spark, folder, "loans"))


def normalize_posting_dates(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.normalize_posting_dates(read_extract(spark, folder, "postings"))


def normalize_card_dates(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.normalize_card_dates(read_extract(spark, folder, "cards"))


def clean_district_stats(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.clean_district_stats(read_extract(spark, folder, "districts"))


def cleanse_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleansed extracts and report rows and invalid dates per table."""
    warehouse = Warehouse.for_session(spark)
    return build.cleanse_extracts(read_extracts(spark, folder), warehouse)[1]


# -- conformance and labels ----------------------------------------------------
def conform_postings(spark: SparkSession, folder: str) -> DataFrame:
    return conform.conform_postings(cleanse.normalize_posting_dates(read_extract(spark, folder, "postings")))


def conform_payment_orders(spark: SparkSession, folder: str) -> DataFrame:
    return conform.conform_payment_orders(read_extract(spark, folder, "payment_orders"))


def label_loan_status(spark: SparkSession, folder: str) -> DataFrame:
    loans = read_extract(spark, folder, "loans")
    return loans.select("loan_id", "status", loan_status_label("status").alias("loan_status"))


def label_transaction_direction(spark: SparkSession, folder: str) -> DataFrame:
    postings = read_extract(spark, folder, "postings")
    return postings.select("trans_id", "type", transaction_direction("type").alias("direction"))


# -- validation and profiling ----------------------------------------------------
def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_primary_keys(read_extracts(spark, folder))


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_required_columns(read_extracts(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_foreign_keys(read_extracts(spark, folder))


def profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.profile_tables({name: read_as_stored(spark, folder, name) for name in EXTRACTS})


def flag_missing_operation(spark: SparkSession, folder: str) -> DataFrame:
    postings = read_extract(spark, folder, "postings").select("trans_id", "operation")
    return integrity.flag_missing(postings, "operation", "operation_missing")


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.preview_rows(read_extract(spark, folder, "loans"), 5, "loan_id")


def find_incomplete_districts(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.find_incomplete_districts(read_extract(spark, folder, "districts"))


# -- pruning ---------------------------------------------------------------------
def prune_orphan_accounts(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_extracts(spark, folder, ("accounts", "districts"))
    return prune.prune_orphan_accounts(raw["accounts"], raw["districts"])


def prune_dispositions(spark: SparkSession, folder: str) -> DataFrame:
    return prune.prune_tables(read_extracts(spark, folder))["dispositions"]


def prune_orphan_loans(spark: SparkSession, folder: str) -> DataFrame:
    return prune.prune_tables(read_extracts(spark, folder))["loans"]


def prune_orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    return prune.prune_tables(read_extracts(spark, folder))["payment_orders"]


def prune_orphan_cards(spark: SparkSession, folder: str) -> DataFrame:
    return prune.prune_tables(read_extracts(spark, folder))["cards"]


def pruned_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write every pruned row, whole, to a quarantine table per extract, and
    report which reference failed."""
    warehouse = Warehouse.for_session(spark)
    return build.quarantine_pruned_rows(read_extracts(spark, folder), warehouse)


# -- loading and building --------------------------------------------------------
def load_operational_layer(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = Warehouse.for_session(spark)
    _, report = load_layer(cleansed(read_extracts(spark, folder)), warehouse)
    return report


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Full, rerunnable build on a freshly reset namespace."""
    warehouse = Warehouse.for_session(spark)
    return build.build_warehouse(read_extracts(spark, folder), warehouse)


# -- analytical layer ------------------------------------------------------------
def loan_holders(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    return analytics.loan_holders(t["loans"], t["accounts"], t["dispositions"])


def account_context(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    return analytics.account_context(
        t["accounts"], t["loans"], t["dispositions"], t["persons"], t["cards"], t["districts"]
    )


def account_flow_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    return analytics.account_flow_totals(t["accounts"], t["postings"], t["payment_orders"])


def account_transaction_type(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    return analytics.account_transaction_type(t["accounts"], t["postings"])


def loan_summary_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored ``loan_summary`` snapshot."""
    t = _loaded(spark, folder)
    warehouse = Warehouse.for_session(spark)
    snapshot = analytics.loan_summary(t["loans"], t["accounts"], t["dispositions"])
    return warehouse.write_table(snapshot, "loan_summary")


def disposition_analysis_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored ``disposition_analysis`` snapshot."""
    t = _loaded(spark, folder)
    warehouse = Warehouse.for_session(spark)
    return warehouse.write_table(analytics.disposition_analysis(t["dispositions"]), "disposition_analysis")


def financial_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored wide table and refresh the activity summary from it."""
    warehouse = Warehouse.for_session(spark)
    return build.store_wide_table(_wide(spark, folder), warehouse)


def wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """The wide analytical table as a lazy plan over the extracts (nothing stored)."""
    return _wide(spark, folder)


# -- marts -------------------------------------------------------------------------
def loan_analysis_mart(spark: SparkSession, folder: str) -> DataFrame:
    return marts.loan_analysis_mart(_wide(spark, folder))


def transaction_summary_mart(spark: SparkSession, folder: str) -> DataFrame:
    return marts.transaction_summary_mart(_wide(spark, folder))


def client_demographics_mart(spark: SparkSession, folder: str) -> DataFrame:
    return marts.client_demographics_mart(_wide(spark, folder))


def account_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return marts.account_activity_summary(_wide(spark, folder))


def publish_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Store the wide table, publish the three mart views and count their rows."""
    warehouse = Warehouse.for_session(spark)
    build.store_wide_table(_wide(spark, folder), warehouse)
    return build.publish_marts(warehouse)


def refresh_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Store the wide table, then discard and recompute the stored summary."""
    warehouse = Warehouse.for_session(spark)
    warehouse.write_table(_wide(spark, folder), "financial_analytics")
    return build.refresh_summary(warehouse)



# -- incremental maintenance -----------------------------------------------------
def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_extract(spark, folder, "loan_feed")


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_extract(spark, folder, "analytics_changes")


def _summary(spark: SparkSession, folder: str) -> DataFrame:
    return marts.account_activity_summary(_wide(spark, folder))


def _stored_state(spark: SparkSession, folder: str) -> tuple[Warehouse, DataFrame, DataFrame]:
    """Build and store the wide table and its summary; return both as stored."""
    warehouse = Warehouse.for_session(spark)
    wide = build.store_wide_table(_wide(spark, folder), warehouse)
    return warehouse, wide, warehouse.table("account_activity_summary")


def route_new_loans(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.route_new_loans(_wide(spark, folder), _feed(spark, folder))


def upsert_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Store the wide table after applying the loan feed."""
    warehouse, wide, _ = _stored_state(spark, folder)
    return warehouse.write_table(maintenance.upsert_loans(wide, _feed(spark, folder)), "financial_analytics")


def summary_on_insert(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.summary_on_insert(_summary(spark, folder), _changes(spark, folder))


def summary_on_insert_keyed(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.summary_on_insert_keyed(_summary(spark, folder), _changes(spark, folder))


def summary_on_update(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.summary_on_update(_summary(spark, folder), _changes(spark, folder))


def summary_on_delete(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.summary_on_delete(_summary(spark, folder), _changes(spark, folder))


def apply_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Store the summary maintained from the whole change log."""
    warehouse, _, summary = _stored_state(spark, folder)
    maintained = maintenance.apply_change_log(summary, _changes(spark, folder))
    return warehouse.write_table(maintained, "account_activity_summary")


def propagate_new_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Store the wide table and summary after the loan feed's trigger cascade."""
    warehouse, wide, summary = _stored_state(spark, folder)
    new_wide, new_summary = maintenance.propagate_new_loans(wide, summary, _feed(spark, folder))
    stored = warehouse.write_tables(
        {"financial_analytics": new_wide, "account_activity_summary": new_summary}
    )
    return stored["account_activity_summary"]


def incremental_summary_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store the exact summary after the loan feed, recomputing touched accounts."""
    warehouse, wide, summary = _stored_state(spark, folder)
    refreshed = maintenance.incremental_summary_refresh(wide, summary, _feed(spark, folder))
    return warehouse.write_table(refreshed, "account_activity_summary")


def summary_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    _, wide, summary = _stored_state(spark, folder)
    feed = _feed(spark, folder)
    _, maintained = maintenance.propagate_new_loans(wide, summary, feed)
    refreshed = maintenance.incremental_summary_refresh(wide, summary, feed)
    return maintenance.summary_drift_report(maintained, refreshed)


def validate_loan_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Check the loan feed and store accepted and rejected messages apart."""
    t = _loaded(spark, folder)
    warehouse = Warehouse.for_session(spark)
    return build.quarantine_feed(maintenance.feed_problems(_feed(spark, folder), t["loans"], t["accounts"]), warehouse)


def register_new_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, then store the feed's valid loans in it."""
    warehouse = Warehouse.for_session(spark)
    build.build_warehouse(read_extracts(spark, folder), warehouse)
    return build.register_new_loans(_feed(spark, folder), warehouse)


def loan_feed_quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    checked = maintenance.feed_problems(_feed(spark, folder), t["loans"], t["accounts"])
    return maintenance.feed_quarantine_report(checked)


# -- analyses ----------------------------------------------------------------------
def plain_account_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    return insight.plain_account_totals(t["accounts"], t["postings"], t["payment_orders"])


def latest_transaction_type(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    return insight.latest_transaction_type(t["accounts"], t["postings"])


def repayment_by_demographics(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    return insight.repayment_by_demographics(t["loans"], t["dispositions"], t["persons"], t["districts"])


def repayment_by_account_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    return insight.repayment_by_account_activity(t["loans"], t["postings"])


def repayment_by_client_age(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    return insight.repayment_by_client_age(t["loans"], t["dispositions"], t["persons"])


def repayment_by_district(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    return insight.repayment_by_district(t["loans"], t["accounts"], t["districts"])


def repayment_by_district_and_frequency(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    return insight.repayment_by_district_and_frequency(t["loans"], t["accounts"], t["districts"])


def monthly_posting_flows(spark: SparkSession, folder: str) -> DataFrame:
    return insight.monthly_posting_flows(cleanse.normalize_posting_dates(read_extract(spark, folder, "postings")))


def missed_loan_payments(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    return insight.missed_loan_payments(t["loans"], t["postings"])


def instalment_ledger(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    return instalments.instalment_ledger(t["loans"], t["postings"])


def loan_vintage_curves(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    return instalments.loan_vintage_curves(instalments.instalment_ledger(t["loans"], t["postings"]), t["loans"])


def payment_network_ranking(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    return payment_network.payment_network_ranking(t["payment_orders"], t["postings"])


def missed_payments_by_demographics(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    missed = insight.missed_loan_payments(t["loans"], t["postings"])
    return repayment.missed_payments_by_demographics(missed, t["dispositions"], t["persons"], t["districts"])


def account_behaviour_before_loan(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    return repayment.account_behaviour_before_loan(t["loans"], t["postings"])


def match_standing_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    return standing_orders.match_standing_orders(t["payment_orders"], t["postings"])


def profile_distributions(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.profile_distributions({name: read_as_stored(spark, folder, name) for name in EXTRACTS})


def repayment_by_owner_card_type(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    return insight.repayment_by_owner_card_type(t["loans"], t["dispositions"], t["cards"])


def posting_amount_quantiles_by_region(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    return insight.posting_amount_quantiles_by_region(t["postings"], t["accounts"], t["districts"])


def approx_distinct_clients_by_region(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    return insight.approx_distinct_clients_by_region(t["dispositions"], t["persons"], t["districts"])


def connected_borrower_groups(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    return graph.connected_borrower_groups(t["dispositions"], t["loans"])


def loan_default_model(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-sample default scores; the model fit on all loans is saved."""
    warehouse = Warehouse.for_session(spark)
    scores, model = risk.loan_default_model(_loaded(spark, folder))
    model.write().save(f"{warehouse.run_folder}/models/loan_default")
    return scores


def running_loan_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    scores, _ = risk.running_loan_risk_scores(_loaded(spark, folder))
    return scores


# -- delimited files -------------------------------------------------------------------
def export_cleansed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write cleansed postings as delimited files and read them back by position."""
    postings = cleanse.normalize_posting_dates(read_extract(spark, folder, "postings"))
    path = write_csv(postings, f"{Warehouse.for_session(spark).run_folder}/exports/postings")
    return load_csv_by_position(spark, path, postings.schema, quoted=True)


# -- streaming ---------------------------------------------------------------------
def _stream_root(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/creditwh-streams/{name}-{uuid.uuid4().hex[:12]}"


def stream_new_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the loan feed as a stream until it is drained; return the summary."""
    wide = stored(_wide(spark, folder))  # the summary comes from it too
    root = _stream_root(spark, "new-loans")
    feed = streaming.read_feed_stream(spark, extract_path(folder, "loan_feed"), LOAN_FEED_SCHEMA)
    accounts.stream_new_loans(feed, wide, marts.account_activity_summary(wide), root).awaitTermination()
    return accounts.current_accounts(spark, root, SUMMARY_TABLE)


def stream_new_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the postings as a stream, starting from a warehouse without any; return the summary."""
    tables = loaded(read_extracts(spark, folder, [name for name in EXTRACTS if name != "postings"]))
    root = _stream_root(spark, "new-postings")
    arrivals = streaming.read_feed_stream(spark, extract_path(folder, "postings"), RAW_SCHEMAS["postings"])
    accounts.store_new_postings(arrivals, tables["accounts"], root).awaitTermination()
    accounts.stream_new_postings(tables, root).awaitTermination()
    return accounts.current_accounts(spark, root, SUMMARY_TABLE)


def stream_wide_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the wide-table change log as a stream until drained; return the summary."""
    root = _stream_root(spark, "wide-changes")
    changes = streaming.read_feed_stream(spark, extract_path(folder, "analytics_changes"), CHANGE_SCHEMA)
    streaming.stream_wide_changes(changes, _summary(spark, folder), root).awaitTermination()
    return streaming.current_table(spark, root, SUMMARY_TABLE)
