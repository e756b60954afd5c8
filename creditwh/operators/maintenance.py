"""Keeping the wide table and the activity summary current after the build.

New loans arrive on ``loan_feed`` and wide-table row changes on
``analytics_changes``; both carry an increasing ``seq``, and a message that
arrives twice has the same ``seq`` and counts once.  The trigger semantics
are reproduced set-wise:

* loans overwrite the loan figures on every wide row of their account (the
  last loan wins) or add one stub row for an account the table lacks;
* summary changes are folded in ``seq`` order per account
  (:mod:`creditwh.operators.summary_fold`), because their arithmetic is
  order dependent;
* an exact alternative recomputes the summary of the touched accounts only,
  and a drift report compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditwh.functions.conform import CODE_LIMIT, whole_units
from creditwh.functions.labels import NO_TRANSACTIONS, loan_status_label
from creditwh.operators.marts import account_activity_summary
from creditwh.operators.summary_fold import change_events, fold_summary
from creditwh.operators.summary_stretches import fold_summary_in_stretches
from creditwh.schemas import (
    ACTIVE,
    HAS_LOAN,
    INACTIVE,
    NO_CARD,
    NO_LOAN,
    SUMMARY_COLUMNS,
    UNKNOWN_REGION,
    WIDE_SCHEMA,
)


def distinct_by_seq(feed: DataFrame) -> DataFrame:
    """One row per ``seq``: repeated deliveries are identical copies."""
    return feed.dropDuplicates(["seq"])


def _wide_accounts(wide: DataFrame) -> DataFrame:
    return wide.filter(F.col("account_id").isNotNull()).select("account_id").distinct()


# -- routing and the wide-table upsert ----------------------------------------
def route_new_loans(wide: DataFrame, feed: DataFrame) -> DataFrame:
    """(seq, loan_id, account_id, route): 'update' when the wide table has the
    account or an earlier feed loan named it, else 'insert'."""
    loans = distinct_by_seq(feed).select("seq", "loan_id", "account_id")
    first_seen = (
        loans.filter(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.min("seq").alias("first_seq"))
    )
    known = _wide_accounts(wide).withColumn("in_wide", F.lit(True))
    routed = loans.join(first_seen, "account_id", "left").join(known, "account_id", "left")
    route = (
        F.when(F.col("account_id").isNull(), F.lit("insert"))
        .when(F.col("in_wide") | (F.col("seq") > F.col("first_seq")), F.lit("update"))
        .otherwise(F.lit("insert"))
    )
    return routed.select("seq", "loan_id", "account_id", route.alias("route"))


def _loan_figures(feed: DataFrame) -> DataFrame:
    return feed.select(
        "seq",
        "account_id",
        whole_units("amount", "amount").alias("loan_amount"),
        F.col("duration").alias("loan_duration"),
        loan_status_label("status").alias("loan_status"),
    )


def stub_rows(loans: DataFrame) -> DataFrame:
    """Wide rows for accounts the table lacks: loan figures, no account or
    client details, region 'Unknown', zero figures."""
    values = {
        "account_id": "account_id",
        "loan_amount": "loan_amount",
        "loan_duration": "loan_duration",
        "loan_status": "loan_status",
        "client_region": f"'{UNKNOWN_REGION}'",
        "urban_inhabitants": "0",
        "average_salary": "0",
        "unemployment_rate_1995": "0",
        "unemployment_rate_1996": "0",
        "transaction_total": "0",
        "transaction_type": f"'{NO_TRANSACTIONS}'",
        "credit_card_type": f"'{NO_CARD}'",
        "order_total_amount": "0",
    }
    return loans.selectExpr(
        *[
            f"CAST({values.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in WIDE_SCHEMA.fields
        ]
    )


def loan_totals(feed: DataFrame) -> DataFrame:
    """What the feed's loans come to per account, whatever order they arrive in.

    Every column can be merged with that of other loans, so a stream may keep them
    running.  Loans without an account each form a group of their own (`lone`)."""
    loans = _loan_figures(distinct_by_seq(feed)).withColumn("lone", F.expr("IF(account_id IS NULL, seq, NULL)"))
    lends = F.coalesce(F.col("loan_amount") > 0, F.lit(False))
    return loans.groupBy("account_id", "lone").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(lends).alias("lending"),
        F.min_by(lends.cast("int"), "seq").alias("first_lends"),
        F.max_by(F.struct("loan_amount", "loan_duration", "loan_status"), "seq").alias("latest"),
    )


def upsert_loan_totals(wide: DataFrame, totals: DataFrame) -> DataFrame:
    """The new wide table after loans that come to `loan_totals`."""
    loan_columns = ("loan_amount", "loan_duration", "loan_status")
    latest = totals.filter(F.col("account_id").isNotNull()).select("account_id", "latest")
    updated = wide.join(latest, "account_id", "left").selectExpr(
        *[
            f"CAST(CASE WHEN latest IS NOT NULL THEN latest.{f.name} ELSE {f.name} END AS {f.dataType.simpleString()}) AS {f.name}"
            if f.name in loan_columns
            else f.name
            for f in WIDE_SCHEMA.fields
        ]
    )
    unseen = totals.join(_wide_accounts(wide), "account_id", "left_anti").select("account_id", "latest.*")
    return updated.unionByName(stub_rows(unseen))


def upsert_loans(wide: DataFrame, feed: DataFrame) -> DataFrame:
    """The whole new wide table after applying the feed's loans."""
    return upsert_loan_totals(wide, loan_totals(feed))


# -- summary triggers -----------------------------------------------------------
def inserted_summary_rows(inserts: DataFrame) -> DataFrame:
    """The summary row an insert trigger appends for each inserted wide row."""
    n = F.col("new")
    return inserts.select(
        n.account_id.alias("account_id"),
        n.account_creation_date.alias("account_creation_date"),
        n.account_frequency.alias("account_frequency"),
        n.transaction_total.cast("decimal(38,0)").alias("total_transactions"),
        n.order_total_amount.cast("decimal(36,4)").alias("avg_order_amount"),
        F.when(n.loan_amount > 0, F.lit(HAS_LOAN)).otherwise(F.lit(NO_LOAN)).alias("loan_presence"),
        F.when(n.transaction_total > 0, F.lit("Active")).otherwise(F.lit(INACTIVE)).alias("account_status"),
    )


def _ops(changes: DataFrame, *ops: str) -> DataFrame:
    return distinct_by_seq(changes).filter(F.col("op").isin(*ops))


def summary_on_insert(summary: DataFrame, changes: DataFrame) -> DataFrame:
    """Append one summary row per inserted wide row; existing rows never change."""
    return summary.select(*SUMMARY_COLUMNS).unionByName(inserted_summary_rows(_ops(changes, "I")))


def _keyed_events(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    events = change_events(changes)
    keyed = events.filter(F.col("account_id").isNotNull())
    return keyed, events


def summary_on_insert_keyed(summary: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge each insert into its account's row, appending for unseen accounts;
    an insert without an account always appends."""
    inserts = _ops(changes, "I")
    keyed, _ = _keyed_events(inserts)
    null_rows = inserted_summary_rows(inserts.filter(F.col("new.account_id").isNull()))
    return fold_summary(summary, keyed, keyed_inserts=True, passthrough=null_rows)


def summary_on_update(summary: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each update to every summary row of ``new.account_id``, in order."""
    keyed, _ = _keyed_events(_ops(changes, "U"))
    return fold_summary_in_stretches(summary, keyed)


def summary_on_delete(summary: DataFrame, changes: DataFrame) -> DataFrame:
    """Subtract each delete from every summary row of ``old.account_id``."""
    keyed, _ = _keyed_events(_ops(changes, "D"))
    return fold_summary_in_stretches(summary, keyed)


def apply_change_log(summary: DataFrame, changes: DataFrame) -> DataFrame:
    """Interleaved inserts, updates and deletes applied in ``seq`` order; an
    appended row sees only later changes."""
    ordered = _ops(changes, "I", "U", "D")
    keyed, _ = _keyed_events(ordered)
    null_rows = inserted_summary_rows(
        ordered.filter((F.col("op") == "I") & F.col("new.account_id").isNull())
    )
    return fold_summary_in_stretches(summary, keyed).unionByName(null_rows)


# -- the loan cascade -------------------------------------------------------------
# Each new loan halves an account's average once for each of its wide rows, rounded
# to four places each time.  After 125 halvings every decimal(36,4) rests at 0 or 0.0001.
HALVED_AVERAGE = (
    "aggregate(sequence(1, least(halvings, 125)), avg_order_amount, "
    "(value, _) -> CAST(round(value * 0.5BD, 4) AS DECIMAL(36,4)))"
)


def propagate_loan_totals(
    wide: DataFrame, summary: DataFrame, totals: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(new wide table, new summary) after loans that come to `loan_totals`."""
    per_account = (
        wide.filter(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("wide_rows"),
            F.coalesce(F.max(F.col("transaction_total") > 0), F.lit(False)).alias("any_txn_positive"),
        )
    )
    cascades = totals.drop("latest").join(per_account, "account_id", "left")
    # The first loan of an unseen account adds its only wide row and changes no summary row.
    changes = cascades.filter(F.col("account_id").isNotNull()).selectExpr(
        "account_id",
        "coalesce(loans * wide_rows, loans - 1) AS halvings",
        "IF(wide_rows IS NULL, lending > first_lends, lending > 0) AS lends",
        "coalesce(any_txn_positive, false) AS moves",
    )
    changed = summary.join(changes, "account_id", "left").selectExpr(
        "account_id",
        "account_creation_date",
        "account_frequency",
        "total_transactions",
        f"CASE WHEN halvings > 0 THEN {HALVED_AVERAGE} ELSE avg_order_amount END AS avg_order_amount",
        f"IF(lends, '{HAS_LOAN}', loan_presence) AS loan_presence",
        f"IF(moves, '{ACTIVE}', account_status) AS account_status",
    )
    stubs = cascades.filter("wide_rows IS NULL").selectExpr(
        "account_id",
        "CAST(NULL AS DATE) AS account_creation_date",
        "CAST(NULL AS STRING) AS account_frequency",
        "CAST(0 AS DECIMAL(38,0)) AS total_transactions",
        "CAST(0 AS DECIMAL(36,4)) AS avg_order_amount",
        f"IF(lending > 0, '{HAS_LOAN}', '{NO_LOAN}') AS loan_presence",
        f"'{INACTIVE}' AS account_status",
    )
    return upsert_loan_totals(wide, totals), changed.unionByName(stubs)


def propagate_new_loans(
    wide: DataFrame, summary: DataFrame, feed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of loans to the wide table and, update by update, to the
    summary.  Returns (new wide table, new summary)."""
    return propagate_loan_totals(wide, summary, loan_totals(feed))


def _touched_keys(feed: DataFrame) -> DataFrame:
    return distinct_by_seq(feed).select(F.col("account_id").alias("__touched")).distinct()


def incremental_summary_refresh(wide: DataFrame, summary: DataFrame, feed: DataFrame) -> DataFrame:
    """The summary after the feed, exactly equal to a full refresh over the
    upserted wide table, recomputing only the accounts the feed touched."""
    touched = _touched_keys(feed)
    new_wide = upsert_loans(wide, feed)
    touched_wide = new_wide.join(
        touched, new_wide["account_id"].eqNullSafe(touched["__touched"]), "left_semi"
    )
    kept = summary.join(
        touched, summary["account_id"].eqNullSafe(touched["__touched"]), "left_anti"
    )
    return kept.select(*SUMMARY_COLUMNS).unionByName(account_activity_summary(touched_wide))


def summary_drift_report(maintained: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Per account, how far the trigger-maintained summary differs from the
    refreshed one; only accounts with some difference are kept."""

    def side(df: DataFrame, tag: str) -> DataFrame:
        return (
            df.filter(F.col("account_id").isNotNull())
            .groupBy("account_id")
            .agg(
                F.coalesce(F.sum("total_transactions"), F.lit(0)).cast("decimal(38,0)").alias(f"{tag}_total"),
                F.coalesce(F.sum("avg_order_amount"), F.lit(0)).cast("decimal(38,4)").alias(f"{tag}_avg"),
                F.max("loan_presence").alias(f"{tag}_presence"),
                F.max("account_status").alias(f"{tag}_status"),
                F.lit(True).alias(f"{tag}_seen"),
            )
        )

    joined = side(maintained, "m").join(side(refreshed, "r"), "account_id", "full_outer")
    zero_total = F.lit(0).cast("decimal(38,0)")
    zero_avg = F.lit(0).cast("decimal(38,4)")
    both = F.col("m_seen").isNotNull() & F.col("r_seen").isNotNull()
    report = joined.select(
        "account_id",
        (F.coalesce("m_total", zero_total) - F.coalesce("r_total", zero_total))
        .cast("decimal(38,0)")
        .alias("total_drift"),
        (F.coalesce("m_avg", zero_avg) - F.coalesce("r_avg", zero_avg)).cast("decimal(38,4)").alias("avg_drift"),
        (~both | ~F.col("m_presence").eqNullSafe(F.col("r_presence"))).alias("presence_differs"),
        (~both | ~F.col("m_status").eqNullSafe(F.col("r_status"))).alias("status_differs"),
    )
    return report.filter(
        (F.col("total_drift") != 0)
        | (F.col("avg_drift") != 0)
        | F.col("presence_differs")
        | F.col("status_differs")
    )


# -- feed validation ---------------------------------------------------------------
FEED_PROBLEMS = ("duplicate_loan_id", "unknown_account", "missing_status", "long_status")


def feed_problems(feed: DataFrame, loans: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every distinct feed message with ``problems``, the names of the checks
    it fails, in a fixed order (empty when it passes)."""
    messages = distinct_by_seq(feed)
    first_in_feed = messages.groupBy("loan_id").agg(F.min("seq").alias("__first_seq"))
    loaded_ids = loans.select("loan_id").distinct().withColumn("__loaded", F.lit(True))
    known = accounts.select("account_id").distinct().withColumn("__known", F.lit(True))
    checked = (
        messages.join(first_in_feed, "loan_id", "left")
        .join(loaded_ids, "loan_id", "left")
        .join(known, "account_id", "left")
    )
    flags = {
        "duplicate_loan_id": F.col("__loaded").isNotNull() | (F.col("seq") > F.col("__first_seq")),
        "unknown_account": F.col("account_id").isNotNull() & F.col("__known").isNull(),
        "missing_status": F.col("status").isNull(),
        "long_status": F.coalesce(F.char_length("status") > CODE_LIMIT, F.lit(False)),
    }
    problems = F.filter(
        F.array(*[F.when(flags[name], F.lit(name)) for name in FEED_PROBLEMS]),
        lambda p: p.isNotNull(),
    )
    return checked.select(*feed.columns, problems.alias("problems"))


def validate_loan_feed(feed: DataFrame, loans: DataFrame, accounts: DataFrame) -> DataFrame:
    """(seq, loan_id, problems) for each distinct feed message that fails a check."""
    return (
        feed_problems(feed, loans, accounts)
        .filter(F.size("problems") > 0)
        .select("seq", "loan_id", "problems")
    )


def feed_quarantine_report(checked: DataFrame) -> DataFrame:
    """Per problem name: how many messages of `feed_problems` have it and how many
    distinct accounts they name; zeros for a problem that none has."""
    found = checked.select(F.explode("problems").alias("problem"), "account_id", F.lit(1).alias("n"))
    names = checked.sparkSession.createDataFrame(
        [(name, None, 0) for name in FEED_PROBLEMS], "problem string, account_id bigint, n int"
    )
    return found.unionByName(names).groupBy("problem").agg(
        F.sum("n").alias("n_loans"), F.count_distinct("account_id").alias("n_accounts")
    )
