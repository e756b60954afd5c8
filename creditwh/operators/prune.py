"""Orphan pruning with the warehouse's NULL-preserving rule.

A staged row is pruned when a non-NULL reference names no row of its parent.
A NULL reference is kept, unless the parent is empty, in which case every
row goes (``NULL NOT IN (empty set)`` is true).

Each check is a single equi-join against the parent's key set.  The key set
is built in one pass over the parent: every parent row contributes its key
and a NULL, and ``distinct`` collapses them, so the set holds exactly one
NULL key when the parent has any row and none when it is empty.  Keys are
compared null-safely, spelled out as the pair (``coalesce(key, 0)``,
``key IS NULL``): a NULL reference then matches exactly when the parent is
non-empty -- no extra scan, subquery or cross join.  The aggregate that makes
the key set distinct is keyed on that same pair, so its output is already
partitioned the way the join needs and the parent side is shuffled once.

The cascade runs parents first, so a child is checked against its
already-pruned parent: districts -> accounts -> dispositions -> cards, and
accounts -> loans and payment orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


KEY_VALUE = "__parent_key_value"
KEY_IS_NULL = "__parent_key_is_null"


def parent_key_set(parent: DataFrame, pk: str) -> DataFrame:
    """Distinct parent keys plus one NULL key when the parent has any row, as
    (key value, key is NULL) pairs.

    Build it once per parent and pass the same DataFrame to every child
    check, so Spark computes it once and reuses the exchange.
    """
    return (
        parent.selectExpr(f"explode(array(`{pk}`, NULL)) AS __k")
        .selectExpr(f"coalesce(__k, 0) AS {KEY_VALUE}", f"__k IS NULL AS {KEY_IS_NULL}")
        .distinct()
    )


def _matches(child: DataFrame, fk: str, keys: DataFrame) -> F.Column:
    ref = child[fk]
    return (F.coalesce(ref, F.lit(0)) == keys[KEY_VALUE]) & (ref.isNull() == keys[KEY_IS_NULL])


def keep_referenced(child: DataFrame, fk: str, keys: DataFrame) -> DataFrame:
    """Left-semi join of ``child.fk`` against a parent key set (null-safe)."""
    return child.join(keys, _matches(child, fk, keys), "left_semi")


def reference_ok(child: DataFrame, fk: str, parent: DataFrame, pk: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: does the row's ``fk`` survive the check against
    ``parent.pk``?"""
    keys = parent_key_set(parent, pk).withColumn(flag, F.lit(True))
    joined = child.join(keys, _matches(child, fk, keys), "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).drop(KEY_VALUE, KEY_IS_NULL)


def prune_orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Keep rows whose ``fk`` is NULL (parent not empty) or names a parent row."""
    return keep_referenced(child, fk, parent_key_set(parent, pk))


def prune_orphan_accounts(accounts: DataFrame, districts: DataFrame) -> DataFrame:
    return prune_orphans(accounts, "district_id", districts, "a1")


def prune_dispositions(dispositions: DataFrame, persons: DataFrame, accounts: DataFrame) -> DataFrame:
    """Drop a disposition when either its client or its (kept) account is missing."""
    by_client = prune_orphans(dispositions, "client_id", persons, "client_id")
    return prune_orphans(by_client, "account_id", accounts, "account_id")


def prune_orphan_loans(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    return prune_orphans(loans, "account_id", accounts, "account_id")


def prune_orphan_orders(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    return prune_orphans(orders, "account_id", accounts, "account_id")


def prune_orphan_cards(cards: DataFrame, dispositions: DataFrame) -> DataFrame:
    return prune_orphans(cards, "disp_id", dispositions, "disp_id")


def prune_for_wide_table(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The pruning the wide table needs, and no more.

    The wide table reaches loans, payment orders and cards only through
    equi-joins from kept accounts and dispositions, so an orphan among them
    can never reach a row, and pruning them first would change nothing.  The
    client check on dispositions is applied by the person lookup itself
    (:func:`creditwh.operators.analytics.holder_rows`).  Only the district
    check on accounts remains.  The rows equal those built from
    :func:`prune_tables`; four pruning shuffles are saved.
    """
    out = dict(tables)
    out["accounts"] = keep_referenced(
        tables["accounts"], "district_id", parent_key_set(tables["districts"], "a1")
    )
    return out


def prune_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Run the whole cascade; persons and postings are checked, not pruned.

    Each parent's key set is built once and shared by all its children.
    """
    out = dict(tables)
    out["accounts"] = keep_referenced(
        tables["accounts"], "district_id", parent_key_set(tables["districts"], "a1")
    )
    account_keys = parent_key_set(out["accounts"], "account_id")
    by_client = keep_referenced(
        tables["dispositions"], "client_id", parent_key_set(tables["persons"], "client_id")
    )
    out["dispositions"] = keep_referenced(by_client, "account_id", account_keys)
    out["loans"] = keep_referenced(tables["loans"], "account_id", account_keys)
    out["payment_orders"] = keep_referenced(tables["payment_orders"], "account_id", account_keys)
    out["cards"] = keep_referenced(
        tables["cards"], "disp_id", parent_key_set(out["dispositions"], "disp_id")
    )
    return out


# (table, [(reference column, parent table, parent key)]) in load order; the
# parents are the already-pruned tables of the cascade.
PRUNE_CHECKS = (
    ("accounts", (("district_id", "districts", "a1"),)),
    ("dispositions", (("client_id", "persons", "client_id"), ("account_id", "accounts", "account_id"))),
    ("loans", (("account_id", "accounts", "account_id"),)),
    ("payment_orders", (("account_id", "accounts", "account_id"),)),
    ("cards", (("disp_id", "dispositions", "disp_id"),)),
)


def quarantined_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per pruned table: the removed rows with all their original columns plus
    ``missing_reference``, the first column (in table order) that failed."""
    kept = prune_tables(tables)
    out = {}
    for name, checks in PRUNE_CHECKS:
        flagged = tables[name]
        flags = []
        for fk, parent, pk in checks:
            flag = f"__ok_{fk}"
            flagged = reference_ok(flagged, fk, kept[parent], pk, flag)
            flags.append((fk, flag))
        missing = None
        for fk, flag in flags:
            missing = (F.when if missing is None else missing.when)(~F.col(flag), F.lit(fk))
        removed = flagged.withColumn("missing_reference", missing).filter(
            F.col("missing_reference").isNotNull()
        )
        out[name] = removed.drop(*[flag for _, flag in flags])
    return out


def pruned_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per pruned row: table_name, row_key (first column), missing_reference."""
    parts = [
        rows.select(
            F.lit(name).alias("table_name"),
            F.col(tables[name].columns[0]).cast("bigint").alias("row_key"),
            "missing_reference",
        )
        for name, rows in quarantined_rows(tables).items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB, over the raw extracts as views): the NOT IN rule as
# written, which keeps NULL references unless the parent is empty.
KEPT_ACCOUNTS_SQL = """
SELECT * FROM accounts
WHERE NOT coalesce(district_id NOT IN (SELECT a1 FROM districts), false)
  AND (district_id IS NOT NULL OR EXISTS (SELECT 1 FROM districts))
"""
