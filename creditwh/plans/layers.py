"""The warehouse's layers as lazy DataFrame plans.

``cleansed`` applies the cleansing jobs to raw extracts; ``loaded`` conforms
types and prunes orphans, which is what the load writes.  Analytical jobs
compose on top of ``loaded`` and Spark plans the whole chain at once, so
column pruning and filter pushdown reach the Parquet scans.  The load-time
guards that need their own pass (duplicate keys, orphans that fail the
load) run in :mod:`creditwh.plans.load`; guards that are per-value checks
(impossible dates, overflow, over-long text) are part of these plans and
fail any job that touches an offending value.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame

from creditwh.operators.cleanse import cleanse_tables
from creditwh.operators.conform import conform_tables
from creditwh.operators.prune import (
    keep_referenced,
    parent_key_set,
    prune_for_wide_table,
    prune_tables,
)


def cleansed(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Cleansed extracts: decoded dates and genders, typed district markers."""
    return cleanse_tables(raw)


def conformed(cleansed_tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Staged tables with the declared types, before pruning."""
    return conform_tables(cleansed_tables)


class LoadedTables(Mapping):
    """The operational tables as the load leaves them -- cleansed, conformed
    and pruned in cascade -- built table by table when first used.

    A job that reads two tables pays for the plans of those two and their
    parents only.  Each parent's key set is built once and shared, so every
    child check in one query reuses the same exchange.
    """

    def __init__(self, raw: dict[str, DataFrame]):
        self._raw = raw
        self._tables: dict[str, DataFrame] = {}
        self._keys: dict[str, DataFrame] = {}

    def _conformed(self, name: str) -> DataFrame:
        return conform_tables(cleanse_tables({name: self._raw[name]}))[name]

    def _key_set(self, parent: str, pk: str) -> DataFrame:
        if parent not in self._keys:
            self._keys[parent] = parent_key_set(self[parent], pk)
        return self._keys[parent]

    def _build(self, name: str) -> DataFrame:
        staged = self._conformed(name)
        if name == "accounts":
            return keep_referenced(staged, "district_id", self._key_set("districts", "a1"))
        if name == "dispositions":
            by_client = keep_referenced(staged, "client_id", self._key_set("persons", "client_id"))
            return keep_referenced(by_client, "account_id", self._key_set("accounts", "account_id"))
        if name in ("loans", "payment_orders"):
            return keep_referenced(staged, "account_id", self._key_set("accounts", "account_id"))
        if name == "cards":
            return keep_referenced(staged, "disp_id", self._key_set("dispositions", "disp_id"))
        return staged

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if name not in self._raw:
                raise KeyError(name)
            self._tables[name] = self._build(name)
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._raw)

    def __len__(self) -> int:
        return len(self._raw)


def loaded(raw: dict[str, DataFrame]) -> Mapping[str, DataFrame]:
    """The operational tables as the load leaves them: cleansed, conformed, pruned."""
    return LoadedTables(raw)


def wide_table_inputs(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Inputs for the wide table: conformed tables with only the pruning the
    wide table's joins do not already imply (see ``prune_for_wide_table``)."""
    return prune_for_wide_table(conformed(cleansed(raw)))


# Reference SQL (DuckDB, over the raw extracts as views): the loaded layer as
# the load's statements state it -- markers to NULL, money rounded half away
# from zero, dates decoded, and orphans deleted with NOT IN, whose NULL rules
# keep NULL references unless the parent is empty.
LOADED_TABLES_SQL = """
ld_districts AS (
    SELECT a1, a2, a3,
           CAST(a10 AS DECIMAL(10,0)) AS a10, a11,
           CAST(CAST(nullif(nullif(a12, '?'), '') AS DOUBLE) AS DECIMAL(10,0)) AS a12,
           CAST(a13 AS DECIMAL(10,0)) AS a13
    FROM districts
),
ld_accounts AS (
    SELECT * FROM accounts
    WHERE NOT coalesce(district_id NOT IN (SELECT a1 FROM districts), false)
),
ld_persons AS (
    SELECT client_id, district_id,
           CASE WHEN birth_number IS NULL THEN NULL
                WHEN CAST(substr(lpad(birth_number, 6, '0'), 3, 2) AS INTEGER) > 50 THEN 'Female'
                ELSE 'Male' END AS gender,
           make_date(1900 + CAST(substr(lpad(birth_number, 6, '0'), 1, 2) AS INTEGER),
                     CAST(substr(lpad(birth_number, 6, '0'), 3, 2) AS INTEGER) % 50,
                     CAST(substr(lpad(birth_number, 6, '0'), 5, 2) AS INTEGER)) AS birth_date
    FROM persons
),
ld_dispositions AS (
    SELECT * FROM dispositions
    WHERE NOT coalesce(client_id NOT IN (SELECT client_id FROM persons)
                       OR account_id NOT IN (SELECT account_id FROM ld_accounts), false)
),
ld_loans AS (
    SELECT loan_id, account_id, CAST(amount AS DECIMAL(10,0)) AS amount, duration, status FROM loans
    WHERE NOT coalesce(account_id NOT IN (SELECT account_id FROM ld_accounts), false)
),
ld_orders AS (
    SELECT order_id, account_id, CAST(amount AS DECIMAL(10,0)) AS amount FROM payment_orders
    WHERE NOT coalesce(account_id NOT IN (SELECT account_id FROM ld_accounts), false)
),
ld_postings AS (
    SELECT trans_id, account_id, type, CAST(amount AS DECIMAL(10,0)) AS amount FROM postings
),
ld_cards AS (
    SELECT card_id, disp_id, type FROM cards
    WHERE NOT coalesce(disp_id NOT IN (SELECT disp_id FROM ld_dispositions), false)
)
"""
