"""Ordered, per-account maintenance of the activity summary.

The summary's incremental rules are order dependent and round at every
step (``avg = (avg - old + new) / 2`` kept to four places), so a batch of
changes cannot be collapsed into a closed form.  The fold therefore walks
each account's events in ``seq`` order:

* Spark hash-partitions the events by account and sorts each partition by
  (account, seq) -- a shuffle plus an external sort, which spills rather
  than holding an account's events in memory;
* ``mapInPandas`` streams the sorted Arrow batches and carries only the
  current account's live summary rows from batch to batch, so even an
  account with a third of all changes is processed without collecting it;
* arithmetic is on exact integers (averages in units of 1e-4), so rounding
  half away from zero is exact and totals never lose digits.

Only accounts that the batch touches are shuffled; every other summary row
passes straight through.  Event kinds:

``S``  an existing summary row (sorted before every change)
``I``  a wide-table insert (``new`` image)
``U``  a wide-table update (``old`` and ``new`` images)
``D``  a wide-table delete (``old`` image)
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Context, Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditwh.schemas import ACTIVE, HAS_LOAN, INACTIVE, NO_LOAN, SUMMARY_COLUMNS

SCALE = 10_000  # averages are kept in units of 1e-4
FIRST_SEQ = -(2**63)
WIDE = Context(prec=60)  # Python's default of 28 digits would round large averages

EVENT_COLUMNS = (
    "account_id bigint, seq bigint, kind string, "
    "row_date date, row_freq string, total decimal(38,0), avg decimal(36,4), "
    "presence string, status string, "
    "new_date date, new_freq string, new_txn decimal(32,0), old_txn decimal(32,0), "
    "new_ord decimal(32,0), old_ord decimal(32,0), new_loan decimal(10,0)"
)
SUMMARY_DDL = (
    "account_id bigint, account_creation_date date, account_frequency string, "
    "total_transactions decimal(38,0), avg_order_amount decimal(36,4), "
    "loan_presence string, account_status string"
)


# -- exact step arithmetic ----------------------------------------------------
def whole(v) -> int | None:
    if v is None or (isinstance(v, float) and v != v) or v is pd.NA:
        return None
    return int(v)


def units(v) -> int | None:
    if v is None or (isinstance(v, float) and v != v) or v is pd.NA:
        return None
    return int(WIDE.scaleb(Decimal(v), 4))


def half_away(twice: int) -> int:
    """``twice / 2`` rounded half away from zero (exact on integers)."""
    if twice % 2 == 0:
        return twice // 2
    return (twice + 1) // 2 if twice > 0 else (twice - 1) // 2


def positive(v: int | None) -> bool:
    return v is not None and v > 0


def difference(new: int | None, old: int | None) -> int | None:
    return None if new is None or old is None else new - old


class AccountFold:
    """Live summary rows of one account and the rules that change them.

    A change touches every row that the account has at that time.  So it is noted
    once, with its time, and not in each row: totals share one running shift, rows
    of equal average form one group (halving soon makes them equal), and a label
    set for all rows beats those of older rows.  A change then costs about the
    same however many rows there are.
    """

    def __init__(self, keyed_inserts: bool):
        self.keyed_inserts = keyed_inserts
        self.time = 0
        self.rows: list[tuple] = []  # (time, date, freq, era, total less shift, presence, status)
        self.era = 0  # a NULL in a change ends an era: the totals of its rows stay NULL
        self.shift = 0
        self.totals: set[int] = set()  # of this era, less shift
        self.zeroed: dict[tuple, int] = {}  # (era, total less shift) -> when it last fell to zero
        self.averages: dict[int, list[int]] = {}  # average less its shift -> numbers of rows
        self.average_shift = 0
        self.lent = self.active = 0  # when all rows last became 'Has Loan', 'Active'

    def _append(self, date, freq, total: int | None, average: int | None, presence, status) -> None:
        if average is not None:
            self.averages.setdefault(average - self.average_shift, []).append(len(self.rows))
        if total is not None:
            total -= self.shift
            self.totals.add(total)
        self.rows.append((self.time, date, freq, self.era, total, presence, status))

    def _add_to_totals(self, change: int | None) -> None:
        if change is None:
            self.era, self.shift, self.totals = self.era + 1, 0, set()
        else:
            self.shift += change

    def _halve_averages(self, change: int | None) -> None:
        """Every average becomes (average + change) / 2."""
        halved: dict[int, list[int]] = {}
        for value, members in self.averages.items() if change is not None else ():
            value = half_away(value + self.average_shift + change * SCALE)
            others = halved.get(value, [])
            if len(others) > len(members):
                members, others = others, members
            members.extend(others)
            halved[value] = members
        self.averages, self.average_shift = halved, 0

    def _label(self, loan: int | None, total: int | None) -> None:
        if positive(loan):
            self.lent = self.time
        if positive(total):
            self.active = self.time

    def existing(self, ev) -> None:
        self._append(ev.row_date, ev.row_freq, whole(ev.total), units(ev.avg), ev.presence, ev.status)

    def insert(self, ev) -> None:
        txn, ord_, loan = whole(ev.new_txn), whole(ev.new_ord), whole(ev.new_loan)
        if self.keyed_inserts and self.rows:
            self._add_to_totals(txn)
            self._halve_averages(ord_)
            self._label(loan, txn)
            return
        self._append(
            ev.new_date,
            ev.new_freq,
            txn,
            None if ord_ is None else ord_ * SCALE,
            HAS_LOAN if positive(loan) else NO_LOAN,
            ACTIVE if positive(txn) else INACTIVE,
        )

    def update(self, ev) -> None:
        self._add_to_totals(difference(whole(ev.new_txn), whole(ev.old_txn)))
        self._halve_averages(difference(whole(ev.new_ord), whole(ev.old_ord)))
        self._label(whole(ev.new_loan), whole(ev.new_txn))

    def delete(self, ev) -> None:
        old_txn, old_ord = whole(ev.old_txn), whole(ev.old_ord)
        self._add_to_totals(None if old_txn is None else -old_txn)
        if -self.shift in self.totals:
            self.zeroed[self.era, -self.shift] = self.time
        if old_ord is None:
            self.averages = {}
        else:
            # (2 * avg - ord) / 2 is exact: ord is whole, so ord * SCALE is even.
            self.average_shift -= old_ord * SCALE // 2

    def apply(self, ev) -> None:
        self.time += 1
        {"S": self.existing, "I": self.insert, "U": self.update, "D": self.delete}[ev.kind](ev)

    def output(self, account_id: int) -> list[tuple]:
        averages = {
            row: WIDE.scaleb(Decimal(value + self.average_shift), -4)
            for value, members in self.averages.items()
            for row in members
        }
        out = []
        for number, (time, date, freq, era, total, presence, status) in enumerate(self.rows):
            zeroed = self.zeroed.get((era, total), 0)
            if max(self.lent, zeroed) > time:
                presence = HAS_LOAN if self.lent > zeroed else NO_LOAN
            if max(self.active, zeroed) > time:
                status = ACTIVE if self.active > zeroed else INACTIVE
            total = None if total is None or era != self.era else Decimal(total + self.shift)
            out.append((account_id, date, freq, total, averages.get(number), presence, status))
        return out


def fold_sorted_events(batches: Iterator[pd.DataFrame], keyed_inserts: bool) -> Iterator[pd.DataFrame]:
    """Fold events that arrive sorted by (account_id, seq), batch by batch."""
    current, fold, out = None, None, []
    for batch in batches:
        for ev in batch.itertuples(index=False):
            account = int(ev.account_id)
            if account != current:
                if fold is not None:
                    out.extend(fold.output(current))
                current, fold = account, AccountFold(keyed_inserts)
            fold.apply(ev)
        if out:
            yield pd.DataFrame(out, columns=list(SUMMARY_COLUMNS))
            out = []
    if fold is not None:
        out.extend(fold.output(current))
    if out:
        yield pd.DataFrame(out, columns=list(SUMMARY_COLUMNS))


def _event_frame(df: DataFrame, kind_sql: str, columns: dict[str, str]) -> DataFrame:
    """Project ``df`` to the event layout; ``columns`` maps event columns to
    SQL over ``df`` and every other column is NULL."""
    exprs = []
    for spec in EVENT_COLUMNS.split(", "):
        name, type_name = spec.split()
        value = kind_sql if name == "kind" else columns.get(name, "NULL")
        exprs.append(f"CAST({value} AS {type_name}) AS {name}")
    return df.selectExpr(*exprs)


def summary_events(summary: DataFrame) -> DataFrame:
    return _event_frame(
        summary,
        "'S'",
        {
            "account_id": "account_id",
            "seq": str(FIRST_SEQ),
            "row_date": "account_creation_date",
            "row_freq": "account_frequency",
            "total": "total_transactions",
            "avg": "avg_order_amount",
            "presence": "loan_presence",
            "status": "account_status",
        },
    )


def change_events(changes: DataFrame) -> DataFrame:
    """Events for wide-table changes: inserts and updates key on the new
    image's account, deletes on the old image's."""
    return _event_frame(
        changes,
        "op",
        {
            "account_id": "CASE WHEN op = 'D' THEN old.account_id ELSE new.account_id END",
            "seq": "seq",
            "new_date": "new.account_creation_date",
            "new_freq": "new.account_frequency",
            "new_txn": "new.transaction_total",
            "old_txn": "old.transaction_total",
            "new_ord": "new.order_total_amount",
            "old_ord": "old.order_total_amount",
            "new_loan": "new.loan_amount",
        },
    )


def fold_summary(
    summary: DataFrame,
    events: DataFrame,
    keyed_inserts: bool = False,
    passthrough: DataFrame | None = None,
) -> DataFrame:
    """Apply ``events`` (non-NULL accounts) to the summary rows of the
    accounts they touch; other summary rows pass through unchanged."""
    touched = events.select("account_id").distinct()
    affected = summary.join(touched, "account_id", "left_semi")
    untouched = summary.join(touched, "account_id", "left_anti")
    ordered = (
        summary_events(affected)
        .unionByName(events)
        .repartition("account_id")
        .sortWithinPartitions("account_id", "seq")
    )
    folded = ordered.mapInPandas(
        lambda it: fold_sorted_events(it, keyed_inserts), SUMMARY_DDL
    )
    out = untouched.select(*SUMMARY_COLUMNS).unionByName(folded)
    if passthrough is not None:
        out = out.unionByName(passthrough.select(*SUMMARY_COLUMNS))
    return out
