"""The ordered upkeep of the activity summary, in parallel also for one busy account.

A change alters every summary row that its account has at that time.  So a stretch of
the log is a function from a row before it to the row after it, and functions of
neighbouring stretches combine into one:

1. each (account, stretch) is folded by a task of its own, which yields that function
   and the rows inserted in the stretch as they are at its end;
2. per account, the few functions are combined from the last stretch backwards, which
   gives what is still to come after each stretch;
3. every row, old or inserted, goes once through the function of all later stretches.

Totals only add up.  Averages are halved and rounded at every step, which has no closed
form, but each step keeps the order of values and halves their distance: after `HALVINGS`
steps all possible averages have met in at most three neighbouring values.  A long
stretch therefore needs its first steps and what became of those few values.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditwh.operators.summary_fold import (
    SCALE,
    SUMMARY_DDL,
    WIDE,
    AccountFold,
    difference,
    half_away,
    positive,
    units,
    whole,
)
from creditwh.schemas import ACTIVE, HAS_LOAN, INACTIVE, NO_LOAN, SUMMARY_COLUMNS
from creditwh.sources.warehouse import stored

#: Changes of the whole log in a stretch, as a power of two: no (account, stretch) has more.
STRETCH_BITS = 18
#: Beyond any average, in units of 1e-4; and the halvings after which all averages have met.
FARTHEST, HALVINGS = 10**40, 140
BEFORE_ALL = -(2**62)


class Averages:
    """What a stretch makes of an average: `steps` halvings, each after adding a number;
    then, if there were more, the final value for each value still possible; then `shift`."""

    def __init__(self, steps=(), met=None, shift: int = 0, lost: bool = False):
        self.steps, self.met, self.shift, self.lost = list(steps), met, shift, lost

    def halve(self, change: int) -> None:
        """Every average becomes (average + change) / 2, rounded."""
        change, self.shift = change + self.shift, 0
        if self.met is not None:
            self.met = {value: half_away(now + change) for value, now in self.met.items()}
            return
        self.steps.append(change)
        if len(self.steps) == HALVINGS:
            lowest, highest = self._stepped(-FARTHEST), self._stepped(FARTHEST)
            self.met = {value: value for value in range(lowest, highest + 1)}

    def _stepped(self, value: int) -> int:
        for change in self.steps:
            value = half_away(value + change)
        return value

    def of(self, value: int | None) -> int | None:
        if value is None or self.lost:
            return None
        value = self._stepped(value)
        return (value if self.met is None else self.met[value]) + self.shift

    def then(self, later: "Averages") -> "Averages":
        if self.lost or later.lost:
            return Averages(lost=True)
        both = Averages(self.steps, self.met, self.shift)
        if both.met is None:
            taken = min(len(later.steps), HALVINGS - len(both.steps))
            for change in later.steps[:taken]:
                both.halve(change)
            if both.met is None:
                both.shift += later.shift
                return both
            later = Averages(later.steps[taken:], later.met, later.shift)
        both.met, both.shift = {value: later.of(now + both.shift) for value, now in both.met.items()}, 0
        return both


class Label:
    """What a stretch makes of a label: `value` for all rows (None: as before), but the
    opposite for rows that came in with one of the totals `zeroed`."""

    def __init__(self, value: str | None = None, zeroed=()):
        self.value, self.zeroed = value, set(zeroed)

    def then(self, later: "Label", shift: int | None) -> "Label":
        zeroed = set() if shift is None else {total - shift for total in later.zeroed}
        return Label(later.value or self.value, zeroed if later.value else zeroed | self.zeroed)

    def of(self, before: str | None, total: int | None, opposite: str) -> str | None:
        return opposite if total in self.zeroed else self.value or before


class Changes:
    """The function of a stretch; `total` is what it adds to totals, None if they get lost."""

    def __init__(self, total: int | None = 0, averages=None, presence=None, status=None):
        self.total, self.averages = total, averages or Averages()
        self.presence, self.status = presence or Label(), status or Label()

    def apply(self, ev) -> None:
        """Take up an update or a delete."""
        deleted = ev.kind == "D"
        change = difference(0 if deleted else whole(ev.new_txn), whole(ev.old_txn))
        self.total = None if self.total is None or change is None else self.total + change
        if deleted and self.total is not None:
            self.presence.zeroed.add(-self.total)
            self.status.zeroed.add(-self.total)
        order = whole(ev.old_ord) if deleted else difference(whole(ev.new_ord), whole(ev.old_ord))
        if order is None:
            self.averages = Averages(lost=True)
        elif deleted:
            self.averages.shift -= order * SCALE // 2  # exact: SCALE is even
        elif not self.averages.lost:
            self.averages.halve(order * SCALE)
        if not deleted and positive(whole(ev.new_loan)):
            self.presence = Label(HAS_LOAN)
        if not deleted and positive(whole(ev.new_txn)):
            self.status = Label(ACTIVE)

    def then(self, later: "Changes") -> "Changes":
        return Changes(
            None if self.total is None or later.total is None else self.total + later.total,
            self.averages.then(later.averages),
            self.presence.then(later.presence, self.total),
            self.status.then(later.status, self.total),
        )

    def of(self, total: int | None, average: int | None, presence, status) -> tuple:
        return (
            None if total is None or self.total is None else total + self.total,
            self.averages.of(average),
            self.presence.of(presence, total, NO_LOAN),
            self.status.of(status, total, INACTIVE),
        )

    def dump(self) -> str:
        a = self.averages
        met = None if a.met is None else list(a.met.items())
        labels = [[label.value, sorted(label.zeroed)] for label in (self.presence, self.status)]
        return json.dumps([self.total, [a.steps, met, a.shift, a.lost], *labels])

    @staticmethod
    def load(text: str) -> "Changes":
        total, (steps, met, shift, lost), presence, status = json.loads(text)
        averages = Averages(steps, None if met is None else dict(met), shift, lost)
        return Changes(total, averages, Label(*presence), Label(*status))


FOLDED = (*SUMMARY_COLUMNS, "stretch", "changes")
FOLDED_DDL = f"{SUMMARY_DDL}, stretch bigint, changes string"


def _fold_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Events sorted by (account_id, seq) to the rows inserted in each stretch, and its function."""

    def finished() -> list[tuple]:
        account, stretch = key
        rows = [(*row, stretch, None) for row in inserted.output(account)]
        return [*rows, (account, *[None] * (len(SUMMARY_COLUMNS) - 1), stretch, changes.dump())]

    key, done = None, []
    for batch in batches:
        for ev in batch.itertuples(index=False):
            if key != (ev.account_id, ev.stretch):
                if key is not None:
                    done.extend(finished())
                key, inserted, changes = (ev.account_id, ev.stretch), AccountFold(keyed_inserts=False), Changes()
            inserted.apply(ev)
            if ev.kind != "I":
                changes.apply(ev)
        if done:
            yield pd.DataFrame(done, columns=list(FOLDED))
            done = []
    if key is not None:
        yield pd.DataFrame(finished(), columns=list(FOLDED))


def _combine_later(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Functions sorted by account and falling stretch to those of all later stretches."""
    current, later = None, Changes()
    for batch in batches:
        out = []
        for account, stretch, changes in zip(batch["account_id"], batch["stretch"], batch["changes"]):
            if account != current:
                if current is not None:
                    out.append((current, BEFORE_ALL, later.dump()))
                current, later = account, Changes()
            out.append((account, stretch, later.dump()))
            later = Changes.load(changes).then(later)
        yield pd.DataFrame(out, columns=["account_id", "stretch", "changes"])
    if current is not None:
        yield pd.DataFrame([(current, BEFORE_ALL, later.dump())], columns=["account_id", "stretch", "changes"])


def _finish_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted behind the function of what comes after their stretch, each put through it."""
    later = Changes()
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            if row.changes is not None:
                later = Changes.load(row.changes)
                continue
            total, average, presence, status = later.of(
                whole(row.total_transactions), units(row.avg_order_amount), row.loan_presence, row.account_status
            )
            total = None if total is None else Decimal(total)
            average = None if average is None else WIDE.scaleb(Decimal(average), -4)
            out.append((row.account_id, row.account_creation_date, row.account_frequency, total, average, presence, status))
        yield pd.DataFrame(out, columns=list(SUMMARY_COLUMNS))


def fold_summary_in_stretches(summary: DataFrame, events: DataFrame, bits: int = STRETCH_BITS) -> DataFrame:
    """The summary after `events` (of non-NULL accounts) in order of seq.

    Equal to the row by row walk of :mod:`creditwh.operators.summary_fold` with plain
    inserts.  Rows of accounts without events pass through unchanged."""
    touched = events.select("account_id").distinct()
    ordered = (
        events.withColumn("stretch", F.shiftright("seq", bits))
        .repartition("account_id", "stretch")
        .sortWithinPartitions("account_id", "seq")
    )
    folded = stored(ordered.mapInPandas(_fold_stretches, FOLDED_DDL))
    later = (
        folded.filter("changes IS NOT NULL")
        .select("account_id", "stretch", "changes")
        .repartition("account_id")
        .sortWithinPartitions("account_id", F.desc("stretch"))
        .mapInPandas(_combine_later, "account_id bigint, stretch bigint, changes string")
    )
    rows = (
        summary.join(touched, "account_id", "left_semi")
        .withColumn("stretch", F.lit(BEFORE_ALL))
        .unionByName(folded.filter("changes IS NULL").drop("changes"))
    )
    finished = (
        rows.unionByName(later, allowMissingColumns=True)
        .repartition("account_id", "stretch")
        .sortWithinPartitions("account_id", "stretch", F.expr("changes IS NULL"))
        .mapInPandas(_finish_rows, SUMMARY_DDL)
    )
    untouched = summary.join(touched, "account_id", "left_anti")
    return untouched.select(*SUMMARY_COLUMNS).unionByName(finished)
