"""Change logs against a row-by-row walk, and the analyses of payments over time."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest

from creditwh.operators import cleanse, maintenance
from creditwh.operators.summary_fold import EVENT_COLUMNS, SCALE, SUMMARY_DDL, AccountFold, half_away
from creditwh.operators.summary_stretches import Changes, fold_summary_in_stretches
from creditwh.plans import build, jobs
from creditwh.plans.layers import loaded
from creditwh.schemas import LOAN_FEED_SCHEMA
from creditwh.sources.extracts import read_extract
from creditwh.sources.warehouse import Warehouse


def walk(changes, keyed, rows=()):
    """Every change applied to every row in turn."""
    rows = [list(row) for row in rows]
    for c in changes:
        if c.kind == "I" and not (keyed and rows):
            lent = "Has Loan" if (c.new_loan or 0) > 0 else "No Loan"
            active = "Active" if (c.new_txn or 0) > 0 else "Inactive"
            rows.append([c.new_txn, None if c.new_ord is None else c.new_ord * SCALE, lent, active])
            continue
        for row in rows:
            old_txn, old_ord = (0, 0) if c.kind == "I" else (c.old_txn, c.old_ord)
            new_txn, new_ord = (0, 0) if c.kind == "D" else (c.new_txn, c.new_ord)
            row[0] = None if None in (row[0], new_txn, old_txn) else row[0] + new_txn - old_txn
            if None in (row[1], new_ord, old_ord):
                row[1] = None
            elif c.kind == "D":
                row[1] -= old_ord * SCALE // 2
            else:
                row[1] = half_away(row[1] + (new_ord - old_ord) * SCALE)
            if c.kind == "D":
                row[2:] = ["No Loan", "Inactive"] if row[0] == 0 else row[2:]
            else:
                row[2] = "Has Loan" if (c.new_loan or 0) > 0 else row[2]
                row[3] = "Active" if (new_txn or 0) > 0 else row[3]
    return [tuple(row) for row in rows]


@pytest.mark.parametrize("keyed", [False, True])
def test_changes_act_on_every_earlier_row(keyed):
    rng = random.Random(3)
    for _ in range(400):
        fold, changes = AccountFold(keyed), []
        for _ in range(rng.randint(1, 25)):
            figures = {
                name: None if rng.random() < 0.02 else rng.randint(-2, 3)
                for name in ("new_txn", "old_txn", "new_ord", "old_ord", "new_loan")
            }
            changes.append(SimpleNamespace(kind=rng.choice("IIUD"), new_date=None, new_freq=None, **figures))
            fold.apply(changes[-1])
        found = [(row[3], None if row[4] is None else row[4] * SCALE, *row[5:]) for row in fold.output(1)]
        assert found == walk(changes, keyed)


def plain(row):
    return [str(int(v)) if isinstance(v, (int, Decimal)) else str(v) for v in row]


def made_up_change(rng, spread, kinds="UUD"):
    figures = {
        name: None if rng.random() < 0.0005 else rng.randint(-spread, spread)
        for name in ("new_txn", "old_txn", "new_ord", "old_ord", "new_loan")
    }
    return SimpleNamespace(kind=rng.choice(kinds), new_date=None, new_freq=None, **figures)


def test_functions_of_stretches_combine():
    """Rows put through combined stretches of all lengths end as in a walk over every change."""
    rng = random.Random(8)
    for _ in range(60):
        spread = rng.choice([1, 3, 10**12])
        first = (rng.randint(-3, 3), rng.randint(-9, 9) * 10 ** rng.randint(0, 35), "No Loan", "Inactive")
        log = [made_up_change(rng, spread) for _ in range(rng.choice([3, 60, 600]))]
        cuts = sorted(rng.randint(0, len(log)) for _ in range(4))
        whole = Changes()
        for start, end in zip([0, *cuts], [*cuts, len(log)]):
            part = Changes()
            for change in log[start:end]:
                part.apply(change)
            whole = whole.then(Changes.load(part.dump()))
        assert [whole.of(*first)] == walk(log, False, [list(first)])


def test_stretches_equal_one_walk_of_the_log(spark):
    """A busy account cut into many stretches, and accounts with a few changes."""
    rng = random.Random(9)
    summary, events, expected = [], [], []
    for account, length in ((1, 700), (2, 5), (3, 1), (4, 0)):
        rows = [[rng.randint(-2, 2), rng.randint(0, 10**9), "No Loan", "Active"] for _ in range(2)]
        summary += [(account, None, None, Decimal(r[0]), Decimal(r[1]).scaleb(-4), *r[2:]) for r in rows]
        log = [made_up_change(rng, 3, "IUUD") for _ in range(length)]
        for change in log:
            values = {k: None if v is None else Decimal(v) for k, v in vars(change).items() if k[:4] in ("new_", "old_") and k[4:] not in ("date", "freq")}
            events.append({"account_id": account, "seq": len(events) * 3 - 500, "kind": change.kind} | values)
        expected += [(account, *row) for row in walk(log, False, rows)]
    schema = spark.createDataFrame([], EVENT_COLUMNS).schema
    rng.shuffle(events)
    found = fold_summary_in_stretches(spark.createDataFrame(summary, SUMMARY_DDL), spark.createDataFrame(events, schema), bits=5)
    got = [(r[0], r[3], None if r[4] is None else r[4] * SCALE, *r[5:]) for r in found.collect()]
    assert sorted(map(plain, got)) == sorted(map(plain, expected))


def test_large_averages_keep_all_digits():
    fold = AccountFold(False)
    average = Decimal("12345678901234567890123456789012.3457")
    fold.apply(SimpleNamespace(kind="S", row_date=None, row_freq=None, total=0, avg=average, presence="", status=""))
    assert fold.output(1)[0][4] == average


def test_numbers_must_be_written_as_numbers(spark):
    for text in ("NaN", "Infinity", "1.5d", "1e", "."):
        frame = spark.createDataFrame([(text, "1")], "a12 string, a15 string")
        with pytest.raises(Exception, match="a12 is not a number"):
            cleanse.clean_district_stats(frame).collect()
    good = spark.createDataFrame([("0.29", "?"), (" 1e1", "12"), ("", None)], "a12 string, a15 string")
    assert [tuple(r) for r in cleanse.clean_district_stats(good).collect()] == [(0.29, None), (10.0, 12), (None, None)]


def test_missing_column_fails(spark, tmp_path):
    frame = spark.createDataFrame([(1, 2, "OWNER")], "disp_id int, client_id bigint, kind string")
    frame.write.parquet(f"{tmp_path}/dispositions.parquet")
    with pytest.raises(ValueError, match="account_id, type"):
        read_extract(spark, str(tmp_path), "dispositions")


def test_registered_loans_stay_after_a_rerun(spark, mini_bank):
    feed = spark.createDataFrame(
        [(1, 600, 1, "970101", 10.5, 12, 1.0, "A"), (2, 601, 77, "970101", 10.0, 12, 1.0, "A")],
        "seq bigint, loan_id bigint, account_id bigint, date string, amount double, duration int, payments double, "
        "status string",
    )
    warehouse = Warehouse.for_session(spark, "registered_loans")
    build.build_warehouse(mini_bank, warehouse)
    states = []
    for _ in range(2):
        loans = build.register_new_loans(feed, warehouse)
        names = ("loans", "financial_analytics", "account_activity_summary")
        states.append([sorted(map(str, warehouse.table(name).collect())) for name in names])
    assert states[0] == states[1]
    assert {(r.loan_id, r.amount) for r in loans.collect()} == {(500, 4800), (600, 11)}


def test_loans_are_whole_after_a_crash_between_tables(spark, mini_bank, monkeypatch):
    """The job dies when one of three tables is published; a rerun ends as if it had not."""
    feed = spark.createDataFrame([(1, 600, 1, "970101", 10.5, 12, 1.0, "A")], LOAN_FEED_SCHEMA)
    names, states = ("loans", "financial_analytics", "account_activity_summary"), []
    for crash in (False, True):
        warehouse = Warehouse.for_session(spark, f"crash_{crash}")
        build.build_warehouse(mini_bank, warehouse)
        if crash:
            publish = Warehouse._publish

            def dying(self, name, path):
                if name == "financial_analytics":
                    raise KeyboardInterrupt
                return publish(self, name, path)

            monkeypatch.setattr(Warehouse, "_publish", dying)
            with pytest.raises(KeyboardInterrupt):
                build.register_new_loans(feed, warehouse)
            monkeypatch.undo()
            assert warehouse.table("loans").count() == 2  # the first table has changed alone
        build.register_new_loans(feed, Warehouse.for_session(spark, f"crash_{crash}"))
        states.append([sorted(map(str, warehouse.table(name).collect())) for name in names])
    assert states[0] == states[1]


def test_feed_problems_are_counted(mini_bank, spark):
    tables = loaded(mini_bank)
    feed = spark.createDataFrame(
        [(1, 500, 77, "A"), (2, 601, 77, None), (2, 601, 77, None)],
        "seq bigint, loan_id bigint, account_id bigint, status string",
    )
    checked = maintenance.feed_problems(feed, tables["loans"], tables["accounts"])
    assert {tuple(r) for r in maintenance.feed_quarantine_report(checked).collect()} == {
        ("duplicate_loan_id", 1, 1), ("unknown_account", 2, 1), ("missing_status", 1, 1), ("long_status", 0, 0)
    }


def test_postings_are_never_sorted(spark, data_dir):
    for job in (jobs.account_transaction_type, jobs.latest_transaction_type, jobs.plain_account_totals):
        plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert "SortAggregate" not in plan
