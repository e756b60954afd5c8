"""Accounts before their loans, standing orders and column distributions against plain
Python over small random tables."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

from creditwh.operators.distributions import profile_distributions
from creditwh.operators.repayment import account_behaviour_before_loan, missed_payments_by_demographics
from creditwh.operators.standing_orders import match_standing_orders

POSTINGS = (
    "trans_id bigint, account_id bigint, date date, type string, amount decimal(10,0), balance decimal(10,0), "
    "bank string, account decimal(10,0)"
)


def made_up_postings(rng, n, days, amounts):
    """Postings of three accounts, most of the first one, with gaps in every column."""
    def maybe(value):
        return None if rng.random() < 0.05 else value

    return [
        (
            trans_id,
            maybe(rng.choice([1, 1, 1, 2, 3])),
            maybe(date(1995, 1, 1) + timedelta(rng.randrange(days))),
            maybe(rng.choice(["VYDAJ", "vydaj", "PRIJEM", "CASH"])),
            maybe(Decimal(rng.randint(1, amounts))),
            maybe(Decimal(rng.randint(-50, 50))),
            rng.choice([None, None, "AB", "CD"]),
            rng.choice([None, None, Decimal(7), Decimal(8)]),
        )
        for trans_id in rng.sample(range(10 * n), n)
    ]


def test_behaviour_before_loan(spark):
    rng = random.Random(1)
    postings = made_up_postings(rng, 400, 60, 900)
    loans = [
        (n, rng.choice([1, 1, 2, 3, 4, None]), rng.choice([None] + [date(1995, 1, 1) + timedelta(d) for d in range(0, 70, 7)]), "A")
        for n in range(40)
    ]
    expected = set()
    for loan_id, account, granted, _ in loans:
        if account is None or granted is None:
            continue
        before = [p for p in postings if p[1] == account and p[2] is not None and p[2] < granted]
        totals = [sum(p[4] or 0 for p in before if (p[3] or "").upper() == kind) for kind in ("PRIJEM", "VYDAJ")]
        balances = [p[5] for p in before if p[5] is not None]
        last = max(before, key=lambda p: (p[2], p[0]))[5] if before else None
        expected.add((loan_id, account, granted, "No problems", len(before), *totals, min(balances, default=None), last))
    frame = spark.createDataFrame(loans, "loan_id bigint, account_id bigint, date date, status string")
    found = account_behaviour_before_loan(frame, spark.createDataFrame(postings, POSTINGS)).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_missed_payments_by_owner(spark):
    missed = [(1, 10, 4, Decimal(100), Decimal(40)), (2, 6, 0, Decimal(50), Decimal(0)), (3, 2, 2, Decimal(9), Decimal(9))]
    rights = [(1, 1, 10, "OWNER"), (2, 1, 10, "owner"), (3, 1, 11, "OWNER"), (4, 2, 10, "OWNER"), (5, 3, 10, "DISPONENT")]
    found = missed_payments_by_demographics(
        spark.createDataFrame(missed, "account_id bigint, months_due bigint, months_short bigint, amount_due decimal(38,0), shortfall decimal(38,0)"),
        spark.createDataFrame(rights, "disp_id bigint, account_id bigint, client_id bigint, type string"),
        spark.createDataFrame([(10, "Female", 1), (11, "Male", None)], "client_id bigint, gender string, district_id bigint"),
        spark.createDataFrame([(1, "North")], "a1 bigint, a3 string"),
    )
    assert {tuple(r) for r in found.collect()} == {
        ("North", "Female", 2, 16, 4, 0.25, Decimal(40)),
        ("Unknown", "Male", 1, 10, 4, 0.4, Decimal(40)),
        ("Unknown", None, 1, 2, 2, 1.0, Decimal(9)),
    }


def test_standing_orders_choose_in_turn(spark):
    rng = random.Random(2)
    postings = made_up_postings(rng, 500, 90, 4)
    orders = [
        (n, rng.choice([1, 1, 2, 3, None]), rng.choice(["AB", "CD"]), rng.choice([7, 8]), rng.choice([None, *map(Decimal, range(1, 6))]))
        for n in range(30)
    ]
    taken, expected = set(), []
    for order_id, account, bank, partner, amount in orders:
        months = {}
        for p in sorted(postings):
            fits = p[1] == account and account is not None and p[4] == amount and amount is not None and p[2] is not None
            fits = fits and (p[3] or "").upper() == "VYDAJ" and p[6] in (None, bank) and p[7] in (None, partner)
            if fits and p[0] not in taken and p[2].replace(day=1) not in months:
                months[p[2].replace(day=1)] = p[0]
                taken.add(p[0])
        expected += [(order_id, account, *match) for match in months.items()] or [(order_id, account, None, None)]
    schema = "order_id bigint, account_id bigint, bank_to string, account_to bigint, amount decimal(10,0)"
    found = match_standing_orders(spark.createDataFrame(orders, schema), spark.createDataFrame(postings, POSTINGS)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_distributions_keep_their_bounds(spark):
    rng = random.Random(4)
    texts = ["a"] * 3000 + [""] * 400 + [str(rng.randrange(5000)) for _ in range(6600)] + [None] * 500
    numbers = [None if rng.random() < 0.1 else float("nan") if rng.random() < 0.1 else rng.gauss(0, 9) for _ in texts]
    rng.shuffle(texts)
    table = spark.createDataFrame([(t, x, None) for t, x in zip(texts, numbers)], "t string, x double, nothing int").repartition(7)
    rows = {r.column_name: r for r in profile_distributions({"made": table}).collect()}
    counts = Counter(t for t in texts if t is not None)
    assert set(rows["t"].frequent_values) == {t for t, n in counts.items() if n >= 0.02 * 10_000}
    assert abs(rows["t"].approx_distinct / len(counts) - 1) < 0.05
    real = sorted(x for x in numbers if x is not None and x == x)
    lowest, *quartiles, highest = rows["x"].quantiles
    assert (lowest, highest) == (real[0], real[-1])
    for share, value in zip((0.25, 0.5, 0.75), quartiles):
        assert abs(real.index(value) / len(real) - share) < 0.01
    assert (rows["nothing"].approx_distinct, rows["nothing"].quantiles) == (0, None)
