"""Instalments settled with payments, vintage curves, the payment network and later
deliveries, over small made-up tables and against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from conftest import raw_frame
from creditwh.operators.instalments import instalment_ledger, loan_vintage_curves
from creditwh.operators.payment_network import payment_network_ranking
from creditwh.plans.build import build_warehouse
from creditwh.schemas import EXTRACTS, SUMMARY_TABLE, WIDE_TABLE
from creditwh.sources.warehouse import Warehouse

LOANS = "loan_id bigint, account_id bigint, date date, duration int, payments decimal(10,0)"
PAYMENTS = "account_id bigint, date date, type string, k_symbol string, amount decimal(10,0)"


def month_of(day, later=0):
    months = day.year * 12 + day.month - 1 + later
    return date(months // 12, months % 12 + 1, 1)


def settled(loans, payments):
    """Pay every instalment in turn, coin by coin."""
    latest = max(month_of(p[1]) for p in payments if p[1])
    due, first = defaultdict(list), {}
    for loan_id, account, day, duration, amount in loans:
        if account is None or day is None:
            continue
        for n in range(1, duration + 1):
            if month_of(day, n) <= latest:
                due[account].append((month_of(day, n), loan_id, n, int(amount)))
                first[account] = min(first.get(account, day), day)
    found = {}
    for account, instalments in due.items():
        money = sorted(
            (p[1], int(p[4]))
            for p in payments
            if p[0] == account and p[1] and p[1] >= first[account] and p[4] and p[4] > 0
            and (p[2] or "").upper() == "VYDAJ" and (p[3] or "").lower() == "loan payment"
        )
        coins = [month_of(day) for day, amount in money for _ in range(amount)]
        for month, loan_id, n, amount in sorted(instalments):
            spent, coins = coins[:amount], coins[amount:]
            paid = spent[-1] if len(spent) == amount else None
            late = None if paid is None else max(0, (paid.year - month.year) * 12 + paid.month - month.month)
            state = "missed" if paid is None else "late" if late else "on time"
            found[loan_id, n] = (account, month, amount, paid, state, late)
    return found


def test_ledger_and_curves(spark):
    rng = random.Random(3)
    start = date(1995, 1, 1)
    loans = [
        (n, rng.choice([1, 1, 2, 3, 4, None]), rng.choice([None] + [start + timedelta(d) for d in range(0, 700, 45)]),
         rng.choice([0, 3, 12]), Decimal(rng.randint(1, 9)))
        for n in range(25)
    ]
    payments = [
        (rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None] + [start + timedelta(rng.randrange(900))] * 20),
         rng.choice(["VYDAJ", "vydaj", "PRIJEM"]), rng.choice(["LOAN PAYMENT", "loan payment", "SIPO", None]),
         rng.choice([None, Decimal(-5), Decimal(0)] + [Decimal(rng.randint(1, 12))] * 15))
        for _ in range(400)
    ]
    expected = settled(loans, payments)
    loans = spark.createDataFrame(loans, LOANS)
    ledger = instalment_ledger(loans, spark.createDataFrame(payments, PAYMENTS))
    found = {(r[0], r[1]): (r[2], r[3], int(r[4]), *r[5:]) for r in ledger.collect()}
    assert found == expected and len({row[4] for row in expected.values()}) == 3

    granted = {r.loan_id: r.date.year for r in loans.collect() if r.date}
    at_risk, behind = defaultdict(int), defaultdict(int)
    for loan_id in {loan for loan, _ in expected}:
        n = 1
        while (loan_id, n) in expected:
            at_risk[granted[loan_id], n] += 1
            if expected[loan_id, n][4] != "on time":
                behind[granted[loan_id], n] += 1
                break
            n += 1
    curves = {(r[0], r[1]): r[2:] for r in loan_vintage_curves(ledger, loans).collect()}
    assert {key: row[:2] for key, row in curves.items()} == {key: (n, behind[key]) for key, n in at_risk.items()}
    for (year, n), row in curves.items():
        share = np.prod([1 - behind[year, k] / at_risk[year, k] for k in range(1, n + 1)])
        assert row[2] == pytest.approx(share)


ORDERS = "account_id bigint, bank_to string, account_to bigint, amount decimal(10,0)"
TRANSFERS = "account_id bigint, type string, bank string, account decimal(10,0), amount decimal(10,0)"


def test_network_scores_equal_the_exact_solution(spark):
    rng = random.Random(5)
    # Half of all money goes to one partner; the last rows lack something.
    orders = [(rng.randint(1, 30), "AB", rng.choice([1, 1, 1, 2, 3, 40]), Decimal(rng.randint(1, 900))) for _ in range(80)]
    transfers = [
        (rng.randint(1, 30), rng.choice(["VYDAJ", "prijem"]), rng.choice(["AB", "C D"]), Decimal(rng.randint(1, 6)), Decimal(rng.randint(1, 900)))
        for _ in range(80)
    ]
    links = defaultdict(int)
    for account, bank, partner, amount in orders:
        links[(None, account), (bank, partner)] += int(amount)
    for account, kind, bank, partner, amount in transfers:
        own, other = (None, account), (bank, int(partner))
        links[(own, other) if kind == "VYDAJ" else (other, own)] += int(amount)
    orders += [(None, "AB", 1, Decimal(5)), (77, "AB", 1, None), (78, "AB", 1, Decimal(0))]
    transfers += [(79, "CASH", "AB", Decimal(1), Decimal(5)), (80, "VYDAJ", None, Decimal(1), Decimal(5)), (81, None, "AB", None, Decimal(5))]

    nodes = sorted({node for link in links for node in link}, key=str)
    place = {node: i for i, node in enumerate(nodes)}
    hand_on = np.zeros((len(nodes), len(nodes)))
    for (payer, payee), amount in links.items():
        hand_on[place[payee], place[payer]] = amount
    paid = hand_on.sum(axis=0)
    hand_on = np.where(paid > 0, hand_on / np.where(paid > 0, paid, 1), 1 / len(nodes))
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * hand_on, np.full(len(nodes), 0.15 / len(nodes)))

    found = payment_network_ranking(spark.createDataFrame(orders, ORDERS), spark.createDataFrame(transfers, TRANSFERS))
    scores = {(r.bank, r.account): r.score for r in found.collect()}
    assert set(scores) == set(nodes) and sum(scores.values()) == pytest.approx(1)
    np.testing.assert_allclose([scores[node] for node in nodes], exact, rtol=1e-3)


def test_network_without_payments_is_empty(spark):
    assert payment_network_ranking(spark.createDataFrame([], ORDERS), spark.createDataFrame([], TRANSFERS)).isEmpty()


@pytest.fixture()
def second_delivery(spark):
    """A new account with its owner's right, card and postings; a loan on a stored
    account; and an order on an account that never came, which is pruned."""
    rows = {
        "accounts": [(5, 1, "WEEKLY", date(2001, 2, 3))],
        "dispositions": [(105, 12, 5, "OWNER")],
        "loans": [(502, 2, "010301", 900.0, 9, 100.0, "C")],
        "payment_orders": [(3, 66, "AB", 9, 5.0, "SIPO")],
        "postings": [(5, 5, "010204", "PRIJEM", "", 70.0, 70.0, "", "", ""), (6, 1, "010205", "VYDAJ", "", 7.0, 9.0, "", "", "")],
        "cards": [(3, 105, "gold", "010301 00:00:00")],
    }
    return {name: raw_frame(spark, name, rows.get(name, [])) for name in EXTRACTS}


def state(warehouse):
    tables = (*EXTRACTS, "loan_summary", "disposition_analysis", WIDE_TABLE, SUMMARY_TABLE)
    return {name: sorted(map(str, warehouse.table(name).collect())) for name in tables}


def all_at_once(spark, *deliveries):
    warehouse = Warehouse.for_session(spark, "whole_load")
    build_warehouse({n: deliveries[0][n].unionByName(deliveries[1][n]) for n in EXTRACTS}, warehouse)
    return state(warehouse)
