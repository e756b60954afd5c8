"""Which posting carried out a standing payment order in each month."""

from __future__ import annotations

from pyspark.sql import DataFrame

# An order can take one of as many postings as orders compete for: of those that fit it,
# the others take at most all but one.  Later postings of the month need not be looked at.
CANDIDATES = """
SELECT order_id, account_id, amount, month, trans_id
FROM (
    SELECT o.order_id, o.account_id, o.amount, o.rivals, trunc(p.date, 'month') AS month, p.trans_id,
           row_number() OVER (PARTITION BY o.order_id, trunc(p.date, 'month') ORDER BY p.trans_id) AS place
    FROM (SELECT *, count(*) OVER (PARTITION BY account_id, amount) AS rivals
          FROM {orders} WHERE account_id IS NOT NULL AND amount IS NOT NULL) o
    JOIN {postings} p
      ON p.account_id = o.account_id AND p.amount = o.amount
     AND (p.bank IS NULL OR p.bank = o.bank_to) AND (p.account IS NULL OR p.account = o.account_to)
    WHERE upper(p.type) = 'VYDAJ' AND p.date IS NOT NULL
)
WHERE place <= rivals
"""

# Orders choose in turn; each takes its first posting that no earlier one has taken.
MATCHES = """
SELECT account_id, month, inline(aggregate(
    array_sort(collect_list(struct(order_id, trans_ids))),
    CAST(array() AS ARRAY<STRUCT<order_id: BIGINT, trans_id: BIGINT>>),
    (done, o) -> concat(done, transform(
        slice(filter(o.trans_ids, t -> NOT exists(done, d -> d.trans_id = t)), 1, 1),
        t -> struct(o.order_id AS order_id, t AS trans_id)))))
FROM (SELECT order_id, account_id, amount, month, array_sort(collect_list(trans_id)) AS trans_ids
      FROM {candidates} GROUP BY order_id, account_id, amount, month)
GROUP BY account_id, amount, month
"""


def match_standing_orders(orders: DataFrame, postings: DataFrame) -> DataFrame:
    """Per order and month in which it was carried out: the posting that did it.

    The posting is a debit of the order's account and amount that names no other partner.
    It serves one order at most, and an order has one posting a month at most.  Within a
    month, orders choose by rising order_id, each the free posting with the smallest
    trans_id.  An order that was never carried out has one row without month and posting.
    """
    spark = orders.sparkSession
    candidates = spark.sql(CANDIDATES, orders=orders, postings=postings)
    matches = spark.sql(MATCHES, candidates=candidates).select("order_id", "month", "trans_id")
    return orders.select("order_id", "account_id").join(matches, "order_id", "left").select(
        "order_id", "account_id", "month", "trans_id"
    )
