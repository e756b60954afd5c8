"""Connected components, and the groups of borrowers linked through shared accounts.

`connected_components` alternates two steps over an edge table until every
component is a star around its smallest node: first each node hands the
smallest node it knows to its larger neighbours, then each node keeps only its
smallest neighbour and links the others to that one.  Distances shrink by a
constant factor in each round, so a chain of n nodes needs about log n rounds.
Each round is a few grouped minima and equi-joins; its edges are written to the
session's checkpoint folder, so lineage stays short and lost executors cost at
most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditwh.operators.analytics import MONEY_SUM
from creditwh.sources.warehouse import stored


def _stars_only(links: DataFrame) -> bool:
    """Whether every node has one smaller neighbour, which itself has none."""
    roles = links.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        links.select("low", F.lit(0), F.lit(1))
    )
    unfinished = (
        roles.groupBy("node")
        .agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        .filter("up > 1 OR (up = 1 AND down = 1)")
    )
    return unfinished.isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges`, whose first two columns are
    the ends of undirected links; component is the smallest node reachable.

    Links with a NULL end are ignored; repeated links and self-links are fine.
    """
    a, b = (F.col(f"`{name}`") for name in edges.columns[:2])
    ends = stored(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
                  .filter(a.isNotNull() & b.isNotNull()).distinct())
    links = ends.filter("node != low")
    while not _stars_only(links):
        both = links.unionAll(links.select("low", "node")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.min("other").alias("low"))
        handed = (
            both.filter("other > node")
            .join(lowest, "node")
            .select(F.col("other").alias("node"), F.least("node", "low").alias("low"))
            .distinct()
        )
        kept = handed.groupBy("node").agg(F.min("low").alias("least"))
        links = stored(
            handed.join(kept, "node")
            .select(
                F.when(F.col("low") == F.col("least"), F.col("node")).otherwise(F.col("low")).alias("node"),
                F.col("least").alias("low"),
            )
            .distinct()
        )
    centres = links.select("low").unionAll(ends.filter("node = low").select("low")).distinct()
    centres = centres.join(links.select("node"), F.col("low") == F.col("node"), "left_anti")
    return links.toDF("node", "component").unionAll(centres.select("low", "low"))


def client_components(dispositions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(client labels, edges): each client's component label, the smallest
    client id reachable through shared accounts."""
    holders = dispositions.filter(F.col("client_id").isNotNull())
    edges = stored(
        holders.filter(F.col("account_id").isNotNull()).select("client_id", "account_id").distinct()
    )
    first_holder = edges.groupBy("account_id").agg(F.min("client_id").alias("first_id"))
    components = connected_components(
        edges.join(first_holder, "account_id").select("client_id", "first_id")
    )
    labels = (
        holders.select("client_id").distinct()
        .join(components, F.col("client_id") == F.col("node"), "left")
        .select("client_id", F.coalesce("component", "client_id").alias("label"))
    )
    return labels, edges


def connected_borrower_groups(dispositions: DataFrame, loans: DataFrame) -> DataFrame:
    """One row per group: group_id (smallest client id), distinct clients and
    accounts, loans on its accounts and their total amount."""
    labels, edges = client_components(dispositions)
    clients = labels.groupBy(F.col("label").alias("group_id")).agg(
        F.count(F.lit(1)).alias("n_clients")
    )
    accounts = (
        edges.join(labels, "client_id")
        .select(F.col("label").alias("group_id"), "account_id")
        .distinct()
    )
    per_account_loans = (
        loans.filter(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("n_loans"), F.sum("amount").alias("amount"))
    )
    exposure = (
        accounts.join(per_account_loans, "account_id", "left")
        .groupBy("group_id")
        .agg(
            F.count(F.lit(1)).alias("n_accounts"),
            F.coalesce(F.sum("n_loans"), F.lit(0)).cast("bigint").alias("n_loans"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("total_loan_amount"),
        )
    )
    return clients.join(exposure, "group_id", "left").select(
        "group_id",
        "n_clients",
        F.coalesce("n_accounts", F.lit(0)).cast("bigint").alias("n_accounts"),
        F.coalesce("n_loans", F.lit(0)).cast("bigint").alias("n_loans"),
        F.coalesce("total_loan_amount", F.lit(0).cast(MONEY_SUM)).alias("total_loan_amount"),
    )
