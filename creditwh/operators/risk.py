"""Loan risk models trained with Spark ML on per-loan features.

Features describe the loan, its account, the account's postings and orders,
its holders and cards, and the borrowing account's district; the status is
never a feature.  Posting features are aggregated per account before the
join, so the model table has one row per loan whatever the posting volume.

* ``loan_default_model`` scores every labelled loan out of sample by
  cross-fitting: loans are split into folds by a hash of ``loan_id`` and
  each fold is scored by a model fit on the other folds.  A model fit on all
  labelled loans is kept for scoring new loans.
* ``running_loan_risk_scores`` fits on finished loans (A good, B bad) only
  and scores running loans (C, D) for the risk of being in debt.

Logistic regression with a fixed iteration budget is deterministic, so the
same inputs give the same scores.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditwh.functions.labels import equals_ignore_case
from creditwh.sources.warehouse import checkpoint_root

FOLDS = 5

FEATURES = (
    "amount",
    "duration",
    "payments",
    "account_age_days",
    "freq_monthly",
    "freq_weekly",
    "n_postings",
    "mean_balance",
    "min_balance",
    "max_balance",
    "share_negative",
    "mean_amount",
    "share_debit",
    "share_cash",
    "n_orders",
    "order_total",
    "n_holders",
    "n_cards",
    "owner_female",
    "owner_age",
    "urban_ratio",
    "salary",
    "unemployment_1995",
    "unemployment_1996",
    "entrepreneurs",
    "crimes_1996",
)


def loan_features(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per loaded loan: loan_id, account_id, status and the numeric
    features (missing values filled with 0)."""
    postings = tables["postings"].groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.avg(F.col("balance").cast("double")).alias("mean_balance"),
        F.min(F.col("balance").cast("double")).alias("min_balance"),
        F.max(F.col("balance").cast("double")).alias("max_balance"),
        F.avg(F.when(F.col("balance") < 0, 1.0).otherwise(0.0)).alias("share_negative"),
        F.avg(F.col("amount").cast("double")).alias("mean_amount"),
        F.avg(F.when(equals_ignore_case("type", "VYDAJ"), 1.0).otherwise(0.0)).alias("share_debit"),
        F.avg(F.when(equals_ignore_case("type", "CASH"), 1.0).otherwise(0.0)).alias("share_cash"),
    )
    orders = tables["payment_orders"].groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum(F.col("amount").cast("double")).alias("order_total"),
    )
    cards = tables["cards"].groupBy("disp_id").agg(F.count(F.lit(1)).alias("cards"))
    people = tables["persons"].select(
        "client_id", F.col("birth_number").alias("born"), F.col("gender")
    )
    holders = (
        tables["dispositions"]
        .join(cards, "disp_id", "left")
        .join(people, "client_id", "left")
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("n_holders"),
            F.sum(F.coalesce("cards", F.lit(0))).alias("n_cards"),
            F.max(F.when(equals_ignore_case("type", "owner") & (F.col("gender") == "Female"), 1.0)
                  .otherwise(0.0)).alias("owner_female"),
            F.min(F.when(equals_ignore_case("type", "owner"), F.col("born"))).alias("owner_born"),
        )
    )
    districts = tables["districts"].select(
        F.col("a1").alias("district_id"),
        F.col("a10").cast("double").alias("urban_ratio"),
        F.col("a11").cast("double").alias("salary"),
        F.col("a12").cast("double").alias("unemployment_1995"),
        F.col("a13").cast("double").alias("unemployment_1996"),
        F.col("a14").cast("double").alias("entrepreneurs"),
        F.col("a16").cast("double").alias("crimes_1996"),
    )
    accounts = tables["accounts"].select(
        "account_id",
        "district_id",
        F.col("date").alias("opened"),
        F.when(F.lower("frequency").contains("monthly"), 1.0).otherwise(0.0).alias("freq_monthly"),
        F.when(F.lower("frequency").contains("weekly"), 1.0).otherwise(0.0).alias("freq_weekly"),
    )
    loans = tables["loans"].select(
        "loan_id", "account_id", F.col("date").alias("granted"), "amount", "duration", "payments", "status"
    )
    joined = (
        loans.join(accounts, "account_id", "left")
        .join(postings, "account_id", "left")
        .join(orders, "account_id", "left")
        .join(holders, "account_id", "left")
        .join(F.broadcast(districts), "district_id", "left")
    )
    derived = {
        "amount": F.col("amount").cast("double"),
        "duration": F.col("duration").cast("double"),
        "payments": F.col("payments").cast("double"),
        "account_age_days": F.datediff("granted", "opened").cast("double"),
        "owner_age": (F.datediff("granted", "owner_born") / 365.25).cast("double"),
        "n_postings": F.col("n_postings").cast("double"),
        "n_orders": F.col("n_orders").cast("double"),
        "n_holders": F.col("n_holders").cast("double"),
        "n_cards": F.col("n_cards").cast("double"),
    }
    return joined.select(
        "loan_id",
        "account_id",
        "status",
        *[
            F.coalesce(derived.get(name, F.col(name)).cast("double"), F.lit(0.0)).alias(name)
            for name in FEATURES
        ],
    )


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="features", labelCol="label", maxIter=100, regParam=0.05,
                elasticNetParam=0.0, standardization=False,
            ),
        ]
    )


def _probability(scored: DataFrame, name: str) -> DataFrame:
    return scored.withColumn(name, vector_to_array("probability")[1].cast("double"))


def _fold(loan_id: str = "loan_id") -> F.Column:
    return F.pmod(F.xxhash64(F.col(loan_id)), F.lit(FOLDS))


def default_training_set(tables: dict[str, DataFrame]) -> DataFrame:
    """Labelled loans: bad (B or D) as 1, good (A or C) as 0."""
    status = F.upper(F.col("status"))
    return (
        loan_features(tables)
        .filter(status.isin("A", "B", "C", "D"))
        .withColumn("label", F.when(status.isin("B", "D"), 1.0).otherwise(0.0))
        .withColumn("fold", _fold())
    )


def loan_default_model(tables: dict[str, DataFrame]) -> tuple[DataFrame, PipelineModel]:
    """Out-of-sample p_bad for every labelled loan, and a model fit on all of them."""
    # Six fits read the same table: materialise it once in the checkpoint folder.
    checkpoint_root(tables["loans"].sparkSession)
    labelled = default_training_set(tables).checkpoint()
    parts = []
    for k in range(FOLDS):
        model = _pipeline().fit(labelled.filter(F.col("fold") != k))
        scored = _probability(model.transform(labelled.filter(F.col("fold") == k)), "p_bad")
        parts.append(scored.select("loan_id", "p_bad"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out, _pipeline().fit(labelled)


def running_loan_risk_scores(tables: dict[str, DataFrame]) -> tuple[DataFrame, PipelineModel]:
    """p_debt for running loans (C, D) from a model fit on finished loans (A, B)."""
    features = loan_features(tables)
    status = F.upper(F.col("status"))
    finished = features.filter(status.isin("A", "B")).withColumn(
        "label", F.when(status == "B", 1.0).otherwise(0.0)
    )
    checkpoint_root(tables["loans"].sparkSession)
    model = _pipeline().fit(finished.checkpoint())
    running = features.filter(status.isin("C", "D"))
    scored = _probability(model.transform(running), "p_debt")
    return scored.select("loan_id", "account_id", "p_debt"), model
