"""Risk models: scores are probabilities, cover the right loans, are
reproducible, and rank bad loans above good ones out of sample."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from creditwh.operators import risk
from creditwh.plans.layers import loaded
from creditwh.sources.extracts import read_extracts


def roc_auc(labels, scores) -> float:
    frame = pd.DataFrame({"y": list(labels), "s": list(scores)})
    frame["rank"] = frame["s"].rank()
    positives = int(frame["y"].sum())
    negatives = len(frame) - positives
    return (frame.loc[frame["y"] == 1, "rank"].sum() - positives * (positives + 1) / 2) / (positives * negatives)


def test_models_rank_bad_loans_out_of_sample(spark, data_dir):
    tables = loaded(read_extracts(spark, f"{data_dir}/sf0.1"))
    status = tables["loans"].select("loan_id", F.upper("status").alias("code"))

    scores, _ = risk.loan_default_model(tables)
    scored = scores.join(status, "loan_id").toPandas()
    assert len(scored) >= 500 and scored["p_bad"].between(0, 1).all()
    assert scored["loan_id"].is_unique
    assert roc_auc(scored["code"].isin(["B", "D"]).astype(int), scored["p_bad"]) >= 0.62
    again, _ = risk.loan_default_model(tables)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, scores.collect()))

    running, _ = risk.running_loan_risk_scores(tables)
    ranked = running.join(status, "loan_id").toPandas()
    assert set(ranked["code"]) <= {"C", "D"} and len(ranked) >= 300
    assert roc_auc((ranked["code"] == "D").astype(int), ranked["p_debt"]) >= 0.60
