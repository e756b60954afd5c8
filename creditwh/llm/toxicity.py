"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Nobody labels clean text for its own sake, so the classifier is trained on
positives and on unlabelled text that holds some positives too.  With the share
p of toxic texts known, the risk over clean texts is the risk of calling
unlabelled text toxic, less p times that of calling the positives toxic.  That
difference must not fall below zero; where it does, the model has begun to
memorise the sample, and the step goes back up (non-negative risk estimator).

Texts are known by the sequences of 4 and 5 bytes they contain, so inflected and
compound words count as well as whole ones.  The model is fitted in numpy on a
bounded sample; all texts are scored by Spark.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Confirmed toxic texts and unlabelled texts that are learned from at most.
POSITIVES, UNLABELLED = 2000, 4000
#: Hashed byte sequences, and how many of them the classifier looks at.
_BITS, FEATURES = 20, 1024
_SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")


def byte_sequences(text: str | None) -> np.ndarray:
    """Hashes of all sequences of 4 and 5 bytes, A-Z lower-cased; may repeat."""
    data = f" {text or ''} ".encode("utf-8", "surrogatepass").lower().translate(_SPACES)
    data = np.frombuffer(data, np.uint8).astype(np.uint32)
    if len(data) < 5:
        return np.empty(0, np.uint32)
    four = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    four = four * np.uint32(2654435761)
    five = (four[:-1] ^ data[4:] * np.uint32(40503)) * np.uint32(2246822519)
    return np.concatenate([four, five]) >> np.uint32(32 - _BITS)


def fit_from_positives(
    toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05
) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic classifier of 0/1 features, by the
    non-negative risk of positives and unlabelled rows."""
    weights = np.zeros(toxic.shape[1] + 1, np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)

    def gradient(rows: np.ndarray, slopes: np.ndarray) -> np.ndarray:
        return np.append(slopes @ rows, slopes.sum()) / len(rows)

    for step in range(1, steps + 1):
        on_toxic = toxic @ weights[:-1] + weights[-1]
        on_unlabelled = unlabelled @ weights[:-1] + weights[-1]
        chance_toxic, chance_unlabelled = (1 / (1 + np.exp(-x)) for x in (on_toxic, on_unlabelled))
        clean_risk = np.logaddexp(0, on_unlabelled).mean() - prior * np.logaddexp(0, on_toxic).mean()
        clean = gradient(unlabelled, chance_unlabelled) - prior * gradient(toxic, chance_toxic)
        slope = prior * gradient(toxic, chance_toxic - 1) + clean if clean_risk >= 0 else -clean
        slope[:-1] += 1e-4 * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def _learned(toxic: list[str], unlabelled: list[str], prior: float) -> Callable[[str | None], float]:
    """A function that scores one text."""
    if not toxic or not unlabelled:
        return lambda text: 0.0

    def share_with(texts: list[str]) -> np.ndarray:
        counts = np.zeros(1 << _BITS, np.int32)
        for text in texts:
            counts[np.unique(byte_sequences(text))] += 1
        return counts / len(texts)

    shares = share_with(toxic), share_with(unlabelled)
    gain = np.maximum(0, shares[0] - shares[1]) ** 2 / (shares[1] + 1 / len(unlabelled))
    chosen = np.argsort(-gain, kind="stable")[:FEATURES]
    place = np.full(1 << _BITS, -1, np.int16)
    place[chosen] = np.arange(len(chosen))

    def features(sequences: np.ndarray) -> np.ndarray:
        places = place[sequences]
        row = np.zeros(FEATURES, np.float32)
        row[places[places >= 0]] = 1
        return row

    rows = (np.stack([features(byte_sequences(text)) for text in texts]) for texts in (toxic, unlabelled))
    weights, intercept = fit_from_positives(*rows, prior)
    return lambda text: float(1 / (1 + np.exp(-(features(byte_sequences(text)) @ weights + intercept))))


def toxicity_score(docs: DataFrame, labels: DataFrame, seed: int = 1) -> Column:
    """A column for any DataFrame with a `text` column: the chance, 0 to 1, that
    the text is toxic.

    Learns from `docs` (doc_id, text) and `labels` (doc_id, toxic).  The
    unlabelled texts are drawn from all documents that `labels` names, whatever
    it says of them, so that its share of toxic ones is theirs too.  Leave rows
    out of `labels` to keep them for a test.  At most `POSITIVES` and `UNLABELLED`
    texts are learned from, chosen by a hash of their doc_id.

    NULL and empty texts score as texts without any feature.  Without toxic
    labels, or without documents, every score is 0.
    """
    judged = labels.filter("toxic IS NOT NULL")
    share = judged.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    prior = min(max(share, 1e-3), 0.9)

    def some(ids: DataFrame, most: int) -> DataFrame:
        return ids.select("doc_id").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(most)

    chosen = some(judged.filter("toxic = 1"), POSITIVES).withColumn("confirmed", F.lit(True))
    chosen = chosen.unionAll(some(judged, UNLABELLED).withColumn("confirmed", F.lit(False)))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas()
    sample = sample.sort_values(["doc_id", "confirmed"], kind="stable")
    score = _learned(
        *(sample.loc[sample["confirmed"] == kind, "text"].fillna("").tolist() for kind in (True, False)), prior
    )

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return texts.map(score).astype(float)

    return scores(F.col("text"))
