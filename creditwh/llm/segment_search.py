"""Exact top-k search with segment statistics from coarse to fine.

A vector is cut into segments, and each segment is known by its mean and its
standard deviation.  For two vectors the squared distance is at least

    sum over segments of  n * ((mean - mean')^2 + (deviation - deviation')^2),

which by |x - q|^2 = |x|^2 + |q|^2 - 2 x q bounds their inner product from above.
A block is first bounded with one segment, then with more and shorter ones;
only vectors that may still be among the best get an exact inner product.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditwh.llm.vector_blocks import BestPairs, search_all, usable

#: Segments of each resolution, and candidates that are bounded together.
RESOLUTIONS, STRIPE = (1, 4, 16), 2048
#: Whole numbers up to here are exact in double precision.
_EXACT = 2.0**53


def segment_statistics(rows: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled so that the inner
    product of two rows of statistics bounds that of the vectors."""
    parts = np.array_split(rows, min(segments, rows.shape[1]), axis=1)
    means = np.stack([part.mean(axis=1) * np.sqrt(part.shape[1]) for part in parts], axis=1)
    deviations = np.stack([part.std(axis=1) * np.sqrt(part.shape[1]) for part in parts], axis=1)
    return np.concatenate([means, deviations], axis=1)


def segment_search(queries: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A search of one block of whole numbers for `vector_blocks.search_all`."""
    largest = np.sqrt((queries**2).sum(axis=1).max() * (rows**2).sum(axis=1).max())
    if largest >= _EXACT:  # sums too large for doubles
        queries, rows = queries.astype(np.int64), rows.astype(np.int64)
    statistics = [(segment_statistics(queries, n), segment_statistics(rows, n)) for n in RESOLUTIONS]
    slack = 1e-9 * (1 + largest)
    # Vectors that promise most come first, so that the others are excluded sooner.
    order = np.argsort(-np.abs(statistics[-1][1]).sum(axis=1), kind="stable")
    best = BestPairs(len(queries), k, rows.dtype.type)
    for start in range(0, len(order), STRIPE):
        stripe, who = order[start : start + STRIPE], np.arange(len(queries))
        for of_queries, of_rows in statistics:
            bounds = of_queries[who] @ of_rows[stripe].T
            may = bounds >= best.worst[who, None] - slack
            who, stripe = who[may.any(axis=1)], stripe[may.any(axis=0)]
        if len(who) and len(stripe):
            best.add(who, stripe, queries[who] @ rows[stripe].T)
            best.settle()
    query, found, scores = best.settle()
    return query, found, scores.astype(np.int64)


def exact_top_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """query_id, rank, vec_id and score of the `k` vectors with the largest inner
    product for each query, after every component x became floor(scale * x).

    Both inputs hold vec_id and embedding; other columns are ignored.  Rows
    without a vec_id and vectors that are NULL or empty, or that hold NULL or a number that is not finite,
    take no part; zero vectors do.  Scores are exact whole numbers; components
    may reach 2^53.  Without candidates the result is empty.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    sides = [
        side.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(F.col("vec_id").alias("id"), whole.alias("vector"))
        for side in (vectors, queries)
    ]
    return search_all(*sides, k, segment_search, "long")
