"""Approximate nearest vectors through a few stable projections and a kd-tree.

Projecting a difference of two vectors on m random Gaussian directions gives its
squared length times a chi-square variable with m degrees of freedom.  So the
projections of a block are indexed in a kd-tree, and each query verifies its
leaves by their projected distance, nearest first.  It stops when every vector
that would still improve its result would have been seen by now with the wanted
confidence: when the next leaf is further away than the chi-square quantile
times the distance of the worst result held.

The largest inner product becomes the smallest distance by one more component,
which gives all vectors of a block the same length.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditwh.llm.vector_blocks import BestPairs, search_all, usable

#: Vectors of a leaf, and leaves that a query verifies before its first test.
LEAF, FIRST = 128, 4


def chi_square_quantile(confidence: float, degrees: int) -> float:
    """The value that a chi-square variable with an even number of degrees of
    freedom stays below with the given probability."""
    if degrees % 2:
        raise ValueError("an even number of projections is needed")
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if 1 - above < confidence else (low, x)
    return high


def kd_leaves(points: np.ndarray, size: int) -> list[np.ndarray]:
    """Rows of the points in each leaf: halved at the median of the widest
    dimension until a leaf holds at most `size`."""
    waiting, leaves = [np.arange(len(points))], []
    while waiting:
        rows = waiting.pop()
        if len(rows) <= size:
            leaves.append(rows)
            continue
        part = points[rows]
        widest = np.argmax(part.max(axis=0) - part.min(axis=0))
        order = np.argpartition(part[:, widest], len(rows) // 2)
        waiting += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves


def projected_search(projections: int, confidence: float, seed: int):
    """A search of one block for `vector_blocks.search_all`."""
    quantile = chi_square_quantile(confidence, projections)

    def search(queries: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        squares = (rows**2).sum(axis=1)
        reach = squares.max()
        filled = np.column_stack([rows, np.sqrt(np.maximum(0, reach - squares))])
        directions = np.random.default_rng(seed).standard_normal((filled.shape[1], projections))
        points, centres = filled @ directions, queries @ directions[:-1]
        leaves = kd_leaves(points, LEAF)
        away = np.empty((len(queries), len(leaves)))
        for i, leaf in enumerate(leaves):
            low, high = points[leaf].min(axis=0), points[leaf].max(axis=0)
            away[:, i] = (np.maximum(0, np.maximum(low - centres, centres - high)) ** 2).sum(axis=1)
        nearness = np.argsort(np.argsort(away, axis=1), axis=1)

        lengths = (queries**2).sum(axis=1) + reach
        best = BestPairs(len(queries), k, np.float64)
        done, upto = 0, FIRST
        while done < len(leaves):
            # Distance and inner product of filled vectors: |x - q|^2 = |x|^2 + |q|^2 - 2 x q.
            bound = quantile * np.maximum(0, lengths - 2 * best.worst)
            asked = (nearness >= done) & (nearness < upto) & (away <= bound[:, None])
            if done and not asked.any():
                break
            for i in np.flatnonzero(asked.any(axis=0)):
                who = np.flatnonzero(asked[:, i])
                best.add(who, leaves[i], queries[who] @ rows[leaves[i]].T)
            best.settle()
            done, upto = upto, 2 * upto
        query, found, _ = best.settle()
        return query, found, (queries[query] * rows[found]).sum(axis=1)

    return search


def nearest_by_projection(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    projections: int = 8,
    confidence: float = 0.9,
    seed: int = 1,
) -> DataFrame:
    """query_id, rank, vec_id and score (the inner product in double precision)
    of about the `k` vectors nearest to each query by largest inner product.

    Both inputs hold vec_id and embedding; other columns are ignored.  Rows
    without a vec_id and vectors that are NULL, empty or zero, or that hold NULL or a number that is not
    finite, take no part.  Without candidates the result is empty.
    """
    sides = [
        side.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)).select(
            F.col("vec_id").alias("id"), F.col("embedding").alias("vector")
        )
        for side in (vectors, queries)
    ]
    return search_all(*sides, k, projected_search(projections, confidence, seed), "double")
