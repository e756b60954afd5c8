"""Searching a set of queries against all vectors, block by block.

Vectors are packed into blocks of a few thousand; every block of candidates
meets every block of queries in a task of its own, which keeps the best few for
each query; a last ranking merges them.  Neither side is ever held whole.

A vector that occurs many times is searched once: of its copies, only as many of
the smallest ids as a result can hold take part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditwh.sources.warehouse import stored

#: Vectors of a block of candidates, and of a block of queries.
CANDIDATES, QUERIES = 1 << 15, 1 << 11
_PACKED = "dimensions int, ids binary, copies binary, vectors binary"

#: Scores of all pairs that may be among the best: (queries, candidates, k) to
#: (row of the query, row of the candidate, score).
Search = Callable[[np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


class BestPairs:
    """The `k` best rows for each query of a block; ties go to the lower row,
    which is the vector with the smaller id."""

    def __init__(self, queries: int, k: int, dtype: type):
        lowest = -np.inf if dtype is np.float64 else np.iinfo(dtype).min + 1
        self.k, self.worst = k, np.full(queries, lowest, dtype)
        self._pairs: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, queries: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        """Offer a matrix of scores of some queries and rows, each pair once."""
        if len(rows) >= self.k:
            kth = np.partition(scores, -self.k, axis=1)[:, -self.k]
            self.worst[queries] = np.maximum(self.worst[queries], kth)
        q, c = np.nonzero(scores >= self.worst[queries, None])
        self._pairs.append((queries[q], rows[c], scores[q, c]))

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, score) of the best so far; sets each query's `worst`."""
        if not self._pairs:
            return np.empty(0, np.int64), np.empty(0, np.int64), self.worst[:0]
        q, row, score = (np.concatenate(part) for part in zip(*self._pairs))
        order = np.lexsort((row, -score, q))
        q, row, score = q[order], row[order], score[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        self.worst[q[place == self.k - 1]] = score[place == self.k - 1]
        kept = place < self.k
        self._pairs = [(q[kept], row[kept], score[kept])]
        return self._pairs[0]


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _first_of_pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places, in order, at which a pair of values (a, b) stands for the first time."""
    order = np.lexsort((b, a))  # stable, so that the first of equal pairs stays first
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0)
    return np.sort(order[new])


def _rows_to_find(ids: np.ndarray, k: int) -> int:
    """How many distinct vectors hold at least `k` different ids, if each id stands
    once in `ids` for every distinct vector that it has."""
    counts = np.sort(np.unique(ids, return_counts=True)[1])[::-1]
    return int(counts[: k - 1].sum()) + 1


def _packed(vectors: DataFrame, size: int, keep: int) -> DataFrame:
    """`vectors` (id, vector) as rows of `_PACKED` with up to `size` vectors."""

    def pack(ids: list[np.ndarray], rows: list[np.ndarray]) -> pd.DataFrame:
        matrix, id_of = np.stack(rows), np.array(ids, np.int64)
        _, first, copy_of = np.unique(matrix[np.argsort(id_of)], axis=0, return_index=True, return_inverse=True)
        by_id = np.argsort(first)  # distinct vectors by their smallest id
        distinct = matrix[np.argsort(id_of)][first[by_id]]
        copy_of = np.argsort(by_id)[copy_of]
        id_of = np.sort(id_of)
        order = np.lexsort((id_of, copy_of))
        order = order[_first_of_pairs(copy_of[order], id_of[order])]
        place = np.arange(len(order)) - np.searchsorted(copy_of[order], copy_of[order])
        order = order[place < keep]
        packed = [matrix.shape[1], id_of[order].tobytes(), copy_of[order].tobytes(), distinct.tobytes()]
        return pd.DataFrame([packed], columns=["dimensions", "ids", "copies", "vectors"])

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, tuple[list, list]] = {}
        for batch in batches:
            for vector_id, vector in zip(batch["id"], batch["vector"]):
                ids, rows = held.setdefault(len(vector), ([], []))
                ids.append(vector_id)
                rows.append(np.asarray(vector, np.float64))
                if len(ids) == size:
                    yield pack(*held.pop(len(vector)))
        for ids, rows in held.values():
            yield pack(ids, rows)

    return vectors.select("id", F.col("vector").cast("array<double>").alias("vector")).mapInPandas(blocks, _PACKED)


def _unpack(row, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, copies, vectors = (getattr(row, f"{side}_{name}") for name in ("ids", "copies", "vectors"))
    return (
        np.frombuffer(ids, np.int64),
        np.frombuffer(copies, np.int64),
        np.frombuffer(vectors, np.float64).reshape(-1, row.dimensions),
    )


def _expanded(rows: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of distinct vectors, every place in `copies` that holds it."""
    starts, ends = np.searchsorted(copies, rows), np.searchsorted(copies, rows, side="right")
    counts = ends - starts
    found = np.repeat(np.arange(len(rows)), counts)
    return found, np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(starts, counts)


def search_all(vectors: DataFrame, queries: DataFrame, k: int, search: Search, score: str) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the `k` best vectors for each
    query, best first, ties to the smaller vec_id; a query never finds its own id.

    Both inputs hold (id, vector) of usable vectors; vectors of different lengths
    never meet.  Rows that repeat an id count once, with their best score.
    """

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                query_ids, query_copies, query_rows = _unpack(row, "query")
                ids, copies, rows = _unpack(row, "candidate")
                q, c, scores = search(query_rows, rows, _rows_to_find(ids, k + 1))
                pair, at = _expanded(c, copies)
                q, scores = q[pair], scores[pair]
                order = np.lexsort((ids[at], -scores, q))
                q, scores, found = q[order], scores[order], ids[at[order]]
                once = _first_of_pairs(q, found)  # an id with several vectors counts with its best score
                q, scores, found = q[once], scores[once], found[once]
                few = np.arange(len(q)) - np.searchsorted(q, q) <= k  # one of them may be the query itself
                q, scores, found = q[few], scores[few], found[few]
                pair, at = _expanded(q, query_copies)
                out = pd.DataFrame({"query_id": query_ids[at], "vec_id": found[pair], "score": scores[pair]})
                yield out[out["query_id"] != out["vec_id"]]

    many = np.iinfo(np.int64).max  # every copy of a query gets its own result
    asked = _packed(queries, QUERIES, many).toDF("dimensions", *(f"query_{c}" for c in ("ids", "copies", "vectors")))
    held = stored(_packed(vectors, CANDIDATES, k + 1).withColumn("row", F.monotonically_increasing_id()))
    numbered = held.select("row", (F.row_number().over(Window.orderBy("row")) - 1).alias("block"))  # one row a block
    blocks = (
        held.join(numbered, "row")
        .drop("row")
        .toDF("dimensions", *(f"candidate_{c}" for c in ("ids", "copies", "vectors")), "block")
    )
    last = held.count() - 1
    meetings = asked.filter(F.lit(last >= 0)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(last, 0)))))
    found = meetings.join(blocks, ["block", "dimensions"]).mapInPandas(
        best, f"query_id long, vec_id long, score {score}"
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(ranked))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
