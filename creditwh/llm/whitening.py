"""Whitening vectors: centred, projected on their main directions, each with variance 1.

The directions are the leading eigenvectors of the covariance, which is never
formed.  A block of trial vectors Q is multiplied by it in passes over the data,
Xᵀ(XQ), with one small matrix per task.  A Chebyshev polynomial of the covariance
damps all directions below those that the block holds; QR and a Rayleigh-Ritz step
then turn the block, until the residuals certify every wanted direction.

Vectors that are NULL, empty or hold NULL or non-finite components take no part,
nor do those of another length than the commonest (of equally common lengths, the
greatest counts).  Directions without variance are left out, so that a table of few
or equal vectors gives fewer components, or none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditwh.llm.vector_blocks import usable
from creditwh.sources.warehouse import stored

#: Degree of the polynomial, and how often it is applied at most.
DEGREE, CYCLES = 14, 60
#: Largest residual of a certified direction, as a part of the greatest variance.
CERTIFIED = 1e-13
#: Partial results that the driver adds itself.
DRIVER_PARTS = 64


@dataclass(frozen=True)
class Whitening:
    """A fitted projection: `components` holds one unit vector per row, in falling
    order of `variances`; `sums` are exact for whole numbers below 2^53."""

    count: int
    sums: np.ndarray
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def _added(blocks: DataFrame, tasks: int, part: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of `part` over all blocks of rows, added in two steps if there are many."""

    def of_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for data in batch["rows"]:
                value = part(np.frombuffer(data, np.float64).reshape(-1, width))
                total = value if total is None else total + value
        if total is not None:
            yield pd.DataFrame({"total": [total.tobytes()]})

    def of_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = [np.frombuffer(data, np.float64) for batch in batches for data in batch["total"]]
        if totals:
            yield pd.DataFrame({"total": [np.sum(totals, axis=0).tobytes()]})

    parts = blocks.mapInPandas(of_blocks, "total binary")
    if tasks > DRIVER_PARTS:
        parts = parts.repartition(DRIVER_PARTS).mapInPandas(of_parts, "total binary")
    return np.sum([np.frombuffer(row.total, np.float64) for row in parts.collect()], axis=0)


def _blocks(vectors: DataFrame, shift: np.ndarray) -> DataFrame:
    """`vectors` less `shift`, a few thousand to a row."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"rows": [(np.stack(batch["vector"]).astype(np.float64) - shift).tobytes()]})

    return vectors.mapInPandas(pack, "rows binary")


def _filtered(product: Callable, block: np.ndarray, image: np.ndarray, cut: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance, small on [0, cut], applied to `block`,
    whose product with the covariance is `image`; scaled to stay near 1 at `top`."""
    half = cut / 2
    scale = half / (top - half)
    step = scale
    before, now = block, (image - half * block) * (step / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / scale - step)
        before, now = now, 2 * (following / half) * (product(now) - half * now) - step * following * before
        step = following
    return now


def _leading(product: Callable, width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """(variances, unit vectors in columns) of the `wanted` leading directions."""
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((width, min(width, 4 * wanted))))[0]
    best = np.inf
    for _ in range(CYCLES):
        image = product(block)
        small = block.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        error = np.linalg.norm(image - block * values, axis=0)[:wanted].max(initial=0)
        limit = max(values[0], 0.0)
        # Rounding can hold the residuals slightly above the limit; they then no longer fall.
        if error <= CERTIFIED * limit or block.shape[1] == width or best / 2 < error <= 1e3 * CERTIFIED * limit:
            return values[:wanted], block[:, :wanted]
        best = min(best, error)
        if values[-1] <= CERTIFIED * limit:  # the block holds every direction with variance
            block = np.linalg.qr(image)[0]
        else:
            block = np.linalg.qr(_filtered(product, block, image, values[-1], values[0]))[0]
    raise ArithmeticError(f"Directions not certified after {CYCLES} cycles: residual {best} of {limit}")


def _same_length(vectors: DataFrame, vector: Column) -> tuple[DataFrame, int]:
    """The usable vectors of the commonest length, as column `vector`, and that length."""
    clean = vectors.filter(usable(vector)).select(vector.cast("array<double>").alias("vector"))
    commonest = clean.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = commonest.width if commonest else 0
    return clean.filter(F.size("vector") == width), width


def fit_whitening(vectors: DataFrame, vector: str, components: int) -> Whitening:
    """Fit the `components` main directions of column `vector`, over all usable rows."""
    rows, width = _same_length(vectors, F.col(vector))
    if width == 0:
        nothing = np.zeros(0)
        return Whitening(0, nothing, nothing, np.zeros((0, 0)), nothing, 0.0, 0.0)
    raw = stored(_blocks(rows, np.zeros(width)))
    tasks = raw.rdd.getNumPartitions()
    totals = _added(raw, tasks, lambda x: np.append(x.sum(axis=0), len(x)), width)
    sums, count = totals[:-1], int(totals[-1])
    rough = sums / count
    # Rounding of a large mean would shift all rows; what it leaves is measured and taken off too.
    left = _added(raw, tasks, lambda x: (x - rough).sum(axis=0), width) / count

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - rough - left
            return (centred.T @ (centred @ block)).ravel()

        return _added(raw, tasks, part, width).reshape(block.shape) / count

    total = float(_added(raw, tasks, lambda x: np.square(x - rough - left).sum(keepdims=True).ravel(), width)[0]) / count
    variances, directions = _leading(product, width, min(components, width))
    real = variances > max(total, 0.0) * 1e-14
    variances, directions = variances[real], directions[:, real]
    scaled = directions / np.sqrt(variances)
    kept = len(variances)

    def moments(x: np.ndarray) -> np.ndarray:
        white = (x - rough - left) @ scaled
        return np.vstack([white.T @ white, white.sum(axis=0)]).ravel()

    error = 0.0
    if kept:
        found = _added(raw, tasks, moments, width).reshape(kept + 1, kept) / count
        error = float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(kept)).max())
    return Whitening(count, sums, rough + left, directions.T.copy(), variances, total, error)


def whitened(vector: Column, model: Whitening) -> Column:
    """`vector` as an array of one value per component; NULL for a vector that takes no part."""
    shift = model.mean
    scaled = (model.components / np.sqrt(model.variances)[:, None]).T if len(model.variances) else None

    @F.pandas_udf("array<double>")
    def project(batch: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(batch) - shift) @ scaled)) if len(batch) else pd.Series([], dtype=object)

    fits = usable(vector) & (F.size(vector) == len(shift))
    if scaled is None:
        return F.when(fits, F.array().cast("array<double>"))
    nothing = F.array_repeat(F.lit(0.0), len(shift))
    return F.when(fits, project(F.when(fits, vector.cast("array<double>")).otherwise(nothing)))
