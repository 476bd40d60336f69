"""Whitening of embeddings: leading principal components, each scaled to unit variance.

The components are right singular vectors of the centred rows, found by
Golub-Kahan-Lanczos bidiagonalisation.  A step multiplies the rows X by a direction v
and the result by Xᵀ; both products take one pass over the data.  Vectors with an
entry per row stay where the rows are: each left vector is X times a short vector w,
and w is all the driver needs to orthogonalise it against the earlier ones.  After as
many steps as there are dimensions, the directions are a full basis, and the small
bidiagonal matrix has exactly the singular values of X.

Embeddings are quantised first (256 steps per unit), so copies are found exactly,
and each distinct vector enters the fit once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.workspace import materialize

STEPS_PER_UNIT = 256

# Vectors stored in one row of the fitted table.
BLOCK_ROWS = 4096


def quantised(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``x``, the vector in whole steps; without rows whose vector is null or has null or non-finite entries."""
    entries = F.col(vector_col)
    usable = entries.isNotNull() & ~F.exists(
        entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    )
    steps = F.transform(entries, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT))
    return rows.where(F.coalesce(usable, F.lit(False))).select(F.col(id_col).alias("id"), steps.alias("x"))


def blocks_of(vectors: DataFrame, width: int) -> DataFrame:
    """The vectors packed into few rows of plain bytes, which every pass reads fast; short ones end in zeros."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                block = as_matrix(batch.column(0).slice(first, BLOCK_ROWS), width)
                yield pa.RecordBatch.from_arrays([pa.array([block.tobytes()], pa.binary())], names=["block"])

    return materialize(vectors.mapInArrow(pack, "block binary"), "vector-blocks")


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Arrow lists of longs as the rows of a matrix, filled up with zeros."""
    lengths = np.asarray(vectors.value_lengths())
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = np.asarray(vectors.flatten())
    return matrix


def summed(blocks: DataFrame, width: int, figures: Callable[[np.ndarray], np.ndarray], size: int, dtype: str) -> np.ndarray:
    """The sum over all blocks of the ``size`` figures that ``figures`` returns for a block's matrix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for block in batch.column(0).to_pylist():
                total = total + figures(np.frombuffer(block, np.int64).reshape(-1, width))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], names=["figures"])

    partial = blocks.mapInArrow(run, f"figures array<{dtype}>")
    return np.array(partial.agg(*[F.sum(F.col("figures")[i]) for i in range(size)]).first())


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], width: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Right directions V (columns) and the bidiagonal matrix B with XᵀX = V BᵀB Vᵀ.

    ``product(w)`` returns Xᵀ(Xw).  Directions on both sides are orthogonalised against
    all earlier ones, twice.  Where a step leaves nothing new, as with constant dimensions
    or equal deviations, a new random direction goes on.
    """
    random = np.random.default_rng(seed)
    v, left, images = (np.zeros((width, width)) for _ in range(3))
    b = np.zeros((width, width))
    largest = 0.0
    following = random.standard_normal(width)
    for j in range(width):
        for _ in range(2):
            following = following - v[:, :j] @ (v[:, :j].T @ following)
        v[:, j] = following / np.linalg.norm(following)
        w = v[:, j] - (left[:, j - 1] * b[j - 1, j] if j else 0)
        image = product(w)
        for _ in range(2):
            shared = left[:, :j].T @ image
            w, image = w - left[:, :j] @ shared, image - images[:, :j] @ shared
        alpha = np.sqrt(max(0.0, w @ image))
        largest = max(largest, alpha)
        if alpha > 1e-12 * largest:
            b[j, j], left[:, j], images[:, j] = alpha, w / alpha, image / alpha
        if j + 1 < width:
            rest = images[:, j] - alpha * v[:, j]
            for _ in range(2):
                rest = rest - v[:, : j + 1] @ (v[:, : j + 1].T @ rest)
            beta = np.linalg.norm(rest)
            if beta > 1e-12 * largest:
                b[j, j + 1], following = beta, rest
            else:
                following = random.standard_normal(width)
    return v, b


@dataclass(frozen=True)
class Whitening:
    """What a fit found: number of distinct vectors, sums per dimension, components (columns) and their variances."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening:
    """Fit on the distinct values of column ``x``; dimensions without any variance give no component."""
    width = vectors.agg(F.max(F.size("x"))).first()[0] or 0
    if width == 0:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    padded = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x")))
    blocks = blocks_of(vectors.select(padded.alias("x")).distinct(), width)
    *sums, n = summed(blocks, width, lambda x: np.append(x.sum(axis=0), len(x)), width + 1, "bigint")
    n, sums = int(n), np.array(sums, np.int64)
    mean = sums / n

    def product(w: np.ndarray) -> np.ndarray:
        return summed(blocks, width, lambda x: (x - mean).T @ ((x - mean) @ w), width, "double")

    v, b = bidiagonalise(product, width)
    _, deviations, turned = np.linalg.svd(b)
    variances = deviations**2 / n
    found = min(components, int((deviations > 1e-10 * max(1.0, deviations[0])).sum()))
    axes = v @ turned[:found].T
    scaled = axes / np.sqrt(variances[:found])

    def moments(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    error = 0.0
    if found:
        totals = summed(blocks, width, moments, found + found * found, "double") / n
        covariance = totals[found:].reshape(found, found) - np.outer(totals[:found], totals[:found])
        error = float(np.abs(covariance - np.eye(found)).max())
    return Whitening(n, sums, axes, variances[:found], float(variances.sum()), error)


def whitened_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4) -> DataFrame:
    """For each usable row and component: its whitened coordinate and what the fit says about the component.

    Columns: ``id``, ``component`` (from 1, by falling variance), ``n`` (distinct vectors),
    ``deviation`` (the sum over dimensions of (n·x - sum)², exact), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error`` (how far
    the covariance of the whitened vectors is from the identity at most).  Rows without a
    usable vector are left out; repeated rows each have their own result.  Vectors shorter
    than the longest count as ending in zeros.  Where fewer dimensions vary, there are fewer
    components; a table of equal vectors, or an empty one, gives an empty result.
    """
    vectors = materialize(quantised(rows, id_col, vector_col), "quantised-vectors")
    fit = fit_whitening(vectors, components)
    found, width = len(fit.variances), len(fit.sums)
    id_type = vectors.schema["id"].dataType.simpleString()
    n, sums = fit.n, fit.sums
    squared_sums = sum(int(s) ** 2 for s in sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch.column(1), width)
            white = (x - sums / n) @ (fit.components / np.sqrt(fit.variances))
            # n² Σx² - 2n Σx·sum + Σsum², in whole numbers of any size.
            own, cross = (x.astype(object) ** 2).sum(axis=1), x.astype(object) @ sums.astype(object)
            deviation = [str(n * n * a - 2 * n * c + squared_sums) for a, c in zip(own, cross)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(deviation, pa.string()), pa.array(white.tolist(), pa.list_(pa.float64()))],
                names=["id", "deviation", "white"],
            )

    explained = F.array(*[F.lit(float(e / fit.total_variance)) for e in fit.variances]) if found else F.array(F.lit(0.0))
    projected = vectors if found else vectors.limit(0)
    return projected.mapInArrow(project, f"id {id_type}, deviation string, white array<double>").select(
        "id", F.col("deviation").try_cast("decimal(38,0)").alias("deviation"), F.posexplode("white").alias("place", "whitened")
    ).select(
        "id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )
