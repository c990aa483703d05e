"""Whitening of embedding vectors by exact covariances from bit planes.

Components are scaled to integers, and each different vector counts once.  For
the sums of products of two dimensions, a task cuts every dimension into bit
planes and packs each plane across rows into 64-bit words.  The bits that two
planes share, counted and weighted by their places, add up to the exact sum.
Covariances are centred as integers, so large offsets cost no precision, and
only then turned into numbers for the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.vector_search import quantised
from parcelwise.session import saved

SCALE = 256.0
COMPONENTS = 4
# Rows whose planes are packed at a time.
_ROWS = 8192
# Weighted counts are kept in parts of this many bits, so that 64-bit sums never overflow.
_LIMB = 30


def _matrix(vectors: pa.Array, low: int) -> np.ndarray:
    """The vectors as rows of unsigned integers above ``low``; 64-bit arithmetic wraps around to the right result."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return values.reshape(len(vectors), -1).view(np.uint64) - np.uint64(low % 2**64)


def scatter(values: np.ndarray, bits: int) -> np.ndarray:
    """Sums of products of every two columns of ``values``, which has unsigned entries of ``bits`` bits.

    Returns an array of (part, column, column), for columns in order; part
    ``k`` counts for ``2^(30 k)``.
    """
    rows, columns = values.shape
    words = -(-rows // 64)
    planes = np.zeros((columns, bits, 8 * words), np.uint8)
    for bit in range(bits):
        planes[:, bit, :-(-rows // 8)] = np.packbits((values.T >> np.uint64(bit)).astype(np.uint8) & 1, axis=1)
    packed = planes.view(np.uint64)
    out = np.zeros((-(-(2 * bits - 1) // _LIMB), columns, columns), np.int64)
    for bit in range(bits):
        part, place = np.divmod(bit + np.arange(bits), _LIMB)
        weights = np.where(part == np.arange(len(out))[:, None], np.int64(1) << place, 0)
        for column in range(columns):
            shared = np.bitwise_count(packed[column, bit] & packed[column:]).sum(axis=2, dtype=np.int64)
            out[:, column, column:] += weights @ shared.T
    return out


@dataclass(frozen=True)
class Whitening:
    """Mean and leading components of a set of vectors."""

    scale: float
    dims: int
    low: int
    # Number of different vectors, and the sum of each dimension above ``low``.
    n: int
    sums: tuple[int, ...]
    # One row for each component; variances are in falling order.
    components: np.ndarray
    variances: np.ndarray
    explained: tuple[float | None, ...]
    # How far the covariance of whitened vectors is from the identity, at most.
    identity_error: float | None

    def transform(self, vector: Column) -> Column:
        """``deviation`` and ``whitened`` of each vector; null for vectors that take no part.

        ``deviation`` is the exact sum over dimensions of ``(n x - sum)^2``,
        null where it needs more than 64 bits.  ``whitened`` has one entry for
        each component, null for one without variance.
        """
        n, low, dims = self.n, self.low, self.dims
        sums = np.array([s % 2**64 for s in self.sums], np.uint64)
        mean = np.array([s / n for s in self.sums])
        live = self.variances > 0
        axes = np.where(live[:, None], self.components, 0) / np.sqrt(np.where(live, self.variances, 1))[:, None]

        @F.arrow_udf("struct<deviation: bigint, whitened: array<double>>")
        def project(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for part in parts:
                given = np.flatnonzero(part.is_valid().to_numpy(zero_copy_only=False))
                values = _matrix(part.drop_null(), low) if len(given) else np.empty((0, dims), np.uint64)
                centred = values.astype(float) - mean
                whitened = np.full((len(part), len(live)), np.nan)
                whitened[given] = np.where(live, centred @ axes.T, np.nan)
                off = values * np.uint64(n) - sums
                deviation = np.zeros(len(part), np.int64)
                deviation[given] = (off * off).sum(axis=1).view(np.int64)
                fits = np.zeros(len(part), bool)
                fits[given] = ((centred * n) ** 2).sum(axis=1) < 2.0**63
                flat = whitened.ravel()
                yield pa.StructArray.from_arrays(
                    [pa.array(deviation, mask=~fits),
                     pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * len(live),
                                              pa.array(flat, mask=np.isnan(flat)))],
                    names=["deviation", "whitened"], mask=pa.array(np.isin(np.arange(len(part)), given, invert=True)))

        cells = quantised(vector, self.scale)
        # Spark evaluates a deterministic function anew for a filter on its result.
        return project.asNondeterministic()(F.when(F.size(cells) == dims, cells))


def fit(vectors: DataFrame, vector: str = "embedding", scale: float = SCALE,
        components: int = COMPONENTS) -> Whitening | None:
    """The whitening of ``vectors``, from each different vector once.

    A vector that is null or holds a null or non-finite component takes no
    part, and neither does one whose length is not the most common (of equally
    common lengths, the greatest counts).  Without any vector, or with empty
    ones only, there is nothing to fit and the result is ``None``.  The driver
    receives one number for each pair of dimensions.
    """
    cells = saved(vectors.select(quantised(F.col(vector), scale).alias("cells"))
                  .where(F.size("cells") > 0).distinct(), "whitening-vectors")
    size = (cells.groupBy(F.size("cells").alias("dims"))
            .agg(F.count(F.lit(1)).alias("n"), F.min(F.array_min("cells")).alias("low"),
                 F.max(F.array_max("cells")).alias("high"))
            .orderBy(F.desc("n"), F.desc("dims")).first())
    if size is None:
        return None
    dims, n, low = size["dims"], size["n"], size["low"]
    bits = max(1, (size["high"] - low).bit_length())

    def add_up(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = 0, 0
        for part in parts:
            for at in range(0, len(part), _ROWS):
                values = _matrix(part.column(0).slice(at, _ROWS), low)
                # A column of ones gives the sums of the others.
                total = total + scatter(np.column_stack([np.ones(len(values), np.uint64), values]), bits)
                rows += len(values)
        if rows:
            part, left, right = np.nonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x.astype(np.int32)) for x in (part, left, right)] + [pa.array(total[part, left, right])],
                names=["part", "a", "b", "total"])

    products = [[0] * (dims + 1) for _ in range(dims + 1)]
    for row in (cells.where(F.size("cells") == dims).mapInArrow(add_up, "part int, a int, b int, total long")
                .groupBy("part", "a", "b").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total")).collect()):
        products[row["a"]][row["b"]] += int(row["total"]) << (_LIMB * row["part"])
    sums = products[0][1:]
    covariance = np.zeros((dims, dims))
    for i in range(dims):
        for j in range(i, dims):
            covariance[i, j] = covariance[j, i] = (n * products[i + 1][j + 1] - sums[i] * sums[j]) / n**2

    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:components], axes.T[::-1][:components]
    trace = float(np.trace(covariance))
    # What is left of a direction without variance is rounding.
    variances = np.where(variances > dims * np.finfo(float).eps * trace, variances, 0.0)
    live = variances > 0
    scaled = axes[live] / np.sqrt(variances[live])[:, None]
    error = np.abs(scaled @ covariance @ scaled.T - np.eye(len(scaled))).max() if live.any() else None
    return Whitening(scale, dims, low, n, tuple(sums), axes, variances,
                     tuple(float(v) / trace if trace else None for v in variances),
                     None if error is None else float(error))
