"""Whitening of embeddings with an exact covariance from bit-sliced cross-products.

Every entry becomes a whole number. A task shifts each dimension to start at 0 and packs its bit
planes across rows into 64-bit words. The sum of the products of two dimensions is then the sum of
their planes' common bits, weighted by powers of two. All sums stay whole numbers until the
covariance has been centred.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.llm.work import stored

SCALE = 1024  # steps for each unit of an entry
SHIFT = 100_000
BLOCK_ROWS = 1 << 14
WORD_BITS = 62  # whole numbers up to this width are safe in 64-bit arithmetic
# A component with less than this part of all variance is rounding noise and can't be scaled.
NO_VARIANCE = 1e-13


@dataclass
class Whitening:
    """Centre and scaled principal components of ``n`` vectors of whole numbers."""

    n: int
    sums: list[int]
    directions: np.ndarray  # one column for each component
    variances: np.ndarray
    explained: np.ndarray


def whole_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and whole numbers of the vectors without null or non-finite entries, by length."""
    lengths = np.asarray(pc.list_value_length(column).fill_null(0))
    values = np.asarray(column.flatten().cast(pa.float64()).fill_null(np.nan))
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        found = values[starts[rows][:, None] + np.arange(length)]
        finite = np.isfinite(found).all(axis=1)
        steps = np.floor(found[finite] * SCALE)
        if steps.size and np.abs(steps).max() >= 2.0 ** WORD_BITS:
            raise OverflowError("an embedding holds an entry that is too large to be counted in steps")
        yield rows[finite], steps.astype(np.int64) + SHIFT


def bit_planes(y: np.ndarray) -> np.ndarray:
    """Planes of non-negative numbers, packed across rows: (dimensions, bits, words)."""
    rows, dims = y.shape
    planes = np.zeros((dims, max(1, int(y.max()).bit_length()), -(-rows // 64) * 8), np.uint8)
    for bit in range(planes.shape[1]):
        packed = np.packbits((y >> bit & 1).astype(np.uint8), axis=0)
        planes[:, bit, :len(packed)] = packed.T
    return planes.view(np.uint64)


def cross_products(x: np.ndarray) -> np.ndarray:
    """Sum over rows of the products of every two dimensions, as Python integers (upper triangle)."""
    low = x.min(axis=0)
    planes = bit_planes(x - low)
    dims, bits, _ = planes.shape
    kind = np.int64 if 2 * bits + BLOCK_ROWS.bit_length() < WORD_BITS else object
    weights = np.array([1 << b for b in range(bits)], kind)
    products = np.zeros((dims, dims), object)
    for i in range(dims):
        rest = planes[i:]
        products[i, i:] = sum(np.bitwise_count(rest & planes[i, a]).sum(axis=2, dtype=np.int64).astype(kind)
                              @ weights * weights[a] for a in range(bits)).astype(object)
    low, sums = low.astype(object), x.astype(object).sum(axis=0)
    # x = y + low, so the sum of x x' is that of y y', plus what the shift adds.
    return np.triu(products + np.outer(low, sums) + np.outer(sums, low) - len(x) * np.outer(low, low))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's count (i = j = -1), sums (i = -1) and cross-products, for each length of vectors."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, x in whole_vectors(batch.column(0)):
            for block in (x[at:at + BLOCK_ROWS] for at in range(0, len(x), BLOCK_ROWS)):
                dims = x.shape[1]
                total = totals.setdefault(dims, np.zeros((dims + 1, dims + 1), object))
                total[0, 0] += len(block)
                total[0, 1:] += block.astype(object).sum(axis=0)
                total[1:, 1:] += cross_products(block)
    for dims, total in totals.items():
        i, j = np.triu_indices(dims + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(i), dims)), pa.array(i - 1), pa.array(j - 1),
             pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))], ["dims", "i", "j", "total"])


def fit(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Learn the whitening of all usable vectors of ``embedding``; None where nothing varies.

    Vectors count if they have the most frequent length (ties: the greater one) and hold neither
    null nor non-finite entries. The driver receives one number for each pair of dimensions.
    """
    sums = stored(vectors.select("embedding").mapInArrow(_sums, "dims long, i long, j long, total decimal(38,0)")
                  .groupBy("dims", "i", "j").agg(F.sum("total").alias("total")), "cross-products")
    most = sums.filter("i = -1 and j = -1").orderBy(F.desc("total"), F.desc("dims")).first()
    if most is None:
        return None
    n, dims = int(most.total), most.dims
    table = np.zeros((dims + 1, dims + 1), object)
    for row in sums.filter(F.col("dims") == dims).collect():
        table[row.i + 1, row.j + 1] = table[row.j + 1, row.i + 1] = int(row.total)
    centred = n * table[1:, 1:] - np.outer(table[0, 1:], table[0, 1:])
    covariance = centred.astype(float) / float(n) ** 2
    variances, directions = np.linalg.eigh(covariance)
    trace = float(np.trace(covariance))
    chosen = [k for k in range(dims - 1, -1, -1) if variances[k] > NO_VARIANCE * trace][:components]
    if not chosen:
        return None
    return Whitening(n, table[0, 1:].tolist(), directions[:, chosen], variances[chosen], variances[chosen] / trace)


def apply(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """vec_id, deviation and whitened (an array) of every vector that ``fit`` would count.

    ``deviation`` is the exact squared distance from the centre, times the square of ``n``.
    """
    n, scaled = fitted.n, fitted.directions / np.sqrt(fitted.variances)
    dims = len(fitted.sums)

    def project(batches):
        for batch in batches:
            for rows, x in whole_vectors(batch.column(1)):
                if x.shape[1] != dims or not len(x):
                    continue
                reach = n * int(np.abs(x).max()) + max(map(abs, fitted.sums))
                gap = x * n - np.array(fitted.sums) if reach.bit_length() < WORD_BITS else \
                    x.astype(object) * n - np.array(fitted.sums, object)
                wide = gap if 2 * int(np.abs(gap).max()).bit_length() + dims.bit_length() < WORD_BITS else \
                    gap.astype(object)
                whitened = (gap.astype(float) / n) @ scaled
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)),
                     pa.array([Decimal(int(v)) for v in (wide * wide).sum(axis=1)], pa.decimal128(38, 0)),
                     pa.array(list(whitened), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    return vectors.select("vec_id", "embedding").mapInArrow(
        project, "vec_id long, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float | None:
    """Largest absolute entry of the covariance of ``whitened`` minus the identity; None without rows."""
    part = F.col("whitened")
    return whitened.agg(F.array_max(F.array(*[
        F.abs(F.covar_pop(part[i], part[j]) - float(i == j)) for i in range(components) for j in range(i + 1)]))).first()[0]


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Each vector's coordinates on the leading principal components, scaled to unit variance.

    Returns a row per vector and component: vec_id, component (from 1, by falling variance), n
    (vectors counted), deviation, whitened, explained (part of all variance) and identity_error.
    Vectors that are null or empty, hold null or non-finite entries or have another length than
    most are left out. Repeated rows count and return each time. An empty table, or one whose
    vectors are all equal, gives no rows; components without variance are left out. Other columns
    are ignored.
    """
    fitted = fit(vectors, components)
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], (
            "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
            "identity_error double"))
    table = stored(apply(vectors, fitted), "whitened")
    explained = F.array(*map(F.lit, fitted.explained.tolist()))
    return table.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(identity_error(table, len(fitted.variances))).cast("double").alias("identity_error"))
