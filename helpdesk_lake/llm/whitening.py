"""Whiten vectors with a covariance that is exact up to its last rounding.

Entries become integers (fixed-point numbers), so sums over any number of tasks are
exact in any order.  No products of two dimensions are summed: the squares of every
dimension and of every sum of two dimensions are, and twice a covariance is what
the variance of the sum has over the two single ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpdesk_lake.llm.storage import read_table, stored

SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8
_SAFE = 1 << 62


def fixed_point(table: DataFrame, vector: str, scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """The rows whose vector is whole and finite, with ``x``: its entries as integers.

    Null vectors and those with a null, NaN or infinite entry are left out.
    """
    whole = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < F.lit(float("inf")), F.lit(False)))
    integers = F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset)
    return table.where(F.col(vector).isNotNull() & whole).withColumn("x", integers)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _exact(matrix: np.ndarray, largest: int) -> np.ndarray:
    """The matrix, as Python integers if results up to ``largest`` would not fit 64 bits."""
    return matrix if largest < _SAFE else matrix.astype(object)


def _totals(vectors: DataFrame, sums_of, schema: str, keys: list[str]) -> list:
    """Exact sums over all vectors: each task adds up its own and sends one number per key."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = sums_of(_matrix(batch)).astype(object)
                total = own if total is None else total + own
        if total is not None:
            places = np.indices(total.shape).reshape(total.ndim, -1)
            values = pa.array([Decimal(int(v)) for v in total.ravel()], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([*map(pa.array, places), values], [*keys, "total"])

    return vectors.select("x").mapInArrow(add, schema).groupBy(*keys).agg(F.sum("total").alias("total")).collect()


def column_sums(vectors: DataFrame, dimensions: int) -> list[int]:
    def sums(x: np.ndarray) -> np.ndarray:
        return _exact(x, int(np.abs(x).max()) * len(x)).sum(axis=0)

    out = [0] * dimensions
    for row in _totals(vectors, sums, "i long, total decimal(38,0)", ["i"]):
        out[row["i"]] = int(row["total"])
    return out


def covariance(vectors: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """The covariance matrix (divisor n) from squares of single and summed dimensions.

    Entries are centred on the integer next to their mean before they are squared;
    what that leaves of the mean is taken off exactly.
    """
    centres = [(2 * s + n) // (2 * n) for s in sums]
    centre = np.array(centres, dtype=np.int64)
    size = len(sums)

    def squares(x: np.ndarray) -> np.ndarray:
        y = x - centre
        y = _exact(y, 4 * int(np.abs(y).max()) ** 2 * len(y))
        out = np.zeros((size, size), dtype=y.dtype)
        for i in range(size):
            out[i, i] = (y[:, i] * y[:, i]).sum()
            pair = y[:, i : i + 1] + y[:, i + 1 :]
            out[i, i + 1 :] = (pair * pair).sum(axis=0)
        return out

    rest = [s - n * c for s, c in zip(sums, centres, strict=True)]
    square = {(row["i"], row["j"]): int(row["total"]) for row in _totals(vectors, squares, "i long, j long, total decimal(38,0)", ["i", "j"])}
    # n * n times each variance, as integers.
    single = [n * square[i, i] - rest[i] ** 2 for i in range(size)]
    out = np.empty((size, size))
    for i in range(size):
        out[i, i] = single[i] / (n * n)
        for j in range(i + 1, size):
            out[i, j] = out[j, i] = (n * square[i, j] - (rest[i] + rest[j]) ** 2 - single[i] - single[j]) / (2 * n * n)
    return out


def whiten(table: DataFrame, key: str, vector: str, components: int = COMPONENTS, scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """One row per vector and principal component, at most ``components`` of them.

    ``whitened`` is the centred vector's projection on the component over its
    standard deviation, ``explained`` the component's share of all variance,
    ``deviation`` the sum over dimensions of (n * x - sum)**2, null beyond 64 bits, and
    ``identity_error`` how far the covariance of all whitened values is from the
    identity at most.  A component along which nothing varies has no whitened values.
    Vectors must be of one length.  An empty table gives no rows.
    """
    vectors = stored(fixed_point(table, vector, scale, offset).select(F.col(key).alias("key"), "x"), "fixed-point")
    n, size, longest = vectors.agg(F.count("*"), F.min(F.size("x")), F.max(F.size("x"))).first()
    if size != longest:
        raise ValueError(f"vectors of {size} to {longest} entries cannot be whitened together")
    kept = min(components, size or 0)
    matrix = np.zeros((0, 0))
    if kept:
        sums = column_sums(vectors, size)
        matrix = covariance(vectors, n, sums)
    values, axes = np.linalg.eigh(matrix) if kept else (np.zeros(0), matrix)
    values, axes = values[::-1][:kept], axes[:, ::-1][:, :kept]
    trace = float(np.trace(matrix))
    varies = values > trace * size * np.finfo(float).eps if kept else values
    scaled = np.divide(axes, np.sqrt(np.where(varies, values, 1)))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not (batch.num_rows and kept):
                continue
            x = _matrix(batch)
            centred = _exact(x, n * int(np.abs(x).max()) * 2) * n - np.array(sums, dtype=object if max(map(abs, sums)) >= _SAFE else np.int64)
            largest = int(abs(centred).max()) ** 2 * size
            deviation = [int(d) if d < 1 << 63 else None for d in (_exact(centred, largest) ** 2).sum(axis=1)]
            projected = (centred.astype(float) / n) @ scaled
            flat = pa.array(projected.ravel(), mask=np.tile(~varies, len(x)))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * kept), flat)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(deviation, pa.int64()), lists], ["key", "deviation", "whitened"])

    kind = vectors.schema["key"].dataType.simpleString()
    out = stored(vectors.mapInArrow(project, f"key {kind}, deviation long, whitened array<double>"), "whitened")
    pairs = [(a, b) for a in range(kept) for b in range(a, kept) if varies[a] and varies[b]]
    errors = [F.abs(F.covar_pop(F.get("whitened", F.lit(a)), F.get("whitened", F.lit(b))) - float(a == b)) for a, b in pairs]
    error = max(out.agg(*errors).first()) if errors else None
    explained = F.array(*[F.lit(float(v) / trace if trace else None).cast("double") for v in values]) if kept else F.array().cast("array<double>")
    rows = out.select("key", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        F.col("key").alias(key),
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the principal components of all embeddings."""
    return whiten(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
