"""Whitening of embeddings: uncorrelated components of unit variance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.bidiagonal import EPS, right_vectors
from gridlens.session import materialize, ship_package

LARGEST = float(1 << 31)
FAN_IN = 32  # triangular factors that one task joins into one


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the fitted vectors.

    ``sums`` per dimension over ``count`` vectors, ``variances`` along the unit
    ``directions`` (columns), each one's ``explained`` share of the whole variance,
    and ``identity_error``: how far the whitened vectors' covariance is from the
    identity in its worst entry.
    """

    count: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.count for s in self.sums])

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.directions / np.sqrt(self.variances)

    def deviation(self, x: np.ndarray) -> pd.Series:
        """Sum over dimensions of (count x - sum) squared, exact; null if it does not fit into 64 bits.

        Integers are kept modulo 2^64, which is exact whenever the result itself fits.
        """
        low = lambda i: np.uint64(i % (1 << 64)).astype(np.int64)
        with np.errstate(over="ignore"):
            n, s = low(self.count), np.array([low(v) for v in self.sums])
            exact = n * n * (x * x).sum(1) - (n + n) * (x * s).sum(1) + (s * s).sum()
        size = float(self.count) ** 2 * np.square(x - self.mean).sum(1)
        return pd.Series(exact, dtype="Int64").mask(size > 9.2e18)


def scaled(vec: Column, scale: int = 256) -> Column:
    """``vec`` times ``scale``, rounded down to longs; null where a component is null, not finite or beyond 2^31."""
    times = F.transform(vec, lambda c: c.cast("double") * F.lit(float(scale)))
    usable = F.forall(times, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(LARGEST)))
    return F.when(usable, F.transform(times, lambda c: F.floor(c)))


def _matrix(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    return batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _summed(vectors: DataFrame, dims: int, figures, kind: str) -> list:
    """Sums over all vectors of the figures that ``figures`` computes for a batch, added up in tasks first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(figures(_matrix(b, dims)) for b in batches if b.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["i", "v"])

    parts = vectors.mapInArrow(run, f"i long, v {kind}")
    add = F.sum(F.col("v").cast("decimal(38,0)") if kind == "long" else F.col("v"))
    return [r["v"] for r in parts.groupBy("i").agg(add.alias("v")).orderBy("i").collect()]


def _triangular_factor(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """R of the QR factorisation of all centred vectors: tasks reduce blocks of rows, then join their factors in levels."""
    dims, schema = len(mean), "part long, r array<double>"
    factor = lambda rows: np.linalg.qr(rows, mode="r")

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, dims))
        for batch in batches:
            if batch.num_rows:
                r = factor(np.vstack([r, _matrix(batch, dims) - mean]))
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()),
                                          pa.array([r.ravel()], pa.list_(pa.float64()))], names=["part", "r"])

    def join(factors: pd.DataFrame) -> pd.DataFrame:
        factors = factors.sort_values("part")
        r = factor(np.concatenate([f.reshape(-1, dims) for f in factors["r"]]))
        return pd.DataFrame({"part": [factors["part"].iloc[0] // FAN_IN], "r": [r.ravel()]})

    left = vectors.rdd.getNumPartitions()
    factors = vectors.mapInArrow(reduce_rows, schema)
    while left > 1:
        factors = factors.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(join, schema)
        left = -(-left // FAN_IN)
    r = np.array(factors.first()["r"]).reshape(-1, dims)
    return np.vstack([r, np.zeros((dims - len(r), dims))])


def fit(vectors: DataFrame, components: int = 4, vec_col: str = "x") -> Whitening | None:
    """The whitening of the distinct vectors in ``vec_col`` (arrays of longs, equally long); None for an empty table.

    No covariance matrix is formed: rows are centred and reduced to a triangular
    factor block by block, and that factor's singular values and right vectors
    are the components, the strongest first. Only the factor, which is as large as the square
    of the dimensions, reaches the driver. Components without variance are left out.
    """
    ship_package(vectors.sparkSession)
    vectors = materialize(vectors.select(vec_col).distinct())
    first = vectors.first()
    if first is None:
        return None
    dims, count = len(first[0]), vectors.count()
    sums = [int(s) for s in _summed(vectors, dims, lambda x: x.sum(0), "long")]
    mean = np.array([s / count for s in sums])
    values, directions = right_vectors(_triangular_factor(vectors, mean), min(components, dims))
    real = values[:components] > max(values[0] * dims * EPS, 0.0)
    kept = values[:components][real]
    found = Whitening(count, sums, directions[:, real], kept / count, kept / max(values.sum(), EPS))
    if not len(kept):
        return found

    def moments(x: np.ndarray) -> np.ndarray:
        w = found.project(x)
        return np.concatenate([w.sum(0), (w.T @ w).ravel()])

    moment = np.array(_summed(vectors, dims, moments, "double")) / count
    means, products = moment[:len(kept)], moment[len(kept):].reshape(len(kept), -1)
    error = np.abs(products - np.outer(means, means) - np.eye(len(kept))).max()
    return Whitening(count, sums, found.directions, found.variances, found.explained, float(error))


def whiten(vectors: DataFrame, components: int = 4, vec_col: str = "embedding",
           scale: int = 256) -> tuple[DataFrame, Whitening | None]:
    """``vectors`` with ``whitened`` (array of doubles) and ``deviation`` (long), and the fitted whitening.

    Vectors are first turned into integers by ``scale``, and equal ones count once in
    the fit. Rows without a usable vector are dropped: null, or holding a null,
    non-finite or huge component (beyond 2^31 after scaling), or of another
    length than the commonest one. ``deviation`` is null beyond 64 bits.
    All other columns stay, repeated rows too; columns with the names of
    the new ones are replaced. If no component has any variance, ``whitened`` is empty.
    """
    spark = vectors.sparkSession
    rows = vectors.withColumn("_x", scaled(F.col(vec_col), scale)).where("size(_x) > 0")
    length = rows.groupBy(F.size("_x").alias("d")).count().orderBy(F.desc("count"), "d").first()
    rows = rows.where(F.size("_x") == (length["d"] if length else 0))
    found = fit(rows, components, "_x")
    schema = "whitened array<double>, deviation long"
    if found is None:
        return rows.withColumns({"whitened": F.array().cast("array<double>"), "deviation": F.lit(0).cast("long")}).drop("_x"), None
    ship_package(spark)

    @F.pandas_udf(schema)
    def applied(x: pd.Series) -> pd.DataFrame:
        m = np.stack(x.to_numpy()) if len(x) else np.zeros((0, len(found.sums)), dtype=np.int64)
        return pd.DataFrame({"whitened": list(found.project(m)), "deviation": found.deviation(m)})

    out = rows.withColumn("_w", applied("_x"))
    return out.withColumns({"whitened": F.col("_w.whitened"), "deviation": F.col("_w.deviation")}).drop("_x", "_w"), found
