"""Embedding whitening by shifted CholeskyQR.

The centred rows are orthogonalised in a few passes over the data.  Each pass
adds up one Gram matrix, whose shifted Cholesky factor R sharpens the rows of the
next pass by a triangular solve.  The product of the factors is the R of a QR
decomposition of all rows; its singular value decomposition gives the components,
with none of the precision that one plain covariance matrix would lose.  Only
matrices of dimension by dimension ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.session import materialize
from keyflow.sources.tables import load

# Steps per unit: entries are rounded down to a grid, so that sums over all rows are exact.
GRID = 256
PASSES = 3
# A direction counts as constant when its share of the variance is below this.
NO_VARIANCE = 1e-20


@dataclass(frozen=True)
class Whitening:
    """What the fit learned: ``n`` distinct vectors with entry ``sums``, and the ``axes`` (one a row) with their ``variances``."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of grid vectors; 0 along axes without variance."""
        varied = self.variances > NO_VARIANCE * self.total_variance
        scale = np.where(varied, 1 / np.sqrt(np.where(varied, self.variances, 1)), 0)
        return (x - self.sums / self.n) @ self.axes.T * scale

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Exact squared distances from the centre, times ``n`` squared; null where 64 bits can't hold one."""
        apart = self.n * x - self.sums
        large = ((self.n * x.astype(float) - self.sums) ** 2).sum(1) >= 2.0**63
        return pa.array((apart * apart).sum(1), pa.int64(), mask=large)


def rows_of(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Stack lists as the rows of a matrix; shorter ones end in zeros."""
    sizes = np.diff(np.asarray(vectors.offsets))
    out = np.zeros((len(vectors), dimension), np.int64)
    out[np.arange(dimension) < sizes[:, None]] = np.asarray(vectors.flatten())
    return out


def _summed(rows: DataFrame, values: Callable[[np.ndarray], np.ndarray], dimension: int, kind: str) -> np.ndarray:
    """Add up ``values`` of each block of rows over all tasks."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = values(rows_of(batch.column("x"), dimension)).ravel()
            total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"part": pa.array([total])})

    parts = rows.select("x").mapInArrow(add, f"part array<{kind}>").select(F.posexplode("part").alias("i", "v"))
    found = parts.groupBy("i").agg(F.sum("v").alias("v")).orderBy("i").toPandas()
    return found["v"].to_numpy()


def cholesky(gram: np.ndarray) -> np.ndarray:
    """Upper factor of ``gram`` after a shift just large enough to make it definite."""
    shift = 16 * len(gram) * np.finfo(float).eps * max(np.trace(gram), np.finfo(float).tiny)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift *= 100


def on_grid(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` holds only finite numbers, with these as whole grid steps in ``x``."""
    usable = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where(usable).withColumn("x", F.transform(column, lambda c: F.floor(c.cast("double") * GRID)))


def learn_whitening(gridded: DataFrame, components: int) -> Whitening | None:
    """Fit the leading ``components`` on each distinct vector ``x`` once; None if there is no vector."""
    rows = materialize(gridded.select("x").distinct())
    n, dimension = rows.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    if not dimension:
        return None
    sums = _summed(rows, lambda x: x.sum(0), dimension, "bigint")
    r, total = np.eye(dimension), 0.0
    for _ in range(PASSES):
        def gram(x: np.ndarray, r: np.ndarray = r) -> np.ndarray:
            q = np.linalg.solve(r.T, (x - sums / n).T)
            return q @ q.T

        found = _summed(rows, gram, dimension, "double").reshape(dimension, dimension)
        total = total or float(np.trace(found)) / n
        r = cholesky(found) @ r
    _, singular, axes = np.linalg.svd(r)
    fit = Whitening(n, sums, axes[:components], (singular**2 / n)[:components], total)

    def products(x: np.ndarray) -> np.ndarray:
        w = fit.project(x)
        return w.T @ w

    k = len(fit.axes)
    covariance = _summed(rows, products, dimension, "double").reshape(k, k) / n
    varied = np.diag((fit.variances > NO_VARIANCE * total).astype(float))
    return Whitening(n, sums, fit.axes, fit.variances, total, float(np.abs(covariance - varied).max()))


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 4) -> DataFrame:
    """Replace ``column`` by ``whitened``, an array with an entry for each of the leading components.

    Entries are first rounded down to 1/256; the components are fitted on each
    distinct vector once, so copies don't weigh more.  Every row also gets
    ``n`` (distinct vectors), ``deviation`` (the exact squared distance from the
    centre, in grid steps and times ``n`` squared; null if over 64 bits),
    ``explained`` (each component's share of the variance) and
    ``identity_error`` (how far the covariance of the result is from the identity).

    Rows whose vector is null or holds a null or non-finite entry are left out;
    so an empty table, or one without any usable vector, gives no row.  A shorter vector
    counts as ending in zeros.  Directions without variance give 0.  Repeated rows
    stay.  Other columns are kept, but those named like a result are replaced.
    """
    gridded = on_grid(vectors, column)
    fit = learn_whitening(gridded, components)
    if fit is None:
        fit = Whitening(1, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
        gridded = gridded.limit(0)

    @F.arrow_udf("struct<deviation: bigint, whitened: array<double>>")
    def placed(x: pa.Array) -> pa.Array:
        rows = rows_of(x, len(fit.sums))
        k = len(fit.axes)
        flat = pa.array(fit.project(rows).ravel(), pa.float64())
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * k), flat)
        return pa.StructArray.from_arrays([fit.deviations(rows), lists], ["deviation", "whitened"])

    shares = fit.variances / fit.total_variance if fit.total_variance else fit.variances
    return gridded.withColumn("x", placed("x")).withColumns({
        "n": F.lit(fit.n).cast("long"), "deviation": F.col("x.deviation"), "whitened": F.col("x.whitened"),
        "explained": F.array(*map(F.lit, shares.tolist())).cast("array<double>"),
        "identity_error": F.lit(fit.identity_error)}).drop("x", column)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading whitened coordinates of every embedding, one row for each."""
    rows = whiten(load(spark, folder, "embeddings").select("vec_id", "embedding"))
    each = rows.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("i", "whitened"))
    return each.select("vec_id", (F.col("i") + 1).alias("component"), "n", "deviation", "whitened",
                       F.col("explained")[F.col("i")].alias("explained"), "identity_error")
