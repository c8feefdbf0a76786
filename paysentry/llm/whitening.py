"""Whitening of embeddings: principal components with unit variance.

The covariance is found by polarisation: var(a + b) = var(a) + var(b) + 2 cov(a, b).
So Spark only sums squares, one for each dimension and one for each pair of
dimensions.  Entries are whole numbers, centred on the whole number below their
mean before they are squared.  The sums are exact, and what the centre lacks to
the true mean is put right in whole numbers too.  Nothing is lost to rounding
before the covariances are divided out, however far the entries lie from zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.vectors import LONG, exact_sums, finite_vectors, in_chunks
from paysentry.sources.tables import read_table

SCALE, SHIFT = 64, 1_000_000


def pair_squares(y: np.ndarray) -> np.ndarray:
    """Sums of squares over the rows of ``y``: of each column, then of the sum of each pair of columns."""
    if 4 * float(np.abs(y).max(initial=0)) ** 2 * len(y) >= LONG:
        y = y.astype(object)
    return np.concatenate([(y ** 2).sum(0), *(((y[:, i, None] + y[:, i + 1:]) ** 2).sum(0) for i in range(y.shape[1]))])


def covariance(squares: np.ndarray, rest: np.ndarray, n: int) -> np.ndarray:
    """Covariance matrix from the ``pair_squares`` of n rows whose columns add up to ``rest``."""
    size = len(rest)
    i, j = np.triu_indices(size, 1)
    own = n * squares[:size] - rest ** 2  # n * n * variance, a whole number
    both = n * squares[size:] - (rest[i] + rest[j]) ** 2
    out = np.diag((own / n ** 2).astype(float))
    out[i, j] = out[j, i] = ((both - own[i] - own[j]) / (2 * n ** 2)).astype(float)
    return out


def whiten(vectors: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding", components: int = 32) -> DataFrame:
    """One row for each vector and component: its id, component, n, deviation, whitened, explained and identity_error.

    An entry c counts as floor(64 * c) + 1000000.  Components are numbered from 1
    by falling variance.  ``deviation`` is the squared distance of n times the
    vector from the sum of all n vectors, null where a long can't hold it.
    ``explained`` is the component's share of the variance.  ``identity_error``
    is the largest difference between the covariance of the whitened values and
    the identity matrix.

    Vectors that are null, have null or non-finite entries or another length than
    most are left out.  Repeated rows count and return as often as they occur.
    A component without variance has no whitened values: they are null.
    """
    rows, size = finite_vectors(vectors.select(F.col(id_col).alias("vec_id"), F.col(vec_col).alias("vector")), "vector")
    counted = exact_sums(rows, "vector", SCALE, size + 1, lambda x: np.append(x.sum(0), len(x)))
    total, n = counted[:-1], int(counted[-1])
    kept = min(components, size if n else 0)
    centre = (total // max(n, 1)).astype(np.int64)
    rest = total - centre * n
    error, explained = 0.0, []
    if kept:
        squares = exact_sums(rows, "vector", SCALE, size * (size + 1) // 2, lambda x: pair_squares(x - centre))
        v = covariance(squares, rest, n)
        values, axes = np.linalg.eigh(v)
        values, axes = values[::-1][:kept], axes[:, ::-1][:, :kept]
        spread = values > max(values[0], 0) * size * np.finfo(float).eps
        explained = [float(x) for x in np.maximum(values, 0) / max(np.trace(v), np.finfo(float).tiny)]
        project = np.where(spread, axes / np.sqrt(np.where(spread, values, 1)), np.nan)
    offset, rest_long = (rest / max(n, 1)).astype(float), rest.astype(np.int64)

    def whitened(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - offset) @ project

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        w = np.zeros((kept + 1, kept + 1))
        for b in batches:
            for x in in_chunks(b["vector"], SCALE):
                z = np.c_[whitened(x), np.ones(len(x))]
                w += z.T @ z
        yield pd.DataFrame({"at": np.arange(w.size), "total": w.ravel()})

    if kept:
        w = np.zeros((kept + 1) ** 2)
        for r in rows.select("vector").mapInPandas(products, "at int, total double").groupBy("at").agg(F.sum("total").alias("total")).collect():
            w[r["at"]] = r["total"] / n
        w = w.reshape(kept + 1, kept + 1)
        error = float(np.nanmax(np.abs(w[:-1, :-1] - np.outer(w[-1, :-1], w[-1, :-1]) - np.eye(kept)), initial=0))

    def of_vectors(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for b in batches:
            deviation, values = [], []
            for x in in_chunks(b, SCALE):
                d = n * (x - centre) - rest_long
                fits = (d.astype(float) ** 2).sum(1) < LONG
                deviation.extend(np.where(fits, (d ** 2).sum(1), -1))
                values.extend(whitened(x))
            yield pd.DataFrame({"deviation": np.array(deviation, np.int64), "whitened": values})

    if not kept:
        return rows.sparkSession.createDataFrame([], f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, "
                                                 "n long, deviation long, whitened double, explained double, identity_error double")
    found = rows.select("vec_id", F.pandas_udf(of_vectors, "deviation long, whitened array<double>")("vector").alias("of"))
    return found.select("vec_id", F.col("of.deviation").alias("deviation"), F.posexplode("of.whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
        F.when(F.col("deviation") >= 0, F.col("deviation")).alias("deviation"),
        F.when(~F.isnan("value"), F.col("value")).alias("whitened"),
        F.get(F.lit(explained), F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their first 32 principal components, whitened."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
