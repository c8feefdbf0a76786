"""Vectors as whole numbers, and exact sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 2.0 ** 30  # entries of this size and above count as not finite
CHUNK = 2000  # vectors worked on at a time
LIMB = 40
LONG = 2.0 ** 63 * (1 - 1e-9)  # sums that reach this don't fit a long


def finite_vectors(vectors: DataFrame, vec_col: str) -> tuple[DataFrame, int]:
    """The rows whose vector has only finite entries, and the number of entries.

    Vectors of another length than most lie in another space; they are left out
    (of two lengths that are equally common, the longer one stays).
    """
    fine = vectors.filter(F.col(vec_col).isNotNull() & F.forall(vec_col, lambda c: c.isNotNull() & (F.abs(c) < LARGEST)))
    most = fine.groupBy(F.size(vec_col).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = most["size"] if most else 0
    return fine.filter(F.size(vec_col) == size), size


def whole_numbers(vectors: pd.Series, scale: int) -> np.ndarray:
    """floor(scale * entry) for each entry, a row for each vector."""
    return np.floor(np.stack(vectors.to_numpy()).astype(np.float64) * scale).astype(np.int64)


def in_chunks(vectors: pd.Series, scale: int) -> Iterator[np.ndarray]:
    for i in range(0, len(vectors), CHUNK):
        yield whole_numbers(vectors.iloc[i:i + CHUNK], scale)


def exact_sums(vectors: DataFrame, vec_col: str, scale: int, size: int, of_chunk: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``of_chunk`` over all vectors, as ``size`` Python integers.

    Each task adds up its own chunks.  Totals travel as two limbs, so that Spark
    can add them as longs without overflow.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, object)
        for b in batches:
            for x in in_chunks(b[vec_col], scale):
                total += of_chunk(x)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"at": at, "high": (total[at] >> LIMB).astype(np.int64),
                            "low": (total[at] & ((1 << LIMB) - 1)).astype(np.int64)})

    out = np.zeros(size, object)
    for r in vectors.select(vec_col).mapInPandas(run, "at int, high long, low long").groupBy("at").agg(
            F.sum("high").alias("high"), F.sum("low").alias("low")).collect():
        out[r["at"]] = (r["high"] << LIMB) + r["low"]
    return out
