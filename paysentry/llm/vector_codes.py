"""Short codes for vectors: each part of a vector becomes the number of the nearest codebook entry.

Entries are whole numbers, and so are all distances, which makes codes the same
on every machine and in every order of rows.  The distances come from matrix
products in float64, the fast ones.  Numbers are first broken into limbs so small
that no sum of their products reaches 2**53, where float64 stops being exact.
The limbs' products are put together again as whole numbers.

The codebooks learn from all vectors.  A round sends only sums and counts for
each entry to Spark's driver, and these don't grow with the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.spread import spread_lookup, stored
from paysentry.llm.vectors import LONG, exact_sums, finite_vectors, in_chunks, whole_numbers
from paysentry.sources.tables import read_table

SCALE = 1024


def limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """``x`` as float64 arrays of numbers below 2**bits, lowest first; only the last may be negative."""
    out = []
    while np.abs(x).max(initial=0) >= 1 << bits:
        out.append((x & ((1 << bits) - 1)).astype(np.float64))
        x = x >> bits
    return [*out, x.astype(np.float64)]


def dot_products(a: np.ndarray, b: np.ndarray, whole: type = np.int64) -> np.ndarray:
    """``a @ b.T`` of whole numbers, exactly, as the type ``whole``."""
    bits = (52 - int(a.shape[1]).bit_length()) // 2
    out = np.zeros((len(a), len(b)), whole)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(limbs(b, bits)):
            out += (x @ y.T).astype(np.int64).astype(whole) << (bits * (i + j))
    return out


def nearest(x: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``x`` its nearest row of ``book``, the first of equals, and the squared distance."""
    reach = float(np.abs(x).max(initial=0)) + float(np.abs(book).max(initial=0))
    whole = np.int64 if reach ** 2 * max(x.shape[1], 1) < LONG else object  # Python's integers have no bound
    square = lambda m: (m.astype(whole) ** 2).sum(1)
    apart = square(x)[:, None] - 2 * dot_products(x, book, whole) + square(book)
    at = apart.argmin(1)
    return at, apart[np.arange(len(x)), at]


def sums_by_entry(x: np.ndarray, books: list[np.ndarray], cuts: list[slice]) -> np.ndarray:
    """For each part and entry: how many rows are nearest to it, then the sums of their components."""
    out = []
    for book, cut in zip(books, cuts):
        at, _ = nearest(x[:, cut], book)
        total = np.zeros((len(book), 1 + book.shape[1]), np.int64)
        order = np.argsort(at, kind="stable")
        used, start = np.unique(at[order], return_index=True)
        total[used] = np.add.reduceat(np.c_[np.ones(len(x), np.int64), x[:, cut]][order], start)
        out.append(total.ravel())
    return np.concatenate(out)


def fit_codebooks(rows: DataFrame, size: int, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[list[np.ndarray], list[slice]]:
    """Codebooks for vectors (vec_id, vector) of ``size`` entries, and where each part lies.

    They start from the vectors with the smallest ids; repeated ids go by vector, null ids come last.
    """
    cuts = [slice(p * size // parts, (p + 1) * size // parts) for p in range(parts)]
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).toPandas()
    if first.empty:
        return [], cuts
    start = whole_numbers(first["vector"], SCALE)
    books = [start[:, cut] for cut in cuts]
    for _ in range(rounds):
        now = books
        totals = exact_sums(rows, "vector", SCALE, len(start) * (parts + size), lambda x: sums_by_entry(x, now, cuts))
        books = []
        for book in now:
            own, totals = np.split(totals, [len(book) * (1 + book.shape[1])])
            own = own.reshape(len(book), -1)
            count = own[:, :1]
            books.append(np.where(count > 0, own[:, 1:] // np.maximum(count, 1), book).astype(np.int64))
    return books, cuts


def codebook_digest(books: list[np.ndarray]) -> str:
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()


def vector_codes(vectors: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding", label_col: str = "label",
                 parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """One row for each vector: vec_id, code, error, label_error and codebooks_sha256.

    A component x counts as floor(1024 * x).  ``code`` has two hex digits for each
    part (up to 256 entries), ``error`` is the squared distance between the vector
    and its code, and ``label_error`` the sum of errors over all vectors with the
    same label (null is a label too).  Errors beyond a long are null.

    Vectors that are null, have null or non-finite components or another length
    than most are left out.  Repeated rows count and return as often as they occur.
    With fewer vectors than entries, the codebooks are that much smaller.
    """
    rows, size = finite_vectors(vectors.select(
        F.col(id_col).alias("vec_id"), F.col(vec_col).alias("vector"), F.col(label_col).alias("label")), "vector")
    books, cuts = fit_codebooks(rows, size, parts, entries, rounds)

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for b in batches:
            codes, errors = [], []
            for x in in_chunks(b, SCALE):
                found = [nearest(x[:, cut], book) for book, cut in zip(books, cuts)]
                codes.extend("".join(f"{i:02x}" for i in row) for row in zip(*(at for at, _ in found)))
                errors.extend(e if e < LONG else -1 for e in sum(apart.astype(object) for _, apart in found))
            yield pd.DataFrame({"code": codes, "error": np.array(errors, np.int64)})

    coded = stored(rows.select("vec_id", F.coalesce(F.col("label").cast("string"), F.lit("")).alias("_label"), F.col("label").isNull().alias("_none"),
                               F.pandas_udf(encode, "code string, error long")("vector").alias("of")), "vector_codes").select(
        "vec_id", "_label", "_none", "of.code", F.expr("if(of.error < 0, null, of.error)").alias("error"))
    of_label = coded.groupBy("_label", "_none").agg(F.sum(F.col("error").cast("decimal(38,0)")).try_cast("long").alias("label_error"))
    return spread_lookup(coded, of_label, ["_label", "_none"], "vec_id").select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings."""
    return vector_codes(read_table(spark, tables_dir, "embeddings"))
