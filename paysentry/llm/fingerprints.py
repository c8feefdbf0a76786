"""SimHash fingerprints of texts, and search within a Hamming radius.

The terms of a text are its pairs of neighbouring words and its last word.  Each
term's 64-bit hash votes on every bit of the fingerprint, as often as the term
occurs: a set bit votes for one, a clear bit for zero.  Texts that share most of
their terms get fingerprints that differ in few bits.

To find all fingerprints within ``radius`` bits, the 64 bits are cut into more
blocks than that.  Two near fingerprints agree in all but ``radius`` blocks,
whichever these are.  So each choice of agreeing blocks makes a table keyed by
their bits, and near fingerprints meet in at least one table.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"
RUN = 127  # votes that fit a counter of 7 bits


def fingerprints(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """``texts`` with a long ``simhash`` in place of the text, one row for each row.

    A null text, an empty one and one without words have the fingerprint 0.

    All votes of a text are counted within its row, so nothing is shuffled.
    They are first counted for runs of up to 127 terms, with eight counters in
    one long, which makes eight sums for each term in place of 64.
    """
    other = [c for c in texts.columns if c != text_col]
    words = texts.select(*other, F.array_remove(F.split(F.coalesce(text_col, F.lit("")), WHITE), "").alias("_words"))
    n = F.size("_words")
    term = lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1))
    run = lambda at: F.transform(F.sequence(at, F.least(at + RUN, n) - 1), term)
    hashed = words.select(*other, n.alias("_n"), F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1, F.lit(RUN)), run)).otherwise(
        F.array().cast("array<array<long>>")).alias("_hashes"))
    eight = F.lit(sum(1 << 8 * i for i in range(8)))
    zero = F.lit(0).cast("long")
    add = lambda b: lambda n, h: n + F.shiftrightunsigned(h, b).bitwiseAND(eight)
    runs = hashed.select(*other, "_n", F.transform("_hashes", lambda hashes: F.array(*[
        F.aggregate(hashes, zero, add(b)) for b in range(8)])).alias("_runs"))

    def bit(i: int) -> Column:
        votes = F.aggregate("_runs", zero, lambda n, r: n + F.shiftrightunsigned(r[i % 8], i - i % 8).bitwiseAND(F.lit(255)))
        return F.when(2 * votes > F.col("_n"), F.lit(1 - 2 * (i == 63) << i)).otherwise(0).cast("long")

    return runs.select(*other, F.aggregate(F.array(*[bit(i) for i in range(64)]), zero, lambda a, b: a.bitwiseOR(b)).alias("simhash"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def block_masks(radius: int, blocks: int) -> list[int]:
    """For each table the bits that must agree, as a signed long."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(blocks)]
    masks = [sum(choice) for choice in combinations(parts, blocks - radius)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def near_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs (``simhash``, ``near``) that differ in at most ``radius`` bits, with their ``distance``.

    Both inputs have a column ``simhash``; repeated values count once, and
    every value is near itself.  More ``blocks`` give more tables with longer
    keys: with 6 and a radius of 3 there are 20 tables with keys of about 32 bits.
    """
    masks = F.array(*[F.lit(m).cast("long") for m in block_masks(radius, blocks)])

    def keyed(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col("simhash").alias(name)).filter(F.col(name).isNotNull()).distinct().select(
            name, F.posexplode(masks).alias("table", "mask")).select(name, "table", F.col(name).bitwiseAND(F.col("mask")).alias("key"))

    apart = F.col("simhash").bitwiseXOR(F.col("near"))
    first = F.array_position(F.transform(masks, lambda m: apart.bitwiseAND(m) == 0), True) - 1  # a pair counts in one table
    return keyed(queries, "simhash").join(keyed(prints, "near"), ["table", "key"]).filter(
        (F.bit_count(apart) <= radius) & (F.col("table") == first)).select("simhash", "near", F.bit_count(apart).alias("distance"))


def near_counts(prints: DataFrame, is_query: Column, radius: int = 3) -> DataFrame:
    """``prints`` with ``near_rows``: for queries, how many other rows have a fingerprint within ``radius``.

    Rows that aren't queries get null.
    """
    sizes = prints.groupBy("simhash").agg(F.count("*").alias("_rows"))
    pairs = near_fingerprints(prints.filter(is_query), sizes, radius)
    found = pairs.join(sizes.withColumnRenamed("simhash", "near"), "near").groupBy("simhash").agg((F.sum("_rows") - 1).alias("near_rows"))
    return prints.join(found, "simhash", "left").withColumn("near_rows", F.when(is_query, F.col("near_rows")))
