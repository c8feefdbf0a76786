"""Near copies: all pairs of documents whose shingle sets are alike, and the groups they form.

Two sets with a Jaccard similarity of ``t`` have at least one element in common
among the first ``n - ceil(t * n) + 1`` of each, whatever the order of elements.
So candidates must meet in such a prefix under several different orders at once;
then the size of the sets and a 256-bit parity sketch rule out most of what is
left, and the exact sets decide.  No filter loses a pair.

In every order the frequent shingles come last, so a passage that thousands of
documents share hardly ever brings two of them together.  Equal sets are joined
as one.

A large group of near copies would still meet in full at each shingle of the
original that they have in their prefixes.  So each document is first compared
with one other at each shingle, the hub, which is closest to the original.  That
connects nearly all of a group.  Only shingles at which several components meet then bring
documents together again, only those of different components, and only where
enough of both sets lies behind the shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.spread import spread_lookup, stored
from paysentry.llm.words import SPACE, WordHasher, mixed
from paysentry.operators.graph import components
from paysentry.sources.tables import read_table

ORDERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)  # one odd factor for each order
FREQUENT, MOST_FREQUENT = 5, 4_000_000
ID_BITS = 1 << 23
WITNESSES = 4  # documents that a hub must be close to


class Shingler(WordHasher):
    """Shingle sets as sorted arrays of 64-bit hashes."""

    def __init__(self, words: int):
        super().__init__(SPACE)
        self.words = words

    def shingles(self, text: str | None) -> np.ndarray:
        """The set of a text; a text with fewer words than a shingle has one element, one without words none."""
        w = self.word_hashes((text or "").encode("utf-8", "replace").lower())
        k = min(self.words, len(w))
        if not k:
            return w
        return np.unique(reduce(lambda h, i: mixed(h * np.uint64(31) + w[i:len(w) - k + 1 + i]), range(k), np.uint64([k])))


def prefix_length(n: int, percent: int) -> int:
    return n - -(-percent * n // 100) + 1


def sketch(s: np.ndarray) -> np.ndarray:
    """256 bits, each the parity of the number of elements that fall on it."""
    odd = np.bincount((s >> np.uint64(56)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _map_sets(docs: DataFrame, words: int, schema: str, row) -> DataFrame:
    """One row for each document (doc_id, text), made from its set.  Ids travel as text, so that none is rounded."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        for b in batches:
            for i in range(0, len(b), 200):
                part = b.iloc[i:i + 200]
                yield pd.DataFrame([(d, *row(shingler.shingles(t))) for d, t in zip(part["doc_id"], part["text"])],
                                   columns=["doc_id", *names])
    kind = docs.schema["doc_id"].dataType
    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(run, f"doc_id string, {schema}").withColumn(
        "doc_id", F.col("doc_id").cast(kind))


def _rows_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is among ``ids``, and a few others.

    An ordinary join would move all texts.  Here the ids mark bits of a map of
    fixed size, small enough to broadcast whatever the number of ids.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS))
    marks = ids.select(place.alias("place")).groupBy(F.expr("place div 32").alias("_at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place % 32 as int)))").alias("_bits"))
    return docs.withColumn("_place", place).join(F.broadcast(marks), F.expr("_place div 32 = _at")).filter(
        "shiftright(_bits, cast(_place % 32 as int)) & 1 = 1").select(*docs.columns)


def _with_both(pairs: DataFrame, facts: DataFrame) -> DataFrame:
    """The pairs (a, b) with the ``facts`` about a and b (doc_id and others) as structs x and y.

    A hub may be in a large share of all pairs.  Adaptive execution splits such
    a key, as its other side is one row.
    """
    of = F.struct(*(c for c in facts.columns if c != "doc_id"))
    side = lambda node, name: facts.select(F.col("doc_id").alias(node), of.alias(name))
    return pairs.join(side("a", "x"), "a").join(side("b", "y"), "b")


def _apart(x: Column, y: Column) -> Column:
    """In how many bits two sketches differ."""
    return sum((F.bit_count(x[i].bitwiseXOR(y[i])) for i in range(4)), F.lit(0))


def _hubs(shared: DataFrame) -> DataFrame:
    """For each shingle e the document (``hub``) whose sketch is closest to those of a few others there, drawn by hash."""
    drawn = shared.groupBy("e").agg(*(F.min(F.struct(F.xxhash64("doc_id", F.lit(k)), "bits")).alias(f"w{k}") for k in range(WITNESSES)))
    away = sum((_apart(F.col("bits"), F.col(f"w{k}.bits")) for k in range(WITNESSES)), F.lit(0))
    return shared.join(drawn, "e").groupBy("e").agg(F.min(F.struct(away, "doc_id", "n", "bits")).alias("hub"))


def _may_link(percent: int) -> Column:
    """Whether the sizes and sketches of the sets x and y allow enough similarity."""
    apart = _apart(F.col("x.bits"), F.col("y.bits"))
    return (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")) & (
        apart * (100 + percent) <= (F.col("x.n") + F.col("y.n")) * (100 - percent))


def _links(pairs: DataFrame, keys: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets are alike enough.

    The prefixes of all further orders decide first.  The exact sets decide the
    rest, row by row and never in batches, as those of long texts are large.
    """
    again = " and ".join(f"arrays_overlap(x.others[{i}], y.others[{i}])" for i in range(len(ORDERS) - 1))
    near = stored(_with_both(pairs.distinct(), keys.select("doc_id", "others")).filter(again).select("a", "b"), "ngram_join")
    picked = _rows_of(docs, near.select("a").union(near.select("b")).withColumnRenamed("a", "doc_id"))
    sets = stored(_map_sets(picked, words, "elements array<long>", lambda s: (s.view(np.int64),)), "ngram_join")
    both = F.size(F.array_intersect("x.elements", "y.elements"))
    return stored(_with_both(near, sets).filter(
        both * (100 + percent) >= (F.size("x.elements") + F.size("y.elements")) * percent).select("a", "b"), "ngram_join")


def _reaches(percent: int, behind: Column, sizes: Column) -> Column:
    """Whether two sets with ``behind`` common elements at most and ``sizes`` elements in all can be alike enough."""
    return behind * (100 + percent) >= sizes * percent


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    Documents link when their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` or more.  The component is the smallest doc_id
    that links lead to.  A null text counts as empty; texts without words link
    with nothing.  Rows that share a doc_id count as one document with the
    texts of all; rows without a doc_id have no component.
    """
    docs = docs.select("doc_id", "text")

    def summary(s: np.ndarray) -> tuple:
        first = np.sort(s * ORDERS[0])[:prefix_length(len(s), percent)] if len(s) else s
        return len(s), int(np.bitwise_xor.reduce(mixed(s)).astype(np.int64)), int(s.sum(dtype=np.uint64).astype(np.int64)), first.view(np.int64)

    found = stored(_map_sets(docs, words, "n int, d1 long, d2 long, first array<long>", summary), "ngram_join")
    same = ["n", "d1", "d2"]
    sets = found.filter("n > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("rep"))
    # How often a shingle stands in a prefix, over all documents.  At most four million shingles can reach the limit.
    total = found.agg(F.coalesce(F.sum(F.size("first")), F.lit(0))).first()[0]
    frequent = found.select(F.explode("first").alias("e")).groupBy("e").agg(F.count("*").alias("n")).filter(
        F.col("n") >= max(FREQUENT, total // MOST_FREQUENT)).toPandas()["e"].to_numpy(np.int64).view(np.uint64)
    last = docs.sparkSession.sparkContext.broadcast(np.sort(frequent))

    def prefixes(s: np.ndarray) -> tuple:
        common, n = last.value, prefix_length(len(s), percent)
        late = np.zeros(len(s), bool)
        if len(common):
            base = s * ORDERS[0]
            late = common[np.minimum(np.searchsorted(common, base), len(common) - 1)] == base
        first, *others = [s[np.lexsort((s * factor, late))[:n]].view(np.int64) for factor in ORDERS]
        return len(s), sketch(s), first, others

    # The lists of copies and of shared shingles are short beside the documents.  They are stored, so that Spark knows
    # their size before it joins them, and moves the long side only where the list is too large to broadcast.
    copies = stored(spread_lookup(found.select("doc_id", *same).filter("n > 0 and doc_id is not null"), sets, same, "doc_id").select(
        "doc_id").join(sets.select(F.col("rep").alias("doc_id")), "doc_id", "left_anti"), "ngram_join")
    keys = stored(_map_sets(docs.filter("doc_id is not null"), words,
                            "n int, bits array<long>, first array<long>, others array<array<long>>", prefixes)
                  .join(copies, "doc_id", "left_anti"), "ngram_join")
    places = keys.select("doc_id", "n", F.posexplode("first").alias("at", "e"))
    met = stored(places.groupBy("e").agg(F.count("*").alias("met")).filter("met > 1").select("e"), "ngram_join")
    shared = stored(places.join(met, "e").join(keys.select("doc_id", "bits"), "doc_id"), "ngram_join")
    hubs = _hubs(shared)
    met_hub = shared.join(hubs, "e").filter("doc_id != hub.doc_id").select(F.struct("doc_id", "n", "bits").alias("x"), F.col("hub").alias("y"))
    links = _links(met_hub.filter(_may_link(percent)).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")),
                   keys, docs, words, percent)
    placed = stored(shared.join(components(links).withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")), "ngram_join")
    several = placed.groupBy("e").agg(F.min("component").alias("c1"), F.max("component").alias("c2"), F.min("n").alias("least")).filter("c1 != c2")
    behind = lambda t: F.col(f"{t}n") - F.col(f"{t}at")
    open_ = placed.join(several, "e").filter(_reaches(percent, behind(""), F.col("n") + F.greatest(F.col("least"), behind("")))).select(
        "e", "doc_id", "n", "at", "component", "bits")
    rest = open_.alias("x").join(open_.alias("y"), (F.col("x.e") == F.col("y.e")) & (F.col("x.doc_id") < F.col("y.doc_id"))
                                 & (F.col("x.component") != F.col("y.component")) & _may_link(percent)
                                 & _reaches(percent, F.least(behind("x."), behind("y.")), F.col("x.n") + F.col("y.n")))
    more = _links(rest.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")), keys, docs, words, percent)
    whole = components(links.union(more))
    groups = sets.join(whole.withColumnRenamed("id", "rep"), "rep", "left").select(*same, F.coalesce("component", "rep").alias("component_id"))
    slim = found.drop("first")
    alone = "n = 0 or doc_id is null"
    return spread_lookup(slim.filter(f"not ({alone})"), groups, same, "doc_id").unionByName(
        slim.filter(alone).withColumn("component_id", F.col("doc_id"))).select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_copies(read_table(spark, tables_dir, "documents"), words=3, percent=90)


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id; all columns kept."""
    extra = near_copies(docs).filter("doc_id != component_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
