"""Mixing sources to target weights, by histograms of a hash.

Every document has a fixed pseudo-random position, a hash of its id.  A source's
share of the mix is all documents before a threshold on that position, so a
smaller budget always takes a subset of what a larger one takes.  The threshold
is found without sorting: sum the sizes by source and bucket of positions, find
the bucket in which the budget ends, and split only that bucket again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.llm.spread import stored
from paysentry.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
BITS, LEVELS = 12, 3  # 36 bits of position; beyond them documents are taken or left together


def word_count(text: Column) -> Column:
    """Number of words, split at ASCII white space; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sizes`` (source, source_size) with the words to take from each source.

    The sources in code-point order, null last, take the weights in turn, and
    share ``share`` times the total size.  None gets more than ``most`` times
    its own size; what is over goes to the others by weight.  There is one row
    for each source, so the two windows without a partition see only as many
    rows as there are sources.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("_n", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))).withColumn(
        "_weight", F.element_at(cycle, (F.pmod(F.col("_n") - 1, F.lit(len(weights))) + 1).cast("int")))
    limit = F.col("source_size") * F.lit(float(most))
    full = Window.orderBy(limit / F.col("_weight"), "_n")  # in this order the sources reach their limit
    before, everything = full.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))))
    levelled = ranked.withColumn("_level", level).withColumn("_full", F.col("_level") * F.col("_weight") >= limit)
    rest = F.max(F.when(~F.col("_full"), F.col("_level"))).over(everything)
    return levelled.withColumn("target", F.when(F.col("_full"), limit).otherwise(rest * F.col("_weight"))).select(
        "source", "source_size", "target")


def thresholds(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source the position before which its documents add up to about its ``budget``.

    ``docs`` has source, size and position; ``budgets`` source and budget.
    """
    found = budgets.select("source", "budget", F.lit(0).cast("long").alias("bucket"), F.lit(0).cast("long").alias("below"))
    total = BITS * LEVELS
    for i in range(1, LEVELS + 1):
        inside = docs if i == 1 else docs.alias("d").join(
            found.alias("f"), F.expr(f"d.source <=> f.source and shiftright(d.position, {total - BITS * (i - 1)}) = f.bucket"),
            "left_semi")
        sums = inside.groupBy("source", F.shiftright("position", total - BITS * i).alias("next")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("next"))
        joined = sums.alias("s").join(found.alias("f"), F.expr("s.source <=> f.source")).select(
            "s.source", "f.budget", "s.next", "s.words", "f.below")
        ended = joined.withColumn("upto", F.col("below") + upto).groupBy("source").agg(
            F.first("budget").alias("budget"),
            F.coalesce(F.min(F.when(F.col("upto") >= F.col("budget"), F.struct("next", "words", "upto"))),
                       F.max(F.struct("next", "words", "upto"))).alias("b"))
        found = ended.select("source", "budget", F.col("b.next").alias("bucket"), (F.col("b.upto") - F.col("b.words")).alias("below"),
                             F.col("b.upto").alias("upto"))
    nearer = F.col("upto") - F.col("budget") < F.col("budget") - F.col("below")
    return found.select("source", (F.col("bucket") + nearer.cast("long")).alias("threshold"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """Size, target and words taken for each row of ``docs`` (doc_id, source, text).

    A target above the source's size takes all its documents as often as they
    fit in whole, and once more those before the threshold.  Whole documents
    are taken, so a source ends within half of one document of its target.
    Rows with one id have one position and are taken together.  Null texts
    and texts without words have size 0; null is a source of its own.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - BITS * LEVELS).alias("position")), "mixing")
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
                     .withColumn("passes", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
                     .withColumn("budget", F.col("target") - F.col("passes") * F.col("source_size")), "mixing")
    cut = targets.alias("t").join(thresholds(sized, targets).alias("c"), F.expr("t.source <=> c.source")).select(
        "t.*", "c.threshold")
    return sized.alias("d").join(cut.alias("t"), F.expr("d.source <=> t.source")).select(
        "d.doc_id", "d.size", "t.source_size", "t.target",
        (F.col("size") * (F.col("passes") + (F.col("position") < F.col("threshold")).cast("long"))).cast("long").alias("taken"))


def take_mix(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, all columns kept.  Documents without words stay once."""
    times = mix_sources(docs, **settings).groupBy("doc_id").agg(
        F.max(F.when(F.col("size") > 0, F.col("taken") / F.col("size")).otherwise(1)).cast("int").alias("_times"))
    taken = docs.alias("d").join(times.alias("t"), F.expr("d.doc_id <=> t.doc_id")).select("d.*", "t._times").filter("_times > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).drop("_times", "_copy")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
