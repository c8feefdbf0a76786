"""Exact copies: sorted runs of text digests, merged as a tree.

Each text is reduced to its SHA-256.  The digests start in ``fan_in ** rounds``
runs dealt by document id.  In every round the runs exchange entries, one digit
of the run's number giving way to a digit of the digest, so that ``fan_in`` runs
meet in each new one.  A merged run keeps one entry for each digest: the
identifier that stays and the number of rows.  After the last round each digest
is in a single run.  No run ever holds more than one entry for each digest and
source run, however many copies there are.

An entry also has the length of the text and a second, independent hash.  Only
entries that agree in all three are merged, so texts are never taken as equal
on the word of one hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.spread import stored
from paysentry.sources.tables import read_table

TEXT = ["sha256", "n_bytes", "check"]


def text_digest(text: Column) -> list[Column]:
    """SHA-256, length in bytes and a second hash of a text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return [F.unhex(F.sha2(text.cast("binary"), 256)).alias("sha256"), F.octet_length(text).alias("n_bytes"),
            F.xxhash64(text).alias("check")]


def merge_runs(entries: DataFrame, slot: Column, keep_largest: bool) -> DataFrame:
    """Deal entries to new runs and merge those that are equal there.

    The kept identifier is a struct, which makes Spark merge by sorting: every
    task writes sorted runs, which the receiving tasks merge.
    """
    best = F.max if keep_largest else F.min
    return entries.groupBy(slot.alias("slot"), *TEXT).agg(best("keep").alias("keep"), F.sum("n").alias("n"))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_largest: bool = True,
                fan_in: int = 16, rounds: int = 2) -> DataFrame:
    """One row for each row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the largest (or smallest) id stays; a null id
    is smaller than all others.  A null text counts as empty, and all empty texts are
    equal.  Rows repeated in full have one id, so they are all marked as kept
    or all as dropped, and each counts in ``group_size``.
    """
    runs = fan_in ** rounds
    rows = stored(docs.select(F.col(id_col).alias("id"), *text_digest(F.col(text_col)))
                  .withColumn("slot", F.pmod(F.xxhash64("id"), F.lit(runs))), "exact_dedup")
    first = merge_runs(rows.withColumn("keep", F.struct("id")).withColumn("n", F.lit(1)), F.col("slot"), keep_largest)
    merged = first
    for i in range(rounds):
        digit = fan_in ** i
        old, new = (F.floor(x / digit) % fan_in for x in (F.col("slot"), F.pmod(F.col("check"), F.lit(runs))))
        merged = merge_runs(merged, (F.col("slot") + (new - old) * digit).cast("long"), keep_largest)
    # Back down the same tree: a digest has at most one entry in each first run, and rows join their own run's entry.
    answers = first.select("slot", *TEXT).join(merged.drop("slot"), TEXT)
    return rows.join(answers, ["slot", *TEXT]).select(
        F.col("id").alias("doc_id"), F.col("keep.id").alias("keep_id"), F.col("n").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep.id")).alias("kept"), F.lower(F.hex("sha256")).alias("text_sha256"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays in its stead (the one with the largest id)."""
    return find_copies(read_table(spark, tables_dir, "documents"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns kept."""
    kept = find_copies(docs).filter("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha")).distinct()
    own = docs.withColumn("_sha", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    on = own["doc_id"].eqNullSafe(kept["_id"]) & (own["_sha"] == kept["_sha"])
    return own.join(kept, on, "left_semi").dropDuplicates(["doc_id", "_sha"]).drop("_sha")
