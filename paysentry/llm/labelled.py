"""Which labelled documents a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of all ids that is kept for testing; null ids belong to it."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, label) of the rows to learn from: not held out, with a label, one for each id."""
    return labels.filter(~held_out() & F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
