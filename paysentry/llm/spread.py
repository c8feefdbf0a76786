"""Lookups by a key that a large share of the rows may have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.plans.common import written
from paysentry.session import run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Later steps then start from files, which outlive a lost executor.
    """
    return written(df, run_dir(df.sparkSession, job))


def spread_lookup(rows: DataFrame, values: DataFrame, keys: list[str], by: str, slots: int = 256) -> DataFrame:
    """``rows`` with the columns of ``values``, which has one row for each key.

    A plain join would send all rows of a common key to one task.  Here each
    row falls into one of ``slots`` slots by its ``by`` column.  The distinct
    pairs of slot and key (at most ``slots`` for each key) take the value, and
    the rows then join on the pair.  Rows whose key has no value are left out.
    """
    slotted = rows.withColumn("_slot", F.pmod(F.xxhash64(by), F.lit(slots)).cast("int"))
    pairs = slotted.select("_slot", *keys).distinct().join(values, keys)
    return slotted.join(pairs, ["_slot", *keys]).drop("_slot")
