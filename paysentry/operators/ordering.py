"""Running figures along an order of all rows, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentry.sources.tables import stored


def running_sums(df: DataFrame, order: list[Column], sums: dict[str, Column], by: list[str] | None = None) -> DataFrame:
    """``df`` with a column for each of ``sums``: its total over all rows up to this one in ``order``, within ``by``.

    The rows are parted by range and stored, so that a repeated task finds the
    same parts.  Each part is summed on its own; the totals of the parts before
    it, a table with one row for each part and group, are added.  ``order`` must
    tell rows apart.
    """
    by = by or []
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(df.withColumns({f"_{name}": value for name, value in sums.items()}).repartitionByRange(
        parts, *by, *order).withColumn("_part", F.spark_partition_id()), "running_sums")
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*by, "_part").agg(*(F.sum(f"_{n}").alias(f"_{n}") for n in sums)).select(
        *by, "_part", *(F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_before_{n}") for n in sums))
    within = Window.partitionBy(*by, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumns({name: F.sum(f"_{name}").over(within) for name in sums}).join(before, [*by, "_part"]).withColumns(
        {n: F.col(n) + F.col(f"_before_{n}") for n in sums}).select(*df.columns, *sums)
