"""Sliding and tumbling time-window figures over decisions.

Sliding windows are built from panes: rows are first aggregated into
``step``-long panes (partial aggregation, so the shuffle carries one row per
pane and key per task), then each pane is added to the ``width / step``
windows that contain it.  A 5-minute window stepping every 15 s thus repeats
panes 20 times rather than rows.  Windows start at multiples of ``step``
since the epoch and hold at least one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.operators.metrics import (LATENCY_BOUNDS_MS, SCORE_BOUNDS, bucket_counts, bucket_names,
                                         histogram_quantile)

MICROS = 1_000_000


def sliding(df: DataFrame, time_col: str, width_s: int, step_s: int, keys: list[str],
            partials: list[Column]) -> DataFrame:
    """Sum additive ``partials`` over windows [start, start + width) every ``step``.

    ``partials`` must be aliased aggregates whose window value is the sum of
    their pane values (counts, conditional counts, sums).
    """
    if width_s % step_s:
        raise ValueError("window width must be a multiple of the step")
    step = step_s * MICROS
    panes = (df.withColumn("_pane", F.floor(F.unix_micros(F.col(time_col)) / F.lit(step)))
             .filter(F.col("_pane").isNotNull())
             .groupBy("_pane", *keys).agg(*partials))
    names = [c for c in panes.columns if c not in ["_pane", *keys]]
    per_pane = width_s // step_s
    expanded = panes.withColumn("_ws", F.explode(F.sequence(F.col("_pane") - (per_pane - 1), F.col("_pane"))))
    windows = expanded.groupBy("_ws", *keys).agg(*[F.sum(n).alias(n) for n in names])
    return windows.select(
        F.timestamp_micros(F.col("_ws") * step).alias("window_start"),
        F.timestamp_micros(F.col("_ws") * step + width_s * MICROS).alias("window_end"),
        *keys, *names)


def decision_rate(decisions: DataFrame, width_s: int = 60, step_s: int = 15) -> DataFrame:
    """Decisions per second of each kind over sliding windows (exact counts / width)."""
    w = sliding(decisions, "created_at", width_s, step_s, ["decision"], [F.count(F.lit(1)).alias("count")])
    return w.select("window_start", "window_end", "decision", "count",
                    (F.col("count") / F.lit(float(width_s))).alias("rate_per_second"))


def block_rate(decisions: DataFrame, width_s: int = 300, step_s: int = 15) -> DataFrame:
    w = sliding(decisions, "created_at", width_s, step_s, [],
                [F.count(F.lit(1)).alias("total"), F.count_if(F.col("decision") == "BLOCK").alias("blocked")])
    return w.select("window_start", "window_end", "total", "blocked",
                    (F.col("blocked") * 100.0 / F.col("total")).alias("block_rate_pct"))


def _bucket_partials(value: Column, bounds: list, prefix: str) -> list[Column]:
    # Window sums of the pane sums; the value sum is not needed for quantiles.
    return bucket_counts(value, bounds, prefix)[:-1]


def score_quantiles(decisions: DataFrame, qs=(0.5, 0.9, 0.99), width_s: int = 300, step_s: int = 15) -> DataFrame:
    """Histogram estimates of score quantiles per sliding window."""
    w = sliding(decisions, "created_at", width_s, step_s, [], _bucket_partials(F.col("score"), SCORE_BOUNDS, "_b"))
    cums = [F.col(c) for c in bucket_names(SCORE_BOUNDS, "_b")]
    rows = [F.struct(F.lit(float(q)).alias("quantile"),
                     histogram_quantile(q, SCORE_BOUNDS, cums, F.col("_binf")).alias("value")) for q in qs]
    return w.select("window_start", "window_end", F.explode(F.array(*rows)).alias("r")).select(
        "window_start", "window_end", "r.quantile", "r.value")


def latency_quantiles(decisions: DataFrame, widths: dict[int, tuple[float, ...]] | None = None,
                      step_s: int = 15) -> DataFrame:
    """Histogram estimates of latency quantiles per sliding window, for each width in minutes."""
    widths = widths or {1: (0.5, 0.95, 0.99), 5: (0.5, 0.99)}
    out = None
    for minutes, qs in widths.items():
        partials = _bucket_partials(F.col("processing_time_ms"), LATENCY_BOUNDS_MS, "_b") + [
            F.count(F.lit(1)).alias("_rows")]
        w = sliding(decisions, "created_at", minutes * 60, step_s, [], partials)
        cums = [F.col(c) for c in bucket_names(LATENCY_BOUNDS_MS, "_b")]
        rows = [F.struct(F.lit(float(q)).alias("quantile"),
                         histogram_quantile(q, LATENCY_BOUNDS_MS, cums, F.col("_binf")).alias("value_ms"))
                for q in qs]
        part = w.select(F.lit(minutes).cast("int").alias("width_minutes"), "window_start", "window_end",
                        F.explode(F.array(*rows)).alias("r")).select(
            "width_minutes", "window_start", "window_end", "r.quantile", "r.value_ms")
        out = part if out is None else out.unionByName(part)
    return out


def decision_timeline(decisions: DataFrame, interval_s: int = 2, points: int = 60) -> DataFrame:
    """Per-interval counts of each decision for the last ``points`` intervals, zeros included.

    The newest interval is found first (a scalar aggregate), so only rows of
    the last ``points`` intervals are aggregated; counts are true counts.
    """
    step = interval_s * MICROS
    last = F.floor(F.unix_micros(decisions.select(F.max("created_at")).scalar()) / F.lit(step))
    first = last - (points - 1)
    recent = decisions.filter(F.floor(F.unix_micros("created_at") / F.lit(step)) >= first)
    counts = recent.groupBy(F.floor(F.unix_micros("created_at") / F.lit(step)).alias("_i")).agg(
        F.count_if(F.col("decision") == "APPROVE").alias("approve"),
        F.count_if(F.col("decision") == "REVIEW").alias("review"),
        F.count_if(F.col("decision") == "BLOCK").alias("block"))
    grid = decisions.agg(F.max("created_at").alias("_m")).filter(F.col("_m").isNotNull()).select(
        F.explode(F.sequence(F.floor(F.unix_micros("_m") / F.lit(step)) - (points - 1),
                             F.floor(F.unix_micros("_m") / F.lit(step)))).alias("_i"))
    out = grid.join(counts, "_i", "left")
    return out.select(
        F.timestamp_micros(F.col("_i") * step).alias("window_start"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("approve", "review", "block")])
