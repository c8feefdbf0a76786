"""Monitoring figures over stored decisions and cases.

All aggregates are single-pass hash aggregates (partial then final), so a hot
key never lands in one task.  Rounded figures are computed on exact decimals
and rounded half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentry.operators.scoring import BLOCK_FROM, CRITICAL_FROM, REVIEW_FROM

DECISIONS = ["APPROVE", "REVIEW", "BLOCK"]
CASE_STATUSES = ["OPEN", "INVESTIGATING", "CLOSED_FRAUD", "CLOSED_FALSE_POSITIVE"]
# Upper bounds of the score histogram buckets (plus +Inf).
SCORE_BOUNDS = [Decimal(i) / 10 for i in range(11)]
# Upper bounds in ms of the latency histogram buckets (plus +Inf).
LATENCY_BOUNDS_MS = [5, 10, 20, 30, 50, 75, 100, 200, 500]
# KPI (yellow floor, red floor), each inclusive.
KPI_THRESHOLDS = {
    "latency_p50_ms": (30.0, 50.0),
    "latency_p99_ms": (40.0, 80.0),
    "block_rate_pct": (5.0, 15.0),
}


def pct(part: Column, whole: Column, scale: int) -> Column:
    """100 * part / whole on exact decimals, rounded half away from zero; null when whole is 0."""
    return rounded_ratio(part.cast("long") * 100, whole.cast("long"), scale)


def rounded_ratio(part: Column, whole: Column, scale: int) -> Column:
    """part / whole of whole numbers that aren't negative, rounded once, halves up; null when whole is 0."""
    whole = F.nullif(whole, F.lit(0).cast("long"))
    units = F.call_function("div", part * (2 * 10 ** scale) + whole, whole * 2)
    return F.try_divide(units.cast("decimal(20,0)"), F.lit(10 ** scale).cast("decimal(20,0)"))


def mean(values: str, scale: int) -> Column:
    """The mean of a decimal column of up to four places, rounded once; null without values."""
    return rounded_ratio((F.sum(values) * 10_000).cast("long"), F.count(values) * 10_000, scale)


def fraud_stats(decisions: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Totals per decision, mean score and latency, block rate and last-hour count."""
    if as_of is None:
        as_of = decisions.select(F.max("created_at")).scalar()
    agg = decisions.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("decision") == "APPROVE").alias("total_approved"),
        F.count_if(F.col("decision") == "REVIEW").alias("total_review"),
        F.count_if(F.col("decision") == "BLOCK").alias("total_blocked"),
        mean("score", 4).alias("_avg_score"),
        mean("processing_time_ms", 2).alias("_avg_ms"),
        F.count_if(F.col("created_at") > as_of - F.expr("INTERVAL 1 HOUR")).alias("txn_last_hour"),
    )
    return agg.select(
        "total_transactions", "total_approved", "total_review", "total_blocked",
        F.col("_avg_score").cast("double").alias("avg_score"),
        F.col("_avg_ms").cast("double").alias("avg_processing_ms"),
        pct(F.col("total_blocked"), F.col("total_transactions"), 2).cast("double").alias("block_rate_pct"),
        "txn_last_hour",
    )


def case_stats(cases: DataFrame) -> DataFrame:
    """Totals per status and decision, and the mean score, over stored cases."""
    return cases.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("status") == s).alias(s.lower()) for s in CASE_STATUSES],
        F.count_if(F.col("decision") == "BLOCK").alias("blocks"),
        F.count_if(F.col("decision") == "REVIEW").alias("reviews"),
        mean("score", 4).cast("double").alias("avg_score"),
    )


def latest(decisions: DataFrame, n: int) -> DataFrame:
    """The n newest decisions (ties by larger transaction id); a top-n, not a full sort."""
    return decisions.orderBy(F.col("created_at").desc(), F.col("transaction_id").desc()).limit(n)


def recent_stats(decisions: DataFrame, n: int = 1000) -> DataFrame:
    """Counts, block rate, mean score and latency over the n newest decisions."""
    agg = latest(decisions, n).agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("decision") == d).alias(d.lower()) for d in DECISIONS],
        mean("score", 4).alias("_s"), mean("processing_time_ms", 2).alias("_ms"))
    return agg.select(
        "total", "approve", "review", "block",
        pct(F.col("block"), F.col("total"), 2).cast("double").alias("block_rate_pct"),
        F.coalesce(F.col("_s").cast("double"), F.lit(0.0)).alias("avg_score"),
        F.when(F.col("total") == 0, F.lit(0.0)).otherwise(F.col("_ms").cast("double")).alias("avg_latency_ms"),
    )


def rule_counts(decisions: DataFrame, n: int | None = None) -> DataFrame:
    """Hits per rule name over every ``rules_triggered`` list (of the n newest decisions when given)."""
    source = decisions if n is None else latest(decisions, n)
    return (source.select(F.explode("rules_triggered").alias("rule"))
            .groupBy("rule").agg(F.count(F.lit(1)).alias("hits")))


def recent_feed(decisions: DataFrame, n: int = 20, seen: DataFrame | None = None, take: int | None = None) -> DataFrame:
    """The n newest decisions, numbered; with ``seen`` (transaction ids already shown)
    only new ones, at most ``take`` of them, as the live feed shows them."""
    order = [F.col("created_at").desc(), F.col("transaction_id").desc()]
    top = latest(decisions, n)
    if seen is not None:
        top = top.join(seen.select("transaction_id"), "transaction_id", "left_anti")
        if take is not None:
            top = top.orderBy(*order).limit(take)
    return with_position(top, order)


def with_position(df: DataFrame, order: list[Column]) -> DataFrame:
    """Number a small, already limited result 1..n in ``order``."""
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_rules(decisions: DataFrame, k: int = 7) -> DataFrame:
    order = [F.col("hits").desc(), F.col("rule").asc()]
    top = rule_counts(decisions).orderBy(*order).limit(k)
    return with_position(top, order).select("position", "rule", "hits")


def decision_mix(decisions: DataFrame) -> DataFrame:
    """Totals per decision and ALL, each with its whole-percent share of all decisions."""
    agg = decisions.agg(
        *[F.count_if(F.col("decision") == d).alias(d) for d in DECISIONS], F.count(F.lit(1)).alias("ALL"))
    rows = agg.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("decision"), F.col(name).alias("count"), F.col("ALL").alias("_total"))
        for name in DECISIONS + ["ALL"]])).alias("r")).select("r.*")
    return rows.select(
        "decision", "count",
        F.coalesce(pct(F.col("count"), F.col("_total"), 0), F.lit(0)).cast("int").alias("share_pct"))


def bucket_counts(value: Column, bounds: list, prefix: str) -> list[Column]:
    """Cumulative bucket counts (value <= bound), the +Inf count and the sum, as aggregates."""
    cols = [F.count_if(value <= F.lit(b)).alias(f"{prefix}{i}") for i, b in enumerate(bounds)]
    cols.append(F.count(value).alias(f"{prefix}inf"))
    cols.append(F.sum(value).alias(f"{prefix}sum"))
    return cols


def bucket_names(bounds: list, prefix: str) -> list[str]:
    return [f"{prefix}{i}" for i in range(len(bounds))]


def histogram_rows(agg: DataFrame, bounds: list, prefix: str, le_name: str, sum_name: str) -> DataFrame:
    """Turn one row of cumulative counts into one row per upper bound (+Inf last)."""
    entries = [F.struct(F.lit(float(b)).alias(le_name), F.col(f"{prefix}{i}").alias("cumulative_count"))
               for i, b in enumerate(bounds)]
    entries.append(F.struct(F.lit(float("inf")).alias(le_name), F.col(f"{prefix}inf").alias("cumulative_count")))
    out = agg.select(F.explode(F.array(*entries)).alias("b"), F.col(f"{prefix}sum").alias("_sum")).select(
        "b.*", F.coalesce(F.col("_sum").cast("double"), F.lit(0.0)).alias(sum_name))
    return out


def histogram_quantile(q: float, bounds: list, cumulative: list[Column], total: Column) -> Column:
    """Quantile estimate from cumulative buckets by linear interpolation.

    With rank = q * total, the first bucket whose count reaches rank is found;
    within it the value is interpolated between its lower bound (0 for the
    first bucket) and its upper bound.  The +Inf bucket gives the top finite
    bound; an empty histogram gives null.
    """
    rank = F.lit(float(q)) * total.cast("double")
    expr = F.when(total.isNull() | (total == 0), F.lit(None).cast("double"))
    lower, below = 0.0, F.lit(0).cast("double")
    for bound, cum in zip(bounds, cumulative):
        upper = float(bound)
        cum_d = cum.cast("double")
        expr = expr.when(cum_d >= rank,
                         F.lit(lower) + F.lit(upper - lower) * (rank - below) / (cum_d - below))
        lower, below = upper, cum_d
    return expr.otherwise(F.lit(float(bounds[-1])))


def score_histogram(decisions: DataFrame) -> DataFrame:
    agg = decisions.agg(*bucket_counts(F.col("score"), SCORE_BOUNDS, "_b"))
    return histogram_rows(agg, SCORE_BOUNDS, "_b", "le", "score_sum")


def latency_histogram(decisions: DataFrame) -> DataFrame:
    agg = decisions.agg(*bucket_counts(F.col("processing_time_ms"), LATENCY_BOUNDS_MS, "_b"))
    return histogram_rows(agg, LATENCY_BOUNDS_MS, "_b", "le_ms", "latency_sum_ms")


def latency_quantiles_overall(decisions: DataFrame, qs=(0.5, 0.95, 0.99)) -> DataFrame:
    """Histogram estimates of latency quantiles over all decisions."""
    agg = decisions.agg(*bucket_counts(F.col("processing_time_ms"), LATENCY_BOUNDS_MS, "_b"))
    cums = [F.col(c) for c in bucket_names(LATENCY_BOUNDS_MS, "_b")]
    rows = [F.struct(F.lit(float(q)).alias("quantile"),
                     histogram_quantile(q, LATENCY_BOUNDS_MS, cums, F.col("_binf")).alias("value_ms")) for q in qs]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def approx_quantiles(decisions: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of score and latency; rank error at most 1/accuracy of n.

    ``percentile_approx`` keeps a mergeable sketch per partition, so this is
    one partial/final aggregate whatever the data size.
    """
    agg = decisions.agg(
        F.percentile_approx(F.col("score").cast("double"), list(qs), accuracy).alias("score"),
        F.percentile_approx(F.col("processing_time_ms").cast("double"), list(qs), accuracy).alias("latency_ms"),
    )
    rows = [F.struct(F.lit(metric).alias("metric"), F.lit(float(q)).alias("quantile"),
                     F.col(metric).getItem(i).alias("value"))
            for metric in ("score", "latency_ms") for i, q in enumerate(qs)]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def status_of(kpi: str, value: Column) -> Column:
    yellow, red = KPI_THRESHOLDS[kpi]
    return (F.when(value.isNull(), F.lit(None).cast("string")).when(value >= red, "red")
            .when(value >= yellow, "yellow").otherwise("green"))


def kpi_status(decisions: DataFrame, as_of: Column | None = None, minutes: int = 5) -> DataFrame:
    """Latency p50/p99 and block rate over the last minutes before as_of, rated against thresholds."""
    if as_of is None:
        as_of = decisions.select(F.max("created_at")).scalar()
    window = decisions.filter((F.col("created_at") > as_of - F.expr(f"INTERVAL {minutes} MINUTES"))
                              & (F.col("created_at") <= as_of))
    agg = window.agg(*bucket_counts(F.col("processing_time_ms"), LATENCY_BOUNDS_MS, "_b"),
                     F.count(F.lit(1)).alias("_n"), F.count_if(F.col("decision") == "BLOCK").alias("_blocked"))
    cums = [F.col(c) for c in bucket_names(LATENCY_BOUNDS_MS, "_b")]
    values = {
        "latency_p50_ms": histogram_quantile(0.5, LATENCY_BOUNDS_MS, cums, F.col("_binf")),
        "latency_p99_ms": histogram_quantile(0.99, LATENCY_BOUNDS_MS, cums, F.col("_binf")),
        "block_rate_pct": F.try_divide(F.col("_blocked") * F.lit(100.0), F.col("_n")),
    }
    rows = [F.struct(F.lit(k).alias("kpi"), v.cast("double").alias("value"), status_of(k, v).alias("status"))
            for k, v in values.items()]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def thresholds() -> dict[str, float]:
    return {"review_from": REVIEW_FROM, "block_from": BLOCK_FROM, "critical_from": CRITICAL_FROM}
