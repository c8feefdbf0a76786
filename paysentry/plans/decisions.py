"""Jobs over the stored decision table and the scored topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.operators import metrics, windows
from paysentry.plans.common import output_dir, written
from paysentry.schemas import DECISION, column_names
from paysentry.sources.sinks import (append_run, decisions_to_append, encode_messages, unstorable, with_appended, write_messages,
                                     write_problems)
from paysentry.sources.tables import read_table


def _decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "decisions")


def fraud_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.fraud_stats(_decisions(spark, tables_dir))


def recent_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.recent_stats(_decisions(spark, tables_dir), 1000)


def rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.rule_counts(_decisions(spark, tables_dir))


def top_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.top_rules(_decisions(spark, tables_dir), 7)


def decision_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.decision_mix(_decisions(spark, tables_dir))


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.score_histogram(_decisions(spark, tables_dir))


def latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.latency_histogram(_decisions(spark, tables_dir))


def histogram_quantile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.latency_quantiles_overall(_decisions(spark, tables_dir), (0.5, 0.95, 0.99))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approx_quantiles(_decisions(spark, tables_dir))


def kpi_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.kpi_status(_decisions(spark, tables_dir))


def decision_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.decision_rate(_decisions(spark, tables_dir))


def block_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.block_rate(_decisions(spark, tables_dir))


def score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.score_quantiles(_decisions(spark, tables_dir))


def latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.latency_quantiles(_decisions(spark, tables_dir))


def decision_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.decision_timeline(_decisions(spark, tables_dir))


def recent_decisions(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The newest n decisions for the live feed (a top-n, no full sort)."""
    return metrics.recent_feed(_decisions(spark, tables_dir), n).select(
        "position", "transaction_id", "account_id", "amount", "channel", "score", "decision", "risk_level",
        "rules_triggered", "top_risk_factors", "processing_time_ms", "created_at")


def account_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: decisions of each kind, block share, mean and top score, first and last decision.

    The analyst's account view; one partial/final aggregate on account_id.
    """
    d = _decisions(spark, tables_dir)
    agg = d.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("decisions"),
        *[F.count_if(F.col("decision") == k).alias(k.lower()) for k in metrics.DECISIONS],
        F.avg("score").alias("_avg"), F.max("score").alias("max_score"),
        F.min("created_at").alias("first_decision_at"), F.max("created_at").alias("last_decision_at"))
    return agg.select(
        "account_id", "decisions", "approve", "review", "block",
        metrics.pct(F.col("block"), F.col("decisions"), 2).cast("double").alias("block_share_pct"),
        F.round("_avg", 4).cast("double").alias("avg_score"), F.col("max_score").cast("double").alias("max_score"),
        "first_decision_at", "last_decision_at")


def persist_decisions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append newly scored records to the stored decisions; returns the rows that this run added.

    Appended rows go to ``out_dir/decisions``, one folder for each run, so the
    stored table isn't copied.  Records that can't be stored go to
    ``out_dir/unstorable`` with what is wrong.  A repeated run adds nothing.
    """
    out = output_dir(spark, "persist_decisions", out_dir)
    scored = read_table(spark, tables_dir, "scored_events")
    unstorable(scored).write.mode("overwrite").parquet(f"{out}/unstorable")
    known = with_appended(_decisions(spark, tables_dir).select(*column_names(DECISION)), f"{out}/decisions")
    return append_run(decisions_to_append(scored, known), f"{out}/decisions")


def failed_decision_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored records that the decision table can't take, a row for each field at fault.

    ``lost`` tells whether the transaction is left without any stored decision:
    neither stored before nor scored another time in a form that can be stored.
    """
    scored = read_table(spark, tables_dir, "scored_events").withColumn("problems", write_problems())
    kept = scored.filter(F.size("problems") == 0).select("transaction_id").union(
        _decisions(spark, tables_dir).select("transaction_id")).distinct().withColumn("kept", F.lit(True))
    return scored.select("partition", "offset", "transaction_id", F.explode("problems").alias("p")).join(
        kept, "transaction_id", "left").select(
        "partition", "offset", "transaction_id", "p.field", "p.problem", F.col("kept").isNull().alias("lost"))


def publish_scored_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode every scored record as one JSON message and write them to the topic folder."""
    out = output_dir(spark, "publish_scored_events", out_dir)
    scored = read_table(spark, tables_dir, "scored_events")
    messages = written(encode_messages(scored, ["partition", "offset"]), f"{out}/messages")
    write_messages(messages.select("value"), f"{out}/scored_topic")
    return messages


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.
# Rounded figures are computed in integer units, half away from zero.

FRAUD_STATS_SQL = """
WITH m AS (SELECT max(created_at) AS as_of FROM decisions),
s AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE decision = 'APPROVE') AS a,
         count(*) FILTER (WHERE decision = 'REVIEW') AS r,
         count(*) FILTER (WHERE decision = 'BLOCK') AS b,
         sum(CAST(round(score * 10000) AS HUGEINT)) AS score_units,
         count(score) AS n_score,
         sum(CAST(round(processing_time_ms * 1000) AS HUGEINT)) AS ms_units,
         count(processing_time_ms) AS n_ms,
         count(*) FILTER (WHERE created_at > (SELECT as_of FROM m) - INTERVAL 1 HOUR) AS last_hour
  FROM decisions)
SELECT n AS total_transactions, a AS total_approved, r AS total_review, b AS total_blocked,
       CASE WHEN n_score > 0 THEN floor((2 * score_units + n_score) / (2 * n_score)) / 10000.0 END AS avg_score,
       CASE WHEN n_ms > 0 THEN floor((2 * ms_units + 10 * n_ms) / (20 * n_ms)) / 100.0 END AS avg_processing_ms,
       CASE WHEN n > 0 THEN floor((20000 * b + n) / (2 * n)) / 100.0 END AS block_rate_pct,
       last_hour AS txn_last_hour
FROM s
"""

ACCOUNT_RISK_PROFILE_SQL = """
SELECT account_id, count(*) AS decisions, count(*) FILTER (WHERE decision = 'APPROVE') AS approve,
       count(*) FILTER (WHERE decision = 'REVIEW') AS review, count(*) FILTER (WHERE decision = 'BLOCK') AS block,
       floor((20000 * count(*) FILTER (WHERE decision = 'BLOCK') + count(*)) / (2 * count(*))) / 100.0 AS block_share_pct,
       floor((2 * sum(CAST(round(score * 10000) AS HUGEINT)) + count(score)) / (2 * count(score))) / 10000.0 AS avg_score,
       CAST(max(score) AS DOUBLE) AS max_score, min(created_at) AS first_decision_at, max(created_at) AS last_decision_at
FROM decisions GROUP BY account_id
"""

RULE_COUNTS_SQL = """
SELECT rule, count(*) AS hits FROM (SELECT unnest(rules_triggered) AS rule FROM decisions) GROUP BY rule
"""

TOP_RULES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY hits DESC, rule) AS INTEGER) AS position, rule, hits
FROM (SELECT rule, count(*) AS hits FROM (SELECT unnest(rules_triggered) AS rule FROM decisions) GROUP BY rule)
ORDER BY hits DESC, rule LIMIT 7
"""

DECISION_MIX_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE decision = 'APPROVE') AS a, count(*) FILTER (WHERE decision = 'REVIEW') AS r,
                  count(*) FILTER (WHERE decision = 'BLOCK') AS b, count(*) AS n FROM decisions),
rows AS (SELECT 'APPROVE' AS decision, a AS cnt, n FROM c UNION ALL SELECT 'REVIEW', r, n FROM c
         UNION ALL SELECT 'BLOCK', b, n FROM c UNION ALL SELECT 'ALL', n, n FROM c)
SELECT decision, cnt AS count,
       CAST(CASE WHEN n = 0 THEN 0 ELSE floor((200 * cnt + n) / (2 * n)) END AS INTEGER) AS share_pct
FROM rows
"""

SCORE_HISTOGRAM_SQL = """
WITH b AS (SELECT unnest([0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS le)
SELECT le, (SELECT count(*) FROM decisions WHERE score <= CAST(le AS DECIMAL(5,4))) AS cumulative_count,
       (SELECT coalesce(sum(CAST(score AS DOUBLE)), 0) FROM decisions) AS score_sum FROM b
UNION ALL
SELECT 'Infinity'::DOUBLE, (SELECT count(*) FROM decisions), (SELECT coalesce(sum(CAST(score AS DOUBLE)), 0) FROM decisions)
"""

LATENCY_HISTOGRAM_SQL = """
WITH b AS (SELECT unnest([5.0, 10.0, 20.0, 30.0, 50.0, 75.0, 100.0, 200.0, 500.0, 'Infinity'::DOUBLE]) AS le_ms)
SELECT le_ms, (SELECT count(*) FROM decisions WHERE processing_time_ms <= le_ms) AS cumulative_count,
       (SELECT coalesce(sum(CAST(processing_time_ms AS DOUBLE)), 0) FROM decisions) AS latency_sum_ms FROM b
"""

HISTOGRAM_QUANTILE_SQL = """
WITH b AS (SELECT le, (SELECT count(*) FROM decisions WHERE processing_time_ms <= le) AS k
           FROM (SELECT unnest([5.0, 10.0, 20.0, 30.0, 50.0, 75.0, 100.0, 200.0, 500.0]) AS le)),
n AS (SELECT count(processing_time_ms) AS total FROM decisions),
q AS (SELECT unnest([0.5, 0.95, 0.99]) AS quantile),
lagged AS (SELECT le, k, coalesce(lag(le) OVER (ORDER BY le), 0) AS l, coalesce(lag(k) OVER (ORDER BY le), 0) AS c FROM b),
hit AS (SELECT q.quantile, min(le) AS le FROM q, lagged, n WHERE k >= q.quantile * n.total GROUP BY q.quantile)
SELECT q.quantile,
       CASE WHEN n.total = 0 THEN NULL
            WHEN hit.le IS NULL THEN 500.0
            ELSE lagged.l + (lagged.le - lagged.l) * (q.quantile * n.total - lagged.c) / (lagged.k - lagged.c) END AS value_ms
FROM q CROSS JOIN n LEFT JOIN hit ON hit.quantile = q.quantile LEFT JOIN lagged ON lagged.le = hit.le
"""

RECENT_DECISIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, transaction_id DESC) AS INTEGER) AS position,
       transaction_id, account_id, amount, channel, score, decision, risk_level, rules_triggered, top_risk_factors,
       processing_time_ms, created_at
FROM decisions ORDER BY created_at DESC, transaction_id DESC LIMIT 20
"""

RECENT_STATS_SQL = """
WITH r AS (SELECT * FROM decisions ORDER BY created_at DESC, transaction_id DESC LIMIT 1000),
s AS (SELECT count(*) AS n, count(*) FILTER (WHERE decision = 'APPROVE') AS a, count(*) FILTER (WHERE decision = 'REVIEW') AS rv,
             count(*) FILTER (WHERE decision = 'BLOCK') AS b, sum(CAST(round(score * 10000) AS HUGEINT)) AS su,
             sum(CAST(round(processing_time_ms * 1000) AS HUGEINT)) AS mu, count(processing_time_ms) AS nm FROM r)
SELECT n AS total, a AS approve, rv AS review, b AS block,
       CASE WHEN n > 0 THEN floor((20000 * b + n) / (2 * n)) / 100.0 END AS block_rate_pct,
       CASE WHEN n > 0 THEN floor((2 * su + n) / (2 * n)) / 10000.0 ELSE 0.0 END AS avg_score,
       CASE WHEN n = 0 THEN 0.0 WHEN nm > 0 THEN floor((2 * mu + 10 * nm) / (20 * nm)) / 100.0 END AS avg_latency_ms
FROM s
"""

DECISION_RATE_SQL = """
WITH p AS (SELECT CAST(floor(epoch_us(created_at) / 15000000) AS BIGINT) AS pane, decision FROM decisions
           WHERE created_at IS NOT NULL),
w AS (SELECT pane - k AS ws, decision FROM p, (SELECT unnest(range(0, 4)) AS k))
SELECT make_timestamptz(ws * 15000000) AS window_start, make_timestamptz(ws * 15000000 + 60000000) AS window_end,
       decision, count(*) AS count, count(*) / 60.0 AS rate_per_second
FROM w GROUP BY ws, decision
"""

BLOCK_RATE_SQL = """
WITH p AS (SELECT CAST(floor(epoch_us(created_at) / 15000000) AS BIGINT) AS pane, decision FROM decisions
           WHERE created_at IS NOT NULL),
w AS (SELECT pane - k AS ws, decision FROM p, (SELECT unnest(range(0, 20)) AS k))
SELECT make_timestamptz(ws * 15000000) AS window_start, make_timestamptz(ws * 15000000 + 300000000) AS window_end,
       count(*) AS total, count(*) FILTER (WHERE decision = 'BLOCK') AS blocked,
       100.0 * count(*) FILTER (WHERE decision = 'BLOCK') / count(*) AS block_rate_pct
FROM w GROUP BY ws
"""

DECISION_TIMELINE_SQL = """
WITH last AS (SELECT CAST(floor(epoch_us(max(created_at)) / 2000000) AS BIGINT) AS i FROM decisions),
grid AS (SELECT last.i - k AS i FROM last, (SELECT unnest(range(0, 60)) AS k) WHERE last.i IS NOT NULL),
c AS (SELECT CAST(floor(epoch_us(created_at) / 2000000) AS BIGINT) AS i,
             count(*) FILTER (WHERE decision = 'APPROVE') AS approve, count(*) FILTER (WHERE decision = 'REVIEW') AS review,
             count(*) FILTER (WHERE decision = 'BLOCK') AS block FROM decisions GROUP BY 1)
SELECT make_timestamptz(grid.i * 2000000) AS window_start, coalesce(approve, 0) AS approve,
       coalesce(review, 0) AS review, coalesce(block, 0) AS block
FROM grid LEFT JOIN c USING (i)
"""


def _quantile_case_sql(q: str, bounds: list[str], prefix: str, total: str, top: str) -> str:
    """CASE expression of the bucket interpolation rule over columns ``<prefix><i>``."""
    rank = f"(CAST({q} AS DOUBLE) * {total})"
    parts = [f"CASE WHEN {total} IS NULL OR {total} = 0 THEN NULL"]
    lower, below = "0.0", "0.0"
    for i, bound in enumerate(bounds):
        cum = f"CAST({prefix}{i} AS DOUBLE)"
        parts.append(f"WHEN {cum} >= {rank} THEN {lower} + ({bound} - {lower}) * ({rank} - {below}) / ({cum} - {below})")
        lower, below = f"CAST({bound} AS DOUBLE)", cum
    parts.append(f"ELSE {top} END")
    return "\n       ".join(parts)


_SCORE_BOUNDS = [f"{i / 10:.1f}" for i in range(11)]
_LATENCY_BOUNDS = ["5", "10", "20", "30", "50", "75", "100", "200", "500"]
_SCORE_BUCKETS = ", ".join(f"count(score) FILTER (WHERE score <= CAST('{b}' AS DECIMAL(5,4))) AS b{i}"
                           for i, b in enumerate(_SCORE_BOUNDS))
_LATENCY_BUCKETS = ", ".join(f"count(processing_time_ms) FILTER (WHERE processing_time_ms <= {b}) AS b{i}"
                             for i, b in enumerate(_LATENCY_BOUNDS))

SCORE_QUANTILES_SQL = f"""
WITH p AS (SELECT CAST(floor(epoch_us(created_at) / 15000000) AS BIGINT) AS pane, score FROM decisions
           WHERE created_at IS NOT NULL),
w AS (SELECT pane - k AS ws, score FROM p, (SELECT unnest(range(0, 20)) AS k)),
b AS (SELECT ws, {_SCORE_BUCKETS}, count(score) AS binf FROM w GROUP BY ws),
q AS (SELECT unnest([0.5, 0.9, 0.99]) AS quantile)
SELECT make_timestamptz(ws * 15000000) AS window_start, make_timestamptz(ws * 15000000 + 300000000) AS window_end,
       CAST(quantile AS DOUBLE) AS quantile,
       {_quantile_case_sql("quantile", _SCORE_BOUNDS, "b", "binf", "1.0")} AS value
FROM b, q
"""

LATENCY_QUANTILES_SQL = f"""
WITH p AS (SELECT CAST(floor(epoch_us(created_at) / 15000000) AS BIGINT) AS pane, processing_time_ms FROM decisions
           WHERE created_at IS NOT NULL),
widths AS (SELECT 1 AS width_minutes, 4 AS panes UNION ALL SELECT 5, 20),
w AS (SELECT width_minutes, pane - k AS ws, processing_time_ms FROM p, widths, LATERAL (SELECT unnest(range(0, panes)) AS k)),
b AS (SELECT width_minutes, ws, {_LATENCY_BUCKETS}, count(processing_time_ms) AS binf FROM w GROUP BY width_minutes, ws),
q AS (SELECT 1 AS width_minutes, unnest([0.5, 0.95, 0.99]) AS quantile UNION ALL SELECT 5, unnest([0.5, 0.99]))
SELECT CAST(b.width_minutes AS INTEGER) AS width_minutes, make_timestamptz(ws * 15000000) AS window_start,
       make_timestamptz(ws * 15000000 + b.width_minutes * 60000000) AS window_end, CAST(quantile AS DOUBLE) AS quantile,
       {_quantile_case_sql("quantile", _LATENCY_BOUNDS, "b", "binf", "500.0")} AS value_ms
FROM b JOIN q ON b.width_minutes = q.width_minutes
"""

KPI_STATUS_SQL = f"""
WITH m AS (SELECT max(created_at) AS as_of FROM decisions),
r AS (SELECT d.* FROM decisions d, m WHERE d.created_at > m.as_of - INTERVAL 5 MINUTE AND d.created_at <= m.as_of),
b AS (SELECT {_LATENCY_BUCKETS}, count(processing_time_ms) AS binf, count(*) AS n,
             count(*) FILTER (WHERE decision = 'BLOCK') AS blocked FROM r),
v AS (SELECT {_quantile_case_sql("0.5", _LATENCY_BOUNDS, "b", "binf", "500.0")} AS p50,
             {_quantile_case_sql("0.99", _LATENCY_BOUNDS, "b", "binf", "500.0")} AS p99,
             CASE WHEN n > 0 THEN 100.0 * blocked / n END AS rate FROM b),
k AS (SELECT 'latency_p50_ms' AS kpi, p50 AS value, 30.0 AS yellow, 50.0 AS red FROM v
      UNION ALL SELECT 'latency_p99_ms', p99, 40.0, 80.0 FROM v
      UNION ALL SELECT 'block_rate_pct', rate, 5.0, 15.0 FROM v)
SELECT kpi, value, CASE WHEN value IS NULL THEN NULL WHEN value >= red THEN 'red' WHEN value >= yellow THEN 'yellow'
                        ELSE 'green' END AS status
FROM k
"""
