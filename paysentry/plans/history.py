"""Jobs over per-account history: the history itself, its features and rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions.clock import utc_date
from paysentry.operators.features import amount_zscore as zscore
from paysentry.operators.features import build_features as features
from paysentry.operators.features import calendar_features
from paysentry.operators.history import account_snapshot as snapshot
from paysentry.operators.history import cut_points
from paysentry.operators.history import travel_distance as distance
from paysentry.operators.rules import high_velocity, impossible_travel
from paysentry.plans.common import (KEY_COLS, account_state, history, output_dir, ruled, scorable_payments,
                                    written)
from paysentry.schemas import FEATURES
from paysentry.sources.sinks import table_exists


def account_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history(spark, tables_dir).select(
        *KEY_COLS, "txn_velocity_1h", "prev_lat", "prev_lon", "minutes_since_prev", "baseline_amount")


def session_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history(spark, tables_dir, seeded=False).select(*KEY_COLS, "txn_velocity_1h")


def last_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history(spark, tables_dir, seeded=False).select(*KEY_COLS, "prev_lat", "prev_lon")


def time_since_previous(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history(spark, tables_dir, seeded=False).select(*KEY_COLS, "minutes_since_prev")


def travel_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = history(spark, tables_dir, seeded=False)
    return h.select(*KEY_COLS, distance().alias("distance_km"))


def _baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline per row: a left join of the stored state, no history scan needed."""
    state = account_state(spark, tables_dir).select("account_id", "avg_amount_30d")
    rows = scorable_payments(spark, tables_dir).join(state, "account_id", "left")
    return rows.withColumn(
        "baseline_amount",
        F.when(F.col("avg_amount_30d").isNotNull() & (F.col("avg_amount_30d") != 0), F.col("avg_amount_30d"))
        .otherwise(F.col("amount")))


def attach_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _baseline(spark, tables_dir).select(*KEY_COLS, "amount", "baseline_amount")


def amount_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _baseline(spark, tables_dir)
    return b.select(*KEY_COLS, zscore(F.col("amount"), F.col("baseline_amount")).alias("amount_zscore"))


def build_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features(calendar_features(history(spark, tables_dir))).select(*KEY_COLS, *FEATURES)


def apply_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ruled(spark, tables_dir).select(*KEY_COLS, "rule_score", "rules_triggered")


def rule_high_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history(spark, tables_dir).filter(high_velocity()).select(*KEY_COLS, "txn_velocity_1h")


def rule_impossible_travel(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = history(spark, tables_dir)
    return h.filter(impossible_travel()).select(*KEY_COLS, distance().alias("distance_km"), "minutes_since_prev")


def rule_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments blocked by rules alone (rule score at least 0.95), with the rules that did it."""
    return ruled(spark, tables_dir).filter(F.col("rule_score") >= 0.95).select(
        *KEY_COLS, "amount", "country_destination", "rule_score", "rules_triggered",
        F.lit("BLOCK").alias("decision"), F.lit("CRITICAL").alias("risk_level"))


def account_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """State per account after all payments, written as the next account-state table."""
    out = output_dir(spark, "account_snapshot", out_dir)
    tx = scorable_payments(spark, tables_dir)
    as_of = tx.select(F.max("received_at")).scalar()
    return written(snapshot(tx, account_state(spark, tables_dir), as_of), f"{out}/account_state")


def account_state_incremental(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fold payments into the account state one UTC day at a time, persisting each day.

    Day d's step reads the state persisted for day d-1 (the stored state for
    the first day) and that day's payments; each completed day is written
    to ``<out_dir>/state/day=<d>`` with a marker, so a stopped run resumes
    after the last completed day.  Velocity is shown as 0 when the last
    payment is more than an hour before the next midnight; since any later
    payment is after that midnight, seeding with that value is equivalent.
    """
    out = output_dir(spark, "account_state_incremental", out_dir)
    tx = scorable_payments(spark, tables_dir)
    bounds = tx.agg(F.min(utc_date(F.col("received_at"))).alias("lo"),
                    F.max(utc_date(F.col("received_at"))).alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "day date, account_id string, txn_velocity_1h int, last_lat double, "
                                         "last_lon double, last_txn_ts timestamp, avg_amount_30d double")
    state = account_state(spark, tables_dir)
    cuts = cut_points(tx)  # good for every day: a day's part of a slice isn't larger than the slice
    day = bounds["lo"]
    while day <= bounds["hi"]:
        path = f"{out}/state/day={day.isoformat()}"
        if not table_exists(spark, f"{path}/_SUCCESS"):
            midnight, next_midnight = (F.lit(dt.datetime.combine(day + dt.timedelta(days=i), dt.time(), dt.timezone.utc)) for i in (0, 1))
            rows = tx.filter((F.col("received_at") >= midnight) & (F.col("received_at") < next_midnight))
            snapshot(rows, state, next_midnight, cuts=cuts).write.mode("overwrite").parquet(path)
        state = spark.read.parquet(path)
        day += dt.timedelta(days=1)
    days = spark.read.parquet(f"{out}/state")
    return days.select(F.col("day").cast("date").alias("day"), "account_id", "txn_velocity_1h", "last_lat",
                       "last_lon", "last_txn_ts", "avg_amount_30d")



# Reference SQL (DuckDB, tables as views under their names) for the jobs above:
# the history as a plain window over each account's rows, seeded by the state.

ACCOUNT_HISTORY_SQL = """
WITH r AS (
  SELECT p.transaction_id, p.account_id, p.received_at, p.amount, p.latitude, p.longitude,
         s.txn_velocity_1h AS st_v, s.last_txn_ts AS st_t, s.last_lat AS st_lat, s.last_lon AS st_lon,
         s.avg_amount_30d AS st_avg,
         row_number() OVER w AS rn,
         lag(p.received_at) OVER w AS prev_local
  FROM payments p LEFT JOIN account_state s USING (account_id)
  WHERE p.account_id IS NOT NULL AND p.amount IS NOT NULL AND NOT isnan(p.amount)
  WINDOW w AS (PARTITION BY p.account_id ORDER BY p.received_at, p.transaction_id NULLS FIRST, p.amount,
                                                  p.latitude NULLS FIRST, p.longitude NULLS FIRST)),
g AS (
  SELECT *, CASE WHEN rn = 1 THEN st_t ELSE prev_local END AS prev_t FROM r),
b AS (
  SELECT *, CASE WHEN prev_t IS NULL OR received_at - prev_t > INTERVAL 1 HOUR THEN 1 ELSE 0 END AS brk FROM g),
runs AS (
  SELECT *, sum(brk) OVER (PARTITION BY account_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS run_id FROM b),
v AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, run_id ORDER BY rn) - 1 AS idx,
         last(CASE WHEN latitude IS NOT NULL AND latitude <> 0 AND longitude IS NOT NULL THEN latitude END IGNORE NULLS)
           OVER (PARTITION BY account_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS own_lat,
         last(CASE WHEN latitude IS NOT NULL AND latitude <> 0 AND longitude IS NOT NULL THEN longitude END IGNORE NULLS)
           OVER (PARTITION BY account_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS own_lon
  FROM runs)
SELECT transaction_id, account_id, received_at,
       CAST(idx + CASE WHEN run_id = 0 THEN coalesce(st_v, 0) ELSE 0 END AS INTEGER) AS txn_velocity_1h,
       CASE WHEN own_lat IS NOT NULL THEN own_lat WHEN st_lat IS NOT NULL AND st_lon IS NOT NULL THEN st_lat END AS prev_lat,
       CASE WHEN own_lat IS NOT NULL THEN own_lon WHEN st_lat IS NOT NULL AND st_lon IS NOT NULL THEN st_lon END AS prev_lon,
       (epoch_us(received_at) - epoch_us(prev_t)) / 60000000.0 AS minutes_since_prev,
       CASE WHEN st_avg IS NOT NULL AND st_avg <> 0 THEN st_avg ELSE amount END AS baseline_amount
FROM v
"""

ATTACH_BASELINE_SQL = """
SELECT p.transaction_id, p.account_id, p.received_at, p.amount,
       CASE WHEN s.avg_amount_30d IS NOT NULL AND s.avg_amount_30d <> 0 THEN s.avg_amount_30d ELSE p.amount END
         AS baseline_amount
FROM payments p LEFT JOIN account_state s USING (account_id)
WHERE p.account_id IS NOT NULL AND p.amount IS NOT NULL AND NOT isnan(p.amount)
"""

AMOUNT_ZSCORE_SQL = f"""
SELECT transaction_id, account_id, received_at,
       least(greatest((amount - baseline_amount) / greatest(0.3 * baseline_amount, 1.0), -5.0), 10.0) AS amount_zscore
FROM ({ATTACH_BASELINE_SQL})
"""

SESSION_VELOCITY_SQL = """
WITH r AS (
  SELECT transaction_id, account_id, received_at,
         row_number() OVER w AS rn, lag(received_at) OVER w AS prev_t
  FROM payments WHERE account_id IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
  WINDOW w AS (PARTITION BY account_id ORDER BY received_at, transaction_id NULLS FIRST, amount,
                                                latitude NULLS FIRST, longitude NULLS FIRST)),
b AS (SELECT *, sum(CASE WHEN prev_t IS NULL OR received_at - prev_t > INTERVAL 1 HOUR THEN 1 ELSE 0 END)
                  OVER (PARTITION BY account_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS run_id FROM r)
SELECT transaction_id, account_id, received_at,
       CAST(row_number() OVER (PARTITION BY account_id, run_id ORDER BY rn) - 1 AS INTEGER) AS txn_velocity_1h
FROM b
"""

TIME_SINCE_PREVIOUS_SQL = """
SELECT transaction_id, account_id, received_at,
       (epoch_us(received_at) - epoch_us(lag(received_at) OVER (PARTITION BY account_id
          ORDER BY received_at, transaction_id NULLS FIRST, amount, latitude NULLS FIRST, longitude NULLS FIRST)))
          / 60000000.0 AS minutes_since_prev
FROM payments WHERE account_id IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
"""

LAST_POSITION_SQL = """
SELECT transaction_id, account_id, received_at,
       last(CASE WHEN latitude IS NOT NULL AND latitude <> 0 AND longitude IS NOT NULL THEN latitude END IGNORE NULLS)
         OVER w AS prev_lat,
       last(CASE WHEN latitude IS NOT NULL AND latitude <> 0 AND longitude IS NOT NULL THEN longitude END IGNORE NULLS)
         OVER w AS prev_lon
FROM payments WHERE account_id IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
WINDOW w AS (PARTITION BY account_id ORDER BY received_at, transaction_id NULLS FIRST, amount, latitude NULLS FIRST,
             longitude NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

TRAVEL_DISTANCE_SQL = f"""
WITH p AS ({LAST_POSITION_SQL.replace("SELECT transaction_id, account_id, received_at,",
                                       "SELECT transaction_id, account_id, received_at, latitude, longitude,", 1)}),
a AS (SELECT *, pow(sin(radians(latitude - prev_lat) / 2), 2)
                + cos(radians(prev_lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - prev_lon) / 2), 2) AS h
      FROM p)
SELECT transaction_id, account_id, received_at,
       CASE WHEN h IS NOT NULL THEN 12742.0 * atan2(sqrt(least(greatest(h, 0), 1)), sqrt(1 - least(greatest(h, 0), 1)))
       END AS distance_km
FROM a
"""
