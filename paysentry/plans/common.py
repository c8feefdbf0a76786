"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.operators.features import calendar_features
from paysentry.operators.history import account_history, travel_distance
from paysentry.operators.rules import apply_rules
from paysentry.operators.validate import scorable
from paysentry.session import run_dir
from paysentry.sources.tables import read_table

KEY_COLS = ["transaction_id", "account_id", "received_at"]


def payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payments")


def scorable_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments with an account and a real amount, repeats included."""
    return scorable(payments(spark, tables_dir))


def account_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "account_state")


def history(spark: SparkSession, tables_dir: str, seeded: bool = True, **kwargs) -> DataFrame:
    """Scorable payments with their account history (seeded by the stored state)."""
    state = account_state(spark, tables_dir) if seeded else None
    return account_history(scorable_payments(spark, tables_dir), state, **kwargs)


def ruled(spark: SparkSession, tables_dir: str, **kwargs) -> DataFrame:
    """History, local clock and rule outcomes for every scorable payment."""
    h = calendar_features(history(spark, tables_dir, **kwargs))
    return apply_rules(h.withColumn("distance_km", travel_distance()))


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir if out_dir else run_dir(spark, job)


def written(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return a scan of it."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def counts_by(df: DataFrame, counter: str, label_col: str | None) -> DataFrame:
    """(counter, label, value) rows for a processing counter."""
    label = F.col(label_col) if label_col else F.lit("")
    return df.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("value")).select(
        F.lit(counter).alias("counter"), F.col("label"), F.col("value"))
