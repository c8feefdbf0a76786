"""Jobs over analyst cases and their update log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.operators import cases as ops
from paysentry.operators.evaluation import auc_from_score_counts, classification_report
from paysentry.operators.metrics import case_stats as stats
from paysentry.plans.common import counts_by, output_dir, written
from paysentry.schemas import CASE, column_names
from paysentry.sources.messages import decode_for_enrichment
from paysentry.sources.sinks import append_run, with_appended
from paysentry.sources.tables import read_table
from paysentry.streaming.runtime import last_field_counts


def _cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cases")


def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "case_updates")


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored cases with the update log folded in."""
    return ops.current_cases(_cases(spark, tables_dir), _updates(spark, tables_dir))


def validate_case_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.validate_case_updates(_updates(spark, tables_dir), _cases(spark, tables_dir))


def apply_case_updates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fold the log into the cases: quarantine invalid updates, write the current
    cases table and the count of applied updates per status."""
    out = output_dir(spark, "apply_case_updates", out_dir)
    cases, updates = _cases(spark, tables_dir), _updates(spark, tables_dir)
    checked = written(ops.validate_case_updates(updates, cases), f"{out}/checked_updates")
    checked.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    applied = checked.filter(F.col("reason").isNull()).drop("reason").dropDuplicates()
    counts_by(applied, "case_updates", "status").write.mode("overwrite").parquet(f"{out}/applied_counts")
    return written(ops.current_cases(cases, updates), f"{out}/current_cases")


def analyst_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = ops.analyst_queue(current(spark, tables_dir), 10)
    return q.select("position", "case_id", "transaction_id", "account_id", "amount", "score", "decision",
                    "risk_level", "analyst_notes", "created_at")


def list_cases(spark: SparkSession, tables_dir: str, status: str | None = None, risk_level: str | None = "HIGH",
               limit: int = 20, offset: int = 0) -> DataFrame:
    page = ops.list_cases(_cases(spark, tables_dir), status, risk_level, limit, offset)
    return page.select("position", "case_id", "transaction_id", "account_id", "amount", "score", "decision",
                       "status", "risk_level", "created_at")


def get_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up the cases named in the update log, many ids at once."""
    return ops.get_cases(_cases(spark, tables_dir), _updates(spark, tables_dir)).select(*column_names(CASE))


def case_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats(_cases(spark, tables_dir))


def open_cases(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Open cases for newly flagged transactions and count them per decision; returns the cases that this run opened.

    New cases go to ``out_dir/cases``, one folder for each run, so the stored
    table isn't copied.  A repeated run opens none.
    """
    out = output_dir(spark, "open_cases", out_dir)
    known = with_appended(_cases(spark, tables_dir).select(*column_names(CASE)), f"{out}/cases")
    opened = append_run(ops.open_cases(read_table(spark, tables_dir, "scored_events"), known), f"{out}/cases")
    counts_by(opened, "cases_created", "decision").write.mode("overwrite").parquet(f"{out}/created_counts")
    return opened


def fraud_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment volume, confirmed fraud and how much of it was blocked, per currency.

    Each currency has a row for each channel and country, for each channel, for
    each country and in total.  Columns that a level doesn't use are null.
    """
    fraud = current(spark, tables_dir).filter("status = 'CLOSED_FRAUD'").select("transaction_id").distinct().withColumn("fraud", F.lit(True))
    upper = [F.upper(c).alias(c) for c in ("currency", "channel", "country_destination")]
    rows = read_table(spark, tables_dir, "decisions").join(fraud, "transaction_id", "left").select(
        *upper, "amount", F.col("fraud").isNotNull().alias("fraud"), (F.col("decision") == "BLOCK").alias("blocked"))
    total = lambda wanted: F.coalesce(F.sum(F.when(wanted, F.col("amount"))), F.lit(0)).cast("decimal(25,2)")
    by = [F.col(c) for c in ("currency", "channel", "country_destination")]
    sums = rows.groupingSets([by, by[:2], [by[0], by[2]], by[:1]], *by).agg(
        F.grouping_id().alias("unused"), F.count(F.lit(1)).alias("transactions"), total(F.lit(True)).alias("amount"),
        F.count_if("fraud").alias("fraud_transactions"), total(F.col("fraud")).alias("fraud_amount"),
        total(F.col("fraud") & F.col("blocked")).alias("blocked_fraud_amount"))
    levels = F.array(*map(F.lit, ["CHANNEL_COUNTRY", "CHANNEL", "COUNTRY", "TOTAL"]))
    return sums.select("currency", F.get(levels, F.col("unused").cast("int")).alias("level"), "channel", "country_destination", "transactions",
                       "amount", "fraud_transactions", "fraud_amount", "blocked_fraud_amount")


def verdict_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled = ops.labelled_cases(current(spark, tables_dir))
    return auc_from_score_counts(labelled, F.col("score"), F.col("label"))


def verdict_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled = ops.labelled_cases(current(spark, tables_dir))
    return classification_report(labelled, F.col("label"), F.col("score") > 0.5)


def processing_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages enriched, enrichment errors, cases created per decision, updates applied per status."""
    last_field_counts(spark)
    outcome = F.when(F.col("enrichable"), "enriched").when(F.col("is_json"), "enrichment_errors")
    decoded = decode_for_enrichment(read_table(spark, tables_dir, "payment_messages")).groupBy(outcome.alias("counter")).agg(
        F.lit("").alias("label"), F.count(F.lit(1)).alias("value")).filter("counter is not null")
    cases, updates = _cases(spark, tables_dir), _updates(spark, tables_dir)
    created = counts_by(ops.open_cases(read_table(spark, tables_dir, "scored_events"), cases), "cases_created",
                        "decision")
    applied = counts_by(ops.accepted_updates(updates, cases), "case_updates", "status")
    out = decoded.unionByName(created).unionByName(applied)
    return out.filter(F.col("value") > 0)




# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

CURRENT_CASES_SQL = """
WITH valid AS (
  SELECT u.* FROM case_updates u
  WHERE u.status IN ('OPEN', 'INVESTIGATING', 'CLOSED_FRAUD', 'CLOSED_FALSE_POSITIVE')
    AND u.case_id IN (SELECT case_id FROM cases)),
last_status AS (SELECT case_id, arg_max(status, (updated_at, update_seq)) AS status, max(updated_at) AS updated_at
                FROM valid GROUP BY case_id),
last_notes AS (SELECT case_id, arg_max(analyst_notes, (updated_at, update_seq)) AS analyst_notes
               FROM valid WHERE analyst_notes IS NOT NULL GROUP BY case_id)
SELECT c.case_id, c.transaction_id, c.account_id, c.amount, c.score, c.decision,
       coalesce(s.status, c.status) AS status, c.risk_level, c.rules_triggered,
       CASE WHEN n.case_id IS NOT NULL THEN n.analyst_notes ELSE c.analyst_notes END AS analyst_notes,
       c.created_at, coalesce(s.updated_at, c.updated_at) AS updated_at
FROM cases c LEFT JOIN last_status s USING (case_id) LEFT JOIN last_notes n USING (case_id)
"""

APPLY_CASE_UPDATES_SQL = CURRENT_CASES_SQL

FRAUD_REPORT_SQL = f"""
WITH fraud AS (SELECT DISTINCT transaction_id FROM ({CURRENT_CASES_SQL}) WHERE status = 'CLOSED_FRAUD'),
d AS (SELECT upper(currency) AS currency, upper(channel) AS channel, upper(country_destination) AS country_destination,
             amount, decision, transaction_id IN (SELECT transaction_id FROM fraud) AS is_fraud FROM decisions)
SELECT currency, CASE grouping(channel, country_destination) WHEN 0 THEN 'CHANNEL_COUNTRY' WHEN 1 THEN 'CHANNEL'
                      WHEN 2 THEN 'COUNTRY' ELSE 'TOTAL' END AS level,
       channel, country_destination, count(*) AS transactions, sum(amount) AS amount,
       count(*) FILTER (is_fraud) AS fraud_transactions, coalesce(sum(amount) FILTER (is_fraud), 0) AS fraud_amount,
       coalesce(sum(amount) FILTER (is_fraud AND decision = 'BLOCK'), 0) AS blocked_fraud_amount
FROM d GROUP BY GROUPING SETS ((currency, channel, country_destination), (currency, channel), (currency, country_destination), (currency))
"""

VALIDATE_CASE_UPDATES_SQL = """
SELECT u.case_id, u.status, u.analyst_notes, u.updated_at, u.update_seq,
       CASE WHEN u.status IS NULL OR u.status NOT IN ('OPEN', 'INVESTIGATING', 'CLOSED_FRAUD', 'CLOSED_FALSE_POSITIVE')
            THEN 'BAD_STATUS'
            WHEN u.case_id NOT IN (SELECT case_id FROM cases) THEN 'UNKNOWN_CASE' END AS reason
FROM case_updates u
"""

ANALYST_QUEUE_SQL = f"""
WITH cur AS ({CURRENT_CASES_SQL})
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, case_id) AS INTEGER) AS position, case_id, transaction_id,
       account_id, amount, score, decision, risk_level, analyst_notes, created_at
FROM cur WHERE status = 'OPEN' ORDER BY created_at DESC, case_id LIMIT 10
"""

LIST_CASES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, case_id) AS INTEGER) AS position, case_id, transaction_id,
       account_id, amount, score, decision, status, risk_level, created_at
FROM cases WHERE risk_level = 'HIGH' ORDER BY created_at DESC, case_id LIMIT 20
"""

GET_CASE_SQL = """
SELECT * FROM cases WHERE case_id IN (SELECT DISTINCT case_id FROM case_updates)
"""

CASE_STATS_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE status = 'OPEN') AS open,
       count(*) FILTER (WHERE status = 'INVESTIGATING') AS investigating,
       count(*) FILTER (WHERE status = 'CLOSED_FRAUD') AS closed_fraud,
       count(*) FILTER (WHERE status = 'CLOSED_FALSE_POSITIVE') AS closed_false_positive,
       count(*) FILTER (WHERE decision = 'BLOCK') AS blocks, count(*) FILTER (WHERE decision = 'REVIEW') AS reviews,
       CASE WHEN count(score) > 0 THEN floor((2 * sum(CAST(round(score * 10000) AS HUGEINT)) + count(score))
                                             / (2 * count(score))) / 10000.0 END AS avg_score
FROM cases
"""

VERDICT_AUC_SQL = f"""
WITH cur AS ({CURRENT_CASES_SQL}),
l AS (SELECT score, CASE WHEN status = 'CLOSED_FRAUD' THEN 1 ELSE 0 END AS label FROM cur
      WHERE status IN ('CLOSED_FRAUD', 'CLOSED_FALSE_POSITIVE')),
p AS (SELECT score FROM l WHERE label = 1), n AS (SELECT score FROM l WHERE label = 0),
pairs AS (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS wins
          FROM p, n)
SELECT (SELECT count(*) FROM p) AS positives, (SELECT count(*) FROM n) AS negatives,
       CASE WHEN (SELECT count(*) FROM p) > 0 AND (SELECT count(*) FROM n) > 0
            THEN (SELECT wins FROM pairs) / ((SELECT count(*) FROM p) * (SELECT count(*) FROM n)) END AS roc_auc
"""
