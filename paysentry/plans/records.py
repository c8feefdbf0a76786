"""Jobs that set the bank's own records against each other.

Account records in place of placeholders, real mean amounts, one current state for each account, stores that disagree,
and what analysts made of each rule's alerts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.operators.enrich import enrich
from paysentry.plans import cases
from paysentry.plans.common import account_state, output_dir, payments, written
from paysentry.sources.tables import read_table

STATE = ["txn_velocity_1h", "last_lat", "last_lon", "last_txn_ts", "avg_amount_30d"]
RECORD = ["opened_on", "kyc_level", "is_pep"]
BASELINE_DAYS = 30
RETENTION_DAYS = 7


def utc_day(time: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.expr(f"cast(unix_micros({time}) div 86400000000 as int)"))


def enrich_from_account_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every payment with its risk levels and its account's own age, KYC level and PEP flag.

    A field that the record lacks, or an account without a record, gets the
    placeholder.  Of several records for one account the least one counts.
    """
    out = output_dir(spark, "enrich_from_account_records", out_dir)
    # Written first, so that the join below reads both sides straight from a shuffle and Spark can split busy accounts.
    records = written(read_table(spark, tables_dir, "accounts").filter("account_id is not null").groupBy(
        F.col("account_id").alias("_account")).agg(F.min(F.struct(*RECORD)).alias("_record")), f"{out}/records")
    joined = enrich(payments(spark, tables_dir)).join(records, F.coalesce("account_id", F.lit("")) == F.col("_account"), "left")
    return written(joined.select(
        "transaction_id", "account_id", "received_at", "merchant_risk_level", "country_risk_level",
        F.coalesce(F.datediff(utc_day("received_at"), "_record.opened_on"), "account_age_days").alias("account_age_days"),
        F.coalesce("_record.kyc_level", "kyc_level").alias("kyc_level"),
        F.coalesce("_record.is_pep", "is_pep").alias("is_pep")), f"{out}/enriched")


def account_amount_baselines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each account's mean amount over the 30 days before every day it pays on, and before the next day to be scored.

    The next day's means also go into a copy of the account state, for scoring
    to read; accounts that paid nothing in those days keep the stored mean.
    """
    out = output_dir(spark, "account_amount_baselines", out_dir)
    finite = ~F.isnan("amount") & (F.abs("amount") != float("inf"))
    daily = written(payments(spark, tables_dir).filter(F.col("account_id").isNotNull() & finite).groupBy(
        "account_id", utc_day("received_at").alias("day")).agg(F.count("*").alias("n"), F.sum("amount").alias("total")), f"{out}/daily")
    coming = F.date_add(F.lit(daily.agg(F.max("day")).first()[0]).cast("date"), 1)
    days = daily.unionByName(daily.select("account_id").distinct().select(
        "account_id", coming.alias("day"), F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("total")))
    past = Window.partitionBy("account_id").orderBy(F.unix_date("day")).rangeBetween(-BASELINE_DAYS, -1)
    count = F.coalesce(F.sum("n").over(past), F.lit(0))
    baselines = written(days.select("account_id", "day", count.alias("txn_count_30d"), F.when(
        count > 0, F.sum("total").over(past) / count).alias("avg_amount_30d")), f"{out}/baselines")
    means = baselines.filter(F.col("day") == coming).select("account_id", F.col("avg_amount_30d").alias("_mean"))
    account_state(spark, tables_dir).join(means, "account_id", "full").withColumn(
        "avg_amount_30d", F.coalesce("_mean", "avg_amount_30d")).drop("_mean").write.mode("overwrite").parquet(f"{out}/account_state")
    return baselines


def account_state_compaction(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current state of each account, and the other daily states of the last seven days.

    Writes the current table (``account_state``) and the daily states that
    stay (``account_state_days``); running it on these again changes nothing.
    """
    out = output_dir(spark, "account_state_compaction", out_dir)
    days = read_table(spark, tables_dir, "account_state_days").filter("account_id is not null and state_day is not null")
    last = F.lit(days.agg(F.max("state_day")).first()[0]).cast("date")
    latest = days.groupBy("account_id", "state_day").agg(F.max(F.struct("written_at", *STATE)).alias("s"))
    kept = written(latest.withColumn("is_current", F.col("state_day") == F.max("state_day").over(Window.partitionBy("account_id")))
                   .filter(F.col("is_current") | (F.col("state_day") > F.date_sub(last, RETENTION_DAYS)))
                   .select("account_id", "state_day", "is_current", "s.*"), f"{out}/kept")
    kept.drop("is_current").write.mode("overwrite").parquet(f"{out}/account_state_days")
    quiet = account_state(spark, tables_dir).filter("account_id is not null").join(kept, "account_id", "left_anti").groupBy(
        "account_id").agg(F.max(F.struct(*STATE)).alias("s"))
    states = kept.drop("written_at").unionByName(quiet.select(
        "account_id", F.lit(None).cast("date").alias("state_day"), F.lit(True).alias("is_current"), "s.*"))
    states.filter("is_current").select("account_id", *STATE).write.mode("overwrite").parquet(f"{out}/account_state")
    return states


def reconcile_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions on which the scored topic, the decision table and the case table disagree, one row for each finding.

    The three tables are reduced together by transaction, in one shuffle.
    Rows without a transaction id can't be matched and are left out.
    """
    def rows(table: str, time: str) -> DataFrame:
        return read_table(spark, tables_dir, table).filter("transaction_id is not null").select(
            "transaction_id", "decision", F.col(time).alias("seen"), F.lit(table).alias("store"))

    every = rows("scored_events", "timestamp").union(rows("decisions", "created_at")).union(rows("cases", "created_at"))
    is_in = lambda table: F.col("store") == table
    flagged = ~is_in("cases") & F.col("decision").isin("REVIEW", "BLOCK")
    found = every.groupBy("transaction_id").agg(
        F.min("seen").alias("first_seen"), F.coalesce(F.bool_or(flagged), F.lit(False)).alias("flagged"),
        *[F.bool_or(is_in(t)).alias(t) for t in ("scored_events", "decisions", "cases")],
        *[f(F.when(is_in(t), F.col("decision"))).alias(f"{t}_{f.__name__}") for t in ("scored_events", "decisions") for f in (F.min, F.max)])
    findings = {
        "NOT_STORED": F.expr("scored_events and not decisions"),
        "OTHER_DECISION": F.expr("scored_events_min < decisions_max or scored_events_max > decisions_min"),
        "NO_CASE": F.expr("flagged and not cases"),
        "ORPHAN_CASE": F.expr("cases and not scored_events and not decisions"),
    }
    return found.select("transaction_id", F.explode(F.array_compact(F.array(
        *[F.when(is_so, F.lit(name)) for name, is_so in findings.items()]))).alias("finding"), "first_seen")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each rule, how many of its cases analysts confirmed as fraud or closed as false positives."""
    by_rule = cases.current(spark, tables_dir).select(
        F.explode(F.array_distinct("rules_triggered")).alias("rule"), "amount", F.coalesce("status", F.lit("")).alias("status")).filter("rule is not null")
    fraud, cleared = F.col("status") == "CLOSED_FRAUD", F.col("status") == "CLOSED_FALSE_POSITIVE"
    counted = by_rule.groupBy("rule").agg(
        F.count("*").alias("cases"), F.count_if(fraud).alias("confirmed_fraud"), F.count_if(cleared).alias("false_positives"),
        F.count_if(~fraud & ~cleared).alias("undecided"),
        F.coalesce(F.sum(F.when(fraud, F.col("amount"))), F.lit(0)).cast("decimal(25,2)").alias("confirmed_amount"))
    return counted.select("rule", "cases", "confirmed_fraud", "false_positives", "undecided", F.expr(
        "try_divide(confirmed_fraud, confirmed_fraud + false_positives)").alias("precision"), "confirmed_amount")


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

ACCOUNT_AMOUNT_BASELINES_SQL = """
WITH p AS (SELECT account_id, CAST(received_at AS DATE) AS day, amount FROM payments
           WHERE account_id IS NOT NULL AND isfinite(amount)),
d AS (SELECT DISTINCT account_id, day FROM p
      UNION SELECT DISTINCT account_id, (SELECT max(day) + 1 FROM p) FROM p)
SELECT d.account_id, d.day, count(p.amount) AS txn_count_30d, avg(p.amount) AS avg_amount_30d
FROM d LEFT JOIN p ON p.account_id = d.account_id AND p.day BETWEEN d.day - 30 AND d.day - 1
GROUP BY d.account_id, d.day
"""

ACCOUNT_STATE_COMPACTION_SQL = """
WITH latest AS (
  SELECT * FROM account_state_days WHERE account_id IS NOT NULL AND state_day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id, state_day ORDER BY written_at DESC NULLS LAST) = 1),
marked AS (SELECT *, state_day = max(state_day) OVER (PARTITION BY account_id) AS is_current FROM latest)
SELECT account_id, state_day, is_current, txn_velocity_1h, last_lat, last_lon, last_txn_ts, avg_amount_30d FROM marked
WHERE is_current OR state_day >= (SELECT max(state_day) FROM latest) - 6
UNION ALL
SELECT account_id, NULL, true, txn_velocity_1h, last_lat, last_lon, last_txn_ts, avg_amount_30d FROM account_state
WHERE account_id NOT IN (SELECT account_id FROM latest)
"""

RECONCILE_STORES_SQL = """
WITH seen AS (
  SELECT transaction_id, min(t) AS first_seen FROM (
    SELECT transaction_id, timestamp AS t FROM scored_events UNION ALL
    SELECT transaction_id, created_at FROM decisions UNION ALL SELECT transaction_id, created_at FROM cases)
  WHERE transaction_id IS NOT NULL GROUP BY transaction_id),
found AS (
  SELECT transaction_id, 'NOT_STORED' AS finding FROM scored_events
  WHERE transaction_id NOT IN (SELECT transaction_id FROM decisions WHERE transaction_id IS NOT NULL)
  UNION SELECT transaction_id, 'OTHER_DECISION' FROM scored_events e JOIN decisions d USING (transaction_id)
  WHERE e.decision <> d.decision
  UNION SELECT transaction_id, 'NO_CASE' FROM (SELECT transaction_id, decision FROM scored_events UNION ALL
                                               SELECT transaction_id, decision FROM decisions)
  WHERE decision IN ('REVIEW', 'BLOCK') AND transaction_id NOT IN (SELECT transaction_id FROM cases WHERE transaction_id IS NOT NULL)
  UNION SELECT transaction_id, 'ORPHAN_CASE' FROM cases
  WHERE transaction_id NOT IN (SELECT transaction_id FROM decisions WHERE transaction_id IS NOT NULL)
    AND transaction_id NOT IN (SELECT transaction_id FROM scored_events WHERE transaction_id IS NOT NULL))
SELECT transaction_id, finding, first_seen FROM found JOIN seen USING (transaction_id)
"""

RULE_VERDICTS_SQL = f"""
WITH cur AS ({cases.CURRENT_CASES_SQL}),
r AS (SELECT unnest(list_distinct(rules_triggered)) AS rule, amount, coalesce(status, '') AS status FROM cur)
SELECT rule, count(*) AS cases, count(*) FILTER (WHERE status = 'CLOSED_FRAUD') AS confirmed_fraud,
       count(*) FILTER (WHERE status = 'CLOSED_FALSE_POSITIVE') AS false_positives,
       count(*) FILTER (WHERE status NOT IN ('CLOSED_FRAUD', 'CLOSED_FALSE_POSITIVE')) AS undecided,
       count(*) FILTER (WHERE status = 'CLOSED_FRAUD')
         / nullif(count(*) FILTER (WHERE status IN ('CLOSED_FRAUD', 'CLOSED_FALSE_POSITIVE')), 0) AS precision,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'CLOSED_FRAUD'), 0) AS DECIMAL(25, 2)) AS confirmed_amount
FROM r WHERE rule IS NOT NULL GROUP BY rule
"""
