"""Jobs for fraud investigators: where cards leaked, which accounts belong together, what to look at first."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.operators import ml
from paysentry.operators.cases import labelled_cases
from paysentry.operators.graph import components
from paysentry.operators.ordering import running_sums
from paysentry.operators.rules import AMOUNT_LIMIT
from paysentry.plans.cases import CURRENT_CASES_SQL, current
from paysentry.plans.common import output_dir, payments, written
from paysentry.plans.history import build_features
from paysentry.plans.model import training_rows
from paysentry.schemas import FEATURES
from paysentry.sources.tables import read_table, stored

DAY_PANES = 24  # a day's window is put together from so many panes
PANE_MICROS = 86_400_000_000 // DAY_PANES


def compromised_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often later fraud victims had paid at each merchant, beside how often they had paid anywhere.

    A high ``lift`` points to a merchant where card data may have been stolen.
    """
    visits = payments(spark, tables_dir).filter("account_id is not null and merchant_id is not null").groupBy(
        "merchant_id", "account_id").agg(F.min("received_at").alias("first"))
    victims = current(spark, tables_dir).filter("status = 'CLOSED_FRAUD'").groupBy("account_id").agg(F.min("created_at").alias("fraud_at"))
    known = stored(visits.join(victims, "account_id", "left").select(
        "merchant_id", "account_id", F.coalesce(F.col("first") < F.col("fraud_at"), F.lit(False)).alias("before_fraud")), "compromised_merchants")
    overall = known.groupBy("account_id").agg(F.max("before_fraud").alias("victim")).agg(F.count_if("victim") / F.count("*")).scalar()
    return known.groupBy("merchant_id").agg(F.count("*").alias("accounts"), F.count_if("before_fraud").alias("victims")).withColumn(
        "victim_share", F.col("victims") / F.col("accounts")).withColumn("lift", F.try_divide("victim_share", overall))


def linked_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of accounts that share devices, directly or through others, and how many of each have confirmed fraud.

    Each device ties its accounts to the smallest of them, so a device that
    many accounts share gives one link for each and never all pairs.
    """
    seen = stored(payments(spark, tables_dir).filter("account_id is not null").select(
        "account_id", F.when(F.col("device_id") != "", F.col("device_id")).alias("device_id")).distinct(), "linked_accounts")
    devices = seen.filter("device_id is not null").groupBy("device_id").agg(F.min("account_id").alias("b"))
    groups = components(seen.join(devices, "device_id").select(F.col("account_id").alias("a"), "b")).withColumnRenamed("id", "account_id")
    fraud = current(spark, tables_dir).filter("status = 'CLOSED_FRAUD'").select("account_id").distinct().withColumn("fraud", F.lit(1))
    member = stored(seen.select("account_id").distinct().join(groups, "account_id", "left").join(fraud, "account_id", "left").select(
        "account_id", F.coalesce("component", "account_id").alias("group_id"), "fraud"), "linked_accounts")
    # All accounts of a device are in one group, so each device counts where its smallest account is.
    used = devices.groupBy(F.col("b").alias("account_id")).agg(F.count("*").alias("devices"))
    sizes = member.join(used, "account_id", "left").groupBy("group_id").agg(
        F.count("*").alias("group_accounts"), F.coalesce(F.sum("devices"), F.lit(0)).alias("group_devices"),
        F.count("fraud").alias("fraud_accounts"))
    return member.select("account_id", "group_id").join(sizes, "group_id").select(
        "account_id", "group_id", "group_accounts", "group_devices", "fraud_accounts")


def structured_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments with which an account exceeds the amount limit within 24 hours, each payment being below it.

    Replays of a transaction count once.  A day's total is put together from
    the totals of whole hours before the payment's own and a running sum
    within that hour, from which payments leave as they become a day old.  So
    no task needs more than two hours of an account.
    """
    asked = payments(spark, tables_dir).filter(F.col("account_id").isNotNull() & (F.col("amount") > 0) & (F.col("amount") <= AMOUNT_LIMIT)).select(
        "transaction_id", "account_id", "received_at", "amount")
    first = asked.filter("transaction_id is not null").groupBy("transaction_id", "account_id").agg(
        F.min(F.struct("received_at", "amount")).alias("m")).select("transaction_id", "account_id", "m.*")
    rows = stored(first.unionByName(asked.filter("transaction_id is null")).withColumns({
        "at": F.unix_micros("received_at"), "cents": F.round("amount", 2).cast("decimal(15,2)"), "n": F.lit(1)}).withColumn(
        "pane", F.expr(f"at div {PANE_MICROS}")), "structured_payments")
    day = Window.partitionBy("account_id").orderBy("pane").rangeBetween(-DAY_PANES, -1)
    panes = rows.groupBy("account_id", "pane").agg(F.sum("cents").alias("cents"), F.count("*").alias("n")).select(
        "account_id", "pane", F.coalesce(F.sum("cents").over(day), F.lit(0)).alias("past_cents"), F.coalesce(F.sum("n").over(day), F.lit(0)).alias("past_n"))
    leaving = rows.withColumns({"at": F.col("at") + DAY_PANES * PANE_MICROS, "pane": F.col("pane") + DAY_PANES, "cents": -F.col("cents"), "n": -F.col("n")})
    within = Window.partitionBy("account_id", "pane").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.unionByName(leaving).join(panes, ["account_id", "pane"]).withColumns({
        "payments_24h": F.col("past_n") + F.sum("n").over(within), "total_24h": (F.col("past_cents") + F.sum("cents").over(within)).cast("decimal(25,2)"),
    }).filter((F.col("n") > 0) & (F.col("total_24h") > AMOUNT_LIMIT)).select(
        "transaction_id", "account_id", "received_at", "amount", "payments_24h", "total_24h")


def feature_gaps(training: DataFrame, served: DataFrame, features: list[str]) -> DataFrame:
    """For each feature the median on both sides and the largest gap between the two cumulative distributions.

    Null and NaN values don't count.  A side without values has no median, and
    the gap is null then.
    """
    def values(df: DataFrame, side: str) -> DataFrame:
        pairs = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features)))
        return df.select(pairs.alias("p")).select("p.*", F.lit(side).alias("side")).filter("value is not null and not isnan(value)")

    counts = values(training, "t").union(values(served, "s")).groupBy("feature", "value").agg(
        F.count_if(F.col("side") == "t").alias("t"), F.count_if(F.col("side") == "s").alias("s"))
    sums = running_sums(counts, [F.col("value")], {"to_t": F.col("t"), "to_s": F.col("s")}, ["feature"])
    totals = counts.groupBy("feature").agg(F.sum("t").alias("all_t"), F.sum("s").alias("all_s"))
    median = lambda s: F.min(F.when((F.col(f"all_{s}") > 0) & (2 * F.col(f"to_{s}") >= F.col(f"all_{s}")), F.col("value")))
    share = lambda s: F.try_divide(f"to_{s}", f"all_{s}")
    found = sums.join(F.broadcast(totals), "feature").groupBy("feature").agg(
        median("t").alias("training_median"), median("s").alias("served_median"), F.max(F.abs(share("t") - share("s"))).alias("max_gap"))
    names = training.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, features))).alias("feature"))
    return names.join(found, "feature", "left")


def feature_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model feature as served on payments against its training distribution."""
    return feature_gaps(training_rows(spark, tables_dir), stored(build_features(spark, tables_dir), "feature_skew"), FEATURES)


NUMBERS = ["amount", "score", "hour", "blocked", "foreign"]
WORDS = ["rules_triggered", "facts"]


def opening_facts(cases: DataFrame, decisions: DataFrame) -> DataFrame:
    """``cases`` with what was known when each was opened: numbers, the rules that fired, and codes as words."""
    wanted = ["channel", "currency", "country_origin", "country_destination"]
    of = decisions.groupBy("transaction_id").agg(F.min(F.struct(*wanted)).alias("d"))
    word = lambda name, value: F.concat(F.lit(f"{name}="), F.upper(F.trim(value)))
    return cases.join(of, "transaction_id", "left").select(
        "case_id", "status", *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ("amount", "score")),
        F.coalesce(F.hour("created_at"), F.lit(0)).cast("double").alias("hour"),
        F.coalesce((F.col("decision") == "BLOCK").cast("double"), F.lit(0.0)).alias("blocked"),
        F.coalesce((F.col("d.country_origin") != F.col("d.country_destination")).cast("double"), F.lit(0.0)).alias("foreign"),
        F.array_compact(F.coalesce("rules_triggered", F.array().cast("array<string>"))).alias("rules_triggered"),
        F.array_compact(F.array(word("risk", F.col("risk_level")), *(word(c, F.col(f"d.{c}")) for c in wanted))).alias("facts"))


def verdict_model(max_words: int = 200) -> Pipeline:
    """Boosted trees over the numbers and the ``max_words`` commonest rules and codes each."""
    words = [CountVectorizer(inputCol=c, outputCol=f"{c}_counts", vocabSize=max_words, binary=True) for c in WORDS]
    return Pipeline(stages=[*words, VectorAssembler(inputCols=[*(f"{c}_counts" for c in WORDS), *NUMBERS], outputCol="features"),
                            GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, minInstancesPerNode=5, minInfoGain=1e-6, seed=42)])


def fraud_probability(model, facts: DataFrame) -> DataFrame:
    return model.transform(facts).withColumn("fraud_probability", vector_to_array("probability").getItem(1))


def rank_open_cases(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Undecided cases, the likeliest fraud first, by a model of the analysts' verdicts so far.

    Writes under ``out_dir``: ``model``, learned from all closed cases, and
    ``quality``, the ROC AUC of a model that didn't see a fifth of them, over
    that fifth (null if either part lacks a verdict).  Without verdicts of
    both kinds there is no ranking.
    """
    out = output_dir(spark, "rank_open_cases", out_dir)
    facts = written(opening_facts(current(spark, tables_dir), read_table(spark, tables_dir, "decisions")), f"{out}/facts")
    closed = labelled_cases(facts).withColumns({"label": F.col("label").cast("double"), "held": F.pmod(F.xxhash64("case_id"), F.lit(5)) == 0})
    kinds = {(r["held"], r["label"]) for r in closed.select("held", "label").distinct().collect()}
    ranking = "position long, case_id string, status string, fraud_probability double"
    if len({label for _, label in kinds}) < 2:
        return spark.createDataFrame([], ranking)
    auc = None
    if len(kinds) == 4:
        auc = ml.roc_auc(fraud_probability(verdict_model().fit(closed.filter("not held")), closed.filter("held")), "fraud_probability")
    spark.createDataFrame([("roc_auc", auc)], "metric string, value double").write.mode("overwrite").parquet(f"{out}/quality")
    model = verdict_model().fit(closed)
    model.write().overwrite().save(f"{out}/model")
    undecided = fraud_probability(model, facts.filter("status in ('OPEN', 'INVESTIGATING')")).select("case_id", "status", "fraud_probability")
    order = [F.col("fraud_probability").desc(), F.col("case_id")]
    return running_sums(undecided, order, {"position": F.lit(1)}).select("position", "case_id", "status", "fraud_probability")


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

COMPROMISED_MERCHANTS_SQL = f"""
WITH p AS (SELECT * FROM payments WHERE account_id IS NOT NULL AND merchant_id IS NOT NULL),
f AS (SELECT account_id, min(created_at) AS fraud_at FROM ({CURRENT_CASES_SQL}) WHERE status = 'CLOSED_FRAUD' GROUP BY account_id),
v AS (SELECT p.merchant_id, p.account_id FROM p JOIN f ON p.account_id = f.account_id AND p.received_at < f.fraud_at),
o AS (SELECT (SELECT count(DISTINCT account_id) FROM v) / (SELECT count(DISTINCT account_id) FROM p) AS overall),
m AS (SELECT merchant_id, count(DISTINCT account_id) AS accounts FROM p GROUP BY merchant_id),
w AS (SELECT merchant_id, count(DISTINCT account_id) AS victims FROM v GROUP BY merchant_id)
SELECT merchant_id, accounts, coalesce(victims, 0) AS victims, coalesce(victims, 0) / accounts AS victim_share,
       coalesce(victims, 0) / accounts / nullif(overall, 0) AS lift
FROM m LEFT JOIN w USING (merchant_id), o
"""

STRUCTURED_PAYMENTS_SQL = """
WITH p AS (SELECT * FROM payments WHERE account_id IS NOT NULL AND amount > 0 AND amount <= 50000),
c AS (SELECT transaction_id, account_id, received_at, amount FROM p WHERE transaction_id IS NULL UNION ALL
      SELECT transaction_id, account_id, min(received_at), arg_min(amount, (received_at, amount)) FROM p
      WHERE transaction_id IS NOT NULL GROUP BY transaction_id, account_id),
w AS (SELECT *, count(*) OVER day AS payments_24h, sum(CAST(round(amount, 2) AS DECIMAL(15, 2))) OVER day AS total_24h FROM c
      WINDOW day AS (PARTITION BY account_id ORDER BY received_at
                     RANGE BETWEEN INTERVAL '86399.999999 seconds' PRECEDING AND CURRENT ROW))
SELECT * FROM w WHERE total_24h > 50000
"""
