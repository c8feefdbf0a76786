"""Training data preparation, the boosted-tree model and its bundle.

Random choices are seeded hashes of ``row_id`` (xxhash64), so they do not
depend on row order or partitioning and are reproducible.  Exact-size draws
("exactly k rows", "20 % of each label within one row") are made by ordering
rows on their hash without a global sort: rows are counted per hash bucket
(a small aggregate), the cut bucket is found by a running sum over buckets,
and only the rows of that one bucket are ranked.
"""

from __future__ import annotations

import json
import os

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.schemas import FEATURES

HASH_BUCKETS = 10_000
UNIT = float(2 ** 53)

# Boosting settings of the fraud model.
GBT_PARAMS = {
    "maxIter": 300,
    "maxDepth": 6,
    "stepSize": 0.05,
    "subsamplingRate": 0.8,
    "featureSubsetStrategy": "0.8",
    "seed": 42,
}
MODEL_TYPE = "GBTClassifier"
# Training rows for one task: fewer aren't worth a shuffle, more don't fit into its memory.
SPREAD_FROM, MOST_FOR_TASK = 50_000, 5_000_000


def row_hash(seed: int, *extra) -> Column:
    return F.xxhash64(F.lit(seed), F.col("row_id"), *[F.lit(e) for e in extra])


def uniform(seed: int, salt: str) -> Column:
    """A reproducible uniform draw in [0, 1) per row."""
    return F.pmod(row_hash(seed, salt), F.lit(2 ** 53)).cast("double") / F.lit(UNIT)


def exact_draw(df: DataFrame, target: Column, seed: int, by: list[str] | None = None,
               salt: str = "draw") -> DataFrame:
    """Flag ``_drawn`` on exactly ``target`` rows per ``by`` group, those first in hash order.

    ``target`` is an expression over the group's row count ``_m``.  Only the
    rows of each group's cut bucket (about 1/10,000 of the group) are ranked;
    every other row is decided by its bucket alone, and the two parts are
    unioned, so the table is never joined back to itself.
    """
    by = list(by or [])
    h = row_hash(seed, salt)
    rows = df.withColumns({"_h": h, "_bucket": F.pmod(h, F.lit(HASH_BUCKETS))})
    counts = rows.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    wb = Window.partitionBy(*by).orderBy("_bucket")
    totals = counts.withColumns({
        "_through": F.sum("_c").over(wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_m": F.sum("_c").over(wb.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    }).withColumn("_target", target)
    # Per group: the first bucket whose running count reaches the target, and
    # how many of its rows to take; groups with a zero target take nothing.
    cut = (totals.filter((F.col("_through") >= F.col("_target")) & (F.col("_target") > 0))
           .groupBy(*by).agg(F.min_by(F.struct("_bucket", (F.col("_target") - F.col("_through") + F.col("_c"))
                                                .alias("_take")), F.col("_bucket")).alias("_cut"))
           .select(*by, F.col("_cut._bucket").alias("_cut_bucket"), F.col("_cut._take").alias("_take")))
    if by:
        # One row per group value (here: per label), so the broadcast is bounded.
        tagged = rows.join(F.broadcast(cut), by, "left")
    else:
        tagged = rows.withColumns({"_cut_bucket": cut.select("_cut_bucket").scalar(),
                                   "_take": cut.select("_take").scalar()})
    outside = tagged.filter(F.col("_cut_bucket").isNull() | (F.col("_bucket") != F.col("_cut_bucket"))) \
        .withColumn("_drawn", F.coalesce(F.col("_bucket") < F.col("_cut_bucket"), F.lit(False)))
    inside = tagged.filter(F.col("_bucket") == F.col("_cut_bucket")).withColumn(
        "_drawn", F.row_number().over(Window.partitionBy(*by, "_bucket").orderBy("_h", "row_id")) <= F.col("_take"))
    return outside.unionByName(inside).drop("_h", "_bucket", "_cut_bucket", "_take")


def stratified_split(df: DataFrame, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``part`` (train/test): per label, round(test * m) rows go to test."""
    drawn = exact_draw(df, F.round(F.col("_m") * F.lit(test)), seed, by=["label"], salt="split")
    return drawn.withColumn("part", F.when(F.col("_drawn"), "test").otherwise("train")).drop("_drawn")


def class_weights(df: DataFrame) -> DataFrame:
    """Rows per label (0 and 1 always present) and weights: 1, and negatives/positives."""
    agg = df.agg(F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1"))
    rows = F.array(
        F.struct(F.lit(0).alias("label"), F.col("n0").alias("rows"), F.lit(1.0).alias("weight")),
        F.struct(F.lit(1).alias("label"), F.col("n1").alias("rows"),
                 F.try_divide(F.col("n0").cast("double"), F.col("n1").cast("double")).alias("weight")))
    return agg.select(F.explode(rows).alias("r")).select("r.*")


def with_class_weight(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Attach ``weight`` per label (a two-row table, broadcast)."""
    return df.join(F.broadcast(weights.select("label", "weight")), "label", "left")


def fit_scaler(df: DataFrame, features: list[str] = FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population deviation per feature (a deviation of 0 becomes 1).

    One aggregate; the result is 2 numbers per feature.
    """
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"{f}__mean"), F.stddev_pop(f).alias(f"{f}__sd")]
    row = df.agg(*aggs).first()
    out = {}
    for f in features:
        mean = row[f"{f}__mean"]
        sd = row[f"{f}__sd"]
        out[f] = (float(mean) if mean is not None else 0.0, float(sd) if sd else 1.0)
    return out


def apply_scaler(df: DataFrame, scaler: dict[str, tuple[float, float]]) -> DataFrame:
    return df.withColumns({f: (F.col(f) - F.lit(m)) / F.lit(s) for f, (m, s) in scaler.items()})


def assemble_training_set(legit: DataFrame, fraud: DataFrame, seed: int = 42) -> DataFrame:
    """Union of both labelled sets in a seeded random order (a distributed sort on a hash)."""
    both = legit.unionByName(fraud)
    return both.orderBy(row_hash(seed, "order"), F.col("row_id"))


PATTERNS = ["velocity", "geo", "night", "new_merch", "country"]


def inject_fraud_patterns(df: DataFrame, rate: float = 0.08, seed: int = 42) -> DataFrame:
    """Label exactly floor(rate * n) rows as fraud, each with one of five patterns."""
    drawn = exact_draw(df, F.floor(F.col("_m") * F.lit(rate)), seed, salt="fraud")
    pattern = F.element_at(F.array(*[F.lit(p) for p in PATTERNS]),
                           (F.pmod(row_hash(seed, "pattern"), F.lit(len(PATTERNS))) + 1).cast("int"))
    drawn = drawn.withColumn("pattern", F.when(F.col("_drawn"), pattern))
    u1, u2 = uniform(seed, "u1"), uniform(seed, "u2")
    p = F.col("pattern")

    def between(lo: float, hi: float, u: Column) -> Column:
        return F.lit(lo) + F.lit(hi - lo) * u

    def integer(lo: int, hi: int, u: Column) -> Column:
        return (F.lit(lo) + F.floor(u * (hi - lo + 1))).cast("double")

    changes = {
        "txn_velocity_1h": F.when(p == "velocity", integer(8, 24, u1)),
        "amount": F.when(p == "velocity", F.col("amount") * between(1.5, 4.0, u2))
        .when(p == "night", between(500.0, 15000.0, u2))
        .when(p == "new_merch", between(1500.0, 30000.0, u2)),
        "geo_distance_km": F.when(p == "geo", between(900.0, 5000.0, u1)),
        "amount_zscore": F.when(p == "geo", between(2.5, 6.0, u2)).when(p == "country", between(1.5, 5.0, u2)),
        "hour": F.when(p == "night", integer(1, 5, u1)),
        "new_merchant": F.when(p == "new_merch", F.lit(1.0)),
        "merchant_mcc_risk": F.when(p == "new_merch", integer(2, 3, u1)),
        "country_risk": F.when(p == "country", F.lit(2.0)),
    }
    out = drawn.withColumns({c: F.coalesce(v, F.col(c)) for c, v in changes.items()})
    out = out.withColumn("label", F.when(F.col("_drawn"), F.lit(1)).otherwise(F.col("label")).cast("int"))
    return out.drop("_drawn")


def assemble(df: DataFrame, features: list[str] = FEATURES, output: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol=output).transform(df)


def train_gbt(train: DataFrame, params: dict | None = None, weight_col: str | None = "weight") -> GBTClassificationModel:
    """Fit boosted trees on already-scaled features (no early stopping)."""
    settings = dict(GBT_PARAMS, **(params or {}))
    gbt = GBTClassifier(featuresCol="features", labelCol="label", **settings)
    if weight_col:
        gbt = gbt.setWeightCol(weight_col)
    return gbt.fit(assemble(train).withColumn("label", F.col("label").cast("double")))


def predict(df: DataFrame, model: GBTClassificationModel, scaler: dict) -> DataFrame:
    """Add ``probability`` (of fraud) for the raw feature columns of ``df``."""
    scaled_names = {f: f"__scaled_{f}" for f in FEATURES}
    scaled = df.withColumns({scaled_names[f]: (F.col(f) - F.lit(m)) / F.lit(s) for f, (m, s) in scaler.items()})
    vec = VectorAssembler(inputCols=[scaled_names[f] for f in FEATURES], outputCol="features").transform(scaled)
    out = model.transform(vec)
    return out.withColumn("probability", vector_to_array("probability").getItem(1)).drop(
        "features", "rawPrediction", "prediction", *scaled_names.values())


def roc_auc(scored: DataFrame, score_col: str = "probability", label_col: str = "label") -> float:
    """Exact area under the ROC curve (no down-sampling of score points)."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label_col,
                                              metricName="areaUnderROC", numBins=0)
    return evaluator.evaluate(scored.select(F.col(score_col).cast("double"), F.col(label_col).cast("double")))


class ModelBundle:
    """Classifier, scaler and feature order, stored together in one folder."""

    def __init__(self, model: GBTClassificationModel, scaler: dict, version: str, features=FEATURES,
                 params: dict | None = None):
        self.model = model
        self.scaler = scaler
        self.version = version
        self.features = list(features)
        self.params = dict(params or {})

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(os.path.join(path, "model"))
        spark = SparkSession.getActiveSession()
        meta = {"model_version": self.version, "model_type": MODEL_TYPE, "features": self.features,
                "params": self.params, "scaler": {f: list(v) for f, v in self.scaler.items()}}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
            os.path.join(path, "meta"))

    @staticmethod
    def load(path: str) -> "ModelBundle":
        spark = SparkSession.getActiveSession()
        meta = json.loads(spark.read.text(os.path.join(path, "meta")).first()[0])
        model = GBTClassificationModel.load(os.path.join(path, "model"))
        scaler = {f: (float(v[0]), float(v[1])) for f, v in meta["scaler"].items()}
        return ModelBundle(model, scaler, meta["model_version"], meta["features"], meta.get("params"))


def spread_for_training(train: DataFrame, rows: int) -> DataFrame:
    """``train`` in equal parts, one for each core, and cached.

    Boosting passes over its ``rows`` in some 2,000 jobs, and every task of each
    job reports to the driver.  So the number of tasks follows the cores, not
    the files.  Small tables stay as they are.  Rows are sorted in each part,
    so that the model, which draws rows by position, is the same in every run.
    """
    if rows <= SPREAD_FROM:
        return train
    parts = max(train.sparkSession.sparkContext.defaultParallelism, -(-rows // MOST_FOR_TASK))
    return train.repartition(parts, "row_id").sortWithinPartitions("row_id").persist()


def fit_bundle(labelled: DataFrame, version: str, params: dict | None = None) -> ModelBundle:
    """Fit the scaler and the weighted boosted trees on labelled training rows."""
    scaler = fit_scaler(labelled)
    weights = class_weights(labelled)
    counted = weights.collect()  # one row for each of the two labels
    train = with_class_weight(apply_scaler(labelled, scaler), labelled.sparkSession.createDataFrame(counted, weights.schema))
    train = spread_for_training(train, sum(w["rows"] for w in counted))
    settings = dict(GBT_PARAMS, **(params or {}))
    model = train_gbt(train, settings)
    train.unpersist()
    return ModelBundle(model, scaler, version, FEATURES, settings)
