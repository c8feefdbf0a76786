"""Training data preparation, the boosted-tree model and its exact explanations."""

import itertools
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysentry.operators import ml
from paysentry.schemas import FEATURES


@pytest.fixture(scope="module")
def small_bundle(spark, sf0001):
    rows = spark.read.parquet(os.path.join(sf0001, "training_rows.parquet"))
    return rows, ml.fit_bundle(rows, "small", {"maxIter": 5, "maxDepth": 3})


def brute_force_shap(x, trees_by_id, roots, weights):
    """Shapley values of the path-dependent conditional expectation, by enumerating coalitions."""

    def expect(nodes, node, subset):
        n = nodes[node]
        if n.leftChild < 0:
            return n.prediction
        f, thr = n.split["featureIndex"], n.split["leftCategoriesOrThreshold"][0]
        if f in subset:
            return expect(nodes, n.leftChild if x[f] <= thr else n.rightChild, subset)
        left, right = nodes[n.leftChild], nodes[n.rightChild]
        return (left.rawCount * expect(nodes, n.leftChild, subset)
                + right.rawCount * expect(nodes, n.rightChild, subset)) / n.rawCount

    def value(subset):
        return sum(2 * weights[t] * expect(nodes, roots[t], subset) for t, nodes in trees_by_id.items())

    k = len(FEATURES)
    phi = np.zeros(k)
    for i in range(k):
        others = [j for j in range(k) if j != i]
        for size in range(k):
            w = math.factorial(size) * math.factorial(k - size - 1) / math.factorial(k)
            for s in itertools.combinations(others, size):
                phi[i] += w * (value(set(s) | {i}) - value(set(s)))
    return phi


def test_stratified_split_is_exact_and_partition_free(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "training_rows.parquet"))
    a = ml.stratified_split(rows, 0.2, 7)
    b = ml.stratified_split(rows.repartition(13), 0.2, 7)
    per = a.groupBy("label").agg(F.count(F.lit(1)).alias("m"), F.count_if(F.col("part") == "test").alias("t"))
    for r in per.collect():
        assert math.floor(0.2 * r.m) <= r.t <= math.ceil(0.2 * r.m)
    assert sorted(map(tuple, a.select("row_id", "part").collect())) == sorted(
        map(tuple, b.select("row_id", "part").collect()))


def test_inject_fraud_patterns(spark, sf001):
    legit = spark.read.parquet(os.path.join(sf001, "training_rows.parquet")).filter("label = 0")
    n = legit.count()
    out = ml.inject_fraud_patterns(legit, 0.08, 3).cache()
    assert out.count() == n
    assert out.filter("label = 1").count() == math.floor(0.08 * n)
    assert out.filter("label = 1 and pattern is null").count() == 0
    assert {r.pattern for r in out.select("pattern").distinct().collect()} - {None} == set(ml.PATTERNS)
    v = out.filter("pattern = 'velocity'").agg(F.min("txn_velocity_1h"), F.max("txn_velocity_1h")).first()
    assert 8 <= v[0] <= v[1] <= 24
    night = out.filter("pattern = 'night'").agg(F.min("hour"), F.max("hour"), F.min("amount"), F.max("amount")).first()
    assert 1 <= night[0] <= night[1] <= 5 and 500 <= night[2] <= night[3] <= 15000
    again = ml.inject_fraud_patterns(legit.repartition(5), 0.08, 3)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))


def test_class_weights(spark):
    rows = spark.createDataFrame([(i, 0) for i in range(9)] + [(9, 1), (10, 1), (11, 1)], "row_id long, label int")
    got = {r.label: (r.rows, r.weight) for r in ml.class_weights(rows).collect()}
    assert got == {0: (9, 1.0), 1: (3, 3.0)}
    only_legit = {r.label: (r.rows, r.weight) for r in ml.class_weights(rows.filter("label = 0")).collect()}
    assert only_legit == {0: (9, 1.0), 1: (0, None)}


def test_training_tasks_follow_the_cores_not_the_files(spark):
    rows = spark.range(60_000, numPartitions=90).withColumnRenamed("id", "row_id")
    spread = ml.spread_for_training(rows, 60_000)
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert spread.distinct().count() == 60_000
    spread.unpersist()
