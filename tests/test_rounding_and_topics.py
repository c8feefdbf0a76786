"""Means rounded once, topics read back line by line, amounts too large to store."""

import json

from pyspark.sql import functions as F

from paysentry.operators.metrics import mean, pct
from paysentry.sources.sinks import decisions_to_append, unstorable, write_messages


def test_percentages_and_means_are_rounded_once(spark):
    row = spark.range(1).select(pct(F.lit(6), F.lit(17143), 2).alias("a"), pct(F.lit(1), F.lit(8), 0).alias("b"),
                                pct(F.lit(0), F.lit(0), 2).alias("c")).first()
    assert (float(row.a), float(row.b), row.c) == (0.03, 13.0, None)
    tiny = spark.range(100_000).select(F.when(F.col("id") < 49_990, 0.0001).otherwise(0).cast("decimal(5,4)").alias("score"))
    assert float(tiny.agg(mean("score", 4)).first()[0]) == 0.0


def test_messages_are_json_lines_and_replays_replace_them(spark, scratch_dir):
    messages = spark.createDataFrame([(json.dumps({"transaction_id": f"t{i}"}),) for i in range(5)], "value string")
    for _ in range(2):
        write_messages(messages, f"{scratch_dir}/topic")
    got = [json.loads(r.value)["transaction_id"] for r in spark.read.text(f"{scratch_dir}/topic").collect()]
    assert sorted(got) == [f"t{i}" for i in range(5)]


def test_huge_amounts_are_set_aside(spark, sf0001):
    events = spark.read.parquet(f"{sf0001}/scored_events.parquet").limit(20)
    huge = events.withColumn("amount", F.lit(1e14)).withColumn("transaction_id", F.concat(F.lit("huge-"), "transaction_id"))
    none = spark.createDataFrame([], "transaction_id string")
    stored = decisions_to_append(events.union(huge), none)
    assert stored.filter("transaction_id like 'huge-%'").count() == 0
    assert unstorable(huge).filter("exists(problems, p -> p.problem = 'OUT_OF_RANGE' or p.field = 'account_id')").count() == huge.count()
