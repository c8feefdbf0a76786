"""Scored events survive a write to the topic and back; broken messages get a reason.  All messages are made up here."""

import json

from pyspark.sql import functions as F

from paysentry.schemas import SCORED, column_names
from paysentry.sources.scored_messages import decode_scored
from paysentry.sources.sinks import encode_messages
from paysentry.streaming.ingest import ingest_scored_messages

BASE = {"transaction_id": "t", "decision": "BLOCK"}


def test_events_survive_the_topic(spark, sf0001):
    events = spark.read.parquet(f"{sf0001}/scored_events.parquet").filter("account_id is not null").select(
        "partition", "offset", *column_names(SCORED))
    back = decode_scored(encode_messages(events, ["partition", "offset"])).filter("accepted").select(*events.columns)
    assert back.exceptAll(events).count() == 0 and back.count() == events.count()


def test_every_message_has_an_outcome(spark, sf0001):
    out = ingest_scored_messages(spark, sf0001)
    assert out.count() == spark.read.parquet(f"{sf0001}/scored_messages.parquet").count()
    assert out.filter(F.col("accepted") == F.col("reason").isNotNull()).count() == 0
