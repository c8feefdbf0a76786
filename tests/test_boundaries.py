"""Thresholds and edge cases of rules, history, clock, hashes and decisions."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from paysentry.operators.enrich import account_attributes
from paysentry.operators.history import account_history, travel_distance
from paysentry.operators.rules import apply_rules
from tests.rows import NOON, frame, payment

MADRID = (40.4, -3.7)
PARIS = (48.85, 2.35)


def hashlib_attributes(account: str):
    h = hashlib.md5(account.encode()).hexdigest()
    kyc = int(hashlib.md5((account + "kyc").encode()).hexdigest()[:4], 16) % 100
    return (int(h, 16) % 100, int(h, 16) % 100 < 2, int(h[:6], 16) % 3000 + 30,
            "BASIC" if kyc < 20 else "STANDARD" if kyc < 70 else "ENHANCED")


@pytest.mark.parametrize("account,expected", [
    ("ACC000001", (58, False, 1724, "STANDARD")), ("ACC000002", (23, False, 2379, "BASIC")),
    ("ACC000004", (2, False, 1069, "STANDARD")), ("ACC000005", (4, False, 2944, "ENHANCED")),
    ("ACC000269", (0, True, 753, "STANDARD")), ("", (66, False, 2226, "STANDARD"))])
def test_hash_attributes(spark, account, expected):
    r = account_attributes(spark.createDataFrame([(account,)], "account_id string")).first()
    assert (r.pep_bucket, r.is_pep, r.account_age_days, r.kyc_level) == expected == hashlib_attributes(account)


def test_hash_attributes_many(spark):
    ids = [f"ACC{i:010d}" for i in range(0, 3000, 7)] + ["é-ü", " padded ", "x" * 300]
    got = {r.account_id: (r.pep_bucket, r.is_pep, r.account_age_days, r.kyc_level)
           for r in account_attributes(spark.createDataFrame([(i,) for i in ids], "account_id string")).collect()}
    assert got == {i: hashlib_attributes(i) for i in ids}


def test_history_without_a_store(spark):
    rows = [payment(i, latitude=MADRID[0], longitude=MADRID[1], at=NOON + dt.timedelta(minutes=i)) for i in range(3)]
    out = account_history(frame(spark, rows), enabled=False).collect()
    assert {(r.txn_velocity_1h, r.prev_lat, r.minutes_since_prev, r.baseline_amount) for r in out} == {
        (1, None, None, 100.0)}


def test_live_feed_and_recent_rule_counts(spark, sf0001):
    import os
    from paysentry.operators.metrics import recent_feed, rule_counts
    decisions = spark.read.parquet(os.path.join(sf0001, "decisions.parquet"))
    feed = recent_feed(decisions, 20).collect()
    assert [r.position for r in feed] == list(range(1, 21))
    seen = spark.createDataFrame([(r.transaction_id,) for r in feed[:18]], "transaction_id string")
    fresh = recent_feed(decisions, 20, seen, take=5).collect()
    assert [r.transaction_id for r in fresh] == [r.transaction_id for r in feed[18:]]
    last = decisions.orderBy(F.col("created_at").desc(), F.col("transaction_id").desc()).limit(50)
    expected = {}
    for r in last.collect():
        for name in r.rules_triggered or []:
            expected[name] = expected.get(name, 0) + 1
    assert {r.rule: r.hits for r in rule_counts(decisions, 50).collect()} == expected
