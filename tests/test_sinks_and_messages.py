"""Sinks are idempotent and lossless; message decoding follows the field rules."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from paysentry.operators.cases import open_cases
from paysentry.operators.history import account_snapshot
from paysentry.operators.validate import scorable, validate_transactions
from paysentry.plans import history as history_jobs
from paysentry.schemas import MESSAGE
from paysentry.sources.messages import decode_for_enrichment, decode_transactions
from paysentry.sources.sinks import decisions_to_append
from tests.compare import spark_rows


def test_persist_and_open_cases_rerun_add_nothing(spark, sf001):
    scored = spark.read.parquet(os.path.join(sf001, "scored_events.parquet"))
    stored = spark.read.parquet(os.path.join(sf001, "decisions.parquet"))
    first = decisions_to_append(scored, stored)
    assert first.count() == first.select("transaction_id").distinct().count()
    grown = stored.unionByName(first)
    assert decisions_to_append(scored, grown).count() == 0
    cases = spark.read.parquet(os.path.join(sf001, "cases.parquet"))
    opened = open_cases(scored, cases)
    assert opened.join(cases, "transaction_id", "left_semi").count() == 0
    assert opened.select("case_id").distinct().count() == opened.count()
    assert opened.join(cases.select("case_id"), "case_id", "left_semi").count() == 0
    assert open_cases(scored, cases.unionByName(opened)).count() == 0


def test_open_cases_prefers_first_flagged_row(spark):
    rows = [("T1", "A", 10.0, 0.2, "APPROVE", "LOW", dt.datetime(2026, 3, 1, 10), 0, 1),
            ("T1", "A", 10.0, 0.5, "REVIEW", "MEDIUM", dt.datetime(2026, 3, 1, 11), 0, 2),
            ("T1", "A", 10.0, 0.9, "BLOCK", "CRITICAL", dt.datetime(2026, 3, 1, 12), 0, 3),
            ("T2", None, None, 0.8, "BLOCK", None, dt.datetime(2026, 3, 1, 12), 1, 1)]
    scored = spark.createDataFrame(rows, "transaction_id string, account_id string, amount double, score double, "
                                         "decision string, risk_level string, timestamp timestamp, partition int, "
                                         "offset long").withColumn("rules_triggered", F.array().cast("array<string>"))
    none = spark.createDataFrame([], "transaction_id string")
    got = {r.transaction_id: r for r in open_cases(scored, none).collect()}
    assert got["T1"].decision == "REVIEW" and got["T1"].status == "OPEN"
    assert (got["T2"].account_id, float(got["T2"].amount), got["T2"].risk_level) == ("UNKNOWN", 0.0, "MEDIUM")


def test_validate_transactions(spark, sf001):
    df = validate_transactions(spark.read.parquet(os.path.join(sf001, "payments.parquet"))).cache()
    assert df.filter("accepted and reason is not null").count() == 0
    assert df.filter("not accepted and account_id is null and reason != 'MISSING_ACCOUNT'").count() == 0
    bad_amount = df.filter("account_id is not null and (amount is null or isnan(amount))")
    assert bad_amount.filter("reason != 'BAD_AMOUNT'").count() == 0
    ok = df.filter("accepted")
    for c in ("transaction_id", "currency", "merchant_id", "merchant_mcc", "channel", "country_origin",
              "country_destination", "device_age_days", "new_merchant_flag"):
        assert ok.filter(F.col(c).isNull()).count() == 0, c
    assert ok.select("transaction_id").distinct().count() == ok.dropDuplicates().select(
        "transaction_id").distinct().count()
    generated = ok.filter(F.col("transaction_id").startswith("GEN-"))
    assert generated.select("transaction_id").distinct().count() == generated.count()


# Messages below are made up for the test.
MESSAGES = [
    ('{"account_id":"A1","amount":12.5}', True, None),
    ('{"account_id":"A1","amount":"125.5","merchant_mcc":"5411","new_merchant_flag":"Yes"}', True, None),
    ('{"account_id":"A1","amount":"12,50"}', False, "BAD_FIELD:amount"),
    ('{"account_id":"A1","amount":10,"merchant_mcc":5411}', False, "BAD_FIELD:merchant_mcc"),
    ('{"account_id":"A1","amount":10,"latitude":null,"device_id":null,"timestamp":null}', True, None),
    ('{"account_id":"A1","amount":10,"currency":null}', False, "BAD_FIELD:currency"),
    ('{"account_id":"A1","amount":10,"new_merchant_flag":1,"device_age_days":"7"}', True, None),
    ('{"account_id":"A1","amount":10,"new_merchant_flag":"maybe"}', False, "BAD_FIELD:new_merchant_flag"),
    ('{"account_id":"A1","amount":10,"new_merchant_flag":"OFF"}', True, None),
    ('{"account_id":"A1","amount":10,"new_merchant_flag":2}', False, "BAD_FIELD:new_merchant_flag"),
    ('{"amount":10}', False, "MISSING_ACCOUNT"),
    ('{"account_id":7,"amount":10}', False, "BAD_FIELD:account_id"),
    ('{"account_id":"A1","amount":"NaN"}', False, "BAD_FIELD:amount"),
    ('{"account_id":"A1","amount":10,"memo":"x","client_version":"2"}', True, None),
    ('{"account_id":"A1","amount":10', False, "NOT_JSON"),
    ('', False, "NOT_JSON"),
    (None, False, "NOT_JSON"),
    ('[1,2]', False, "NOT_OBJECT"),
]


def test_decode_messages(spark):
    df = spark.createDataFrame([(0, i, None, v) for i, (v, _, _) in enumerate(MESSAGES)], MESSAGE)
    got = {r.offset: r for r in decode_transactions(df).collect()}
    for i, (value, accepted, reason) in enumerate(MESSAGES):
        assert (got[i].accepted, got[i].reason) == (accepted, reason), value
    assert got[1].amount == 125.5 and got[1].new_merchant_flag is True and got[1].merchant_mcc == "5411"
    assert (got[0].currency, got[0].merchant_mcc, got[0].channel, got[0].device_age_days) == ("EUR", "5999", "WEB", 30.0)
    assert got[6].device_age_days == 7.0 and got[6].new_merchant_flag is True
    assert got[2].account_id is None


def test_enrichment_keeps_the_object(spark, sf001):
    messages = spark.read.parquet(os.path.join(sf001, "payment_messages.parquet"))
    rows = decode_for_enrichment(messages).filter("enrichable").collect()
    assert rows
    for r in rows:
        original, out = json.loads(r.value), json.loads(r.value_out)
        added = {k: out.pop(k) for k in ("merchant_risk_level", "country_risk_level", "account_age_days",
                                          "kyc_level", "is_pep", "enriched_at")}
        assert out == original
        assert added["merchant_risk_level"] == r.merchant_risk_level and added["is_pep"] == r.is_pep


def sequential_state(tx, state, as_of):
    out = {}
    stored = {r.account_id: r for r in state}
    for acc in {r.account_id for r in tx} | set(stored):
        s = stored.get(acc)
        run = (s.txn_velocity_1h or 0) if s else 0
        last = s.last_txn_ts if s else None
        lat, lon = (s.last_lat, s.last_lon) if s else (None, None)
        for r in sorted((r for r in tx if r.account_id == acc),
                        key=lambda r: (r.received_at, r.transaction_id or "", r.amount)):
            run = run + 1 if last is not None and (r.received_at - last).total_seconds() <= 3600 else 1
            last = r.received_at
            if r.latitude is not None and r.latitude != 0 and r.longitude is not None:
                lat, lon = r.latitude, r.longitude
        expired = last is not None and (as_of - last).total_seconds() > 3600
        out[acc] = (0 if expired else run, lat, lon, last, s.avg_amount_30d if s else None)
    return out


def test_snapshot_equals_sequential_fold(spark, sf0001):
    tx = scorable(spark.read.parquet(os.path.join(sf0001, "payments.parquet")))
    state = spark.read.parquet(os.path.join(sf0001, "account_state.parquet"))
    as_of = tx.agg(F.max("received_at")).first()[0]
    got = {r.account_id: (r.txn_velocity_1h, r.last_lat, r.last_lon, r.last_txn_ts, r.avg_amount_30d)
           for r in account_snapshot(tx, state, F.lit(as_of)).collect()}
    want = sequential_state(tx.collect(), state.collect(), as_of)
    assert got.keys() == want.keys()
    for acc, w in want.items():
        assert got[acc] == w, acc
    sliced = {r.account_id: (r.txn_velocity_1h, r.last_lat, r.last_lon, r.last_txn_ts, r.avg_amount_30d)
              for r in account_snapshot(tx, state, F.lit(as_of), rows_per_slice=20).collect()}
    assert sliced == got


def test_daily_fold_ends_at_the_snapshot(spark, sf0001, scratch_dir):
    days = history_jobs.account_state_incremental(spark, sf0001, scratch_dir)
    last_day = days.agg(F.max("day")).first()[0]
    tx = scorable(spark.read.parquet(os.path.join(sf0001, "payments.parquet")))
    as_of = tx.agg(F.max("received_at")).first()[0]
    snap = history_jobs.account_snapshot(spark, sf0001, os.path.join(scratch_dir, "snap"))
    cols = ["account_id", "last_lat", "last_lon", "last_txn_ts", "avg_amount_30d"]
    final = days.filter(F.col("day") == F.lit(last_day))
    assert spark_rows(final, cols) == spark_rows(snap, cols)
    # Velocity judged at the latest arrival instead of the next midnight.
    recent = snap.filter(F.col("last_txn_ts") >= F.lit(as_of - dt.timedelta(hours=1)))
    joined = recent.alias("s").join(final.alias("d"), "account_id")
    assert joined.filter("d.txn_velocity_1h != s.txn_velocity_1h and d.txn_velocity_1h != 0").count() == 0
    # A rerun resumes: every day is already complete, nothing is recomputed.
    again = history_jobs.account_state_incremental(spark, sf0001, scratch_dir)
    assert again.count() == days.count()
