"""Account history cut into slices, against a fold over each account's rows in order."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from paysentry.operators.history import HISTORY_COLUMNS, _prepare, _with_slices, account_history, account_snapshot, cut_points
from paysentry.operators.validate import scorable
from tests.compare import norm
from tests.rows import NOON, frame, payment

HOUR = dt.timedelta(hours=1)
FOLD_KEYS = ["received_at", "transaction_id", "amount", "latitude", "longitude"]


def fold(rows, states):
    """History of each row, one account at a time and one row after the other."""
    out, seen = [], {}
    order = lambda r: tuple((r[k] is not None, r[k] if r[k] is not None else 0) for k in FOLD_KEYS)
    for r in sorted(rows, key=lambda r: (r["account_id"], order(r))):
        st = states.get(r["account_id"])
        if r["account_id"] not in seen:
            known = st is not None and st["last_lat"] is not None and st["last_lon"] is not None
            seen[r["account_id"]] = [(st["txn_velocity_1h"] or 0) if st else 0, st["last_txn_ts"] if st else None,
                                     (st["last_lat"], st["last_lon"]) if known else (None, None)]
        run, last, at = now = seen[r["account_id"]]
        goes_on = last is not None and r["received_at"] - last <= HOUR
        run = run if goes_on else 0
        mean = st["avg_amount_30d"] if st else None
        minutes = (r["received_at"] - last) / dt.timedelta(minutes=1) if last is not None else None
        out.append((*(r[k] for k in FOLD_KEYS), run, *at, minutes, mean or r["amount"]))
        now[:2] = run + 1, r["received_at"]
        if r["latitude"] and r["longitude"] is not None:
            now[2] = r["latitude"], r["longitude"]
    return out


def plain(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder,rows_per_slice", [("odd", 3), ("odd", 40), ("odd", 1_000_000), ("sf0.001", 200)])
def test_sliced_history_equals_a_fold(spark, folder, rows_per_slice):
    read = lambda name: spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, f"{name}.parquet"))
    tx, state = scorable(read("payments")), read("account_state").dropDuplicates(["account_id"])
    got = account_history(tx, state, rows_per_slice=rows_per_slice).select(*FOLD_KEYS, *HISTORY_COLUMNS).collect()
    rows = [r.asDict() for r in tx.select("account_id", *FOLD_KEYS).collect()]
    assert plain(got) == plain(fold(rows, {r.account_id: r.asDict() for r in state.collect()}))


def burst(spark, n=5000):
    """Made up: one account pays ``n`` times within five seconds, another now and then."""
    rng = random.Random(1)
    rows = [payment(i, at=NOON + dt.timedelta(microseconds=rng.randrange(5_000_000)), latitude=float(i % 7)) for i in range(n)]
    return frame(spark, rows + [payment(n + i, account_id="ACC2", at=NOON + HOUR * i) for i in range(20)])


def test_a_burst_is_cut_into_even_slices(spark):
    tx = burst(spark)
    for target in (1000, 64, 7):
        sizes = _with_slices(_prepare(tx, "received_at"), cut_points(tx, rows_per_slice=target)).groupBy("account_id", "_slice").count()
        sizes = {(r.account_id, r["_slice"]): r["count"] for r in sizes.collect()}
        assert max(sizes.values()) <= 2 * target and sum(sizes.values()) == 5020
        assert target < 20 or sizes["ACC2", -1] == 20
    order = ["received_at", "transaction_id"]
    got = account_history(tx.filter("account_id = 'ACC1'"), rows_per_slice=300).orderBy(*order).collect()
    assert [r.txn_velocity_1h for r in got] == list(range(5000))
    last = account_snapshot(tx, None, F.lit(NOON), rows_per_slice=300).filter("account_id = 'ACC1'").first()
    assert last.txn_velocity_1h == 5000 and last.last_txn_ts == got[-1].received_at


def steady(spark, n):
    return spark.range(n).selectExpr(
        "cast(id as string) as transaction_id", "cast(id % 700 as string) as account_id", "1.0D as amount", "1.0D as latitude",
        "2.0D as longitude", "timestamp_seconds(id) as received_at")


def test_history_tasks_follow_the_rows(spark, monkeypatch):
    monkeypatch.setattr("paysentry.operators.history.ROWS_PER_TASK", 100)
    tx = steady(spark, 3000)
    rows = _with_slices(_prepare(tx, "received_at"), cut_points(tx))
    assert rows.rdd.getNumPartitions() == 30


def test_history_rows_go_straight_to_files(spark, monkeypatch):
    """With more than 200 partitions, each writing task would first collect all that it has read."""
    monkeypatch.setattr("paysentry.operators.history.ROWS_PER_TASK", 10)
    tx = steady(spark, 3000)
    rows = _with_slices(_prepare(tx, "received_at"), cut_points(tx))
    assert rows.rdd.getNumPartitions() == 200


@pytest.mark.parametrize("n", [190_000, 1_000_000])
def test_history_tasks_stay_small(spark, n):
    tx = steady(spark, n)
    rows = _with_slices(_prepare(tx, "received_at"), cut_points(tx))
    assert max(r["count"] for r in rows.groupBy(F.spark_partition_id().alias("task")).count().collect()) < 100_000
