"""Jobs for investigators, against reference SQL, brute force and small tables that are made up here."""

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysentry.operators.ordering import running_sums
from paysentry.plans import cases, investigation
from paysentry.plans.history import build_features
from paysentry.schemas import FEATURES
from tests.compare import assert_same, duck
from tests.rows import NOON, frame, payment

SQL = [(investigation.compromised_merchants, investigation.COMPROMISED_MERCHANTS_SQL),
       (investigation.structured_payments, investigation.STRUCTURED_PAYMENTS_SQL)]


def folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("job,sql", SQL, ids=[c[0].__name__ for c in SQL])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, tables):
    assert_same(job(spark, folder(tables)), duck(folder(tables)), sql)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_linked_accounts_against_union_find(spark, tables):
    rows = spark.read.parquet(f"{folder(tables)}/payments.parquet").select("account_id", "device_id").distinct().collect()
    rows = [(a, d or None) for a, d in rows if a is not None]
    top = {a: a for a, _ in rows}

    def find(a):
        while top[a] != a:
            a = top[a]
        return a
    first = {}
    for a, d in rows:
        if d:
            x, y = find(a), find(first.setdefault(d, a))
            top[max(x, y)] = min(x, y)
    members, devices = defaultdict(set), defaultdict(set)
    for a, d in rows:
        members[find(a)].add(a)
        devices[find(a)] |= {d} - {None}
    fraud = {r[0] for r in cases.current(spark, folder(tables)).filter("status = 'CLOSED_FRAUD'").select("account_id").collect()}
    want = {(a, g, len(m), len(devices[g]), len(m & fraud)) for g, m in members.items() for a in m}
    got = [tuple(r) for r in investigation.linked_accounts(spark, folder(tables)).collect()]
    assert len(got) == len(want) and set(got) == want


def test_a_payment_leaves_the_window_after_exactly_a_day(spark, scratch_dir):
    day, tick = dt.timedelta(days=1), dt.timedelta(microseconds=1)
    rows = [payment(1, amount=30_000.0), payment(1, amount=30_000.0, at=NOON + tick), payment(2, amount=30_000.0, at=NOON + day),
            payment(3, amount=20_000.01, at=NOON + day + tick), payment(4, amount=50_000.0, account_id="ACC2")]
    frame(spark, rows).write.parquet(f"{scratch_dir}/payments.parquet")
    got = investigation.structured_payments(spark, scratch_dir).collect()
    assert [(r.transaction_id, r.payments_24h, float(r.total_24h)) for r in got] == [("T0003", 2, 50_000.01)]


def test_feature_skew_against_numpy(spark, sf0001):
    trained = spark.read.parquet(f"{sf0001}/training_rows.parquet").select(*FEATURES).toPandas()
    served = build_features(spark, sf0001).select(*FEATURES).toPandas()
    got = {r.feature: r for r in investigation.feature_skew(spark, sf0001).collect()}
    assert set(got) == set(FEATURES)
    for f in FEATURES:
        a, b = (np.sort(x[f].dropna().to_numpy(float)) for x in (trained, served))
        every = np.union1d(a, b)
        gap = np.abs(np.searchsorted(a, every, "right") / len(a) - np.searchsorted(b, every, "right") / len(b)).max()
        assert got[f].training_median == a[(len(a) - 1) // 2] and got[f].served_median == b[(len(b) - 1) // 2]
        assert got[f].max_gap == pytest.approx(gap, abs=1e-12)


def test_feature_gap_of_small_and_empty_sides(spark):
    side = lambda values: spark.createDataFrame([(float(v),) for v in values], "x double")
    gaps = lambda a, b: investigation.feature_gaps(side(a), side(b), ["x"]).first()
    assert tuple(gaps([1, 2, 3, 4], [3, 4, "nan"])) == ("x", 2.0, 3.0, 0.5)
    assert tuple(gaps([1, 2], [])) == ("x", 1.0, None, None)
    assert tuple(gaps([], [])) == ("x", None, None, None)


def test_running_sums_against_a_loop(spark):
    rows = [(i, i % 3, (i * 7919) % 1000) for i in range(1000)]
    df = spark.createDataFrame(rows, "i int, g int, v int")
    got = {r.i: r.s for r in running_sums(df, [F.col("v").desc(), F.col("i")], {"s": F.col("v")}, ["g"]).collect()}
    total, want = defaultdict(int), {}
    for i, g, v in sorted(rows, key=lambda r: (-r[2], r[0])):
        total[g] += v
        want[i] = total[g]
    assert got == want


def test_open_cases_are_ranked_by_what_verdicts_teach(spark, sf001, scratch_dir):
    given = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("cases", "case_updates", "decisions")}
    # Made up for the test: one rule marks every fraud case and no other.
    status = F.element_at(F.array(*map(F.lit, ["OPEN", "CLOSED_FRAUD", "CLOSED_FALSE_POSITIVE"])), F.pmod(F.xxhash64("case_id"), F.lit(3)).cast("int") + 1)
    marked = (F.col("status") == "CLOSED_FRAUD") | ((F.col("status") == "OPEN") & (F.pmod(F.xxhash64("case_id", F.lit(1)), F.lit(4)) == 0))
    made = given["cases"].withColumn("status", status).withColumn(
        "rules_triggered", F.when(marked, F.array_append("rules_triggered", F.lit("TELLING"))).otherwise(F.col("rules_triggered")))
    made.write.parquet(f"{scratch_dir}/cases.parquet")
    given["case_updates"].limit(0).write.parquet(f"{scratch_dir}/case_updates.parquet")
    given["decisions"].write.parquet(f"{scratch_dir}/decisions.parquet")
    ranked = investigation.rank_open_cases(spark, scratch_dir, f"{scratch_dir}/out").join(made.select("case_id", "rules_triggered"), "case_id")
    rows = sorted(ranked.collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, made.filter("status = 'OPEN'").count() + 1))
    assert [(-r.fraud_probability, r.case_id) for r in rows] == sorted((-r.fraud_probability, r.case_id) for r in rows)
    telling = ["TELLING" in r.rules_triggered for r in rows]
    assert 0 < sum(telling) < len(rows) and telling == sorted(telling, reverse=True)
    assert spark.read.parquet(f"{scratch_dir}/out/quality").first().value > 0.99


def test_no_ranking_without_both_verdicts(spark, sf0001, scratch_dir):
    for n in ("cases", "case_updates", "decisions"):
        t = spark.read.parquet(f"{sf0001}/{n}.parquet")
        (t.withColumn("status", F.lit("OPEN")) if n == "cases" else t.limit(0) if n == "case_updates" else t).write.parquet(f"{scratch_dir}/{n}.parquet")
    assert investigation.rank_open_cases(spark, scratch_dir).count() == 0
