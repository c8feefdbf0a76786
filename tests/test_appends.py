"""Appends that repeat safely, and records that can't be stored; rows are made up for the tests or come from the test tables."""

import math
import os

import pytest

from paysentry.plans import cases, decisions
from paysentry.sources.sinks import append_run, with_appended


def test_only_finished_runs_count(spark, scratch_dir):
    stored, folder = spark.range(3).toDF("x"), os.path.join(scratch_dir, "appended")
    assert with_appended(stored, folder).count() == 3
    append_run(spark.range(10, 12).toDF("x"), folder)
    stopped = os.path.join(folder, "run=stopped")  # a run that ended before it was complete
    spark.range(90, 99).toDF("x").write.parquet(stopped)
    os.remove(os.path.join(stopped, "_SUCCESS"))
    assert sorted(r.x for r in with_appended(stored, folder).collect()) == [0, 1, 2, 10, 11]


@pytest.mark.parametrize("job,folder", [(decisions.persist_decisions, "decisions"), (cases.open_cases, "cases")])
def test_a_repeated_run_adds_nothing(spark, sf0001, scratch_dir, job, folder):
    first = job(spark, sf0001, scratch_dir)
    n = first.count()
    assert n > 0 and first.select("transaction_id").distinct().count() == n
    assert job(spark, sf0001, scratch_dir).count() == 0
    assert spark.read.parquet(os.path.join(scratch_dir, folder)).count() == n  # new rows only, no copy of the stored table


def test_each_transaction_is_stored_or_reported_lost(spark, sf0001, scratch_dir):
    scored = spark.read.parquet(os.path.join(sf0001, "scored_events.parquet"))
    stored = spark.read.parquet(os.path.join(sf0001, "decisions.parquet"))
    rows = [r.asDict() for r in scored.limit(12).collect()]
    bad = [("account_id", None), ("amount", None), ("amount", 1e13), ("amount", math.nan), ("score", math.inf), ("processing_time_ms", 99999.9996)]
    for r, (field, value) in zip(rows, bad):  # made up: one field of each can't be stored
        r.update(account_id="A", amount=5.0, transaction_id=f"bad-{field}-{value}", offset=r["offset"] + 10**9)
        r[field] = value
    fine = rows[6] | {"transaction_id": "bad-amount-None", "account_id": "A", "amount": 999999999999.994, "offset": -1}
    table = scored.unionByName(spark.createDataFrame([*rows[:6], fine], scored.schema))
    table.write.parquet(os.path.join(scratch_dir, "scored_events.parquet"))
    stored.write.parquet(os.path.join(scratch_dir, "decisions.parquet"))
    failed = decisions.failed_decision_writes(spark, scratch_dir).collect()
    got = {(r.transaction_id, r.field, r.problem, r.lost) for r in failed if r.transaction_id.startswith("bad-")}
    assert got == {(f"bad-{f}-{v}", f, "MISSING" if v is None else "OUT_OF_RANGE", (f, v) != ("amount", None)) for f, v in bad}
    added = {r.transaction_id for r in decisions.persist_decisions(spark, scratch_dir, os.path.join(scratch_dir, "out")).collect()}
    known, lost = {r.transaction_id for r in stored.collect()}, {r.transaction_id for r in failed if r.lost}
    assert not (added & known or added & lost or known & lost)
    assert {r.transaction_id for r in table.collect()} <= added | known | lost
