"""Jobs over the bank's own records, against reference SQL and against small tables."""

import os

import pytest
from pyspark.sql import functions as F

from paysentry.plans import records, transactions
from tests.compare import assert_same, duck

CASES = [
    (records.account_amount_baselines, records.ACCOUNT_AMOUNT_BASELINES_SQL),
    (records.account_state_compaction, records.ACCOUNT_STATE_COMPACTION_SQL),
    (records.reconcile_stores, records.RECONCILE_STORES_SQL),
    (records.rule_verdicts, records.RULE_VERDICTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job", [c[0] for c in CASES] + [records.enrich_from_account_records], ids=lambda j: j.__name__)
def test_odd_tables(spark, job):
    assert job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).count() > 0


def test_compaction_again_changes_nothing(spark, sf0001, scratch_dir):
    first = records.account_state_compaction(spark, sf0001, f"{scratch_dir}/a")
    for name in ("account_state", "account_state_days"):
        spark.read.parquet(f"{scratch_dir}/a/{name}").write.parquet(f"{scratch_dir}/{name}.parquet")
    again = records.account_state_compaction(spark, scratch_dir, f"{scratch_dir}/b")
    assert first.exceptAll(again).count() == again.exceptAll(first).count() == 0


def test_records_come_before_placeholders(spark, sf0001, scratch_dir):
    columns = ["transaction_id", "account_id", "received_at", "account_age_days", "kyc_level", "is_pep"]
    own = records.enrich_from_account_records(spark, sf0001)
    tables = {n: spark.read.parquet(f"{sf0001}/{n}.parquet") for n in ("payments", "accounts")}
    assert own.count() == tables["payments"].count()
    joined = own.join(tables["accounts"].withColumnsRenamed({"kyc_level": "k", "is_pep": "p"}), "account_id")
    assert joined.filter("k != kyc_level or p != is_pep or datediff(received_at, opened_on) != account_age_days").count() == 0
    # Without any records all values are the placeholders.
    tables["payments"].write.parquet(f"{scratch_dir}/payments.parquet")
    tables["accounts"].filter(F.lit(False)).write.parquet(f"{scratch_dir}/accounts.parquet")
    bare = records.enrich_from_account_records(spark, scratch_dir).select(*columns)
    assert bare.exceptAll(transactions.enrich_transactions(spark, sf0001).select(*columns)).count() == 0
