"""Each job against its reference SQL, evaluated by DuckDB over the same tables."""

import pytest

from paysentry.plans import cases, decisions, history, transactions
from tests.compare import assert_same, duck

CASES = [
    (decisions.fraud_stats, decisions.FRAUD_STATS_SQL),
    (decisions.rule_counts, decisions.RULE_COUNTS_SQL),
    (decisions.account_risk_profile, decisions.ACCOUNT_RISK_PROFILE_SQL),
    (decisions.top_rules, decisions.TOP_RULES_SQL),
    (decisions.decision_mix, decisions.DECISION_MIX_SQL),
    (decisions.score_histogram, decisions.SCORE_HISTOGRAM_SQL),
    (decisions.latency_histogram, decisions.LATENCY_HISTOGRAM_SQL),
    (decisions.histogram_quantile, decisions.HISTOGRAM_QUANTILE_SQL),
    (decisions.recent_decisions, decisions.RECENT_DECISIONS_SQL),
    (decisions.recent_stats, decisions.RECENT_STATS_SQL),
    (decisions.decision_rate, decisions.DECISION_RATE_SQL),
    (decisions.block_rate, decisions.BLOCK_RATE_SQL),
    (decisions.decision_timeline, decisions.DECISION_TIMELINE_SQL),
    (decisions.score_quantiles, decisions.SCORE_QUANTILES_SQL),
    (decisions.latency_quantiles, decisions.LATENCY_QUANTILES_SQL),
    (decisions.kpi_status, decisions.KPI_STATUS_SQL),
    (cases.current, cases.CURRENT_CASES_SQL),
    (cases.validate_case_updates, cases.VALIDATE_CASE_UPDATES_SQL),
    (cases.analyst_queue, cases.ANALYST_QUEUE_SQL),
    (cases.list_cases, cases.LIST_CASES_SQL),
    (cases.get_case, cases.GET_CASE_SQL),
    (cases.fraud_report, cases.FRAUD_REPORT_SQL),
    (cases.case_stats, cases.CASE_STATS_SQL),
    (cases.verdict_auc, cases.VERDICT_AUC_SQL),
    (transactions.merchant_risk_level, transactions.MERCHANT_RISK_LEVEL_SQL),
    (transactions.country_risk_level, transactions.COUNTRY_RISK_LEVEL_SQL),
    (transactions.country_risk_feature, transactions.COUNTRY_RISK_FEATURE_SQL),
    (transactions.mcc_risk_feature, transactions.MCC_RISK_FEATURE_SQL),
    (transactions.rule_sanctioned_country, transactions.RULE_SANCTIONED_COUNTRY_SQL),
    (transactions.rule_amount_limit, transactions.RULE_AMOUNT_LIMIT_SQL),
    (transactions.rule_new_merchant_high_amount, transactions.RULE_NEW_MERCHANT_HIGH_AMOUNT_SQL),
    (transactions.rule_high_risk_mcc, transactions.RULE_HIGH_RISK_MCC_SQL),
    (transactions.rule_round_amount, transactions.RULE_ROUND_AMOUNT_SQL),
    (history.account_history, history.ACCOUNT_HISTORY_SQL),
    (history.attach_baseline, history.ATTACH_BASELINE_SQL),
    (history.amount_zscore, history.AMOUNT_ZSCORE_SQL),
    (history.session_velocity, history.SESSION_VELOCITY_SQL),
    (history.time_since_previous, history.TIME_SINCE_PREVIOUS_SQL),
    (history.last_position, history.LAST_POSITION_SQL),
    (history.travel_distance, history.TRAVEL_DISTANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder):
    import os
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)
