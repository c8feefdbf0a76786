"""Jobs over typed payments: validation, enrichment, lookups, stateless rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions import dims
from paysentry.operators import enrich, rules, validate
from paysentry.operators.features import calendar_features as clock
from paysentry.plans.common import KEY_COLS, output_dir, payments, scorable_payments, written


def validate_transactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accept or reject every payment; accepted rows to ``validated``, rejects quarantined."""
    out = output_dir(spark, "validate_transactions", out_dir)
    checked = written(validate.validate_transactions(payments(spark, tables_dir)), f"{out}/checked")
    checked.filter("accepted").drop("accepted", "reason").write.mode("overwrite").parquet(f"{out}/validated")
    checked.filter(~F.col("accepted")).drop("accepted").write.mode("overwrite").parquet(f"{out}/quarantine")
    return checked


def merchant_risk_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = payments(spark, tables_dir)
    return df.select(*KEY_COLS, "merchant_mcc", dims.merchant_risk_level(dims.mcc_code()).alias("merchant_risk_level"))


def country_risk_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = payments(spark, tables_dir)
    return df.select(*KEY_COLS, "country_destination",
                     dims.country_risk_level(dims.destination_code()).alias("country_risk_level"))


def country_risk_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = payments(spark, tables_dir)
    return df.select(*KEY_COLS, "country_destination",
                     dims.country_risk_feature(dims.destination_code()).alias("country_risk"))


def mcc_risk_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = payments(spark, tables_dir)
    return df.select(*KEY_COLS, "merchant_mcc", dims.mcc_risk_feature(dims.mcc_code()).alias("merchant_mcc_risk"))


def _accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments(spark, tables_dir).select("account_id").filter(F.col("account_id").isNotNull()).distinct()


def flag_pep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.account_attributes(_accounts(spark, tables_dir)).select("account_id", "pep_bucket", "is_pep")


def account_age_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.account_attributes(_accounts(spark, tables_dir)).select("account_id", "account_age_days")


def kyc_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.account_attributes(_accounts(spark, tables_dir)).select("account_id", "kyc_level")


def enrich_transactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Enrich every payment and write the enriched transactions table."""
    out = output_dir(spark, "enrich_transactions", out_dir)
    enriched = enrich.enrich(payments(spark, tables_dir))
    table = written(enriched, f"{out}/enriched_transactions")
    return table.select(*KEY_COLS, "merchant_mcc", "country_destination", *enrich.ENRICHED_FIELDS)


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clock(scorable_payments(spark, tables_dir)).select(*KEY_COLS, "hour", "day_of_week", "is_weekend")


def rule_sanctioned_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorable_payments(spark, tables_dir).filter(rules.sanctioned_country()).select(
        *KEY_COLS, "country_destination")


def rule_amount_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorable_payments(spark, tables_dir).filter(rules.amount_limit()).select(*KEY_COLS, "amount")


def rule_new_merchant_high_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorable_payments(spark, tables_dir).filter(rules.new_merchant_high_amount()).select(*KEY_COLS, "amount")


def rule_high_risk_mcc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorable_payments(spark, tables_dir).filter(rules.high_risk_mcc()).select(
        *KEY_COLS, "merchant_mcc", "amount")


def rule_night_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clock(scorable_payments(spark, tables_dir)).filter(rules.night_transaction()).select(
        *KEY_COLS, "hour", "amount")


def rule_round_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorable_payments(spark, tables_dir).filter(rules.round_amount()).select(*KEY_COLS, "amount")


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

MERCHANT_RISK_LEVEL_SQL = """
SELECT transaction_id, account_id, received_at, merchant_mcc,
       CASE WHEN coalesce(merchant_mcc, '5999') IN ('7995', '6051', '5933', '6012') THEN 'HIGH'
            WHEN coalesce(merchant_mcc, '5999') IN ('6011', '7299', '5999') THEN 'MEDIUM' ELSE 'LOW' END
         AS merchant_risk_level
FROM payments
"""

COUNTRY_RISK_LEVEL_SQL = """
SELECT transaction_id, account_id, received_at, country_destination,
       CASE WHEN upper(coalesce(country_destination, 'ES')) IN ('ES','FR','DE','GB','IT','PT','NL','BE','US','JP','AU','CA')
            THEN 'LOW'
            WHEN upper(coalesce(country_destination, 'ES')) IN ('RU','CN','IR','KP','SY','VE','CU') THEN 'HIGH'
            ELSE 'MEDIUM' END AS country_risk_level
FROM payments
"""

COUNTRY_RISK_FEATURE_SQL = """
SELECT transaction_id, account_id, received_at, country_destination,
       CAST(CASE WHEN upper(coalesce(country_destination, 'ES')) IN ('ES','FR','DE','GB','IT','PT','US','JP','AU','CA') THEN 0
            WHEN upper(coalesce(country_destination, 'ES')) IN ('RU','CN','IR','KP','SY','VE') THEN 2
            ELSE 1 END AS INTEGER) AS country_risk
FROM payments
"""

MCC_RISK_FEATURE_SQL = """
SELECT transaction_id, account_id, received_at, merchant_mcc,
       CAST(CASE coalesce(merchant_mcc, '5999') WHEN '7995' THEN 3 WHEN '5933' THEN 2 WHEN '6011' THEN 1 ELSE 0 END
            AS INTEGER) AS merchant_mcc_risk
FROM payments
"""

_SCORABLE = "account_id IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)"

RULE_SANCTIONED_COUNTRY_SQL = f"""
SELECT transaction_id, account_id, received_at, country_destination FROM payments
WHERE {_SCORABLE} AND upper(coalesce(country_destination, 'ES')) IN ('IR', 'KP', 'SY', 'CU', 'MM', 'BY')
"""

RULE_AMOUNT_LIMIT_SQL = f"""
SELECT transaction_id, account_id, received_at, amount FROM payments WHERE {_SCORABLE} AND amount > 50000
"""

RULE_NEW_MERCHANT_HIGH_AMOUNT_SQL = f"""
SELECT transaction_id, account_id, received_at, amount FROM payments
WHERE {_SCORABLE} AND coalesce(new_merchant_flag, false) AND amount > 2000
"""

RULE_HIGH_RISK_MCC_SQL = f"""
SELECT transaction_id, account_id, received_at, merchant_mcc, amount FROM payments
WHERE {_SCORABLE} AND coalesce(merchant_mcc, '5999') IN ('7995', '5933', '5912') AND amount > 500
"""

RULE_ROUND_AMOUNT_SQL = f"""
SELECT transaction_id, account_id, received_at, amount FROM payments
WHERE {_SCORABLE} AND amount IN (500, 1000, 2000, 5000, 10000, 20000, 50000)
"""
