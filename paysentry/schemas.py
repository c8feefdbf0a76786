"""Declared schemas of the records the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven model features, in model order.
FEATURES = [
    "amount", "hour", "day_of_week", "is_weekend", "country_risk", "new_merchant",
    "txn_velocity_1h", "amount_zscore", "geo_distance_km", "device_age_days", "merchant_mcc_risk",
]

RISK_FACTOR = T.StructType([
    T.StructField("factor", T.StringType()),
    T.StructField("contribution", T.DoubleType()),
])
RISK_FACTORS = T.ArrayType(RISK_FACTOR)

TRANSACTION = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("merchant_mcc", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("country_origin", T.StringType()),
    T.StructField("country_destination", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("device_age_days", T.DoubleType()),
    T.StructField("new_merchant_flag", T.BooleanType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
])

PAYMENT = T.StructType(TRANSACTION.fields + [T.StructField("received_at", T.TimestampType())])

MESSAGE = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

ACCOUNT_STATE = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("txn_velocity_1h", T.IntegerType()),
    T.StructField("last_lat", T.DoubleType()),
    T.StructField("last_lon", T.DoubleType()),
    T.StructField("last_txn_ts", T.TimestampType()),
    T.StructField("avg_amount_30d", T.DoubleType()),
])

SCORED = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("country_origin", T.StringType()),
    T.StructField("country_destination", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("decision", T.StringType()),
    T.StructField("risk_level", T.StringType()),
    T.StructField("rules_triggered", T.ArrayType(T.StringType())),
    T.StructField("top_risk_factors", RISK_FACTORS),
    T.StructField("processing_time_ms", T.DoubleType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])

SCORED_EVENT = T.StructType(SCORED.fields + [
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])

DECISION = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("amount", T.DecimalType(15, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("country_origin", T.StringType()),
    T.StructField("country_destination", T.StringType()),
    T.StructField("score", T.DecimalType(5, 4)),
    T.StructField("decision", T.StringType()),
    T.StructField("risk_level", T.StringType()),
    T.StructField("rules_triggered", T.ArrayType(T.StringType())),
    T.StructField("shap_values", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("top_risk_factors", RISK_FACTORS),
    T.StructField("processing_time_ms", T.DecimalType(8, 3)),
    T.StructField("model_version", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

CASE = T.StructType([
    T.StructField("case_id", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("amount", T.DecimalType(15, 2)),
    T.StructField("score", T.DecimalType(5, 4)),
    T.StructField("decision", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("risk_level", T.StringType()),
    T.StructField("rules_triggered", T.ArrayType(T.StringType())),
    T.StructField("analyst_notes", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

CASE_UPDATE = T.StructType([
    T.StructField("case_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("analyst_notes", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("update_seq", T.LongType()),
])

TRAINING_ROW = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(name, T.DoubleType()) for name in FEATURES]
    + [T.StructField("label", T.IntegerType())]
)

TABLES = {
    "payments": PAYMENT,
    "payment_messages": MESSAGE,
    "decisions": DECISION,
    "scored_events": SCORED_EVENT,
    "cases": CASE,
    "case_updates": CASE_UPDATE,
    "account_state": ACCOUNT_STATE,
    "training_rows": TRAINING_ROW,
}


def column_names(schema: T.StructType) -> list[str]:
    return [field.name for field in schema.fields]
