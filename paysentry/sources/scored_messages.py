"""Decoding the JSON messages of the scored topic into typed scored events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.schemas import SCORED
from paysentry.sources.messages import NUMERIC_TYPE, Field, parse

STORED_AS = {"amount": (2, "decimal(15,2)"), "score": (4, "decimal(5,4)"), "processing_time_ms": (3, "decimal(8,3)")}
REQUIRED = ["transaction_id", "decision"]
DEFAULTS = {"account_id": "UNKNOWN", "amount": 0.0, "score": 0.0, "risk_level": "MEDIUM"}
MOMENT = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)$"


def _all(items: Column, test) -> Column:
    return F.coalesce(F.forall(items, lambda x: F.coalesce(test(x), F.lit(False))), F.lit(False))


def _typed(name: str, f: Field) -> tuple[Column, Column]:
    """(value, whether it has the field's type) for a field that is neither absent nor null."""
    if name in STORED_AS:
        places, kind = STORED_AS[name]
        return f.number, f.is_number & F.round(f.number, places).try_cast(kind).isNotNull()
    if name == "timestamp":
        moment = F.when(f.text.rlike(MOMENT), f.text.try_cast("timestamp"))
        return moment, moment.isNotNull()
    items = F.try_variant_get(f.value, "$", "array<variant>")
    part = lambda x, key: F.schema_of_variant(F.try_variant_get(x, f"$.{key}", "variant"))
    if name == "rules_triggered":
        return F.try_variant_get(f.value, "$", "array<string>"), _all(items, lambda x: F.schema_of_variant(x) == "STRING")
    if name == "top_risk_factors":
        return F.try_variant_get(f.value, "$", "array<struct<factor:string,contribution:double>>"), _all(
            items, lambda x: (part(x, "factor") == "STRING") & part(x, "contribution").rlike(NUMERIC_TYPE))
    return f.text, f.is_string


def decode_scored(messages: DataFrame) -> DataFrame:
    """Every message with ``accepted``, ``reason`` and the typed fields of a scored event.

    A message needs a text transaction_id and decision.  Other fields may be
    absent or null, else they must have their type, and numbers must fit the
    decision table.  Rejected messages have a reason and no fields.
    """
    parsed, is_json, is_object = parse(F.col("value"))
    read = messages.select("partition", "offset", "value", parsed.alias("_m"), is_json.alias("_json"), is_object.alias("_object"))
    reason = F.when(~F.col("_json"), "NOT_JSON").when(~F.col("_object"), "NOT_OBJECT")
    values = []
    for name, kind in ((f.name, f.dataType) for f in SCORED.fields):
        f = Field(F.col("_m"), name)
        value, ok = _typed(name, f)
        allowed = F.coalesce(ok, F.lit(False)) if name in REQUIRED else ~f.present | f.is_null | F.coalesce(ok, F.lit(False))
        reason = reason.when(~F.coalesce(allowed, F.lit(False)), f"BAD_FIELD:{name}")
        default = F.array() if name == "rules_triggered" else F.lit(DEFAULTS.get(name))
        values.append(F.when(~f.present, default.cast(kind)).when(~f.is_null, value).cast(kind).alias(name))
    typed = read.select("partition", "offset", "value", reason.alias("reason"), *values)
    accepted = F.col("reason").isNull()
    return typed.select("partition", "offset", "value", accepted.alias("accepted"), "reason",
                        *[F.when(accepted, F.col(f.name)).alias(f.name) for f in SCORED.fields])
