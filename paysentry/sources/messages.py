"""Decoding raw JSON transaction messages.

Messages are parsed once into Spark's VARIANT type, which keeps each field's
JSON type: absent fields (SQL NULL), explicit nulls (VOID), strings, numbers
and booleans can then be told apart without a per-row Python parser, and
numeric strings ("125.5") are coerced while junk ("12,50") is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.functions.dims import TRANSACTION_DEFAULTS
from paysentry.operators.enrich import ENRICHED_FIELDS, enrichment_columns
from paysentry.sources.sinks import JSON_OPTIONS

TEXT_FIELDS = ["transaction_id", "account_id", "currency", "merchant_id", "merchant_mcc", "channel",
               "country_origin", "country_destination", "device_id", "timestamp"]
NUMBER_FIELDS = ["amount", "device_age_days", "latitude", "longitude"]
FLAG_FIELDS = ["new_merchant_flag"]
# Fields whose explicit JSON null is allowed.
NULLABLE = {"device_id", "latitude", "longitude", "timestamp"}
# Text spellings accepted for a boolean flag, any case.
TRUE_WORDS = ["yes", "y", "on", "true", "t"]
FALSE_WORDS = ["no", "n", "off", "false", "f"]
FIELD_ORDER = ["transaction_id", "account_id", "amount", "currency", "merchant_id", "merchant_mcc", "channel",
               "country_origin", "country_destination", "device_id", "device_age_days", "new_merchant_flag",
               "latitude", "longitude", "timestamp"]
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


class Field:
    """Accessors for one top-level field of a parsed message."""

    def __init__(self, parsed: Column, name: str):
        self.value = F.try_variant_get(parsed, f"$.{name}", "variant")
        self.type = F.schema_of_variant(self.value)
        self.present = self.value.isNotNull()
        self.is_null = self.type == "VOID"
        self.is_string = self.type == "STRING"
        self.is_number = self.type.rlike(NUMERIC_TYPE)
        self.is_bool = self.type == "BOOLEAN"
        self.text = F.when(self.is_string, F.try_variant_get(parsed, f"$.{name}", "string"))
        self.number = F.when(self.is_number | (self.is_string & self.text.rlike(NUMERIC_TEXT)),
                             F.try_variant_get(parsed, f"$.{name}", "double"))


def parse(value: Column) -> tuple[Column, Column, Column]:
    """(parsed variant, decodes as JSON, is a JSON object).

    The parser stops after the first value and ignores what follows.  A text
    is one whole value only if it can stand both in an array and in an object.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), value, F.lit("}")))
    parsed = F.when(in_array.isNotNull() & in_object.isNotNull(), F.try_parse_json(value))
    top = F.schema_of_variant(parsed)
    return parsed, parsed.isNotNull(), F.coalesce(top.startswith("OBJECT"), F.lit(False))


def _flag_value(f: Field) -> Column:
    word = F.lower(f.text)
    return (F.when(f.is_bool, F.try_variant_get(f.value, "$", "boolean"))
            .when(f.is_number & (f.number == 1), F.lit(True))
            .when(f.is_number & (f.number == 0), F.lit(False))
            .when(word.isin(TRUE_WORDS), F.lit(True))
            .when(word.isin(FALSE_WORDS), F.lit(False)))


def decode_transactions(messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """Validate and type every message: (partition, offset, accepted, reason, typed fields).

    A message is accepted when it is a JSON object whose account_id is a
    string, whose amount is a finite number or numeric string, and whose
    other known fields, when present, have their type; explicit null is
    allowed only for device_id, latitude, longitude and timestamp.  Unknown
    fields are ignored.  Accepted rows get the entry point's defaults for
    absent fields; rejected rows carry only the reason.
    """
    parsed, is_json, is_object = parse(F.col("value"))
    fields = {name: Field(parsed, name) for name in FIELD_ORDER}
    checks: list[tuple[str, Column]] = [("NOT_JSON", is_json), ("NOT_OBJECT", is_object)]
    acct, amount = fields["account_id"], fields["amount"]
    checks.append(("MISSING_ACCOUNT", acct.present))
    checks.append(("BAD_FIELD:account_id", acct.is_string))
    checks.append(("MISSING_AMOUNT", amount.present))
    checks.append(("BAD_FIELD:amount", amount.number.isNotNull() & ~F.isnan(amount.number)
                   & (F.abs(amount.number) != F.lit(float("inf")))))
    typed: dict[str, Column] = {}
    for name in FIELD_ORDER:
        f = fields[name]
        if name in TEXT_FIELDS:
            ok, typed[name] = f.is_string, f.text
        elif name in NUMBER_FIELDS:
            ok, typed[name] = f.number.isNotNull(), f.number
        else:
            typed[name] = _flag_value(f)
            ok = typed[name].isNotNull()
        if name in ("account_id", "amount"):
            continue
        allowed = ~f.present | ok | (f.is_null if name in NULLABLE else F.lit(False))
        checks.append((f"BAD_FIELD:{name}", allowed))
    reason = None
    for label, ok in checks:
        bad = ~F.coalesce(ok, F.lit(False))
        reason = F.when(bad, F.lit(label)) if reason is None else reason.when(bad, F.lit(label))
    raw = [F.col("value")] if keep_value else []
    decoded = messages.select("partition", "offset", *raw, reason.alias("reason"),
                              *[F.when(fields[n].present & ~fields[n].is_null, typed[n]).alias(n)
                                for n in FIELD_ORDER])
    accepted = F.col("reason").isNull()
    out = [F.col("partition"), F.col("offset"), *raw, accepted.alias("accepted"), F.col("reason")]
    for name in FIELD_ORDER:
        value = F.col(name)
        if name in TRANSACTION_DEFAULTS:
            value = F.coalesce(value, F.lit(TRANSACTION_DEFAULTS[name]))
        out.append(F.when(accepted, value).alias(name))
    return decoded.select(*out)


def decode_for_enrichment(messages: DataFrame) -> DataFrame:
    """Decode messages on the enrichment path, with the six added fields.

    A message is enrichable when it is a JSON object whose account_id and
    country_destination, when present, are non-null strings.  An absent code
    reads as 5999 (a null or non-string code is LOW), an absent destination
    as ES and an absent account as the empty string.  ``value_out`` is the
    original object text with the six fields appended, every other field
    (unknown ones included) byte for byte unchanged.
    """
    parsed, is_json, is_object = parse(F.col("value"))
    acct, country, mcc = (Field(parsed, n) for n in ("account_id", "country_destination", "merchant_mcc"))
    enrichable = is_object & (~acct.present | acct.is_string) & (~country.present | country.is_string)
    cols = enrichment_columns(
        F.when(~mcc.present, F.lit("5999")).otherwise(mcc.text),
        F.when(~country.present, F.lit("ES")).otherwise(country.text),
        F.when(~acct.present, F.lit("")).otherwise(acct.text),
    )
    cols["merchant_risk_level"] = F.when(mcc.present & ~mcc.is_string, F.lit("LOW")).otherwise(
        cols["merchant_risk_level"])
    decoded = messages.select("partition", "offset", "value", is_json.alias("is_json"),
                              is_object.alias("is_object"), enrichable.alias("enrichable"),
                              acct.text.alias("account_id"), *[c.alias(n) for n, c in cols.items()])
    added = F.to_json(F.struct(*ENRICHED_FIELDS), JSON_OPTIONS)
    body = F.regexp_replace(F.col("value"), r"\}\s*$", "")
    empty = F.regexp_replace(body, r"\s", "").endswith("{")
    value_out = F.concat(body, F.when(empty, F.lit("")).otherwise(F.lit(",")), F.substring(added, 2, 1 << 30))
    return decoded.withColumn("value_out", F.when(F.col("enrichable"), value_out))


def enriched_messages(messages: DataFrame) -> DataFrame:
    """The enriched records of the enrichable messages."""
    return decode_for_enrichment(messages).filter("enrichable").select(
        "partition", "offset", "account_id", *ENRICHED_FIELDS, "value_out")
