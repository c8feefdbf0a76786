"""Risk dimensions and rule constants, as plain lists, with their lookups.

The lists are small and fixed, so lookups are ``CASE WHEN ... IN (...)``
expressions evaluated inside whole-stage codegen rather than joins.  Callers
may pass their own mapping with the same shape.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Merchant category codes per enrichment risk level; any other code is LOW.
MERCHANT_RISK_LEVELS: dict[str, list[str]] = {
    "HIGH": ["7995", "6051", "5933", "6012"],
    "MEDIUM": ["6011", "7299", "5999"],
    "LOW": ["5411", "7011", "5541", "4112", "5621", "5712", "5815", "4899"],
}
MERCHANT_RISK_DEFAULT = "LOW"

# Destination countries per enrichment risk level; any other code is MEDIUM.
COUNTRY_RISK_LEVELS: dict[str, list[str]] = {
    "LOW": ["ES", "FR", "DE", "GB", "IT", "PT", "NL", "BE", "US", "JP", "AU", "CA"],
    "HIGH": ["RU", "CN", "IR", "KP", "SY", "VE", "CU"],
    "MEDIUM": ["BR", "MX", "CO", "NG", "TR", "TH", "ZA"],
}
COUNTRY_RISK_DEFAULT = "MEDIUM"

# Destination countries per model country-risk feature value; any other code is 1.
COUNTRY_RISK_FEATURE: dict[int, list[str]] = {
    0: ["ES", "FR", "DE", "GB", "IT", "PT", "US", "JP", "AU", "CA"],
    2: ["RU", "CN", "IR", "KP", "SY", "VE"],
    1: ["BR", "MX", "CO", "ZA", "TR", "NG"],
}
COUNTRY_RISK_FEATURE_DEFAULT = 1

# Merchant category codes per model merchant-risk feature value; any other code is 0.
MCC_RISK_FEATURE: dict[int, list[str]] = {3: ["7995"], 2: ["5933"], 1: ["6011"]}
MCC_RISK_FEATURE_DEFAULT = 0

# Destinations that block outright.
SANCTIONED_COUNTRIES = ["IR", "KP", "SY", "CU", "MM", "BY"]
# Merchant category codes that make a large payment suspicious.
HIGH_RISK_MCC = ["7995", "5933", "5912"]
# Amounts that count as suspiciously round.
ROUND_AMOUNTS = [500.0, 1000.0, 2000.0, 5000.0, 10000.0, 20000.0, 50000.0]

# Defaults the scoring entry point fills in for missing fields.
TRANSACTION_DEFAULTS = {
    "currency": "EUR",
    "merchant_id": "UNKNOWN",
    "merchant_mcc": "5999",
    "channel": "WEB",
    "country_origin": "ES",
    "country_destination": "ES",
    "device_age_days": 30.0,
    "new_merchant_flag": False,
}


def lookup(key: Column, mapping: Mapping[object, Sequence[str]], default: object) -> Column:
    """Value whose code list holds ``key``; ``default`` when none does."""
    expr = None
    for value, codes in mapping.items():
        cond = key.isin(list(codes))
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def mcc_code(df_col: str = "merchant_mcc") -> Column:
    """The merchant code as written, a missing code read as 5999."""
    return F.coalesce(F.col(df_col), F.lit(TRANSACTION_DEFAULTS["merchant_mcc"]))


def destination_code(df_col: str = "country_destination") -> Column:
    """The upper-cased destination, a missing one read as ES; never trimmed."""
    return F.upper(F.coalesce(F.col(df_col), F.lit(TRANSACTION_DEFAULTS["country_destination"])))


def merchant_risk_level(mcc: Column, mapping=MERCHANT_RISK_LEVELS, default=MERCHANT_RISK_DEFAULT) -> Column:
    return lookup(mcc, mapping, default)


def country_risk_level(country: Column, mapping=COUNTRY_RISK_LEVELS, default=COUNTRY_RISK_DEFAULT) -> Column:
    return lookup(country, mapping, default)


def country_risk_feature(country: Column, mapping=COUNTRY_RISK_FEATURE, default=COUNTRY_RISK_FEATURE_DEFAULT) -> Column:
    return lookup(country, mapping, default).cast("int")


def mcc_risk_feature(mcc: Column, mapping=MCC_RISK_FEATURE, default=MCC_RISK_FEATURE_DEFAULT) -> Column:
    return lookup(mcc, mapping, default).cast("int")
