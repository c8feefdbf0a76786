"""Enrichment: merchant and country risk levels plus account attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.functions import dims, hashing

ENRICHED_FIELDS = ["merchant_risk_level", "country_risk_level", "account_age_days", "kyc_level", "is_pep", "enriched_at"]


def enrichment_columns(mcc: Column, country: Column, account: Column) -> dict[str, Column]:
    """The six added fields for already-defaulted code, country and account columns."""
    return {
        "merchant_risk_level": dims.merchant_risk_level(mcc),
        "country_risk_level": dims.country_risk_level(F.upper(country)),
        "account_age_days": hashing.account_age_days(account),
        "kyc_level": hashing.kyc_level(account),
        "is_pep": hashing.is_pep(account),
        "enriched_at": F.current_timestamp(),
    }


def enrich(df: DataFrame) -> DataFrame:
    """Add the six enrichment fields to typed transactions.

    A missing code reads as 5999, a missing destination as ES and a missing
    account as the empty string.  Pure projection: no shuffle.
    """
    cols = enrichment_columns(
        dims.mcc_code(),
        F.coalesce(F.col("country_destination"), F.lit("ES")),
        F.coalesce(F.col("account_id"), F.lit("")),
    )
    return df.withColumns(cols)


def account_attributes(df: DataFrame, account_col: str = "account_id") -> DataFrame:
    """Placeholder PEP bucket and flag, account age and KYC level per row."""
    acct = F.col(account_col)
    return df.withColumns({
        "pep_bucket": hashing.pep_bucket(acct),
        "is_pep": hashing.is_pep(acct),
        "account_age_days": hashing.account_age_days(acct),
        "kyc_level": hashing.kyc_level(acct),
    })
