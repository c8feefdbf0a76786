"""Validation of typed transactions at the scoring entry point."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.functions.dims import TRANSACTION_DEFAULTS

MISSING_ACCOUNT = "MISSING_ACCOUNT"
BAD_AMOUNT = "BAD_AMOUNT"


def scorable(df: DataFrame) -> DataFrame:
    """Rows the scoring path accepts: an account and a real (non-NaN) amount."""
    return df.filter(F.col("account_id").isNotNull() & F.col("amount").isNotNull() & ~F.isnan("amount"))


def rejection_reason() -> Column:
    return (
        F.when(F.col("account_id").isNull(), F.lit(MISSING_ACCOUNT))
        .when(F.col("amount").isNull() | F.isnan("amount"), F.lit(BAD_AMOUNT))
    )


def generated_id() -> Column:
    """A stable, fresh id for a row sent without one.

    Built from a digest of the whole row and the row's position in its input
    split, so a retried task produces the same id while two identical rows
    still get different ones.  The ``GEN-`` prefix keeps it apart from
    client-supplied ids.
    """
    digest = F.sha2(F.to_json(F.struct(F.col("*"))), 256)
    return F.concat(F.lit("GEN-"), F.substring(digest, 1, 24), F.lit("-"),
                    F.spark_partition_id().cast("string"), F.lit("-"),
                    F.monotonically_increasing_id().cast("string"))


def fill_defaults(df: DataFrame, only: Column | None = None) -> DataFrame:
    """Fill the entry point's defaults for missing fields (where ``only`` holds)."""
    cols = {}
    for name, default in TRANSACTION_DEFAULTS.items():
        if name not in df.columns:
            continue
        filled = F.coalesce(F.col(name), F.lit(default))
        cols[name] = filled if only is None else F.when(only, filled).otherwise(F.col(name))
    if "transaction_id" in df.columns:
        fresh = F.coalesce(F.col("transaction_id"), generated_id())
        cols["transaction_id"] = fresh if only is None else F.when(only, fresh).otherwise(F.col("transaction_id"))
    return df.withColumns(cols)


def validate_transactions(df: DataFrame) -> DataFrame:
    """Every row with ``accepted`` and ``reason``; accepted rows get defaults.

    Nothing else changes: no trimming, case folding or range checks, so
    negative, zero and huge amounts pass.  Rejected rows keep their values.
    """
    flagged = df.withColumn("reason", rejection_reason()).withColumn("accepted", F.col("reason").isNull())
    out = fill_defaults(flagged, only=F.col("accepted"))
    return out.select(*[c for c in df.columns], "accepted", "reason")
