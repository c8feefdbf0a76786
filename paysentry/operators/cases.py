"""Analyst cases: opening, validating and folding status updates, and lookups.

Cases are an append-only table plus an append-only update log; the current
view of a case is the stored case with its valid updates folded in.  The
fold is a per-case aggregate (``max_by`` on the log position), which Spark
computes partially before the shuffle, so a case with many updates never
gathers its whole log into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.operators.metrics import with_position
from paysentry.schemas import CASE, column_names

VALID_STATUSES = ["OPEN", "INVESTIGATING", "CLOSED_FRAUD", "CLOSED_FALSE_POSITIVE"]
FLAGGED_DECISIONS = ["REVIEW", "BLOCK"]
BAD_STATUS = "BAD_STATUS"
UNKNOWN_CASE = "UNKNOWN_CASE"


def status_ok(status: Column) -> Column:
    """Exactly one of the four statuses; case and blanks matter."""
    return F.coalesce(status.isin(VALID_STATUSES), F.lit(False))


def validate_case_updates(updates: DataFrame, cases: DataFrame) -> DataFrame:
    """Every update with ``reason``: BAD_STATUS first, else UNKNOWN_CASE, else null."""
    known = cases.select("case_id").distinct().withColumn("_known", F.lit(True))
    joined = updates.join(known, "case_id", "left")
    reason = (F.when(~status_ok(F.col("status")), F.lit(BAD_STATUS))
              .when(F.col("_known").isNull(), F.lit(UNKNOWN_CASE)))
    return joined.select(*updates.columns, reason.alias("reason"))


def current_cases(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Each case with its valid updates applied in (updated_at, update_seq) order.

    Status and updated_at come from the last valid update; notes from the last
    valid update with non-null notes (empty or blank notes overwrite); any
    transition is allowed.  Updates for unknown cases find no case and drop.
    """
    order = F.struct("updated_at", "update_seq")
    folded = (updates.filter(status_ok(F.col("status")))
              .groupBy("case_id").agg(
                  F.max_by("status", order).alias("_status"),
                  F.max_by("analyst_notes", F.when(F.col("analyst_notes").isNotNull(), order)).alias("_notes"),
                  F.max("updated_at").alias("_updated_at")))
    joined = cases.join(folded, "case_id", "left")
    cols = []
    for name in column_names(CASE):
        if name == "status":
            cols.append(F.coalesce(F.col("_status"), F.col("status")).alias("status"))
        elif name == "analyst_notes":
            cols.append(F.when(F.col("_notes").isNotNull(), F.col("_notes")).otherwise(F.col("analyst_notes"))
                        .alias("analyst_notes"))
        elif name == "updated_at":
            cols.append(F.coalesce(F.col("_updated_at"), F.col("updated_at")).alias("updated_at"))
        else:
            cols.append(F.col(name))
    return joined.select(*cols)


def accepted_updates(updates: DataFrame, cases: DataFrame) -> DataFrame:
    """Valid updates of known cases, identical repeats counted once."""
    return (validate_case_updates(updates, cases).filter(F.col("reason").isNull())
            .drop("reason").dropDuplicates())


def first_per_transaction(events: DataFrame) -> DataFrame:
    """The first event per transaction_id by (timestamp, partition, offset).

    A ``min_by`` aggregate rather than a row_number window: it combines
    map-side, so replays of one transaction never pile up in one task.
    """
    value_cols = [c for c in events.columns if c != "transaction_id"]
    order = F.struct("timestamp", "partition", "offset")
    return (events.groupBy("transaction_id")
            .agg(F.min_by(F.struct(*value_cols), order).alias("_first"))
            .select("transaction_id", "_first.*"))


def case_id_for(transaction_id: Column) -> Column:
    """A case id derived from the transaction id, so replays and retries agree."""
    h = F.md5(F.concat(F.lit("case:"), transaction_id))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def open_cases(scored: DataFrame, cases: DataFrame, now: Column | None = None) -> DataFrame:
    """New OPEN cases for flagged transactions that have no case yet.

    Flagged rows (REVIEW or BLOCK) are kept first, then the first per
    transaction, then transactions already holding a case are dropped; so a
    transaction first approved and later reviewed gets a case.
    """
    now = F.current_timestamp() if now is None else now
    flagged = first_per_transaction(scored.filter(F.col("decision").isin(FLAGGED_DECISIONS)))
    fresh = flagged.join(cases.select("transaction_id"), "transaction_id", "left_anti")
    return fresh.select(
        case_id_for(F.col("transaction_id")).alias("case_id"),
        "transaction_id",
        F.coalesce(F.col("account_id"), F.lit("UNKNOWN")).alias("account_id"),
        F.round(F.coalesce(F.col("amount").cast("double"), F.lit(0.0)), 2).try_cast("decimal(15,2)").alias("amount"),
        F.round(F.coalesce(F.col("score").cast("double"), F.lit(0.0)), 4).cast("decimal(5,4)").alias("score"),
        "decision",
        F.lit("OPEN").alias("status"),
        F.coalesce(F.col("risk_level"), F.lit("MEDIUM")).alias("risk_level"),
        F.col("rules_triggered"),
        F.lit(None).cast("string").alias("analyst_notes"),
        now.alias("created_at"),
        now.alias("updated_at"),
    )


def list_cases(cases: DataFrame, status: str | None = None, risk_level: str | None = None,
               limit: int = 20, offset: int = 0) -> DataFrame:
    """One page of cases, newest first (ties by case id), with optional equality filters."""
    if not 1 <= limit <= 100:
        raise ValueError("limit must lie between 1 and 100")
    if offset < 0:
        raise ValueError("offset must not be negative")
    df = cases
    if status:
        df = df.filter(F.col("status") == status)
    if risk_level:
        df = df.filter(F.col("risk_level") == risk_level)
    order = [F.col("created_at").desc(), F.col("case_id").asc()]
    page = df.orderBy(*order).offset(offset).limit(limit) if offset else df.orderBy(*order).limit(limit)
    return with_position(page, order)


def analyst_queue(current: DataFrame, n: int = 10) -> DataFrame:
    """The n newest currently OPEN cases."""
    return list_cases(current, status="OPEN", limit=n)


def get_cases(cases: DataFrame, ids: DataFrame) -> DataFrame:
    """Stored cases whose id is among ``ids.case_id``; misses give no row."""
    return cases.join(ids.select("case_id").distinct(), "case_id", "left_semi")


def labelled_cases(current: DataFrame) -> DataFrame:
    """Closed cases with label 1 (confirmed fraud) or 0 (false positive)."""
    return current.filter(F.col("status").isin("CLOSED_FRAUD", "CLOSED_FALSE_POSITIVE")).withColumn(
        "label", (F.col("status") == "CLOSED_FRAUD").cast("int"))
