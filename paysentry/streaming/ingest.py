"""Ingesting the raw transaction and scored topics into typed tables and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.schemas import MESSAGE, SCORED, column_names
from paysentry.sources.messages import decode_transactions
from paysentry.sources.scored_messages import decode_scored
from paysentry.streaming.runtime import file_stream, last_field_counts, run, write_epoch

DECODED_COLUMNS = ["partition", "offset", "accepted", "reason", "transaction_id", "account_id", "amount",
                   "currency", "merchant_id", "merchant_mcc", "channel", "country_origin", "country_destination",
                   "device_id", "device_age_days", "new_merchant_flag", "latitude", "longitude", "timestamp"]


def ingest_stream(decoded: DataFrame, out_dir: str, table: str = "transactions", processing_time: str | None = None):
    """Store a stream of decoded messages; accepted rows to ``table``, rejects to ``quarantine``.

    Decoding is a projection (no shuffle); rejected messages keep their raw
    value next to the reason.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        write_epoch(batch.filter("accepted").drop("value"), f"{out_dir}/{table}", epoch)
        write_epoch(batch.filter(~F.col("accepted")).select("partition", "offset", "reason", "value"),
                    f"{out_dir}/quarantine", epoch)
        batch.unpersist()

    return run(decoded, handle, f"{out_dir}/_checkpoint", processing_time=processing_time)


def _outcomes(spark: SparkSession, out: str, table: str, columns: list[str]) -> DataFrame:
    """Every stored message with its outcome."""
    accepted = spark.read.parquet(f"{out}/{table}").select(*columns)
    rejected = spark.read.parquet(f"{out}/quarantine").select(
        "partition", "offset", F.lit(False).alias("accepted"), "reason",
        *[F.lit(None).cast(accepted.schema[c].dataType).alias(c) for c in columns[4:]])
    return accepted.unionByName(rejected)


def ingest_payment_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingestion stream over the topic's files; every message with its outcome."""
    from paysentry.plans.common import output_dir
    out = output_dir(spark, "ingest_payment_messages", out_dir)
    last_field_counts(spark)
    source = file_stream(spark, tables_dir, MESSAGE, "payment_messages", max_files_per_trigger)
    ingest_stream(decode_transactions(source, keep_value=True), out)
    return _outcomes(spark, out, "transactions", DECODED_COLUMNS)


def ingest_scored_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the scored topic back into typed scored events; every message with its outcome."""
    from paysentry.plans.common import output_dir
    out = output_dir(spark, "ingest_scored_messages", out_dir)
    last_field_counts(spark)
    source = file_stream(spark, tables_dir, MESSAGE, "scored_messages", max_files_per_trigger)
    ingest_stream(decode_scored(source), out, "scored_events")
    return _outcomes(spark, out, "scored_events", ["partition", "offset", "accepted", "reason", *column_names(SCORED)])
