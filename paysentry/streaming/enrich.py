"""Continuous enrichment of the raw transaction topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.schemas import MESSAGE
from paysentry.sources.messages import decode_for_enrichment
from paysentry.sources.sinks import write_messages
from paysentry.streaming.runtime import epoch_path, file_stream, last_field_counts, run, write_epoch


def enrich_stream(messages: DataFrame, out_dir: str, processing_time: str | None = None):
    """Enrich a stream of raw messages; bad messages are counted and skipped.

    Per micro-batch: enriched rows to ``out_dir/enriched``, their JSON to
    ``out_dir/enriched_topic``, and (counter, value) rows to
    ``out_dir/counters``.  No shuffle: decoding and enrichment are
    projections, the lookups are expressions.
    """
    decoded = decode_for_enrichment(messages)

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        good = batch.filter("enrichable").select(
            "partition", "offset", "account_id", "merchant_risk_level", "country_risk_level", "account_age_days",
            "kyc_level", "is_pep", "enriched_at", "value_out")
        write_epoch(good, f"{out_dir}/enriched", epoch)
        write_messages(good.select(F.col("value_out").alias("value")), epoch_path(f"{out_dir}/enriched_topic", epoch))
        counts = batch.agg(F.count_if("enrichable").alias("enriched"),
                           F.count_if(F.col("is_json") & ~F.col("enrichable")).alias("enrichment_errors"))
        write_epoch(counts, f"{out_dir}/counters", epoch)
        batch.unpersist()

    return run(decoded, handle, f"{out_dir}/_checkpoint", processing_time=processing_time, name=None)


def enrich_transaction_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the enrichment stream over the topic's files and return everything it enriched."""
    from paysentry.plans.common import output_dir
    out = output_dir(spark, "enrich_transaction_stream", out_dir)
    last_field_counts(spark)
    source = file_stream(spark, tables_dir, MESSAGE, "payment_messages", max_files_per_trigger)
    enrich_stream(source, out)
    return spark.read.parquet(f"{out}/enriched").drop("epoch")
