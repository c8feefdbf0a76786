"""WARC records in a content-addressed archive.

The archive is two tables in one folder.  ``payloads`` has the bytes of each
distinct payload once, under their SHA-256.  ``records`` has each record's exact
WARC header and the SHA-256 of its payload.  The first record of a payload, by
id, is a ``response``; the others are ``revisit`` records that refer to it.  A
join of the two tables gives the original records back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.spread import spread_lookup
from paysentry.session import run_dir
from paysentry.sources.tables import read_table

BASE32, HEX32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789ABCDEFGHIJKLMNOPQRSTUV"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: five hex digits make four letters."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), HEX32, BASE32)


def record_uri(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:x-page:"), F.coalesce(record_id.cast("string"), F.lit("")), F.lit(">"))


def warc_header(is_revisit: Column, date: str) -> Column:
    """The header of a record, from page_id, url, refers_to, payload_digest and payload_bytes."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    uri = F.regexp_replace("url", r"\s", "%20")  # a line break would end the header line
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_uri(F.col("page_id"))), line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", uri), F.lit("")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(is_revisit, F.concat(line("WARC-Refers-To", record_uri(F.col("refers_to"))), line("WARC-Profile", F.lit(SAME_PAYLOAD))))
        .otherwise(""), F.lit("Content-Type: text/html\r\n"),
        line("Content-Length", F.when(is_revisit, "0").otherwise(F.col("payload_bytes").cast("string"))), F.lit("\r\n"))


def write_archive(pages: DataFrame, path: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) into a new folder ``path``.

    A null html is an empty payload.  Payloads under ``min_bytes`` are always
    responses.  Of rows that repeat a page_id with its payload, all are
    responses.  A null page_id counts only if a payload has no other.
    ``date`` is written into the headers.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha256", F.sha2("payload", 256))
    hashed.groupBy("sha256").agg(F.min("page_id").alias("first_id"), F.any_value("payload").alias("payload")).withColumn(
        "payload_digest", base32_sha1(F.col("payload"))).write.parquet(f"{path}/payloads")
    facts = pages.sparkSession.read.parquet(f"{path}/payloads").select(
        "sha256", "first_id", "payload_digest", F.octet_length("payload").cast("long").alias("payload_bytes"))
    is_revisit = ~F.col("page_id").eqNullSafe(F.col("first_id")) & (F.col("payload_bytes") >= min_bytes)
    spread_lookup(hashed.drop("payload"), facts, ["sha256"], "page_id").withColumn("refers_to", F.col("first_id")).select(
        "page_id", "sha256", warc_header(is_revisit, date).alias("header")).write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records of an archive, put together again from header and payload.

    ``record`` has the bytes of the original record as a WARC file has them; a
    revisit has no block of its own there, and ``payload`` is that of the
    record it refers to.  Length and digest are those of the bytes read.
    ``verified`` tells whether these still have the digests they are filed
    under and announced with.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select("sha256", "payload")
    field = lambda name, pattern: F.regexp_extract("header", f"\r\n{name}: {pattern}\r\n", 1)
    records = spark.read.parquet(f"{path}/records").select(
        "*", field("WARC-Type", "(.*?)").alias("record_type"), field("WARC-Refers-To", "<urn:x-page:(.*?)>").alias("_refers"),
        field("WARC-Payload-Digest", "sha1:(.*?)").alias("_announced"))
    # Records are short beside payloads.  Where one payload has very many, adaptive execution splits them and repeats the payload.
    return records.join(payloads.hint("merge"), "sha256").withColumn(
        "record", warc_record(F.col("header"), F.col("payload"), F.col("record_type"))).withColumn(
        "payload_digest", base32_sha1(F.col("payload"))).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest", "record_type",
        F.expr("try_cast(_refers as bigint)").alias("refers_to"), "header", "payload", "record",
        ((F.sha2("payload", 256) == F.col("sha256")) & (F.col("_announced") == F.col("payload_digest"))).alias("verified"))


def warc_record(header: Column, payload: Column, record_type: Column) -> Column:
    """The bytes of one record as a WARC file has them."""
    block = F.when(record_type == "revisit", F.lit(b"")).otherwise(payload)
    return F.concat(header.cast("binary"), block, F.lit(b"\r\n\r\n"))


def page_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive all pages, then put every record together again and read its facts from it."""
    path = out_dir or run_dir(spark, "archive")
    write_archive(read_table(spark, tables_dir, "pages"), path)
    return read_archive(spark, path).withColumn("record_bytes", F.octet_length("record").cast("long")).drop("header", "payload", "record")
