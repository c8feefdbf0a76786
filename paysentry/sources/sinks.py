"""Sinks: idempotent appends to the decision and case tables, JSON messages.

An append is a run of its own: new rows go to a folder beside the stored table,
which is never copied.  Spark writes the folder's ``_SUCCESS`` file last, and
readers take only runs that have one.  So a run that was stopped halfway leaves
nothing that counts, and is simply repeated.  What is new is found with an anti
join against the table and all earlier runs; this is safe with a single writer
for each table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.operators.cases import first_per_transaction
from paysentry.schemas import DECISION, column_names

# ISO-8601 with microseconds and a numeric offset, for JSON timestamps.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
JSON_OPTIONS = {"timestampFormat": JSON_TIMESTAMP_FORMAT, "ignoreNullFields": "false"}


# Precision and scale of the stored numbers.
STORED_NUMBERS = {"amount": (15, 2), "score": (5, 4), "processing_time_ms": (8, 3)}
REQUIRED = ["account_id", "amount"]


def stored_number(name: str) -> Column:
    """A number as the decision table holds it, rounded half up; null when it can't."""
    precision, scale = STORED_NUMBERS[name]
    return F.round(F.col(name).cast("double"), scale).try_cast(f"decimal({precision},{scale})")


def write_problems() -> Column:
    """What keeps a scored record from being stored: an array of (field, problem), empty for good records."""
    problem = lambda name, text, wrong: F.when(wrong, F.struct(F.lit(name).alias("field"), F.lit(text).alias("problem")))
    return F.array_compact(F.array(
        *(problem(n, "MISSING", F.col(n).isNull()) for n in REQUIRED),
        *(problem(n, "OUT_OF_RANGE", F.col(n).isNotNull() & stored_number(n).isNull()) for n in STORED_NUMBERS)))


def unstorable(scored: DataFrame) -> DataFrame:
    """Scored records that the decision table can't hold, each whole and with its ``problems``."""
    return scored.withColumn("problems", write_problems()).filter(F.size("problems") > 0)


def decision_rows(scored: DataFrame, created_at: Column | None = None) -> DataFrame:
    """Scored records in the stored decision layout (decimals rounded half up)."""
    created_at = F.current_timestamp() if created_at is None else created_at
    cols = {
        **{name: stored_number(name) for name in STORED_NUMBERS},
        "shap_values": F.create_map().cast("map<string,double>"),
        "created_at": created_at,
    }
    out = []
    for name in column_names(DECISION):
        out.append(cols[name].alias(name) if name in cols else F.col(name))
    return scored.select(*out)


def decisions_to_append(scored: DataFrame, decisions: DataFrame, created_at: Column | None = None) -> DataFrame:
    """Rows to append: first record per transaction that the table does not hold.

    Records that the table can't hold are left out; :func:`unstorable` lists them.
    """
    first = first_per_transaction(scored.filter(F.size(write_problems()) == 0))
    new = first.join(decisions.select("transaction_id"), "transaction_id", "left_anti")
    return decision_rows(new, created_at)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def with_appended(stored: DataFrame, folder: str) -> DataFrame:
    """A stored table together with the finished runs of appends in ``folder``."""
    spark = stored.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/run=*/_SUCCESS")
    done = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    runs = [str(f.getPath().getParent()) for f in done]
    return stored.unionByName(spark.read.schema(stored.schema).parquet(*runs)) if runs else stored


def append_run(rows: DataFrame, folder: str) -> DataFrame:
    """Append ``rows`` as a new run in ``folder``; returns what was written."""
    path = f"{folder}/run={uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def to_json_value(df: DataFrame, exclude: list[str]) -> Column:
    """One JSON object of the row's columns (except ``exclude``), nulls kept."""
    fields = [c for c in df.columns if c not in exclude]
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def encode_messages(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """(key columns, value) with value the JSON object of the other columns."""
    return df.select(*key_cols, to_json_value(df, key_cols).alias("value"))


def write_messages(messages: DataFrame, target: str, kafka_options: dict[str, str] | None = None) -> None:
    """Publish JSON messages to a Kafka topic when options are given, else to a folder.

    The Kafka path needs the Kafka connector on the classpath and is not
    exercised by the tests; the folder path writes one message to a line.
    Writing to a folder again replaces its messages, so a replayed
    micro-batch publishes nothing twice.
    """
    if kafka_options:
        messages.select(F.col("value")).write.format("kafka").options(**kafka_options).option(
            "topic", target).save()
    else:
        messages.select("value").write.mode("overwrite").text(target)
