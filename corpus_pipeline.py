"""Cleaning a corpus for training: five stages, each over all that the one before kept.

    from corpus_pipeline import run
    tokens = run(spark, "/data/tables")  # reads documents.parquet and labels.parquet there
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm import exact_dedup, mixing, ngram_join, pieces, toxicity
from paysentry.llm.spread import stored
from paysentry.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score under one half."""
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score_texts(docs, model, score_col="_toxicity").filter("_toxicity < 0.5").drop("_toxicity")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return ngram_join.drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: not at all, once or twice."""
    return mixing.take_mix(docs)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return pieces.tokenised(docs, pieces.default_table())


STAGES = [("toxicity", drop_toxic), ("exact dedup", drop_exact_copies), ("near copies", drop_near_copies),
          ("source mix", mix), ("tokens", tokenise)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn, each written as Parquet and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus_pipeline")
    return docs
