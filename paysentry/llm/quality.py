"""Document quality from text statistics.

A dozen statistics of each text, such as its shares of distinct words and of
symbols, pass through random Fourier features, whose inner products approximate
a Gaussian kernel.  A ridge regression on them needs only sums over the labelled
documents, which every partition adds up on its own.  An isotonic step then turns
its scores into the observed share of good documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.labelled import held_out, training_labels
from paysentry.llm.spread import stored
from paysentry.sources.tables import read_table

STATISTICS = ["length", "words", "word_length", "distinct", "commonest", "repeated", "upper", "digits", "marks", "symbols",
              "lines", "distinct_lines"]
UPPER, DIGIT = (np.isin(np.arange(256), [*map(ord, s)]) for s in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"))
MARK, SYMBOL = (np.isin(np.arange(256), [*map(ord, s)]) for s in (".,;:!?'\"()-", "#$%&*+/<=>@[\\]^_`{|}~"))
FEATURES, WIDTH, RIDGE, BINS = 128, 3.0, 1e-3, 1000


def statistics(text: str | None) -> list[float]:
    """The statistics of a text; null counts as empty, and all of them are 0 for texts without words."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(STATISTICS)
    raw = text.encode("utf-8", "replace")
    size, count = len(raw), np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lines, found = text.split("\n"), Counter(words)
    return [np.log(size), np.log(len(words)), size / len(words), len(found) / len(words) ** 0.8, max(found.values()) / len(words),
            sum(map(str.__eq__, words, words[1:])) / len(words), count[UPPER].sum() / size, count[DIGIT].sum() / size,
            count[MARK].sum() / size, count[SYMBOL].sum() / size, np.log(size / len(lines)), len(set(lines)) / len(lines)]


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, x) with the statistics of each text."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([statistics(t) for t in texts], dtype=object)
    return docs.select("doc_id", F.pandas_udf(run, "array<double>")("text").alias("x"))


def fourier(x: np.ndarray, model: dict) -> np.ndarray:
    """Random Fourier features of standardised statistics, and a constant."""
    rng = np.random.default_rng(11)
    turn = rng.normal(size=(len(STATISTICS), FEATURES)) / WIDTH
    z = np.cos(np.clip((x - model["mean"]) / model["spread"], -6, 6) @ turn + rng.uniform(0, 2 * np.pi, FEATURES))
    return np.c_[z * np.sqrt(2 / FEATURES), np.ones(len(x))]


def isotonic(y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The rising values nearest to ``y``: neighbours out of order are pooled."""
    pools: list[list[float]] = []
    for value, w in zip(y, weight):
        pools.append([value, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            b, a = pools.pop(), pools.pop()
            pools.append([(a[0] * a[1] + b[0] * b[1]) / (a[1] + b[1]), a[1] + b[1], a[2] + b[2]])
    return np.concatenate([np.full(int(n), v) for v, _, n in pools])


def train(known: DataFrame) -> dict:
    """Learn from all rows of ``known`` (x, label); without rows every text scores one half."""
    parts = [f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(len(STATISTICS))]
    first = known.agg(F.count("*"), *parts).first()
    model = {"mean": np.zeros(len(STATISTICS)), "spread": np.ones(len(STATISTICS)), "weights": np.zeros(FEATURES + 1),
             "at": np.array([0.0]), "share": np.array([0.5])}
    if not first[0]:
        return model
    model["mean"] = np.array(first[1:len(STATISTICS) + 1])
    model["spread"] = np.maximum(np.array(first[len(STATISTICS) + 1:]), 1e-6)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for b in batches:
            z = fourier(np.stack(b["x"]), model)
            total += z.T @ np.c_[z, b["label"]]
        yield pd.DataFrame({"row": range(FEATURES + 1), "sums": list(total)})

    added = known.mapInPandas(sums, "row int, sums array<double>").groupBy("row").agg(
        *[F.sum(F.col("sums")[i]) for i in range(FEATURES + 2)]).toPandas().sort_values("row").to_numpy()[:, 1:]
    model["weights"] = np.linalg.solve(added[:, :-1] + RIDGE * first[0] * np.eye(FEATURES + 1) / FEATURES, added[:, -1])
    raw = known.mapInPandas(lambda bs: (pd.DataFrame({"score": fourier(np.stack(b["x"]), model) @ model["weights"], "label": b["label"]})
                                        for b in bs), "score double, label double")
    bins = raw.groupBy(F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), "score")) * BINS).alias("bin")).agg(
        F.avg("label").alias("share"), F.count("*").alias("n")).toPandas().sort_values("bin")
    return model | {"at": bins["bin"].to_numpy() / BINS, "share": isotonic(bins["share"].to_numpy(), bins["n"].to_numpy(float))}


def score(stats: DataFrame, model: dict) -> DataFrame:
    """(doc_id, score) for each row of ``stats`` (doc_id, x)."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for x in batches:
            raw = fourier(np.stack(x), model) @ model["weights"] if len(x) else []
            yield pd.Series(np.interp(raw, model["at"], model["share"]))
    return stats.select("doc_id", F.pandas_udf(run, "double")("x").alias("score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that aren't held out."""
    stats = stored(document_statistics(read_table(spark, tables_dir, "documents")), "quality")
    known = stats.join(training_labels(read_table(spark, tables_dir, "labels"), "quality"), "doc_id").select("x", "label")
    return score(stats, train(known)).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
