"""Toxicity: a string-kernel classifier that sees through disguised insults.

Two words are alike as far as they share subsequences of three letters, gaps
allowed.  So "idxiot", "i-d-i-o-t" and endings unseen in training still look
like the insult they hide.  A support vector machine learns in the space that
this kernel and a few hundred landmark words span (Nystrom's method).

A sentence is as toxic as its worst word, and a text as its worst sentence.  The
labels belong to whole texts, so training alternates: pick the most toxic word
of each toxic text as its witness, then fit the machine to tell the witnesses
from the words of clean texts.

A linear function of the landmarks' kernels is one weight for each subsequence.
Scoring a word is then a few dozen table look-ups, and needs no landmarks.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.labelled import held_out, training_labels
from paysentry.sources.tables import read_table

REACH = 6  # letters from the first to the last of a subsequence, at most, less one
GAP = 0.7  # weight for each letter skipped
LETTERS = 48  # classes of letters: start, end, a to z, and the others by code point
LOOKALIKE = str.maketrans("013457@$", "oieastas")
SPACED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")  # i d i o t
COST = 2.0  # of a training word on the wrong side
CACHED_WORDS = 500_000
BLOCK = 20_000  # words worked on at a time, fewer for several functions at once
TEXTS = 500  # whose words are held at a time


def letters_of(word: str) -> list[int]:
    """Letter classes of a word between a start and an end mark, white space and punctuation left out."""
    codes = [ord(c) for c in word.lower().translate(LOOKALIKE) if c.isalpha()]
    return [1, *(c - 94 if 97 <= c <= 122 else 29 + c % 19 for c in codes), 2]


def subsequences(words: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each pattern of gaps: the word's number, the subsequence and its weight."""
    coded = [letters_of(w) for w in words]
    size = np.array([len(c) for c in coded])
    # Words lie one after the other with REACH zeros between, so that no subsequence spans two of them.
    start = np.concatenate([[0], np.cumsum(size + REACH)])
    flat = np.zeros(start[-1] + REACH, dtype=np.int32)
    inside = np.arange(size.sum()) + np.repeat(start[:-1] - np.concatenate([[0], np.cumsum(size)[:-1]]), size)
    flat[inside] = np.fromiter((x for c in coded for x in c), dtype=np.int32, count=size.sum())
    # A word's squared length in kernel space; a subsequence that occurs twice counts as two.
    norm = sum(np.maximum(size - b, 0) * (b - 1) * GAP ** (2 * (b - 2)) for b in range(2, REACH + 1))
    scale = 1 / np.sqrt(np.maximum(norm, 1))
    owner = np.repeat(np.arange(len(coded)), size)
    for b in range(2, REACH + 1):
        last = flat[inside + b]
        for a in range(1, b):
            ok = last > 0
            at = inside[ok]
            yield owner[ok], (flat[at] * LETTERS + flat[at + a]) * LETTERS + last[ok], GAP ** (b - 2) * scale[owner[ok]]


def word_margins(words: list[str], weights: np.ndarray, row: np.ndarray | None = None) -> np.ndarray:
    """Sum of the weights of each word's subsequences; ``weights`` may have a column for each of several functions.

    ``row`` tells in which row of ``weights`` each subsequence is, where not all have a row of their own.
    """
    total = np.zeros((len(words), *weights.shape[1:]))
    block = max(BLOCK // int(np.prod(weights.shape[1:])), 1)
    for i in range(0, len(words), block):
        for owner, code, weight in subsequences(words[i:i + block]):
            if len(owner):
                first = np.flatnonzero(np.diff(owner, prepend=-1))
                value = weights[code if row is None else row[code]]
                value *= weight.astype(np.float32).reshape(-1, *[1] * (value.ndim - 1))
                total[i + owner[first]] += np.add.reduceat(value, first)
    return total


def fit_svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray, steps: int = 12) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps; the last column of x is 1."""
    w = np.zeros(x.shape[1])
    ridge = np.diag(np.r_[np.ones(x.shape[1] - 1), 1e-6])
    before = None
    for _ in range(steps):
        inside = y * (x @ w) < 1
        if before is not None and (inside == before).all():
            break
        a, c = x[inside], cost[inside, None]
        w, before = np.linalg.solve(ridge + (a * c).T @ a, (a * c).T @ y[inside]), inside
    return w


def word_counts(texts: Iterable[set[str]]) -> pd.Series:
    """In how many texts each word occurs, the most frequent first; ties by word, so that reruns agree."""
    counts = pd.Series(Counter(w for t in texts for w in t), dtype=float)
    return counts.sort_index().sort_values(ascending=False, kind="stable")


def fit(texts: list[set[str]], labels: np.ndarray, landmarks: int = 200, words: int = 4000, rounds: int = 2, seed: int = 7) -> dict:
    """Train on the word sets of labelled texts; returns the weights and the calibration.

    ``words`` bounds the clean words that are learned from.  Without texts of
    both labels nothing tells toxic words from others, so every text gets the
    same score, under one half.
    """
    labels = np.asarray(labels, dtype=float)
    toxic = [t for t, y in zip(texts, labels) if y > 0 and t]
    model = {"weights": np.zeros(LETTERS ** 3, np.float32), "bias": 0.0, "slope": 0.0,
             "offset": float(np.log(0.5 / ((labels == 0).sum() + 1)))}
    clean = word_counts(t for t, y in zip(texts, labels) if y == 0)
    if not toxic or not len(clean):
        return model
    rng = np.random.default_rng(seed)
    seen = word_counts(toxic)
    odds = np.log((seen + 0.5) / len(toxic)) - np.log((clean.reindex(seen.index, fill_value=0) + 0.5) / (len(labels) - len(toxic)))
    telling = (odds * np.sqrt(seen)).sort_values(ascending=False, kind="stable")
    witness = [max(sorted(t), key=telling.get) for t in toxic]
    clean_words = sorted(clean.index)
    negative = [*clean.index[:words // 2], *rng.choice(clean_words, min(len(clean_words), words // 2), replace=False)]
    marks = list(dict.fromkeys([*telling.index[:landmarks // 2], *rng.permutation(negative)[:landmarks // 2]]))
    # Few subsequences occur in landmarks; all others share the first row, which is 0.
    used = np.unique(np.concatenate([code for _, code, _ in subsequences(marks)]))
    row = np.zeros(LETTERS ** 3, np.int32)
    row[used] = np.arange(1, len(used) + 1)
    basis = np.zeros((len(used) + 1, len(marks)), np.float32)
    for owner, code, weight in subsequences(marks):
        np.add.at(basis, (row[code], owner), weight)
    values, vectors = np.linalg.eigh(word_margins(marks, basis, row))
    good = values > 1e-6 * values.max()
    span = vectors[:, good] / np.sqrt(values[good])
    features = lambda ws: np.c_[word_margins(ws, basis, row) @ span, np.ones(len(ws))]
    no = features(negative)
    for _ in range(rounds):
        yes = features(witness)
        y = np.r_[np.ones(len(yes)), -np.ones(len(no))]
        w = fit_svm(np.r_[yes, no], y, np.where(y > 0, COST * len(no) / len(yes), COST))
        model["weights"], model["bias"] = (basis @ (span @ w[:-1])).astype(np.float32)[row], float(w[-1])
        known = dict(zip(vocabulary := sorted(set().union(*toxic)), word_margins(vocabulary, model["weights"])))
        witness = [max(sorted(t), key=known.get) for t in toxic]
        # The clean words that come closest are the ones to learn from next.
        margins = word_margins(clean_words, model["weights"])
        no = features([*negative, *(clean_words[i] for i in np.argsort(-margins, kind="stable")[:words // 4])])
    del basis, features, no, yes
    known |= dict(zip(clean_words, margins))
    x = np.c_[[max((known.get(w, -9.0) for w in t), default=-9.0) for t in texts], np.ones(len(texts))]
    x[:, 0] = np.clip(x[:, 0] + model["bias"], -3, 3)
    slope = np.zeros(2)
    for _ in range(25):  # logistic regression of the label on the margin
        p = 1 / (1 + np.exp(-x @ slope))
        slope += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2), x.T @ (labels - p) - 0.05 * slope)
    return model | {"slope": float(slope[0]), "offset": float(slope[1])}


def words_of(text: str | None) -> set[str]:
    """Distinct words of a text, and spaced-out letters as one word."""
    text = text or ""
    return {*text.split(), *(m.replace(" ", "") for m in SPACED.findall(text))}


def worst_margins(texts: pd.Series, weights: np.ndarray, known: dict[str, float]) -> np.ndarray:
    """Margin of each text's most toxic word; ``known`` keeps the margins of words seen before.

    Word sets take many times the memory of their texts, so only those of a few texts are held at once.
    """
    worst = np.empty(len(texts))
    for i in range(0, len(texts), TEXTS):
        words = [words_of(t) for t in texts.iloc[i:i + TEXTS]]
        new = list(set().union(*words) - known.keys())
        known.update(zip(new, word_margins(new, weights).tolist()))
        worst[i:i + TEXTS] = [max(map(known.__getitem__, w), default=-9.0) for w in words]
        if len(known) > CACHED_WORDS:
            known.clear()
    return worst


def score_texts(docs: DataFrame, model: dict, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a score between 0 and 1 for each row, in ``score_col``; null and empty texts have no insults.

    A column of that name is replaced; all others and repeated rows stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m, known = shared.value, {}
        for batch in batches:
            worst = worst_margins(batch, m["weights"], known)
            yield pd.Series(1 / (1 + np.exp(-(m["slope"] * np.clip(worst + m["bias"], -3, 3) + m["offset"]))))

    return docs.withColumn(score_col, F.pandas_udf(score, "double")(text_col))


def train(docs: DataFrame, labels: DataFrame, sample: int = 3000) -> dict:
    """Learn from up to ``sample`` labelled documents, those whose ids hash lowest.

    One task fits the machine to their words, so that only the finished model reaches the driver.
    """
    chosen = training_labels(labels, "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def distinct_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "words": [" ".join(sorted(words_of(t))) for t in b["text"]], "label": b["label"]})

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if found := list(batches):
            rows = pd.concat(found).sort_values(["doc_id", "words"])
            model = fit([set(map(sys.intern, w.split())) for w in rows["words"]], rows["label"].to_numpy())
            yield pd.DataFrame([model | {"weights": model["weights"].tobytes()}])

    words = docs.select("doc_id", "text").join(chosen, "doc_id").mapInPandas(distinct_words, "doc_id long, words string, label double")
    model = words.repartition(1).mapInPandas(fitted, "weights binary, bias double, slope double, offset double").first()
    return model.asDict() | {"weights": np.frombuffer(model["weights"], np.float32)} if model else fit([], np.empty(0))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_texts(docs, train(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
