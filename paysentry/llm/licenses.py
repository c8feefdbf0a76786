"""License scans: which licenses a text carries, by phrase and by likeness to known notices.

A notice is known by the set of its words.  A block of a text carries the notice
when it has at least ``share`` of them.  For a notice of n words the blocks are
the runs of 2n words that start at every n-th word, so n words in a row stand
whole in some block, wherever lines break.

The join of blocks and notices is exact, and hardly ever has to compare the two
sets.  All words of notices are ordered by how many documents have them, the
rarest first.  A block that has enough of a notice has one of the first few in
that order (prefix filter) and is long enough (length filter).  How many of those
it has also bounds how many words it can have in all (positional filter).  Only
blocks that pass all three are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.words import WordHasher
from paysentry.sources.tables import read_table

# Phrases that name a license outright.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# The opening or most telling sentence of common license notices.
NOTICES = [
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
    ("cc", "licensed under cc by 4 0"),
    ("cc", "this work is licensed under a creative commons attribution"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]

# Bytes between words: all of ASCII but digits and letters (texts are in lower case).
BETWEEN = np.array([b < 128 and not chr(b).isdigit() and not "a" <= chr(b) <= "z" for b in range(256)])


class Notices:
    """Phrases and notices as word numbers; 0 is any other word."""

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str]], share: float):
        self.hasher = WordHasher(BETWEEN)
        hashed = lambda text: self.hasher.word_hashes(text.encode())
        known = [hashed(text) for text in [*phrases, *(text for _, text in notices)]]
        self.words = np.unique(np.concatenate([np.empty(0, np.uint64), *known]))
        numbers = [np.searchsorted(self.words, h) + 1 for h in known]
        self.phrases = list(zip(phrases.values(), numbers))
        self.notices = [(label, len(n), np.unique(n)) for (label, _), n in zip(notices, numbers[len(phrases):])]
        self.share = share

    def read(self, text: str | None) -> tuple[int, np.ndarray, np.ndarray]:
        """Number of words in the text, and where which known words stand."""
        found = self.hasher.word_hashes((text or "").encode("utf-8", "replace").lower())
        if not len(self.words):
            return len(found), np.empty(0, np.int64), np.empty(0, np.int64)
        number = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
        at = np.flatnonzero(self.words[number] == found)
        return len(found), at, number[at] + 1

    def phrase_places(self, at: np.ndarray, word: np.ndarray) -> list[tuple[str, int]]:
        """Label and first word of every place where the words of a phrase follow each other."""
        out = []
        for label, phrase in self.phrases:
            k = len(phrase)
            first = np.flatnonzero(word[:len(word) - k + 1] == phrase[0]) if k and len(word) >= k else []
            out.extend((label, int(at[i])) for i in first if at[i + k - 1] == at[i] + k - 1 and (word[i:i + k] == phrase).all())
        return out

    def matching_blocks(self, n: int, at: np.ndarray, word: np.ndarray, order: np.ndarray) -> list[tuple[str, int, float]]:
        """Label, first word and share of every block that has enough of a notice; ``order`` has the rank of each word."""
        out, present = [], set(word.tolist())
        for label, length, notice in self.notices:
            needed = ceil(self.share * len(notice) - 1e-9)
            ranked = notice[np.argsort(order[notice])]
            prefix = ranked[:len(ranked) - needed + 1]
            if present.isdisjoint(prefix.tolist()):
                continue
            blocks = at[np.isin(word, prefix)] // length
            for start in np.unique(np.r_[blocks, np.maximum(blocks - 1, 0)]) * length:
                end = min(start + 2 * length, n)
                if end - start < needed:
                    continue
                inside = word[slice(*np.searchsorted(at, [start, end]))]
                early = np.isin(prefix, inside).sum()
                if early == 0 or early + len(ranked) - len(prefix) < needed:  # even with all later words
                    continue
                has = early + np.isin(ranked[len(prefix):], inside).sum()
                if has >= needed:
                    out.append((label, int(start), float(has / len(ranked))))
        return out


def word_order(docs: DataFrame, known: Notices) -> np.ndarray:
    """The rank of each known word by the number of documents that have it, the rarest first."""
    size = len(known.words) + 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = np.zeros(size, np.int64)
        for b in batches:
            for text in b["text"]:
                count[np.unique(known.read(text)[2])] += 1
        yield pd.DataFrame({"word": np.arange(size), "n": count})

    count = np.zeros(size, np.int64)
    for r in docs.select("text").mapInPandas(run, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        count[r["word"]] = r["n"]
    return np.argsort(np.argsort(count, kind="stable"))


def scan_licenses(docs: DataFrame, text_col: str = "text", phrases: dict[str, str] = PHRASES,
                  notices: list[tuple[str, str]] = NOTICES, share: float = 0.9) -> DataFrame:
    """``docs`` with a column ``licenses`` for each row, a struct of

    * ``n_words``: words are runs of digits, letters and characters beyond ASCII, in lower case;
    * ``phrases``: label and first word (from 0) of each place where a phrase stands word for word;
    * ``notices``: label, first word and share of each block that has at least ``share`` of a notice's words.

    A null text counts as empty, and an empty text has nothing.  A column named
    ``licenses`` is replaced; all others and repeated rows stay as they are.
    """
    known = Notices(phrases, notices, share)
    order = word_order(docs.select(F.col(text_col).alias("text")), known)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for text in b:
                n, at, word = known.read(text)
                rows.append((n, [{"label": l, "at": a} for l, a in known.phrase_places(at, word)],
                             [{"label": l, "at": a, "share": s} for l, a, s in known.matching_blocks(n, at, word, order)]))
            yield pd.DataFrame(rows, columns=["n_words", "phrases", "notices"])

    kind = "n_words long, phrases array<struct<label: string, at: long>>, notices array<struct<label: string, at: long, share: double>>"
    return docs.withColumn("licenses", F.pandas_udf(run, kind)(text_col))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses named or quoted in each document; the score is the largest share of a notice, 1 for a phrase."""
    found = scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "licenses.*")
    labels = lambda *lists: F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.col(f"{c}.label") for c in lists)))), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min("phrases.at").alias("first_word"),
        F.array_max("phrases.at").alias("last_word"), labels("phrases").alias("base_labels"), labels("phrases", "notices").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"))
