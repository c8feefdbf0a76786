"""SentencePiece encoding and decoding with a byte-pair model.

Each task encodes a word once, from left to right: for each position it looks up
the substrings that end there in the piece table, and keeps the one that ends the
encoding of the word up to there.

Byte-pair models merge by rank, so the path with the best sum of scores isn't
their encoding.  The right path is the one whose neighbouring pieces all stay
apart when the two are encoded together; there is exactly one.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.sources.tables import read_table

SPACE = "▁"
UNITS = re.compile(r" *[^ \n]+|\n| +")  # no piece reaches over these
CACHED = 400_000  # units kept in memory
CHUNK = 500  # documents split into units at a time


class PieceTable:
    """Pieces with their ids and scores.  Ids of single bytes stand in for letters without a piece."""

    def __init__(self, pieces: list[tuple[str, float]], byte_ids: list[int]):
        self.pieces, self.byte_ids = pieces, byte_ids

    @classmethod
    def from_model(cls, path: str) -> PieceTable:
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in ids]
        return cls([("" if s else model.id_to_piece(i), model.get_score(i)) for i, s in zip(ids, special)],
                   [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces, "byte_ids": self.byte_ids}

    @cached_property
    def ids(self) -> dict[str, int]:
        return {p: i for i, (p, _) in enumerate(self.pieces) if p}

    @cached_property
    def tails(self) -> dict[str, bool]:
        """Every end of a piece, and whether it is a piece that encodes as itself."""
        out = {p[n:]: False for p in self.ids for n in range(1, len(p))}
        return out | {p: self.merged(p) == [p] for p in self.ids}

    @cached_property
    def apart(self) -> dict[str, dict[str, bool]]:
        """For pairs of pieces seen so far, whether they stay apart when encoded together."""
        return defaultdict(dict)

    @cached_property
    def known(self) -> dict[str, bytes]:
        """Units encoded so far, kept from task to task."""
        return {}

    @cached_property
    def as_bytes(self) -> list[bytes]:
        out = [p.replace(SPACE, " ").encode() for p, _ in self.pieces]
        for b, i in enumerate(self.byte_ids):
            out[i] = bytes([b])
        return out

    def merged(self, text: str) -> list[str]:
        """A short text after all merges, the best pair first."""
        parts = list(text)
        while True:
            best = max(((self.pieces[i][1], -at) for at, (a, b) in enumerate(zip(parts, parts[1:]))
                        if (i := self.ids.get(a + b)) is not None), default=None)
            if best is None:
                return parts
            parts[-best[1]:2 - best[1]] = [parts[-best[1]] + parts[1 - best[1]]]

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Distinct units of text with their ids, in order; a word starts from what it shares with the one before."""
        tails, apart, ids, before = self.tails, self.apart, self.ids, ""
        ends = [""]  # the piece that ends the encoding up to each position
        for unit in sorted(words):
            word = unit.replace(" ", SPACE)
            same = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                same += 1
            del ends[same + 1:]
            for end in range(same + 1, len(word) + 1):
                for start in range(end - 1, -1, -1):
                    piece = word[start:end]
                    kind = tails.get(piece)
                    if kind or start == end - 1:
                        left = ends[start]
                        fits = apart[left].get(piece)
                        if fits is None:
                            fits = apart[left][piece] = not left or self.merged(left + piece) == [left, piece]
                        if fits:
                            ends.append(piece)
                            break
                    elif kind is None:
                        raise ValueError(f"no path through {word[:end]!r}")
            before, path, end = word, [], len(word)
            while end:
                path.append(ends[end])
                end -= len(ends[end])
            yield unit, [i for p in reversed(path) for i in ([ids[p]] if p in ids else [self.byte_ids[b] for b in p.encode("utf-8", "replace")])]

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.as_bytes.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def in_chunks(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return (b.iloc[i:i + CHUNK] for b in batches for i in range(0, len(b), CHUNK))


def with_ids(chunks: Iterable[pd.DataFrame], table: PieceTable, text_col: str) -> Iterator[pd.DataFrame]:
    for b in chunks:
        units = [UNITS.findall(" " + text.replace(SPACE, " ")) if text else [] for text in b[text_col]]
        if len(table.known) > CACHED:
            table.known.clear()
            table.apart.clear()
        for unit, ids in table.encode_words(set().union(*units).difference(table.known)):
            table.known[unit] = np.array(ids, np.int32).tobytes()
        yield b.assign(ids=[np.frombuffer(b"".join(map(table.known.__getitem__, u)), np.int32) for u in units])


def with_decoded(chunks: Iterable[pd.DataFrame], table: PieceTable) -> Iterator[pd.DataFrame]:
    for b in chunks:
        yield b.assign(decoded=["" if i is None else table.decode(i.tolist()) for i in b["ids"]])


def encode(docs: DataFrame, table: PieceTable, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the token ids of the text; none for null and empty texts."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from with_ids(in_chunks(batches), shared.value, text_col)
    return docs.mapInPandas(run, docs.select("*", F.array(F.lit(0)).alias("ids")).schema)


def decode(docs: DataFrame, table: PieceTable) -> DataFrame:
    """``docs`` with ``decoded``, the text of its ``ids``; empty for null."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from with_decoded(in_chunks(batches), shared.value)
    return docs.mapInPandas(run, docs.select("*", F.lit("").alias("decoded")).schema)


def tokenised(docs: DataFrame, table: PieceTable) -> DataFrame:
    """doc_id, ``ids``, their number, and whether they decode to the text again.

    Texts are encoded and decoded in one pass, so that a task needs one Python
    worker with one piece table, and texts don't travel back from it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in with_decoded(with_ids(in_chunks(batches), shared.value, "text"), shared.value):
            yield b[["doc_id", "ids"]].assign(restored=b["decoded"] == b["text"].fillna(""))
    # Document ids travel through Python as text, so that none is rounded.
    both = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(run, "doc_id string, ids array<int>, restored boolean")
    return both.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "ids", F.size("ids").alias("n_tokens"), "restored")


def default_table(model: str | None = None) -> PieceTable:
    """The table of a model file; by default the 32,000 pieces in the folder that TOKENIZER_DIR names."""
    return PieceTable.from_model(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return tokenised(read_table(spark, tables_dir, "documents"), default_table())
