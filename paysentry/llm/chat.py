r"""Conversations as training text, with an exact way back.

    system     <<SYS>> text <</SYS>>
    user       [INST] text [/INST]
    assistant  <s> text </s>
    others     [ROLE name] text [/ROLE]

A deterministic parser reads the turns back from the text.  Each turn is parsed
as soon as it is written: where the result differs from the source, as it does
when a text holds one of the control strings, the text is escaped and tried
again.  Escaping puts a backslash into every control string, ``[/INST]`` becoming
``[\/INST]``, and one more into those that have some.

Formatted text comes in segments of whole turns.  Most conversations are one
segment; a very long one has several, so that no task ever holds all of it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
CONTROL = re.compile(r"(<<|<|\[)(\\*)(/?(?:SYS>>|s>|INST\]|ROLE(?: [^\]]*)?\]))")
OPEN = re.compile(r"<<SYS>> |\[INST\] |<s> |\[ROLE ([^\]]*)\] ")
SEGMENT_CHARS = 1_000_000


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def _role_name(role: str | None) -> str:
    return "?" if role is None else "=" + role.replace("%", "%25").replace("]", "%5D").replace("[", "%5B")


def render_turn(role: str | None, text: str) -> str:
    """A turn from which the parser gets back the same role and text."""
    begin, end = MARKS.get(role) or (f"[ROLE {_role_name(role)}]", "[/ROLE]")
    body = text
    while True:
        written = f"{begin} {body} {end}\n"
        try:
            if [(r, t) for r, t, _, _ in parse(written)] == [(role, text)]:
                return written
        except ValueError:
            pass
        if body != text:
            raise ValueError("an escaped turn doesn't parse back")
        body = escape(text)


def parse(written: str) -> Iterator[tuple[str | None, str, int, int]]:
    """The turns of a formatted text: role, text, and where its text begins and ends."""
    at = 0
    while at < len(written):
        begin = OPEN.match(written, at)
        if not begin:
            raise ValueError(f"no turn begins at {at}")
        if begin[1] is None:
            role = next(r for r, (mark, _) in MARKS.items() if begin[0] == f"{mark} ")
            end = MARKS[role][1]
        else:
            name, end = begin[1], "[/ROLE]"
            role = None if name == "?" else name[1:].replace("%5B", "[").replace("%5D", "]").replace("%25", "%")
        stop = written.find(end, begin.end())
        if stop <= begin.end() - 1 or written[stop - 1] != " " or written[stop + len(end):stop + len(end) + 1] != "\n":
            raise ValueError(f"the turn at {at} doesn't end well")
        yield role, unescape(written[begin.end():stop - 1]), begin.end(), stop - 1
        at = stop + len(end) + 1


def _in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Rows by conversation.  Ids travel through Python as text, so that none is rounded."""
    return rows.withColumn("conv_id", F.col("conv_id").cast("string")).repartition("conv_id").sortWithinPartitions("conv_id", *order)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Segments of formatted text with their loss mask, for rows (conv_id, turn, role, text).

    Returns conv_id, segment, text and ``loss``, the start and end of each
    stretch of assistant text.  Turns stand by number; equal numbers by role
    and text; null comes first.  A null text is empty, a null role is a role of its own,
    and rows without a conv_id make one conversation.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, segment, parts, loss, size, done = None, 0, [], [], 0, []
        for b in batches:
            for conv, role, text in zip(b["conv_id"], b["role"], b["text"]):
                if parts and (conv != now or size > SEGMENT_CHARS):
                    done.append((now, segment, "".join(parts), loss))
                    segment, parts, loss, size = segment + 1, [], [], 0
                if conv != now:
                    now, segment = conv, 0
                written = render_turn(role, text or "")
                if role == "assistant":
                    loss.append([size + 4, size + len(written) - 6])
                parts.append(written)
                size += len(written)
            yield pd.DataFrame(done, columns=["conv_id", "segment", "text", "loss"])
            done = []
        if parts:
            yield pd.DataFrame([(now, segment, "".join(parts), loss)], columns=["conv_id", "segment", "text", "loss"])
    return _in_order(turns.select("conv_id", "turn", "role", "text"), "turn", "role", "text").mapInPandas(
        run, "conv_id string, segment long, text string, loss array<array<long>>").withColumn(
        "conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def conversation_digests(segments: DataFrame) -> DataFrame:
    """What each formatted conversation says, read back from its segments.

    ``turns_sha256`` covers role, line break, text and line break of each turn,
    and ``loss_sha256`` the unescaped text under the loss mask.  The digests are
    carried from row to row, so memory doesn't depend on a conversation's length.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state, done = None, None, []
        result = lambda: (now, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])
        for b in batches:
            for conv, text, loss in zip(b["conv_id"], b["text"], b["loss"]):
                if state is None or conv != now:
                    if state:
                        done.append(result())
                    now, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said, _, _ in parse(text):
                    state[0] += 1
                    state[1].update(f"{role or ''}\n{said}\n".encode("utf-8", "replace"))
                for begin, end in loss:
                    said = unescape(text[begin:end])
                    state[2] += len(said)
                    state[3].update(said.encode("utf-8", "replace"))
                state[4] += len(text)
            yield pd.DataFrame(done, columns=columns)
            done = []
        if state:
            yield pd.DataFrame([result()], columns=columns)
    return _in_order(segments, "segment").mapInPandas(
        run, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long").withColumn(
        "conv_id", F.col("conv_id").cast(segments.schema["conv_id"].dataType))
