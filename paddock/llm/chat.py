"""Format conversations for chat training so that the turns can be read back exactly.

A turn is written as

    <turn role="user">
    text
    </turn>

After rendering, the text is parsed again and compared with the turns it came from. A turn
that does not come back equal has its control strings escaped with a backslash.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A control string after any number of backslashes; with one or more it is text.
_CONTROL = re.compile(r"(\\*)(<turn role=|</turn>)")
_HEADER = re.compile(r"<turn role=(\"(?:[^\"\\]|\\.)*\"|null)>\n")
#: Characters of formatted text in one output row; a longer conversation has several parts.
PART_CHARS = 1 << 20

FORMATTED = "conv_id long, part int, turns int, text string, loss_spans array<struct<start: int, end: int>>"
READ_BACK = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0][1:] if m[1] else m[0], text)


def render(role: str | None, text: str) -> tuple[str, int, int]:
    """A formatted turn and where its text starts and ends, escaped only if it must be."""
    header = f"<turn role={json.dumps(role).replace('<', chr(92) + 'u003c')}>\n"
    for body in (text, escape(text)):
        turn = f"{header}{body}\n</turn>\n"
        if _parses_to(turn, role, text):
            return turn, len(header), len(header) + len(body)
    raise ValueError("a turn does not survive formatting")


def _parses_to(turn: str, role: str | None, text: str) -> bool:
    try:
        return [(r, t) for r, t, _, _ in parse(turn)] == [(role, text)]
    except ValueError:
        return False


def parse(formatted: str) -> Iterator[tuple[str | None, str, int, int]]:
    """(role, text, start, end) of every turn; start and end bound the escaped text."""
    at = 0
    while at < len(formatted):
        header = _HEADER.match(formatted, at)
        if not header:
            raise ValueError(f"no turn starts at {at}")
        start = header.end()
        end = next((m for m in _CONTROL.finditer(formatted, start) if not m[1]), None)
        if end is None or end[2] != "</turn>" or end.start() <= start or formatted[end.start() - 1] != "\n" or formatted[end.end() : end.end() + 1] != "\n":
            raise ValueError(f"the turn at {at} has no end")
        yield json.loads(header[1]), unescape(formatted[start : end.start() - 1]), start, end.start() - 1
        at = end.end() + 1


def _same(one, other) -> bool:
    return one == other or (one != one and other != other)


def _format(batches: Iterator[pd.DataFrame], trained_role: str) -> Iterator[pd.DataFrame]:
    """Rows come sorted by conversation and turn; only the part being written is held."""
    conv, part, turns, pieces, spans, size = None, 0, 0, [], [], 0
    begun = False

    def row():
        return [None if conv is None or conv != conv else int(conv), part, turns, "".join(pieces), spans]

    for batch in batches:
        out = []
        for key, role, text in zip(batch["conv_id"], batch["role"], batch["text"], strict=True):
            new = begun and not _same(key, conv)
            if begun and (new or size >= PART_CHARS):
                out.append(row())
                part, turns, pieces, spans, size = 0 if new else part + 1, 0, [], [], 0
            conv, begun = key, True
            turn, start, end = render(role, text or "")
            if role == trained_role:
                spans.append({"start": size + start, "end": size + end})
            pieces.append(turn)
            size += len(turn)
            turns += 1
        yield pd.DataFrame(out, columns=["conv_id", "part", "turns", "text", "loss_spans"]).astype({"conv_id": "Int64"})
    if begun:
        yield pd.DataFrame([row()], columns=["conv_id", "part", "turns", "text", "loss_spans"]).astype({"conv_id": "Int64"})


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Conversations as training text with the spans that the loss covers.

    `turns` has columns conv_id, turn, role and text. Returns conv_id, part, turns (their
    number), text and loss_spans: the character ranges of the `trained_role` texts. A
    conversation of more than a million characters continues in further parts, which follow
    each other in the same partition, so memory does not grow with its length.

    Turns are ordered by turn, then role and text; repeated rows are repeated turns. A null
    text is empty; a null role stays null; rows without a conv_id form one conversation of
    their own. An empty table gives no rows.
    """
    ordered = (
        turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.select(F.col("conv_id").cast("decimal(20,0)").alias("conv_id"), "role", "text").mapInPandas(
        lambda batches: _format(batches, trained_role), FORMATTED
    )


def _read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in READ_BACK.split(", ")]
    state: dict | None = None

    def row():
        return [state["conv"], state["turns"], state["all"].hexdigest(), state["loss_chars"], state["loss"].hexdigest(), state["chars"]]

    for batch in batches:
        out = []
        for conv, part, text, spans in zip(batch["conv_id"], batch["part"], batch["text"], batch["loss_spans"], strict=True):
            if part == 0:
                if state:
                    out.append(row())
                conv = None if conv is None or conv != conv else int(conv)
                state = {"conv": conv, "turns": 0, "all": hashlib.sha256(), "loss_chars": 0, "loss": hashlib.sha256(), "chars": 0}
            for role, said, _, _ in parse(text):
                state["turns"] += 1
                state["all"].update(f"{role or ''}\n{said}\n".encode())
            for span in spans:
                said = unescape(text[span["start"] : span["end"]])
                state["loss_chars"] += len(said)
                state["loss"].update(said.encode())
            state["chars"] += len(text)
        yield pd.DataFrame(out, columns=names).astype({"conv_id": "Int64"})
    if state:
        yield pd.DataFrame([row()], columns=names).astype({"conv_id": "Int64"})


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse the output of format_conversations and digest what it says, per conversation.

    turns_sha256 covers role, newline, text, newline of every turn; loss_sha256 and
    loss_chars cover the texts under the loss spans; formatted_chars is the formatted length.
    `formatted` must keep the partitions and row order in which it was made.
    """
    return formatted.withColumn("conv_id", F.col("conv_id").cast("decimal(20,0)")).mapInPandas(_read_back, READ_BACK)
