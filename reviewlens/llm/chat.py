"""Rebuilding conversations from event logs and rendering them with a loss mask.

A log holds the events of many conversations: whole messages, streamed deltas, edits and
regenerations.  The log is partitioned by conversation and sorted, and one pass folds the events
of each message into its final text and renders it.  A task holds one message at a time, so the
length of a conversation doesn't matter.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, BODY, END = "<|start|>", "<|text|>", "<|end|>\n"
TRAINED_ROLE = "assistant"
ROWS = 2048

#: Beginnings of the control strings of this template and of other common ones.  Inside texts, a
#: backslash after the first character takes their meaning away; those there already count up.
_CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\])")
_TURN = re.compile(rf"{re.escape(START)}(.*?){re.escape(BODY)}(.*?){re.escape(END)}", re.S)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _rendered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Final messages of sorted events, rendered in order."""
    names = ["conv_id", "position", "rendered", "loss_start", "loss_end"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]

    def fold() -> Iterator[tuple]:
        conv, message, role, parts, position = None, None, None, None, 0
        for batch in batches:
            for c, m, kind, r, text in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "message", "kind", "role", "text"))):
                text = text or ""
                if parts is None or c != conv or m != message or kind == "message":
                    if parts is not None:
                        yield turn(conv, position, role, parts)
                        position = position + 1 if c == conv else 0
                    conv, message, role, parts = c, m, r, []
                elif kind in ("edit", "regenerate"):
                    parts = []
                role = r if role is None else role
                parts.append(text)
        if parts is not None:
            yield turn(conv, position, role, parts)

    def turn(conv: int | None, position: int, role: str | None, parts: list[str]) -> tuple:
        head, text = f"{START}{escape(role or '')}{BODY}", escape("".join(parts))
        loss = (len(head), len(head) + len(text)) if role == TRAINED_ROLE else (None, None)
        return conv, position, f"{head}{text}{END}", *loss

    rows: list[tuple] = []
    for row in fold():
        rows.append(row)
        if len(rows) == ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)


def render_conversations(events: DataFrame) -> DataFrame:
    """``conv_id, position, rendered, loss_start, loss_end``: one row for each final message.

    ``events`` has ``conv_id, message, seq, kind, role, text``.  Kind ``message`` begins a message,
    also where its number repeats; ``delta`` adds text; ``edit`` replaces the text so far;
    ``regenerate`` drops it and begins anew.  Events without a message begin one.  Equal positions
    in the log are ordered by kind, role and text.  A null text is empty, a null role has no name,
    and events without a conv_id are one conversation.  The loss span, in code points of
    ``rendered``, covers the escaped text of an assistant; other messages have none.

    Rows of a conversation lie together and in order.
    """
    rank = F.when(F.col("kind") == "message", 0).otherwise(1)
    log = events.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("message").cast("long").alias("message"), "seq", "kind",
        F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"),
    )
    placed = log.repartition("conv_id").sortWithinPartitions("conv_id", "message", "seq", rank, "role", "text")
    return placed.mapInArrow(_rendered, "conv_id long, position long, rendered string, loss_start long, loss_end long")


def conversation_events(turns: DataFrame) -> DataFrame:
    """Stored turns ``(conv_id, turn, role, text)`` as a log of whole messages."""
    return turns.select("conv_id", F.col("turn").alias("message"), F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text")


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def fold() -> Iterator[tuple]:
        conv, state = None, None
        for batch in batches:
            for c, rendered, a, b in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "rendered", "loss_start", "loss_end"))):
                if state is None or c != conv:
                    if state is not None:
                        yield conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]
                    conv, state = c, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in _TURN.findall(rendered):
                    state[0] += 1
                    state[1].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                if a is not None:
                    trained = unescape(rendered[a:b])
                    state[2] += len(trained)
                    state[3].update(trained.encode())
                state[4] += len(rendered)
        if state is not None:
            yield conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

    rows = list(fold())
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(x) if i else pa.array(x, pa.int64()) for i, x in enumerate(zip(*rows))], names)


def read_back(rendered: DataFrame) -> DataFrame:
    """Turns and trained texts of each conversation, parsed from what ``render_conversations`` made of it.

    ``rendered`` must come straight from there, as its rows have to be together and in order.
    """
    return rendered.mapInArrow(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
