"""Conversations as training texts of a bounded number of tokens, with a mask of what to learn.

A conversation that doesn't fit into one text goes on in the next one: behind the system turn and some
turns of history, which give the context but aren't learned again.  Turns are never cut.

    <|turn|>user<|text|>Hello<|end|>
    <|turn|>assistant<|text|>Hi, how can I help?<|end|>

A control string inside a text gets a backslash behind its first character, which ``plain_text`` removes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.token_files import WordEncoder
from pricebook.llm.words import chunks

_CONTROL = re.compile(r"<(\\*\|(?:turn|text|end)\|>)")
_ESCAPED = re.compile(r"<\\(\\*\|(?:turn|text|end)\|>)")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def safe_text(text: str) -> str:
    return _CONTROL.sub(r"<\\\1", text)


def plain_text(text: str) -> str:
    return _ESCAPED.sub(r"<\1", text)


class Turn(NamedTuple):
    role: str
    text: str
    before: int  # tokens of the conversation before this turn, and with it
    after: int


class Conversation:
    """The window that is being filled: ``turns`` from the first repeated one on, ``new`` where the new ones start."""

    def __init__(self, conv_id: int, budget: int, history: int):
        self.conv_id, self.budget, self.history = conv_id, budget, history
        self.system: Turn | None = None
        self.turns: list[Turn] = []
        self.new, self.window, self.tokens = 0, 0, 0

    def _size(self, start: int, after: int) -> int:
        """Tokens from a turn on, with the system turn."""
        return after - self.turns[start].before + (self.system.after if self.system else 0)

    def add(self, role: str, text: str, tokens: int) -> Iterator[tuple]:
        """Take the next turn; gives the window before if that one is full."""
        turn = Turn(role, text, self.tokens, self.tokens + tokens)
        self.tokens = turn.after
        if turn.before == 0 and role == "system":
            self.system = turn
            return
        if len(self.turns) > self.new and self._size(0, turn.after) > self.budget:
            yield self.full()
            start = len(self.turns)
            while start and turn.before - self.turns[start - 1].before <= self.history and self._size(start - 1, turn.after) <= self.budget:
                start -= 1
            self.turns = self.turns[start:]
            self.new = len(self.turns)
        self.turns.append(turn)

    def full(self) -> tuple:
        """``conv_id, window, text, n_repeated, loss``."""
        head = [self.system] if self.system else []
        repeated = self.new + (len(head) if self.window else 0)
        pieces, loss, at = [], [], 0
        for i, turn in enumerate(head + self.turns):
            begin, body = f"<|turn|>{safe_text(turn.role)}<|text|>", safe_text(turn.text)
            if turn.role == "assistant" and i >= repeated:
                loss.append({"start": at + len(begin), "end": at + len(begin) + len(body)})
            pieces += [begin, body, "<|end|>\n"]
            at += len(begin) + len(body) + len(pieces[-1])
        self.window += 1
        return self.conv_id, self.window - 1, "".join(pieces), repeated, loss


_WINDOW = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("n_repeated", pa.int64()), ("loss", pa.list_(_SPAN))])


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 256) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def format_conversations(rows: DataFrame, tokenizer: str, budget: int = 4096, history: int = 512) -> DataFrame:
    """``conv_id, window, text, n_repeated, loss`` from ``conv_id, turn, role, text`` rows.

    Each text has ``budget`` tokens at most, unless a single turn (with the system turn) has more.  The
    first ``n_repeated`` turns of a text stood in an earlier one: the leading system turn, and the
    latest turns of up to ``history`` tokens.  ``loss`` lists the stretches to learn, as positions of
    characters: what the assistant says, each text once.

    Null roles and texts count as empty.  Rows go by turn number, null first, then by role and text;
    repeated rows stay.  A conversation streams through one task, which holds one window of it.
    """
    parts = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    ordered = rows.select("conv_id", "turn", *parts).repartition("conv_id").sortWithinPartitions(*order)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder, current = WordEncoder(tokenizer), None

        @lru_cache(1000)
        def mark_tokens(role: str) -> int:
            marks = encoder.tokenizer.encode_batch([f"<|turn|>{safe_text(role)}<|text|>", "<|end|>\n"], add_special_tokens=False)
            return sum(len(m.ids) for m in marks)

        for batch in chunks(batches):
            _, counts = encoder.encode(batch.column("text"), 0)  # one more for the end of each
            for conv_id, role, text, tokens in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), counts.tolist()):
                if current is None or conv_id != current.conv_id:
                    if current is not None:
                        yield current.full()
                    current = Conversation(conv_id, budget, history)
                yield from current.add(role, text, tokens + mark_tokens(role))
        if current is not None:
            yield current.full()

    schema = "conv_id long, window long, text string, n_repeated long, loss array<struct<start:bigint,end:bigint>>"
    return ordered.mapInArrow(lambda batches: _batches(windows(batches), _WINDOW), schema)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a formatted text."""
    return [(plain_text(role), plain_text(body)) for role, body in _TURN.findall(text)]


_DIGEST = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("n_windows", pa.int64()),
])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    current, counts, turns, loss = None, np.zeros(4, np.int64), hashlib.sha256(), hashlib.sha256()

    def row() -> tuple:
        n_turns, loss_chars, chars, n_windows = counts.tolist()
        return current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, n_windows

    for batch in batches:
        for conv_id, text, repeated, spans in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "n_repeated", "loss"))):
            if conv_id != current:
                if current is not None:
                    yield row()
                current, counts, turns, loss = conv_id, np.zeros(4, np.int64), hashlib.sha256(), hashlib.sha256()
            new = read_turns(text)[repeated:]
            for role, body in new:
                turns.update(f"{role}\n{body}\n".encode())
            learned = [plain_text(text[s["start"] : s["end"]]) for s in spans]
            loss.update("".join(learned).encode())
            counts += (len(new), sum(map(len, learned)), len(text), 1)
    if current is not None:
        yield row()


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the texts of ``format_conversations`` hold, read back from them: one row per conversation.

    ``turns_sha256`` digests role and text of every turn, each followed by a line break, and
    ``loss_sha256`` all that is learned.  Takes the rows in the order in which they were made.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long"
    return windows.mapInArrow(lambda batches: _batches(_digests(batches), _DIGEST, 4096), schema)
