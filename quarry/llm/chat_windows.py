"""Formatting conversations as training text in windows of a bounded number of tokens.

Each window holds whole turns.  It opens with the conversation's system turn,
repeats the latest turns of the window before as far as they fit their own
budget, and goes on with new turns.  Only assistant texts that are new in a
window are under the loss mask, so every one is learned once.

A turn is written as ``[INST]role\\ntext[/INST]``, that of an assistant as
``<s>role\\ntext</s>``.  A backslash inside such strings, and before others,
keeps texts that hold them apart from real marks, and can be undone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame

#: The split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MARKS = re.compile(r"</?s>|\[/?INST\]")
TURN = re.compile(r"(<s>|\[INST\])((?:\\.|[^\\\n])*)\n(.*?)(?:</s>|\[/INST\])", re.DOTALL)
#: Tokens that the marks and the role of a turn may take.
MARK_TOKENS = 12

WINDOWS = "window bigint, text string, loss array<array<bigint>>, n_repeated bigint, n_tokens bigint"


def escape(text: str) -> str:
    """``text`` without any mark in it."""
    return MARKS.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


class Windows:
    """Gathers the turns of one conversation and gives out its windows one by one."""

    def __init__(self, budget: int, history: int):
        self.budget, self.history = budget, history
        self.system: tuple | None = None
        self.turns: list[tuple[str, str, int]] = []  # role, text, tokens
        self.sums = [0]  # tokens ahead of each turn
        self.repeated = self.number = 0

    def add(self, role: str, text: str, tokens: int) -> Iterator[tuple]:
        turn = (role, text, tokens + MARK_TOKENS)
        room = self.budget - (self.system[2] if self.system else 0)
        if len(self.turns) > self.repeated and self.sums[-1] + turn[2] > room:
            yield self.close()
            self._repeat(min(self.history, room - turn[2]))
        self.turns.append(turn)
        self.sums.append(self.sums[-1] + turn[2])

    def _repeat(self, room: int) -> None:
        """Keeps the last turns whose tokens fit into ``room``."""
        if self.system is None and self.number == 1 and self.turns[0][0] == "system":
            self.system = self.turns[0]
            self.turns, self.sums = self.turns[1:], [s - self.sums[1] for s in self.sums[1:]]
            room -= self.system[2]
        first = next((i for i, s in enumerate(self.sums) if self.sums[-1] - s <= max(room, 0)), len(self.turns))
        self.turns = self.turns[first:]
        self.sums = [s - self.sums[first] for s in self.sums[first:]]
        self.repeated = len(self.turns)

    def close(self) -> tuple:
        """The window so far: number, text, loss spans, repeated turns and tokens."""
        shown = ([self.system] if self.system else []) + self.turns
        repeated = self.repeated + bool(self.system)
        out, at, loss = [], 0, []
        for i, (role, text, _) in enumerate(shown):
            assistant = role == "assistant"
            head = ("<s>" if assistant else "[INST]") + escape(role).replace("\n", "\\\n") + "\n"
            body = escape(text)
            if assistant and i >= repeated and body:
                loss.append([at + len(head), at + len(head) + len(body)])
            out += [head, body, "</s>" if assistant else "[/INST]"]
            at += sum(map(len, out[-3:]))
        self.number += 1
        return self.number - 1, "".join(out), loss, repeated, sum(t[2] for t in shown)


def _ordered(turns: DataFrame, *order: str) -> DataFrame:
    return turns.repartition(order[0]).sortWithinPartitions(*order)


def format_conversations(
    turns: DataFrame, ranks: Broadcast, key: str = "conv_id", budget: int = 1024, history: int = 256
) -> DataFrame:
    """One row for each window of each conversation in ``turns`` (the key, ``turn``, ``role``, ``text``).

    Turns go by ``turn``; equal numbers by role and text, repeated rows one
    after the other.  Null roles and texts are empty; turns without a key form
    one conversation.  A turn that is longer than ``budget`` has a window to
    itself.  ``loss`` holds the character spans to learn.  Turns stream through
    a task, which never holds more than a window of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        current, windows, kind = None, None, None
        for batch in batches:
            kind, rows = batch.schema.field(0).type, []
            for conv, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if windows is None or conv != current:
                    if windows:
                        rows.append((current, *windows.close()))
                    current, windows = conv, Windows(budget, history)
                role, text = role or "", text or ""
                rows += [(conv, *w) for w in windows.add(role, text, len(encoder.encode_ordinary(text)))]
            yield batch_of(rows, kind)
        if windows:
            yield batch_of([(current, *windows.close())], kind)

    names = [key, *[f.split()[0] for f in WINDOWS.split(", ")]]

    def batch_of(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        kinds = [kind, pa.int64(), pa.string(), pa.list_(pa.list_(pa.int64())), pa.int64(), pa.int64()]
        columns = list(zip(*rows)) or [[] for _ in names]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    ordered = _ordered(turns.select(key, "turn", "role", "text"), key, "turn", "role", "text").select(key, "role", "text")
    return ordered.mapInArrow(run, f"`{key}` {dict(turns.dtypes)[key]}, {WINDOWS}")


def read_back(windows: DataFrame, key: str = "conv_id") -> DataFrame:
    """Digests of what the windows of each conversation hold, parsed from their text.

    ``turns_sha256`` covers role and text of each turn, each followed by a line
    feed; ``loss_sha256`` all text under the loss mask.  Both are unescaped.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, kind = None, None, None

        def result() -> list:
            n, turns, loss_chars, loss, chars = state
            return [current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars]

        for batch in batches:
            kind, rows = batch.schema.field(0).type, []
            for conv, text, loss, repeated in zip(*[c.to_pylist() for c in batch.columns]):
                if state is None or conv != current:
                    if state:
                        rows.append(result())
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for turn in list(TURN.finditer(text))[repeated:]:
                    state[0] += 1
                    state[1].update(f"{unescape(turn[2])}\n{unescape(turn[3])}\n".encode("utf-8", "replace"))
                for a, b in loss:
                    learned = unescape(text[a:b])
                    state[2] += len(learned)
                    state[3].update(learned.encode("utf-8", "replace"))
                state[4] += len(text)
            yield batch_of(rows, kind)
        if state:
            yield batch_of([result()], kind)

    fields = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    names = [key, *[f.split()[0] for f in fields.split(", ")]]

    def batch_of(rows: list, kind: pa.DataType) -> pa.RecordBatch:
        kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = list(zip(*rows)) or [[] for _ in names]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    ordered = _ordered(windows.select(key, "window", "text", "loss", "n_repeated"), key, "window")
    return ordered.select(key, "text", "loss", "n_repeated").mapInArrow(run, f"`{key}` {dict(windows.dtypes)[key]}, {fields}")
