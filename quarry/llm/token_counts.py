"""Token counts that follow edits without encoding a whole document again.

A document's pieces (see :mod:`quarry.llm.pretokens`) are the leaves of a
segment tree that sums characters and tokens.  An edit changes the leaves it
touches.  Where a piece ends depends on at most two characters after it, so two
leaves before the edit are split anew with it, and then leaves after it until an
old boundary is met again; from there on the old pieces hold.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.batches import add_columns, texts
from quarry.llm.byte_bpe import ranks_of
from quarry.llm.parts import REMEMBERED, cut
from quarry.llm.pretokens import byte_starts, piece_starts, pieces
from quarry.session import table

#: Every piece reaches the encoder alone, so that the pattern need not split.
WHOLE = r"(?s:.+)"


class CountTree:
    """Pieces of one text with their sums; a leaf may hold several pieces after an edit."""

    def __init__(self, text: str, starts: np.ndarray, counts: np.ndarray, count: Callable[[str], int]):
        ends = np.append(starts[1:], len(text)).astype(np.int64)
        self.leaves = [text[a:b] for a, b in zip(starts.tolist(), ends.tolist())] or [""]
        self.count, self.encoded = count, 0
        self.size = 1 << (len(self.leaves) - 1).bit_length()
        self.sums = np.zeros((2 * self.size, 2), np.int64)
        self.sums[self.size : self.size + len(starts)] = np.stack([ends - starts, counts], axis=1)
        level = self.size
        while level > 1:
            self.sums[level // 2 : level] = self.sums[level : 2 * level].reshape(-1, 2, 2).sum(1)
            level //= 2

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    def _leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds the character ``at`` (the last one at the end), and where it begins."""
        if not self.sums[1, 0]:
            return 0, 0
        node, begin, at = 1, 0, min(at, int(self.sums[1, 0]) - 1)
        while node < self.size:
            left = int(self.sums[2 * node, 0])
            node, begin, at = (2 * node, begin, at) if at < left else (2 * node + 1, begin + left, at - left)
        return node - self.size, begin

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self.leaves[leaf] = text
        node = leaf + self.size
        change = np.array([len(text), tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def _beside(self, leaf: int, step: int) -> int | None:
        """The next leaf with text in a direction."""
        leaf += step
        while 0 <= leaf < len(self.leaves):
            if self.leaves[leaf]:
                return leaf
            leaf += step
        return None

    def edit(self, start: int, end: int, new: str) -> None:
        """Replaces the characters from ``start`` to ``end`` and updates the sums."""
        first, begin = self._leaf(start)
        last = self._leaf(max(end - 1, start))[0]
        for _ in range(2):
            before = self._beside(first, -1)
            if before is not None:
                first, begin = before, begin - len(self.leaves[before])
        old = "".join(self.leaves[first : last + 1])
        region = old[: start - begin] + new + old[end - begin :]
        while True:
            ahead = [self._beside(last, 1)]
            if ahead[0] is None:
                break
            ahead.append(self._beside(ahead[0], 1))
            tail = "".join(self.leaves[k] for k in ahead if k is not None)
            if not region or len(region) in piece_starts(region + tail):
                break
            last, region = ahead[0], region + self.leaves[ahead[0]]
        own = pieces(region + tail) if ahead[0] is not None else pieces(region)
        tokens = done = 0
        for piece in own:
            if done == len(region):
                break
            tokens, done = tokens + self.count(piece), done + len(piece)
            self.encoded += 1
        for leaf in range(first + 1, last + 1):
            if self.leaves[leaf]:
                self._set(leaf, "", 0)
        self._set(first, region, tokens)


def count_edited(docs: DataFrame, ranks: Broadcast, text: str = "text", edits: str = "edits", keep: list[str] | None = None) -> DataFrame:
    """Adds the tokens of each whole text before and after its edits.

    ``edits`` is an array of structs ``start``, ``end`` (characters of the
    original text) and ``text``; edits must not overlap, and their order does
    not matter.  New columns: ``n_tokens``, ``n_tokens_edited`` and
    ``n_reencoded``, the pieces encoded for the edits.  Null texts are empty;
    null edits are none.
    """

    def prepare():
        vocabulary = ranks.value
        encoder = tiktoken.Encoding("pieces", pat_str=WHOLE, mergeable_ranks=vocabulary, special_tokens={})
        known: dict[bytes, int] = {}

        def count(raw: bytes) -> int:
            n = known.get(raw)
            if n is None:
                n = known[raw] = 1 if raw in vocabulary else len(encoder.encode_ordinary(raw.decode("utf-8", "replace")))
            return n

        def compute(batch):
            whole = texts(batch, text)
            if len(known) > REMEMBERED:
                known.clear()
            parts, sizes = cut([t.encode("utf-8", "replace") for t in whole], [byte_starts(t) for t in whole])
            counts = np.array([count(p) for p in parts.dictionary.to_pylist()], np.int64)[parts.indices.to_numpy()]
            out: dict[str, list] = {"n_tokens": [], "n_tokens_edited": [], "n_reencoded": []}
            ends = np.cumsum(sizes)
            changes = batch.column(batch.schema.get_field_index(edits)).to_pylist()
            for t, a, b, changed in zip(whole, ends - sizes, ends, changes):
                before = after = int(counts[a:b].sum())
                encoded = 0
                if changed:
                    tree = CountTree(t, piece_starts(t), counts[a:b], lambda p: count(p.encode("utf-8", "replace")))
                    # From the end to the front, so that earlier offsets stay right.
                    for e in sorted(changed, key=lambda e: (e["start"], e["end"]), reverse=True):
                        tree.edit(e["start"], e["end"], e["text"] or "")
                    after, encoded = tree.tokens, tree.encoded
                for name, value in zip(out, (before, after, encoded)):
                    out[name].append(value)
            return out

        return compute

    return add_columns(docs, "n_tokens bigint, n_tokens_edited bigint, n_reencoded bigint", prepare, keep)


def repeated_lines(text: str) -> list[dict]:
    """Edits that delete every line, with its end, which an earlier line of the text equals."""
    seen, edits, at = set(), [], 0
    for line in text.split("\n"):
        end = min(at + len(line) + 1, len(text))
        if line.strip() and line in seen:
            edits.append({"start": at, "end": end, "text": ""})
        seen.add(line)
        at = end
    return edits


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and what is left of them once its repeated lines are gone."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    edited = add_columns(
        docs, "edits array<struct<start:bigint,end:bigint,text:string>>",
        lambda: lambda batch: {"edits": [repeated_lines(t) for t in texts(batch, "text")]},
    )
    return count_edited(edited, ranks_of(spark), keep=["doc_id"])
