"""Aligning the tokens of two tokenizers, and counting which of their tokens end together.

Two tokens can only end together if one's bytes are the end of the other's.  So
the pairs that texts may hold follow from the two vocabularies: about as many as
these have bytes, however large the corpus is.  A minimal perfect hash numbers
them without gaps.  A first pass over the texts counts into one dense vector per
task, by that number, and a tree of tasks sums the vectors.  A second pass aligns
the texts again and looks the counts up.  Stored keys tell a pair from another
one of the same number.
"""

from __future__ import annotations

import hashlib
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.batches import add_columns, texts
from quarry.llm.parts import lots
from quarry.llm.vocabularies import ByteTokens, PieceTokens, loaded
from quarry.session import table

#: Characters of text worked on at once.
LOT = 1_000_000
#: Vectors that one task sums.
FAN_IN = 16


def _mix(keys: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    """64 well-mixed bits for each key and seed."""
    x = keys.astype(np.uint64) + np.atleast_1d(seed + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class PerfectHash:
    """Numbers ``keys`` from 0 on without gaps: a bucket's seed sends each of its keys to a place of its own."""

    keys: np.ndarray  # by their number
    seeds: np.ndarray  # of each bucket

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Builds the hash for distinct keys.  Buckets of many keys choose their seeds first; single keys take what is left."""
        n, buckets = len(keys), len(keys) // 2 + 1
        bucket = (_mix(keys, 0) % np.uint64(buckets)).astype(np.int64)
        order, sizes = np.argsort(bucket, kind="stable"), np.bincount(bucket, minlength=buckets)
        ends = np.cumsum(sizes)
        placed, seeds, free = np.zeros(n, np.uint64), np.zeros(buckets, np.int64), np.ones(n, bool)
        first = np.full(n + 1, n)
        for size in range(int(sizes.max(initial=0)), 1, -1):
            waiting, seed = np.flatnonzero(sizes == size), 0
            while len(waiting):
                seed += 1
                own = keys[order[ends[waiting][:, None] - np.arange(1, size + 1)]]
                at = (_mix(own, seed) % np.uint64(n)).astype(np.int64)
                spread = np.sort(at, 1)
                good = free[at].all(1) & (spread[:, 1:] != spread[:, :-1]).all(1)
                # Of buckets that want the same place in this round, the first has it.
                wanted = np.where(good[:, None], at, n)
                np.minimum.at(first, wanted, np.arange(len(waiting))[:, None])
                good &= (first[wanted] == np.arange(len(waiting))[:, None]).all(1)
                first[wanted] = n
                placed[at[good]], free[at[good]], seeds[waiting[good]] = own[good], False, seed
                waiting = waiting[~good]
        single, places = np.flatnonzero(sizes == 1), np.flatnonzero(free)
        placed[places], seeds[single] = keys[order[ends[single] - 1]], -1 - places
        return cls(placed, seeds)

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for others."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        seed = self.seeds[(_mix(keys, 0) % np.uint64(len(self.seeds))).astype(np.int64)]
        hashed = (_mix(keys, np.maximum(seed, 0)) % np.uint64(len(self.keys))).astype(np.int64)
        at = np.where(seed < 0, -1 - seed, hashed)
        return np.where(self.keys[at] == keys, at, -1)


def pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (np.asarray(a, np.uint64) << np.uint64(32)) | np.asarray(b, np.uint64)


def pairs_ending_together(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Keys of all pairs of ids of two vocabularies, of which one's bytes are the end of the other's."""
    with_bytes: tuple[dict[bytes, list[int]], dict[bytes, list[int]]] = (defaultdict(list), defaultdict(list))
    for spelled, ids in zip((a, b), with_bytes):
        for i, s in enumerate(spelled):
            if s:
                ids[s].append(i)
    found = [(i, j) for i, s in enumerate(a) for k in range(len(s)) for j in with_bytes[1].get(s[k:], ())]
    found += [(i, j) for j, s in enumerate(b) for k in range(1, len(s)) for i in with_bytes[0].get(s[k:], ())]
    pairs = np.array(found, np.uint64).reshape(-1, 2)
    return pair_keys(pairs[:, 0], pairs[:, 1])


class Aligner:
    """Encodes texts twice and finds where tokens of both end together."""

    def __init__(self, tokenizer_dir: str | None, byte_name: str, piece_name: str):
        self.kinds = (loaded(ByteTokens, tokenizer_dir, byte_name), loaded(PieceTokens, tokenizer_dir, piece_name))
        spelled = [k.spellings for k in self.kinds]
        self.pairs = PerfectHash.of(pairs_ending_together(*spelled))
        self.bytes = [pa.array(s, pa.large_binary()) for s in spelled]
        self.sizes = [np.fromiter(map(len, s), np.int64) for s in spelled]
        # An id in decimal digits before a comma, a bar and a semicolon.
        self.digits = [pa.array([f"{i}{mark}" for mark in ",|;" for i in range(len(s))], pa.large_string()) for s in spelled]

    def align(self, lot: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Ids of all texts by each tokenizer, the places of the tokens that end together, and the texts' bounds.

        The bounds count tokens and links: row t is where text t begins.  Texts
        that are empty, or that some tokens do not spell, have none.
        """
        raws, ids, counts = [b" " + t.encode("utf-8", "replace") if t else b"" for t in lot], [], []
        sound = np.array([bool(t) for t in lot], bool)
        for k, kind in enumerate(self.kinds):
            found = kind.encode([" " + t if k == 0 and t else t for t in lot])
            n, flat = np.fromiter(map(len, found), np.int64, len(found)), array("I")
            for i in found:
                flat.extend(i)
            del found
            flat = np.frombuffer(flat, np.uint32)
            spelled = self.bytes[k].take(pa.array(flat))
            at = np.concatenate(([0], np.cumsum(self.sizes[k][flat])))[np.concatenate(([0], np.cumsum(n)))]
            whole = memoryview(spelled.buffers()[2] or b"").cast("B")
            sound &= np.fromiter((whole[x:y] == r for x, y, r in zip(at.tolist(), at[1:].tolist(), raws)), bool, len(lot))
            ids.append(flat)
            counts.append(n)
        ids = [i[np.repeat(sound, n)] for i, n in zip(ids, counts)]
        ends = [np.cumsum(s[i]) for s, i in zip(self.sizes, ids)]
        last = [np.flatnonzero(np.isin(e, f, assume_unique=True)) for e, f in (ends, ends[::-1])]
        tokens = [np.concatenate(([0], np.cumsum(n * sound))) for n in counts]
        return ids, last, np.stack([*tokens, np.searchsorted(last[0], tokens[0])], 1)

    def written(self, ids: list[np.ndarray], last: list[np.ndarray], bounds: np.ndarray) -> list[str]:
        """The SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2,b3``; an empty string without tokens."""
        codes, group = [], []
        for k in (0, 1):
            mark = np.zeros(len(ids[k]), np.int64)
            mark[last[k]] = k + 1
            codes.append(ids[k] + mark * len(self.sizes[k]) + (len(self.digits[0]) if k else 0))
            closed = np.zeros(len(ids[k]) + 1, np.int64)
            closed[last[k] + 1] = 1
            group.append(2 * np.cumsum(closed)[:-1] + k)
        order = np.argsort(np.concatenate(group), kind="stable")
        made = pa.concat_arrays(self.digits).take(pa.array(np.concatenate(codes)[order]))
        at = np.frombuffer(made.buffers()[1], np.int64, len(made) + 1)[bounds[:, 0] + bounds[:, 1]].tolist() if len(made) else [0] * len(bounds)
        whole = memoryview(made.buffers()[2] or b"")
        return [hashlib.sha256(whole[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(at, at[1:])]


_aligners: dict[tuple, Aligner] = {}


def aligner(*names: str | None) -> Aligner:
    """This Python worker's aligner for two tokenizer files, kept from task to task."""
    if names not in _aligners:
        _aligners[names] = Aligner(*names)
    return _aligners[names]


def _summed(vectors: Iterator[np.ndarray], size: int) -> np.ndarray:
    total = np.zeros(size, np.int64)
    for v in vectors:
        total += v
    return total


def pair_counts(docs: DataFrame, prepare: Callable[[], Aligner], size: int, text: str = "text") -> np.ndarray:
    """How many links of the whole corpus hold each pair, by the pair's number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = prepare()

        def vectors() -> Iterator[np.ndarray]:
            for batch in batches:
                for lot in lots(texts(batch, text), len, LOT):
                    (a, b), (i, j), _ = both.align(lot)
                    yield np.bincount(both.pairs.number(pair_keys(a[i], b[j])), minlength=size)

        yield pa.RecordBatch.from_pydict({"counts": [_summed(vectors(), size).tobytes()]})
        pa.default_memory_pool().release_unused()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = (np.frombuffer(v.as_buffer(), np.int64) for batch in batches for v in batch.column(0))
        yield pa.RecordBatch.from_pydict({"counts": [_summed(vectors, size).tobytes()]})

    sums = docs.select(text).mapInArrow(count, "counts binary")
    parts = docs.rdd.getNumPartitions()
    while parts > 1:
        parts = -(-parts // FAN_IN)
        sums = sums.repartition(parts).mapInArrow(add, "counts binary")
    return _summed((np.frombuffer(r.counts, np.int64) for r in sums.collect()), size)


def align(
    docs: DataFrame, text: str = "text", tokenizer_dir: str | None = None, keep: list[str] | None = None,
    byte_name: str = "byte_bpe_50k.json", piece_name: str = "piece_bpe_32k.model",
) -> DataFrame:
    """Adds how the tokens of each whole text by two tokenizers fit together.

    ``n_a``, ``n_b``: tokens; ``n_groups``: shortest stretches that end with
    tokens of both; ``n_links``: pairs of tokens that end together; ``n_best``:
    links whose pair is, over all texts, the commonest of its second token;
    ``count_sum``: over links, how often their pair occurs in all texts;
    ``groups_sha256``: digest of the ids by group.

    Null and empty texts, and texts that one of the tokenizers changes, have no
    tokens: zeros and an empty digest.  Repeated rows count as often as they occur.
    """
    names = (tokenizer_dir, byte_name, piece_name)
    both = aligner(*names)
    counts = pair_counts(docs, lambda: aligner(*names), len(both.pairs.keys), text)
    seconds = (both.pairs.keys & np.uint64(2**32 - 1)).astype(np.int64)
    most = np.zeros(len(both.sizes[1]), np.int64)
    np.maximum.at(most, seconds, counts)
    # As many numbers as the vocabularies have bytes.
    sent = docs.sparkSession.sparkContext.broadcast((counts, counts == most[seconds]))

    def prepare():
        here, (times, best) = aligner(*names), sent.value

        def compute(batch):
            made: dict[str, list] = {n: [] for n in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")}
            for lot in lots(texts(batch, text), len, LOT):
                ids, last, bounds = here.align(lot)
                number = here.pairs.number(pair_keys(ids[0][last[0]], ids[1][last[1]]))
                sums = [np.concatenate(([0], np.cumsum(x[number])))[bounds[:, 2]] for x in (best, times)]
                figures = [bounds[:, 0], bounds[:, 1], bounds[:, 2], bounds[:, 2], *sums]
                for name, upto in zip(made, figures):
                    made[name] += np.diff(upto).tolist()
                made["groups_sha256"] += here.written(ids, last, bounds)
            return made

        return compute

    fields = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
    return add_columns(docs, fields, prepare, keep)


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligns the byte-level and the sentence-piece tokens of every document."""
    return align(table(spark, data_dir, "documents").select("doc_id", "text"), keep=["doc_id"])
