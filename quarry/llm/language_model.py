"""Scoring text with a class-based bigram model whose classes come from exchange clustering.

A word's probability is that of its class after the previous word's class,
times its own share of the class.  Every word belongs to a unit: itself if it
occurs ``UNIT_COUNT`` times, else its last three bytes if words that end so occur
as often together, else the remainder.  So the clustered vocabulary grows with
the text.  Exchange clustering moves units to the classes that make the training
text most likely, until no move is left that does.  The pairs of neighbouring
units stay distributed; every task looks for the best moves of its own units.

Word counts cover the whole training text and stay distributed.  Frequent words
go to the tasks with their counts; the others are joined to theirs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import fold_of, give_back_memory, slices
from quarry.session import cut_lineage, table

#: Least number of training tokens in a unit of the clustering.
UNIT_COUNT = 100
#: Least share of the training tokens for a word whose count goes to every task.
SENT_SHARE = 2e-7
CLASSES = 32
#: Most units in a stored row, which are looked at together, and those whose moves are worked out exactly at once.
BLOCK, EXACT = 256, 64
#: Units that are moved one after the other between two sweeps.
SETTLED = 1000
#: Counts taken from every known word for the unknown words of its class.
DISCOUNT = 0.6
#: Bytes of text that a task takes apart at once.
LOT = 8_000_000
#: Pairs of words that a task gathers before it passes them on.
PAIRS = 3_000_000
#: Pairs of units in a stored row, if it has more than one unit.  What is made of a row fits in a processor's cache.
ROW = 100_000
#: Stored rows that a task of the clustering goes through.
TASK_ROWS = 64
#: The token after the last word; no word can equal it.
END = b"\n"


def words(text: str) -> list[bytes]:
    """The words between ASCII white space, A-Z in lower case, and the end token."""
    return [*text.encode("utf-8", "replace").lower().split(), END]


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in batches whose words fit in little memory, which is given back after the last."""
    for batch in batches:
        if len(batch):
            yield from slices(batch, LOT)
    give_back_memory()


def tokens(batch: pa.RecordBatch, text: str) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of a batch, the place of every token among them, and the number of tokens of each text; as :func:`words` has them."""
    column = batch.column(batch.schema.get_field_index(text))
    whole = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(column.cast(pa.string()), "")))
    # A space at the end of a text splits off an empty word, which stands for its end.
    found = pc.ascii_split_whitespace(pc.if_else(pc.equal(whole, ""), whole, pc.binary_join_element_wise(whole, "", " ")))
    coded = found.flatten().dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary())
    return pc.if_else(pc.equal(distinct, b""), END, distinct), coded.indices.to_numpy(), pc.list_value_length(found).to_numpy().astype(np.int64)


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)`` over all documents, the end token included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            distinct, at, _ = tokens(batch, text)
            yield pa.RecordBatch.from_arrays([distinct, pa.array(np.bincount(at, minlength=len(distinct)), pa.int64())], ["word", "n"])

    return docs.select(text).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def hashes(keys: list[bytes]) -> np.ndarray:
    """Eight bytes for each key, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


class Units:
    """Numbers the unit of every word.  Tasks hold all units, so each takes only the eight bytes of its hash."""

    def __init__(self, whole: np.ndarray, endings: np.ndarray):
        self.whole, self.endings = whole, endings
        self.rest = len(whole) + len(endings)

    def of(self, ws: list[bytes]) -> np.ndarray:
        found = self._find(self.whole, ws)
        others = np.flatnonzero(found < 0)
        last = pc.binary_slice(pa.array(ws, pa.binary()).take(pa.array(others)), -3).dictionary_encode()
        ending = self._find(self.endings, last.dictionary.to_pylist())[last.indices.to_numpy()]
        found[others] = np.where(ending < 0, self.rest, len(self.whole) + ending)
        return found

    @staticmethod
    def _find(known: np.ndarray, keys: list[bytes]) -> np.ndarray:
        """Places in the sorted ``known``, or -1."""
        if not len(known):
            return np.full(len(keys), -1)
        own = hashes(keys)
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        return np.where(known[at] == own, at, -1)


def _summed(keys: list[np.ndarray], n: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, and the sum of ``n`` for each."""
    keys, n = np.concatenate(keys), np.concatenate(n)
    order = np.argsort(keys, kind="stable")  # quick, as the parts are in order
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(n[order], first) if len(first) else n


def unit_pairs(docs: DataFrame, units: Units, text: str = "text") -> DataFrame:
    """How often each unit follows each other one; a text starts after an end.

    Every pair is kept with both of its units, under ``side`` twice the unit and
    one more for the second of the pair.  Pairs travel packed, many to a row, to
    the task that has all pairs of their unit.  There, a row has all pairs of its units.
    """
    size = units.rest + 1
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    end = units.of([END])

    def packed(keys: np.ndarray, n: np.ndarray, **more: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({**{c: [v] for c, v in more.items()}, "keys": [keys.tobytes()], "n": [n.tobytes()]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = [], 0
        for batch in chain(_small(batches), [None]):
            if found and (batch is None or total > PAIRS):
                pairs, n = np.unique(np.concatenate(found), return_counts=True)
                first, second = np.divmod(pairs, size)
                for unit, other, place in ((first, second, 0), (second, first, 1)):
                    part_of = (unit % parts).astype(np.int16 if parts < 2**15 else np.int64)
                    order = np.argsort(part_of, kind="stable")
                    keys, times = ((2 * unit + place) * size + other)[order], n[order].astype(np.int32)
                    bounds = np.searchsorted(part_of[order], np.arange(parts + 1)).tolist()
                    for part, (a, b) in enumerate(zip(bounds, bounds[1:])):
                        yield packed(keys[a:b], times[a:b], part=part)
                found, total = [], 0
            if batch is not None:
                distinct, at, _ = tokens(batch, text)
                unit = np.append(end, units.of(distinct.to_pylist())[at])
                found.append(unit[:-1] * size + unit[1:])
                total += len(at)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = [np.zeros(0, np.int64)], [np.zeros(0)]
        for batch in batches:
            for k, m in zip(batch.column("keys"), batch.column("n")):
                keys.append(np.frombuffer(k.as_buffer(), np.int64))
                n.append(np.frombuffer(m.as_buffer(), np.int32).astype(np.float64))
                if sum(map(len, keys[1:])) > max(PAIRS, len(keys[0])):
                    keys, n = ([x] for x in _summed(keys, n))
        keys, n = _summed(keys, n)
        begins = np.append(np.flatnonzero(np.diff(keys // (2 * size), prepend=-1)), len(keys))
        a = 0
        while a < len(begins) - 1:
            b = min(a + BLOCK, max(a + 1, int(np.searchsorted(begins, begins[a] + ROW, "right")) - 1), len(begins) - 1)
            (side, other), times = np.divmod(keys[begins[a] : begins[b]], size), n[begins[a] : begins[b]]
            first = np.flatnonzero(np.diff(side, prepend=-1))
            yield pa.RecordBatch.from_pydict({
                "side": [side[first].astype(np.int32).tobytes()], "length": [np.diff(first, append=len(side)).astype(np.int32).tobytes()],
                "other": [other.astype(np.int32).tobytes()], "n": [times.astype(np.min_scalar_type(int(times.max()))).tobytes()]
            })
            a = b
        give_back_memory()

    found = docs.select(text).mapInArrow(count, "part bigint, keys binary, n binary").repartitionById(parts, F.col("part").cast("int"))
    return cut_lineage(found.mapInArrow(merge, "side binary, length binary, other binary, n binary"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Of each stored row the sides and how many pairs each has, then the other unit and the count of every pair."""
    for batch in batches:
        for packed in zip(*(batch.column(c) for c in ("side", "length", "other", "n"))):
            *whole, n = (x.as_buffer() for x in packed)
            side, length, other = (np.frombuffer(x, np.int32) for x in whole)
            # Each row has its counts in as few bytes as its largest one needs.
            yield side, length, other, np.frombuffer(n, f"u{n.size // len(other)}")


def _gain(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1))


def likelihood(between: np.ndarray) -> float:
    """Of the text, up to a constant: n log n over class pairs less that over the classes as first and as second of a pair."""
    return float(_gain(between).sum() - _gain(between.sum(0)).sum() - _gain(between.sum(1)).sum())


def class_pairs(pairs: DataFrame, of: np.ndarray, between: np.ndarray, choices: list[np.ndarray]) -> list[np.ndarray]:
    """How often each class follows each other one under each of ``choices``, if it does ``between`` times under ``of``."""
    classes = len(between)
    moving = np.any([c != of for c in choices], axis=0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        then = np.zeros((1 + len(choices), classes**2))
        for side, length, other, n in _rows(batches):
            unit = np.repeat(side // 2, length)
            changed = np.flatnonzero(np.repeat(side % 2 == 0, length) & (moving[unit] | moving[other]))
            unit, other, n = unit[changed], other[changed], n[changed]
            for k, c in enumerate((of, *choices)):
                then[k] += np.bincount(c[unit] * classes + c[other], n, classes**2)
        yield pa.RecordBatch.from_pydict({"n": [(t - then[0]).tobytes() for t in then[1:]], "choice": np.arange(len(choices))})

    found = [between.copy() for _ in choices]
    for part in pairs.mapInArrow(count, "n binary, choice bigint").toArrow().to_pylist():
        found[part["choice"]] += np.frombuffer(part["n"]).reshape(classes, classes)
    return found


def best_moves(after: np.ndarray, before: np.ndarray, own: np.ndarray, old: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best class of each unit and what moving it there adds to the likelihood.

    ``after`` and ``before`` count the classes next to each unit, ``own`` the unit next to itself.
    """
    i, own = np.arange(len(old)), own[:, None]
    alone_after, alone_before = after.copy(), before.copy()
    alone_after[i, old] -= own[:, 0]
    alone_before[i, old] -= own[:, 0]
    rest = np.repeat(between[None], len(old), 0)
    rest[i, old] -= alone_after
    rest[i, :, old] -= alone_before
    rest[i, old, old] -= own[:, 0]
    bare = np.repeat(_gain(between)[None], len(old), 0)
    bare[i, old], bare[i, :, old] = _gain(rest[i, old]), _gain(rest[i, :, old])
    # Row k: what follows class k more often once the unit is in it.
    to = alone_after[:, None, :] + np.eye(len(between)) * (alone_before + own)[:, :, None]
    columns = _gain(rest + alone_before[:, :, None]) - bare
    columns[:, np.arange(len(between)), np.arange(len(between))] = 0
    score = (_gain(rest + to) - bare).sum(2) + columns.sum(1)
    for axis, n in ((1, after.sum(1)), (0, before.sum(1))):
        # A pair counts for the class of its first (second) unit, wherever the other one goes.
        sizes = np.repeat(between.sum(axis)[None], len(old), 0)
        sizes[i, old] -= n
        score -= _gain(sizes + n[:, None]) - _gain(sizes)
    new = score.argmax(1)
    return new, score[i, new] - score[i, old]


def may_move(after: np.ndarray, before: np.ndarray, own: np.ndarray, old: np.ndarray, between: np.ndarray) -> np.ndarray:
    """Which units another class may suit better; the others need no :func:`best_moves`, whose arguments these are.

    n log n grows by d (log n + 1) + d^2 / 2n at most if n grows by d, so products of matrices bound what each class offers.
    """
    i, s = np.arange(len(old)), own[:, None]
    a, b = after.copy(), before.copy()
    a[i, old] -= own
    b[i, old] -= own
    a_old, b_old = a[i, old][:, None], b[i, old][:, None]
    first, second, n_first, n_second = between.sum(1), between.sum(0), after.sum(1), before.sum(1)
    row, column = between[old] - a, between.T[old] - b  # of the old class, without the unit
    stay = np.zeros(len(old))
    for whole, less in ((between[old], row), (between.T[old], column)):
        added = _gain(whole) - _gain(less)
        added[i, old] = 0
        stay += added.sum(1)
    stay += _gain(between[old, old]) - _gain(between[old, old] - (a_old + b_old + s)[:, 0])
    stay -= _gain(first[old]) - _gain(first[old] - n_first) + _gain(second[old]) - _gain(second[old] - n_second)
    a[i, old] = b[i, old] = 0
    n = np.maximum(between, 1)
    slope, bend = np.log(n) + 1, 0.5 / n
    offer = a @ slope.T + (a * a) @ bend.T + b @ slope + (b * b) @ bend
    offer += s * np.diagonal(slope) + ((a + b + s) ** 2 - a * a - b * b) * np.diagonal(bend)
    offer += _gain(column + a_old) - _gain(column) + _gain(row + b_old) - _gain(row)
    offer -= _gain(first + n_first[:, None]) - _gain(first) + _gain(second + n_second[:, None]) - _gain(second)
    offer[i, old] = -np.inf
    return offer.max(1) > stay


def _near(side: np.ndarray, length: np.ndarray, other: np.ndarray, n: np.ndarray, of: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The units of these sides, the place of each side's unit among them, and how often each class comes after and before each unit."""
    units, at = np.unique(side // 2, return_inverse=True)
    key = np.repeat((2 * at + side % 2) * classes, length)
    key += of[other]
    return units, at, np.bincount(key, n, 2 * classes * len(units)).reshape(-1, 2, classes)


def _improved(rows: Iterator[tuple[np.ndarray, ...]], of: np.ndarray, between: np.ndarray, least: float) -> tuple[np.ndarray, float]:
    """The classes after each unit in ``rows`` was moved where that is of use while all others stay, and what that adds.

    Units are looked at row by row.  Where the moves of a row spoil each
    other, half of them are made, the best first, and so on down to the best alone.
    """
    of, classes, before = of.copy(), len(between), likelihood(between)
    now = before
    for side, length, other, n in rows:
        us, at, near = _near(side, length, other, n, of, classes)
        itself = np.flatnonzero(np.repeat(np.where(side % 2 == 0, side // 2, -1), length) == other)
        twice, old = np.zeros(len(us)), of[us]
        twice[np.searchsorted(us, other[itself])] = n[itself]
        new, gain = old.copy(), np.zeros(len(us))
        open_ = np.flatnonzero(may_move(near[:, 0], near[:, 1], twice, old, between))
        for i in (open_[k : k + EXACT] for k in range(0, len(open_), EXACT)):
            new[i], gain[i] = best_moves(near[i, 0], near[i, 1], twice[i], old[i], between)
        order = np.argsort(-gain, kind="stable")[: int((gain > least).sum())]
        while len(order):
            moving = np.isin(np.arange(len(us)), order)[at]
            o, c = (x[np.repeat(moving, length)] for x in (other, n))
            u, first = (np.repeat(x[moving], length[moving]) for x in (at, side % 2 == 0))
            was, was_u = of[o], old[u]
            of[us[order]] = new[order]
            then, then_u = of[o], new[u]
            # A pair of two moved units stands under both, and counts with its first.
            c = c * (first | (was == then))
            keys = (np.where(first, x * classes + y, y * classes + x) for x, y in ((was_u, was), (then_u, then)))
            less, more = (np.bincount(k, c, classes**2).reshape(classes, classes) for k in keys)
            tried = between + (more - less)
            if likelihood(tried) > now + least:
                between, now = tried, likelihood(tried)
                break
            of[us] = old
            order = order[: len(order) // 2]
    return of, now - before


def settled(pairs: DataFrame, of: np.ndarray, between: np.ndarray, chosen: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The classes, and the pairs between them, after the few ``chosen`` units moved one after the other until none gains by it.

    Only the pairs among them and the classes next to them are gathered.
    """
    classes, size = len(between), len(chosen)
    place = np.full(len(of), -1)
    place[chosen] = np.arange(size)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {c: [] for c in ("mine", "near", "pair", "n")}
        for side, length, other, n in _rows(batches):
            ours = place[side // 2] >= 0
            if ours.any():
                other, n = (x[np.repeat(ours, length)] for x in (other, n))
                side, length = side[ours], length[ours]
                units, _, near = _near(side, length, other, n, of, classes)
                among = np.flatnonzero(np.repeat(side % 2 == 0, length) & (place[other] >= 0))
                pair = np.repeat(place[side // 2] * size, length)[among] + place[other[among]]
                for c, x in zip(found, (place[units], near, pair, n[among].astype(np.float64))):
                    found[c].append(x.tobytes())
        yield pa.RecordBatch.from_pydict(found, pa.schema([(c, pa.binary()) for c in found]))

    near, among = np.zeros((size, 2, classes)), np.zeros(size * size)
    for part in pairs.mapInArrow(count, "mine binary, near binary, pair binary, n binary").toArrow().to_pylist():
        near[np.frombuffer(part["mine"], np.int64)] = np.frombuffer(part["near"]).reshape(-1, 2, classes)
        among[np.frombuffer(part["pair"], np.int64)] = np.frombuffer(part["n"])
    among, now, between = among.reshape(size, size), of[chosen], between.copy()
    after, before, own = near[:, 0], near[:, 1], np.diagonal(among)
    moved = True
    while moved:
        moved = False
        for k in np.flatnonzero(may_move(after, before, own, now, between)):
            [new], [gain] = best_moves(after[k : k + 1], before[k : k + 1], own[k : k + 1], now[k : k + 1], between)
            if gain > least:
                old, twice, follows, leads = now[k], own[k], after[k].copy(), before[k].copy()
                follows[old] -= twice
                leads[old] -= twice
                for c, sign in ((old, -1), (new, 1)):
                    between[c] += sign * follows
                    between[:, c] += sign * leads
                    between[c, c] += sign * twice
                    after[:, c] += sign * among[:, k]
                    before[:, c] += sign * among[k]
                now[k], moved = new, True
    of = of.copy()
    of[chosen] = now
    return of, between


def exchange_classes(pairs: DataFrame, counts: np.ndarray, classes: int = CLASSES) -> tuple[np.ndarray, np.ndarray]:
    """The class of each unit, and how often each class follows each other one, once no move of a unit is of use.

    In a sweep every task goes through its own units once.  Going on until none of
    them moves would only fit them to classes that other tasks change.  While many
    units move, all moves are made, or those of the better half of the tasks where they
    spoil each other, and so on down to the best task; one job tries all these choices.
    After that, and for the last few moves, units that moved lately settle one after the other.
    """
    # Few tasks that each have many units settle sooner than many that do not know of each other's moves.
    pairs = pairs.coalesce(max(pairs.sparkSession.sparkContext.defaultParallelism, -(-pairs.count() // TASK_ROWS)))
    start = np.empty(len(counts), np.int64)
    start[np.argsort(-counts, kind="stable")] = np.minimum(np.arange(len(counts)), classes - 1)
    of, between = np.zeros_like(start), np.zeros((classes, classes))
    between[0, 0] = counts.sum()  # every token follows one other
    [between], of = class_pairs(pairs, of, between, [start]), start
    least = 1e-12 * float(_gain(between.sum())) + 1e-9  # less than this is rounding
    lately = np.zeros(0, np.int64)
    while True:

        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            new, gain = _improved(_rows(batches), of, between, least)
            unit = np.flatnonzero(new != of)
            yield pa.RecordBatch.from_pydict({"unit": unit, "class": new[unit], "gain": np.full(len(unit), gain)})

        found = pairs.mapInArrow(look, "unit bigint, class bigint, gain double").toArrow()
        unit, new, gain = (found[c].to_numpy() for c in ("unit", "class", "gain"))
        if not len(unit):
            return of, between
        if len(unit) > SETTLED:
            gains, choices = np.unique(gain), []
            while len(gains):
                made = gain >= gains[0]
                choices.append(of.copy())
                choices[-1][unit[made]] = new[made]
                gains = gains[-(len(gains) // 2) :] if len(gains) > 1 else []
            tried = class_pairs(pairs, of, between, choices)
            # The best task alone always improves on what was.
            best = next((i for i, t in enumerate(tried) if likelihood(t) > likelihood(between) + least), -1)
            of, between = choices[best], tried[best]
            unit = unit[np.argsort(-counts[unit], kind="stable")]
        lately = np.append(unit, lately[~np.isin(lately, unit)])[:SETTLED]
        of, between = settled(pairs, of, between, lately, least)


@dataclass(frozen=True)
class Counts:
    """How often common words occur, by the 128 bits of their hashes."""

    first: np.ndarray
    second: np.ndarray
    n: np.ndarray

    @staticmethod
    def _hashed(ws: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, ws)), np.uint64).reshape(-1, 2)

    @classmethod
    def of(cls, ws: list[bytes], n: np.ndarray) -> Counts:
        found = cls._hashed(ws)
        order = np.argsort(found[:, 0])
        return cls(found[order, 0], found[order, 1], n[order])

    def find(self, ws: list[bytes]) -> np.ndarray:
        """The count of each word, 0 for others."""
        if not len(self.n):
            return np.zeros(len(ws), np.int64)
        found = self._hashed(ws)
        at = np.minimum(np.searchsorted(self.first, found[:, 0]), len(self.n) - 1)
        return np.where((self.first[at] == found[:, 0]) & (self.second[at] == found[:, 1]), self.n[at], 0)


@dataclass(frozen=True)
class ClassModel:
    """``step[a, b]``: log10 probability of class b after a, less log10 of b's tokens; ``unknown``: of a new word in b."""

    units: Units
    classes: np.ndarray
    step: np.ndarray
    unknown: np.ndarray
    tokens: int
    types: int
    sent: Counts


def learn(docs: DataFrame, counts: DataFrame, text: str = "text") -> ClassModel:
    """Clusters the units of the training ``docs``, whose words ``counts`` has in full, and estimates the model."""
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    whole = F.col("n") >= UNIT_COUNT
    unit = F.when(whole, F.col("word")).otherwise(F.expr("substring(word, greatest(length(word) - 2, 1), 3)"))
    found = counts.groupBy(whole.alias("whole"), unit.alias("unit")).agg(F.sum("n").alias("n"), F.count("*").alias("types"))
    kept = found.where(F.col("n") >= UNIT_COUNT).toArrow()
    is_whole, keys = kept["whole"].to_numpy(), hashes(kept["unit"].to_pylist())
    order = np.lexsort((keys, ~is_whole))
    units = Units(keys[order][is_whole[order]], keys[order][~is_whole[order]])
    unit_tokens, unit_types = (np.append(n[order], total - n.sum()) for n, total in ((kept["n"].to_numpy(), tokens), (kept["types"].to_numpy(), types)))
    classes, pairs = exchange_classes(unit_pairs(docs, units, text), unit_tokens)
    between = pairs + 0.1
    size = np.maximum(pairs.sum(0), 1)
    step = np.log10(between / between.sum(1, keepdims=True)) - np.log10(size)
    unknown = np.log10(np.maximum(DISCOUNT * np.bincount(classes, unit_types, CLASSES), DISCOUNT))
    sent = counts.where(F.col("n") >= max(tokens * SENT_SHARE, 1)).toArrow()
    return ClassModel(units, classes, step, unknown, tokens, types, Counts.of(sent["word"].to_pylist(), sent["n"].to_numpy()))


def score(docs: DataFrame, model: ClassModel, counts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document its key, tokens, known tokens, unigram score and model score (log10 probabilities).

    A null or empty text is an end token alone.  Repeated rows are scored one
    by one.  ``docs`` must give the same rows in the same order when a lost
    task is run again, as stored tables and checkpoints do.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, row = sent.value, TaskContext.get().partitionId() << 40
        for batch in _small(batches):
            coded, at, sizes = tokens(batch, text)
            distinct = coded.to_pylist()
            n, of = m.sent.find(distinct), m.classes[m.units.of(distinct)]
            known, last = n > 0, np.cumsum(sizes) - 1
            c = of[at]
            before = np.append(0, c[:-1])
            before[last - sizes + 1] = c[last[0]]  # a text starts after an end
            own_base, own_score = np.where(known, np.log10(n + 1), 0), np.where(known, np.log10(np.maximum(n - DISCOUNT, 0.1)), 0)
            figures = [sizes, *(np.add.reduceat(x, last - sizes + 1) for x in (known[at].astype(np.int64), own_base[at], own_score[at] + m.step[before, c]))]
            text_of = np.repeat(np.arange(len(batch)), sizes)
            rare = ~known[at]
            pair, times = np.unique(text_of[rare] * len(distinct) + at[rare], return_counts=True)
            text_of, word = np.divmod(pair, len(distinct))
            # Besides its unknown words, a document has a row with its figures, under a word that no text has.
            heads = np.arange(len(batch))
            own = pa.StructArray.from_arrays([batch.column(0), *map(pa.array, figures)], ["key", "n_tokens", "n_known", "base", "score"])
            yield pa.RecordBatch.from_arrays([
                pa.array(row + np.append(text_of, heads)),
                pa.concat_arrays([coded.take(pa.array(word)), pa.array([b"\n%d" % (row + k) for k in heads.tolist()], pa.binary())]),
                pa.array(np.append(times, np.zeros_like(heads))),
                pa.array(np.append(m.unknown[of[word]], np.zeros(len(heads)))),
                pa.concat_arrays([pa.nulls(len(word), own.type), own]),
            ], ["row", "word", "times", "unknown", "own"])
            row += len(batch)

    kind = dict(docs.dtypes)[key]
    fields = f"struct<key:{kind},n_tokens:bigint,n_known:bigint,base:double,score:double>"
    found = docs.select(key, text).mapInArrow(
        measure, f"row bigint, word binary, times bigint, unknown double, own {fields}"
    ).join(counts, "word", "left")
    seen = F.coalesce("n", F.lit(0))
    sums = found.groupBy("row").agg(
        F.any_value("own", F.lit(True)).alias("own"),
        F.sum(F.when(seen > 0, F.col("times")).otherwise(0)).alias("known"),
        F.sum(F.col("times") * F.log10(seen + 1)).alias("base"),
        F.sum(F.col("times") * F.when(seen > 0, F.log10(seen - DISCOUNT)).otherwise(F.col("unknown"))).alias("score"),
    )
    total = float(np.log10(model.tokens + model.types + 1))
    return sums.select(
        F.col("own.key").alias(key), "own.n_tokens", (F.col("own.n_known") + F.col("known")).alias("n_known"),
        (F.col("own.base") + F.col("base") - F.col("own.n_tokens") * total).alias("base_score"),
        (F.col("own.score") + F.col("score")).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document under a model of the documents outside one fold in seven."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    training = docs.where(fold_of("doc_id", 7) != 2)
    counts = cut_lineage(word_counts(training))
    model = learn(training, counts)
    return score(docs, model, counts).select(
        "doc_id", (fold_of("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
