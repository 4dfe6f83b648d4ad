"""Finding benchmark passages in training documents with an FM-index per shard.

A shard is a batch of documents within one task.  Its words that occur in no
benchmark item cannot be part of a shared phrase, so the index covers the runs
of benchmark words that are long enough to hold one.  Every phrase of the
benchmark is then searched backwards in the index, its occurrences are located,
and overlapping ones merge into spans of words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import add_columns, texts
from quarry.llm.fm_index import FMIndex
from quarry.session import table

#: Words of benchmark text sent to the tasks at once, and characters of documents in one index.
BLOCK_WORDS, SHARD_CHARACTERS = 2_000_000, 16_000_000
#: Lower-cases A-Z and blanks every other ASCII character that is neither a letter nor a digit.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class Phrases:
    """The distinct windows of ``size`` words of some benchmark items, numbered by word and by item."""

    def __init__(self, items: list[tuple[str, list[bytes]]], size: int):
        self.vocabulary = {w: i + 2 for i, w in enumerate(dict.fromkeys(w for _, ws in items for w in ws))}
        self.names = [name for name, _ in items]
        windows: dict[tuple[int, ...], set[int]] = {}
        for k, (_, ws) in enumerate(items):
            ids = tuple(self.vocabulary[w] for w in ws)
            for i in range(max(len(ids) - size, 0) + 1):
                windows.setdefault(ids[i : i + size], set()).add(k)
        self.groups = []  # for each length: windows, and the items of each as slices of one array
        for n in sorted({len(w) for w in windows}):
            own = [(w, sorted(ks)) for w, ks in windows.items() if len(w) == n]
            ends = np.cumsum([0] + [len(ks) for _, ks in own])
            self.groups.append((n, np.array([w for w, _ in own]), ends, np.array([k for _, ks in own for k in ks])))


def _ranges(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All integers of the ranges, and for each the number of its range."""
    sizes = end - first
    of = np.repeat(np.arange(len(first)), sizes)
    return np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[of], of


def _occurrences(symbols: np.ndarray, phrases: Phrases) -> Iterator[tuple[int, np.ndarray, np.ndarray, tuple]]:
    """For each phrase length: where phrases start in ``symbols``, and which phrases these are."""
    known = symbols > 1
    edges = np.flatnonzero(np.diff(np.concatenate(([0], known, [0]))))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= phrases.groups[0][0]
    if not long.any():
        return
    # Runs are joined with a separator (1); ``place`` leads back to the positions in ``symbols``.
    place, _ = _ranges(starts[long], ends[long] + 1)
    kept = np.append(symbols, 1)[place]
    index = FMIndex(np.where(kept > 1, kept, 1))
    for size, windows, item_ends, items in phrases.groups:
        first, end = index.search(windows)
        rows, which = _ranges(first, end)
        yield size, place[index.locate(rows)], which, (item_ends, items)


def _scan(docs: DataFrame, text: str, phrases: Phrases, keep: list[str] | None) -> DataFrame:
    """One pass over the documents with one block of the benchmark; adds to what earlier passes found."""
    sent = docs.sparkSession.sparkContext.broadcast(phrases)
    again = "found_items" in docs.columns

    def shard(batch_texts: list[str], earlier: list, found: Phrases) -> tuple[list, list, list]:
        get, counts, parts = found.vocabulary.get, [], []
        for t in batch_texts:
            ws = words(t)
            counts.append(len(ws))
            parts.append(np.fromiter(map(get, ws, repeat(1)), np.int64, len(ws)))
            parts.append(np.ones(1, np.int64))
        symbols = np.concatenate(parts)
        first = np.cumsum([0] + [n + 1 for n in counts])
        cover, pairs = np.zeros(len(symbols) + 1, np.int64), [np.zeros(0, np.int64)]
        for d, spans in enumerate(earlier):
            for a, b in spans:
                cover[first[d] + a] += 1
                cover[first[d] + b] -= 1
        for size, at, which, (item_ends, items) in _occurrences(symbols, found):
            np.add.at(cover, at, 1)
            np.add.at(cover, at + size, -1)
            doc = np.searchsorted(first, at, "right") - 1
            seen = np.unique(doc * len(item_ends) + which)  # a phrase counts once in a document
            doc, which = seen // len(item_ends), seen % len(item_ends)
            k, of = _ranges(item_ends[which], item_ends[which + 1])
            pairs.append(np.unique(doc[of] * len(found.names) + items[k]))
        spans: list[list] = [[] for _ in counts]
        hits: list[list] = [[] for _ in counts]
        edges = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(cover) > 0, [0])).astype(np.int8)))
        owner = np.searchsorted(first, edges[::2], "right") - 1
        for d, a, b in zip(owner.tolist(), edges[::2].tolist(), edges[1::2].tolist()):
            spans[d].append([a - int(first[d]), b - int(first[d])])
        for pair in np.unique(np.concatenate(pairs)).tolist():
            hits[pair // len(found.names)].append(found.names[pair % len(found.names)])
        return counts, spans, hits

    def prepare():
        found = sent.value

        def compute(batch):
            whole = texts(batch, text)
            spans = batch.column("found_spans").to_pylist() if again else [[] for _ in whole]
            items = batch.column("found_items").to_pylist() if again else [[] for _ in whole]
            out: tuple[list, list, list] = ([], [], [])
            a = size = 0
            for b, t in enumerate(whole, 1):
                size += len(t)
                if size >= SHARD_CHARACTERS or b == len(whole):
                    for kept, new in zip(out, shard(whole[a:b], spans[a:b], found)):
                        kept += new
                    a, size = b, 0
            merged = [sorted({*old, *new}) if old else sorted(set(new)) for old, new in zip(items, out[2])]
            return {"n_words": out[0], "found_spans": out[1], "found_items": merged}

        return compute

    return add_columns(docs, "n_words bigint, found_spans array<array<bigint>>, found_items array<string>", prepare, keep)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    size: int = 13, keep: list[str] | None = None,
) -> DataFrame:
    """Adds what each whole document shares with the benchmark's items.

    Shared is any run of ``size`` words of an item, or the whole item if it has
    fewer.  New columns: ``n_words``; ``found_spans``, the shared words as
    merged, ordered ``[start, end)`` word offsets; ``found_items``, the distinct
    ids of the items, as sorted strings.  Null and empty documents share nothing.
    Items without an id or without words take no part; rows that repeat an id
    count as one item.  The benchmark goes to the tasks in blocks of bounded
    size, and each block adds to what the earlier ones found.
    """
    result = docs.drop("n_words", "found_spans", "found_items")
    block: list[tuple[str, list[bytes]]] = []
    total = passes = 0
    rows = benchmark.select(F.col(item).cast("string"), F.col(item_text)).where(F.col(item).isNotNull())
    columns = None if keep is None else [*keep, text]
    for name, item_words in ((r[0], words(r[1])) for r in rows.toLocalIterator()):
        if item_words:
            block.append((name, item_words))
            total += len(item_words)
        if total >= BLOCK_WORDS:
            result, block, total, passes = _scan(result, text, Phrases(block, size), columns), [], 0, passes + 1
    if block or not passes:
        result = _scan(result, text, Phrases(block or [("", [b" "])], size), keep)
    return result


def with_verdict(found: DataFrame) -> DataFrame:
    """Adds ``n_hit`` and ``contaminated``: at least one word in twenty lies in a shared passage."""
    n_hit = F.aggregate("found_spans", F.lit(0).cast("bigint"), lambda n, s: n + s[1] - s[0])
    return found.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))
    )


def keep_clean(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that do not count as contaminated, unchanged."""
    own = {c: "_text" if c == text else f"_own{i}" for i, c in enumerate(docs.columns)}
    found = with_verdict(find_contamination(docs.toDF(*own.values()), benchmark, "_text"))
    return found.where(~F.col("contaminated")).select(*[F.col(made).alias(c) for c, made in own.items()])


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items found in every document, and whether it counts as contaminated."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_verdict(find_contamination(docs, table(spark, data_dir, "benchmark"), keep=["doc_id"]))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("found_items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "found_items").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )
