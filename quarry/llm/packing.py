"""Packing documents into training sequences of a fixed number of tokens.

Only the lengths matter to where a document goes, and there are no more of them
than a sequence has tokens.  So the packing is decided on the number of
documents of each length, and every document then looks up its place.

First, a reduction by dominance in the manner of Martello and Toth fixes sets of
at most three lengths that are at least as good as any other set with the same
first member.  What is left goes by best fit, longest first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import add_columns, texts
from quarry.llm.vocabularies import ByteTokens, loaded
from quarry.operators.relational import with_index
from quarry.session import cut_lineage, table

ROOM = 2048


def dominant_set(counts: np.ndarray, first: int) -> tuple[int, ...] | None:
    """A set of lengths, ``first`` among them, that no other set with it can beat, or None if there is no proof.

    ``counts[n]`` documents of length n are left; a sequence has room for
    ``len(counts) - 1`` tokens.  Set A beats B if each document of A can take
    the place of documents of B that are together no longer.
    """
    room = len(counts) - 1 - first
    left = counts[: room + 1].copy()
    if first <= room:
        left[first] -= 1
    sizes = np.flatnonzero(left)
    if not len(sizes):
        return (first,)
    longest = int(sizes[-1])
    smallest = np.repeat(sizes[:3], np.minimum(left[sizes[:3]], 3))[:3]
    if longest == room or len(smallest) < 2 or smallest[:2].sum() > room:
        return first, longest
    if len(smallest) == 3 and smallest.sum() <= room:
        return None
    # At most two more documents fit: compare the longest one with all pairs.
    up_to = np.zeros(room + 1, np.int64)  # the longest document up to a length
    up_to[sizes] = sizes
    up_to = np.maximum.accumulate(up_to)
    other = up_to[np.minimum(room - sizes, np.where(left[sizes] > 1, sizes, sizes - 1))]
    pairs = other > 0
    if (sizes + other)[pairs].max() <= longest:
        return first, longest
    second = int(other[-1])
    if second and not (other[pairs] > second).any():
        return first, longest, second
    return None


def fixed_sets(counts: np.ndarray) -> Iterator[tuple[tuple[int, ...], int]]:
    """Dominant sets and how often each is taken, longest documents first; takes them out of ``counts``."""
    for first in range(len(counts) - 1, 0, -1):
        while counts[first]:
            found = dominant_set(counts, first)
            if found is None:
                break
            sizes, each = np.unique(found, return_counts=True)
            times = int((counts[sizes] // each).min())
            counts[sizes] -= each * times
            yield found, times


def plan(counts: np.ndarray) -> list[tuple[int, int, int, int, int, int]]:
    """Where the documents of each length go: ``(length, first, documents, sequence, each, offset)``.

    Of the documents of that length, numbered from 0, those from ``first`` on
    fill ``each`` places one after the other from ``offset`` on, in ``sequence``
    and the sequences after it.
    """
    left, placed, out = counts.astype(np.int64), np.zeros(len(counts), np.int64), []

    def place(length: int, documents: int, sequence: int, each: int, offset: int) -> None:
        out.append((length, int(placed[length]), documents, sequence, each, offset))
        placed[length] += documents

    sequences = 0
    for found, times in fixed_sets(left):
        for i, length in enumerate(found):
            place(length, times, sequences, 1, sum(found[:i]))
        sequences += times
    # Open sequences by the room they have: (first of them, how many).
    room = len(counts) - 1
    open_with: list[list[tuple[int, int]]] = [[] for _ in counts]
    for length in range(room, 0, -1):
        documents, free = int(left[length]), length
        while documents:
            while free <= room and not open_with[free]:
                free += 1
            if free > room:
                first, many, free = sequences, -(-documents // (room // length)), room
                sequences += many
            else:
                first, many = open_with[free].pop()
            each = min(free // length, documents)
            full = min(many, documents // each)
            place(length, full * each, first, each, room - free)
            documents -= full * each
            open_with[free - each * length].append((first, full))
            if full < many:
                open_with[free].append((first + full, many - full))
            free = length
    return out


def pack(pieces: DataFrame, length: str = "length", room: int = ROOM) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each, in as few sequences of ``room`` tokens as it finds.

    ``length`` holds whole numbers from 1 to ``room``.  Pieces lie in a
    sequence without gaps, from 0 on.  Equal rows are packed one by one.
    Columns named like the new ones are replaced.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    # Ids spread pieces of one length over tasks.  Stored pieces are made once and keep their ids.
    stored = cut_lineage(pieces.withColumn("_id", F.monotonically_increasing_id()))
    placed = cut_lineage(with_index(stored, [length, "_id"], "_row"))
    counts = np.zeros(room + 1, np.int64)
    for r in placed.groupBy(F.col(length).alias("n")).count().collect():
        counts[r.n] = r["count"]
    before = np.cumsum(counts) - counts
    rows = [(n, int(before[n]) + first, int(before[n]) + first + many, s, each, at) for n, first, many, s, each, at in plan(counts)]
    places = spark.createDataFrame(rows, f"`{length}` bigint, _from bigint, _to bigint, _sequence bigint, _each bigint, _at bigint")
    # A row for each step of the plan: a few for every length, whatever the number of pieces.
    found = placed.join(F.broadcast(places), length).where((F.col("_row") >= F.col("_from")) & (F.col("_row") < F.col("_to")))
    nth = F.col("_row") - F.col("_from")
    return found.select(
        *pieces.columns, (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
        (F.col("_at") + nth % F.col("_each") * F.col(length)).alias("offset"),
    )


def cut_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", room: int = ROOM, end: int = 0,
    tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.json",
) -> DataFrame:
    """Pieces of at most ``room`` tokens: key, ``piece``, ``start``, ``length`` and ``token_ids`` (unsigned 32-bit integers).

    A document is the ids of its whole text, then ``end``.  Null texts are
    empty; strings of special tokens inside texts are plain text.  Of a longer
    document only the first piece may be shorter than ``room``.
    """

    def prepare():
        tokenizer = loaded(ByteTokens, tokenizer_dir, name)

        def compute(batch):
            made = []
            for t in texts(batch, text):
                ids = np.array([*tokenizer.encode([t])[0], end], "<u4").tobytes()
                first = len(ids) % (4 * room)
                made.append(([ids[:first]] if first else []) + [ids[i : i + 4 * room] for i in range(first, len(ids), 4 * room)])
            return {"_pieces": made}

        return compute

    made = add_columns(docs.select(F.col(key).alias("_key"), text), "_pieces array<binary>", prepare, keep=["_key"])
    found = made.select("_key", F.size("_pieces").alias("_n"), (F.length(F.get("_pieces", F.lit(0))) / 4).cast("bigint").alias("_first"), F.posexplode("_pieces").alias("piece", "token_ids"))
    return found.select(
        F.col("_key").alias(key), "piece", F.when(F.col("piece") == 0, F.lit(0)).otherwise(F.col("_first") + (F.col("piece") - 1) * room).cast("bigint").alias("start"),
        (F.length("token_ids") / 4).cast("bigint").alias("length"), "token_ids",
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, joined from its pieces (at most as many as a sequence has tokens)."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(pieces, F.lit(b""), lambda whole, p: F.concat(whole, p["token_ids"])).alias("token_ids")
    )


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs every document into training sequences and says where each piece lies, with a checksum of its ids."""
    pieces = cut_documents(table(spark, data_dir, "documents"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")))
