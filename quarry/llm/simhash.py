"""Near copies by SimHash: fingerprints, a binary-trie self-join, and connected groups.

Two fingerprints within ``distance`` bits agree on at least one of
``distance + 1`` blocks of bits.  Each distinct fingerprint is dealt out once
per block, rotated so that the block leads.  A task then walks the binary trie
of its rotated fingerprints against itself: it descends through pairs of nodes,
adds up the bits in which they differ, and drops a pair as soon as the sum
exceeds the distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import add_columns, texts
from quarry.operators.graph import connected_components
from quarry.session import cut_lineage, table

SEED = 42
#: Node pairs expanded at once while walking the trie.
PAIRS = 1_000_000


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash of a text's word shingles: each bit is set if over half the shingles' hashes have it."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(len(words) - shingle + 1, 1)
    starts, ends = [0, *ends[: n - 1].tolist()], (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for k in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[k : k + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3, keep: list[str] | None = None) -> DataFrame:
    """Adds ``fingerprint`` (bigint).  Words are split at ASCII white space, A-Z counts as a-z.

    A text of fewer words than a shingle is one shingle; null texts and texts without words have fingerprint 0.
    """
    return add_columns(
        docs, "fingerprint bigint",
        lambda: lambda batch: {"fingerprint": [fingerprint(t, shingle) for t in texts(batch, text)]}, keep,
    )


def _labels(a: np.ndarray, b: np.ndarray, label: np.ndarray) -> np.ndarray:
    """The smallest index in the group of each item, after adding the links ``a``-``b``."""
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        while (new[new] != new).any():
            new = new[new]
        new = new[label]
        if (new == label).all():
            return label
        label = new


def linked_within(keys: np.ndarray, distance: int, shared: int) -> np.ndarray:
    """Groups sorted distinct 64-bit ``keys`` that agree on the first ``shared`` bits and differ in up to ``distance``.

    Returns for each key the index of the first key of its group.  The trie's
    nodes are ranges of the sorted keys.  A pair of nodes whose keys are all in
    one group already needs no further descent.
    """
    n = len(keys)
    label = np.arange(n)
    if n < 2:
        return label
    ones = np.stack([np.append(0, np.cumsum(keys >> np.uint64(63 - d) & np.uint64(1))) for d in range(64)]).astype(np.int64)
    cuts = np.flatnonzero(keys[1:] >> np.uint64(64 - shared) != keys[:-1] >> np.uint64(64 - shared)) + 1 if shared else []
    lo, hi = np.concatenate(([0], cuts)).astype(np.int64), np.concatenate((cuts, [n])).astype(np.int64)
    many = hi - lo > 1
    lo, hi = lo[many], hi[many]
    # One level of node pairs: the range of a, the range of b, and the bits in which their paths differ.
    stack = [(shared, np.stack([lo, hi, lo, hi, np.zeros_like(lo)]))]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > PAIRS:
            stack.append((depth, pairs[:, PAIRS:]))
            pairs = pairs[:, :PAIRS]
        changes = np.append(0, np.cumsum(label[1:] != label[:-1]))
        a0, a1, b0, b1, _ = pairs
        one_group = (label[a0] == label[b0]) & (changes[a1 - 1] == changes[a0]) & (changes[b1 - 1] == changes[b0])
        leaves = (a1 - a0 == 1) & (b1 - b0 == 1)
        x, y = a0[leaves & ~one_group], b0[leaves & ~one_group]
        near = np.bitwise_count(keys[x] ^ keys[y]) <= distance
        if near.any():
            label = _labels(x[near], y[near], label)
        a0, a1, b0, b1, bits = pairs[:, ~leaves & ~one_group]
        if not len(a0):
            continue
        am, bm = a1 - (ones[depth, a1] - ones[depth, a0]), b1 - (ones[depth, b1] - ones[depth, b0])
        mixed = a0 != b0  # a node with itself has its mixed halves once
        halves = np.concatenate([
            np.stack([a0, am, b0, bm, bits]), np.stack([am, a1, bm, b1, bits]), np.stack([a0, am, bm, b1, bits + 1]),
            np.stack([am, a1, b0, bm, bits + 1])[:, mixed],
        ], axis=1)
        p0, p1, q0, q1, bits = halves
        live = (p1 > p0) & (q1 > q0) & (bits <= distance) & ((p0 != q0) | (p1 - p0 > 1))
        if live.any():
            stack.append((depth + 1, halves[:, live]))
    return label


def _links(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b.column("block").to_numpy(), b.column("fingerprint").to_numpy()) for b in batches]
        if not held:
            return
        blocks, prints = (np.concatenate(x) for x in zip(*held))
        for block in np.unique(blocks).tolist():
            start, width = _block(block, distance)
            own = prints[blocks == block].view(np.uint64)
            keys = np.sort(own << np.uint64(start) | own >> np.uint64(64 - start) if start else own)
            label = linked_within(keys, distance, width)
            keys = (keys >> np.uint64(start) | keys << np.uint64(64 - start) if start else keys).view(np.int64)
            linked = np.flatnonzero(label != np.arange(len(keys)))
            yield pa.RecordBatch.from_arrays([pa.array(keys[linked]), pa.array(keys[label[linked]])], ["src", "dst"])

    return run


def _block(block: int, distance: int) -> tuple[int, int]:
    """First bit and width of one of the ``distance + 1`` blocks of 64 bits."""
    start = 64 * block // (distance + 1)
    return start, 64 * (block + 1) // (distance + 1) - start


def link_fingerprints(distinct: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``(src, dst)`` that connect all of the distinct fingerprints within ``distance`` bits of each other."""
    dealt = []
    for block in range(distance + 1):
        start, width = _block(block, distance)
        value = F.shiftrightunsigned(F.shiftleft("fingerprint", start), 64 - width)
        dealt.append(F.struct(F.lit(block).alias("block"), value.alias("value")))
    rows = distinct.select("fingerprint", F.explode(F.array(*dealt)).alias("b")).select("fingerprint", "b.block", "b.value")
    return rows.repartition("block", "value").select("block", "fingerprint").mapInArrow(_links(distance), "src bigint, dst bigint")


def near_copy_groups(docs: DataFrame, key: str = "doc_id", distance: int = 3) -> DataFrame:
    """``(fingerprint, component_id, component, first)`` for the fingerprints of ``docs``.

    Fingerprints within ``distance`` bits are linked, and links chain.  The
    group's id is the smallest key of its documents, null if none has one;
    ``first`` is the smallest key with the fingerprint itself.
    """
    distinct = cut_lineage(docs.groupBy("fingerprint").agg(F.min(key).alias("first")))
    nodes = distinct.select(F.col("fingerprint").alias("id"), "first")
    groups = cut_lineage(connected_components(nodes, link_fingerprints(distinct, distance)).join(nodes, "id"))
    least = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    return groups.join(least, "component").select(F.col("id").alias("fingerprint"), "component_id", "component", "first")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """The documents without near copies: of each group the row with the smallest key stays, whole and unchanged.

    Rows without a key stay only where their whole group has none; of rows that
    repeat the smallest key, one stays.  Documents without words form one group.
    """
    # The caller's columns get names that cannot meet those made here.
    own = {c: "_key" if c == key else "_text" if c == text else f"_own{i}" for i, c in enumerate(docs.columns)}
    rows = docs.toDF(*own.values())
    prints = cut_lineage(fingerprints(rows, "_text", shingle, keep=["_key"]))
    # One key and fingerprint of each group is chosen first, so that copies are dropped before any text moves to another task's group.
    groups = near_copy_groups(prints, "_key", distance).where(F.col("first").eqNullSafe(F.col("component_id")))
    chosen = groups.groupBy("component", "component_id").agg(F.min("fingerprint").alias("_print"))
    marked = fingerprints(rows, "_text", shingle)
    same = (F.col("fingerprint") == F.col("_print")) & F.col("_key").eqNullSafe(F.col("component_id"))
    order = Window.partitionBy("component").orderBy("_key")
    left = marked.join(chosen, same).withColumn("_place", F.row_number().over(order)).where("_place = 1")
    return left.select(*[F.col(made).alias(c) for c, made in own.items()])


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and the smallest id among the near copies it is linked with."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    prints = cut_lineage(fingerprints(docs, keep=["doc_id"]))
    return prints.join(near_copy_groups(prints), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
