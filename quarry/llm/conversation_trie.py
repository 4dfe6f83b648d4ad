"""The prefixes that conversations share, and the tokens that caching them would save.

Every distinct run of first turns is a node of a trie.  Turns between two
branchings lie in one chain, so the trie has at most two chains for each
conversation.  Its shape is written as balanced parentheses: the close of a chain
delimits its subtree, the number of ``()`` up to a place counts leaves, and
cumulative arrays give the savings.

The chains are spread over shards of whole subtrees.  Subtrees of few
conversations go where there is room.  The spines above them, which many
conversations share, form a small trie of their own, in which a stub stands for
all the subtrees below a chain.  With T turns, a subtree has at most sqrt(T)
conversations and the spines at most sqrt(T) nodes, so no task holds more than a
small part of the trie, whatever conversations look like.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.relational import with_index
from quarry.session import cut_lineage

#: Turns of a conversation whose running sums one task works out.
RUN = 1024
#: Conversation ids written into one text on the way to their digest.
IDS = 4096
#: Chains in a shard, if no subtree has more.
SHARD = 200_000


def number_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Each turn by its place: key, ``depth`` (from 1), two hashes of role and text (``first``, ``second``) and ``chars``.

    Turns go by ``turn``, null first; equal numbers by the openings of role and
    text, then by hash.  Null roles and texts are empty.  Turns without a key
    are left out.  One conversation may fill any number of tasks.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    told = turns.where(F.col(key).isNotNull()).select(
        key, "turn", F.substring(role, 1, 64).alias("role"), F.substring(text, 1, 64).alias("text"),
        F.xxhash64(role, text).alias("first"), F.xxhash64(F.lit(1), text, role).alias("second"), F.length(text).cast("bigint").alias("chars"),
    )
    placed = with_index(told, [key, "turn", "role", "text", "first"], "row")
    begins = placed.groupBy(key).agg(F.min("row").alias("begin"))
    return placed.join(begins, key).select(key, (F.col("row") - F.col("begin") + 1).alias("depth"), "first", "second", "chars")


def _prefixes(turns: DataFrame, key: str) -> DataFrame:
    """For every turn the ``node`` of all turns up to it, the node ``above``, its ``chars``, and ``upto``: those up to it.

    A node's 128 bits are the exclusive or of its turns' hashes, each taken with
    its depth.  So long conversations can be summed in parts.
    """
    own = turns.select(
        F.col(key).alias("key"), "depth", F.floor(F.col("depth") / RUN).alias("run"), "chars",
        F.xxhash64("depth", "first").alias("x"), F.xxhash64("second", "depth").alias("y"),
    )
    sums = {"a": F.bit_xor("x"), "b": F.bit_xor("y"), "upto": F.sum("chars")}
    here = Window.partitionBy("key", "run").orderBy("depth")
    before = Window.partitionBy("key").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = own.groupBy("key", "run").agg(*[s.alias(c) for c, s in (("x", sums["a"]), ("y", sums["b"]), ("chars", sums["upto"]))])
    carried = runs.select("key", "run", *[F.coalesce(s.over(before), F.lit(0)).alias(f"{c}_before") for c, s in sums.items()])
    found = own.withColumns({c: s.over(here) for c, s in sums.items()}).join(carried, ["key", "run"])
    a, b = (F.col(c).bitwiseXOR(F.col(f"{c}_before")) for c in "ab")
    return found.select(
        "key", "depth", "chars", (F.col("upto") + F.col("upto_before")).alias("upto"), F.struct(a.alias("a"), b.alias("b")).alias("node"),
        F.struct(a.bitwiseXOR(F.col("x")).alias("a"), b.bitwiseXOR(F.col("y")).alias("b")).alias("above"),
    )


class Parentheses:
    """A forest as balanced parentheses, with the least excess of every block of them and of pairs of blocks, level by level."""

    BLOCK = 64

    def __init__(self, parent: np.ndarray):
        """``parent[i]`` is the place of node i's parent, or -1."""
        below: dict[int, list[int]] = defaultdict(list)
        for i, p in enumerate(parent.tolist()):
            below[p].append(i)
        opened, order, waiting = bytearray(), [], below[-1][::-1]
        while waiting:
            i = waiting.pop()
            opened.append(i >= 0)
            if i >= 0:
                order.append(i)
                waiting.append(-1)
                waiting += below.get(i, ())
        self.order = np.array(order, np.int64)  # nodes by their opening parenthesis
        self.opened = np.frombuffer(opened, np.uint8).astype(np.int64)
        self.excess = np.cumsum(2 * self.opened - 1)
        blocks = 1 << max(-(-len(opened) // self.BLOCK) - 1, 0).bit_length()
        padded = np.zeros(blocks * self.BLOCK, np.int64)
        padded[: len(opened)] = self.excess
        self.lowest = [padded.reshape(-1, self.BLOCK).min(1)]
        while len(self.lowest[-1]) > 1:
            self.lowest.append(self.lowest[-1].reshape(-1, 2).min(1))

    def _scan(self, at: np.ndarray, excess: np.ndarray) -> np.ndarray:
        """The first place from ``at`` on, within its block, with that excess, or -1."""
        found, left = np.full(len(at), -1), np.arange(len(at))
        last = np.minimum(at // self.BLOCK * self.BLOCK + self.BLOCK, len(self.excess))
        while len(left := left[at[left] < last[left]]):
            hit = self.excess[at[left]] == excess[left]
            found[left[hit]] = at[left[hit]]
            left = left[~hit]
            at = at + 1
        return found

    def close(self, opens: np.ndarray) -> np.ndarray:
        """Where the parentheses that open at ``opens`` close."""
        excess = self.excess[opens] - 1
        found = self._scan(opens, excess)
        left, block = np.flatnonzero(found < 0), opens // self.BLOCK
        for level, lowest in enumerate(self.lowest[:-1]):
            # Up until the block to the right reaches the excess, then down to the first that does.
            beside = block[left] + 1
            hit = (beside % 2 == 1) & (lowest[np.minimum(beside, len(lowest) - 1)] <= excess[left])
            of, into = left[hit], beside[hit]
            for under in self.lowest[:level][::-1]:
                into = 2 * into + (under[2 * into] > excess[of])
            found[of] = self._scan(into * self.BLOCK, excess[of])
            left = left[~hit]
            block = block // 2
        return found

    def subtree_sums(self, *own: np.ndarray) -> list[np.ndarray]:
        """Leaves in the subtree of every node, then the sums of each ``own`` over it."""
        opens = np.flatnonzero(self.opened)
        closes = self.close(opens)
        leaf = np.append(self.opened[:-1] > self.opened[1:], False)
        leaves = np.append(0, np.cumsum(leaf))
        last = np.cumsum(self.opened)[closes]
        sums = [leaves[closes + 1] - leaves[opens]]
        for values in own:
            upto = np.append(0, np.cumsum(values[self.order]))
            sums.append(upto[last] - upto[:-1])
        out = [np.empty(len(opens), np.int64) for _ in sums]
        for made, s in zip(out, sums):
            made[self.order] = s
        return out


CHAIN = "conv bigint, n bigint, a bigint, b bigint, above_a bigint, above_b bigint, children bigint, leaves bigint, saved bigint"


def _measured(chains: DataFrame) -> DataFrame:
    """Children, leaves and savings of whole subtrees, of which each stands under one ``home``."""
    names = [f.split()[0] for f in CHAIN.split(", ")]

    def measure(rows: pa.Table) -> pa.RecordBatch:
        c = {n: rows[n].to_numpy() for n in names[2:]}
        place = {node: i for i, node in enumerate(zip(c["a"].tolist(), c["b"].tolist()))}
        parent = np.array([place.get(p, -1) for p in zip(c["above_a"].tolist(), c["above_b"].tolist())], np.int64)
        leaves, more, saved = Parentheses(parent).subtree_sums(c["leaves"], c["saved"])
        children = np.bincount(parent + 1, 1 + c["children"], len(parent) + 1)[1:].astype(np.int64)
        made = [rows["conv"].combine_chunks(), rows["n"].combine_chunks(), *map(pa.array, (children, leaves + more, saved))]
        return pa.RecordBatch.from_arrays(made, ["conv", "n", "children", "leaves", "saved"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= SHARD:
                rows = pa.Table.from_batches(waiting)
                home = rows["home"].to_numpy()
                whole = int(np.flatnonzero(home != home[-1])[-1]) + 1 if home[0] != home[-1] else 0
                if whole:
                    yield measure(rows.slice(0, whole))
                    waiting = rows.slice(whole).to_batches()
        if waiting:
            yield measure(pa.Table.from_batches(waiting))

    ordered = chains.select(*names, "home").repartition("home").sortWithinPartitions("home")
    return ordered.mapInArrow(run, "conv bigint, n bigint, children bigint, leaves bigint, saved bigint")


def _id_digests(ends: DataFrame) -> DataFrame:
    """``(node, digest)``: SHA-256 of the ``key`` values of each node, ascending, comma-joined.

    Ids are first joined in blocks, so that the task which must digest all of a
    node's ids in order gets few rows and holds one at a time.
    """
    placed = with_index(ends, ["node", "key"], "row")
    block = F.floor(F.col("row") / IDS).alias("block")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("key")), lambda k: k.cast("string")), ",").alias("ids")
    blocks = placed.groupBy("node", block).agg(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*[c.to_pylist() for c in batch.columns]):
                if (a, b) == current:
                    digest.update(b"," + ids.encode())
                    continue
                if current:
                    done.append((*current, digest.hexdigest()))
                current, digest = (a, b), hashlib.sha256(ids.encode())
            yield batch_of(done)
        if current:
            yield batch_of([(*current, digest.hexdigest())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(zip(*rows) if rows else ((), (), ()), (pa.int64(), pa.int64(), pa.string()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["a", "b", "digest"])

    ordered = blocks.repartition("node").sortWithinPartitions("node", "block").select("node.a", "node.b", "ids")
    return ordered.mapInArrow(run, "a bigint, b bigint, digest string").select(F.struct("a", "b").alias("node"), "digest")


def prefix_trie(turns: DataFrame, conversations: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row for each distinct run of first turns, the empty one included.

    ``turns`` are those of :func:`number_turns`; ``conversations`` holds the keys
    of all conversations, also of those without turns.  Columns: the key of the
    smallest member and ``depth``, which tell nodes apart; ``parent_<key>``;
    ``n_convs``, members; ``n_children``; ``n_leaves``, childless nodes in the
    subtree; ``saved_tokens``, code points that members other than the first
    repeat in the subtree; ``ends_sha256``, digest of the keys of members that
    end here.  Repeated keys count once.  Without conversations there are no rows.
    """
    no_turns = F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"))
    members = conversations.select(F.col(key).alias("key")).where("key IS NOT NULL").distinct()
    paths = cut_lineage(_prefixes(turns, key))
    root = members.agg(F.count("*").alias("n"), F.min("key").alias("conv")).where("n > 0").select(
        no_turns.alias("node"), F.lit(0).cast("bigint").alias("depth"), "n", "conv", F.lit(0).cast("bigint").alias("chars"),
        F.lit(0).cast("bigint").alias("upto"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("above"),
    )
    nodes = cut_lineage(paths.groupBy("node").agg(
        F.min("depth").alias("depth"), F.count("*").alias("n"), F.min("key").alias("conv"), F.max("chars").alias("chars"),
        F.max("upto").alias("upto"), F.min("above").alias("above"),
    ).union(root))
    # Nodes on one path with equally many members have the same ones, so they form a chain.
    chains = nodes.groupBy("conv", "n").agg(
        F.min_by("above", "depth").alias("above"), F.max_by("node", "depth").alias("node"), F.min("depth").alias("top"),
        F.max("depth").alias("bottom"), F.sum("chars").alias("chars"), F.max("upto").alias("upto"),
    )
    few = isqrt(nodes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    over = chains.select(F.col("node").alias("above"), F.col("conv").alias("parent"), F.col("n").alias("parent_n"))
    chains = cut_lineage(chains.join(over, "above", "left"))

    # Fewer than sqrt(T) + 2 nodes have more than ``few`` members.
    spine = nodes.where(F.col("n") > few).select("node", F.lit(True).alias("shared"))
    places = cut_lineage(paths.join(F.broadcast(spine), "node", "left").groupBy("key").agg(
        F.max_by("node", "depth").alias("last"), F.min_by("node", F.when(F.col("shared").isNull(), F.col("depth"))).alias("home")
    ))
    # Ids that no node has: of what is above the root, and of stubs.
    zero, none, stub = (F.lit(i).cast("bigint") for i in (0, -1, -2))
    told = chains.select(
        "conv", "n", "node.a", "node.b", F.coalesce("above.a", none).alias("above_a"), F.coalesce("above.b", none).alias("above_b"),
        zero.alias("children"), zero.alias("leaves"), ((F.col("n") - 1) * F.col("chars")).alias("saved"), "above", "parent_n",
    )
    low = told.where(F.col("n") <= few).join(places.select(F.col("key").alias("conv"), F.xxhash64("home").alias("home")), "conv")
    low = cut_lineage(_measured(low))
    tops = chains.where((F.col("n") <= few) & (F.col("parent_n") > few)).select("conv", "n", "above").join(low, ["conv", "n"])
    stubs = tops.groupBy("above").agg(*[F.sum(c).alias(c) for c in ("leaves", "saved")], F.count("*").alias("children")).select(
        F.lit(None).cast("bigint").alias("conv"), zero.alias("n"), stub.alias("a"), stub.alias("b"),
        "above.a", "above.b", F.col("children") - 1, F.col("leaves") - 1, "saved",
    )
    high = _measured(told.where(F.col("n") > few).select(*[f.split()[0] for f in CHAIN.split(", ")]).union(stubs).withColumn("home", zero))
    measured = low.union(high.where("conv IS NOT NULL"))

    ends = members.join(places, "key", "left").select(F.coalesce("last", no_turns).alias("node"), "key")
    chain = chains.select("conv", "n", "top", "bottom", "parent", F.col("chars").alias("whole"), F.col("upto").alias("end")).join(measured, ["conv", "n"])
    above_here = F.col("upto") - F.col("chars") - (F.col("end") - F.col("whole"))
    return nodes.join(chain, ["conv", "n"]).join(_id_digests(ends), "node", "left").select(
        F.col("conv").alias(key), "depth",
        F.when(F.col("depth") == F.col("top"), F.col("parent")).otherwise(F.col("conv")).alias(f"parent_{key}"),
        F.col("n").alias("n_convs"), F.when(F.col("depth") == F.col("bottom"), F.col("children")).otherwise(1).alias("n_children"),
        F.col("leaves").alias("n_leaves"), (F.col("saved") - (F.col("n") - 1) * above_here).alias("saved_tokens"),
        F.coalesce("digest", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
