"""Approximate nearest neighbours by largest inner product, with multiprobe p-stable hashing.

Vectors of one value count as one.  Each table hashes a vector by a few Gaussian
projections cut into intervals.  A query visits the buckets around its own in
the order in which they are likely to hold near vectors, and every visited
bucket returns its best members by exact inner product.  Buckets and the queries
that visit them are split into blocks, so that no task holds a whole large one.

Members are hashed in bands of similar length, so that a few long vectors do not
push all others into one bucket.  Where the buckets that a query visits hold too
few members of a band, the query is compared with the whole band.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import add_columns
from quarry.session import cut_lineage, table


@dataclass(frozen=True)
class Hashing:
    """``tables`` times ``functions`` projections with intervals of ``width``; a query visits ``probes`` buckets a table."""

    tables: int = 3
    functions: int = 4
    width: float = 1.5
    probes: int = 36
    seed: int = 7
    block: int = 8192

    def positions(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Where each vector falls on each projection of a table, in intervals."""
        draw = np.random.default_rng([self.seed, table])
        directions = draw.normal(size=(self.functions, vectors.shape[1]))
        return (vectors @ directions.T + draw.uniform(0, self.width, self.functions)) / self.width

    def buckets(self, cells: np.ndarray) -> np.ndarray:
        """One number for each cell of intervals."""
        return (cells.astype(np.int64) + 2**15) @ (65521 ** np.arange(self.functions) % 2**61).astype(np.int64)

    def visits(self, positions: np.ndarray) -> np.ndarray:
        """Buckets to visit, best first: a step over a near boundary costs the square of the way to it."""
        steps = np.array([s for s in product((-1, 0, 1), repeat=self.functions) if np.count_nonzero(s) <= 4])
        inside = positions - np.floor(positions)
        cost = (inside**2) @ (steps == -1).T + ((1 - inside) ** 2) @ (steps == 1).T
        order = np.argsort(cost, axis=1, kind="stable")[:, : self.probes]
        return self.buckets(np.floor(positions)[:, None, :] + steps[order])


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _dealt(vectors: DataFrame, hashing: Hashing, visiting: bool) -> DataFrame:
    """``vectors`` once for each bucket they lie in, or visit; members have the greatest length of their band in ``longest``."""

    def keys(batch: pa.RecordBatch) -> dict:
        if not len(batch):
            return {"buckets": []}
        x = _matrix(batch.column("vector"))
        norm = np.sqrt((x * x).sum(1, keepdims=True))
        # With one more component all members are equally long, so that the nearest has the largest inner product.
        if visiting:
            x = np.hstack([x / norm, np.zeros_like(norm)])
        else:
            longest = batch.column("longest").to_numpy()[:, None]
            x = np.hstack([x / longest, np.sqrt(np.maximum(1 - (norm / longest) ** 2, 0))])
        found = []
        for t in range(hashing.tables):
            at = hashing.positions(x, t)
            found.append(hashing.visits(at) if visiting else hashing.buckets(np.floor(at))[:, None])
        numbers = np.repeat(np.arange(hashing.tables), found[0].shape[1]).tolist()
        return {"buckets": [[{"table": t, "bucket": b} for t, b in zip(numbers, row)] for row in np.hstack(found).tolist()]}

    hashed = add_columns(vectors, "buckets array<struct<table:int,bucket:bigint>>", lambda: keys)
    return hashed.select(*vectors.columns, F.inline("buckets"))


def _best(k: int):
    def run(queries: pa.Table, members: pa.Table) -> pa.Table:
        q, x = _matrix(queries["vector"]), _matrix(members["vector"])
        ids, own = members["rep"].to_numpy(), queries["rep"].to_numpy()
        found = []
        # Products of whole blocks are rounded in their own order: what comes so near to the k-th best may equal it.
        margin = 1e-11 * np.sqrt((q * q).sum(1) * (x * x).sum(1).max(initial=0))
        for a in range(0, len(q) if len(x) else 0, 512):
            near = q[a : a + 512] @ x.T
            least = np.partition(near, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))] - margin[a : a + 512]
            row, at = np.nonzero(near >= least[:, None])
            # Summed in one order whatever the block, so that a pair has one score everywhere.
            exact = np.concatenate([(q[a + row[i : i + 16384]] * x[at[i : i + 16384]]).sum(1) for i in range(0, len(row), 16384)])
            order = np.lexsort((ids[at], -exact, row))
            order = order[np.arange(len(row)) - np.searchsorted(row, row) < k]
            found.append((own[a + row[order]], ids[at[order]], exact[order]))
        q_id, m_id, score = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table({"query": q_id, "member": m_id, "score": score})

    return run


def _compared(visits: DataFrame, members: DataFrame, k: int, block: int) -> DataFrame:
    """``(query, member, score)``: the ``k`` best members, at least, of every bucket that a query visits."""
    place = ["table", "bucket"]
    sizes = members.groupBy(*place).agg(F.ceil(F.count("*") / block).alias("member_blocks")).join(
        visits.groupBy(*place).agg(F.ceil(F.count("*") / block).alias("query_blocks")), place
    )

    def blocks(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one block of its own side, and once for every block of the other side."""
        return rows.join(sizes, place).withColumn(own, F.pmod(F.xxhash64("rep"), own + "s")).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other + "s") - 1))
        ).select("rep", "vector", *place, "member_block", "query_block")

    together = [*place, "member_block", "query_block"]
    return blocks(visits, "query_block", "member_block").groupBy(*together).cogroup(
        blocks(members, "member_block", "query_block").groupBy(*together)
    ).applyInArrow(_best(k), "query bigint, member bigint, score double")


def nearest(vectors: DataFrame, is_query, k: int = 20, key: str = "vec_id", vector: str = "embedding", hashing: Hashing = Hashing()) -> DataFrame:
    """``(query_id, rank, <key>, score)``: for every row that meets ``is_query``, the ``k`` other rows found nearest.

    Nearest is the largest inner product in double precision; ties go to the
    smaller key.  Rows take no part if their key or vector is null, if the vector
    is zero or holds a null or non-finite component, or if its length is not the
    most common one.  Rows that repeat a key and vector count once.
    """
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    sound = vectors.where(F.col(key).isNotNull() & F.exists(vector, lambda v: v != 0) & ~bad).select(
        F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector")
    )
    length = sound.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    sound = sound.where(F.size("vector") == (length.length if length else 0))
    # Of equal vectors, the smallest k + 1 keys are all that any answer can need.
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    equal = sound.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("vector")
    distinct = cut_lineage(equal.agg(F.array_sort(F.collect_set("id")).alias("ids")).select(F.col("ids")[0].alias("rep"), "ids", "vector"))
    norm = F.greatest(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v)), F.lit(1e-150))
    longest = distinct.agg(F.max(norm)).first()[0]
    # Each band reaches down to half its greatest length.
    band = F.floor(F.log2(F.lit(longest) / norm)).cast("int")
    banded = distinct.select("rep", "vector", band.alias("band"), (F.lit(longest) / F.pow(F.lit(2.0), band)).alias("longest"))
    asked = sound.where(is_query(F.col("id"))).distinct().join(distinct.select("rep", "vector"), "vector").select("id", "rep", "vector")
    asked = cut_lineage(asked)
    queries = asked.select("rep", "vector").distinct()

    members = cut_lineage(_dealt(banded, hashing, False).drop("longest"))
    visits = cut_lineage(_dealt(queries, hashing, True))
    held = members.groupBy("band", "table", "bucket").agg(F.count("*").alias("held"))
    # The buckets of one table share no members, so that their sizes add up to the members seen.
    seen = visits.select("rep", "table", "bucket").join(held, ["table", "bucket"]).groupBy("rep", "band", "table").agg(F.sum("held").alias("seen"))
    seen = seen.groupBy("rep", "band").agg(F.max("seen").alias("seen"))
    bands = banded.groupBy("band").agg(F.least(F.count("*"), F.lit(k + 1)).alias("enough"))
    short = queries.crossJoin(F.broadcast(bands)).join(seen, ["rep", "band"], "left").where(F.coalesce("seen", F.lit(0)) < F.col("enough"))
    # A whole band counts as one more bucket.
    whole = [F.lit(-1).alias("table"), F.col("band").cast("bigint").alias("bucket")]
    short = cut_lineage(short.select("rep", "vector", *whole))
    found = _compared(visits, members, k + 1, hashing.block)
    if not short.isEmpty():
        every = banded.select(F.col("rep").alias("rep"), F.col("vector").alias("vector"), *whole)
        found = found.unionByName(_compared(short, every, k + 1, hashing.block))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "member")
    top = found.withColumn("place", F.dense_rank().over(best)).where(F.col("place") <= k + 1).select("query", "member", "score").distinct()
    # From distinct vectors back to rows: every query gets all keys of its vectors, but for its own.
    lists = top.join(distinct.select(F.col("rep").alias("member"), "ids"), "member").select("query", "score", F.explode("ids").alias("other"))
    order = Window.partitionBy("id").orderBy(F.desc("score"), "other")
    lists = lists.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "other"))).where(F.col("place") <= k + 1)
    pairs = asked.select("id", F.col("rep").alias("query")).join(lists.drop("place"), "query").where(F.col("id") != F.col("other"))
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("id").alias("query_id"), "rank", F.col("other").alias(key), "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest(table(spark, data_dir, "embeddings"), lambda key: key % 20 == 0)
