"""Data placement: routing keys to shards, keyed storage and keyed lookups.

Shards are ordinary columns; :func:`place_by_shard` puts each shard's rows
into the partition of the same number with ``repartitionById``, so a shard's
keys end up stored together without a hash of the shard number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_RULE_OPS = {
    ">=": lambda c, v: c >= v, ">": lambda c, v: c > v, "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v, "==": lambda c, v: c == v,
}


def range_shard(key: str | Column, rules: Sequence[tuple[str, object, int]], default: int = 0) -> Column:
    """Shard number from the first matching ``(op, bound, shard)`` rule; nulls and others get ``default``."""
    c = F.col(key) if isinstance(key, str) else key
    expr = None
    for op, bound, shard in rules:
        cond = _RULE_OPS[op](c, F.lit(bound))
        expr = F.when(cond, F.lit(shard)) if expr is None else expr.when(cond, F.lit(shard))
    return expr.otherwise(F.lit(default)).cast("int") if expr is not None else F.lit(default)


def initial_shard(key: str | Column, n: int = 6) -> Column:
    """``(code point of the first character - 65) mod n``, non-negative; empty or null keys go to 0."""
    c = F.col(key) if isinstance(key, str) else key
    return F.when(F.coalesce(F.length(c), F.lit(0)) == 0, F.lit(0)).otherwise(F.pmod(F.ascii(c) - 65, F.lit(n))).cast("int")


def place_by_shard(df: DataFrame, shard_col: str, n_shards: int) -> DataFrame:
    """Puts every row of shard ``s`` into partition ``s``."""
    return df.repartitionById(n_shards, F.col(shard_col))


def route_by_range(df: DataFrame, key: str, rules: Sequence[tuple[str, object, int]], default: int = 0, salts: int = 64) -> DataFrame:
    """Adds a ``shard`` column from range rules and gathers each shard's rows in up to ``salts`` tasks.

    Rows are dealt by a hash of the whole row, so neither a large shard nor a hot key falls to one task.
    """
    return df.withColumn("shard", range_shard(key, rules, default)).repartition("shard", F.pmod(F.xxhash64(*df.columns), F.lit(salts)))


def shard_counts(routed: DataFrame, key: str, n_shards: int) -> DataFrame:
    """Distinct keys and rows per shard, every shard listed (empty ones with zero).

    Keys are first counted per (shard, key), so a hot key adds one row to the
    second aggregation however many rows it has.
    """
    per_key = routed.groupBy("shard", key).agg(F.count(F.lit(1)).alias("_rows"))
    per_shard = per_key.groupBy("shard").agg(F.count(key).alias("n_customers"), F.sum("_rows").alias("n_sales"))
    shards = routed.sparkSession.range(n_shards).select(F.col("id").cast("int").alias("shard"))
    out = shards.join(F.broadcast(per_shard) if n_shards <= 10_000 else per_shard, "shard", "left")
    return out.select(
        "shard",
        F.coalesce("n_customers", F.lit(0)).cast("bigint").alias("n_customers"),
        F.coalesce("n_sales", F.lit(0)).cast("bigint").alias("n_sales"),
    )


def key_bucket(c: Column, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(c), F.lit(n_buckets)).cast("int")


def save_keyed(df: DataFrame, key: str, path: str, n_buckets: int = 64, writers_per_bucket: int = 16) -> None:
    """Stores rows in Parquet partition folders by a hash bucket of ``key``.

    A bounded number of folders (not one per key) keeps the layout workable
    for millions of keys, while a lookup still reads a single folder.  Each
    bucket is spread over up to ``writers_per_bucket`` tasks by a hash of the
    whole row, so a hot key does not land on one writer, and the placement
    is deterministic when a lost task is re-run.
    """
    spread = F.pmod(F.xxhash64(*df.columns), F.lit(writers_per_bucket))
    bucketed = df.withColumn("key_bucket", key_bucket(F.col(key), n_buckets))
    bucketed.repartition("key_bucket", spread).write.partitionBy("key_bucket").parquet(path)


def lookup(spark: SparkSession, path: str, key: str, value, n_buckets: int = 64) -> DataFrame:
    """All rows of one key from a :func:`save_keyed` layout; only its folder is scanned."""
    stored = spark.read.parquet(path)
    ktype = stored.schema[key].dataType
    target = F.lit(value).cast(ktype)
    # The bucket of a literal folds to a constant, so the scan prunes to one folder.
    return stored.where((F.col("key_bucket") == key_bucket(target, n_buckets)) & (F.col(key) == target)).drop("key_bucket")


def route_by_initial(df: DataFrame, key: str, n: int = 6) -> DataFrame:
    """Adds ``shard`` from the key's first letter and stores each shard's rows together."""
    return place_by_shard(df.withColumn("shard", initial_shard(key, n)), "shard", n)
