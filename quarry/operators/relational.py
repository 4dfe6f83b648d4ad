"""Generic relational operators: projections, filters, joins, set operations,
keyed aggregations and top-k.

All are thin, declarative compositions of DataFrame operations so Catalyst
can push filters into scans, prune columns and pick join strategies.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


# --- projections and filters -------------------------------------------------

def project(df: DataFrame, *exprs: str | Column, drop: Iterable[str] = (), rename: Mapping[str, str] | None = None) -> DataFrame:
    """Select or compute columns, then drop and rename some."""
    out = df.select(*exprs) if exprs else df
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out


def project_nested(df: DataFrame, *paths: str) -> DataFrame:
    """Select struct fields by dotted path; each output column is named by its path with ``_``."""
    return df.select(*[F.col(p).alias(p.replace(".", "_")) for p in paths])


_OPS = {
    "==": lambda c, v: c == v, "!=": lambda c, v: c != v, "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v, ">": lambda c, v: c > v, ">=": lambda c, v: c >= v,
}


def filter_compare(df: DataFrame, col: str, op: str, value) -> DataFrame:
    """Rows where ``col <op> value``; nulls never match."""
    return df.where(_OPS[op](F.col(col), F.lit(value)))


def filter_between(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows whose ``col`` lies in ``[lo, hi]``; nulls drop out."""
    return df.where(F.col(col).between(lo, hi))


def count_containing(df: DataFrame, col: str, needles: Sequence[str]) -> DataFrame:
    """For each needle, rows whose text contains it (case-sensitive), in one pass."""
    aggs = [F.count_if(F.coalesce(F.col(col).contains(n), F.lit(False))).alias(f"n{i}") for i, n in enumerate(needles)]
    counts = df.agg(*aggs)
    stack = ", ".join(f"{_sql_str(n)}, n{i}" for i, n in enumerate(needles))
    return counts.selectExpr(f"stack({len(needles)}, {stack}) as (needle, n)")


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def filter_keywords(df: DataFrame, col: str, keywords: Sequence[str]) -> DataFrame:
    """Rows whose text contains some keyword with a space right before and after it."""
    cond = F.lit(False)
    for kw in keywords:
        cond = cond | F.col(col).contains(f" {kw} ")
    return df.where(F.coalesce(cond, F.lit(False)))


def drop_comment_lines(df: DataFrame, col: str = "value", prefix: str = "#") -> DataFrame:
    """Drops blank lines and lines starting with ``prefix``."""
    c = F.col(col)
    return df.where((c != "") & ~c.startswith(prefix))


def replace_values(df: DataFrame, marker: str, mapping: Mapping[str, object]) -> DataFrame:
    """Replaces a marker value (such as ``?``) with a constant per column."""
    return df.withColumns({k: F.when(F.col(k) == marker, F.lit(v)).otherwise(F.col(k)) for k, v in mapping.items()})


# --- joins ---------------------------------------------------------------------

def shuffle_join(left: DataFrame, right: DataFrame, on: str | Sequence[str] | Column, how: str = "inner") -> DataFrame:
    """Plain equi-join; Spark (with adaptive execution) picks the strategy."""
    return left.join(right, on, how)


def lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    on_missing: str = "error",
) -> DataFrame:
    """Looks up the ``dim`` row of every fact row.

    ``dim`` must hold at most one row per key.  Spark sends it to every task
    when its measured size is small.  ``on_missing`` decides what an unknown key does:
    ``error`` fails the job, ``drop`` removes the fact row, ``null`` keeps it
    with null lookup columns.
    """
    keys = _cols(on)
    marked = dim.withColumn("_found", F.lit(True))
    how = "inner" if on_missing == "drop" else "left"
    out = facts.join(marked, keys, how)
    if on_missing == "error":
        out = out.withColumn(
            "_found",
            F.when(F.col("_found").isNull(), F.raise_error(F.concat(F.lit("unknown lookup key: "), F.to_json(F.struct(*keys))))).otherwise(F.col("_found")),
        )
        out = out.where(F.col("_found"))
    return out.drop("_found")


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on a composite key."""
    return left.join(right, list(keys), "inner")


def left_join_default(left: DataFrame, right: DataFrame, on: str | Sequence[str], defaults: Mapping[str, object]) -> DataFrame:
    """Left outer join where missing right-side values take defaults."""
    out = left.join(right, on, "left")
    return out.withColumns({k: F.coalesce(F.col(k), F.lit(v)) for k, v in defaults.items()})


def anti_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left rows with no match on the right."""
    return left.join(right, on, "left_anti")


def with_index(df: DataFrame, order_by: Sequence[str | Column], name: str = "idx") -> DataFrame:
    """Gap-free 0-based row numbers in the given total order.

    Rows are range-partitioned and sorted once and stored; the stored rows,
    whose partitions stay as they are, give both the count of each partition
    and the rows that are numbered.  No single task sees all rows.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The upper bits of the id hold the partition, the lower 33 the place in it.
    placed = cut_lineage(ranged.withColumn("_place", F.monotonically_increasing_id()))
    placed = placed.withColumn("_pid", F.shiftright("_place", 33))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = placed.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_off") + F.col("_place").bitwiseAND(2**33 - 1))
    return out.drop("_pid", "_place", "_off")


def zip_rows(left: DataFrame, right: DataFrame, left_order: Sequence[str], right_order: Sequence[str]) -> DataFrame:
    """Pairs two tables row by row in the given orders; different numbers of rows are an error."""
    a = with_index(left, left_order, "_zip")
    b = with_index(right, right_order, "_zip")
    rows = a.count(), b.count()
    if rows[0] != rows[1]:
        raise ValueError(f"cannot pair {rows[0]} rows with {rows[1]}")
    return a.join(b, "_zip").drop("_zip")


# --- set operations --------------------------------------------------------------

def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenates tables by column name, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Distinct rows of all inputs."""
    return union_all(*dfs).distinct()


def subtract_rows(left: DataFrame, right: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
    """Removes every left row equal to some right row, keeping duplicates of the rest.

    Rows are equal when all columns ``on`` are (default: all), nulls included.
    """
    on = list(on or left.columns)
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in on]).distinct()
    return left.join(r, reduce(and_, [left[c].eqNullSafe(r[f"_r_{c}"]) for c in on]), "left_anti")


# --- aggregation -------------------------------------------------------------------

def sum_by_key(df: DataFrame, keys: str | Sequence[str], value: str, name: str = "total") -> DataFrame:
    return df.groupBy(*_cols(keys)).agg(F.sum(value).alias(name))


def count_by_key(df: DataFrame, keys: str | Sequence[str], name: str = "n") -> DataFrame:
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def max_by_key(df: DataFrame, keys: str | Sequence[str], value: str, name: str = "max_value") -> DataFrame:
    return df.groupBy(*_cols(keys)).agg(F.max(value).alias(name))


def min_max(df: DataFrame, value: str) -> DataFrame:
    """True global minimum and maximum in one pass (null on empty input)."""
    return df.agg(F.min(value).alias(f"min_{value}"), F.max(value).alias(f"max_{value}"))


def max_record(df: DataFrame, value: str, tie_break: Sequence[str]) -> DataFrame:
    """The whole row with the largest value; ties to the smallest tie-break columns."""
    return df.where(F.col(value).isNotNull()).orderBy(F.col(value).desc(), *[F.col(c).asc() for c in tie_break]).limit(1)


def collect_by_key(df: DataFrame, key: str, value: str, name: str = "items") -> DataFrame:
    """All values per key, duplicates kept, sorted ascending."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(name))


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Row count and exact distinct count per column, in one aggregate."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count_distinct(c).alias(f"n_{c}") for c in cols])


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of a total order, numbered from 1.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of
    ``k`` rows per task, so no full sort happens.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def total_length(df: DataFrame, col: str) -> DataFrame:
    """Row count and total length in code points."""
    return df.agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum(F.length(col)), F.lit(0)).cast("bigint").alias("chars"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "rank",
                    spread_on: Sequence[str] | None = None, buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of every group in a total order, numbered from 1.

    Each group is first cut to its top ``k`` within ``buckets`` hash buckets
    of ``spread_on`` (default: all columns), then the at most ``buckets * k``
    survivors are ranked.  No task ever ranks a whole large group.
    """
    group = list(group)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in (spread_on or df.columns)]), F.lit(buckets))
    staged = df.withColumn("_bucket", spread)
    first = Window.partitionBy(*group, "_bucket").orderBy(*order)
    survivors = staged.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_bucket")
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(rank_name, F.row_number().over(final).cast("int")).where(F.col(rank_name) <= k)
