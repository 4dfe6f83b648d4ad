"""Seeded splits and samples.

When a key column is given, every random draw is a hash of ``(seed, key)``,
so results repeat exactly for the same seed and table however the rows are
partitioned, and a re-run task after an executor loss draws the same values.
Without a key, Spark's own seeded samplers are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import cut_lineage

_TWO53 = float(2**53)


def hash_uniform(seed: int, *cols: str | Column) -> Column:
    """A uniform number in [0, 1) that depends only on the seed and the given columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_TWO53)


@F.pandas_udf(T.LongType())
def poisson_count(u: pd.Series, lam: pd.Series) -> pd.Series:
    """Poisson-distributed counts with mean ``lam`` by inverting the CDF at ``u`` (exact, no cap)."""
    uu = u.to_numpy(dtype=float)
    lm = lam.to_numpy(dtype=float)
    k = np.zeros(len(uu), dtype=np.int64)
    p = np.exp(-lm)
    cdf = p.copy()
    open_ = uu > cdf
    while open_.any():
        k[open_] += 1
        p = np.where(open_, p * lm / np.maximum(k, 1), p)
        cdf = np.where(open_, cdf + p, cdf)
        still = uu > cdf
        # Guard against a cdf that rounds below u forever: stop once p underflows.
        open_ = still & (p > 0)
    return pd.Series(k)


def random_split(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42, key: str | None = None,
                 names: Sequence[str] | None = None) -> DataFrame | list[DataFrame]:
    """Disjoint parts in the given proportions.

    With ``key``, returns ``df`` with a ``part`` column (``names``, default
    ``train``/``test`` for two parts) assigned by a hash of the key; without,
    returns the list from ``randomSplit``.
    """
    if key is None:
        return df.randomSplit(list(weights), seed)
    total = float(sum(weights))
    names = list(names or (["train", "test"] if len(weights) == 2 else [f"part{i}" for i in range(len(weights))]))
    u = hash_uniform(seed, key)
    expr = None
    acc = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        expr = F.when(u < acc, F.lit(name)) if expr is None else expr.when(u < acc, F.lit(name))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn("part", expr)


def _repeat_rows(df: DataFrame, count: Column) -> DataFrame:
    return df.withColumn("_k", count).where(F.col("_k") > 0).withColumn(
        "_r", F.explode(F.array_repeat(F.lit(0), F.col("_k").cast("int")))
    ).drop("_k", "_r")


def sample_fraction(df: DataFrame, fraction: float = 0.1, replace: bool = True, seed: int = 42, key: str | None = None) -> DataFrame:
    """A sample of about ``fraction`` of the rows (with replacement: Poisson repeats)."""
    if key is None:
        return df.sample(withReplacement=replace, fraction=fraction, seed=seed)
    u = hash_uniform(seed, key)
    if not replace:
        return df.where(u < fraction)
    return _repeat_rows(df, poisson_count(u, F.lit(float(fraction))))


def sample_stratified(df: DataFrame, label: str, fractions: Mapping[object, float], replace: bool = True, seed: int = 42,
                      key: str | None = None) -> DataFrame:
    """Approximate per-label sample; labels absent from ``fractions`` are not drawn."""
    frac = F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(float(v)))])
    lam = F.coalesce(frac[F.col(label)], F.lit(0.0))
    if not replace:
        return df.sampleBy(label, dict(fractions), seed)
    u = hash_uniform(seed, key) if key else F.rand(seed)
    return _repeat_rows(df, poisson_count(u, lam))


#: Parts of the hash range in which rows are counted; only parts that hold a drawn row are put in order.
PARTS = 1 << 16


def _draw(df: DataFrame, group: Column, wanted: Sequence[int], seed: int) -> DataFrame:
    """``wanted[g]`` rows drawn with replacement from those of group ``g``, for every ``g``.

    Rows are counted by parts of the range of their hash.  The counts turn each
    draw into a part and a place in it, so that only parts with draws are sorted,
    by many tasks.  Equal rows are counted first and take up one row.
    """
    spark, parts = df.sparkSession, max(PARTS // len(wanted), 256)
    cell = group.cast("bigint") * parts + F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(parts))
    placed = df.select(F.struct(*df.columns).alias("row"), cell.alias("cell")).where(F.col("cell").isNotNull())
    sizes = np.zeros(parts * len(wanted), np.int64)
    for r in placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect():
        sizes[r["cell"]] = r["n"]
    ends, last = np.cumsum(sizes), np.cumsum(wanted)
    in_group = sizes.reshape(len(wanted), parts).sum(1)

    @F.pandas_udf("cell bigint, place bigint")
    def locate(draw: pd.Series, u: pd.Series) -> pd.DataFrame:
        g = np.searchsorted(last, draw, "right")
        at = np.cumsum(in_group)[g] - in_group[g] + np.minimum((u * in_group[g]).astype(np.int64), in_group[g] - 1)
        cells = np.searchsorted(ends, at, "right")
        return pd.DataFrame({"cell": cells, "place": at - ends[cells] + sizes[cells]})

    draws = spark.range(int(last[-1])).select(locate("id", hash_uniform(seed, "id")).alias("d")).select("d.*")
    within = Window.partitionBy("cell").orderBy(F.xxhash64("row"), "row")
    hit = placed.join(draws.select("cell").distinct(), "cell", "left_semi").groupBy("cell", "row").agg(F.count(F.lit(1)).alias("n"))
    first = hit.select("cell", (F.sum("n").over(within) - F.col("n")).alias("place"), "row", F.lit(False).alias("drawn"))
    # In order of place, a draw takes the last row that starts at or before it.
    both = first.unionByName(draws.withColumns({"row": F.lit(None).cast(first.schema["row"].dataType), "drawn": F.lit(True)}))
    taken = F.last("row", ignorenulls=True).over(Window.partitionBy("cell").orderBy("place", "drawn"))
    return both.select(taken.alias("row"), "drawn").where("drawn").select("row.*")


def sample_n(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows drawn uniformly with replacement (none from an empty table); one seed gives the same rows."""
    return df.limit(0) if df.isEmpty() else _draw(df, F.lit(0), [n], seed)


def sample_stratified_exact(df: DataFrame, label: str, fractions: Mapping[object, float], seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Exactly ``ceil(N_c * f_c)`` rows per label, with replacement; one seed gives the same rows.

    Returns the drawn rows and a per-label summary (n_before, n_sampled,
    share_before, share_after).
    """
    frac = F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(float(v)))])
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "m", F.ceil(F.col("n") * F.coalesce(frac[F.col(label)], F.lit(0.0))).cast("long")
    )
    per = cut_lineage(per)
    wanted = {r[label]: r["m"] for r in per.where("m > 0").collect()}  # at most as many as there are fractions
    if wanted:
        group = F.create_map(*[x for i, k in enumerate(wanted) for x in (F.lit(k), F.lit(i))])[F.col(label)]
        drawn = _draw(df, group, list(wanted.values()), seed)
    else:
        drawn = df.limit(0)
    totals = per.agg(F.sum("n").alias("_N"), F.sum("m").alias("_M")).first()
    summary = per.select(
        F.col(label),
        F.col("n").alias("n_before"),
        F.col("m").alias("n_sampled"),
        (F.col("n") / F.lit(totals["_N"])).alias("share_before"),
        F.try_divide(F.col("m").cast("double"), F.lit(totals["_M"])).alias("share_after"),
    )
    return drawn, summary


#: Copies of one row whose draws are made together.
COPIES = 10_000


def downsample_majority(df: DataFrame, label: str, keep: float = 0.15, seed: int = 42, majority=0, key: str | None = None) -> DataFrame:
    """Keeps about ``keep`` of the majority label's rows and every other row.

    One seed keeps the same rows however the table is stored.  With a unique
    ``key`` each row draws from it.  Otherwise equal rows are counted, and every
    copy draws from the row and the copy's number.  Rows without a label count
    as the majority's.
    """
    other = F.coalesce(F.col(label) != F.lit(majority), F.lit(False))
    if key:
        return df.where(other | (hash_uniform(seed, key) < keep))
    block, copy = F.col("_block"), F.sequence(F.lit(1).cast("bigint"), F.least(F.col("_n") - F.col("_block") * COPIES, F.lit(COPIES)))
    distinct = df.where(~other).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    blocks = distinct.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / COPIES))))
    stay = F.filter(copy, lambda i: hash_uniform(seed, *df.columns, block, i) < keep)
    kept = blocks.withColumn("_copy", F.explode(stay)).select(*df.columns)
    return df.where(other).unionByName(kept)
