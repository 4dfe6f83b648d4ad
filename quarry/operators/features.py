"""Feature preparation: category codes, indicator vectors, assembly,
standardisation, squared terms and rating preparation.

Statistics (category frequencies, means, deviations) are computed with one
aggregation each and joined back; only model-sized values reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.relational import with_index
from quarry.session import cut_lineage


def frequency_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(name, value, code, n)`` for the text columns ``cols``: 0-based codes by frequency descending, ties by value ascending.

    One scan counts the values of all columns, and ranges of the counted values
    are ranked by different tasks.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in cols])
    counts = df.select(F.inline(pairs)).groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = cut_lineage(with_index(counts, ["name", F.col("n").desc(), F.col("value").asc()], "_rank"))
    first = ranked.groupBy("name").agg(F.min("_rank").alias("_first"))
    return ranked.join(first, "name").select("name", "value", (F.col("_rank") - F.col("_first")).cast("int").alias("code"), "n")


def index_strings(df: DataFrame, cols: Sequence[str], suffix: str = "_code") -> DataFrame:
    """Adds ``<col>_code`` for each text column, coded by :func:`frequency_codes`."""
    codes = frequency_codes(df, cols)
    for c in cols:
        own = codes.where(F.col("name") == c).select(F.col("value").alias(c), F.col("code").alias(f"{c}{suffix}"))
        df = df.join(own, c, "left")
    return df


def one_hot(df: DataFrame, col: str, n_values: int) -> Column:
    """Indicator array of length ``n_values`` for an integer code column (no category dropped)."""
    return F.transform(F.sequence(F.lit(0), F.lit(n_values - 1)), lambda i: F.when(F.col(col) == i, 1.0).otherwise(0.0))


def assemble_features(df: DataFrame, cols: Sequence[str]) -> Column:
    """Columns in order as one ``array<double>``; array columns are spliced in."""
    parts = []
    for c in cols:
        if isinstance(df.schema[c].dataType, T.ArrayType):
            parts.append(F.transform(F.col(c), lambda x: x.cast("double")))
        else:
            parts.append(F.array(F.col(c).cast("double")))
    return F.concat(*parts)


def standardize(train: DataFrame, others: Sequence[DataFrame], cols: Sequence[str]) -> tuple[DataFrame, list[DataFrame]]:
    """Centres and scales ``cols`` with the training rows' mean and sample deviation."""
    stats = train.agg(*[x for c in cols for x in (F.avg(c).alias(f"_m_{c}"), F.stddev_samp(c).alias(f"_s_{c}"))]).first()

    def apply(df: DataFrame) -> DataFrame:
        return df.withColumns({c: (F.col(c) - F.lit(stats[f"_m_{c}"])) / F.lit(stats[f"_s_{c}"]) for c in cols})

    return apply(train), [apply(o) for o in others]


def add_squares(c: str | Column) -> Column:
    """``[x1, x1^2, x2, x2^2, ...]`` from an array column, without cross terms."""
    c = F.col(c) if isinstance(c, str) else c
    return F.flatten(F.transform(c, lambda x: F.array(x, x * x)))


def prepare_ratings(ratings: DataFrame, positive_only: bool = True, user: str = "user_id", item: str = "movie_id",
                    rating: str = "rating", ts: str = "rated_at") -> DataFrame:
    """Current rating per (user, item) with its time fold and an implicit label.

    The latest row per pair wins (ties: the larger rating); ``fold`` is the
    timestamp mod 10 and ``implicit_label`` is 1.0 when the rating is above
    2.5.  With ``positive_only`` ratings not above 0 are dropped.
    """
    latest = ratings.groupBy(user, item).agg(F.max(F.struct(ts, rating)).alias("_r"))
    out = latest.select(user, item, F.col(f"_r.{rating}").alias("rating"), F.pmod(F.col(f"_r.{ts}"), F.lit(10)).cast("int").alias("fold"))
    if positive_only:
        out = out.where(F.col("rating") > 0)
    return out.withColumn("implicit_label", F.when(F.col("rating") > 2.5, 1.0).otherwise(0.0))


def embed_text(df: DataFrame, tokens: str, dims: int = 100, min_count: int = 2, seed: int = 42, window: int = 5,
               tasks: int = 8, iterations: int = 8):
    """Trains word vectors on whole token sequences; returns the model and ``df``
    with a ``vector`` column (the mean of a text's word vectors, unknown words counting as zeros).

    Each partition of ``df``, and at least ``tasks`` of them, trains on its own
    texts.  After every iteration the vectors are averaged, so several iterations
    make up for what one task alone would learn in a pass.
    """
    from pyspark.ml.feature import Word2Vec
    from pyspark.ml.functions import vector_to_array

    parts = max(tasks, df.rdd.getNumPartitions())
    w2v = Word2Vec(vectorSize=dims, minCount=min_count, seed=seed, inputCol=tokens, outputCol="_v", windowSize=window,
                   numPartitions=parts, maxIter=iterations)
    model = w2v.fit(df)
    return model, model.transform(df).withColumn("vector", vector_to_array("_v")).drop("_v")
