"""User-supplied logic: scalar functions, row expanders and mergeable aggregates.

Built-in expressions stay the default; these are for logic Spark has no
expression for.  All Python runs Arrow-batched (pandas UDFs, ``mapInPandas``),
never row at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MERGE = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}


def map_column(df: DataFrame, fn: Callable[[pd.Series], pd.Series], return_type: T.DataType | str, col: str, name: str) -> DataFrame:
    """Adds ``name = fn(col)`` computed by a vectorised pandas function."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(name, udf(F.col(col)))


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str) -> DataFrame:
    """Applies ``fn`` to each Arrow batch of rows; it may return any number of rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


def custom_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    buffer: Sequence[str] = ("sum", "count"),
    finish: Callable[..., pd.Series] | None = None,
    result_name: str = "result",
    result_type: str = "double",
) -> DataFrame:
    """A mergeable per-key aggregate built from a buffer of partial results.

    Each Arrow batch is reduced to one buffer per key in pandas (``buffer``
    names the partial statistics: sum, count, min, max).  Spark merges the
    buffers, within each task first, and ``finish`` turns a merged buffer into
    the result.  A key holding a third of all rows still sends one buffer row
    per task through the shuffle, and the answer does not depend on how rows
    are split among tasks.
    """
    keys = list(keys)
    vtype = df.schema[value].dataType
    integral = isinstance(vtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
    btypes = {
        "sum": T.LongType() if integral else T.DoubleType(),
        "count": T.LongType(),
        "min": vtype,
        "max": vtype,
    }
    schema = T.StructType([df.schema[k] for k in keys] + [T.StructField(b, btypes[b]) for b in buffer])

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.groupby(keys, dropna=False)[value].agg(list(buffer)).reset_index()[[*keys, *buffer]]

    partials = df.select(*keys, value).mapInPandas(partial, schema)
    merged = partials.groupBy(*keys).agg(*[_MERGE[b](b).alias(b) for b in buffer])
    if finish is None:
        return merged
    fin = F.pandas_udf(lambda *cols: finish(*cols), result_type)
    return merged.select(*keys, fin(*[F.col(b) for b in buffer]).alias(result_name))
