"""Market-data queries over daily stock bars (``ticks``)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.layout import route_by_initial
from quarry.session import scratch_path, table
from quarry.sources import files


def max_close(ticks: DataFrame) -> DataFrame:
    """Largest non-null close per stock (stocks with none are left out)."""
    return ticks.where(F.col("close").isNotNull()).groupBy("stock").agg(F.max("close").alias("max_close"))


MAX_CLOSE_BY_STOCK_SQL = "SELECT stock, MAX(close) AS max_close FROM ticks WHERE close IS NOT NULL GROUP BY stock"


def max_close_by_stock(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Highest close per stock, also written as ``stock,max_close`` lines ranked
    by max_close descending (ties by stock) for the alert stream."""
    maxima = max_close(table(spark, data_dir, "ticks")).cache()
    out_dir = out_dir or scratch_path(spark, "max_close_lines")
    ranked = maxima.orderBy(F.col("max_close").desc(), F.col("stock").asc())
    files.write_lines(ranked, out_dir, ["stock", "max_close"], style="delimited", sep=",")
    return maxima


CLOSE_RANGE_BY_SHARD_SQL = """
WITH m AS (SELECT stock, MAX(close) AS mc FROM ticks WHERE close IS NOT NULL GROUP BY stock),
s AS (SELECT CASE WHEN stock = '' THEN 0 ELSE (((unicode(stock) - 65) % 6) + 6) % 6 END AS shard, mc FROM m)
SELECT CAST(shard AS INTEGER) AS shard, MIN(mc) AS min_max_close, MAX(mc) AS max_max_close, COUNT(*) AS n_stocks
FROM s GROUP BY ROLLUP (shard)
"""


def close_range_by_shard(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Stocks routed to ``n`` shards by first letter; min and max of their maximum
    closes and the stock count per shard, plus an overall row (shard null)."""
    routed = route_by_initial(max_close(table(spark, data_dir, "ticks")), "stock", n)
    return routed.rollup("shard").agg(
        F.min("max_close").alias("min_max_close"),
        F.max("max_close").alias("max_max_close"),
        F.count(F.lit(1)).alias("n_stocks"),
    )


STOCK_PRICE_FALLS_SQL = """
WITH bars AS (
  SELECT stock, trade_date, close FROM ticks WHERE close > 0 AND NOT isnan(close)
  QUALIFY row_number() OVER (PARTITION BY stock, trade_date ORDER BY received_at DESC NULLS LAST, close DESC) = 1
), marked AS (
  SELECT *, close >= COALESCE(MAX(close) OVER (PARTITION BY stock ORDER BY trade_date NULLS FIRST
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS peak FROM bars
), numbered AS (
  SELECT *, COUNT(*) FILTER (WHERE peak) OVER (PARTITION BY stock ORDER BY trade_date NULLS FIRST ROWS UNBOUNDED PRECEDING) AS k FROM marked
), peaks AS (
  SELECT stock, k, trade_date AS peak_date, close AS peak_close,
         lead(trade_date) OVER (PARTITION BY stock ORDER BY k) AS recovered_date FROM numbered WHERE peak
), lows AS (
  SELECT stock, k, trade_date AS low_date, close AS low_close FROM numbered WHERE NOT peak
  QUALIFY row_number() OVER (PARTITION BY stock, k ORDER BY close, trade_date) = 1
)
SELECT stock, peak_date, peak_close, low_date, low_close,
       1 - CAST(low_close AS DOUBLE) / CAST(peak_close AS DOUBLE) AS fall, recovered_date
FROM peaks JOIN lows USING (stock, k) WHERE 1 - CAST(low_close AS DOUBLE) / CAST(peak_close AS DOUBLE) >= 0.10
"""


def stock_price_falls(spark: SparkSession, data_dir: str, min_fall: float = 0.10) -> DataFrame:
    """Falls of at least ``min_fall`` from a peak close, with the lowest close and the day the peak was met again.

    A stock has one bar per trading day, so the windows per stock stay short.
    """
    ticks = table(spark, data_dir, "ticks").where((F.col("close") > 0) & ~F.isnan("close"))
    latest = ticks.groupBy("stock", "trade_date").agg(F.max(F.struct("received_at", "close")).alias("bar"))
    bars = latest.select("stock", "trade_date", F.col("bar.close").alias("close"))
    days = Window.partitionBy("stock").orderBy("trade_date")
    highest = F.max("close").over(days.rowsBetween(Window.unboundedPreceding, -1))
    marked = bars.withColumn("peak", F.col("close") >= F.coalesce(highest, F.lit(0.0)))
    numbered = marked.withColumn("k", F.count_if("peak").over(days.rowsBetween(Window.unboundedPreceding, 0)))
    bar = F.struct("close", "trade_date")
    spans = numbered.groupBy("stock", "k").agg(F.max(F.when(F.col("peak"), bar)).alias("top"), F.min(F.when(~F.col("peak"), bar)).alias("low"))
    spans = spans.withColumn("recovered_date", F.lead("top.trade_date").over(Window.partitionBy("stock").orderBy("k")))
    fall = 1 - F.col("low.close").cast("double") / F.col("top.close").cast("double")
    return spans.withColumn("fall", fall).where(F.col("fall") >= min_fall).select(
        "stock", F.col("top.trade_date").alias("peak_date"), F.col("top.close").alias("peak_close"),
        F.col("low.trade_date").alias("low_date"), F.col("low.close").alias("low_close"), "fall", "recovered_date",
    )


def stock_fall_risk(spark: SparkSession, data_dir: str, fall: float = 0.10, days: int = 10, paths: int = 10_000, seed: int = 42) -> DataFrame:
    """The chance that each stock closes at least ``fall`` below its last close within ``days`` trading days.

    Daily log returns are taken as normal with the stock's own mean and
    deviation.  All stocks share the same ``paths`` simulated paths, so the draws
    that go to the tasks have a fixed size.
    """
    close = F.col("close").cast("double")
    usable = close.isNotNull() & ~F.isnan(close) & (close > 0) & (close < float("inf"))
    bars = table(spark, data_dir, "ticks").where(usable).groupBy("stock", "trade_date").agg(
        F.max(F.struct("received_at", close.alias("close")))["close"].alias("close")
    )
    back = F.log(F.col("close") / F.lag("close").over(Window.partitionBy("stock").orderBy("trade_date")))
    moves = bars.select("stock", back.alias("r")).groupBy("stock").agg(
        F.count("r").alias("n_returns"), F.avg("r").alias("mean_return"), F.stddev_samp("r").alias("deviation")
    ).where("n_returns >= 2")
    draws = files.random_normal(spark, paths, days, seed, partitions=8).collect()
    walks = np.cumsum(np.reshape([r[0] for r in draws], (paths, days)), axis=1)
    ahead, limit = np.arange(1, days + 1), np.log1p(-fall)

    @F.pandas_udf("double")
    def risk(mean: pd.Series, deviation: pd.Series) -> pd.Series:
        return pd.Series([float((m * ahead + d * walks <= limit).any(axis=1).mean()) for m, d in zip(mean, deviation)], dtype=float)

    return moves.withColumn("risk", risk("mean_return", "deviation"))
