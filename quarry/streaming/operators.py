"""Streaming transformations.  Each takes a streaming (or batch) DataFrame and
returns one, so the same logic runs on live sources and on replays."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarry.functions.columns import decode_json, tokenize


def dedupe_events(stream: DataFrame, key: str, time_col: str, delay: str = "10 minutes") -> DataFrame:
    """Drops redelivered copies of an event (same key and time) with state bounded by a watermark."""
    return stream.withWatermark(time_col, delay).dropDuplicates([key, time_col])


def running_word_count(texts: DataFrame, col: str = "text", sep: str = " ") -> DataFrame:
    """Cumulative count per token across the whole stream; a null text has no tokens.

    Null texts are not filtered out first, as a filter would derive the text (from JSON, say) once more.
    """
    words = texts.select(F.explode(tokenize(col, sep)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def windowed_token_counts(texts: DataFrame, time_col: str, window: str, slide: str | None = None, col: str = "text",
                          prefix: str | None = None, contains: str | None = None, track: str | None = None) -> DataFrame:
    """Token counts per event-time window (sliding when ``slide`` is given).

    ``prefix`` keeps only tokens starting with it (hashtags), ``contains``
    only tokens containing a substring, ``track`` only texts containing it.
    """
    rows = texts.where(F.col(col).isNotNull())
    if track is not None:
        rows = rows.where(F.col(col).contains(track))
    toks = tokenize(col, " ", prefix)
    if contains is not None:
        toks = F.filter(toks, lambda t: t.contains(contains))
    w = F.window(time_col, window, slide) if slide else F.window(time_col, window)
    exploded = rows.select(w.alias("w"), F.explode(toks).alias("word"))
    return exploded.groupBy("w", "word").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "n"
    )


def _seconds(duration: str) -> int:
    value, unit = duration.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit]
    return int(float(value) * scale)


def pane_token_counts(texts: DataFrame, time_col: str, slide: str, col: str = "text", prefix: str | None = None,
                      contains: str | None = None) -> DataFrame:
    """Token counts per tumbling pane of one ``slide`` (the stream's only state)."""
    return windowed_token_counts(texts, time_col, slide, None, col, prefix, contains).select(
        F.col("window_start").alias("pane_start"), "word", "n"
    )


def panes_to_windows(panes: DataFrame, window: str, slide: str) -> DataFrame:
    """Sliding-window counts from pane counts: window ``[s, s + window)`` sums the panes starting in it.

    A pane adds its count from the first window that covers it and takes it off
    after the last.  The running sum of a token is its count in every window up
    to the next change, so windows are written out as they come and never held
    or shuffled.  Long spans of time are summed apart, which deals out frequent tokens.
    """
    w, s = _seconds(window), _seconds(slide)
    if w % s:
        raise ValueError("the window must be a whole number of slides")
    span = 1000 * w
    pane = F.unix_seconds(F.col("pane_start"))
    covered = panes.select("word", "n", (pane - F.lit(w - s)).alias("_from"), (pane + F.lit(s)).alias("_to"))
    spans = F.sequence(F.floor(F.col("_from") / span), F.floor((F.col("_to") - 1) / span))
    parts = covered.select("*", F.explode(spans).alias("_span"))
    begin = F.struct(F.greatest("_from", F.col("_span") * span).alias("at"), F.col("n").alias("change"))
    end = F.struct(F.least("_to", (F.col("_span") + 1) * span).alias("at"), (-F.col("n")).alias("change"))
    changes = parts.select("word", "_span", F.explode(F.array(begin, end)).alias("_c")).select("word", "_span", "_c.*")
    order = Window.partitionBy("word", "_span").orderBy("at")
    sums = changes.select("word", "at", F.sum("change").over(order).alias("n"), F.lead("at").over(order).alias("_next"))
    counts = sums.where((F.col("n") > 0) & (F.col("_next") > F.col("at"))).select(
        F.explode(F.sequence("at", F.col("_next") - s, F.lit(s).cast("bigint"))).alias("_s"), "word", "n"
    )
    return counts.select(F.timestamp_seconds("_s").alias("window_start"), F.timestamp_seconds(F.col("_s") + w).alias("window_end"),
                         "word", F.col("n").cast("bigint").alias("n"))


def top_per_window(counts: DataFrame, k: int = 10, key: str = "word") -> DataFrame:
    """Top ``k`` tokens per window by count (ties by token) and the window's distinct tokens."""
    w = Window.partitionBy("window_start").orderBy(F.col("n").desc(), F.col(key).asc())
    distinct = Window.partitionBy("window_start")
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).withColumn("distinct_tags", F.count(F.lit(1)).over(distinct))
    return ranked.where(F.col("rank") <= k).select("window_start", "rank", F.col(key).alias("tag"), "n", "distinct_tags")


def keyword_news(news: DataFrame, keywords: Sequence[str], payload: str = "payload") -> DataFrame:
    """Decoded news messages whose summary has a keyword with a space on both sides."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("category", "title", "summary")])
    decoded = news.withColumn("j", decode_json(payload, schema)).select("*", "j.*").drop("j")
    cond = F.lit(False)
    for kw in keywords:
        cond = cond | F.col("summary").contains(f" {kw} ")
    return decoded.withColumn("kept", F.coalesce(cond, F.lit(False)))


def price_alerts(ticks: DataFrame, max_prices: DataFrame) -> DataFrame:
    """Each tick joined to its stock's fixed historical maximum and labelled ``NewMax``/``NoMax``."""
    from quarry.functions.columns import price_status

    joined = ticks.join(max_prices, "stock")
    return joined.select("stock", "trade_date", "close", "max_price", price_status("max_price", "close").alias("status"), "received_at")


STOCK_STATE_SCHEMA = "n_ticks long, max_close float, last_close float, last_at timestamp"
STOCK_OUTPUT_SCHEMA = "stock string, n_ticks long, max_close float, last_close float"


def _fold_stock(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.exists:
        n, mx, last, last_at = state.get
    else:
        n, mx, last, last_at = 0, None, None, None
    # Most groups are a few rows, for which sorting a frame would take far longer than the fold itself.
    for pdf in batches:
        n += len(pdf)
        close, when = pdf["close"].to_numpy(float), pdf["received_at"].to_numpy()
        known = ~np.isnan(close)
        if known.any():
            close, when = close[known], when[known]
            bmax = float(close.max())
            mx = bmax if mx is None or bmax > mx else mx
            latest = when.max()  # not a time if any is missing
            top = float(close[np.isnat(when) if np.isnat(latest) else when == latest].max())
            at = pd.Timestamp(latest)
            prev = pd.Timestamp(last_at) if last_at is not None else None
            if prev is None or at > prev or (at == prev and top > last):
                last, last_at = top, at.to_pydatetime()
    state.update((n, mx, last, last_at))
    yield pd.DataFrame({"stock": [key[0]], "n_ticks": [n], "max_close": [mx], "last_close": [last]})


def stock_state(ticks: DataFrame, fold: Callable = _fold_stock, columns: Sequence[str] = ("close", "received_at")) -> DataFrame:
    """Per-stock running state folded by a user function: ticks seen, highest close, latest close.

    ``fold`` gets the stock and ``columns`` of its new ticks.  Each column is converted anew for
    every stock, so only those that it reads are passed.
    """
    return ticks.select("stock", *columns).groupBy("stock").applyInPandasWithState(
        fold, STOCK_OUTPUT_SCHEMA, STOCK_STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
