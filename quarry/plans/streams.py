"""Streaming queries over posts, news messages and stock ticks.

Each query replays its stored table as an arrival-ordered file stream, runs
the streaming job with a checkpoint, stops it after each slice, restarts it from
the same checkpoint for the next, and returns the sink's final
contents.  Sinks write per batch id, so a replayed batch never doubles output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_path, table
from quarry.streaming import operators as sop
from quarry.streaming.sinks import JSON_TIME_FORMAT, batch_writer, read_upsert_log, run_available, upsert_log
from quarry.streaming.sources import TableReplay, run_by_slice

HEALTH_KEYWORDS = ("flu", "influenza", "disease", "outbreak", "H1N1", "H5N1", "sick")
SLICES = 4


def _posts(spark: SparkSession, data_dir: str, root: str) -> TableReplay:
    return TableReplay(table(spark, data_dir, "posts"), "received_at", f"{root}/posts", SLICES)


def _post_texts(replay: TableReplay) -> DataFrame:
    return sop.dedupe_events(replay.stream(), "post_id", "received_at").select("received_at", "text")


def _upsert_query(spark: SparkSession, data_dir: str, name: str, build: Callable[[DataFrame], DataFrame],
                  keys: Sequence[str]) -> DataFrame:
    root = scratch_path(spark, name)
    posts = _posts(spark, data_dir, root)

    def run() -> None:
        upsert_log(build(_post_texts(posts)), f"{root}/log", f"{root}/checkpoint")

    run_by_slice([posts], run)
    return read_upsert_log(spark, f"{root}/log", keys)


# --- word counts ----------------------------------------------------------------------

STREAM_TOKENS_SQL = """
SELECT post_id, received_at, unnest(
  CASE WHEN text = '' THEN [''] WHEN regexp_replace(text, ' +$', '') = '' THEN []::VARCHAR[]
       ELSE string_split(regexp_replace(text, ' +$', ''), ' ') END) AS word
FROM (SELECT DISTINCT post_id, received_at, text FROM posts WHERE text IS NOT NULL)
"""

STREAM_RUNNING_WORD_COUNT_SQL = f"SELECT word, COUNT(*) AS n FROM ({STREAM_TOKENS_SQL}) GROUP BY word"


def stream_running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpointed running count per word over the post stream, across a restart."""
    return _upsert_query(spark, data_dir, "stream_running_word_count", sop.running_word_count, ["word"])


def _window_starts_sql(window_s: int, slide_s: int) -> str:
    return f"""unnest(generate_series(
      CAST(floor(epoch(received_at) / {slide_s}) AS BIGINT) * {slide_s} - {window_s - slide_s},
      CAST(floor(epoch(received_at) / {slide_s}) AS BIGINT) * {slide_s}, {slide_s}))"""


STREAM_SLIDING_WORD_COUNT_SQL = f"""
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 60) AS window_end, word, COUNT(*) AS n
FROM (SELECT word, {_window_starts_sql(60, 2)} AS ws FROM ({STREAM_TOKENS_SQL}))
GROUP BY ws, word
"""


def sliding_counts(spark: SparkSession, data_dir: str, name: str, window: str, slide: str, prefix: str | None = None,
                   contains: str | None = None) -> DataFrame:
    """Sliding-window token counts: the stream keeps per-pane counts (state bounded
    by the watermark) and the windows are summed from the panes when read."""
    def build(texts: DataFrame) -> DataFrame:
        return sop.pane_token_counts(texts, "received_at", slide, prefix=prefix, contains=contains)

    panes = _upsert_query(spark, data_dir, name, build, ["pane_start", "word"])
    return sop.panes_to_windows(panes, window, slide)


def stream_sliding_word_count(spark: SparkSession, data_dir: str, window: str = "60 seconds", slide: str = "2 seconds") -> DataFrame:
    """Word counts per sliding arrival-time window; state bounded by a watermark."""
    return sliding_counts(spark, data_dir, "stream_sliding_word_count", window, slide).select(
        "window_start", "window_end", "word", "n"
    )


STREAM_INTERVAL_WORD_COUNTS_SQL = f"""
SELECT to_timestamp(CAST(floor(epoch(received_at) / 2) AS BIGINT) * 2) AS interval_start, word, COUNT(*) AS n
FROM ({STREAM_TOKENS_SQL}) GROUP BY 1, word
"""


def stream_interval_word_counts(spark: SparkSession, data_dir: str, interval: str = "2 seconds", track: str | None = None) -> DataFrame:
    """Word counts within each short arrival interval only, optionally for posts containing ``track``."""
    def build(texts: DataFrame) -> DataFrame:
        return sop.windowed_token_counts(texts, "received_at", interval, track=track)

    out = _upsert_query(spark, data_dir, "stream_interval_word_counts", build, ["window_start", "word"])
    return out.select(F.col("window_start").alias("interval_start"), "word", "n")


# --- hashtags ---------------------------------------------------------------------------

def _hashtag_sql(window_s: int, contains: str | None) -> str:
    cond = f"AND contains(word, '{contains}')" if contains else ""
    return f"""
WITH c AS (
  SELECT ws, word AS tag, COUNT(*) AS n
  FROM (SELECT word, {_window_starts_sql(window_s, 2)} AS ws FROM ({STREAM_TOKENS_SQL}) WHERE starts_with(word, '#') {cond})
  GROUP BY ws, word
), r AS (
  SELECT ws, tag, n, CAST(row_number() OVER (PARTITION BY ws ORDER BY n DESC, tag) AS INTEGER) AS rank,
         COUNT(*) OVER (PARTITION BY ws) AS distinct_tags FROM c
)
SELECT to_timestamp(ws) AS window_start, rank, tag, n, distinct_tags FROM r WHERE rank <= 10
"""


STREAM_TRENDING_HASHTAGS_SQL = _hashtag_sql(60, None)
STREAM_FILTERED_HASHTAGS_SQL = _hashtag_sql(120, "Metro")


def _hashtags(spark: SparkSession, data_dir: str, name: str, window: str, slide: str, k: int, contains: str | None) -> DataFrame:
    counts = sliding_counts(spark, data_dir, name, window, slide, prefix="#", contains=contains)
    return sop.top_per_window(counts, k)


def stream_trending_hashtags(spark: SparkSession, data_dir: str, window: str = "60 seconds", slide: str = "2 seconds", k: int = 10) -> DataFrame:
    """Top hashtags and the number of distinct hashtags per sliding window."""
    return _hashtags(spark, data_dir, "stream_trending_hashtags", window, slide, k, None)


def stream_filtered_hashtags(spark: SparkSession, data_dir: str, contains: str = "Metro", window: str = "120 seconds",
                             slide: str = "2 seconds", k: int = 10) -> DataFrame:
    """Top hashtags containing a tracked substring per sliding window."""
    return _hashtags(spark, data_dir, "stream_filtered_hashtags", window, slide, k, contains)


# --- merged streams -------------------------------------------------------------------

STREAM_MERGED_WORD_COUNT_SQL = """
WITH texts AS (
  SELECT text FROM (SELECT DISTINCT post_id, text FROM posts) WHERE text IS NOT NULL
  UNION ALL
  SELECT json_extract_string(j, '$.summary') FROM (
    SELECT CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j FROM (
      SELECT CASE WHEN json_valid(s) THEN s END AS v FROM (SELECT DISTINCT msg_id, decode(payload) AS s FROM newswire)))
  WHERE json_type(j, '$.summary') = 'VARCHAR'
)
SELECT word, COUNT(*) AS n FROM (
  SELECT unnest(CASE WHEN text = '' THEN [''] WHEN regexp_replace(text, ' +$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(text, ' +$', ''), ' ') END) AS word FROM texts)
GROUP BY word
"""


def stream_merged_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word count over post texts merged with news summaries."""
    from quarry.streaming.sources import stream_union

    root = scratch_path(spark, "stream_merged_word_count")
    posts = _posts(spark, data_dir, root)
    news = TableReplay(table(spark, data_dir, "newswire"), "received_at", f"{root}/news", SLICES)

    def run() -> None:
        a = _post_texts(posts).select("received_at", "text")
        b = sop.keyword_news(sop.dedupe_events(news.stream(), "msg_id", "received_at"), []).select(
            "received_at", F.col("summary").alias("text")
        )
        upsert_log(sop.running_word_count(stream_union(a, b)), f"{root}/log", f"{root}/checkpoint")

    run_by_slice([posts, news], run)
    return read_upsert_log(spark, f"{root}/log", ["word"])


# --- news archive ---------------------------------------------------------------------

STREAM_NEWS_KEYWORD_ARCHIVE_SQL = """
SELECT msg_id, received_at, json_extract_string(j, '$.category') AS category, json_extract_string(j, '$.title') AS title,
       json_extract_string(j, '$.summary') AS summary
FROM (
  SELECT msg_id, received_at, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j FROM (
    SELECT msg_id, received_at, CASE WHEN json_valid(s) THEN s END AS v
    FROM (SELECT DISTINCT msg_id, received_at, decode(payload) AS s FROM newswire)))
WHERE regexp_matches(json_extract_string(j, '$.summary'), ' (flu|influenza|disease|outbreak|H1N1|H5N1|sick) ')
"""


def stream_news_keyword_archive(spark: SparkSession, data_dir: str, keywords: Sequence[str] = HEALTH_KEYWORDS) -> DataFrame:
    """Kept health news archived as JSON lines per micro-batch, with per-batch received and kept counts."""
    root = scratch_path(spark, "stream_news_keyword_archive")
    news = TableReplay(table(spark, data_dir, "newswire"), "received_at", f"{root}/news", SLICES)
    archive, counts = f"{root}/archive", f"{root}/counts"
    write_kept = batch_writer(archive, fmt="json")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        tally = batch.agg(F.count(F.lit(1)).alias("received"), F.count_if("kept").alias("kept"))
        tally.select(F.lit(batch_id).alias("batch_id"), "received", "kept").write.mode("overwrite").parquet(f"{counts}/batch_id={batch_id}")
        write_kept(batch.where("kept").select("msg_id", "received_at", "category", "title", "summary"), batch_id)
        batch.unpersist()

    def run() -> None:
        stream = sop.keyword_news(sop.dedupe_events(news.stream(), "msg_id", "received_at"), keywords)
        run_available(stream.writeStream.foreachBatch(each_batch), f"{root}/checkpoint")

    run_by_slice([news], run)
    schema = "msg_id bigint, received_at timestamp, category string, title string, summary string"
    back = spark.read.schema(schema).option("timestampFormat", JSON_TIME_FORMAT).json(archive)
    return back.select("msg_id", "received_at", "category", "title", "summary")


# --- ticks ------------------------------------------------------------------------------

STREAM_STOCK_STATE_SQL = """
SELECT stock, COUNT(*) AS n_ticks, MAX(close) AS max_close,
       arg_max(close, received_at) FILTER (WHERE close IS NOT NULL) AS last_close
FROM ticks GROUP BY stock
"""


def stream_stock_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-defined running state per stock: ticks seen, highest close, latest close."""
    root = scratch_path(spark, "stream_stock_state")
    ticks = TableReplay(table(spark, data_dir, "ticks"), "received_at", f"{root}/ticks", SLICES)

    def run() -> None:
        upsert_log(sop.stock_state(ticks.stream()), f"{root}/log", f"{root}/checkpoint")

    run_by_slice([ticks], run)
    return read_upsert_log(spark, f"{root}/log", ["stock"]).select("stock", "n_ticks", "max_close", "last_close")


STOCK_PRICE_ALERTS_SQL = """
WITH h AS (SELECT stock, MAX(close) AS max_price FROM ticks
           WHERE received_at < TIMESTAMPTZ '2026-03-16 00:00:00+00' AND close IS NOT NULL GROUP BY stock)
SELECT t.stock, t.trade_date, t.close, h.max_price,
       CASE WHEN round(CAST(h.max_price AS DOUBLE) - CAST(t.close AS DOUBLE), 2) < 0 THEN 'NewMax' ELSE 'NoMax' END AS status,
       t.received_at
FROM ticks t JOIN h USING (stock) WHERE t.received_at >= TIMESTAMPTZ '2026-03-16 00:00:00+00'
"""


def stock_price_alerts(spark: SparkSession, data_dir: str, cutoff: str = "2026-03-16 00:00:00") -> DataFrame:
    """Live ticks (received at or after ``cutoff``, UTC) labelled against the historical maximum close."""
    root = scratch_path(spark, "stock_price_alerts")
    ticks = table(spark, data_dir, "ticks")
    cut = F.lit(f"{cutoff}+00:00").cast("timestamp")
    history = ticks.where((F.col("received_at") < cut) & F.col("close").isNotNull())
    max_prices = history.groupBy("stock").agg(F.max("close").alias("max_price")).cache()
    live = TableReplay(ticks.where(F.col("received_at") >= cut), "received_at", f"{root}/live", SLICES)
    out = f"{root}/alerts"

    def run() -> None:
        alerts = sop.price_alerts(live.stream(), max_prices)
        run_available(alerts.writeStream.format("parquet").option("path", out).outputMode("append"), f"{root}/checkpoint")

    run_by_slice([live], run)
    return spark.read.parquet(out).select("stock", "trade_date", "close", "max_price", "status", "received_at")


# --- per-batch jobs ---------------------------------------------------------------------

def stream_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of posts received in each micro-batch."""
    root = scratch_path(spark, "stream_batch_counts")
    posts = _posts(spark, data_dir, root)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.agg(F.count(F.lit(1)).alias("n_events")).select(F.lit(batch_id).cast("bigint").alias("batch_id"), "n_events").write.mode(
            "overwrite").parquet(f"{root}/counts/batch_id={batch_id}")

    def run() -> None:
        run_available(posts.stream().writeStream.foreachBatch(each_batch), f"{root}/checkpoint")

    run_by_slice([posts], run)
    return spark.read.parquet(f"{root}/counts").select("batch_id", "n_events")


def stream_batch_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """A SQL word count run on every micro-batch of posts through a temporary view."""
    root = scratch_path(spark, "stream_batch_sql")
    posts = _posts(spark, data_dir, root)
    query = """
        SELECT word, COUNT(*) AS n
        FROM posts_batch LATERAL VIEW explode(split(text, ' ')) t AS word
        WHERE text IS NOT NULL GROUP BY word
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.createOrReplaceTempView("posts_batch")
        counts = batch.sparkSession.sql(query)
        counts.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "word", "n").write.mode("overwrite").parquet(
            f"{root}/counts/batch_id={batch_id}")

    def run() -> None:
        stream = sop.dedupe_events(posts.stream(), "post_id", "received_at")
        run_available(stream.writeStream.foreachBatch(each_batch), f"{root}/checkpoint")

    run_by_slice([posts], run)
    return spark.read.parquet(f"{root}/counts").select("batch_id", "word", "n")
