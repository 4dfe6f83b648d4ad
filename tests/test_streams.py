"""Streaming queries: the final result after a stop and restart equals the batch answer."""

from __future__ import annotations

import random
import tempfile
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.plans import online, sales_stream, streams
from quarry.streaming import operators
from quarry.streaming.sinks import upsert_log
from tests.oracle import assert_same, duck

CASES = [
    "stream_running_word_count", "stream_interval_word_counts", "stream_trending_hashtags", "stream_filtered_hashtags",
    "stream_merged_word_count", "stream_news_keyword_archive", "stream_stock_state", "stock_price_alerts",
]


@pytest.mark.parametrize("name", CASES)
def test_stream_equals_batch(spark, sf001, name):
    sql = getattr(streams, name.upper() + "_SQL")
    assert_same(getattr(streams, name)(spark, sf001), duck(sf001), sql)


def test_sliding_counts_on_smallest_tables(spark, data_root):
    d = f"{data_root}/sf0.001"
    assert_same(streams.stream_sliding_word_count(spark, d), duck(d), streams.STREAM_SLIDING_WORD_COUNT_SQL)


def test_batch_counts_cover_every_post(spark, sf001):
    rows = streams.stream_batch_counts(spark, sf001).collect()
    total = spark.read.parquet(f"{sf001}/posts.parquet").count()
    assert sum(r.n_events for r in rows) == total
    assert len({r.batch_id for r in rows}) == len(rows)


def test_batch_sql_counts_each_post_once(spark, sf001):
    rows = streams.stream_batch_sql(spark, sf001)
    n = rows.groupBy().sum("n").first()[0]
    want = duck(sf001).execute(
        "SELECT COUNT(*) FROM (SELECT unnest(string_split(text, ' ')) FROM (SELECT DISTINCT post_id, text FROM posts) WHERE text IS NOT NULL)"
    ).fetchone()[0]
    assert n == want


ODD = ["stream_running_word_count", "stream_stock_state", "stock_price_alerts"]


@pytest.mark.parametrize("name", ODD)
def test_stream_equals_batch_on_odd_rows(spark, odd_dir, name):
    sql = getattr(streams, name.upper() + "_SQL")
    assert_same(getattr(streams, name)(spark, odd_dir), duck(odd_dir), sql, min_rows=0)


def test_replay_loses_no_row_when_slices_have_several_files(spark, sf001):
    before = spark.conf.get("spark.sql.files.maxRecordsPerFile")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "200")
    try:
        assert_same(streams.stream_running_word_count(spark, sf001), duck(sf001), streams.STREAM_RUNNING_WORD_COUNT_SQL)
    finally:
        spark.conf.set("spark.sql.files.maxRecordsPerFile", before)


def test_archive_is_empty_when_no_news_is_kept(spark, data_root):
    assert streams.stream_news_keyword_archive(spark, f"{data_root}/sf0.001", ["no such word"]).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sales_intake_counts_each_sale_once(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(sales_stream.stream_sales_intake(spark, d), duck(d), sales_stream.STREAM_SALES_INTAKE_SQL, min_rows=0)


def test_digit_lines_are_scored_once_and_well(spark, sf001):
    rows = online.stream_digit_scoring(spark, sf001).collect()
    labels = {r.digit_id: r.label for r in spark.read.parquet(f"{sf001}/digits.parquet").select("digit_id", "label").collect()}
    assert len({r.digit_id for r in rows}) == len(rows)
    assert abs(len(rows) - 0.4 * len(labels)) < 5 * (0.24 * len(labels)) ** 0.5
    assert all(labels[r.digit_id] == r.label for r in rows)
    assert sum(r.label == r.prediction for r in rows) >= 0.85 * len(rows)


def test_stock_fold_takes_the_latest_and_highest_close_without_sorting_frames(monkeypatch):
    class State:
        exists, get = False, None

        def update(self, new):
            self.exists, self.get = True, new

    monkeypatch.delattr(pd.DataFrame, "sort_values")
    state, day = State(), pd.Timestamp("2026-03-02")
    first = pd.DataFrame({"close": [9.0, 2.0, 3.0, None], "received_at": [day, *[day + pd.Timedelta("1s")] * 2, day + pd.Timedelta("2s")]})
    late = pd.DataFrame({"close": [4.0, None], "received_at": [day, day]})
    for frame in (first, late):
        (out,) = operators._fold_stock(("A",), iter([frame]), state)
    assert out.to_dict("records") == [{"stock": "A", "n_ticks": 6, "max_close": 9.0, "last_close": 3.0}]


def test_running_count_parses_each_message_once(spark):
    # Made-up messages: a missing payload, one that is no JSON, one without a summary, and one that comes twice.
    payloads = ['{"summary": "a  b "}', '{"summary": ""}', '{"summary": "a"}', '{"summary": "a"}', '{"title": "a"}', "{a", None]
    news = spark.createDataFrame([(p,) for p in payloads], "payload string")
    texts = operators.keyword_news(news, []).select(F.col("summary").alias("text"))
    counts = operators.running_word_count(texts.unionByName(spark.createDataFrame([("b",), (None,)], "text string")))
    assert {r.word: r.n for r in counts.collect()} == {"a": 3, "b": 2, "": 2}
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_stock_fold_gets_only_the_columns_it_reads(spark, tmp_path):
    def columns(key, batches, state):
        seen = {c for frame in batches for c in frame.columns}
        yield pd.DataFrame({"stock": [" ".join(sorted(seen))], "n_ticks": [0], "max_close": [0.0], "last_close": [0.0]})

    def rows(fold, *columns):
        out = tempfile.mkdtemp(dir=tmp_path)
        stream = spark.readStream.schema(ticks.schema).parquet(f"{tmp_path}/ticks")
        upsert_log(operators.stock_state(stream, fold, *columns), f"{out}/log", f"{out}/checkpoint")
        found = spark.read.parquet(f"{out}/log").select("stock", "n_ticks", "max_close", "last_close").collect()
        return {tuple(r) for r in found}

    # Made-up ticks: a stock without a name, one without any close, and a tick that comes twice.
    day = [pd.Timestamp(f"2026-03-0{d}").to_pydatetime() for d in (2, 3)]
    ticks = spark.createDataFrame(
        [("A", 2.0, 7, day[0]), ("A", 1.0, 7, day[1]), ("A", 1.0, 7, day[1]), (None, 5.0, None, day[0]), ("B", None, 1, day[0])],
        "stock string, close float, volume long, received_at timestamp",
    )
    ticks.write.parquet(f"{tmp_path}/ticks")
    assert rows(operators._fold_stock) == {("A", 3, 2.0, 1.0), (None, 1, 5.0, 5.0), ("B", 1, None, None)}
    assert {r[0] for r in rows(columns)} == {"close received_at stock"}
    assert {r[0] for r in rows(columns, ["volume"])} == {"stock volume"}


def test_sliding_windows_are_summed_without_being_gathered(spark):
    draw = random.Random(4)
    # Made-up panes: one token in most of them, rare ones, a pane counted in two rows; 60,000 seconds begin a new span.
    panes = [("often", 2 * draw.randrange(29_900, 30_100), draw.randint(1, 9)) for _ in range(300)]
    panes += [(f"rare{i % 7}", 2 * draw.randrange(-100, 90_000), 1) for i in range(60)]
    expected: Counter = Counter()
    for word, pane, n in panes:
        for start in range(pane - 58, pane + 1, 2):
            expected[start, start + 60, word] += n
    rows = spark.createDataFrame(panes, "word string, pane long, n long").select(F.timestamp_seconds("pane").alias("pane_start"), "word", "n")
    found = operators.panes_to_windows(rows, "60 seconds", "2 seconds")
    got = found.select(F.unix_seconds("window_start"), F.unix_seconds("window_end"), "word", "n").collect()
    assert len(got) == len(expected) and {tuple(r)[:3]: r.n for r in got} == expected
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()
