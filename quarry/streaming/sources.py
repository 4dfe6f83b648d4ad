"""Streaming sources: file streams of lines or points, sockets, Kafka, and
replays of stored tables in arrival order.

A replay publishes a stored table as a sequence of Parquet folders, one per
arrival-time slice.  The stream runs after each slice and reads all its files in
one micro-batch, so that no row arrives behind the watermark of a later one.  It is how stored event tables are
fed through the same streaming jobs that run on live sources.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class TableReplay:
    """Publishes ``df`` as ``n_slices`` arrival-ordered Parquet folders under ``root``.

    The table is staged once, partitioned by slice (one scan); each slice is
    then copied into ``root/input/slice_<k>`` by its own job, reading only its
    staged partition.  :func:`run_by_slice` publishes and consumes slice by
    slice; each run is also a stop and restart of the consuming stream.
    """

    def __init__(self, df: DataFrame, time_col: str, root: str, n_slices: int = 8):
        self.spark = df.sparkSession
        self.schema = df.schema
        self.root = root.rstrip("/")
        self.n = n_slices
        self.input_dir = f"{self.root}/input"
        bounds = df.agg(F.min(time_col).cast("double").alias("lo"), F.max(time_col).cast("double").alias("hi")).first()
        lo, hi = bounds["lo"], bounds["hi"]
        width = ((hi - lo) / n_slices) if (lo is not None and hi is not None and hi > lo) else 1.0
        start = lo if lo is not None else 0.0
        slice_no = F.least(F.floor((F.col(time_col).cast("double") - F.lit(start)) / F.lit(width)), F.lit(n_slices - 1)).cast("int")
        df.withColumn("_slice", F.coalesce(slice_no, F.lit(0))).write.partitionBy("_slice").parquet(f"{self.root}/staged")
        self.published = 0

    def publish(self, upto: int | None = None) -> None:
        """Writes slices ``[published, upto)`` to the input folder, in time order."""
        upto = self.n if upto is None else min(upto, self.n)
        staged = self.spark.read.schema(T.StructType([*self.schema, T.StructField("_slice", T.IntegerType())]))
        for k in range(self.published, upto):
            part = staged.parquet(f"{self.root}/staged").where(F.col("_slice") == k).drop("_slice")
            part.write.mode("overwrite").parquet(f"{self.input_dir}/slice_{k:05d}")
        self.published = max(self.published, upto)

    def stream(self) -> DataFrame:
        """The published (and later published) slices as a streaming DataFrame."""
        return self.spark.readStream.schema(self.schema).parquet(f"{self.input_dir}/*")


def run_by_slice(replays: Sequence[TableReplay], run: Callable[[], None]) -> None:
    """Publishes the next slice of every replay and runs the stream over it, until all slices are through."""
    for k in range(max(r.n for r in replays)):
        for r in replays:
            r.publish(k + 1)
        run()


def stream_files(spark: SparkSession, path: str, layout: str = "lines") -> DataFrame:
    """New text files in a folder as lines, ``[x,...]`` vectors or ``(y,[x,...])`` points."""
    lines = spark.readStream.text(path)
    if layout == "lines":
        return lines
    if layout == "vectors":
        return lines.select(F.from_json("value", T.ArrayType(T.DoubleType())).alias("features"))
    if layout == "points":
        m = F.regexp_extract("value", r"^\(\s*([^,]+)\s*,\s*(\[.*\])\s*\)$", 1)
        v = F.regexp_extract("value", r"^\(\s*([^,]+)\s*,\s*(\[.*\])\s*\)$", 2)
        return lines.select(m.cast("double").alias("label"), F.from_json(v, T.ArrayType(T.DoubleType())).alias("features"))
    raise ValueError(f"unknown layout {layout!r}")


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text over TCP (for development; not fault tolerant)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def stream_kafka(spark: SparkSession, servers: str, topics: str | list[str], starting: str = "latest") -> DataFrame:
    """Message values of one or more Kafka topics as text (needs the Kafka connector on the classpath)."""
    topic_list = topics if isinstance(topics, str) else ",".join(topics)
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic_list)
        .option("startingOffsets", starting)
        .load()
    )
    return raw.select(F.col("value").cast("string").alias("value"), "topic", "timestamp")


def stream_union(*streams: DataFrame) -> DataFrame:
    """Merges several input streams with the same columns."""
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out
