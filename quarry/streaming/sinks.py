"""Exactly-once streaming sinks built on ``foreachBatch``.

Each micro-batch writes into a folder named by its batch id with overwrite,
so a batch replayed after a failure replaces its own earlier output instead
of adding to it.  An *upsert log* keeps, per batch, the rows an ``update``
mode query changed; the current table is the newest row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def run_available(query_builder, checkpoint: str) -> StreamingQuery:
    """Starts a query over everything available now and waits for it to finish."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def batch_writer(path: str, fmt: str = "parquet", skip_empty: bool = False) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=<id>`` (idempotent).

    JSON output keeps timestamps to the microsecond.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if skip_empty and batch.isEmpty():
            return
        w = batch.write.mode("overwrite").format(fmt)
        if fmt == "json":
            w = w.option("timestampFormat", JSON_TIME_FORMAT)
        w.save(f"{path}/batch_id={batch_id}")

    return write


def upsert_log(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Runs an ``update`` mode aggregation into an upsert log at ``path``."""
    writer = stream.writeStream.outputMode("update").foreachBatch(batch_writer(path))
    return run_available(writer, checkpoint)


def read_upsert_log(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current table of an upsert log: the row of the latest batch per key."""
    log = spark.read.parquet(path)
    cols = [c for c in log.columns if c not in (*keys, "batch_id")]
    latest = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *cols)).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])
