"""Taking in the sales feed as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import sales as ops
from quarry.plans.sales import TOTAL_TYPE, VALID_SALES_SQL
from quarry.session import scratch_path, table
from quarry.streaming.sinks import batch_writer, run_available
from quarry.streaming.sources import TableReplay, run_by_slice

SLICES = 4

STREAM_SALES_INTAKE_SQL = f"""
SELECT first.customer_id AS customer_id, COUNT(*) AS n_sales, CAST(SUM(first.amount) AS DECIMAL(22,2)) AS total
FROM (
  SELECT min(struct_pack(line_id := line_id, customer_id := customer_id, item_id := item_id, amount := amount)) AS first
  FROM ({VALID_SALES_SQL}) GROUP BY transaction_id
)
GROUP BY 1
"""


def stream_sales_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per customer of a sales feed that arrives in line order, with re-sent sales counted once.

    The stream's state keeps the first valid line of every transaction.  A
    batch puts out the transactions it touched; those whose first line is later
    than all counted before are new and go to the sales table.  Rejected lines
    go to a quarantine folder with the reason.
    """
    root = scratch_path(spark, "stream_sales_intake")
    feed = table(spark, data_dir, "txn_lines").select("line_id", "file_name", "line")
    lines = TableReplay(feed, "line_id", f"{root}/feed", SLICES)
    write_sales, write_mark = batch_writer(f"{root}/sales"), batch_writer(f"{root}/last_line")

    def count_new(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        last = None
        if batch_id > 0:
            marks = batch.sparkSession.read.schema("line_id bigint, batch_id bigint").parquet(f"{root}/last_line")
            last = marks.where(F.col("batch_id") < batch_id).agg(F.max("line_id")).first()[0]
        new = batch if last is None else batch.where(F.col("line_id") > last)
        write_sales(new, batch_id)
        write_mark(new.agg(F.max("line_id").alias("line_id")), batch_id)
        batch.unpersist()

    def run() -> None:
        first = F.min(F.struct("line_id", "customer_id", "item_id", "amount")).alias("first")
        sales = ops.valid_sales(lines.stream()).groupBy("transaction_id").agg(first).select("transaction_id", "first.*")
        run_available(sales.writeStream.outputMode("update").foreachBatch(count_new), f"{root}/sales_checkpoint")
        _, bad = ops.split_malformed(ops.parse_sales(lines.stream()))
        rejected = bad.select("line_id", "file_name", "line", "reason").writeStream.format("json").option("path", f"{root}/quarantine")
        run_available(rejected, f"{root}/quarantine_checkpoint")

    run_by_slice([lines], run)
    counted = spark.read.parquet(f"{root}/sales")
    return counted.groupBy("customer_id").agg(F.count("*").alias("n_sales"), F.sum("amount").cast(TOTAL_TYPE).alias("total"))
