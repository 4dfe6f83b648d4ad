"""Online models on streams: k-means over digit points and gradient-step
regression over house sales, each scoring a second stream with the last
committed model; and a stored classifier that scores text files as they arrive."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import models
from quarry.operators.sampling import random_split
from quarry.plans.housing import FEATURES, standardized
from quarry.session import scratch_path, table
from quarry.streaming import online
from quarry.streaming.sinks import batch_writer, run_available
from quarry.streaming.sources import TableReplay, run_by_slice, stream_files

PIXELS = [f"pix{i}" for i in range(1, 17)]
SLICES = 4


def _train_then_score(spark: SparkSession, root: str, train: TableReplay, test: TableReplay, step, score) -> DataFrame:
    """Runs the training stream slice by slice, then scores the test stream."""
    def run_train() -> None:
        run_available(train.stream().writeStream.foreachBatch(step), f"{root}/train_checkpoint")

    run_by_slice([train], run_train)
    test.publish()
    write = batch_writer(f"{root}/scored")
    run_available(test.stream().writeStream.foreachBatch(lambda b, i: write(score(b), i)), f"{root}/test_checkpoint")
    return spark.read.parquet(f"{root}/scored")


def stream_kmeans_digits(spark: SparkSession, data_dir: str, k: int = 10, decay: float = 1.0, seed: int = 42) -> DataFrame:
    """Ten k-means centres updated per micro-batch of training digits; test digits
    assigned by the last committed centres (``digit_id, label, cluster``)."""
    root = scratch_path(spark, "stream_kmeans_digits")
    digits = table(spark, data_dir, "digits").select(
        "digit_id", "label", F.array(*[F.col(c).cast("double") for c in PIXELS]).alias("features")
    )
    parts = random_split(digits, (0.8, 0.2), seed, key="digit_id")
    train = TableReplay(parts.where(F.col("part") == "train").drop("part"), "digit_id", f"{root}/train", SLICES)
    test = TableReplay(parts.where(F.col("part") == "test").drop("part"), "digit_id", f"{root}/test", SLICES)
    stored = f"{root}/models"

    def step(batch: DataFrame, batch_id: int) -> None:
        online.kmeans_batch_step(batch, batch_id, stored, k, len(PIXELS), decay, seed, init_range=(0.0, 100.0))

    def score(batch: DataFrame) -> DataFrame:
        return online.kmeans_assign(batch, stored).select("digit_id", "label", "cluster")

    return _train_then_score(spark, root, train, test, step, score).select("digit_id", "label", "cluster")


def stream_regression_housing(spark: SparkSession, data_dir: str, step_size: float = 0.1, iterations: int = 50) -> DataFrame:
    """Gradient-step regression continued on every micro-batch of standardised
    training houses; test houses predicted by the last committed weights."""
    root = scratch_path(spark, "stream_regression_housing")
    rows = standardized(spark, data_dir).withColumnRenamed("price", "label")
    train = TableReplay(rows.where(F.col("part") == "train").drop("part"), "house_id", f"{root}/train", SLICES)
    test = TableReplay(rows.where(F.col("part") == "test").drop("part"), "house_id", f"{root}/test", SLICES)
    stored = f"{root}/models"

    def step(batch: DataFrame, batch_id: int) -> None:
        online.regression_batch_step(batch, batch_id, stored, len(FEATURES), step_size, iterations)

    def score(batch: DataFrame) -> DataFrame:
        return online.regression_predict(batch, stored).select("house_id", F.col("label").alias("price"), "prediction")

    return _train_then_score(spark, root, train, test, step, score).select("house_id", "price", "prediction")


def vector_lines(lines: DataFrame) -> DataFrame:
    """Lines ``digit_id,label,x1 x2 ...`` as ``digit_id``, ``label`` and ``features``."""
    field = F.split("value", ",")
    return lines.select(
        field[0].cast("bigint").alias("digit_id"), field[1].cast("int").alias("label"),
        F.split(field[2], " ").cast("array<double>").alias("features"),
    )


def stream_digit_scoring(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Scores vector text files as they arrive, with a classifier trained on other lines, saved and loaded again."""
    root = scratch_path(spark, "stream_digit_scoring")
    parts = random_split(table(spark, data_dir, "digits"), (0.6, 0.4), seed, key="digit_id")
    lines = parts.select(
        F.concat_ws(",", "digit_id", "label", F.concat_ws(" ", *PIXELS)).alias("value"), "part",
        F.pmod(F.xxhash64("digit_id"), F.lit(SLICES)).alias("slice"),
    )
    lines.where("part = 'train'").select("value").write.text(f"{root}/train")
    models.save_model(models.multinomial_regression(vector_lines(spark.read.text(f"{root}/train"))), f"{root}/model")
    model = models.load_model(LogisticRegressionModel, f"{root}/model")
    for k in range(SLICES):  # each slice of files arrives while the stream is stopped
        lines.where((F.col("part") == "test") & (F.col("slice") == k)).select("value").write.text(f"{root}/input/slice_{k}")
        arrived = models.with_vector(vector_lines(stream_files(spark, f"{root}/input/*")), "features")
        scored = model.transform(arrived).select("digit_id", "label", F.col("prediction").cast("int").alias("prediction"))
        run_available(scored.writeStream.format("parquet").option("path", f"{root}/scored"), f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/scored")
