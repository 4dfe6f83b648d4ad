"""Turns raw documents into token ids for training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  ``run``
stores it as Parquet and hands it to the next stage.  All stages but the last
return whole documents with the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.byte_bpe import encode, ranks_of
from quarry.llm.contamination import keep_clean
from quarry.llm.quality import keep_good
from quarry.llm.secret_scan import redact
from quarry.llm.simhash import keep_one_of_each
from quarry.session import scratch_path, table


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that the quality classifier rejects."""
    return keep_good(docs, table(spark, data_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return keep_one_of_each(docs, shingle=3, distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents of which at least one word in twenty stands in a benchmark passage."""
    return keep_clean(docs, table(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces secrets inside the texts; every document stays."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers."""
    return encode(docs, ranks_of(spark), keep=["doc_id", "lang", "source"])


STAGES = [
    ("quality classifier", drop_poor),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", redact_secrets),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``; what they return is kept in the shared scratch folder."""
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
