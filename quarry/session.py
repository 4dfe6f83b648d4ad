"""Session-level helpers: table loading and shared scratch locations.

Jobs that write intermediate or final folders put them under the shared
folder the cluster names in ``spark.checkpoint.dir``, so that every executor
sees the same files and a lost executor does not lose them.  Only when the
setting is absent (a bare local session) is a folder under the SQL warehouse
chosen and registered as the checkpoint directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, registering one if unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path (not yet created) under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/quarry/{name}-{uuid.uuid4().hex[:12]}"


def fresh_table_name(prefix: str) -> str:
    """A catalog table name that no earlier run of the same job has used."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return it.

    Iterative jobs call this every few rounds so that plans stay small and a
    lost executor recomputes from the checkpoint rather than from round one.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str = "stored") -> DataFrame:
    """``df`` written to the shared scratch folder and read again.

    Like :func:`cut_lineage`, but the optimizer also forgets what it had derived
    about the rows.  In loops of many joins that knowledge outgrows the data.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` spread over at least ``min_partitions`` tasks (default: the cluster's parallelism).

    For CPU-heavy per-row work (parsing, tokenising) on inputs stored as few
    large splits.  Inputs that already have enough splits are returned
    unchanged, so large tables pay no extra shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
