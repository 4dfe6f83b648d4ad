"""Catalog tables and database connections: bucketed, partitioned, managed
and external tables, delimited text tables, views and JDBC."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_bucketed(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str] = (),
    bucket_by: str | None = None,
    n_buckets: int = 8,
    sort_by: str | None = None,
    mode: str = "overwrite",
) -> None:
    """Saves a Parquet catalog table, partitioned, bucketed and sorted as asked.

    Later joins and aggregations on the bucket column read it without a
    shuffle when both sides share the bucketing.  With ``partition_by`` the rows
    of a partition's bucket are first brought together, so the number of files
    does not grow with the number of tasks.
    """
    if partition_by and bucket_by:
        df = df.hint("rebalance", *partition_by, bucket_by)
    w = df.write.mode(mode).format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if bucket_by:
        w = w.bucketBy(n_buckets, bucket_by)
        if sort_by:
            w = w.sortBy(sort_by)
    w.saveAsTable(table)


def save_table(df: DataFrame, table: str, location: str | None = None, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Overwrites a managed Parquet table, or an external one when ``location`` is given.

    With ``partition_by`` the partitions are written dynamically and the
    partition columns come last; null values get their own partition.
    """
    w = df.write.mode(mode).format("parquet")
    if location:
        w = w.option("path", location)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(table)


def load_delimited_table(spark: SparkSession, table: str, schema_ddl: str, file_dir: str, sep: str = "\u0001") -> DataFrame:
    """Creates a delimited text table when absent, appends the file(s) at ``file_dir``, scans it.

    The files hold plain fields: quotes are ordinary characters, and an empty
    text field is an empty text, not a null.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING csv "
        f"OPTIONS (sep '{_escape(sep)}', ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false')"
    )
    fields = F.split("value", re.escape(sep), -1)
    columns = [F.get(fields, i).try_cast(f.dataType).alias(f.name) for i, f in enumerate(spark.table(table).schema)]
    spark.read.text(file_dir).select(*columns).write.insertInto(table)
    return spark.table(table)


def _escape(s: str) -> str:
    return "".join(c if c.isprintable() and c not in "'\\" else f"\\u{ord(c):04x}" for c in s)


def sql_over_views(spark: SparkSession, query: str, tables: Mapping[str, DataFrame], global_: bool = False) -> DataFrame:
    """Registers each table as a session (or global) view and runs ``query``."""
    for name, df in tables.items():
        if global_:
            df.createOrReplaceGlobalTempView(name)
        else:
            df.createOrReplaceTempView(name)
    return spark.sql(query)


def read_jdbc(spark: SparkSession, url: str, table: str, props: Mapping[str, str] | None = None, custom_schema: str | None = None) -> DataFrame:
    """A database table over JDBC, optionally overriding column types (``customSchema``)."""
    props = dict(props or {})
    if custom_schema:
        props["customSchema"] = custom_schema
    return spark.read.jdbc(url, table, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, column_types: str | None = None, props: Mapping[str, str] | None = None, mode: str = "overwrite") -> None:
    """Writes a database table over JDBC, optionally with declared DDL column types."""
    w = df.write.mode(mode)
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.jdbc(url, table, properties=dict(props or {}))
