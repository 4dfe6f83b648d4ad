"""File sources and sinks: text lines, delimited text, CSV, JSON, Parquet, ORC,
LIBSVM, SequenceFiles and SQL directly over a path.

Readers declare schemas wherever the layout is known, so scans are typed at
the source and filters and projections reach the file reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_TABLE_SCHEMA = "line_id bigint, file_name string, line string"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per text line."""
    return spark.read.text(path)


def read_table_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table of raw lines (``line_id, file_name, line``) read with its fixed schema,
    spread over all cores when it is stored as fewer splits (line parsing is CPU-bound)."""
    from quarry.session import spread

    return spread(spark.read.schema(LINE_TABLE_SCHEMA).parquet(f"{data_dir.rstrip('/')}/{name}.parquet"))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",") -> DataFrame:
    """Headerless delimited text bound to a schema by position; quotes are not special."""
    return spark.read.schema(schema).csv(path, sep=sep, quote="\u0000", header=False)


def read_named_columns(spark: SparkSession, path: str, names: Sequence[str], sep: str = ",") -> DataFrame:
    """Delimited text with an all-string nullable schema built from column names."""
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    return read_delimited(spark, path, schema, sep)


def read_csv(spark: SparkSession, path: str, sep: str = ";", header: bool = True, infer: bool = True) -> DataFrame:
    """CSV with a header line and inferred types; white space inside fields is kept."""
    return (
        spark.read.option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path, sep=sep, header=header, inferSchema=infer)
    )


def write_csv(df: DataFrame, path: str, sep: str = ";", header: bool = True) -> None:
    df.write.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(
        path, sep=sep, header=header
    )


def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON lines, with nested inference or bound to a schema by name."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path)


def write_json(df: DataFrame, path: str, compression: str | None = "snappy") -> None:
    """JSON lines, compressed with the writer's own option."""
    w = df.write
    if compression:
        w = w.option("compression", compression)
    w.json(path)


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_placed_lines(spark: SparkSession, path: str, place: str = "place") -> DataFrame:
    """Text lines with a sortable ``place``: by file name, then by position in the file, however the files are split."""
    # Ids rise within a task, and a task reads each piece of a file from its start.
    return spark.read.text(path).select(
        "value", F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("id")).alias(place)
    )


def write_orc(df: DataFrame, path: str) -> None:
    df.write.orc(path)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Parquet folders of differing schemas as one table; ``key=`` folders become a column."""
    return spark.read.option("mergeSchema", True).parquet(path)


def query_files(spark: SparkSession, fmt: str, path: str, sql: str) -> DataFrame:
    """Runs ``sql`` whose ``{src}`` placeholder names the files at ``path`` directly."""
    src = f"{fmt}.`{path}`"
    return spark.sql(sql.format(src=src))


def write_lines(df: DataFrame, path: str, cols: Sequence[str], style: str = "delimited", sep: str = ",") -> None:
    """Rows as text lines: ``(a,b)`` tuples or fields joined by ``sep``."""
    fields = [F.col(c).cast("string") for c in cols]
    if style == "tuple":
        line = F.concat(F.lit("("), F.concat_ws(",", *fields), F.lit(")"))
    else:
        line = F.concat_ws(sep, *fields)
    df.select(line.alias("value")).write.text(path)


def write_sequence(df: DataFrame, path: str, key: str) -> None:
    """Records as a Hadoop SequenceFile of (key text, JSON text of the other fields)."""
    values = [c for c in df.columns if c != key]
    encoded = df.select(F.col(key).cast("string").alias("k"), F.to_json(F.struct(*values)).alias("v"))
    encoded.rdd.map(lambda r: (r[0], r[1])).saveAsSequenceFile(path)


def read_sequence(spark: SparkSession, path: str, schema: T.StructType | str, key: str | None = None) -> DataFrame:
    """Decodes a :func:`write_sequence` folder with an explicit schema."""
    st = schema if isinstance(schema, T.StructType) else spark.createDataFrame([], schema).schema
    key = key or st.fields[0].name
    value_schema = T.StructType([f for f in st.fields if f.name != key])
    pairs = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.Text")
    raw = spark.createDataFrame(pairs, "k string, v string")
    decoded = raw.select(F.col("k").cast(st[key].dataType).alias(key), F.from_json("v", value_schema).alias("r"))
    return decoded.select(*[F.col(key) if f.name == key else F.col(f"r.{f.name}").alias(f.name) for f in st.fields])


def format_roundtrip(df: DataFrame, root: str) -> dict[str, DataFrame]:
    """Writes ``df`` as Parquet, ORC, gzip JSON lines and headed ``;`` CSV under
    ``root`` and returns each read back (JSON and CSV with inference)."""
    spark = df.sparkSession
    write_parquet(df, f"{root}/parquet")
    write_orc(df, f"{root}/orc")
    write_json(df, f"{root}/json", compression="gzip")
    write_csv(df, f"{root}/csv")
    return {
        "parquet": read_parquet(spark, f"{root}/parquet"),
        "orc": spark.read.orc(f"{root}/orc"),
        "json": read_json(spark, f"{root}/json"),
        "csv": read_csv(spark, f"{root}/csv"),
    }


def write_libsvm(df: DataFrame, path: str, label: str, features: Sequence[str]) -> None:
    """LIBSVM text: label then 1-based ``index:value`` for non-zero features."""
    pairs = [F.when(F.col(c) != 0, F.format_string(f"{i}:%s", F.col(c).cast("string"))) for i, c in enumerate(features, start=1)]
    line = F.concat_ws(" ", F.col(label).cast("double").cast("string"), *pairs)
    df.select(line.alias("value")).write.text(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Sparse labelled points (``label double, features vector``)."""
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def read_vectors(spark: SparkSession, path: str, layout: str = "space") -> DataFrame:
    """Dense vectors from text lines.

    ``space`` / ``comma``: all numbers are features.  ``label_last``: comma
    numbers with the label last.  ``named``: ``name,label,v v v``.
    """
    lines = spark.read.text(path).where(F.length(F.trim("value")) > 0)
    if layout in ("space", "comma"):
        sep = r"\s+" if layout == "space" else ","
        nums = F.transform(F.split(F.trim("value"), sep), lambda x: x.cast("double"))
        return lines.select(nums.alias("features"))
    if layout == "label_last":
        nums = F.transform(F.split(F.trim("value"), ","), lambda x: x.cast("double"))
        return lines.select(F.element_at(nums, -1).alias("label"), F.slice(nums, 1, F.size(nums) - 1).alias("features"))
    if layout == "named":
        parts = F.split("value", ",", 3)
        vec = F.transform(F.split(F.trim(F.get(parts, 2)), r"\s+"), lambda x: x.cast("double"))
        return lines.select(F.get(parts, 0).alias("name"), F.get(parts, 1).cast("double").alias("label"), vec.alias("features"))
    raise ValueError(f"unknown layout {layout!r}")


def from_records(spark: SparkSession, rows: Sequence, schema: T.StructType | str) -> DataFrame:
    """Table from an in-memory collection."""
    return spark.createDataFrame(list(rows), schema)


def random_normal(spark: SparkSession, n: int = 10000, dims: int = 1, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """Distributed standard-normal scalars (``value``) or vectors (``features``)."""
    base = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(n)
    if dims == 1:
        return base.select(F.randn(seed).alias("value"))
    return base.select(F.array(*[F.randn(seed + i) for i in range(dims)]).alias("features"))
