"""Sales-feed queries over ``txn_lines`` (comma text lines) and ``shoppers``.

Each query is a function of ``(spark, data_dir)`` returning a DataFrame.  The
``*_SQL`` constants state the same results in DuckDB SQL over the raw tables;
the test-suite compares the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import encode_json, trimmed
from quarry.operators import relational as rel
from quarry.operators import sales as ops
from quarry.operators.udf import custom_aggregate
from quarry.plans.texts import ACCESS_LOG_FIELDS_SQL, access_log_fields
from quarry.session import cut_lineage, fresh_table_name, scratch_path, table
from quarry.sources import files
from quarry.sources.tables import sql_over_views

TOTAL_TYPE = T.DecimalType(22, 2)

# Every txn_lines row judged: Java-style split, trimmed fields, typed values.
PARSED_SALES_SQL = r"""
SELECT line_id, file_name, line,
       CASE WHEN nf < 4 THEN 'too_few_fields'
            WHEN c IS NULL OR i IS NULL OR a IS NULL THEN 'bad_value' END AS reason,
       t AS transaction_id, c AS customer_id, i AS item_id, a AS amount
FROM (
  SELECT line_id, file_name, line, nf, t,
         CASE WHEN regexp_full_match(rc, '[0-9]+') THEN TRY_CAST(rc AS BIGINT) END AS c,
         CASE WHEN regexp_full_match(ri, '[0-9]+') THEN TRY_CAST(ri AS BIGINT) END AS i,
         CASE WHEN regexp_full_match(ra, '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(ra AS DECIMAL(12,2)) END AS a
  FROM (
    SELECT line_id, file_name, line, len(f) AS nf,
           regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS t,
           regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS rc,
           regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS ri,
           regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS ra
    FROM (SELECT line_id, file_name, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM txn_lines)
  )
)
"""

VALID_SALES_SQL = f"""
SELECT line_id, file_name, transaction_id, customer_id, item_id, amount
FROM ({PARSED_SALES_SQL}) WHERE reason IS NULL
"""

CURRENT_SHOPPERS_SQL = """
SELECT shopper_id, arg_max(name, updated_at) AS name, arg_max(city, updated_at) AS city,
       max(updated_at) AS updated_at
FROM shoppers GROUP BY shopper_id
"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.read_table_lines(spark, data_dir, "txn_lines")


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.valid_sales(_lines(spark, data_dir))


def _current_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.current_rows(table(spark, data_dir, "shoppers"), "shopper_id", "updated_at", ["name", "city"])


# --- flagship -------------------------------------------------------------------

TOP_SPENDERS_SQL = f"""
WITH sales AS ({VALID_SALES_SQL}), cur AS ({CURRENT_SHOPPERS_SQL}),
totals AS (
  SELECT c.name, CAST(SUM(s.amount) AS DECIMAL(22,2)) AS total
  FROM sales s JOIN cur c ON s.customer_id = c.shopper_id GROUP BY c.name
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, name) AS INTEGER) AS rank, name, total
FROM totals ORDER BY total DESC, name LIMIT 3
"""


def top_spenders(sales: DataFrame, shoppers: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` shopper names with the largest exact sales total (namesakes merge).

    Sales are totalled per customer before the join, so the join sees one
    row per customer however skewed the feed is; the current shopper rows
    join on id and the totals regroup by name.
    """
    per_customer = sales.groupBy("customer_id").agg(F.sum("amount").alias("total"))
    named = per_customer.join(shoppers.select(F.col("shopper_id").alias("customer_id"), "name"), "customer_id")
    by_name = named.groupBy("name").agg(F.sum("total").cast(TOTAL_TYPE).alias("total"))
    ranked = rel.top_k(by_name, k, [F.col("total").desc(), F.col("name").asc()])
    return ranked.select("rank", "name", "total")


def top_spenders_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flagship report: top three spenders, saved as snappy-compressed JSON lines.

    Returns the saved report read back with its fixed schema.
    """
    lines = files.read_table_lines(spark, data_dir, "txn_lines")
    names = ops.current_rows(table(spark, data_dir, "shoppers"), "shopper_id", "updated_at", ["name"])
    report = top_spenders(ops.valid_sales(lines), names)
    out_dir = out_dir or scratch_path(spark, "top_spenders_report")
    files.write_json(report.coalesce(1), out_dir, compression="snappy")
    return spark.read.schema("rank int, name string, total decimal(22,2)").json(out_dir)


# --- totals and counts ------------------------------------------------------------

SPEND_BY_SHOPPER_SQL = f"""
SELECT customer_id, CAST(SUM(amount) AS DECIMAL(22,2)) AS total, COUNT(*) AS n
FROM ({VALID_SALES_SQL}) GROUP BY customer_id
"""


def spend_by_shopper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact total and number of valid sales per customer id."""
    return _sales(spark, data_dir).groupBy("customer_id").agg(
        F.sum("amount").cast(TOTAL_TYPE).alias("total"), F.count(F.lit(1)).alias("n")
    )


ITEM_SALE_COUNTS_SQL = f"SELECT item_id, COUNT(*) AS n FROM ({VALID_SALES_SQL}) GROUP BY item_id"


def item_sale_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of valid sales per item."""
    return rel.count_by_key(_sales(spark, data_dir), "item_id")


ITEM_REVENUE_SQL = f"""
SELECT item_id, CAST(SUM(amount) AS DECIMAL(22,2)) AS total FROM ({VALID_SALES_SQL}) GROUP BY item_id
"""


def item_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact total amount per item."""
    return rel.sum_by_key(_sales(spark, data_dir), "item_id", "amount").withColumn("total", F.col("total").cast(TOTAL_TYPE))


SALES_OF_ITEM_SQL = f"""
SELECT line_id, transaction_id, customer_id, amount FROM ({VALID_SALES_SQL}) WHERE item_id = 1002
"""


def sales_of_item(spark: SparkSession, data_dir: str, item: int = 1002) -> DataFrame:
    """All valid sales of one item."""
    return rel.filter_compare(_sales(spark, data_dir), "item_id", "==", item).select(
        "line_id", "transaction_id", "customer_id", "amount"
    )


LARGEST_SALE_PER_SHOPPER_SQL = f"""
SELECT customer_id, MAX(amount) AS max_amount FROM ({VALID_SALES_SQL}) GROUP BY customer_id
"""


def largest_sale_per_shopper(spark: SparkSession, data_dir: str) -> DataFrame:
    """True largest sale per customer (negative when all are refunds)."""
    return rel.max_by_key(_sales(spark, data_dir), "customer_id", "amount", "max_amount")


SALE_AMOUNT_RANGE_SQL = f"""
SELECT MIN(amount) AS min_amount, MAX(amount) AS max_amount FROM ({VALID_SALES_SQL})
"""


def sale_amount_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest valid amount in one pass."""
    return rel.min_max(_sales(spark, data_dir), "amount")


LARGEST_SALE_SQL = f"""
SELECT line_id, transaction_id, customer_id, item_id, amount FROM ({VALID_SALES_SQL})
ORDER BY amount DESC, line_id LIMIT 1
"""


def largest_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole valid sale with the largest amount, ties to the smallest line id."""
    sales = _sales(spark, data_dir).select("line_id", "transaction_id", "customer_id", "item_id", "amount")
    return rel.max_record(sales, "amount", ["line_id"])


TOTAL_SALES_AMOUNT_SQL = f"""
SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(22,2)) AS total, COUNT(*) AS n FROM ({VALID_SALES_SQL})
"""


def total_sales_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand total (0 when empty) and count of valid sales."""
    return _sales(spark, data_dir).agg(ops.money_total().alias("total"), F.count(F.lit(1)).alias("n"))


THRESHOLD_DISCOUNT_TOTALS_SQL = f"""
SELECT customer_id, total,
       CAST(CASE WHEN total > 500 THEN total * 0.9 ELSE total END AS DECIMAL(24,3)) AS payable
FROM (SELECT customer_id, CAST(SUM(amount) AS DECIMAL(22,2)) AS total FROM ({VALID_SALES_SQL}) GROUP BY customer_id)
"""


def threshold_discount_totals(spark: SparkSession, data_dir: str, threshold: float = 500, pct: float = 10) -> DataFrame:
    """Per-customer totals; totals above the threshold lose ``pct`` percent."""
    out = ops.threshold_discount(_sales(spark, data_dir), threshold, pct)
    return out.withColumn("total", F.col("total").cast(TOTAL_TYPE))


ITEM_DISCOUNT_TOTALS_SQL = f"""
SELECT customer_id, CAST(SUM(amount - amount * 5 / 100) AS DECIMAL(24,4)) AS payable
FROM ({VALID_SALES_SQL}) GROUP BY customer_id
"""


def item_discount_totals(spark: SparkSession, data_dir: str, pct: float = 5) -> DataFrame:
    """Per-customer totals after ``pct`` percent off every sale."""
    return ops.item_discount(_sales(spark, data_dir), pct)


SALE_DISCOUNT_AMOUNTS_SQL = f"""
SELECT line_id, transaction_id, amount, CAST(amount * 0.1 AS DECIMAL(14,3)) AS discount,
       CAST(SUM(amount * 0.1) OVER () AS DECIMAL(24,3)) AS total_discount
FROM ({VALID_SALES_SQL})
"""


def sale_discount_amounts(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """Discount of each valid sale, with the overall discount total on every row.

    The grand total is one aggregation (partial sums per task) whose single
    value is then attached as a literal, so no task holds all rows.
    """
    sales = _sales(spark, data_dir).select("line_id", "transaction_id", "amount").transform(ops.discount_amount, fraction)
    total_type = T.DecimalType(24, 3)
    grand = sales.agg(F.coalesce(F.sum("discount"), F.lit(0)).cast(total_type)).first()[0]
    return sales.withColumn("total_discount", F.lit(grand).cast(total_type))


MEAN_SALE_PER_SHOPPER_SQL = f"""
SELECT customer_id, CAST(SUM(amount) AS DOUBLE) / COUNT(*) AS mean_amount
FROM ({VALID_SALES_SQL}) GROUP BY customer_id
"""


def mean_sale_per_shopper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valid amount per customer via a mergeable (sum, count) aggregate.

    Amounts travel as whole cents so the partial sums are exact 64-bit
    integers; the result does not depend on how rows fall into tasks.
    """
    sales = _sales(spark, data_dir).select(
        "customer_id", (F.col("amount") * 100).cast("bigint").alias("amount_cents")
    )
    return custom_aggregate(
        sales,
        keys=["customer_id"],
        value="amount_cents",
        buffer=("sum", "count"),
        finish=lambda s, n: (s / 100.0) / n,
        result_name="mean_amount",
    )


# --- validation ------------------------------------------------------------------

SALES_QUARANTINE_SQL = f"""
SELECT line_id, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN transaction_id END AS transaction_id,
       CASE WHEN reason IS NULL THEN customer_id END AS customer_id,
       CASE WHEN reason IS NULL THEN item_id END AS item_id,
       CASE WHEN reason IS NULL THEN amount END AS amount
FROM ({PARSED_SALES_SQL})
"""


def sales_quarantine(spark: SparkSession, data_dir: str, valid_dir: str | None = None, quarantine_dir: str | None = None) -> DataFrame:
    """Validate every line: typed valid sales go to a Parquet table, rejected raw
    lines with their reason go to a quarantine folder.

    The parse runs once: the judged lines are written to a checkpointed
    staging folder and both outputs are split from it.  The returned rows are
    both folders read back, one row per input line.
    """
    parsed = ops.parse_sales(_lines(spark, data_dir))
    staging = scratch_path(spark, "sales_quarantine_staging")
    parsed.write.parquet(staging)
    judged = spark.read.parquet(staging)
    valid_dir = valid_dir or scratch_path(spark, "sales_valid")
    quarantine_dir = quarantine_dir or scratch_path(spark, "sales_quarantine")
    good, bad = ops.split_malformed(judged)
    good.select("line_id", "file_name", *ops.SALE_COLUMNS).write.parquet(valid_dir)
    bad.select("line_id", "file_name", "line", "reason").write.json(quarantine_dir)
    valid_back = spark.read.parquet(valid_dir).select(
        "line_id", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"), *ops.SALE_COLUMNS
    )
    bad_back = spark.read.schema("line_id bigint, file_name string, line string, reason string").json(quarantine_dir).select(
        "line_id",
        F.lit(False).alias("valid"),
        "reason",
        F.lit(None).cast("string").alias("transaction_id"),
        F.lit(None).cast("bigint").alias("customer_id"),
        F.lit(None).cast("bigint").alias("item_id"),
        F.lit(None).cast(ops.AMOUNT_TYPE).alias("amount"),
    )
    return valid_back.unionByName(bad_back)


MALFORMED_LINE_COUNT_SQL = f"""
SELECT COUNT(*) AS lines, COUNT(*) FILTER (WHERE reason IS NOT NULL) AS malformed,
       CAST(COALESCE(SUM(amount) FILTER (WHERE reason IS NULL), 0) AS DECIMAL(22,2)) AS valid_total
FROM ({PARSED_SALES_SQL})
"""


def malformed_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed-line count computed in the same scan as the valid total."""
    return ops.total_with_malformed_count(ops.parse_sales(_lines(spark, data_dir)))


# --- joins with shoppers -----------------------------------------------------------

SALES_WITH_SHOPPER_NAMES_SQL = f"""
SELECT s.line_id, s.transaction_id, s.customer_id, s.amount, p.name, p.city, p.updated_at
FROM ({VALID_SALES_SQL}) s JOIN shoppers p ON s.customer_id = p.shopper_id
"""


def sales_with_shopper_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sales joined to every shopper row of the same id (duplicates multiply)."""
    sales = _sales(spark, data_dir).select("line_id", "transaction_id", "customer_id", "amount")
    shoppers = table(spark, data_dir, "shoppers").select(
        F.col("shopper_id").alias("customer_id"), "name", "city", "updated_at"
    )
    joined = sales.join(shoppers, "customer_id")
    return joined.select("line_id", "transaction_id", "customer_id", "amount", "name", "city", "updated_at")


SALES_WITH_CURRENT_CITY_SQL = f"""
SELECT s.line_id, s.customer_id, s.amount, c.name, c.city
FROM ({VALID_SALES_SQL}) s LEFT JOIN ({CURRENT_SHOPPERS_SQL}) c ON s.customer_id = c.shopper_id
"""


def sales_with_current_city(spark: SparkSession, data_dir: str, on_missing: str = "null") -> DataFrame:
    """Each valid sale with its shopper's current name and city (map-side lookup)."""
    sales = _sales(spark, data_dir).select("line_id", "customer_id", "amount")
    current = _current_shoppers(spark, data_dir).select(F.col("shopper_id").alias("customer_id"), "name", "city")
    joined = rel.lookup_join(sales, current, "customer_id", on_missing=on_missing)
    return joined.select("line_id", "customer_id", "amount", "name", "city")


# --- layout and lookups ------------------------------------------------------------

CUSTOMER_SHARDS_SQL = f"""
WITH s AS (
  SELECT customer_id, CASE WHEN customer_id >= 100 THEN 1 WHEN customer_id < 3 THEN 2 ELSE 0 END AS shard
  FROM ({VALID_SALES_SQL})
)
SELECT CAST(g.shard AS INTEGER) AS shard, COUNT(DISTINCT s.customer_id) AS n_customers, COUNT(s.customer_id) AS n_sales
FROM (VALUES (0), (1), (2)) g(shard) LEFT JOIN s ON s.shard = g.shard GROUP BY g.shard
"""


def customer_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes customers to three range shards, stores each shard's sales
    together, and counts distinct customers and sales per shard."""
    from quarry.operators.layout import route_by_range, shard_counts

    sales = _sales(spark, data_dir).select("line_id", "transaction_id", "customer_id", "item_id", "amount")
    store_dir = scratch_path(spark, "sales_by_shard")
    route_by_range(sales, "customer_id", [(">=", 100, 1), ("<", 3, 2)]).write.partitionBy("shard").parquet(store_dir)
    stored = spark.read.parquet(store_dir)
    return shard_counts(stored, "customer_id", n_shards=3)


SALES_OF_SHOPPER_SQL = f"SELECT line_id, item_id, amount FROM ({VALID_SALES_SQL}) WHERE customer_id = 1"


def sales_of_shopper(spark: SparkSession, data_dir: str, customer: int = 1, store_dir: str | None = None) -> DataFrame:
    """Keyed lookup that reads only the stored partition holding ``customer``."""
    from quarry.operators.layout import lookup, save_keyed

    store_dir = store_dir or scratch_path(spark, "sales_by_customer")
    save_keyed(_sales(spark, data_dir), "customer_id", store_dir)
    return lookup(spark, store_dir, "customer_id", customer).select("line_id", "item_id", "amount")


ITEMS_PER_SHOPPER_SQL = f"""
SELECT customer_id, list_sort(list(item_id)) AS items FROM ({VALID_SALES_SQL}) GROUP BY customer_id
"""


def items_per_shopper(spark: SparkSession, data_dir: str) -> DataFrame:
    """All items of each customer's valid sales, duplicates kept, sorted.

    Sales are first counted per (customer, item), so the grouped list holds
    at most one entry per distinct item; the repeats are expanded afterwards.
    """
    counted = _sales(spark, data_dir).groupBy("customer_id", "item_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = counted.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("item_id", "n"))).alias("p"))
    return pairs.select("customer_id", F.flatten(F.transform("p", lambda x: F.array_repeat(x["item_id"], x["n"].cast("int")))).alias("items"))


# --- storage round trips ----------------------------------------------------------

SALES_TEXT_EXPORT_SQL = f"""
SELECT '(' || customer_id || ',' || CAST(CAST(SUM(amount) AS DECIMAL(22,2)) AS VARCHAR) || ')' AS line
FROM ({VALID_SALES_SQL}) GROUP BY customer_id
"""


def sales_text_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-customer totals written as ``(customer_id,total)`` text lines, read back."""
    totals = spend_by_shopper(spark, data_dir)
    out_dir = out_dir or scratch_path(spark, "sales_text_export")
    files.write_lines(totals, out_dir, ["customer_id", "total"], style="tuple")
    return files.read_lines(spark, out_dir).withColumnRenamed("value", "line")


SALES_SEQUENCE_ROUNDTRIP_SQL = f"SELECT transaction_id, customer_id, item_id, amount FROM ({VALID_SALES_SQL})"


def sales_sequence_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid sales through a Hadoop SequenceFile keyed by transaction id, decoded back."""
    sales = _sales(spark, data_dir).select(*ops.SALE_COLUMNS)
    out_dir = out_dir or scratch_path(spark, "sales_sequence")
    files.write_sequence(sales, out_dir, key="transaction_id")
    schema = "transaction_id string, customer_id bigint, item_id bigint, amount decimal(12,2)"
    return files.read_sequence(spark, out_dir, schema)


def _with_sale_day(sales: DataFrame) -> DataFrame:
    return sales.withColumn("sale_day", F.to_date(F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})", 1)))


SALES_BUCKETED_TABLE_SQL = f"""
SELECT line_id, transaction_id, customer_id, item_id, amount,
       CAST(regexp_extract(file_name, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS sale_day
FROM ({VALID_SALES_SQL})
"""


def sales_bucketed_table(spark: SparkSession, data_dir: str, table_name: str | None = None) -> DataFrame:
    """Valid sales saved as a catalog table partitioned by day, bucketed and sorted by customer."""
    from quarry.sources.tables import save_bucketed

    sales = _with_sale_day(_sales(spark, data_dir)).select(
        "line_id", "transaction_id", "customer_id", "item_id", "amount", "sale_day"
    )
    name = table_name or fresh_table_name("sales_bucketed")
    save_bucketed(sales, name, partition_by=["sale_day"], bucket_by="customer_id", n_buckets=8, sort_by="customer_id")
    return spark.table(name).select("line_id", "transaction_id", "customer_id", "item_id", "amount", "sale_day")


SALES_DAY_FOLDER_QUERY_SQL = f"""
SELECT customer_id, CAST(SUM(amount) AS DECIMAL(22,2)) AS total, COUNT(*) AS n
FROM ({SALES_BUCKETED_TABLE_SQL}) WHERE sale_day = DATE '2026-03-15' GROUP BY customer_id
"""


def sales_day_folder_query(spark: SparkSession, data_dir: str, day: str = "2026-03-15", store_dir: str | None = None) -> DataFrame:
    """SQL straight over the stored sales, of which it reads one day's folder; a day without sales gives no rows."""
    store_dir = store_dir or scratch_path(spark, "sales_by_day")
    # Rebalancing gives each day to a few tasks, and a large day to more, so that files don't multiply.
    by_day = _with_sale_day(_sales(spark, data_dir)).drop("file_name").hint("rebalance", "sale_day")
    by_day.write.partitionBy("sale_day").parquet(store_dir)
    return files.query_files(
        spark,
        "parquet",
        store_dir,
        "SELECT customer_id, CAST(SUM(amount) AS DECIMAL(22,2)) AS total, COUNT(*) AS n "
        f"FROM {{src}} WHERE sale_day = DATE '{day}' GROUP BY customer_id",
    )


SALES_KV_TEXT_TABLE_SQL = f"SELECT customer_id AS key, transaction_id AS value FROM ({VALID_SALES_SQL})"


def sales_kv_text_table(spark: SparkSession, data_dir: str, table_name: str | None = None, file_dir: str | None = None) -> DataFrame:
    """Creates a Ctrl-A delimited text table when absent, appends a key-value file, scans it."""
    from quarry.sources.tables import load_delimited_table

    file_dir = file_dir or scratch_path(spark, "kv_file")
    kv = _sales(spark, data_dir).select(F.col("customer_id").alias("key"), F.col("transaction_id").alias("value"))
    files.write_lines(kv, file_dir, ["key", "value"], style="delimited", sep="\u0001")
    name = table_name or fresh_table_name("sales_kv")
    return load_delimited_table(spark, name, "key bigint, value string", file_dir, sep="\u0001")


# --- shoppers ---------------------------------------------------------------------

SHOPPERS_IN_CITY_SQL = f"SELECT shopper_id, name FROM ({CURRENT_SHOPPERS_SQL}) WHERE city = 'Port Ilse'"


def shoppers_in_city(spark: SparkSession, data_dir: str, city: str = "Port Ilse") -> DataFrame:
    """Current shoppers whose city equals ``city`` exactly."""
    return rel.filter_compare(_current_shoppers(spark, data_dir), "city", "==", city).select("shopper_id", "name")


SHOPPER_NAME_CARDS_SQL = f"""
SELECT shopper_id, 'Name: ' || name AS label, MAP {{'name': name, 'city': city}} AS fields
FROM ({CURRENT_SHOPPERS_SQL})
"""


def shopper_name_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display label and a name/city field map per current shopper."""
    from quarry.functions.columns import format_rows, row_to_map

    cur = _current_shoppers(spark, data_dir)
    return cur.select("shopper_id", format_rows("Name: %s", "name").alias("label"), row_to_map(["name", "city"]).alias("fields"))


SHOPPER_FORMAT_ROUNDTRIP_SQL = """
SELECT f.format, s.n_rows, s.n_ids, s.n_null_city
FROM (VALUES ('parquet'), ('orc'), ('json'), ('csv')) f(format),
     (SELECT COUNT(*) AS n_rows, COUNT(DISTINCT shopper_id) AS n_ids, COUNT(*) FILTER (WHERE city IS NULL) AS n_null_city
      FROM shoppers) s
"""


def shopper_format_roundtrip(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Shoppers written as Parquet, ORC, compressed JSON lines and headed CSV, read back and counted."""
    shoppers = table(spark, data_dir, "shoppers")
    out_root = out_root or scratch_path(spark, "shopper_formats")
    back = files.format_roundtrip(shoppers, out_root)
    parts = [
        df.agg(
            F.lit(fmt).alias("format"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("shopper_id").alias("n_ids"),
            F.count_if(F.col("city").isNull()).alias("n_null_city"),
        )
        for fmt, df in back.items()
    ]
    return rel.union_all(*parts)


SHOPPER_CATALOG_TABLES_SQL = f"SELECT shopper_id, name, updated_at, city FROM ({CURRENT_SHOPPERS_SQL})"


def shopper_catalog_tables(spark: SparkSession, data_dir: str, prefix: str | None = None, external_dir: str | None = None) -> DataFrame:
    """Current shoppers saved as a managed table, an external table and a city-partitioned table."""
    from quarry.sources.tables import save_table

    cur = _current_shoppers(spark, data_dir).select("shopper_id", "name", "updated_at", "city")
    prefix = prefix or fresh_table_name("shoppers")
    save_table(cur, f"{prefix}_managed")
    save_table(cur, f"{prefix}_external", location=external_dir or scratch_path(spark, "shoppers_external"))
    save_table(cur, f"{prefix}_by_city", partition_by=["city"])
    return spark.table(f"{prefix}_by_city")


SHOPPER_MERGED_SCHEMA_SQL = f"""
SELECT shopper_id, name, CAST(NULL AS VARCHAR) AS city, 1 AS key FROM ({CURRENT_SHOPPERS_SQL})
UNION ALL
SELECT shopper_id, CAST(NULL AS VARCHAR) AS name, city, 2 AS key FROM ({CURRENT_SHOPPERS_SQL})
"""


def shopper_merged_schema(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Two ``key=`` folders with different columns read back as one merged table."""
    cur = _current_shoppers(spark, data_dir)
    out_root = out_root or scratch_path(spark, "shopper_merged")
    files.write_parquet(cur.select("shopper_id", "name"), f"{out_root}/key=1")
    files.write_parquet(cur.select("shopper_id", "city"), f"{out_root}/key=2")
    return files.read_merged(spark, out_root).select("shopper_id", "name", "city", F.col("key").cast("int").alias("key"))



# --- feed quality and cross-selling ---------------------------------------------------

DAILY_SALES_BY_FILE_SQL = f"""
SELECT file_name, COALESCE(SUM(amount) FILTER (WHERE reason IS NULL), 0) AS valid_total,
       COUNT(*) FILTER (WHERE reason IS NULL) AS valid_lines, COUNT(*) FILTER (WHERE reason IS NOT NULL) AS malformed_lines
FROM ({PARSED_SALES_SQL}) GROUP BY file_name
"""


def daily_sales_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid total, valid lines and malformed lines of each daily file, to spot a bad delivery."""
    parsed = ops.parse_sales(_lines(spark, data_dir))
    return parsed.groupBy("file_name").agg(
        ops.money_total().alias("valid_total"),
        F.count_if("valid").alias("valid_lines"),
        F.count_if(~F.col("valid")).alias("malformed_lines"),
    )


SALES_FIELDS = (("transaction_id", "string"), ("customer_id", "bigint"), ("item_id", "bigint"), ("amount", "decimal(12,2)"))

SALES_FIELD_PROFILE_SQL = r"""
WITH f AS (SELECT string_split(line, ',') AS f FROM txn_lines),
v AS (
  SELECT unnest(['transaction_id', 'customer_id', 'item_id', 'amount']) AS field, unnest([1, 2, 3, 4]) AS i,
         unnest([regexp_replace(f[1], '^\s+|\s+$', '', 'g'), regexp_replace(f[2], '^\s+|\s+$', '', 'g'),
                 regexp_replace(f[3], '^\s+|\s+$', '', 'g'), regexp_replace(f[4], '^\s+|\s+$', '', 'g')]) AS t
  FROM f
), judged AS (
  SELECT field, t, CASE
    WHEN i = 1 THEN t
    WHEN i < 4 AND regexp_full_match(t, '[+-]?[0-9]+') THEN CAST(TRY_CAST(t AS BIGINT) AS VARCHAR)
    WHEN i = 4 AND regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN CAST(TRY_CAST(t AS DECIMAL(12,2)) AS VARCHAR)
  END AS value FROM v
)
SELECT field, COUNT(*) FILTER (WHERE t IS NULL) AS n_missing, COUNT(*) FILTER (WHERE t = '') AS n_empty,
       COUNT(*) FILTER (WHERE t <> '' AND value IS NULL) AS n_bad, COUNT(*) FILTER (WHERE t <> '' AND value IS NOT NULL) AS n_good,
       COUNT(DISTINCT value) FILTER (WHERE t <> '') AS n_distinct
FROM judged GROUP BY field
"""


def _fits(text: F.Column, dtype: str) -> F.Column:
    """Whether a text is written as a plain value of the type (a cast alone would round or accept more)."""
    if dtype.startswith("decimal"):
        places = int(dtype.rstrip(")").partition(",")[2] or 0)
        return text.rlike(rf"^[+-]?[0-9]+(\.[0-9]{{1,{places}}})?\z" if places else r"^[+-]?[0-9]+\z")
    return text.rlike(r"^[+-]?[0-9]+\z") if dtype in ("bigint", "int", "smallint", "tinyint") else F.lit(True)


def sales_field_profile(spark: SparkSession, data_dir: str, columns: Sequence[tuple[str, str]] = SALES_FIELDS) -> DataFrame:
    """Missing, empty, bad and good values of each field of the feed, under names and types given by ``columns``.

    Values are counted per distinct value first, so that a value held by most
    lines adds one row per task to the final count.
    """
    fields = _lines(spark, data_dir).select(F.split("line", ",", -1).alias("f"))
    judged = []
    for i, (name, dtype) in enumerate(columns):
        text = trimmed(F.get("f", i))
        value = F.when((text != "") & _fits(text, dtype), text.try_cast(dtype).cast("string"))
        state = F.when(text.isNull(), "missing").when(text == "", "empty").when(value.isNull(), "bad").otherwise("good")
        judged.append(F.struct(F.lit(name).alias("field"), state.alias("state"), value.alias("value")))
    counts = fields.select(F.inline(F.array(*judged))).groupBy("field", "state", "value").agg(F.count(F.lit(1)).alias("n"))
    states = [F.coalesce(F.sum(F.when(F.col("state") == s, F.col("n"))), F.lit(0)).alias(f"n_{s}") for s in ("missing", "empty", "bad", "good")]
    return counts.groupBy("field").agg(*states, F.count("value").alias("n_distinct"))


CITY_SALES_REPORT_SQL = f"""
WITH c AS (
  SELECT shopper_id, city FROM shoppers
  QUALIFY row_number() OVER (PARTITION BY shopper_id ORDER BY updated_at DESC) = 1
)
SELECT c.city, COUNT(DISTINCT s.customer_id) AS n_customers, COUNT(*) AS n_sales, SUM(s.amount) AS total
FROM ({VALID_SALES_SQL}) s LEFT JOIN c ON s.customer_id = c.shopper_id GROUP BY c.city
"""

# Sales are totalled per customer before the join, so a busy customer is one row in it.
CITY_SALES = """
SELECT city, COUNT(*) AS n_customers, SUM(n) AS n_sales, CAST(SUM(spent) AS DECIMAL(22,2)) AS total
FROM (SELECT customer_id, COUNT(*) AS n, SUM(amount) AS spent FROM global_temp.valid_sales GROUP BY customer_id)
LEFT JOIN global_temp.current_shoppers ON customer_id = shopper_id
GROUP BY city
"""


def city_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, sales and total per home city, in SQL over views that all sessions of the application can read."""
    views = {"valid_sales": _sales(spark, data_dir), "current_shoppers": _current_shoppers(spark, data_dir)}
    return sql_over_views(spark, CITY_SALES, views, global_=True)


ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT customer_id, item_id FROM ({VALID_SALES_SQL})),
n AS (SELECT item_id, COUNT(*) AS n FROM b GROUP BY item_id),
p AS (SELECT x.item_id AS item_a, y.item_id AS item_b, COUNT(*) AS n_both
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.item_id < y.item_id GROUP BY ALL)
SELECT item_a, item_b, n_both, a.n AS n_a, b.n AS n_b FROM p JOIN n a ON a.item_id = item_a JOIN n b ON b.item_id = item_b
"""


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of items, how many customers bought both, and each of them.

    Purchases are reduced to distinct (customer, item) pairs first, so the
    pairs of one customer are bounded by the catalogue, not by their sales.
    """
    bought = cut_lineage(_sales(spark, data_dir).select("customer_id", "item_id").distinct())
    first, second = (bought.select("customer_id", F.col("item_id").alias(name)) for name in ("item_a", "item_b"))
    pairs = first.join(second, "customer_id").where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n_both"))
    buyers = rel.count_by_key(bought, "item_id")
    for item, n in (("item_a", "n_a"), ("item_b", "n_b")):
        pairs = pairs.join(buyers.select(F.col("item_id").alias(item), F.col("n").alias(n)), item)
    return pairs.select("item_a", "item_b", "n_both", "n_a", "n_b")


SHOPPER_CITY_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT ON (shopper_id, updated_at) shopper_id, updated_at, city FROM shoppers),
s AS (SELECT *, lag(city) OVER w AS before, row_number() OVER w AS k FROM d WINDOW w AS (PARTITION BY shopper_id ORDER BY updated_at))
SELECT shopper_id, updated_at AS effective_from, city FROM s WHERE k = 1 OR city IS DISTINCT FROM before
"""


def shopper_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shopper's successive cities, with the time from which each one held."""
    rows = table(spark, data_dir, "shoppers").select("shopper_id", "updated_at", "city").dropDuplicates(["shopper_id", "updated_at"])
    before = F.lag(F.struct("city")).over(Window.partitionBy("shopper_id").orderBy("updated_at"))
    moved = rows.withColumn("before", before).where(F.col("before").isNull() | ~F.col("before.city").eqNullSafe(F.col("city")))
    return moved.select("shopper_id", F.col("updated_at").alias("effective_from"), "city")


SHOPPER_PROFILE_MESSAGES_SQL = f"""
WITH i AS (
  SELECT customer_id, item_id, COUNT(*) AS n, CAST(SUM(amount) AS DECIMAL(22,2)) AS total FROM ({VALID_SALES_SQL}) GROUP BY 1, 2
), l AS (
  SELECT customer_id, string_agg('{{"item":' || item_id || ',"n":' || n || ',"total":' || total || '}}', ',' ORDER BY item_id) AS items
  FROM i GROUP BY 1
)
SELECT shopper_id, '{{"id":' || shopper_id || ',"name":' || CAST(to_json(name) AS VARCHAR) || ',"city":'
  || COALESCE(CAST(to_json(city) AS VARCHAR), 'null') || ',"items":[' || COALESCE(items, '') || ']}}' AS payload
FROM ({CURRENT_SHOPPERS_SQL}) LEFT JOIN l ON customer_id = shopper_id
"""


def shopper_profile_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One JSON message per customer with current details and purchases per item, also written as text lines for other systems."""
    per_item = _sales(spark, data_dir).groupBy("customer_id", "item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").cast(TOTAL_TYPE).alias("total")
    )
    bought = per_item.groupBy(F.col("customer_id").alias("shopper_id")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("item_id").alias("item"), "n", "total"))).alias("items")
    )
    known = _current_shoppers(spark, data_dir).join(bought, "shopper_id", "left")
    items = F.coalesce("items", F.array().cast(bought.schema["items"].dataType)).alias("items")
    payload = encode_json(F.col("shopper_id").alias("id"), "name", "city", items)
    messages = cut_lineage(known.select("shopper_id", payload.alias("payload")))
    files.write_lines(messages, out_dir or scratch_path(spark, "shopper_messages"), ["payload"])
    return messages


ITEM_VIEWS_AND_SALES_SQL = f"""
WITH v AS (
  SELECT CAST(regexp_extract(request, '^GET /item/([0-9]{{1,18}})[ ?]', 1) AS BIGINT) AS item_id, COUNT(*) AS n_views
  FROM ({ACCESS_LOG_FIELDS_SQL}) WHERE status IN (200, 304) AND regexp_matches(request, '^GET /item/[0-9]{{1,18}}[ ?]') GROUP BY 1
), s AS (SELECT item_id, COUNT(*) AS n_sales, SUM(amount) AS total FROM ({VALID_SALES_SQL}) GROUP BY 1)
SELECT item_id, COALESCE(n_views, 0) AS n_views, COALESCE(n_sales, 0) AS n_sales, CAST(COALESCE(total, 0) AS DECIMAL(22,2)) AS total
FROM v FULL JOIN s USING (item_id)
"""


def item_views_and_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views of each item in the web log beside its sales; either may be 0."""
    item = F.regexp_extract("request", r"^GET /item/([0-9]{1,18})[ ?]", 1).try_cast("bigint").alias("item_id")
    seen = access_log_fields(spark, data_dir).where(F.col("status").isin(200, 304)).select(item).where(F.col("item_id").isNotNull())
    views = seen.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_views"))
    sold = _sales(spark, data_dir).groupBy("item_id").agg(F.count(F.lit(1)).alias("n_sales"), F.sum("amount").alias("total"))
    return views.join(sold, "item_id", "full").select(
        "item_id", F.coalesce("n_views", F.lit(0)).alias("n_views"), F.coalesce("n_sales", F.lit(0)).alias("n_sales"),
        F.coalesce("total", F.lit(0)).cast(TOTAL_TYPE).alias("total"),
    )


SHOPPER_RETENTION_SQL = f"""
WITH d AS (
  SELECT DISTINCT customer_id, TRY_CAST(regexp_extract(file_name, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS day FROM ({VALID_SALES_SQL})
), f AS (SELECT *, MIN(day) OVER (PARTITION BY customer_id) AS first_day FROM d WHERE day IS NOT NULL),
c AS (SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, COUNT(*) AS n_customers FROM f GROUP BY 1, 2)
SELECT *, MAX(n_customers) FILTER (WHERE days_later = 0) OVER (PARTITION BY first_day) AS cohort_size FROM c
"""


def shopper_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first purchase day buy again on each later day, beside the number that started that day."""
    day = F.regexp_extract("file_name", r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast("date")
    days = _sales(spark, data_dir).select("customer_id", day.alias("day")).where(F.col("day").isNotNull()).distinct()
    first = days.withColumn("first_day", F.min("day").over(Window.partitionBy("customer_id")))
    later = first.groupBy("first_day", F.datediff("day", "first_day").alias("days_later")).agg(F.count(F.lit(1)).alias("n_customers"))
    start = F.max(F.when(F.col("days_later") == 0, F.col("n_customers"))).over(Window.partitionBy("first_day"))
    return later.withColumn("cohort_size", start)
