"""Sales-feed operators: parse and validate comma lines, then total, discount
and report valid sales.

A sales line is ``transaction_id,customer_id,item_id,amount``.  Parsing
follows Java ``split`` semantics (trailing empty fields are dropped, extra
fields are ignored), fields are trimmed, ids must be whole numbers and the
amount a decimal with at most two places.  Amounts stay ``decimal(12,2)`` so
totals are exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import trimmed

AMOUNT_TYPE = T.DecimalType(12, 2)
WHOLE_NUMBER = r"^[0-9]+$"
TWO_PLACE_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"
SALE_COLUMNS = ("transaction_id", "customer_id", "item_id", "amount")


def parse_sales(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Judge every line; keep all input columns and add ``valid``, ``reason``
    and the four typed fields (null on malformed rows).

    ``reason`` is ``too_few_fields`` when fewer than four fields remain after
    trailing empty ones are dropped, ``bad_value`` when an id is not a whole
    number or the amount not a two-place decimal, else null.
    """
    fields = F.split(F.regexp_replace(F.col(line_col), r",+\z", ""), ",", -1)
    staged = lines.withColumn("_f", fields)
    raw = {name: trimmed(F.get(F.col("_f"), i)) for i, name in enumerate(SALE_COLUMNS)}
    staged = staged.withColumns({f"_{k}": v for k, v in raw.items()})
    customer = F.when(F.col("_customer_id").rlike(WHOLE_NUMBER), F.col("_customer_id").try_cast("bigint"))
    item = F.when(F.col("_item_id").rlike(WHOLE_NUMBER), F.col("_item_id").try_cast("bigint"))
    amount = F.when(F.col("_amount").rlike(TWO_PLACE_DECIMAL), F.col("_amount").try_cast(AMOUNT_TYPE))
    staged = staged.withColumns({"_c": customer, "_i": item, "_a": amount})
    reason = (
        F.when(F.coalesce(F.size("_f"), F.lit(0)) < 4, F.lit("too_few_fields"))
        .when(F.col("_c").isNull() | F.col("_i").isNull() | F.col("_a").isNull(), F.lit("bad_value"))
    )
    staged = staged.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    out = staged.select(
        *lines.columns,
        ok.alias("valid"),
        "reason",
        F.when(ok, F.col("_transaction_id")).alias("transaction_id"),
        F.when(ok, F.col("_c")).alias("customer_id"),
        F.when(ok, F.col("_i")).alias("item_id"),
        F.when(ok, F.col("_a")).alias("amount"),
    )
    return out


def valid_sales(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Only the valid sales, with the input's other columns and the typed fields.

    Valid rows are emitted by a generator (a one-element array for a valid
    line, none otherwise) rather than a filter: a filter on parsed fields
    would be pushed below the parse with every expression inlined, running
    the parse twice, while predicates on generator output stay above it.
    """
    keep = [c for c in lines.columns if c != line_col]
    parsed = parse_sales(lines, line_col)
    row = F.struct(*[F.col(c) for c in (*keep, *SALE_COLUMNS)])
    return parsed.select(F.inline(F.when(F.col("valid"), F.array(row))))


def split_malformed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid typed rows and rejected raw rows (duplicates kept), from :func:`parse_sales`."""
    good = parsed.where("valid")
    bad = parsed.where(~F.col("valid"))
    return good, bad


def total_with_malformed_count(parsed: DataFrame) -> DataFrame:
    """One pass over parsed lines: line count, malformed count and exact valid total."""
    return parsed.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("valid")).alias("malformed"),
        F.coalesce(F.sum("amount"), F.lit(0).cast(T.DecimalType(22, 2))).alias("valid_total"),
    )


def threshold_discount(sales: DataFrame, threshold: float = 500, pct: float = 10, key: str = "customer_id") -> DataFrame:
    """Totals per key; a total strictly above ``threshold`` loses ``pct`` percent of the whole."""
    totals = sales.groupBy(key).agg(F.sum("amount").alias("total"))
    factor = F.lit((Decimal(str(100 - pct)) / Decimal(100)).normalize())
    payable = F.when(F.col("total") > F.lit(threshold), F.col("total") * factor).otherwise(F.col("total"))
    return totals.select(key, "total", payable.cast(T.DecimalType(24, 3)).alias("payable"))


def item_discount(sales: DataFrame, pct: float = 5, key: str = "customer_id") -> DataFrame:
    """Takes ``pct`` percent off every sale, then totals what is payable per key."""
    keep = F.lit((1 - Decimal(str(pct)) / Decimal(100)).normalize())
    net = F.col("amount") * keep
    return sales.groupBy(key).agg(F.sum(net).cast(T.DecimalType(24, 4)).alias("payable"))


def discount_amount(sales: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Chainable per-sale step: ``discount = amount * fraction`` (the discount, not the reduced price)."""
    frac = F.lit(Decimal(str(fraction)))
    return sales.withColumn("discount", (F.col("amount") * frac).cast(T.DecimalType(14, 3)))


def current_rows(df: DataFrame, key: str, version: str, cols: list[str] | None = None) -> DataFrame:
    """Latest row per key by ``version`` (ties: largest remaining fields).

    A hash aggregate of ``max(struct(version, ...))``: partial aggregation
    runs before the shuffle, so a key repeated many times costs one row per
    task, and no sort is needed.
    """
    cols = cols if cols is not None else [c for c in df.columns if c not in (key, version)]
    latest = df.groupBy(key).agg(F.max(F.struct(version, *cols)).alias("_r"))
    return latest.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols], F.col(f"_r.{version}").alias(version))


def money_total(c: str | Column = "amount") -> Column:
    """Exact sum of a ``decimal(12,2)`` column, 0 when there is no row."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0).cast(T.DecimalType(22, 2)))
