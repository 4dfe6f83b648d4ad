"""Text operators: token counts, substring counts and web-server log statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import parse_access_log, tokenize


def word_count(df: DataFrame, col: str, sep: str = " ", prefix: str | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """Token frequencies (Java-split tokens, no case folding), optionally per extra keys.

    Null texts give no tokens.  Counting is a hash aggregate with map-side
    partial counts, so frequent tokens cost one row per task in the shuffle.
    """
    tokens = df.where(F.col(col).isNotNull()).select(*keys, F.explode(tokenize(col, sep, prefix)).alias("word"))
    return tokens.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def access_log_stats(lines: DataFrame, col: str = "line") -> DataFrame:
    """Requests and byte totals per (ip, user, request) of combined-format lines.

    The user keeps its quotes; anonymous lines (user exactly ``"-"`` with
    quotes) and unmatched lines share the all-null key.  Bytes that are not
    all digits, and unmatched lines, add 0; sums are 64-bit.
    """
    parsed = parse_access_log(lines, col)
    keyed = F.col("matched") & (F.col("user") != '"-"')
    out = parsed.select(
        F.when(keyed, F.col("ip")).alias("ip"),
        F.when(keyed, F.col("user")).alias("user"),
        F.when(keyed, F.col("request")).alias("request"),
        F.coalesce(F.col("bytes"), F.lit(0)).cast("bigint").alias("b"),
    )
    return out.groupBy("ip", "user", "request").agg(F.count(F.lit(1)).alias("requests"), F.sum("b").alias("bytes"))
