"""Column-level helpers used inside table jobs.

Every helper returns a :class:`pyspark.sql.Column` built from Spark's own
expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Combined web-server log format, matched from the start of a line; trailing
# text after the user-agent field is allowed.  Groups: ip, ident, user, time,
# request, status, bytes, referrer, agent.
ACCESS_LOG_PATTERN = (
    r'^([\d.]+) (\S+) (\S+) \[([\w\d:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([\d\-]+) "([^"]+)" "([^"]+)"'
)
ACCESS_LOG_FIELDS = ("ip", "ident", "user", "time", "request", "status", "bytes", "referrer", "agent")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(c: str | Column, sep: str = " ") -> Column:
    """Split text the way Java's ``String.split`` does.

    Leading and inner empty fields are kept, trailing empty fields are
    dropped, the empty string gives one empty token and a string made only of
    separators gives no token.  ``sep`` is a literal, not a pattern.
    """
    c = _col(c)
    pattern = re.escape(sep)
    # A pattern is tried anew at every separator in the text, a trim starts at the end.
    stripped = F.rtrim(c) if sep == " " else F.regexp_replace(c, f"(?:{pattern})+\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast(T.ArrayType(T.StringType())))
        .otherwise(F.split(stripped, pattern, -1))
    )


def tokenize(c: str | Column, sep: str = " ", prefix: str | None = None) -> Column:
    """Tokens of a text column; with ``prefix`` only tokens starting with it (hashtags)."""
    tokens = java_split(c, sep)
    if prefix is not None:
        tokens = F.filter(tokens, lambda t: t.startswith(prefix))
    return tokens


# Markers used to carry all nine captured groups out of one regex replacement.
_MATCH_MARK = "\u0002\u0001\u0002"
_GROUP_SEP = "\u0001\u0002\u0001"


def parse_access_log(df: DataFrame, col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus ``matched`` and the combined-log fields of ``col``.

    Fields are null when the line does not match; ``status`` is an int and
    ``bytes`` a long, null when the field is not all digits.  The pattern runs
    once per line: one replacement rewrites a matching line into its nine
    groups behind a marker, and the groups are split apart in a later
    projection (kept separate so the replacement is not repeated per field).
    """
    whole = ACCESS_LOG_PATTERN + "(?s:.*)"
    template = _MATCH_MARK + _GROUP_SEP.join(f"${i}" for i in range(1, len(ACCESS_LOG_FIELDS) + 1))
    staged = df.select(*keep, F.regexp_replace(F.col(col), whole, template).alias("_rw"))
    groups = F.split(F.substring("_rw", len(_MATCH_MARK) + 1, 1 << 30), re.escape(_GROUP_SEP), -1)
    staged = staged.select(*keep, F.when(F.col("_rw").startswith(_MATCH_MARK), groups).alias("_g"))
    fields = {name: F.get(F.col("_g"), i) for i, name in enumerate(ACCESS_LOG_FIELDS)}
    fields["status"] = fields["status"].cast("int")
    fields["bytes"] = F.when(fields["bytes"].rlike(r"^\d+$"), fields["bytes"].try_cast("bigint"))
    return staged.select(*keep, F.col("_g").isNotNull().alias("matched"), *[v.alias(k) for k, v in fields.items()])


# White space removed by ``trimmed``: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def trimmed(c: str | Column) -> Column:
    """Text with leading and trailing white space removed (a character trim, no regex)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def cast_columns(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Trim text columns and cast them to the given types; failures become null."""
    return df.withColumns({name: trimmed(name).try_cast(dtype) for name, dtype in schema.items()})


def format_rows(template: str, *cols: str | Column) -> Column:
    """Display label from fields, ``printf`` style (``'Name: %s'``)."""
    return F.format_string(template, *[_col(c) for c in cols])


def price_status(max_price: str | Column, close: str | Column) -> Column:
    """``NewMax`` when ``round(max_price - close, 2) < 0`` in double, else ``NoMax`` (null close too)."""
    diff = F.round(_col(max_price).cast("double") - _col(close).cast("double"), 2)
    return F.when(diff < 0, F.lit("NewMax")).otherwise(F.lit("NoMax"))


def error_terms(pred: str | Column, label: str | Column, clamp: tuple[float, float] | None = None) -> tuple[Column, Column]:
    """Absolute and squared error of a prediction, optionally clamped first."""
    p = _col(pred)
    if clamp is not None:
        p = F.least(F.greatest(p, F.lit(float(clamp[0]))), F.lit(float(clamp[1])))
    err = p - _col(label)
    return F.abs(err), err * err


def slice_features(c: str | Column, start: int, stop: int | None = None) -> Column:
    """Array elements ``[start, stop)`` (0-based), like a Python slice."""
    c = _col(c)
    length = (F.size(c) - start) if stop is None else F.lit(stop - start)
    return F.slice(c, start + 1, length)


def last_element(c: str | Column) -> Column:
    """The last element of an array (a label stored after the features)."""
    return F.element_at(_col(c), -1)


def row_to_map(cols: Iterable[str]) -> Column:
    """Chosen columns as a name-to-text map."""
    entries = []
    for name in cols:
        entries += [F.lit(name), F.col(name).cast("string")]
    return F.create_map(*entries)


def decode_json(c: str | Column, schema: T.StructType | str) -> Column:
    """Parse UTF-8 JSON (text or bytes) into a struct; unparsable input gives null fields."""
    c = _col(c)
    return F.from_json(c.cast("string"), schema, {"mode": "PERMISSIVE"})


def encode_json(*cols: str | Column) -> Column:
    """Columns as one JSON object string, in the given order; null columns are members with the value null."""
    return F.to_json(F.struct(*[_col(c) for c in cols]), {"ignoreNullFields": "false"})
