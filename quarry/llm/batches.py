"""Adding columns to a DataFrame with a Python function over Arrow batches."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

BatchFunction = Callable[[pa.RecordBatch], dict[str, Sequence]]


def add_columns(
    df: DataFrame, fields: str, prepare: Callable[[], BatchFunction], keep: Sequence[str] | None = None, most: int | None = None
) -> DataFrame:
    """``df`` with the columns ``fields`` (a DDL string) computed batch by batch.

    ``prepare`` runs once in each task and returns the function that turns a
    batch into ``{column: values}``.  ``keep`` names the input columns that
    stay (default: all).  ``most`` bounds the bytes of a batch that has more
    than one row, for functions that need much memory.  An input column that shares a new column's name, in
    either case, is readable by the function and replaced in the result.
    """
    new = T.StructType.fromDDL(fields)
    clash = {f.name.lower() for f in new}
    names = [f.name for f in df.schema if f.name.lower() not in clash and (keep is None or f.name in keep)]
    schema = T.StructType([df.schema[n] for n in names] + list(new))
    kinds = {f.name: to_arrow_type(f.dataType) for f in new}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches if most is None else chain.from_iterable(slices(b, most) for b in batches):
            made = compute(batch)
            columns = [batch.column(n) for n in names] + [_array(made[n], kinds[n]) for n in kinds]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, *kinds])
        give_back_memory()

    return df.mapInArrow(run, schema)


def give_back_memory() -> None:
    """Returns free memory to the system: Spark keeps Python workers for later tasks, beside the executor's own needs."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, most: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in smaller ones of at most ``most`` bytes, or one row."""
    if batch.nbytes <= most or len(batch) < 2:
        yield batch
    else:
        half = len(batch) // 2
        yield from slices(batch.slice(0, half), most)
        yield from slices(batch.slice(half), most)


def _array(values: Sequence | pa.Array, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, type=kind)


def texts(batch: pa.RecordBatch, name: str) -> list[str]:
    """The strings of a column; null counts as the empty string."""
    return [t or "" for t in batch.column(batch.schema.get_field_index(name)).to_pylist()]


def fold_of(key: str, folds: int):
    """Column: ``crc32`` of the key written as text, modulo ``folds`` (null keys: 0's text, empty)."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds
