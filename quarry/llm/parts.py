"""Working out a text part by part, each distinct part only once.

Texts repeat their words, so encoders look up the parts they have met and work
out the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Distinct parts a Python worker remembers before it starts afresh.
REMEMBERED = 400_000


def cut(wholes: list[bytes], starts: list[np.ndarray]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All parts of all items, in order, as a dictionary-encoded array, and how many each item has."""
    sizes = np.fromiter(map(len, wholes), np.int64, len(wholes))
    counts = np.fromiter(map(len, starts), np.int64, len(starts))
    first = np.cumsum(sizes) - sizes
    offsets = np.append(np.concatenate([np.zeros(0, np.int64), *starts]) + np.repeat(first, counts), sizes.sum())
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(b"".join(wholes))]
    ).dictionary_encode(), counts


def replace_parts(
    wholes: list[bytes], starts: list[np.ndarray], known: dict[bytes, bytes],
    work_out: Callable[[list[bytes]], dict[bytes, bytes]],
) -> pa.Array:
    """Replaces every part of every item by its counterpart and joins them again.

    ``starts`` holds the offsets at which an item's parts begin.  Each distinct
    part is looked up in ``known`` once; ``work_out`` supplies those not there.
    """
    if len(known) > REMEMBERED:
        known.clear()
    parts, counts = cut(wholes, starts)
    distinct = parts.dictionary.to_pylist()
    # Two workers share an executor's memory, so what Arrow no longer uses goes back before the merges.
    pa.default_memory_pool().release_unused()
    known.update(work_out([p for p in distinct if p not in known]))
    made = pa.array([known[p] for p in distinct], pa.large_binary()).take(parts.indices)
    ends = np.frombuffer(made.buffers()[1], np.int64, len(made) + 1)[np.append(0, np.cumsum(counts))] if len(made) else np.zeros(len(wholes) + 1, np.int64)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(wholes), [None, pa.py_buffer(np.ascontiguousarray(ends)), made.buffers()[2] if len(made) else pa.py_buffer(b"")]
    )


def lots(items: list, size: Callable[[object], int], most: int) -> Iterator[list]:
    """Consecutive items whose sizes come to about ``most``, so that working memory stays bounded."""
    lot, total = [], 0
    for item in items:
        lot.append(item)
        total += size(item)
        if total >= most:
            yield lot
            lot, total = [], 0
    if lot:
        yield lot
