"""Columns of Arrow batches as numpy arrays, and their words as codes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text held at once by a task, so that memory doesn't depend on the length of a batch's texts.
BATCH_BYTES = 4 << 20


def bounded(batches: Iterable[pa.RecordBatch], column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Merge small batches and cut large ones so that each holds about limit bytes of the column (one row at least)."""
    held, size = [], 0
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = int(ends[start - 1]) if start else 0
            stop = max(int(np.searchsorted(ends, done + limit - size, side="right")), start + (not held))
            if stop > start:
                held.append(batch.slice(start, stop - start))
                size += int(ends[stop - 1]) - done
                start = stop
            if start < batch.num_rows or size >= limit:
                yield merged(held)
                held, size = [], 0
    if held:
        yield merged(held)


def merged(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def coded(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Lists of strings as (code of each element, row of each element, the distinct strings by code); no empty strings."""
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    words = lists.flatten().dictionary_encode()
    codes, rows = words.indices.to_numpy(), np.repeat(np.arange(len(lists)), lengths)
    if len(empty := np.flatnonzero(pc.equal(words.dictionary, "").to_numpy(zero_copy_only=False))):
        kept = codes != empty[0]
        codes, rows = codes[kept], rows[kept]
    return codes, rows, words.dictionary.to_numpy(zero_copy_only=False).tolist()
