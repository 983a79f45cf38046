"""Rows in place of Arrow batches, for tasks that walk sorted rows one by one."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of a task's batches, in turn."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def row_batches(rows: Iterable[tuple], schema: pa.Schema, most_rows: int = 10_000, most_chars: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Rows packed into batches, each closed when it holds many rows or much text."""
    held, chars = [], 0

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    for row in rows:
        held.append(row)
        chars += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= most_rows or chars >= most_chars:
            yield packed()
            held, chars = [], 0
    if held:
        yield packed()


def text_slices(batches: Iterable[pa.RecordBatch], column: str, chars: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``chars`` bytes of text in ``column``, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // chars
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
