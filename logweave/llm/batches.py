"""Cutting Arrow batches of texts into parts that need little memory."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc


def by_size(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts of at most ``most`` bytes of ``column`` each, or of one row."""
    begin = total = 0
    for k, size in enumerate(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()):
        if total and total + size > most:
            yield batch.slice(begin, k - begin)
            begin, total = k, 0
        total += size
    if begin < len(batch):
        yield batch.slice(begin)
