"""Small helpers for Arrow batches inside ``mapInArrow`` functions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rows and bytes of text handled at once: these bound a worker's memory when texts are long.
ROWS_AT_ONCE = 512
BYTES_AT_ONCE = 2 << 20


def pieces(batches: Iterable[pa.RecordBatch], rows: int = ROWS_AT_ONCE, size: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, and of at most ``size`` bytes in the column ``text`` or one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        until, start = np.cumsum(lengths), 0
        while start < batch.num_rows:
            before = until[start - 1] if start else 0
            end = min(start + rows, max(start + 1, int(np.searchsorted(until, before + size, "right"))))
            yield batch.slice(start, end - start)
            start = end


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """A text column as Python strings, null as the empty text."""
    return [value or "" for value in batch.column(column).to_pylist()]
