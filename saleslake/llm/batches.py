"""Arrow batches of texts in pieces of bounded size, for functions that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def by_size(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in order, cut so that a slice's texts hold at most ``limit`` bytes.

    A single longer text is a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False),
                         dtype=np.int64)
        start, before = 0, 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(size, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start, before = end, int(size[end - 1])


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a batch; a null counts as empty."""
    return pc.fill_null(batch.column(column), "").to_pylist()


def text_bytes(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of UTF-8 bytes, and where each begins, with the end last."""
    values = pc.fill_null(batch.column(column), "").cast(pa.large_binary())
    values = pa.concat_arrays([values])
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]
