"""Chunked conversion between Arrow batches and Python or NumPy values within a task."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches until each slice fits in ``CHUNK_BYTES`` or contains a single row."""
    for batch in batches:
        if batch.nbytes > CHUNK_BYTES and batch.num_rows > 1:
            midpoint = batch.num_rows // 2
            yield from split_batches([batch.slice(0, midpoint), batch.slice(midpoint)])
        elif batch.num_rows:
            yield batch


def iter_row_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Yield each slice from :func:`split_batches` as a list of row tuples."""
    for batch in split_batches(batches):
        yield list(zip(*(values.to_pylist() for values in batch.columns), strict=True))


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert one or more NumPy arrays to an Arrow list array with one row per array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def elements(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array, in row order."""
    combined = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return combined.flatten().to_numpy()


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start
