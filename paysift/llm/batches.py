"""Convert between Arrow batches and Python rows within a task, using bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

_ROWS_PER_CHUNK = 512
_BATCH_BYTES = 1 << 22


def values_of(array: pa.Array) -> Iterator:
    for start in range(0, len(array), _ROWS_PER_CHUNK):
        yield from array.slice(start, _ROWS_PER_CHUNK).to_pylist()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*map(values_of, batch.columns))


def iter_groups(
    batches: Iterable[pa.RecordBatch], n_keys: int
) -> Iterator[tuple[tuple, list]]:
    """Group consecutive rows by their first ``n_keys`` columns; yield each key and its values."""
    for key, rows in groupby(iter_rows(batches), lambda row: row[:n_keys]):
        yield key, [row[n_keys:] for row in rows]


def iter_chunks(
    items: Iterable, limit: int = 1 << 18, size: Callable = len
) -> Iterator[list]:
    """Yield lists of consecutive items, flushing each once its total size reaches ``limit``."""
    chunk, total = [], 0
    for item in items:
        chunk.append(item)
        total += size(item) + 1
        if total >= limit:
            yield chunk
            chunk, total = [], 0
    if chunk:
        yield chunk


def iter_byte_chunks(
    values: pa.Array, limit: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split non-null string or binary values into even chunks of up to roughly ``limit`` bytes.

    Yield each chunk's start index, a zero-copy view of its bytes, and its value offsets.
    """
    if not len(values):
        return
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    cum_sizes = (
        offsets - offsets[0] + np.arange(len(offsets))
    )  # Count empty values too.
    boundaries = np.searchsorted(
        cum_sizes, np.linspace(0, cum_sizes[-1], 2 + cum_sizes[-1] // limit)
    )
    for start, end in pairwise(sorted(set(boundaries.tolist()))):
        chunk_offsets = offsets[start : end + 1]
        yield start, data[
            chunk_offsets[0] : chunk_offsets[-1]
        ], chunk_offsets - chunk_offsets[0]


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Pack rows into batches of a few megabytes. Only the last column may hold large values."""
    last_is_binary = pa.types.is_binary(schema.types[-1])
    estimate_size = (
        (lambda row: 256 + len(row[-1])) if last_is_binary else (lambda row: 256)
    )
    for chunk in iter_chunks(rows, _BATCH_BYTES, estimate_size):
        columns = [
            pa.array(values, dtype) for values, dtype in zip(zip(*chunk), schema.types)
        ]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
