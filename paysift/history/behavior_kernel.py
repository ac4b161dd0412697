"""Per-partition Arrow kernels for novelty and recent activity that reuse the median's sort."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paysift.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def ordered_histories(
    batches: Iterator[pa.RecordBatch], group: str, key: str, by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of complete, sorted histories from input that is clustered by ``group``.

    Each group contains all rows for one or a few ``key`` values. The ``group`` column is dropped.
    """
    for batch in _rebatch_by_key(batches, group):
        sort_keys = batch.select(list(by)).add_column(
            0, key, pa.array(_factorize(batch[key]))
        )
        order = pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
        yield batch.drop_columns([group]).take(order)


def add_activity(
    batches: Iterator[pa.RecordBatch],
    key: str,
    second: str,
    novelty: Mapping[str, str],
    counts: Mapping[str, int],
    distinct: Mapping[str, tuple[str, int]],
) -> Iterator[pa.RecordBatch]:
    """Append ``Novelty`` and ``RecentActivity`` columns to batches from ``ordered_histories``."""
    max_gap = 1 + max(
        [*counts.values(), *(lookback for _, lookback in distinct.values())], default=0
    )
    for batch in batches:
        key_codes = _factorize(batch[key])
        is_first = np.diff(key_codes, prepend=-1) != 0
        # Use one monotonic timeline for all keys, with a gap longer than any lookback between keys.
        gaps = np.minimum(np.diff(batch[second].to_numpy(), prepend=0), max_gap)
        timeline = np.cumsum(np.where(is_first, max_gap, gaps))
        window_ends = timeline.searchsorted(timeline, "right")

        new_columns = {}
        for name, category in novelty.items():
            is_new_value, _ = _session_boundary_flags(batch[category], key_codes, 0)
            new_columns[name] = (is_new_value & ~is_first).astype(np.int32)
        for name, lookback in counts.items():
            new_columns[name] = window_ends - timeline.searchsorted(timeline - lookback)
        for name, (category, lookback) in distinct.items():
            is_not_null = batch[category].is_valid().to_numpy(zero_copy_only=False)
            boundaries = _session_boundary_flags(batch[category], timeline, lookback)
            n_started, n_ended = (
                np.append(0, np.cumsum(flags & is_not_null)) for flags in boundaries
            )
            new_columns[name] = (
                n_started[window_ends]
                - n_ended[timeline.searchsorted(timeline - lookback)]
            ).astype(np.int32)
        for name, values in new_columns.items():
            batch = batch.append_column(name, pa.array(values))
        yield batch


def _rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Realign batches to key boundaries, buffering only the rows of the last, incomplete key."""
    buffer = []
    for batch in filter(len, batches):
        last_key_start = pc.index(batch[key], batch[key][-1]).as_py()
        if last_key_start or (buffer and buffer[-1][key][-1] != batch[key][0]):
            yield _concat_batches([*buffer, batch[:last_key_start]])
            buffer = []
        buffer.append(batch[last_key_start:])
    if buffer:
        yield _concat_batches(buffer)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    columns = zip(*(batch.columns for batch in batches))
    return pa.record_batch(
        list(map(pa.concat_arrays, columns)), schema=batches[0].schema
    )


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values, including null, as integer codes in order of first appearance."""
    return values.dictionary_encode("encode").indices.to_numpy()


def _session_boundary_flags(
    values: pa.Array, timeline: np.ndarray, session_gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Flag each value's session starts and ends, splitting on gaps longer than ``session_gap``."""
    codes = _factorize(values)
    order = np.argsort(codes, kind="stable")
    is_boundary = (np.diff(codes[order]) != 0) | (
        np.diff(timeline[order]) > session_gap
    )
    is_start, is_end = np.ones((2, len(codes)), bool)
    is_start[order[1:]] = is_end[order[:-1]] = is_boundary
    return is_start, is_end
