"""Compute a running median within a task. Spark has no exact median over a window frame."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from paysift.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def add_earlier_medians(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    value: str,
    count: str,
    median: str,
) -> Iterator[pa.RecordBatch]:
    """Append the count and lower median of the preceding values in each row's group.

    Rows must be contiguous by ``keys`` and sorted within each group. Only the values of the last
    group are carried over from one batch to the next.
    """
    carryover, previous_keys = np.empty(0), None
    for batch in filter(len, batches):
        if previous_keys != _get_row_keys(batch, keys, 0):
            carryover = np.empty(0)
        values = batch[value].to_numpy()
        starts = _group_start_indices(batch, keys)
        n_preceding = (
            np.arange(len(values)) - starts + np.where(starts == 0, len(carryover), 0)
        )
        medians = _running_medians(
            _trim_to_median_candidates(carryover, len(values)), values, n_preceding
        )

        carryover = np.append(carryover, values)[-(n_preceding[-1] + 1) :]
        previous_keys = _get_row_keys(batch, keys, -1)
        with_count = batch.append_column(count, pa.array(n_preceding))
        yield with_count.append_column(median, pa.array(medians, mask=n_preceding == 0))


def _get_row_keys(batch: pa.RecordBatch, keys: Sequence[str], row_index: int) -> list:
    return [batch[key][row_index].as_py() for key in keys]


def _group_start_indices(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the index within the batch at which each row's group starts."""
    is_start = np.zeros(batch.num_rows, bool)
    for key in keys:
        is_start[1:] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.maximum.accumulate(np.where(is_start, np.arange(batch.num_rows), 0))


def _trim_to_median_candidates(history: np.ndarray, n_new_rows: int) -> np.ndarray:
    """Trim both tails equally, dropping values that cannot be the median within ``n_new_rows``."""
    n_trimmed = (len(history) - n_new_rows) // 2
    if n_trimmed <= 0:
        return history
    return np.partition(history, [n_trimmed, len(history) - n_trimmed])[
        n_trimmed:-n_trimmed
    ]


def _running_medians(
    carryover: np.ndarray, values: np.ndarray, n_preceding: np.ndarray
) -> np.ndarray:
    """Return the lower median of each row's ``n_preceding`` values, including ``carryover``."""
    indexer = _PrecedingRowsIndexer(
        lengths=np.append(np.arange(len(carryover)), n_preceding)
    )
    rolling = pd.Series(np.append(carryover, values)).rolling(indexer, min_periods=1)
    return rolling.quantile(0.5, interpolation="lower").to_numpy()[len(carryover) :]


class _PrecedingRowsIndexer(pd.api.indexers.BaseIndexer):
    """Window indexer covering up to ``lengths[i]`` rows immediately before each row ``i``."""

    def get_window_bounds(self, num_values, min_periods, center, closed, step):
        ends = np.arange(num_values, dtype=np.int64)
        return np.maximum(ends - self.lengths, 0), ends
