"""Multiplies sparse matrices by dense ones, with NumPy inside a task.

Such a product spends its time fetching dense rows from memory. The dense matrix is therefore cut
into narrow strips, each of which stays in the processor's cache while it is multiplied.
"""

import math
from collections.abc import Iterable
from itertools import pairwise

import numpy as np

from paysift.llm.words import sizes_to_offsets, run_starts

STRIP_WIDTH = 16

_CACHE_LINE_BYTES = 4 * STRIP_WIDTH
_ENTRIES_PER_CHUNK = 1 << 12
_DENSE_SHARE = (
    1 / 8
)  # A column with more entries per row is cheaper to multiply in full.
_SIZE_BITS = 4  # Sizes are rounded up to this many binary digits.


def to_strips(dense: np.ndarray) -> np.ndarray:
    """The matrix in strips of ``STRIP_WIDTH`` columns; zeros fill up the last."""
    strips = zero_strips(math.ceil(dense.shape[1] / STRIP_WIDTH), len(dense))
    for number, strip in enumerate(strips):
        part = dense[:, number * STRIP_WIDTH : (number + 1) * STRIP_WIDTH]
        strip[:, : part.shape[1]] = part
    return strips


def from_strips(strips: Iterable[np.ndarray], n_rows: int, n_strips: int) -> np.ndarray:
    """The matrix that some strips make up."""
    lines = np.empty((n_rows, n_strips), f"V{_CACHE_LINE_BYTES}")
    for number, strip in enumerate(strips):
        lines[:, number] = strip.view(lines.dtype)[:, 0]
    return lines.view(np.float32)


def zero_strips(*shape: int) -> np.ndarray:
    """Zeros with a last axis of ``STRIP_WIDTH``, placed so that each row is one cache line."""
    size = math.prod(shape) * _CACHE_LINE_BYTES
    memory = np.zeros(size + _CACHE_LINE_BYTES, np.uint8)
    start = -memory.ctypes.data % _CACHE_LINE_BYTES
    return memory[start : start + size].view(np.float32).reshape(*shape, STRIP_WIDTH)


class SparseRows:
    """A matrix with equally many entries in each row. Entries in the same cell add up."""

    def __init__(self, columns: np.ndarray, weights: np.ndarray):
        self._product = zero_strips(len(columns))
        self._steps = _steps([(columns, weights, self._product)])

    def times_strip(self, strip: np.ndarray) -> np.ndarray:
        """The product with one strip, which the next call overwrites."""
        _multiply(self._steps, strip)
        return self._product


class TransposedRows:
    """The transpose of such a matrix, which has ``n_columns`` columns, 65,536 at most.

    Columns are padded with zeros to a few sizes and ordered by size, so that those of one size are
    again rows of equal length. The few large ones, which come last, form a dense matrix.
    """

    def __init__(self, columns: np.ndarray, weights: np.ndarray, n_columns: int):
        n_rows, per_row = columns.shape
        counts = np.bincount(columns.ravel(), minlength=n_columns)
        is_large = counts > n_rows * _DENSE_SHARE
        padding = (
            -counts % (1 << np.maximum(np.frexp(counts)[1] - _SIZE_BITS, 0)) * ~is_large
        )
        by_size = np.argsort(counts)
        sizes = (counts + padding)[by_size]
        self._places = np.empty_like(by_size)
        self._places[by_size] = np.arange(n_columns)

        places = self._places.astype(np.uint16)
        order = np.argsort(
            np.append(places.take(columns), places.repeat(padding)), kind="stable"
        )
        weights = np.append(weights, np.zeros(padding.sum(), np.float32)).take(order)
        rows = np.floor_divide(
            order, per_row, out=order
        )  # Those of the padding get clipped.

        offsets = sizes_to_offsets(sizes)
        small = np.count_nonzero(counts == 0)
        large = np.count_nonzero(~is_large)
        self._sums, blocks = zero_strips(n_columns), []
        for start, end in pairwise([*(small + run_starts(sizes[small:large])), large]):
            entries = slice(offsets[start], offsets[end])
            shape = (end - start, -1)
            equal = rows[entries].reshape(shape), weights[entries].reshape(shape)
            blocks.append((*equal, self._sums[start:end]))
        self._steps = _steps(blocks)

        self._dense = np.zeros((n_columns - large, n_rows), np.float32)
        self._dense_sums = self._sums[large:]
        entries = slice(offsets[large], None)
        cells = (
            np.repeat(np.arange(len(self._dense)) * n_rows, sizes[large:])
            + rows[entries]
        )
        np.add.at(self._dense.ravel(), cells, weights[entries])

    def times_strip(self, strip: np.ndarray) -> np.ndarray:
        _multiply(self._steps, strip)
        np.matmul(self._dense, strip, out=self._dense_sums)
        return self._sums.take(self._places, axis=0)


def _steps(blocks: list[tuple[np.ndarray, ...]]) -> list[tuple[np.ndarray, ...]]:
    """Cut blocks of columns, weights and product into steps that share one buffer."""
    buffer = zero_strips(
        max([_ENTRIES_PER_CHUNK, *(block[0].shape[1] for block in blocks)])
    )
    steps = []
    for columns, weights, out in blocks:
        step = len(buffer) // columns.shape[1]
        for start in range(0, len(columns), step):
            part = slice(start, start + step)
            fetched = buffer[: columns[part].size].reshape(
                -1, columns.shape[1], STRIP_WIDTH
            )
            steps.append((columns[part], weights[part, None], fetched, out[part, None]))
    return steps


def _multiply(steps: list[tuple[np.ndarray, ...]], strip: np.ndarray) -> None:
    for columns, weights, fetched, out in steps:
        strip.take(
            columns, 0, fetched, "clip"
        )  # The default mode would copy the buffer.
        np.matmul(weights, fetched, out)
