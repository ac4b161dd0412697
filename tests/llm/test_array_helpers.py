"""Tests comparing the vectorized array helpers with simple reference implementations."""

import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paysift.llm.batches import iter_byte_chunks
from paysift.llm.sparse_products import (
    SparseRows,
    TransposedRows,
    from_strips,
    to_strips,
)
from paysift.llm.words import plain, normalize_texts


def assert_same_words(texts, chunk_bytes):
    chunks = iter_byte_chunks(pa.array(texts, pa.string()), chunk_bytes)
    actual = [text.split() for _, *chunk in chunks for text in normalize_texts(*chunk)]
    assert actual == [plain(text).split() for text in texts]


def multiply_sparse_dense(sparse, dense, n_rows):
    strips = to_strips(dense)
    return from_strips(map(sparse.times_strip, strips), n_rows, len(strips))[
        :, : dense.shape[1]
    ]


@pytest.mark.parametrize(
    "n_rows, n_columns", [(1, 50), (9, 1), (40, 9000), (900, 700), (70_000, 90)]
)
def test_sparse_products_match_dense_products(n_rows, n_columns):
    rng = np.random.default_rng(0)
    columns = rng.zipf(1.2, (n_rows, 16)) % n_columns
    weights = rng.random(columns.shape, np.float32)
    matrix = np.zeros((n_rows, n_columns))
    np.add.at(matrix, (np.arange(n_rows)[:, None], columns), weights)
    right = rng.random((n_columns, 20), np.float32)
    left = rng.random((n_rows, 20), np.float32)
    transposed = TransposedRows(columns, weights, n_columns)
    assert np.allclose(
        multiply_sparse_dense(SparseRows(columns, weights), right, n_rows),
        matrix @ right,
    )
    assert np.allclose(
        multiply_sparse_dense(transposed, left, n_columns), matrix.T @ left
    )


@settings(deadline=None)
@given(st.lists(st.binary(max_size=9)), st.integers(0, 3), st.integers(1, 30))
def test_byte_chunks_contain_each_value_exactly_once(values, slice_offset, chunk_bytes):
    actual = []
    for start_index, data, offsets in iter_byte_chunks(
        pa.array(values, pa.binary())[slice_offset:], chunk_bytes
    ):
        assert start_index == len(actual) and offsets[-1] == len(data)
        actual += [data[start:end].tobytes() for start, end in pairwise(offsets)]
    assert actual == values[slice_offset:]


@settings(deadline=None)
@given(st.lists(st.text("aZ .'\0éÉΣΑİK’ ²日😀𐐀")), st.integers(1, 200))
def test_batch_normalization_matches_scalar(texts, chunk_bytes):
    assert_same_words(texts, chunk_bytes)


def test_batch_normalization_matches_scalar_for_every_character():
    code_points = [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]
    assert_same_words([f"A{chr(code_point)}b" for code_point in code_points], 1 << 18)
