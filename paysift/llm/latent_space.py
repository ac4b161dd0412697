"""Latent semantic analysis of passages: hashed TF-IDF and a distributed randomised SVD."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from paysift.llm.batches import iter_byte_chunks, iter_rows
from paysift.llm.corpus import text_or_empty
from paysift.llm.sparse_products import (
    STRIP_WIDTH,
    SparseRows,
    TransposedRows,
    from_strips,
    to_strips,
    zero_strips,
)
from paysift.llm.words import (
    Words,
    ragged_arange,
    distinct,
    sizes_to_offsets,
    normalize_texts,
)
from paysift.operators.frames import coalesce_for_sketch
from paysift.session import shuffle_partitions
from paysift.sources.scratch import checkpoint

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE

_TERMS = (
    1 << 18
)  # Words are hashed to term ids; document frequencies are counted per term.
_COLUMNS = 1 << 14  # Term ids map to matrix columns modulo this size.
_NO_TERM = _TERMS
_OVERSAMPLING = 16
_PASSAGES_PER_DIRECTION = 3
_PASSAGES_PER_TASK = (
    1 << 19
)  # Large enough to amortise shuffling each task's output matrix.
_PASSAGES_AT_A_TIME = 1 << 15
_BYTES_AT_A_TIME = 1 << 18
_ROWS_AT_A_TIME = 64
_ROW_BYTES = 4 * STRIDE
_SLABS = 64
_TASKS_PER_ADDER = 32


class Passages:
    """Texts split into rows of ``STRIDE`` terms. A passage is two consecutive rows of one text."""

    def __init__(self, texts: Sequence[bytes]):
        words = Words(texts)
        self.hashes = words.hashes()
        self.word_offsets = words.offsets
        n_rows = np.where(
            words.counts > 0, np.maximum(-(-words.counts // STRIDE), 2), 0
        )
        self.row_offsets = row_offsets = sizes_to_offsets(n_rows)
        self.terms = np.full((row_offsets[-1], STRIDE), _NO_TERM, np.int32)
        flat_indices = np.repeat(
            row_offsets[:-1] * STRIDE - words.offsets[:-1], words.counts
        )
        flat_indices += np.arange(len(flat_indices))
        self.terms.ravel()[flat_indices] = hashes_to_term_ids(self.hashes)

        n_passages = np.maximum(n_rows - 1, 0)
        self.owners = np.repeat(np.arange(len(texts)), n_passages)
        self.starts = ragged_arange(n_passages) * STRIDE
        self.sizes = np.minimum(words.counts[self.owners] - self.starts, PASSAGE_WORDS)
        self.rows = row_offsets[self.owners] + self.starts // STRIDE

    def words_of(self, text: int) -> np.ndarray:
        return self.hashes[self.word_offsets[text] : self.word_offsets[text + 1]]


@dataclass(frozen=True)
class LatentSpace:
    idf: np.ndarray
    basis: np.ndarray

    def __getstate__(self) -> dict:
        return {"idf": self.idf, "basis": self.basis}

    @cached_property
    def _strips(self) -> np.ndarray:
        """The basis as column strips, rebuilt per process since copies lose memory alignment."""
        return to_strips(self.basis)

    def embed(self, passages: Passages) -> np.ndarray:
        """Scale each passage's TF-IDF vector to roughly unit norm and project it onto the basis."""
        weights = self.idf.take(passages.terms)
        start_rows = passages.rows
        sq_norms = squared_norms(weights)
        scales = 1 / np.sqrt(sq_norms[start_rows] + sq_norms[start_rows + 1])
        vectors = _project(
            _terms_to_columns(passages.terms), weights, self._strips, start_rows, scales
        )
        sq_norms = squared_norms(vectors)
        rows_to_clip = np.flatnonzero(sq_norms > 1)
        vectors[rows_to_clip] /= np.sqrt(sq_norms[rows_to_clip])
        return vectors[:, : self.basis.shape[1]]


def squared_norms(rows: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row as a column vector."""
    return np.einsum("ij,ij->i", rows, rows)[:, None]


def hashes_to_term_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(_TERMS - 1)).astype(np.int32)


def fit_latent_space(
    docs: DataFrame,
    queries: DataFrame,
    rank: int = 128,
    power_steps: int = 2,
    seed: int = 42,
) -> LatentSpace:
    """Compute the leading right singular vectors of the passages of ``docs`` and ``queries``.

    Document frequencies are counted over all documents. The matrix contains every query passage
    and every document passage, with equal total weight given to the two groups.
    Subspace iteration (Halko, Martinsson and Tropp, 2011) multiplies by it on the executors, and
    only a fixed-size matrix is collected to the driver. The last pass only projects the passages
    onto the subspace.

    Directions with far more weight than any single query, such as those of stop words, do little
    to identify which query a passage resembles, so they are scaled down.
    """
    doc_terms = checkpoint(_build_term_rows(docs))
    query_terms = checkpoint(_build_term_rows(queries))
    idf, n_doc_passages = _corpus_statistics(doc_terms)
    n_query_passages = query_terms.agg(F.sum("passages")).first()[0] or 0
    rows = doc_terms.select("terms", lit(1 / max(n_doc_passages, 1)).alias("mass"))
    rows = rows.union(query_terms.select("terms", lit(1 / max(n_query_passages, 1))))
    n_tasks = 1 + (n_doc_passages + n_query_passages) // _PASSAGES_PER_TASK
    rows = rows.coalesce(min(n_tasks, coalesce_for_sketch(rows).rdd.getNumPartitions()))

    shape = (_COLUMNS, rank + _OVERSAMPLING)
    product = np.random.default_rng(seed).standard_normal(shape, np.float32)
    basis = np.empty_like(product)
    _orthonormalize(product, out=basis)
    for _ in range(power_steps):
        _sum_partition_products(rows, _gram_product, idf, basis, out=product)
        _orthonormalize(product, out=basis)
    projected = np.empty((shape[1], shape[1]), np.float32)
    _sum_partition_products(rows, _projected_gram, idf, basis, out=projected)
    eigenvalues, eigenvectors = np.linalg.eigh(projected)
    top_indices = np.argsort(-eigenvalues)[:rank]
    damping = np.maximum(
        eigenvalues[top_indices] * n_query_passages / _PASSAGES_PER_DIRECTION, 1
    )
    return LatentSpace(idf, basis @ (eigenvectors[:, top_indices] / damping))


def _orthonormalize(columns: np.ndarray, out: np.ndarray) -> None:
    """Write an orthonormal basis of ``columns`` to ``out``, with zero columns if rank-deficient."""
    chunks = [
        slice(i, i + _ROWS_AT_A_TIME) for i in range(0, len(columns), _ROWS_AT_A_TIME)
    ]
    gram = sum(columns[chunk].T.astype(np.float64) @ columns[chunk] for chunk in chunks)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    eigenvectors /= np.sqrt(
        np.where(eigenvalues > 1e-12 * eigenvalues[-1], eigenvalues, np.inf)
    )
    for chunk in chunks:
        out[chunk] = columns[chunk] @ eigenvectors


def _build_term_rows(docs: DataFrame) -> DataFrame:
    """Precompute each text's ``terms`` rows and ``passages`` count to avoid tokenising it again."""

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in iter_byte_chunks(batch.column(0), _BYTES_AT_A_TIME):
                passages = Passages(normalize_texts(data, offsets))
                terms = [
                    passages.terms[a:b].tobytes()
                    for a, b in pairwise(passages.row_offsets)
                ]
                counts = np.bincount(passages.owners, minlength=len(terms))
                yield pa.record_batch(
                    {"terms": pa.array(terms, pa.binary()), "passages": counts}
                )

    return docs.select(text_or_empty()).mapInArrow(
        tokenize, "terms binary, passages long"
    )


def _iter_term_chunks(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[tuple]:
    """Yield chunks of (term rows, text index per row, second-column value per text)."""
    for texts, values in (batch.columns for batch in batches):
        for start, data, offsets in iter_byte_chunks(texts, n_rows * _ROW_BYTES):
            text_indices = np.repeat(
                np.arange(len(offsets) - 1), np.diff(offsets) // _ROW_BYTES
            )
            chunk_values = values.slice(start, len(offsets) - 1).to_numpy()
            yield data.view(np.int32).reshape(-1, STRIDE), text_indices, chunk_values


def _corpus_statistics(corpus: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's inverse document frequency and the total number of passages."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(_TERMS + 2, np.int64)
        for terms, text_indices, n_passages in _iter_term_chunks(
            batches, _BYTES_AT_A_TIME // _ROW_BYTES
        ):
            dtype = (
                np.int32 if len(n_passages) * _TERMS < 1 << 31 else np.int64
            )  # int32 sorts faster.
            keys = (text_indices * _TERMS).astype(dtype)[:, None] + terms
            unique_keys = distinct(keys[terms != _NO_TERM])
            np.add.at(counts, unique_keys & (_TERMS - 1), 1)
            counts[_TERMS:] += len(n_passages), n_passages.sum()
        return counts

    totals = np.empty(_TERMS + 2, np.int64)
    _sum_partitions(coalesce_for_sketch(corpus), count_partition, out=totals)
    n_docs, n_passages = totals[_TERMS:].tolist()
    idf = np.log(
        (n_docs + 10) / (totals[:_TERMS] + 1)
    )  # Positive even for a single document.
    return np.append(idf, 0).astype(np.float32), n_passages


def _sum_partition_products(
    rows: DataFrame,
    product_fn: Callable,
    idf: np.ndarray,
    basis: np.ndarray,
    out: np.ndarray,
) -> None:
    """Apply ``product_fn`` to each partition's passages and the basis, and sum into ``out``."""
    broadcast = rows.sparkSession.sparkContext.broadcast((idf, basis))

    def multiply_partition(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        idf, basis = broadcast.value
        return product_fn(_iter_tfidf_chunks(batches, idf), basis)

    try:
        _sum_partitions(rows, multiply_partition, out)
    finally:
        broadcast.destroy()


def _iter_tfidf_chunks(
    batches: Iterable[pa.RecordBatch], idf: np.ndarray
) -> Iterator[tuple]:
    """Yield (column indices, weights, squared scale per passage) for each chunk of term rows."""
    for terms, text_indices, sample_weights in _iter_term_chunks(
        batches, _PASSAGES_AT_A_TIME * 3 // 4
    ):
        # Adjacent rows from different texts do not form a passage, so they get zero weight.
        sample_weights = np.where(
            text_indices[:-1] == text_indices[1:], sample_weights[text_indices[1:]], 0
        )
        for start in range(0, len(sample_weights), _PASSAGES_AT_A_TIME):
            end = start + _PASSAGES_AT_A_TIME
            chunk = terms[start : end + 1]
            weights = idf.take(chunk)
            scales = sample_weights[start:end] / _passage_squared_norms(
                chunk, weights, idf
            )
            yield _terms_to_columns(chunk), weights, scales.astype(np.float32)[:, None]


def _gram_product(parts: Iterable[tuple], basis: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, where ``A`` holds the passages' normalised TF-IDF vectors.

    A term row shared by two overlapping passages is multiplied only once.
    """
    strips = to_strips(basis)
    product = zero_strips(len(strips), _COLUMNS)
    for columns, weights, scales in parts:
        rows = SparseRows(columns, weights)
        transposed = TransposedRows(columns, weights, _COLUMNS)
        scales, passage_vectors = scales.repeat(STRIP_WIDTH, axis=1), zero_strips(
            len(scales)
        )
        for strip, product_strip in zip(strips, product):
            row_vectors = rows.times_strip(strip)
            np.add(row_vectors[:-1], row_vectors[1:], out=passage_vectors)
            passage_vectors *= scales
            row_vectors[0], row_vectors[-1] = passage_vectors[0], passage_vectors[-1]
            np.add(passage_vectors[:-1], passage_vectors[1:], out=row_vectors[1:-1])
            product_strip += transposed.times_strip(row_vectors)
    return from_strips(product, _COLUMNS, len(strips))[:, : basis.shape[1]]


def _projected_gram(parts: Iterable[tuple], basis: np.ndarray) -> np.ndarray:
    """Compute ``(A @ basis).T @ (A @ basis)``, which is small and avoids multiplying by ``A.T``."""
    strips, width = to_strips(basis), basis.shape[1]
    gram = np.zeros((width, width))
    for columns, weights, scales in parts:
        start_rows = np.flatnonzero(scales)
        vectors = _project(
            columns, weights, strips, start_rows, np.sqrt(scales[start_rows])
        )[:, :width]
        gram += vectors.T @ vectors
    return gram.astype(np.float32)


def _project(
    columns: np.ndarray,
    weights: np.ndarray,
    strips: np.ndarray,
    start_rows: np.ndarray,
    scales: np.ndarray,
) -> np.ndarray:
    """Project the passages starting at ``start_rows`` onto the basis ``strips`` and scale them."""
    rows, scales = SparseRows(columns, weights), scales.repeat(STRIP_WIDTH, axis=1)

    def project_strip(strip: np.ndarray) -> np.ndarray:
        row_vectors = rows.times_strip(strip)
        vectors = (row_vectors[:-1] + row_vectors[1:]).take(start_rows, axis=0)
        return np.multiply(vectors, scales, out=vectors)

    return from_strips(map(project_strip, strips), len(start_rows), len(strips))


def _passage_squared_norms(
    terms: np.ndarray, weights: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Return the squared norm of the TF-IDF vector of each pair of consecutive term rows.

    On top of the sum of squared weights, the nth repeat of a term adds 2n times its squared weight.
    """
    sorted_terms = np.hstack([terms[:-1], terms[1:]])
    sorted_terms.sort()
    sorted_terms = sorted_terms.ravel()
    is_repeat = np.append(False, sorted_terms[1:] == sorted_terms[:-1])
    is_repeat[::PASSAGE_WORDS] = False
    repeats = np.flatnonzero(is_repeat)
    repeat_ranks = (
        repeats
        + 1
        - np.maximum.accumulate(np.where(is_repeat[repeats - 1], 0, repeats))
    )
    corrections = 2 * repeat_ranks * idf.take(sorted_terms.take(repeats)) ** 2
    sq_norms = squared_norms(weights)[:, 0]
    return (
        sq_norms[:-1]
        + sq_norms[1:]
        + np.bincount(repeats // PASSAGE_WORDS, corrections, len(terms) - 1)
    )


def _terms_to_columns(terms: np.ndarray) -> np.ndarray:
    return np.bitwise_and(terms, _COLUMNS - 1, dtype=np.intp)


def _sum_partitions(df: DataFrame, of_partition: Callable, out: np.ndarray) -> None:
    """Sum one array per partition into ``out``, reducing block by block on the executors."""
    dtype = out.dtype
    schema = "slab long, cells binary"
    n_reducers = min(
        1 + shuffle_partitions(df.sparkSession) // _TASKS_PER_ADDER, _SLABS
    )

    def compute_blocks(batches):
        for block_id, block in enumerate(
            np.array_split(of_partition(batches).ravel(), _SLABS)
        ):
            yield pa.record_batch({"slab": [block_id], "cells": [block.tobytes()]})

    def sum_blocks(batches):
        sums = {}
        for block_id, block in iter_rows(batches):
            sums[block_id] = sums.get(block_id, 0) + np.frombuffer(block, dtype)
        for block_id, block in sums.items():
            yield pa.record_batch({"slab": [block_id], "cells": [block.tobytes()]})

    partials = df.mapInArrow(compute_blocks, schema)
    sums = partials.repartitionById(n_reducers, col("slab").cast("int")).mapInArrow(
        sum_blocks, schema
    )
    out.fill(0)
    out_blocks = np.array_split(out.ravel(), _SLABS)
    for block_id, block in sums.collect():
        out_blocks[block_id][:] = np.frombuffer(block, dtype)
