"""A quality classifier for graded ratings: cumulative-link (proportional odds) regression.

A linear model over hashed text features gives each document a latent quality score ``s``. Ordered
thresholds map the score to grades: ``P(grade >= k) = sigmoid(s - threshold[k])``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from paysift.llm.batches import iter_chunks, struct_array, values_of
from paysift.llm.corpus import (
    make_arrow_udf,
    sample_labelled_texts,
    text_or_empty,
    with_struct_fields,
)
from paysift.llm.numerics import minimize, sigmoid
from paysift.llm.words import Words, mix, sizes_to_offsets, plain, run_starts

_WORD_BUCKETS = 1 << 18
_SHAPE_BUCKETS = 1 << 13
_LENGTH_BUCKETS = 64
_BUCKETS = _WORD_BUCKETS + _SHAPE_BUCKETS + _LENGTH_BUCKETS


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style matrix with one row per text, stored as row sizes, column indices and values."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            weights[self.columns] * self.values, sizes_to_offsets(self.sizes)[:-1]
        )

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, np.repeat(row_weights, self.sizes) * self.values, _BUCKETS
        )


@dataclass(frozen=True)
class GradeModel:
    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def transform(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Add ``expected_grade``, ``tail_probability`` (``P(grade >= min_grade)``) and ``kept``.

        Predictions depend only on the text, so duplicate rows get identical results. For an empty
        text, length is the only feature. A model fitted without ratings predicts nulls and keeps
        every row.

        Texts are never truncated. Empty input returns no rows, and existing columns with the same
        name as an output column are overwritten.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            scores = np.concatenate(
                [features.times(self.weights) for features in _extract_features(texts)]
            )
            grade_probs = -np.diff(_tail_probabilities(scores, self.thresholds), axis=1)
            return struct_array(
                expected_grade=grade_probs @ self.grades,
                tail_probability=np.minimum(
                    grade_probs @ (self.grades >= min_grade), 1
                ),
            )

        result_schema = "struct<expected_grade: double, tail_probability: double>"
        if len(self.grades):
            graded_df = with_struct_fields(
                docs, make_arrow_udf(predict_batch, result_schema)(text_or_empty())
            )
        else:
            graded_df = with_struct_fields(docs, lit(None).cast(result_schema))
        meets_threshold = col("tail_probability") >= min_probability
        return graded_df.withColumn("kept", coalesce(meets_threshold, lit(True)))


def fit_grades(
    docs: DataFrame,
    ratings: DataFrame,
    l2_penalty: float = 0.01,
    max_training_rows: int = 20_000,
    max_training_bytes: int = 64 << 20,
) -> GradeModel:
    """Fit a model on a bounded sample of the texts that have a numeric ``grade`` in ``ratings``.

    Null grades are ignored. If the sample contains a single grade, the model always predicts it.
    """
    labels = ratings.select("doc_id", col("grade").cast("double").alias("label"))
    sample_df = sample_labelled_texts(
        docs, labels, max_training_rows, max_training_bytes
    )
    features_udf = make_arrow_udf(
        _feature_lists, "columns array<int>, values array<float>"
    )
    table = (
        sample_df.select("draw", "label", features_udf("text").alias("x"))
        .toArrow()
        .sort_by("draw")
    )
    grades, grade_indices = np.unique(table["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return GradeModel(grades, np.empty(0), np.zeros(_BUCKETS, np.float32))

    columns, values = table["x"].combine_chunks().flatten()
    sizes = columns.value_lengths().to_numpy()
    features = SparseRows(
        sizes, columns.flatten().to_numpy().astype(int), values.flatten().to_numpy()
    )
    initial_params = np.zeros(_BUCKETS + len(grades) - 1)
    solution = minimize(
        lambda x: _loss(x, features, grade_indices, l2_penalty),
        initial_params,
        max_steps=80,
        tolerance=1e-4,
    )
    return GradeModel(
        grades,
        _decode_thresholds(solution[_BUCKETS:]),
        solution[:_BUCKETS].astype(np.float32),
    )


def _decode_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Decode thresholds from the first value and log gaps, an encoding that keeps them ordered."""
    return np.cumsum([raw_thresholds[0], *np.exp(raw_thresholds[1:])])


def _tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade >= k)`` for each text and grade ``k``, plus a trailing column of zeros."""
    return sigmoid(scores[:, None] - np.array([-np.inf, *thresholds, np.inf]))


def _loss(
    params: np.ndarray,
    features: SparseRows,
    grade_indices: np.ndarray,
    l2_penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the L2-penalised negative log-likelihood of the ratings and its gradient."""
    weights = params[:_BUCKETS]
    raw_thresholds = params[_BUCKETS:]
    tail_probs = _tail_probabilities(
        features.times(weights), _decode_thresholds(raw_thresholds)
    )
    row_indices = np.arange(len(grade_indices))
    p_at_least = tail_probs[row_indices, grade_indices]
    p_above = tail_probs[row_indices, grade_indices + 1]
    likelihood = np.maximum(p_at_least - p_above, 1e-12)

    grad_lower = p_at_least * (1 - p_at_least) / likelihood
    grad_upper = -p_above * (1 - p_above) / likelihood
    n_thresholds = tail_probs.shape[1]
    grad_thresholds = np.bincount(
        grade_indices, grad_lower, n_thresholds
    ) + np.bincount(grade_indices + 1, grad_upper, n_thresholds)
    grad_raw_thresholds = np.cumsum(grad_thresholds[-2:0:-1])[::-1] * np.array(
        [1, *np.exp(raw_thresholds[1:])]
    )
    grad_weights = l2_penalty * weights - features.transposed_times(
        grad_lower + grad_upper
    )
    loss = l2_penalty * (weights @ weights) / 2 - np.log(likelihood).sum()
    return loss, np.concatenate([grad_weights, grad_raw_thresholds])


def _extract_features(texts: pa.Array) -> Iterator[SparseRows]:
    """Yield a sparse feature matrix for each chunk of texts.

    Features are hashed words and word shapes, weighted by the square root of their relative
    frequency, plus an indicator for the text's length bucket.
    """
    for chunk in iter_chunks(values_of(texts)):
        words = Words([plain(t) for t in chunk])
        tokens = Words([t.encode() for t in chunk])
        length_bucket = (2 * np.log2(tokens.counts + 1)).astype(int)
        feature_groups = [
            (words.owners(), (words.hashes() % _WORD_BUCKETS).astype(int)),
            (
                tokens.owners(),
                _WORD_BUCKETS
                + (_hash_word_shapes(tokens) % _SHAPE_BUCKETS).astype(int),
            ),
            (np.arange(len(chunk)), _WORD_BUCKETS + _SHAPE_BUCKETS + length_bucket),
        ]
        flat_indices = np.sort(
            np.concatenate([row * _BUCKETS + column for row, column in feature_groups])
        )
        starts = run_starts(flat_indices)
        rows, columns = np.divmod(flat_indices[starts], _BUCKETS)
        totals = np.maximum(np.maximum(words.counts, tokens.counts), 1)
        frequencies = np.diff(starts, append=len(flat_indices)) / totals[rows]
        values = np.where(
            columns < _BUCKETS - _LENGTH_BUCKETS, np.sqrt(frequencies), 0.25
        )
        yield SparseRows(
            np.bincount(rows), columns.astype(np.int32), values.astype(np.float32)
        )


def _hash_word_shapes(tokens: Words) -> np.ndarray:
    """Hash the shape of each word.

    A shape consists of the character classes of the first, middle and last bytes, and whether the
    word repeats the previous one.
    """
    char_classes = np.arange(256, dtype=np.uint64)
    for first, last in (b"09", b"AZ", b"az", b"\x80\xff"):
        char_classes[first : last + 1] = first
    data = np.frombuffer(tokens.data, np.uint8)
    hashes = tokens.hashes()
    shapes = np.zeros(len(hashes), np.uint64)
    shapes[1:] = (hashes[1:] == hashes[:-1]) & (np.diff(tokens.owners()) == 0)
    for position in (
        tokens.starts,
        (tokens.starts + tokens.ends) // 2,
        tokens.ends - 1,
    ):
        shapes = shapes << np.uint64(8) | char_classes[data[position]]
    return mix(shapes)


def _feature_lists(texts: pa.Array) -> pa.Array:
    chunks = []
    for features in _extract_features(texts):
        offsets = sizes_to_offsets(features.sizes).astype(np.int32)
        columns = pa.ListArray.from_arrays(offsets, features.columns)
        values = pa.ListArray.from_arrays(offsets, features.values)
        chunks.append(struct_array(columns=columns, values=values))
    return pa.concat_arrays(chunks)
