"""Toxicity classification by comparing compressed sizes under two zstandard dictionaries.

Toxic documents consist mostly of non-toxic words, so dictionaries built from each class's frequent
words would differ only by noise. They are therefore trained discriminatively. The non-toxic
(``ordinary``) dictionary holds the most frequent non-toxic words and the substrings that non-toxic
words share with toxic ones. The toxic dictionary prepends toxic marker words to the same content.
A window's *gain*, the bytes saved by the toxic dictionary, is then 0 unless it has toxic content.
"""

from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, length, lit, pmod, when

from paysift.llm.batches import iter_rows, struct_array, values_of
from paysift.llm.corpus import (
    make_arrow_udf,
    sample_labelled_texts,
    text_or_empty,
    with_struct_fields,
)
from paysift.llm.numerics import minimize, sigmoid
from paysift.llm.words import plain

WINDOW_WORDS = 8
GAIN_THRESHOLDS = (1, 2, 3, 4, 6, 8)

_FOLDS = 4
_SEPARATOR = (
    b"  "  # Two spaces, so a whole-word match saves clearly more than a partial match.
)
_MIN_MATCH = 5
_MAX_WORD_BYTES = 40
_VOCABULARY = 400_000
_TOXIC_WORDS = 4_000
_COMMON_WORDS = 300
_MIN_TOXIC_SHARE = 0.75
_MIN_LOG_LIKELIHOOD_RATIO = 8.0
_AMPLE_SHARE = (
    0.2  # Features start to saturate above this fraction of a text's windows.
)
_RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class CompressionDictionaries:
    toxic: bytes
    ordinary: bytes

    def window_counts(self, texts: Iterable[str]) -> np.ndarray:
        """Count each text's distinct windows, and how many of them reach each gain threshold."""
        compress_toxic = _make_compressor(self.toxic)
        compress_ordinary = _make_compressor(self.ordinary)
        counts = []
        for text in texts:
            gains = Counter(
                len(compress_ordinary(w)) - len(compress_toxic(w))
                for w in _distinct_windows(text)
            )
            threshold_counts = [
                sum(n for gain, n in gains.items() if gain >= t)
                for t in GAIN_THRESHOLDS
            ]
            counts.append([gains.total(), *threshold_counts])
        return np.array(counts, np.int64).reshape(-1, 1 + len(GAIN_THRESHOLDS))


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: CompressionDictionaries
    calibration: np.ndarray

    def transform(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score`` (the toxicity probability), ``n_windows`` and ``predicted`` (0 or 1).

        Null texts and texts without words score 0. The score depends only on the row's text, so
        duplicate rows get equal scores.

        Texts are never truncated. Empty input returns no rows, and output columns overwrite input
        columns of the same name.
        """
        score_udf = make_arrow_udf(self._score, "score double, n_windows long")
        scored = with_struct_fields(docs, score_udf(text_or_empty()))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def _score(self, texts: pa.Array) -> pa.Array:
        counts = self.dictionaries.window_counts(values_of(texts))
        scores = sigmoid(_calibration_features(counts) @ self.calibration) * (
            counts[:, 0] > 0
        )
        return struct_array(score=scores, n_windows=counts[:, 0].copy())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    max_training_bytes: int = 256 << 20,
) -> ToxicityModel:
    """Train both dictionaries on a bounded sample of the texts labelled ``toxic`` 0 or 1.

    A logistic calibration weights the gain thresholds. It is fitted on out-of-fold features, so
    each text is scored by dictionaries trained without it. Null labels are ignored; if there are no
    labels, all scores are low.
    """
    labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("label")
    )
    sample = sample_labelled_texts(docs, labels, max_training_rows, max_training_bytes)
    sample = sample.select(pmod("draw", lit(_FOLDS)).alias("fold"), "label", "text")

    words, frequencies = _word_frequencies(sample)
    totals = frequencies.sum(axis=1)
    fold_dictionaries = [
        _train_dictionaries(words, totals - frequencies[:, fold])
        for fold in range(_FOLDS)
    ]

    def count_held_out_windows(batches):
        for batch in batches:
            for fold, dictionaries in enumerate(fold_dictionaries):
                rows = batch.filter(batch["fold"].to_numpy() == fold)
                counts = dictionaries.window_counts(values_of(rows["text"])).tolist()
                counts = pa.array(counts, pa.list_(pa.int64()))
                yield pa.record_batch({"label": rows["label"], "counts": counts})

    held_out = sorted(
        sample.mapInArrow(
            count_held_out_windows, "label int, counts array<long>"
        ).collect()
    )
    counts = np.array([row.counts for row in held_out]).reshape(
        -1, 1 + len(GAIN_THRESHOLDS)
    )
    is_toxic = np.array([row.label for row in held_out])
    return ToxicityModel(
        _train_dictionaries(words, totals), _calibrate(counts, is_toxic)
    )


def _word_frequencies(sample: DataFrame) -> tuple[list[bytes], np.ndarray]:
    """Return the sample's most frequent words and their document frequencies by fold and label."""

    def count_words(batches):
        doc_frequencies = [Counter() for _ in range(2 * _FOLDS)]
        for fold, label, text in iter_rows(batches):
            doc_frequencies[2 * fold + label].update(set(plain(text).split()))
        for cell, counter in enumerate(doc_frequencies):
            if counter:
                columns = [list(counter), [cell] * len(counter), list(counter.values())]
                yield pa.record_batch(columns, ["word", "cell", "n"])

    cell_sums = [
        F.sum(when(col("cell") == i, col("n")).otherwise(0)) for i in range(2 * _FOLDS)
    ]
    table = (
        sample.mapInArrow(count_words, "word binary, cell long, n long")
        .filter(length("word") <= _MAX_WORD_BYTES)
        .groupBy("word")
        .agg(array(*cell_sums).alias("cells"), F.sum("n").alias("total"))
        .orderBy(desc("total"), "word")
        .limit(_VOCABULARY)
        .toArrow()
    )
    frequencies = table["cells"].combine_chunks().flatten().to_numpy()
    return table["word"].to_pylist(), frequencies.reshape(-1, _FOLDS, 2)


def _train_dictionaries(
    words: list[bytes], frequencies: np.ndarray
) -> CompressionDictionaries:
    """Build both dictionaries from each word's document frequency per label."""
    ordinary_freq, toxic_freq = frequencies.T
    class_priors = (frequencies.sum(axis=0) + 1) / (frequencies.sum() + 2)
    expected = np.maximum(ordinary_freq + toxic_freq, 1)[:, None] * class_priors
    log_likelihood_ratio = (
        frequencies * np.log(np.maximum(frequencies, 1) / expected)
    ).sum(axis=1)
    is_marker = toxic_freq > max(_MIN_TOXIC_SHARE, class_priors[1]) * (
        ordinary_freq + toxic_freq
    )
    is_marker &= log_likelihood_ratio > _MIN_LOG_LIKELIHOOD_RATIO

    def rank_entries(mask: np.ndarray, weight: np.ndarray) -> list[bytes]:
        order = np.argsort(-weight, kind="stable")
        return [_SEPARATOR + words[i] + _SEPARATOR for i in order[mask[order]].tolist()]

    markers = rank_entries(is_marker, log_likelihood_ratio)[:_TOXIC_WORDS]
    ordinary_words = rank_entries(~is_marker & (ordinary_freq > 0), ordinary_freq)
    substrings = sorted(_find_shared_substrings(markers, ordinary_words))
    ordinary = b"\0".join(
        [bytes(8), *substrings, *reversed(ordinary_words[:_COMMON_WORDS]), bytes(8)]
    )
    toxic = b"\0".join([bytes(8), *reversed(markers), ordinary])
    # zstandard picks its match finder by dictionary size, so pad both to the same length.
    return CompressionDictionaries(toxic, ordinary.rjust(len(toxic), b"\0"))


def _find_shared_substrings(
    markers: list[bytes], ordinary_words: list[bytes]
) -> set[bytes]:
    """Return the maximal substrings of non-toxic words that would also match a toxic marker."""
    marker_substrings = {
        word[start:end]
        for word in markers
        for start in range(len(word))
        for end in range(start + _MIN_MATCH, len(word) + 1)
    }
    shared = set()
    for word in ordinary_words:
        max_end = 0
        for start in range(len(word) - _MIN_MATCH + 1):
            if word[start : (end := start + _MIN_MATCH)] in marker_substrings:
                while end < len(word) and word[start : end + 1] in marker_substrings:
                    end += 1
                if end > max_end:
                    shared.add(word[start : (max_end := end)])
    return shared


def _distinct_windows(text: str) -> set[bytes]:
    """Return deduplicated word windows, so one heavily repeated word cannot dominate the score."""
    words = plain(text).split()
    return {
        _SEPARATOR.join([b"", *window, b""]) for window in batched(words, WINDOW_WORDS)
    }


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=_MIN_MATCH,
        window_log=18,
        hash_log=17,
        chain_log=16,
        search_log=5,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=settings
    ).compress


def _calibration_features(counts: np.ndarray) -> np.ndarray:
    """Build the features: intercept, log window count and scaled window fraction per threshold."""
    n_windows = counts[:, :1]
    threshold_counts = counts[:, 1:]
    scaled_fractions = np.tanh(
        np.sqrt(threshold_counts / (n_windows + 2) / _AMPLE_SHARE)
    )
    return np.hstack([np.ones_like(n_windows), np.log1p(n_windows), scaled_fractions])


def _calibrate(counts: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression, adding one synthetic non-toxic example with all-zero counts."""
    features = _calibration_features(np.vstack([counts, np.zeros(counts.shape[1])]))
    is_toxic = np.append(is_toxic, 0)

    def loss(weights):
        margins = features @ weights
        value = np.sum(np.logaddexp(0, margins) - is_toxic * margins)
        gradient = features.T @ (sigmoid(margins) - is_toxic)
        return (
            value + _RIDGE_PENALTY * weights @ weights / 2,
            gradient + _RIDGE_PENALTY * weights,
        )

    return minimize(loss, np.zeros(features.shape[1]), max_steps=300)
