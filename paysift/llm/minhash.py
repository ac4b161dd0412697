"""Shingle sets, MinHash signatures, and sequential Bayesian pruning of candidate pairs."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from paysift.llm.batches import iter_chunks
from paysift.llm.words import Words, distinct, mix

_SHINGLES_PER_CHUNK = 1024


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH that links texts whose word shingles reach ``percent`` Jaccard similarity.

    A pair exactly at the threshold is missed by all bands with probability
    ``(1 - (percent / 100) ** band_rows) ** bands``, three in a million by default. A candidate is
    pruned when its posterior probability of reaching the threshold falls below ``miss_probability``
    divided by the number of pruning stages. One stage runs every ``batch_size`` signature values.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5
    batch_size: int = 32
    miss_probability: float = 1e-6
    seed: int = 42

    @property
    def length(self) -> int:
        return self.bands * self.band_rows

    def shingle_sets(self, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes; short texts have one."""
        padding = self.shingle_words - 1
        for chunk in iter_chunks(texts):
            words = Words([text.lower() for text in chunk])
            n_positions = len(words.starts) + padding * len(chunk)
            padded_hashes = np.zeros(n_positions + padding, np.uint64)
            padded_hashes[np.arange(len(words.starts)) + padding * words.owners()] = (
                words.hashes()
            )
            shingles = np.zeros(n_positions, np.uint64)
            for shift in range(self.shingle_words):
                shingles = mix(shingles + padded_hashes[shift : shift + n_positions])
            for text_index, (offset, count) in enumerate(
                zip(words.offsets, words.counts)
            ):
                start = offset + padding * text_index
                size = count and max(count - padding, 1)
                yield distinct(shingles[start : start + size].view(np.int64))

    def signatures(self, shingle_sets: Iterable[np.ndarray]) -> Iterator[bytes]:
        """Yield each set's signature: 16 bits of its minimum under each of ``length`` hashes."""
        coeffs = np.random.default_rng(self.seed).integers(
            0, 1 << 32, (2, self.length), np.uint32
        )
        multipliers, offsets = coeffs[0] | 1, coeffs[1]
        for shingles in shingle_sets:
            min_hashes = np.full(self.length, 0xFFFFFFFF, np.uint32)
            for start in range(0, len(shingles), _SHINGLES_PER_CHUNK):
                chunk = shingles[start : start + _SHINGLES_PER_CHUNK].astype(np.uint32)
                hashed = chunk[:, None] * multipliers
                hashed += offsets
                min_hashes = np.minimum(min_hashes, hashed.min(axis=0))
            yield (min_hashes * multipliers >> 16).astype(np.uint16).tobytes()

    def matrix(self, signatures: Iterable[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(signatures), np.uint16).reshape(-1, self.length)

    def looks(self) -> list[tuple[slice, int]]:
        """Return each pruning stage's signature slice and the cumulative matches needed to pass.

        Under a uniform prior, ``m`` matches of ``n`` give the posterior Beta(m + 1, n - m + 1).
        Its mass above the threshold ``t`` equals the CDF of Binomial(n + 1, t) at ``m``.
        """
        starts = range(0, self.length, self.batch_size)
        t = self.percent / 100
        stages = []
        for start in starts:
            n = min(start + self.batch_size, self.length)
            pmf = (
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            min_matches = sum(
                p < self.miss_probability / len(starts) for p in accumulate(pmf)
            )
            stages.append((slice(start, n), min_matches))
        return stages

    def is_link(self, n_shared, left_size, right_size):
        """Check the exact Jaccard similarity against the threshold. Accepts numbers or Columns."""
        return 100 * n_shared >= self.percent * (left_size + right_size - n_shared)


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    stages: list[tuple[slice, int]],
) -> np.ndarray:
    """Return the indices of the signature row pairs that pass every pruning stage."""
    remaining = np.arange(len(left))
    matches = np.zeros(len(left), int)
    for batch, min_matches in stages:
        matches += (
            signatures[left[remaining], batch] == signatures[right[remaining], batch]
        ).sum(axis=1)
        remaining = remaining[matches >= min_matches]
        matches = matches[matches >= min_matches]
    return remaining
