"""Deduplicate runs of consecutive sentences across the corpus, keeping the first occurrence."""

import re
import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count

from paysift.llm.corpus import (
    ROW_KEY,
    join_lookup,
    flat_map,
    prepare_large_join_side,
    row_key,
    text_or_empty,
)
from paysift.llm.spans import SPANS_TYPE, merge_spans_by_key, replace_spans_in_column

# A sentence ends at a newline, a terminator followed by whitespace, or a full-width terminator.
_SENTENCE_END = re.compile(
    r"""[.!?…\n。！？](?:(?<=[\n。！？])|["'”’»)\]]{0,3}\s)\s*"""
)
_RUN_KEY = ["high_hash", "low_hash"]
_RUNS_SCHEMA = "row_id long, row_tag int, high_hash long, low_hash int, start int, end int, echo boolean"


@dataclass(frozen=True)
class RunThresholds:
    """Minimum size of a sentence run for deduplication.

    A run qualifies with at least ``sentences`` sentences and ``words`` words, or with at least
    ``long_words`` words. The ``words`` threshold excludes common phrases that repeat by chance,
    while ``long_words`` catches copied text with few sentence boundaries.
    """

    sentences: int = 3
    words: int = 20
    long_words: int = 30

    def shortest_runs(self, word_counts: list[int]) -> list[tuple[int, int]]:
        """Return the shortest qualifying runs that start or end at each sentence boundary.

        These cover all longer runs, which therefore do not need to be hashed.
        """
        word_offsets = [0, *accumulate(word_counts)]
        runs = set()
        for boundary, offset in enumerate(word_offsets):
            end = max(
                boundary + self.sentences,
                bisect_left(word_offsets, offset + self.words),
            )
            end = min(end, bisect_left(word_offsets, offset + self.long_words))
            if end < len(word_offsets):
                runs.add((boundary, end))
            start = min(
                boundary - self.sentences,
                bisect_right(word_offsets, offset - self.words) - 1,
            )
            start = max(start, bisect_right(word_offsets, offset - self.long_words) - 1)
            if start >= 0:
                runs.add((start, boundary))
        return sorted(runs)


def find_sentence_boundaries(text: str) -> list[int]:
    """Return sentence start offsets and the text's end. Sentences include trailing whitespace."""
    start = len(text) - len(text.lstrip())
    boundaries = [
        start,
        *(match.end() for match in _SENTENCE_END.finditer(text, start)),
    ]
    return boundaries if boundaries[-1] == len(text) else [*boundaries, len(text)]


def remove_repeated_sentences(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Remove duplicate sentence runs from ``text`` and add ``removed_spans``.

    Runs are compared after normalising case and whitespace. The earliest occurrence in the document
    with the lowest id is kept. Null ids sort last, and rows that share an id are not deduplicated
    against each other. Spans are code point offsets into the original text. Null texts stay null.

    Texts are never truncated. Empty input returns no rows, and existing columns with the same name
    as an output column are overwritten.
    """

    def hash_runs(row_id: int, row_tag: int, text: str) -> Iterator[tuple]:
        boundaries = find_sentence_boundaries(text)
        sentences = [
            text[start:end].lower().split()
            for start, end in zip(boundaries, boundaries[1:])
        ]
        sentence_hashes = [
            xxhash.xxh3_128_digest(" ".join(sentence).encode())
            for sentence in sentences
        ]
        seen = set()
        for first, stop in thresholds.shortest_runs(
            [len(sentence) for sentence in sentences]
        ):
            key = struct.unpack_from(
                "<qi", xxhash.xxh3_128_digest(b"".join(sentence_hashes[first:stop]))
            )
            yield row_id, row_tag, *key, boundaries[first], boundaries[
                stop
            ], key in seen
            seen.add(key)

    runs = flat_map(
        docs.select(*row_key(), text_or_empty().alias("text")), hash_runs, _RUNS_SCHEMA
    )
    duplicate_keys = (
        runs.groupBy(_RUN_KEY)
        .agg(F.min("row_id").alias("first_id"), count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
    )
    occurrences = runs.join(
        prepare_large_join_side(duplicate_keys.drop("occurrences")), _RUN_KEY
    )
    is_duplicate = col("echo") | (col("row_id") > col("first_id"))
    spans_df = merge_spans_by_key(occurrences.filter(is_duplicate), ROW_KEY)
    removed_spans = coalesce("removed_spans", array().cast(SPANS_TYPE))
    return join_lookup(docs, spans_df, row_key()).withColumns(
        {
            "text": replace_spans_in_column(col("text"), removed_spans, ""),
            "removed_spans": removed_spans,
        }
    )
