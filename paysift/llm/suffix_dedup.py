"""Exact substring deduplication using a sharded suffix array.

A *window* is the first ``min_length`` bytes of a suffix. Its *anchor* (minimizer) is the minimum
hash of its fixed-length n-grams, so equal windows have equal anchors and adjacent windows usually
share one.

1. Only anchors are shuffled. A window with a unique anchor cannot repeat and is filtered out.
2. Each anchor is assigned to the shard of the first text that contains it. Each remaining text
   segment (``stretch``) is sent to the shards of its anchors, with identical segments deduplicated.
3. Each shard sorts the suffixes that it owns and scans them for maximal repeats.

To handle skew, an anchor that would shuffle too much text (``hot``) gets a dedicated shard that
receives only its windows. If there are still too many windows (``crowded``), duplicates are found
by counting each window instead.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import md5

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    inline,
    lit,
    sequence,
    shiftleft,
    struct,
    substring,
    when,
)

from paysift.llm.batches import iter_chunks, iter_rows
from paysift.llm.corpus import (
    ROW_KEY,
    join_lookup,
    flat_map,
    flat_map_groups,
    prepare_large_join_side,
    row_key,
    text_or_empty,
)
from paysift.llm.spans import (
    SPANS_TYPE,
    merge_spans,
    merge_spans_by_key,
    replace_spans_in_column,
)
from paysift.llm.suffix_array import Segment, build_subtrees, window_hashes
from paysift.llm.words import sizes_to_offsets
from paysift.sources.scratch import checkpoint

_ANCHORS_SCHEMA = "row_id long, row_tag int, anchor long, start int, end int, rest int, recurs boolean"
_SEGMENTS_SCHEMA = """
    doc_id long, row_id long, row_tag int, position int, stretch binary, shard long,
    crowded boolean, owned_from array<int>, owned_to array<int>, text binary"""
_POSITION_MASK = np.uint64((1 << 22) - 1)


@dataclass(frozen=True)
class RepeatSearch:
    """Settings for finding repeated substrings of at least ``min_length`` bytes.

    The other two settings bound task memory and never change which bytes are matched: texts are
    read in sections of ``section_windows`` windows, and ``shard_bytes`` is the amount of text per
    anchor above which skew handling applies.
    """

    min_length: int = 200
    section_windows: int = 1 << 15
    shard_bytes: int = 1 << 20

    def __post_init__(self):
        if not 0 < self.min_length < self.min_length + self.section_windows <= 1 << 21:
            raise ValueError(
                "a window and a section must have from 1 byte to 2 MiB together"
            )


def remove_repeats(docs: DataFrame, search: RepeatSearch = RepeatSearch()) -> DataFrame:
    """Add ``removed_spans`` (merged byte ranges of all repeats) and ``kept_bytes`` (the remainder).

    Texts are compared as UTF-8 bytes. All occurrences are removed, including the first. Occurrences
    may overlap or fall within the same text, but never span texts. Every row counts regardless of
    its id, so duplicate rows have their text removed like any other copy. Nothing is removed from
    null, empty or short texts.

    Texts are never truncated. Empty input returns no rows, and output columns overwrite input
    columns of the same name.
    """

    def find_repeated_spans(_: tuple, rows: list) -> Iterator[tuple]:
        spans = defaultdict(list)
        for subtree in build_subtrees(
            [Segment(*row[1:]) for row in rows], search.min_length
        ):
            for row_idx, offset, length in subtree.longest_repeats(search.min_length):
                spans[row_idx].append((offset, offset + length))
        return (
            (rows[row_idx][0], *span)
            for row_idx in spans
            for span in merge_spans(spans[row_idx])
        )

    segments = _build_sharded_segments(docs, search)
    shard_spans = _scan_shards(
        segments, find_repeated_spans, "stretch binary, start int, end int"
    )
    window_spans = merge_spans_by_key(
        _find_repeated_windows(segments, search.min_length), ["stretch"]
    )
    segment_spans = shard_spans.union(
        window_spans.select("stretch", inline("removed_spans"))
    )
    spans = merge_spans_by_key(
        _map_spans_to_documents(segments, segment_spans), ROW_KEY
    )
    removed = coalesce("removed_spans", array().cast(SPANS_TYPE))
    return join_lookup(docs, spans, row_key()).withColumns(
        {
            "removed_spans": removed,
            "kept_bytes": replace_spans_in_column(text_or_empty(), removed, b""),
        }
    )


def find_repeat_groups(
    docs: DataFrame, search: RepeatSearch = RepeatSearch()
) -> DataFrame:
    """Return all occurrences of each maximal repeat: ``repeat_id``, ``doc_id``, ``start``, ``end``.

    ``repeat_id`` is a digest of the repeated bytes. Edge cases are handled as in
    ``remove_repeats``. A repeat that crosses a section boundary, or text too frequent for a shared
    shard, is reported as overlapping spans.
    """

    def find_occurrences(_: tuple, rows: list) -> Iterator[tuple]:
        shard = [Segment(*row[1:]) for row in rows]
        for subtree in build_subtrees(shard, search.min_length):
            for length, first, last in subtree.maximal_repeats(search.min_length):
                row_idx, offset = subtree.suffixes[first]
                repeat_id = md5(
                    shard[row_idx].text[offset : offset + length]
                ).hexdigest()
                for row_idx, offset in set(subtree.suffixes[first : last + 1]):
                    yield rows[row_idx][0], offset, offset + length, repeat_id

    schema = "stretch binary, start int, end int, repeat_id string"
    segments = _build_sharded_segments(docs, search)
    shard_spans = _scan_shards(segments, find_occurrences, schema)
    segment_spans = shard_spans.unionByName(
        _find_repeated_windows(segments, search.min_length)
    )
    return _map_spans_to_documents(segments, segment_spans).select(
        "repeat_id", "doc_id", "start", "end"
    )


def _build_sharded_segments(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return every segment that may contain a repeat, with its document offset and shard."""
    texts = docs.select(
        col("doc_id").cast("long"), *row_key(), text_or_empty().cast("binary")
    )
    texts = texts.toDF("doc_id", *ROW_KEY, "text")
    candidates = texts.join(
        _find_repeated_anchors(texts, search).hint("merge"), ROW_KEY
    )

    def split_document(
        row_id: int, row_tag: int, doc_id: int, text: bytes, marks: list
    ) -> Iterator[tuple]:
        return (
            (doc_id, row_id, row_tag, *s)
            for s in _split_into_segments(text, marks, search)
        )

    return checkpoint(flat_map(candidates, split_document, _SEGMENTS_SCHEMA))


def _scan_shards(segments: DataFrame, scan_fn: Callable, schema: str) -> DataFrame:
    content_cols = ["owned_from", "owned_to", "text"]
    distinct_segments = (
        segments.filter(~col("crowded"))
        .groupBy("shard", "stretch", *content_cols)
        .count()
    )
    shards = distinct_segments.select("shard", "stretch", "count", *content_cols)
    return flat_map_groups(shards, ["shard"], scan_fn, schema)


def _map_spans_to_documents(segments: DataFrame, spans: DataFrame) -> DataFrame:
    """Convert spans within deduplicated segments to document offsets."""
    joined = segments.select("stretch", "doc_id", *ROW_KEY, "position").join(
        spans, "stretch"
    )
    return joined.withColumns(
        {bound: col("position") + col(bound) for bound in ("start", "end")}
    )


def _find_repeated_anchors(texts: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return ``marks`` per text: the window ranges with a repeated anchor, and their shards."""

    def compute_anchor_batches(batches):
        sections = (
            part
            for row in iter_rows(batches)
            for part in _split_into_sections(*row, search)
        )
        for chunk in iter_chunks(
            sections, 1 << 16, size=lambda section: len(section[-1])
        ):
            yield _compute_anchors(*zip(*chunk), search.min_length)

    anchors = texts.drop("doc_id").mapInArrow(compute_anchor_batches, _ANCHORS_SCHEMA)
    section = floor(col("start") / search.section_windows)
    is_hot = F.sum("rest") > search.shard_bytes
    default_shard = F.min(shiftleft("row_id", 16).bitwiseXOR(section))
    anchor_shards = anchors.groupBy("anchor").agg(
        ((count("*") > 1) | F.max("recurs")).alias("repeats"),
        when(is_hot, col("anchor")).otherwise(default_shard).alias("shard"),
        is_hot.alias("hot"),
        (F.sum(col("end") - col("start")) > search.shard_bytes).alias("crowded"),
    )
    return (
        anchors.join(
            prepare_large_join_side(anchor_shards.filter("repeats").drop("repeats")),
            "anchor",
        )
        .groupBy(ROW_KEY)
        .agg(
            collect_set(struct("start", "end", "shard", "hot", "crowded")).alias(
                "marks"
            )
        )
    )


def _split_into_sections(
    row_id: int, row_tag: int, text: bytes, search: RepeatSearch
) -> Iterator[tuple]:
    size = search.section_windows + search.min_length - 1
    for start in range(0, len(text) - search.min_length + 1, search.section_windows):
        yield row_id, row_tag, start, text[start : start + size]


def _compute_anchors(
    ids: tuple, tags: tuple, doc_offsets: tuple, texts: tuple, width: int
) -> pa.RecordBatch:
    """Return one row per run of consecutive windows that share an anchor.

    ``recurs`` is true if the anchor occurs more than once within the run.
    """
    ngram_size = 1 << max(width.bit_length() - 2, 0)
    hashes = window_hashes(b"".join(texts) + bytes(width), ngram_size)
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while step := min(span, width - ngram_size + 1 - span):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step

    offsets = sizes_to_offsets([len(text) for text in texts])
    limits = offsets[1:] - width + 1
    is_run_start = np.append(True, minimizers[1:] != minimizers[:-1])
    is_run_start[offsets] = True
    starts = np.flatnonzero(is_run_start[:-1])
    text_idx = np.searchsorted(offsets, starts, side="right") - 1
    starts, text_idx = (x[starts < limits[text_idx]] for x in (starts, text_idx))
    anchors = hashes[minimizers[starts] & _POSITION_MASK].view(np.int64)

    is_new = np.append(
        True, (anchors[1:] != anchors[:-1]) | (text_idx[1:] != text_idx[:-1])
    )
    recurs = ~np.append(is_new[1:], True)[is_new]
    starts, text_idx, anchors = starts[is_new], text_idx[is_new], anchors[is_new]
    ends = np.minimum(np.append(starts[1:], offsets[-1]), limits[text_idx])
    shift = (np.array(doc_offsets) - offsets[:-1])[text_idx]
    return pa.record_batch(
        {
            "row_id": np.array(ids, np.int64)[text_idx],
            "row_tag": np.array(tags, np.int32)[text_idx],
            "anchor": anchors,
            "start": (starts + shift).astype(np.int32),
            "end": (ends + shift).astype(np.int32),
            "rest": (offsets[text_idx + 1] - starts).astype(np.int32),
            "recurs": recurs,
        }
    )


def _split_into_segments(
    text: bytes, marks: list[dict], search: RepeatSearch
) -> Iterator[tuple]:
    """Group adjacent window ranges (``marks``) into runs and yield one segment per run and shard.

    A segment starts one byte before the shard's first suffix and extends to the end of the run, so
    the shard has both the actual preceding byte and the full repeat.
    """
    runs = []
    for mark in sorted(marks, key=lambda mark: mark["start"]):
        extends_run = (
            runs and runs[-1][-1]["end"] == mark["start"] and not runs[-1][-1]["hot"]
        )
        if (
            not extends_run
            or mark["hot"]
            or mark["start"] % search.section_windows == 0
        ):
            runs.append([])
        runs[-1].append(mark)

    for run in runs:
        by_shard = defaultdict(list)
        for mark in run:
            by_shard[mark["shard"]].append((mark["start"], mark["end"]))
        for shard, ranges in by_shard.items():
            position = max(ranges[0][0] - 1, run[0]["start"])
            content = text[position : run[-1]["end"] + search.min_length - 1]
            owned_bounds = [
                [bound - position for bound in bounds]
                for bounds in zip(*merge_spans(ranges))
            ]
            segment_id = xxhash.xxh3_128_digest(content, seed=shard % 2**64)
            yield position, segment_id, shard, run[0]["crowded"], *owned_bounds, content


def _find_repeated_windows(segments: DataFrame, width: int) -> DataFrame:
    """Return the duplicate windows of ``crowded`` anchors, using each window's digest as the key."""
    starts = explode(sequence(lit(0), F.length("text") - width))
    distinct_segments = segments.filter("crowded").groupBy("stretch", "text").count()
    windows = distinct_segments.withColumn("start", starts).withColumns(
        {
            "end": col("start") + width,
            "repeat_id": F.md5(substring("text", col("start") + 1, lit(width))),
        }
    )
    repeated = (
        windows.groupBy("repeat_id").agg(F.sum("count").alias("n")).filter(col("n") > 1)
    )
    return windows.drop("text", "count").join(
        prepare_large_join_side(repeated), "repeat_id", "semi"
    )
