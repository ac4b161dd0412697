"""Utilities for merging overlapping spans and replacing spans in text."""

from collections.abc import Iterable
from typing import AnyStr

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, collect_set, size, struct, when

from paysift.llm.batches import values_of
from paysift.llm.corpus import make_arrow_udf

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them sorted. End offsets are exclusive."""
    merged = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def replace_spans(
    content: AnyStr, spans: Iterable[tuple[int, int]], replacement: AnyStr
) -> AnyStr:
    """Replace each span in ``content``. Spans must be sorted and disjoint (see ``merge_spans``)."""
    boundaries = [0, *(offset for span in spans for offset in span), len(content)]
    return replacement.join(
        content[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def merge_spans_by_key(spans_df: DataFrame, keys: list[str]) -> DataFrame:
    """Group by ``keys`` and merge the ``start``/``end`` rows into a ``removed_spans`` array."""

    def merge_batch(span_lists: pa.Array) -> pa.Array:
        arrow_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        return pa.array(
            [_merge_span_structs(spans) for spans in values_of(span_lists)], arrow_type
        )

    grouped_df = spans_df.groupBy(keys).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return grouped_df.select(
        *keys, make_arrow_udf(merge_batch, SPANS_TYPE)("spans").alias("removed_spans")
    )


def replace_spans_in_column(
    content: Column, spans: Column, replacement: AnyStr
) -> Column:
    """Replace each merged span in ``content``, cast to string or binary to match ``replacement``.

    Content is only sent to the Python worker for rows with at least one span.
    """
    data_type = "string" if isinstance(replacement, str) else "binary"

    def replace_batch(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(values_of(contents), values_of(span_lists))
        replaced = [
            (
                replace_spans(value, _merge_span_structs(spans), replacement)
                if spans
                else None
            )
            for value, spans in pairs
        ]
        return pa.array(replaced, data_type)

    content = content.cast(data_type)
    return coalesce(
        make_arrow_udf(replace_batch, data_type)(when(size(spans) > 0, content), spans),
        content,
    )


def _merge_span_structs(spans: list[dict]) -> list[tuple[int, int]]:
    return merge_spans((span["start"], span["end"]) for span in spans)
