"""A trigram inverted index, and translation of regular expressions into Boolean trigram queries.

Trigrams are three UTF-8 bytes with A-Z lowercased, so one index serves both case-sensitive and
case-insensitive patterns. A posting list is stored as bitmaps over blocks of 64 consecutive ids:
lists are intersected by bitwise AND, block by block, and frequent trigrams do not cause skew.
"""

import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    exists,
    lit,
    map_from_entries,
    shiftright,
    struct,
)

from paysift.llm.batches import iter_chunks, iter_rows
from paysift.llm.corpus import row_key, text_or_empty
from paysift.llm.words import distinct, sizes_to_offsets, run_starts

_MAX_EXACT_STRINGS = 16


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean AND or OR over terms, each an integer-encoded trigram or a nested query."""

    needs_all: bool
    terms: frozenset

    def trigrams(self) -> set[int]:
        return set().union(
            *({t} if isinstance(t, int) else t.trigrams() for t in self.terms)
        )

    def bitmap(self, postings: Column) -> Column:
        """Return the bitmap of a block's matching documents, given its trigram-to-bitmap map."""
        bitmaps = [
            coalesce(postings[t], lit(0)) if isinstance(t, int) else t.bitmap(postings)
            for t in self.terms
        ]
        return reduce(
            lambda a, b: a.bitwiseAND(b) if self.needs_all else a.bitwiseOR(b), bitmaps
        )


def regex_to_query(pattern: str) -> TrigramQuery | None:
    """Build a query satisfied by every text that matches ``pattern`` under ``re.ASCII``.

    Return None if the pattern requires no trigrams.
    """
    return _to_query(_analyze_sequence(_parser.parse(pattern, re.ASCII)))


def bitmap_position() -> tuple[Column, Column]:
    """Return a document's block id and bit index. Rows with the same id share a bit."""
    row_id = row_key()[0]
    return shiftright(row_id, 6), row_id.bitwiseAND(63).cast("int")


def build_trigram_index(
    docs: DataFrame, allowlist: Collection[int] | None = None
) -> DataFrame:
    """Build postings (``trigram``, ``block``, ``bitmap``), optionally limited to ``allowlist``.

    A trigram may have several rows for one block; combine their bitmaps with bitwise OR.
    """

    def index_batches(batches):
        trigram_mask = np.full(1 << 24, allowlist is None)
        trigram_mask[list(allowlist or ())] = True
        for rows in iter_chunks(iter_rows(batches), size=lambda row: len(row[2])):
            yield _build_postings(*zip(*rows), trigram_mask)

    texts = docs.select(*bitmap_position(), text_or_empty().cast("binary")).toDF(
        "block", "bit", "text"
    )
    return texts.mapInArrow(index_batches, "trigram int, block long, bitmap long")


def find_candidate_blocks(
    index: DataFrame, queries: Sequence[TrigramQuery]
) -> DataFrame:
    """Return each ``block`` that has candidates, with one bitmap per query in ``bitmaps``."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    return (
        index.filter(col("trigram").isin(query_trigrams))
        .groupBy("block", "trigram")
        .agg(bit_or("bitmap").alias("bitmap"))
        .groupBy("block")
        .agg(
            map_from_entries(collect_list(struct("trigram", "bitmap"))).alias(
                "postings"
            )
        )
        .select(
            "block",
            array(*(q.bitmap(col("postings")) for q in queries)).alias("bitmaps"),
        )
        .filter(exists("bitmaps", lambda bitmap: bitmap != 0))
    )


def _build_postings(
    blocks: tuple, bits: tuple, texts: tuple, trigram_mask: np.ndarray
) -> pa.RecordBatch:
    data = np.frombuffer(b"".join(texts).lower() + bytes(2), np.uint8).astype(np.int32)
    trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    positions = np.flatnonzero(trigram_mask[trigrams])
    ends = sizes_to_offsets([len(text) for text in texts])[1:]
    text_idx = np.searchsorted(ends, positions, side="right")
    in_bounds = positions + 3 <= ends[text_idx]
    text_idx = text_idx[in_bounds]
    trigrams = trigrams[positions[in_bounds]]

    block_ids, block_idx = np.unique(blocks, return_inverse=True)
    hits = distinct(
        (block_idx[text_idx] << 24 | trigrams) << 6 | np.array(bits)[text_idx]
    )
    starts = run_starts(hits >> 6)
    return pa.record_batch(
        {
            "trigram": (hits[starts] >> 6 & 0xFFFFFF).astype(np.int32),
            "block": block_ids[hits[starts] >> 30],
            "bitmap": np.bitwise_or.reduceat(1 << (hits & 63), starts),
        }
    )


# Analysis result for a subpattern: the exact strings it matches, a query, or None if unconstrained.
RegexInfo = set[bytes] | TrigramQuery | None


def _analyze_sequence(nodes: Iterable) -> RegexInfo:
    conjuncts, exact_strings = [], {b""}
    for info in (
        _analyze_node(str(operator), argument) for operator, argument in nodes
    ):
        if not isinstance(info, set):
            conjuncts += [exact_strings, info]
            exact_strings = {b""}
        elif len(exact_strings) * len(info) > _MAX_EXACT_STRINGS:
            conjuncts.append(exact_strings)
            exact_strings = info
        else:
            exact_strings = {left + right for left in exact_strings for right in info}
    return (
        _all_of(map(_to_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyze_node(operator: str, argument) -> RegexInfo:
    match operator:
        case "LITERAL":
            return {chr(argument).encode(errors="replace").lower()}
        case "RANGE" if argument[1] - argument[0] < _MAX_EXACT_STRINGS:
            return _analyze_alternation(
                [
                    _analyze_node("LITERAL", c)
                    for c in range(argument[0], argument[1] + 1)
                ]
            )
        case "IN":
            return _analyze_alternation(
                [_analyze_node(str(kind), value) for kind, value in argument]
            )
        case "BRANCH":
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case "SUBPATTERN" if not argument[1] & re.UNICODE:
            return _analyze_sequence(argument[3])
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return {b""}
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_count, max_count, body = argument
            if (min_count, max_count) == (0, 1):
                return _analyze_alternation([{b""}, _analyze_sequence(body)])
            required = _analyze_sequence(list(body) * min(min_count, 3))
            return required if min_count == max_count <= 3 else _to_query(required)
    return None


def _analyze_alternation(alternatives: list[RegexInfo]) -> RegexInfo:
    if all(isinstance(alternative, set) for alternative in alternatives):
        return set().union(*alternatives)
    return _any_of(map(_to_query, alternatives))


def _to_query(known: RegexInfo) -> TrigramQuery | None:
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(int.from_bytes(literal[i : i + 3]) for i in range(len(literal) - 2))
        for literal in known
    )


def _all_of(terms: Iterable) -> TrigramQuery | None:
    required = frozenset(terms) - {None}
    return TrigramQuery(True, required) if required else None


def _any_of(terms: Iterable) -> TrigramQuery | None:
    alternatives = frozenset(terms)
    return None if None in alternatives else TrigramQuery(False, alternatives)
