"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

A word is encoded by a fold that merges its bytes in rank order. The corpus's distinct words are
counted, and the most frequent are encoded once and broadcast as a cache. Rare words are encoded
inline, which is cheaper than shuffling every word to deduplicate it and join the result back.
"""

import base64
import heapq
import json
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    explode,
    flatten,
    from_json,
    get,
    length,
    lit,
    make_valid_utf8,
    sequence,
    shiftleft,
    shiftright,
    split,
    transform,
    when,
)

from paysift.llm.batches import struct_array
from paysift.llm.corpus import let, text_or_empty
from paysift.llm.word_split import iter_text_blocks, split_words
from paysift.sources.scratch import checkpoint

_LEFT_SHIFT = 7
_MAX_CACHED_WORD_BYTES = 32
_MAX_FOLDED_BYTES = 256

_ID_BITS, _RANK_SHIFT = 24, 32
_ID_MASK = 0x00FFFFFF
_POSITION_MASK = 0xFF000000
_NO_MERGE = 1 << 62

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_PARTS_SCHEMA = "doc_id long, parts array<struct<ids: array<int>, word: binary>>"

Ranks = Mapping[bytes, int]


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file. Each line has a base64-encoded token and its rank, which is also its id."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(docs: DataFrame, ranks: Ranks, shared_words: int = 1 << 18) -> DataFrame:
    """Tokenize each input row, returning only its ``doc_id`` and token ``ids``.

    Null and empty texts have no ids, special tokens are treated as plain text, and invalid UTF-8
    is replaced with U+FFFD. Rows with a null or duplicate ``doc_id`` are encoded normally.
    ``shared_words`` caps the broadcast cache and does not affect the result.

    Texts are split by ``word_split`` and never truncated. Empty input returns no rows.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a rank for each of the 256 bytes"
        )
    spark = docs.sparkSession
    text = make_valid_utf8(text_or_empty()).cast("binary")
    texts = docs.select(col("doc_id").cast("long"), text.alias("text"))
    rank_map, unreachable = _build_merge_table(ranks)
    rank_map = pa.array([rank_map], pa.list_(pa.map_(pa.int64(), pa.int64())))
    rank_map_col = _literal_subquery(spark, rank_map, "array<map<long,long>>")

    def encode_word_column(merges: Column) -> Column:
        return _encode_word(col("word"), merges, ranks, unreachable)

    def encode_parts_column(merges: Column) -> Column:
        return transform(
            "parts",
            lambda p: coalesce(
                p["ids"], _encode_word(p["word"], merges, ranks, unreachable)
            ),
        )

    word_counts = texts.select("text").mapInArrow(
        _count_words, "word binary, uses long"
    )
    top_words = _most_frequent_words(word_counts, shared_words).withColumn(
        "rank_map", rank_map_col
    )
    top_words = top_words.select(
        "word", let(col("rank_map"), encode_word_column).alias("ids")
    )
    cache = spark.sparkContext.broadcast(top_words.toArrow().combine_chunks())

    def lookup_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _encode_cached_words(block, cache.value, ranks)
            for batch in batches
            for block in iter_text_blocks(batch)
        )

    parts = texts.mapInArrow(lookup_words, _PARTS_SCHEMA).withColumn(
        "rank_map", rank_map_col
    )
    return parts.select(
        "doc_id", flatten(let(col("rank_map"), encode_parts_column)).alias("ids")
    )


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. Unknown ids give U+FFFD; null stays null."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    vocab = [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)]
    # array_join does not support binary, but casting to string and back preserves the bytes.
    vocab_col = _literal_subquery(
        encoded.sparkSession, pa.array([vocab]), "array<string>"
    )
    tokens = transform("ids", lambda token_id: get("decoded", token_id))
    decoded = array_join(tokens, "", "\N{REPLACEMENT CHARACTER}").cast("binary")
    # Optimizer barrier: projected with an expensive ``ids``, the vocabulary is copied to every row.
    barrier_df = encoded.withColumn("ids", explode(array("ids")))
    return barrier_df.withColumn("decoded", vocab_col).withColumn("decoded", decoded)


def _literal_subquery(spark: SparkSession, value: pa.Array, dtype: str) -> Column:
    """Wrap a large array literal in a scalar subquery over one local row.

    An inline literal would be rendered as a string on every plan update and exhaust the heap.
    Assign the result to a column and reference it once; the optimizer then inlines the subquery.
    """
    df = spark.createDataFrame(pa.table({"constant": value}))
    return df.select(col("constant").cast(dtype)).scalar()


def _encode_word(
    word: Column, rank_map: Column, ranks: Ranks, unreachable: dict
) -> Column:
    """Encode a word from its byte ids by repeatedly merging the leftmost pair of lowest rank.

    Each token is bit-packed into a *cell* holding, from high to low bits, its merge rank with the
    next token, its position and its id. The smallest cell is merged next, and only its two
    neighbours need a new rank.
    """
    bucket_mask = _bucket_count(ranks) - 1

    def pack_cell(token: Column, position: Column, next_token: Column) -> Column:
        bucket = (
            shiftleft(token, _LEFT_SHIFT).bitwiseXOR(next_token).bitwiseAND(bucket_mask)
        )
        rank = coalesce(shiftleft(rank_map[bucket][token], _RANK_SHIFT), lit(_NO_MERGE))
        return rank.bitwiseOR(position).bitwiseOR(token)

    def init_cells(ids: Column) -> Column:
        return transform(
            ids,
            lambda token, i: pack_cell(
                token, shiftleft(i.cast("long"), _ID_BITS), get(ids, i + 1)
            ),
        )

    def merge(cells: Column, best: Column) -> Column:
        def update_cell(cell: Column, i: Column) -> Column:
            merged = shiftright(best, _RANK_SHIFT)
            position = cell.bitwiseAND(_POSITION_MASK)
            return (
                when(cells[i] == best, pack_cell(merged, position, get(cells, i + 2)))
                .when(
                    cells[i + 1] == best,
                    pack_cell(cell.bitwiseAND(_ID_MASK), position, merged),
                )
                .otherwise(cell)
            )

        merged_cells = transform(array_remove(cells, best), update_cell)
        return when(best < _NO_MERGE, merged_cells).otherwise(cells)

    byte_ids = _literal([ranks[bytes([byte])] for byte in range(256)], "array<long>")
    initial_ids = transform(
        split(F.decode(word, "ISO-8859-1"), ""), lambda b: byte_ids[F.ascii(b)]
    )
    token_ids = aggregate(
        sequence(lit(2), length(word)),
        let(initial_ids, init_cells),
        lambda cells, _: let(array_min(cells), lambda best: merge(cells, best)),
        lambda cells: transform(
            cells, lambda cell: cell.bitwiseAND(_ID_MASK).cast("int")
        ),
    )
    if not unreachable:
        return token_ids
    return coalesce(
        _literal(unreachable, "map<string,array<int>>")[F.hex(word)], token_ids
    )


def _build_merge_table(
    ranks: Ranks,
) -> tuple[list[dict[int, int]], dict[str, list[int]]]:
    """Return the rank of each mergeable id pair, and the tokens that only match a whole word.

    A token's bytes merge in the same order in any context, so each token comes from one pair.
    Spark map lookups are linear scans, so the pairs are hashed into many small maps. Within a
    bucket, the left id uniquely identifies the pair.
    """
    buckets = [{} for _ in range(_bucket_count(ranks))]
    unreachable = {}
    for token, rank in ranks.items():
        match _merge_from_heap(token, ranks, fewest=2):
            case [left, right]:
                buckets[(left << _LEFT_SHIFT ^ right) % len(buckets)][left] = rank
            case [_, _, _, *_]:
                unreachable[token.hex().upper()] = [rank]
    return buckets, unreachable


def _bucket_count(ranks: Ranks) -> int:
    return 1 << max(ranks.values()).bit_length()


def _literal(value: list | dict, dtype: str) -> Column:
    """Build a collection literal from JSON, avoiding the per-element JVM calls of ``lit``."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), dtype)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_text_blocks(batch):
            words, _ = split_words(block["text"])
            yield pa.record_batch(words.value_counts().flatten(), ["word", "uses"])


def _most_frequent_words(words: DataFrame, limit: int) -> DataFrame:
    """Return the distinct short words above a frequency cutoff that keeps at most ``limit``."""
    counts = (
        words.filter(length("word") <= _MAX_CACHED_WORD_BYTES)
        .groupBy("word")
        .sum("uses")
    )
    counts = checkpoint(counts.toDF("word", "uses").filter(col("uses") > 1))
    histogram = sorted(counts.groupBy("uses").count().collect(), reverse=True)
    totals = accumulate(n_words for _, n_words in histogram)
    cutoff = next(
        (freq for (freq, _), total in zip(histogram, totals) if total > limit), 0
    )
    n_partitions = words.sparkSession.sparkContext.defaultParallelism
    return counts.filter(col("uses") > cutoff).select("word").repartition(n_partitions)


def _encode_cached_words(
    batch: pa.RecordBatch, cache: pa.Table, ranks: Ranks
) -> pa.RecordBatch:
    """Split texts into ``parts``: the ``ids`` of a run of cached words, or a ``word`` to encode."""
    words, doc_offsets = split_words(batch["text"])
    cache_indices = pc.index_in(words, value_set=cache["word"])
    cached_ids = cache["ids"].cast(_TOKEN_IDS_TYPE).combine_chunks().take(cache_indices)
    misses = np.flatnonzero(cache_indices.is_null().to_numpy(zero_copy_only=False))
    boundaries = np.unique(np.concatenate([doc_offsets, misses, misses + 1]))
    is_miss = cache_indices.take(boundaries[:-1]).is_null()
    ids = pa.ListArray.from_arrays(
        cached_ids.offsets.take(boundaries), cached_ids.values, mask=is_miss
    )
    uncached_words = pc.if_else(is_miss, words.take(boundaries[:-1]), None)
    parts = struct_array(
        ids=_encode_long_words(ids, uncached_words, ranks), word=uncached_words
    )
    offsets = np.searchsorted(boundaries, doc_offsets).astype(np.int32)
    return batch.select(["doc_id"]).append_column(
        "parts", pa.ListArray.from_arrays(offsets, parts)
    )


def _encode_long_words(
    ids: pa.ListArray, words: pa.Array, ranks: Ranks
) -> pa.ListArray:
    """Fill in the ids of long words in Python, as the Spark fold is quadratic in word length."""
    is_long = pc.binary_length(words).fill_null(0).to_numpy() > _MAX_FOLDED_BYTES
    if not is_long.any():
        return ids
    long_word_ids = [
        [ranks[word]] if word in ranks else _merge_from_heap(word, ranks)
        for word in words.filter(is_long).to_pylist()
    ]
    indices = np.where(is_long, len(ids) + np.cumsum(is_long) - 1, np.arange(len(ids)))
    return pa.concat_arrays([ids, pa.array(long_word_ids, _TOKEN_IDS_TYPE)]).take(
        indices
    )


def _merge_from_heap(word: bytes, ranks: Ranks, fewest: int = 1) -> list[int]:
    """Merge a word's bytes in rank order, stopping early once ``fewest`` tokens remain."""
    next_pos = {pos: pos + 1 for pos in range(len(word))}
    prev_pos = {pos + 1: pos for pos in range(len(word))}
    heap = []

    def push_candidate(pos: int) -> None:
        if (
            pos in prev_pos
            and pos in next_pos
            and (token := word[prev_pos[pos] : next_pos[pos]]) in ranks
        ):
            heapq.heappush(heap, (ranks[token], pos, prev_pos[pos], next_pos[pos]))

    for pos in range(len(word)):
        push_candidate(pos)
    while heap and len(next_pos) > fewest:
        _, pos, start, end = heapq.heappop(heap)
        if prev_pos.get(pos) == start and next_pos.get(pos) == end:
            next_pos[start], prev_pos[end] = next_pos.pop(pos), prev_pos.pop(pos)
            push_candidate(start)
            push_candidate(end)
    return [ranks[word[start:end]] for start, end in next_pos.items()]
