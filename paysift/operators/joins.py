"""Join helpers with size-based broadcasting and salting for skewed keys."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    getbit,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from paysift.session import broadcast_bytes, hot_key_rows
from paysift.sources.scratch import checkpoint

_BYTES_PER_FIELD = 16
_SALTS_PER_TASK = 8
_BITMAP_WORDS = 1 << 20
_VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` fits the broadcast threshold, scanning it once to estimate its size."""
    variable_width_cols = [
        df[name].cast("string")
        for name, dtype in df.dtypes
        if dtype.startswith(_VARIABLE_WIDTH_TYPES)
    ]
    row_bytes = octet_length(
        concat_ws("", *variable_width_cols)
    ) + _BYTES_PER_FIELD * len(df.columns)
    (total_bytes,) = df.agg(F.sum(row_bytes)).first()
    return (total_bytes or 0) <= broadcast_bytes(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` is small enough, and a sort-merge join otherwise."""
    return df.hint("broadcast" if is_broadcastable(df) else "merge")


def join_skewed(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left_semi"] = "inner",
) -> DataFrame:
    """Join ``rows``, which may be heavily skewed, to ``facts``, which has few rows per key.

    ``facts`` is broadcast if small enough. Otherwise ``rows`` is counted by key to find the hot
    keys, which are few because each has so many rows. Their rows are salted, and the matching
    ``facts`` rows are replicated for every salt value.
    Both sides may be scanned three times, so pass tables or checkpointed DataFrames.
    """
    keys = list(keys)
    if is_broadcastable(facts):
        return rows.join(broadcast(facts), keys, how)

    hot_key_threshold = hot_key_rows(rows.sparkSession)
    required_salts = ceil(_SALTS_PER_TASK * count("*") / hot_key_threshold).alias(
        "_salts"
    )
    hot_keys = checkpoint(
        rows.groupBy(keys).agg(required_salts).filter(col("_salts") > _SALTS_PER_TASK)
    )
    if hot_keys.isEmpty():
        return rows.join(facts.hint("merge"), keys, how)
    hot_keys = broadcast_if_small(hot_keys)
    num_salts = coalesce("_salts", lit(1))
    row_salt = pmod(xxhash64(*rows.columns), num_salts)
    all_salts = sequence(lit(0), num_salts - 1)
    salted = rows.join(hot_keys, keys, "left").withColumn("_salt", row_salt)
    replicated = facts.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(all_salts)
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt", "_salts"
    )


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join ``rows`` to ``keys_df``, using every column of ``keys_df`` as a join key.

    If ``keys_df`` is too large to broadcast, ``rows`` is prefiltered with a fixed-size broadcast
    bitmap of the key hashes, so very few unmatched rows are shuffled.
    """
    keys = keys_df.columns
    if is_broadcastable(keys_df):
        return rows.join(broadcast(keys_df), keys, "left_semi")
    return join_skewed(prefilter_by_key_hash(rows, keys_df), keys_df, keys, "left_semi")


def prefilter_by_key_hash(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``rows`` with a broadcast bitmap of key hashes, without shuffling ``rows``.

    Like a Bloom filter, this keeps every ``semi_join`` match plus some false positives.
    """
    keys = keys_df.columns
    word_index = pmod(xxhash64(*keys), _BITMAP_WORDS)
    bit_index = pmod(F.hash(*keys), 64)
    bitmask = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_index))
    bitmap = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bitmask.alias("_bits"))
    )
    return rows.join(
        bitmap,
        [word_index == col("_word"), getbit("_bits", bit_index) == 1],
        "left_semi",
    )
