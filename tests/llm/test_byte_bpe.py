"""Tests that byte-level BPE encoding matches tiktoken and round-trips through decoding."""

import os
import random
import re
import unicodedata

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from paysift.llm.byte_bpe import decode, encode
from paysift.llm.queries import load_default_ranks
from paysift.llm.word_split import SPLIT_PATTERN, iter_text_blocks, split_words
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_random_text
from tests.support import get_physical_plan

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_random_string(alphabet, size, seed):
    return "".join(random.Random(seed).choices(alphabet, k=size))


def assert_matches_tiktoken(spark, texts, ranks, **options):
    reference = tiktoken.Encoding(
        "same ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded_df = encode(documents(spark, texts), ranks, **options)
    rows = sorted(decode(encoded_df, ranks).collect())
    assert [row.ids for row in rows] == [
        reference.encode_ordinary(text or "") for text in texts
    ]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs the public vocabulary"
)
@pytest.mark.parametrize("shared_words", [0, 200])
def test_matches_tiktoken_with_public_vocabulary(spark, configure, shared_words):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    texts = [
        *EDGE_CASE_TEXTS,
        "It's  they'RE we'll\n\n  indented\t\n <|endoftext|> 1234567 3.14 ... trailing   ",
        " " * 700 + "=" * 700,
        make_random_text(2000, 0),
        make_random_string("abcdefghijklmnop", 20_000, 0),
        *(
            make_random_string("aeinst AB1.'\n é漢ß🙂 　́", 200, seed)
            for seed in range(40)
        ),
    ]
    assert_matches_tiktoken(
        spark, texts, load_default_ranks(), shared_words=shared_words
    )


def test_breaks_ties_leftmost_and_supports_ranks_out_of_merge_order(spark):
    tokens = [b"aab", b"aaaa", b"aa", b"ba", b"ab", b"bbb", b"abab"]
    ranks = SINGLE_BYTE_RANKS | {token: 256 + i for i, token in enumerate(tokens)}
    texts = [
        "bbb",
        *(
            make_random_string("aab", size, size)
            for size in (*range(1, 40), 255, 256, 257, 900)
        ),
    ]
    assert_matches_tiktoken(spark, texts, ranks)


def test_plan_avoids_text_shuffle_and_per_row_vocabulary(spark):
    plan = get_physical_plan(
        decode(
            encode(documents(spark, ["a a b"]), SINGLE_BYTE_RANKS), SINGLE_BYTE_RANKS
        )
    )
    assert "Subquery" in plan and not re.search(r"Subquery \S+ \S+ AS ", plan)
    assert not re.search("Join|hashpartitioning", plan)


def test_replaces_unknown_ids_and_rejects_incomplete_vocabulary(spark):
    ids_df = spark.range(1).select(lit([65, 999, -1]).alias("ids"))
    assert decode(ids_df, SINGLE_BYTE_RANKS).first().decoded.decode() == "A��"
    with pytest.raises(ValueError, match="256 bytes"):
        encode(documents(spark, []), {b"a": 0})


def assert_split_matches_regex(texts):
    words, offsets = split_words(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    actual = pa.ListArray.from_arrays(offsets, words.cast(pa.string())).to_pylist()
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.text("'strevmldS1² \n\x00\x1c\x85\xa0\u3000.é漢🙂\u0301", max_size=16))
)
def test_split_matches_regex_and_respects_text_boundaries(texts):
    assert_split_matches_regex([*texts, "we'", "ll 'll''s's", "I'l", "l ", "a"])


def test_split_matches_regex_for_assigned_unicode_characters():
    assigned_chars = (
        c
        for c in map(chr, range(0x32400))
        if unicodedata.category(c) not in ("Cn", "Cs")
    )
    assert_split_matches_regex(["".join(f"a{c}1{c}.{c}" for c in assigned_chars)])


def test_text_blocks_split_on_row_boundaries_in_order():
    batch = pa.record_batch(
        {"text": [b"", b"a" * (20 << 20), b"b", b"", b"c" * (9 << 20), b""]}
    )
    assert [len(block) for block in iter_text_blocks(batch)] == [2, 3, 1]


def test_replaces_invalid_utf8_bytes(spark):
    # Synthetic text containing an invalid UTF-8 byte.
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert (
        bytes(encode(docs_df, SINGLE_BYTE_RANKS).first().ids).decode()
        == "a\N{REPLACEMENT CHARACTER}b"
    )
