"""Tests that the trigram index has no false negatives. All credentials are fake."""

import re

import pytest
from hypothesis import settings
from paysift.llm.trigrams import (
    find_candidate_blocks,
    regex_to_query,
    build_trigram_index,
)
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_random_text

HEX = "0123456789abcdef" * 2
TEXTS = [
    f'é🙂 TOKEN = "{HEX}" and AKIA{"X" * 16}',
    "token:token:abcdefgh, secret=short, ſecret=abcdefgh, AKIASHORT",
    "Api_Key':  'abc/def+ghi' apikey=123456 passwd=hunter22",
    f"ghp_{'a' * 36} xoxb-{'0' * 12} sk_live_{'z' * 16} AIzaSy{'q' * 33}",
    f"-----BEGIN RSA PRIVATE KEY-----\n{'QUJD' * 10}\n-----END RSA PRIVATE KEY-----",
    f"Authorization: Bearer eyJ{'x' * 8}.eyJ{'y' * 8}.{'z' * 8} at ftp://me:sesame@host",
    *EDGE_CASE_TEXTS,
    *(make_random_text(50, n) for n in range(100)),
    make_random_text(30_000, 0) + " password=at-the-very-end",
]


def matches_query(query, text):
    if isinstance(query, int):
        return query.to_bytes(3) in text.encode().lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


def test_postings_are_intersected_per_document(spark):
    index = build_trigram_index(
        documents(spark, ["abc", "bcd", "ABC bcd", "ab", "cd", "abcd"])
    )
    assert find_candidate_blocks(index, [regex_to_query("abcd")]).collect() == [
        (0, [0b100100])
    ]
