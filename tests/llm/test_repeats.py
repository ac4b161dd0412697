"""Tests for byte-level and sentence-level substring deduplication against brute force."""

import random
from collections import Counter, defaultdict
from hashlib import md5
from itertools import combinations, groupby

import pytest

from paysift.llm.sentence_dedup import (
    RunThresholds,
    remove_repeated_sentences,
    find_sentence_boundaries,
)
from paysift.llm.suffix_dedup import RepeatSearch, remove_repeats, find_repeat_groups
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    collect_column_by_doc_id,
    make_random_text,
)


def make_overlapping_texts(n_texts, seed):
    """Generate texts that mix random words with exact or edited excerpts of shared passages."""
    rng = random.Random(seed)
    passages = [make_random_text(150, -n) + " é漢" for n in range(1, 5)]

    def make_excerpt():
        passage = replace_random_words(
            rng.choice(passages), rng.randrange(3), rng.random()
        )
        start = rng.randrange(600)
        return passage[start : start + rng.randrange(150, 500)] + make_random_text(
            8, rng.random()
        )

    return [
        " ".join(make_excerpt() for _ in range(rng.randrange(4)))
        for _ in range(n_texts)
    ]


def reference_repeated_bytes(texts, window_size):
    window_counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    for text in texts:
        repeat_mask = [False] * len(text)
        for i in range(len(text) - window_size + 1):
            if window_counts[text[i : i + window_size]] > 1:
                repeat_mask[i : i + window_size] = [True] * window_size
        yield repeat_mask


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearch(),
        RepeatSearch(section_windows=150, shard_bytes=600),
        RepeatSearch(shard_bytes=100),
        RepeatSearch(min_length=13, section_windows=500, shard_bytes=3000),
    ],
)
def test_removes_exactly_the_bytes_in_repeated_windows(spark, search):
    unique = random.Random(0).randbytes(600).hex()
    texts = [
        *EDGE_CASE_TEXTS,
        *make_overlapping_texts(60, 0),
        *[make_random_text(100, 7)] * 3,
        *(
            f"<{unique[:200]}>",
            f"[{unique[:200]}]",
            f"<{unique[200:399]}>",
            f"[{unique[200:399]}]",
        ),
        *(unique[400:550], unique[550:700], unique[400:700], unique[700:950] * 2),
        *("y" * 200, "z" * 201, "abc" * 68),
    ]
    encoded_texts = [(text or "").encode() for text in texts]
    rows = sorted(remove_repeats(documents(spark, texts), search).collect())
    for row, text, repeat_mask in zip(
        rows,
        encoded_texts,
        reference_repeated_bytes(encoded_texts, search.min_length),
        strict=True,
    ):
        assert row.kept_bytes == bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        assert len(row.removed_spans) == sum(
            is_repeated for is_repeated, _ in groupby(repeat_mask)
        )


def test_repeat_groups_list_all_occurrences_of_maximal_repeats(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=70)) for _ in range(12)]
    texts += [texts[0], texts[1][10:] + texts[2][:40], "a" * 30]
    occurrences_by_substring = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for start, end in combinations(range(len(text) + 1), 2):
            context = text[start - 1 : start] or (doc_id,), text[end : end + 1] or (
                doc_id,
            )
            occurrences_by_substring[text[start:end]].append(
                (doc_id, start, end, *context)
            )
    expected = [
        (md5(substring.encode()).hexdigest(), *occurrence[:3])
        for substring, occurrences in occurrences_by_substring.items()
        if len(substring) >= 9
        and all(
            len({occurrence[side] for occurrence in occurrences}) > 1 for side in (3, 4)
        )
        for occurrence in occurrences
    ]
    groups_df = find_repeat_groups(documents(spark, texts), RepeatSearch(min_length=9))
    assert sorted(groups_df.collect()) == sorted(expected)


def test_removes_all_bytes_from_long_periodic_text_and_duplicate_rows(spark):
    docs_df = documents(
        spark,
        ["ab" * 40_000, make_random_text(60, 0), make_random_text(60, 0)],
        ids=[1, 2, 2],
    )
    assert collect_column_by_doc_id(remove_repeats(docs_df), "kept_bytes") == [b""] * 3


def reference_deduplicate_sentence_runs(texts, thresholds):
    seen = set()
    for text in texts:
        boundaries = find_sentence_boundaries(text)
        sentences = [text[start:end] for start, end in zip(boundaries, boundaries[1:])]
        sentence_words, removed_indices = [
            tuple(sentence.lower().split()) for sentence in sentences
        ], set()
        for start, end in combinations(range(len(boundaries)), 2):
            run = tuple(sentence_words[start:end])
            n_words = sum(map(len, sentence_words[start:end]))
            if n_words >= thresholds.long_words or (
                n_words >= thresholds.words and len(run) >= thresholds.sentences
            ):
                removed_indices.update(range(start, end) if run in seen else ())
                seen.add(run)
        yield text[: boundaries[0]] + "".join(
            s for i, s in enumerate(sentences) if i not in removed_indices
        )


@pytest.mark.parametrize(
    "length", [RunThresholds(), RunThresholds(2, words=1, long_words=10**9)]
)
def test_removes_sentences_in_previously_seen_runs(spark, length):
    passage = make_random_text(70, 9)
    texts = [
        *make_overlapping_texts(60, 1),
        passage,
        f" {passage.upper()}\nThe end",
        "Again and again. " * 40,
    ]
    actual = collect_column_by_doc_id(
        remove_repeated_sentences(documents(spark, texts), length), "text"
    )
    assert actual == list(reference_deduplicate_sentence_runs(texts, length))
    assert actual[-3:] == [passage, " The end", "Again and again. "]


def test_sentence_dedup_keeps_ties_on_doc_id_and_orders_nulls_last(spark):
    docs_df = documents(spark, [make_random_text(50, 0)] * 4, ids=[None, 7, 3, 3])
    assert (
        collect_column_by_doc_id(remove_repeated_sentences(docs_df), "text")
        == [make_random_text(50, 0)] * 2 + [""] * 2
    )


def test_finds_sentence_boundaries():
    text = 'Pi is 3.14. "Really?" Yes\n\n好。Bye'
    boundaries = find_sentence_boundaries(text)
    sentences = [text[start:end] for start, end in zip(boundaries, boundaries[1:])]
    assert sentences == ["Pi is 3.14. ", '"Really?" ', "Yes\n\n", "好。", "Bye"]
