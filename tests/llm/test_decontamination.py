"""Tests for decontamination against exhaustive search, using injected synthetic benchmark items."""

import random
from functools import cache

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from paysift.llm.decontamination import LeakRule, find_leaks, longest_common_subsequence
from paysift.llm.latent_space import Passages, fit_latent_space
from paysift.llm.words import plain
from tests.llm.texts import (
    documents,
    replace_random_words,
    collect_column_by_doc_id,
    make_random_text,
    words,
)
from tests.support import make_df


def items(spark, texts):
    return make_df(spark, enumerate(texts), "item_id long, text string")


def collect_leaked_pairs(result_df):
    leaks_by_doc = enumerate(collect_column_by_doc_id(result_df, "leaks"))
    return {
        (doc_id, leak["item_id"])
        for doc_id, doc_leaks in leaks_by_doc
        for leak in doc_leaks
    }


def test_detects_verbatim_and_reworded_items_without_false_positives(spark):
    rng = random.Random(0)
    questions = [make_random_text(rng.randint(15, 90), -n) for n in range(1, 301)]
    injected_items = [
        (
            question.upper()
            if n % 2
            else replace_random_words(question, len(question.split()) // 5, n)
        )
        for n, question in enumerate(questions[:150])
    ]
    texts = [
        f"{make_random_text(n, 1000 + n)} {item} {make_random_text(80, 2000 + n)}"
        for n, item in enumerate(injected_items)
    ]
    texts += [make_random_text(300, 3000 + n) for n in range(150)]
    docs_df = documents(spark, texts)
    benchmark_df = items(spark, questions)

    detected_pairs = collect_leaked_pairs(
        find_leaks(docs_df, benchmark_df, block_bytes=60_000)
    )
    assert detected_pairs <= {(n, n) for n in range(150)}
    assert detected_pairs >= {(n, n) for n in range(1, 150, 2)}
    exhaustive_pairs = collect_leaked_pairs(
        find_leaks(docs_df.limit(150), benchmark_df, LeakRule(min_cosine=1e-9))
    )
    assert len(exhaustive_pairs) >= 145 and len(
        detected_pairs & exhaustive_pairs
    ) >= 0.95 * len(exhaustive_pairs)


def test_weak_question_match_requires_answer_match(spark):
    question = " ".join(words(30, 0))
    reworded = replace_random_words(question, 9, 0)
    texts = [
        f"{reworded} It is Forty-Two.",
        f"{reworded} Nobody knows.",
        question,
        "forty two",
    ]
    benchmark_df = items(spark, [question]).selectExpr("*", "'forty two' AS answer")
    result_df = find_leaks(documents(spark, texts), benchmark_df)
    assert collect_column_by_doc_id(result_df, "contaminated") == [
        True,
        False,
        True,
        False,
    ]


def test_detects_item_at_end_of_long_text_and_handles_empty_benchmark(spark):
    docs_df = documents(
        spark, [f"{make_random_text(40_000, 1)} {make_random_text(20, 2)}"]
    )
    assert collect_leaked_pairs(
        find_leaks(docs_df, items(spark, [make_random_text(20, 2), "ta ri"]))
    ) == {(0, 0)}
    assert collect_leaked_pairs(find_leaks(docs_df, items(spark, []))) == set()


def test_randomised_basis_approximates_exact_svd(spark):
    texts = [" ".join(words(32, n)) for n in range(200)]
    docs_df = documents(spark, texts)
    space = fit_latent_space(docs_df, docs_df, rank=20)
    tfidf = np.zeros((len(texts), len(space.basis)))
    for row, terms in zip(
        tfidf, Passages([*map(plain, texts)]).terms.reshape(len(texts), -1)
    ):
        np.add.at(row, terms % len(space.basis), space.idf[terms])
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    optimal_energy = np.sum(np.linalg.eigvalsh(tfidf @ tfidf.T)[-20:])
    directions = space.basis / np.linalg.norm(space.basis, axis=0)
    assert np.allclose(directions.T @ directions, np.eye(20), atol=1e-3)
    assert np.sum((tfidf @ directions) ** 2) > 0.9 * optimal_energy


def test_basis_is_fitted_on_all_documents_in_large_corpus(spark):
    rare_texts = [f"rare{n}" for n in range(20)]
    docs_df = documents(spark, ["a " * 160_000] * 20 + rare_texts)
    space = fit_latent_space(docs_df, items(spark, []), rank=21)
    feature_indices = Passages([*map(plain, rare_texts)]).terms[::2, 0] % len(
        space.basis
    )
    assert np.allclose(
        np.linalg.norm(space.basis[feature_indices], axis=1), 1, atol=0.01
    )


def test_basis_matches_exact_svd_for_overlapping_passages(spark, monkeypatch):
    monkeypatch.setattr("paysift.llm.latent_space._PASSAGES_AT_A_TIME", 8)
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("abcdefgh", k=n)) for n in (1, 0, 17, 33, 400, 5, 129)
    ]
    space = fit_latent_space(documents(spark, texts), items(spark, []), rank=4)
    passages = Passages([*map(plain, texts)])
    tfidf = np.zeros((len(passages.rows), len(space.basis)))
    for vector, row in zip(tfidf, passages.rows):
        terms = passages.terms[row : row + 2].ravel()
        np.add.at(vector, terms % len(space.basis), space.idf[terms])
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    exact_basis = np.linalg.svd(tfidf, full_matrices=False).Vh[:4]
    assert np.allclose(abs(exact_basis @ space.basis), np.eye(4), atol=1e-3)


@given(st.text("abc", max_size=12), st.text("abcd", max_size=12))
def test_lcs_length_matches_recursive_reference(left, right):
    @cache
    def lcs_length(a, b):
        if not a or not b:
            return 0
        return (
            1 + lcs_length(a[1:], b[1:])
            if a[0] == b[0]
            else max(lcs_length(a[1:], b), lcs_length(a, b[1:]))
        )

    assert longest_common_subsequence(left, right) == lcs_length(left, right)
