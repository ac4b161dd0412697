"""Tests that decontamination optimisations save work and preserve results on synthetic text."""

import numpy as np
import pytest

from paysift.llm import latent_space
from paysift.llm.decontamination import BenchmarkBlock, LeakRule
from paysift.llm.latent_space import PASSAGE_WORDS, Passages, fit_latent_space
from paysift.llm.words import plain
from tests.llm.texts import documents, replace_random_words, make_random_text

QUESTIONS = [make_random_text(8 + 2 * n, -n) for n in range(1, 41)]
TEXTS = [
    f"{make_random_text(3 * n, n)} {replace_random_words(question, len(question.split()) // 4, n)} {make_random_text(200, 100 + n)}"
    for n, question in enumerate(QUESTIONS)
]


@pytest.fixture(scope="module")
def space(spark):
    return fit_latent_space(documents(spark, TEXTS), documents(spark, QUESTIONS))


def make_item_block(space, rule):
    return BenchmarkBlock(
        [(n, text, None) for n, text in enumerate(QUESTIONS)], space, rule
    )


def test_only_power_iterations_shuffle_basis_sized_matrices(spark, monkeypatch):
    shapes = []
    sum_partitions = latent_space._sum_partitions

    def sum_partitions_spy(df, partition_fn, out):
        shapes.append(out.shape)
        sum_partitions(df, partition_fn, out)

    monkeypatch.setattr(latent_space, "_sum_partitions", sum_partitions_spy)
    docs_df = documents(spark, TEXTS)
    space = fit_latent_space(docs_df, docs_df, rank=4, power_steps=2)
    assert [shape[0] for shape in shapes].count(len(space.basis)) == 2


@pytest.mark.parametrize("min_cosine", [0.1, 0.35, 0.9])
def test_candidates_match_brute_force_cosine_search(space, min_cosine):
    block = make_item_block(space, LeakRule(min_cosine))
    passages = Passages([*map(plain, TEXTS)])
    item_embeddings = space.embed(block.passages)
    thresholds = (
        min_cosine
        * (block.passages.sizes / PASSAGE_WORDS) ** 0.25
        * np.sum(item_embeddings**2, axis=1)
    )
    doc_passage_idx, item_passage_idx = np.nonzero(
        space.embed(passages) @ item_embeddings.T >= thresholds
    )
    starts = passages.starts[doc_passage_idx] - block.passages.starts[item_passage_idx]
    expected = set(
        zip(
            passages.owners[doc_passage_idx],
            block.passages.owners[item_passage_idx],
            starts,
        )
    )
    assert expected and set(block._candidates(passages)) == expected


def test_prunes_candidates_before_word_level_comparison(space, monkeypatch):
    block = make_item_block(space, LeakRule(min_cosine=0.05))
    texts = [*map(plain, TEXTS)]
    passages = Passages(texts)
    expected = [{} for _ in texts]
    candidates = set(block._candidates(passages))
    confirm = block._confirm
    calls = []
    for doc_idx, item_idx, start in candidates:
        item_words = block.passages.words_of(item_idx).tolist()
        item_id = block.ids[item_idx]
        padding = PASSAGE_WORDS + len(item_words) // 4
        window = passages.words_of(doc_idx)[
            max(start - padding, 0) : start + len(item_words) + padding
        ]
        if match_ratios := confirm(
            item_words, block.answers[item_idx], window.tolist()
        ):
            expected[doc_idx][item_id] = max(
                match_ratios, expected[doc_idx].get(item_id, match_ratios)
            )

    monkeypatch.setattr(
        block, "_confirm", lambda *args: calls.append(args) or confirm(*args)
    )
    actual = [{leak[0]: leak[1:] for leak in leaks} for leaks in block.leaks_in(texts)]
    assert any(actual) and actual == expected
    assert len(calls) < len(candidates) / 2
