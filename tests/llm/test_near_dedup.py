"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from paysift.llm import near_dedup
from paysift.llm.components import connected_components
from paysift.llm.minhash import MinHash, prune_candidate_pairs
from paysift.llm.near_dedup import near_duplicates
from paysift.session import BROADCAST_BYTES
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_random_text,
)
from tests.support import make_df


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def reference_connected_components(n_nodes, edges):
    component_ids = np.arange(n_nodes)
    for a, b in edges:
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids[component_ids == high] = low
    return component_ids.tolist()


def make_numbered_words(start, end):
    return " ".join(f"w{n}" for n in range(start, end))


def make_mixed_corpus():
    base_text = make_random_text(150, 0)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("One", "one two", "ONE\ttwo", "two one", "É", "é"),
        # Threshold cases: with 4-word shingles, these pairs have Jaccard similarity 0.80 and 0.79.
        *(
            make_numbered_words(0, 103),
            make_numbered_words(0, 83),
            make_numbered_words(200, 303),
            make_numbered_words(200, 282),
        ),
        *(make_numbered_words(1000 + 8 * n, 1100 + 8 * n) for n in range(30)),
        *(replace_random_words(base_text, 2 + n % 3, n) for n in range(150)),
        *(f"{base_text} {make_random_text(40, n)}" for n in range(1, 40)),
        *[make_random_text(30, -1)] * 50,
    ]
    return random.Random(0).sample(texts, len(texts))


@pytest.mark.parametrize(
    "size, tile_rows, broadcast_bytes", [(4, 16, 0), (5, 256, 10**6)]
)
def test_clusters_match_all_pairs_reference(
    spark, configure, size, tile_rows, broadcast_bytes
):
    configure(BROADCAST_BYTES, broadcast_bytes)
    texts = make_mixed_corpus()
    shingle_sets = [shingles(text, size) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    component_ids = reference_connected_components(len(texts), edges)
    result_df = near_duplicates(
        documents(spark, texts), MinHash(shingle_words=size), tile_rows
    )
    assert sorted(result_df.collect()) == [
        (i, len(shingle_sets[i]), c, i == c) for i, c in enumerate(component_ids)
    ]


def test_near_copies_and_shared_boilerplate_skip_tiled_comparison(spark):
    near_copies = [
        replace_random_words(make_random_text(300, 0), 1, n) for n in range(500)
    ]
    boilerplate = [
        f"{make_random_text(100, -1)} {make_random_text(60, n)}" for n in range(2, 502)
    ]
    with patch.object(near_dedup, "_tiles", wraps=near_dedup._tiles) as tiles_spy:
        result_df = near_duplicates(documents(spark, near_copies + boilerplate))
    assert (
        result_df.filter("kept").count() == 501
        and tiles_spy.call_args.args[0].isEmpty()
    )


def test_bayesian_pruning_drops_dissimilar_pairs_early_and_keeps_pairs_at_threshold():
    minhash = MinHash()
    rng = np.random.default_rng(0)
    n = 20_000

    def count_retained_pairs(similarity, checkpoints):
        signatures = np.vstack(
            [rng.random((n, minhash.length)) > similarity, [0] * minhash.length]
        )
        return len(
            prune_candidate_pairs(signatures, np.arange(n), np.full(n, n), checkpoints)
        )

    assert count_retained_pairs(0.8, minhash.looks()) == n
    assert count_retained_pairs(0.5, minhash.looks()) < 0.01 * n
    assert count_retained_pairs(0.15, minhash.looks()[:1]) < 0.01 * n
    assert (
        0.9 * n < count_retained_pairs(0.8, MinHash(miss_probability=0.1).looks()) < n
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(200)] + [(n, 600) for n in range(300, 601)]
    edges += [(rng.randrange(700, 1000), rng.randrange(700, 1000)) for _ in range(200)]
    component_by_node = dict(
        connected_components(make_df(spark, edges, "a long, b long")).collect()
    )
    assert [
        component_by_node.get(n, n) for n in range(1000)
    ] == reference_connected_components(1000, edges)
