"""Held-out accuracy tests for the toxicity and quality classifiers, using synthetic text."""

import random
import zlib

import numpy as np
import pytest

from paysift.llm import quality_grades, queries
from paysift.llm.corpus import sample_labelled_texts
from paysift.llm.quality_grades import SparseRows, fit_grades
from paysift.llm.toxicity import fit_toxicity
from tests.llm.texts import documents, collect_column_by_doc_id, make_random_text
from tests.support import make_df

INSULTS = ["blockhead", "nitwit", "dimwit", "tarinofu", "numbskull"]


def insert_insults(text, seed):
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(3):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


TEXTS = [
    (
        insert_insults(make_random_text(120, n), n)
        if n % 5 == 0
        else make_random_text(120, n)
    )
    for n in range(400)
]
IS_TOXIC = [int(n % 5 == 0) for n in range(400)]


def test_detects_toxicity_in_held_out_texts(spark):
    labels_df = make_df(spark, enumerate(IS_TOXIC[:300]), "doc_id long, toxic int")
    model = fit_toxicity(documents(spark, TEXTS), labels_df)
    held_out_texts = [
        *TEXTS[300:],
        TEXTS[300].upper(),
        f"{make_random_text(150, -1)} Nitwit, dimwit, blockhead!",
    ]
    scored_df = model.transform(documents(spark, held_out_texts))
    assert collect_column_by_doc_id(scored_df, "predicted") == [*IS_TOXIC[300:], 1, 1]
    assert all(
        0 <= score <= 1 for score in collect_column_by_doc_id(scored_df, "score")
    )


def test_held_out_labels_and_metadata_do_not_leak_into_scores(spark, tmp_path):
    def compute_scores(name, flip_held_out, lang):
        held_out_mask = [zlib.crc32(str(n).encode()) % 4 == 2 for n in range(400)]
        labels = enumerate(
            toxic ^ (flip_held_out and is_held_out)
            for toxic, is_held_out in zip(IS_TOXIC, held_out_mask)
        )
        data_dir = tmp_path / name
        documents(spark, TEXTS, lang=lang).write.parquet(
            f"{data_dir}/documents.parquet"
        )
        make_df(spark, labels, "doc_id long, toxic int").write.parquet(
            f"{data_dir}/labels.parquet"
        )
        result_df = queries.toxicity_scores(spark, str(data_dir))
        assert collect_column_by_doc_id(result_df, "held_out") == held_out_mask
        return collect_column_by_doc_id(result_df, "score")

    assert compute_scores("true", False, "en") == compute_scores("flipped", True, "fr")


def test_training_sample_respects_row_and_size_limits_without_truncation(spark):
    docs_df = documents(spark, TEXTS)
    labels_df = make_df(spark, enumerate(IS_TOXIC), "doc_id long, label int")
    assert sample_labelled_texts(docs_df, labels_df, 50, 10**9).count() == 50
    sampled_texts = [
        row.text
        for row in sample_labelled_texts(docs_df, labels_df, 50, 5000).collect()
    ]
    assert (
        set(sampled_texts) < set(TEXTS) and 4000 < sum(map(len, sampled_texts)) <= 5000
    )


def make_text_for_grade(grade, seed):
    """Generate text for a grade from 1 to 4; lower grades have more ``UPPERCASE!!`` words."""
    rng = random.Random(seed)
    tokens = make_random_text(300, seed).split()
    return " ".join(
        f"{w.upper()}!!" if rng.random() < (4 - grade) / 3 else w for w in tokens
    )


def test_expected_grades_match_held_out_ratings(spark):
    grades = [1 + n % 4 for n in range(400)]
    docs_df = documents(
        spark, [make_text_for_grade(grade, n) for n, grade in enumerate(grades)]
    )
    model = fit_grades(
        docs_df, make_df(spark, enumerate(grades[:300]), "doc_id long, grade int")
    )
    assert list(model.grades) == [1, 2, 3, 4] and all(np.diff(model.thresholds) > 0)

    graded_df = model.transform(docs_df.filter("doc_id >= 300"), min_grade=3)
    assert (
        np.mean(
            np.abs(
                np.subtract(
                    collect_column_by_doc_id(graded_df, "expected_grade"), grades[300:]
                )
            )
        )
        < 0.15
    )
    assert (
        np.mean(
            np.equal(
                collect_column_by_doc_id(graded_df, "kept"), np.array(grades[300:]) >= 3
            )
        )
        > 0.95
    )
    lenient_probs = collect_column_by_doc_id(
        model.transform(docs_df.filter("doc_id >= 300"), 2), "tail_probability"
    )
    assert all(
        np.array(lenient_probs)
        >= collect_column_by_doc_id(graded_df, "tail_probability")
    )


@pytest.mark.parametrize(
    "ratings, expected", [([], (None, True)), ([(0, 1)], (1.0, False))]
)
def test_grading_handles_zero_or_one_rating(spark, ratings, expected):
    docs_df = documents(spark, TEXTS[:2])
    model = fit_grades(docs_df, make_df(spark, ratings, "doc_id long, grade int"))
    assert (
        model.transform(docs_df, 2).select("expected_grade", "kept").collect()
        == [expected] * 2
    )


def test_ordinal_loss_gradient_matches_finite_difference():
    rng = np.random.default_rng(0)
    features = SparseRows(np.full(20, 3), rng.integers(0, 5, 60), rng.random(60))
    levels = np.arange(20) % 4
    params = rng.normal(size=quality_grades._BUCKETS + 3)
    step = 1e-6 * rng.normal(size=len(params))
    backward, current, forward = (
        quality_grades._loss(params + k * step, features, levels, 0) for k in (-1, 0, 1)
    )
    assert (forward[0] - backward[0]) / 2 == pytest.approx(current[1] @ step, rel=1e-4)
