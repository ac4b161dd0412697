"""Tests for quality metrics against a Python reference and for robust covariance with outliers."""

import re
from collections import Counter

import numpy as np
import pytest

from paysift.llm.numerics import chi_square_quantile
from paysift.llm.quality_rules import evaluate_quality
from paysift.llm.robust_covariance import fit_robust_covariance
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_column_by_doc_id,
    make_random_text,
)
from tests.support import make_df, get_physical_plan


def reference_quality_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_quality_counts_match_python_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * n for n in (7, 8, 9, 30)),
        "x\n \nx\n \nx\r\n<#> | $5 & 6%*\n\n",
        "ab c d e f g h i - a bc d e f g h i",
        *(
            f"{make_random_text(15, n)} {make_random_text(10 * n, -n)}\n{make_random_text(15, n)}"
            for n in range(1, 12)
        ),
    ]
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    rows = (
        evaluate_quality(documents(spark, texts))
        .orderBy("doc_id")
        .select(columns)
        .collect()
    )
    assert rows == [reference_quality_counts(text or "") for text in texts]


def test_robust_covariance_tolerates_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.5, 0], [1.5, 1, 0], [0, 0, 0]])
    inliers = rng.multivariate_normal([1, 2, 3], covariance, 4000)
    points_by_scope = {
        "clean": inliers,
        "mixed": [*inliers, *rng.normal(30, 1, (1000, 3))],
        "few": inliers[:9],
    }
    rows = [
        (scope, list(point))
        for scope, points in points_by_scope.items()
        for point in points
    ]
    points_df = make_df(spark, rows, "scope string, point array<double>")
    estimates = {
        row.scope: row
        for row in fit_robust_covariance(points_df, [0.1] * 3, 10).collect()
    }

    assert set(estimates) == {"clean", "mixed"}
    fitted_covariances = {
        scope: np.linalg.inv(np.reshape(estimates[scope].precision, (3, 3)))
        for scope in estimates
    }
    assert fitted_covariances["clean"] == pytest.approx(
        covariance + 0.01 * np.eye(3), rel=0.2, abs=1e-6
    )
    assert estimates["mixed"].centre == pytest.approx([1, 2, 3], abs=0.15)
    assert np.trace(fitted_covariances["mixed"]) < 1.6 * np.trace(covariance)


def test_detects_outliers_per_source_and_counts_duplicates_once(spark):
    def make_table_text(seed):
        return " | ".join(make_random_text(100, seed).split())

    outlier_texts = [
        make_table_text(-1),
        make_random_text(100, -2).upper(),
        make_random_text(100, -3).replace(" ", "### "),
    ]
    web_texts = (
        [make_random_text(40 + n, n) for n in range(150)]
        + outlier_texts
        + [outlier_texts[1]] * 400
    )
    docs_df = (
        documents(spark, web_texts)
        .union(
            documents(
                spark,
                [*map(make_table_text, range(150))],
                range(1000, 1150),
                source="tables",
            )
        )
        .union(
            documents(
                spark,
                [make_random_text(90, -4), outlier_texts[1]],
                [2000, 2001],
                lang=None,
                source=None,
            )
        )
    )
    quality_df = evaluate_quality(docs_df)
    assert collect_column_by_doc_id(quality_df, "kept") == [True] * 150 + [
        False
    ] * 403 + [True] * 151 + [False]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(quality_df))


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 1) == pytest.approx(5.024, abs=1e-3)
    assert chi_square_quantile(0.999, 6) == pytest.approx(22.458, abs=1e-3)
