"""Tests for operators and stages on nulls, duplicates, column name collisions and empty input."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from paysift.llm import byte_bpe
from paysift.llm.near_dedup import drop_near_duplicates, near_duplicates
from paysift.llm.quality_rules import keep_good_documents
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
)
from tests.support import make_df, collect_rows

REPEATED = make_random_text(80, 1)
NAMELESS = make_random_text(80, 2)
VERY_LONG = make_random_text(60_000, 3)
ROWS = [
    *((i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)),
    *[(20, REPEATED, "en", "web", 1)] * 2,
    (20, make_random_text(80, 4), "en", None, 1),
    (None, NAMELESS, None, "web", 1),
    (-(2**63), VERY_LONG, "en", "web", 1),
]
INTERNAL_COLUMNS = (
    "row_id row_tag id label word position start end count block scope a.b".split()
)
RESULT_COLUMNS = "score kept secrets leaks removed_spans n_replaced ids n_words".split()


def labels(docs_df):
    rows = [
        (20, 1, 2),
        (20, 0, 1),
        (0, 0, 0),
        (3, None, None),
        (None, 1, 1),
        (99, 1, 1),
    ]
    return make_df(docs_df.sparkSession, rows, "doc_id long, toxic int, grade int")


def benchmark(spark):
    rows = [(1, None), (2, ""), (None, NAMELESS), (3, REPEATED), (3, REPEATED)]
    return make_df(spark, rows, "item_id long, text string")


EXPECTED_FOR_MISSING_TEXT = {
    "toxicity": {"score": 0.0, "predicted": 0},
    "grades": {"kept": False},
    "secrets": {"secrets": []},
    "leaks": {"leaks": [], "contaminated": False},
    "tokens": {"ids": []},
    "quality": {"n_words": 0, "base_failed": True, "kept": False},
    "near_duplicates": {"n_shingles": 0, "kept": True},
    "repeats": {"removed_spans": [], "kept_bytes": b""},
    "sentences": {"removed_spans": []},
    "pii": {"n_replaced": 0},
}
EXPECTED_FOR_MISSING_ID = {
    "leaks": {"contaminated": True},
    "tokens": {"ids": list(NAMELESS.encode())},
    "quality": {"n_words": 80, "kept": True},
    "near_duplicates": {"component_id": None, "kept": True},
    "repeats": {"kept_bytes": NAMELESS.encode()},
}


def make_edge_case_documents(spark):
    extra_columns = {name: lit("extra") for name in INTERNAL_COLUMNS + RESULT_COLUMNS}
    return make_df(spark, ROWS, DOCUMENT_SCHEMA).withColumns(extra_columns)


@pytest.mark.parametrize(
    "keep, n_kept", [(keep_good_documents, 5), (drop_near_duplicates, 12)]
)
def test_filter_preserves_extra_columns(spark, keep, n_kept):
    rows = collect_rows(keep(make_edge_case_documents(spark)))
    assert [{row[name] for name in INTERNAL_COLUMNS} for row in rows] == [
        {"extra"}
    ] * n_kept


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_pipeline_stage_handles_edge_case_rows_and_empty_input(
    spark, tmp_path, name, stage
):
    benchmark(spark).write.parquet(str(tmp_path / "benchmark.parquet"))
    result_df = stage(spark, make_edge_case_documents(spark), str(tmp_path))
    assert len(collect_rows(result_df)) == {
        "quality_rules": 5,
        "decontamination": 9,
    }.get(name, len(ROWS))
    assert name == "byte_bpe" or result_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
    assert collect_rows(stage(spark, documents(spark, []), str(tmp_path))) == []
