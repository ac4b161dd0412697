"""End-to-end pipeline test with one injected case per stage. The password is fake."""

import os
from hashlib import sha256

import pytest

import corpus_pipeline
from tests.llm.texts import documents, replace_random_words, make_random_text
from tests.support import make_df


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs the public vocabulary"
)
def test_pipeline_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = [make_random_text(100 + n, n) for n in range(150)]
    benchmark_item = make_random_text(30, 900)
    injected_texts = [
        f"{make_random_text(200, 901)} password=sesame-open",
        *(None, "too short", make_random_text(200, 902).replace(" ", "### ")),
        *(clean_texts[3], replace_random_words(clean_texts[140], 1, 0)),
        f"{make_random_text(100, 903)} {benchmark_item} {make_random_text(100, 904)}",
    ]
    documents(spark, clean_texts + injected_texts).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    benchmark_df = make_df(spark, [(0, benchmark_item)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    result_df = corpus_pipeline.run(spark, str(tmp_path)).select(
        "doc_id", "decoded_sha256"
    )
    expected = [*clean_texts, f"{make_random_text(200, 901)} password=[SECRET]"]
    digests = [sha256(text.encode()).hexdigest() for text in expected]
    assert sorted(result_df.collect()) == list(enumerate(digests))
