"""Predefined queries that run the corpus operators on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic) and ``benchmark`` (item_id, text).
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    when,
)

from paysift.llm import byte_bpe
from paysift.llm.corpus import text_or_empty
from paysift.llm.decontamination import find_leaks
from paysift.llm.minhash import MinHash
from paysift.llm.near_dedup import near_duplicates
from paysift.llm.pii import pseudonymize
from paysift.llm.quality_grades import fit_grades
from paysift.llm.quality_rules import evaluate_quality
from paysift.llm.sentence_dedup import remove_repeated_sentences
from paysift.llm.suffix_dedup import remove_repeats
from paysift.llm.toxicity import fit_toxicity
from paysift.sources.folders import Folder

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SURROGATE_SECRET_CONF = "spark.paysift.surrogateSecret"

_SMALL_BYTES_PER_CORE = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning them if the files are too small for Spark to split."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, data_dir).size_of("documents.parquet")
        < parallelism * _SMALL_BYTES_PER_CORE
    )
    return docs.repartition(parallelism) if is_small else docs


def load_default_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the multilingual vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return byte_bpe.read_ranks(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A quarter of the labels are ``held_out`` for evaluation."""
    docs = read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return model.transform(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "n_windows"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade documents as junk (0), well-formed but toxic (1) or good (2); junk is not ``kept``."""
    docs = read_documents(spark, data_dir)
    grade = when(col("quality") == 0, 0).when(col("quality") == 1, 2 - col("toxic"))
    ratings = read_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    graded_df = fit_grades(docs, ratings).transform(docs, min_grade=1)
    return graded_df.select("doc_id", "expected_grade", "tail_probability", "kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and the score of its closest match."""
    leaks_df = find_leaks(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return leaks_df.select(
        "doc_id",
        "contaminated",
        col("leaks.item_id").alias("item_ids"),
        coalesce(array_max("leaks.lcs_share"), lit(0.0)).alias("lcs_share"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    ranks = load_default_ranks()
    return byte_bpe.decode(
        byte_bpe.encode(read_documents(spark, data_dir), ranks), ranks
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers by language and source."""
    quality_df = evaluate_quality(read_documents(spark, data_dir))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "distance"
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a similarity threshold of 0.8."""
    return near_duplicates(read_documents(spark, data_dir), MinHash(shingle_words=4))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated substrings of 200+ bytes and hash the remainder."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        *_removal_counts(),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def without_repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sentence runs and return each document's remaining text and removed spans."""
    return remove_repeated_sentences(read_documents(spark, data_dir)).select(
        "doc_id", "text", *_removal_counts(), "removed_spans"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogate values.

    Set ``spark.paysift.surrogateSecret`` for real data: the default key is public.
    """
    key = spark.conf.get(SURROGATE_SECRET_CONF, "public trial key")
    return pseudonymize(read_documents(spark, data_dir), key).select(
        "doc_id", "text", "n_replaced"
    )


def _removal_counts() -> list[Column]:
    n_removed = aggregate(
        "removed_spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    n_spans = size("removed_spans")
    return [
        n_removed.cast("long").alias("n_removed"),
        n_spans.cast("long").alias("n_spans"),
    ]
