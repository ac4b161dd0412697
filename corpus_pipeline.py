"""Convert raw documents to training token ids: filter, deduplicate, decontaminate, mask, tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from paysift.llm import byte_bpe
from paysift.llm.decontamination import find_leaks
from paysift.llm.near_dedup import drop_near_duplicates
from paysift.llm.quality_rules import keep_good_documents
from paysift.llm.queries import load_default_ranks, read_documents, read_table
from paysift.llm.secret_scan import redact_secrets
from paysift.sources.scratch import new_scratch_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers for their language and source."""
    return keep_good_documents(docs).select(DOCUMENT_COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (5-word shingles, similarity 0.8)."""
    return drop_near_duplicates(docs).select(DOCUMENT_COLUMNS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    flagged_df = find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged_df.filter(~col("contaminated")).select(DOCUMENT_COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the text without dropping any documents."""
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("n_chars"))
    return redact_secrets(docs).withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and the SHA-256 of the decoded bytes."""
    ranks = load_default_ranks()
    return byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each output as Parquet to shared scratch storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
