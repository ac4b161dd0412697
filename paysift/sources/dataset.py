"""Read input tables from a directory of Parquet extracts, one ``<table>.parquet`` per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paysift.schema import LINEAGE_COLUMNS, RAW_SCORE, RECORD_FIELDS, schema_ddl

_TEXT_FIELDS = ", ".join(f"{name} string" for name in RECORD_FIELDS)

SCHEMAS = {
    "bronze_transactions": f"{_TEXT_FIELDS}, {schema_ddl(LINEAGE_COLUMNS)}",
    "landing_lines": "file_name string, line_no bigint, raw_record string",
    "stored_scores": schema_ddl(["transaction_id", RAW_SCORE]),
    "score_revisions": schema_ddl(["transaction_id", RAW_SCORE, "scored_at"]),
    "review_outcomes": """
        review_id bigint, transaction_id string, reviewed_at timestamp_ltz, outcome string""",
    "forest_trees": """
        tree_id bigint,
        nodes array<struct<node_no int, feature string, split_value double, n_rows int>>""",
    "dashboard_selections": """
        selection_id bigint, countries array<string>, transaction_types array<string>,
        new_country_flag int, customer_ids array<string>""",
}


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema to avoid a schema inference job."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has too few partitions to use the available cores for parsing."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )
