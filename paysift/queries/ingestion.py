"""Queries that ingest JSON landing files into the bronze table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from paysift.functions.parsing import parse_amount
from paysift.operators.inference import profile_fields
from paysift.operators.records import nested_values, iter_new_columns, new_field_values
from paysift.plans.end_to_end import run_detection
from paysift.plans.layers import ingest
from paysift.queries.inputs import Inputs
from paysift.schema import LINEAGE_COLUMNS, RECORD_FIELDS
from paysift.sources.replay import land_files_in_waves
from paysift.sources.scratch import new_scratch_path
from paysift.sources.warehouse import Warehouse

NUM_WAVES = 3

LANDED_RECORDS_SQL = rf"""
SELECT {", ".join(f"object ->> '$.{name}' AS {name}" for name in RECORD_FIELDS)},
       raw_record, object IS NULL AS is_broken, file_name AS source_file, object
FROM (SELECT *, CASE WHEN json_valid(raw_record) AND regexp_matches(raw_record, '^[ \t]*[{{]')
                     THEN raw_record::JSON END AS object
      FROM landing_lines WHERE regexp_matches(raw_record, '[^ \t]'))"""

_MEMBERS_SQL = f"""
SELECT source_file, transaction_id, key AS field_name, value ->> '$' AS text,
       CASE type WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'struct'
                 WHEN 'UBIGINT' THEN 'bigint' ELSE lower(type) END AS kind
FROM ({LANDED_RECORDS_SQL}), json_each(object)"""


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files into bronze and return its rows, with the amount as a number.

    Bronze is the audit trail of what was delivered, so nothing is cleaned: malformed and duplicate
    records are kept with their raw text, and only blank lines are dropped.
    """
    bronze_df = ingest(
        Warehouse.scratch(spark), Inputs(spark, data_dir).landing_folder()
    )
    typed_df = bronze_df.withColumn("amount_eur", parse_amount("amount_eur"))
    return typed_df.select(*RECORD_FIELDS, "raw_record", "is_broken", *LINEAGE_COLUMNS)


def bronze_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest three waves of files in separate runs, then run once more with no new files.

    Returns each file's run number and its total and malformed row counts in bronze, to verify
    that files are ingested exactly once across restarts.
    """
    warehouse = Warehouse.scratch(spark)
    landing_dir = new_scratch_path(spark, "landing")
    for run_no in land_files_in_waves(
        Inputs(spark, data_dir).table("landing_lines"), landing_dir, NUM_WAVES
    ):
        ingest(warehouse, landing_dir, run_no=run_no)
    return (
        ingest(warehouse, landing_dir, run_no=NUM_WAVES + 1)
        .groupBy("source_file", "run_no")
        .agg(
            expr("count(1) AS bronze_rows"), expr("count_if(is_broken) AS broken_rows")
        )
    )


BRONZE_INGEST_RESTART_SQL = f"""
WITH waves AS (
    SELECT file_name AS source_file,
           {NUM_WAVES} * (row_number() OVER (ORDER BY file_name) - 1) // count(*) OVER () + 1 AS wave
    FROM (SELECT DISTINCT file_name FROM landing_lines))
SELECT source_file, wave::INT AS run_no, count(*) AS bronze_rows,
       count(*) FILTER (is_broken) AS broken_rows
FROM ({LANDED_RECORDS_SQL}) JOIN waves USING (source_file) GROUP BY ALL"""


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the landing schema: each top-level field, its type and the first file containing it.

    Scans all well-formed lines rather than a sample, so recently added fields are detected.
    """
    return profile_fields(Inputs(spark, data_dir).lines())


LANDING_SCHEMA_INFERENCE_SQL = f"""
SELECT field_name,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(kind) AS filled_records, min(source_file) AS first_file,
       field_name IN {RECORD_FIELDS} AS is_known
FROM ({_MEMBERS_SQL}) GROUP BY field_name"""


def bronze_ingest_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into bronze with schema evolution and return the values of the new fields.

    Returns one row per record and non-null new field. Objects and arrays have null value columns.
    """
    landing_dir = Inputs(spark, data_dir).landing_folder()
    return new_field_values(
        ingest(Warehouse.scratch(spark), landing_dir, infer_fields=True)
    )


BRONZE_INGEST_NEW_FIELDS_SQL = f"""
SELECT source_file, transaction_id, field_name,
       CASE WHEN inferred_type IN ('string', 'boolean') THEN text END AS text_value,
       CASE WHEN inferred_type IN ('bigint', 'double') THEN text::DOUBLE END AS number_value
FROM ({_MEMBERS_SQL}) JOIN ({LANDING_SCHEMA_INFERENCE_SQL}) USING (field_name)
WHERE NOT is_known AND kind IS NOT NULL"""


def bronze_nested_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new object and array fields as typed columns and return their flattened values.

    Returns one row per leaf value, with a path such as ``terminal.no`` or ``tags[0]``.
    """
    landing_dir = Inputs(spark, data_dir).landing_folder()
    return nested_values(
        ingest(Warehouse.scratch(spark), landing_dir, infer_fields=True)
    )


def evolving_feed_to_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job after each of three waves of files with an evolving schema.

    Returns one row per run and new field: its stored type, first run and non-null count, plus the
    row count of each table after the run. A run without new columns yields one row with null
    field details.
    """
    warehouse = Warehouse.scratch(spark)
    landing_dir = new_scratch_path(spark, "landing")
    tables = warehouse.bronze, warehouse.silver, warehouse.features, warehouse.queue
    first_run_by_field, rows = {}, []
    for run_no in land_files_in_waves(
        Inputs(spark, data_dir).table("landing_lines"), landing_dir, NUM_WAVES
    ):
        run_detection(spark, landing_dir, warehouse.namespace)
        bronze_df, row_counts = warehouse.bronze.read(), [
            table.read().count() for table in tables
        ]
        non_null_counts = dict(
            new_field_values(bronze_df).groupBy("field_name").count().collect()
        )
        field_stats = [
            (
                name,
                field_type.kind or "string",
                first_run_by_field.setdefault(name, run_no),
                non_null_counts.get(name, 0),
            )
            for name, _, field_type in iter_new_columns(bronze_df)
        ]
        rows += [
            (run_no, *stats, *row_counts) for stats in field_stats or [(None,) * 4]
        ]
    return spark.createDataFrame(
        rows,
        """run_no int, field_name string, inferred_type string, first_run int, filled_rows bigint,
           bronze_rows bigint, silver_rows bigint, feature_rows bigint, queue_rows bigint""",
    )
