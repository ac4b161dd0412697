"""Load the bronze, silver and feature tables by full refresh or incremental merge."""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, lit

from paysift.functions.times import utc_date
from paysift.operators.cleaning import clean_table, clean_transactions, rejected_records
from paysift.operators.features import behavior_features
from paysift.operators.frames import union_all
from paysift.operators.inference import infer_new_fields
from paysift.operators.joins import prefilter_by_key_hash, semi_join
from paysift.operators.records import (
    parse_bronze_records,
    get_new_fields,
    with_new_fields,
)
from paysift.operators.updates import (
    affected_customers,
    recompute_affected_features,
    select_upserts,
)
from paysift.sources.landing import stream_lines
from paysift.sources.scratch import checkpoint
from paysift.sources.warehouse import Warehouse


def ingest(
    warehouse: Warehouse,
    landing_folder: str,
    ingested_at: datetime | None = None,
    run_no: int | None = None,
    infer_fields: bool = False,
    from_scratch: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream unprocessed files into bronze and return the full table.

    ``run_no`` is the scheduler's run number, stored with each record. ``infer_fields`` adds a typed
    column for each new source field; once the table has such columns, inference always runs.
    ``from_scratch`` first clears the table and its record of processed files. ``files_per_batch``
    commits a large backlog in micro-batches, so an interruption loses only the current batch.
    """
    bronze = warehouse.bronze

    def parse_batch(lines: DataFrame) -> DataFrame:
        records = parse_bronze_records(lines, ingested_at, run_no)
        known_fields = get_new_fields(bronze.schema)
        if not infer_fields and not known_fields.members:
            return records
        fields = infer_new_fields(lines, known_fields)
        if known_fields.members and not fields.only_adds_to(known_fields):
            # A field's type changed, so reparse the stored raw records with the new schema.
            bronze.rewrite(
                lambda df: with_new_fields(df, fields), isnotnull("raw_record")
            )
        return with_new_fields(records, fields)

    if from_scratch:
        bronze.clear()
    lines = stream_lines(warehouse.spark, landing_folder, files_per_batch)
    bronze.append_available(lines, parse_batch)
    return bronze.read()


def refresh_silver(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Overwrite the silver table with the cleaned ``bronze`` records and return the stored rows."""
    warehouse.silver.replace(clean_table(bronze), dealt=True)
    return warehouse.silver.read()


def refresh_quarantine(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Overwrite the quarantine table with the records that fail validation and return them."""
    warehouse.quarantine.replace(rejected_records(bronze))
    return warehouse.quarantine.read()


def refresh_features(warehouse: Warehouse) -> DataFrame:
    """Rebuild the feature table from the full silver table and return the stored rows."""
    warehouse.features.replace(behavior_features(warehouse.silver.read()))
    return warehouse.features.read()


def merge_into_silver(
    warehouse: Warehouse,
    bronze: DataFrame,
    use_features: Callable[[DataFrame], None] | None = None,
) -> None:
    """Merge new records into silver, producing the same result as a full refresh.

    The ``use_features`` callback receives the feature rows that the merge adds or may change, so it
    can update downstream tables. Silver is written last to keep the merge idempotent: retrying an
    interrupted merge finds the same changes, and rerunning a completed one finds none.
    """
    silver = warehouse.silver
    upserts = checkpoint(select_upserts(clean_transactions(bronze), silver.by_key()))
    if use_features:
        affected = checkpoint(affected_customers(upserts, upserts.select("replaced.*")))
        histories = prefilter_by_key_hash(silver.read(), affected.select("customer_id"))
        use_features(recompute_affected_features(histories, upserts, affected))
    silver.upsert(upserts, new_where=isnull("replaced"), checkpointed=True, dealt=True)


def merge_into_features(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Merge new records into silver and recompute the affected feature rows.

    The feature table must be up to date with silver beforehand, or both must be empty.
    """
    merge_into_silver(warehouse, bronze, warehouse.features.upsert)


def withdraw_deliveries(warehouse: Warehouse, ingest_date: date) -> None:
    """Roll back the records ingested on a UTC date and update silver and features to match.

    A withdrawn row is replaced by a valid duplicate if one remains, and later features are
    recomputed without the withdrawn history. Each table is written before its upstream table, so an
    interrupted run can be completed by rerunning it. The source files stay marked as processed and
    are not reingested.
    """
    is_withdrawn = utc_date("ingested_at") == ingest_date
    withdrawn = checkpoint(warehouse.silver.read().filter(is_withdrawn))
    remaining = warehouse.bronze.read().filter(~is_withdrawn)
    duplicates = semi_join(remaining, withdrawn.select("transaction_id"))
    replacements = checkpoint(clean_transactions(duplicates))
    deleted_ids = withdrawn.select("transaction_id").join(
        replacements, "transaction_id", "left_anti"
    )

    affected = checkpoint(affected_customers(replacements, withdrawn))
    histories = warehouse.silver.matching(affected.select("customer_id")).filter(
        ~is_withdrawn
    )
    feature_updates = recompute_affected_features(
        histories, replacements.withColumn("replaced", lit(None)), affected
    )
    for table, updates in [
        (warehouse.features, feature_updates),
        (warehouse.silver, replacements),
    ]:
        table.upsert(
            union_all([updates, deleted_ids]), delete_where=isnull("customer_id")
        )
    warehouse.bronze.rewrite(
        lambda records: records.filter(~is_withdrawn), is_withdrawn
    )
