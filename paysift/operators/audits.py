"""Data quality audits for duplicate, dropped, late-arriving and unscored records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
    unix_seconds,
    when,
)

from paysift.functions.times import DAY, utc_date
from paysift.history import BusyCustomers, OutOfOrder, with_measures
from paysift.operators.cleaning import reject_reason, rejected_records, valid_records
from paysift.operators.joins import join_skewed
from paysift.schema import (
    IDENTITY_COLUMNS,
    LINEAGE_COLUMNS,
    OUTLIER_FLAG,
    RECORD_FIELDS,
)
from paysift.sources.scratch import checkpoint

CONTENT_FIELDS = tuple(name for name in RECORD_FIELDS if name != "transaction_id")


def find_conflicting_duplicates(bronze: DataFrame) -> DataFrame:
    """Return transactions with multiple valid records, and the fields in which they differ.

    Ids are counted first, so only the few duplicated records are parsed and compared. Identical
    records are partially aggregated before the shuffle, so a hot key cannot overload one task.
    """

    def name_if_differing(field: str) -> Column:
        partly_null = (count(field) > 0) & (count(field) < count("*"))
        return when((F.min(field) != F.max(field)) | partly_null, field)

    records_df = bronze.filter("transaction_id IS NOT NULL")
    duplicate_ids_df = checkpoint(
        records_df.groupBy("transaction_id").count().filter("count > 1")
    )
    return (
        valid_records(
            join_skewed(records_df, duplicate_ids_df, ["transaction_id"], "left_semi")
        )
        .groupBy("transaction_id")
        .agg(
            count("*").alias("copies"),
            count_distinct("source_file").alias("files"),
            count_distinct(struct(*CONTENT_FIELDS)).alias("versions"),
            concat_ws(",", *map(name_if_differing, CONTENT_FIELDS)).alias(
                "differing_fields"
            ),
            F.min(struct(*LINEAGE_COLUMNS))["source_file"].alias("kept_source_file"),
        )
        .filter("copies > 1")
    )


def reconcile_deliveries(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Reconcile bronze with silver, counting kept, rejected and duplicate rows per source file."""
    bronze_totals_df = bronze.groupBy("source_file").agg(
        count("*").alias("delivered_rows"),
        count(reject_reason()).alias("rejected_rows"),
    )
    silver_totals_df = silver.groupBy("source_file").agg(
        count("*").alias("kept_rows"), F.sum("amount_eur").alias("kept_amount_eur")
    )
    return (
        bronze_totals_df.join(silver_totals_df, "source_file", "left")
        .fillna({"kept_rows": 0, "kept_amount_eur": 0.0})
        .selectExpr(
            "source_file",
            "delivered_rows",
            "kept_rows",
            "rejected_rows",
            "delivered_rows - kept_rows - rejected_rows AS duplicate_rows",
            "kept_amount_eur",
        )
    )


def lateness_by_day(
    silver: DataFrame,
    busy_customers: BusyCustomers | None = None,
    allowed_lateness_seconds: int = DAY,
) -> DataFrame:
    """Summarize late-arriving and out-of-order rows per ingestion date."""
    delay = unix_seconds("ingested_at") - unix_seconds("transaction_timestamp")
    out_of_order = col("is_out_of_order")
    affected_customer_id = when(out_of_order, col("customer_id"))
    timestamps_df = silver.select(*IDENTITY_COLUMNS, "ingested_at")
    return (
        with_measures(timestamps_df, [OutOfOrder("is_out_of_order")], busy_customers)
        .groupBy(utc_date("ingested_at").alias("ingest_date"))
        .agg(
            count("*").alias("transactions"),
            count_if(delay > allowed_lateness_seconds).alias("late_rows"),
            count_if(delay < 0).alias("early_rows"),
            F.max(delay).alias("max_delay_seconds"),
            count_if(out_of_order).alias("out_of_order_rows"),
            count_distinct(affected_customer_id).alias("customers_affected"),
        )
    )


def find_unmatched_ids(
    bronze: DataFrame, silver: DataFrame, flagged_scores_df: DataFrame
) -> DataFrame:
    """Return unscored transactions and orphaned scores, each with the reason for the mismatch."""
    rejected_df = rejected_records(bronze).select(
        "transaction_id", lit(True).alias("_rejected")
    )
    in_silver = col("customer_id").isNotNull()
    was_rejected = col("_rejected")
    reason = (
        when(in_silver, "unscored").when(was_rejected, "rejected").otherwise("unknown")
    )
    return (
        silver.join(flagged_scores_df, "transaction_id", "full")
        .filter(~in_silver | isnull(OUTLIER_FLAG))
        .join(rejected_df.distinct(), "transaction_id", "left")
        .select("transaction_id", reason.alias("problem"), "customer_id", OUTLIER_FLAG)
    )
