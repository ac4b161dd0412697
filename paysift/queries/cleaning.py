"""Queries that build the silver table and audit its data quality."""

from pyspark.sql import DataFrame, SparkSession

from paysift.operators.audits import (
    CONTENT_FIELDS,
    find_conflicting_duplicates,
    lateness_by_day,
    reconcile_deliveries,
)
from paysift.plans.layers import merge_into_silver, refresh_quarantine, refresh_silver
from paysift.queries.ingestion import LANDED_RECORDS_SQL
from paysift.queries.inputs import DELIVERY_TIME, Inputs
from paysift.schema import CODE_FIELDS, RECORD_FIELDS
from paysift.sources.warehouse import Warehouse

# The next three statements are SQL templates; {bronze} is the source table or subquery.
JUDGED_RECORDS_SQL = r"""
SELECT *, CASE WHEN transaction_id IS NULL THEN 'missing_transaction_id'
               WHEN customer_id IS NULL THEN 'missing_customer_id'
               WHEN transaction_timestamp IS NULL THEN 'missing_timestamp'
               WHEN instant IS NULL THEN 'bad_timestamp'
               WHEN amount_eur IS NULL THEN 'missing_amount'
               WHEN amount IS NULL OR NOT isfinite(amount) THEN 'bad_amount'
               WHEN amount <= 0 THEN 'non_positive_amount' END AS reject_reason
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(transaction_timestamp, ' *\d\d\d\d-\d\d-\d\d'
                  || '([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)? *')
             THEN if(regexp_matches(transaction_timestamp, '(Z|[+-]\d\d:\d\d) *$'),
                     try_cast(trim(transaction_timestamp) AS TIMESTAMPTZ),
                     try_cast(trim(transaction_timestamp) AS TIMESTAMP) AT TIME ZONE 'UTC')
        END AS instant,
        CASE WHEN regexp_full_match(amount_eur, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             THEN try_cast(amount_eur AS DOUBLE) END AS amount
    FROM {bronze})"""

_VALID_RECORDS_SQL = f"""
SELECT transaction_id, customer_id, instant AS transaction_timestamp, amount AS amount_eur,
       {", ".join(f"upper(trim({name}, ' ')) AS {name}" for name in CODE_FIELDS)},
       ingested_at, source_file
FROM ({JUDGED_RECORDS_SQL}) WHERE reject_reason IS NULL"""

CLEANED_SQL = f"""
SELECT * FROM ({_VALID_RECORDS_SQL})
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY ingested_at, source_file,
             {", ".join(f"{name} NULLS FIRST" for name in CONTENT_FIELDS)}) = 1"""

_DELIVERY_SQL = f"""
SELECT {", ".join(RECORD_FIELDS)}, TIMESTAMPTZ '{DELIVERY_TIME}' AS ingested_at, source_file
FROM ({LANDED_RECORDS_SQL})"""

VALID_BRONZE_SQL = _VALID_RECORDS_SQL.format(bronze="bronze_transactions")
LANDED_SILVER_SQL = CLEANED_SQL.format(bronze=f"({_DELIVERY_SQL})")


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver table with one typed, valid row per transaction id in bronze.

    A valid record has both ids, a parseable timestamp and a positive amount. Deduplication is
    deterministic and keeps the entire earliest-ingested valid record.
    """
    return refresh_silver(Warehouse.scratch(spark), Inputs(spark, data_dir).bronze())


SILVER_REFRESH_SQL = CLEANED_SQL.format(bronze="bronze_transactions")


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected records as delivered, each with its first validation failure.

    This lets the sender correct them. Valid records dropped by deduplication are not included.
    """
    return refresh_quarantine(
        Warehouse.scratch(spark), Inputs(spark, data_dir).bronze()
    )


SILVER_QUARANTINE_SQL = f"""
SELECT * EXCLUDE (instant, amount) FROM ({JUDGED_RECORDS_SQL.format(bronze="bronze_transactions")})
WHERE reject_reason IS NOT NULL"""


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed records into an existing silver table and return the full table.

    Only new ids and higher-precedence duplicates are upserted; the result matches a full refresh.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    refresh_silver(warehouse, inputs.bronze())
    merge_into_silver(warehouse, inputs.delivery())
    return warehouse.silver.read()


SILVER_INCREMENTAL_MERGE_SQL = CLEANED_SQL.format(
    bronze=f"(SELECT * FROM bronze_transactions UNION ALL {_DELIVERY_SQL})"
)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record counts, file counts and conflicting fields for ids with valid duplicates.

    Compares cleaned values to distinguish a harmless redelivery from a changed payment.
    """
    return find_conflicting_duplicates(
        Inputs(spark, data_dir).table("bronze_transactions")
    )


_CONFLICTING_FIELD_EXPRS = [
    f"if(count(DISTINCT [{c}]) > 1, '{c}', NULL)" for c in CONTENT_FIELDS
]

DUPLICATE_CONFLICTS_SQL = f"""
SELECT transaction_id, count(*) AS copies, count(DISTINCT source_file) AS files,
       count(DISTINCT ({", ".join(CONTENT_FIELDS)})) AS versions,
       concat_ws(',', {", ".join(_CONFLICTING_FIELD_EXPRS)}) AS differing_fields,
       first(source_file ORDER BY ingested_at, source_file) AS kept_source_file
FROM ({VALID_BRONZE_SQL}) GROUP BY transaction_id HAVING copies > 1"""


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts by outcome and the total amount loaded into silver for each source file.

    Kept, rejected and duplicate counts sum to the delivered count, so the totals can be reconciled
    with the sender's.
    """
    inputs = Inputs(spark, data_dir)
    return reconcile_deliveries(inputs.table("bronze_transactions"), inputs.silver())


DELIVERY_RECONCILIATION_SQL = f"""
WITH fates AS (
    SELECT source_file, 'delivered' AS fate, 0 AS amount FROM bronze_transactions
    UNION ALL SELECT source_file, 'rejected', 0 FROM ({SILVER_QUARANTINE_SQL})
    UNION ALL SELECT source_file, 'kept', amount_eur FROM ({SILVER_REFRESH_SQL}))
SELECT source_file, count(*) FILTER (fate = 'delivered') AS delivered_rows,
       count(*) FILTER (fate = 'kept') AS kept_rows,
       count(*) FILTER (fate = 'rejected') AS rejected_rows,
       delivered_rows - kept_rows - rejected_rows AS duplicate_rows, sum(amount) AS kept_amount_eur
FROM fates GROUP BY source_file"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late (by more than a day), early and out-of-order rows per UTC ingestion date.

    A row is out of order if a later payment by the same customer was ingested before it. These rows
    force stored features to be recomputed.
    """
    inputs = Inputs(spark, data_dir)
    return lateness_by_day(inputs.silver(), inputs.busy())


LATE_ARRIVAL_PROFILE_SQL = f"""
WITH silver AS ({SILVER_REFRESH_SQL}), judged AS (
    SELECT *, (floor(epoch(ingested_at)) - floor(epoch(transaction_timestamp)))::BIGINT AS delay,
           EXISTS (SELECT 1 FROM silver known
                   WHERE known.customer_id = own.customer_id AND known.ingested_at < own.ingested_at
                     AND known.transaction_timestamp > own.transaction_timestamp) AS out_of_order
    FROM silver own)
SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS ingest_date, count(*) AS transactions,
       count(*) FILTER (delay > 86400) AS late_rows, count(*) FILTER (delay < 0) AS early_rows,
       max(delay) AS max_delay_seconds, count(*) FILTER (out_of_order) AS out_of_order_rows,
       count(DISTINCT customer_id) FILTER (out_of_order) AS customers_affected
FROM judged GROUP BY ALL"""
