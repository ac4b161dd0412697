"""Queries for the feature table and other features derived from customer transaction history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paysift.functions.times import DAY, HOUR, MINUTE, WEEK
from paysift.operators import features
from paysift.operators.records import conform_to_bronze
from paysift.operators.updates import rollback_outcomes
from paysift.plans.end_to_end import rebuild_layers
from paysift.plans.layers import (
    merge_into_features,
    refresh_features,
    refresh_silver,
    withdraw_deliveries,
)
from paysift.queries.cleaning import (
    CLEANED_SQL,
    LANDED_SILVER_SQL,
    SILVER_INCREMENTAL_MERGE_SQL,
    SILVER_REFRESH_SQL,
)
from paysift.queries.inputs import Inputs
from paysift.schema import FEATURES
from paysift.sources.warehouse import Warehouse, new_scratch_namespace

ROLLBACK_DATE = date(2026, 2, 10)

HORIZONS = {
    "transaction_count_5m": 5 * MINUTE,
    "transaction_count_1h": HOUR,
    "transaction_count_24h": DAY,
    "transaction_count_7d": WEEK,
}
CATEGORY_FEATURE_NAMES = {
    "transaction_type": ("is_new_type", "distinct_types_7d"),
    "currency": ("is_new_currency", "distinct_currencies_7d"),
}


def _customer_window_sql(*extra_partition_cols: str) -> str:
    partition = ", ".join(("customer_id", *extra_partition_cols))
    return f"PARTITION BY {partition} ORDER BY transaction_timestamp, transaction_id"


def _trailing_window_sql(seconds: int) -> str:
    return (
        "OVER (PARTITION BY customer_id ORDER BY floor(epoch(transaction_timestamp))"
        f" RANGE {seconds} PRECEDING)"
    )


def _is_new_sql(category_col: str) -> str:
    is_first_in_category = (
        f"row_number() OVER ({_customer_window_sql(category_col)}) = 1"
    )
    return f"({is_first_in_category} AND row_number() OVER ({_customer_window_sql()}) > 1)::INT"


_HISTORY_WINDOW_SQL = (
    f"OVER ({_customer_window_sql()} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
_HISTORICAL_MEDIAN_SQL = f"quantile_disc(amount_eur, 0.5) {_HISTORY_WINDOW_SQL}"
_DEVIATION_RATIO_SQL = (
    f"if(count(*) {_HISTORY_WINDOW_SQL} >= 3, amount_eur / {_HISTORICAL_MEDIAN_SQL}, 1)"
)

# SQL template: {silver} is the query that provides the silver rows.
_FEATURES_SQL = f"""
SELECT transaction_id, customer_id, transaction_timestamp, amount_eur, currency, country,
       transaction_type, {_DEVIATION_RATIO_SQL} AS amount_deviation_ratio,
       count(*) {_trailing_window_sql(HOUR)} AS transaction_count_1h,
       count(*) {_trailing_window_sql(DAY)} AS transaction_count_24h, {_is_new_sql("country")} AS is_new_country,
       (count(DISTINCT country) {_trailing_window_sql(DAY)})::INT AS distinct_countries_24h, generated_scenario
FROM ({{silver}})"""


def behavior_features_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the feature table of per-customer amount, velocity and country features.

    All five features are exact and use no data later than the transaction's own second.
    """
    return Inputs(spark, data_dir).warehouse_with_layers().features.read()


BEHAVIOR_FEATURES_REFRESH_SQL = _FEATURES_SQL.format(silver=SILVER_REFRESH_SQL)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze, silver and features from the landing files and return the features.

    Use this to recover from a bad state or to backfill all history after a rule change.
    """
    landing_dir = Inputs(spark, data_dir).landing_folder()
    return rebuild_layers(
        spark, landing_dir, *new_scratch_namespace(spark), infer_fields=False
    )


FULL_REFRESH_SQL = _FEATURES_SQL.format(silver=LANDED_SILVER_SQL)


def features_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed records into a stored feature table and return it with a ``change_kind``.

    A late-arriving transaction also changes the features of the customer's later transactions.
    Those rows are rewritten; other customers are not touched.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse_with_layers()
    before_df = warehouse.features.read()
    merge_into_features(warehouse, inputs.delivery())
    return features.diff_features(before_df, warehouse.features.by_key())


FEATURES_INCREMENTAL_UPSERT_SQL = f"""
SELECT later.*, CASE WHEN earlier.transaction_id IS NULL THEN 'inserted'
    WHEN {" OR ".join(f"later.{name} != earlier.{name}" for name in FEATURES[1:])} THEN 'revised'
    ELSE 'kept' END AS change_kind
FROM ({_FEATURES_SQL.format(silver=SILVER_INCREMENTAL_MERGE_SQL)}) later
LEFT JOIN ({BEHAVIOR_FEATURES_REFRESH_SQL}) earlier USING (transaction_id)"""


def delivery_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the deliveries of 10 February 2026 and return the outcome for each transaction.

    A transaction is removed, replaced by a duplicate, revised (its features changed) or kept.
    Each row includes the values after the rollback.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.bronze.replace(
        conform_to_bronze(Inputs(spark, data_dir).table("bronze_transactions"))
    )
    before_dfs = refresh_silver(warehouse, warehouse.bronze.read()), refresh_features(
        warehouse
    )
    withdraw_deliveries(warehouse, ROLLBACK_DATE)
    return rollback_outcomes(
        before_dfs, (warehouse.silver.by_key(), warehouse.features.by_key())
    )


_IS_KEPT_SQL = f"(ingested_at AT TIME ZONE 'UTC')::DATE != '{ROLLBACK_DATE}'"
_REPAIRED_SILVER_SQL = CLEANED_SQL.format(
    bronze=f"(FROM bronze_transactions WHERE {_IS_KEPT_SQL})"
)

DELIVERY_ROLLBACK_SQL = f"""
SELECT transaction_id,
       CASE WHEN now.customer_id IS NULL THEN 'removed'
            WHEN (was.ingested_at AT TIME ZONE 'UTC')::DATE = '{ROLLBACK_DATE}' THEN 'replaced'
            WHEN {" OR ".join(f"later.{name} != earlier.{name}" for name in FEATURES[1:])}
            THEN 'revised' ELSE 'kept' END AS change_kind,
       now.customer_id, now.transaction_timestamp, now.amount_eur, now.source_file,
       {", ".join(f"later.{name}" for name in FEATURES)}
FROM ({SILVER_REFRESH_SQL}) was
JOIN ({BEHAVIOR_FEATURES_REFRESH_SQL}) earlier USING (transaction_id)
LEFT JOIN ({_REPAIRED_SILVER_SQL}) now USING (transaction_id)
LEFT JOIN ({_FEATURES_SQL.format(silver=_REPAIRED_SILVER_SQL)}) later USING (transaction_id)"""


def history_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number transactions from 1 per customer and per customer-country pair.

    Timestamp ties are broken by transaction ID, so the result is independent of arrival order.
    """
    inputs = Inputs(spark, data_dir)
    return features.history_sequences(inputs.silver(), inputs.busy())


HISTORY_SEQUENCES_SQL = f"""
SELECT transaction_id, customer_id, country, count(*) {_HISTORY_WINDOW_SQL} AS historical_transaction_count,
       (row_number() OVER ({_customer_window_sql()}))::INT AS customer_transaction_sequence,
       (row_number() OVER ({_customer_window_sql("country")}))::INT AS customer_country_sequence
FROM ({SILVER_REFRESH_SQL})"""


def _amount_deviation(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    deviation_df = features.amount_deviation(inputs.silver(), inputs.busy())
    return deviation_df.select("transaction_id", "customer_id", "amount_eur", *columns)


def historical_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and lower median of the customer's prior amounts for each transaction.

    An approximation would suffice, but the exact median is cheaper than a quantile sketch per row.
    """
    return _amount_deviation(
        spark, data_dir, "historical_transaction_count", "historical_median_amount"
    )


HISTORICAL_MEDIAN_APPROX_SQL = f"""
SELECT transaction_id, customer_id, amount_eur, count(*) {_HISTORY_WINDOW_SQL} AS historical_transaction_count,
       {_HISTORICAL_MEDIAN_SQL} AS historical_median_amount
FROM ({SILVER_REFRESH_SQL})"""


def amount_deviation_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amount's ratio to the customer's exact historical median, for auditing.

    The ratio defaults to 1 until the customer has three prior transactions.
    """
    return _amount_deviation(
        spark, data_dir, "historical_median_amount", "amount_deviation_ratio"
    )


AMOUNT_DEVIATION_EXACT_SQL = f"""
SELECT transaction_id, customer_id, amount_eur, {_HISTORICAL_MEDIAN_SQL} AS historical_median_amount,
       {_DEVIATION_RATIO_SQL} AS amount_deviation_ratio
FROM ({SILVER_REFRESH_SQL})"""


def velocity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer's transactions over the trailing five minutes, hour, day and week.

    Short windows capture bursts and long ones sustained activity. Each window includes the
    current transaction.
    """
    inputs = Inputs(spark, data_dir)
    return features.velocity_counts(inputs.silver(), HORIZONS, inputs.busy())


VELOCITY_COUNTS_SQL = f"""
SELECT transaction_id, customer_id,
       {", ".join(f"count(*) {_trailing_window_sql(seconds)} AS {name}" for name, seconds in HORIZONS.items())}
FROM ({SILVER_REFRESH_SQL})"""


def category_novelty_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-customer novelty flags and 7-day distinct counts for type and currency.

    These candidate model features apply the logic of the two country features to other columns.
    """
    inputs = Inputs(spark, data_dir)
    return features.category_novelty(
        inputs.silver(), CATEGORY_FEATURE_NAMES, WEEK, inputs.busy()
    )


CATEGORY_NOVELTY_FEATURES_SQL = f"""
SELECT transaction_id, customer_id, {_is_new_sql("transaction_type")} AS is_new_type,
       (count(DISTINCT transaction_type) {_trailing_window_sql(WEEK)})::INT AS distinct_types_7d,
       {_is_new_sql("currency")} AS is_new_currency,
       (count(DISTINCT currency) {_trailing_window_sql(WEEK)})::INT AS distinct_currencies_7d
FROM ({SILVER_REFRESH_SQL})"""


def customer_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's median amount, most frequent country and peak 1h and 24h counts.

    Analysts compare alerts against this baseline.
    """
    inputs = Inputs(spark, data_dir)
    return features.customer_baselines(inputs.silver(), inputs.busy())


CUSTOMER_BASELINES_SQL = f"""
SELECT customer_id, count(*) AS transactions, min(transaction_timestamp) AS first_transaction_at,
       max(transaction_timestamp) AS last_transaction_at,
       quantile_disc(amount_eur, 0.5) AS median_amount_eur, count(DISTINCT country)::INT countries,
       first(country ORDER BY visits DESC, country) FILTER (country IS NOT NULL) AS usual_country,
       max(transaction_count_1h) AS peak_count_1h, max(transaction_count_24h) AS peak_count_24h
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, country) AS visits
      FROM ({BEHAVIOR_FEATURES_REFRESH_SQL}))
GROUP BY customer_id"""


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five model features as doubles, with non-finite values replaced by 0.

    The label is included for evaluation only and is never a model input.
    """
    return Inputs(spark, data_dir).model_input()


MODEL_INPUT_SQL = f"""
SELECT transaction_id, generated_scenario,
       {", ".join(f"if(isfinite({f}::DOUBLE), {f}::DOUBLE, 0) AS {f}" for f in FEATURES)}
FROM ({BEHAVIOR_FEATURES_REFRESH_SQL})"""
