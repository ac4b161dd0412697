"""Profiling and data quality queries for the layers and features."""

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import profiling
from paysift.operators.cleaning import type_records, valid_records
from paysift.operators.features import sanitize_features
from paysift.operators.queue import join_scores
from paysift.operators.risk import finite_scores
from paysift.plans.publishing import publish_scores
from paysift.queries.cleaning import (
    JUDGED_RECORDS_SQL,
    SILVER_REFRESH_SQL,
    VALID_BRONZE_SQL,
)
from paysift.queries.features import BEHAVIOR_FEATURES_REFRESH_SQL, MODEL_INPUT_SQL
from paysift.queries.inputs import Inputs
from paysift.queries.queue import QUEUE_SQL, SCORED_TRANSACTIONS_SQL
from paysift.schema import FEATURE_COLUMNS, FEATURES, RECORD_FIELDS
from paysift.sources.scratch import checkpoint

PREVIEW_ROWS = 20
PERCENTILES = (25, 50, 75, 99)


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 feature rows by transaction ID, with the table's total row count."""
    features_df = Inputs(spark, data_dir).warehouse_with_features().features.read()
    return profiling.preview(features_df, PREVIEW_ROWS)


FEATURE_PREVIEW_SQL = f"""
SELECT *, count(*) OVER () AS table_rows FROM ({BEHAVIOR_FEATURES_REFRESH_SQL})
ORDER BY transaction_id LIMIT {PREVIEW_ROWS}"""


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each pipeline stage: bronze, valid, silver, features, scored and queue.

    An unusually large drop between stages points to the job that needs attention.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse_with_layers()
    scores_df = finite_scores(inputs.scores())
    features_df = warehouse.features.by_key()
    publish_scores(warehouse, features_df, scores_df)
    return profiling.row_counts(
        {
            "bronze": inputs.table("bronze_transactions"),
            "valid": valid_records(inputs.bronze()),
            "silver": warehouse.silver.read(),
            "features": features_df,
            "scored": join_scores(features_df, scores_df),
            "queue": warehouse.queue.read(),
        }
    )


LAYER_ROW_COUNTS_SQL = f"""
SELECT 'bronze' AS layer, count(*) AS row_count FROM bronze_transactions
UNION ALL SELECT 'valid', count(*) FROM ({VALID_BRONZE_SQL})
UNION ALL SELECT 'silver', count(*) FROM ({SILVER_REFRESH_SQL})
UNION ALL SELECT 'features', count(*) FROM ({BEHAVIOR_FEATURES_REFRESH_SQL})
UNION ALL SELECT 'scored', count(*) FROM ({SCORED_TRANSACTIONS_SQL})
UNION ALL SELECT 'queue', count(*) FROM ({QUEUE_SQL})"""


def scenario_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver rows per label, sorted by label, to compare with the expected distribution."""
    return profiling.label_distribution(Inputs(spark, data_dir).silver())


SCENARIO_DISTRIBUTION_SQL = f"""
SELECT generated_scenario, count(*) AS transactions FROM ({SILVER_REFRESH_SQL})
GROUP BY ALL ORDER BY generated_scenario NULLS FIRST"""


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in bronze, the feature table and the model input.

    In bronze, unparseable timestamps and amounts also count as missing.
    """
    inputs = Inputs(spark, data_dir)
    bronze_counts_df = profiling.missing_counts(
        type_records(inputs.bronze()), "bronze", RECORD_FIELDS
    )
    return bronze_counts_df.union(profiling.missing_feature_counts(inputs.features()))


MISSING_VALUE_COUNTS_SQL = f"""
WITH bronze AS (
    SELECT * REPLACE (instant AS transaction_timestamp, if(isfinite(amount), 1, NULL) AS amount_eur)
    FROM ({JUDGED_RECORDS_SQL.format(bronze="bronze_transactions")})
), features AS ({BEHAVIOR_FEATURES_REFRESH_SQL}), model_input AS ({MODEL_INPUT_SQL})
""" + " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, '{name}' AS column_name, count(*) AS total_rows,
               count(*) - count({name}) AS missing_rows FROM {layer}"""
    for layer, column_names in dict(
        bronze=RECORD_FIELDS, features=FEATURE_COLUMNS, model_input=FEATURES
    ).items()
    for name in column_names
)


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, sample standard deviation, min, max and exact quartiles per feature.

    Use this to catch constant or out-of-range features before training.
    """
    features_df = Inputs(spark, data_dir).model_input().select(*FEATURES)
    return profiling.describe_features(checkpoint(features_df))


FEATURE_STATISTICS_SQL = f"WITH inputs AS ({MODEL_INPUT_SQL}) " + " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, count(*) AS n_rows, avg({name}) AS mean_value,
               stddev_samp({name}) AS std_value, min({name}) AS min_value,
               quantile_cont({name}, 0.25) AS p25, quantile_cont({name}, 0.5) AS p50,
               quantile_cont({name}, 0.75) AS p75, max({name}) AS max_value FROM inputs"""
    for name in FEATURES
)


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model feature's quartiles and 99th percentile with a single-pass sketch."""
    return profiling.approximate_feature_percentiles(
        Inputs(spark, data_dir).model_input(), PERCENTILES
    )


def feature_profile_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each feature per label.

    An anomaly type whose means resemble those of NORMAL cannot be detected with these
    features.
    """
    return profiling.feature_means_by_label(Inputs(spark, data_dir).model_input())


FEATURE_PROFILE_BY_SCENARIO_SQL = f"""
SELECT generated_scenario, count(*) AS transactions,
       avg(amount_deviation_ratio) AS mean_deviation_ratio,
       avg(transaction_count_1h) AS mean_count_1h, avg(transaction_count_24h) AS mean_count_24h,
       avg(is_new_country) AS new_country_share,
       avg(distinct_countries_24h) AS mean_distinct_countries
FROM ({MODEL_INPUT_SQL}) GROUP BY ALL"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's month-over-month drift as total variation distance, from 0 to 1.

    A forest and its threshold reflect their training data. Drift indicates when to retrain and
    requires no labels.
    """
    return profiling.monthly_drift(
        sanitize_features(Inputs(spark, data_dir).features())
    )


FEATURE_DRIFT_SQL = f"""
WITH dated AS (
    SELECT inputs.*, date_trunc('month', transaction_timestamp AT TIME ZONE 'UTC')::DATE AS month
    FROM ({MODEL_INPUT_SQL}) inputs JOIN ({SILVER_REFRESH_SQL}) USING (transaction_id)
), long AS (
    SELECT month, feature, value, CASE WHEN value > 0 THEN round(2 * log2(value)) END AS bin,
           1 / count(*) OVER (PARTITION BY month, feature) AS weight
    FROM dated UNPIVOT (value FOR feature IN ({", ".join(FEATURES)}))
), differences AS (
    SELECT month, feature, abs(sum(weight)) AS difference, min(weight) < 0 AS has_past
    FROM (SELECT month, feature, bin, weight FROM long
          UNION ALL SELECT (month + INTERVAL 1 MONTH)::DATE, feature, bin, -weight FROM long)
    GROUP BY month, feature, bin)
SELECT * FROM (SELECT month, feature, count(*) AS transactions, avg(value) AS mean_value
               FROM long GROUP BY ALL)
JOIN (SELECT month, feature, if(bool_or(has_past), sum(difference) / 2, NULL) AS drift
      FROM differences GROUP BY ALL) USING (month, feature)"""
