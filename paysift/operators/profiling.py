"""Data profiling for model validation: row counts, missing values and distributions per layer."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    get,
    greatest,
    isnan,
    lag,
    lit,
    log2,
    percentile_approx,
    stddev_samp,
    when,
)

from paysift.functions.times import utc_month
from paysift.operators.distribution import exact_quantiles_by_group
from paysift.operators.features import model_value
from paysift.operators.frames import aggregate_rows, coalesce_for_sketch, union_all
from paysift.schema import FEATURES, LABEL

_QUARTILES = (25, 50, 75)
SKETCH_ACCURACY = 2000
_BINS_PER_DOUBLING = 2


def row_counts(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each named layer."""
    return union_all(
        df.agg(lit(name).alias("layer"), count("*").alias("row_count"))
        for name, df in layers.items()
    )


def preview(df: DataFrame, num_rows: int = 20) -> DataFrame:
    """Return a deterministic preview: the rows with the lowest IDs, plus the total row count."""
    row_count = lit(df.count()).cast("bigint")
    return (
        df.orderBy("transaction_id").limit(num_rows).withColumn("table_rows", row_count)
    )


def label_distribution(df: DataFrame) -> DataFrame:
    """Count transactions per label, sorted by label."""
    return df.groupBy(LABEL).agg(count("*").alias("transactions")).orderBy(LABEL)


def missing_counts(df: DataFrame, layer: str, columns: Sequence[str]) -> DataFrame:
    """Count the null or NaN values in each of ``columns``."""
    return aggregate_rows(df, _missing_counts_by_column(df, layer, columns))


def missing_feature_counts(features: DataFrame) -> DataFrame:
    """Compute ``missing_counts`` for a feature table and its derived model inputs in one pass."""
    feature_exprs = _missing_counts_by_column(features, "features", features.columns)
    model_input_exprs = [
        _missing_count_exprs("model_input", name, model_value(name), may_be_nan=True)
        for name in FEATURES
    ]
    return aggregate_rows(features, feature_exprs + model_input_exprs)


def _missing_counts_by_column(
    df: DataFrame, layer: str, columns: Sequence[str]
) -> list[list[Column]]:
    float_cols = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    return [
        _missing_count_exprs(layer, name, col(name), name in float_cols)
        for name in columns
    ]


def _missing_count_exprs(
    layer: str, name: str, value: Column, may_be_nan: bool
) -> list[Column]:
    is_missing = value.isNull() | isnan(value) if may_be_nan else value.isNull()
    return [
        lit(layer).alias("layer"),
        lit(name).alias("column_name"),
        count("*").alias("total_rows"),
        count_if(is_missing).alias("missing_rows"),
    ]


def describe_features(
    inputs: DataFrame, features: Sequence[str] = FEATURES, exact: bool = True
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and quartiles of finite features.

    Exact quartiles are interpolated and take several passes, so pass a table or a checkpointed
    DataFrame. With ``exact=False``, they are estimated in a single pass, as in
    ``approximate_feature_percentiles``.
    """
    quartiles = (
        _exact_quartiles(inputs, features)
        if exact
        else _approx_percentile_exprs(features, _QUARTILES)
    )
    row_exprs = [
        [
            lit(name).alias("feature"),
            count("*").alias("n_rows"),
            avg(name).alias("mean_value"),
            stddev_samp(name).alias("std_value"),
            F.min(name).alias("min_value"),
            *_percentile_columns(quartiles[name], _QUARTILES),
            F.max(name).alias("max_value"),
        ]
        for name in features
    ]
    return aggregate_rows(inputs if exact else coalesce_for_sketch(inputs), row_exprs)


def approximate_feature_percentiles(
    inputs: DataFrame, percentiles: Sequence[int], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Estimate the percentiles of each feature in one pass, with a rank error of at most 0.05%."""
    row_exprs = [
        [
            lit(name).alias("feature"),
            count("*").alias("n_rows"),
            *_percentile_columns(estimates, percentiles),
        ]
        for name, estimates in _approx_percentile_exprs(features, percentiles).items()
    ]
    return aggregate_rows(coalesce_for_sketch(inputs), row_exprs)


def _exact_quartiles(inputs: DataFrame, features: Sequence[str]) -> dict[str, Column]:
    unpivoted = inputs.unpivot([], list(features), "feature", "value")
    probabilities = [Fraction(percentile, 100) for percentile in _QUARTILES]
    quantiles_by_feature = exact_quantiles_by_group(
        unpivoted, "value", "feature", probabilities
    )
    return {
        name: lit(
            [quantile.value for quantile in quantiles_by_feature.get(name, [])]
        ).cast("array<double>")
        for name in features
    }


def _approx_percentile_exprs(
    features: Sequence[str], percentiles: Sequence[int]
) -> dict[str, Column]:
    probabilities = [percentile / 100 for percentile in percentiles]
    return {
        name: percentile_approx(name, probabilities, SKETCH_ACCURACY)
        for name in features
    }


def _percentile_columns(values: Column, percentiles: Sequence[int]) -> list[Column]:
    return [
        get(values, i).alias(f"p{percentile}")
        for i, percentile in enumerate(percentiles)
    ]


def feature_means_by_label(inputs: DataFrame) -> DataFrame:
    """Compute feature means per label to show how the scenarios differ."""
    return inputs.groupBy(LABEL).agg(
        count("*").alias("transactions"),
        avg("amount_deviation_ratio").alias("mean_deviation_ratio"),
        avg("transaction_count_1h").alias("mean_count_1h"),
        avg("transaction_count_24h").alias("mean_count_24h"),
        avg("is_new_country").alias("new_country_share"),
        avg("distinct_countries_24h").alias("mean_distinct_countries"),
    )


def monthly_drift(inputs: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute the month-over-month distribution drift of each finite feature.

    ``drift`` is the total variation distance, the fraction of rows that would have to change bins
    for the two months to match: 0 for no change, 1 for no overlap, null if the previous month has
    no data. Bins are log-scaled, so they need no fitting and work for both ratios and counts.
    """
    value, month = col("value"), col("month")
    bin_index = when(value > 0, F.round(_BINS_PER_DOUBLING * log2(value))).alias("bin")
    bin_window = Window.partitionBy("feature", "bin").orderBy(month)
    feature_window = Window.partitionBy("feature").orderBy(month)
    prev_month = add_months(month, -1)
    share = col("rows") / F.sum("rows").over(Window.partitionBy("feature", month))
    bin_has_prev_month = lag(month).over(bin_window) == prev_month
    feature_has_prev_month = lag(month).over(feature_window) == prev_month
    prev_share = when(bin_has_prev_month, lag("share").over(bin_window))
    return (
        inputs.withColumn("month", utc_month("transaction_timestamp"))
        .unpivot("month", list(features), "feature", "value")
        .groupBy(month, "feature", bin_index)
        .agg(count("*").alias("rows"), F.sum(value).alias("total"))
        .withColumn("share", share)
        .withColumn("gain", col("share") - prev_share.otherwise(0.0))
        .groupBy(month, "feature")
        .agg(
            F.sum("rows").alias("transactions"),
            (F.sum("total") / F.sum("rows")).alias("mean_value"),
            F.sum(greatest("gain", lit(0.0))).alias("drift"),
        )
        .withColumn("drift", when(feature_has_prev_month, col("drift")))
    )
