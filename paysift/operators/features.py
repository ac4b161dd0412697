"""Behavioural features that compare each transaction with the customer's history.

The functions take silver-layer rows. See ``with_measures`` for when to pass ``busy``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from paysift.functions.numbers import is_finite
from paysift.functions.times import DAY, HOUR
from paysift.history import (
    Behavior,
    BusyCustomers,
    EarlierMedian,
    Measure,
    Novelty,
    Position,
    RecentActivity,
    with_measures,
)
from paysift.schema import (
    COUNT_FEATURES,
    FEATURE_COLUMNS,
    FEATURES,
    IDENTITY_COLUMNS,
    RECORD_FIELDS,
)

# The amount ratio defaults to NEUTRAL_RATIO until a customer has this many prior transactions.
MIN_HISTORY = 3
NEUTRAL_RATIO = 1.0

VELOCITY_WINDOWS = {"transaction_count_1h": HOUR, "transaction_count_24h": DAY}
DISTINCT_COUNT_WINDOWS = {"distinct_countries_24h": ("country", DAY)}
NEW_COUNTRY = Novelty("is_new_country", "country")
HISTORICAL_MEDIAN = EarlierMedian(
    value="amount_eur",
    count="historical_transaction_count",
    median="historical_median_amount",
)


def _deviation_ratio(min_history: int) -> Column:
    ratio = try_divide("amount_eur", HISTORICAL_MEDIAN.median)
    has_history = col(HISTORICAL_MEDIAN.count) >= min_history
    return coalesce(when(has_history, ratio), lit(NEUTRAL_RATIO))


def with_features(
    silver: DataFrame,
    busy: BusyCustomers | None = None,
    min_history: int = MIN_HISTORY,
    rescan: bool = False,
    also: Sequence[Measure] = (),
) -> DataFrame:
    """Add the five model features, keeping all columns. Non-skewed customers need one shuffle.

    Additional measures in ``also`` are computed in the same shuffle.
    """
    measures = [
        *also,
        Behavior(
            NEW_COUNTRY,
            RecentActivity(VELOCITY_WINDOWS, DISTINCT_COUNT_WINDOWS),
            HISTORICAL_MEDIAN,
        ),
    ]
    return (
        with_measures(silver, measures, busy, rescan)
        .withColumn("amount_deviation_ratio", _deviation_ratio(min_history))
        .drop(HISTORICAL_MEDIAN.count, HISTORICAL_MEDIAN.median)
    )


def behavior_features(
    silver: DataFrame, busy: BusyCustomers | None = None
) -> DataFrame:
    """Build the feature table: transaction attributes, the five features and the label."""
    return with_features(silver.select(*RECORD_FIELDS), busy).select(*FEATURE_COLUMNS)


def amount_deviation(
    silver: DataFrame, busy: BusyCustomers | None = None, min_history: int = MIN_HISTORY
) -> DataFrame:
    """Return each amount with the count and median of prior amounts and its ratio to the median."""
    enriched = with_measures(
        silver.select(*IDENTITY_COLUMNS, "amount_eur"), [HISTORICAL_MEDIAN], busy
    )
    return enriched.withColumn("amount_deviation_ratio", _deviation_ratio(min_history))


def history_sequences(
    silver: DataFrame, busy: BusyCustomers | None = None
) -> DataFrame:
    """Compute each transaction's sequence number per customer and per (customer, country)."""
    positions = [Position("in_country", within=("country",)), Position("overall")]
    return with_measures(
        silver.select(*IDENTITY_COLUMNS, "country"), positions, busy
    ).select(
        "transaction_id",
        "customer_id",
        "country",
        (col("overall") - 1).alias("historical_transaction_count"),
        col("overall").cast("int").alias("customer_transaction_sequence"),
        col("in_country").cast("int").alias("customer_country_sequence"),
    )


def velocity_counts(
    silver: DataFrame,
    windows: Mapping[str, int] = VELOCITY_WINDOWS,
    busy: BusyCustomers | None = None,
) -> DataFrame:
    """Count the customer's transactions in each named lookback window, given in seconds."""
    counts = with_measures(
        silver.select(*IDENTITY_COLUMNS), [RecentActivity(counts=windows)], busy
    )
    return counts.select("transaction_id", "customer_id", *windows)


def category_novelty(
    silver: DataFrame,
    output_cols: Mapping[str, tuple[str, str]],
    window_seconds: int = DAY,
    busy: BusyCustomers | None = None,
) -> DataFrame:
    """Flag category values new to the customer and count distinct values in the lookback window.

    ``output_cols`` maps each category column to its (novelty flag, distinct count) column names.
    """
    novelties = [
        Novelty(flag_col, category) for category, (flag_col, _) in output_cols.items()
    ]
    distinct = {
        count_col: (category, window_seconds)
        for category, (_, count_col) in output_cols.items()
    }
    measures = [*novelties, RecentActivity(distinct=distinct)]
    return with_measures(
        silver.select(*IDENTITY_COLUMNS, *output_cols), measures, busy
    ).select(
        "transaction_id",
        "customer_id",
        *(name for pair in output_cols.values() for name in pair)
    )


def customer_baselines(
    silver: DataFrame, busy: BusyCustomers | None = None
) -> DataFrame:
    """Compute one row per customer with the baseline that their next transaction is compared to.

    A customer's highest row number within a country is their transaction count there. The median
    is the amount at row ``ceil(n / 2)`` of their ``n`` transactions, ordered by amount.
    """
    measures = [
        Position("by_amount", order=("amount_eur", "transaction_id")),
        Position("in_country", within=("country",)),
        RecentActivity(counts=VELOCITY_WINDOWS),
    ]
    is_median = col("by_amount") == ceil(col("all_by_amount") / 2)
    has_country = col("country").isNotNull()
    country_sequence = col("in_country")
    top_country = F.min(when(has_country, struct(-country_sequence, "country")))
    return (
        with_measures(
            silver.select(*IDENTITY_COLUMNS, "amount_eur", "country"), measures, busy
        )
        .groupBy("customer_id")
        .agg(
            count("*").alias("transactions"),
            F.min("transaction_timestamp").alias("first_transaction_at"),
            F.max("transaction_timestamp").alias("last_transaction_at"),
            F.max(when(is_median, col("amount_eur"))).alias("median_amount_eur"),
            count_if(has_country & (country_sequence == 1))
            .cast("int")
            .alias("countries"),
            top_country["country"].alias("usual_country"),
            F.max("transaction_count_1h").alias("peak_count_1h"),
            F.max("transaction_count_24h").alias("peak_count_24h"),
        )
    )


def diff_features(old: DataFrame, new: DataFrame) -> DataFrame:
    """Tag each row of ``new`` with a ``change_kind``: ``inserted``, ``revised`` or ``kept``.

    A row is revised if a count feature or the novelty flag changed; the amount ratio is ignored.
    """
    counts = struct(*COUNT_FEATURES)
    before = col("_before")
    kind = (
        when(before.isNull(), "inserted")
        .when(before != counts, "revised")
        .otherwise("kept")
    )
    joined = new.join(
        old.select("transaction_id", counts.alias("_before")), "transaction_id", "left"
    )
    return joined.select(*new.columns, kind.alias("change_kind"))


def model_value(feature: str, fill: float = 0.0) -> Column:
    """Cast a feature to double for the model, replacing null, NaN and infinity with ``fill``."""
    value = col(feature).cast("double")
    return when(is_finite(value), value).otherwise(fill)


def sanitize_features(
    df: DataFrame, features: Sequence[str] = FEATURES, fill: float = 0.0
) -> DataFrame:
    """Apply ``model_value`` to each feature column."""
    return df.withColumns({name: model_value(name, fill) for name in features})
