"""Per-customer row counts and distinct counts over trailing time windows.

Spark re-aggregates a sliding window frame for every row, which is quadratic during a burst. Each
count here is instead the difference of two cumulative sums, which takes linear time.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from paysift.history.timeline import SECOND, Measure, SlicedRows
from paysift.operators.frames import union_all
from paysift.operators.ordering import RANGE_ID
from paysift.session import shuffle_partitions


def lagged_cumulative_sum(
    value: Column, lag_seconds: int, keys: Sequence[str]
) -> Column:
    """Sum ``value`` per key over rows at least ``lag_seconds`` whole seconds before each row."""
    time_window = Window.partitionBy(*keys).orderBy(SECOND)
    frame = time_window.rangeBetween(Window.unboundedPreceding, -lag_seconds)
    return coalesce(F.sum(value).over(frame), lit(0))


def trailing_sum(value: Column, seconds: int, keys: Sequence[str]) -> Column:
    """Sum ``value`` per key over a trailing window of ``seconds``, inclusive at both ends."""
    return lagged_cumulative_sum(value, 0, keys) - lagged_cumulative_sum(
        value, seconds + 1, keys
    )


@dataclass(frozen=True)
class RecentActivity(Measure):
    """Exact per-customer counts over trailing windows measured in whole seconds.

    Windows include both bounds and every row in the same second. ``counts`` maps an output column
    to the lookback in seconds for a row count. ``distinct`` maps an output column to a categorical
    column, whose distinct non-null values are counted, and the lookback in seconds.
    """

    counts: Mapping[str, int] = field(default_factory=dict)
    distinct: Mapping[str, tuple[str, int]] = field(default_factory=dict)

    def over_whole(self, df: DataFrame) -> DataFrame:
        return self._count(df, ["customer_id"], weight=lit(1))

    def over_slices(self, df: DataFrame, slices: SlicedRows) -> DataFrame:
        """Compute the same windows over pre-aggregated history and join the results back.

        The aggregate is bucketed into periods as long as the longest lookback, each with a copy of
        the previous period, so the lookback bounds the window partition size. The join key includes
        the slice, so even a single high-volume second stays distributed across tasks.
        """
        lookbacks = [
            *self.counts.values(),
            *(seconds for _, seconds in self.distinct.values()),
        ]
        event_period = floor(col(SECOND) / (max(lookbacks) + 1))
        n_partitions = max(shuffle_partitions(df.sparkSession), slices.count)
        bucketed_df = (
            self._digest(slices.rows)
            .withColumn("_period", explode(array(event_period, event_period + 1)))
            .repartition(n_partitions, "customer_id", "_period")
        )
        per_second_df = (
            self._count(bucketed_df, ["customer_id", "_period"], weight=col("_rows"))
            .filter(col("_period") == event_period)
            .withColumn(RANGE_ID, explode(sequence("_first_slice", "_last_slice")))
        )
        join_keys = [SECOND, "customer_id", RANGE_ID]
        return df.join(
            per_second_df.select(*join_keys, *self.counts, *self.distinct), join_keys
        )

    def _digest(self, df: DataFrame) -> DataFrame:
        """Pre-aggregate to one weighted row per second, plus null-weight rows for distinct counts.

        With time buckets as long as the lookback, a trailing window covers the end of one bucket
        and the start of the next. A value's first and last occurrence in each bucket are therefore
        enough to determine whether it occurs in any window.
        """
        aggregates = [
            df.groupBy("customer_id", SECOND).agg(
                count("*").alias("_rows"),
                F.min(RANGE_ID).alias("_first_slice"),
                F.max(RANGE_ID).alias("_last_slice"),
            )
        ]
        for category, seconds in self.distinct.values():
            grouped = df.groupBy(
                "customer_id", category, floor(col(SECOND) / (seconds + 1))
            )
            bounds_df = grouped.agg(array(F.min(SECOND), F.max(SECOND)).alias("ends"))
            aggregates.append(
                bounds_df.select("customer_id", category, explode("ends").alias(SECOND))
            )
        return union_all(aggregates)

    def _count(self, df: DataFrame, keys: Sequence[str], weight: Column) -> DataFrame:
        """Add the trailing row counts and distinct counts.

        Each value is sessionized, with the lookback as the inactivity gap. The distinct count is
        the number of sessions started minus the number expired.
        """
        count_columns = {
            name: trailing_sum(weight, lookback, keys)
            for name, lookback in self.counts.items()
        }
        flags = {}
        for name, (category, seconds) in self.distinct.items():
            start_col = f"_begins_{name}"
            end_col = f"_ends_{name}"
            flags[start_col], flags[end_col] = _session_boundary_flags(
                category, seconds, keys
            )
            n_active = lagged_cumulative_sum(
                col(start_col), 0, keys
            ) - lagged_cumulative_sum(col(end_col), seconds + 1, keys)
            count_columns[name] = n_active.cast("int")
        return df.withColumns(flags).withColumns(count_columns).drop(*flags)


def _session_boundary_flags(
    category: str, seconds: int, keys: Sequence[str]
) -> list[Column]:
    """Return 0/1 flags for whether a row starts, and whether it ends, a session of its value."""
    value_window = Window.partitionBy(*keys, category).orderBy(SECOND)
    gaps = [
        col(SECOND) - lag(SECOND).over(value_window),
        lead(SECOND).over(value_window) - col(SECOND),
    ]
    return [when(isnull(category) | (gap <= seconds), 0).otherwise(1) for gap in gaps]
