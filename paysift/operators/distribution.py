"""Exact ranks and quantiles of a numeric column, without a global sort.

Values are split into range buckets and counted per bucket, so only the counts are shuffled.
A rank is the row count of all lower buckets plus the rank within the bucket, and a quantile only
needs to search one bucket. Each split point gets its own bucket, so a heavily skewed value is
resolved from the counts alone and its rows are never shuffled to a single partition.

Split points only affect load balancing, never the results. Values must be finite.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    rank,
    when,
    xxhash64,
)

from paysift.functions.numbers import lookup
from paysift.operators.ordering import RANGE_ID, with_running_totals
from paysift.session import shuffle_partitions
from paysift.sources.scratch import checkpoint

BUCKET = "_bucket"
BELOW = "_below"
TIES = "_ties"

_CUTS_PER_TASK = 4
_MIN_CUTS, _MAX_CUTS = 64, 32_768
_SAMPLES_PER_CUT = 16


@dataclass(frozen=True)
class Buckets:
    """Range buckets, where bucket ``i`` covers the interval ``[edges[i], edges[i + 1])``."""

    edges: tuple[float, ...]

    @classmethod
    def around(cls, splits: Iterable[float]) -> "Buckets":
        """Create one bucket for each split point and one for each interval between them."""
        points = {split + 0.0 for split in splits} or {0.0}
        upper_edges = {math.nextafter(point, math.inf) + 0.0 for point in points}
        return cls(tuple(sorted({-math.inf, *points, *upper_edges, math.inf})))

    @classmethod
    def balanced(cls, df: DataFrame, column: str) -> "Buckets":
        """Create roughly equal-frequency buckets from a sample sized by shuffle partition count."""
        n_splits = min(
            max(_CUTS_PER_TASK * shuffle_partitions(df.sparkSession), _MIN_CUTS),
            _MAX_CUTS,
        )
        fraction = min(1.0, n_splits * _SAMPLES_PER_CUT / max(df.count(), 1))
        sample = df.select(column).sample(fraction, seed=0).collect()
        return cls.around(sorted(row[column] for row in sample)[::_SAMPLES_PER_CUT])

    def __len__(self) -> int:
        return len(self.edges) - 1

    def holds_one_value(self, bucket: int) -> bool:
        return math.nextafter(self.edges[bucket], math.inf) == self.edges[bucket + 1]

    def edge_below(self, value: float) -> float:
        """Return the lower edge of the bucket containing ``value``."""
        return self.edges[bisect_right(self.edges, value) - 1]

    def assign(self, df: DataFrame, column: str, output_col: str = BUCKET) -> DataFrame:
        """Add each row's bucket index. Adding zero first normalizes -0.0 to 0.0."""
        bucketizer = Bucketizer(
            splits=list(self.edges), inputCol="_value", outputCol="_number"
        )
        return (
            bucketizer.transform(df.withColumn("_value", col(column) + 0.0))
            .withColumn(output_col, col("_number").cast("int"))
            .drop("_value", "_number")
        )


@dataclass(frozen=True)
class Histogram:
    """Exact row counts per bucket."""

    buckets: Buckets
    counts: tuple[int, ...]

    @classmethod
    def of(
        cls, df: DataFrame, column: str, buckets: Buckets | None = None
    ) -> "Histogram":
        buckets = buckets or Buckets.balanced(df, column)
        counts = dict(buckets.assign(df, column).groupBy(BUCKET).count().collect())
        return cls(
            buckets, tuple(counts.get(bucket, 0) for bucket in range(len(buckets)))
        )

    @classmethod
    def by_group(
        cls, df: DataFrame, column: str, group: str
    ) -> dict[Hashable, "Histogram"]:
        """Build one histogram per value of the low-cardinality ``group``, with shared buckets."""
        buckets = Buckets.balanced(df, column)
        counts = defaultdict(lambda: [0] * len(buckets))
        counts_df = buckets.assign(df, column).groupBy(group, BUCKET).count()
        for key, bucket, n_rows in counts_df.collect():
            counts[key][bucket] = n_rows
        return {
            key: cls(buckets, tuple(bucket_counts))
            for key, bucket_counts in counts.items()
        }

    @cached_property
    def starts(self) -> list[int]:
        """The starting row offset of each bucket, followed by the total row count."""
        return list(accumulate(self.counts, initial=0))

    @property
    def total(self) -> int:
        return self.starts[-1]

    def bucket_at(self, position: int) -> int:
        """Return the bucket of the value at a zero-based position in ascending order."""
        return bisect_right(self.starts, position) - 1

    def lower_bound_at(self, position: int) -> float:
        """Return the lower edge of the bucket containing the value at ``position``."""
        return self.buckets.edges[self.bucket_at(position)]

    def with_bucket_ranks(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``BELOW`` and ``TIES`` without a shuffle, treating all values in a bucket as tied."""
        return self.buckets.assign(df, column).withColumns(
            {BELOW: lookup(self.starts, BUCKET), TIES: lookup(self.counts, BUCKET)}
        )

    def with_ranks(self, df: DataFrame, column: str, row_key: str) -> DataFrame:
        """Add ``BELOW``, the count of smaller values, and ``TIES``, the count of equal values.

        ``df`` may omit entire buckets. Rows with a skewed value are salted by ``row_key``;
        their ranks come directly from the bucket counts.
        """
        mean_bucket_size = max(1, self.total // len(self.buckets))
        salt_counts = [
            (
                1 + n_rows // mean_bucket_size
                if self.buckets.holds_one_value(bucket)
                else 1
            )
            for bucket, n_rows in enumerate(self.counts)
        ]
        bucket_window = Window.partitionBy(BUCKET, "_salt").orderBy(column)
        n_smaller = rank().over(bucket_window) - 1
        n_equal = count("*").over(bucket_window) - n_smaller
        return (
            self.with_bucket_ranks(df, column)
            .withColumn("_salts", lookup(salt_counts, BUCKET))
            .withColumn("_salt", pmod(xxhash64(row_key), "_salts"))
            .select(
                *df.columns,
                (col(BELOW) + n_smaller).alias(BELOW),
                when(col("_salts") > 1, col(TIES)).otherwise(n_equal).alias(TIES),
            )
        )


@dataclass(frozen=True)
class Quantile:
    """The interpolated ``value`` at position ``q * (n_rows - 1)`` and its ``lower`` neighbour."""

    value: float
    lower: float


def exact_quantiles(
    df: DataFrame, column: str, probs: Sequence[Fraction]
) -> list[Quantile]:
    """Return one linearly interpolated quantile per probability, or ``[]`` for an empty input."""
    single_group = df.select(column, lit("all").alias("_group"))
    return exact_quantiles_by_group(single_group, column, "_group", probs).get(
        "all", []
    )


def exact_quantiles_by_group(
    df: DataFrame, column: str, group: str, probs: Sequence[Fraction]
) -> dict[Hashable, list[Quantile]]:
    """Compute ``exact_quantiles`` per value of the low-cardinality ``group``, in shared passes."""
    histograms = Histogram.by_group(df, column, group)
    positions = {
        (key, round_fn(q * (histogram.total - 1)))
        for key, histogram in histograms.items()
        for q in probs
        for round_fn in (math.floor, math.ceil)
    }
    value_at = _order_statistics(df, column, group, histograms, positions)

    def interpolate_quantile(key: Hashable, q: Fraction) -> Quantile:
        position = q * (histograms[key].total - 1)
        low = value_at[key, math.floor(position)]
        high = value_at[key, math.ceil(position)]
        value = Fraction(low) + (position % 1) * (Fraction(high) - Fraction(low))
        return Quantile(float(value), low)

    return {key: [interpolate_quantile(key, q) for q in probs] for key in histograms}


def _order_statistics(
    df: DataFrame,
    column: str,
    group: str,
    histograms: Mapping[Hashable, Histogram],
    positions: Iterable[tuple[Hashable, int]],
) -> dict[tuple[Hashable, int], float]:
    """Return the value at each requested (group, zero-based position in ascending order)."""
    results, offsets_by_bucket = {}, defaultdict(list)
    for key, position in positions:
        buckets, bucket = histograms[key].buckets, histograms[key].bucket_at(position)
        if buckets.holds_one_value(bucket):
            results[key, position] = buckets.edges[bucket]
        else:
            offsets_by_bucket[key, bucket].append(
                position - histograms[key].starts[bucket]
            )
    if not offsets_by_bucket:
        return results

    target_offsets = coalesce(
        *(
            when((col(group) == key) & (col(BUCKET) == bucket), lit(offsets))
            for (key, bucket), offsets in offsets_by_bucket.items()
        )
    )
    matches = (
        buckets.assign(df, column)
        .filter(col(BUCKET).isin([bucket for _, bucket in offsets_by_bucket]))
        .groupBy(group, BUCKET, column)
        .count()
        .withColumn(
            "up_to",
            F.sum("count").over(Window.partitionBy(group, BUCKET).orderBy(column)),
        )
        .withColumn("place", explode(target_offsets))
        .filter("up_to - count <= place AND place < up_to")
    )
    for key, bucket, offset, value in matches.select(
        group, BUCKET, "place", column
    ).collect():
        results[key, histograms[key].starts[bucket] + offset] = value
    return results


def cumulative_counts_desc(
    df: DataFrame,
    column: str,
    conditions: Mapping[str, Column],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Compute cumulative counts per group and distinct value, in descending value order.

    For each named condition, ``<name>_here`` counts the matching rows with exactly that value,
    ``<name>`` those at or above the value, and ``all_<name>`` those in the whole group.
    ``step`` is the value's rank in descending order.
    """
    aggs = [
        count_if(condition).alias(f"{name}_here")
        for name, condition in conditions.items()
    ]
    counts = checkpoint(df.groupBy(*groups, column).agg(*aggs))
    buckets = Buckets.balanced(counts, column)
    bucketed = buckets.assign(counts, column).withColumn(
        RANGE_ID, len(buckets) - col(BUCKET)
    )
    increments = {"step": lit(1)} | {name: col(f"{name}_here") for name in conditions}
    return with_running_totals(bucketed, increments, [desc(column)], groups).drop(
        RANGE_ID, BUCKET
    )
