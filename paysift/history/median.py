"""Exact running median of the amounts before each transaction, for histories of any length.

Adding ``k`` values shifts a median by at most ``k / 2`` ranks. A slice of ``k`` rows therefore
needs only the middle ``k`` or so of all prior amounts: trimming the same number from both tails
does not change any of its medians. These candidates are located with a histogram and prepended to
the slice as seed rows. Total work stays linear in the length of the history.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from paysift.history.median_kernel import add_earlier_medians
from paysift.history.timeline import TIME_ORDER, Measure, SlicedRows
from paysift.operators.joins import broadcast_if_small
from paysift.operators.ordering import RANGE_ID, with_range_id
from paysift.session import shuffle_partitions
from paysift.sources.scratch import checkpoint

_BAND = "_band"
_CUSTOMER_SLICE = ["customer_id", RANGE_ID]
_CUSTOMER_BAND = ["customer_id", _BAND]


@dataclass(frozen=True)
class EarlierMedian(Measure):
    """The count of the customer's prior rows, and the lower median of their ``value`` column.

    The median is always one of the prior values, and null on the first row.
    """

    value: str
    count: str
    median: str

    def over_whole(self, df: DataFrame) -> DataFrame:
        return self._run_through(df, ["customer_id"])

    def over_slices(self, df: DataFrame, slices: SlicedRows) -> DataFrame:
        amounts = self._banded_amounts(slices)
        median_bands = checkpoint(_find_median_bands(amounts))
        trim_counts = median_bands.select(*_CUSTOMER_SLICE, "_left_out").distinct()
        # Seed rows have null timestamps, so they sort before the slice's own rows.
        seeded_df = (
            df.join(broadcast_if_small(trim_counts), _CUSTOMER_SLICE, "left")
            .fillna({"_left_out": 0})
            .unionByName(
                self._middle_amounts(amounts, median_bands), allowMissingColumns=True
            )
            .repartitionById(slices.count, RANGE_ID)
        )
        return (
            self._run_through(seeded_df, _CUSTOMER_SLICE)
            .filter("transaction_id IS NOT NULL")
            .withColumn(self.count, col(self.count) + 2 * col("_left_out"))
            .drop("_left_out")
        )

    def kernel(self, keys: list[str]) -> Callable:
        """Return a function that appends the count and median to Arrow batches of sorted histories."""
        return partial(
            add_earlier_medians,
            keys=keys,
            value=self.value,
            count=self.count,
            median=self.median,
        )

    def _run_through(self, df: DataFrame, keys: list[str]) -> DataFrame:
        schema = (
            StructType(list(df.schema))
            .add(self.count, "long")
            .add(self.median, "double")
        )
        return df.sortWithinPartitions(*keys, *TIME_ORDER).mapInArrow(
            self.kernel(keys), schema
        )

    def _banded_amounts(self, slices: SlicedRows) -> DataFrame:
        """Bucket the amounts into equal-frequency *bands*, keeping each amount's source slice."""
        sort_keys = ["customer_id", self.value, "_tie_break"]
        amounts = slices.rows.withColumn("_tie_break", xxhash64("transaction_id"))
        amounts = amounts.select(*sort_keys, col(RANGE_ID).alias("_origin"))
        return with_range_id(amounts, sort_keys, slices.count).withColumnRenamed(
            RANGE_ID, _BAND
        )

    def _middle_amounts(self, amounts: DataFrame, median_bands: DataFrame) -> DataFrame:
        """Return the prior amounts per customer and slice, trimming ``_left_out`` from each tail.

        Most slices need the same few central bands, so the join is salted to avoid skew.
        """
        n_salts = shuffle_partitions(amounts.sparkSession)
        join_keys = [*_CUSTOMER_BAND, "_salt"]
        exploded_salts = explode(sequence(lit(0), lit(n_salts - 1)))
        band_window = Window.partitionBy(*_CUSTOMER_SLICE, _BAND).orderBy(self.value)
        return (
            amounts.withColumn("_salt", pmod("_tie_break", n_salts).cast("int"))
            .repartition(n_salts, *join_keys)
            .join(median_bands.withColumn("_salt", exploded_salts), join_keys)
            .filter(col("_origin") < col(RANGE_ID))
            .repartition(n_salts, *_CUSTOMER_SLICE, _BAND)
            .withColumn("_place", col("_below") + row_number().over(band_window))
            .filter("_left_out < _place AND _place <= _earlier - _left_out")
            .select(*_CUSTOMER_SLICE, self.value)
        )


def _find_median_bands(amounts: DataFrame) -> DataFrame:
    """Find the bands that contain the median candidates for each customer and slice.

    Of the ``_earlier`` amounts preceding the slice, ``_held`` are in the band and ``_below`` are in
    lower bands. No window partition here has more rows than there are slices.
    """
    count = col("count")
    prior_in_band = col("_held")
    band_window = Window.partitionBy(*_CUSTOMER_BAND).orderBy(RANGE_ID)
    slice_window = Window.partitionBy(*_CUSTOMER_SLICE)
    prior_total = F.sum(prior_in_band).over(slice_window)
    slice_total = F.sum(count).over(slice_window)
    return (
        _count_by_band_and_slice(amounts)
        .withColumn("_held", F.sum(count).over(band_window) - count)
        .withColumns(
            {
                "_below": F.sum(prior_in_band).over(slice_window.orderBy(_BAND))
                - prior_in_band,
                "_earlier": prior_total,
                "_left_out": greatest(floor((prior_total - slice_total) / 2), lit(0)),
            }
        )
        .filter(
            "_held > 0 AND _left_out < _below + _held AND _below < _earlier - _left_out"
        )
        .select(*_CUSTOMER_SLICE, _BAND, "_below", "_earlier", "_left_out")
    )


def _count_by_band_and_slice(amounts: DataFrame) -> DataFrame:
    """Count amounts per customer, band and slice, filling empty combinations with zero."""
    counts = checkpoint(
        amounts.groupBy(*_CUSTOMER_BAND, col("_origin").alias(RANGE_ID)).count()
    )
    bounds_df = counts.groupBy("customer_id").agg(
        F.min(RANGE_ID).alias("first_slice"),
        F.max(RANGE_ID).alias("last_slice"),
        sequence(F.min(_BAND), F.max(_BAND)).alias("bands"),
    )
    return (
        bounds_df.select(
            "customer_id", "first_slice", "last_slice", explode("bands").alias(_BAND)
        )
        .repartition(shuffle_partitions(amounts.sparkSession), *_CUSTOMER_BAND)
        .select(
            *_CUSTOMER_BAND,
            explode(sequence("first_slice", "last_slice")).alias(RANGE_ID)
        )
        .join(counts, [*_CUSTOMER_BAND, RANGE_ID], "left")
        .fillna({"count": 0})
    )
