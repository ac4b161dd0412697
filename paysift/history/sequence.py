"""Per-customer sequence measures: row position, first-seen categories and out-of-order arrival."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, row_number, struct, when

from paysift.history.timeline import TIME_ORDER, Measure, SlicedRows
from paysift.operators.joins import broadcast_if_small
from paysift.operators.ordering import RANGE_ID, with_running_totals
from paysift.sources.scratch import checkpoint


def event_order_key() -> Column:
    """Return a sort key that orders transactions by timestamp, breaking ties by id."""
    return struct("transaction_timestamp", "transaction_id")


@dataclass(frozen=True)
class Position(Measure):
    """The 1-based row number, partitioned by customer and the ``within`` columns.

    ``all_<name>`` is the partition's row count. ``order`` must end with ``transaction_id``.
    """

    name: str
    within: tuple[str, ...] = ()
    order: tuple[str, ...] = TIME_ORDER

    def over_whole(self, df: DataFrame) -> DataFrame:
        window = Window.partitionBy("customer_id", *self.within).orderBy(*self.order)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                self.name: row_number().over(window).cast("bigint"),
                f"all_{self.name}": count("*").over(full_window),
            }
        )

    def over_slices(self, df: DataFrame, slices: SlicedRows) -> DataFrame:
        # Wrap the keys in a struct so that joins on a null category are null-safe.
        keyed_df = df.withColumn("_group", struct("customer_id", *self.within))
        return with_running_totals(
            keyed_df, {self.name: lit(1)}, self.order, ["_group"]
        ).drop("_group")


@dataclass(frozen=True)
class Novelty(Measure):
    """A 0/1 flag for a customer's first row with each value of ``category``, including null.

    A customer's very first row is 0, as there is no history to compare it with.
    """

    name: str
    category: str

    def over_whole(self, df: DataFrame) -> DataFrame:
        category_window = Window.partitionBy("customer_id", self.category).orderBy(
            *TIME_ORDER
        )
        first_use = when(row_number().over(category_window) == 1, event_order_key())
        first_event = F.min("_first_use").over(Window.partitionBy("customer_id"))
        return (
            df.withColumn("_first_use", first_use)
            .withColumn(
                self.name, when(col("_first_use") > first_event, 1).otherwise(0)
            )
            .drop("_first_use")
        )

    def over_slices(self, df: DataFrame, slices: SlicedRows) -> DataFrame:
        by_category = slices.rows.groupBy("customer_id", self.category)
        first_uses = by_category.agg(F.min(event_order_key()).alias("place"))
        first_events = first_uses.groupBy("customer_id").agg(
            F.min("place").alias("place")
        )
        novel_events = first_uses.join(first_events, "place", "left_anti")
        flags = checkpoint(
            novel_events.select("place.transaction_id", lit(1).alias(self.name))
        )
        return df.join(broadcast_if_small(flags), "transaction_id", "left").fillna(
            {self.name: 0}
        )


@dataclass(frozen=True)
class OutOfOrder(Measure):
    """Whether the customer has a later transaction that was ingested strictly before this one.

    Rows with the same ingestion time are sorted by event time, so the running maximum can only
    exceed a row's own timestamp because of a row from an earlier ingestion.
    """

    name: str
    order: tuple[str, ...] = ("ingested_at", "transaction_timestamp", "transaction_id")

    def over_whole(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self.name, self._latest_so_far() > col("transaction_timestamp")
        )

    def over_slices(self, df: DataFrame, slices: SlicedRows) -> DataFrame:
        slice_window = Window.partitionBy("customer_id").orderBy(RANGE_ID)
        preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        preceding_max_df = (
            slices.rows.groupBy("customer_id", RANGE_ID)
            .agg(F.max("transaction_timestamp").alias("_latest"))
            .withColumn("_latest", F.max("_latest").over(preceding_slices))
        )
        latest_timestamp = greatest("_latest", self._latest_so_far(RANGE_ID))
        return (
            df.join(preceding_max_df, ["customer_id", RANGE_ID])
            .withColumn(self.name, latest_timestamp > col("transaction_timestamp"))
            .drop("_latest")
        )

    def _latest_so_far(self, *partition_cols: str) -> Column:
        window = Window.partitionBy("customer_id", *partition_cols).orderBy(*self.order)
        return F.max("transaction_timestamp").over(window)
