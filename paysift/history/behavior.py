"""Compute novelty, recent activity and the median of prior amounts with one shared sort."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from paysift.history.activity import RecentActivity
from paysift.history.behavior_kernel import add_activity, ordered_histories
from paysift.history.median import EarlierMedian
from paysift.history.sequence import Novelty
from paysift.history.timeline import SECOND, TIME_ORDER, Measure, SlicedRows

_CUSTOMER_HASH = "_customer_hash"


@dataclass(frozen=True)
class Behavior(Measure):
    """Composite measure that adds the novelty, activity and median columns.

    The median already passes regular customers' rows through Python in time order. Computing the
    other measures in the same pass avoids the repeated sorts and copies of their window functions.
    """

    novelty: Novelty
    activity: RecentActivity
    usual: EarlierMedian

    def over_whole(self, df: DataFrame) -> DataFrame:
        add_counts = partial(
            add_activity,
            key="customer_id",
            second=SECOND,
            novelty={self.novelty.name: self.novelty.category},
            counts=self.activity.counts,
            distinct=self.activity.distinct,
        )
        add_medians = self.usual.kernel(["customer_id"])
        new_column_types = {
            self.novelty.name: "integer",
            **dict.fromkeys(self.activity.counts, "long"),
            **dict.fromkeys(self.activity.distinct, "integer"),
            self.usual.count: "long",
            self.usual.median: "double",
        }
        schema = StructType(list(df.schema))
        for name, data_type in new_column_types.items():
            schema.add(name, data_type)
        # Spark sorts on one numeric key without comparing rows. Sorting by time is cheaper in Arrow.
        sort_histories = partial(
            ordered_histories, group=_CUSTOMER_HASH, key="customer_id", by=TIME_ORDER
        )
        return (
            df.withColumn(_CUSTOMER_HASH, xxhash64("customer_id"))
            .sortWithinPartitions(_CUSTOMER_HASH)
            .mapInArrow(
                lambda batches: add_medians(add_counts(sort_histories(batches))), schema
            )
        )

    def over_slices(self, df: DataFrame, slices: SlicedRows) -> DataFrame:
        for measure in (self.novelty, self.activity, self.usual):
            df = measure.over_slices(df, slices)
        return df
