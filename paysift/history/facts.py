"""Enrich rows with customer-level attributes without reshuffling the rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from paysift.history.busy import BusyCustomers
from paysift.history.timeline import Measure, SlicedRows
from paysift.operators.joins import join_skewed
from paysift.sources.scratch import checkpoint


@dataclass(frozen=True)
class CustomerFacts(Measure):
    """Inner-join ``facts``, which has one row per customer. Unmatched customers are dropped.

    Each task receives only the facts for the customers in its partition, so they fit in memory
    regardless of the total number of customers.
    """

    facts: DataFrame
    busy: BusyCustomers

    def over_whole(self, df: DataFrame) -> DataFrame:
        return df.join(self.facts.hint("shuffle_hash"), "customer_id")

    def over_slices(self, df: DataFrame, slices: SlicedRows) -> DataFrame:
        return join_skewed(
            df, checkpoint(self.facts.filter(self.busy.own_row())), ["customer_id"]
        )
