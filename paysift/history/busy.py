"""Detect hot keys: customers whose history is too large for one task."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, pmod, when, xxhash64

from paysift.functions.numbers import sum_where
from paysift.session import hot_key_rows

_HASH_BUCKETS = 65_536


@dataclass(frozen=True)
class BusyCustomers:
    """The hot customers to split into slices, and the total number of slices for their rows.

    Customers are identified by hash bucket to bound the size of the list. A regular customer in
    the same bucket as a hot one is also sliced, which does not affect the results.
    ``other_rows`` is an upper bound on the number of unsliced rows.
    """

    hash_classes: tuple[int, ...] = ()
    slices: int = 0
    other_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.hash_classes)

    def own_row(self) -> Column:
        """Return a predicate matching rows whose customer is in a hot bucket."""
        return pmod(_customer_hash(), _HASH_BUCKETS).isin(*self.hash_classes)


def _customer_hash() -> Column:
    return xxhash64(col("customer_id").cast("string"))


def find_busy_customers(df: DataFrame) -> BusyCustomers:
    """Find hot customers by row count. ``df`` can be any superset of the rows to be measured.

    Only ``customer_id`` is read, so a bronze table can be used without cleaning it first.
    """
    threshold = hot_key_rows(df.sparkSession)
    is_hot = col("count") > threshold
    hot_buckets, hot_rows, total_rows = (
        df.filter("customer_id IS NOT NULL")
        .groupBy(_customer_hash().alias("customer"))
        .count()
        .agg(
            collect_set(when(is_hot, pmod("customer", _HASH_BUCKETS))),
            sum_where(is_hot, col("count")),
            F.sum("count"),
        )
        .first()
    )
    if not hot_buckets:
        return BusyCustomers(other_rows=total_rows or 0)
    estimated_rows = (
        hot_rows + (total_rows - hot_rows) * len(hot_buckets) // _HASH_BUCKETS
    )
    # The median builds a histogram by slice and amount band. A slice size of at least
    # 4 * sqrt(estimated_rows) limits that histogram to 1/16 of the row count.
    rows_per_slice = max(threshold // 4, 4 * math.isqrt(estimated_rows))
    n_slices = math.ceil(estimated_rows / rows_per_slice)
    return BusyCustomers(tuple(sorted(hot_buckets)), n_slices, total_rows - hot_rows)
