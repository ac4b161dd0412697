"""Apply measures to customer histories, slicing oversized histories to limit skew."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_seconds

from paysift.history.busy import BusyCustomers, find_busy_customers
from paysift.operators.frames import deal_by
from paysift.operators.ordering import RANGE_ID, with_range_id
from paysift.sources.scratch import checkpoint

SECOND = "_second"

# Ordering by epoch second first lets row-based and range-based windows share one sort.
TIME_ORDER = (SECOND, "transaction_timestamp", "transaction_id")


@dataclass(frozen=True)
class SlicedRows:
    """Checkpointed rows of busy customers, with a ``RANGE_ID`` in ``[0, count)``."""

    rows: DataFrame
    count: int


class Measure(ABC):
    """Base class for columns computed from a customer's rows, which include the epoch ``SECOND``.

    ``order`` is the total ordering used to split long histories into slices.
    """

    order: tuple[str, ...] = TIME_ORDER

    @abstractmethod
    def over_whole(self, df: DataFrame) -> DataFrame:
        """Add the columns to the rows of non-busy customers, already partitioned by customer."""

    @abstractmethod
    def over_slices(self, df: DataFrame, slices: SlicedRows) -> DataFrame:
        """Add the columns to ``df``, which is ``slices.rows`` with the earlier measures applied."""


def with_measures(
    transactions: DataFrame,
    measures: Sequence[Measure],
    busy: BusyCustomers | None = None,
    rescan: bool = False,
) -> DataFrame:
    """Add the columns of each measure to silver transactions.

    Omit ``busy`` if the input is a materialized table, which is then scanned a few times. For an
    expensive plan, compute ``busy`` from the plan's source so that the plan is evaluated only once.
    With ``rescan`` it is evaluated twice instead, and only busy customers' rows are checkpointed.

    List an ``EarlierMedian`` last: Spark loses the partitioning of rows that pass through Python.
    """
    df = transactions
    if busy is None:
        busy = find_busy_customers(transactions)
    elif busy and not rescan:
        df = checkpoint(df)
    if not busy:
        return _apply_measures_unsliced(df, measures, busy.other_rows)
    non_busy_df = _apply_measures_unsliced(
        df.filter(~busy.own_row()), measures, busy.other_rows
    )
    busy_df = checkpoint(df.filter(busy.own_row()))
    return non_busy_df.unionByName(
        _apply_measures_sliced(busy_df, measures, busy.slices)
    )


def _with_epoch_second(df: DataFrame) -> DataFrame:
    return df.withColumn(SECOND, unix_seconds("transaction_timestamp"))


def _apply_measures_unsliced(
    df: DataFrame, measures: Sequence[Measure], n_rows: int
) -> DataFrame:
    df = _with_epoch_second(deal_by(df, ["customer_id"], n_rows))
    for measure in measures:
        df = measure.over_whole(df)
    return df.drop(SECOND)


def _apply_measures_sliced(
    df: DataFrame, measures: Sequence[Measure], count: int
) -> DataFrame:
    df = _with_epoch_second(df)
    for order, measure_group in groupby(measures, lambda measure: measure.order):
        df = with_range_id(df, ["customer_id", *order], count)
        slices = SlicedRows(df, count)
        for measure in measure_group:
            df = measure.over_slices(df, slices)
    return df.drop(SECOND, RANGE_ID)
