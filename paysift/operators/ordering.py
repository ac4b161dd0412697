"""Distributed row numbers and running totals for data too large to sort in one task.

A window function processes each window partition in a single task. These helpers instead split
the sort order into ranges, process each range independently, and add offsets for the preceding
ranges from a summary with one row per range.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from paysift.functions.numbers import lookup
from paysift.sources.scratch import checkpoint

RANGE_ID = "_slice"

SortOrder = Sequence[str | Column]


def with_range_id(df: DataFrame, order_by: SortOrder, num_ranges: int) -> DataFrame:
    """Partition by ``order_by`` into roughly equal ranges and add a zero-based ``RANGE_ID``.

    Spark samples ``df`` to find the range boundaries, so checkpoint an expensive input first. The
    result is checkpointed so that all consumers see the same boundaries.
    """
    partitioned = df.repartitionByRange(num_ranges, *order_by)
    return checkpoint(partitioned.withColumn(RANGE_ID, spark_partition_id()))


def with_global_row_number(
    df: DataFrame, output_col: str, order_by: SortOrder
) -> DataFrame:
    """Add a global bigint ``row_number`` using one shuffle. ``order_by`` must have no ties.

    Each sorted partition is numbered independently. The total order makes task retries
    deterministic, and the checkpoint fixes the partitions before they are counted.
    """
    helper_cols = {
        RANGE_ID: spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*order_by).withColumns(helper_cols))
    range_stats = _collect_range_aggregates(
        sorted_df, {"rows": count("*"), "first": F.min("_serial")}
    )
    offsets = [
        preceding_rows + 1 - first_id
        for preceding_rows, first_id in zip(
            accumulate(range_stats["rows"], initial=0), range_stats["first"]
        )
    ]
    return sorted_df.withColumn(
        output_col, col("_serial") + lookup(offsets, RANGE_ID)
    ).drop(*helper_cols)


def with_running_totals(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: SortOrder,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total per group for each named integer expression in ``values``.

    ``all_<name>`` holds the group total. Rows tied in ``order_by`` get the same running total.
    ``df`` is scanned twice. It must have a ``RANGE_ID`` column that is non-decreasing in the sort
    order, and no nulls in ``group_cols``.
    """
    sums = {name: F.sum(value) for name, value in values.items()}
    range_window = Window.partitionBy(*group_cols, RANGE_ID).orderBy(*order_by)
    partial_sums = df.withColumns(
        {name: total.over(range_window) for name, total in sums.items()}
    )
    if group_cols:
        partial_sums = partial_sums.join(
            _offsets_by_group(df, sums, group_cols), [*group_cols, RANGE_ID]
        )
    else:
        partial_sums = partial_sums.withColumns(_global_offsets(df, sums))
    running_totals = {name: col(name) + col(f"_before_{name}") for name in values}
    return partial_sums.withColumns(running_totals).drop(
        *(f"_before_{name}" for name in values)
    )


def _offsets_by_group(
    df: DataFrame, sums: Mapping[str, Column], group_cols: Sequence[str]
) -> DataFrame:
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy(RANGE_ID)
    summary = df.groupBy(*group_cols, RANGE_ID).agg(
        *(total.alias(name) for name, total in sums.items())
    )
    return summary.select(
        *group_cols,
        RANGE_ID,
        *(
            (F.sum(name).over(cumulative_window) - col(name)).alias(f"_before_{name}")
            for name in sums
        ),
        *(F.sum(name).over(group_window).alias(f"all_{name}") for name in sums),
    )


def _global_offsets(df: DataFrame, sums: Mapping[str, Column]) -> dict[str, Column]:
    offsets = {}
    for name, range_totals in _collect_range_aggregates(df, sums).items():
        offsets[f"_before_{name}"] = lookup(
            accumulate(range_totals, initial=0), RANGE_ID
        )
        offsets[f"all_{name}"] = lit(sum(range_totals)).cast("bigint")
    return offsets


def _collect_range_aggregates(
    df: DataFrame, aggregates: Mapping[str, Column]
) -> dict[str, list[int]]:
    """Collect each aggregate to the driver as a list indexed by range ID.

    The list length depends on the number of shuffle partitions, not on the data size.
    """
    summary = df.groupBy(RANGE_ID).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    rows_by_range = {row[RANGE_ID]: row for row in summary.collect()}
    range_ids = range(max(rows_by_range, default=0) + 1)
    return {
        name: [rows_by_range[i][name] if i in rows_by_range else 0 for i in range_ids]
        for name in aggregates
    }


def top_k_rows(
    df: DataFrame, k: int, rank_col: str, ascending_keys: Sequence[Column]
) -> DataFrame:
    """Return the first ``k`` rows by ``ascending_keys``, with a one-based rank as the first column.

    Each task keeps its local top ``k``, and only the final ``k`` rows are aggregated and ranked.
    """
    keyed_row = struct(
        struct(*ascending_keys).alias("key"), struct("*").alias("content")
    )
    return (
        df.orderBy(*ascending_keys)
        .limit(k)
        .agg(sort_array(collect_list(keyed_row)).alias("leaders"))
        .select(posexplode("leaders.content").alias("position", "content"))
        .select((col("position") + 1).alias(rank_col), "content.*")
    )
