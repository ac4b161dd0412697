"""DataFrame utilities shared across operators."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from paysift.session import shuffle_partitions, task_rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but keep downstream filters from re-evaluating expensive expressions.

    Catalyst pushes a predicate through a projection by inlining the expression, so a value would
    be parsed once per reference. Wrapping the expressions in a generator blocks that pushdown.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    unchanged_cols = [name for name in df.columns if name not in columns]
    new_cols = [name for name in columns if name not in df.columns]
    return df.select(*unchanged_cols, inline(array(values))).select(
        *df.columns, *new_cols
    )


def aggregate_rows(
    df: DataFrame, row_aggs: Iterable[Sequence[Column]], groups: Sequence[str] = ()
) -> DataFrame:
    """Compute multiple rows of aggregates per group in one pass, all with the same column names.

    Without ``groups``, the rows are returned even if the input is empty.
    """
    row_structs = array(*(struct(*aggs) for aggs in row_aggs))
    return (
        df.groupBy(*groups)
        .agg(row_structs.alias("_rows"))
        .select(*groups, inline("_rows"))
    )


def deal_by(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys``, sizing the partition count for up to ``n_rows`` rows.

    Each sort in a stage buffers its own copy of the task's rows. Adaptive query execution sees only
    their compressed size, and never creates more tasks than the session's shuffle partition count.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    max_rows_per_task = task_rows(spark)
    if n_rows <= max_rows_per_task:
        return df.repartition(*keys)
    return df.repartition(cores * math.ceil(n_rows / max_rows_per_task / cores), *keys)


def coalesce_for_sketch(df: DataFrame) -> DataFrame:
    """Cap the partition count, without a shuffle, before computing a quantile sketch.

    A single task merges all per-partition sketches, so their number must not grow with the data.
    """
    spark = df.sparkSession
    return df.coalesce(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    )
