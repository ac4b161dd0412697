"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysift.llm.batches import rows_to_batches, iter_groups, iter_rows
from paysift.operators.joins import broadcast_if_small
from paysift.session import shuffle_partitions
from paysift.sources.scratch import checkpoint

ROW_KEY = ["row_id", "row_tag"]
_MAX_ID = 2**63 - 1


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` or its nested lambdas reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def row_key() -> list[Column]:
    """Return a composite row key that handles null ids (sorted last) and texts sharing an id."""
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, lit(_MAX_ID)).alias("row_id"),
        F.hash(doc_id, text_or_empty()).alias("row_tag"),
    ]


def prepare_large_join_side(lookup_df: DataFrame) -> DataFrame:
    """Checkpoint a lookup table for a sort-merge join with potentially skewed data.

    Adaptive execution can then split a hot key's rows across tasks, which it cannot do while the
    join shares a stage with the aggregation that builds the lookup table.
    """
    return checkpoint(lookup_df).hint("merge")


def prepare_join_side(lookup_df: DataFrame) -> DataFrame:
    """Like ``prepare_large_join_side``, but broadcast the lookup table if it is small enough."""
    return broadcast_if_small(checkpoint(lookup_df))


def join_lookup(docs: DataFrame, lookup_df: DataFrame, keys: list[Column]) -> DataFrame:
    """Left join the last column of ``lookup_df``, matching its other columns to ``keys``.

    The lookup table is broadcast if its measured size is small, to avoid shuffling the texts.
    """
    *key_names, name = lookup_df.columns
    struct_df = prepare_join_side(lookup_df).select(struct("*").alias(name))
    conditions = [
        key == col(name)[field] for key, field in zip(keys, key_names, strict=True)
    ]
    return (
        docs.drop(name)
        .join(struct_df, conditions, "left")
        .withColumn(name, col(name)[name])
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, without needing a temporary column name."""
    names = docs.select(struct_col).schema[0].dataType.names
    struct_ref = col(names[0])
    return docs.withColumn(names[0], struct_col).withColumns(
        {name: struct_ref[name] for name in names}
    )


def make_arrow_udf(
    kernel: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Wrap ``kernel`` in an Arrow UDF, marked nondeterministic so filters do not re-evaluate it."""
    return arrow_udf(lambda *arrays: kernel(*arrays), result_type).asNondeterministic()


def flat_map(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Replace each row with the tuples that ``func(*row)`` yields, using Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches):
        return rows_to_batches(
            (out for row in iter_rows(batches) for out in func(*row)), arrow_schema
        )

    return df.mapInArrow(map_batches, schema)


def flat_map_groups(
    df: DataFrame, keys: list[str], func: Callable, schema: str
) -> DataFrame:
    """Replace each group with the tuples that ``func(key, rows)`` yields.

    The caller must bound the group size. Unlike ``applyInArrow``, this sends many small groups to
    Python in one batch.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches):
        groups = iter_groups(batches, len(keys))
        return rows_to_batches(
            (out for key, rows in groups for out in func(key, rows)), arrow_schema
        )

    keys_first = df.select(*keys, *(name for name in df.columns if name not in keys))
    partitioned = keys_first.repartition(shuffle_partitions(df.sparkSession), *keys)
    return partitioned.sortWithinPartitions(*keys).mapInArrow(map_batches, schema)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a deterministic sample of untruncated texts as ``draw``, ``text`` and ``label``.

    ``labels`` has ``doc_id`` and ``label``. Null ids and labels are ignored. Texts are
    deduplicated, keeping the highest label. ``draw`` is a hash of the text.
    """
    valid_labels = labels.where(col("label").isNotNull()).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    doc_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(doc_labels), "doc_id"
    )
    deduplicated = texts.groupBy("text").agg(F.max("label").alias("label"))
    sample = checkpoint(
        deduplicated.select(xxhash64("text").alias("draw"), "text", "label")
    )

    sizes = sorted(sample.select("draw", octet_length("text")).collect())
    totals = accumulate(size for _, size in sizes)
    cutoff = next(
        (draw for (draw, _), total in zip(sizes, totals) if total > max_bytes), None
    )
    return sample if cutoff is None else sample.where(col("draw") < cutoff)
