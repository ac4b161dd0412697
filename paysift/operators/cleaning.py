"""Parse, validate and deduplicate raw bronze records into one typed row per transaction."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, pmod, when, xxhash64

from paysift.functions.numbers import is_finite
from paysift.functions.parsing import parse_amount, parse_timestamp, standardize_code
from paysift.operators.frames import with_columns_once
from paysift.schema import (
    CODE_FIELDS,
    COLUMN_TYPES,
    IDENTITY_COLUMNS,
    LINEAGE_COLUMNS,
    RECORD_FIELDS,
)
from paysift.session import shuffle_partitions, task_rows

# Deduplication keeps the first valid record of each transaction in this sort order.
COPY_ORDER = (
    *LINEAGE_COLUMNS,
    "customer_id",
    "transaction_timestamp",
    "amount_eur",
    *CODE_FIELDS,
)

_BRONZE_TYPES = dict.fromkeys(RECORD_FIELDS, "string") | {
    c: COLUMN_TYPES[c] for c in LINEAGE_COLUMNS
}
_ID_CLASSES = 4096


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select and cast the columns in ``types``. Missing columns and failed casts become null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"try_cast({name if name in existing_columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in types.items()
        )
    )


def standardize_text(df: DataFrame, columns: Sequence[str] = CODE_FIELDS) -> DataFrame:
    """Trim and upper-case the given code columns."""
    return df.withColumns({name: standardize_code(name) for name in columns})


def require_not_null(
    df: DataFrame, columns: Sequence[str] = IDENTITY_COLUMNS
) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def require_positive(df: DataFrame, column: str = "amount_eur") -> DataFrame:
    """Keep rows where ``column`` is finite and greater than zero."""
    value = col(column)
    return df.filter((value > 0) & is_finite(value))


def deduplicate(
    df: DataFrame,
    keys: Sequence[str] = ("transaction_id",),
    order: Sequence[str] = COPY_ORDER,
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row when sorted by ``order``.

    Spark also applies the window group limit before the shuffle, so even a heavily duplicated key
    shuffles only one row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_copy", row_number).filter("_copy = 1").drop("_copy")


def type_records(bronze: DataFrame) -> DataFrame:
    """Parse timestamps and amounts and standardize codes, leaving ids unchanged.

    Unparseable values become null, and columns outside the known schema are dropped.
    """
    parsed_columns = {
        "transaction_timestamp": parse_timestamp("transaction_timestamp"),
        "amount_eur": parse_amount("amount_eur"),
    }
    return (
        bronze.transform(cast_columns, _BRONZE_TYPES)
        .transform(with_columns_once, parsed_columns)
        .transform(standardize_text)
    )


def valid_records(bronze: DataFrame) -> DataFrame:
    """Return typed records with both ids, a timestamp and a positive amount, keeping duplicates."""
    return (
        bronze.transform(type_records)
        .transform(require_not_null)
        .transform(require_positive)
    )


def clean_transactions(bronze: DataFrame) -> DataFrame:
    """Build silver rows, validating first so an invalid duplicate never replaces a valid record."""
    return deduplicate(valid_records(bronze))


def clean_table(bronze: DataFrame) -> DataFrame:
    """Like ``clean_transactions``, with bounded task sizes. Pass a table, as ids are scanned first.

    Deduplicating before the shuffle sorts a whole input split, so it is limited to hash buckets
    skewed by a heavily duplicated id. The partition count is a multiple of the shuffle partition
    count, so each partition holds ids from a single table bucket.
    """
    n_rows = bronze.count()
    rows_per_task = task_rows(bronze.sparkSession)
    if n_rows <= rows_per_task:
        return clean_transactions(bronze)
    hash_bucket = pmod(xxhash64("transaction_id"), _ID_CLASSES)
    ids_df = require_not_null(cast_columns(bronze, _BRONZE_TYPES), ["transaction_id"])
    is_skewed = col("count") > n_rows / _ID_CLASSES + rows_per_task / 4
    skewed_buckets = [
        row[0]
        for row in ids_df.groupBy(hash_bucket).count().filter(is_skewed).collect()
    ]
    valid_df = valid_records(bronze)
    if skewed_buckets:
        deduplicated_df = deduplicate(valid_df.filter(hash_bucket.isin(skewed_buckets)))
        valid_df = valid_df.filter(~hash_bucket.isin(skewed_buckets)).union(
            deduplicated_df
        )
    n_shuffle_partitions = shuffle_partitions(bronze.sparkSession)
    n_partitions = n_shuffle_partitions * math.ceil(
        n_rows / rows_per_task / n_shuffle_partitions
    )
    return deduplicate(valid_df.repartition(n_partitions, "transaction_id"))


def reject_reason() -> Column:
    """Return the first validation rule a bronze record fails, or null if it is valid."""
    amount = parse_amount("amount_eur")
    return (
        when(isnull("transaction_id"), "missing_transaction_id")
        .when(isnull("customer_id"), "missing_customer_id")
        .when(isnull("transaction_timestamp"), "missing_timestamp")
        .when(parse_timestamp("transaction_timestamp").isNull(), "bad_timestamp")
        .when(isnull("amount_eur"), "missing_amount")
        .when(amount.isNull(), "bad_amount")
        .when(amount <= 0, "non_positive_amount")
    )


def rejected_records(bronze: DataFrame) -> DataFrame:
    """Return the invalid bronze records unchanged, with a ``reject_reason`` column added."""
    return bronze.withColumn("reject_reason", reject_reason()).filter(
        "reject_reason IS NOT NULL"
    )
