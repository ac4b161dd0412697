"""Compute incremental changes to existing tables from new records and scores.

Each function takes stored rows that are either bucketed or prefiltered to the incoming batch, so
shuffle size scales with the batch rather than the table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, unix_seconds, when

from paysift.history import CustomerFacts, find_busy_customers
from paysift.operators.cleaning import COPY_ORDER
from paysift.operators.features import with_features
from paysift.operators.joins import broadcast_if_small, join_skewed
from paysift.operators.risk import finite_scores
from paysift.schema import (
    COUNT_FEATURES,
    FEATURE_COLUMNS,
    FEATURES,
    RAW_SCORE,
    RECORD_FIELDS,
)
from paysift.sources.scratch import checkpoint


def select_upserts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return incoming silver rows that have a new id or precede the stored row in ``COPY_ORDER``.

    The ``replaced`` column holds the stored row, or null for a new id.
    """
    sort_key = struct(*COPY_ORDER)
    replaced = col("replaced")
    existing = stored.select("transaction_id", sort_key.alias("replaced"))
    joined = incoming.join(existing.hint("merge"), "transaction_id", "left")
    return joined.filter(replaced.isNull() | (sort_key < replaced))


def affected_customers(added: DataFrame, removed: DataFrame) -> DataFrame:
    """Return each customer's earliest added or removed transaction time, in epoch seconds."""
    columns = ["customer_id", "transaction_timestamp"]
    return (
        added.select(*columns)
        .union(removed.select(*columns))
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(unix_seconds(F.min("transaction_timestamp")).alias("changed_since"))
    )


def recompute_affected_features(
    stored: DataFrame, upserts: DataFrame, affected: DataFrame
) -> DataFrame:
    """Recompute every feature row that ``upserts`` can change; ``is_inserted`` marks new rows.

    ``stored`` holds the silver history of the ``affected`` customers; other rows are ignored.
    Features are backward-looking, so rows before ``changed_since`` are unchanged and are excluded
    from the result.
    """
    replaced_ids = checkpoint(
        upserts.filter("replaced IS NOT NULL").select("transaction_id")
    )
    retained = stored.join(
        broadcast_if_small(replaced_ids), "transaction_id", "left_anti"
    )
    histories = retained.select(
        *RECORD_FIELDS, lit(False).alias("is_inserted")
    ).unionByName(
        upserts.select(*RECORD_FIELDS, isnull("replaced").alias("is_inserted"))
    )
    hot_keys = find_busy_customers(
        stored.select("customer_id").union(upserts.select("customer_id"))
    )
    return (
        with_features(
            histories, hot_keys, rescan=True, also=[CustomerFacts(affected, hot_keys)]
        )
        .filter(unix_seconds("transaction_timestamp") >= col("changed_since"))
        .select(*FEATURE_COLUMNS, "is_inserted")
    )


def rollback_outcomes(
    before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame]
) -> DataFrame:
    """Diff two (silver, features) snapshots, returning each id's ``change_kind`` and new values."""

    def join_features(silver: DataFrame, features: DataFrame) -> DataFrame:
        return silver.join(
            features.select("transaction_id", *FEATURES), "transaction_id"
        )

    counts = struct(*COUNT_FEATURES)
    previous = join_features(*before).select("transaction_id", "ingested_at", counts)
    previous = previous.toDF("transaction_id", "_ingested_at", "_counts")
    change_kind = (
        when(isnull("customer_id"), "removed")
        .when(col("ingested_at") != col("_ingested_at"), "replaced")
        .when(counts != col("_counts"), "revised")
        .otherwise("kept")
    )
    value_columns = [
        "customer_id",
        "transaction_timestamp",
        "amount_eur",
        "source_file",
        *FEATURES,
    ]
    joined = previous.join(join_features(*after), "transaction_id", "left")
    return joined.select(
        "transaction_id", change_kind.alias("change_kind"), *value_columns
    )


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest finite score revision per transaction, breaking ties by highest score."""
    latest = F.max(struct("scored_at", RAW_SCORE)).alias("latest")
    per_transaction = finite_scores(revisions).groupBy("transaction_id").agg(latest)
    return per_transaction.select("transaction_id", "latest.*")


def newer_scores(latest: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``latest_revisions`` rows that have no stored score or are newer than it.

    A stored score with a null ``scored_at`` was never revised, so any revision supersedes it.
    """
    revision = struct("scored_at", RAW_SCORE)
    current = col("_current")
    existing = stored.select("transaction_id", revision.alias("_current"))
    joined = latest.join(existing, "transaction_id", "left")
    return joined.filter(current.isNull() | (current < revision)).drop("_current")
