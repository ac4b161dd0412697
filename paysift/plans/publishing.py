"""Publish the analyst queue from built-in or external model scores."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from paysift.operators.queue import build_analyst_queue, join_scores
from paysift.operators.risk import CONTAMINATION, Contamination, outliers_with_risk
from paysift.operators.updates import latest_revisions, newer_scores
from paysift.schema import QUEUE_RANK, RAW_SCORE
from paysift.sources.scratch import checkpoint
from paysift.sources.warehouse import Warehouse


def publish_alerts(
    warehouse: Warehouse, alerts: DataFrame, scored_at: datetime | None = None
) -> DataFrame:
    """Overwrite the gold table with the ranked ``alerts`` and return its rows in rank order."""
    warehouse.queue.replace(build_analyst_queue(alerts, scored_at))
    return warehouse.queue.read().orderBy(QUEUE_RANK)


def publish_scores(
    warehouse: Warehouse,
    features: DataFrame,
    scores: DataFrame,
    contamination: Contamination = CONTAMINATION,
    scored_at: datetime | None = None,
) -> DataFrame:
    """Publish the outliers in ``scores`` that have a matching feature row.

    Risk and threshold are computed over all scores, so any new score can affect every alert.
    """
    outliers = outliers_with_risk(
        scores.select("transaction_id", RAW_SCORE), contamination
    )
    return publish_alerts(warehouse, join_scores(features, outliers), scored_at)


def import_scores(warehouse: Warehouse, scores: DataFrame) -> None:
    """Overwrite the score table with external scores, marked unrevised by a null ``scored_at``."""
    warehouse.scores.replace(
        scores.withColumn("scored_at", lit(None).cast("timestamp_ltz"))
    )


def republish_with_revisions(
    warehouse: Warehouse,
    revisions: DataFrame,
    contamination: Contamination = CONTAMINATION,
) -> DataFrame:
    """Upsert score revisions into the score table and republish the queue from it.

    Only revisions newer than the stored score apply, so this is idempotent and order-independent.
    """
    latest = checkpoint(latest_revisions(revisions))
    existing = warehouse.scores.matching(latest.select("transaction_id"))
    warehouse.scores.upsert(newer_scores(latest, existing))
    features = warehouse.features.by_key()
    scores = warehouse.scores.read()
    return publish_scores(warehouse, features, scores, contamination)
