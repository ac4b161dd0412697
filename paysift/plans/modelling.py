"""Jobs that train the forest on the stored feature table or score with a saved model."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from paysift.model.fitting import fit_forest, fit_with_threshold
from paysift.model.forest import Forest, ForestSettings
from paysift.model.report import build_run_report
from paysift.operators.risk import CONTAMINATION, Contamination, outliers_with_risk
from paysift.plans.layers import merge_into_silver
from paysift.plans.publishing import publish_alerts
from paysift.sources.scratch import checkpoint
from paysift.sources.warehouse import Warehouse


def train_and_publish(
    warehouse: Warehouse,
    settings: ForestSettings = ForestSettings(),
    contamination: Contamination = CONTAMINATION,
    scored_at: datetime | None = None,
) -> DataFrame:
    """Fit on the feature table, score every row, overwrite the queue and save the run report.

    Returns the stored queue in rank order.
    """
    features = warehouse.features.read()
    warehouse.scored.replace(fit_forest(features, settings).transform(features))
    scored = warehouse.scored.read()
    queue = publish_alerts(
        warehouse, outliers_with_risk(scored, contamination), scored_at
    )
    warehouse.model_report.replace(
        build_run_report(scored, warehouse.queue.read(), settings.features)
    )
    return queue


def save_model(warehouse: Warehouse, forest: Forest) -> None:
    """Overwrite the saved model atomically, so readers never see a partial model."""
    warehouse.model.replace(forest.to_table(warehouse.spark))


def load_model(warehouse: Warehouse) -> Forest:
    """Load the saved forest with its settings and threshold."""
    return Forest.from_table(warehouse.model.read())


def train_and_save(
    warehouse: Warehouse,
    settings: ForestSettings = ForestSettings(),
    contamination: Contamination = CONTAMINATION,
) -> None:
    """Fit a forest and its threshold on the feature table and save both."""
    save_model(
        warehouse,
        fit_with_threshold(warehouse.features.read(), settings, contamination),
    )


def score_delivery(warehouse: Warehouse, bronze: DataFrame, forest: Forest) -> None:
    """Merge new records into silver and features, and score the inserted rows with ``forest``.

    Each score is stored with the ``threshold`` and ``training_rows`` of the model that produced it.
    """

    def upsert_and_score(feature_updates: DataFrame) -> None:
        feature_updates = checkpoint(feature_updates)
        warehouse.features.upsert(feature_updates, checkpointed=True)
        flagged = forest.flag(feature_updates.filter("is_inserted"))
        training_rows = lit(forest.training_rows).cast("bigint")
        warehouse.delivery_scores.upsert(
            flagged.withColumn("training_rows", training_rows)
        )

    merge_into_silver(warehouse, bronze, upsert_and_score)
