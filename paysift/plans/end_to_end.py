"""End-to-end pipeline entry points that start from a landing folder."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from paysift.model.forest import ForestSettings
from paysift.operators.risk import CONTAMINATION, Contamination
from paysift.plans.layers import ingest, refresh_features, refresh_silver
from paysift.plans.modelling import train_and_publish
from paysift.sources.warehouse import Warehouse


def rebuild_layers(
    spark: SparkSession,
    landing_folder: str,
    namespace: str,
    location: str | None = None,
    infer_fields: bool = True,
) -> DataFrame:
    """Rebuild bronze, silver and features from all landed files and return the feature table.

    All records share one ingestion timestamp, so the result is independent of file read order.
    """
    warehouse = Warehouse(spark, namespace, location)
    now = datetime.now(UTC)
    bronze = ingest(
        warehouse, landing_folder, now, infer_fields=infer_fields, from_scratch=True
    )
    refresh_silver(warehouse, bronze)
    return refresh_features(warehouse)


def run_detection(
    spark: SparkSession,
    landing_folder: str,
    namespace: str,
    location: str | None = None,
    settings: ForestSettings = ForestSettings(),
    contamination: Contamination = CONTAMINATION,
    ingested_at: datetime | None = None,
    infer_fields: bool = True,
) -> DataFrame:
    """Ingest new files, refresh silver and features, fit, score, then publish and return the queue.

    Ingestion tracks processed files and every later stage overwrites its table, so a run
    interrupted at any point can be completed by rerunning it. With ``infer_fields``, new source
    fields become typed bronze columns but are not propagated downstream.
    """
    warehouse = Warehouse(spark, namespace, location)
    bronze = ingest(warehouse, landing_folder, ingested_at, infer_fields=infer_fields)
    refresh_silver(warehouse, bronze)
    refresh_features(warehouse)
    return train_and_publish(warehouse, settings, contamination)
