"""Table definitions for a deployment, grouped under a single catalog namespace."""

import re
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession

from paysift.schema import (
    ARRIVAL_COLUMNS,
    COUNT_FEATURES,
    INGESTION_COLUMNS,
    FEATURE_COLUMNS,
    FEATURES,
    IDENTITY_COLUMNS,
    LINEAGE_COLUMNS,
    OUTLIER_FLAG,
    RAW_SCORE,
    RECORD_FIELDS,
    SILVER_COLUMNS,
    schema_ddl,
)
from paysift.sources.scratch import new_scratch_path
from paysift.sources.tables import BucketedTable, StreamTable, Table

_BRONZE_SCHEMA = ", ".join(
    [*(f"{name} string" for name in RECORD_FIELDS), schema_ddl(INGESTION_COLUMNS)]
)
_ARRIVAL_COLUMNS = (*ARRIVAL_COLUMNS, *COUNT_FEATURES)
_SCORE_COLUMNS = ("transaction_id", RAW_SCORE, "scored_at")
_LIVE_ALERT_COLUMNS = (*IDENTITY_COLUMNS, "amount_eur", RAW_SCORE)
_QUALITY_KEY = ("source_path", "status")
_QUALITY_COLUMNS = (*_QUALITY_KEY, *LINEAGE_COLUMNS, "records")
_DELIVERY_SCORE_COLUMNS = (
    *IDENTITY_COLUMNS,
    *FEATURES,
    RAW_SCORE,
    "threshold",
    OUTLIER_FLAG,
    "training_rows",
)


class Warehouse:
    """A catalog namespace and its tables. The namespace is created at ``location`` if missing.

    All state is stored in the namespace's folder, so later runs need no persistent catalog.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ):
        if not re.fullmatch(r"\w+(\.\w+)?", namespace):
            raise ValueError(f"{namespace!r} is not a plain [catalog.]namespace name")
        if location and re.search(r"['`{}\[\]*?,\\]", location):
            raise ValueError(
                f"the location {location!r} must hold no quotes or glob characters"
            )
        location_clause = f"LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} {location_clause}")
        self.spark, self.namespace = spark, namespace
        self.location = unquote(
            spark.catalog.getDatabase(namespace).locationUri
        ).rstrip("/")

        self.bronze = StreamTable(*self._place("bronze_transactions"), _BRONZE_SCHEMA)
        self.quarantine = Table(*self._place("quarantined_records"))
        self.silver = self._bucketed(
            "silver_transactions", SILVER_COLUMNS, "ingested_at"
        )
        self.features = self._bucketed("customer_behavior_features", FEATURE_COLUMNS)
        self.model = Table(*self._place("isolation_forest"))
        self.scored = Table(*self._place("scored_transactions"))
        self.model_report = Table(*self._place("model_report"))
        self.scores = self._bucketed("transaction_scores", _SCORE_COLUMNS, "scored_at")
        self.queue = Table(*self._place("gold_analyst_queue"))
        self.delivery_scores = self._bucketed(
            "delivery_scores", _DELIVERY_SCORE_COLUMNS
        )
        self.alerts = self._bucketed("live_alerts", _LIVE_ALERT_COLUMNS)
        self.arrival_features = self._bucketed(
            "arrival_features", _ARRIVAL_COLUMNS, "ingested_at"
        )
        self.quality_counts = BucketedTable(
            *self._place("quality_counts"),
            _QUALITY_COLUMNS,
            "ingested_at",
            _QUALITY_KEY,
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint folder for a single trial run."""
        return cls(spark, *new_scratch_namespace(spark))

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location of the named stream."""
        return f"{self.location}/progress/{stream_name}"

    def tables(self) -> list[Table]:
        return [table for table in vars(self).values() if isinstance(table, Table)]

    def drop_own_superseded(self) -> None:
        """Delete superseded folders written by this run. Folders from earlier runs are kept."""
        for table in self.tables():
            table.drop_own_superseded()

    def _bucketed(
        self,
        table_name: str,
        columns: Sequence[str],
        time_column: str = "transaction_timestamp",
    ) -> BucketedTable:
        return BucketedTable(*self._place(table_name), columns, time_column)

    def _place(self, table_name: str) -> tuple[SparkSession, str, str]:
        return (
            self.spark,
            f"{self.namespace}.{table_name}",
            f"{self.location}/{table_name}",
        )


def new_scratch_namespace(spark: SparkSession) -> tuple[str, str]:
    """Return a unique name and location for a scratch namespace, without creating it."""
    return f"paysift_{uuid.uuid4().hex[:12]}", new_scratch_path(spark, "warehouse")
