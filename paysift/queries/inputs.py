"""Shared query inputs, derived on demand from a directory of extracts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from paysift.history import BusyCustomers, find_busy_customers
from paysift.operators.cleaning import clean_table
from paysift.operators.features import behavior_features, sanitize_features
from paysift.operators.queue import scored_features
from paysift.operators.records import parse_bronze_records
from paysift.operators.risk import outliers_with_risk
from paysift.plans.layers import refresh_features, refresh_silver
from paysift.plans.publishing import import_scores, publish_alerts
from paysift.schema import FEATURES, LABEL
from paysift.sources.dataset import Dataset, repartition_for_parallelism
from paysift.sources.replay import land_files
from paysift.sources.scratch import new_scratch_path
from paysift.sources.warehouse import Warehouse

# Ingestion timestamp assigned to the archived landing files when appending them to existing data.
DELIVERY_TIME = datetime(2026, 5, 1, 6, tzinfo=UTC)


class Inputs(Dataset):
    """Builds query inputs. Nothing is cached: each method returns a new plan over the files."""

    def bronze(self) -> DataFrame:
        return repartition_for_parallelism(self.table("bronze_transactions"))

    def scores(self) -> DataFrame:
        return self.table("stored_scores")

    def lines(self) -> DataFrame:
        """Return the archived lines with the same schema as lines read from a landing directory."""
        return repartition_for_parallelism(self.table("landing_lines")).selectExpr(
            "raw_record", "file_name AS source_path", "file_name AS source_file"
        )

    def delivery(self) -> DataFrame:
        """Parse the archived lines into new bronze records."""
        return parse_bronze_records(self.lines(), DELIVERY_TIME)

    def landing_folder(self) -> str:
        """Write the archived lines to files in a new landing directory and return its path."""
        landing_dir = new_scratch_path(self.spark, "landing")
        land_files(self.table("landing_lines"), landing_dir)
        return landing_dir

    def busy(self) -> BusyCustomers:
        return find_busy_customers(self.table("bronze_transactions"))

    def silver(self) -> DataFrame:
        return clean_table(self.bronze())

    def features(self) -> DataFrame:
        return behavior_features(self.silver(), self.busy())

    def scored_features(self, risk_scores_df: DataFrame) -> DataFrame:
        return scored_features(self.silver(), risk_scores_df, self.busy())

    def model_input(self) -> DataFrame:
        return sanitize_features(
            self.features().select("transaction_id", LABEL, *FEATURES)
        )

    def warehouse_with_layers(self) -> Warehouse:
        """Create a scratch warehouse with the silver and feature tables populated."""
        warehouse = Warehouse.scratch(self.spark)
        refresh_silver(warehouse, self.bronze())
        refresh_features(warehouse)
        return warehouse

    def warehouse_with_features(self) -> Warehouse:
        """Create a scratch warehouse with only the feature table, for jobs that need no silver."""
        warehouse = Warehouse.scratch(self.spark)
        warehouse.features.replace(self.features())
        return warehouse

    def warehouse_with_scores(self) -> Warehouse:
        """Create a scratch warehouse with the feature and score tables populated."""
        warehouse = self.warehouse_with_features()
        import_scores(warehouse, self.scores())
        return warehouse

    def published_queue(self) -> DataFrame:
        """Publish alerts from the stored scores to a scratch warehouse; return its gold table."""
        warehouse = Warehouse.scratch(self.spark)
        publish_alerts(
            warehouse, self.scored_features(outliers_with_risk(self.scores()))
        )
        return warehouse.queue.read()
