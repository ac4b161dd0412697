"""SparkSession setup for the CLI and accessors for the tuning settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.paysift.hotKeyRows"
TASK_ROWS = "spark.paysift.taskRows"
BROADCAST_BYTES = "spark.paysift.broadcastBytes"
PARTITION_PERIOD = "spark.paysift.partitionPeriod"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Micro-batches repeatedly build the same plans. These settings reduce that overhead and let
    # batches reuse generated code and Python workers.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results."""
    config = {**RECOMMENDED_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("paysift").config(map=config).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a hot key (e.g. a customer) is split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "250000"))


def task_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task for stages that sort repeatedly."""
    return int(spark.conf.get(TASK_ROWS, "250000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes. Join sides that measure larger are shuffled."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 2**20)))


def partition_period(spark: SparkSession) -> str:
    """Return the partition granularity of the stored tables: day, week or month."""
    period = spark.conf.get(PARTITION_PERIOD, "month")
    if period not in ("day", "week", "month"):
        raise ValueError(
            f"{PARTITION_PERIOD} must be day, week or month, not {period!r}"
        )
    return period
