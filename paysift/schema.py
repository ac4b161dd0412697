"""Column names and types for the bronze, silver, feature and gold layers."""

from collections.abc import Iterable

LABEL = "generated_scenario"
NORMAL_LABEL = "NORMAL"

IDENTITY_COLUMNS = ("transaction_id", "customer_id", "transaction_timestamp")
DETAIL_COLUMNS = ("amount_eur", "currency", "country", "transaction_type")
RECORD_FIELDS = (*IDENTITY_COLUMNS, *DETAIL_COLUMNS, LABEL)
CODE_FIELDS = ("currency", "country", "transaction_type", LABEL)
LINEAGE_COLUMNS = ("ingested_at", "source_file")

# Ingestion metadata stored in bronze alongside the record fields.
INGESTION_COLUMNS = (
    "raw_record",
    "is_broken",
    *LINEAGE_COLUMNS,
    "source_path",
    "run_no",
)
# Partition column of the stored tables, visible only to SQL readers.
PARTITION = "_part"

COUNT_FEATURES = (
    "transaction_count_1h",
    "transaction_count_24h",
    "is_new_country",
    "distinct_countries_24h",
)
FEATURES = ("amount_deviation_ratio", *COUNT_FEATURES)

RAW_SCORE = "anomaly_score_raw"
RISK_SCORE = "ml_risk_score"
OUTLIER_FLAG = "model_outlier_flag"
SCORE_COLUMNS = (RAW_SCORE, RISK_SCORE, OUTLIER_FLAG)
QUEUE_RANK = "analyst_queue_rank"

SILVER_COLUMNS = (*RECORD_FIELDS, *LINEAGE_COLUMNS)
FEATURE_COLUMNS = (*IDENTITY_COLUMNS, *DETAIL_COLUMNS, *FEATURES, LABEL)
ALERT_COLUMNS = (
    *IDENTITY_COLUMNS,
    RISK_SCORE,
    RAW_SCORE,
    OUTLIER_FLAG,
    *DETAIL_COLUMNS,
    *FEATURES,
)
QUEUE_COLUMNS = (QUEUE_RANK, *ALERT_COLUMNS, "scored_at")
ARRIVAL_COLUMNS = (*IDENTITY_COLUMNS, "country", "ingested_at")

# Column types are the same in silver and all downstream tables. Bronze record fields are strings.
COLUMN_TYPES = {
    "transaction_id": "string",
    "customer_id": "string",
    "transaction_timestamp": "timestamp_ltz",
    "amount_eur": "double",
    "currency": "string",
    "country": "string",
    "transaction_type": "string",
    LABEL: "string",
    "raw_record": "string",
    "is_broken": "boolean",
    "ingested_at": "timestamp_ltz",
    "source_file": "string",
    "source_path": "string",
    "run_no": "int",
    "status": "string",
    "records": "bigint",
    "amount_deviation_ratio": "double",
    "transaction_count_1h": "bigint",
    "transaction_count_24h": "bigint",
    "is_new_country": "int",
    "distinct_countries_24h": "int",
    RAW_SCORE: "double",
    RISK_SCORE: "double",
    OUTLIER_FLAG: "bigint",
    QUEUE_RANK: "int",
    "scored_at": "timestamp_ltz",
    "threshold": "double",
    "training_rows": "bigint",
}


def schema_ddl(columns: Iterable[str]) -> str:
    """Return a DDL schema string for the given columns."""
    return ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)
