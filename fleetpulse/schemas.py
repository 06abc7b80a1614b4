"""Table schemas, defined as ordered mappings from column name to Spark SQL type."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]


class SchemaMismatchError(ValueError):
    """Raised when a schema column is missing from a DataFrame or has the wrong type."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers and `from_json`."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in schema.items()
    )


def select_fields(schema: Schema, *names: str) -> dict[str, str]:
    """Return the named fields of a schema, in the order given."""
    return {name: schema[name] for name in names}


def conform(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns from `df` without casting. Raise on missing columns or type mismatches."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in schema.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df.selectExpr(*(f"`{name}`" for name in schema))


# Fields of the JSON payload that a device sends.
EVENT = {
    "event_id": "string",
    "tenant_id": "string",
    "device_id": "string",
    "device_model": "string",
    "firmware_version": "string",
    "event_timestamp": "timestamp_ntz",
    "signal_strength_dbm": "int",
    "throughput_mbps_down": "double",
    "throughput_mbps_up": "double",
    "connected_clients": "int",
    "cpu_utilization_pct": "double",
    "memory_utilization_pct": "double",
    "channel_utilization_pct_2g": "double",
    "channel_utilization_pct_5g": "double",
    "uptime_seconds": "bigint",
    "reboot_flag": "boolean",
    "error_codes": "array<string>",
    "geo_region": "string",
}
REQUIRED_FIELDS = ("event_id", "tenant_id", "device_id", "event_timestamp")

# Device ids are unique only within a tenant.
DEVICE_KEY = ("tenant_id", "device_id")
DEVICE_ATTRIBUTES = ("device_model", "firmware_version", "geo_region")

# ---- Landing and bronze

LANDING_LINES = {
    "file_path": "string",
    "line_no": "bigint",
    "arrived_at": "timestamp_ntz",
    "line_text": "string",
}
INGEST_METADATA = {
    "_ingest_timestamp": "timestamp_ntz",
    "_source_file": "string",
    "_ingest_date": "string",
}
BRONZE = EVENT | INGEST_METADATA
INGEST_ERRORS = (
    select_fields(EVENT, *DEVICE_KEY)
    | {"reason": "string", "line_text": "string"}
    | INGEST_METADATA
)
INGESTED_FILES = INGEST_METADATA | {"lane": "string", "is_complete": "boolean"}

# ---- Silver

SILVER = {
    **select_fields(
        EVENT,
        "event_id",
        *DEVICE_KEY,
        "device_model",
        "firmware_version",
        "event_timestamp",
    ),
    "event_date": "string",
    "event_hour": "int",
    "signal_strength_dbm": "int",
    "signal_quality_bucket": "string",
    "throughput_mbps_down": "double",
    "throughput_mbps_up": "double",
    "throughput_ratio": "double",
    "connected_clients": "int",
    "cpu_utilization_pct": "double",
    "memory_utilization_pct": "double",
    "health_score": "double",
    "reboot_flag": "boolean",
    "error_count": "int",
    "geo_region": "string",
    "_source_ingest_ts": "timestamp_ntz",
    "_processed_timestamp": "timestamp_ntz",
}
# Subset of silver columns that identifies an event and the delivery it came from.
EVENT_SUMMARY_COLUMNS = (
    *REQUIRED_FIELDS,
    "event_date",
    "throughput_mbps_down",
    "health_score",
    "_source_ingest_ts",
)
QUARANTINE = BRONZE | {
    "_dq_failed_rules": "array<string>",
    "_quarantined_at": "timestamp_ntz",
}
# Results of the latest quarantine replay.
REPLAY_RESULTS = {
    **select_fields(BRONZE, *REQUIRED_FIELDS, "_ingest_timestamp"),
    "first_failed_rules": "string",
    "failed_rules": "string",
    "released": "boolean",
}
# Metadata columns added to change log rows. `_version` is `version` as a partition directory name.
CHANGE_METADATA = {"version": "int", "change_type": "string", "_version": "string"}
# History of writes to silver. A null version means the write is not in the change log.
SILVER_VERSIONS = {
    "version": "int",
    "operation": "string",
    "written_at": "timestamp_ntz",
    "entered_at": "timestamp_ntz",
    "is_applied": "boolean",
    "read_through": "timestamp_ntz",
}
# Ingest timestamps processed by completed silver runs, with the file count of each when it was read.
# `may_reach` is recorded before any write begins and is the latest ingest timestamp it could store.
SILVER_PROGRESS = {
    "read_through": "timestamp_ntz",
    "files": "bigint",
    "version": "int",
    "may_reach": "timestamp_ntz",
}
CHANGED_PARTITIONS = {
    "event_date": "string",
    "tenant_id": "string",
    "logged_at": "timestamp_ntz",
}
DEVICE_DIM = {
    "device_sk": "string",
    **select_fields(EVENT, "device_id", "tenant_id", *DEVICE_ATTRIBUTES),
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "is_current": "boolean",
    "row_hash": "string",
}

# ---- Gold; persisted tables also include PROCESSING_METADATA.

PROCESSING_METADATA = select_fields(SILVER, "_processed_timestamp")
DEVICE_HEALTH_DAILY = {
    **select_fields(SILVER, *DEVICE_KEY, "event_date"),
    "event_count": "bigint",
    "avg_health_score": "double",
    "min_health_score": "double",
    "max_health_score": "double",
    "avg_signal_dbm": "double",
    "avg_throughput_down_mbps": "double",
    "avg_throughput_up_mbps": "double",
    "avg_connected_clients": "double",
    "peak_connected_clients": "int",
    "reboot_count": "bigint",
    "total_errors": "bigint",
    "poor_signal_events": "bigint",
    "unusable_signal_events": "bigint",
}
TENANT_SLA_HOURLY = {
    **select_fields(SILVER, "tenant_id", "event_date", "event_hour"),
    "active_devices": "bigint",
    "healthy_devices": "bigint",
    "avg_tenant_health_score": "double",
    "healthy_device_pct": "double",
}
REBOOT_EVENTS = {
    **select_fields(SILVER, *DEVICE_KEY, "event_date", "event_timestamp"),
    **select_fields(SILVER, "firmware_version", "device_model", "geo_region"),
}
NETWORK_PERFORMANCE_DAILY = {
    **select_fields(SILVER, "tenant_id", "event_date"),
    "active_devices": "bigint",
    "throughput_down_p50_mbps": "double",
    "throughput_down_p95_mbps": "double",
    "throughput_down_p99_mbps": "double",
    "avg_signal_dbm": "double",
    "signal_dbm_p05": "int",
    "excellent_signal_events": "bigint",
    "poor_signal_events": "bigint",
}
NETWORK_SKETCHES = {
    **select_fields(SILVER, "tenant_id", "event_date"),
    "event_count": "bigint",
    "device_sketch": "binary",
    "throughput_sketch": "binary",
}

# ---- Streaming; MICRO_BATCH_METADATA lets a restarted stream identify batches it has already written.

MICRO_BATCH_METADATA = {"_batch_id": "bigint"}
STREAM_SILVER = {
    **EVENT,
    "_source_ingest_ts": "timestamp_ntz",
    **select_fields(BRONZE, "_source_file", "_ingest_date"),
    **select_fields(
        SILVER, "event_date", "event_hour", "signal_quality_bucket", "throughput_ratio"
    ),
    **select_fields(SILVER, "error_count", "_processed_timestamp"),
}
EXPECTATION_METRICS = {
    "expectation": "string",
    "policy": "string",
    "passed_rows": "bigint",
    "failed_rows": "bigint",
}
DROP_COUNTS = {
    **select_fields(BRONZE, "tenant_id", "_ingest_date"),
    "ingest_hour": "timestamp_ntz",
    "is_critical": "boolean",
    "failed_rules": "string",
    "rows": "bigint",
}
# Number of device windows dropped per micro-batch because the watermark had already closed them.
LATE_WINDOWS = {"triggered_at": "string", "late_windows": "bigint"}
STREAM_SLA_HOURLY = {
    **select_fields(SILVER, "tenant_id", "event_date", "event_hour"),
    **select_fields(
        TENANT_SLA_HOURLY, "active_devices", "healthy_devices", "healthy_device_pct"
    ),
}
DEVICE_EVENT_TIMES = select_fields(SILVER, *DEVICE_KEY, "event_date", "event_timestamp")
REBOOT_STORM_ALERTS = {
    **select_fields(SILVER, *DEVICE_KEY, "event_date"),
    "reboot_count": "bigint",
    "first_reboot_at": "timestamp_ntz",
    "storm_at": "timestamp_ntz",
    "last_reboot_at": "timestamp_ntz",
}
EPISODES = {
    **select_fields(SILVER, *DEVICE_KEY),
    "episode_start": "timestamp_ntz",
    "episode_end": "timestamp_ntz",
    "reading_count": "bigint",
    "min_health_score": "double",
}

# ---- Operations

LEDGER = {
    "batch_id": "string",
    "layer": "string",
    "tenant_id": "string",
    "status": "string",
    "row_count": "bigint",
    "started_at": "timestamp_ntz",
    "completed_at": "timestamp_ntz",
    "duration_ms": "bigint",
    "error_message": "string",
}
OUTCOMES = select_fields(
    LEDGER, "batch_id", "layer", "status", "row_count", "completed_at", "error_message"
)
FILE_LISTING = {
    "file_path": "string",
    "table_name": "string",
    "partition_date": "string",
    "tenant_id": "string",
    "size_bytes": "bigint",
    "modified_at": "timestamp_ntz",
    "removed_at": "timestamp_ntz",
}
TABLE_SIZES = {
    "table_name": "string",
    "num_files": "bigint",
    "size_bytes": "bigint",
    "size_gb": "double",
    "last_modified": "timestamp_ntz",
    "reclaimable_bytes": "bigint",
    "observed_at": "timestamp_ntz",
}
ERASURE_REQUESTS = {
    "request_id": "bigint",
    **select_fields(EVENT, *DEVICE_KEY),
    "requested_at": "timestamp_ntz",
}
TENANTS = {
    "tenant_id": "string",
    "tenant_name": "string",
    "sla_minutes": "int",
    "retention_days": "int",
}
TENANT_GRANTS = {"reader_group": "string", "tenant_id": "string"}
