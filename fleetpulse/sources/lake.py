"""Data lake table definitions for one deployment, under a single root directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse import schemas
from fleetpulse.operators.rollups import (
    DEVICE_DAILY_ROLLUP,
    DEVICE_HOURLY_ROLLUP,
    DEVICE_WINDOW_ROLLUP,
)
from fleetpulse.schemas import MICRO_BATCH_METADATA, PROCESSING_METADATA, Schema
from fleetpulse.session import map_concurrently
from fleetpulse.sources.evolving import EvolvingTable
from fleetpulse.sources.files import FileSystem
from fleetpulse.sources.ledger import Ledger
from fleetpulse.sources.table import Table

BY_INGEST_DATE = ("_ingest_date",)
BY_DATE = ("event_date",)
BY_DATE_AND_TENANT = ("event_date", "tenant_id")
BY_VERSION = ("_version",)
DEVICE_AND_TIME = ("device_id", "event_timestamp")


class Lake:
    """Registry of table names, schemas and storage layouts. Tables are created on first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.fs = FileSystem(spark, root)
        self.root = self.fs.qualified(root)
        self.ledger = Ledger(spark, f"{self.root}/ops/batch_control")

        def define_table(
            name: str, schema: Schema, partition_by=(), cluster_by=()
        ) -> Table:
            return Table(spark, f"{self.root}/{name}", schema, partition_by, cluster_by)

        def define_gold_table(name: str, schema: Schema, *cluster_by: str) -> Table:
            return define_table(
                f"gold/{name}",
                {**schema, **PROCESSING_METADATA},
                BY_DATE_AND_TENANT,
                cluster_by,
            )

        def define_stream_table(
            name: str, schema: Schema, partition_by=BY_DATE_AND_TENANT
        ) -> Table:
            cluster_by = tuple(column for column in DEVICE_AND_TIME if column in schema)
            return define_table(
                f"stream/{name}",
                {**schema, **MICRO_BATCH_METADATA},
                partition_by,
                cluster_by,
            )

        self.bronze = EvolvingTable(
            spark,
            f"{self.root}/bronze/raw_telemetry",
            schemas.BRONZE,
            (*BY_INGEST_DATE, "tenant_id"),
            DEVICE_AND_TIME,
        )
        self.ingest_errors = define_table(
            "bronze/ingest_errors", schemas.INGEST_ERRORS, BY_INGEST_DATE
        )
        self.ingested_files = define_table(
            "bronze/ingested_files", schemas.INGESTED_FILES
        )

        self.silver = define_table(
            "silver/device_events", schemas.SILVER, BY_DATE_AND_TENANT, DEVICE_AND_TIME
        )
        self.quarantine = define_table(
            "silver/quarantine", schemas.QUARANTINE, BY_INGEST_DATE
        )
        self.change_feed = define_table(
            "silver/change_feed", schemas.CHANGE_METADATA | schemas.SILVER, BY_VERSION
        )
        self.quarantine_changes = define_table(
            "silver/quarantine_changes",
            schemas.CHANGE_METADATA | schemas.QUARANTINE,
            BY_VERSION,
        )
        self.replay_verdicts = define_table(
            "silver/replay_verdicts",
            schemas.REPLAY_RESULTS | {"_ingest_date": "string"},
            BY_INGEST_DATE,
        )
        self.device_dim = define_table(
            "silver/device_dim",
            schemas.DEVICE_DIM,
            ("tenant_id",),
            ("device_id", "valid_from"),
        )

        self.device_health_daily = define_gold_table(
            "device_health_daily", schemas.DEVICE_HEALTH_DAILY, "device_id"
        )
        self.tenant_sla_hourly = define_gold_table(
            "tenant_sla_hourly", schemas.TENANT_SLA_HOURLY, "event_hour"
        )
        self.reboot_events = define_gold_table(
            "reboot_events", schemas.REBOOT_EVENTS, *DEVICE_AND_TIME
        )
        self.network_performance_daily = define_gold_table(
            "network_performance_daily", schemas.NETWORK_PERFORMANCE_DAILY
        )
        self.network_sketches = define_table(
            "gold/network_sketches", schemas.NETWORK_SKETCHES, BY_DATE
        )

        self.stream_silver = define_stream_table("device_events", schemas.STREAM_SILVER)
        self.critical_rows = define_stream_table(
            "critical_rows", schemas.QUARANTINE, BY_INGEST_DATE
        )
        self.review_rows = define_stream_table(
            "review_rows", schemas.QUARANTINE, BY_INGEST_DATE
        )
        self.drop_counts = define_stream_table(
            "drop_counts", schemas.DROP_COUNTS, BY_INGEST_DATE
        )
        self.expectation_metrics = define_stream_table(
            "expectation_metrics", schemas.EXPECTATION_METRICS, ()
        )
        self.first_deliveries = define_stream_table(
            "first_deliveries", schemas.BRONZE, (*BY_INGEST_DATE, "tenant_id")
        )
        self.stream_device_days = define_stream_table(
            "device_health_daily", DEVICE_DAILY_ROLLUP.schema
        )
        self.stream_device_hours = define_stream_table(
            "device_hours", DEVICE_HOURLY_ROLLUP.schema
        )
        self.stream_sla_hourly = define_stream_table(
            "tenant_sla_hourly", schemas.STREAM_SLA_HOURLY
        )
        self.stream_reboot_events = define_stream_table(
            "reboot_events", schemas.REBOOT_EVENTS
        )
        self.device_kpis_5min = define_stream_table(
            "device_kpis_5min", DEVICE_WINDOW_ROLLUP.schema
        )
        self.live_device_windows = define_stream_table(
            "live_device_windows", DEVICE_WINDOW_ROLLUP.published, BY_DATE
        )
        self.late_windows = define_stream_table(
            "late_windows", schemas.LATE_WINDOWS, ()
        )
        self.reboot_instants = define_stream_table(
            "reboot_instants", schemas.DEVICE_EVENT_TIMES
        )
        self.storm_alerts = define_stream_table(
            "reboot_storm_alerts", schemas.REBOOT_STORM_ALERTS
        )
        self.unhealthy_instants = define_stream_table(
            "unhealthy_instants", schemas.DEVICE_EVENT_TIMES
        )
        date_cols = {"start_date": "string", "end_date": "string"}
        self.degraded_runs = define_stream_table(
            "degraded_runs", schemas.EPISODES | date_cols, (*date_cols, "tenant_id")
        )

        self.silver_progress = define_table(
            "ops/silver_progress", schemas.SILVER_PROGRESS
        )
        self.silver_versions = define_table(
            "ops/silver_versions", schemas.SILVER_VERSIONS
        )
        self.changed_partitions = define_table(
            "ops/changed_partitions", schemas.CHANGED_PARTITIONS
        )
        self.table_sizes = define_table("ops/table_sizes", schemas.TABLE_SIZES)

    def declared(self) -> dict[str, Table]:
        """Return all declared tables, including those not yet written, keyed by attribute name."""
        return {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, Table)
        }

    def table(self, name: str) -> Table:
        """Look up a table by attribute name."""
        return self.declared()[name]

    def tables(self) -> dict[str, Table]:
        """Return the tables that exist in storage, keyed by attribute name."""
        return {
            name: table
            for name, table in self.declared().items()
            if self.fs.exists(table.path)
        }

    def load(self, **table_dfs: DataFrame) -> None:
        """Concurrently append each DataFrame to the table named by its keyword."""
        map_concurrently(
            self.spark, lambda name: self.table(name).append(table_dfs[name]), table_dfs
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root}/checkpoints/{stream_name}"
