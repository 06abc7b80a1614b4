"""Multi-tenant device telemetry on Spark: ingestion, validation, history, KPIs and table maintenance."""

__version__ = "0.1.0"
