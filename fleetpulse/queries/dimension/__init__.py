"""Queries on the SCD Type 2 device dimension: model, firmware and region history."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import dimension, firmware
from fleetpulse.operators.events import build_silver_events, build_stream_events
from fleetpulse.operators.lineage import DateRange
from fleetpulse.plans.dimension import (
    merge_devices,
    repair_dimension,
    run_nightly_merges,
)
from fleetpulse.queries.extract import AS_OF, DAY_AGO, WEEK_AGO, Extract
from fleetpulse.schemas import DEVICE_KEY, REQUIRED_FIELDS
from fleetpulse.sources.lake import Lake

# Time of the last merge included in the extract's dimension snapshot.
LAST_MERGE = WEEK_AGO

_OUTCOME_COLUMNS = (*DEVICE_KEY, "event_timestamp", "health_score", "reboot_flag")


def _build_lake_with_dimension(extract: Extract) -> Lake:
    lake = extract.new_lake()
    lake.device_dim.append(extract.table("device_dim"))
    return lake


def scd2_source(spark: SparkSession, folder: str) -> DataFrame:
    """Return each device's latest attributes for the initial dimension load."""
    return dimension.get_latest_versions(
        Extract(spark, folder).silver(dimension.EVENT_COLUMNS)
    )


def scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the dimension's full version history from events."""
    return dimension.build_version_history(
        Extract(spark, folder).silver(dimension.EVENT_COLUMNS)
    )


def device_latest_nonnull(spark: SparkSession, folder: str) -> DataFrame:
    """Return each device's latest non-null attributes on the streaming path."""
    events = build_stream_events(
        Extract(spark, folder).bronze(), AS_OF, dimension.EVENT_COLUMNS
    )
    return dimension.get_latest_known_attributes(events)


def device_dim_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dimension after a single merge of all events ingested since `LAST_MERGE`."""
    extract = Extract(spark, folder)
    lake = _build_lake_with_dimension(extract)
    merge_devices(
        lake,
        build_silver_events(
            extract.ingested(after=LAST_MERGE), AS_OF, dimension.EVENT_COLUMNS
        ),
    )
    return lake.device_dim.read()


def scd2_nightly_merges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dimension after running each pending nightly merge."""
    extract = Extract(spark, folder)
    lake = _build_lake_with_dimension(extract)
    run_nightly_merges(
        lake, DateRange(LAST_MERGE.date(), DAY_AGO.date()), AS_OF, extract.bronze()
    )
    return lake.device_dim.read()


def pit_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each event with its device's point-in-time attributes."""
    extract = Extract(spark, folder)
    events = extract.silver(REQUIRED_FIELDS)
    return dimension.with_attributes_at_event_time(events, extract.table("device_dim"))


def device_dim_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find devices with an invalid version history."""
    return dimension.audit(Extract(spark, folder).table("device_dim"))


def device_dim_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dimension after repairing invalid version histories."""
    lake = _build_lake_with_dimension(Extract(spark, folder))
    repair_dimension(lake)
    return lake.device_dim.read()


def health_by_device_attrs(spark: SparkSession, folder: str) -> DataFrame:
    """Compare health by model, firmware and region as of event time."""
    extract = Extract(spark, folder)
    events = extract.silver([*_OUTCOME_COLUMNS, "throughput_mbps_down", "error_count"])
    return dimension.health_by_attributes(events, extract.table("device_dim"))


def firmware_rollout_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tenant's start-of-day firmware distribution for the 31 days ending at `LAST_MERGE`."""
    dates = DateRange(LAST_MERGE.date() - timedelta(days=30), LAST_MERGE.date())
    return firmware.compute_rollout(Extract(spark, folder).table("device_dim"), dates)


def firmware_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare health and reboots in the three days before and after each firmware version transition."""
    extract = Extract(spark, folder)
    return firmware.compute_change_impact(
        extract.silver(_OUTCOME_COLUMNS), extract.table("device_dim")
    )
