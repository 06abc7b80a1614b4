"""A single entry point for the end-to-end streaming pipeline."""

from dataclasses import replace
from datetime import datetime

from fleetpulse.config import DEFAULTS, Settings
from fleetpulse.session import map_concurrently
from fleetpulse.sources.lake import Lake
from fleetpulse.sources.landing import LandingZone
from fleetpulse.sources.scratch import materialized
from fleetpulse.streaming import alerts, gold, silver
from fleetpulse.streaming.ingest import run_stream_ingest
from fleetpulse.streaming.runner import Flow, MicroBatch, run_flow_from_bronze


def build_flows(settings: Settings) -> dict[str, Flow]:
    """Return all standalone streaming flows, keyed by name."""
    flows = (
        silver.build_append_flow(settings),
        silver.build_upsert_flow(settings),
        silver.EXPECTATION_METRICS,
        silver.DEDUPLICATED_EVENTS,
        gold.DEVICE_DAYS,
        gold.DEVICE_WINDOWS,
        gold.SERVICE_LEVEL,
        gold.REBOOTS,
        alerts.STORM_ALERTS,
        alerts.DEGRADED_RUNS,
    )
    return {flow.name: flow for flow in flows}


def build_combined_flow(settings: Settings = DEFAULTS) -> Flow:
    """Build a flow that writes append-only silver, then expectation metrics and three gold tables."""
    silver_flow = silver.build_append_flow(settings)
    downstream_flows = (
        silver.EXPECTATION_METRICS,
        gold.DEVICE_DAYS,
        gold.SERVICE_LEVEL,
        gold.REBOOTS,
    )

    def write_batch(lake: Lake, batch: MicroBatch) -> int:
        with materialized(batch.rows, "micro-batch") as batch_df:
            batch = replace(batch, rows=batch_df)
            appended_count = silver_flow.process(lake, batch)
            map_concurrently(
                lake.spark, lambda flow: flow.process(lake, batch), downstream_flows
            )
        return appended_count

    tables = tuple(
        name for flow in (silver_flow, *downstream_flows) for name in flow.tables
    )
    return Flow("stream_all", write_batch, tables=tables)


def run_stream_all(
    lake: Lake,
    landing: LandingZone,
    now: datetime,
    settings: Settings = DEFAULTS,
    dedicated: tuple[str, ...] = (),
) -> None:
    """Stream landing files into bronze, then bronze into append-only silver and three KPI tables.

    The second stream also processes rows ingested by the lanes of `dedicated` tenants.
    """
    run_stream_ingest(lake, landing, now, settings, dedicated=dedicated)
    run_flow_from_bronze(lake, build_combined_flow(settings), now)
