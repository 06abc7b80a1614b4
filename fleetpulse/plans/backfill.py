"""Backfill job: reprocess a range of event dates from bronze, without modifying bronze."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULTS, Settings
from fleetpulse.operators.events import arranged_events, get_candidate_deliveries_since
from fleetpulse.operators.governance import filter_by_tenant
from fleetpulse.operators.lineage import DateRange
from fleetpulse.operators.quality import filter_clean_rows
from fleetpulse.plans.gold import run_gold
from fleetpulse.plans.history import log_changed_partitions, silver_write
from fleetpulse.sources.lake import Lake
from fleetpulse.sources.partitions import short_value
from fleetpulse.sources.scratch import materialized_compressed

LAYERS = ("silver", "gold")


def run_backfill(
    lake: Lake,
    date_range: DateRange,
    now: datetime,
    settings: Settings = DEFAULTS,
    *,
    layers: Collection[str] = LAYERS,
    tenant: str | None = None,
    bronze: DataFrame | None = None,
) -> int:
    """Overwrite the date range for one or all tenants in one pass; return the number of silver rows written.

    Other partitions are not rewritten, even if a correction moved an event across the range boundary.
    """
    if unknown_layers := set(layers) - set(LAYERS):
        raise ValueError(
            f"only {LAYERS} can be backfilled, not {sorted(unknown_layers)}"
        )
    with (
        lake.ledger.attempt("backfill", tenant_id=tenant) as attempt,
        silver_write(lake, "backfill", now, logged=settings.change_feed) as writer,
    ):
        partitions_in_range = lake.silver.partitions(
            {(day,) for day in date_range.days()}
        )
        existing_partitions = {
            (day, tenant_id)
            for day, tenant_id in partitions_in_range
            if short_value(tenant) in (None, tenant_id)
        }
        log_changed_partitions(lake, existing_partitions)
        if "silver" in layers:
            source_df = filter_by_tenant(
                lake.bronze.read() if bronze is None else bronze, tenant
            )
            clean_df = filter_clean_rows(source_df, now, settings.rules)
            with (
                arranged_events(
                    get_candidate_deliveries_since(
                        clean_df, date_range.start, by_ingest_date=bronze is None
                    ),
                    now,
                ) as events_df,
                materialized_compressed(
                    events_df.filter(date_range.holds("event_timestamp")), "events"
                ) as events_df,
            ):
                latest_ingests = (
                    events_df.groupBy(*lake.silver.partition_by)
                    .agg(F.max("_source_ingest_ts"))
                    .collect()
                )
                log_changed_partitions(
                    lake,
                    {(day, tenant_id) for day, tenant_id, _ in latest_ingests}
                    - existing_partitions,
                )
                writer.may_store(
                    max((ingest_ts for *_, ingest_ts in latest_ingests), default=None)
                )
                attempt.row_count = writer.replace_silver(
                    events_df, existing_partitions
                ).rows
    if "gold" in layers:
        run_gold(lake, now, settings)
    return attempt.row_count
