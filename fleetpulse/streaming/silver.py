"""Streaming bronze-to-silver flows: append with expectations, upsert, and deduplicate."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULTS, Settings
from fleetpulse.functions.rules import EXPECTATIONS, Severity, filter_by_severity
from fleetpulse.operators.events import EVENT_KEY, build_stream_events
from fleetpulse.operators.quality import (
    filter_clean_rows,
    drop_counts,
    dropped_rows,
    expectation_counts,
    quarantined_rows,
    quality_aggregates,
)
from fleetpulse.plans.history import silver_write
from fleetpulse.plans.silver import load_rows, raise_if_critical
from fleetpulse.schemas import BRONZE
from fleetpulse.session import map_concurrently
from fleetpulse.sources.lake import Lake
from fleetpulse.sources.scratch import materialized
from fleetpulse.streaming.runner import Flow, MicroBatch


def _record_expectations(lake: Lake, batch: MicroBatch) -> int:
    """Record the micro-batch's pass and fail counts for each expectation."""
    return batch.append(
        lake.expectation_metrics, expectation_counts(batch.rows, batch.now)
    ).rows


EXPECTATION_METRICS = Flow(
    "stream_expectations", _record_expectations, tables=("expectation_metrics",)
)


def _append_events(lake: Lake, batch: MicroBatch, settings: Settings) -> int:
    bronze, now = batch.rows, batch.now
    if settings.fail_on_critical:
        raise_if_critical(
            bronze.agg(*quality_aggregates(now, EXPECTATIONS)).first(), EXPECTATIONS
        )
    outputs = [
        (lake.stream_silver, build_stream_events(bronze, now)),
        (
            lake.critical_rows,
            quarantined_rows(
                bronze, now, filter_by_severity(EXPECTATIONS, Severity.CRITICAL)
            ),
        ),
    ]
    if settings.review_dropped_rows:
        outputs += [
            (lake.review_rows, dropped_rows(bronze, now)),
            (lake.drop_counts, drop_counts(bronze, now)),
        ]
    return map_concurrently(lake.spark, lambda output: batch.append(*output), outputs)[
        0
    ].rows


def build_append_flow(settings: Settings = DEFAULTS) -> Flow:
    """Build a flow that enriches and appends rows that pass expectations, and quarantines critical rows.

    There is no deduplication or late-data cutoff. With `fail_on_critical`, a critical row fails the
    stream before any of its micro-batch is written. With `review_dropped_rows`, other invalid rows
    go to `review_rows`, and `drop_counts` stores the counts for `quality.summarize_dropped_rows`.
    """
    write_batch = partial(_append_events, settings=settings)
    return Flow("stream_silver", write_batch, tables=("stream_silver", "critical_rows"))


def build_upsert_flow(settings: Settings = DEFAULTS) -> Flow:
    """Build a flow that runs the silver job's upsert on each micro-batch. Batches may arrive in any order."""

    def upsert_batch(lake: Lake, batch: MicroBatch) -> int:
        with silver_write(
            lake, "stream_upsert", batch.now, logged=settings.change_feed
        ) as write:
            result = load_rows(write, batch.rows, settings, repeat=batch.may_be_replay)
        return result.rows_inserted + result.rows_updated

    return Flow("stream_upsert", upsert_batch, tables=("silver", "quarantine"))


def _filter_clean_rows_with_id(bronze: DataFrame, now: datetime) -> DataFrame:
    return filter_clean_rows(bronze, now).filter("event_id IS NOT NULL")


def _append_deduplicated_events(lake: Lake, batch: MicroBatch) -> int:
    """Append the earliest record of each new event. The target table is the only deduplication state."""
    payload_columns = [
        name for name in BRONZE if name not in (*EVENT_KEY, "_ingest_timestamp")
    ]
    deduplicated_df = (
        batch.rows.groupBy(*EVENT_KEY)
        .agg(F.min(F.struct("_ingest_timestamp", *payload_columns)).alias("first"))
        .select(*EVENT_KEY, "first.*")
    )
    target_table = lake.first_deliveries
    target_table.recover()
    if not target_table.exists():
        return target_table.append(batch.tagged(deduplicated_df)).rows
    with materialized(deduplicated_df, "deliveries") as candidates_df:
        tenant_ids = [
            row.tenant_id
            for row in candidates_df.select("tenant_id").distinct().collect()
        ]
        existing_keys_df = (
            target_table.read()
            .filter(F.col("tenant_id").isin(tenant_ids))
            .select(*EVENT_KEY)
        )
        # Keep the batch on the right side of the semi join so that Spark can broadcast it when small.
        duplicate_keys_df = existing_keys_df.join(
            candidates_df, [*EVENT_KEY], "left_semi"
        )
        return target_table.append(
            batch.tagged(
                candidates_df.join(duplicate_keys_df, [*EVENT_KEY], "left_anti")
            )
        ).rows


DEDUPLICATED_EVENTS = Flow(
    "stream_dedupe", _append_deduplicated_events, _filter_clean_rows_with_id
)
