"""Silver job: validate new bronze rows, quarantine the invalid ones and upsert the rest."""

import logging
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULTS, Settings
from fleetpulse.functions.clock import timestamp_literal
from fleetpulse.functions.rules import Rule, Severity, filter_by_severity
from fleetpulse.operators.events import arranged_events
from fleetpulse.operators.layout import as_is
from fleetpulse.operators.lineage import DateRange
from fleetpulse.operators.quality import (
    filter_clean_rows,
    quarantined_rows,
    quality_aggregates,
)
from fleetpulse.plans.history import SilverTransaction, silver_write
from fleetpulse.plans.maintenance import compact
from fleetpulse.plans.upsert import UpsertResult, upsert
from fleetpulse.session import run_concurrently
from fleetpulse.sources.lake import Lake
from fleetpulse.sources.scratch import materialized_compressed

log = logging.getLogger(__name__)


class CriticalViolationError(RuntimeError):
    """Raised when a load is rejected because some of its rows violate a CRITICAL rule."""


@dataclass(frozen=True)
class LoadResult:
    """Metrics from loading a batch of bronze rows."""

    rows_read: int = 0
    rows_quarantined: int = 0
    rows_inserted: int = 0
    rows_updated: int = 0
    newest_ingest: datetime | None = None
    violations: Mapping[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class SilverRunResult(LoadResult):
    """Load metrics, plus the high-water mark above which bronze was read."""

    high_water_mark: datetime | None = None


def raise_if_critical(metrics: Row, rules: Sequence[Rule]) -> None:
    """Raise `CriticalViolationError` if the `quality_aggregates` metrics show a CRITICAL rule violation."""
    error_messages = [
        f"{metrics[rule.name]} rows break {rule.name}. {rule.description}"
        for rule in filter_by_severity(rules, Severity.CRITICAL)
        if metrics[rule.name]
    ]
    if error_messages:
        raise CriticalViolationError(" ".join(error_messages))


def high_water_mark(lake: Lake) -> tuple[datetime | None, bool]:
    """Return the latest ingest time loaded by completed runs, and whether later rows may already be stored.

    A failed run or a backfill can leave later rows partially loaded. No event data files are read.
    """
    progress = lake.silver_progress
    progress.recover()
    if not progress.exists():
        return None, lake.silver.exists() or lake.quarantine.exists()
    watermark, ingest_upper_bound = (
        progress.read().agg(F.max("read_through"), F.max("may_reach")).first()
    )
    return watermark, watermark is None or (ingest_upper_bound or watermark) > watermark


def _find_unprocessed_ingests(lake: Lake) -> list[dict]:
    """Return one entry per ingest batch that has files not yet processed by a silver run."""
    if not lake.ingested_files.exists():
        return []
    ingests_df = (
        lake.ingested_files.read()
        .filter("is_complete")
        .groupBy(F.col("_ingest_timestamp").alias("read_through"))
        .agg(F.count("*").alias("files"))
    )
    unprocessed_df = ingests_df.join(
        lake.silver_progress.read(), ingests_df.columns, "left_anti"
    )
    return [ingest.asDict() for ingest in unprocessed_df.collect()]


def run_silver(
    lake: Lake,
    now: datetime,
    settings: Settings = DEFAULTS,
    bronze: DataFrame | None = None,
) -> SilverRunResult:
    """Process the rows above the high-water mark, from `bronze` if given or else the lake's bronze table.

    A slow ingest can finish after the high-water mark has passed its timestamp. The mark is then rewound to include it.
    """
    with (
        lake.ledger.attempt("silver") as attempt,
        silver_write(lake, "silver", now, logged=settings.change_feed) as txn,
    ):
        watermark, may_overlap = high_water_mark(lake)
        txn.read_through = watermark
        unprocessed_ingests = _find_unprocessed_ingests(lake) if bronze is None else []
        min_unprocessed_time = min(
            (ingest["read_through"] for ingest in unprocessed_ingests),
            default=datetime.max,
        )
        if watermark and min_unprocessed_time <= watermark:
            watermark, may_overlap = min_unprocessed_time - timedelta.resolution, True

        if bronze is None:
            bronze = (
                lake.bronze.read_from(watermark.date().isoformat())
                if watermark
                else lake.bronze.read()
            )
        if watermark:
            bronze = bronze.filter(
                F.col("_ingest_timestamp") > timestamp_literal(watermark)
            )
        load_result = load_rows(
            txn, bronze, settings, repeat=may_overlap, wins_ties=True
        )
        if load_result.rows_read:
            txn.read_through = load_result.newest_ingest
            entries = [
                *unprocessed_ingests,
                {"read_through": load_result.newest_ingest},
            ]
            lake.silver_progress.append_values(
                *(entry | {"version": txn.version} for entry in entries)
            )
        attempt.row_count = load_result.rows_inserted + load_result.rows_updated
    return SilverRunResult(**vars(load_result), high_water_mark=watermark)


def load_rows(
    txn: SilverTransaction,
    bronze_df: DataFrame,
    settings: Settings,
    *,
    repeat: bool,
    wins_ties: bool = False,
) -> LoadResult:
    """Validate bronze rows and write them to silver or quarantine. See `upsert` for `repeat` and `wins_ties`."""
    lake = txn.lake
    now = txn.now
    rules = settings.rules
    with ExitStack() as stack:
        metrics, invalid_df = _run_quality_checks(stack, bronze_df, now, settings)
        if not metrics.total_rows:
            return LoadResult()
        log.info("quality of the load", extra={"details": metrics.asDict()})
        if settings.fail_on_critical:
            raise_if_critical(metrics, rules)

        txn.may_store(metrics.newest)
        invalid_count = metrics.total_rows - metrics.passed_rows

        def quarantine_invalid_rows() -> None:
            if invalid_count and settings.quarantine_enabled:
                _write_quarantine(
                    lake, invalid_df, now, metrics.oldest if repeat else None
                )

        def upsert_valid_rows() -> UpsertResult:
            if not metrics.passed_rows:
                return UpsertResult()
            with arranged_events(
                filter_clean_rows(bronze_df, now, rules), now
            ) as events_df:
                return upsert(
                    txn, events_df, repeat=repeat, wins_ties=wins_ties, layout=as_is
                )

        _, upsert_result = run_concurrently(
            lake.spark, quarantine_invalid_rows, upsert_valid_rows
        )
    if settings.optimize_after_load:
        compact(lake.silver, upsert_result.partitions)
    violations = {rule.name: metrics[rule.name] for rule in rules}
    return LoadResult(
        metrics.total_rows,
        invalid_count,
        upsert_result.inserted,
        upsert_result.updated,
        metrics.newest,
        violations,
    )


def _run_quality_checks(
    stack: ExitStack, bronze_df: DataFrame, now: datetime, settings: Settings
) -> tuple[Row, DataFrame]:
    """Return a load's quality metrics (including its ingest time range) and invalid rows, using a single scan."""
    ingest_range_exprs = [
        F.min("_ingest_timestamp").alias("oldest"),
        F.max("_ingest_timestamp").alias("newest"),
    ]
    metric_exprs = [*quality_aggregates(now, settings.rules), *ingest_range_exprs]
    invalid_df = quarantined_rows(bronze_df, now, settings.rules)
    # If the rules can never reject a row, Spark optimizes away the scan and no metrics would be observed.
    if not (settings.quarantine_enabled and invalid_df.inputFiles()):
        return bronze_df.agg(*metric_exprs).first(), invalid_df
    # Observe metrics in the write stage, where retried tasks are counted only once.
    observation = Observation()
    invalid_df = quarantined_rows(
        bronze_df.observe(observation, *metric_exprs), now, settings.rules
    )
    invalid_df = stack.enter_context(materialized_compressed(invalid_df, "bad-rows"))
    return Row(**observation.get), invalid_df


def _write_quarantine(
    lake: Lake, invalid_df: DataFrame, now: datetime, overlap_start: datetime | None
) -> None:
    if overlap_start is None:
        lake.quarantine.append(invalid_df)
    else:
        overlap_filter = F.col("_ingest_timestamp") >= timestamp_literal(overlap_start)
        lake.quarantine.append_missing(
            invalid_df,
            overlap_filter,
            fresh={"_quarantined_at": timestamp_literal(now)},
        )


def device_events(
    lake: Lake, tenant_id: str, device_id: str, date_range: DateRange
) -> DataFrame:
    """Return the silver events for one device.

    Only the tenant's partitions within `date_range` are read. Their files are sorted by device, so
    Parquet statistics let the reader skip pages for other devices.
    """
    events_df = lake.silver.read({(day, tenant_id) for day in date_range.days()})
    return events_df.filter(F.col("device_id") == device_id)
