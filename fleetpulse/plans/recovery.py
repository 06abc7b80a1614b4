"""Recovery jobs: restore silver, quarantine and gold from the change log, or rebuild them from bronze."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULTS, Settings
from fleetpulse.functions.clock import timestamp_literal
from fleetpulse.operators.changes import sparse_event_changes, revert_event_changes
from fleetpulse.operators.events import arranged_events, event_hashes
from fleetpulse.operators.layout import as_is
from fleetpulse.operators.quality import filter_clean_rows, quarantined_rows
from fleetpulse.plans.gold import run_gold
from fleetpulse.plans.history import (
    HistoryGapError,
    SilverTransaction,
    get_change_tracked_tables,
    log_changed_partitions,
    silver_write,
)
from fleetpulse.sources.lake import Lake
from fleetpulse.sources.scratch import materialized, materialized_compressed

RESTORABLE_DAYS = 30


def restore(
    lake: Lake, version: int, now: datetime, settings: Settings = DEFAULTS
) -> int:
    """Roll back to the `version` written by a silver job run, and return the new version this creates.

    Bronze is not read, and only partitions changed since that version are rewritten. The next silver
    run reprocesses the reverted batches. Raises `HistoryGapError` if the log does not cover the run.
    """
    with (
        lake.ledger.attempt("restore") as attempt,
        silver_write(lake, "restore", now, logged=True) as txn,
    ):
        watermark = _get_restorable_run(lake, version, now).read_through
        # Rewind first, so that a later failure makes the silver job reprocess rows rather than skip them.
        _rewind_progress(lake, version, watermark)
        attempt.row_count = _restore_silver(txn, version)
        _restore_quarantine(txn, version, watermark)
    run_gold(lake, now, settings)
    return txn.version


def _get_restorable_run(lake: Lake, version: int, now: datetime) -> Row:
    versions_df = lake.silver_versions.read()
    run = (
        versions_df.filter(F.col("version") == version)
        .filter("is_applied AND operation = 'silver'")
        .first()
    )
    if run is None:
        raise HistoryGapError(
            f"version {version} is not a finished run of the silver job"
        )
    if now - run.written_at > timedelta(RESTORABLE_DAYS):
        raise HistoryGapError(
            f"version {version} is more than {RESTORABLE_DAYS} days old"
        )
    if not versions_df.filter(
        F.isnull("version") & (F.col("entered_at") > timestamp_literal(run.entered_at))
    ).isEmpty():
        raise HistoryGapError(
            f"silver has been written without a change log since version {version}"
        )
    return run


def _rewind_progress(lake: Lake, version: int, watermark: datetime | None) -> None:
    progress = lake.silver_progress
    progress.append_values({"read_through": watermark, "version": version})
    progress.rewrite(progress.read().filter(f"(version > {version:d}) IS NOT TRUE"), ())


def _restore_silver(txn: SilverTransaction, version: int) -> int:
    lake, silver = txn.lake, txn.lake.silver
    changes_df, affected_partitions = get_change_tracked_tables(lake)[0].to_undo(
        version + 1, txn.version - 1
    )
    log_changed_partitions(lake, affected_partitions)
    unchanged_df, removed_df, restored_df = revert_event_changes(
        silver.read(affected_partitions), changes_df
    )
    with (
        materialized_compressed(silver.balanced(restored_df), "events") as restored_df,
        materialized(event_hashes(restored_df), "event-hashes") as hashes_df,
    ):
        txn.announce(lambda: sparse_event_changes(removed_df, restored_df, hashes_df))
        return silver.rewrite(
            unchanged_df.unionByName(restored_df),
            affected_partitions,
            silver.unshuffled,
        ).rows


def _restore_quarantine(
    txn: SilverTransaction, version: int, watermark: datetime | None
) -> None:
    quarantine = txn.lake.quarantine
    is_reverted = (
        F.col("_ingest_timestamp") > timestamp_literal(watermark)
        if watermark
        else F.lit(True)
    )
    restored_df, rewritten_partitions = get_change_tracked_tables(txn.lake)[1].before(
        version + 1, txn.version - 1
    )
    appended_partitions = (
        quarantine.partitions_of(quarantine.read().filter(is_reverted))
        - rewritten_partitions
    )
    if rewritten_partitions or appended_partitions:
        txn.replace_quarantine(
            restored_df.union(quarantine.read(appended_partitions)).filter(
                ~is_reverted
            ),
            rewritten_partitions | appended_partitions,
        )


def rebuild(
    lake: Lake, now: datetime, settings: Settings, bronze_df: DataFrame | None = None
) -> int:
    """Reprocess all of bronze using `settings.rules`, and return the row count of the rebuilt silver table.

    Silver, quarantine and gold end up as if the jobs had started from empty tables. Events whose
    source rows have expired from bronze are therefore lost.
    """
    bronze_df = lake.bronze.read() if bronze_df is None else bronze_df
    rules = settings.rules
    with (
        lake.ledger.attempt("rebuild") as attempt,
        silver_write(lake, "rebuild", now, logged=settings.change_feed) as txn,
        arranged_events(filter_clean_rows(bronze_df, now, rules), now) as events_df,
    ):
        max_ingest_time = bronze_df.agg(F.max("_ingest_timestamp")).first()[0]
        txn.may_store(max_ingest_time)
        attempt.row_count = _overwrite_silver(txn, events_df)
        if settings.quarantine_enabled:
            txn.replace_quarantine(
                quarantined_rows(bronze_df, now, rules), lake.quarantine.partitions()
            )
        lake.silver_progress.append_values(
            {"read_through": max_ingest_time, "version": txn.version}
        )
    run_gold(lake, now, settings)
    return attempt.row_count


def _overwrite_silver(txn: SilverTransaction, events_df: DataFrame) -> int:
    """Overwrite silver with `arranged_events` output. Only logged writes read it twice and need to materialize it."""
    lake, silver = txn.lake, txn.lake.silver
    existing_partitions = silver.partitions()
    if txn.version:
        with materialized_compressed(events_df, "events") as events_df:
            log_changed_partitions(
                lake, existing_partitions | silver.partitions_of(events_df)
            )
            return txn.replace_silver(events_df, existing_partitions).rows
    log_changed_partitions(lake, existing_partitions)
    txn.enter(is_applied=False)
    write_result = silver.replace(events_df, existing_partitions, as_is)
    log_changed_partitions(lake, write_result.partitions - existing_partitions)
    return write_result.rows
