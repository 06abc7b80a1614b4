"""Silver versioning: every write goes through `silver_write`, which maintains a write-ahead log.

With `Settings.change_feed` enabled, each write gets the next version and logs its changes before
applying them. If it fails before being recorded in `silver_versions`, silver is untouched and the
logged changes are discarded. If it fails later, the next write rolls it forward from the log. This
keeps the log and the table consistent, and retries log no duplicates. With the setting disabled, a
write only records an unversioned entry, so readers can detect the gap in the log.
"""

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.clock import timestamp_literal, utc_now
from fleetpulse.operators.changes import (
    ERASE,
    roll_forward_changes,
    event_changes,
    row_changes,
    revert_changes,
    revert_event_changes,
)
from fleetpulse.operators.layout import as_is
from fleetpulse.sources.lake import Lake
from fleetpulse.sources.partitions import Partition
from fleetpulse.sources.table import Table, WriteResult


class HistoryGapError(RuntimeError):
    """Raised when the change log does not cover the requested point in time."""


class ChangeTrackedTable(NamedTuple):
    """A table, its change log, and the name of its write timestamp column."""

    table: Table
    log: Table
    stamp: str

    def changes(self, start_version: int, end_version: int) -> DataFrame:
        """Return the changes in an inclusive version range."""
        return (
            self.log.read_from(_version_folder_name(start_version))
            .filter(F.col("version") <= end_version)
            .drop("_version")
        )

    def to_undo(
        self, start_version: int, end_version: int
    ) -> tuple[DataFrame, set[Partition]]:
        """Return the revertible changes of the latest versions and the partitions they affect."""
        changes_df = self.changes(start_version, end_version).filter(
            F.col("change_type") != ERASE
        )
        return changes_df, self.table.partitions_of(changes_df)

    def before(
        self, start_version: int, end_version: int
    ) -> tuple[DataFrame, set[Partition]]:
        """Return the prior rows of the partitions changed by the latest versions, along with those partitions."""
        changes_df, affected_partitions = self.to_undo(start_version, end_version)
        return (
            revert_changes(
                self.table.read(affected_partitions), changes_df, self.stamp
            ),
            affected_partitions,
        )


def get_change_tracked_tables(
    lake: Lake,
) -> tuple[ChangeTrackedTable, ChangeTrackedTable]:
    """Return silver and quarantine. The quarantine log omits regular loads, which are reverted by ingest time."""
    return (
        ChangeTrackedTable(lake.silver, lake.change_feed, "_processed_timestamp"),
        ChangeTrackedTable(lake.quarantine, lake.quarantine_changes, "_quarantined_at"),
    )


def _version_folder_name(version: int) -> str:
    return f"{version:010d}"


def log_changed_partitions(lake: Lake, partitions: Collection[Partition]) -> None:
    """Record changed silver partitions for the next gold run to recompute."""
    now = utc_now()
    entries = [
        {"event_date": d, "tenant_id": t, "logged_at": now} for d, t in partitions
    ]
    if entries:
        lake.changed_partitions.append_values(*entries)


@dataclass
class SilverTransaction:
    """A single write to silver. `version` is set only if its changes are logged."""

    lake: Lake
    operation: str
    now: datetime
    version: int | None
    # The high-water mark at the end of a silver job run.
    read_through: datetime | None = None

    def announce(self, compute_changes: Callable[[], DataFrame]) -> None:
        """Record the pending write. Call once, before modifying silver. Changes are computed only if logged."""
        self._log(self.lake.change_feed, compute_changes)
        self.enter(is_applied=False)

    def may_store(self, max_ingest_time: datetime | None) -> None:
        """Tell the silver job that rows above its high-water mark, up to `max_ingest_time`, may be stored."""
        if max_ingest_time:
            self.lake.silver_progress.append_values({"may_reach": max_ingest_time})

    def replace_silver(
        self, df: DataFrame, partitions: Collection[Partition]
    ) -> WriteResult:
        """Record the write, then overwrite `partitions` with `df`, which must be materialized and fall within them."""
        silver = self.lake.silver
        self.announce(lambda: event_changes(silver.read(partitions), df))
        # Rolling forward from the log requires the unchanged rows to survive a crash.
        return (silver.rewrite if self.version else silver.replace)(
            df, partitions, silver.unshuffled
        )

    def replace_quarantine(
        self, df: DataFrame, partitions: Collection[Partition]
    ) -> None:
        """Like `replace_silver`, but for the quarantine table. Call after `announce`."""
        table, change_log, timestamp_col = get_change_tracked_tables(self.lake)[1]
        self._log(
            change_log,
            lambda: row_changes(
                table.read(partitions), df.select(*table.schema), timestamp_col
            ),
        )
        table.rewrite(df, partitions)

    def enter(self, is_applied: bool) -> None:
        entry = vars(self) | {
            "written_at": self.now,
            "entered_at": utc_now(),
            "is_applied": is_applied,
        }
        self.lake.silver_versions.append_values(entry)

    def _log(self, change_log: Table, compute_changes: Callable[[], DataFrame]) -> None:
        if self.version:
            version_cols = {
                "version": F.lit(self.version),
                "_version": F.lit(_version_folder_name(self.version)),
            }
            change_log.append(compute_changes().withColumns(version_cols), as_is)


@contextmanager
def silver_write(
    lake: Lake, operation: str, now: datetime, *, logged: bool
) -> Iterator[SilverTransaction]:
    """Open a transaction on silver and quarantine, first recovering any interrupted write."""
    latest_version = recover_interrupted_write(lake)
    txn = SilverTransaction(
        lake, operation, now, latest_version + 1 if logged else None
    )
    yield txn
    if logged:
        txn.enter(is_applied=True)


def recover_interrupted_write(lake: Lake) -> int:
    """Roll forward or discard an interrupted write, and return the latest version."""
    latest_version, is_applied = _get_latest_version_status(lake)
    for tracked_table in get_change_tracked_tables(lake):
        table = tracked_table.table
        table.recover()
        tracked_table.log.recover()
        tracked_table.log.clear({(_version_folder_name(latest_version + 1),)})
        if not is_applied:
            changes_df = tracked_table.changes(latest_version, latest_version).filter(
                F.col("change_type") != ERASE
            )
            if affected_partitions := table.partitions_of(changes_df):
                if table is lake.silver:
                    log_changed_partitions(lake, affected_partitions)
                table.rewrite(
                    roll_forward_changes(table.read(affected_partitions), changes_df),
                    affected_partitions,
                )
    if not is_applied:
        lake.silver_versions.append_values(
            {"version": latest_version, "entered_at": utc_now(), "is_applied": True}
        )
    return latest_version


def _get_latest_version_status(lake: Lake) -> tuple[int, bool]:
    """Return the latest version (0 if there is none) and whether it has been fully applied."""
    if not lake.silver_versions.exists():
        return 0, True
    versions_df = (
        lake.silver_versions.read()
        .filter("version IS NOT NULL")
        .select("version", "is_applied")
    )
    return versions_df.orderBy(*versions_df.columns, ascending=False).first() or (
        0,
        True,
    )


def read_change_log(lake: Lake, after: int = 0) -> DataFrame:
    """Return the silver changes after a version. Applying them in order reproduces each later version."""
    return get_change_tracked_tables(lake)[0].changes(
        after + 1, _get_latest_version_status(lake)[0]
    )


def read_silver_as_of(lake: Lake, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of silver, e.g. to reproduce a report or debug a bad load.

    Rows are shuffled only as required by `revert_event_changes`. Erased rows are not restored.
    Raises `HistoryGapError` if a later write was not logged or is incomplete.
    """
    later_writes_df = lake.silver_versions.read().filter(
        F.col("written_at") > timestamp_literal(as_of)
    )
    start_version, unlogged_count = later_writes_df.agg(
        F.min("version"), F.count_if(F.isnull("version"))
    ).first()
    latest_version, is_applied = _get_latest_version_status(lake)
    if unlogged_count or not is_applied:
        raise HistoryGapError(
            f"silver has been written since {as_of} without a complete change log"
        )
    if start_version is None:
        return lake.silver.read()
    changes_df, affected_partitions = get_change_tracked_tables(lake)[0].to_undo(
        start_version, latest_version
    )
    unchanged_df, _, restored_df = revert_event_changes(
        lake.silver.read(affected_partitions), changes_df
    )
    return (
        lake.silver.read()
        .filter(~lake.silver.within(affected_partitions))
        .union(unchanged_df)
        .union(restored_df)
    )
