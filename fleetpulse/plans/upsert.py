"""Upsert events into the silver table."""

from contextlib import ExitStack
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.clock import timestamp_literal
from fleetpulse.operators.changes import INSERT, with_change_type, sparse_event_changes
from fleetpulse.operators.events import (
    EVENT_HASH,
    EVENT_KEY,
    event_hashes,
    filter_newer_than_stored,
    split_by_hash,
)
from fleetpulse.operators.joins import broadcast_if
from fleetpulse.plans.history import (
    SilverTransaction,
    get_change_tracked_tables,
    log_changed_partitions,
)
from fleetpulse.session import run_concurrently
from fleetpulse.sources.partitions import Partition
from fleetpulse.sources.scratch import materialized, materialized_compressed
from fleetpulse.sources.table import Layout, Table

_PROCESSED_TIMESTAMP_COLUMN = "_processed_timestamp"
# Max source rows per partition for inserts to be included in its rewrite. Above this, they are appended separately.
_MAX_STAGED_INSERTS = 10_000
# Spark badly underestimates the size of one column of a wide file and would broadcast millions of hashes.
_MAX_BROADCAST_HASHES = 500_000
# Broadcasting up to this many updated event keys is far cheaper than shuffling their partitions.
_MAX_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class UpsertResult:
    """Inserted and updated event counts for an upsert, and the affected partitions."""

    inserted: int = 0
    updated: int = 0
    partitions: set[Partition] = field(default_factory=set)


@dataclass(frozen=True)
class _MatchResult:
    """Result of matching source rows to stored rows on the event key."""

    # Matched stored rows: all columns if change logging is enabled, otherwise only the key and date.
    replaced: DataFrame
    # Counts of matched source rows, and of matches where the source is not strictly newer than the stored row.
    matched: int
    contested: int
    # Current and destination partitions of the matched events.
    corrected: set[Partition]


def upsert(
    txn: SilverTransaction,
    source: DataFrame,
    *,
    repeat: bool = False,
    wins_ties: bool = False,
    layout: Layout | None = None,
) -> UpsertResult:
    """Merge deduplicated events into silver, keeping the latest delivery even if its event date differs.

    Late-arriving events span many old dates, so only partitions with updates are rewritten; all
    other rows are appended. Set `repeat` if an earlier write may have stored some of the rows.
    For `wins_ties`, see `filter_newer_than_stored`. `layout` applies only when the source is
    written directly to a new table.
    """
    lake = txn.lake
    silver = txn.lake.silver
    log_changes = bool(txn.version)
    if not silver.exists():
        return _create(txn, source, layout)

    with ExitStack() as stack:
        source = stack.enter_context(materialized_compressed(source, "source"))
        partition_counts = _count_rows_per_partition(source)
        # An update may change the event date, so scan all dates for the source's tenants.
        tenant_events = silver.read().filter(
            F.col("tenant_id").isin(*{tenant for _, tenant in partition_counts})
        )
        stored_hashes = event_hashes(
            tenant_events.filter("event_id IS NOT NULL"), "event_date", "tenant_id"
        )
        candidates = _find_candidate_matches(
            stack, source, sum(partition_counts.values()), stored_hashes
        )
        candidate_partitions = silver.partitions_of(candidates)
        stored = silver.read(candidate_partitions)
        affected_partitions = candidate_partitions | set(partition_counts)
        # Log before writing: the rewrite loses the original date of any event that changes partition.
        log_changed_partitions(lake, affected_partitions)
        matches = (
            None
            if repeat
            else _match_by_key(stack, source, stored, candidates, log_changes)
        )
        if repeat or matches.contested:
            keyless_rows = (
                _drop_stored_keyless_rows(
                    source, silver.read(partition_counts), txn.now
                )
                if repeat
                else None
            )
            source = filter_newer_than_stored(
                source, stored, wins_ties=wins_ties, anonymous=keyless_rows
            )
            source = stack.enter_context(
                materialized_compressed(silver.balanced(source), "source")
            )
            partition_counts = _count_rows_per_partition(source)
            candidates = _find_candidate_matches(
                stack, source, sum(partition_counts.values()), candidates
            )
            matches = _match_by_key(stack, source, stored, candidates, log_changes)
        matched_keys = broadcast_if(
            matches.matched <= _MAX_BROADCAST_KEYS, matches.replaced.select(*EVENT_KEY)
        )
        unchanged_rows = silver.read(matches.corrected).join(
            matched_keys, [*EVENT_KEY], "anti"
        )
        txn.announce(lambda: sparse_event_changes(matches.replaced, source, candidates))
        _write_upsert(
            silver,
            source,
            partition_counts,
            unchanged_rows,
            matched_keys,
            matches.corrected,
        )
    return UpsertResult(
        sum(partition_counts.values()) - matches.matched,
        matches.matched,
        affected_partitions,
    )


def _create(
    txn: SilverTransaction, source: DataFrame, layout: Layout | None
) -> UpsertResult:
    """Create silver. Every row is an insert, so the change log, if enabled, is reused as the materialized source."""
    lake = txn.lake
    txn.announce(lambda: with_change_type(source, INSERT))
    if txn.version:
        source, layout = (
            get_change_tracked_tables(lake)[0].changes(txn.version, txn.version),
            lake.silver.unshuffled,
        )
    write_result = lake.silver.append(source, layout)
    log_changed_partitions(lake, write_result.partitions)
    return UpsertResult(inserted=write_result.rows, partitions=write_result.partitions)


def _count_rows_per_partition(source: DataFrame) -> dict[Partition, int]:
    return {
        (day, tenant): count
        for day, tenant, count in source.groupBy("event_date", "tenant_id")
        .count()
        .collect()
    }


def _find_candidate_matches(
    stack: ExitStack, source: DataFrame, source_count: int, stored_hashes: DataFrame
) -> DataFrame:
    """Return the stored hashes, with their partitions, that match a source hash. Avoids shuffling event IDs."""
    source_hashes = event_hashes(source.filter("event_id IS NOT NULL"))
    hinted_hashes = source_hashes.hint(
        "broadcast" if source_count <= _MAX_BROADCAST_HASHES else "merge"
    )
    return stack.enter_context(
        materialized(
            stored_hashes.join(hinted_hashes, EVENT_HASH, "semi"), "event-hashes"
        )
    )


def _match_by_key(
    stack: ExitStack,
    source: DataFrame,
    stored: DataFrame,
    candidates: DataFrame,
    log_changes: bool,
) -> _MatchResult:
    """Join candidate rows on the event key. With `log_changes`, the same scan captures the full replaced rows."""
    columns = stored.columns if log_changes else [*EVENT_KEY, "event_date"]
    candidate_hashes = broadcast_if(
        log_changes and candidates.count() <= _MAX_BROADCAST_KEYS, candidates
    )
    source_candidates, stored_candidates = (
        split_by_hash(df, candidate_hashes)[0] for df in (source, stored)
    )
    incoming = source_candidates.selectExpr(
        *EVENT_KEY, "event_date AS new_date", "_source_ingest_ts AS new_ts"
    )
    pairs = incoming.join(stored_candidates, [*EVENT_KEY]).selectExpr(
        *columns, "new_date", "_source_ingest_ts >= new_ts AS is_contested"
    )
    pairs = stack.enter_context(materialized(pairs, "matches"))
    partition_stats = (
        pairs.groupBy("tenant_id", "new_date")
        .agg(
            F.expr("count(DISTINCT event_id) AS rows"),
            F.expr("count_if(is_contested) AS contested"),
            F.expr("collect_set(event_date) AS old_dates"),
        )
        .collect()
    )
    return _MatchResult(
        replaced=pairs.select(*columns),
        matched=sum(stats.rows for stats in partition_stats),
        contested=sum(stats.contested for stats in partition_stats),
        corrected={
            (day, stats.tenant_id)
            for stats in partition_stats
            for day in (*stats.old_dates, stats.new_date)
        },
    )


def _drop_stored_keyless_rows(
    source: DataFrame, stored: DataFrame, now: datetime
) -> DataFrame:
    """Return new source rows with a null event ID. They have no join key, so stored copies are subtracted by value."""
    compare_columns = source.drop(_PROCESSED_TIMESTAMP_COLUMN).columns
    source_keyless, stored_keyless = (
        df.filter("event_id IS NULL").selectExpr(*compare_columns)
        for df in (source, stored)
    )
    return source_keyless.exceptAll(stored_keyless).withColumn(
        _PROCESSED_TIMESTAMP_COLUMN, timestamp_literal(now)
    )


def _write_upsert(
    silver: Table,
    source: DataFrame,
    partition_counts: dict[Partition, int],
    unchanged_rows: DataFrame,
    matched_keys: DataFrame,
    rewrite_partitions: set[Partition],
) -> None:
    """Rewrite updated partitions and append to the rest. An event whose date changes is moved in a single rewrite.

    A rewrite writes its rows twice, so large batches of inserts are appended afterwards instead.
    """
    in_rewrite_partition = silver.within(rewrite_partitions)
    large_partitions = {
        p
        for p in rewrite_partitions
        if partition_counts.get(p, 0) > _MAX_STAGED_INSERTS
    }
    staged, inserts = source.filter(in_rewrite_partition), None
    if large_partitions:
        in_large_partition = silver.within(large_partitions)
        updates, inserts = (
            source.filter(in_large_partition).join(matched_keys, [*EVENT_KEY], how)
            for how in ("semi", "anti")
        )
        staged = staged.filter(~in_large_partition).unionByName(updates)

    def rewrite() -> None:
        if rewrite_partitions:
            silver.rewrite(
                unchanged_rows.unionByName(staged),
                rewrite_partitions,
                silver.unshuffled,
            )

    def append() -> None:
        if partition_counts.keys() - rewrite_partitions:
            silver.append(source.filter(~in_rewrite_partition), silver.unshuffled)

    silver.make_folders({(day,) for day, _ in rewrite_partitions})
    run_concurrently(silver.spark, rewrite, append)
    if large_partitions:
        silver.append(inserts, silver.unshuffled)
