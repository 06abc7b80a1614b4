"""Deletion jobs: data retention and erasure."""

from collections.abc import Callable, Collection
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULTS, Settings
from fleetpulse.functions.clock import on_or_after, utc_now
from fleetpulse.operators.changes import DELETE, build_erasure_tombstones
from fleetpulse.operators.governance import (
    BRONZE_RETENTION_DAYS,
    HISTORY_RETENTION_DAYS,
    DELETE_FLAG,
    QUARANTINE_RETENTION_DAYS,
    get_erasure_targets,
    mark_erased,
    mark_expired,
    with_retention_days,
)
from fleetpulse.plans.gold import KPIS
from fleetpulse.plans.history import (
    log_changed_partitions,
    recover_interrupted_write,
    silver_write,
)
from fleetpulse.session import map_concurrently
from fleetpulse.sources.lake import Lake
from fleetpulse.sources.scratch import materialize, materialized
from fleetpulse.sources.table import Table

# A function that adds the DELETE_FLAG column to a DataFrame.
DeleteMarker = Callable[[DataFrame], DataFrame]


def _delete_marked_rows(lake: Lake, table: Table, mark_rows: DeleteMarker) -> DataFrame:
    """Delete the marked rows and return `rows_before` and `rows_removed` per partition and tenant.

    Partitions with no marked rows are not rewritten. Fully marked ones are dropped without a second scan.
    """
    table.recover()
    counts_df = materialize(
        mark_rows(table.read())
        .groupBy(*dict.fromkeys([*table.partition_by, "tenant_id"]))
        .agg(
            F.count("*").alias("rows_before"),
            F.count_if(DELETE_FLAG).alias("rows_removed"),
        ),
        "census",
    )
    affected_df = (
        counts_df.groupBy(*table.partition_by)
        .agg(F.sum("rows_removed").alias("removed"), F.sum("rows_before"))
        .filter("removed > 0")
    )
    remaining_counts = {
        tuple(partition): total - removed
        for *partition, removed, total in affected_df.collect()
    }
    if remaining_counts:
        if table is lake.silver:
            log_changed_partitions(lake, remaining_counts)
        nonempty_partitions = {
            partition for partition, row_count in remaining_counts.items() if row_count
        }
        table.rewrite(
            mark_rows(table.read(nonempty_partitions)).filter(~F.col(DELETE_FLAG)),
            remaining_counts,
            table.unshuffled,
        )
    return counts_df.select("tenant_id", "rows_before", "rows_removed")


def _delete_from_all_copies(
    lake: Lake, table: Table, mark_rows: DeleteMarker
) -> DataFrame:
    """Run `_delete_marked_rows` on the table and any staged copies left by compactions or interrupted rewrites."""
    counts_df = _delete_marked_rows(lake, table, mark_rows)
    while table.staging_folders():
        table = table.staged
        _delete_marked_rows(lake, table, mark_rows)
    return counts_df


def _build_deletion_audit(
    table: Table, counts_df: DataFrame, *min_cols: str
) -> DataFrame:
    """Return per-tenant row counts (before, removed, after) and the minimum remaining value of each of `min_cols`."""
    remaining_df = table.read().selectExpr("tenant_id", "1 AS rows_after", *min_cols)
    count_cols = ("rows_before", "rows_removed", "rows_after")
    return (
        counts_df.unionByName(remaining_df, allowMissingColumns=True)
        .groupBy("tenant_id")
        .agg(
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols),
            *(F.min(name).alias(name) for name in min_cols),
        )
    )


def _apply_to_tables(
    lake: Lake, process_table: Callable[[str], DataFrame], table_names: Collection[str]
) -> DataFrame:
    audits = zip(table_names, map_concurrently(lake.spark, process_table, table_names))
    labeled_dfs = (
        audit_df.select(F.lit(name).alias("table_name"), "*")
        for name, audit_df in audits
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def run_retention(lake: Lake, tenants: DataFrame | None, now: datetime) -> DataFrame:
    """Expire bronze and quarantine rows by ingest date, and return an audit per table and tenant.

    A tenant's `retention_days` overrides the default for bronze. Related tables that hold data from
    the same rows follow the same retention policy.
    """
    policies = {
        "bronze": {"default_days": BRONZE_RETENTION_DAYS, "tenants": tenants},
        "quarantine": {"default_days": QUARANTINE_RETENTION_DAYS},
    }
    related_tables = {
        "bronze": [lake.ingest_errors],
        "quarantine": [
            lake.quarantine_changes,
            lake.replay_verdicts,
            lake.critical_rows,
            lake.review_rows,
        ],
    }

    def purge_table(name: str) -> DataFrame:
        table = lake.table(name)
        mark_rows = partial(mark_expired, now=now, **policies[name])
        for related_table in filter(Table.exists, related_tables[name]):
            _delete_from_all_copies(lake, related_table, mark_rows)
        counts_df = _delete_from_all_copies(lake, table, mark_rows)
        return with_retention_days(
            _build_deletion_audit(table, counts_df, "_ingest_timestamp"),
            **policies[name],
        ).selectExpr(
            "tenant_id",
            "_retention_days AS retention_days",
            "rows_before",
            "rows_removed AS rows_expired",
            "rows_after AS rows_kept",
            "_ingest_timestamp AS oldest_kept_ingest",
        )

    with lake.ledger.attempt("retention"):
        recover_interrupted_write(lake)
        return _apply_to_tables(lake, purge_table, policies)


def run_history_retention(
    lake: Lake, now: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Drop expired silver and gold partitions by event date, and return an audit per table and tenant.

    Gold stays consistent with silver. The high-water mark is independent of the stored rows, so later
    runs do not reload expired ones. Like any silver write, the deletion is published to the change log.
    """
    retention_cutoff = now - timedelta(HISTORY_RETENTION_DAYS)
    is_expired = ~on_or_after("event_date", retention_cutoff)

    def mark_rows(df: DataFrame) -> DataFrame:
        return df.withColumn(DELETE_FLAG, is_expired)

    def purge_table(name: str) -> DataFrame:
        table = lake.table(name)
        return _build_deletion_audit(
            table, _delete_from_all_copies(lake, table, mark_rows), "event_date"
        ).selectExpr(
            "tenant_id",
            "rows_before",
            "rows_removed AS rows_expired",
            "rows_after AS rows_kept",
            "event_date AS oldest_kept_date",
        )

    with (
        lake.ledger.attempt("history_retention"),
        silver_write(lake, "retention", now, logged=settings.change_feed) as txn,
    ):
        txn.announce(
            lambda: lake.silver.read()
            .filter(is_expired)
            .withColumn("change_type", F.lit(DELETE))
        )
        if lake.network_sketches.exists():
            _delete_from_all_copies(lake, lake.network_sketches, mark_rows)
        return materialize(
            _apply_to_tables(lake, purge_table, ["silver", *KPIS]), "audit"
        )


def run_erasure(lake: Lake, requests_df: DataFrame) -> DataFrame:
    """Erase the requested tenants and devices from every table, and return an audit per table and tenant.

    Staged copies left by compactions or interrupted rewrites are purged as well. KPIs that aggregate
    across devices are corrected by the next gold run. Erased rows are removed from every version of
    the change log, and tombstones are appended for downstream consumers.
    """
    tables = {
        name: table for name, table in lake.tables().items() if table.partition_by
    }
    if not tables:
        raise ValueError(f"there are no tables under {lake.root}")
    tenants_df, devices_df = get_erasure_targets(requests_df)
    with (
        lake.ledger.attempt("erasure"),
        materialized(tenants_df, "tenants") as tenants_df,
        materialized(devices_df, "devices") as devices_df,
    ):
        recover_interrupted_write(lake)
        mark_rows = partial(mark_erased, tenants=tenants_df, devices=devices_df)
        audit_df = _apply_to_tables(
            lake, lambda name: _erase_from_table(lake, tables[name], mark_rows), tables
        )
        if lake.change_feed.exists():
            with silver_write(lake, "erasure", utc_now(), logged=True) as txn:
                txn.announce(lambda: build_erasure_tombstones(requests_df))
    return audit_df


def _erase_from_table(lake: Lake, table: Table, mark_rows: DeleteMarker) -> DataFrame:
    audit_df = _build_deletion_audit(
        table, _delete_from_all_copies(lake, table, mark_rows)
    )
    return audit_df.withColumnRenamed("rows_removed", "rows_erased")
