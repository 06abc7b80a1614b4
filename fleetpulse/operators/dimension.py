"""Build, merge, audit and join the SCD Type 2 device dimension."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.joins import skew_safe_join
from fleetpulse.operators.timeline import (
    as_of_join,
    max_over_covering_intervals,
    with_running_aggregates,
)
from fleetpulse.schemas import DEVICE_KEY, DEVICE_ATTRIBUTES, DEVICE_DIM

# The event columns that the dimension is built from.
EVENT_COLUMNS = (*DEVICE_KEY, "event_timestamp", "event_id", *DEVICE_ATTRIBUTES)
# Delimiter for the values hashed into device_sk and row_hash.
HASH_SEPARATOR = "||"


def _row_hash_input() -> Column:
    """Concatenate the device attributes for row_hash, treating nulls as empty strings."""
    return F.concat_ws(
        HASH_SEPARATOR, *(F.expr(f"nvl({name}, '')") for name in DEVICE_ATTRIBUTES)
    )


def _to_scd2_rows(
    version_starts: DataFrame, valid_to: Column, *extra_columns: str
) -> DataFrame:
    return version_starts.withColumns(
        {
            "device_sk": F.sha2(F.concat_ws(HASH_SEPARATOR, *DEVICE_KEY), 256),
            "valid_from": F.col("event_timestamp"),
            "valid_to": valid_to,
            "is_current": valid_to.isNull(),
            "row_hash": F.sha2(_row_hash_input(), 256),
        }
    ).selectExpr(*DEVICE_DIM, *extra_columns)


def get_latest_versions(events: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Build one current version from the latest event per device and `within` columns."""
    reading = F.struct("event_timestamp", "event_id", *DEVICE_ATTRIBUTES)
    latest = events.groupBy(*DEVICE_KEY, *within).agg(F.max(reading).alias("latest"))
    return _to_scd2_rows(
        latest.select("*", "latest.*"), F.lit(None).cast("timestamp_ntz"), *within
    )


def get_latest_known_attributes(events: DataFrame) -> DataFrame:
    """Return the latest non-null value of each attribute per device."""

    def latest_non_null(name: str) -> Column:
        reading = F.when(
            F.col(name).isNotNull(), F.struct("event_timestamp", "event_id", name)
        )
        return F.max(reading)[name].alias(name)

    return events.groupBy(*DEVICE_KEY).agg(
        F.max("event_timestamp").alias("latest_event_ts"),
        *map(latest_non_null, DEVICE_ATTRIBUTES),
    )


def build_version_history(events: DataFrame) -> DataFrame:
    """Build each device's full SCD2 history, starting a new version whenever its attributes change."""
    readings = (
        events.groupBy("event_timestamp", *DEVICE_KEY)
        .agg(F.max(F.struct("event_id", *DEVICE_ATTRIBUTES)).alias("reading"))
        .select(
            *DEVICE_KEY,
            "event_timestamp",
            *(f"reading.{name}" for name in DEVICE_ATTRIBUTES),
        )
    )
    lag_agg = {
        "previous": (
            F.max,
            F.struct("event_timestamp", _row_hash_input().alias("state")),
        )
    }
    starts = (
        with_running_aggregates(
            readings, DEVICE_KEY, "event_timestamp", lag_agg, inclusive=False
        )
        .filter(~F.col("previous.state").eqNullSafe(_row_hash_input()))
        .drop("previous")
    )
    lead_agg = {"next_opening": (F.min, F.col("event_timestamp"))}
    intervals = with_running_aggregates(
        starts, DEVICE_KEY, "event_timestamp", lead_agg, inclusive=False, backward=True
    )
    return _to_scd2_rows(intervals, F.col("next_opening"))


def detect_changes(dimension: DataFrame, source: DataFrame) -> DataFrame:
    """Return the rows of `source` (one per device) that change the dimension.

    A row that is not newer than every current version of its device is a late-arriving snapshot and
    is ignored. `is_new` is false for a row that matches a current version and only closes the others.
    """
    current_versions = dimension.filter("is_current").selectExpr(
        *DEVICE_KEY, "valid_from AS open_from", "row_hash AS open_hash"
    )
    change_flags = (
        skew_safe_join(
            current_versions,
            source.select(*DEVICE_KEY, "valid_from", "row_hash"),
            DEVICE_KEY,
        )
        .groupBy(*DEVICE_KEY)
        .agg(
            F.expr("bool_or(open_from >= valid_from) AS is_late"),
            F.expr("bool_or(open_hash != row_hash) AS closes"),
            F.expr("bool_or(open_hash = row_hash) AS is_known"),
        )
    )
    return (
        source.join(change_flags, list(DEVICE_KEY), "left")
        .filter("is_late IS NOT TRUE AND closes IS NOT FALSE")
        .selectExpr(*DEVICE_DIM, "is_known IS NOT TRUE AS is_new")
    )


def apply_changes(dimension: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the output of `detect_changes`, closing superseded versions and inserting new ones."""
    updates = changes.selectExpr(
        *DEVICE_KEY, "valid_from AS next_from", "row_hash AS next_hash"
    )
    is_superseded = F.expr("(is_current AND row_hash != next_hash) IS TRUE")
    existing = skew_safe_join(dimension, updates, DEVICE_KEY, "left").withColumns(
        {
            "valid_to": F.when(is_superseded, F.col("next_from")).otherwise(
                F.col("valid_to")
            ),
            "is_current": F.col("is_current") & ~is_superseded,
        }
    )
    return existing.select(*DEVICE_DIM).unionByName(
        changes.filter("is_new").select(*DEVICE_DIM)
    )


def build_version_timeline(dimension: DataFrame) -> DataFrame:
    """Return each device's effective `version` from each `since` timestamp, or null during a gap.

    Where intervals overlap, the one with the latest start applies. A version is therefore effective
    at its own start, so older versions are searched only where one ends without a successor.
    """
    intervals = dimension.filter("valid_to IS NULL OR valid_to > valid_from").select(
        *DEVICE_KEY,
        "valid_from",
        "valid_to",
        F.struct("valid_from", *DEVICE_ATTRIBUTES).alias("version"),
    )
    boundaries = (
        intervals.selectExpr(
            *DEVICE_KEY,
            "stack(2, valid_from, version, valid_to, NULL) AS (since, version)",
        )
        .filter("since IS NOT NULL")
        .groupBy(*DEVICE_KEY, "since")
        .agg(F.max("version").alias("version"))
    )
    unmatched_ends = boundaries.filter("version IS NULL")
    candidates = skew_safe_join(
        intervals,
        unmatched_ends.select(*DEVICE_KEY).distinct(),
        DEVICE_KEY,
        "left_semi",
    )
    bounds = ("valid_from", "valid_to")
    resolved_ends = max_over_covering_intervals(
        unmatched_ends, candidates, DEVICE_KEY, "since", bounds, "version"
    )
    return boundaries.filter("version IS NOT NULL").unionByName(resolved_ends)


def with_attributes_at_event_time(events: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add `dim_valid_from` and the `dim_` attributes as of event time, or nulls if no version applies."""
    joined = as_of_join(
        events,
        build_version_timeline(dimension),
        DEVICE_KEY,
        "event_timestamp",
        "since",
    )
    dim_columns = (
        f"version.{name} AS dim_{name}" for name in ("valid_from", *DEVICE_ATTRIBUTES)
    )
    return joined.selectExpr(*events.columns, *dim_columns)


def health_by_attributes(events: DataFrame, dimension: DataFrame) -> DataFrame:
    """Aggregate health, throughput and reboots by model, firmware and region as of event time."""
    is_matched = F.col("dim_valid_from").isNotNull().alias("matched")
    return (
        with_attributes_at_event_time(events, dimension)
        .groupBy(is_matched, *(f"dim_{name}" for name in DEVICE_ATTRIBUTES))
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct(*DEVICE_KEY).alias("device_count"),
            F.avg("health_score").alias("avg_health_score"),
            F.avg("throughput_mbps_down").alias("avg_throughput_down_mbps"),
            F.count_if("reboot_flag").alias("reboot_count"),
            F.sum("error_count").alias("total_errors"),
        )
    )


def audit(dimension: DataFrame) -> DataFrame:
    """Find devices without exactly one current version, or with inverted or overlapping intervals.

    Overlaps are detected with a sweep line that counts the active intervals at each start, which
    avoids comparing pairs.
    """
    versions = dimension.selectExpr(
        "*", "int((valid_to <= valid_from) IS TRUE) AS inverted"
    )
    starts = versions.selectExpr(
        *DEVICE_KEY,
        "valid_from AS at",
        "1 - inverted AS begun",
        "inverted",
        "int(is_current) AS open",
    )
    ends = versions.filter("valid_to > valid_from").selectExpr(
        *DEVICE_KEY, "valid_to AS at", "1 AS ended"
    )
    counts = (
        F.expr(f"coalesce(sum({n}), 0) AS {n}")
        for n in ("begun", "inverted", "open", "ended")
    )
    boundaries = (
        starts.unionByName(ends, allowMissingColumns=True)
        .groupBy(*DEVICE_KEY, "at")
        .agg(*counts)
    )
    return (
        with_running_aggregates(
            boundaries, DEVICE_KEY, "at", {"in_force": (F.sum, F.expr("begun - ended"))}
        )
        .groupBy(*DEVICE_KEY)
        .agg(
            F.expr("sum(begun + inverted) AS version_rows"),
            F.expr("sum(open) AS open_rows"),
            F.expr("sum(inverted) AS inverted_rows"),
            F.expr(
                "sum(if(in_force > 1, begun, 0) + if(in_force > 0, inverted, 0))"
            ).alias("overlapping_rows"),
        )
        .filter("open_rows != 1 OR inverted_rows > 0 OR overlapping_rows > 0")
    )


def repair_version_history(versions: DataFrame) -> DataFrame:
    """Rebuild consistent histories for the devices in `versions`, such as those reported by `audit`.

    The attributes that `with_attributes_at_event_time` returns for any timestamp are preserved.
    Empty intervals are dropped and overlapping ones are trimmed. A closed history stays closed, so
    `audit` continues to report it.
    """
    timeline = build_version_timeline(versions)
    lag_agg = {"previous": (F.max, F.struct("since", "version"))}
    changes = with_running_aggregates(
        timeline, DEVICE_KEY, "since", lag_agg, inclusive=False
    ).filter("version IS DISTINCT FROM previous.version")
    lead_agg = {"next_step": (F.min, F.col("since"))}
    intervals = (
        with_running_aggregates(
            changes.drop("previous"),
            DEVICE_KEY,
            "since",
            lead_agg,
            inclusive=False,
            backward=True,
        )
        .filter("version IS NOT NULL")
        .selectExpr(
            "*",
            "since AS event_timestamp",
            *(f"version.{a}" for a in DEVICE_ATTRIBUTES),
        )
    )
    return _to_scd2_rows(intervals, F.col("next_step"))
