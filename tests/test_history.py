"""Tests for the change log, time travel, restores, rebuilds and silver/gold retention."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta
from hashlib import sha256

import pytest

from fleetpulse.config import Settings
from fleetpulse.functions.rules import apply_rule_overrides
from fleetpulse.operators.lineage import DateRange
from fleetpulse.plans.backfill import run_backfill
from fleetpulse.plans.gold import audit_gold, run_gold
from fleetpulse.plans.history import HistoryGapError, read_change_log, read_silver_as_of
from fleetpulse.plans.maintenance import compact
from fleetpulse.plans.quality import replay_quarantine
from fleetpulse.plans.recovery import rebuild, restore
from fleetpulse.plans.removal import run_erasure, run_history_retention
from fleetpulse.plans.silver import run_silver
from fleetpulse.schemas import ERASURE_REQUESTS
from tests.compare import assert_same_rows
from tests.rows import NOW, bronze, data_files, delivery, make_df, june, outage, values

CHANGE_FEED_SETTINGS = Settings(change_feed=True)


def sent(event_id: str | None, ingest_day: int, event_day: int, **overrides) -> dict:
    return delivery(
        event_id, june(ingest_day), event_timestamp=june(event_day), **overrides
    )


def events(df) -> list:
    return values(df, "event_id", "day(event_date)")


def test_backfill_is_logged_and_catch_up_removes_stale_duplicate(spark, lake):
    lake.bronze.append(
        bronze(spark, sent("same", 21, 12), sent("in", 21, 10), sent("out", 21, 12))
    )
    run_silver(lake, june(21), CHANGE_FEED_SETTINGS)
    lake.bronze.append(
        bronze(
            spark, sent("in", 22, 12), sent("out", 22, 14), *[sent(None, 22, 12)] * 2
        )
    )
    backfill_range = DateRange(date(2025, 6, 12), date(2025, 6, 12))
    run_backfill(
        lake, backfill_range, june(22), CHANGE_FEED_SETTINGS, layers=["silver"]
    )
    run = run_silver(lake, june(23), CHANGE_FEED_SETTINGS)
    compact(lake.silver)

    assert (run.rows_inserted, run.rows_updated) == (1, 1)
    assert values(
        read_change_log(lake, after=1),
        "version",
        "change_type",
        "event_id",
        "day(event_date)",
    ) == [
        (2, "delete", "out", 12),
        *[(2, "insert", None, 12)] * 2,
        (2, "insert", "in", 12),
        (3, "delete", "in", 10),
        (3, "insert", "out", 14),
    ]
    assert events(read_silver_as_of(lake, june(21))) == [
        ("in", 10),
        ("out", 12),
        ("same", 12),
    ]


def test_change_log_stays_consistent_when_newer_delivery_arrives_before_retry(
    spark, lake
):
    rows = [sent("e", 21, 10), sent("e", 22, 11), sent("e", 23, 12)]
    run_silver(lake, NOW, CHANGE_FEED_SETTINGS, bronze(spark, rows[0]))
    with outage(lake.silver, "rewrite"):
        run_silver(lake, NOW, CHANGE_FEED_SETTINGS, bronze(spark, *rows[:2]))
    with pytest.raises(HistoryGapError):
        read_silver_as_of(lake, june(1))
    run_silver(lake, NOW, CHANGE_FEED_SETTINGS, bronze(spark, *rows))

    net_rows_by_day = Counter()
    for change_type, day in values(
        read_change_log(lake), "change_type", "day(event_date)"
    ):
        net_rows_by_day[day] += (
            1 if change_type in ("insert", "update_postimage") else -1
        )
    assert net_rows_by_day == {10: 0, 11: 0, 12: 1}
    assert events(lake.silver.read()) == [("e", 12)]


def test_unlogged_write_and_expired_or_unknown_version_raise_history_gap_error(
    spark, lake
):
    run_silver(lake, june(21), CHANGE_FEED_SETTINGS, bronze(spark, sent("e", 21, 10)))
    for version, now, reason in (
        (2, NOW, "not a finished run"),
        (1, june(21, 1) + timedelta(30), "30 days"),
    ):
        with pytest.raises(HistoryGapError, match=reason):
            restore(lake, version, now)
    run_silver(lake, june(22), bronze=bronze(spark, sent("e", 22, 11)))
    with pytest.raises(HistoryGapError):
        read_silver_as_of(lake, june(21))
    with pytest.raises(HistoryGapError, match="without a change log"):
        restore(lake, 1, NOW)
    assert events(read_silver_as_of(lake, june(22))) == [("e", 11)]


def test_restore_rolls_back_load_and_replay_and_loading_resumes(spark, lake):
    first_batch = [sent("moved", 21, 10), sent("ahead", 21, 25), sent(None, 21, 10)]
    bronze_df = bronze(
        spark,
        *first_batch,
        sent("moved", 22, 11),
        sent(None, 22, 10),
        sent("bad", 22, 10, device_id="")
    )
    run_silver(lake, june(21), CHANGE_FEED_SETTINGS, bronze(spark, *first_batch))
    silver_snapshot = lake.silver.read().collect()
    quarantine_snapshot = lake.quarantine.read().collect()
    run_silver(lake, june(22), CHANGE_FEED_SETTINGS, bronze_df)
    replay_quarantine(lake, NOW, CHANGE_FEED_SETTINGS)
    run_gold(lake, NOW)

    restore(lake, 1, NOW)
    assert read_change_log(lake, after=restore(lake, 1, NOW) - 1).isEmpty()
    assert_same_rows(lake.silver.read(), silver_snapshot)
    assert_same_rows(lake.quarantine.read(), quarantine_snapshot)
    assert values(
        lake.device_health_daily.read(), "day(event_date)", "event_count"
    ) == [(10, 2)]

    assert run_silver(lake, NOW, CHANGE_FEED_SETTINGS, bronze_df).rows_read == 3
    assert events(lake.silver.read()) == [(None, 10), (None, 10), ("moved", 11)]
    assert values(lake.quarantine.read(), "event_id") == ["ahead", "bad"]


def test_rebuild_falls_back_to_latest_delivery_valid_under_new_rules(spark, lake):
    rows = [
        sent("e", 21, 10),
        sent("e", 22, 11, cpu_utilization_pct=101.0),
        sent("f", 21, 10, connected_clients=-1),
    ]
    lake.bronze.append(bronze(spark, *rows))
    run_silver(lake, NOW, CHANGE_FEED_SETTINGS)
    run_gold(lake, NOW)
    overrides = {
        "cpu_pct_in_range": {"severity": "ERROR"},
        "connected_clients_non_negative": {"severity": "WARN"},
    }

    assert (
        rebuild(
            lake,
            NOW,
            replace(CHANGE_FEED_SETTINGS, rules=apply_rule_overrides(overrides)),
        )
        == 2
    )
    assert values(lake.quarantine.read(), "event_id", "_dq_failed_rules") == [
        ("e", ["cpu_pct_in_range"])
    ]
    assert values(
        lake.device_health_daily.read(), "day(event_date)", "event_count"
    ) == [(10, 2)]
    assert values(read_change_log(lake, after=1), "change_type") == [
        "insert",
        "update_postimage",
        "update_preimage",
    ]


def test_retention_permanently_removes_dates_older_than_a_year_from_silver_and_gold(
    spark, lake
):
    timestamps = {
        "kept": datetime(2024, 6, 30),
        "expired": datetime(2024, 6, 29, 23, 59),
    }
    rows = (
        delivery(event_id, june(21 + n), event_timestamp=ts)
        for n, (event_id, ts) in enumerate(timestamps.items())
    )
    lake.bronze.append(bronze(spark, *rows))
    run_silver(lake, NOW)
    run_gold(lake, NOW)
    retained_files = data_files(lake.silver, "event_date=2024-06-30")

    audit_df = run_history_retention(lake, NOW)
    metrics = values(
        audit_df, "rows_before", "rows_expired", "rows_kept", "oldest_kept_date"
    )
    assert metrics == [(2, 1, 1, "2024-06-30")] * 4
    assert (run_silver(lake, NOW).rows_read, run_gold(lake, NOW)) == (0, 0)
    assert data_files(lake.silver) == retained_files and audit_gold(lake).isEmpty()


def test_erasure_leaves_only_a_tombstone_in_change_log(spark, lake):
    run_silver(lake, NOW, CHANGE_FEED_SETTINGS, bronze(spark, delivery()))
    run_erasure(
        lake,
        make_df(spark, ERASURE_REQUESTS, [{"tenant_id": "north", "device_id": "gw-1"}]),
    )
    tombstone = (2, "erase", sha256(b"gw-1").hexdigest(), None)
    assert values(
        read_change_log(lake), "version", "change_type", "device_id", "event_id"
    ) == [tombstone]
