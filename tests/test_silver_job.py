"""Tests for the silver job: validation, upserts, the change feed and recovery."""

from contextlib import nullcontext

import pytest

from fleetpulse.config import Settings
from fleetpulse.plans.bronze import run_bronze
from fleetpulse.plans.history import read_silver_as_of
from fleetpulse.plans.quality import gate_batches, replay_quarantine
from fleetpulse.plans.silver import CriticalViolationError, run_silver
from tests.compare import assert_same_rows
from tests.rows import (
    HOUR,
    NOW,
    bronze,
    data_files,
    delivery,
    june,
    make_json_line,
    outage,
    values,
)

CHANGE_FEED_SETTINGS = Settings(change_feed=True)
FIRST_BATCH = [
    delivery("kept", june(21), event_timestamp=june(18)),
    delivery("moved", june(21), event_timestamp=june(19)),
    delivery(None, june(21)),
]
SECOND_BATCH = [
    delivery("moved", june(22)),
    delivery("added", june(22), event_timestamp=june(21)),
    *[delivery(None, june(22)), delivery(None, june(22), event_timestamp=june(21))] * 2,
    *[delivery("kept", june(22), connected_clients=-1)] * 2,
]
EXPECTED_MERGED_EVENTS = [
    *[(None, 20)] * 3,
    *[(None, 21)] * 2,
    ("added", 21),
    ("kept", 18),
    ("moved", 20),
]


def read_silver_events(lake) -> list:
    return values(lake.silver.read(), "event_id", "day(event_date)")


def test_incremental_run_reads_only_new_rows_and_upserts_without_duplicates(
    spark, lake
):
    lake.bronze.append(bronze(spark, *FIRST_BATCH))
    run_silver(lake, NOW)
    unaffected_files = data_files(lake.silver, "event_date=2025-06-18")
    lake.bronze.append(bronze(spark, *SECOND_BATCH))
    run = run_silver(lake, NOW)

    assert (run.high_water_mark, run.rows_read, run.rows_quarantined) == (
        june(21),
        8,
        2,
    )
    assert (run.rows_inserted, run.rows_updated) == (5, 1)
    assert run.violations["connected_clients_non_negative"] == 2
    assert read_silver_events(lake) == EXPECTED_MERGED_EVENTS
    assert data_files(lake.silver, "event_date=2025-06-18") == unaffected_files

    files = data_files(lake.silver) | data_files(lake.quarantine)
    assert run_silver(lake, NOW).rows_read == 0
    assert data_files(lake.silver) | data_files(lake.quarantine) == files


@pytest.mark.parametrize(
    ("table", "method", "after"),
    [
        ("quarantine", "append", False),
        ("change_feed", "append", True),
        ("silver", "rewrite", False),
        ("silver", "replace", True),
        ("silver", "append", False),
    ],
)
def test_rerun_completes_failed_run(spark, lake, table, method, after):
    run_silver(lake, june(21), bronze=bronze(spark, *FIRST_BATCH))
    bronze_df = bronze(spark, *FIRST_BATCH, *SECOND_BATCH)
    with outage(lake.table(table), method, after=after):
        run_silver(lake, NOW, CHANGE_FEED_SETTINGS, bronze_df)
    run_silver(lake, NOW + HOUR, CHANGE_FEED_SETTINGS, bronze_df)

    assert read_silver_events(lake) == EXPECTED_MERGED_EVENTS
    assert lake.quarantine.read().count() == 2
    changes = values(lake.change_feed.read(), "change_type")
    assert changes == [*["insert"] * 5, "update_postimage", "update_preimage"]


def test_fully_invalid_batch_is_quarantined_only_once(spark, lake):
    bronze_df = bronze(spark, delivery(device_id=None))
    assert [
        run_silver(lake, NOW, bronze=bronze_df).rows_quarantined for _ in range(2)
    ] == [1, 0]
    assert values(lake.quarantine.read(), "_dq_failed_rules", "_quarantined_at") == [
        (["device_id_not_null"], NOW)
    ]


def test_strict_mode_writes_no_rows_on_critical_violation(spark, lake):
    bronze_df = bronze(spark, delivery("a"), delivery("b", tenant_id=None))
    with pytest.raises(CriticalViolationError):
        run_silver(lake, NOW, Settings(fail_on_critical=True), bronze_df)
    assert not lake.tables()
    assert "tenant_id_not_null" in lake.ledger.read().first().error_message


@pytest.mark.parametrize("interrupted", [False, True])
def test_out_of_order_bronze_load_reaches_silver(lake, landing, interrupted):
    landing.put("fast", make_json_line(None), make_json_line("bad", device_id=None))
    run_bronze(lake, landing, NOW)
    run_silver(lake, NOW)
    landing.put("slow", make_json_line("slow"))
    with outage(lake.bronze, "append", after=True) if interrupted else nullcontext():
        run_bronze(lake, landing, NOW - HOUR)
    run_bronze(lake, landing, NOW + HOUR)
    assert run_silver(lake, NOW).rows_inserted == 1
    assert run_silver(lake, NOW).rows_read == 0
    assert values(lake.silver.read(), "event_id") == [None, "slow"]
    assert lake.quarantine.read().count() == 1


def test_tie_breaking_across_runs_matches_single_run(lake, landing):
    for name, codes in (
        ("first", ["A", "A", "A"]),
        ("second", ["B", "C"]),
        ("third", []),
    ):
        landing.put(name, make_json_line(error_codes=codes))
        run_bronze(lake, landing, NOW)
        run_silver(lake, NOW)
    assert values(lake.silver.read(), "error_count") == [2]


def test_run_prunes_silver_partitions_of_tenants_without_new_rows(spark, lake):
    rows = [delivery("a", june(21)), delivery("a", june(22), tenant_id="south")]
    run_silver(lake, NOW, bronze=bronze(spark, rows[0]))
    for file in data_files(lake.silver):
        file.write_text("corrupted on purpose")
    assert [
        run_silver(lake, NOW, bronze=bronze(spark, *rows)).rows_inserted
        for _ in range(2)
    ] == [1, 0]


def test_read_silver_as_of_returns_snapshot_after_each_run(spark, lake):
    snapshots = {june(1): []}
    for day, rows in (
        (21, FIRST_BATCH),
        (22, SECOND_BATCH),
        (23, [delivery("moved", june(23), connected_clients=7)]),
    ):
        lake.bronze.append(bronze(spark, *rows))
        run_silver(lake, june(day), CHANGE_FEED_SETTINGS)
        snapshots[june(day)] = lake.silver.read().collect()
    for as_of, snapshot in snapshots.items():
        assert_same_rows(read_silver_as_of(lake, as_of), snapshot)


def test_quality_gate_releases_no_rows_from_rejected_batch(spark, lake):
    accepted_batch = [
        delivery("good", june(21)),
        delivery("weak", june(21), signal_strength_dbm=5),
    ]
    rejected_batch = [
        delivery("good too", june(22)),
        delivery("nameless", june(22), device_id=""),
    ]
    result = gate_batches(lake, bronze(spark, *accepted_batch, *rejected_batch), NOW)
    assert values(result.released, "event_id") == ["good"]
    assert values(lake.ledger.read(), "status", "error_message") == [
        ("FAILED", "critical rules broken: device_id_not_null")
    ]


def test_quarantine_replay_releases_newly_valid_rows_without_overwriting_newer_ones(
    spark, lake
):
    future_dated = [
        delivery(event_id, june(21), event_timestamp=june(27))
        for event_id in ("ahead", "corrected")
    ]
    other_rows = [
        delivery("corrected", june(22)),
        delivery("hopeless", june(21), device_id=None),
    ]
    run_silver(lake, june(22), bronze=bronze(spark, *future_dated, *other_rows))

    assert values(replay_quarantine(lake, NOW).filter("released"), "event_id") == [
        "ahead",
        "corrected",
    ]
    assert read_silver_events(lake) == [("ahead", 27), ("corrected", 20)]
    assert values(replay_quarantine(lake, NOW), "event_id", "released") == [
        ("hopeless", False)
    ]
