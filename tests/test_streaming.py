"""Tests that streaming results stay consistent across late data, micro-batch boundaries and replays."""

from collections.abc import Callable
from dataclasses import replace

import pytest

from fleetpulse.config import Settings
from fleetpulse.operators.incidents import filter_reportable_episodes
from fleetpulse.plans.maintenance import compact
from fleetpulse.plans.silver import CriticalViolationError
from fleetpulse.schemas import BRONZE, to_ddl
from fleetpulse.sources.lake import Lake
from fleetpulse.streaming import alerts, gold, live, silver
from fleetpulse.streaming.chain import build_flows, run_stream_all
from fleetpulse.streaming.runner import StreamSource, MicroBatch, run_flow
from tests.compare import assert_same_rows
from tests.rows import (
    HOUR,
    NOW,
    SimulatedFailure,
    bronze,
    data_files,
    delivery,
    june,
    make_json_line,
    values,
)

FLOWS = build_flows(Settings(review_dropped_rows=True))
OUTPUT_TABLES = {
    "stream_silver": ("stream_silver", "critical_rows", "review_rows"),
    "stream_upsert": ("silver", "quarantine"),
    "stream_dedupe": ("first_deliveries",),
    "stream_device_days": ("stream_device_days",),
    "stream_device_windows": ("device_kpis_5min",),
    "stream_service_level": ("stream_sla_hourly",),
    "stream_reboots": ("stream_reboot_events",),
    "stream_storm_alerts": ("storm_alerts",),
    "stream_degraded_devices": ("degraded_runs",),
}


@pytest.fixture
def deliver(spark, tmp_path) -> Callable[..., StreamSource]:
    """Return a helper that appends rows to the source directory and returns the stream source."""
    source_dir = str(tmp_path / "inbox")

    def append_rows(*rows: dict) -> StreamSource:
        bronze(spark, *rows).write.parquet(source_dir, mode="append")
        return StreamSource(spark.readStream.schema(to_ddl(BRONZE)).parquet(source_dir))

    return append_rows


def trouble(minute: int, ingested: int = 21, **changes) -> dict:
    """Build an unhealthy reading with a weak signal and the reboot flag set."""
    unhealthy_fields = {
        "event_timestamp": june(20, 9, minute),
        "signal_strength_dbm": -90,
        "reboot_flag": True,
    }
    return delivery(f"e{minute}", june(ingested), **unhealthy_fields) | changes


def run_with_failure_before_commit(lake, flow, source) -> None:
    def store_then_fail(lake: Lake, batch: MicroBatch) -> int:
        flow.store(lake, batch)
        raise SimulatedFailure

    with pytest.raises(SimulatedFailure):
        run_flow(lake, replace(flow, store=store_then_fail), source, NOW)


@pytest.mark.parametrize("name", OUTPUT_TABLES)
def test_stream_with_replayed_micro_batch_matches_single_batch(
    spark, lake, tmp_path, deliver, name
):
    first_batch = [
        trouble(0),
        trouble(1),
        trouble(10),
        trouble(30, event_id=None),
        trouble(40, tenant_id=None),
    ]
    second_batch = [
        trouble(5, 22),
        *[trouble(6, 22, signal_strength_dbm=5)] * 2,
        trouble(1, 22, signal_strength_dbm=-100),
        trouble(10, 22, event_timestamp=june(19)),
        *[trouble(31, 22, event_id=None), trouble(41, 22, device_id=None)] * 2,
    ]
    run_flow(lake, FLOWS[name], deliver(*first_batch), NOW)
    source = deliver(*second_batch)
    run_with_failure_before_commit(lake, FLOWS[name], source)
    run_flow(lake, FLOWS[name], source, NOW + HOUR)

    batch_lake = Lake(spark, str(tmp_path / "at-once"))
    FLOWS[name].process(
        batch_lake,
        MicroBatch(
            bronze(spark, *first_batch, *second_batch), 0, NOW, may_be_replay=False
        ),
    )
    for table in OUTPUT_TABLES[name]:
        actual, expected = (
            output_lake.table(table)
            .read()
            .drop("_batch_id", "_processed_timestamp", "_quarantined_at")
            .collect()
            for output_lake in (lake, batch_lake)
        )
        assert expected
        assert_same_rows(actual, expected)


def test_expectation_metrics_count_replayed_micro_batch_once(lake, deliver):
    source = deliver(delivery(None), delivery("e"))
    run_with_failure_before_commit(lake, silver.EXPECTATION_METRICS, source)
    run_flow(lake, silver.EXPECTATION_METRICS, source, NOW)
    metrics = lake.expectation_metrics.read()
    assert values(metrics, "passed_rows", "failed_rows") == [(1, 1), *[(2, 0)] * 8]


def test_strict_mode_fails_before_write_and_lenient_rerun_succeeds(lake, deliver):
    source = deliver(delivery("good"), delivery("nameless", device_id=""))
    with pytest.raises(CriticalViolationError):
        run_flow(
            lake, silver.build_append_flow(Settings(fail_on_critical=True)), source, NOW
        )
    assert not lake.tables()
    assert run_flow(lake, silver.build_append_flow(), source, NOW) == 1
    assert values(lake.critical_rows.read(), "event_id") == ["nameless"]


def test_upsert_ignores_stale_out_of_order_delivery(lake, deliver):
    run_flow(lake, silver.build_upsert_flow(), deliver(delivery("e", june(25))), NOW)
    stale_source = deliver(delivery("e", june(24), connected_clients=9))
    assert run_flow(lake, silver.build_upsert_flow(), stale_source, NOW) == 0
    assert values(lake.silver.read(), "_source_ingest_ts") == [june(25)]


def test_deduplication_prunes_partitions_of_tenants_not_in_batch(lake, deliver):
    run_flow(
        lake,
        silver.DEDUPLICATED_EVENTS,
        deliver(delivery("e"), delivery("e", tenant_id="south")),
        NOW,
    )
    (other_tenant_file,) = (
        path
        for path in data_files(lake.first_deliveries)
        if "tenant_id=south" in path.parts
    )
    # Corrupt the file deliberately so that any attempt to read it fails.
    other_tenant_file.write_bytes(b"not a Parquet file")
    assert (
        run_flow(
            lake,
            silver.DEDUPLICATED_EVENTS,
            deliver(delivery("e", june(26)), delivery("new")),
            NOW,
        )
        == 1
    )


def test_fourth_reboot_triggers_storm_alert_and_late_reboot_updates_it(lake, deliver):
    def run_and_get_alerts(*minutes: int) -> list:
        run_flow(lake, alerts.STORM_ALERTS, deliver(*map(trouble, minutes)), NOW)
        return values(lake.storm_alerts.read(), "reboot_count", "minute(storm_at)")

    assert run_and_get_alerts(10, 20, 30, 30) == []
    assert run_and_get_alerts(40) == [(4, 40)]
    assert run_and_get_alerts(5) == [(5, 30)]


def test_late_reading_merges_degraded_runs_across_midnight(lake, deliver):
    def run_and_get_episodes(*event_times) -> list:
        run_flow(
            lake,
            alerts.DEGRADED_RUNS,
            deliver(*(trouble(0, event_timestamp=ts) for ts in event_times)),
            NOW,
        )
        return values(
            filter_reportable_episodes(lake.degraded_runs.read()),
            "episode_start",
            "episode_end",
            "reading_count",
        )

    assert (
        run_and_get_episodes(june(19, 23, 56), june(20, 0, 6), june(20, 0, 11, 1)) == []
    )
    assert run_and_get_episodes(june(20, 0, 1)) == [
        (june(19, 23, 56), june(20, 0, 6), 3)
    ]


def test_missing_checkpoint_raises_instead_of_double_counting(spark, lake, deliver):
    gold.DEVICE_DAYS.process(
        lake, MicroBatch(bronze(spark, delivery()), 0, NOW, may_be_replay=False)
    )
    with pytest.raises(RuntimeError, match="no checkpoint"):
        run_flow(lake, gold.DEVICE_DAYS, deliver(delivery()), NOW)


def test_streaming_does_not_reprocess_compacted_bronze_files(lake, landing):
    for name in ("a", "b"):
        landing.put(name, make_json_line(name, reboot_flag=True))
    run_stream_all(lake, landing, NOW, Settings(max_files_per_micro_batch=1))
    assert compact(lake.bronze)
    landing.put("c", make_json_line("c"))
    run_stream_all(lake, landing, NOW + HOUR)
    assert values(lake.stream_silver.read(), "event_id") == ["a", "b", "c"]
    assert values(lake.stream_device_days.read(), "event_count", "reboot_count") == [
        (3, 2)
    ]
    assert lake.stream_reboot_events.read().count() == 2


def test_live_window_is_emitted_once_and_not_closed_by_future_dated_event(
    lake, deliver
):
    def run_and_get_windows(ingested, *event_times) -> list:
        source = deliver(
            *(delivery(ingested=ingested, event_timestamp=ts) for ts in event_times)
        )
        live.run_live_windows(lake, source.stream, "10 minutes")
        return values(lake.live_device_windows.read(), "window_start", "event_count")

    assert run_and_get_windows(june(20, 9, 5), june(20, 9, 1), june(25)) == []
    assert run_and_get_windows(june(20, 9, 20), june(20, 9, 2), june(20, 9, 16)) == [
        (june(20, 9), 2)
    ]
    assert run_and_get_windows(june(20, 9, 21), june(20, 9, 3)) == [(june(20, 9), 2)]
    assert values(lake.late_windows.read(), "late_windows") == [1]


@pytest.mark.parametrize(
    "flow",
    [gold.SERVICE_LEVEL, alerts.STORM_ALERTS, alerts.DEGRADED_RUNS],
    ids=lambda f: f.name,
)
def test_late_row_does_not_rewrite_state_of_other_tenants(spark, lake, flow):
    def list_south_tenant_files() -> set:
        return {
            file
            for table in lake.tables().values()
            for file in data_files(table)
            if "=south" in str(file)
        }

    reboots = [
        trouble(minute, tenant_id=tenant)
        for minute in range(4)
        for tenant in ("north", "south")
    ]
    flow.process(lake, MicroBatch(bronze(spark, *reboots), 0, NOW, may_be_replay=False))
    unaffected_files = list_south_tenant_files()
    flow.process(
        lake, MicroBatch(bronze(spark, trouble(5, 29)), 1, NOW, may_be_replay=False)
    )
    assert unaffected_files and list_south_tenant_files() == unaffected_files
