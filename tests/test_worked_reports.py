"""Tests for report queries against hand-calculated results, covering ties, nulls and boundary values."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from fleetpulse.queries import (
    dimension,
    events,
    landing,
    monitoring,
    operations,
    quality,
    streams,
)
from fleetpulse.queries.extract import TABLES
from tests.compare import assert_same_rows
from tests.rows import HOUR, NOW, make_arrow_table, delivery, june, make_json_line

TICK = timedelta.resolution
SECOND = timedelta(seconds=1)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that writes the given rows to a Parquet extract and runs a query on it."""

    def run_query(query, raw_telemetry=(), **tables):
        for name, schema in TABLES.items():
            rows = {"raw_telemetry": raw_telemetry, **tables}.get(name, ())
            pq.write_table(make_arrow_table(schema, rows), tmp_path / f"{name}.parquet")
        return query(spark, str(tmp_path))

    return run_query


def version(
    firmware: str | None,
    start: datetime,
    end: datetime | None = None,
    device: str = "gw-1",
) -> dict:
    validity_period = {"valid_from": start, "valid_to": end}
    return {
        "tenant_id": "north",
        "device_id": device,
        "firmware_version": firmware,
        **validity_period,
    }


def run(
    status: str, started_at: datetime, completed_at: datetime | None = None, **overrides
) -> dict:
    timestamps = {"started_at": started_at, "completed_at": completed_at}
    return {
        "batch_id": "b",
        "layer": "silver",
        "status": status,
        **timestamps,
        **overrides,
    }


def make_landed_lines(*lines: str, file: str = "f", at: datetime = NOW) -> list[dict]:
    return [
        {"file_path": file, "line_no": n, "arrived_at": at, "line_text": line}
        for n, line in enumerate(lines)
    ]


def test_firmware_windows_are_start_inclusive_and_end_exclusive(report):
    history = [
        version("1", june(1)),
        version(None, june(10)),
        version("2", june(10)),
        version(None, june(20)),
    ]
    signals = {
        june(7) - TICK: -90,
        june(7): -55,
        june(10) - TICK: -60,
        june(10): -50,
        june(13): -90,
    }
    rows = [
        delivery(
            str(ts),
            event_timestamp=ts,
            signal_strength_dbm=dbm,
            reboot_flag=dbm < -55 or None,
        )
        for ts, dbm in signals.items()
    ]
    result = report(dimension.firmware_change_impact, rows, device_dim=history)
    assert_same_rows(result, [("1", "2", 1, 2, 1, 1, 0, 76.0, 82.0)])


def test_firmware_rollout_counts_version_valid_at_midnight(report):
    history = [
        version("old", june(21), june(22)),
        version("a", june(22)),
        version("b", june(22)),
        version(None, june(21) + TICK, june(23), "gw-2"),
    ]
    assert_same_rows(
        report(dimension.firmware_rollout_daily, device_dim=history).drop("tenant_id"),
        [
            ("2025-06-21", "old", 1, 100.0),
            ("2025-06-22", "b", 1, 50.0),
            ("2025-06-22", None, 1, 50.0),
            ("2025-06-23", "b", 1, 100.0),
        ],
    )


def test_late_row_counts_as_redelivery_only_after_strictly_earlier_delivery(report):
    rows = [
        delivery("a", june(21) - TICK),
        delivery("a", june(21)),
        *[delivery("b", june(23))] * 2,
    ]
    rows += [
        delivery(None, june(21)),
        delivery(None, june(22)),
        delivery("b", june(20), device_id=None),
    ]
    assert_same_rows(
        report(events.late_arrival_report, rows),
        [("north", "2025-06-20", 6, 5, 4, 1, 3, june(23))],
    )


def test_reconciliation_accounts_for_every_row_by_ingest_date(report):
    rows = [
        delivery("a", june(22) - TICK),
        *[delivery("a", june(22)), delivery(None, june(22))] * 2,
    ]
    assert_same_rows(
        report(
            events.layer_reconciliation,
            [*rows, delivery("a", june(22), tenant_id=None)],
        ),
        [
            ("2025-06-21", "north", 1, 0, 1, 0, 0.0),
            ("2025-06-22", "north", 4, 0, 1, 3, 75.0),
            ("2025-06-22", None, 1, 1, 0, 0, 0.0),
        ],
    )


def test_violation_hotspots_distinguish_null_from_empty_firmware(report):
    cpu_readings = [
        (None, 100.0),
        (None, 100.5),
        ("", -0.5),
        ("", -0.5),
        ("1", None),
        ("1", 0.0),
    ]
    rows = [
        delivery(firmware_version=firmware, cpu_utilization_pct=cpu)
        for firmware, cpu in cpu_readings
    ]
    assert_same_rows(
        report(quality.violation_hotspots, rows),
        [
            ("m1", None, "cpu_pct_in_range", 2, 1, 0.5, 1.0),
            ("m1", "", "cpu_pct_in_range", 2, 2, 1.0, 2.0),
        ],
    )


def test_top_ten_error_codes_rank_by_device_count_then_occurrences_then_code(report):
    rows = [
        delivery("a", error_codes=["x", "x", "x", None, "z", "", *"ABCDEFGH"]),
        delivery("b", error_codes=["z"], device_id="gw-2"),
        delivery("c", june(24), error_codes=["withdrawn"]),
        delivery("c", june(25), error_codes=None),
    ]
    tied_rows = [(code, rank, 1, 1, 1) for rank, code in enumerate(["", *"ABCDEFG"], 3)]
    result = report(monitoring.error_code_ranking, rows).drop("tenant_id")
    assert_same_rows(result, [("z", 1, 2, 2, 2), ("x", 2, 1, 1, 3), *tied_rows])


def test_worst_devices_ranking_weights_each_day_equally(report):
    readings = [
        ("b", june(23) - TICK, -100),
        ("b", june(23), -50),
        *[("b", june(24), -60)] * 3,
    ]
    readings += [("a", june(24), -55), ("c", june(24), None)]
    rows = [
        delivery(None, device_id=d, event_timestamp=ts, signal_strength_dbm=dbm)
        for d, ts, dbm in readings
    ]
    result = report(monitoring.worst_devices, rows).select(
        "device_id", "device_rank", "avg_health_score"
    )
    assert_same_rows(result, [("c", 1, 62.0), ("a", 2, 78.0), ("b", 3, 78.0)])


def test_ingest_lag_truncates_both_timestamps_to_seconds(report):
    rows = [
        delivery(None, june(29), event_timestamp=june(29) + offset)
        for offset in (-TICK, -SECOND, 8 * SECOND)
    ]
    rows += [
        delivery(None, june(29) - TICK),
        delivery(None, june(29), tenant_id=None, event_timestamp=None),
    ]
    assert_same_rows(
        report(monitoring.ingest_lag, rows), [("north", -2.0, 1, 1, 1, 1), (None,) * 6]
    )


def test_quarantine_pct_deduplicates_only_valid_rows(report):
    rows = [delivery("a", june(23)), delivery("b", june(23), device_id=None)] * 2
    rows += [
        delivery("c", june(23) - TICK),
        delivery(tenant_id=None),
        delivery(tenant_id="south", device_id=""),
    ]
    assert_same_rows(report(quality.quarantine_pct, rows), [("north", 1, 2, 66.667)])


def test_schema_drift_includes_null_fields_in_line_count_but_not_value_count(report):
    # The last line is intentionally truncated.
    lines = make_landed_lines(
        make_json_line(hops=1),
        make_json_line(hops=1),
        make_json_line(hops={"inner": 1}),
        at=june(28),
    )
    lines += make_landed_lines(
        make_json_line(hops=None, Event_ID=None), '{"cut": 1', file="g", at=june(29)
    )
    assert_same_rows(
        report(landing.schema_drift_report, landing_lines=lines),
        [
            ("hops", "number,object", 4, 3, 2, june(28), june(29)),
            ("Event_ID", "", 1, 0, 1, june(29), june(29)),
        ],
    )


def test_schema_conformance_distinguishes_missing_values_from_type_mismatches(report):
    lines = [
        make_json_line(None, connected_clients=2**31),
        *[make_json_line("", connected_clients=2**31 - 1, geo_region=None)] * 2,
    ]
    result = report(
        landing.schema_conform, landing_lines=make_landed_lines(*lines, "", "not JSON")
    )
    assert_same_rows(
        result.filter("column_name IN ('event_id', 'connected_clients', 'geo_region')"),
        [
            ("event_id", True, 2, 1, 0, False),
            ("connected_clients", False, 2, 0, 1, False),
            ("geo_region", False, 1, 2, 0, True),
        ],
    )


def test_silver_backlog_starts_strictly_after_last_successful_run(report):
    ledger = [
        *[run("SUCCESS", june(21))] * 2,
        run("SUCCESS", june(23), tenant_id="north"),
        run("FAILED", june(25)),
    ]
    rows = [
        delivery(None, june(23)),
        *[delivery(None, ts, tenant_id=None) for ts in (june(21), june(22), june(22))],
    ]
    assert_same_rows(
        report(operations.silver_backlog, rows, batch_control=ledger),
        [("north", june(23), 0, 0, None), (None, june(21), 2, 1, june(22))],
    )


def test_run_is_stuck_after_more_than_an_hour_and_layer_is_stale_after_more_than_a_day(
    report,
):
    ledger = [
        *[run("SUCCESS", june(28), june(29), row_count=5, duration_ms=10)] * 2,
        run("SUCCESS", june(27)),
    ]
    ledger += [
        run("STARTED", NOW - HOUR),
        run("STARTED", NOW - HOUR - TICK),
        run("FAILED", NOW, tenant_id="north"),
    ]
    assert_same_rows(
        report(operations.layer_run_health, batch_control=ledger).drop("layer"),
        [
            (None, 4, 2, 0, 1, 5, 10.0, june(29), False),
            ("north", 1, 0, 1, 0, 0, None, None, True),
        ],
    )


def test_device_is_silent_after_more_than_two_days_without_events(report):
    last_seen = june(28) - SECOND
    rows = [
        delivery("a", device_id="just in time", event_timestamp=june(28)),
        delivery("b", event_timestamp=last_seen, firmware_version=None),
        delivery("c", event_timestamp=last_seen, signal_strength_dbm=-60),
    ]
    assert_same_rows(
        report(monitoring.silent_devices, rows),
        [("north", "gw-1", last_seen, 172_801, 78.0, None, 2)],
    )


def test_silver_lag_uses_earliest_completion_among_runs_started_at_or_after_ingest(
    report,
):
    noon = june(20, 12)
    ledger = [
        run("SUCCESS", noon - TICK, noon),
        run("SUCCESS", noon, noon + HOUR),
        run("SUCCESS", noon + SECOND, noon + 3 * SECOND - TICK, tenant_id="north"),
        run("SUCCESS", noon + 2 * HOUR),
        run("FAILED", noon + 2 * HOUR, noon + 3 * HOUR),
    ]
    rows = [
        delivery("a", noon, event_timestamp=noon, tenant_id=tenant)
        for tenant in ("north", "south")
    ]
    assert_same_rows(
        report(
            operations.silver_lag,
            [*rows, delivery(None, noon + HOUR)],
            batch_control=ledger * 2,
        ),
        [
            ("north", "2025-06-20", 1, 1, 1, 2, 2, 2),
            ("south", "2025-06-20", 1, 0, 0, 3600, 3600, 3600),
        ],
    )


def test_dropped_row_counts_per_failed_expectation_but_once_for_review(report):
    rows = [
        delivery("a", june(29), signal_strength_dbm=1, throughput_mbps_up=-1.0),
        *[delivery("b", june(29, 1) - TICK, signal_strength_dbm=-121)] * 2,
        delivery("critical", june(29), signal_strength_dbm=1, device_id=None),
        delivery("kept", june(29, 0, 30), signal_strength_dbm=0),
        delivery("next hour", june(29, 1)),
    ]
    assert_same_rows(
        report(streams.stream_drop_review, rows),
        [
            ("north", june(29), "signal_strength_in_range", 3, 5, 1, 3),
            ("north", june(29), "throughput_non_negative", 1, 5, 1, 3),
        ],
    )
