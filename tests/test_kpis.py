"""Tests for the gold KPIs and their downstream reports, using hand-calculated cases."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from math import ceil

import pytest

from fleetpulse.operators import kpis, monitoring, sketches
from fleetpulse.operators.events import enrich
from fleetpulse.operators.lineage import DateRange
from fleetpulse.queries import kpis as kpi_queries
from fleetpulse.queries.extract import Extract
from fleetpulse.schemas import DEVICE_HEALTH_DAILY, SILVER, TENANT_SLA_HOURLY
from tests.rows import NOW, bronze, delivery, make_df, june, values


def events(spark, *row_overrides: dict):
    return enrich(
        bronze(spark, *(delivery(**overrides) for overrides in row_overrides)), NOW
    )


def test_daily_health_skips_null_readings_and_counts_faults(spark):
    daily = kpis.device_health_daily(
        events(
            spark,
            {"reboot_flag": True, "error_codes": ["A", "B"], "connected_clients": None},
            {
                "signal_strength_dbm": -75,
                "reboot_flag": None,
                "connected_clients": None,
            },
            {"signal_strength_dbm": None, "connected_clients": None},
        )
    ).first()
    assert (daily.min_health_score, daily.max_health_score) == (62, 78)
    assert daily.avg_health_score == pytest.approx((78 + 62 + 62) / 3)
    assert (daily.event_count, daily.avg_signal_dbm, daily.peak_connected_clients) == (
        3,
        -65,
        None,
    )
    assert (daily.reboot_count, daily.total_errors) == (1, 2)
    assert (daily.poor_signal_events, daily.unusable_signal_events) == (1, 1)


def test_sla_weights_devices_equally_and_treats_mean_of_exactly_70_as_healthy(spark):
    scores = {
        "chatty": [10.0] * 50,
        "borderline": [69.99, 69.99, 69.99, 70.03],
        "fine": [100.0],
    }
    group_key = {"tenant_id": "north", "event_date": "2025-06-20", "event_hour": 9}
    rows = (
        group_key | {"device_id": d, "health_score": s}
        for d, readings in scores.items()
        for s in readings
    )
    sla = kpis.tenant_sla_hourly(make_df(spark, SILVER, rows)).first()
    assert sla[3:] == (3, 2, 60.0, 66.67)


def test_reboot_events_exclude_false_and_null_flags(spark):
    flags = (
        {"reboot_flag": flag, "device_id": str(flag)} for flag in (True, False, None)
    )
    assert values(kpis.reboot_events(events(spark, *flags)), "device_id") == ["True"]


def test_daily_network_percentiles_are_not_interpolated(spark):
    readings = (
        {"throughput_mbps_down": float(n), "device_id": f"gw-{n % 7}"}
        for n in range(1, 201)
    )
    daily_df = kpis.network_performance_daily(
        events(spark, *readings, {"throughput_mbps_down": None})
    )
    assert values(daily_df, "active_devices", *kpis.THROUGHPUT_PERCENTILES) == [
        (7, 100.0, 190.0, 198.0)
    ]


def test_weekly_health_starts_on_monday_and_averages_over_events(spark):
    signals = [(june(21), -40), (june(22), -70), (june(22, 23), -70), (june(23), -10)]
    events_df = events(
        spark,
        *({"event_timestamp": ts, "signal_strength_dbm": dbm} for ts, dbm in signals),
    )
    assert values(
        kpis.device_health_weekly(events_df),
        "week_start",
        "active_days",
        "avg_signal_dbm",
    ) == [
        ("2025-06-16", 2, -60.0),
        ("2025-06-23", 1, -10.0),
    ]


def assert_weeks_are_close(weekly_df, readings_df):
    rows_by_tenant_week = defaultdict(list)
    for row in readings_df.collect():
        day = date.fromisoformat(row.event_date)
        rows_by_tenant_week[row.tenant_id, str(day - timedelta(day.weekday()))].append(
            row
        )
    for week in weekly_df.collect():
        rows = rows_by_tenant_week.pop((week.tenant_id, week.week_start))
        assert (week.event_count, week.active_days) == (
            len(rows),
            len({row.event_date for row in rows}),
        )
        assert week.approx_devices == pytest.approx(
            len({row.device_id for row in rows}), 0.05, 2
        )
        rates = sorted(
            row.throughput_mbps_down
            for row in rows
            if row.throughput_mbps_down is not None
        )
        for column, quantile in kpis.THROUGHPUT_PERCENTILES.items():
            assert (week[column] is None) == (not rates)
            if rates:
                rank = ceil(quantile * len(rates))
                tolerance = len(rates) / 100 + 1
                assert bisect_left(rates, week[column]) + 1 - tolerance <= rank
                assert rank <= bisect_right(rates, week[column]) + tolerance
    assert not rows_by_tenant_week


def test_merged_sketches_stay_within_error_and_size_bounds(spark):
    readings_df = spark.range(120_000).selectExpr(
        "if(id % 1000 = 0, 'unread', 'north') AS tenant_id",
        "string(id % 30011) AS device_id",
        "string(DATE '2025-06-20' + int(id % 5)) AS event_date",
        "if(id % 1000 = 0, NULL, pow(id * 7919 % 10007, 1.5)) AS throughput_mbps_down",
    )
    daily_df = sketches.build_daily_sketches(readings_df)
    assert (
        max(values(daily_df, "length(device_sketch) + length(throughput_sketch)"))
        < 50_000
    )
    assert_weeks_are_close(sketches.network_performance_weekly(daily_df), readings_df)


def test_weekly_network_query_approximates_exact_metrics(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    readings_df = Extract(spark, data_dir).silver(sketches.EVENT_COLUMNS)
    assert_weeks_are_close(
        kpi_queries.network_performance_weekly(spark, data_dir), readings_df
    )


def test_device_coverage_reports_first_day_of_outage(spark):
    device_days = [("a", 19), ("a", 20), ("b", 20)]
    events_df = events(
        spark,
        *(
            {"device_id": device, "event_timestamp": june(day)}
            for device, day in device_days
        ),
    )
    coverage_df = monitoring.device_coverage(
        events_df, DateRange(date(2025, 6, 20), date(2025, 6, 25))
    )
    assert values(
        coverage_df,
        "event_date",
        "unique_devices",
        "appeared_devices",
        "missing_devices",
    ) == [
        ("2025-06-20", 2, 1, 0),
        ("2025-06-21", 0, 0, 2),
    ]


def test_throughput_drop_requires_three_baseline_days_within_a_week(spark):
    mbps_by_day = {10: 900.0, 15: 90.0, 16: 10.0, 17: 80.0, 18: 20.0, 25: 1.0}
    rows = (
        {"event_date": f"2025-06-{day}", "avg_throughput_down_mbps": mbps}
        for day, mbps in mbps_by_day.items()
    )
    drops_df = monitoring.detect_throughput_drops(
        make_df(spark, DEVICE_HEALTH_DAILY, rows)
    ).filter("is_drop")
    assert values(drops_df, "event_date", "baseline_mbps") == [
        ("2025-06-17", 1000 / 3),
        ("2025-06-18", 60.0),
    ]


def test_sla_breach_spans_midnight_and_ends_at_compliant_or_missing_hour(spark):
    hours = [
        (20, 22, 10.0),
        (20, 23, 49.99),
        (21, 0, 0.0),
        (21, 1, 50.0),
        (21, 2, 5.0),
        (21, 4, 5.0),
    ]
    rows = (
        {"event_date": f"2025-06-{d}", "event_hour": h, "healthy_device_pct": p}
        for d, h, p in hours
    )
    breaches_df = monitoring.detect_sla_breaches(
        make_df(spark, TENANT_SLA_HOURLY, rows)
    )
    assert values(breaches_df, "breach_start", "breach_hours") == [
        (june(20, 22), 3),
        (june(21, 2), 1),
        (june(21, 4), 1),
    ]


def test_ingest_gaps_include_ongoing_gap(spark):
    bronze_df = bronze(
        spark, *(delivery(ingested=june(29, hour)) for hour in (1, 4, 12, 12))
    )
    assert values(
        monitoring.detect_ingest_gaps(bronze_df, NOW),
        "gap_start",
        "gap_end",
        "rows_after",
    ) == [
        (june(29, 4), june(29, 12), 2),
        (june(29, 12), None, None),
    ]
