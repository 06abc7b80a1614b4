"""Tests for per-event measures and the timestamp expressions they depend on."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetpulse.functions import clock
from fleetpulse.operators.events import enrich
from fleetpulse.schemas import SILVER, SchemaMismatchError, conform
from tests.rows import NOW, bronze, delivery, make_df

# Daylight saving time skips this hour in the test session's time zone.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)


def compute_measure(spark, measure: str, *row_overrides: dict) -> list:
    bronze_df = bronze(spark, *(delivery(**overrides) for overrides in row_overrides))
    return [row[0] for row in enrich(bronze_df, NOW, [measure]).collect()]


def rates(down_mbps: float | None, up_mbps: float | None) -> dict:
    return {"throughput_mbps_down": down_mbps, "throughput_mbps_up": up_mbps}


def test_signal_bucket_lower_bounds_are_inclusive(spark):
    buckets = {
        **{-50: "EXCELLENT", -51: "GOOD", -60: "GOOD", -61: "FAIR", -70: "FAIR"},
        **{-71: "POOR", -80: "POOR", -81: "UNUSABLE", None: "UNUSABLE"},
    }
    signals = ({"signal_strength_dbm": dbm} for dbm in buckets)
    assert compute_measure(spark, "signal_quality_bucket", *signals) == list(
        buckets.values()
    )


def test_throughput_ratio_is_uncapped_and_requires_both_rates(spark):
    cases = (
        rates(3.0, 2.0),
        rates(2.0, 9.0),
        rates(0.0, 5.0),
        rates(None, 5.0),
        rates(5.0, None),
    )
    assert compute_measure(spark, "throughput_ratio", *cases) == [
        0.6667,
        4.5,
        None,
        None,
        None,
    ]


def test_error_count_includes_duplicate_and_null_codes(spark):
    cases = ({"error_codes": codes} for codes in (None, [], ["A", "A", None]))
    assert compute_measure(spark, "error_count", *cases) == [0, 0, 3]


def test_health_score(spark):
    null_readings = dict.fromkeys(
        ["signal_strength_dbm", "cpu_utilization_pct", "memory_utilization_pct"]
    )
    cases = [
        ({}, 78.0),
        (null_readings | rates(None, None), 50.0),
        ({"signal_strength_dbm": -10}, 82.0),
        ({"signal_strength_dbm": -110}, 42.0),
        ({"cpu_utilization_pct": 130.0}, 60.0),
        ({"cpu_utilization_pct": -200.0}, 120.0),
        (rates(0.0, 70.0), 78.0),
        (rates(10.0, None), 88.0),
        (rates(3.0, 1.0), 74.67),
    ]
    row_overrides, expected_scores = zip(*cases)
    assert compute_measure(spark, "health_score", *row_overrides) == list(
        expected_scores
    )


def test_date_and_hour_ignore_session_time_zone(spark):
    cases = (
        {"event_timestamp": DST_GAP_TIME},
        {"event_timestamp": datetime(2025, 6, 1, 0, 0, 1)},
    )
    assert compute_measure(spark, "event_hour", *cases) == [2, 0]
    assert compute_measure(spark, "event_date", *cases) == ["2025-03-09", "2025-06-01"]


def test_epoch_conversions_round_down_including_before_1970(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 1),
        DST_GAP_TIME,
        datetime(2090, 1, 1, 0, 0, 0, 999_999),
    ]
    df = make_df(spark, {"at": "timestamp_ntz"}, ({"at": ts} for ts in timestamps))
    actual = df.select(clock.epoch_seconds("at"), clock.epoch_micros("at")).collect()
    units = (timedelta(seconds=1), timedelta.resolution)
    assert actual == [
        tuple((ts - clock.EPOCH) // unit for unit in units) for ts in timestamps
    ]


def test_parse_iso_converts_to_utc_and_returns_null_for_invalid_input(spark):
    cases = {
        "2025-06-01T10:00:00Z": datetime(2025, 6, 1, 10),
        "2025-06-01T01:00:00.25+05:30": datetime(2025, 5, 31, 19, 30, 0, 250_000),
        "2025-03-09T02:30:00": DST_GAP_TIME,
        "20250601T1000-0200": datetime(2025, 6, 1, 12),
        "2025-06-01": datetime(2025, 6, 1),
        "2024-366T10:00:00,5Z": datetime(2024, 12, 31, 10, 0, 0, 500_000),
        "2025032": datetime(2025, 2, 1),
        "2025-W01-1T08+01": datetime(2024, 12, 30, 7),
        "2020W537": datetime(2021, 1, 3),
        "2025-06-30T24:00:00Z": datetime(2025, 7, 1),
        **dict.fromkeys(
            ["2025-366", "2025-000", "2025-W53-1", "2025-W00-1", "2025-06-30T24:00:01Z"]
        ),
        **dict.fromkeys(["2025-02-30T00:00:00Z", "06/01/2025", "now", "2025", ""]),
    }
    df = make_df(spark, {"text": "string"}, ({"text": text} for text in cases))
    assert dict(df.select("text", clock.parse_iso("text")).collect()) == cases


def test_conform_accepts_enriched_rows_and_rejects_schema_mismatches(spark):
    events_df = enrich(bronze(spark, delivery()), NOW)
    assert conform(events_df, SILVER).dtypes == list(SILVER.items())
    with pytest.raises(
        SchemaMismatchError, match="event_hour should be int but is string.*geo_region"
    ):
        conform(
            events_df.withColumn("event_hour", F.lit("9")).drop("geo_region"), SILVER
        )
