"""Tests for data quality rules, the clean/quarantine split and rule metrics."""

from datetime import timedelta
from math import nan

from hypothesis import given
from hypothesis import strategies as st

from fleetpulse.functions.rules import EXPECTATIONS, Rule, Severity
from fleetpulse.operators import quality
from fleetpulse.schemas import BRONZE
from tests.compare import assert_same_rows
from tests.rows import NOW, bronze, delivery, june, values

GRACE_PERIOD = timedelta(minutes=5)
# Each case is (overrides for a valid row, expected failed rules, expected warned rules).
VALIDATION_CASES = [
    ({}, "", ""),
    (
        {"event_id": None, "signal_strength_dbm": None, "cpu_utilization_pct": None},
        "",
        "",
    ),
    ({"device_id": None}, "device_id_not_null", ""),
    ({"device_id": "  "}, "device_id_not_null", ""),
    ({"device_id": "\t", "tenant_id": ""}, "", ""),
    (
        {"tenant_id": None, "event_timestamp": None},
        "tenant_id_not_null,event_timestamp_not_null",
        "",
    ),
    ({"event_timestamp": NOW + GRACE_PERIOD}, "", ""),
    (
        {"event_timestamp": NOW + GRACE_PERIOD + timedelta.resolution},
        "event_timestamp_not_future",
        "",
    ),
    ({"signal_strength_dbm": 0}, "", ""),
    ({"signal_strength_dbm": -120}, "", ""),
    ({"signal_strength_dbm": -121}, "signal_strength_in_range", ""),
    (
        {"throughput_mbps_down": None, "throughput_mbps_up": -0.1},
        "throughput_non_negative",
        "",
    ),
    ({"throughput_mbps_down": nan, "cpu_utilization_pct": nan}, "", "cpu_pct_in_range"),
    ({"connected_clients": -1}, "connected_clients_non_negative", ""),
    (
        {"cpu_utilization_pct": 100.0, "memory_utilization_pct": -1.0},
        "",
        "memory_pct_in_range",
    ),
]


def test_rule_boundary_values(spark):
    rows = [
        delivery(**overrides, uptime_seconds=index)
        for index, (overrides, _, _) in enumerate(VALIDATION_CASES)
    ]
    validated_df = quality.with_rule_results(bronze(spark, *rows), NOW)
    assert values(
        validated_df, "uptime_seconds", "failed_rules", "warned_rules", "is_clean"
    ) == [
        (index, failed, warned, not failed)
        for index, (_, failed, warned) in enumerate(VALIDATION_CASES)
    ]


@given(
    st.lists(
        st.sampled_from([overrides for overrides, _, _ in VALIDATION_CASES]),
        max_size=30,
    )
)
def test_union_of_clean_and_quarantined_rows_equals_input(spark, row_overrides):
    bronze_df = bronze(spark, *(delivery(**overrides) for overrides in row_overrides))
    quarantined_df = quality.quarantined_rows(bronze_df, NOW).select(*BRONZE)
    assert_same_rows(
        quality.filter_clean_rows(bronze_df, NOW).union(quarantined_df), bronze_df
    )


def test_critical_failures_counts_each_violated_rule_per_row(spark):
    bronze_df = bronze(
        spark,
        delivery(),
        delivery(device_id=None, tenant_id=None, cpu_utilization_pct=101.0),
    )
    metrics = quality.rule_metrics(bronze_df, NOW)
    assert set(
        values(metrics, "passed_rows", "quarantined_rows", "critical_failures")
    ) == {(1, 1, 2)}
    assert values(metrics.filter("violations = 1"), "severity") == [
        "CRITICAL",
        "CRITICAL",
        "WARN",
    ]


def test_empty_input_returns_zero_counts_for_all_rules(spark):
    assert (
        values(quality.rule_metrics(bronze(spark), NOW), "violations", "total_rows")
        == [(0, 0)] * 9
    )


def test_streaming_expectations_allow_whitespace_device_ids_and_negative_client_counts(
    spark,
):
    bronze_df = bronze(
        spark,
        delivery("a", device_id=" ", connected_clients=-3),
        delivery("b", device_id=""),
    )
    assert values(
        quality.filter_clean_rows(bronze_df, NOW, EXPECTATIONS), "event_id"
    ) == ["a"]


def test_supports_custom_rules(spark):
    rules = [
        Rule("recent", Severity.ERROR, "event_timestamp < {now} - INTERVAL 3 DAYS")
    ]
    bronze_df = bronze(
        spark, delivery("old"), delivery("new", event_timestamp=june(29))
    )
    quarantined_df = quality.quarantined_rows(bronze_df, NOW, rules)
    assert values(quarantined_df, "event_id", "_dq_failed_rules") == [
        ("old", ["recent"])
    ]


def test_rate_threshold_is_breached_only_when_exceeded(spark):
    bronze_df = bronze(
        spark,
        delivery(device_id=None),
        delivery(signal_strength_dbm=9),
        delivery(),
        delivery(),
    )
    limits = quality.ViolationRateThresholds(
        null_device_rate=0.25, invalid_signal_rate=0.24
    )
    assert values(
        quality.evaluate_rate_thresholds(bronze_df, NOW, limits),
        "breached_limits",
        "passed",
    ) == [(1, False)]
