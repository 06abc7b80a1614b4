"""Tests that loads limit their scans of bronze and silver while still handling edge-case rows correctly."""

import pytest

from fleetpulse.config import Settings
from fleetpulse.functions.rules import RULES, apply_rule_overrides
from fleetpulse.operators import kpis
from fleetpulse.operators.events import (
    arranged_events,
    enrich,
    deduplicate_deliveries,
    build_silver_events,
)
from fleetpulse.operators.quality import quarantined_rows
from fleetpulse.plans.gold import audit_gold, run_gold
from fleetpulse.plans.silver import run_silver
from tests.compare import assert_same_rows
from tests.cost import reading_under
from tests.rows import NOW, bronze, data_files, delivery, june, values

LARGE_BATCH = [delivery(f"e{n}", reboot_flag=n == 0) for n in range(1000)]


def test_silver_load_scans_bronze_at_most_three_times(spark, lake):
    correction = delivery("e1", june(26), event_timestamp=june(10))
    lake.bronze.append(
        bronze(spark, *LARGE_BATCH, correction, delivery("bad", device_id=None))
    )
    with reading_under(spark, 3.5 * len(LARGE_BATCH)):
        run = run_silver(lake, NOW)
    assert (run.rows_read, run.rows_quarantined, run.rows_inserted) == (1002, 1, 1000)
    assert len(data_files(lake.silver)) == 2


def test_gold_load_scans_silver_once_per_table(spark, lake):
    lake.silver.append(enrich(bronze(spark, *LARGE_BATCH), NOW))
    with reading_under(spark, 4.5 * len(LARGE_BATCH)):
        run_gold(lake, NOW)
    assert audit_gold(lake).isEmpty()


@pytest.mark.parametrize(
    "rules, rejected",
    [
        (RULES, 8),
        (apply_rule_overrides({rule.name: {"severity": "WARN"} for rule in RULES}), 0),
    ],
)
def test_rows_with_nulls_and_duplicates_are_counted_and_stored_under_any_rules(
    spark, lake, rules, rejected
):
    assert run_silver(lake, NOW, Settings(rules=rules)).rows_read == 0
    rows = [
        delivery(None, june(21)),
        delivery("warned", cpu_utilization_pct=101.0),
        delivery("", device_id=""),
    ]
    rows += [
        delivery(column, june(26), **{column: None})
        for column in ("tenant_id", "device_id", "event_timestamp")
    ]
    lake.bronze.append(bronze(spark, *rows * 2))

    run = run_silver(lake, NOW, Settings(rules=rules))
    assert (run.rows_read, run.rows_quarantined, run.newest_ingest) == (
        12,
        rejected,
        june(26),
    )
    assert (
        run.violations["device_id_not_null"],
        run.violations["cpu_pct_in_range"],
    ) == (4, 2)
    assert_same_rows(
        lake.quarantine.read(), quarantined_rows(lake.bronze.read(), NOW, rules)
    )
    assert_same_rows(
        lake.silver.read(), build_silver_events(lake.bronze.read(), NOW, rules=rules)
    )
    assert run_silver(lake, NOW, Settings(rules=rules)).rows_read == 0


@pytest.mark.parametrize("broadcast_events", [0, 100])
def test_deduplication_across_dates_handles_ties_and_nulls(
    spark, monkeypatch, broadcast_events
):
    monkeypatch.setattr("fleetpulse.operators.events.MAX_GATHERED_DELIVERIES", 5)
    monkeypatch.setattr(
        "fleetpulse.operators.events.MAX_BROADCAST_EVENTS", broadcast_events
    )
    rows = []
    for day in (10, 11, 12):
        overrides = {"event_timestamp": june(day)}
        rows += [
            delivery("later", june(10 + day), **overrides),
            delivery("earlier", june(35 - day), **overrides),
        ]
        rows += [
            delivery("tied", **overrides),
            delivery("tied", tenant_id=None, **overrides),
        ]
        rows += [delivery("unstamped", _ingest_timestamp=None, **overrides)]
        rows += [delivery("hot", **overrides), delivery(None, **overrides)] * 6
    valid_df = bronze(spark, *rows)
    with arranged_events(valid_df, NOW) as events_df:
        assert_same_rows(events_df, enrich(deduplicate_deliveries(valid_df), NOW))


def test_partition_is_split_across_tasks_when_all_events_change_date(
    spark, monkeypatch
):
    monkeypatch.setattr("fleetpulse.operators.layout.ROWS_PER_TASK", 200)
    corrections = (
        row | {"_ingest_timestamp": june(26), "event_timestamp": june(10)}
        for row in LARGE_BATCH
    )
    with arranged_events(bronze(spark, *LARGE_BATCH, *corrections), NOW) as events_df:
        rows_per_task = values(
            events_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count(),
            "count",
        )
    assert sum(rows_per_task) == len(LARGE_BATCH) and max(rows_per_task) <= 200


def test_device_counts_from_daily_aggregates_match_counts_from_events(spark):
    device_keys = [
        ("north", "a"),
        ("north", "a"),
        ("north", ""),
        ("north", None),
        ("south", None),
        (None, "a"),
    ]
    events_df = enrich(
        bronze(spark, *(delivery(tenant_id=t, device_id=d) for t, d in device_keys)),
        NOW,
    )
    network_df = kpis.network_performance_daily(
        events_df, kpis.device_health_daily(events_df)
    )
    assert_same_rows(network_df, kpis.network_performance_daily(events_df))
    assert values(network_df, "tenant_id", "active_devices") == [
        ("north", 2),
        ("south", 0),
    ]
