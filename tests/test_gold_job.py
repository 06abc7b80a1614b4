"""Test the gold job, the batch pipeline and backfills."""

from datetime import date

import pytest

from fleetpulse.config import Settings
from fleetpulse.operators.lineage import DateRange
from fleetpulse.plans.backfill import run_backfill
from fleetpulse.plans.chain import run_all
from fleetpulse.plans.gold import KPIS, audit_gold, run_gold
from fleetpulse.plans.silver import run_silver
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


def make_reboot_delivery(
    event_id: str, ingest_day: int, event_day: int, **overrides
) -> dict:
    return delivery(
        event_id,
        june(ingest_day),
        event_timestamp=june(event_day),
        reboot_flag=True,
        **overrides
    )


def assert_gold_matches_silver(lake):
    for name, build_kpi in KPIS.items():
        expected_df = build_kpi(lake.silver.read())
        assert_same_rows(
            lake.table(name).read().select(*expected_df.columns), expected_df
        )


def list_gold_files(lake, partition_dir: str) -> set:
    return {
        file for name in KPIS for file in data_files(lake.table(name), partition_dir)
    }


def test_gold_recomputes_only_changed_partitions_and_clears_orphaned_ones(spark, lake):
    settings = Settings(network_sketches=True)
    initial_rows = [
        make_reboot_delivery("still", 21, 10),
        make_reboot_delivery("moved", 21, 11),
        make_reboot_delivery("same", 21, 12),
    ]
    lake.bronze.append(bronze(spark, *initial_rows))
    run_silver(lake, june(21))
    assert run_gold(lake, june(21), settings) == 3 * len(KPIS)
    unaffected_files = list_gold_files(lake, "event_date=2025-06-10")

    lake.bronze.append(
        bronze(
            spark,
            make_reboot_delivery("moved", 22, 13),
            make_reboot_delivery("same", 22, 12, connected_clients=9),
        )
    )
    run_silver(lake, NOW)
    findings = [(11, "orphaned"), (12, "outdated"), (13, "missing")]
    expected = [(name, *finding) for name in sorted(KPIS) for finding in findings]
    assert (
        values(audit_gold(lake), "table_name", "day(event_date)", "finding") == expected
    )
    with outage(lake.reboot_events, "replace"):
        run_gold(lake, NOW, settings)
    assert run_gold(lake, NOW, settings) == 2 * len(KPIS)

    assert_gold_matches_silver(lake)
    assert audit_gold(lake).isEmpty()
    assert values(lake.network_sketches.read(), "day(event_date)") == [10, 12, 13]
    assert list_gold_files(lake, "event_date=2025-06-10") == unaffected_files
    assert not list_gold_files(lake, "event_date=2025-06-11")
    assert run_gold(lake, NOW) == 0
    assert run_gold(lake, NOW, full=True) == 3 * len(KPIS)


def test_audit_detects_corruption_in_each_gold_table(spark, lake):
    run_silver(lake, NOW, bronze=bronze(spark, make_reboot_delivery("e", 21, 10)))
    run_gold(lake, NOW)
    # Deliberately corrupt the stored metrics.
    corruptions = {
        "device_health_daily": lambda df: df.withColumn(
            "avg_health_score", df.avg_health_score + 0.01
        ),
        "network_performance_daily": lambda df: df.withColumn(
            "active_devices", df.active_devices + 1
        ),
        "reboot_events": lambda df: df.union(df),
        "tenant_sla_hourly": lambda df: df.limit(0),
    }
    for name, corrupt in corruptions.items():
        lake.table(name).rewrite(
            corrupt(lake.table(name).read()), lake.silver.partitions()
        )
    findings = list(
        zip(corruptions, ["different", "different", "miscounted", "missing"])
    )
    assert values(audit_gold(lake), "table_name", "finding") == findings


def test_failed_stage_stops_pipeline_and_next_run_recovers(lake, landing):
    landing.put(
        "file",
        make_json_line("good"),
        make_json_line(None),
        make_json_line("bad", device_id=None),
    )
    with outage(lake.silver, "append", after=True):
        run_all(lake, landing, NOW)
    assert values(lake.ledger.read(), "layer", "status") == [
        ("bronze", "SUCCESS"),
        ("silver", "FAILED"),
    ]

    run_all(lake, landing, NOW + HOUR)
    assert [
        table.read().count() for table in (lake.bronze, lake.quarantine, lake.silver)
    ] == [3, 1, 2]
    assert_gold_matches_silver(lake)


def test_backfill_overwrites_only_target_tenant_and_dates(spark, lake):
    initial_rows = [
        make_reboot_delivery("gone", 21, 11),
        make_reboot_delivery("outside", 21, 15),
        make_reboot_delivery("theirs", 21, 11, tenant_id="south"),
    ]
    lake.bronze.append(bronze(spark, *initial_rows))
    run_silver(lake, NOW)
    run_gold(lake, NOW)
    late_rows = [
        make_reboot_delivery("gone", 22, 16),
        make_reboot_delivery("found", 22, 12),
        make_reboot_delivery("bad", 22, 12, device_id=""),
    ]
    lake.bronze.append(
        bronze(
            spark,
            *late_rows,
            make_reboot_delivery("theirs too", 22, 12, tenant_id="south")
        )
    )
    unaffected_files = data_files(lake.bronze) | data_files(
        lake.silver, "event_date=2025-06-11/tenant_id=south"
    )

    for _ in range(2):
        assert (
            run_backfill(
                lake,
                DateRange(date(2025, 6, 11), date(2025, 6, 12)),
                NOW,
                tenant="north",
            )
            == 1
        )
    assert values(lake.silver.read(), "event_id") == ["found", "outside", "theirs"]
    assert unaffected_files <= data_files(lake.bronze) | data_files(lake.silver)
    assert not lake.quarantine.exists()
    assert_gold_matches_silver(lake)

    # Backfilled rows must not cause the incremental job to skip the rest of their batch.
    run_silver(lake, NOW)
    assert values(lake.silver.read(), "event_id") == [
        "found",
        "gone",
        "outside",
        "theirs",
        "theirs too",
    ]


def test_backfill_rejects_reversed_date_range_and_unknown_layers(lake):
    with pytest.raises(ValueError, match="before its start"):
        DateRange(date(2025, 6, 2), date(2025, 6, 1))
    with pytest.raises(ValueError, match="bronze"):
        run_backfill(lake, DateRange(NOW.date(), NOW.date()), NOW, layers=["bronze"])
