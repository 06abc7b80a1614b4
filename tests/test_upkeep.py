"""Tests for compaction, retention and erasure on stored tables."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetpulse.config import Settings
from fleetpulse.functions.clock import utc_now
from fleetpulse.operators.storage import find_reclaimable_files
from fleetpulse.plans.gold import run_gold
from fleetpulse.plans.maintenance import compact, run_maintenance, list_data_files
from fleetpulse.plans.quality import replay_quarantine
from fleetpulse.plans.removal import run_erasure, run_retention
from fleetpulse.plans.silver import run_silver
from fleetpulse.schemas import ERASURE_REQUESTS, TENANTS
from fleetpulse.sources.scratch import get_scratch_root
from fleetpulse.sources.table import Table
from tests.compare import assert_same_rows
from tests.rows import NOW, bronze, data_files, delivery, make_df, june, values


def test_maintenance_compacts_to_one_sorted_file_and_retains_superseded_rows_for_a_week(
    spark, lake
):
    for device in "cab":
        lake.bronze.append(
            bronze(spark, delivery(device_id=device), delivery(device_id=device))
        )
    original_rows = lake.bronze.read().collect()

    assert run_maintenance(lake, NOW) == {}
    (file,) = data_files(lake.bronze)
    assert pq.ParquetFile(file).read()["device_id"].to_pylist() == list("aabbcc")
    assert_same_rows(lake.bronze.read(), original_rows)
    assert values(lake.table_sizes.read(), "table_name", "num_files") == [("bronze", 1)]
    assert not compact(lake.bronze)

    files_df = list_data_files(lake)
    assert find_reclaimable_files(files_df, utc_now() + timedelta(hours=167)).isEmpty()
    assert not find_reclaimable_files(
        files_df, utc_now() + timedelta(hours=169)
    ).isEmpty()


def test_maintenance_sorts_single_unsorted_file_and_compacts_control_tables(
    spark, lake
):
    df = bronze(spark, *(delivery(device_id=device) for device in "cab"))
    replace(lake.bronze, cluster_by=()).append(
        df, layout=lambda batch_df: batch_df.coalesce(1)
    )
    run_silver(lake, NOW)
    run_maintenance(lake, NOW)
    (file,) = data_files(lake.bronze)
    assert pq.ParquetFile(file).read()["device_id"].to_pylist() == list("abc")
    assert (
        len(data_files(lake.silver_progress)),
        len(data_files(lake.ledger.entries)),
    ) == (1, 2)
    assert run_silver(lake, NOW).rows_read == 0
    assert values(lake.ledger.read(), "status") == ["SUCCESS"] * 3


@pytest.mark.parametrize("files", [1, 16])
def test_compaction_splits_large_partition_evenly_despite_device_skew(
    spark, tmp_path, files
):
    columns = {"day": "string", "device_id": "string", "payload": "string"}
    table = Table(spark, str(tmp_path), columns, ("day",), ("device_id",))
    df = spark.range(0, 20_000, 1, files).selectExpr(
        "'d' day", "'hot' device_id", "sha(string(id)) payload"
    )
    table.append(df, layout=lambda batch_df: batch_df)
    target_bytes = sum(file.stat().st_size for file in data_files(table)) // 4 + 1

    assert compact(table, target_bytes=target_bytes) == {("d",)}
    file_sizes = [file.stat().st_size for file in data_files(table)]
    assert len(file_sizes) == 4 and max(file_sizes) < 1.5 * target_bytes
    assert_same_rows(table.read(), df)


def test_maintenance_reports_corrupt_gold_table_and_continues(spark, lake):
    for _ in range(2):
        lake.bronze.append(bronze(spark, delivery()))
    lake.reboot_events.claim()
    for name in ("one", "two"):
        # Intentionally write an invalid Parquet file.
        lake.fs.create_text(
            f"{lake.reboot_events.path}/event_date=d/tenant_id=t/{name}.parquet", "junk"
        )
    assert run_maintenance(lake, NOW).keys() == {"reboot_events"}
    assert len(data_files(lake.bronze)) == 1


def test_retention_applies_per_tenant_and_leaves_unexpired_partitions_untouched(
    spark, lake
):
    ages = {"north": (7, 8), "south": (90, 91), None: (90, 180, 181)}
    rows = [
        delivery(f"{age}", NOW - timedelta(age), tenant_id=t)
        for t, days in ages.items()
        for age in days
    ]
    lake.bronze.append(bronze(spark, *rows))
    run_silver(lake, NOW)
    compact(lake.bronze, keep_copy=True)
    unexpired_files = data_files(lake.bronze, "_ingest_date=2025-06-23")
    tenants_df = make_df(
        spark,
        TENANTS,
        [{"tenant_id": "north", "retention_days": 7}, {"tenant_id": "south"}],
    )

    assert values(run_retention(lake, tenants_df, NOW), "sum(rows_expired)") == [5]
    retained_keys = values(lake.bronze.read(), "tenant_id", "event_id")
    assert retained_keys == [(None, "90"), ("north", "7"), ("south", "90")]
    assert values(lake.bronze.staged.read(), "tenant_id", "event_id") == retained_keys
    assert values(lake.quarantine.read(), "event_id") == ["180", "90"]
    assert data_files(lake.bronze, "_ingest_date=2025-06-23") == unexpired_files


def test_erasure_removes_device_and_tenant_from_all_data_files(spark, lake):
    scratch_root = Path(get_scratch_root(spark))
    initial_scratch_files = set(scratch_root.rglob("*.parquet"))
    for day in (21, 22):
        rows = [
            delivery("a", june(day), device_id="erased"),
            delivery("b", june(day), device_id="erased", connected_clients=-1),
            delivery("c", june(day)),
            delivery("d", june(day), tenant_id="erased", device_id=None),
            delivery("e", june(day), tenant_id="erased"),
            delivery("f", june(21), tenant_id="south"),
        ]
        lake.bronze.append(bronze(spark, *rows))
        lake.bronze.append(bronze(spark, *rows))
        run_silver(lake, NOW, Settings(change_feed=True))
    run_gold(lake, NOW)
    replay_quarantine(lake, NOW)
    run_maintenance(lake, NOW)
    assert set(scratch_root.rglob("*.parquet")) == initial_scratch_files
    unaffected_files = data_files(lake.silver, "event_date=2025-06-20/tenant_id=south")
    requests = [{"tenant_id": "north", "device_id": "erased"}] * 2 + [
        {"tenant_id": "erased"}
    ]

    audit_df = run_erasure(lake, make_df(spark, ERASURE_REQUESTS, requests))
    assert values(
        audit_df.filter("table_name = 'silver'"),
        "tenant_id",
        "rows_erased",
        "rows_after",
    ) == [
        ("erased", 1, 0),
        ("north", 1, 1),
        ("south", 0, 1),
    ]
    for layer in ("bronze", "silver", "gold"):
        for file in Path(lake.root.removeprefix("file:"), layer).rglob("*.parquet"):
            assert "=erased" not in str(file) and "erased" not in str(
                pq.ParquetFile(file).read().to_pydict()
            )
    assert (
        data_files(lake.silver, "event_date=2025-06-20/tenant_id=south")
        == unaffected_files
    )

    run_gold(lake, NOW)
    assert values(
        lake.tenant_sla_hourly.read().filter(F.col("tenant_id") == "north"),
        "active_devices",
    ) == [1]
