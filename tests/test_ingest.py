"""Tests for exactly-once batch and streaming ingestion of landing files into bronze."""

import os
import time
from pathlib import Path

import pytest

from fleetpulse.config import Settings
from fleetpulse.operators.landing import MAX_NEW_FIELDS
from fleetpulse.plans.bronze import run_bronze
from fleetpulse.plans.chain import run_all
from fleetpulse.plans.maintenance import compact
from fleetpulse.streaming.ingest import (
    get_current_checkpoint,
    summarize_ingestion,
    reset_checkpoint,
    run_stream_ingest,
)
from tests.rows import HOUR, NOW, data_files, june, make_json_line, outage, values

parametrize_ingest_modes = pytest.mark.parametrize(
    "ingest", [run_bronze, run_stream_ingest]
)


@parametrize_ingest_modes
def test_each_line_is_ingested_exactly_once_with_its_own_tenant_id(
    lake, landing, ingest
):
    # The last line is intentionally truncated.
    landing.put(
        "first [1]*",
        make_json_line("a"),
        make_json_line("a"),
        "",
        make_json_line("b", tenant_id="south"),
        '{"event_id": "c',
    )
    assert ingest(lake, landing, june(29)) == 4
    assert ingest(lake, landing, june(29, 1)) == 0
    landing.put("second", make_json_line("d"), tenant="50% off")
    assert ingest(lake, landing, NOW) == 1

    assert values(lake.bronze.read(), "event_id", "tenant_id", "_ingest_date") == [
        (None, None, "2025-06-29"),
        *[("a", "north", "2025-06-29")] * 2,
        ("b", "south", "2025-06-29"),
        ("d", "north", "2025-06-30"),
    ]
    assert values(lake.ingest_errors.read(), "reason", "line_text") == [
        ("unreadable", '{"event_id": "c')
    ]
    assert values(lake.ledger.read(), "status", "row_count") == [
        ("SUCCESS", n) for n in (0, 1, 4)
    ]


@parametrize_ingest_modes
@pytest.mark.parametrize("committed", [False, True])
def test_retry_completes_failed_load_without_duplicates(
    lake, landing, ingest, committed
):
    landing.put("file", make_json_line(None), make_json_line(None), "not JSON")
    with outage(lake.bronze, "append", after=committed):
        ingest(lake, landing, june(29))
    ingest(lake, landing, NOW)
    assert (lake.bronze.read().count(), lake.ingest_errors.read().count()) == (3, 1)
    assert values(lake.ledger.read(), "status") == ["FAILED", "SUCCESS"]


@parametrize_ingest_modes
def test_ingest_succeeds_on_empty_landing_directory(lake, landing, ingest):
    Path(landing.path).mkdir()
    assert ingest(lake, landing, NOW) == 0


def test_tenant_id_exceeding_directory_name_limit_reaches_gold_and_accepts_corrections(
    lake, landing
):
    tenants = ["/" * 72, "/" * 82, "x" * 250]
    landing.put("file", *(make_json_line(tenant_id=tenant) for tenant in tenants))
    run_all(lake, landing, june(29))
    landing.put(
        "correction", make_json_line(tenant_id=tenants[2], event_timestamp=june(21))
    )
    run_all(lake, landing, NOW)
    tenant_days = values(
        lake.device_health_daily.read(), "tenant_id", "day(event_date)"
    )
    assert tenant_days == list(zip(tenants, (20, 20, 21)))
    assert lake.ingest_errors.read().isEmpty()


def test_stream_ingests_file_with_year_old_modification_time(lake, landing):
    landing.put("new", make_json_line("a"))
    run_stream_ingest(lake, landing, june(29))
    landing.put("restored", make_json_line("b"))
    (restored_path,) = Path(landing.path).rglob("restored.json")
    os.utime(restored_path, (time.time() - 366 * 86_400,) * 2)
    assert run_stream_ingest(lake, landing, NOW) == 1


def test_backlog_is_ingested_in_multiple_loads(lake, landing, monkeypatch):
    monkeypatch.setattr("fleetpulse.plans.bronze.FILES_PER_LOAD", 12)
    for n in range(24):
        landing.put(f"file-{n}", make_json_line(f"e{n}"))
    assert [run_bronze(lake, landing, NOW) for _ in range(2)] == [24, 0]
    assert len(data_files(lake.ingested_files)) == 4


def test_schema_evolution_adds_bronze_columns_without_rewriting_files(lake, landing):
    landing.put("plain", make_json_line("old", hops=1))
    run_bronze(lake, landing, june(28))
    files_before = data_files(lake.bronze)
    landing.put(
        "wider",
        make_json_line("new", hops=2, Device_ID="shadow", **{"odd`name": True, "": 1}),
    )
    run_bronze(lake, landing, june(29), Settings(evolve_schema=True))
    landing.put("retyped", make_json_line("odd", hops="many"))
    run_bronze(lake, landing, NOW, Settings(evolve_schema=True))

    assert files_before < data_files(lake.bronze)
    assert values(
        lake.bronze.read(), "event_id", "device_id", "hops", "Device_ID_2", "odd_name"
    ) == [
        ("new", "gw-1", "2", "shadow", True),
        ("odd", "gw-1", "many", None, None),
        ("old", "gw-1", None, None, None),
    ]
    assert lake.ingest_errors.read().isEmpty()


def test_integer_and_later_fractional_value_are_readable_before_and_after_compaction(
    lake, landing
):
    for name, share in (("whole", 40), ("absent", None), ("fraction", 40.5)):
        landing.put(name, make_json_line(name, share=share))
        run_stream_ingest(lake, landing, NOW)
    assert values(lake.bronze.read(), "share") == [None, 40, 40.5]
    assert compact(lake.bronze, keep_copy=True)
    assert values(lake.bronze.read(), "share") == [None, 40, 40.5]
    assert values(lake.bronze.staged.read(), "share") == [None, 40, 40.5]


def test_line_with_too_many_fields_stays_queryable_without_affecting_other_lines(
    lake, landing
):
    wide_line = make_json_line(
        "flood", **{f"client_{n}": n for n in range(MAX_NEW_FIELDS + 1)}
    )
    landing.put("file", make_json_line("plain", wan_link="dsl"), wide_line)
    assert run_stream_ingest(lake, landing, NOW) == 2
    stored = values(
        lake.bronze.read(),
        "wan_link",
        "get_json_object(_other_members, '$.client_1000')",
    )
    assert stored == [(None, "1000"), ("dsl", None)]
    assert lake.ingest_errors.read().isEmpty()


def test_backlog_is_streamed_in_bounded_micro_batches(lake, landing):
    for n in range(3):
        landing.put(f"file-{n}", make_json_line(f"e{n}"))
    assert (
        run_stream_ingest(lake, landing, NOW, Settings(max_files_per_micro_batch=2))
        == 3
    )
    assert {"0", "1"} <= set(
        lake.fs.names_in(f"{get_current_checkpoint(lake)}/commits")
    )


def test_reset_retains_old_checkpoint_and_catch_up_ingests_only_new_files(
    lake, landing
):
    landing.put("taken", make_json_line("a"))
    run_stream_ingest(lake, landing, june(29))
    old_checkpoint = get_current_checkpoint(lake)
    landing.put("missed", make_json_line("b"))
    reset_checkpoint(lake)
    assert run_stream_ingest(lake, landing, NOW) == 1
    assert get_current_checkpoint(lake) != old_checkpoint and lake.fs.exists(
        f"{old_checkpoint}/commits/0"
    )
    assert values(lake.bronze.read(), "event_id") == ["a", "b"]


def test_tenant_can_switch_to_dedicated_stream_and_back(lake, landing):
    def write_tenant_files(name: str) -> None:
        for tenant in ("north", "south"):
            landing.put(name, make_json_line(tenant_id=tenant), tenant=tenant)

    write_tenant_files("before")
    run_stream_ingest(lake, landing, june(29))
    write_tenant_files("during")
    assert run_stream_ingest(lake, landing, NOW, dedicated=["north"]) == 1
    assert run_stream_ingest(lake, landing, NOW, tenant="north") == 1
    write_tenant_files("after")
    assert run_stream_ingest(lake, landing, NOW + HOUR) == 2
    assert values(
        summarize_ingestion(lake, "lane"), "lane", "tenant_id", "row_count"
    ) == [
        ("dedicated", "north", 1),
        ("shared", "north", 2),
        ("shared", "south", 3),
    ]
