"""Test the CLI and reports against a small deployment."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import yaml

from fleetpulse.cli import main
from fleetpulse.config import load_config
from fleetpulse.reports import REPORTS, Reports
from fleetpulse.session import map_concurrently
from fleetpulse.sources.lake import Lake
from tests.rows import (
    NOW,
    LandingFolder,
    make_arrow_table,
    data_files,
    june,
    make_json_line,
    values,
)


class Deployment:
    """A test deployment consisting of a config file, a lake and a landing zone."""

    def __init__(self, spark, root_dir: Path, **settings):
        self.lake = Lake(spark, str(root_dir / "lake"))
        self.landing = LandingFolder(spark, str(root_dir / "landing"))
        self.config = root_dir / "config.yaml"
        tenants = [
            {
                "tenant_id": "north",
                "sla_minutes": 5,
                "retention_days": 1,
                "reader_groups": ["n"],
            }
        ]
        paths = {"lake": self.lake.root, "landing": self.landing.path}
        self.config.write_text(
            yaml.safe_dump(paths | {"settings": settings, "tenants": tenants})
        )

    def run(self, command: str, *args: str, now: str = NOW.isoformat()) -> int:
        return main([command, *args, "--config", str(self.config), "--now", now])

    def reports(self, **filters) -> Reports:
        return Reports(self.lake, load_config(self.config), NOW, **filters)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Deployment:
    """Return a deployment populated by the batch jobs. Tests must treat it as read-only."""
    deployment = Deployment(
        spark, tmp_path_factory.mktemp("loaded"), network_sketches=True
    )
    events = [
        make_json_line(f"e{n}", event_timestamp=june(n, 9), reboot_flag=n % 2 == 0)
        for n in range(18, 30)
    ]
    deployment.landing.put(
        "file",
        *events,
        make_json_line("theirs", tenant_id="south"),
        make_json_line("bad", device_id=None),
    )
    assert deployment.run("run-all") == 0
    assert (
        deployment.run("dimension", "--start", "2025-06-29", "--end", "2025-06-29") == 0
    )
    return deployment


def test_stages_run_individually_and_check_detects_stale_gold(spark, tmp_path, capsys):
    deployment = Deployment(spark, tmp_path, optimize_after_load=True)
    deployment.landing.put("file", make_json_line())
    assert [deployment.run(command) for command in ("bronze", "silver", "check")] == [
        0,
        0,
        1,
    ]
    assert [deployment.run(command) for command in ("gold", "check", "maintain")] == [
        0,
        0,
        0,
    ]
    log_entries = [
        json.loads(line)
        for line in capsys.readouterr().err.splitlines()
        if line.startswith("{")
    ]
    successful_runs = [
        (entry["layer"], entry["row_count"])
        for entry in log_entries
        if entry.get("status") == "SUCCESS"
    ]
    assert successful_runs[:3] == [("bronze", 1), ("silver", 1), ("gold", 3)]


def test_failed_job_exits_with_1_and_skips_downstream_stages(spark, tmp_path):
    deployment = Deployment(spark, tmp_path, fail_on_critical=True)
    deployment.landing.put("file", make_json_line(tenant_id=None))
    assert deployment.run("run-all") == 1
    attempts = values(deployment.lake.ledger.read(), "layer", "status")
    assert attempts == [("bronze", "SUCCESS"), ("silver", "FAILED")]


def test_invalid_arguments_exit_with_2(loaded):
    with pytest.raises(SystemExit, match="2"):
        loaded.run("backfill", "--start", "2025-06-20", "--end", "2025-06-19")
    with pytest.raises(SystemExit, match="2"):
        main(["gold", "--config", "no-such-file.yaml"])


def test_dry_run_writes_nothing(loaded, capsys):
    files_before = data_files(loaded.lake.silver)
    attempts_before = loaded.lake.ledger.read().count()
    assert (
        loaded.run(
            "backfill", "--start", "2025-06-17", "--end", "2025-06-18", "--dry-run"
        )
        == 0
    )
    assert "2025-06-17" in capsys.readouterr().out
    assert (data_files(loaded.lake.silver), loaded.lake.ledger.read().count()) == (
        files_before,
        attempts_before,
    )


def test_sql_restricts_reader_group_to_granted_tenants(spark, loaded, tmp_path):
    def get_visible_tenants(output_name: str, *options: str) -> list:
        query = "SELECT DISTINCT tenant_id FROM silver"
        assert (
            loaded.run("sql", query, "--output", str(tmp_path / output_name), *options)
            == 0
        )
        return values(spark.read.parquet(str(tmp_path / output_name)), "tenant_id")

    assert get_visible_tenants("all") == ["north", "south"]
    assert get_visible_tenants("granted", "--reader-group", "n") == ["north"]
    assert get_visible_tenants("stranger", "--reader-group", "N") == []
    assert loaded.run("report", "freshness", "--output", str(tmp_path / "all")) == 1


def test_all_reports_run_on_populated_and_empty_lakes(spark, loaded, tmp_path):
    contexts = (loaded.reports(), Deployment(spark, tmp_path).reports())

    def count_report_rows(name: str) -> list[int]:
        return [
            len(REPORTS[name].sorted(REPORTS[name].build(context)).collect())
            for context in contexts
        ]

    counts = dict(zip(REPORTS, map_concurrently(spark, count_report_rows, REPORTS)))
    assert counts["service_level"] == counts["throughput_trend"] == [13, 0]
    assert counts["rule_metrics"] == [9, 9]
    assert counts["gold_audit"] == [0, 0]


def test_reports_filter_by_time_window_and_tenant(loaded):
    assert values(
        loaded.reports().signal_distribution(), "tenant_id", "event_count"
    ) == [("north", 7)]
    ten_day_df = loaded.reports(days=10, tenant="south").signal_distribution()
    assert values(ten_day_df, "tenant_id", "event_count") == [("south", 1)]
    assert len(loaded.reports(days=2).signal_distribution().inputFiles()) == 2
    assert values(loaded.reports().freshness_sla(), "staleness_sec", "within_sla") == [
        (15 * 3600, False)
    ]


def test_register_tables_picks_up_new_partitions_and_columns(spark, tmp_path):
    deployment = Deployment(spark, tmp_path, evolve_schema=True)
    for name, overrides in (
        ("plain", {}),
        ("wider", {"tenant_id": "south", "hops": 3}),
    ):
        deployment.landing.put(name, make_json_line(**overrides))
        assert (
            deployment.run("bronze")
            == deployment.run("register-tables", "--prefix", "test_")
            == 0
        )
    catalog_df = spark.table("test_bronze.raw_telemetry")
    assert values(catalog_df, "tenant_id", "hops") == [("north", None), ("south", 3)]


def test_streaming_commands(spark, tmp_path):
    deployment = Deployment(spark, tmp_path)
    lake = deployment.lake
    assert deployment.run("stream", "stream_dedupe") == 0
    deployment.landing.put("first", make_json_line("a"), make_json_line("a"))
    assert deployment.run("stream-ingest") == 0
    deployment.landing.put("second", make_json_line("b", event_timestamp=june(21)))
    assert [
        deployment.run(command)
        for command in ("reset-checkpoint", "stream-all", "live")
    ] == [0, 0, 0]
    assert deployment.run("stream", "stream_dedupe") == 0
    assert values(lake.stream_silver.read(), "event_id") == ["a", "a", "b"]
    assert values(lake.first_deliveries.read(), "event_id") == ["a", "b"]
    assert values(lake.live_device_windows.read(), "event_count") == [2]


def test_erasure_requires_device_id_column_and_retention_follows_config(
    spark, tmp_path
):
    deployment = Deployment(spark, tmp_path)
    deployment.landing.put(
        "file",
        make_json_line(),
        make_json_line(device_id="gw-2"),
        make_json_line(tenant_id="south"),
    )
    deployment.run("bronze")
    for column, exit_code in (("device", 1), ("device_id", 0)):
        request = {"tenant_id": "north", column: "gw-2"}
        pq.write_table(
            make_arrow_table(dict.fromkeys(request, "string"), [request]),
            tmp_path / column,
        )
        assert deployment.run("erase", str(tmp_path / column)) == exit_code
    assert values(deployment.lake.bronze.read(), "tenant_id") == ["north", "south"]
    assert deployment.run("retention", now="2025-07-02T02:00+02:00") == 0
    assert values(deployment.lake.bronze.read(), "tenant_id") == ["south"]
