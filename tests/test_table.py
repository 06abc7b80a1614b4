"""Tests for table storage and the ledger."""

import string
from dataclasses import replace
from pathlib import Path

import pytest

from fleetpulse.schemas import LEDGER, OUTCOMES, SchemaMismatchError
from fleetpulse.session import map_concurrently, default_option
from fleetpulse.sources.scratch import materialized, get_scratch_root
from fleetpulse.sources.table import UnmanagedFolderError, Table
from tests.rows import SimulatedFailure, data_files, make_df, june, outage, values

SCHEMA = {"amount": "int", "day": "string", "tenant_id": "string"}


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(
        spark, str(tmp_path / "table"), SCHEMA, ("day", "tenant_id"), ("amount",)
    )


def rows(spark, *records):
    return make_df(spark, SCHEMA, (dict(zip(SCHEMA, row)) for row in records))


def test_special_partition_values_round_trip(spark, table):
    tenant_ids = [
        None,
        "",
        " ",
        "007",
        "a/b=c",
        "50%",
        "it's",
        "..",
        "größe",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    tenant_ids += [f"{string.punctuation}\t\x7f", "a\0b"]
    records = [(n, "d", tenant) for n, tenant in enumerate(tenant_ids)]
    write_result = table.append(rows(spark, *records))
    assert values(table.read(), *SCHEMA) == records
    assert (
        table.partitions()
        == write_result.partitions
        == {("d", tenant) for tenant in tenant_ids}
    )
    assert values(table.read({("d", None), ("d", "a/b=c")}), "amount") == [0, 4]

    table.make_folders(write_result.partitions)
    assert len(list(Path(table.path, "day=d").iterdir())) == len(tenant_ids)

    table.replace(rows(spark), write_result.partitions - {("d", "007")})
    assert values(table.read(), "tenant_id") == ["007"]


def test_leading_partition_value_is_not_treated_as_glob(spark, table):
    days = [None, "", "*", "a,b}", "plain"]
    table.append(rows(spark, *((n, day, "a") for n, day in enumerate(days))))
    for n, day in enumerate(days):
        partition_df = table.read({(day,)})
        assert (
            values(partition_df, "amount") == [n]
            and len(partition_df.inputFiles()) == 1
        )


def test_replace_overwrites_only_specified_partitions(spark, table):
    table.append(rows(spark, (1, "mon", "a"), (2, "mon", "b"), (3, "tue", "a")))
    unaffected_files = data_files(table, "day=tue")
    table.replace(
        rows(spark, (9, "mon", "a")), {("mon", "a"), ("mon", "b"), ("never", "a")}
    )
    assert values(table.read(), "amount") == [3, 9]
    assert data_files(table, "day=tue") == unaffected_files


def test_rewrite_interrupted_during_swap_recovers_without_data_loss(spark, table):
    partitions = table.append(rows(spark, (1, "mon", "a"), (2, "tue", "a"))).partitions
    with outage(table, "replace"):
        table.rewrite(
            table.read().selectExpr("amount * 10 AS amount", "day", "tenant_id"),
            partitions,
        )
    # Simulate the worst case: a partition is deleted but its replacement is not yet in place.
    table.replace(rows(spark), {("mon", "a")})
    table.recover()
    assert values(table.read(), "amount") == [10, 20]
    assert not table.unfinished_rewrites()


def test_rejects_writes_to_unmanaged_folder(spark, table):
    rows(spark, (1, "mon", "a")).write.partitionBy(*table.partition_by).parquet(
        table.path
    )
    with pytest.raises(UnmanagedFolderError):
        table.append(rows(spark, (2, "mon", "a")))
    with pytest.raises(UnmanagedFolderError):
        table.replace(rows(spark), {("mon", "a")})
    assert values(table.read(), "amount") == [1]


def test_supports_concurrent_appends(spark, table):
    table.make_folders([("mon", "a")])
    map_concurrently(
        spark,
        lambda n: table.append(rows(spark, (n, "mon", "a"), (n, f"d{n}", "a"))),
        range(8),
    )
    assert values(table.read(), "amount") == sorted([*range(8)] * 2)


def test_schema_mismatch_is_rejected_and_unwritten_table_is_empty(spark, table):
    assert table.read().dtypes == list(SCHEMA.items())
    with pytest.raises(SchemaMismatchError):
        replace(table, declared=SCHEMA | {"amount": "bigint"}).append(
            rows(spark, (1, "mon", "a"))
        )
    assert table.read().isEmpty()


def test_materialized_writes_under_scratch_root_and_cleans_up_on_exit(spark):
    with materialized(spark.range(3), "test") as materialized_df:
        file = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(get_scratch_root(spark))
    assert not file.parent.exists()


def test_default_option_preserves_explicit_config_and_is_unset_on_exit(spark):
    with default_option(spark, "spark.sql.shuffle.partitions", "3"):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    with default_option(spark, "fleetpulse.test", "on"):
        with default_option(spark, "fleetpulse.test", "on"):
            pass
        assert spark.conf.get("fleetpulse.test") == "on"
    assert spark.conf.get("fleetpulse.test", None) is None


def test_ledger_tracks_attempt_lifecycle(lake):
    with lake.ledger.attempt("silver", "good") as attempt:
        assert values(lake.ledger.read(), "status") == ["STARTED"]
        attempt.row_count = 5
    with pytest.raises(SimulatedFailure), lake.ledger.attempt("silver", "bad"):
        raise SimulatedFailure("it's long " * 500)
    columns = (
        "batch_id",
        "status",
        "row_count",
        "length(error_message)",
        "duration_ms >= 0",
    )
    assert values(lake.ledger.read(), *columns) == [
        ("bad", "FAILED", None, 1000, True),
        ("good", "SUCCESS", 5, None, True),
    ]


def test_apply_outcomes_uses_first_outcome_since_start_and_is_idempotent(spark, lake):
    batch = {"batch_id": "b", "layer": "gold"}
    lake.ledger.record(
        make_df(spark, LEDGER, [batch | {"status": "STARTED", "started_at": june(2)}])
    )
    status_updates = [
        ("SUCCESS", june(1)),
        ("FAILED", june(2, 0, 0, 3)),
        ("SUCCESS", june(4)),
    ]
    outcomes = make_df(
        spark,
        OUTCOMES,
        (batch | {"status": s, "completed_at": ts} for s, ts in status_updates),
    )
    assert [lake.ledger.apply_outcomes(outcomes) for _ in range(2)] == [1, 0]
    assert values(lake.ledger.read(), "status", "duration_ms") == [("FAILED", 3000)]
