"""Tests that query plans scale to large and skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.joins import skew_safe_join
from fleetpulse.operators.timeline import with_running_aggregates
from fleetpulse.queries import (
    dimension,
    events,
    kpis,
    landing,
    monitoring,
    operations,
    quality,
)
from fleetpulse.sources.table import Table
from tests.rows import bronze, data_files, delivery, june, values

ROW_COUNT = 60_000


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with size thresholds low enough to trigger large-scale plans on small data."""
    session = spark.newSession()
    for name, value in {
        "shuffle.partitions": 24,
        "autoBroadcastJoinThreshold": -1,
        "adaptive.coalescePartitions.enabled": False,
        "adaptive.advisoryPartitionSizeInBytes": "20k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


@pytest.fixture
def skewed(cluster) -> DataFrame:
    """Return rows within a single hour, a third of which share one hot key."""
    return cluster.range(0, ROW_COUNT, 1, 16).selectExpr(
        "id",
        "if(id % 3 = 0, 'hot', string(id % 1000)) AS key",
        "TIMESTAMP_NTZ '2025-06-20 09:00:00' + INTERVAL '0.05' SECOND * id AS at",
    )


@pytest.fixture
def plan_of(spark, sample_data, capsys):
    def explain_query(query) -> str:
        query(spark, str(sample_data / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def get_max_rows_per_task(df: DataFrame) -> int:
    """Return the largest row count of any task. Aggregates every column to prevent column pruning."""
    sizes = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("size"), *map(F.max, df.columns)
    )
    return max(row.size for row in sizes.collect())


def test_skew_safe_join_splits_hot_key_when_joined_to_own_aggregate(skewed):
    joined = skew_safe_join(skewed, skewed.groupBy("key").count(), ["key"])
    assert get_max_rows_per_task(joined) < ROW_COUNT / 10


def test_running_aggregates_distribute_hot_key_within_single_hour(skewed):
    totals = with_running_aggregates(
        skewed, ["key"], "at", {"place": (F.sum, F.lit(1))}, min_heavy_rows=1000
    )
    assert get_max_rows_per_task(totals) < ROW_COUNT / 10
    assert values(totals.where("key = 'hot'"), "every(place = id / 3 + 1)") == [True]


def test_append_splits_only_skewed_partitions_across_tasks(cluster, skewed, tmp_path):
    table = Table(cluster, str(tmp_path), {"id": "bigint", "key": "string"}, ("key",))
    table.append(skewed.where("key IN ('hot', '1')"))
    assert len(data_files(table, "key=hot")) > 2
    assert len(data_files(table, "key=1")) == 1


def count_scanned_rows(df: DataFrame) -> list[int]:
    """Execute the query and return the number of rows read by each bronze scan in its plan."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(n) for n in range(leaves.size()))
    return [
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "_ingest_date" in scan.toString()
    ]


def test_time_windows_prune_ingest_date_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    daily = [
        delivery(f"e{day}", june(day, 12), event_timestamp=june(day, 11))
        for day in range(1, 30)
    ]
    future_dated = delivery(
        "ahead", june(27, 12), event_timestamp=june(29, 11), tenant_id="south"
    )
    bronze(session, *daily, future_dated).write.parquet(
        f"{tmp_path}/raw_telemetry.parquet", partitionBy="_ingest_date"
    )

    assert count_scanned_rows(monitoring.ingest_lag(session, str(tmp_path))) == [1]
    last_day = kpis.throughput_p95_last_day(session, str(tmp_path))
    rows_per_scan = count_scanned_rows(last_day)
    assert len(rows_per_scan) == 2 and max(rows_per_scan) == 4
    assert values(last_day, "tenant_id") == ["north", "south"]


@pytest.mark.parametrize(
    "query",
    [
        landing.landing_json_scan,
        quality.violation_hotspots,
        events.late_arrival_report,
        dimension.pit_enrich,
        kpis.network_performance_daily,
        monitoring.tenant_share,
        monitoring.worst_devices,
        operations.silver_backlog,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_avoid_python_udfs_and_cartesian_joins(plan_of, query):
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan_of(query))


def test_validation_does_not_shuffle_and_deduplication_shuffles_once(plan_of):
    shuffle_pattern = re.compile(r"^\(\d+\) Exchange", re.MULTILINE)
    assert not shuffle_pattern.findall(plan_of(quality.dq_annotate))
    plan = plan_of(events.event_health_score)
    assert len(shuffle_pattern.findall(plan)) == 1 and "partial_max" in plan


def test_tenant_report_pushes_down_tenant_filter_and_prunes_columns(plan_of):
    plan = plan_of(monitoring.sla_listing)
    pushed_filters = re.findall(r"PushedFilters: .*", plan)
    assert pushed_filters and all(
        "EqualTo(tenant_id,isp_01)" in filters for filters in pushed_filters
    )
    assert "error_codes" not in plan


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 50, Partial", plan_of(monitoring.worst_devices))
