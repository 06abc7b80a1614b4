"""Tests for ingestion overhead, which dominates the cost of a backlog of many small files."""

import pytest

from fleetpulse.plans.bronze import run_bronze
from fleetpulse.streaming.ingest import (
    summarize_ingestion,
    reset_checkpoint,
    run_stream_ingest,
)
from tests.cost import jobs_of, sum_task_metric
from tests.rows import NOW, june, make_json_line, values


@pytest.fixture
def few_tasks(spark) -> int:
    """Return the per-job task limit: the larger of cores and shuffle partitions, plus one for a remainder."""
    return (
        max(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        + 1
    )


def test_catch_up_skips_ingested_files_in_at_most_three_jobs(spark, lake, landing):
    landing.put("taken", make_json_line("a"))
    run_stream_ingest(lake, landing, june(29))
    reset_checkpoint(lake)
    with jobs_of(spark) as jobs:
        assert run_stream_ingest(lake, landing, NOW) == 0
    assert len(jobs) <= 3
    assert values(lake.bronze.read(), "event_id", "_ingest_date") == [
        ("a", "2025-06-29")
    ]


def test_micro_batch_of_small_files_stays_within_task_limit(
    spark, lake, landing, few_tasks
):
    for n in range(40 * few_tasks):
        landing.put(f"file-{n}", make_json_line(f"e{n}"))
    with jobs_of(spark) as task_counts:
        assert run_stream_ingest(lake, landing, NOW) == 40 * few_tasks
    assert max(task_counts) <= few_tasks


def test_listing_many_landing_directories_stays_within_task_limit(
    spark, landing, few_tasks
):
    for n in range(40 + few_tasks):
        landing.put("file", make_json_line(), tenant=f"t{n}")
    with jobs_of(spark) as task_counts:
        assert landing.files().count() == 40 + few_tasks
    assert max(task_counts) <= few_tasks


def test_new_dedicated_stream_skips_and_registers_files_without_extra_jobs(
    spark, lake, landing
):
    landing.put("before", make_json_line("a"))
    run_stream_ingest(lake, landing, june(29))
    landing.put("after", make_json_line("b"), make_json_line("c"))
    with jobs_of(spark) as jobs:
        run_stream_ingest(lake, landing, NOW, tenant="north")
    assert len(jobs) <= 14
    assert values(summarize_ingestion(lake, "lane"), "lane", "row_count") == [
        ("dedicated", 2),
        ("shared", 1),
    ]


def test_batch_load_of_small_files_stays_within_task_limit(
    spark, lake, landing, few_tasks
):
    for n in range(40 * few_tasks):
        landing.put(f"file-{n}", make_json_line(f"e{n}"))
    with jobs_of(spark) as task_counts:
        assert run_bronze(lake, landing, NOW) == 40 * few_tasks
    assert max(task_counts) <= few_tasks


def test_dedicated_stream_reads_each_line_once(spark, lake, landing):
    landing.put("file", *(make_json_line(f"e{n}", hops=n) for n in range(500)))
    baseline = sum_task_metric(spark, "recordsRead")
    assert run_stream_ingest(lake, landing, NOW, tenant="north") == 500
    records_read = sum_task_metric(spark, "recordsRead") - baseline
    assert records_read < 600
    assert values(lake.bronze.read(), "hops") == list(range(500))
