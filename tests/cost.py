"""Helpers for measuring the shuffle size, records read and Spark jobs of a code block."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from random import Random

from pyspark.sql import SparkSession

from tests.rows import delivery, june

ROW_BYTES = 8000


def make_large_deliveries(event_numbers: range, ingested: int, day: int) -> list[dict]:
    """Build deliveries with a random `geo_region` large enough to dominate the shuffle size."""
    padding = {
        n: Random(f"{n} {ingested}").randbytes(ROW_BYTES // 2).hex()
        for n in event_numbers
    }
    return [
        delivery(
            f"e{n}",
            june(ingested),
            event_timestamp=june(day),
            device_id=f"gw-{n % 10}",
            geo_region=padding[n],
        )
        for n in event_numbers
    ]


def sum_task_metric(spark: SparkSession, metric: str) -> int:
    """Return the cumulative value of a metric across all tasks in the session."""
    executor_source = (
        spark._jsc.sc().env().metricsSystem().getSourcesByName("executor").head()
    )
    return executor_source.metricRegistry().counter(metric).getCount()


def _get_shuffle_bytes(spark: SparkSession) -> int:
    return sum_task_metric(spark, "shuffleBytesWritten")


@contextmanager
def shuffling_under(spark: SparkSession, rows: int) -> Iterator[None]:
    """Assert that the block shuffles some data, but less than `rows` rows from `make_large_deliveries`."""
    bytes_before = _get_shuffle_bytes(spark)
    yield
    shuffled_rows = (_get_shuffle_bytes(spark) - bytes_before) / ROW_BYTES
    assert 0 < shuffled_rows < rows, f"shuffled as much as {shuffled_rows:.0f} rows"


@contextmanager
def reading_under(spark: SparkSession, rows: float) -> Iterator[None]:
    """Assert that the block reads some records, but fewer than `rows` across all scans."""
    records_before = sum_task_metric(spark, "recordsRead")
    yield
    records_read = sum_task_metric(spark, "recordsRead") - records_before
    assert 0 < records_read < rows, f"read {records_read} rows"


def _run_probe_job(spark: SparkSession) -> int:
    """Run a trivial Spark job and return its job ID."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    spark.range(1, numPartitions=1).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return max(sc.statusTracker().getJobIdsForGroup(job_group))


@contextmanager
def jobs_of(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that, on exit, holds the task count of the largest stage of each job the block ran."""
    tracker = spark.sparkContext.statusTracker()
    max_task_counts = []
    first_job_id = _run_probe_job(spark) + 1
    yield max_task_counts
    for job_id in range(first_job_id, _run_probe_job(spark)):
        stages = filter(
            None, map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        )
        max_task_counts.append(max((stage.numTasks for stage in stages), default=0))
