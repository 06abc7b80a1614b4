"""Tests for selective shuffling on write to avoid small files."""

from fleetpulse.sources.table import Table
from tests.cost import sum_task_metric
from tests.rows import data_files


def test_small_partitions_are_consolidated_without_shuffling_large_partition(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), {"id": "bigint", "day": "string"}, ("day",))
    ids_df = spark.range(0, 400_000, 1, 8).filter("id < 150000 OR id % 1000 = 0")
    skewed_df = ids_df.selectExpr(
        "id", "if(id < 150000, 'large', string(nullif(id % 3, 0))) AS day"
    )
    baseline = sum_task_metric(spark, "shuffleRecordsWritten")
    write_result = table.append(skewed_df, table.unshuffled)
    records_shuffled = sum_task_metric(spark, "shuffleRecordsWritten") - baseline
    assert records_shuffled < 1000
    assert write_result == (150_250, {("large",), ("1",), ("2",), (None,)})
    assert len(data_files(table) - data_files(table, "day=large")) == 3
    assert skewed_df.exceptAll(table.read()).isEmpty()
