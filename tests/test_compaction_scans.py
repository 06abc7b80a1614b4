"""Test that compaction reads each row twice (staging and final write) and leaves one file per partition."""

import pyarrow.parquet as pq

from fleetpulse.plans.maintenance import compact
from fleetpulse.session import default_option
from fleetpulse.sources.table import Table
from tests.compare import assert_same_rows
from tests.cost import reading_under
from tests.rows import bronze, data_files, delivery


def test_compaction_reads_each_row_twice_and_preserves_nulls_and_duplicates(
    spark, lake
):
    rows = [delivery(f"e{n}") for n in range(500)]
    rows += [
        delivery(None, tenant_id=None, device_id=None),
        delivery("", tenant_id="", event_timestamp=None),
    ]
    for _ in range(2):
        lake.bronze.append(bronze(spark, *rows))
    with reading_under(spark, 2.5 * len(rows * 2)):
        compact(lake.bronze, keep_copy=True)
    assert len(data_files(lake.bronze)) == 3
    assert_same_rows(lake.bronze.read(), bronze(spark, *rows * 2))


def test_partition_staged_in_multiple_row_groups_compacts_to_one_file(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path / "odd name, 50%"),
        {"day": "string", "payload": "string"},
        ("day",),
    )
    input_df = spark.range(0, 5000, 1, 2).selectExpr(
        "'d' day", "sha(string(id)) payload"
    )
    table.append(input_df, layout=lambda df: df)
    with (
        default_option(spark, "parquet.block.size", "16384"),
        default_option(spark, "spark.sql.files.maxPartitionBytes", "16k"),
    ):
        compact(table, keep_copy=True)
    (staged_file,) = data_files(table.staged)
    assert pq.ParquetFile(staged_file).num_row_groups > 1
    assert len(data_files(table)) == 1
    assert_same_rows(table.read(), input_df)
