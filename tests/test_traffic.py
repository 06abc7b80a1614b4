"""Tests for shuffle volume: table jobs shuffle new rows once, and existing rows only for comparison."""

from datetime import date

from fleetpulse.config import Settings
from fleetpulse.operators.events import arranged_events, enrich, deduplicate_deliveries
from fleetpulse.operators.lineage import DateRange
from fleetpulse.plans.backfill import run_backfill
from fleetpulse.plans.history import read_change_log, read_silver_as_of, silver_write
from fleetpulse.plans.maintenance import compact
from fleetpulse.plans.recovery import rebuild, restore
from fleetpulse.plans.removal import run_erasure
from fleetpulse.plans.silver import load_rows, run_silver
from fleetpulse.queries.jobs import silver_change_feed
from fleetpulse.schemas import ERASURE_REQUESTS
from fleetpulse.session import default_option
from fleetpulse.sources.table import Table
from fleetpulse.streaming.runner import MicroBatch
from fleetpulse.streaming.silver import build_upsert_flow
from tests.compare import assert_same_rows
from tests.cost import make_large_deliveries, shuffling_under
from tests.rows import NOW, bronze, data_files, delivery, make_df, june, values

CHANGE_FEED_SETTINGS = Settings(change_feed=True)
FIRST_BATCH = make_large_deliveries(range(200), ingested=21, day=10)
# The first row updates an event from FIRST_BATCH, moving it to a different event date.
SECOND_BATCH = make_large_deliveries(range(199, 399), ingested=24, day=11)


def count_changes_by_type(changes) -> dict[str, int]:
    return dict(changes.groupBy("change_type").count().collect())


def test_restore_shuffles_only_updated_events(spark, lake):
    with shuffling_under(spark, 300):
        run_silver(lake, NOW, CHANGE_FEED_SETTINGS, bronze(spark, *FIRST_BATCH))
    snapshot = lake.silver.read().collect()
    run_silver(lake, NOW, CHANGE_FEED_SETTINGS, bronze(spark, *SECOND_BATCH))
    with shuffling_under(spark, 50):
        restore(lake, 1, NOW)
    assert_same_rows(lake.silver.read(), snapshot)
    assert count_changes_by_type(read_change_log(lake, after=2)) == {
        "delete": 199,
        "update_preimage": 1,
        "update_postimage": 1,
    }


def test_restore_distinguishes_writes_with_same_ingest_timestamp(spark, lake):
    run_silver(
        lake,
        NOW,
        CHANGE_FEED_SETTINGS,
        bronze(spark, delivery(None), delivery("same"), delivery("raised")),
    )
    snapshot = lake.silver.read().collect()
    late_df = bronze(
        spark, delivery(None), delivery("new"), delivery("raised", connected_clients=9)
    )
    with silver_write(lake, "stream_upsert", NOW, logged=True) as write:
        load_rows(write, late_df, CHANGE_FEED_SETTINGS, repeat=False)
    restore(lake, 1, NOW)
    assert_same_rows(lake.silver.read(), snapshot)
    assert count_changes_by_type(read_change_log(lake, after=2)) == {
        "delete": 2,
        "update_preimage": 1,
        "update_postimage": 1,
    }


def test_events_are_unchanged_when_partition_is_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("fleetpulse.operators.layout.ROWS_PER_TASK", 20)
    monkeypatch.setattr("fleetpulse.operators.events.MAX_GATHERED_DELIVERIES", 5)
    rows = [
        delivery(f"e{n}", connected_clients=clients)
        for n in range(40)
        for clients in (None, 2, 1)
    ]
    rows += [
        delivery("moved", june(21 + n), event_timestamp=june(12 - n)) for n in range(3)
    ]
    rows += [delivery("undated"), delivery("undated", june(26), event_timestamp=None)]
    rows += [delivery("hot"), delivery(None), delivery("e1", tenant_id=None)] * 6
    clean_df = bronze(spark, *rows)
    with arranged_events(clean_df, NOW) as events:
        assert_same_rows(events, enrich(deduplicate_deliveries(clean_df), NOW))
        rows_per_task = (
            events.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        assert max(values(rows_per_task, "count")) <= 20


def test_rows_spread_across_tasks_are_written_as_one_file_per_partition(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), {"id": "bigint", "day": "string"}, ("day",))
    table.append(
        spark.range(0, 100, 1, 10).selectExpr("id", "string(id % 2) AS day"),
        table.unshuffled,
    )
    assert len(data_files(table)) == 2


def test_backfill_with_change_feed_shuffles_once_to_write_and_once_to_compare(
    spark, lake
):
    bronze_df = bronze(spark, *FIRST_BATCH)
    backfill_date = date(2025, 6, 10)
    with shuffling_under(spark, 500):
        run_backfill(
            lake,
            DateRange(backfill_date, backfill_date),
            NOW,
            CHANGE_FEED_SETTINGS,
            layers=["silver"],
            bronze=bronze_df,
        )
    run_silver(lake, NOW, CHANGE_FEED_SETTINGS, bronze_df)
    assert count_changes_by_type(read_change_log(lake)) == {"insert": 200}


def test_small_partitions_are_compacted_in_parallel_without_shuffle(spark, lake):
    for offset in range(2):
        lake.bronze.append(
            bronze(spark, *FIRST_BATCH[offset::2], *SECOND_BATCH[offset::2])
        )
    with shuffling_under(spark, 50):
        compact(lake.bronze, keep_copy=True)
    assert len(data_files(lake.bronze)) == 2
    assert len(data_files(lake.bronze.staged)) == min(
        2, spark.sparkContext.defaultParallelism
    )
    assert_same_rows(lake.bronze.read(), bronze(spark, *FIRST_BATCH, *SECOND_BATCH))


def test_erasure_does_not_shuffle_retained_rows(spark, lake):
    lake.bronze.append(bronze(spark, *FIRST_BATCH))
    with shuffling_under(spark, 50):
        run_erasure(
            lake,
            make_df(
                spark, ERASURE_REQUESTS, [{"tenant_id": "north", "device_id": "gw-1"}]
            ),
        )
    assert_same_rows(
        lake.bronze.read(), bronze(spark, *FIRST_BATCH).filter("device_id != 'gw-1'")
    )


def test_streaming_upsert_shuffles_each_micro_batch_once(spark, lake):
    for batch_id, rows in enumerate((FIRST_BATCH, SECOND_BATCH)):
        with shuffling_under(spark, 300):
            build_upsert_flow().process(
                lake,
                MicroBatch(bronze(spark, *rows), batch_id, NOW, may_be_replay=False),
            )
    assert lake.silver.read().count() == 399


def test_publishing_inserts_to_change_feed_adds_no_shuffle(spark, tmp_path):
    bronze(spark, *FIRST_BATCH, *SECOND_BATCH).write.parquet(
        f"{tmp_path}/raw_telemetry.parquet"
    )
    with shuffling_under(spark, 500):
        changes = silver_change_feed(spark, str(tmp_path))
    assert count_changes_by_type(changes) == {
        "insert": 199,
        "update_preimage": 1,
        "update_postimage": 1,
    }


def test_update_does_not_shuffle_other_rows_in_partition(spark, lake):
    run_silver(lake, NOW, bronze=bronze(spark, *FIRST_BATCH))
    with shuffling_under(spark, 50):
        run = run_silver(lake, NOW, bronze=bronze(spark, SECOND_BATCH[0]))
    assert (run.rows_inserted, run.rows_updated, lake.silver.read().count()) == (
        0,
        1,
        200,
    )


def test_rebuild_shuffles_bronze_once(spark, lake):
    with shuffling_under(spark, 500):
        assert (
            rebuild(lake, NOW, Settings(), bronze(spark, *FIRST_BATCH, *SECOND_BATCH))
            == 399
        )


def test_initial_load_deduplicates_and_partitions_in_one_shuffle(spark, lake):
    with shuffling_under(spark, 500):
        assert (
            run_silver(
                lake, NOW, bronze=bronze(spark, *FIRST_BATCH, *SECOND_BATCH)
            ).rows_inserted
            == 399
        )
    assert len(data_files(lake.silver)) == 2


def test_read_silver_as_of_shuffles_only_replaced_rows(spark, lake):
    run_silver(lake, june(22), CHANGE_FEED_SETTINGS, bronze(spark, *FIRST_BATCH))
    snapshot = lake.silver.read().collect()
    run_silver(lake, june(25), CHANGE_FEED_SETTINGS, bronze(spark, *SECOND_BATCH))
    with shuffling_under(spark, 50):
        assert_same_rows(read_silver_as_of(lake, june(22)), snapshot)


def test_rows_are_shuffled_once_when_updates_exceed_broadcast_threshold(spark, lake):
    updates = make_large_deliveries(range(2), ingested=26, day=10)
    with default_option(
        spark, "spark.sql.autoBroadcastJoinThreshold", "1"
    ), shuffling_under(spark, 500):
        run_silver(lake, NOW, bronze=bronze(spark, *FIRST_BATCH, *SECOND_BATCH))
        run = run_silver(lake, NOW, bronze=bronze(spark, *updates))
    assert (run.rows_inserted, run.rows_updated, lake.silver.read().count()) == (
        0,
        2,
        399,
    )
