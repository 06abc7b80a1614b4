"""Tests that upserts avoid write amplification when inserting new events."""

import pytest

from fleetpulse.sources.table import Table
from fleetpulse.streaming.runner import MicroBatch
from fleetpulse.streaming.silver import build_upsert_flow
from tests.cost import ROW_BYTES, make_large_deliveries, sum_task_metric
from tests.rows import NOW, bronze, june, outage, values

EXISTING_ROWS = make_large_deliveries(range(20), ingested=21, day=10)
# The first row updates an existing event; the rest are inserts into the same partition.
INCOMING_ROWS = make_large_deliveries(range(19, 220), ingested=24, day=10)
EXPECTED_MERGED_EVENTS = sorted(
    (f"e{n}", june(21 if n < 19 else 24)) for n in range(220)
)


@pytest.fixture
def silver(spark, lake, monkeypatch) -> Table:
    monkeypatch.setattr(
        "fleetpulse.plans.upsert._MAX_STAGED_INSERTS", 100, raising=False
    )
    build_upsert_flow().process(
        lake, MicroBatch(bronze(spark, *EXISTING_ROWS), 0, NOW, may_be_replay=False)
    )
    return lake.silver


def test_bulk_inserts_bypass_partition_rewrite(spark, lake, silver):
    bytes_before = sum_task_metric(spark, "bytesWritten")
    assert (
        build_upsert_flow().process(
            lake, MicroBatch(bronze(spark, *INCOMING_ROWS), 1, NOW, may_be_replay=False)
        )
        == 201
    )
    bytes_written = sum_task_metric(spark, "bytesWritten") - bytes_before
    assert bytes_written < 290 * ROW_BYTES
    assert (
        values(silver.read(), "event_id", "_source_ingest_ts") == EXPECTED_MERGED_EVENTS
    )


def test_replay_inserts_missing_events_after_interrupted_upsert(spark, lake, silver):
    with outage(silver, "rewrite", after=True):
        build_upsert_flow().process(
            lake, MicroBatch(bronze(spark, *INCOMING_ROWS), 1, NOW, may_be_replay=False)
        )
    build_upsert_flow().process(
        lake, MicroBatch(bronze(spark, *INCOMING_ROWS), 1, NOW, may_be_replay=True)
    )
    assert (
        values(silver.read(), "event_id", "_source_ingest_ts") == EXPECTED_MERGED_EVENTS
    )
