"""Test deduplication of bronze deliveries into one row per event."""

from datetime import timedelta

from hypothesis import given
from hypothesis import strategies as st

from fleetpulse.operators.events import (
    build_silver_events,
    build_silver_events_since,
    build_silver_events_where,
)
from tests.compare import assert_same_rows
from tests.rows import NOW, bronze, delivery, june, values


def test_keeps_latest_valid_delivery(spark):
    bronze_df = bronze(
        spark,
        delivery("e", june(21), connected_clients=9),
        delivery("e", june(22), connected_clients=2),
        delivery("e", june(23), connected_clients=-1),
    )
    assert build_silver_events(
        bronze_df, NOW, ["connected_clients", "deliveries"]
    ).collect() == [(2, 2)]


def test_tie_break_keeps_greatest_row_regardless_of_selected_columns(spark):
    lesser_row = delivery(device_model=None, uptime_seconds=9, geo_region="z")
    greater_row = delivery(device_model="", uptime_seconds=1, geo_region="a")
    for rows in ((lesser_row, greater_row), (greater_row, lesser_row)):
        for column in ("uptime_seconds", "geo_region"):
            assert build_silver_events(
                bronze(spark, *rows), NOW, [column]
            ).collect() == [(greater_row[column],)]


def test_deduplicates_on_exact_key_and_keeps_all_null_ids(spark):
    rows = [
        delivery("e"),
        delivery("E"),
        delivery("e", tenant_id="south"),
        delivery(None),
        delivery(None),
    ]
    assert values(build_silver_events(bronze(spark, *rows), NOW), "event_id") == [
        None,
        None,
        "E",
        "e",
        "e",
    ]


_TIMES = st.sampled_from(
    [june(10), june(20) - timedelta.resolution, june(20), june(25)]
)


@given(
    st.lists(
        st.tuples(st.sampled_from([None, *"abcdefgh"]), _TIMES, _TIMES),
        min_size=20,
        max_size=40,
    )
)
def test_time_filter_applies_after_deduplication(spark, deliveries):
    bronze_df = bronze(
        spark,
        *(
            delivery(event_id, ingested, event_timestamp=ts)
            for event_id, ingested, ts in deliveries
        )
    )
    expected_df = build_silver_events(bronze_df, NOW).filter(
        "event_date >= '2025-06-20'"
    )
    assert_same_rows(build_silver_events_since(bronze_df, NOW, june(20)), expected_df)


def test_predicate_applies_after_deduplication(spark):
    flags = {
        "withdrawn": (True, False),
        "added": (None, True),
        "never": (False, False),
        None: (True, False),
    }
    earlier_rows = (
        delivery(event_id, june(21), reboot_flag=flag)
        for event_id, (flag, _) in flags.items()
    )
    later_rows = (
        delivery(event_id, june(22), reboot_flag=flag)
        for event_id, (_, flag) in flags.items()
    )
    reboots_df = build_silver_events_where(
        bronze(spark, *earlier_rows, *later_rows), NOW, "reboot_flag"
    )
    assert values(reboots_df, "event_id") == [None, "added"]
