"""Tests for upsert scan counts and change log completeness with the change feed enabled."""

from fleetpulse.operators.events import enrich
from fleetpulse.plans.history import read_change_log, silver_write
from fleetpulse.plans.upsert import UpsertResult, upsert
from fleetpulse.schemas import SILVER
from tests.compare import assert_same_rows
from tests.cost import reading_under
from tests.rows import NOW, bronze, delivery, june, values

EXISTING_ROWS = [
    delivery(None, june(21)),
    *(delivery(f"e{n}", june(21)) for n in range(999)),
]


def upsert_with_change_feed(lake, *rows: dict, repeat: bool = False) -> UpsertResult:
    with silver_write(lake, "upsert", NOW, logged=True) as write:
        return upsert(
            write, enrich(bronze(lake.spark, *rows), NOW).coalesce(1), repeat=repeat
        )


def test_logging_an_update_requires_no_extra_silver_scan(spark, lake):
    lake.silver.append(enrich(bronze(spark, *EXISTING_ROWS), june(22)))
    preimage_rows = lake.silver.read().filter("event_id = 'e1'").collect()
    # Allow two scans to find the row to update and three to rewrite its partition.
    with reading_under(spark, 5.5 * len(EXISTING_ROWS)):
        upsert_with_change_feed(lake, delivery("e1", connected_clients=9))
    assert values(read_change_log(lake), "change_type") == [
        "update_postimage",
        "update_preimage",
    ]
    assert_same_rows(
        read_change_log(lake).filter("change_type = 'update_preimage'").select(*SILVER),
        preimage_rows,
    )


def test_replayed_upsert_compares_each_row_once(spark, lake):
    lake.silver.append(enrich(bronze(spark, *EXISTING_ROWS), june(22)))
    # Allow five scans of the source and up to four of silver.
    with reading_under(spark, 9.5 * len(EXISTING_ROWS)):
        result = upsert_with_change_feed(lake, *EXISTING_ROWS, repeat=True)
    assert (result.inserted, result.updated) == (0, 0) and read_change_log(
        lake
    ).isEmpty()


def test_change_log_records_all_replaced_duplicates_and_only_new_null_key_rows(
    spark, lake
):
    blank_fields = {
        "geo_region": None,
        "device_model": "",
        "throughput_mbps_down": None,
    }
    duplicates = [
        delivery("copied", june(21), event_timestamp=june(day), **blank_fields)
        for day in (10, 10, 11)
    ]
    unchanged = [
        delivery(None, **blank_fields),
        delivery("", **blank_fields),
        delivery("newer", june(27)),
    ]
    lake.silver.append(enrich(bronze(spark, *duplicates, *unchanged), NOW))

    added = [
        delivery(None, **blank_fields),
        delivery("copied"),
        delivery("copied", tenant_id=None),
    ]
    result = upsert_with_change_feed(
        lake, *unchanged[:2], delivery("newer"), *added, repeat=True
    )
    assert (result.inserted, result.updated) == (2, 1)
    for change_type, rows in (("delete", duplicates), ("insert", added)):
        changes_df = (
            read_change_log(lake)
            .filter(f"change_type = '{change_type}'")
            .select(*SILVER)
        )
        assert_same_rows(changes_df, enrich(bronze(spark, *rows), NOW))
    assert_same_rows(lake.silver.read(), enrich(bronze(spark, *unchanged, *added), NOW))
