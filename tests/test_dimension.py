"""Test the SCD Type 2 device dimension: history, merges, point-in-time lookups and repairs."""

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetpulse.operators import dimension
from fleetpulse.operators.lineage import DateRange
from fleetpulse.plans.dimension import (
    merge_devices,
    repair_dimension,
    run_nightly_merges,
)
from fleetpulse.schemas import DEVICE_DIM
from tests.compare import assert_same_rows
from tests.rows import (
    HOUR,
    NOW,
    bronze,
    data_files,
    delivery,
    make_df,
    june,
    outage,
    values,
)

PERIOD_COLUMNS = ("valid_from", "valid_to", "firmware_version", "is_current")


def reading(day: int, firmware: str | None, **changes) -> dict:
    return delivery(
        f"e{day}",
        june(day, 12),
        event_timestamp=june(day),
        firmware_version=firmware,
        **changes,
    )


def version(
    firmware: str, start_day: int, end_day: int | None = None, device: str = "gw-1"
) -> dict:
    period = {
        "valid_from": june(start_day),
        "valid_to": end_day and june(end_day),
        "is_current": end_day is None,
    }
    return {
        "tenant_id": "north",
        "device_id": device,
        "firmware_version": firmware,
        **period,
    }


def test_history_adds_version_for_each_change_including_reverts(spark):
    firmware_by_day = {1: "a", 2: "a", 3: "b", 4: None, 5: "", 6: "a"}
    history_df = dimension.build_version_history(
        bronze(spark, *map(reading, firmware_by_day, firmware_by_day.values()))
    )
    assert values(history_df, *PERIOD_COLUMNS) == [
        (june(1), june(3), "a", False),
        (june(3), june(4), "b", False),
        (june(4), june(6), None, False),
        (june(6), None, "a", True),
    ]


@given(st.dictionaries(st.integers(0, 40), st.sampled_from("ab"), min_size=8))
def test_rebuilt_history_passes_audit_and_matches_event_firmware(
    spark, firmware_by_hour
):
    rows = (
        delivery(event_timestamp=june(1) + n * HOUR, firmware_version=f)
        for n, f in firmware_by_hour.items()
    )
    events_df = bronze(spark, *rows)
    history_df = make_df(
        spark,
        DEVICE_DIM,
        (row.asDict() for row in dimension.build_version_history(events_df).collect()),
    )
    assert dimension.audit(history_df).isEmpty()
    enriched_df = dimension.with_attributes_at_event_time(events_df, history_df)
    assert values(enriched_df, "firmware_version = dim_firmware_version") == [
        True
    ] * len(firmware_by_hour)


def test_lookup_falls_back_to_outer_version_after_nested_version_ends(spark):
    versions_df = make_df(
        spark, DEVICE_DIM, [version("outer", 2, 9), *[version("inner", 4, 6)] * 2]
    )
    events_df = bronze(spark, *(reading(day, "own") for day in (1, 2, 4, 6, 9)))
    enriched_df = dimension.with_attributes_at_event_time(events_df, versions_df)
    actual = values(enriched_df, "day(event_timestamp)", "dim_firmware_version")
    assert actual == [(1, None), (2, "outer"), (4, "inner"), (6, "outer"), (9, None)]


def test_merge_upserts_versions_and_ignores_unchanged_and_late_snapshots(spark, lake):
    assert (
        merge_devices(
            lake, bronze(spark, reading(2, "a"), reading(2, "a", tenant_id="south"))
        )
        == 2
    )
    other_tenant_files = data_files(lake.device_dim, "tenant_id=south")
    assert (
        merge_devices(lake, bronze(spark, reading(4, "skipped"), reading(5, "b"))) == 1
    )
    assert data_files(lake.device_dim, "tenant_id=south") == other_tenant_files

    files_before = data_files(lake.device_dim)
    for noop_row in (reading(5, "b"), reading(6, "b"), reading(3, "late")):
        assert merge_devices(lake, bronze(spark, noop_row)) == 0
    assert data_files(lake.device_dim) == files_before
    assert values(lake.device_dim.read({("north",)}), *PERIOD_COLUMNS) == [
        (june(2), june(5), "a", False),
        (june(5), None, "b", True),
    ]


def test_nightly_merges_resume_after_failure_without_duplicate_versions(spark, lake):
    lake.bronze.append(bronze(spark, reading(1, "a"), reading(2, "b"), reading(4, "a")))
    run_nightly_merges(lake, DateRange(date(2025, 6, 1), date(2025, 6, 1)), NOW)
    date_range = DateRange(date(2025, 6, 1), date(2025, 6, 4))
    with outage(lake.device_dim, "replace"):
        run_nightly_merges(lake, date_range, NOW)
    run_nightly_merges(lake, date_range, NOW)
    assert values(lake.device_dim.read(), "day(valid_from)", "day(valid_to)") == [
        (1, 2),
        (2, 4),
        (4, None),
    ]
    assert values(lake.ledger.read(), "status") == ["FAILED", *["SUCCESS"] * 4]


def test_nightly_merge_rejects_incomplete_day(lake):
    with pytest.raises(ValueError, match="not over"):
        run_nightly_merges(lake, DateRange(NOW.date(), NOW.date()), NOW + HOUR)


def test_repair_fixes_invalid_histories_and_preserves_valid_ones(spark, lake):
    invalid_versions = [version("a", 1), version("b", 3, 5), version("inverted", 8, 7)]
    invalid_versions += [version("c", 9, 12, "closed")] * 2
    valid_df = make_df(
        spark,
        DEVICE_DIM,
        [version("x", 1, 2, "sound"), version("y", 4, device="sound")],
    )
    lake.device_dim.append(make_df(spark, DEVICE_DIM, invalid_versions).union(valid_df))

    events_df = bronze(
        spark,
        *(
            reading(day, None, device_id=d)
            for day in range(1, 15)
            for d in ("gw-1", "closed")
        ),
    )

    def look_up_firmware() -> list:
        enriched_df = dimension.with_attributes_at_event_time(
            events_df, lake.device_dim.read()
        )
        return values(enriched_df, "device_id", "event_id", "dim_firmware_version")

    firmware_before = look_up_firmware()
    assert repair_dimension(lake) == 2
    assert look_up_firmware() == firmware_before
    repaired_df = lake.device_dim.read()
    assert_same_rows(repaired_df.filter("device_id = 'sound'"), valid_df)
    assert values(repaired_df.filter("device_id != 'sound'"), *PERIOD_COLUMNS) == [
        (june(1), june(3), "a", False),
        (june(3), june(5), "b", False),
        (june(5), None, "a", True),
        (june(9), june(12), "c", False),
    ]
    assert repair_dimension(lake) == 0
