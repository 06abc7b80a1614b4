"""Tests for detecting reboot storms, co-reboot groups and unflagged restarts."""

from fleetpulse.operators import incidents
from fleetpulse.operators.events import enrich
from tests.rows import NOW, bronze, delivery, june, values


def test_storm_alert_requires_four_distinct_reboots_on_same_date(spark):
    reboot_hours = {"stormy": (1, 2, 3, 4, 5), "repeating": (1, 1, 2, 3)}
    rows = [
        delivery(device_id=d, event_timestamp=june(20, hour))
        for d in reboot_hours
        for hour in reboot_hours[d]
    ]
    rows.append(delivery(device_id="repeating", event_timestamp=june(21)))
    alerts_df = incidents.storm_alerts(enrich(bronze(spark, *rows), NOW))
    assert values(alerts_df, "device_id", "reboot_count", "storm_at") == [
        ("stormy", 5, june(20, 4))
    ]


def test_co_reboots_are_grouped_transitively_by_tenant_minute_and_non_null_region(
    spark,
):
    def make_reboot(device: str, minute: int, second: int = 0, **overrides) -> dict:
        return delivery(
            device_id=device, event_timestamp=june(20, 9, minute, second), **overrides
        )

    reboots_df = bronze(
        spark,
        *(
            make_reboot("c", 1),
            make_reboot("b", 1, 59),
            make_reboot("b", 7),
            make_reboot("a", 7),
        ),
        make_reboot("next minute", 2),
        make_reboot("other tenant", 1, tenant_id="south"),
        *(
            make_reboot(device, 1, geo_region=None)
            for device in ("unplaced 1", "unplaced 2")
        ),
    )
    groups = values(
        incidents.find_co_reboot_groups(reboots_df),
        "device_id",
        "group_id",
        "group_size",
    )
    assert groups[:3] == [(device, "a", 3) for device in "abc"]
    assert groups[3:] == [
        (d, d, 1) for d in ("next minute", "other tenant", "unplaced 1", "unplaced 2")
    ]


def test_unflagged_restart_is_detected_when_uptime_is_shorter_than_gap_between_readings(
    spark,
):
    readings = [
        (1, 10, False),
        (2, 3610, False),
        (3, 60, True),
        (4, 600, None),
        (5, None, False),
    ]
    rows = (
        delivery(event_timestamp=june(20, h), uptime_seconds=uptime, reboot_flag=f)
        for h, uptime, f in readings
    )
    restarts_df = incidents.detect_unflagged_restarts(bronze(spark, *rows))
    assert values(restarts_df, "previous_reading_at", "restarted_at") == [
        (june(20, 3), june(20, 3, 50))
    ]
