"""Tests that time-windowed reports include the earlier rows their results depend on."""

from fleetpulse.config import Config, Tenant
from fleetpulse.operators.events import build_silver_events
from fleetpulse.reports import Reports
from fleetpulse.schemas import DEVICE_DIM
from fleetpulse.sources.lake import Lake
from tests.rows import NOW, bronze, delivery, make_df, june, values


def reports(lake: Lake, *tenants: Tenant) -> Reports:
    return Reports(lake, Config(lake.root, landing="", tenants=tenants), NOW, days=7)


def test_freshness_sla_reports_latest_event_from_before_window(spark, lake):
    lake.load(
        silver=build_silver_events(
            bronze(spark, delivery(ingested=june(2), event_timestamp=june(1))), NOW
        )
    )
    report = reports(
        lake, Tenant("north", sla_minutes=60), Tenant("south", sla_minutes=60)
    ).freshness_sla()
    assert values(
        report, "tenant_id", "latest_event", "staleness_sec", "within_sla"
    ) == [
        ("north", june(1), 29 * 86_400, False),
        ("south", None, None, False),
    ]


def test_late_arrivals_detects_redelivery_when_first_delivery_precedes_window(
    spark, lake
):
    deliveries = [
        delivery("old", june(20, 10)),
        delivery("old", june(28)),
        delivery("new", june(28)),
    ]
    late_before_window = delivery("forgotten", june(12), event_timestamp=june(10))
    lake.load(bronze=bronze(spark, *deliveries, late_before_window))
    report = reports(lake).late_arrivals()
    assert values(
        report, "event_date", "delivered_rows", "late_rows", "late_first_deliveries"
    ) == [("2025-06-20", 3, 2, 1)]


def test_firmware_impact_baseline_includes_events_before_window(spark, lake):
    device = {"tenant_id": "north", "device_id": "gw-1"}
    changed_at = june(23, 1)
    versions = [
        device
        | {
            "firmware_version": "1.0",
            "valid_from": june(1),
            "valid_to": changed_at,
            "is_current": False,
        },
        device
        | {"firmware_version": "2.0", "valid_from": changed_at, "is_current": True},
    ]
    # The first event is one hour outside the 72-hour lookback; the second is exactly on its boundary.
    events = [
        delivery(str(ts), event_timestamp=ts)
        for ts in (june(20), june(20, 1), june(22), changed_at)
    ]
    lake.load(
        silver=build_silver_events(bronze(spark, *events), NOW),
        device_dim=make_df(spark, DEVICE_DIM, versions),
    )
    assert values(
        reports(lake).firmware_impact(), "to_firmware", "events_before", "events_after"
    ) == [("2.0", 2, 1)]
