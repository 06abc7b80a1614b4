"""Single entry point for the end-to-end batch pipeline."""

from datetime import datetime

from fleetpulse.config import DEFAULTS, Settings
from fleetpulse.plans.bronze import run_bronze
from fleetpulse.plans.gold import run_gold
from fleetpulse.plans.silver import run_silver
from fleetpulse.sources.lake import Lake
from fleetpulse.sources.landing import LandingZone


def run_all(
    lake: Lake,
    landing: LandingZone,
    now: datetime,
    settings: Settings = DEFAULTS,
    ingest_time: datetime | None = None,
) -> None:
    """Run the bronze, silver and gold jobs in order. A failed stage raises, so later stages do not run.

    Each stage determines its pending work from persisted state, so rerunning recovers from a
    failure. New rows use `ingest_time` as their ingest timestamp, which defaults to `now`.
    """
    run_bronze(lake, landing, ingest_time or now, settings)
    run_silver(lake, now, settings)
    run_gold(lake, now, settings)
