"""Five-minute KPIs for live dashboards, using Spark's state store and a watermark.

Each window is emitted once, when the watermark passes its end, and is never updated. A trigger's
cost therefore depends only on its new rows, but readings later than `WATERMARK_DELAY` are dropped;
`late_windows` records how many windows were affected. `gold.DEVICE_WINDOWS` maintains the complete
table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULTS, Settings
from fleetpulse.functions.clock import epoch_micros, to_utc_ntz
from fleetpulse.functions.measures import with_measures
from fleetpulse.functions.rules import EXPECTATIONS
from fleetpulse.operators.landing import parse_lines
from fleetpulse.operators.quality import filter_clean_rows
from fleetpulse.operators.rollups import DEVICE_WINDOW_ROLLUP, WINDOW_MINUTES
from fleetpulse.sources.lake import Lake
from fleetpulse.sources.landing import LandingZone
from fleetpulse.streaming.runner import MicroBatch, start

WATERMARK_DELAY = "90 minutes"
# Spark retains progress for only the last 100 triggers, so poll before those metrics are evicted.
POLL_SECONDS = 10


def read_landing_stream(
    landing: LandingZone, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream events from new landing files, using the trigger time as the ingest timestamp."""
    events_df = parse_lines(landing.stream(settings.max_files_per_micro_batch))
    return events_df.withColumn("_ingest_timestamp", to_utc_ntz(F.current_timestamp()))


def aggregate_closed_windows(
    bronze: DataFrame, watermark_delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Aggregate the stream into device windows that are emitted once the watermark closes them.

    Rows are validated against their ingest time, so a fast device clock cannot advance the watermark.
    """
    events_df = filter_clean_rows(bronze, "_ingest_timestamp", EXPECTATIONS)
    # Watermarks require a timezone-aware timestamp.
    timestamped_df = events_df.withColumn(
        "event_time", F.timestamp_micros(epoch_micros("event_timestamp"))
    )
    rollup_input_df = DEVICE_WINDOW_ROLLUP.addends(
        with_measures(timestamped_df, ["event_date", "error_count"]), "event_time"
    )
    window = F.window("event_time", f"{WINDOW_MINUTES} minutes")
    grouped = rollup_input_df.withWatermark("event_time", watermark_delay).groupBy(
        *DEVICE_WINDOW_ROLLUP.keys, window
    )
    return DEVICE_WINDOW_ROLLUP.finish(grouped).selectExpr(
        *DEVICE_WINDOW_ROLLUP.published
    )


def _append_windows(lake: Lake, batch: MicroBatch) -> int:
    return batch.append(lake.live_device_windows, batch.rows).rows


def run_live_windows(
    lake: Lake,
    bronze: DataFrame,
    watermark_delay: str = WATERMARK_DELAY,
    every: str | None = None,
) -> None:
    """Write closed windows at trigger interval `every` until stopped, or until caught up if it is unset."""
    windows_df = aggregate_closed_windows(bronze, watermark_delay)
    query = start(
        lake,
        windows_df,
        lake.checkpoint("live_device_windows"),
        _append_windows,
        every=every,
    )
    last_logged_batch_id, is_terminated = -1, False
    while not is_terminated:
        is_terminated = query.awaitTermination(POLL_SECONDS)
        for progress in query.recentProgress:
            dropped_count = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            if dropped_count and progress.batchId > last_logged_batch_id:
                last_logged_batch_id = progress.batchId
                lake.late_windows.append_values(
                    {
                        "_batch_id": last_logged_batch_id,
                        "triggered_at": progress.timestamp,
                        "late_windows": dropped_count,
                    }
                )
