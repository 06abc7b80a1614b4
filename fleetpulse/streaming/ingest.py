"""Streaming ingestion from the landing zone into bronze, through shared or per-tenant lanes."""

from collections.abc import Collection
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULTS, Settings
from fleetpulse.functions.clock import utc_now
from fleetpulse.plans.bronze import load_files, filter_pending_lines
from fleetpulse.session import cached, limit_listing_parallelism, pack_small_files
from fleetpulse.sources.lake import Lake
from fleetpulse.sources.landing import LandingZone
from fleetpulse.streaming.runner import MicroBatch, process_available_batches


def _get_lane_type(tenant: str | None) -> str:
    return "shared" if tenant is None else "dedicated"


def run_stream_ingest(
    lake: Lake,
    landing: LandingZone,
    now: datetime,
    settings: Settings = DEFAULTS,
    *,
    tenant: str | None = None,
    dedicated: Collection[str] = (),
) -> int:
    """Ingest new landing files into bronze with schema evolution, then stop and return the row count.

    With `tenant`, runs the dedicated lane for that tenant's directory. Otherwise runs the shared lane,
    which does not list the directories of `dedicated` tenants. Lanes have separate checkpoints and
    skip each other's files, so a tenant can be moved between lanes from one run to the next.
    """
    tenant_dirs = None
    if tenant is not None or dedicated:
        tenant_dirs = [
            name
            for name, tenant_id in landing.tenant_folders().items()
            if (tenant_id not in dedicated if tenant is None else tenant_id == tenant)
        ]

    def write_batch(lake: Lake, batch: MicroBatch) -> int:
        # Cache the batch, or collecting file names, detecting new fields and parsing would each read every file.
        with cached(batch.rows) as batch_df:
            lines_df, files = filter_pending_lines(lake, batch_df)
            return load_files(
                lake, lines_df, files, now, lane=_get_lane_type(tenant), evolve=True
            )

    with (
        lake.ledger.attempt("bronze", tenant_id=tenant) as attempt,
        limit_listing_parallelism(lake.spark),
        pack_small_files(lake.spark),
    ):
        if tenant_dirs is None or tenant_dirs:
            stream_df = landing.stream(settings.max_files_per_micro_batch, tenant_dirs)
            attempt.row_count = process_available_batches(
                lake, stream_df, get_current_checkpoint(lake, tenant), write_batch, now
            )
    return attempt.row_count


def get_current_checkpoint(lake: Lake, tenant: str | None = None) -> str:
    """Return a lane's active checkpoint path, which is its highest-numbered checkpoint directory."""
    lane_name = "shared" if tenant is None else f"tenant-{quote(tenant, safe='')}"
    checkpoint_root = lake.checkpoint(f"ingest/{lane_name}")
    return f"{checkpoint_root}/{max(lake.fs.names_in(checkpoint_root), key=int, default=1)}"


def reset_checkpoint(lake: Lake, tenant: str | None = None) -> None:
    """Replace a lane's lost or corrupt checkpoint with a new one, keeping the old one as a backup.

    The next run rescans the whole landing directory. To avoid duplicates, files present in bronze but
    missing from `ingested_files` are logged as incomplete, so their rows are compared on reload.
    """
    untracked_files_df = (
        lake.bronze.read()
        .groupBy("_source_file")
        .agg(
            *(F.min(name).alias(name) for name in ("_ingest_timestamp", "_ingest_date"))
        )
        .join(
            lake.ingested_files.read().select("_source_file"),
            "_source_file",
            "left_anti",
        )
    )
    lake.ingested_files.append(
        untracked_files_df.withColumns(
            {"lane": F.lit(_get_lane_type(tenant)), "is_complete": F.lit(False)}
        )
    )
    checkpoint_root, _, version = get_current_checkpoint(lake, tenant).rpartition("/")
    lake.fs.create_text(
        f"{checkpoint_root}/{int(version) + 1}/reset_at", utc_now().isoformat()
    )


def summarize_ingestion(lake: Lake, group_column: str) -> DataFrame:
    """Count bronze rows and source files by tenant and `group_column` (`lane` or `_ingest_date`)."""
    file_lanes_df = (
        lake.ingested_files.read().filter("is_complete").select("_source_file", "lane")
    )
    return (
        lake.bronze.read()
        .groupBy("_source_file", "_ingest_date", "tenant_id")
        .count()
        .join(file_lanes_df, "_source_file", "left")
        .groupBy(group_column, "tenant_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count_distinct("_source_file").alias("file_count"),
        )
    )
