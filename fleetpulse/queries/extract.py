"""Read an extract: a folder with one `<table>.parquet` for each source table of a deployment."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse import schemas
from fleetpulse.functions.clock import timestamp_literal
from fleetpulse.operators import kpis
from fleetpulse.operators.events import (
    arranged_events,
    filter_ingested_since,
    build_silver_events,
    build_silver_events_since,
    build_silver_events_where,
)
from fleetpulse.operators.governance import filter_by_tenant
from fleetpulse.operators.joins import skew_safe_join
from fleetpulse.operators.quality import filter_clean_rows
from fleetpulse.session import get_compression_options
from fleetpulse.sources.files import FileSystem
from fleetpulse.sources.lake import Lake
from fleetpulse.sources.landing import LandingZone
from fleetpulse.sources.scratch import make_scratch_path
from fleetpulse.streaming.runner import StreamSource

# Snapshot time of the extract. Used as the current time so that results are reproducible.
AS_OF = datetime(2025, 6, 30)
DAY_AGO, WEEK_AGO, MONTH_AGO = (AS_OF - timedelta(days) for days in (1, 7, 30))

TABLES = {
    "raw_telemetry": schemas.BRONZE,
    "landing_lines": schemas.LANDING_LINES,
    "device_dim": schemas.DEVICE_DIM,
    "batch_control": schemas.LEDGER,
    "batch_outcomes": schemas.OUTCOMES,
    "table_files": schemas.FILE_LISTING,
    "erasure_requests": schemas.ERASURE_REQUESTS,
    "tenants": schemas.TENANTS,
    "tenant_grants": schemas.TENANT_GRANTS,
}


class Extract:
    """Reader for an extract's source tables and the layers derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        """Read a source table with its declared schema."""
        return self.spark.read.schema(schemas.to_ddl(TABLES[name])).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def by_ingest_date(self) -> bool:
        """Whether bronze is partitioned by ingest date, which allows partition pruning on time filters."""
        path = f"{self.folder}/raw_telemetry.parquet"
        return any(
            name.startswith("_ingest_date=")
            for name in FileSystem(self.spark, path).names_in(path)
        )

    def bronze(self, since: datetime | None = None) -> DataFrame:
        """Return bronze rows, optionally only those ingested at or after `since`."""
        df = self.table("raw_telemetry").select(*schemas.BRONZE)
        return filter_ingested_since(df, since, self.by_ingest_date) if since else df

    def ingested(
        self, after: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Return bronze rows ingested between `after` (exclusive) and `until` (inclusive)."""
        df = self.bronze(after and after + timedelta.resolution)
        return (
            df.filter(F.col("_ingest_timestamp") <= timestamp_literal(until))
            if until
            else df
        )

    def silver(
        self,
        columns: Sequence[str] = tuple(schemas.SILVER),
        since: datetime | None = None,
        tenant: str | None = None,
    ) -> DataFrame:
        """Build silver events, optionally filtered by tenant and to event times at or after `since`."""
        bronze = filter_by_tenant(self.bronze(), tenant)
        if since:
            return build_silver_events_since(
                bronze, AS_OF, since, columns, by_ingest_date=self.by_ingest_date
            )
        return build_silver_events(bronze, AS_OF, columns)

    def silver_to_store(
        self, after: datetime | None = None, until: datetime | None = None
    ) -> AbstractContextManager[DataFrame]:
        """Build silver events for an ingest time range (see `ingested`), laid out for writing."""
        return arranged_events(
            filter_clean_rows(self.ingested(after, until), AS_OF), AS_OF
        )

    def reboots(self) -> DataFrame:
        """Return the reboot event feed."""
        events = build_silver_events_where(
            self.bronze(), AS_OF, "reboot_flag", kpis.REBOOT_COLUMNS
        )
        return kpis.reboot_events(events)

    def device_days(self, since: datetime | None = None) -> DataFrame:
        """Compute daily health metrics per device."""
        return kpis.device_health_daily(self.silver(kpis.HEALTH_COLUMNS, since))

    def lines(self) -> DataFrame:
        """Return the raw lines captured from the landing files."""
        return self.table("landing_lines")

    def lines_around(self, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
        """Split lines into those from files that fully arrived before `cutoff` and the rest."""
        lines = self.lines()
        later_files = (
            lines.filter(F.col("arrived_at") >= timestamp_literal(cutoff))
            .select("file_path")
            .distinct()
        )
        return tuple(
            skew_safe_join(lines, later_files, ["file_path"], how)
            for how in ("anti", "semi")
        )

    def new_lake(self) -> Lake:
        """Create an empty lake in the shared scratch directory."""
        return Lake(self.spark, make_scratch_path(self.spark, "lake"))

    def new_landing(self, lines: DataFrame) -> LandingZone:
        """Create a landing zone in the shared scratch directory and write `lines` to it as files."""
        landing = LandingZone(self.spark, make_scratch_path(self.spark, "landing"))
        landing.deliver(lines)
        return landing

    def replay(self, *cutoffs: datetime) -> Iterator[StreamSource]:
        """Replay bronze in batches split at the given ingest times, yielding a stream source after each."""
        input_path = make_scratch_path(self.spark, "inbox")
        for after, until in zip((None, *cutoffs), (*cutoffs, None)):
            self.ingested(after, until).write.options(
                **get_compression_options(self.spark)
            ).parquet(input_path, "append")
            yield StreamSource(
                self.spark.readStream.schema(schemas.to_ddl(schemas.BRONZE)).parquet(
                    input_path
                )
            )


def format_arrays_as_text(df: DataFrame) -> DataFrame:
    """Convert string array columns to comma-separated text for display and export, skipping null elements."""
    array_columns = [name for name, dtype in df.dtypes if dtype == "array<string>"]
    return df.withColumns({name: F.array_join(name, ",") for name in array_columns})
