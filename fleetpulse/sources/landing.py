"""Landing zone for raw device JSON files, partitioned as `tenant_id=T/event_date=D/`."""

from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators.landing import extract_partition_value
from fleetpulse.session import limit_listing_parallelism
from fleetpulse.sources.files import FileSystem, literal_glob

# Disable partition discovery: an event's tenant comes from its payload, not its directory.
_FILE_READ_OPTIONS = {"recursiveFileLookup": "true"}
_LINE_READ_OPTIONS = _FILE_READ_OPTIONS | {"lineSep": "\n"}
_LINE_SELECT_EXPRS = ("_metadata.file_path AS file_path", "value AS line_text")
# By default, a file stream skips files over a week older than the latest one, such as restored files.
_MAX_FILE_AGE = "10000000d"


class LandingZone:
    """Reads landing files as one row per line, with columns `file_path` (a URI) and `line_text`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._fs = FileSystem(spark, path)

    def files(self) -> DataFrame:
        """List the `file_path` of every landing file without opening it."""
        with limit_listing_parallelism(self.spark):
            return self.spark.read.load(
                self.path, "binaryFile", **_FILE_READ_OPTIONS
            ).selectExpr(_LINE_SELECT_EXPRS[0])

    def read(self, file_uris: Collection[str]) -> DataFrame:
        """Read lines from the given files. Large files are split across tasks."""
        paths = [literal_glob(unquote(uri)) for uri in file_uris]
        with limit_listing_parallelism(self.spark):
            return self.spark.read.load(paths, "text", **_LINE_READ_OPTIONS).selectExpr(
                *_LINE_SELECT_EXPRS
            )

    def tenant_folders(self) -> dict[str, str | None]:
        """Map each non-hidden top-level entry to its tenant ID, or None if it is not a tenant partition."""
        return {
            name: (
                unquote(name.partition("=")[2])
                if name.startswith("tenant_id=")
                else None
            )
            for name in self._fs.names_in(self.path)
            if not name.startswith("_")
        }

    def stream(
        self, max_files_per_trigger: int, directories: Collection[str] | None = None
    ) -> DataFrame:
        """Stream lines from new files, optionally limited to the given top-level directories."""
        path = self.path
        if directories is not None:
            path += "/{" + ",".join(map(literal_glob, directories)) + "}"
        options = _LINE_READ_OPTIONS | {
            "maxFilesPerTrigger": max_files_per_trigger,
            "maxFileAge": _MAX_FILE_AGE,
        }
        return self.spark.readStream.load(path, "text", **options).selectExpr(
            *_LINE_SELECT_EXPRS
        )

    def deliver(self, lines_df: DataFrame) -> None:
        """Replay captured lines into the landing zone, one file per `file_path`, ordered by `line_no`.

        Each file is written to its original tenant and date partition. Spark controls output file
        names, so source files are kept separate by also partitioning on a hash of the original path.
        """
        partition_cols = ["tenant_id", "event_date", "file"]
        (
            lines_df.repartition(
                self.spark.sparkContext.defaultParallelism, "file_path"
            )
            .withColumns(
                {name: extract_partition_value(name) for name in partition_cols[:2]}
            )
            .selectExpr("*", "sha2(file_path, 256) AS file")
            .sortWithinPartitions(*partition_cols, "line_no")
            .select(*partition_cols, "line_text")
            .write.options(**self._fs.write_options())
            .mode("append")
            .partitionBy(*partition_cols)
            .text(self.path)
        )
