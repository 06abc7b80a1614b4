"""Run streaming queries until they have caught up, writing each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions.clock import timestamp_literal, utc_now
from fleetpulse.schemas import INGESTED_FILES, to_ddl
from fleetpulse.sources.lake import Lake
from fleetpulse.sources.table import Table, WriteResult

_TIMESTAMP_COLUMNS = ("_processed_timestamp", "_quarantined_at")


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one trigger. Only the first micro-batch after a restart can be a replay."""

    rows: DataFrame
    id: int
    now: datetime
    may_be_replay: bool

    def tagged(self, df: DataFrame) -> DataFrame:
        """Add this micro-batch's ID as the `_batch_id` column."""
        return df.withColumn("_batch_id", F.expr(f"{self.id}L"))

    def is_applied_to(self, existing_df: DataFrame) -> bool:
        """Return whether a previous attempt already applied this micro-batch to `existing_df`."""
        return (
            self.may_be_replay
            and not existing_df.filter(f"_batch_id = {self.id}").isEmpty()
        )

    def append(self, table: Table, df: DataFrame) -> WriteResult:
        """Append rows idempotently, skipping those written by a previous attempt at this micro-batch."""
        table.recover()
        if not self.may_be_replay:
            return table.append(self.tagged(df))
        audit_columns = {
            name: timestamp_literal(self.now)
            for name in _TIMESTAMP_COLUMNS
            if name in table.schema
        }
        return table.append_missing(
            self.tagged(df), F.col("_batch_id") == self.id, audit_columns
        )


# Writes a micro-batch and returns the number of rows written.
BatchHandler = Callable[[Lake, MicroBatch], int]


@dataclass(frozen=True)
class Flow:
    """A streaming job over bronze rows. `name` also identifies its checkpoint and ledger layer."""

    name: str
    store: BatchHandler
    # Filters and projects bronze rows in the streaming query, so that only what `store` needs is read.
    prepare: Callable[[DataFrame, datetime], DataFrame] = lambda bronze, now: bronze
    # Lake tables that would double-count rows if the stream were reprocessed from the beginning.
    tables: tuple[str, ...] = ()

    def process(self, lake: Lake, batch: MicroBatch) -> int:
        """Prepare and write a micro-batch of bronze rows."""
        return self.store(
            lake, replace(batch, rows=self.prepare(batch.rows, batch.now))
        )


@dataclass(frozen=True)
class StreamSource:
    """A stream of bronze rows, or of log entries that `rows_of` resolves to bronze rows."""

    stream: DataFrame
    rows_of: Callable[[DataFrame], DataFrame] | None = None


def build_bronze_source(lake: Lake, loads_per_batch: int = 24) -> StreamSource:
    """Build a source that reads bronze incrementally by streaming the `ingested_files` log.

    Streaming the data files directly would expose partially committed loads, and would treat files
    rewritten by compaction or erasure as new rows.
    """

    def read_bronze_rows(entries_df: DataFrame) -> DataFrame:
        start_date = entries_df.agg(F.min("_ingest_date")).first()[0]
        bronze_df = (
            lake.bronze.read_from(start_date) if start_date else lake.bronze.read(set())
        )
        return bronze_df.join(
            entries_df.select("_source_file"), "_source_file", "left_semi"
        )

    # Each load writes to the log twice: once when it starts and once when it completes.
    reader = lake.spark.readStream.option("maxFilesPerTrigger", 2 * loads_per_batch)
    log_df = reader.schema(to_ddl(INGESTED_FILES)).parquet(lake.ingested_files.path)
    return StreamSource(log_df.filter("is_complete"), read_bronze_rows)


def start(
    lake: Lake,
    stream_df: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    now: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `handler` per micro-batch, at interval `every` or until caught up.

    If `now` is unset, each micro-batch uses the current time when it runs.
    """
    # Spark logs a micro-batch's offsets before it runs and commits it afterwards.
    started_ids, committed_ids = (
        lake.fs.names_in(f"{checkpoint}/{log}") for log in ("offsets", "commits")
    )
    uncommitted_ids = set(started_ids) - set(committed_ids)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(
            lake,
            MicroBatch(
                batch_df, batch_id, now or utc_now(), str(batch_id) in uncommitted_ids
            ),
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).start()


def process_available_batches(
    lake: Lake,
    stream_df: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    now: datetime,
) -> int:
    """Process all available data with `handler`, then stop and return the number of rows written.

    If `handler` fails, its original exception is raised instead of Spark's stringified wrapper.
    """
    row_counts, failures = [], []

    def handle_and_record(lake: Lake, batch: MicroBatch) -> int:
        try:
            row_counts.append(handler(lake, batch))
        except Exception as error:
            failures.append(error)
            raise
        return row_counts[-1]

    try:
        start(lake, stream_df, checkpoint, handle_and_record, now).awaitTermination()
    except StreamingQueryException:
        if failures:
            raise failures[0] from None
        raise
    return sum(row_counts)


def run_flow(lake: Lake, flow: Flow, source: StreamSource, now: datetime) -> int:
    """Run a flow from its checkpoint until caught up, log it in the ledger and return the written row count."""
    checkpoint = lake.checkpoint(flow.name)

    def process_log_entries(lake: Lake, log_batch: MicroBatch) -> int:
        return flow.process(
            lake, replace(log_batch, rows=source.rows_of(log_batch.rows))
        )

    with lake.ledger.attempt(flow.name) as attempt:
        existing_tables = [name for name in flow.tables if lake.table(name).exists()]
        if existing_tables and not lake.fs.exists(checkpoint):
            raise RuntimeError(
                f"{flow.name} has no checkpoint, but its tables exist: {existing_tables}"
            )
        if source.rows_of:
            stream_df, handler = source.stream, process_log_entries
        else:
            stream_df, handler = flow.prepare(source.stream, now), flow.store
        attempt.row_count = process_available_batches(
            lake, stream_df, checkpoint, handler, now
        )
    return attempt.row_count


def run_flow_from_bronze(lake: Lake, flow: Flow, now: datetime) -> int:
    """Run a flow until it has caught up with the lake's bronze table."""
    return (
        run_flow(lake, flow, build_bronze_source(lake), now)
        if lake.ingested_files.exists()
        else 0
    )
