"""Persistent batch ledger that records every job attempt and its outcome."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.clock import utc_now
from fleetpulse.operators.ledger import (
    BATCH_KEY,
    FAILED,
    MAX_MESSAGE_LENGTH,
    STARTED,
    SUCCESS,
    close_running_attempts,
)
from fleetpulse.schemas import LEDGER
from fleetpulse.sources.table import Table

log = logging.getLogger(__name__)


@dataclass
class Attempt:
    """A running attempt. The job increments `row_count` as it writes rows."""

    row_count: int = 0


class Ledger:
    """Append-only log of job attempts, where a closing entry supersedes the attempt's STARTED entry.

    Only maintenance rewrites the files, so concurrent jobs can share the ledger.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.entries = Table(spark, path, LEDGER | {"_closes": "boolean"})

    def read(self) -> DataFrame:
        """Return one row per attempt with its current state."""
        entries_df = self.entries.read()
        is_started = F.col("status") == STARTED
        running_df = entries_df.filter(is_started).join(
            entries_df.filter("_closes"), [*BATCH_KEY, "started_at"], "left_anti"
        )
        return entries_df.filter(~is_started).unionByName(running_df).select(*LEDGER)

    def record(self, attempts_df: DataFrame) -> None:
        """Append attempts as is, without closing existing ones."""
        self.entries.append(attempts_df.withColumn("_closes", F.lit(False)))

    def apply_outcomes(self, outcomes_df: DataFrame) -> int:
        """Close running attempts with the reported outcomes and return the number closed."""
        closed_df = close_running_attempts(self.read(), outcomes_df)
        return self.entries.append(closed_df.withColumn("_closes", F.lit(True))).rows

    def successes(self, layer: str) -> DataFrame:
        """Return the successful attempts for a layer."""
        return self.entries.read().filter(
            (F.col("layer") == layer) & (F.col("status") == SUCCESS)
        )

    def last_success(self, layer: str) -> datetime | None:
        """Return the start time of the layer's latest successful attempt, if any."""
        return self.successes(layer).agg(F.max("started_at")).first()[0]

    @contextmanager
    def attempt(
        self, layer: str, batch_id: str | None = None, tenant_id: str | None = None
    ) -> Iterator[Attempt]:
        """Record STARTED on entry, then SUCCESS with the row count or FAILED with the error on exit."""
        entry = {
            "batch_id": batch_id or f"{layer}-{uuid.uuid4().hex}",
            "layer": layer,
            "tenant_id": tenant_id,
            "started_at": utc_now(),
        }
        self._enter(entry | {"status": STARTED})
        attempt = Attempt()
        try:
            yield attempt
        except Exception as error:
            message = f"{type(error).__name__}: {error}"[:MAX_MESSAGE_LENGTH]
            self._close(entry | {"status": FAILED, "error_message": message})
            raise
        self._close(entry | {"status": SUCCESS, "row_count": attempt.row_count})

    def _close(self, entry: dict) -> None:
        completed_at = utc_now()
        duration_ms = (completed_at - entry["started_at"]) // timedelta(milliseconds=1)
        self._enter(entry | {"completed_at": completed_at, "duration_ms": duration_ms})

    def _enter(self, entry: dict) -> None:
        level = logging.ERROR if entry["status"] == FAILED else logging.INFO
        log.log(
            level, "%s %s", entry["layer"], entry["status"], extra={"details": entry}
        )
        self.entries.append_values(entry | {"_closes": entry["status"] != STARTED})
