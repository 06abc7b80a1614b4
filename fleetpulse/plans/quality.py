"""Data quality jobs: the strict batch quality gate and quarantine replay."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULTS, Settings
from fleetpulse.functions.clock import timestamp_literal_sql
from fleetpulse.operators.events import build_silver_events
from fleetpulse.operators.joins import skew_safe_join
from fleetpulse.operators.ledger import FAILED
from fleetpulse.operators.quality import (
    with_rule_results,
    evaluate_batch_gate,
    filter_clean_rows,
    is_clean,
)
from fleetpulse.plans.history import silver_write
from fleetpulse.plans.upsert import upsert
from fleetpulse.schemas import REPLAY_RESULTS
from fleetpulse.sources.lake import Lake
from fleetpulse.sources.scratch import materialize


class GateResult(NamedTuple):
    """The pass/fail result for each ingest batch, and the valid rows from the batches that passed."""

    verdicts: DataFrame
    released: DataFrame


def gate_batches(lake: Lake, bronze_df: DataFrame, now: datetime) -> GateResult:
    """Reject every ingest batch with a CRITICAL violation and record it as FAILED in the ledger."""
    results_df = materialize(evaluate_batch_gate(bronze_df, now), "verdicts")
    lake.ledger.record(
        results_df.filter("NOT passed").selectExpr(
            "'ingest ' || string(_ingest_timestamp) AS batch_id",
            "'silver' AS layer",
            "string(NULL) AS tenant_id",
            f"'{FAILED}' AS status",
            "bigint(NULL) AS row_count",
            f"{timestamp_literal_sql(now)} AS started_at",
            f"{timestamp_literal_sql(now)} AS completed_at",
            "0L AS duration_ms",
            "'critical rules broken: ' || critical_rules AS error_message",
        )
    )
    passed_df = results_df.filter("passed").select("_ingest_timestamp")
    return GateResult(
        results_df,
        skew_safe_join(
            filter_clean_rows(bronze_df, now), passed_df, passed_df.columns, "semi"
        ),
    )


def replay_quarantine(
    lake: Lake, now: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Revalidate quarantined rows, move those that now pass to silver, and return the validation results.

    Released rows keep their ingest time, so they never overwrite a more recently ingested record. The
    results are stored in a lake table until the next replay, so retention and erasure apply to them.
    """
    quarantine = lake.quarantine
    results_table = lake.replay_verdicts
    rules = settings.rules
    with (
        lake.ledger.attempt("quarantine_replay") as attempt,
        silver_write(
            lake, "quarantine_replay", now, logged=settings.change_feed
        ) as txn,
    ):
        results_df = with_rule_results(quarantine.read(), now, rules).withColumns(
            {
                "first_failed_rules": F.array_join("_dq_failed_rules", ","),
                "released": F.col("is_clean"),
            }
        )
        results_table.recover()
        results_table.replace(results_df, results_table.partitions())
        if affected_partitions := quarantine.partitions_of(
            results_table.read().filter("released")
        ):
            quarantined_df = quarantine.read(affected_partitions)
            # Write silver first: if the job fails between the two writes, the next replay still finds the rows.
            upsert_result = upsert(
                txn, build_silver_events(quarantined_df, now, rules=rules), repeat=True
            )
            txn.replace_quarantine(
                quarantined_df.filter(~is_clean(now, rules)), affected_partitions
            )
            attempt.row_count = upsert_result.inserted + upsert_result.updated
    return results_table.read().select(*REPLAY_RESULTS)
