"""Data quality queries on the bronze layer."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import quality
from fleetpulse.operators.events import enrich, deduplicate_deliveries
from fleetpulse.plans.quality import gate_batches, replay_quarantine
from fleetpulse.queries.extract import (
    AS_OF,
    DAY_AGO,
    WEEK_AGO,
    Extract,
    format_arrays_as_text,
)
from fleetpulse.schemas import REQUIRED_FIELDS


def dq_annotate(spark: SparkSession, folder: str) -> DataFrame:
    """Annotate each bronze row with the rules it violates."""
    annotated = quality.with_rule_results(Extract(spark, folder).bronze(), AS_OF)
    return annotated.select(
        *REQUIRED_FIELDS,
        "_ingest_timestamp",
        "failed_rules",
        "warned_rules",
        "is_clean"
    )


def dq_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the quarantine table, which retains invalid rows in full for investigation."""
    extract = Extract(spark, folder)
    quarantine = extract.new_lake().quarantine
    quarantine.append(quality.quarantined_rows(extract.bronze(), AS_OF))
    return format_arrays_as_text(quarantine.read())


def dq_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations per rule, with totals for passed, quarantined and critical rows."""
    return quality.rule_metrics(Extract(spark, folder).bronze(), AS_OF)


def dq_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result of the strict quality gate for each ingest batch."""
    extract = Extract(spark, folder)
    return gate_batches(extract.new_lake(), extract.bronze(), AS_OF).verdicts


def dq_threshold_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Check each tenant's daily violation rates against the default thresholds."""
    return quality.evaluate_rate_thresholds(Extract(spark, folder).bronze(), AS_OF)


def dq_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many of the last day's rows will be quarantined, by cause."""
    return quality.preview_quarantine(
        Extract(spark, folder).bronze(since=DAY_AGO), AS_OF
    )


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Validate rows as of their ingest time, then replay the quarantined rows as of `AS_OF`."""
    extract = Extract(spark, folder)
    lake = extract.new_lake()
    bronze = extract.bronze()
    lake.load(
        quarantine=quality.quarantined_rows(bronze, now="_ingest_timestamp"),
        silver=enrich(
            deduplicate_deliveries(
                quality.filter_clean_rows(bronze, now="_ingest_timestamp")
            ),
            AS_OF,
        ),
    )
    return replay_quarantine(lake, AS_OF)


def _quarantined_last_week(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quarantined_rows(
        Extract(spark, folder).bronze(since=WEEK_AGO), AS_OF
    )


def quarantine_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Count quarantined rows per ingest date and tenant over the last seven days."""
    return quality.quarantine_trend(
        _quarantined_last_week(spark, folder), "_ingest_timestamp"
    )


def top_violated_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rank rules by the number of rows they quarantined in the last seven days."""
    return quality.rank_violated_rules(_quarantined_last_week(spark, folder))


def quarantine_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of each tenant's rows quarantined in the last seven days."""
    return quality.quarantine_share(
        Extract(spark, folder).bronze(since=WEEK_AGO), AS_OF
    )


def violation_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Break down violations by device model and firmware version, for follow-up with vendors."""
    return quality.find_violation_hotspots(Extract(spark, folder).bronze(), AS_OF)


def expectation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the rows that the streaming pipeline quarantines or drops, per tenant."""
    return quality.summarize_expectation_failures(
        Extract(spark, folder).bronze(), AS_OF
    )
