"""Parsing, data quality and schema queries on the JSON files in the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.clock import timestamp_literal
from fleetpulse.operators import landing
from fleetpulse.plans.bronze import append_lines
from fleetpulse.queries.extract import AS_OF, DAY_AGO, Extract, format_arrays_as_text
from fleetpulse.schemas import EVENT, LANDING_LINES, REQUIRED_FIELDS, select_fields
from fleetpulse.session import spread

# Fields sent by newer firmware that bronze consumers already query.
EXPECTED_NEW_FIELDS = {
    "channel_utilization_pct_6g": "double",
    "mesh_hops": "bigint",
    "wan_link": "string",
}


def _read_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(Extract(spark, folder).lines())


def landing_json_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each non-blank line against the declared schema and include its parse status."""
    parsed = landing.parse_lines(_read_landing_lines(spark, folder))
    return format_arrays_as_text(
        parsed.select("file_path", "line_no", "parse_status", *EVENT)
    )


def corrupt_records(spark: SparkSession, folder: str) -> DataFrame:
    """Store corrupt records with their raw text and source metadata so they can be fixed and resent."""
    lineage_fields = select_fields(LANDING_LINES, "line_no", "arrived_at")
    error_table = (
        Extract(spark, folder).new_lake().ingest_errors.with_columns(lineage_fields)
    )
    corrupt_lines = landing.get_corrupt_lines(
        landing.parse_lines(_read_landing_lines(spark, folder))
    )
    error_table.append(
        corrupt_lines.withColumns(
            landing.ingest_time_columns(AS_OF) | {"_source_file": F.col("file_path")}
        )
    )
    return error_table.read().selectExpr(
        "_source_file AS file_path", *lineage_fields, "reason", "line_text"
    )


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report fields that devices send but the schema does not declare."""
    return landing.detect_schema_drift(_read_landing_lines(spark, folder))


def schema_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often each declared column is missing or has the wrong type."""
    return landing.column_conformance(_read_landing_lines(spark, folder))


def landing_folder_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Find files with events whose tenant or date does not match the directory path."""
    return landing.find_misplaced_files(_read_landing_lines(spark, folder))


def schema_evolution_append(spark: SparkSession, folder: str) -> DataFrame:
    """Return bronze after appending older lines with the declared schema and the last day's with schema evolution."""
    lake = Extract(spark, folder).new_lake()
    lines = _read_landing_lines(spark, folder)
    bronze = lake.bronze.with_columns(select_fields(LANDING_LINES, "line_no"))
    is_recent = F.col("arrived_at") >= timestamp_literal(DAY_AGO)
    append_lines(bronze, lake.ingest_errors, lines.filter(~is_recent), DAY_AGO)
    append_lines(
        bronze, lake.ingest_errors, lines.filter(is_recent), AS_OF, evolve=True
    )

    added_columns = {
        field.member: F.col(field.column) for field in bronze.added_fields()
    }
    return bronze.read().select(
        F.col("_source_file").alias("file_path"),
        "line_no",
        F.when(F.col("_ingest_timestamp") < timestamp_literal(AS_OF), 1)
        .otherwise(2)
        .alias("delivery"),
        *REQUIRED_FIELDS,
        *(
            added_columns.get(name, F.lit(None)).try_cast(dtype).alias(name)
            for name, dtype in EXPECTED_NEW_FIELDS.items()
        ),
    )
