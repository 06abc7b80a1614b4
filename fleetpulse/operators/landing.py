"""Parse raw JSON lines from the landing zone and report on data quality and schema drift.

Every function takes lines as a DataFrame with the columns `file_path` and `line_text`.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.clock import to_date_string, timestamp_literal, parse_iso
from fleetpulse.schemas import EVENT, REQUIRED_FIELDS, to_ddl

# Stores undeclared fields that have no dedicated column, as a JSON object.
OVERFLOW_FIELDS_COLUMN = "_other_members"
# A line with more undeclared fields than this is assumed to use dynamic keys. Those fields stay in
# `OVERFLOW_FIELDS_COLUMN`, as do a batch's new fields beyond the `MAX_NEW_FIELDS` most frequent.
MAX_FIELDS_PER_LINE = 500
MAX_NEW_FIELDS = 1000

_CORRUPT_RECORD_COLUMN = "_damaged_line"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_NUMERIC_JSON_TYPES = {"integer", "fraction"}


class AddedField(NamedTuple):
    """An undeclared JSON field with its target column name and data type.

    A `member` of None represents all fields stored in the overflow column.
    """

    member: str | None
    column: str
    kind: str


def _evaluate_once(expr: Column) -> Column:
    """Evaluate `expr` once per row. Spark would inline a plain projection into every filter on it."""
    return F.explode(F.array(expr))


def _parse_json_line(schema: str) -> Column:
    return F.from_json("line_text", schema, _STRICT_JSON_OPTIONS)


def parse_lines(lines: DataFrame, added: Sequence[AddedField] = ()) -> DataFrame:
    """Add `parse_status` and the event columns to each non-blank line. Never fails on malformed input.

    The status is `unreadable` if the line is not a complete JSON object (all event columns are null),
    `misfit` on a type mismatch (only that column is null), and `ok` otherwise.
    """
    raw_schema = EVENT | {"event_timestamp": "string", _CORRUPT_RECORD_COLUMN: "string"}
    named_fields = [field for field in added if field.member is not None]
    json_schema = raw_schema | {field.member: field.kind for field in named_fields}
    output_schema = raw_schema | {field.column: field.kind for field in named_fields}
    if len(named_fields) < len(added):
        overflow = F.map_filter(
            _parse_json_line("map<string, variant>"),
            lambda name, _: ~name.isin(*json_schema),
        )
        lines = lines.withColumn(
            OVERFLOW_FIELDS_COLUMN, F.nullif(F.to_json(overflow), F.lit("{}"))
        )
    is_corrupt = F.col(f"_json.{_CORRUPT_RECORD_COLUMN}").isNotNull()
    # With no fields to convert, only syntax errors fail. Valid lines skip this second parse.
    is_unreadable = (
        is_corrupt
        & _parse_json_line(f"{_CORRUPT_RECORD_COLUMN} string")[
            _CORRUPT_RECORD_COLUMN
        ].isNotNull()
    )
    status_sql = f"""CASE WHEN _event IS NULL THEN 'unreadable'
                      WHEN {_CORRUPT_RECORD_COLUMN} IS NOT NULL THEN 'misfit'
                      WHEN _event.event_timestamp IS NOT NULL AND event_timestamp IS NULL THEN 'misfit'
                      ELSE 'ok' END"""
    return (
        lines.filter(F.col("line_text").rlike(r"\S"))
        .withColumn(
            "_json",
            _evaluate_once(
                _parse_json_line(to_ddl(json_schema)).cast(
                    f"struct<{to_ddl(output_schema)}>"
                )
            ),
        )
        .withColumn("_event", F.when(~is_unreadable, F.col("_json")))
        .select("*", "_event.*")
        .withColumn("event_timestamp", parse_iso("event_timestamp"))
        .withColumn("parse_status", F.expr(status_sql))
        .drop("_json", "_event", _CORRUPT_RECORD_COLUMN)
    )


def ingest_time_columns(now: datetime) -> dict[str, Column]:
    """Return the ingest timestamp and date columns shared by all rows of a run."""
    return {
        "_ingest_timestamp": timestamp_literal(now),
        "_ingest_date": F.lit(now.date().isoformat()),
    }


def get_corrupt_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return lines with malformed JSON or a type mismatch, with the parse status as `reason`."""
    return parsed_lines.filter("parse_status != 'ok'").withColumnRenamed(
        "parse_status", "reason"
    )


def column_conformance(lines: DataFrame) -> DataFrame:
    """Count valid, missing and mistyped values per declared column, ignoring unreadable lines."""
    raw_values = _parse_json_line(to_ddl(dict.fromkeys(EVENT, "string")))
    parsed_lines = parse_lines(lines).withColumn(
        "_sent", _evaluate_once(F.when(F.col("parse_status") == "misfit", raw_values))
    )
    column_counts = [
        F.expr(
            f"""struct('{name}' AS column_name, {name in REQUIRED_FIELDS} AS is_required,
                       count({name}) AS valid_count,
                       count_if({name} IS NULL AND _sent.{name} IS NOT NULL) AS misfit_count)"""
        )
        for name in EVENT
    ]
    return (
        parsed_lines.agg(
            F.expr("count_if(parse_status != 'unreadable') AS objects"),
            F.array(*column_counts).alias("columns"),
        )
        .select("objects", F.inline("columns"))
        .withColumn("missing_count", F.expr("objects - valid_count - misfit_count"))
        .selectExpr(
            "column_name",
            "is_required",
            "valid_count",
            "missing_count",
            "misfit_count",
            "misfit_count = 0 AND NOT (is_required AND missing_count > 0) AS conforms",
        )
    )


def _explode_undeclared_fields(lines: DataFrame) -> DataFrame:
    """Return one row per line and undeclared field, with the value's JSON type as `kind`."""
    undeclared_names = F.array_except(
        F.json_object_keys("line_text"), F.lit([*EVENT, _CORRUPT_RECORD_COLUMN])
    )
    json_type_sql = """CASE WHEN _type IS NULL OR _type = 'VOID' THEN NULL
                   WHEN _type = 'BIGINT' THEN 'integer'
                   WHEN _type = 'DOUBLE' OR _type LIKE 'DECIMAL%' THEN 'fraction'
                   ELSE lower(substring_index(_type, '<', 1)) END"""
    return (
        lines.withColumn("_names", _evaluate_once(undeclared_names))
        .filter("array_size(_names) > 0")
        .withColumn("_values", _evaluate_once(_parse_json_line("map<string, variant>")))
        .filter("_values IS NOT NULL")
        .withColumn("field_name", F.explode("_names"))
        .withColumn("_type", F.expr("schema_of_variant(_values[field_name])"))
        .withColumn("kind", F.expr(json_type_sql))
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Report each undeclared field's JSON types, occurrence counts, and first and last arrival times.

    `lines` must also have an `arrived_at` column.
    """
    json_type = F.when(F.col("kind").isin(*_NUMERIC_JSON_TYPES), "number").otherwise(
        F.col("kind")
    )
    return (
        _explode_undeclared_fields(lines)
        .groupBy("field_name", "file_path", json_type.alias("kind"))
        .agg(
            F.count("*").alias("lines"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .groupBy("field_name")
        .agg(
            F.array_join(F.sort_array(F.collect_set("kind")), ",").alias("json_kinds"),
            F.sum("lines").alias("line_count"),
            F.expr("sum(if(kind IS NULL, 0, lines))").alias("value_count"),
            F.count_distinct("file_path").alias("file_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def infer_undeclared_field_types(
    lines: DataFrame, added: Sequence[AddedField] = ()
) -> dict[str | None, str]:
    """Infer the column type of each undeclared field from all lines, without sampling.

    Objects, arrays and mixed-type fields are stored losslessly as strings. The result includes the
    key None if any fields must go to `OVERFLOW_FIELDS_COLUMN`.
    """
    known_names = {field.member for field in added} - {None}
    has_column = F.col("field_name").isin(*known_names)
    field_stats = (
        _explode_undeclared_fields(lines)
        .groupBy("field_name")
        .agg(
            F.collect_set("kind").alias("kinds"),
            F.count_if(F.size("_names") <= MAX_FIELDS_PER_LINE).alias("plain_lines"),
        )
        .orderBy(has_column.desc(), F.desc("plain_lines"), "field_name")
        .take(len(known_names) + MAX_NEW_FIELDS + 1)
    )
    new_fields = [field for field in field_stats if field.field_name not in known_names]
    promoted_fields = [
        field for field in new_fields[:MAX_NEW_FIELDS] if field.plain_lines
    ]
    typed_fields = promoted_fields + [
        field
        for field in field_stats
        if field.field_name in known_names and field.kinds
    ]
    overflow = {None: "string"} if len(promoted_fields) < len(new_fields) else {}
    return {
        field.field_name: _infer_column_type(set(field.kinds)) for field in typed_fields
    } | overflow


def wider_type(left_type: str, right_type: str) -> str:
    """Return a column type that can hold values of both types."""
    if left_type == right_type:
        return left_type
    return "double" if {left_type, right_type} == {"bigint", "double"} else "string"


def _infer_column_type(json_types: set[str]) -> str:
    if json_types and json_types <= _NUMERIC_JSON_TYPES:
        return "double" if "fraction" in json_types else "bigint"
    return "boolean" if json_types == {"boolean"} else "string"


def extract_partition_value(name: str) -> Column:
    """Extract the value of the first `name=value/` segment in `file_path`, or null if there is none."""
    return F.get(F.regexp_extract_all("file_path", F.lit(f"{name}=([^/]*)/")), 0)


def find_misplaced_files(lines: DataFrame) -> DataFrame:
    """Return files with events whose tenant or date does not match the partition directory."""
    return (
        parse_lines(lines)
        .withColumns(
            {
                "folder_tenant": extract_partition_value("tenant_id"),
                "folder_date": extract_partition_value("event_date"),
            }
        )
        .groupBy("file_path", "folder_tenant", "folder_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("tenant_id") != F.col("folder_tenant")).alias(
                "foreign_tenant_rows"
            ),
            F.count_if(to_date_string("event_timestamp") != F.col("folder_date")).alias(
                "other_date_rows"
            ),
        )
        .filter("foreign_tenant_rows + other_date_rows > 0")
    )
