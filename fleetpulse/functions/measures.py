"""Measures derived from the readings of a single event."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Minimum signal strength, in dBm, for each quality bucket. Weaker or null signals are UNUSABLE.
SIGNAL_BUCKETS = {"EXCELLENT": -50, "GOOD": -60, "FAIR": -70, "POOR": -80}
# Weight of each health score component, and the default score for a missing reading.
HEALTH_WEIGHTS = {
    "signal_score": 0.4,
    "cpu_score": 0.2,
    "memory_score": 0.2,
    "ratio_score": 0.2,
}
NEUTRAL_SCORE = 50
# Thresholds for a healthy device: minimum health score, or minimum mean signal if there is no score.
HEALTHY_SCORE = 70
HEALTHY_SIGNAL_DBM = -65


class Measure(NamedTuple):
    """A derived column, defined by a Spark SQL expression and its input event columns."""

    sql: str
    inputs: tuple[str, ...]


_THROUGHPUT_COLUMNS = ("throughput_mbps_down", "throughput_mbps_up")


def _signal_bucket() -> Measure:
    when_clauses = " ".join(
        f"WHEN signal_strength_dbm >= {min_dbm} THEN '{bucket}'"
        for bucket, min_dbm in SIGNAL_BUCKETS.items()
    )
    return Measure(f"CASE {when_clauses} ELSE 'UNUSABLE' END", ("signal_strength_dbm",))


def _score(input_col: str, formula: str) -> Measure:
    sql = f"if({input_col} IS NULL, {NEUTRAL_SCORE}D, greatest({formula}, 0D))"
    return Measure(sql, (input_col,))


_HEALTH_COMPONENTS = {
    "signal_score": _score(
        "signal_strength_dbm", "least(2 * (signal_strength_dbm + 100D), 100D)"
    ),
    # Negative utilization only triggers a warning, so these scores can exceed 100.
    "cpu_score": _score("cpu_utilization_pct", "100D - cpu_utilization_pct"),
    "memory_score": _score("memory_utilization_pct", "100D - memory_utilization_pct"),
    "ratio_score": Measure(
        f"""CASE WHEN coalesce(throughput_mbps_down, 0D) = 0 THEN {NEUTRAL_SCORE}D
                 WHEN throughput_mbps_up IS NULL THEN 100D
                 ELSE least(greatest(throughput_mbps_up / throughput_mbps_down * 100, 0D), 100D)
            END""",
        _THROUGHPUT_COLUMNS,
    ),
}


def _health_score() -> Measure:
    weighted_terms = [
        f"{weight}D * {_HEALTH_COMPONENTS[name].sql}"
        for name, weight in HEALTH_WEIGHTS.items()
    ]
    inputs = tuple(
        name for component in _HEALTH_COMPONENTS.values() for name in component.inputs
    )
    return Measure(f"round({' + '.join(weighted_terms)}, 2)", inputs)


MEASURES = {
    "event_date": Measure("string(date(event_timestamp))", ("event_timestamp",)),
    "event_hour": Measure("hour(event_timestamp)", ("event_timestamp",)),
    "signal_quality_bucket": _signal_bucket(),
    "throughput_ratio": Measure(
        "round(try_divide(throughput_mbps_up, throughput_mbps_down), 4)",
        _THROUGHPUT_COLUMNS,
    ),
    "error_count": Measure("coalesce(array_size(error_codes), 0)", ("error_codes",)),
    **_HEALTH_COMPONENTS,
    "health_score": _health_score(),
    "_source_ingest_ts": Measure("_ingest_timestamp", ("_ingest_timestamp",)),
}


def get_source_columns(columns: Iterable[str]) -> set[str]:
    """Return the bronze columns needed to produce `columns`, which may be pass-through or derived."""
    return {
        source_col
        for name in columns
        for source_col in (MEASURES[name].inputs if name in MEASURES else (name,))
    }


def with_measures(events_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add the derived measures in `columns`, ignoring other names. Supports streaming DataFrames."""
    measure_exprs = {
        name: F.expr(MEASURES[name].sql) for name in columns if name in MEASURES
    }
    return events_df.withColumns(measure_exprs)
