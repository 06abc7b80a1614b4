"""Streaming KPIs, stored as sums and counts so that late-arriving rows can be merged incrementally."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from fleetpulse.functions.measures import HEALTHY_SIGNAL_DBM
from fleetpulse.operators.kpis import HOUR, service_level
from fleetpulse.schemas import DEVICE_KEY, SILVER, Schema, select_fields


@dataclass(frozen=True)
class Rollup:
    """An incremental aggregation that merges new events without reprocessing earlier ones.

    Each mapping associates an output column with the SQL expression to aggregate over events.
    """

    keys: Schema
    means: Mapping[str, str]
    peaks: Mapping[str, str] = field(default_factory=dict)
    totals: Mapping[str, str] = field(default_factory=dict)
    # SQL expressions for grouping keys that are not event columns.
    derived_keys: Mapping[str, str] = field(default_factory=dict)

    @property
    def published(self) -> Schema:
        """The columns exposed to downstream consumers."""
        return {
            **self.keys,
            "event_count": "bigint",
            **dict.fromkeys(self.means, "double"),
            **dict.fromkeys(self.peaks, "int"),
            **dict.fromkeys(self.totals, "bigint"),
        }

    @property
    def schema(self) -> Schema:
        """The published columns plus the internal sum and count for each mean."""
        sum_fields = {f"_{name}_sum": "double" for name in self.means}
        return {
            **self.published,
            **sum_fields,
            **{f"_{name}_count": "bigint" for name in self.means},
        }

    def addends(self, events_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Select each event's keys, aggregation inputs and `passthrough_cols`. Supports streaming."""
        key_exprs = (
            f"{self.derived_keys.get(name, name)} AS {name}" for name in self.keys
        )
        measure_exprs = (
            f"{expr} AS {name}" for name, expr in {**self._sums, **self.peaks}.items()
        )
        return events_df.selectExpr(*key_exprs, *measure_exprs, *passthrough_cols)

    def combine(
        self, inputs_df: DataFrame, existing_df: DataFrame | None = None
    ) -> DataFrame:
        """Aggregate `inputs_df` (from `addends`), merging in the rollup `existing_df` if given."""
        if existing_df is not None:
            inputs_df = inputs_df.unionByName(
                existing_df.selectExpr(*inputs_df.columns)
            )
        return self.finish(inputs_df.groupBy(*self.keys)).selectExpr(*self.schema)

    def finish(self, grouped_inputs: GroupedData) -> DataFrame:
        """Aggregate the grouped inputs and derive each mean from its sum and count."""
        mean_exprs = (
            f"try_divide(_{name}_sum, _{name}_count) AS {name}" for name in self.means
        )
        return grouped_inputs.agg(
            *(F.expr(f"sum({name}) AS {name}") for name in self._sums),
            *(F.expr(f"max({name}) AS {name}") for name in self.peaks),
        ).selectExpr("*", *mean_exprs)

    @property
    def _sums(self) -> dict[str, str]:
        return {
            "event_count": "1L",
            **{name: f"nvl(bigint({expr}), 0)" for name, expr in self.totals.items()},
            **{f"_{name}_sum": f"double({expr})" for name, expr in self.means.items()},
            **{
                f"_{name}_count": f"bigint({expr} IS NOT NULL)"
                for name, expr in self.means.items()
            },
        }


_SIGNAL_MEASURES = {"avg_signal_dbm": "signal_strength_dbm"}
_DOWNLOAD_MEASURES = {"avg_throughput_down_mbps": "throughput_mbps_down"}
_PEAK_CLIENT_MEASURES = {"peak_connected_clients": "connected_clients"}
_FAULT_MEASURES = {"reboot_count": "reboot_flag", "total_errors": "error_count"}

DEVICE_DAILY_ROLLUP = Rollup(
    keys=select_fields(SILVER, *DEVICE_KEY, "event_date"),
    means={
        **_SIGNAL_MEASURES,
        **_DOWNLOAD_MEASURES,
        "avg_throughput_up_mbps": "throughput_mbps_up",
        "avg_connected_clients": "connected_clients",
    },
    peaks=_PEAK_CLIENT_MEASURES,
    totals={**_FAULT_MEASURES, "poor_signal_events": "signal_quality_bucket = 'POOR'"},
)
DEVICE_HOURLY_ROLLUP = Rollup(
    keys=select_fields(SILVER, *HOUR, "device_id"), means=_SIGNAL_MEASURES
)

WINDOW_MINUTES = 5
_WINDOW_START = f"""CAST(date(event_timestamp) AS timestamp_ntz) + make_dt_interval(
    0, hour(event_timestamp), minute(event_timestamp) - minute(event_timestamp) % {WINDOW_MINUTES})"""
DEVICE_WINDOW_ROLLUP = Rollup(
    keys={
        **select_fields(SILVER, *DEVICE_KEY, "event_date"),
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
    },
    means={**_SIGNAL_MEASURES, **_DOWNLOAD_MEASURES},
    peaks=_PEAK_CLIENT_MEASURES,
    totals=_FAULT_MEASURES,
    derived_keys={
        "window_start": _WINDOW_START,
        "window_end": f"{_WINDOW_START} + INTERVAL {WINDOW_MINUTES} MINUTES",
    },
)


def signal_sla_hourly(device_hourly_df: DataFrame) -> DataFrame:
    """Compute the hourly service level from `DEVICE_HOURLY_ROLLUP`, using mean signal as a health proxy."""
    return service_level(
        device_hourly_df, F.col("avg_signal_dbm") >= HEALTHY_SIGNAL_DBM
    )
