"""Predict a device's download throughput from its operating conditions.

A device's service plan and line determine its baseline rate, and conditions scale that rate. The
model is therefore linear in log throughput, with a per-device intercept (`level`) and fleet-wide
slopes for each feature's deviation from the device's mean. Intercepts are medians, so they are not
biased downward by the throughput drops that the model is meant to detect.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.clock import timestamp_literal
from fleetpulse.functions.stats import finite_or_null
from fleetpulse.operators.joins import skew_safe_join
from fleetpulse.schemas import DEVICE_KEY, REQUIRED_FIELDS
from fleetpulse.sources.scratch import materialize

# Valid range for each feature. Out-of-range readings are treated as missing.
FEATURE_RANGES = {
    "signal_strength_dbm": (-120, 0),
    "connected_clients": (0, 1000),
    "cpu_utilization_pct": (0, 100),
    "memory_utilization_pct": (0, 100),
    "channel_utilization_pct_2g": (0, 100),
    "channel_utilization_pct_5g": (0, 100),
}
EVENT_COLUMNS = (*REQUIRED_FIELDS, "throughput_mbps_down", *FEATURE_RANGES)
REGULARIZATION = 1e-3
MEDIAN_ACCURACY = 200

_LOG_RATE_SQL = "ln(1 + throughput_mbps_down)"
# Keeps exp() finite.
_MAX_LOG_RATE = 700.0


def _valid_reading_sql(name: str) -> str:
    low, high = FEATURE_RANGES[name]
    return f"if({name} BETWEEN {low} AND {high}, {name}, NULL)"


def _deviation_sql(name: str) -> str:
    return f"nvl({_valid_reading_sql(name)} - usual_{name}, 0D)"


@dataclass(frozen=True)
class ThroughputModel:
    """A fitted model: per-device profiles, a fleet-average fallback for unseen devices, and slopes."""

    profiles: DataFrame
    fleet: Mapping[str, float]
    slopes: Mapping[str, float]

    def predict(self, events: DataFrame) -> DataFrame:
        """Add a finite, non-negative `expected_mbps` column. Observed throughput is not used."""
        effects = (
            slope * F.expr(_deviation_sql(name)) for name, slope in self.slopes.items()
        )
        log_rate = F.least(
            F.greatest(sum(effects, F.col("level")), F.lit(0.0)), F.lit(_MAX_LOG_RATE)
        )
        return (
            skew_safe_join(events, self.profiles, DEVICE_KEY, "left")
            .fillna({"level": 0.0, **self.fleet})
            .select(*events.columns, F.expm1(log_rate).alias("expected_mbps"))
        )


def fit(events: DataFrame) -> ThroughputModel:
    """Train on silver events. If none report download throughput, the model predicts 0."""
    readings = events.withColumn("log_rate", finite_or_null(_LOG_RATE_SQL)).filter(
        "log_rate IS NOT NULL"
    )
    feature_means = [
        F.expr(f"avg({_valid_reading_sql(name)}) AS usual_{name}")
        for name in FEATURE_RANGES
    ]
    intercept = F.percentile_approx("log_rate", 0.5, MEDIAN_ACCURACY).alias("level")
    profiles = materialize(
        readings.groupBy(*DEVICE_KEY).agg(intercept, *feature_means), "profiles"
    )

    fleet_means = profiles.agg(
        *(F.avg(name).alias(name) for name in profiles.drop(*DEVICE_KEY).columns)
    )
    fleet_profile = {
        name: mean
        for name, mean in fleet_means.first().asDict().items()
        if mean is not None
    }
    if not fleet_profile:
        return ThroughputModel(profiles, {}, {})
    return ThroughputModel(
        profiles,
        fleet_profile,
        _fit_ridge(skew_safe_join(readings, profiles, DEVICE_KEY)),
    )


def _fit_ridge(examples: DataFrame) -> dict[str, float]:
    """Fit ridge regression via the normal equations, aggregating their sums in a single pass."""
    names = [*FEATURE_RANGES, "residual"]
    centred = examples.selectExpr(
        *(f"{_deviation_sql(name)} AS {name}" for name in FEATURE_RANGES),
        "log_rate - level AS residual",
    )
    upper_indices = np.triu_indices(len(names))
    moments = np.zeros((len(names), len(names)))
    sums = centred.selectExpr(
        *(f"nvl(sum({names[i]} * {names[j]}), 0)" for i, j in zip(*upper_indices))
    )
    moments[upper_indices] = moments.T[upper_indices] = list(sums.first())
    gram, rhs = moments[:-1, :-1], moments[:-1, -1]
    coefficients, *_ = np.linalg.lstsq(
        gram + REGULARIZATION * np.diag(gram.diagonal()), rhs
    )
    return dict(zip(FEATURE_RANGES, coefficients.tolist()))


def predict_throughput(events: DataFrame, scoring_start: datetime) -> DataFrame:
    """Train on throughput readings before `scoring_start` and predict `expected_mbps` for the rest."""
    readings = materialize(events.filter("throughput_mbps_down IS NOT NULL"), "rates")
    in_scoring_period = F.col("event_timestamp") >= timestamp_literal(scoring_start)
    predictions = fit(readings.filter(~in_scoring_period)).predict(
        readings.filter(in_scoring_period)
    )
    return predictions.select(*REQUIRED_FIELDS, "throughput_mbps_down", "expected_mbps")
