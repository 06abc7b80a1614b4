"""Predict next-day reboot probability with logistic regression on daily device KPIs."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.clock import epoch_days
from fleetpulse.functions.stats import finite_or_null
from fleetpulse.schemas import DEVICE_KEY
from fleetpulse.sources.scratch import materialize

LABEL = "rebooted_next_day"
HISTORY_DAYS = 14
REGULARIZATION = 0.02

_DAILY_FEATURES = {
    "reboots": "ln(1 + reboot_count)",
    "volume": "ln(event_count)",
    "errors": "ln(1 + total_errors / event_count)",
    "health": "avg_health_score",
    "signal": "avg_signal_dbm",
}
FEATURES = (*_DAILY_FEATURES, *(f"usual_{name}" for name in _DAILY_FEATURES))


def with_features(daily_kpis: DataFrame) -> DataFrame:
    """Compute the daily features, their trailing means and the label for each device-day.

    The label is null when the device did not report on the next calendar day.
    """
    device_window = Window.partitionBy(*DEVICE_KEY).orderBy("day")
    trailing_window = device_window.rangeBetween(1 - HISTORY_DAYS, 0)
    reported_next_day = F.lead("day").over(device_window) == F.col("day") + 1
    label = F.when(reported_next_day, F.lead("reboot_count").over(device_window) > 0)
    return (
        daily_kpis.withColumn("day", epoch_days("event_date"))
        .withColumns(
            {name: finite_or_null(expr) for name, expr in _DAILY_FEATURES.items()}
        )
        .withColumns(
            {LABEL: label}
            | {
                f"usual_{name}": F.avg(name).over(trailing_window)
                for name in _DAILY_FEATURES
            }
        )
        .select(*DEVICE_KEY, "event_date", LABEL, *FEATURES)
    )


def _centred(name: str, mean: float) -> Column:
    """Subtract the mean from a feature, imputing missing values with the mean."""
    return F.coalesce(F.col(name) - mean, F.lit(0.0))


@dataclass(frozen=True)
class RiskModel:
    """A fitted reboot risk model. Without weights, it always predicts the base rate."""

    base_rate: float
    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)
    means: Mapping[str, float] = field(default_factory=dict)

    def risk(self) -> Column:
        """Return the predicted reboot probability for rows from `with_features`."""
        if not self.weights:
            return F.lit(self.base_rate)
        terms = (
            weight * _centred(name, self.means[name])
            for name, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def fit(examples: DataFrame) -> RiskModel:
    """Train on labelled rows from `with_features`."""
    averages = examples.agg(
        F.avg(F.col(LABEL).cast("double")), *map(F.avg, FEATURES)
    ).first()
    base_rate, *mean_values = (value or 0.0 for value in averages)
    if base_rate in (0.0, 1.0):
        return RiskModel(base_rate)
    means = dict(zip(FEATURES, mean_values))
    training_df = examples.select(
        F.col(LABEL).cast("double").alias("label"),
        array_to_vector(
            F.array(*(_centred(name, mean) for name, mean in means.items()))
        ).alias("features"),
    )
    model = LogisticRegression(regParam=REGULARIZATION, tol=1e-4).fit(training_df)
    weights = dict(zip(FEATURES, model.coefficients.toArray().tolist()))
    return RiskModel(base_rate, model.intercept, weights, means)


def predict_reboot_risk(daily_kpis: DataFrame, scoring_start: date) -> DataFrame:
    """Train on days before `scoring_start` and return the `risk` and label for the remaining days."""
    examples = materialize(with_features(daily_kpis), "examples")
    # Exclude the last day before scoring to avoid leakage: its label comes from the scoring period.
    in_training_period = (
        F.col("event_date") < (scoring_start - timedelta(days=1)).isoformat()
    )
    model = fit(examples.filter(in_training_period & F.col(LABEL).isNotNull()))
    scoring_df = examples.filter(F.col("event_date") >= scoring_start.isoformat())
    return scoring_df.select(
        *DEVICE_KEY, "event_date", LABEL, model.risk().alias("risk")
    )
