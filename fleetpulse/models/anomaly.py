"""Per-tenant anomaly detection on daily device KPIs using Mahalanobis distance."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.joins import skew_safe_join
from fleetpulse.schemas import DEVICE_KEY

FEATURES = (
    "avg_health_score",
    "avg_signal_dbm",
    "avg_throughput_down_mbps",
    "avg_connected_clients",
)
# Added to each variance to keep the covariance matrix invertible when a feature is constant.
RIDGE = 0.01
MIN_TRAINING_ROWS = 10
# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
ANOMALY_THRESHOLD = 18.47

_LOWER_TRIANGLE = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]


def fit(daily_kpis: DataFrame) -> DataFrame:
    """Return one row per tenant with feature means `mean_i` and the covariance's Cholesky factor `l_i_j`."""
    means = [F.avg(name).alias(f"mean_{i}") for i, name in enumerate(FEATURES)]
    covariances = [
        F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c_{i}_{j}")
        for i, j in _LOWER_TRIANGLE
    ]
    cholesky_exprs = []
    for i, j in _LOWER_TRIANGLE:
        residual = " - ".join(
            [f"c_{i}_{j}", *(f"l_{i}_{k} * l_{j}_{k}" for k in range(j))]
        )
        entry = (
            f"sqrt({residual} + {RIDGE}D)"
            if i == j
            else f"try_divide({residual}, l_{j}_{j})"
        )
        cholesky_exprs.append(f"{entry} AS l_{i}_{j}")
    return (
        daily_kpis.groupBy("tenant_id")
        .agg(F.count("*").alias("training_rows"), *means, *covariances)
        .filter(F.col("training_rows") >= MIN_TRAINING_ROWS)
        .selectExpr("*", *cholesky_exprs)
    )


def score(daily_kpis: DataFrame, models: DataFrame) -> DataFrame:
    """Compute each row's squared Mahalanobis distance under its tenant's model by forward substitution."""
    whitened_exprs = []
    for i, name in enumerate(FEATURES):
        residual = " - ".join(
            [name, f"mean_{i}", *(f"l_{i}_{k} * z_{k}" for k in range(i))]
        )
        whitened_exprs.append(f"try_divide({residual}, l_{i}_{i}) AS z_{i}")
    squared_distance = " + ".join(f"z_{i} * z_{i}" for i in range(len(FEATURES)))
    return (
        skew_safe_join(daily_kpis, models, ["tenant_id"])
        .selectExpr("*", *whitened_exprs)
        .selectExpr(
            *DEVICE_KEY,
            "event_date",
            "training_rows",
            f"{squared_distance} AS anomaly_score",
        )
        .withColumn("is_anomaly", F.col("anomaly_score") > ANOMALY_THRESHOLD)
    )


def anomaly_scores(daily_kpis: DataFrame, scoring_start: date) -> DataFrame:
    """Train on days before `scoring_start` and score the rest, skipping rows with any null feature."""
    complete_rows = daily_kpis.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)
    )
    in_scoring_period = F.col("event_date") >= scoring_start.isoformat()
    return score(
        complete_rows.filter(in_scoring_period),
        fit(complete_rows.filter(~in_scoring_period)),
    )
