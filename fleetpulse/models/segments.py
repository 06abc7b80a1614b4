"""Customer experience segmentation using k-means on each device's mean readings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.stats import finite_or_null
from fleetpulse.schemas import DEVICE_KEY
from fleetpulse.session import map_concurrently
from fleetpulse.sources.scratch import materialize

FEATURES = (
    "signal_strength_dbm",
    "throughput_mbps_down",
    "connected_clients",
    "cpu_utilization_pct",
    "memory_utilization_pct",
)
EVENT_COLUMNS = (*DEVICE_KEY, *FEATURES)
NUM_SEGMENTS = 5
# K-means converges to a local optimum, so train with several seeds and keep the best model.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 100

# A standard deviation this small relative to the mean is rounding noise in a constant feature.
_RELATIVE_TOLERANCE = 1e-12


def _standardize_features(devices: DataFrame) -> DataFrame:
    stats = devices.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)).alias(name) for name in FEATURES)
    ).first()
    return devices.withColumns(
        {
            name: (
                (F.col(name) - mean) / stddev
                if stddev > _RELATIVE_TOLERANCE * abs(mean)
                else F.lit(0.0)
            )
            for name, (mean, stddev) in zip(FEATURES, stats)
        }
    )


def segment_devices(events: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return the segment and distance to its centroid for each device that reports all features."""
    means = (F.avg(finite_or_null(name)).alias(name) for name in FEATURES)
    devices = (
        events.groupBy(*DEVICE_KEY)
        .agg(F.count("*").alias("event_count"), *means)
        .dropna()
    )
    devices = materialize(devices, "devices")
    device_cols = [*DEVICE_KEY, "event_count"]
    if devices.isEmpty():
        return devices.selectExpr(*device_cols, "0 AS segment", "0D AS distance")

    features_df = _standardize_features(devices).withColumn(
        "features", array_to_vector(F.array(*FEATURES))
    )

    def fit_kmeans(seed: int):
        # The block solver fails when there are fewer distinct points than segments.
        kmeans = KMeans(k=num_segments, seed=seed, maxIter=MAX_ITERATIONS, solver="row")
        return kmeans.setPredictionCol("segment").fit(features_df)

    models = map_concurrently(events.sparkSession, fit_kmeans, SEEDS)
    assignments = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
    centroids = assignments.groupBy("segment").agg(
        *(F.avg(name).alias(f"centre_{name}") for name in FEATURES)
    )
    squared_distance = " + ".join(
        f"pow({name} - centre_{name}, 2)" for name in FEATURES
    )
    # Broadcast the centroids, which have only one row per segment.
    with_centroids = assignments.join(F.broadcast(centroids), "segment")
    return with_centroids.selectExpr(
        *device_cols, "segment", f"sqrt({squared_distance}) AS distance"
    )
