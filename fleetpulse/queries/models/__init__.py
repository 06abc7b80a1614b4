"""Device clustering, and models that score the last week after training on earlier history."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.models import anomaly, reboot_risk, segments, throughput
from fleetpulse.operators import incidents
from fleetpulse.queries.extract import WEEK_AGO, Extract
from fleetpulse.schemas import DEVICE_KEY
from fleetpulse.sources.scratch import materialize


def device_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score for each device-day in the last week, relative to its tenant."""
    features = (
        Extract(spark, folder)
        .device_days()
        .select(*DEVICE_KEY, "event_date", *anomaly.FEATURES)
    )
    return anomaly.anomaly_scores(materialize(features, "device-days"), WEEK_AGO.date())


def reboot_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return predicted and actual next-day reboots for the last week's device-days."""
    predictions = reboot_risk.predict_reboot_risk(
        Extract(spark, folder).device_days(), WEEK_AGO.date()
    )
    return predictions.dropna(subset=[reboot_risk.LABEL])


def expected_throughput_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return predicted and measured download throughput for the last week's events."""
    return throughput.predict_throughput(
        Extract(spark, folder).silver(throughput.EVENT_COLUMNS), WEEK_AGO
    )


def device_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster devices into five segments by signal, throughput, client count and load."""
    return segments.segment_devices(
        Extract(spark, folder).silver(segments.EVENT_COLUMNS)
    )


def co_reboot_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of devices that reboot together, suggesting a shared cause such as a power outage."""
    return incidents.find_co_reboot_groups(Extract(spark, folder).reboots())
