"""Model tests: brute-force comparisons on small datasets and accuracy checks on held-out sample data."""

from datetime import date
from math import inf, isfinite, nan

import numpy as np
import pytest

from fleetpulse.models import anomaly, reboot_risk, segments, throughput
from fleetpulse.queries import models
from fleetpulse.queries.extract import Extract
from fleetpulse.schemas import DEVICE_KEY, DEVICE_HEALTH_DAILY
from tests.rows import bronze, delivery, make_df, june, values

FIRST_SCORED_DATE = date(2025, 6, 23)


def make_device_day(
    day: int, device: str = "gw-1", tenant: str = "north", **measures
) -> dict:
    counts = {"event_count": 10, "reboot_count": 0, "total_errors": 0}
    return {
        "tenant_id": tenant,
        "device_id": device,
        "event_date": f"2025-06-{day:02}",
        **counts,
        **measures,
    }


@pytest.fixture(scope="module")
def sample(sample_data) -> str:
    return str(sample_data / "sf0.1")


def test_anomaly_scores_are_squared_mahalanobis_distances(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(25, 4)) @ rng.normal(size=(4, 4))
    points[:, 3] = 5.0
    points[-1, 3] = 6.0
    rows = [
        make_device_day(n + 1, **dict(zip(anomaly.FEATURES, point)))
        for n, point in enumerate(points)
    ]
    rows += [row | {"tenant_id": "too new"} for row in rows[13:]]
    rows += [rows[0] | {"avg_signal_dbm": None}, rows[-1] | {"avg_signal_dbm": None}]

    deviations = points[22:] - points[:22].mean(axis=0)
    precision = np.linalg.inv(
        np.cov(points[:22].T, bias=True) + anomaly.RIDGE * np.eye(4)
    )
    scored_df = anomaly.anomaly_scores(
        make_df(spark, DEVICE_HEALTH_DAILY, rows), FIRST_SCORED_DATE
    )
    _, scores, flags = zip(
        *values(scored_df, "event_date", "anomaly_score", "is_anomaly")
    )
    assert scores == pytest.approx(
        [deviation @ precision @ deviation for deviation in deviations]
    )
    assert flags == (False, False, True)


def test_anomaly_query_scores_each_tenant_against_its_own_history(spark, sample):
    daily_pdf = (
        Extract(spark, sample)
        .device_days()
        .toPandas()
        .set_index([*DEVICE_KEY, "event_date"])
    )
    features = daily_pdf[list(anomaly.FEATURES)].dropna()
    expected = {}
    for _, tenant_features in features.groupby("tenant_id"):
        is_scored = tenant_features.index.get_level_values("event_date") >= str(
            FIRST_SCORED_DATE
        )
        train_features = tenant_features[~is_scored]
        if len(train_features) >= anomaly.MIN_TRAINING_ROWS:
            deviations = tenant_features[is_scored] - train_features.mean()
            precision = np.linalg.inv(
                train_features.cov(ddof=0) + anomaly.RIDGE * np.eye(4)
            )
            expected |= (
                (deviations * (deviations.to_numpy() @ precision)).sum(axis=1).to_dict()
            )
    scores = models.device_anomaly_scores(spark, sample).collect()
    assert expected and {row[:3]: row.anomaly_score for row in scores} == pytest.approx(
        expected
    )


def test_reboot_risk_is_constant_for_single_class_and_label_is_null_without_next_day(
    spark,
):
    rows = [make_device_day(day) for day in (19, 20, 21, 22, 24, 26)] + [
        make_device_day(23, reboot_count=2)
    ]
    risks_df = reboot_risk.predict_reboot_risk(
        make_df(spark, DEVICE_HEALTH_DAILY, rows), FIRST_SCORED_DATE
    )
    assert values(risks_df, "day(event_date)", reboot_risk.LABEL, "risk") == [
        (23, False, 0.0),
        (24, None, 0.0),
        (26, None, 0.0),
    ]


def test_reboot_risk_learns_device_patterns_without_future_data_leakage(spark):
    def predict_first_day_risks(reboots_on_24th: int) -> dict:
        daily_reboots = {"steady": 0, "flaky": 2}
        rows = [
            make_device_day(day, d, reboot_count=n)
            for day in range(10, 24)
            for d, n in daily_reboots.items()
        ]
        rows += [make_device_day(24, "steady", reboot_count=reboots_on_24th)]
        rows += [make_device_day(23, "new", avg_health_score=nan, avg_signal_dbm=-inf)]
        risks_df = reboot_risk.predict_reboot_risk(
            make_df(spark, DEVICE_HEALTH_DAILY, rows), FIRST_SCORED_DATE
        )
        return dict(
            values(risks_df.where("event_date = '2025-06-23'"), "device_id", "risk")
        )

    risks = predict_first_day_risks(0)
    assert risks["steady"] < 0.2 < 0.8 < risks["flaky"]
    assert 0 <= risks["new"] <= 1
    assert predict_first_day_risks(9) == pytest.approx(risks)


def test_reboot_risk_meets_auc_and_calibration_thresholds_on_held_out_days(
    spark, sample
):
    scored_pdf = models.reboot_risk_model(spark, sample).toPandas()
    rebooted = scored_pdf[reboot_risk.LABEL].astype(bool)
    mean_rank = scored_pdf.risk.rank()[rebooted].mean()
    area_under_roc = (mean_rank - (rebooted.sum() + 1) / 2) / (~rebooted).sum()
    assert area_under_roc >= 0.65
    assert scored_pdf.risk.mean() == pytest.approx(rebooted.mean(), abs=0.06)


def test_expected_throughput_avoids_target_leakage_and_handles_unseen_devices(spark):
    def make_event(event_id: str, day: int, device: str, mbps: float | None) -> dict:
        return delivery(
            event_id,
            event_timestamp=june(day),
            device_id=device,
            throughput_mbps_down=mbps,
        )

    baseline_mbps = {"slow": 10.0, "fast": 500.0}
    train_rows = [
        make_event("old", day, device, baseline_mbps[device])
        for day in (1, 2, 3)
        for device in baseline_mbps
    ]
    train_rows.append(make_event("old", 4, "fast", inf))
    scoring_rows = [
        make_event("drop", 24, "fast", 1.0),
        make_event("stranger", 24, "new", 0.0)
        | {"signal_strength_dbm": None, "cpu_utilization_pct": nan},
        make_event("unread", 24, "slow", None),
    ]
    predictions_df = throughput.predict_throughput(
        bronze(spark, *train_rows, *scoring_rows), june(23)
    )
    predicted_mbps = dict(values(predictions_df, "event_id", "expected_mbps"))
    assert predicted_mbps.keys() == {"drop", "stranger"}
    assert predicted_mbps["drop"] == pytest.approx(500)
    assert 10 < predicted_mbps["stranger"] < 500
    assert values(
        throughput.predict_throughput(bronze(spark, *scoring_rows), june(23)),
        "expected_mbps",
    ) == [0, 0]


def test_expected_throughput_outperforms_mean_baseline_on_held_out_events(
    spark, sample
):
    train_df = Extract(spark, sample).silver().where("event_date < '2025-06-23'")
    (mean,) = values(train_df, "avg(throughput_mbps_down)")
    mae_exprs = (
        f"avg(abs(throughput_mbps_down - {prediction}))"
        for prediction in ("expected_mbps", mean)
    )
    ((model_mae, baseline_mae),) = values(
        models.expected_throughput_model(spark, sample), *mae_exprs
    )
    assert model_mae <= 0.4 * baseline_mae


def test_segmentation_handles_too_few_or_no_eligible_devices(spark):
    rows = [
        delivery(device_id=d, connected_clients=n)
        for d, n in (("a", 4), ("twin", 4), ("b", 40))
    ]
    incomplete_row = delivery(device_id="unread", cpu_utilization_pct=None)
    assignments = {
        row.device_id: row
        for row in segments.segment_devices(
            bronze(spark, *rows, incomplete_row)
        ).collect()
    }
    assert assignments.keys() == {"a", "twin", "b"}
    assert (
        assignments["a"].segment
        == assignments["twin"].segment
        != assignments["b"].segment
    )
    assert all(
        isfinite(row.distance) and row.distance < 1e-9 for row in assignments.values()
    )
    assert segments.segment_devices(bronze(spark, incomplete_row)).isEmpty()


def test_segments_are_compact_and_devices_are_assigned_to_nearest_centroid(
    spark, sample
):
    events_pdf = Extract(spark, sample).silver(segments.EVENT_COLUMNS).toPandas()
    features = events_pdf.groupby(list(DEVICE_KEY)).mean().dropna()
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    assignments = (
        models.device_segments(spark, sample)
        .toPandas()
        .set_index(list(DEVICE_KEY))
        .sort_index()
    )
    assert assignments.index.equals(scaled_features.index)

    centroids = scaled_features.groupby(assignments.segment).mean()
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(segments.NUM_SEGMENTS))
    assert assignments.distance.to_numpy() == pytest.approx(
        distances[range(len(assignments)), assignments.segment]
    )
    assert (distances.argmin(axis=1) == assignments.segment).mean() >= 0.98
    assert (assignments.distance**2).mean() <= 1.75
