"""Tests for the skew-safe operators against plain Python reference implementations."""

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators.graph import connected_components
from fleetpulse.operators.timeline import (
    as_of_join,
    max_over_covering_intervals,
    with_running_aggregates,
)
from tests.compare import assert_same_rows
from tests.rows import make_df

POINT_SCHEMA = {"key": "string", "at": "timestamp_ntz", "amount": "bigint"}


def generate_points(seed: int, count: int) -> list[dict]:
    """Generate rows with skewed keys and distinct timestamps near the epoch, some in the same second or hour."""
    rng = Random(seed)
    return [
        {
            "key": rng.choice("aaab"),
            "at": datetime(1970, 1, 1)
            + timedelta(minutes=n // 2 * 20, microseconds=n % 2),
            "amount": n,
        }
        for n in rng.sample(range(-40, 40), count)
    ]


@pytest.mark.parametrize(
    "min_heavy_rows", [25, 100], ids=["one heavy key", "no heavy key"]
)
@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("backward", [True, False])
def test_running_totals(spark, inclusive, backward, min_heavy_rows):
    rows = generate_points(1, 50)

    def compute_expected_total(row: dict) -> int | None:
        key_rows = [
            other
            for other in rows
            if other["key"] == row["key"] and (inclusive or other is not row)
        ]
        amounts = [
            o["amount"]
            for o in key_rows
            if (o["at"] >= row["at"] if backward else o["at"] <= row["at"])
        ]
        return sum(amounts) if amounts else None

    options = {
        "inclusive": inclusive,
        "backward": backward,
        "min_heavy_rows": min_heavy_rows,
    }
    aggregates = {"total": (F.sum, F.col("amount"))}
    result = with_running_aggregates(
        make_df(spark, POINT_SCHEMA, rows), ["key"], "at", aggregates, **options
    )
    assert_same_rows(
        result, [(*row.values(), compute_expected_total(row)) for row in rows]
    )


@pytest.mark.parametrize(
    "max_direct_steps", [0, 100], ids=["long timelines", "short timelines"]
)
@pytest.mark.parametrize("forward", [True, False])
def test_as_of_join_does_not_drop_or_duplicate_rows(spark, forward, max_direct_steps):
    states = generate_points(2, 20)
    rows = [
        *generate_points(3, 40) * 2,
        *states[:3],
        states[0] | {"key": None},
        states[0] | {"key": "stepless"},
    ]

    def find_expected_match(row: dict) -> tuple:
        candidates = [
            (state["at"], state["amount"])
            for state in states
            if state["key"] == row["key"]
        ]
        if forward:
            return min(
                (state for state in candidates if state[0] >= row["at"]),
                default=(None, None),
            )
        return max(
            (state for state in candidates if state[0] <= row["at"]),
            default=(None, None),
        )

    left = make_df(spark, POINT_SCHEMA, rows)
    right = make_df(spark, POINT_SCHEMA, states).toDF("key", "since", "state")
    options = {"forward": forward, "max_direct_steps": max_direct_steps}
    joined = as_of_join(left, right, ["key"], "at", "since", **options)
    assert_same_rows(
        joined, [(*row.values(), *find_expected_match(row)) for row in rows]
    )


def test_max_over_covering_intervals_with_heavy_overlap(spark):
    rng = Random(4)
    durations = [
        timedelta.resolution,
        timedelta(minutes=10),
        timedelta(hours=1),
        timedelta(hours=5),
    ]
    intervals = [
        start | {"until": start["at"] + rng.choice(durations)}
        for start in generate_points(5, 40)
    ]
    intervals[0]["until"] = None
    points = generate_points(6, 80)

    def compute_expected_max(point: dict) -> int | None:
        covering = (
            iv
            for iv in intervals
            if iv["at"] <= point["at"] < (iv["until"] or datetime.max)
        )
        return max(
            (iv["amount"] for iv in covering if iv["key"] == point["key"]), default=None
        )

    intervals_df = make_df(
        spark, POINT_SCHEMA | {"until": "timestamp_ntz"}, intervals
    ).withColumnRenamed("at", "since")
    bounds = ("since", "until")
    result = max_over_covering_intervals(
        make_df(spark, POINT_SCHEMA, points),
        intervals_df,
        ["key"],
        "at",
        bounds,
        "amount",
    )
    assert_same_rows(
        result,
        [(point["key"], point["at"], compute_expected_max(point)) for point in points],
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    node_pairs = [
        *((n, n + 1) for n in range(300)),
        *((1000, n) for n in range(1000, 1050)),
        (-1, -2),
        (-2, -1),
    ]
    edges = make_df(
        spark,
        {"node": "int", "other": "int"},
        ({"node": a, "other": b} for a, b in node_pairs),
    )
    components = (
        connected_components(edges)
        .groupBy("component")
        .agg(F.min("node"), F.count("*"))
    )
    assert sorted(row[1:] for row in components.collect()) == [
        (-2, 2),
        (0, 301),
        (1000, 50),
    ]
