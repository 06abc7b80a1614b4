"""Minimum covariance determinant estimates for many groups at once, with built-in functions only.

The estimate is the mean and covariance of the most compact `COVERAGE` of a group. It is sought by
concentration steps (Rousseeuw and Van Driessen, 1999): take the rows nearest to the estimate, and
estimate again from those. No step raises the determinant. A ridge keeps the covariance regular
where most rows agree in a coordinate (Boudt, Rousseeuw, Vanduffel and Verdonck, 2020).

A step does not sort a group. It adds up moments in thin shells of equal distance, a few hundred rows
however large the group is, and then takes shells from the inside until it has enough.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.operators.joins import skew_safe_join
from fleetpulse.sources.scratch import materialize

COVERAGE = 0.75
# The search ends when no log determinant falls by more than this.
TOLERANCE = 0.02
MAX_STEPS = 25
# Shells for each factor e of the squared distance.
SHELLS = 32


def chi_square_cdf(value: float, freedom: int) -> float:
    """By the series of the incomplete gamma function."""
    shape, x = freedom / 2, value / 2
    term = total = math.exp(shape * math.log(x) - x - math.lgamma(shape + 1))
    for k in count(1):
        term *= x / (shape + k)
        if total + term == total:
            return total
        total += term


def chi_square_quantile(share: float, freedom: int) -> float:
    low, high = 0.0, 100.0 + 10 * freedom
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, freedom) < share else (low, middle)
        )
    return high


def squared_mahalanobis(size: int) -> Column:
    """The squared Mahalanobis distance of the array `x` under the columns of an estimate."""
    terms = (
        f"{1 + (i != j)} * inverse_{i}_{j} * (x[{i}] - mean_{i}) * (x[{j}] - mean_{j})"
        for i, j in _upper_triangle_indices(size)
    )
    return F.abs(F.expr(" + ".join(terms)))


def estimate(
    vectors: DataFrame, least_deviations: Sequence[float], min_rows: int
) -> DataFrame:
    """An estimate for each `group` with at least `min_rows` arrays `x`.

    Its columns are `group`, `log_determinant`, `mean_i`, and `inverse_i_j` for i <= j. The squares
    of `least_deviations` are the ridge. The search starts both from the plain estimate and from a
    sphere around the medians, and the smaller determinant wins.
    """
    size = len(least_deviations)
    # The inner part of a normal distribution has a covariance that is smaller by this factor.
    consistency = COVERAGE / chi_square_cdf(
        chi_square_quantile(COVERAGE, size), size + 2
    )
    current = materialize(
        _invert_covariance(
            _initial_estimates(vectors, size, min_rows), least_deviations
        ),
        "estimates",
    )
    for _ in range(MAX_STEPS):
        concentrated = _concentration_step(vectors, current, size)
        current = materialize(
            _invert_covariance(concentrated, least_deviations, consistency), "estimates"
        )
        if current.filter(
            F.col("before") - F.col("log_determinant") > TOLERANCE
        ).isEmpty():
            break
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.round("log_determinant", 9), "start")
    )
    return materialize(
        current.withColumn("rank", rank)
        .filter("rank = 1")
        .drop("rank", "start", "before"),
        "estimates",
    )


def _upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(size), 2))


def _moment_expressions(size: int) -> dict[str, str]:
    """The names of the first and second moments, and what each is the mean of."""
    return {f"mean_{i}": f"x[{i}]" for i in range(size)} | {
        f"product_{i}_{j}": f"x[{i}] * x[{j}]" for i, j in _upper_triangle_indices(size)
    }


def _initial_estimates(vectors: DataFrame, size: int, min_rows: int) -> DataFrame:
    # Rounding bounds the number of values that a median has to count.
    medians = [f"median(rint(x[{i}] * 100) / 100) AS median_{i}" for i in range(size)]
    means = [
        f"avg({value}) AS {name}" for name, value in _moment_expressions(size).items()
    ]
    point = [f"median_{i}" for i in range(size)] + [
        f"median_{i} * median_{j}" for i, j in _upper_triangle_indices(size)
    ]
    names = ", ".join(_moment_expressions(size))
    return (
        vectors.groupBy("group")
        .agg(*map(F.expr, ["count(*) AS rows", *medians, *means]))
        .filter(F.col("rows") >= min_rows)
        .selectExpr(
            "group",
            "double(NULL) AS before",
            f"stack(2, 'plain', {names}, 'medians', {', '.join(point)}) AS (start, {names})",
        )
    )


def _concentration_step(
    vectors: DataFrame, estimates: DataFrame, size: int
) -> DataFrame:
    """The moments of the rows nearest to each estimate. The outermost shell counts in part."""
    moments = _moment_expressions(size)
    # A start is not the estimate of any subset, so its determinant says nothing about progress.
    before = F.expr("if(before IS NULL, double('inf'), log_determinant)")
    shells = (
        skew_safe_join(vectors, estimates, ["group"])
        .groupBy(
            "group",
            "start",
            F.floor(SHELLS * F.log(squared_mahalanobis(size) + 1e-3)).alias("shell"),
        )
        .agg(
            F.max(before).alias("before"),
            F.count("*").alias("rows"),
            *(
                F.expr(f"sum({value}) / count(*) AS {name}")
                for name, value in moments.items()
            ),
        )
    )
    search = Window.partitionBy("group", "start")
    inside = F.sum("rows").over(search.orderBy("shell")) - F.col("rows")
    wanted = F.ceil(COVERAGE * F.sum("rows").over(search))
    return (
        shells.withColumn("taken", F.least("rows", wanted - inside))
        .filter("taken > 0")
        .groupBy("group", "start")
        .agg(
            F.max("before").alias("before"),
            *(
                F.expr(f"sum(taken * {name}) / sum(taken) AS {name}")
                for name in moments
            ),
        )
    )


def _invert_covariance(
    moments: DataFrame, least_deviations: Sequence[float], scale: float = 1.0
) -> DataFrame:
    """From moments to the inverse covariance and its log determinant, by the sweep operator."""
    size = len(least_deviations)
    carried = ["group", "start", "before", *(f"mean_{i}" for i in range(size))]

    def entry(i: int, j: int) -> str:
        return f"inverse_{min(i, j)}_{max(i, j)}"

    def swept(i: int, j: int, k: int) -> str:
        if k in (i, j):
            return f"{-1 if i == j else entry(i, j)} / {entry(k, k)}"
        return f"{entry(i, j)} - {entry(i, k)} * {entry(k, j)} / {entry(k, k)}"

    covariance = (
        f"{scale}D * (product_{i}_{j} - mean_{i} * mean_{j}) + {(i == j) * least_deviations[i] ** 2}D AS {entry(i, j)}"
        for i, j in _upper_triangle_indices(size)
    )
    matrix = moments.selectExpr(*carried, "0D AS log_determinant", *covariance)
    for k in range(size):
        matrix = matrix.selectExpr(
            *carried,
            f"log_determinant + ln({entry(k, k)}) AS log_determinant",
            *(
                f"{swept(i, j, k)} AS {entry(i, j)}"
                for i, j in _upper_triangle_indices(size)
            ),
        )
    return matrix.selectExpr(
        *carried,
        "log_determinant",
        *(f"-{entry(i, j)} AS {entry(i, j)}" for i, j in _upper_triangle_indices(size)),
    )
