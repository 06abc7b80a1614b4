"""Statistical column expressions shared across reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The guaranteed rank error is at most n/10000; targeting half of that leaves a margin for rounding.
PERCENTILE_ACCURACY = 20_000


def percent(numerator: str, denominator: Column | str) -> Column:
    """Return 100 * numerator / denominator, or null if the denominator is 0."""
    return F.try_divide(F.col(numerator) * 100.0, denominator)


def percentiles(column: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Return one aliased approximate percentile per quantile. Spark computes them all from a single sketch."""
    quantiles_sql = ", ".join(f"{quantile}D" for quantile in quantiles.values())
    percentile_sql = (
        f"percentile_approx({column}, array({quantiles_sql}), {PERCENTILE_ACCURACY})"
    )
    return [
        F.expr(f"{percentile_sql}[{index}] AS {name}")
        for index, name in enumerate(quantiles)
    ]


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"if(abs({column}) < double('inf'), {column}, NULL)")
