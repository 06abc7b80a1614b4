"""Join helpers that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on `keys` and an optional extra condition, keeping the left side's key columns.

    Adaptive query execution splits a skewed partition only if both sides are shuffled for the join
    itself and nothing downstream reuses that partitioning. An input that was just aggregated by the
    same keys silently disables this. Also joining on a hash of the keys keeps it enabled. No broadcast
    hint is applied, so Spark broadcasts a side only after determining that it is small.
    """
    key_aliases = {key: f"_right_{key}" for key in keys}
    on = [F.xxhash64(*key_aliases) == F.xxhash64(*key_aliases.values())]
    on += [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        on.append(condition)
    return left.join(right.withColumnsRenamed(key_aliases), on, how).drop(
        *key_aliases.values()
    )


def broadcast_if(is_small: bool, df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `is_small`. Spark's own threshold ignores the size of the other join side."""
    return df.hint("broadcast") if is_small else df


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum the non-key columns of `dfs` per key, including null keys. Missing counts default to 0.

    This replaces a full outer join of counts with a single aggregation.
    """
    unioned = dfs[0]
    for df in dfs[1:]:
        unioned = unioned.unionByName(df, allowMissingColumns=True)
    count_columns = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *(F.expr(f"coalesce(sum({n}), 0) AS {n}") for n in count_columns)
    )
