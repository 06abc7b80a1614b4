"""Skew-safe time series operations that avoid shuffling all of a hot key's rows to one task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.clock import epoch_micros, epoch_seconds
from fleetpulse.operators.joins import skew_safe_join
from fleetpulse.session import create_literal_df
from fleetpulse.sources.scratch import materialize

# An aggregate function that can merge its own partial results (sum, min or max), and its input column.
RunningAggregate = tuple[Callable[[str], Column], Column]

# A key is hot when its row count exceeds both this threshold and total rows / MAX_HOT_KEYS.
MIN_HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 100_000
# Up to this many steps (right-side rows of an as-of join) per key, a range join is faster than sorting.
MAX_DIRECT_STEPS = 256
_TOP_LEVEL = 62


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    aggregates: Mapping[str, RunningAggregate],
    *,
    inclusive: bool = True,
    backward: bool = False,
    min_heavy_rows: int = MIN_HOT_KEY_ROWS,
) -> DataFrame:
    """Add running aggregates per key in time order, or in reverse order if `backward`.

    Regular keys use a plain window. Hot keys are bucketed by second, and each bucket is seeded with
    the aggregate of the preceding buckets; those seeds are in turn computed from hourly buckets.
    Regardless of key size, a window then spans at most a million distinct timestamps, 3,600
    one-second buckets, or the key's hourly buckets.

    An inclusive aggregate covers all rows up to and including the current timestamp. An exclusive
    one covers only preceding rows and requires unique timestamps within a key. Keys and timestamps
    must not be null.
    """
    rows = materialize(rows, "timeline").withColumns(
        {name: value for name, (_, value) in aggregates.items()}
    )
    scan = _PrefixScan(
        keys, {name: agg_fn for name, (agg_fn, _) in aggregates.items()}, backward
    )
    hot_keys_df = _find_hot_keys(rows, keys, min_heavy_rows)
    if hot_keys_df is None:
        return scan.along(rows, time, inclusive)

    regular_df, hot_df = (
        rows.join(F.broadcast(hot_keys_df), [*keys], how) for how in ("anti", "semi")
    )
    hot_df = hot_df.withColumn("_second", epoch_seconds(time))
    second_totals_df = scan.totals(hot_df, "_second").withColumn(
        "_hour", F.expr("floor(_second / 3600)")
    )
    hour_prefix_df = scan.along(
        scan.totals(second_totals_df, "_hour"), "_hour", inclusive=False
    )
    second_prefix_df = scan.resumed(
        second_totals_df, "_second", "_hour", hour_prefix_df, inclusive=False
    )
    hot_result_df = scan.resumed(hot_df, time, "_second", second_prefix_df, inclusive)
    return (
        scan.along(regular_df, time, inclusive)
        .unionByName(hot_result_df)
        .selectExpr(*rows.columns)
    )


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], min_rows: int
) -> DataFrame | None:
    """Return the hot keys (fewer than `MAX_HOT_KEYS` by definition), or None if there are none."""
    key_counts_df = rows.groupBy(*keys).count()
    relative_threshold = rows.agg(F.count("*")).scalar() / MAX_HOT_KEYS
    hot_keys_df = key_counts_df.filter(
        F.col("count") > F.greatest(relative_threshold, F.lit(min_rows))
    ).drop("count")
    hot_keys = [key.asDict() for key in hot_keys_df.collect()]
    return (
        create_literal_df(rows.sparkSession, dict(hot_keys_df.dtypes), hot_keys)
        if hot_keys
        else None
    )


@dataclass(frozen=True)
class _PrefixScan:
    """The stages of a running aggregation. Each aggregate in `folds` reads and replaces its named column."""

    keys: Sequence[str]
    folds: Mapping[str, Callable[[str], Column]]
    backward: bool

    def totals(self, rows: DataFrame, bucket_col: str) -> DataFrame:
        """Aggregate to one row per key and time bucket."""
        agg_cols = (agg_fn(name).alias(name) for name, agg_fn in self.folds.items())
        return rows.groupBy(bucket_col, *self.keys).agg(*agg_cols)

    def along(
        self, rows: DataFrame, order_col: str, inclusive: bool, *bucket_cols: str
    ) -> DataFrame:
        """Compute running aggregates per key, or per key and bucket if `bucket_cols` is given."""
        sort_order = F.desc_nulls_first if self.backward else F.asc_nulls_first
        window = Window.partitionBy(*bucket_cols, *self.keys).orderBy(
            sort_order(order_col)
        )
        if not inclusive:
            window = window.rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumns(
            {name: agg_fn(name).over(window) for name, agg_fn in self.folds.items()}
        )

    def resumed(
        self,
        rows: DataFrame,
        order_col: str,
        bucket_col: str,
        prefix_df: DataFrame,
        inclusive: bool,
    ) -> DataFrame:
        """Compute running aggregates within each bucket, seeded with that bucket's row in `prefix_df`."""
        seeded_df = rows.unionByName(prefix_df, allowMissingColumns=True)
        return (
            self.along(seeded_df, order_col, inclusive, bucket_col)
            .filter(f"{order_col} IS NOT NULL")
            .drop(bucket_col)
        )


def as_of_join(
    rows: DataFrame,
    steps: DataFrame,
    keys: Sequence[str],
    time: str,
    step_time: str,
    *,
    forward: bool = False,
    max_direct_steps: int = MAX_DIRECT_STEPS,
) -> DataFrame:
    """Left join each row to its key's latest record in `steps` at or before the row's timestamp.

    With `forward`, match the earliest record at or after it instead. `step_time` must be unique
    within a key. Each input row appears exactly once, with nulls if it has no match.
    """
    steps = materialize(steps, "steps")
    hot_keys_df = (
        steps.groupBy(*keys)
        .count()
        .filter(F.col("count") > max_direct_steps)
        .drop("count")
    )
    if hot_keys_df.isEmpty():
        return _as_of_join_by_range(rows, steps, keys, time, step_time, forward)

    rows, hot_keys_df = materialize(rows, "as-of-rows"), materialize(
        hot_keys_df, "long-timelines"
    )
    range_joined_df, sort_joined_df = (
        join_fn(
            *(skew_safe_join(df, hot_keys_df, keys, how) for df in (rows, steps)),
            keys,
            time,
            step_time,
            forward,
        )
        for join_fn, how in (
            (_as_of_join_by_range, "anti"),
            (_as_of_join_by_sort, "semi"),
        )
    )
    return range_joined_df.unionByName(sort_joined_df)


def _as_of_join_by_range(rows, steps, keys, time, step_time, forward) -> DataFrame:
    """Join keys with few steps using an equi-join with a range condition on each validity interval."""
    row_ts = F.col(time)
    step_ts = F.col(step_time)
    bound_ts = F.col("_limit")
    window = Window.partitionBy(*keys).orderBy(step_ts.desc() if forward else step_ts)
    intervals_df = steps.withColumn("_limit", F.lead(step_time).over(window))
    step_applies, within_bound = (
        (row_ts <= step_ts, row_ts > bound_ts)
        if forward
        else (row_ts >= step_ts, row_ts < bound_ts)
    )
    range_condition = step_applies & (bound_ts.isNull() | within_bound)
    return skew_safe_join(rows, intervals_df, keys, "left", range_condition).drop(
        "_limit"
    )


def _as_of_join_by_sort(rows, steps, keys, time, step_time, forward) -> DataFrame:
    """Join keys with many steps: union steps with distinct lookup times, then forward- or backward-fill."""
    payload_cols = [
        step_time,
        *(name for name in steps.columns if name not in (*keys, step_time)),
    ]
    lookup_times_df = rows.select(*keys, time).dropna().distinct()
    step_structs_df = steps.select(
        *keys, F.col(step_time).alias(time), F.struct(*payload_cols).alias("_step")
    )
    nearest_agg = {"_nearest": (F.min if forward else F.max, F.col("_step"))}
    combined_df = step_structs_df.unionByName(lookup_times_df, allowMissingColumns=True)
    matches_df = with_running_aggregates(
        combined_df, keys, time, nearest_agg, backward=forward
    ).filter("_step IS NULL")
    return skew_safe_join(
        rows, matches_df.select(*keys, time, "_nearest.*"), [*keys, time], "left"
    )


def max_over_covering_intervals(
    points_df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    time: str,
    bound_cols: tuple[str, str],
    value_col: str,
) -> DataFrame:
    """For each distinct point, return the maximum `value_col` over its key's intervals that contain it.

    `bound_cols` names the inclusive start and exclusive end columns; a null end is unbounded.
    Points are never joined directly to intervals. As in a segment tree, each interval is split into
    aligned blocks of 2^level microseconds, and each point looks up the one block per level that
    contains it, so the cost stays linear regardless of how many intervals overlap.
    """
    level = F.explode(F.sequence(F.lit(0), F.lit(_TOP_LEVEL))).alias("_level")
    start, end = (epoch_micros(bound) for bound in bound_cols)
    block_keys = [*keys, "_level", "_block"]
    block_max_df = (
        intervals_df.withColumns(
            {"_start": start, "_end": F.coalesce(end, F.lit(2**_TOP_LEVEL))}
        )
        .select("*", level)
        .selectExpr(
            "*",
            "-shiftright(-_start, _level) AS _first",
            "shiftright(_end, _level) AS _stop",
        )
        .filter("_first < _stop")
        .selectExpr(
            "*",
            "explode(array(if(_first % 2 != 0, _first, NULL), if(_stop % 2 != 0, _stop - 1, NULL)))"
            " AS _block",
        )
        .filter("_block IS NOT NULL")
        .groupBy(*block_keys)
        .agg(F.max(value_col).alias(value_col))
    )
    point_blocks_df = (
        points_df.select(*keys, time, epoch_micros(time).alias("_at"))
        .select("*", level)
        .withColumn("_block", F.expr("shiftright(_at, _level)"))
    )
    joined_df = skew_safe_join(point_blocks_df, block_max_df, block_keys, "left")
    return joined_df.groupBy(*keys, time).agg(F.max(value_col).alias(value_col))
