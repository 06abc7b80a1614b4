"""Assign table partitions to write tasks."""

import math
from collections.abc import Hashable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import create_literal_df

TASK_COLUMN = "_task"
# Number of events a task can sort in memory with headroom.
ROWS_PER_TASK = 250_000

_TASK_ASSIGNMENT_SCHEMA = {"_partition": "bigint", "_first": "int", "_width": "int"}


def as_is(rows: DataFrame) -> DataFrame:
    """Return `rows` unchanged. Use this layout for data that is already partitioned for writing."""
    return rows


def bin_pack(sizes: Mapping[Hashable, int], capacity: float) -> list[list]:
    """Pack keys, in order, into bins of total size at most `capacity`. An oversized key gets its own bin."""
    bins, remaining_capacity = [], -1
    for key, size in sizes.items():
        if size > remaining_capacity:
            bins.append([])
            remaining_capacity = capacity
        bins[-1].append(key)
        remaining_capacity -= size
    return bins


def repartition_by_size(
    rows: DataFrame, partition_hash: Column, sizes: Mapping[int, int], salt_hash: Column
) -> DataFrame:
    """Repartition by a task ID added as `TASK_COLUMN`. `sizes` maps each `partition_hash` to its row count.

    Small partitions share a task, and large ones are split across several tasks by `salt_hash`.
    Unlike a rebalance, this colocates rows that match on both hashes.
    """
    spark = rows.sparkSession
    capacity = min(
        ROWS_PER_TASK, sum(sizes.values()) / spark.sparkContext.defaultParallelism
    )
    assignments, num_tasks = [], 0
    for bin_keys in bin_pack(dict(sorted(sizes.items())), capacity):
        num_splits = math.ceil(sum(sizes[key] for key in bin_keys) / ROWS_PER_TASK)
        assignments += [
            dict(zip(_TASK_ASSIGNMENT_SCHEMA, (key, num_tasks, num_splits)))
            for key in bin_keys
        ]
        num_tasks += num_splits
    task_id = F.coalesce(F.col("_first") + F.pmod(salt_hash, F.col("_width")), F.lit(0))
    return (
        rows.join(
            F.broadcast(create_literal_df(spark, _TASK_ASSIGNMENT_SCHEMA, assignments)),
            partition_hash == F.col("_partition"),
            "left",
        )
        .select(*rows.columns, task_id.cast("int").alias(TASK_COLUMN))
        .repartitionById(max(num_tasks, 1), TASK_COLUMN)
    )
