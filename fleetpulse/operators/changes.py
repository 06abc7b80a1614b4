"""Change data capture (CDC): compute, apply and revert row-level changes between table snapshots.

Snapshots are multisets. Each table has a write timestamp column that is excluded from comparison.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.operators.events import EVENT_KEY, split_by_hash
from fleetpulse.operators.joins import sum_by_key
from fleetpulse.schemas import DEVICE_KEY, SILVER
from fleetpulse.sources.scratch import materialize

INSERT = "insert"
DELETE = "delete"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
ERASE = "erase"
# A change group is the set of rows in a silver partition that were ingested together.
_CHANGE_GROUP_COLUMNS = ["event_date", "tenant_id", "_source_ingest_ts"]


def with_change_type(df: DataFrame, change_type: str) -> DataFrame:
    """Prepend a constant `change_type` column."""
    return df.select(F.lit(change_type).alias("change_type"), "*")


def row_changes(
    before: DataFrame, after: DataFrame, timestamp_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Diff two snapshots into rows with a `change_type` of delete or insert, using null-safe equality.

    Changes with the same values in the `by` columns end up in the same partition.
    """
    signed_rows = before.withColumn("_sign", F.lit(-1)).unionByName(
        after.withColumn("_sign", F.lit(1))
    )
    return (
        (signed_rows.repartition(*by) if by else signed_rows)
        .groupBy(*before.drop(timestamp_col).columns)
        .agg(
            F.sum("_sign").alias("_net"),
            F.expr(f"min(if(_sign < 0, {timestamp_col}, NULL)) AS _before"),
            F.expr(f"min(if(_sign > 0, {timestamp_col}, NULL)) AS _after"),
        )
        .withColumn(timestamp_col, F.expr("if(_net < 0, _before, _after)"))
        .selectExpr(
            f"explode(array_repeat(if(_net < 0, '{DELETE}', '{INSERT}'), int(abs(_net)))) AS change_type",
            *before.columns,
        )
    )


def event_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute `row_changes` for silver. One delete and one insert of an event become update pre/postimages."""
    timestamp_col = "_processed_timestamp"
    keys = [*EVENT_KEY, "_content"]
    # Rows with a null event ID never form updates, so salt them with a content hash to avoid window skew.
    content_hash = F.when(
        F.isnull("event_id"),
        F.xxhash64(*(name for name in SILVER if name != timestamp_col)),
    )
    changes = row_changes(
        *(df.withColumn("_content", content_hash) for df in (before, after)),
        timestamp_col,
        by=keys,
    )
    event_window = Window.partitionBy(*keys)
    is_delete = F.col("change_type") == DELETE
    is_update = (F.count("event_id").over(event_window) == 2) & (
        F.count_if(is_delete).over(event_window) == 1
    )
    image_type = F.when(is_delete, PREIMAGE).otherwise(POSTIMAGE)
    change_type = F.when(is_update, image_type).otherwise(F.col("change_type"))
    return changes.withColumn("change_type", change_type).drop("_content")


def sparse_event_changes(
    before: DataFrame, after: DataFrame, shared_hashes: DataFrame
) -> DataFrame:
    """Compute `event_changes` for mostly disjoint snapshots, shuffling only the overlap.

    `shared_hashes` must contain every `EVENT_HASH` present in both snapshots, and may be a superset.
    """
    (before_overlap, removed), (after_overlap, added) = (
        split_by_hash(df, shared_hashes) for df in (before, after)
    )
    return (
        event_changes(before_overlap, after_overlap)
        .unionByName(with_change_type(removed, DELETE))
        .unionByName(with_change_type(added, INSERT))
    )


def split_removed_and_added(
    changes: DataFrame, columns: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split changes into removed rows (deletes, preimages) and added rows (inserts, postimages)."""
    return tuple(
        changes.filter(F.col("change_type").isin(*change_types)).select(*columns)
        for change_types in ((DELETE, PREIMAGE), (INSERT, POSTIMAGE))
    )


def revert_changes(
    snapshot: DataFrame, changes: DataFrame, timestamp_col: str
) -> DataFrame:
    """Reconstruct `snapshot` as it was before `changes` were applied."""
    removed, added = split_removed_and_added(changes, snapshot.columns)
    return (
        row_changes(added, snapshot.union(removed), timestamp_col)
        .filter(F.col("change_type") == INSERT)
        .drop("change_type")
    )


def revert_event_changes(
    snapshot: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Run `revert_changes` for silver, returning (rows to keep, rows to replace, restored rows).

    Row counts resolve most change groups: a group with no added rows keeps all its rows, and a
    previously empty group keeps none. Only the remaining groups are compared row by row.
    """
    removed, added = split_removed_and_added(changes, _CHANGE_GROUP_COLUMNS)
    count_inputs = {"stored": snapshot, "removed": removed, "added": added}
    group_counts = sum_by_key(
        _CHANGE_GROUP_COLUMNS,
        *(
            df.selectExpr(*_CHANGE_GROUP_COLUMNS, f"1 AS {name}")
            for name, df in count_inputs.items()
        ),
    )
    group_key = F.struct(*_CHANGE_GROUP_COLUMNS)
    was_empty = F.expr("stored + removed = added AS was_empty")
    groups_with_additions = materialize(
        group_counts.filter("added > 0").select(group_key.alias("_lot"), was_empty),
        "lots",
    )
    join_condition = group_key == F.col("_lot")
    restored = revert_changes(
        snapshot.join(
            groups_with_additions.filter("NOT was_empty"), join_condition, "semi"
        ),
        changes.join(groups_with_additions.filter("was_empty"), join_condition, "anti"),
        "_processed_timestamp",
    )
    return (
        snapshot.join(groups_with_additions, join_condition, "anti"),
        snapshot.join(groups_with_additions, join_condition, "semi"),
        restored,
    )


def roll_forward_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a single write's `changes` to `snapshot`, which may already reflect any subset of them."""
    removed, added = split_removed_and_added(changes, snapshot.columns)
    return snapshot.exceptAll(removed.union(added)).union(added)


def build_erasure_tombstones(requests: DataFrame) -> DataFrame:
    """Build tombstones that tell consumers to erase a device, or a whole tenant if `device_id` is null.

    Tombstones contain only SHA-256 hashes of the IDs, so they do not retain any erased values.
    """
    columns = (
        (
            f"sha2({name}, 256) AS {name}"
            if name in DEVICE_KEY
            else f"CAST(NULL AS {dtype}) AS {name}"
        )
        for name, dtype in SILVER.items()
    )
    return requests.selectExpr(f"'{ERASE}' AS change_type", *columns).distinct()
