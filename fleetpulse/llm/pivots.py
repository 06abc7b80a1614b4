"""Link 64-bit fingerprints within a Hamming radius, using a table of distances to pivots.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a lower
bound on the distance between them. The table is used both to prune candidate pairs and to generate them.

The first pivot is the origin. Each family of three further pivots differs from it only within one
group of four bits, so the family's distances, minus the distance to the origin, depend only on those bits.
Fingerprints within radius r therefore differ in at most r of the 16 families. A cell is a bucket of
fingerprints that match outside a chosen set of free families, and every close pair shares some cell.
Oversized cells are split recursively in the same way until only r families are free, which bounds a
cell at 16^r fingerprints regardless of data density.
"""

import random
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.workers import offsets, prepare_workers
from fleetpulse.operators.joins import skew_safe_join
from fleetpulse.session import spread
from fleetpulse.sources.scratch import materialize

FAMILIES = 16
# The distances to these three bit masks uniquely identify each 4-bit value.
FAMILY_BIT_FLIPS = (0b0111, 0b1011, 0b1101)
# Number of random pivots. They are far apart, so they prune the most pairs.
FAR_PIVOTS = 31
# Cells with more fingerprints than this are split.
CELL_SPLIT_THRESHOLD = 128
# Rows of a cell's distance table per batch of pairwise comparisons.
_ROWS_PER_BATCH = 64


def _choose_pivots() -> np.ndarray:
    rng = random.Random(0)
    origin, *far_pivots = (rng.getrandbits(64) for _ in range(1 + FAR_PIVOTS))
    near_pivots = [
        origin ^ mask << 4 * family
        for family in range(FAMILIES)
        for mask in FAMILY_BIT_FLIPS
    ]
    return np.array([origin, *near_pivots, *far_pivots], np.uint64).view(np.int64)


PIVOTS = _choose_pivots()


def pivot_table(fingerprints: DataFrame) -> DataFrame:
    """Return each distinct `fingerprint` with its Hamming `distances` to the pivots."""
    distance_exprs = ", ".join(
        f"tinyint(bit_count(fingerprint ^ {pivot}L))" for pivot in PIVOTS
    )
    return (
        fingerprints.select("fingerprint")
        .distinct()
        .selectExpr("*", f"array({distance_exprs}) AS distances")
    )


def find_edges_within_radius(
    fingerprints: DataFrame, radius: int, crowded: int = CELL_SPLIT_THRESHOLD
) -> DataFrame:
    """Return edges (`node`, `other`) with the same connected components as all pairs within `radius`.

    Each cell emits a spanning forest of its close pairs, so it has fewer edges than fingerprints.
    """
    if not 0 <= radius < FAMILIES:
        raise ValueError(f"the radius must be from 0 to {FAMILIES - 1}")
    prepare_workers(fingerprints.sparkSession)
    distances = materialize(pivot_table(fingerprints), "pivot-table")
    pending = spread(distances).selectExpr(
        "*", "0L AS cell", f"sequence(0, {FAMILIES - 1}) AS free"
    )
    must_split = (F.col("members") > crowded) & (F.size("free") > radius)
    leaf_cells = []
    while not leaf_cells or not pending.isEmpty():
        cells = materialize(
            _drop_singleton_cells(_split_cells(pending, radius)), "pivot-cells"
        )
        leaf_cells.append(cells.filter(~must_split))
        pending = cells.filter(must_split)

    return (
        reduce(DataFrame.union, leaf_cells)
        .groupBy("cell")
        .agg(F.collect_list(F.struct("fingerprint", "distances")).alias("rows"))
        .mapInArrow(
            lambda batches: _link_cells(batches, radius), "node long, other long"
        )
    )


def _split_cells(cells: DataFrame, radius: int) -> DataFrame:
    """Split each cell's free families round-robin into r + 2 groups, with a subcell per combination of r groups."""
    num_groups = radius + 2
    group_masks = [
        sum(1 << group for group in subset)
        for subset in combinations(range(num_groups), radius)
    ]
    signature_exprs = (
        " + ".join(
            f"{8**k} * (distances[{1 + 3 * family + k}] - distances[0])"
            for k in range(3)
        )
        for family in range(FAMILIES)
    )
    return (
        cells.withColumn("signatures", F.expr(f"array({', '.join(signature_exprs)})"))
        .withColumn("choice", F.explode(F.lit(group_masks)))
        .withColumn(
            "free",
            F.expr(
                f"filter(free, (family, place) -> getbit(choice, place % {num_groups}) = 1)"
            ),
        )
        .withColumn(
            "fixed",
            F.expr(
                "filter(signatures, (signature, family) -> NOT array_contains(free, family))"
            ),
        )
        .select(
            "fingerprint",
            "distances",
            F.xxhash64("cell", "choice", "fixed").alias("cell"),
            "free",
        )
    )


def _drop_singleton_cells(cells: DataFrame) -> DataFrame:
    """Drop single-row cells and add the cell size as `members`."""
    cell_sizes = (
        cells.groupBy("cell").agg(F.count("*").alias("members")).filter("members > 1")
    )
    return skew_safe_join(cells, materialize(cell_sizes, "cell-sizes"), ["cell"])


def _link_cells(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch["rows"].flatten()
        fingerprints = rows.field("fingerprint").to_numpy()
        distances = (
            rows.field("distances").flatten().to_numpy().reshape(-1, len(PIVOTS))
        )
        bounds = offsets(batch["rows"].value_lengths().to_numpy())
        roots = fingerprints.copy()
        for cell in map(slice, bounds, bounds[1:]):
            pairs = find_close_pairs(fingerprints[cell], distances[cell], radius)
            roots[cell] = fingerprints[cell][
                _component_roots(cell.stop - cell.start, pairs)
            ]
        is_non_root = roots != fingerprints
        yield pa.record_batch(
            {"node": fingerprints[is_non_root], "other": roots[is_non_root]}
        )


def find_close_pairs(
    fingerprints: np.ndarray, distances: np.ndarray, radius: int
) -> np.ndarray:
    """Return row index pairs within `radius`, pruning by pivot distances before checking the exact distance."""
    pairs = []
    for start in range(0, len(distances), _ROWS_PER_BATCH):
        lower_bounds = np.abs(
            distances[start : start + _ROWS_PER_BATCH, None] - distances[start:]
        ).max(axis=2)
        candidates = np.argwhere(np.triu(lower_bounds <= radius, 1)) + start
        left, right = fingerprints.view(np.uint64)[candidates].T
        pairs.append(candidates[np.bitwise_count(left ^ right) <= radius])
    return np.concatenate(pairs)


def _component_roots(num_rows: int, pairs: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component."""
    roots, (left, right) = np.arange(num_rows), pairs.T
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, left, roots[right])
        np.minimum.at(roots, right, roots[left])
        roots = roots[roots]
    return roots
