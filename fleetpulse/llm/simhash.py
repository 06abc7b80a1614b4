"""Near-duplicate document detection with SimHash (Charikar, 2002)."""

from collections.abc import Iterable, Iterator
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetpulse.llm.documents import content_hash, filter_by_doc_keys, text_bytes
from fleetpulse.llm.pivots import find_edges_within_radius
from fleetpulse.llm.workers import split_into_blocks, prepare_workers, to_python_objects
from fleetpulse.operators.graph import connected_components
from fleetpulse.operators.joins import skew_safe_join
from fleetpulse.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Small enough that a batch's per-bit counts fit in uint16.
_SHINGLES_PER_BATCH = 50_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z are lowercased. A text shorter than one shingle
    is treated as a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), _SHINGLES_PER_BATCH
    ):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        n_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `content_hash`, `fingerprint`, near-duplicate `group` and `component_id`.

    Fingerprints within Hamming distance `max_distance` share an edge, and each `group` is a connected
    component. `component_id` is the group's minimum `doc_id`, null only if all its ids are null. Texts
    with no words get no special handling. Each distinct fingerprint is searched only once, regardless
    of how many duplicates share it.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance)
    return skew_safe_join(
        grouped,
        grouped.groupBy("group").agg(F.min("doc_id").alias("component_id")),
        ["group"],
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's `doc_id`, `content_hash`, `fingerprint` and near-duplicate `group`."""
    prepare_workers(docs.sparkSession)

    def compute_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            fingerprints = [
                fingerprint(text, shingle_words)
                for text in to_python_objects(block["text"])
            ]
            yield block.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    texts = docs.select("doc_id", content_hash(), text_bytes().alias("text"))
    schema = f"doc_id {texts.dtypes[0][1]}, content_hash long, fingerprint long"
    rows = materialize(texts.mapInArrow(compute_fingerprints, schema), "fingerprints")
    labels = connected_components(
        find_edges_within_radius(rows, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return skew_safe_join(rows, labels, ["fingerprint"], "left").select(
        *rows.columns, F.coalesce("component", "fingerprint").alias("group")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the minimum `doc_id`, with all its columns.

    Null ids sort last. Ties are broken by content hash.
    """
    duplicate_keys = materialize(
        _find_duplicate_keys(_assign_groups(docs, shingle_words, max_distance)),
        "surplus",
    )
    unique_docs = filter_by_doc_keys(docs, duplicate_keys, "anti")
    tied_keys = duplicate_keys.filter("is_first")
    if tied_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_doc_keys(docs, tied_keys, "semi")
        .select(
            F.struct("doc_id", content_hash()).alias("key"), F.struct("*").alias("row")
        )
        .groupBy("key")
        .agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
        .select("row.*")
    )


def _find_duplicate_keys(groups: DataFrame) -> DataFrame:
    """Return the (`doc_id`, `content_hash`) keys with rows to drop. A key that `is_first` in its group keeps one."""
    keys = materialize(
        groups.groupBy("group", "doc_id", "content_hash").count(), "group-members"
    )
    sort_key = F.struct(
        F.isnull("doc_id").alias("is_anonymous"), "doc_id", "content_hash"
    )
    min_keys = (
        keys.groupBy("group")
        .agg(F.min(sort_key).alias("first"), F.sum("count").alias("rows"))
        .filter("rows > 1")
    )
    return (
        skew_safe_join(keys, min_keys, ["group"])
        .withColumn("is_first", sort_key == F.col("first"))
        .filter("count > 1 OR NOT is_first")
        .select("doc_id", "content_hash", "is_first")
    )
