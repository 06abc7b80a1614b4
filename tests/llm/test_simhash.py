"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fleetpulse.llm import pivots, simhash
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    split_lowercase_words,
    generate_text,
    table,
    with_edge_case_rows,
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def compute_reference_fingerprint(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def find_close_pairs_brute_force(fingerprints, radius: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def test_groups_match_brute_force_on_duplicates_edits_and_edge_cases(spark):
    original = generate_text(1, 1500)
    edits = [f"{original} {generate_text(seed, seed % 12)}" for seed in range(60)]
    rows = with_edge_case_rows(
        [
            generate_text(2, 50),
            original.upper(),
            *edits,
            *(generate_text(seed, 30) for seed in range(100, 130)),
        ]
    )
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_close_pairs_brute_force(fingerprints, 2)
    )
    assert max(map(len, components.values())) > 5

    def get_min_doc_id(fingerprint: int) -> int | None:
        member_ids = (
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in components[fingerprint]
        )
        return min(
            (doc_id for doc_id in member_ids if doc_id is not None), default=None
        )

    result_df = simhash.near_duplicate_groups(documents(spark, rows)).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_same_rows(
        result_df,
        [
            (row[0], fingerprint, get_min_doc_id(fingerprint))
            for row, fingerprint in zip(rows, fingerprints)
        ],
    )


@pytest.mark.parametrize("radius", [2, 3])
def test_splitting_oversized_cells_preserves_connected_components(spark, radius):
    rng = random.Random(radius)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 21)]
    fingerprints = {
        to_signed_int64(
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(variable_bits, 3 + radius))
        )
        for _ in range(400)
    }
    fingerprints_df = table(
        spark, [(fingerprint,) for fingerprint in fingerprints], fingerprint="int64"
    )
    edges = pivots.find_edges_within_radius(
        fingerprints_df, radius, crowded=16
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs_brute_force(fingerprints, radius)
    )


def test_pivot_family_distinguishes_all_bit_patterns():
    flip_masks = pivots.FAMILY_BIT_FLIPS
    offsets = {
        tuple((bits ^ mask).bit_count() - bits.bit_count() for mask in flip_masks)
        for bits in range(16)
    }
    assert len(offsets) == 16


def test_candidate_pairs_are_verified_after_pivot_filtering():
    fingerprints = np.array([0, 0b11, 0b11100, -1])
    zero_pivot_distances = np.zeros((4, 3), np.int8)
    assert pivots.find_close_pairs(fingerprints, zero_pivot_distances, 2).tolist() == [
        [0, 1]
    ]


def test_deduplication_keeps_one_complete_row_per_group(spark):
    a, b, c, d = (generate_text(seed, 40) for seed in range(4))
    expected_rows = [(2, a), (3, b), (3, c), (None, d), (6, None)]
    docs_df = documents(
        spark, [(5, a), (None, a), (3, b), (7, ""), (None, d), *expected_rows]
    )
    assert_same_rows(
        simhash.drop_near_duplicates(docs_df), documents(spark, expected_rows)
    )


@pytest.mark.parametrize("most_broadcast, shuffles_texts", [(2, False), (1, True)])
def test_shuffles_texts_only_when_duplicates_exceed_broadcast_threshold(
    spark, monkeypatch, capsys, most_broadcast, shuffles_texts
):
    monkeypatch.setattr("fleetpulse.llm.documents.BROADCAST_KEYS", most_broadcast)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    unique_rows = [(seed, generate_text(seed, 40)) for seed in range(10)]
    result_df = simhash.drop_near_duplicates(
        documents(
            session, [*unique_rows, (10, unique_rows[0][1]), (None, unique_rows[1][1])]
        )
    )
    result_df.explain()
    assert ("Exchange hashpartitioning" in capsys.readouterr().out) == shuffles_texts
    assert_same_rows(result_df, documents(session, unique_rows))
