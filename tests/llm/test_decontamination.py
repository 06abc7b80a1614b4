"""Test that injected benchmark items are detected at any offset, without false positives."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import decontamination
from fleetpulse.llm.decontamination import MatchConfig, drop_contaminated, find_leaks
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, generate_text, table, with_edge_case_rows


def item(item_id: int, num_words: int) -> str:
    return " ".join(f"q{item_id}é{position}" for position in range(num_words))


def make_benchmark_df(spark, rows):
    return table(spark, rows, item_id="int64", text="string")


def leaks(spark, docs, items, config=MatchConfig()):
    return find_leaks(
        documents(spark, docs), make_benchmark_df(spark, items), config
    ).drop("content_hash")


def find_leaks_brute_force(docs, items, config=MatchConfig()) -> list[tuple]:
    """Compare each benchmark item with the passage at every offset of every document. Items must be distinct."""

    def make_shingles(words: list[str], width: int) -> list[tuple]:
        return list(zip(*(words[offset:] for offset in range(width))))

    shingles_by_item = {
        item_id: make_shingles(
            text.split(), min(config.shingle_words, len(text.split()))
        )
        for item_id, text in items
    }
    counts = Counter(
        shingle
        for item_shingles in shingles_by_item.values()
        for shingle in set(item_shingles)
    )

    def sum_weights(shingles: set) -> float:
        return math.fsum(1 / (1 + math.log(counts[shingle])) for shingle in shingles)

    def iter_match_sort_keys(doc_shingles: list[tuple], item_shingles: list[tuple]):
        shingles = set(item_shingles)
        for offset in range(1 - len(item_shingles), len(doc_shingles)):
            start = max(offset, 0)
            passage = doc_shingles[start : offset + len(item_shingles)]
            is_aligned = any(
                left == right
                for left, right in zip(passage, item_shingles[start - offset :])
            )
            common = shingles.intersection(passage)
            if common and (
                is_aligned or offset == 0 or len(passage) == len(item_shingles)
            ):
                yield -sum_weights(common) / (
                    sum_weights(shingles) + len(set(passage) - shingles)
                ), not is_aligned, start

    rows = []
    for doc_id, text in docs:
        for item_id, item_shingles in shingles_by_item.items():
            best = min(
                iter_match_sort_keys(
                    make_shingles(text.split(), len(item_shingles[0])), item_shingles
                ),
                default=None,
            )
            if best and -best[0] >= config.min_similarity:
                rows.append((doc_id, item_id, -best[0], best[2]))
    return rows


def test_detects_single_word_edits_at_every_position_and_alignment(spark):
    # The benchmark items and their corrupted copies are synthetic.
    items = [(length, item(length, length)) for length in (24, 49, 59)]
    copies = [
        " ".join([*words[:position], *inserted, *words[position + num_deleted :]])
        for words in (text.split() for _, text in items)
        for position in range(len(words))
        for inserted, num_deleted in ((["other"], 1), (["other"], 0), ([], 1))
    ]
    texts = (
        f"{generate_text(1, offset)} {copy} {generate_text(2, offset % 4)}"
        for copy in copies
        for offset in range(15)
    )
    docs = list(enumerate(texts))
    expected = find_leaks_brute_force(docs, items)
    assert sum(item_id > 24 for _, item_id, *_ in expected) == (49 + 59) * 3 * 15
    assert_same_rows(leaks(spark, docs, items), expected)


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(shingle_words=3, min_similarity=0.47)]
)
def test_matches_brute_force_on_reordered_truncated_and_repetitive_copies(
    spark, matching
):
    # The benchmark items and their corrupted copies are synthetic.
    rng = random.Random(0)
    texts = [
        generate_text(length, length, vocab_size)
        for length in (2, 9, 30, 70)
        for vocab_size in (4, 3000)
    ]
    items = list(
        enumerate(
            dict.fromkeys(
                [*texts, *(f"{item(0, 25)} {item(n, 6 * n)}" for n in range(1, 5))]
            )
        )
    )

    def corrupt_words(words: list[str]) -> str:
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(3)] = ["other"] * rng.randrange(3)
        offset = rng.randrange(len(words) // 3 + 1)
        return " ".join(
            rng.choice(
                [
                    words,
                    words[offset:],
                    words[: len(words) - offset],
                    words[offset:] + words[:offset],
                ]
            )
        )

    def generate_padding() -> str:
        return generate_text(
            rng.getrandbits(32), rng.choice([0, 1, rng.randrange(200)])
        )

    docs = [
        (
            n,
            f"{generate_padding()} {corrupt_words(rng.choice(items)[1].split())} {generate_padding()}",
        )
        for n in range(400)
    ]
    expected = find_leaks_brute_force(docs, items, matching)
    assert len(expected) > 100
    assert_same_rows(leaks(spark, docs, items, matching), expected)


def test_multi_pass_search_detects_items_of_any_length_and_alignment(spark):
    items = [(length, item(length, length)) for length in (*range(1, 80), 300)]
    cases = [(length, offset) for length, _ in items for offset in range(21)]
    docs = [
        (
            doc_id,
            f"{generate_text(doc_id, offset)} {item(length, length)} {generate_text(-doc_id, doc_id % 3)}",
        )
        for doc_id, (length, offset) in enumerate(cases)
    ]
    leaks_df = leaks(spark, docs, items, MatchConfig(index_rows_per_pass=4000))
    assert_same_rows(
        leaks_df,
        [
            (doc_id, length, 1.0, offset)
            for doc_id, (length, offset) in enumerate(cases)
        ],
    )


def test_computes_expected_similarities_and_ignores_edge_case_rows(spark):
    question = item(0, 24).split()
    texts = [
        ",\n".join(question).upper() + "?!",
        " ".join([*question[:-1], "else"]),
        " ".join([*question[:-3], "three", "other", "words"]),
        " ".join(reversed(question)),
        " ".join(["twice", *question, *question]),
    ]
    items = [
        (7, " ".join(question)),
        (7, " ".join(question)),
        (8, None),
        (9, "?!"),
        (None, item(1, 20)),
    ]
    leaks_df = leaks(spark, [*with_edge_case_rows(texts), (None, item(1, 20))], items)
    # Replacing the last word changes 1 of 20 shingles; replacing the last three gives 17/23, below the threshold.
    assert_same_rows(
        leaks_df,
        [(0, 7, 1.0, 0), (1, 7, 19 / 21, 0), (4, 7, 1.0, 1), (None, None, 1.0, 0)],
    )


def test_shared_template_is_downweighted_below_match_threshold(spark):
    items = [(item_id, f"{item(0, 30)} {item(item_id, 2)}") for item_id in range(1, 31)]
    docs = [(1, items[0][1]), (2, f"{item(0, 30)} something else")]
    assert_same_rows(leaks(spark, docs, items), [(1, 1, 1.0, 0)])


def test_window_simhash_matches_bitwise_majority(spark):
    rng = random.Random(0)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(70)] + [-1] * 58
    windows = [(start, width) for start in (0, 5, 70) for width in range(1, 59)]

    def compute_bitwise_majority(values: list[int]) -> int:
        bits = range(decontamination.FINGERPRINT_BITS)
        return sum(
            1 << bit
            for bit in bits
            if 2 * sum(value >> bit & 1 for value in values) > len(values)
        )

    windows_df = (
        table(spark, windows, start="int32", width="int32")
        .repartition(2)
        .withColumn("hashes", F.lit(hashes))
    )
    assert_same_rows(
        windows_df.select("start", "width", decontamination.window_simhash(58)),
        [
            (start, width, compute_bitwise_majority(hashes[start : start + width]))
            for start, width in windows
        ],
    )


def test_drops_only_contaminated_rows(spark):
    clean_rows = [(1, generate_text(1, 50)), (2, None), (2, None), (None, "")]
    docs_df = documents(spark, [*clean_rows, (1, item(1, 20)), (None, item(1, 20))])
    assert_same_rows(
        drop_contaminated(docs_df, make_benchmark_df(spark, [(1, item(1, 20))])),
        documents(spark, clean_rows),
    )
    assert_same_rows(drop_contaminated(docs_df, make_benchmark_df(spark, [])), docs_df)
