"""Test the Katz backoff language model against a dictionary-based reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetpulse.llm import katz, ngrams, queries
from fleetpulse.llm.katz import KatzModel
from fleetpulse.sources.files import FileSystem
from tests.compare import assert_same_rows
from tests.cost import ROW_BYTES, shuffling_under, sum_task_metric
from tests.llm.corpus import (
    documents,
    split_lowercase_words,
    generate_text,
    with_edge_case_rows,
)

START = "<start>"
END = "<end>"
UNKNOWN = "<unknown>"
TRAINING_ROWS = with_edge_case_rows(
    [generate_text(seed, 5 + seed % 40, 60) for seed in range(300)]
    + ["same three words"] * 40
)


class ReferenceKatzModel:
    def __init__(self, texts: list[str | None], order: int, min_count: int):
        self.order = order
        self.counts = Counter()
        self.followers = defaultdict(list)
        for text in texts:
            tokens = [START, *split_lowercase_words(text), END]
            for end in range(2, len(tokens) + 1):
                self.counts.update(
                    tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)
                )
        self.totals = Counter()
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            if count >= min_count or len(ngram) == 1:
                self.followers[ngram[:-1]].append(ngram[-1])
        self.listed = {
            (*context, word)
            for context, words in self.followers.items()
            for word in words
        }
        self.discounts = {
            n: katz.good_turing_discounts(
                Counter(
                    count for ngram, count in self.counts.items() if len(ngram) == n
                )
            )
            for n in range(1, order + 1)
        }
        self.left = cache(self._left)

    def _left(self, context: tuple, scoring_context: tuple) -> float:
        return 1 - math.fsum(
            self.probability(scoring_context, word)
            for word in self.followers.get(context, ())
        )

    def probability(self, context: tuple, word: str) -> float:
        if (ngram := (*context, word)) in self.listed:
            count = self.counts[ngram]
            return (count - self.discounts[len(ngram)][min(count, 6)]) / self.totals[
                context
            ]
        if not context:
            return self.left((), ()) / (len(self.followers[()]) + 1)
        return (
            self.left(context, context)
            / self.left(context, context[1:])
            * self.probability(context[1:], word)
        )

    def row(self, doc_id: int | None, text: str | None) -> tuple:
        tokens = [START, *split_lowercase_words(text), END]
        counts = [self.counts[token,] for token in tokens[1:]]
        smoothed_total = self.totals[()] + 0.5 * (len(self.followers[()]) + 1)
        contexts = (
            tuple(tokens[max(0, i - self.order + 1) : i]) for i in range(1, len(tokens))
        )
        return (
            doc_id,
            len(counts),
            sum(count > 0 for count in counts),
            sum(math.log10((count + 0.5) / smoothed_total) for count in counts),
            sum(map(math.log10, map(self.probability, contexts, tokens[1:]))),
        )


@pytest.fixture(scope="module", params=[1, 2])
def min_count(request) -> int:
    return request.param


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory, min_count) -> KatzModel:
    path = str(tmp_path_factory.mktemp("katz") / "model")
    return KatzModel.fit(documents(spark, TRAINING_ROWS), path, min_count=min_count)


def test_saved_model_matches_reference_on_seen_unseen_and_edge_case_texts(
    spark, model, min_count
):
    rows = [
        *TRAINING_ROWS,
        (900, generate_text(5000, 80, 60)),
        (901, "wholly NEW words"),
        (902, "same three ke"),
    ]
    reference = ReferenceKatzModel([text for _, text in TRAINING_ROWS], 3, min_count)
    scores_df = KatzModel(spark, model.path).score(documents(spark, rows))
    assert_same_rows(scores_df, [reference.row(*row) for row in rows])


def test_report_does_not_prune_singleton_ngrams(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 30, 60)) for doc_id in range(100)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    training_texts = [
        text
        for doc_id, text in rows
        if zlib.crc32(str(doc_id).encode()) % queries.FOLDS != 1
    ]
    unpruned = ReferenceKatzModel(training_texts, 3, 1)
    pruned = ReferenceKatzModel(training_texts, 3, 2)
    assert all(unpruned.row(*row) != pytest.approx(pruned.row(*row)) for row in rows)
    scores_df = queries.language_model_scores(spark, str(tmp_path)).drop(
        "held_out", "train_tokens"
    )
    assert_same_rows(scores_df, [unpruned.row(*row) for row in rows])


def test_saved_model_probabilities_sum_to_one_per_context(model):
    entries = {
        tuple(row[:n]): row for n in (1, 2, 3) for row in model.table(n).collect()
    }
    summary = model.summary
    words = [ngram[0] for ngram in entries if len(ngram) == 1]

    def probability(context: tuple, word: int | None) -> float:
        if entry := entries.get((*context, word)):
            return entry.discounted / (
                entries[context]["count"] if context else summary.tokens
            )
        return (
            entries[context].backoff * probability(context[1:], word)
            if context
            else summary.unknown_probability
        )

    for context in [(), *sorted(ngram for ngram in entries if len(ngram) < 3)[::40]]:
        unknown_mass = probability(context, None) * (summary.vocabulary + 1)
        assert unknown_mass > 0
        assert math.fsum(
            probability(context, word) for word in words
        ) + unknown_mass == pytest.approx(1, abs=1e-12)


def test_good_turing_discounts_match_hand_computed_values():
    count_of_counts = {1: 120, 2: 40, 3: 20, 4: 12, 5: 8, 6: 5}
    discounts = katz.good_turing_discounts(count_of_counts)
    # With 6 * 5 / 120 = 1/4, a count of 1 is discounted to (2/3 - 1/4) / (3/4) = 5/9, and a count of 2 to 4/3.
    assert discounts[:3] == pytest.approx([0, 4 / 9, 2 / 3])
    assert sum(
        count_of_counts[count] * discounts[count] for count in range(1, 6)
    ) == pytest.approx(count_of_counts[1])
    assert katz.good_turing_discounts({2: 7}) == [0] + [katz.MIN_DISCOUNT] * 6


def test_empty_model_assigns_probability_one_to_any_text(spark, tmp_path):
    empty_model = KatzModel.fit(documents(spark, []), str(tmp_path / "model"), order=2)
    assert_same_rows(
        empty_model.score(documents(spark, [(1, "two words")])), [(1, 3, 0, 0.0, 0.0)]
    )
    assert empty_model.score(documents(spark, [])).isEmpty()


@settings(max_examples=100)
@given(st.lists(st.integers(0, 2**63 - 1)), st.integers(0, 20))
def test_pack_unpack_round_trip(numbers, split_index):
    offsets = np.array([0, min(split_index, len(numbers)), len(numbers)])
    assert (
        ngrams.unpack(ngrams.pack(np.array(numbers, np.uint64), offsets)).tolist()
        == numbers
    )


def test_repeated_word_is_deduplicated_within_block():
    sharded = ngrams.ShardedNgrams(
        ngrams.ngram_windows(np.full(10_000, 7, np.uint64), 1), shards=50
    )
    assert sharded.repeats.tolist() == [10_000] and len(sharded.shards) == 1


def test_fit_on_rare_ngrams_has_bounded_shuffle_and_storage_per_token(spark, tmp_path):
    # Use random synthetic words so that nearly every bigram and trigram occurs only once.
    words = np.random.default_rng(1).integers(0, 2000, (200, 1000))
    docs_df = documents(
        spark,
        [
            (doc_id, " ".join(f"w{word}" for word in text))
            for doc_id, text in enumerate(words)
        ],
    )
    records_before = sum_task_metric(spark, "shuffleRecordsWritten")
    with shuffling_under(spark, 100 * words.size // ROW_BYTES):
        fitted_model = KatzModel.fit(docs_df, str(tmp_path / "model"))
    shuffled_records = sum_task_metric(spark, "shuffleRecordsWritten") - records_before
    assert shuffled_records < words.size / 10
    assert (
        FileSystem(spark, fitted_model.path).size(fitted_model.path) < 10 * words.size
    )
    assert fitted_model.table(3).groupBy().sum("count").first()[0] == words.size


@pytest.mark.parametrize("order", [1, 4])
def test_small_model_scores_corpus_exceeding_shard_capacity(
    spark, tmp_path, monkeypatch, order
):
    fitted_model = KatzModel.fit(
        documents(spark, TRAINING_ROWS[:40]), str(tmp_path / "model"), order
    )
    reference = ReferenceKatzModel([text for _, text in TRAINING_ROWS[:40]], order, 1)
    monkeypatch.setattr(ngrams, "SHARD_GRAMS", 3000 // fitted_model.summary.shards)
    assert_same_rows(
        fitted_model.score(documents(spark, TRAINING_ROWS)),
        [reference.row(*row) for row in TRAINING_ROWS],
    )
