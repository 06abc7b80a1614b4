"""The array work inside the language model's tasks, against plain Python."""

import tracemalloc
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from xxhash import xxh3_64_intdigest

from fleetpulse.llm import ngrams

# Made-up texts of zero bytes, malformed UTF-8, all white space and its neighbours, in words of about eight bytes.
BYTE_FRAGMENTS = [
    b"a",
    b"Z",
    b"seVen77",
    b"\x00",
    b"\xff",
    "É".encode(),
    *(bytes([code]) for code in (*range(8, 15), 32, 33)),
]
TEXTS = st.lists(st.lists(st.sampled_from(BYTE_FRAGMENTS)).map(b"".join))


def word_hash(word: bytes) -> int:
    return xxh3_64_intdigest(word) >> 1 | 1 << 62


def leb128(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + leb128(number >> 7)
    )


@pytest.mark.parametrize("step, room", [("pack", 1), ("unpack", 2.5), ("keys_of", 1.5)])
def test_a_block_is_worked_on_without_intermediate_copies_of_its_size(step, room):
    tokens = np.random.default_rng(1).integers(0, 1 << 19, 1_000_000, np.uint64)
    arguments = {
        "pack": (tokens, np.array([0, len(tokens)])),
        "unpack": (ngrams.pack_single_binary(tokens),),
        "keys_of": (ngrams.ngram_windows(tokens, 3),),
    }
    tracemalloc.start()
    try:
        getattr(ngrams, step)(*arguments[step])
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < room * tokens.nbytes


def test_ngrams_whose_hashes_differ_only_in_the_last_bits_are_sent_once(monkeypatch):
    monkeypatch.setattr(ngrams, "keys_of", lambda grams: grams[:, 0].copy())
    dealt = ngrams.ShardedNgrams(
        ngrams.ngram_windows(np.array([3, 1, 3, 2, 1, 3], np.uint64), 1), shards=5
    )
    assert dealt.repeats.tolist() == [2, 1, 3]
    assert dealt.spread(dealt.repeats).tolist() == [3, 2, 3, 1, 2, 3]


@settings(max_examples=200)
@given(TEXTS, st.sampled_from([pa.binary(), pa.large_binary()]))
@example(
    [
        b"a a\x00 \x00a \x00 \x00\x00",
        b"",
        b"seven77 seven77a seven77b",
        b"seven77aa seven77ab ",
    ],
    pa.binary(),
)
def test_words_get_their_ranks_or_hashes_as_by_plain_splitting(texts, kind):
    ranks = {b"seven77": 1, b"a": 2, b"seven77aa": 3}
    expected = [ngrams.BOUNDARY]
    for text in texts:
        expected += [
            *(ranks.get(word, word_hash(word)) for word in text.lower().split()),
            ngrams.BOUNDARY,
        ]
    block = pa.array([b"before", *texts, b"after"], kind)[1:-1]
    assert ngrams.WordCodes([*map(word_hash, ranks)]).encode(block).tolist() == expected


@pytest.mark.parametrize("share_of_wide", [0, 0.05, 0.5, 1])
def test_long_runs_of_mixed_numbers_are_packed_as_leb128(share_of_wide):
    random, size = np.random.default_rng(2), 70_000
    shifts = np.where(
        random.random(size) < share_of_wide, random.integers(0, 64, size), 57
    )
    numbers = random.integers(0, 1 << 64, size, np.uint64) >> shifts.astype(np.uint64)
    cuts = np.array(
        [0, 0, 5, (1 << 15) - 1, 1 << 15, 1 << 15, (1 << 16) + 1, size, size]
    )
    packed = ngrams.pack(numbers, cuts)
    assert packed.to_pylist() == [
        b"".join(map(leb128, numbers[start:end].tolist()))
        for start, end in pairwise(cuts)
    ]
    assert np.array_equal(ngrams.unpack(packed), numbers)


@pytest.mark.parametrize("size", [0, 1, 2, 20_000])
def test_an_index_finds_all_its_keys_and_no_others(size):
    keys = np.append(
        np.uint64(0), np.random.default_rng(3).integers(1, 1 << 64, 40_000, np.uint64)
    )
    assert ngrams.KeyIndex(keys[:size]).find(keys).tolist() == [
        *range(size),
        *[-1] * (len(keys) - size),
    ]


@pytest.mark.parametrize("shards", [1, 7, 5000])
def test_questions_reach_their_shards_in_the_order_in_which_the_answers_are_read(
    shards,
):
    grams = ngrams.ngram_windows(
        np.random.default_rng(4).integers(0, 50, 40_000, np.uint64), 2
    )
    keys = sorted(set(ngrams.keys_of(grams).tolist()))
    for wave in ngrams.waves(3):
        asked = pa.table(ngrams.build_lookup_requests(9, grams, shards, wave))
        assert asked.equals(
            pa.table(ngrams.ShardedNgrams(grams, shards, wave).questions(9))
        )
        sent = [
            (row["shard"], key)
            for row in asked.to_pylist()
            for key in np.frombuffer(row["keys"], np.uint64)
        ]
        assert sent == [
            (shard, key)
            for key in keys
            if wave.takes(shard := (key >> 32) * shards >> 32)
        ]
