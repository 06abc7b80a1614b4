"""Test encoding, decoding and token counting against the reference tokenizer libraries."""

import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from fleetpulse.llm import byte_bpe
from fleetpulse.llm.queries import BYTE_BPE_RANKS, SENTENCEPIECE_MODEL, tokenizer_file
from fleetpulse.llm.token_counts import TokenCounter, count_tokens
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, generate_text, with_edge_case_rows

ROWS = with_edge_case_rows(
    [generate_text(1, 200), "The quick brown fox's 12,345.67 jumps!!!\r\n\r\n\tOver"]
)
TEXTS = st.text(st.characters(exclude_categories=("Cs", "Cn"))) | st.text(
    "aaeint'sh .=-0\n\t\r\x1c▁é漢"
)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(tokenizer_file(BYTE_BPE_RANKS))


@pytest.fixture(scope="module")
def encoder(ranks):
    return byte_bpe.Encoder(ranks)


def make_bpe_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def merge(ranks):
    return make_bpe_encoder(ranks)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.prove(tokenizer_file(SENTENCEPIECE_MODEL))


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(
        model_file=str(tokenizer_file(SENTENCEPIECE_MODEL))
    ).encode


@settings(max_examples=1000)
@given(text=TEXTS)
def test_backtracking_encoder_matches_tiktoken(encoder, merge, text):
    assert encoder.encode(text).tolist() == merge(text)


@settings(max_examples=300)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, min_size=5),
    st.text("abc", min_size=8),
)
def test_backtracking_encoder_matches_tiktoken_for_arbitrary_ranks(tokens, text):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    assert byte_bpe.Encoder(ranks).encode(text).tolist() == make_bpe_encoder(ranks)(
        text
    )


def test_encodes_very_long_word_without_splitting(encoder, merge):
    word = generate_text(3, 20_000).replace(" ", "")
    assert encoder.encode(word).tolist() == merge(word)


def test_encode_documents_matches_tiktoken_and_round_trips(spark, ranks, merge):
    encodings = [
        (doc_id, merge(text or ""), (text or "").encode()) for doc_id, text in ROWS
    ]
    assert_same_rows(
        byte_bpe.encode_documents(
            documents(spark, ROWS), ranks, [*byte_bpe.OUTPUT_TYPES]
        ),
        [
            (doc_id, len(ids), ids, struct.pack(f"<{len(ids)}I", *ids), text)
            for doc_id, ids, text in encodings
        ],
    )
    assert byte_bpe.encode_documents(documents(spark, []), ranks).isEmpty()


def test_decodes_valid_ids_and_returns_null_for_invalid_ids(spark, ranks):
    array_exprs = [
        "array(0, 1)",
        "array()",
        "NULL",
        "array(0, NULL)",
        "array(-1)",
        "array(999999)",
    ]
    encoded_df = spark.range(1).selectExpr(
        f"explode(array({', '.join(array_exprs)})) AS token_ids"
    )
    assert [
        row.decoded for row in byte_bpe.decode_documents(encoded_df, ranks).collect()
    ] == [b'!"', b"", *[None] * 4]


@settings(max_examples=1000)
@given(text=TEXTS)
def test_token_count_matches_sentencepiece(counter, pieces, text):
    assert counter.count([text])[0] == [len(pieces(text))]


def test_fast_path_applies_only_to_single_token_words(counter):
    assert counter.count(["the house of the king"]) == ([5], [5])
    assert counter.count(["the zubakeli"])[1] == [1]


def test_counts_tokens_and_flags_documents_over_limit(spark, pieces):
    rows = [*ROWS, (98, "a " * 4095 + "a"), (99, "a " * 4096 + "a")]
    model_path = tokenizer_file(SENTENCEPIECE_MODEL)
    sizes = [
        (doc_id, len((text or "").encode()), len(pieces(text or "")))
        for doc_id, text in rows
    ]
    assert [size[2] for size in sizes[-2:]] == [4096, 4097]
    result_df = count_tokens(documents(spark, rows), model_path).drop("n_whole")
    assert_same_rows(result_df, [(*size, size[2] > 4096) for size in sizes])
    assert count_tokens(documents(spark, []), model_path).isEmpty()
