"""Byte-level BPE encoding and decoding for vocabularies in the `.tiktoken` rank format.

A sequence of tokens is the result of merging exactly if each two neighbours are: if merging their
bytes alone gives those two. So the encoder never merges a text. It takes the longest token at each
position, and backs up to shorter ones where neighbours clash. Every prefix has only one such
sequence, so no position is reached twice and the time is linear.
"""

import base64
from array import array
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import pairwise
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.documents import text_bytes
from fleetpulse.llm.workers import MemoCache, decoded, split_into_blocks, offsets, share

# The GPT-2 pattern that cuts a text into the pieces which are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PAIR_CACHE_SIZE = 1 << 18
# Ids take several times the room of their text, so blocks are small.
BLOCK_BYTES = 2 << 20
# The forms in which an encoding can be had. `packed_ids` are little-endian 32-bit integers, as
# training files hold them, and `decoded` are the bytes that the ids decode to.
OUTPUT_TYPES = {"token_ids": "array<int>", "packed_ids": "binary", "decoded": "binary"}

Ranks = Mapping[bytes, int]


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """A rank file: on each line a token in Base64 and its rank, which is also its id."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class Encoder:
    """Encodes single texts. Bytes are held as Latin-1 text, which is what the automaton takes."""

    def __init__(self, ranks: Ranks, pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._arguments = (ranks, pattern)
        self._pieces = regex.compile(pattern).findall
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._reach = max(map(len, self._ranks))
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        # For every beginning of a token, the longest whole token that it starts with.
        self._token_in = {"": ""}
        for token in sorted(self._ranks, key=len):
            self._automaton.add_word(token)
            for end in range(1, len(token)):
                self._token_in.setdefault(token[:end], self._token_in[token[: end - 1]])
            self._token_in[token] = token
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._merge_to_themselves)
        self._known = MemoCache(self._encode_piece)

    def __reduce__(self):
        return Encoder, self._arguments

    def encode(self, text: str) -> np.ndarray:
        """The token ids. Special tokens are ordinary text."""
        return np.frombuffer(
            b"".join(map(self._known.__getitem__, self._pieces(text))), np.int32
        )

    def _encode_piece(self, piece: str) -> bytes:
        letters = piece.encode().decode("latin-1")
        tokens = [letters] if letters in self._ranks else self._search(letters)
        return array("i", [self._ranks[token] for token in tokens]).tobytes()

    def _search(self, letters: str) -> list[str]:
        matched = self._automaton.longest_prefix
        token_in = self._token_in
        compatible = self._compatible
        tokens, at = [], 0
        while ahead := letters[at : at + self._reach]:
            token = token_in[ahead[: matched(ahead)]]
            while tokens and not compatible(tokens[-1], token):
                while len(token) == 1:
                    token = tokens.pop()
                    at -= len(token)
                token = token_in[token[:-1]]
            tokens.append(token)
            at += len(token)
        return tokens

    def _merge_to_themselves(self, left: str, right: str) -> bool:
        parts = list(left + right)
        while ranks := [self._ranks.get(a + b, inf) for a, b in pairwise(parts)]:
            if (best := min(ranks)) == inf:
                break
            at = ranks.index(best)
            parts[at] += parts.pop(at + 1)
        return parts == [left, right]


class Decoder:
    """Decodes whole Arrow arrays of id lists."""

    def __init__(self, ranks: Ranks):
        tokens = [None] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = pa.array(tokens, pa.binary())

    def decode(self, lists: pa.Array) -> pa.Array:
        unknown = len(self._tokens) - 1
        ids = lists.flatten().fill_null(unknown).to_numpy()
        tokens = self._tokens.take(np.where((ids < 0) | (ids > unknown), unknown, ids))
        bounds = offsets(lists.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(bounds, tokens, mask=lists.is_null()), b""
        )


def encode_documents(
    docs: DataFrame,
    ranks: Ranks,
    outputs: Sequence[str] = ("token_ids",),
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Per row: `doc_id`, `n_tokens` and some of the `OUTPUTS`, empty for an empty text. Nothing is shuffled."""
    codec = share(docs.sparkSession, (Encoder(ranks, pattern), Decoder(ranks)))

    def encode_block(block: pa.RecordBatch) -> pa.RecordBatch:
        encoder, decoder = codec.value
        ids = [encoder.encode(text) for text in decoded(block["text"])]
        sizes = [len(row) for row in ids]
        lists = pa.ListArray.from_arrays(offsets(sizes), np.concatenate(ids))
        forms = {
            "token_ids": lambda: lists,
            "packed_ids": lambda: [row.astype("<u4").tobytes() for row in ids],
            "decoded": lambda: decoder.decode(lists),
        }
        return pa.record_batch(
            {"doc_id": block["doc_id"], "n_tokens": sizes}
            | {n: forms[n]() for n in outputs}
        )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(encode_block, split_into_blocks(batches, BLOCK_BYTES))

    schema = ", ".join(
        [
            "doc_id long",
            "n_tokens long",
            *(f"{name} {OUTPUT_TYPES[name]}" for name in outputs),
        ]
    )
    return docs.select(
        F.col("doc_id").cast("long"), text_bytes().alias("text")
    ).mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Add `decoded`, the bytes that `token_ids` stand for; null if they are or hold a null or an unknown id."""
    decoder = share(encoded.sparkSession, Decoder(ranks))

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        return decoder.value.decode(lists)

    return encoded.withColumn("decoded", decode("token_ids"))
