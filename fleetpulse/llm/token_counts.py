"""Count SentencePiece BPE tokens with a fast path that skips encoding for most words.

Two model properties are verified before any document is read. First, no piece has a space marker
after a non-space character, so text splits into pre-tokens that can be encoded independently. Second,
certain pieces encode to themselves in isolation. A pre-token equal to one of those pieces is counted
as one token by lookup; only the remaining pre-tokens go through BPE merging.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import chain, filterfalse
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fleetpulse.llm.documents import text_bytes
from fleetpulse.llm.workers import decoded, split_into_blocks, share

SPACE_MARK = "\u2581"
TOKEN_LIMIT = 4096

_PRE_TOKEN_PATTERN = re.compile(r" +[^ ]*")
# Text that any Unicode or whitespace normalization would alter.
_NORMALIZATION_PROBE = " A  \ufb01\te\u0301\u3000 "


class TokenCounter:
    """Counts tokens for a batch of texts. Pre-tokens use plain spaces in place of the space marker."""

    def __init__(self, model_proto: bytes, whole_tokens: frozenset[str]):
        self._model = model_proto
        self._processor = SentencePieceProcessor(model_proto=model_proto)
        self.whole_tokens = whole_tokens

    def __reduce__(self):
        return TokenCounter, (self._model, self.whole_tokens)

    @classmethod
    def prove(cls, model_path: str | Path) -> "TokenCounter":
        """Validate that the fast path is exact for the model and build a counter with the eligible pre-tokens."""
        model_proto = Path(model_path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model_proto)
        if processor.normalize(
            _NORMALIZATION_PROBE
        ) != f" {_NORMALIZATION_PROBE}".replace(" ", SPACE_MARK):
            raise ValueError(
                "the model must prefix a space and otherwise leave texts as they are"
            )
        pieces = [
            processor.id_to_piece(i).replace(SPACE_MARK, " ")
            for i in range(processor.vocab_size())
        ]
        if any(" " in piece.lstrip(" ") for piece in pieces) or " " not in pieces:
            raise ValueError(
                "the model must have a piece for a space, and none that spans words"
            )
        token_counts = cls(model_proto, frozenset())._merge(
            piece for piece in pieces if piece[0] == " "
        )
        return cls(
            model_proto,
            frozenset(
                piece for piece, n_tokens in token_counts.items() if n_tokens == 1
            ),
        )

    def count(self, texts: Iterable[str]) -> tuple[list[int], list[int]]:
        """Return the total token count and the number of fast-path hits for each text."""
        hit_counts, misses = [], []
        for text in texts:
            pre_tokens = (
                _PRE_TOKEN_PATTERN.findall(f" {text}".replace(SPACE_MARK, " "))
                if text
                else []
            )
            misses.append(list(filterfalse(self.whole_tokens.__contains__, pre_tokens)))
            hit_counts.append(len(pre_tokens) - len(misses[-1]))
        counts = self._merge(chain.from_iterable(misses))
        return [
            n_hits + sum(map(counts.__getitem__, missed))
            for n_hits, missed in zip(hit_counts, misses)
        ], hit_counts

    def _merge(self, pre_tokens: Iterable[str]) -> dict[str, int]:
        """Map each distinct pre-token to its token count after BPE merging."""
        distinct = set(pre_tokens)
        # SentencePiece restores the leading space unless the input is empty.
        encoded = self._processor.encode(
            [pre_token[1:] for pre_token in distinct], num_threads=1
        )
        return {pre_token: len(ids) or 1 for pre_token, ids in zip(distinct, encoded)}


def count_tokens(
    docs: DataFrame, model_path: str | Path, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, `n_tokens`, `over_limit` and `n_whole` (fast-path hits).

    BOS and EOS tokens are excluded, so an empty text has zero tokens. Requires no shuffle.
    """
    broadcast_counter = share(docs.sparkSession, TokenCounter.prove(model_path))

    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            totals, hits = broadcast_counter.value.count(decoded(block["text"]))
            n_bytes = pc.binary_length(block["text"]).cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_bytes": n_bytes,
                    "n_tokens": totals,
                    "n_whole": hits,
                }
            )

    return (
        docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
        .mapInArrow(
            count_partition_tokens,
            "doc_id long, n_bytes long, n_tokens long, n_whole long",
        )
        .select(
            "doc_id",
            "n_bytes",
            "n_tokens",
            (F.col("n_tokens") > limit).alias("over_limit"),
            "n_whole",
        )
    )
