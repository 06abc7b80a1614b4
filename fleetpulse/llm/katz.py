"""An n-gram language model with Good-Turing discounting and backoff (Katz, 1987).

    P(w | h) = c*(h w) / c(h)          if the model contains "h w"
             = backoff(h) P(w | h')    otherwise, where h' is h without its first word

Text is tokenized on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. The
model is a directory of packed tables and is never collected or broadcast. For each n-gram order,
`ngrams` stores the counts and `followers` stores the two sums needed for the backoff weight of a
context h: the sums of c*(h w) and of c*(h' w) over all words w for which the model contains "h w".
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import ngrams
from fleetpulse.llm.ngrams import (
    BOUNDARY,
    LOOKUP_REQUEST_SCHEMA,
    ShardedNgrams,
    Wave,
    WordCodes,
    waves,
    ngram_windows,
    word_columns,
)
from fleetpulse.llm.workers import prepare_workers, share
from fleetpulse.operators.joins import skew_safe_join
from fleetpulse.schemas import to_ddl
from fleetpulse.session import get_compression_options, eager_shuffle_cleanup
from fleetpulse.sources.files import FileSystem
from fleetpulse.sources.scratch import materialize, materialized

# Counts above this threshold are treated as reliable, following Katz.
MAX_DISCOUNTED_COUNT = 5
# Minimum discount on every count, so that no word has zero probability in any context.
MIN_DISCOUNT = 0.01
# Maximum number of words assigned short codes. Only their hashes (at most 4 MiB) are broadcast.
MAX_SHORT_CODES = 1 << 19
# Used only to choose the number of shards.
BYTES_PER_TOKEN = 5
# Blocks are cogrouped with their lookup responses in this many sequential shuffles to reduce peak disk usage.
SCORING_WAVES = 2

_SCORE_FIELDS = {
    "doc_id": "bigint",
    "n_tokens": "bigint",
    "n_known": "bigint",
    "base_score": "double",
    "score": "double",
}
_PARTIAL_SCORE_SCHEMA = (
    f"{to_ddl(_SCORE_FIELDS)}, place long, backoffs binary, {LOOKUP_REQUEST_SCHEMA}"
)
# Packed rows are megabytes each, and by default Parquet buffers 100 rows before its first size check.
_LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
# Row groups are sized in compressed bytes, but Spark decompresses them on read, and sums expand 8x.
_SINGLE_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "1"}


def good_turing_discounts(types_by_count: Mapping[int, int]) -> list[float]:
    """Return the discounts c - c* for counts 0 to `MAX_DISCOUNTED_COUNT`, then one for all higher counts.

    Falls back to `MIN_DISCOUNT` where the counts of counts are too irregular to give an estimate
    between 0 and c, as in a very small corpus.
    """
    counts_of_counts = [
        types_by_count.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)
    ]
    cutoff_ratio = (
        (MAX_DISCOUNTED_COUNT + 1) * counts_of_counts[-1] / counts_of_counts[1]
        if counts_of_counts[1]
        else 1
    )

    def compute_discount(count: int) -> float:
        if cutoff_ratio >= 1 or not counts_of_counts[count]:
            return MIN_DISCOUNT
        turing_count = (
            (count + 1) * counts_of_counts[count + 1] / counts_of_counts[count]
        )
        adjusted_count = (turing_count - count * cutoff_ratio) / (1 - cutoff_ratio)
        return (
            max(count - adjusted_count, MIN_DISCOUNT)
            if adjusted_count > 0
            else MIN_DISCOUNT
        )

    return [
        0.0,
        *map(compute_discount, range(1, MAX_DISCOUNTED_COUNT + 1)),
        MIN_DISCOUNT,
    ]


@dataclass(frozen=True)
class ModelSummary:
    """Model metadata stored separately from the n-gram tables."""

    tokens: int
    vocabulary: int
    shards: int
    discounts: list[list[float]]
    # Probability mass freed by unigram discounting, divided among `vocabulary + 1` unknown words.
    unknown_probability: float

    @property
    def order(self) -> int:
        return len(self.discounts)

    def discounted(self, n: int, counts: np.ndarray) -> np.ndarray:
        return counts - np.take(self.discounts[n - 1], counts, mode="clip")


class KatzModel:
    """A Katz backoff model backed by a directory written by `fit`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.summary = ModelSummary(
            **json.loads(FileSystem(spark, path).read_text(f"{path}/summary.json"))
        )

    @classmethod
    def fit(
        cls, docs: DataFrame, path: str, order: int = 3, min_count: int = 1
    ) -> "KatzModel":
        """Train on all of `docs` and save the model to the new directory `path`.

        All n-grams are stored by default. Those with two or more tokens and a count below `min_count`
        are pruned: they still contribute to the Good-Turing estimates, but all their mass goes to backoff.
        Rows are not deduplicated. A model trained on empty input gives every token probability 1.
        """
        if order < 1 or min_count < 1:
            raise ValueError("order and min_count must be positive")
        spark = docs.sparkSession
        corpus_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        num_shards = ngrams.choose_shard_count(docs, corpus_bytes // BYTES_PER_TOKEN)
        with eager_shuffle_cleanup(spark):
            unigrams = ngrams.count_ngrams(
                docs, share(spark, WordCodes()), 1, num_shards
            )
            with materialized(
                unigrams, "word-counts", **_packed_parquet_options(spark)
            ) as word_counts:
                ranked_words = (
                    ngrams.unpack_shards(word_counts, 1)
                    .filter(F.col("w1") != BOUNDARY)
                    .orderBy(F.desc("count"), "w1")
                )
                ranked_words.limit(MAX_SHORT_CODES).write.parquet(
                    f"{path}/frequent_words"
                )

            counts = ngrams.count_ngrams(
                docs, _broadcast_word_codes(spark, path), order, num_shards, min_count
            )
            _append_packed_rows(counts, f"{path}/ngrams", "n")
            summary = _summarize(
                spark.read.schema(counts.schema).parquet(f"{path}/ngrams"),
                order,
                num_shards,
            )
            for n in range(1, order):
                _write_follower_sums(spark, path, n, summary)
        FileSystem(spark, path).create_text(
            f"{path}/summary.json", json.dumps(asdict(summary))
        )
        return cls(spark, path)

    def table(self, n: int) -> DataFrame:
        """Return the stored n-grams with their word codes, `count`, `discounted` and context `backoff` weight."""
        spark = self.spark
        summary = self.summary
        word_cols = word_columns(n)
        prepare_workers(spark)
        packed_df = _read_ngrams(spark, self.path, n)
        if n == summary.order:
            ngrams_df = ngrams.unpack_shards(packed_df, n)
            backoff = F.lit(1.0)
        else:
            ngrams_df = ngrams.unpack_shards(
                packed_df.join(
                    _read_follower_sums(spark, self.path, n).hint("merge"), "shard"
                ),
                n,
            )
            if n == 1:
                ngrams_df = ngrams_df.withColumn("shorter", F.lit(summary.tokens))
            else:
                suffix_counts = ngrams.unpack_shards(
                    _read_ngrams(spark, self.path, n - 1), n - 1
                ).toDF(*word_cols[1:], "shorter")
                ngrams_df = skew_safe_join(ngrams_df, suffix_counts, word_cols[1:])
            backoff = _remaining_mass(
                F.col("count"), F.col("sums")[0]
            ) / _remaining_mass(F.col("shorter"), F.col("sums")[1])
        discount = F.get(
            F.lit(summary.discounts[n - 1]),
            F.least("count", F.lit(MAX_DISCOUNTED_COUNT + 1)).cast("int"),
        )
        return ngrams_df.select(
            *word_cols,
            "count",
            (F.col("count") - discount).alias("discounted"),
            backoff.alias("backoff"),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row, returning `doc_id`, `n_tokens`, `n_known`, `base_score` and `score`.

        `score` is the text's log10 probability. `base_score` is its log10 probability under a unigram
        model with add-0.5 smoothing. An empty text consists of a single end-of-text token.
        """
        summary = self.summary
        encoded_blocks = ngrams.encode_blocks(
            docs, _broadcast_word_codes(self.spark, self.path)
        )
        with ExitStack() as stack:
            stack.enter_context(eager_shuffle_cleanup(self.spark))
            # Block IDs are nondeterministic until materialized.
            blocks = _materialize_sequentially(
                stack,
                [encoded_blocks.withColumn("asker", F.monotonically_increasing_id())],
                "token-blocks",
            )
            num_tokens = blocks.agg(F.sum("n_tokens")).first()[0] or 1
            # Replicate shards so that a large corpus does not overload the few shards of a small model.
            num_replicas = math.ceil(num_tokens / summary.shards / ngrams.SHARD_GRAMS)
            counts = _materialize_sequentially(
                stack, self._counts_for(blocks, num_replicas), "counts"
            )
            partial_scores = _materialize_sequentially(
                stack, self._drafts(blocks, counts), "draft-scores"
            )
            if summary.order == 1:
                return materialize(partial_scores.select(*_SCORE_FIELDS), "text-scores")
            sums = _materialize_sequentially(
                stack,
                self._sums_for(
                    partial_scores.select("asker", "n", "shard", "keys"), num_replicas
                ),
                "sums",
            )
            block_scores = partial_scores.filter("shard IS NULL").drop("keys")
            return materialize(
                _cogroup_with_responses(
                    block_scores,
                    sums,
                    partial(_apply_backoff_weights, summary),
                    to_ddl(_SCORE_FIELDS),
                ),
                "text-scores",
            )

    def _counts_for(self, blocks: DataFrame, num_replicas: int) -> Iterator[DataFrame]:
        """Look up n-gram counts, highest order first because it has the largest shuffle and smallest responses."""
        for n in range(self.summary.order, 0, -1):
            for wave in waves(n):
                requests = ngrams.request_ngrams(
                    blocks.select("asker", "tokens"),
                    partial(_block_ngrams, n),
                    self.summary.shards,
                    wave,
                )
                lookup_table = _read_ngrams(self.spark, self.path, n).filter(
                    wave.takes(F.col("shard"))
                )
                yield ngrams.look_up(requests, lookup_table, n, "counts", num_replicas)

    def _drafts(self, blocks: DataFrame, answers: DataFrame) -> Iterator[DataFrame]:
        for wave in waves(SCORING_WAVES):
            in_wave = wave.takes(F.shiftrightunsigned(F.xxhash64("asker"), 1))
            yield _cogroup_with_responses(
                blocks.filter(in_wave),
                answers.filter(in_wave),
                partial(_compute_partial_scores, self.summary),
                _PARTIAL_SCORE_SCHEMA,
            )

    def _sums_for(self, requests: DataFrame, num_replicas: int) -> Iterator[DataFrame]:
        for n in range(1, self.summary.order):
            contexts = _read_ngrams(self.spark, self.path, n)
            sums = _read_follower_sums(self.spark, self.path, n)
            order_requests = requests.filter(F.col("n") == n)
            lookup_table = contexts.unionByName(sums, allowMissingColumns=True)
            for wave in waves(n):
                in_wave = wave.takes(F.col("shard"))
                yield ngrams.look_up(
                    order_requests.filter(in_wave),
                    lookup_table.filter(in_wave),
                    n,
                    "sums",
                    num_replicas,
                )


def _packed_parquet_options(spark: SparkSession) -> dict[str, str]:
    return _LARGE_ROW_OPTIONS | get_compression_options(spark)


def _append_packed_rows(df: DataFrame, path: str, *partition_by: str) -> None:
    options = FileSystem(
        df.sparkSession, path
    ).write_options() | _packed_parquet_options(df.sparkSession)
    df.write.options(**options, **_SINGLE_ROW_GROUP_OPTIONS).partitionBy(
        *partition_by
    ).parquet(path, "append")


def _materialize_sequentially(
    stack: ExitStack, dfs: Iterable[DataFrame], label: str
) -> DataFrame:
    """Materialize packed DataFrames to scratch tables one at a time and return their union."""
    scratch_tables = (
        materialized(df, label, **_packed_parquet_options(df.sparkSession))
        for df in dfs
    )
    return reduce(DataFrame.union, map(stack.enter_context, scratch_tables))


def _read_ngrams(spark: SparkSession, path: str, n: int) -> DataFrame:
    shards = spark.read.schema(
        "shard long, grams binary, counts binary, n long"
    ).parquet(f"{path}/ngrams")
    return shards.filter(F.col("n") == n).drop("n")


def _read_follower_sums(spark: SparkSession, path: str, n: int) -> DataFrame:
    return spark.read.schema("shard long, sums binary").parquet(
        f"{path}/followers/n={n}"
    )


def _broadcast_word_codes(spark: SparkSession, path: str) -> Broadcast:
    words = spark.read.parquet(f"{path}/frequent_words").toArrow()
    ranked_words = words.sort_by([("count", "descending"), ("w1", "ascending")])
    return share(spark, WordCodes(ranked_words["w1"].to_numpy()))


def _summarize(counts: DataFrame, order: int, num_shards: int) -> ModelSummary:
    histogram = (
        counts.select(
            "n", F.inline(F.arrays_zip("times", "types")).alias("count", "types")
        )
        .groupBy("n", F.least("count", F.lit(MAX_DISCOUNTED_COUNT + 2)).alias("times"))
        .agg(
            F.sum("types").alias("types"),
            F.sum(F.col("count") * F.col("types")).alias("tokens"),
        )
        .collect()
    )
    rows_by_order = [
        [row for row in histogram if row.n == n] for n in range(1, order + 1)
    ]
    discounts = [
        good_turing_discounts({row.times: row.types for row in rows})
        for rows in rows_by_order
    ]
    num_tokens, vocab_size = (
        sum(row[name] for row in rows_by_order[0]) for name in ("tokens", "types")
    )
    total_discount = sum(
        row.types * discounts[0][min(row.times, MAX_DISCOUNTED_COUNT + 1)]
        for row in sorted(rows_by_order[0])
    )
    return ModelSummary(
        tokens=num_tokens,
        vocabulary=vocab_size,
        shards=num_shards,
        discounts=discounts,
        unknown_probability=(
            total_discount / num_tokens / (vocab_size + 1) if num_tokens else 1.0
        ),
    )


def _write_follower_sums(
    spark: SparkSession, path: str, n: int, summary: ModelSummary
) -> None:
    """Compute and write the two follower sums for each n-gram.

    The prefix and suffix of a stored n-gram are at least as frequent as it is, so they are stored too.
    """
    higher_order = _read_ngrams(spark, path, n + 1).withColumnRenamed("shard", "asker")

    def read_lower_order(wave: Wave) -> DataFrame:
        return _read_ngrams(spark, path, n).filter(wave.takes(F.col("shard")))

    def look_up_suffix_counts(wave: Wave) -> DataFrame:
        requests = ngrams.request_ngrams(
            higher_order,
            lambda shard: ngrams.unpack_ngrams(shard, n + 1)[:, 1:],
            summary.shards,
            wave,
        )
        return ngrams.look_up(requests, read_lower_order(wave), n, "counts")

    with ExitStack() as stack:
        suffix_counts = _materialize_sequentially(
            stack, map(look_up_suffix_counts, waves(n)), "counts"
        )
        for wave in waves(n):
            partial_sums = _cogroup_with_responses(
                higher_order,
                suffix_counts,
                partial(_compute_partial_sums, summary, n, wave),
                f"{LOOKUP_REQUEST_SCHEMA}, sums binary",
            )
            _append_packed_rows(
                ngrams.aggregate_sums(partial_sums, read_lower_order(wave), n),
                f"{path}/followers/n={n}",
            )


def _compute_partial_sums(
    summary: ModelSummary, n: int, wave: Wave, shard: pa.Table, endings: pa.Table
) -> pa.Table:
    """Compute the contribution of one shard of (n + 1)-grams to the follower sums of their contexts."""
    grams = ngrams.unpack_ngrams(shard, n + 1)
    discounted_counts = summary.discounted(n + 1, ngrams.unpack_counts(shard))
    discounted_suffix_counts = summary.discounted(
        n, ngrams.read_counts(endings, grams[:, 1:], summary.shards)
    )
    contexts = ShardedNgrams(grams[:, :-1], summary.shards, wave)
    sums = np.stack(
        (contexts.totals(discounted_counts), contexts.totals(discounted_suffix_counts)),
        axis=1,
    ).ravel()
    return pa.table(
        {
            **contexts.questions(shard["asker"][0].as_py()),
            "sums": ngrams.to_binary_array(sums, contexts.cuts * 2),
        }
    )


def _cogroup_with_responses(
    requesters: DataFrame,
    answers: DataFrame,
    func: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    groups = requesters.groupBy("asker").cogroup(answers.groupBy("asker"))
    return groups.applyInArrow(
        lambda requester, responses: func(requester, responses), schema
    )


def _block_ngrams(n: int, block: pa.RecordBatch) -> np.ndarray:
    return ngram_windows(ngrams.unpack(block["tokens"]), n)


def _remaining_mass(
    count: np.ndarray | Column, follower_sum: np.ndarray | Column
) -> np.ndarray | Column:
    return (count - follower_sum) / count


def _compute_partial_scores(
    summary: ModelSummary, block: pa.Table, answers: pa.Table
) -> pa.Table:
    """Score each token in a block by its longest stored n-gram, without applying backoff weights.

    Returns one row per document, with its index in the block as `place`. For each context length, it
    also returns a row of pending `backoffs` and lookup requests for the sums of only those contexts.
    """
    tokens = ngrams.unpack(block["tokens"])
    block_id = block["asker"][0].as_py()
    boundaries = np.flatnonzero(tokens == BOUNDARY)
    # counts[n] holds the count of the n-gram ending at each token, starting from n = 0.
    counts = [np.broadcast_to(summary.tokens, len(tokens))]
    counts += [
        ngrams.read_counts(answers, ngram_windows(tokens, n), summary.shards)
        for n in range(1, summary.order + 1)
    ]
    unigram_counts = counts[1][1:]
    probs = np.where(
        unigram_counts > 0,
        summary.discounted(1, unigram_counts) / max(summary.tokens, 1),
        summary.unknown_probability,
    )

    backoff_tables = []
    for n in range(1, summary.order):
        context_counts = counts[n][:-1]
        ngram_counts = counts[n + 1][1:]
        np.divide(
            summary.discounted(n + 1, ngram_counts),
            context_counts,
            out=probs,
            where=ngram_counts > 0,
        )
        context_ends = np.flatnonzero((context_counts > 0) & (ngram_counts == 0))
        contexts = ngrams.take_ngrams(ngram_windows(tokens, n), context_ends)
        doc_indices = np.searchsorted(boundaries, context_ends, "right") - 1
        backoffs = np.vstack(
            (
                doc_indices,
                counts[n][context_ends],
                counts[n - 1][context_ends],
                contexts.T.view(np.int64),
            )
        )
        backoff_tables.append(
            pa.table(
                {
                    "asker": [block_id],
                    "n": [n],
                    "backoffs": ngrams.pack_single_binary(backoffs.ravel()),
                }
            )
        )
        backoff_tables.append(
            pa.table(ngrams.build_lookup_requests(block_id, contexts, summary.shards))
        )

    base_probs = (unigram_counts + 0.5) / (
        summary.tokens + 0.5 * (summary.vocabulary + 1)
    )
    num_docs = len(boundaries) - 1
    scores = {
        "doc_id": block["doc_ids"][0].values,
        "n_tokens": np.diff(boundaries),
        "n_known": np.add.reduceat(unigram_counts > 0, boundaries[:-1], dtype=np.int64),
        "base_score": np.add.reduceat(np.log10(base_probs), boundaries[:-1]),
        "score": np.add.reduceat(np.log10(probs), boundaries[:-1]),
        "place": np.arange(num_docs),
        "asker": np.full(num_docs, block_id),
        **dict.fromkeys(("n", "shard"), pa.nulls(num_docs, pa.int64())),
        **dict.fromkeys(("backoffs", "keys"), pa.nulls(num_docs, pa.binary())),
    }
    return pa.concat_tables(
        [pa.table(scores), *backoff_tables], promote_options="default"
    )


def _apply_backoff_weights(
    summary: ModelSummary, draft: pa.Table, sums: pa.Table
) -> pa.Table:
    """Apply backoff weights to a block's partial scores.

    A context's backoff weight normalizes its next-word distribution. It is the probability mass not
    assigned to its stored followers, divided by the mass not assigned to the same words in the
    lower-order context.
    """
    docs = draft.filter(draft["place"].is_valid()).sort_by("place")
    scores = docs["score"].to_numpy()
    for n in range(1, summary.order):
        backoffs = ngrams.unpack(
            draft["backoffs"].filter(pc.equal(draft["n"], n))
        ).reshape(3 + n, -1)
        doc_indices, context_counts, lower_order_counts = backoffs[:3].view(np.int64)
        follower_sums, lower_order_sums = ngrams.read_sums(
            sums, backoffs[3:].T, summary.shards
        ).T
        weights = _remaining_mass(context_counts, follower_sums) / _remaining_mass(
            lower_order_counts, lower_order_sums
        )
        scores = scores + np.bincount(doc_indices, np.log10(weights), len(scores))
    return pa.table({name: docs[name] for name in _SCORE_FIELDS} | {"score": scores})
