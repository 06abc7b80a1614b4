"""Reports that run the corpus operators on a directory of `<table>.parquet`, replacing large columns with digests."""

import os
from datetime import datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import (
    byte_bpe,
    decontamination,
    quality,
    secret_scan,
    simhash,
    toxicity,
    warc,
)
from fleetpulse.llm.katz import KatzModel
from fleetpulse.llm.token_counts import count_tokens
from fleetpulse.sources.files import FileSystem
from fleetpulse.sources.scratch import make_scratch_path

BYTE_BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
FOLDS = 5
# Pages have no capture timestamp; a fixed value keeps the archives reproducible.
CAPTURED_AT = datetime(2025, 6, 30)
# Spark's minimum input split size.
MIN_SPLIT_BYTES = 4 << 20

# DuckDB reference query for the expected output of `warc_round_trip`.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 1000 AND page_id < original, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', original, NULL) AS refers_to
FROM payloads
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if it is too small to yield one split per core."""
    path = f"{data_dir}/{name}.parquet"
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    return (
        df.repartition(parallelism)
        if FileSystem(spark, path).size(path) < parallelism * MIN_SPLIT_BYTES
        else df
    )


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int) -> Column:
    """Check whether a document is in the given fold (of five), by the CRC-32 of its id. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with fold 1 held out."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(1)
    model = KatzModel.fit(
        docs.filter(~is_held_out), make_scratch_path(spark, "language-model")
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.summary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    ranks = byte_bpe.read_ranks(tokenizer_file(BYTE_BPE_RANKS, tokenizer_dir))
    encoded = byte_bpe.encode_documents(
        read_table(spark, data_dir, "documents"), ranks, ["packed_ids", "decoded"]
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains the item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontamination.find_leaks(
        read_table(spark, data_dir, "documents"), benchmark
    ).drop("content_hash")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained with fold 0 held out."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(0)
    lexicon = toxicity.learn_lexicon(
        docs, spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out)
    )
    return toxicity.score_toxicity(docs, lexicon).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and return each page's record metadata."""
    archive_dir = make_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir, CAPTURED_AT)
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics, filter result and outlier distance."""
    results = quality.evaluate_quality(read_table(spark, data_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as `kind:start:end`, plus counts and a digest of the base-rule spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and SentencePiece token counts, and whether it exceeds the context length."""
    return count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(SENTENCEPIECE_MODEL, tokenizer_dir),
    )
