"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage consumes the previous stage's output. All but the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.llm import byte_bpe, decontamination, quality, secret_scan, simhash
from fleetpulse.llm.queries import BYTE_BPE_RANKS, read_table, tokenizer_file
from fleetpulse.session import eager_shuffle_cleanup
from fleetpulse.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or an outlier for its language and source."""
    return quality.drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping one row with the lowest id per group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No rows are dropped, and rows without secrets are unchanged."""
    return secret_scan.redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (empty for null text), token count and the SHA-256 of the decoded bytes."""
    ranks = byte_bpe.read_ranks(tokenizer_file(BYTE_BPE_RANKS))
    encoded_df = byte_bpe.encode_documents(docs, ranks, ["token_ids", "decoded"])
    return encoded_df.selectExpr(
        "doc_id", "token_ids", "n_tokens", "sha2(decoded, 256) AS decoded_sha256"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    with eager_shuffle_cleanup(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
