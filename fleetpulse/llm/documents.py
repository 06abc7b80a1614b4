"""Column expressions for documents, and helpers for filtering documents by an operator's results."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Maximum number of keys to broadcast. Each takes about 100 bytes in the hash table.
BROADCAST_KEYS = 1_000_000


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the full text as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def content_hash() -> Column:
    """Hash the text to distinguish rows that share a `doc_id` but differ in content."""
    return F.xxhash64(F.isnull("text"), "text").alias("content_hash")


def filter_by_doc_keys(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Keep (`semi`) or drop (`anti`) the rows whose `doc_id` and `content_hash` appear in `doc_keys`.

    `doc_keys` is counted before the join, so it should be materialized. A small key set is broadcast
    to avoid shuffling the documents. A larger one falls back to a shuffle join.
    """
    keyed_docs = docs.select(
        F.struct("doc_id", content_hash()).alias("key"), F.struct("*").alias("row")
    )
    keys = doc_keys.select(F.struct("doc_id", "content_hash").alias("key"))
    return keyed_docs.join(
        F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, "key", how
    ).select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if a lambda in `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def cumulative_sums(numbers: Column) -> Column:
    """Return the cumulative sums of an array.

    Appending to an array copies it, so the sums are built in chunks of about sqrt(length) elements.
    """

    def scan_chunk(initial: Column, chunk: Column) -> Column:
        sums = F.aggregate(
            chunk, F.array(initial), lambda acc, x: F.array_append(acc, _last(acc) + x)
        )
        return F.slice(sums, 2, F.size(chunk))

    def scan_in_chunks(values: Column) -> Column:
        chunk_size = (F.sqrt(F.size(values)) + 1).cast("int")
        chunks = F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), chunk_size),
            lambda start: F.slice(values, start, chunk_size),
        )
        sums = F.aggregate(
            chunks,
            F.expr("CAST(array(array(0)) AS array<array<bigint>>)"),
            lambda acc, chunk: F.array_append(
                acc, scan_chunk(_last(_last(acc)), chunk)
            ),
        )
        return F.slice(F.flatten(sums), 2, F.size(values))

    return let(numbers, scan_in_chunks)


def _last(array: Column) -> Column:
    return F.try_element_at(array, F.lit(-1))
