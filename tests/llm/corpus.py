"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "words hashes row key group x count score spans bucket block fingerprint content_hash start".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "ÉCOLE école İstanbul ß ﬁ  no break\x1cspace\x85next",
    "emoji 👩‍👩‍👧 𝔘𝔫𝔦 漢字かな \x00 nul",
    "it's they'll <|endoftext|> <s> </s> <0x41> a▁b   \n\n  end  ",
    "a" * 5000,
    " " * 777,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def generate_text(seed: int, num_words: int, vocabulary: int = 3000) -> str:
    """Generate deterministic text from short synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo zu".split()
    ranks = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks
    )


def with_edge_case_rows(texts: list[str]) -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows plus edge-case texts, a very long text, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(-1, 60_000)]))
    return [
        *rows,
        rows[0],
        (1, generate_text(9001, 40)),
        (None, generate_text(9002, 40)),
    ]


def table(spark: SparkSession, rows: list[tuple], **columns: str) -> DataFrame:
    schema = pa.schema(
        [(name, pa.type_for_alias(dtype)) for name, dtype in columns.items()]
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text) or (id, text, language, source) rows, adding columns with conflicting names."""
    docs_df = table(
        spark, rows, doc_id="int64", text="string", lang="string", source="string"
    ).repartition(3)
    extra_columns = dict.fromkeys(
        [*CONFLICTING_COLUMN_NAMES, "odd.name"], F.lit("extra")
    )
    return docs_df.withColumns(
        {"n_chars": F.length("text").cast("long"), **extra_columns}
    )
