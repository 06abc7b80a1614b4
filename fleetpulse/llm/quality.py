"""Rejecting documents whose statistics set them apart from their peers, with built-in functions only.

Two fixed rules remove what is too short or too repetitive to be prose. Every other text is compared
with the robust centre and covariance of its language and source, so what is normal for a source of
code or for a language of long words is not held against it.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm import mcd
from fleetpulse.llm.documents import WORD_PATTERN, content_hash, let, text_or_empty
from fleetpulse.operators.joins import skew_safe_join
from fleetpulse.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# A window is 2 ** 3 words long, since its hash is built by three doublings.
WINDOW_DOUBLINGS = 3
SYMBOL_PATTERN = "[#*$%&|<>]"

# The statistics in forms with a steadier variance, and the least deviation assumed for each. Most
# prose has no symbol or repeat at all, and a few of them must not make an outlier.
FEATURES = {
    "ln(word_chars / n_words)": 0.1,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
}
# The share of a normal distribution that is kept.
CONFIDENCE = 0.9999
# A source with fewer distinct texts in a language is judged by the whole language.
MIN_PEERS = 25
# What a text has in common with its peers, from the closest to the widest circle.
PEER_COLUMNS = (("lang", "source"), ("lang",))
# Up to so many estimates, of about 250 bytes each, are broadcast. More are joined by a shuffle.
BROADCAST_ESTIMATES = 250_000


def text_statistics(docs: DataFrame, *carried: Column | str) -> DataFrame:
    """The `carried` columns and counts on each text, whose words lie between ASCII white space.

    `word_chars` are the code points in words, `n_lines` the lines with a word and `n_dup_lines` those
    of them that equal an earlier one. `n_repeat_words` are the words in windows of eight that occur
    more than once. The others are `n_words`, `n_symbols` and `n_capitals`.
    """
    text = text_or_empty()
    split = docs.select(
        F.struct(*carried).alias("carried"),
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(_window_hashes(F.col("words")), _count_words_in_repeats),
    }
    # No filter is pushed below a generator, where it would split the text again for each count it names.
    counted = F.inline(
        F.array(
            F.struct(
                *(count.cast("long").alias(name) for name, count in counts.items())
            )
        )
    )
    return split.select("carried.*", counted)


def _window_hashes(words: Column) -> Column:
    def doubled(reach: int, hashes: Column) -> Column:
        pairs = F.greatest(F.size(hashes) - reach, F.lit(0))
        halves = F.slice(hashes, 1, pairs), F.slice(hashes, reach + 1, pairs)
        return F.zip_with(*halves, lambda left, right: F.xxhash64(left, right))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for doubling in range(WINDOW_DOUBLINGS):
        hashes = let(hashes, partial(doubled, 2**doubling))
    return hashes


def _count_words_in_repeats(windows: Column) -> Column:
    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            return window["hash"].isin(
                F.get(ordered, place - 1)["hash"], F.get(ordered, place + 1)["hash"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        length = F.lit(2**WINDOW_DOUBLINGS)
        fresh = F.transform(
            starts,
            lambda start, place: F.least(length, F.get(starts, place + 1) - start),
        )
        return F.aggregate(fresh, F.lit(0), lambda total, words: total + words)

    numbered = F.transform(
        windows,
        lambda value, start: F.struct(value.alias("hash"), start.alias("start")),
    )
    has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_repeats, let(let(F.sort_array(numbered), repeated_starts), covered)
    ).otherwise(0)


def evaluate_quality(
    docs: DataFrame, confidence: float = CONFIDENCE, min_peers: int = MIN_PEERS
) -> DataFrame:
    """Per row of (`doc_id`, `text`, `lang`, `source`): its statistics and a verdict.

    `base_failed` tells whether a fixed rule rejects the text, as one does any empty text. `distance`
    is the Mahalanobis distance of the others from their peers, and `kept` the verdict. A null
    language or source is a group like any other. Copies count once among the peers, so that they
    cannot outvote them. In a language with too few texts the distance is null and the text is kept.
    """
    statistics = materialize(
        text_statistics(docs, "doc_id", content_hash(), "lang", "source"),
        "text-statistics",
    )
    return _with_quality_flags(
        statistics, _peer_estimates(statistics, min_peers), confidence
    )


def drop_low_quality(
    docs: DataFrame, confidence: float = CONFIDENCE, min_peers: int = MIN_PEERS
) -> DataFrame:
    """The rows, with all their columns, that `judge_quality` keeps.

    One scan gives the estimates, and a second judges each text where it lies. Counting twice spares
    the shuffle of the whole corpus that a join with stored verdicts would take.
    """
    statistics = materialize(
        text_statistics(docs, content_hash(), "lang", "source"), "text-statistics"
    )
    rows = text_statistics(docs, F.struct("*").alias("row"), "lang", "source")
    return (
        _with_quality_flags(rows, _peer_estimates(statistics, min_peers), confidence)
        .filter("kept")
        .select("row.*")
    )


def _with_features(statistics: DataFrame) -> DataFrame:
    """Add `base_failed`, and the vector `x` of the texts that pass."""
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    vector = F.expr(f"if(base_failed, NULL, array({', '.join(FEATURES)}))")
    return statistics.withColumn("base_failed", base_failed).withColumn("x", vector)


def _peer_group(columns: Sequence[str]) -> Column:
    return F.to_json(F.array(*columns))


def _peer_estimates(statistics: DataFrame, min_peers: int) -> DataFrame:
    peers = (
        _with_features(statistics)
        .filter("NOT base_failed")
        .select("content_hash", "lang", "source", "x")
    )
    groups = F.explode(F.array(*map(_peer_group, PEER_COLUMNS)))
    vectors = materialize(
        peers.distinct().select(groups.alias("group"), "x"), "vectors"
    )
    return mcd.estimate(vectors, list(FEATURES.values()), min_peers)


def _with_quality_flags(
    statistics: DataFrame, estimates: DataFrame, confidence: float
) -> DataFrame:
    """Add `base_failed`, the `distance` from the closest circle of peers that has an estimate, and `kept`."""
    rows = _with_features(statistics).withColumn("distance", F.lit(None).cast("double"))
    distance = F.coalesce("distance", F.sqrt(mcd.squared_mahalanobis(len(FEATURES))))
    for columns in PEER_COLUMNS:
        circle = estimates.filter(F.json_array_length("group") == len(columns))
        if circle.count() <= BROADCAST_ESTIMATES:
            circle = F.broadcast(circle)
        joined = skew_safe_join(
            rows.withColumn("group", _peer_group(columns)), circle, ["group"], "left"
        )
        rows = joined.withColumn("distance", distance).select(rows.columns)
    is_outlier = F.col("distance") > math.sqrt(
        mcd.chi_square_quantile(confidence, len(FEATURES))
    )
    return rows.drop("x").withColumn(
        "kept", ~F.col("base_failed") & ~is_outlier.eqNullSafe(True)
    )
