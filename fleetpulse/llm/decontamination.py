"""Finding benchmark items inside documents, with built-in functions only.

1. Each item is indexed by its rarest shingles, so many that the others together weigh too little for
   a match (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006).
2. The shingle at every word of every document is looked up there. Every passage that is similar
   enough holds an indexed shingle, so none is missed, wherever and however it was edited.
3. All passages of the item's length around such a shingle are compared with the item by the weighted
   Jaccard similarity of their shingles.

Words are runs of letters and digits in lower case, so case, punctuation and line breaks hide nothing.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.documents import content_hash, filter_by_doc_keys, text_or_empty
from fleetpulse.operators.joins import skew_safe_join
from fleetpulse.session import spread
from fleetpulse.sources.scratch import materialize

# Votes are counted in fields of a long, and those of the top bits would overflow its sign.
FINGERPRINT_BITS = 60
# Bounds on the similarity are eased by this much, so that rounding rules out no match.
_EPSILON = 1e-9


@dataclass(frozen=True)
class MatchConfig:
    """How closely a passage must resemble an item."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    # Rows of three numbers that are broadcast at once. A larger index takes several passes.
    index_rows_per_pass: int = 8_000_000


def find_leaks(
    docs: DataFrame, items: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """One row for each document and item of (`item_id`, `text`) in it.

    The columns are `doc_id`, `content_hash`, `item_id`, and of the best passage `similarity` and
    `first_word`, counted from 0. A passage is any run of the item's length, or a whole shorter text,
    that shares a shingle with the item. It is aligned if that shingle has the same place in both, and
    then it may also be cut off by an end of the text. Ties go to aligned passages, then to the first.

    Repeated rows of either table are reported once. Texts without words match nothing. Only the
    words around indexed shingles are shuffled, never the corpus.
    """
    items = materialize(
        _with_words(items, "item_id").withColumn("item", F.xxhash64("words")), "items"
    )
    texts = (
        items.dropDuplicates(["item"])
        .withColumn("item_words", F.size("words"))
        .filter("item_words > 0")
    )
    texts = texts.withColumn(
        "width", F.least("item_words", F.lit(matching.shingle_words))
    )
    widths = sorted(row[0] for row in texts.select("width").distinct().collect()) or [1]
    weighted = materialize(_weighted_shingles(texts), "item-shingles")

    least = matching.min_similarity - _EPSILON
    index = materialize(
        _build_prefix_index(weighted, matching.shingle_words, least), "item-index"
    )
    passes = max(1, -(-index.count() // matching.index_rows_per_pass))
    parts = [
        index.filter(F.pmod(F.xxhash64("item", "key"), F.lit(passes)) == part)
        for part in range(passes)
    ]
    stretches = reduce(
        DataFrame.union, (_find_candidate_spans(docs, part, widths) for part in parts)
    )

    rank = F.struct(
        (-_weighted_jaccard()).alias("negated"),
        (~F.col("is_aligned")).alias("is_shifted"),
        "first_word",
    )
    best = (
        _find_candidate_passages(spread(stretches), spread(weighted), least)
        .select("doc_id", "content_hash", "item", rank.alias("rank"))
        .groupBy("doc_id", "content_hash", "item")
        .agg(F.min("rank").alias("best"))
        .selectExpr(
            "doc_id",
            "content_hash",
            "item",
            "-best.negated AS similarity",
            "best.first_word",
        )
        .filter(F.col("similarity") >= matching.min_similarity)
    )
    named = skew_safe_join(best, items.select("item", "item_id").distinct(), ["item"])
    return named.select("doc_id", "content_hash", "item_id", "similarity", "first_word")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The rows, with all their columns, in which `find_leaks` finds no item."""
    leaks = find_leaks(docs, items, matching).select("doc_id", "content_hash")
    return filter_by_doc_keys(docs, materialize(leaks, "leaks"), "anti")


def _with_words(rows: DataFrame, *columns: Column | str) -> DataFrame:
    words = F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return rows.select(*columns, words.alias("words"))


def window_simhash(widest: int) -> Column:
    """The bits that are set in more than half of the `width` elements of `hashes` from `start`.

    The votes are added side by side in the fields of a few longs: those of three words in fields of
    two bits, of fifteen in four bits, and of all in eight. Written out like this the sum compiles to
    straight code, whereas a lambda would be interpreted for every word of every window.
    """

    def every(field_bits: int, value: int) -> str:
        return f"{sum(value << at for at in range(0, FINGERPRINT_BITS, field_bits))}L"

    def widened(groups: list[list[str]], at_once: int) -> list[list[str]]:
        """Long k of a group holds the votes on the bits k, k + field width and so on."""
        bits = len(groups[0])
        mask = every(2 * bits, (1 << bits) - 1)
        return [
            [
                " + ".join(
                    f"(shiftrightunsigned({group[k % bits]}, {k // bits * bits}) & {mask})"
                    for group in groups[first : first + at_once]
                )
                for k in range(2 * bits)
            ]
            for first in range(0, len(groups), at_once)
        ]

    words = [
        [f"if({place} < width, hashes[start + {place}], 0L)"] for place in range(widest)
    ]
    (votes,) = widened(widened(widened(words, 3), 5), widest)
    # This lifts exactly the majorities to 64 or more.
    bias = f"{every(8, 1)} * (63 - shiftright(width, 1))"
    bits = (
        f"shiftleft(shiftright({count} + {bias}, 6) & {every(8, 1)}, {k})"
        for k, count in enumerate(votes)
    )
    return F.expr(f"coalesce({' | '.join(bits)}, 0L)")


def _word_shingles() -> Column:
    """Every run of `width` of the `words`, in order."""
    starts = F.sequence(F.lit(1), F.size("words") - F.col("width") + 1)
    return F.transform(
        starts, lambda at: F.concat_ws(" ", F.slice("words", at, F.col("width")))
    )


def _weighted_shingles(texts: DataFrame) -> DataFrame:
    """Each item's `item_runs`, the distinct ones as `shingles`, and their total `item_weight`.

    Shingles in many items, such as a question's template, weigh less than 1.
    """
    texts = texts.select("item", "item_words", _word_shingles().alias("item_runs"))
    shingles = texts.select(
        "item", F.explode(F.array_distinct("item_runs")).alias("shingle")
    )
    weights = shingles.groupBy("shingle").agg(
        (1 / (1 + F.log(F.count("*")))).alias("weight")
    )
    listed = (
        skew_safe_join(shingles, weights, ["shingle"])
        .groupBy("item")
        .agg(
            F.sort_array(F.collect_list(F.struct("shingle", "weight"))).alias(
                "shingles"
            )
        )
    )
    return skew_safe_join(texts, listed, ["item"]).withColumn(
        "item_weight", _total_weight("shingles")
    )


def _build_prefix_index(weighted: DataFrame, widest: int, least: float) -> DataFrame:
    """The `key` of an item's rarest shingles, until the rest have less than the share `least` of its weight."""
    # Of two shingles that weigh the same, the longer is less likely to be a common phrase.
    rarest_last = Window.partitionBy("item").orderBy(
        "weight", F.length("shingle"), "shingle"
    )
    so_far = F.sum("weight").over(
        rarest_last.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    key = F.xxhash64(
        *(F.get(F.split("shingle", " "), place) for place in range(widest))
    )
    return (
        weighted.select("item", "item_words", "item_weight", F.inline("shingles"))
        .withColumn("weight_so_far", so_far)
        .filter(F.col("weight_so_far") >= least * F.col("item_weight"))
        .select(key.alias("key"), "item", "item_words")
    )


def _find_candidate_spans(
    docs: DataFrame, index: DataFrame, widths: list[int]
) -> DataFrame:
    """The `words` from `origin` that hold all passages with an `item`'s shingles at `first_hit` to `last_hit`."""
    words = (
        F.expr(f"if({place} < width, words[start + {place}], NULL)")
        for place in range(widths[-1])
    )
    stretches = (
        _with_words(docs, "doc_id", content_hash())
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumn(
            "start",
            F.expr(
                "explode(if(size(words) >= width, sequence(0, size(words) - width), NULL))"
            ),
        )
        .withColumn("key", F.xxhash64(*words))
        .join(F.broadcast(index), "key")
        # Hits that lie close together share a stretch.
        .withColumn(
            "origin", F.expr("greatest(start - start % item_words - item_words, 0)")
        )
        .withColumn("words", F.expr("slice(words, origin + 1, 3 * item_words)"))
        .groupBy("doc_id", "content_hash", "item", "width", "origin", "words")
        .agg(F.min("start").alias("first_hit"), F.max("start").alias("last_hit"))
    )
    return materialize(stretches, "stretches")


def _find_candidate_passages(
    stretches: DataFrame, weighted: DataFrame, least: float
) -> DataFrame:
    """The shingles `found` in each passage at `first_word` whose similarity may reach `least`."""

    def most_in_common(runs: str) -> Column:
        return F.least(F.size(F.array_intersect(runs, "item_runs")), "item_weight")

    in_place = F.filter(
        "item_runs",
        lambda run, at: run == F.get("runs", F.col("place") - F.col("origin") + at),
    )
    found = "array_distinct(slice(runs, first_word - origin + 1, place + size(item_runs) - first_word))"
    return (
        skew_safe_join(stretches, weighted, ["item"])
        .withColumn("runs", _word_shingles())
        .filter(most_in_common("runs") >= least * F.col("item_weight"))
        .withColumn(
            "place",
            F.expr("explode(sequence(first_hit + width - item_words, last_hit))"),
        )
        .withColumns(
            {
                "first_word": F.greatest("place", F.lit(0)),
                "is_aligned": F.size(in_place) > 0,
            }
        )
        .filter(
            "place BETWEEN 0 AND greatest(origin + size(words) - item_words, 0) OR is_aligned"
        )
        .withColumn("found", F.expr(found))
        .filter(most_in_common("found") >= least * _union_weight())
    )


def _total_weight(shingles: Column | str) -> Column:
    return F.aggregate(
        shingles, F.lit(0.0), lambda total, entry: total + entry["weight"]
    )


def _union_weight() -> Column:
    return F.col("item_weight") + F.size(F.array_except("found", "item_runs"))


def _weighted_jaccard() -> Column:
    """Weight in common over weight in either. Shingles that only the passage has weigh 1."""
    common = F.filter(
        "shingles", lambda entry: F.array_contains("found", entry["shingle"])
    )
    return _total_weight(common) / _union_weight()
