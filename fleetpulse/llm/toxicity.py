"""Score toxicity with a weighted lexicon, and learn that lexicon from labelled documents.

Text is normalized to undo homoglyph and leetspeak obfuscation, then a single Aho-Corasick pass finds
all terms and exception phrases. The total weight of the terms outside exceptions is divided by the
square root of the word count, so longer texts need more toxic terms to be flagged, but the amount
required grows sublinearly with length.
"""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.documents import text_bytes
from fleetpulse.llm.workers import decoded, split_into_blocks, prepare_workers, share
from fleetpulse.sources.scratch import materialized

# Cyrillic and Greek homoglyphs of each Latin letter.
HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "ВΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ",
    "h": "һНΗ",
    "i": "іІιΙ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Soft hyphen, zero-width characters and the byte order mark.
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Leetspeak digits and symbols that replace letters within a word.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
# Allowlist of harmless phrases that contain potentially insulting words.
ALLOWED_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "idiot proof",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
)

# Prefix lengths used to generate candidate stems.
STEM_LENGTHS = range(3, 10)
# Minimum fraction of a term's occurrences that must be in toxic documents.
MIN_PRECISION = 0.8
# Multiplicative step between candidate thresholds.
THRESHOLD_STEP = 1.1

_DEOBFUSCATION_MAP = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
} | dict.fromkeys(INVISIBLE_CHARS, "")
_OBFUSCATED_CHAR_PATTERN = re.compile(f"[{''.join(_DEOBFUSCATION_MAP)}]")
_LEET_RUN_PATTERN = re.compile(f"[{re.escape(''.join(LEET_SUBSTITUTIONS))}]+")
_LEET_TRANSLATION = str.maketrans(LEET_SUBSTITUTIONS)
_WORD_PATTERN = re.compile(r"[^\W_]+")


def normalize_words(text: str) -> list[str]:
    """Split text into deobfuscated, case-folded words. Accents are preserved because they distinguish words."""
    text = _OBFUSCATED_CHAR_PATTERN.sub(
        lambda match: _DEOBFUSCATION_MAP[match[0]], unicodedata.normalize("NFKC", text)
    )
    return _WORD_PATTERN.findall(_LEET_RUN_PATTERN.sub(_decode_leet, text.casefold()))


def _decode_leet(run: re.Match) -> str:
    """Decode a leetspeak run adjacent to a letter, except for symbols that could be punctuation in that position."""
    text, (start, end) = run.string, run.span()
    after_letter = text[start - 1 : start].isalpha()
    before_letter = text[end : end + 1].isalpha()
    if before_letter:
        return (
            run[0] if after_letter else run[0].replace("!", " ").replace("@", " ")
        ).translate(_LEET_TRANSLATION)
    return (
        run[0].rstrip("@$!").translate(_LEET_TRANSLATION) + " " * (run[0][-1] in "@$!")
        if after_letter
        else run[0]
    )


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. A term ending in `*` is a stem and matches by prefix.

    `threshold` is the length-normalized weight that maps to a score of 0.5.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWED_PHRASES
    threshold: float = 0.1

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term, is_exception in (
            dict.fromkeys(self.weights, False) | dict.fromkeys(self.exceptions, True)
        ).items():
            if normalized := " ".join(normalize_words(term)):
                key = f" {normalized}" if term.endswith("*") else f" {normalized} "
                automaton.add_word(key, (len(key), term, is_exception))
        automaton.make_automaton()
        return automaton

    def judge(self, text: str) -> tuple[float, list[str]]:
        """Return the length-normalized weight and the distinct matched terms in descending weight order.

        When several terms start at the same word, only the highest-weighted one counts.
        """
        words = normalize_words(text)
        terms_by_start = {}
        allowed_offsets = set()
        matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        for end, (length, term, is_exception) in matches:
            start = end - length + 1
            if is_exception:
                allowed_offsets.update(range(start, end))
            else:
                terms_by_start.setdefault(start, []).append((-self.weights[term], term))
        hits = sorted(
            min(terms)
            for start, terms in terms_by_start.items()
            if start not in allowed_offsets
        )
        total_weight = sum(self.weights[term] for _, term in hits)
        return total_weight / math.sqrt(len(words) or 1), list(
            dict.fromkeys(term for _, term in hits)
        )


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each row's `doc_id`, `score` (0 to 1), `predicted` (1 if `score` >= 0.5) and matched `terms`.

    Texts with no matches, including empty ones, score 0. Requires no shuffle.
    """
    score = F.col("density") / (F.col("density") + lexicon.threshold)
    return _match_lexicon(docs, "doc_id", lexicon).select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        "terms",
    )


def _match_lexicon(docs: DataFrame, keep_col: str, lexicon: Lexicon) -> DataFrame:
    broadcast_lexicon = share(docs.sparkSession, lexicon)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            densities, terms = zip(
                *map(broadcast_lexicon.value.judge, decoded(block["text"]))
            )
            results = {
                "density": pa.array(densities, pa.float64()),
                "terms": pa.array(terms, pa.list_(pa.string())),
            }
            yield pa.record_batch({keep_col: block[keep_col], **results})

    texts = docs.select(keep_col, text_bytes().alias("text"))
    return texts.mapInArrow(
        score_partition,
        f"{keep_col} {texts.dtypes[0][1]}, density double, terms array<string>",
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = ALLOWED_PHRASES,
    max_labels: int = 200_000,
    max_terms: int = 50_000,
) -> Lexicon:
    """Learn the terms, weights and threshold from the documents listed in `labels` (`doc_id`, `toxic`).

    At most `max_labels` labels are sampled by id hash, and the lexicon has at most `max_terms` terms;
    these limits bound all broadcast and collected data. Null labels and ids are ignored, and an id
    with conflicting labels is treated as toxic. The lexicon is empty unless both classes are present.
    """
    sampled_labels = (
        labels.select("doc_id", (F.col("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labels)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with materialized(labelled_docs, "labelled-texts") as examples:
        weights = _select_discriminative_terms(examples, max_terms)
        with materialized(
            _match_lexicon(examples, "toxic", Lexicon(weights, exceptions)), "matches"
        ) as matches:
            weights = {term: weights[term] for term in _prune_terms(matches)}
        threshold = _best_threshold(
            _match_lexicon(examples, "toxic", Lexicon(weights, exceptions))
        )
    return Lexicon(weights, exceptions, threshold)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in split_into_blocks(batches):
        doc_freq, toxic_doc_freq = Counter(), Counter()
        for text, is_toxic in zip(decoded(block["text"]), block["toxic"].to_pylist()):
            words = set(normalize_words(text))
            doc_freq.update(words)
            if is_toxic:
                toxic_doc_freq.update(words)
        if doc_freq:
            toxic_counts = [toxic_doc_freq.get(word, 0) for word in doc_freq]
            yield pa.record_batch(
                {
                    "word": list(doc_freq),
                    "toxic": toxic_counts,
                    "total": list(doc_freq.values()),
                }
            )


def _select_discriminative_terms(
    examples: DataFrame, max_terms: int
) -> dict[str, float]:
    """Select words and stems significantly associated with toxic texts, weighted by log odds ratio."""
    prepare_workers(examples.sparkSession)
    sum_exprs = F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    texts = examples.select("toxic", text_bytes().alias("text"))
    counts = (
        texts.mapInArrow(_count_words, "word string, toxic long, total long")
        .groupBy("word")
        .agg(*sum_exprs)
    )
    with materialized(counts, "word-counts") as word_counts:
        n_toxic, n_total, vocab_size = word_counts.agg(*sum_exprs, F.count("*")).first()
        if not n_toxic or n_toxic == n_total:
            return {}
        base_rate = n_toxic / n_total
        stem_exprs = (
            f"if(length(word) >= {n}, left(word, {n}) || '*', NULL)"
            for n in STEM_LENGTHS
        )
        terms = (
            word_counts.selectExpr(
                f"explode(array(word, {', '.join(stem_exprs)})) AS term",
                "toxic",
                "total",
            )
            .filter("term IS NOT NULL")
            .groupBy("term")
            .agg(*sum_exprs)
            .filter(f"toxic >= {MIN_PRECISION} * total")
            .selectExpr(
                "term",
                f"ln((toxic + 0.5) / (total - toxic + 0.5)) - {math.log(base_rate / (1 - base_rate))}D AS weight",
                f"toxic * ln(toxic / total / {base_rate}D)"
                f" + coalesce((total - toxic) * ln((1 - toxic / total) / {1 - base_rate}D), 0) AS evidence",
            )
            # Multiple-testing cutoff: about one word in the vocabulary reaches this log-likelihood ratio by chance.
            .filter((F.col("evidence") > math.log(vocab_size)) & (F.col("weight") > 0))
        )
        return dict(
            terms.orderBy(F.desc("evidence"), "term")
            .limit(max_terms)
            .select("term", "weight")
            .collect()
        )


def _prune_terms(matches: DataFrame) -> list[str]:
    """Keep terms that are the top match in toxic texts at least as often as they match non-toxic texts.

    This removes benign words that only appear toxic because they occur in a heavily duplicated toxic text.
    """
    return sorted(
        row.term
        for row in matches.select("toxic", F.posexplode("terms").alias("place", "term"))
        .groupBy("term")
        .agg(
            F.expr("count_if(toxic AND place = 0) >= count_if(NOT toxic) AS is_needed")
        )
        .filter("is_needed")
        .collect()
    )


def _best_threshold(scored_examples: DataFrame) -> float:
    """Return the threshold with the fewest misclassifications, at the log-scale midpoint between density bins."""
    bins = (
        scored_examples.groupBy(F.floor(F.log(THRESHOLD_STEP, "density")).alias("step"))
        .agg(F.expr("count_if(toxic) - count_if(NOT toxic) AS loss"))
        .collect()
    )
    bins = sorted(row for row in bins if row.step is not None)
    if not bins:
        return Lexicon.threshold
    # There is no data outside the observed density range, so leave a wide margin.
    margin = math.log(16, THRESHOLD_STEP)
    edges = [bins[0].step - margin, *(row.step for row in bins), bins[-1].step + margin]
    errors = list(accumulate((row.loss for row in bins), initial=0))
    best_idx = errors.index(min(errors))
    return THRESHOLD_STEP ** ((edges[best_idx] + 1 + edges[best_idx + 1]) / 2)
