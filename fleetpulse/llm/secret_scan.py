"""Finding and redacting credentials in texts, with built-in functions only.

A rule's pattern runs only on the documents that the trigram index leaves as candidates for it. A
rule without mandatory trigrams, such as a run of hex digits, runs on all.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm import trigrams
from fleetpulse.llm.documents import let, cumulative_sums, text_or_empty
from fleetpulse.operators.joins import skew_safe_join
from fleetpulse.sources.scratch import materialize

PLACEHOLDER = "[REDACTED]"

_EMPTY_SPANS_SQL = "CAST(array() AS array<struct<start: bigint, rule: int, end: bigint, kind: string>>)"


@dataclass(frozen=True)
class Rule:
    """A Java pattern that matches no empty text. Its leftmost matches that do not overlap are secrets.

    A match is dropped, though it still takes up its text, if its `group` has under `min_chars`.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


# Shapes that secrets of any origin have.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of keys and tokens.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,})"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    Rule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*",
    ),
    Rule("bearer", r"\bBearer [A-Za-z0-9+/_.~=-]{20,}"),
    Rule("url_login", r"\b[a-z][a-z0-9+]{1,15}://[^\s:/@]+:[^\s:/@]+@"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Per row: `doc_id` and `spans`, a list of (`kind`, `start`, `end`) that is empty for a clean text.

    Spans count code points from 0, without their end, and are ordered by start and then as the rules
    are. Those of different rules may overlap. `index` is a stored `trigrams.build_index` of the same
    documents; without it, one is built for these rules.
    """
    spans = F.transform(
        "spans",
        lambda span: F.struct(*(span[n].alias(n) for n in ("kind", "start", "end"))),
    )
    return _scan(docs.select("doc_id", "text"), rules, index).select(
        "row.doc_id", spans.alias("spans")
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """All rows and columns, with one placeholder for each run of spans that overlap or touch.

    Texts without secrets, null ones included, stay as they are. Where a text changes, so does
    `n_chars` if there is such a column.
    """
    text, spans = F.col("row.text"), F.col("spans")
    # With starts and ends sorted apart, the text between an end and the next start is in no span.
    gaps = F.zip_with(
        F.array_prepend(F.sort_array(spans["end"]), F.lit(0).cast("long")),
        F.array_append(spans["start"], F.length(text).cast("long") + 1),
        lambda after, before: F.when(
            (before > after) | (after == 0),
            F.substring(text, after + 1, before - after),
        ),
    )
    redacted = _scan(docs, rules, None).select(
        "row",
        F.when(F.size(spans) > 0, F.array_join(gaps, placeholder)).alias("redacted"),
    )
    row = F.col("row").withField("text", F.coalesce("redacted", text))
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return redacted.select(F.inline(F.array(row)))


def _scan(docs: DataFrame, rules: Sequence[Rule], index: DataFrame | None) -> DataFrame:
    """Each `row` of the documents with its `spans`."""
    queries = {
        f"rule_{place}": trigrams.build_trigram_query(rule.pattern)
        for place, rule in enumerate(rules)
    }
    queries = {
        name: query for name, query in queries.items() if query != trigrams.MATCH_ALL
    }
    if index is None:
        index = trigrams.build_index(
            docs, set().union(*(query.trigrams() for query in queries.values()))
        )
    candidates = materialize(trigrams.search(index, queries), "secret-candidates")

    def verified(place: int, rule: Rule) -> Column:
        spans = _match_spans(F.col("text"), place, rule)
        if f"rule_{place}" in queries:
            spans = F.when(F.expr(f"(rule_{place} & bit) != 0"), spans)
        return F.coalesce(spans, F.expr(_EMPTY_SPANS_SQL))

    rows = docs.select(
        trigrams.bucket(),
        trigrams.bit(),
        text_or_empty().alias("text"),
        F.struct("*").alias("row"),
    )
    spans = F.concat(
        F.expr(_EMPTY_SPANS_SQL),
        *(verified(place, rule) for place, rule in enumerate(rules)),
    )
    return skew_safe_join(rows, candidates, ["bucket"], "left").select(
        "row", F.sort_array(spans).alias("spans")
    )


def _match_spans(text: Column, place: int, rule: Rule) -> Column:
    """A rule's spans, or null. Matches and the gaps before them add up to the positions."""
    pattern = F.lit(rule.pattern)

    def span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - F.length(match),
            "rule": F.lit(place),
            "end": end,
            "kind": F.lit(rule.kind),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def located(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = cumulative_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        spans = F.zip_with(matches, ends, span)
        if rule.min_chars:
            groups = F.regexp_extract_all(text, pattern, rule.group)
            spans = F.array_compact(
                F.zip_with(
                    spans,
                    groups,
                    lambda found, group: F.when(
                        F.length(group) >= rule.min_chars, found
                    ),
                )
            )
        return F.when(F.size(matches) > 0, spans)

    return let(F.regexp_extract_all(text, pattern, 0), located)
