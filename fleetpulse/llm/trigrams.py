"""A trigram index for prefiltering the documents a regular expression can match (Cox, 2012).

Each posting is a bitmap of the 64 consecutive ids in a bucket. Full posting lists are never collected,
so even a trigram that occurs in every document causes no skew, and AND and OR are bitwise operations.
"""

import re
import warnings
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from re import _constants as ops
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.documents import text_or_empty

# A subpattern with more literal expansions than this is treated as matching anything.
MAX_EXPANSIONS = 16
# Syntax that differs between Java, which runs the patterns, and Python, which parses them: nested
# character classes, class intersections, vertical whitespace, octal escapes and the u and x flags.
_AMBIGUOUS_SYNTAX = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*(?:\[|&&)|\\[v0]|\(\?[a-z]*[ux]"
)


@dataclass(frozen=True)
class Query:
    """A boolean AND or OR over trigrams and nested queries."""

    needs_all: bool
    parts: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def bitmap(self, positions: Mapping[str, int]) -> str:
        """Build the SQL for the bitmap of matching documents, given each trigram's position in `postings`."""
        operands = (
            f"postings[{positions[p]}]" if isinstance(p, str) else p.bitmap(positions)
            for p in self.parts
        )
        return (
            f"({(' & ' if self.needs_all else ' | ').join(sorted(operands)) or '-1L'})"
        )


MATCH_ALL = Query(True, frozenset())


def _all_of(parts: Iterable[Query | str]) -> Query:
    return Query(True, frozenset(parts) - {MATCH_ALL})


def _any_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts)
    return MATCH_ALL if MATCH_ALL in parts else Query(False, parts)


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that matches `pattern`, or `MATCH_ALL` if no trigram is required."""
    if _AMBIGUOUS_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _required_trigrams(_parser.parse(pattern))
    except (re.error, FutureWarning):
        return MATCH_ALL


def _required_trigrams(sequence: Iterable[tuple]) -> Query:
    """Expand runs of regex nodes into literals, up to `MAX_EXPANSIONS` per run, and AND their trigram queries."""
    clauses, literals = [], {""}
    for op, argument in sequence:
        expansions = _expand_node(op, argument)
        if extended := _concat_expansions(literals, expansions):
            literals = extended
            continue
        clauses.append(_query_for_literals(literals))
        literals = expansions or {""}
        if op is ops.SUBPATTERN:
            clauses.append(_required_trigrams(argument[-1]))
        elif op is ops.BRANCH:
            clauses.append(_any_of(map(_required_trigrams, argument[-1])))
        elif (
            op in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT)
            and argument[0]
        ):
            clauses.append(_required_trigrams(argument[-1]))
    return _all_of([*clauses, _query_for_literals(literals)])


def _query_for_literals(literals: Iterable[str]) -> Query:
    return _any_of(
        _all_of(literal[i : i + 3] for i in range(len(literal) - 2))
        for literal in literals
    )


def _expand_node(op, argument) -> set[str] | None:
    """Return all strings a regex node matches, lowercased, or None unless they form a small ASCII-only set."""
    if op is ops.LITERAL:
        return _expand_node(ops.RANGE, (argument, argument))
    if op is ops.RANGE:
        return (
            {chr(code).lower() for code in range(argument[0], argument[1] + 1)}
            if argument[1] < 128
            else None
        )
    if op is ops.IN:
        return _union_expansions(_expand_node(*member) for member in argument)
    if op is ops.BRANCH:
        return _union_expansions(map(_expand_sequence, argument[-1]))
    if op is ops.SUBPATTERN:
        return _expand_sequence(argument[-1])
    if op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and argument[:2] == (0, 1):
        return _union_expansions([{""}, _expand_sequence(argument[-1])])
    return {""} if op in (ops.AT, ops.ASSERT, ops.ASSERT_NOT) else None


def _expand_sequence(sequence: Iterable[tuple]) -> set[str] | None:
    literals = {""}
    for node in sequence:
        literals = _concat_expansions(literals, _expand_node(*node))
    return literals


def _concat_expansions(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if prefixes and suffixes and len(prefixes) * len(suffixes) <= MAX_EXPANSIONS:
        return {prefix + suffix for prefix in prefixes for suffix in suffixes}
    return None


def _union_expansions(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    alternatives = list(alternatives)
    return set().union(*alternatives) if all(alternatives) else None


def bucket() -> Column:
    """Return the bucket for `doc_id`. Rows with the same id share a bit, and a null id is treated as 0."""
    return F.expr("shiftright(coalesce(bigint(doc_id), 0), 6) AS bucket")


def bit() -> Column:
    return F.expr("shiftleft(1L, int(coalesce(bigint(doc_id), 0) & 63)) AS bit")


def build_index(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Build the postings (`trigram`, `bucket`, `docs`) for every byte trigram in the lowercased texts.

    A full index can be stored and reused with any rules. For a single scan, pass `trigrams` to index
    only those its queries reference.
    """
    last_start = F.length("bytes") - 2
    occurrences = (
        docs.select(
            bucket(), bit(), F.lower(text_or_empty()).cast("binary").alias("bytes")
        )
        .withColumn(
            "start", F.explode(F.when(last_start > 0, F.sequence(F.lit(1), last_start)))
        )
        .withColumn("trigram", F.expr("substring(bytes, start, 3)"))
    )
    if trigrams is not None:
        occurrences = occurrences.filter(
            F.col("trigram").cast("string").isin(sorted(trigrams))
        )
    return occurrences.groupBy("trigram", "bucket").agg(F.bit_or("bit").alias("docs"))


def search(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return one row per `bucket` containing any queried trigram, with a candidate bitmap column per query name."""
    trigrams = sorted(set().union(*(query.trigrams() for query in queries.values())))
    positions = {trigram: position for position, trigram in enumerate(trigrams)}
    postings = F.transform(
        F.lit(trigrams).cast("array<string>"),
        lambda trigram: F.coalesce(F.col("found")[trigram], F.lit(0)),
    )
    return (
        index.withColumn("trigram", F.col("trigram").cast("string"))
        .filter(F.col("trigram").isin(trigrams))
        .groupBy("bucket")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trigram", "docs"))).alias(
                "found"
            )
        )
        .select("bucket", postings.alias("postings"))
        .select(
            "bucket",
            *(
                F.expr(query.bitmap(positions)).alias(name)
                for name, query in queries.items()
            ),
        )
    )
