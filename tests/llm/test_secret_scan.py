"""Test trigram-indexed secret scanning against a brute-force regex scan. All credentials are dummy values."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetpulse.llm import trigrams
from fleetpulse.llm.secret_scan import RULES, Rule, find_secrets, redact_secrets
from fleetpulse.llm.trigrams import MATCH_ALL, Query, build_trigram_query
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, with_edge_case_rows

ACCESS = "AKIA" + "EXAMPLE0" * 2
HEX = "0123456789abcdef" * 2
KNOWN_FORMAT_SECRETS = [
    "ghp_" + "x" * 36,
    "xoxb-" + "0" * 10,
    "AIza" + "x" * 35,
    "sk_test_" + "x" * 16,
    "eyJxxxxxxxx.eyJxxxxxxxx.xx",
    "Bearer " + "x" * 20,
    "ftp://name:word@example.org",
    "-----BEGIN PRIVATE KEY-----\nxxxx\n-----END PRIVATE KEY-----",
]
FRAGMENTS = [
    *"Token API_KEY apikey passwd = = : ' abc xyz123 é 👍 İ".split(),
    " ",
    "\n",
    ACCESS,
    ACCESS[:-1],
    HEX[:23],
]


def find_reference_spans(text: str | None, rules=RULES) -> list[tuple]:
    matches = [
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_chars
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def matches_query(query: Query | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(part, text) for part in query.parts
    )


def collect_spans(secrets_df) -> list[tuple]:
    return [(row.doc_id, list(map(tuple, row.spans))) for row in secrets_df.collect()]


def test_indexed_scan_finds_all_reference_spans(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(400)
    ]
    texts = [
        f"👍 token={HEX}",
        "token=token: abcdefg",
        f"é {ACCESS} " * 5000,
        *KNOWN_FORMAT_SECRETS,
        *random_texts,
    ]
    rows = [
        *with_edge_case_rows(texts),
        (None, ACCESS),
        (-(2**63), ACCESS),
        (2**63 - 1, ACCESS),
    ]
    expected = [(doc_id, find_reference_spans(text)) for doc_id, text in rows]
    assert expected[:2] == [(0, [("assign", 2, 40), ("hex", 8, 40)]), (1, [])]
    assert {kind for _, spans in expected for kind, *_ in spans} == {
        rule.kind for rule in RULES
    }
    assert_same_rows(collect_spans(find_secrets(documents(spark, rows))), expected)


def test_full_index_prunes_candidates_for_new_rule(spark):
    docs_df = documents(
        spark,
        [
            (0, "pin 1234"),
            (1, "spin it"),
            (2, "nothing"),
            (3, "pi 3141"),
            (64, "pin 9999"),
        ],
    )
    index = trigrams.build_index(docs_df)
    rule = Rule("pin", r"pin \d{4}")
    assert_same_rows(
        trigrams.search(index, {"pin": build_trigram_query(rule.pattern)}),
        [(0, 0b11), (1, 0b1)],
    )
    assert_same_rows(
        find_secrets(docs_df, [rule], index).filter("size(spans) > 0").select("doc_id"),
        [(0,), (64,)],
    )


def test_rules_without_required_trigrams_fall_back_to_full_scan(spark):
    secrets_df = find_secrets(
        documents(spark, [(1, "x 1234"), (2, "x")]), [Rule("digits", r"\p{N}{4}")]
    )
    assert_same_rows(collect_spans(secrets_df), [(1, [("digits", 2, 6)]), (2, [])])
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern",
    ["ab", "abc|d", "(abc)?", "(abc)*d", "[^a]bc", "a.c", "[a[b]]cde", "(?iu)ssk"],
)
def test_optional_short_and_ambiguous_patterns_compile_to_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


@pytest.mark.parametrize(
    "pattern",
    [
        r"(?i)api_?key=\w+",
        r"(foo|ba[rz])+qux?x",
        r"a(bcd)*e(fgh|i\dj)klm",
        r"x(?!y)abcd{2,3}éfg",
        r"\bab[c-f]g",
    ],
)
@settings(max_examples=50)
@given(data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    query = build_trigram_query(pattern)
    assert not matches_query(query, "an ordinary sentence")
    match_strategy = st.from_regex(
        re.compile(pattern, re.ASCII), alphabet=st.characters(max_codepoint=255)
    )
    assert matches_query(query, data.draw(match_strategy))


def test_redaction_merges_overlapping_spans_and_preserves_clean_rows(spark):
    clean_rows = [(2, None), (3, ""), (None, "no token here"), (4, "same"), (4, "same")]
    docs_df = documents(
        spark, [(1, f"👍 token={HEX}x, {ACCESS}{HEX} end"), (1, ACCESS), *clean_rows]
    )
    expected_df = documents(
        spark, [(1, "👍 [REDACTED], [REDACTED] end"), (1, "[REDACTED]"), *clean_rows]
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert_same_rows(redacted_df, expected_df)
