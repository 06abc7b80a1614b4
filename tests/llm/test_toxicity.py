"""Test text normalization, term matching and lexicon learning with synthetic insults and obfuscations."""

import pytest

from fleetpulse.llm.toxicity import (
    Lexicon,
    normalize_words,
    learn_lexicon,
    score_toxicity,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, generate_text, table, with_edge_case_rows

LEXICON = Lexicon(
    {"idiot": 4.0, "idio*": 1.0, "trash": 2.0, "shut up": 3.0}, threshold=1.0
)


@pytest.mark.parametrize(
    ("text", "words"),
    [
        ("You 1D10T!!", "you idiot"),
        ("іdіоt ｉdiot id​iot id!ot", "idiot idiot idiot idiot"),
        ("tr@$h, $cum$$$ l0s3r5", "trash scum losers"),
        ("455 costs $5 @idiot !idiot", "455 costs 5 idiot idiot"),
        ("año", "año"),
    ],
)
def test_normalizes_obfuscation_without_mapping_numbers_or_punctuation_to_letters(
    text, words
):
    assert normalize_words(text) == words.split()


@pytest.mark.parametrize(
    ("text", "density", "terms"),
    [
        ("shut\nup, you 1diot", 7 / 2, ["idiot", "shut up"]),
        ("that is so idiotic", 1 / 2, ["idio*"]),
        ("trash trash trash trash", 8 / 2, ["trash"]),
        ("empty the trash can", 0, []),
        ("trash can, you trash", 2 / 2, ["trash"]),
        ("trashed antiidiot", 0, []),
        ("", 0, []),
    ],
)
def test_density_excludes_exceptions_and_divides_weights_by_sqrt_word_count(
    text, density, terms
):
    assert LEXICON.judge(text) == (density, terms)


def test_scores_every_row(spark):
    rows = with_edge_case_rows(["idiot", "take your trash away"])
    toxic_scores = {
        "idiot": (0.8, 1, ["idiot"]),
        "take your trash away": (0.5, 1, ["trash"]),
    }
    expected = [
        (doc_id, *toxic_scores.get(text, (0.0, 0, []))) for doc_id, text in rows
    ]
    assert_same_rows(score_toxicity(documents(spark, rows), LEXICON), expected)
    assert score_toxicity(documents(spark, []), LEXICON).isEmpty()


def test_learned_lexicon_matches_unseen_suffixes_and_is_not_biased_by_duplicates(spark):
    insults = ["grumbo", *(f"snark{suffix}" for suffix in "abcdefghij")]
    toxic_texts = [
        f"{generate_text(seed, 60)} {insults[seed % 2 * (seed % 11)]}"
        for seed in range(60)
    ]
    toxic_texts += ["my garden grumbo"] * 60
    clean_texts = [
        generate_text(seed, 60) + " garden" * (seed % 100 == 0)
        for seed in range(100, 700)
    ]
    docs_df = documents(spark, list(enumerate([*toxic_texts, *clean_texts, None])))
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(721)] + [
        (0, 0),
        (None, 1),
        (500, None),
    ]
    lexicon = learn_lexicon(
        docs_df, table(spark, labels, doc_id="int64", toxic="int32")
    )

    def is_toxic(word: str) -> bool:
        return lexicon.judge(f"{generate_text(999, 60)} {word}")[0] >= lexicon.threshold

    assert [is_toxic(word) for word in ("GRUMB0", "snarkz", "garden", "")] == [
        True,
        True,
        False,
        False,
    ]


def test_lexicon_learned_without_toxic_examples_matches_nothing(spark):
    lexicon = learn_lexicon(
        documents(spark, [(1, "idiot")]),
        table(spark, [], doc_id="int64", toxic="int32"),
    )
    assert lexicon.judge("idiot") == (0, [])
