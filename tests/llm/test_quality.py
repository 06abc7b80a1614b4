"""Test text statistics against pure Python and the robust MCD estimate against NumPy, using synthetic data."""

import re
from collections import Counter

import numpy as np
import pytest

from fleetpulse.llm import mcd, quality
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, generate_text, with_edge_case_rows, split_words


def compute_reference_statistics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    repeated_positions = {
        start + k
        for start, window in enumerate(windows)
        if window_counts[window] > 1
        for k in range(8)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        doc_id,
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference(spark):
    texts = ["a " * 8, "a " * 9, "x\n\n \nx\nx\r\n x\n \nx", "<b>#1</b> & 5% | $*"]
    rows = with_edge_case_rows(
        texts + [generate_text(seed, 20 * seed, vocabulary=4) for seed in range(20)]
    )
    statistics_df = quality.text_statistics(documents(spark, rows), "doc_id").drop(
        "n_capitals", "n_lines"
    )
    assert_same_rows(
        statistics_df, [compute_reference_statistics(*row) for row in rows]
    )


def test_chi_square_quantiles_match_tabulated_values():
    assert [
        mcd.chi_square_quantile(*args) for args in ((0.95, 1), (0.5, 2), (0.999, 5))
    ] == pytest.approx([3.8415, 1.3863, 20.515], abs=1e-3)


def test_mcd_estimate_is_robust_to_masking_by_clustered_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.8, 0.0], [0.8, 1.0, 0.2], [0.0, 0.2, 0.5]])
    points = np.vstack(
        [
            rng.multivariate_normal([1, 2, 3], covariance, 1700),
            rng.normal([4, -1, 3], 0.2, (300, 3)),
        ]
    )
    rows = (
        [(1, point) for point in points.tolist()]
        + [(2, [0.0, 0.0, 0.0])] * 9
        + [(3, [5.0, 5.0, 5.0])] * 10
    )
    vectors_df = spark.createDataFrame(rows, "group long, x array<double>")
    estimates_df = mcd.estimate(vectors_df, [0.01] * 3, min_rows=10)
    robust, degenerate = sorted(estimates_df.collect())

    location = np.array([1, 2, 3])
    scatter = covariance
    for _ in range(50):
        distances = np.einsum(
            "ij,jk,ik->i", points - location, np.linalg.inv(scatter), points - location
        )
        support = points[np.argsort(distances)[:1500]]
        location = support.mean(axis=0)
        scatter = np.cov(support.T, bias=True)
    consistency_factor = 0.75 / mcd.chi_square_cdf(mcd.chi_square_quantile(0.75, 3), 5)
    assert [robust.mean_0, robust.mean_1, robust.mean_2] == pytest.approx(
        location, abs=0.05
    )
    assert robust.log_determinant == pytest.approx(
        np.linalg.slogdet(consistency_factor * scatter)[1], abs=0.03
    )
    assert (
        degenerate.group,
        degenerate.mean_0,
        degenerate.inverse_0_0,
    ) == pytest.approx((3, 5, 10_000))

    outliers_df = vectors_df.join(estimates_df, "group").filter(
        mcd.squared_mahalanobis(3) > mcd.chi_square_quantile(0.9999, 3)
    )
    assert outliers_df.count() == 300


def test_evaluates_quality_per_language_and_source(spark):
    def generate_tabular_text(seed: int) -> str:
        return generate_text(seed, 60).replace(" ", " | ")

    valid_rows = [(generate_text(seed, 60), "en", "news") for seed in range(150)]
    valid_rows += [(generate_tabular_text(seed), "en", "tables") for seed in range(30)]
    valid_rows += [(generate_text(seed, 60), None, None) for seed in range(30)]
    valid_rows += [
        (generate_text(1, 20), "en", "rare"),
        (generate_tabular_text(1), "xx", "rare"),
        (generate_text(2, 60_000), "en", "news"),
    ]
    outliers = [(generate_tabular_text(99), "en", "news")] * 100 + [
        (generate_tabular_text(98), "en", "rare"),
        (generate_text(97, 60).upper(), None, None),
    ]
    base_failures = [
        (text, "en", "news")
        for text in (
            None,
            "",
            generate_text(1, 19),
            f"{generate_text(1, 30)} {generate_text(1, 8)}",
        )
    ]
    rows = [
        (doc_id % 200 or None, *row)
        for doc_id, row in enumerate([*valid_rows, *outliers, *base_failures])
    ]
    expected_flags = (
        [(False, True)] * len(valid_rows)
        + [(False, False)] * len(outliers)
        + [(True, False)] * len(base_failures)
    )
    assert_same_rows(
        quality.evaluate_quality(documents(spark, rows)).select(
            "doc_id", "base_failed", "kept"
        ),
        [(row[0], *flags) for row, flags in zip(rows, expected_flags)],
    )


@pytest.mark.parametrize(
    "most_broadcast, shuffles_texts", [(quality.BROADCAST_ESTIMATES, False), (0, True)]
)
def test_filter_shuffles_texts_only_when_estimates_exceed_broadcast_threshold(
    spark, monkeypatch, capsys, most_broadcast, shuffles_texts
):
    monkeypatch.setattr(quality, "BROADCAST_ESTIMATES", most_broadcast)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    valid_rows = [(seed, generate_text(seed, 60)) for seed in range(40)] + [
        (None, generate_text(40, 60), "xx", "rare")
    ] * 2
    rejected_rows = [
        (1, generate_text(41, 60).upper()),
        (42, generate_text(42, 60).upper(), None, "rare"),
        (43, None),
        (None, ""),
    ]
    result_df = quality.drop_low_quality(documents(session, valid_rows + rejected_rows))
    result_df.explain()
    assert ("Exchange hashpartitioning" in capsys.readouterr().out) == shuffles_texts
    assert_same_rows(result_df, documents(session, valid_rows))
