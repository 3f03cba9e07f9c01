from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from chaintally.llm.quality_rules import drop_outliers, evaluate_quality
from chaintally.llm.robust_covariance import chi_square_quantile, fit_robust_estimates
from tests.llm.corpora import make_documents_df, generate_text, split_words
from tests.support import sort_rows, collect_sorted


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    num_repeated = len({start + n for start in starts for n in range(8)})
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * num_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_chi_square_quantiles_match_published_values():
    assert chi_square_quantile(0.975, 7) == pytest.approx(16.013, abs=1e-3)
    assert chi_square_quantile(0.5, 2) == pytest.approx(1.386, abs=1e-3)


def test_edge_case_metrics_match_reference_and_tiny_corpus_has_no_outliers(spark, odd):
    ngram = "a b c d e f g h"
    texts = [
        ngram,
        ngram,
        f"{ngram} i x {ngram} i #<|> {ngram.upper()}",
        f"{ngram}\n{ngram}",
    ]
    rows = odd + list(enumerate(texts, 900))
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"
    actual = collect_sorted(
        evaluate_quality(make_documents_df(spark, rows, clashing=True)),
        *columns.split(),
    )
    expected = sort_rows((row[0], *reference_quality_metrics(row[1])) for row in rows)
    assert [row[:-1] for row in actual] == expected
    assert all(kept != failed for *_, failed, kept in actual)


def test_estimates_tolerate_25_percent_outliers_and_identical_rows(spark, as_if_large):
    rng = np.random.default_rng(1)
    covariance = np.array([[4, 1.6], [1.6, 1]])
    points = [rng.multivariate_normal([1, -2], covariance, 3000)]
    points.append(rng.normal([-4, 3], 0.3, (1000, 2)))
    x, y = np.vstack([*points, np.full((50, 2), 7.0)]).T
    table = pa.table({"scope": [1] * 4000 + [2] * 50, "x": x, "y": y})
    df = spark.createDataFrame(table).coalesce(2)
    contaminated, constant = sorted(
        fit_robust_estimates(df, {"x": 0.01, "y": 0.02}).collect()
    )
    whitening = np.zeros((2, 2))
    whitening[np.tril_indices(2)] = contaminated.whitening
    assert contaminated.centre == pytest.approx([1, -2], abs=0.1)
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(covariance, rel=0.15)
    assert constant.centre + constant.whitening == pytest.approx(
        [7, 7, 100, 0, 50], abs=1e-4
    )


def test_estimates_are_independent_of_partitioning(spark):
    x, y = np.random.default_rng(2).exponential(1, (2, 5000))
    df = spark.createDataFrame(pa.table({"scope": [1] * 5000, "x": x, "y": y}))
    expected, actual = (
        fit_robust_estimates(partitioned_df, {"x": 0.05, "y": 0.05}).first()
        for partitioned_df in (df.coalesce(1), df.repartition(7, "x"))
    )
    assert actual.centre + actual.whitening == pytest.approx(
        expected.centre + expected.whitening, rel=1e-9
    )


def test_detects_outliers_per_source(spark):
    rng = random.Random(10)

    def make_prose() -> str:
        return generate_text(rng, rng.randint(60, 400))

    def make_markup() -> str:
        return make_prose().replace(" ", " | ")

    inliers = [(make_prose(), "web") for _ in range(300)] + [
        (make_markup(), "tables") for _ in range(60)
    ]
    inliers += [
        (make_prose(), "rare"),
        (make_prose(), None),
        (generate_text(rng, 30_000), "web"),
    ]
    # Synthetic outliers. The rare source has so few texts that language-level estimates dominate.
    outliers = [(make_markup(), "web")] * 500 + [(make_prose().upper(), "web")]
    outliers += [(make_prose(), "tables"), (make_markup(), "rare")]
    rows = [
        (n, text, "aa", source) for n, (text, source) in enumerate(inliers + outliers)
    ]
    filtered_df = drop_outliers(make_documents_df(spark, rows, clashing=True))
    assert collect_sorted(filtered_df, "doc_id") == [(n,) for n in range(len(inliers))]


def test_centres_match_brute_force_minimum_covariance_determinant(spark):
    rng = np.random.default_rng(4)
    ridge = 0.3**2 * np.eye(2)
    groups = [
        np.vstack([rng.uniform(-1, 1, (10, 2)), rng.normal([9, -7], stddev, (4, 2))])
        for stddev in (0.1, 1, 3)
    ]
    x, y = np.vstack(groups).T
    df = spark.createDataFrame(pa.table({"scope": np.arange(42) // 14, "x": x, "y": y}))
    estimates = sorted(
        fit_robust_estimates(df, {"x": 0.3, "y": 0.3}, support=10 / 14).collect()
    )
    for points, estimate in zip(groups, estimates):
        subsets = map(np.array, combinations(points, 10))
        best_subset = min(
            subsets, key=lambda subset: np.linalg.det(np.cov(subset.T) + ridge)
        )
        assert estimate.centre == pytest.approx(best_subset.mean(axis=0))


def test_distinct_texts_with_identical_metrics_all_contribute_to_estimates(spark):
    rng = random.Random(12)
    template = generate_text(rng, 60)
    texts = [f"{template} {n:04}" for n in range(1000)]
    # Synthetic outliers.
    texts += [generate_text(rng, 30 + n).replace(" ", " ### ") for n in range(60)]
    filtered_df = drop_outliers(make_documents_df(spark, list(enumerate(texts))))
    assert collect_sorted(filtered_df, "doc_id") == [(n,) for n in range(1000)]


def test_distance_varies_smoothly_with_source_size(spark):
    rng = random.Random(13)
    texts = [
        generate_text(rng, 80).upper(),
        *(generate_text(rng, 80) for _ in range(70)),
    ]
    sizes = range(5, 70)
    rows = [
        (100 * size + n, texts[n], "aa", f"of {size}")
        for size in sizes
        for n in range(size)
    ]
    outliers_df = evaluate_quality(make_documents_df(spark, rows)).filter(
        "doc_id % 100 = 0"
    )
    _, distances, kept = zip(*collect_sorted(outliers_df, "doc_id", "distance", "kept"))
    assert not any(kept) and np.abs(np.diff(np.log(distances))).max() < 0.02
    assert len(set(distances)) == len(sizes)


def test_empty_input_returns_no_rows(no_documents):
    assert evaluate_quality(no_documents).collect() == []
