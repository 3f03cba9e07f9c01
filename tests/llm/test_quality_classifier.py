from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from chaintally.llm.kneser_ney import estimate_discounts, compute_perplexities, train
from chaintally.llm.quality_classifier import (
    classify,
    filter_fluent_documents,
    baseline_perplexities,
)
from chaintally.llm.rows import sample_labelled_texts, get_consistent_labels
from tests.llm.corpora import (
    make_documents_df,
    make_labels_df,
    generate_text,
    split_words,
)
from tests.support import sort_rows, collect_sorted


class ReferenceKneserNey:
    """Textbook recursive implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order, self.tables = order, {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for size in range(order, 0, -1):
            discounts = [0, *estimate_discounts(Counter(counts.values()))]
            totals, backoff_mass = Counter(), Counter()
            for ngram, count in counts.items():
                totals[ngram[:-1]] += count
                backoff_mass[ngram[:-1]] += discounts[min(count, 3)]
            self.tables[size] = counts, discounts, totals, backoff_mass
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = [0] * (self.order - 1) + split_words(text) + [1]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.tables[1][0]) + 1)
        (counts, discounts, totals, backoff_mass), backoff_prob = self.tables[
            len(ngram)
        ], self.probability(ngram[1:])
        if not totals[ngram[:-1]]:
            return backoff_prob
        discounted_count = counts[ngram] - discounts[min(counts[ngram], 3)]
        return (discounted_count + backoff_mass[ngram[:-1]] * backoff_prob) / totals[
            ngram[:-1]
        ]


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        [0.5, 1.4, 2.0]
    )


def test_join_based_scores_match_reference_on_edge_cases(
    spark, odd, odd_documents, as_if_large
):
    train_rows = odd[:12] + odd[15:30]
    reference = ReferenceKneserNey([row[1] for row in train_rows], 3)
    vocabulary = [*reference.tables[1][0], ("unknown",)]
    assert sum(
        reference.probability(("ka", "ri", *word)) for word in vocabulary
    ) == pytest.approx(1)

    model = train(make_documents_df(spark, train_rows), broadcast_entries=300)
    assert (
        model.weights.remote.count() > 1000 and 0 < len(model.weights.local_keys) <= 300
    )
    doc_ngrams = [(row[0], reference.grams(row[1])) for row in odd]
    expected = sort_rows(
        (
            n,
            len(ngrams),
            sum(math.log10(reference.probability(ngram)) for ngram in ngrams),
        )
        for n, ngrams in doc_ngrams
    )
    actual = collect_sorted(
        compute_perplexities(odd_documents, model),
        "doc_id",
        "n_tokens",
        "log10_probability",
    )
    assert actual == [(*row[:2], pytest.approx(row[2], rel=1e-9)) for row in expected]


def test_drops_only_low_quality_text_in_every_language(spark):
    rng = random.Random(7)
    rows = [
        (n, generate_text(rng, 150, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 100)
    ]
    # Synthetic low-quality text (symbols after every word) makes up most of one language.
    rows += [
        (1000 + n, generate_text(rng, 80, "bb").replace(" ", "$$$ "), "bb")
        for n in range(150)
    ]
    rows += [(500 + n, f"nobody{n} has labelled this language", None) for n in range(5)]
    labels = make_labels_df(
        spark, "quality", [(n, 1) for n in range(120)] + [(1000, 0), (1001, None)]
    )
    predictions = classify(make_documents_df(spark, rows), labels).collect()
    assert sorted(row.doc_id for row in predictions if not row.kept) == list(
        range(1000, 1150)
    )
    langs_by_threshold = defaultdict(set)
    for row in predictions:
        langs_by_threshold[row.threshold].add(row.lang)
    assert len(predictions) == len(rows) and [
        *map(len, langs_by_threshold.values())
    ] == [1, 1, 1]


def test_baseline_perplexity_matches_exact_quantiles_and_varies_smoothly(spark):
    rng, rows, expected = random.Random(2), [], []
    for num_trusted in range(12):
        trusted = [rng.uniform(95, 105) for _ in range(num_trusted)]
        low_quality = [rng.uniform(9000, 10_000) for _ in range(40)]
        rows += [
            (num_trusted, score, score in trusted) for score in trusted + low_quality
        ]
        trusted_p90, overall_p90 = (
            sorted(scores)[math.ceil(0.9 * len(scores)) - 1]
            for scores in (trusted or [1], trusted + low_quality)
        )
        expected.append(
            (trusted_p90**num_trusted * overall_p90) ** (1 / (num_trusted + 1))
        )
    scored_df = spark.createDataFrame(
        rows, "language long, perplexity double, reference boolean"
    )
    baselines = [
        value for _, value in collect_sorted(baseline_perplexities(scored_df, 0.9))
    ]
    assert baselines == pytest.approx(expected, rel=0.003)
    assert all(0.9 < baselines[n] / baselines[n + 1] < 1.35 for n in range(3, 11))


def test_classifies_edge_cases_with_model_trained_on_trusted_text(spark, odd):
    rng = random.Random(11)
    rows = [(1000 + n, generate_text(rng, 100)) for n in range(40)]
    labels = make_labels_df(spark, "quality", [(n, 1) for n, _ in rows] + [(None, 1)])
    predictions = classify(
        make_documents_df(spark, rows + odd, clashing=True), labels, order=2
    ).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        row[0] for row in rows + odd
    )
    assert all(row.kept == (row.perplexity <= row.threshold) for row in predictions)
    assert len({row for row in predictions if row.doc_id == odd[-5][0]}) == 1


def test_sample_is_bounded_and_skips_conflicting_labels(spark):
    documents = make_documents_df(
        spark, [(n, f"{n:036}") for n in range(400)] + [(400, "x" * 9000)]
    )
    label_rows = [(n, n % 2) for n in range(401)] + [
        (1, 1),
        (3, 0),
        (5, None),
        (None, 1),
    ]
    labels = get_consistent_labels(
        make_labels_df(spark, "quality", label_rows), "quality"
    )
    sample = collect_sorted(
        sample_labelled_texts(documents, labels, {0: 5000, 1: 10**6})
    )
    assert 40 <= sum(label == 0 for _, label in sample) <= 50
    assert [int(text) for text, label in sample if label] == [1, *range(5, 400, 2)]


def test_edge_cases_pass_through_unchanged_without_trusted_text(spark, odd_documents):
    filtered_df = filter_fluent_documents(
        odd_documents, make_labels_df(spark, "quality", []), order=2
    )
    assert filtered_df.columns == odd_documents.columns and collect_sorted(
        filtered_df
    ) == collect_sorted(odd_documents)


def test_empty_input_returns_no_rows(spark, no_documents):
    assert (
        filter_fluent_documents(
            no_documents, make_labels_df(spark, "quality", [(1, 1)]), order=1
        ).collect()
        == []
    )
