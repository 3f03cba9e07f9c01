from __future__ import annotations

import random

import numpy as np
import pytest

from chaintally.llm import text_cnn, toxicity
from chaintally.llm.text_cnn import (
    TextCnnConfig,
    TextCnn,
    fit,
    hash_words,
    initialize_model,
)
from chaintally.llm.toxicity import calibrate, classify, drop_toxic
from tests.llm.corpora import make_documents_df, make_labels_df, generate_text
from tests.support import sort_rows, collect_sorted

# Synthetic placeholders for real insults.
INSULTS = ["grobnak", "snivelt", "durp", "blägh", "wretchu"]


def insert_insults(rng: random.Random, text: str) -> str:
    words = text.split()
    for insult in rng.sample(INSULTS, 3):
        words.insert(
            rng.randrange(len(words)), rng.choice([insult, f"«{insult.upper()}»!"])
        )
    return " ".join(words)


def make_labelled_rows(count: int) -> list[tuple]:
    """Generate (doc_id, text) rows with IDs starting at 1000. Every fifth row is toxic."""
    rng = random.Random(8)
    texts = (generate_text(rng, rng.randint(20, 200)) for _ in range(count))
    return [
        (n, text if n % 5 else insert_insults(rng, text))
        for n, text in enumerate(texts, 1000)
    ]


def make_random_network() -> TextCnn:
    config = TextCnnConfig(filters=2, dimensions=3, table_rows=9)
    template = initialize_model(np.empty(0, np.uint64), np.empty(0), config)
    rng = np.random.default_rng(0)
    weights = [np.array(rng.normal(0, 0.5, array.shape)) for array in template.weights]
    weights[0][0] = 0
    return TextCnn(weights)


@pytest.mark.parametrize("block", [1, 5, 1000])
def test_scores_match_naive_convolution(monkeypatch, block):
    monkeypatch.setattr(text_cnn, "_BLOCK_WINDOWS", block)
    network = make_random_network()
    _, *kernels, conv_biases, output_weights, output_bias = network.weights
    texts = [b"", b"x y", b"a", b"x x x x a b x x x x c a x", b"c b a"]
    for text, score in zip(texts, network.scores(texts)):
        vectors = np.pad(network.embed(hash_words([text])[0]), [(3, 3), (0, 0)])
        starts = range(len(vectors) - 2)
        pooled = [
            np.max(
                [vectors[start : start + width].ravel() @ kernel for start in starts],
                axis=0,
            )
            for width, kernel in enumerate(kernels, 1)
        ]
        logit = (
            np.maximum(np.concatenate(pooled) + conv_biases, 0) @ output_weights
            + output_bias
        )
        assert score == pytest.approx(1 / (1 + np.exp(-logit)))


def test_gradients_match_cross_entropy_finite_differences():
    texts = [b"a b x c a", b"x c", b""]
    labels = np.array([1, 0, 1])
    network = make_random_network()
    (row_indices, row_grads), *dense_grads = network.gradients(
        *hash_words(texts), labels
    )
    embedding_grad = np.zeros_like(network.weights[0])
    np.add.at(embedding_grad, row_indices, row_grads)

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.scores(texts))).mean()

    for i, (weights, gradient) in enumerate(
        zip(network.weights, [embedding_grad, *dense_grads])
    ):
        for index in (index for index in np.ndindex(weights.shape) if i or index[0]):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_fit_embeds_all_words_when_labels_depend_only_on_word_order():
    rng = random.Random(4)
    phrases = ["grobnak durp", "durp grobnak"] * 600
    filler = (generate_text(rng, rng.randint(3, 40)) for _ in range(2400))
    texts = [f"{next(filler)} {phrase} {next(filler)}".encode() for phrase in phrases]
    labels = np.arange(1200) % 2
    network = fit(texts[:800], labels[:800])
    assert np.mean((network.scores(texts[800:]) >= 0.7) == labels[800:]) > 0.95
    assert network.embed(hash_words([*texts, b"unseen"])[0]).any(axis=1).all()

    serialized = network.to_bytes(TextCnnConfig())
    assert len(serialized) < network.weights[0].nbytes / 16
    restored = TextCnn.from_bytes(serialized)
    assert restored.scores(texts) == pytest.approx(network.scores(texts), abs=0.02)


def test_thresholds_are_calibrated_on_held_out_texts(spark, monkeypatch):
    ids_by_step = {}

    def spy_on(name: str, step):
        def wrapper(df, *args):
            ids_by_step[name] = {doc_id for (doc_id,) in collect_sorted(df, "doc_id")}
            return step(df, *args)

        monkeypatch.setattr(toxicity, name, wrapper)

    spy_on("train", toxicity.train)
    spy_on("calibrate", calibrate)
    rows = make_labelled_rows(60)
    rows += [(n + 60, text) for n, text in rows]
    labels_df = make_labels_df(spark, "toxic", [(n, int(n % 5 == 0)) for n, _ in rows])
    classify(make_documents_df(spark, rows), labels_df, TextCnnConfig(least_steps=1))
    train_set, holdout_set = (
        {text for n, text in rows if n in ids_by_step[name]} for name in ids_by_step
    )
    assert (
        holdout_set
        and not train_set & holdout_set
        and len(train_set | holdout_set) == 60
    )


def test_wide_filters_learn_word_order():
    rng = random.Random(9)
    phrases = ["durp grobnak"] * 3 + ["grobnak durp"] + ["ka"] * 8
    texts = [
        f"{generate_text(rng, 15)} {phrase} {generate_text(rng, 15)}".encode()
        for phrase in phrases * 30
    ]
    labels = np.array([b"durp grobnak" in text for text in texts], int)
    network = fit(texts, labels, TextCnnConfig(word_dropout=0, rate=0.02))
    forward_score, reversed_score = network.scores(
        [b"so durp grobnak", b"so grobnak durp"]
    )
    assert reversed_score < 0.3 and forward_score > 0.7


def test_calibrates_threshold_per_language(spark):
    rows = [
        (1, 0.35, 1),
        (1, 0.1, 0),
        (2, 0.95, 1),
        (2, 0.85, 0),
        (3, 1.0, 1),
        (3, 0.0, 0),
    ] * 20
    scores_df = spark.createDataFrame(
        [*rows, (4, 0.05, 1)], "language long, score double, label int"
    )
    assert collect_sorted(calibrate(scores_df.coalesce(1))) == [
        (1, 0.35),
        (2, 0.86),
        (3, 0.7),
        (4, 0.7),
    ]


def test_drops_unlabelled_toxic_rows_and_keeps_edge_case_rows(spark, odd, as_if_large):
    rows = make_labelled_rows(400)
    longest_text = max((row[1] or "" for row in odd), key=len)
    toxic_rows = [
        (None, " ".join(INSULTS), None),
        (odd[0][0], f"{longest_text} {' '.join(INSULTS)}"),
    ] * 2
    documents_df = make_documents_df(spark, rows + odd + toxic_rows, clashing=True)
    labels = [(n, int(n % 5 == 0)) for n in range(1000, 1250)] + [
        (None, 1),
        (1251, None),
    ]
    filtered_df = drop_toxic(documents_df, make_labels_df(spark, "toxic", labels))
    assert filtered_df.columns == documents_df.columns
    expected = [row for row in rows if row[0] % 5] + [row[:2] for row in odd]
    assert collect_sorted(filtered_df, "doc_id", "text") == sort_rows(expected)


def test_single_class_training_yields_constant_low_score():
    scores = fit([b"durp", b"grobnak"], np.array([1, 1])).scores([b"durp", b""])
    assert scores[0] == scores[1] < 0.1


def test_empty_input_returns_no_rows(spark, no_documents):
    assert classify(no_documents, make_labels_df(spark, "toxic", [])).collect() == []
