from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from chaintally.llm.lm_scoring import _tokenize, score, train
from chaintally.llm.log_bilinear import LogBilinear, ModelShape
from tests.llm.corpora import make_documents_df, generate_text, split_words
from tests.support import sort_rows, collect_sorted

TINY_SHAPE = ModelShape(inputs=7, outputs=5, context=2, dimensions=3)
NOISE = np.array([0.4, 0.3, 0.1, 0.1, 0.1])


def reference_scores(parameters: np.ndarray, context) -> np.ndarray:
    inputs, positions, outputs, biases = np.split(parameters, [21, 39, 54])
    predicted = inputs.reshape(7, 3)[context].ravel() @ positions.reshape(6, 3)
    return outputs.reshape(5, 3) @ predicted + biases


def test_gradient_matches_finite_differences_of_nce_loss():
    rng = np.random.default_rng(0)
    state = TINY_SHAPE.initial_state(0).astype(np.float64) * 5
    contexts = rng.integers(7, size=(4, 2))
    targets = rng.integers(5, size=4)
    noise = rng.integers(5, size=(2, 3))

    def nce_loss(parameters):
        batch_logits = [
            reference_scores(parameters, context) - math.log(3) for context in contexts
        ]
        return sum(
            np.logaddexp(0, -logits[targets[n]])
            + np.logaddexp(0, logits[noise[n // 2]]).sum()
            for n, logits in enumerate(batch_logits)
        )

    deltas = 1e-6 * np.eye(state.shape[1])
    expected = [
        (nce_loss(state[0] + delta) - nce_loss(state[0] - delta)) / 2e-6
        for delta in deltas
    ]
    actual = LogBilinear(TINY_SHAPE, state, NOISE).gradient(contexts, targets, noise)
    assert actual == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("scale", [5, 80])
def test_probabilities_are_normalised_for_extreme_scores(scale):
    state = TINY_SHAPE.initial_state(1) * scale
    actual = LogBilinear(TINY_SHAPE, state, NOISE).log_probabilities(
        np.array([[3, 6]] * 5), np.arange(5)
    )
    scores = reference_scores(state[0].astype(np.float64), [3, 6]) + np.log(NOISE)
    assert actual == pytest.approx(
        scores - np.logaddexp.reduce(scores), rel=1e-4, abs=1e-3
    )


@pytest.mark.parametrize("entries", [40, 10**5])
def test_base_scores_match_unigram_reference_on_edge_cases(
    odd, odd_documents, as_if_large, entries
):
    model = train(
        odd_documents.filter("doc_id % 2 = 0"), averagings=1, broadcast_entries=entries
    )
    docs = [(row[0], [*split_words(row[1]), None]) for row in odd]
    counts = Counter(
        token for n, tokens in docs if n is not None and n % 2 == 0 for token in tokens
    )

    def log_prob(token: str | None) -> float:
        return math.log10((counts[token] + 0.5) / smoothed_total)

    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = sort_rows(
        (
            n,
            len(tokens),
            sum(token in counts for token in tokens),
            sum(map(log_prob, tokens)),
        )
        for n, tokens in docs
    )
    actual = collect_sorted(score(odd_documents, model))
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-9
    )
    assert all(-math.inf < row[4] < 0 for row in actual)
    unknown_classes = model.shape.outputs - len(
        model.counts.local_keys[: model.shape.outputs // 2]
    )
    assert model.class_sizes.sum() == counts.total() + 0.5 * (
        len(counts) + unknown_classes
    )
    assert model.class_sizes.min() >= 0.5


def test_learned_word_order_generalises_to_held_out_texts(spark):
    rng = random.Random(6)

    def random_walk() -> list[str]:
        steps = np.cumsum([rng.randrange(40), *rng.choices([1, 2], k=150)])
        return [f"w{step % 40}" for step in steps]

    model = train(
        make_documents_df(spark, [(n, " ".join(random_walk())) for n in range(200)])
    )
    words = random_walk()
    texts = [" ".join(words), " ".join(rng.sample(words, len(words)))]
    scored_df = score(make_documents_df(spark, list(enumerate(texts))), model)
    (_, base_score, ordered_score), (_, _, shuffled_score) = collect_sorted(
        scored_df, "doc_id", "base_score", "score"
    )
    assert shuffled_score < base_score < 3 * ordered_score
    assert ordered_score < 140 * math.log10(0.5)


def test_score_equals_sum_of_token_log_probabilities(spark):
    rng = random.Random(14)
    train_texts = [generate_text(rng, 60) for _ in range(20)]
    model = train(
        make_documents_df(spark, list(enumerate(train_texts))), TINY_SHAPE, averagings=1
    )
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), ""]
    )
    top_keys = model.counts.local_keys.view(np.uint64).tolist()

    def encode_token(token: str, vocab_size: int) -> int:
        key = int(_tokenize([token.encode()])[0][0])
        top_k = vocab_size // 2
        suffix_bucket = top_k + key % 2048 % (vocab_size - top_k)
        return top_keys.index(key) if key in top_keys[:top_k] else suffix_bucket

    def expected_score(text: str) -> float:
        total = 0.0
        context = [encode_token("", TINY_SHAPE.inputs)] * 2
        for token in [*split_words(text), ""]:
            weights = (
                np.exp(reference_scores(model.state[0], context)) * model.class_sizes
            )
            class_id = encode_token(token, TINY_SHAPE.outputs)
            in_class_prob = (counts[token] + 0.5) / model.class_sizes[class_id]
            total += math.log10(weights[class_id] / weights.sum() * in_class_prob)
            context = [encode_token(token, TINY_SHAPE.inputs), context[0]]
        return total

    texts = ["", train_texts[0], generate_text(rng, 200), "never seen KA before"]
    actual = collect_sorted(
        score(make_documents_df(spark, list(enumerate(texts))), model),
        "doc_id",
        "score",
    )
    assert [value for _, value in actual] == pytest.approx(
        list(map(expected_score, texts)), rel=1e-5
    )


def test_handles_empty_training_and_scoring_input(spark, no_documents):
    model = train(no_documents, averagings=1)
    assert score(no_documents, model).collect() == []
    (row,) = score(make_documents_df(spark, [(1, "a b")]), model).collect()
    assert row[:4] == (1, 3, 0, 0) and row.score < 0
