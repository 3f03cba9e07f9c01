"""A convolutional text classifier (Kim 2014) over hashed words, in NumPy.

Filters of several widths are convolved over the word embeddings, followed by global max pooling and
a logistic output layer.

Each word is hashed to two rows of a fixed-size embedding table, and its embedding is their
element-wise minimum. A benign word that collides with a toxic one in a single row therefore does
not inherit its signal. If a word's stem also occurred shortly before, the stem's embedding is
added. This generalizes to unseen inflections and distinguishes a recurring topic from an isolated
word, which max pooling cannot do.

All rows are trainable. Rows for words that predict the label on their own are initialized from
their log odds (Li et al. 2017) rather than randomly, which lets the network learn from few examples.
"""

from __future__ import annotations

import heapq
import io
import math
import re
import string
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd

from chaintally.llm.words import (
    WHITE_SPACE,
    WordSpans,
    add_boundary_markers,
    hash_spans,
    positions_in_lists,
)

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
# Latin-1 symbols, general punctuation and CJK punctuation.
_WIDE_SEPARATORS = re.compile(r"[ -¿ -⁯　-〿]")
_STEM_BYTES = 6
_ECHO_WORDS = 256
_NO_FEATURE = 0
# Number of windows convolved at a time, regardless of text length.
_BLOCK_WINDOWS = 2**13
_TABLE_STEP = 2**-10


@dataclass(frozen=True)
class TextCnnConfig:
    """Model architecture and training hyperparameters."""

    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 16
    dimensions: int = 16
    table_rows: int = 2**17
    # Minimum G statistic against the label for log-odds initialization (p-value of about 1/300).
    least_evidence: float = 7.5
    explained_worth: float = 0.8
    # Minimum number of epochs; increased if needed to reach ``least_steps``.
    epochs: int = 6
    least_steps: int = 600
    batch_texts: int = 32
    rate: float = 0.005
    embedding_rate: float = 0.3
    noise: float = 0.05
    decay: float = 0.05
    word_dropout: float = 0.1
    seed: int = 0


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word and stem hashes of every word, and the word count of each text.

    The stem hash is set only if the same stem occurred recently in the text. Case and punctuation
    are ignored.
    """
    normalized = [
        _WIDE_SEPARATORS.sub(" ", text.decode(errors="replace").lower())
        for text in texts
    ]
    words = WordSpans.of([text.encode() for text in normalized], _SEPARATORS)
    stems = hash_spans(
        words.data, words.starts, np.minimum(words.starts + _STEM_BYTES, words.ends)
    )
    sorted_keys = np.sort(pd.factorize(stems)[0] << 32 | np.arange(len(stems)))
    repeat_distances = np.empty(len(stems), np.int64)
    repeat_distances[sorted_keys & (2**32 - 1)] = np.diff(sorted_keys, prepend=-(2**32))
    stems[
        repeat_distances > np.minimum(positions_in_lists(words.counts), _ECHO_WORDS)
    ] = _NO_FEATURE
    # Negate stem hashes so that a short word and its stem hash differently.
    return np.column_stack([words.hashes(), -stems]), words.counts


class TextCnn:
    """A text CNN with an embedding table, one filter bank per width, and an output layer."""

    def __init__(self, weights: list[np.ndarray]):
        self.weights = weights
        self._table, *self._banks, self._offsets, self._output, self._bias = weights
        self._reach = max(len(bank) for bank in self._banks) // self._table.shape[1]

    def to_bytes(self, settings: TextCnnConfig) -> bytes:
        """Serialize the model compactly, storing embeddings as deltas from their random init."""
        initial_table = _random_weights(
            settings.seed, settings.noise, self._table.shape
        )
        deltas = np.rint((self._table - initial_table) / _TABLE_STEP).astype(np.int32)
        archive = io.BytesIO()
        np.savez_compressed(
            archive, settings.seed, settings.noise, deltas, *self.weights[1:]
        )
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, archive: bytes) -> TextCnn:
        """Deserialize :meth:`to_bytes` output. Embeddings are accurate to ``_TABLE_STEP / 2``."""
        seed, noise, deltas, *dense_weights = np.load(io.BytesIO(archive)).values()
        table = _random_weights(int(seed), float(noise), deltas.shape)
        table += deltas.astype(np.float32) * _TABLE_STEP
        return cls([table, *dense_weights])

    def embed(self, features: np.ndarray) -> np.ndarray:
        """Return the embedding of each word, given its feature row from :func:`hash_words`."""

        def lookup_embeddings(hashes: np.ndarray) -> np.ndarray:
            return np.minimum(
                *self._table.take(_embedding_indices(hashes, len(self._table)), axis=0)
            )

        embeddings = lookup_embeddings(features[:, 0])
        stem_indices = np.flatnonzero(features[:, 1])
        embeddings[stem_indices] += lookup_embeddings(features[stem_indices, 1])
        return embeddings

    def _peaks(
        self, padded: np.ndarray, text_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum activation per text, and the start index of that window."""
        maxima = np.full(
            (len(text_starts), len(self._offsets)), -np.inf, self._table.dtype
        )
        window_starts = np.zeros(maxima.shape, np.int64)
        filter_indices = np.arange(maxima.shape[1])
        window_dim = self._reach * self._table.shape[1]
        kernels = np.hstack(
            [
                np.pad(bank, [(0, window_dim - len(bank)), (0, 0)])
                for bank in self._banks
            ]
        )
        for block_start in range(0, len(padded) - self._reach + 1, _BLOCK_WINDOWS):
            embeddings = self.embed(
                padded[block_start : block_start + _BLOCK_WINDOWS + self._reach - 1]
            )
            num_windows = len(embeddings) - self._reach + 1
            windows = np.hstack(
                [
                    embeddings[offset : offset + num_windows]
                    for offset in range(self._reach)
                ]
            )
            activations = kernels.T @ windows.T
            low, high = np.searchsorted(
                text_starts, [block_start, block_start + num_windows - 1], side="right"
            )
            boundaries = [
                0,
                *(text_starts[low:high] - block_start).tolist(),
                num_windows,
            ]
            for text_index, (start, end) in enumerate(pairwise(boundaries), low - 1):
                max_indices = start + activations[:, start:end].argmax(axis=1)
                is_new_max = (
                    block_maxima := activations[filter_indices, max_indices]
                ) > maxima[text_index]
                np.copyto(maxima[text_index], block_maxima, where=is_new_max)
                np.copyto(
                    window_starts[text_index],
                    block_start + max_indices,
                    where=is_new_max,
                )
        return maxima, window_starts

    def _forward(
        self, features: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        padding = [_NO_FEATURE] * self._reach
        padded_lengths = word_counts + 2 * self._reach
        padded = np.column_stack(
            [
                add_boundary_markers(column, word_counts, padding, padding)
                for column in features.T
            ]
        )
        maxima, window_starts = self._peaks(
            padded, np.cumsum(padded_lengths) - padded_lengths
        )
        pooled = np.maximum(maxima + self._offsets, 0)
        logits = (pooled * self._output).sum(axis=1, dtype=np.float64) + self._bias
        return padded, window_starts, pooled, 0.5 + 0.5 * np.tanh(0.5 * logits)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        return self._forward(*hash_words(texts))[-1]

    def gradients(
        self, features: np.ndarray, word_counts: np.ndarray, labels: np.ndarray
    ) -> list:
        """Return the gradient of the mean cross-entropy loss for each weight array.

        The embedding table's gradient is sparse, given as a pair of row indices and values.
        """
        padded, window_starts, pooled, scores = self._forward(features, word_counts)
        grad_logits = ((scores - labels) / len(labels)).astype(pooled.dtype)
        grad_maxima = np.outer(grad_logits, self._output) * (pooled > 0)

        window_features = padded[
            (window_starts[:, :, None] + np.arange(self._reach)).ravel()
        ]
        windows = self.embed(window_features).reshape(*window_starts.shape, -1)
        grad_windows = np.zeros_like(windows)
        grad_banks = []
        for bank_index, bank in enumerate(self._banks):
            bank_slice = slice(
                bank_index * bank.shape[1], (bank_index + 1) * bank.shape[1]
            )
            grad_banks.append(
                np.einsum(
                    "tfi,tf->if",
                    windows[:, bank_slice, : len(bank)],
                    grad_maxima[:, bank_slice],
                )
            )
            grad_windows[:, bank_slice, : len(bank)] = (
                grad_maxima[:, bank_slice, None] * bank.T
            )

        word_indices, feature_columns = np.nonzero(window_features)
        rows = _embedding_indices(
            window_features[word_indices, feature_columns], len(self._table)
        )
        first_is_min = np.less_equal(*self._table[rows])
        grad_rows = grad_windows.reshape(len(window_features), -1)[word_indices] * [
            first_is_min,
            ~first_is_min,
        ]
        grad_table = rows.ravel(), np.vstack(grad_rows)
        return [
            grad_table,
            *grad_banks,
            grad_maxima.sum(axis=0),
            grad_logits @ pooled,
            grad_logits.sum(),
        ]


def _random_weights(
    seed: int | np.random.Generator, std: float, shape: tuple[int, int]
) -> np.ndarray:
    table = std * np.random.default_rng(seed).standard_normal(shape, np.float32)
    table[0] = 0
    return table


def _embedding_indices(hashes: np.ndarray, table_rows: int) -> np.ndarray:
    """Map each hash to two table rows. Row 0 stays zero and is reserved for ``_NO_FEATURE``."""
    halves = np.stack([hashes >> 32, hashes & (2**32 - 1)])
    return ((halves * (table_rows - 1) >> 32) + (hashes != _NO_FEATURE)).view(np.int64)


def _select_predictive_features(
    hashed_texts: list[np.ndarray], labels: np.ndarray, settings: TextCnnConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that predict label 1, and their log odds.

    Features are selected greedily by G statistic, and each selection downweights the positive texts
    that contain it. This discounts words that merely co-occur with stronger predictors, as happens
    in near-duplicates.
    """
    text_features = [pd.unique(text[text != _NO_FEATURE]) for text in hashed_texts]
    text_indices = np.repeat(
        np.arange(len(hashed_texts)), [len(text) for text in text_features]
    )
    codes, features = pd.factorize(np.concatenate(text_features), sort=True)
    is_positive = labels[text_indices] == 1
    base_rate = (is_positive.sum() + 1) / (len(is_positive) + 2)
    pos_counts, neg_counts = (
        np.bincount(codes[mask], None, len(features))
        for mask in (is_positive, ~is_positive)
    )
    pos_texts = text_indices[is_positive][np.argsort(codes[is_positive], kind="stable")]
    pos_ends = np.cumsum(pos_counts)

    def compute_g_statistic(positives: np.ndarray, negatives: np.ndarray) -> np.ndarray:
        rate = np.clip(
            positives / np.maximum(positives + negatives, 1e-9), base_rate, 1 - 1e-9
        )
        return 2 * (
            positives * np.log(rate / base_rate)
            + negatives * np.log((1 - rate) / (1 - base_rate))
        )

    initial_scores = compute_g_statistic(pos_counts, neg_counts)
    heap = sorted(
        (-initial_scores[i], i)
        for i in np.flatnonzero(initial_scores >= settings.least_evidence)
    )
    sample_weights = np.ones(len(hashed_texts))
    selected = []
    while heap:
        _, i = heapq.heappop(heap)
        matching_texts = pos_texts[pos_ends[i] - pos_counts[i] : pos_ends[i]]
        score = compute_g_statistic(sample_weights[matching_texts].sum(), neg_counts[i])
        if score < settings.least_evidence:
            continue
        if heap and score < -heap[0][0]:
            heapq.heappush(heap, (-score, i))
        else:
            selected.append(i)
            sample_weights[matching_texts] *= settings.explained_worth
    odds = (pos_counts[selected] / base_rate + 1) / (
        neg_counts[selected] / (1 - base_rate) + 1
    )
    return features[selected], np.log(odds)


def initialize_model(
    predictive_features: np.ndarray, log_odds: np.ndarray, settings: TextCnnConfig
) -> TextCnn:
    """Initialize a network with predictive features spread across filters so their signals add up."""
    rng = np.random.default_rng(settings.seed)
    dim = settings.dimensions
    table = _random_weights(rng, settings.noise, (settings.table_rows, dim))
    table[
        _embedding_indices(predictive_features, len(table)),
        np.arange(len(predictive_features)) % dim,
    ] = (
        log_odds / 3
    )
    one_hot_filters = np.eye(dim)[:, np.arange(settings.filters) % dim]
    banks = [np.tile(one_hot_filters, (width, 1)) for width in settings.widths]
    num_filters = len(banks) * settings.filters
    weights = [
        *(rng.normal(bank, settings.noise) for bank in banks),
        np.zeros(num_filters),
        np.full(num_filters, 3 / len(banks)),
        np.array(-4),
    ]
    return TextCnn([table, *(param.astype(np.float32) for param in weights)])


def fit(
    texts: list[bytes], labels: np.ndarray, settings: TextCnnConfig = TextCnnConfig()
) -> TextCnn:
    """Train on shuffled mini-batches of untruncated texts, using every text in each epoch.

    The embedding table uses plain SGD, so a word is updated in proportion to how often max pooling
    selects it, and rare words cannot memorize their texts. The other weights use Adam. If either
    class is missing, training is skipped and the model gives every text the same low score.
    """
    if len(set(labels.tolist())) < 2:
        return initialize_model(
            np.empty(0, np.uint64), np.empty(0), replace(settings, noise=0)
        )
    hashed_texts = [hash_words([text])[0] for text in texts]
    network = initialize_model(
        *_select_predictive_features(hashed_texts, labels, settings), settings
    )
    table, *dense_weights = network.weights

    rng = np.random.default_rng(settings.seed)
    steps_per_epoch = -(-len(texts) // settings.batch_texts)
    epochs = max(settings.epochs, math.ceil(settings.least_steps / steps_per_epoch))
    permutations = (rng.permutation(len(texts)) for _ in range(epochs))
    batches = [
        batch
        for order in permutations
        for batch in np.array_split(order, steps_per_epoch)
    ]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in dense_weights] for _ in range(2)
    )
    for step, batch in enumerate(batches, 1):
        features = np.concatenate([hashed_texts[i] for i in batch])
        features[rng.random(len(features)) < settings.word_dropout] = _NO_FEATURE
        word_counts = np.array([len(hashed_texts[i]) for i in batch])
        (rows, grad_rows), *gradients = network.gradients(
            features, word_counts, labels[batch]
        )
        lr_scale = 1 - step / len(batches)
        np.subtract.at(table, rows, settings.embedding_rate * lr_scale * grad_rows)
        bias_correction = math.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for param, grad, first_moment, second_moment in zip(
            dense_weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            update = (
                bias_correction * first_moment / (np.sqrt(second_moment) + 1e-8)
                + settings.decay * param
            )
            param -= settings.rate * lr_scale * update
    return network
