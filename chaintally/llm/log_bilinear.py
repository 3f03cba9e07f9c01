"""A log-bilinear language model over symbol ids (Mnih and Hinton 2007; Mnih and Teh 2012).

Context embeddings are multiplied by position-specific matrices and summed into a predicted vector.
A symbol's score is the dot product of its embedding with that vector, plus a bias. Training uses
noise-contrastive estimation (NCE) to avoid normalization; scoring computes the full softmax.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_SCORING_ROWS = 96
_MIN_SQUARED_GRADIENTS = 1e-3


@dataclass(frozen=True)
class ModelShape:
    """Input and output vocabulary sizes, context length and embedding dimension."""

    inputs: int = 4096
    outputs: int = 512
    context: int = 3
    dimensions: int = 16

    @property
    def matrices(self) -> list[tuple[int, int]]:
        """Shapes of the input embeddings, position matrices, output embeddings and biases."""
        d = self.dimensions
        return [
            (self.inputs, d),
            (self.context * d, d),
            (self.outputs, d),
            (self.outputs, 1),
        ]

    def initial_state(self, seed: int) -> np.ndarray:
        """Return small random parameters (row 0) and their sums of squared gradients (row 1)."""
        size = sum(map(math.prod, self.matrices))
        parameters = np.random.default_rng(seed).normal(0, 0.1, size)
        return np.array([parameters, np.full(size, _MIN_SQUARED_GRADIENTS)], np.float32)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _add_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    width = matrix.shape[1]
    flat_indices = (rows.reshape(-1, 1) * width + np.arange(width)).ravel()
    np.add.at(matrix.reshape(-1), flat_indices, values.ravel())


class LogBilinear:
    """A model with its own copy of ``state``. Scores are relative to the ``noise`` distribution."""

    def __init__(self, shape: ModelShape, state: np.ndarray, noise: np.ndarray):
        # An unpickled array has its own dtype instance, which makes np.add.at many times slower.
        self.shape = shape
        self.state = state.copy().view(state.dtype.type)
        self._log_noise = np.log(noise).astype(np.float32)
        self._noise_so_far = np.cumsum(noise)
        self._inputs, self._positions, self._outputs, self._biases = self._views(
            self.state[0]
        )

    def _views(self, vector: np.ndarray) -> list[np.ndarray]:
        parts = np.split(
            vector, np.cumsum([math.prod(size) for size in self.shape.matrices])[:-1]
        )
        return [part.reshape(size) for part, size in zip(parts, self.shape.matrices)]

    def draw_noise(
        self, n_groups: int, n_samples: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Draw one row of symbols per group from the noise distribution by stratified sampling."""
        quantiles = (
            np.arange(n_samples) + rng.random((n_groups, n_samples))
        ) / n_samples
        return np.searchsorted(self._noise_so_far[:-1], quantiles)

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the NCE loss, summed over examples.

        Examples are split into equal-sized groups, each sharing one row of ``noise`` samples.
        """
        n_groups, n_samples = noise.shape
        context_vectors = self._inputs.take(contexts, axis=0).reshape(len(targets), -1)
        predicted = context_vectors @ self._positions
        predicted_by_group = predicted.reshape(n_groups, -1, self.shape.dimensions)
        target_vectors = self._outputs.take(targets, axis=0)
        noise_vectors = self._outputs[noise]
        offsets = self._biases[:, 0] - math.log(n_samples)

        target_scores = (
            np.einsum("ij,ij->i", predicted, target_vectors) + offsets[targets]
        )
        target_grad = _sigmoid(target_scores)[:, None] - 1
        noise_grad = _sigmoid(
            predicted_by_group @ noise_vectors.mT + offsets[noise][:, None]
        )
        predicted_grad = target_grad * target_vectors + (
            noise_grad @ noise_vectors
        ).reshape(predicted.shape)

        gradient = np.zeros_like(self.state[0])
        input_grad, position_grad, output_grad, bias_grad = self._views(gradient)
        _add_rows(input_grad, contexts, predicted_grad @ self._positions.T)
        position_grad += context_vectors.T @ predicted_grad
        _add_rows(output_grad, targets, target_grad * predicted)
        _add_rows(output_grad, noise, noise_grad.mT @ predicted_by_group)
        _add_rows(bias_grad, targets, target_grad)
        _add_rows(bias_grad, noise, noise_grad.sum(axis=1))
        return gradient

    def descend(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one AdaGrad update in place."""
        parameters, squared_grad_sums = self.state
        squared_grad_sums += gradient * gradient
        parameters -= learning_rate * gradient / np.sqrt(squared_grad_sums)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each target given its context."""
        predicted = (
            self._inputs.take(contexts, axis=0).reshape(len(targets), -1)
            @ self._positions
        )
        biases = self._biases[:, 0] + self._log_noise
        target_vectors = self._outputs.take(targets, axis=0)
        target_scores = (
            np.einsum("ij,ij->i", predicted, target_vectors) + biases[targets]
        )
        # Append two columns so that one matmul gives every symbol's score minus the target's.
        left = np.column_stack([predicted, np.ones_like(target_scores), -target_scores])
        right = np.ascontiguousarray([*self._outputs.T, biases, np.ones_like(biases)])
        sums = np.empty_like(target_scores)
        ones = np.ones_like(biases)
        right_base2 = right / math.log(2)
        with np.errstate(over="ignore"):
            for start in range(0, len(targets), _SCORING_ROWS):
                scores = left[start : start + _SCORING_ROWS] @ right_base2
                sums[start : start + _SCORING_ROWS] = np.exp2(scores, out=scores) @ ones
        result, overflowed = -np.log(sums), np.isinf(sums)
        result[overflowed] = -np.logaddexp.reduce(left[overflowed] @ right, axis=1)
        return result
