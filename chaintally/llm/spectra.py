"""Incremental eigendecomposition of a scatter matrix using rank-one updates.

In the current eigenbasis, adding ``u u'`` turns a diagonal matrix into ``diag(d) + z z'``. Its
eigenvalues are the roots of the secular equation ``1 + sum(z**2 / (d - x)) = 0``, one above each
pole ``d`` (Bunch, Nielsen and Sorensen 1978). The scatter matrix is never formed explicitly, and
vectors are centred before any multiplication, so a large common offset causes no loss of precision.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_EPSILON = np.finfo(np.float64).eps
# Rational interpolation converges in about five iterations. This limit is high enough for
# bisection alone to reach double precision.
_MAX_ITERATIONS = 200


def _secular_gaps(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return ``poles[j] - root[i]`` for the roots of ``1 + sum(weights / (poles - x))``.

    Poles must be ascending and weights positive. A root can be indistinguishable from a pole in
    double precision, so each root is solved as an offset from its nearest pole. Each iteration uses
    rational interpolation with one pole on either side (Li 1993), falling back to bisection if the
    step would leave the root's bracket.
    """
    indices = np.arange(len(poles))
    # The last root exceeds the last pole by at most the sum of the weights.
    widths = np.append(np.diff(poles), 4 * weights.sum())
    pole_diffs = poles - poles[:, None]
    is_nearer_right = 1 + (weights / (pole_diffs - widths[:, None] / 2)).sum(axis=1) < 0
    shifted_poles = pole_diffs[indices + is_nearer_right]
    is_left = indices <= indices[:, None]
    left_pole = np.where(is_nearer_right, -widths, 0)
    low = left_pole / 2
    high = (left_pole + widths) / 2
    offsets = low + high

    for _ in range(_MAX_ITERATIONS):
        gaps = shifted_poles - offsets[:, None]
        terms = weights / gaps
        residual = 1 + terms.sum(axis=1)
        converged = np.abs(residual) <= 16 * _EPSILON * (1 + np.abs(terms).sum(axis=1))
        if converged.all():
            break
        low = np.where(residual < 0, offsets, low)
        high = np.where(residual < 0, high, offsets)
        slopes = terms / gaps
        left_slope, right_slope = (
            slopes.sum(axis=1, where=mask) for mask in (is_left, ~is_left)
        )
        left_gap = left_pole - offsets
        right_gap = left_pole + widths - offsets
        a = residual - left_gap * left_slope - right_gap * right_slope
        b = (left_gap + right_gap) * residual - left_gap * right_gap * (
            left_slope + right_slope
        )
        c = left_gap * right_gap * residual
        with np.errstate(all="ignore"):
            sqrt_disc = np.sqrt(np.abs(b * b - 4 * a * c))
            candidate = offsets + np.where(
                b > 0, 2 * c / (b + sqrt_disc), (b - sqrt_disc) / (2 * a)
            )
        candidate = np.where(
            (low < candidate) & (candidate < high), candidate, (low + high) / 2
        )
        offsets = np.where(converged, offsets, candidate)
    return gaps


def _deflate(
    eigvals: np.ndarray, eigvecs: np.ndarray, update: np.ndarray
) -> np.ndarray:
    """Deflate the problem and return the indices of the eigenpairs that still need updating.

    Eigenpairs with a negligible update component are skipped. When two eigenvalues are nearly
    equal, an in-place Givens rotation zeroes one of their components so that it can be skipped too.
    Assumes the problem is scaled to a norm of about 1.
    """
    tolerance, active = 8 * _EPSILON, []
    for current in np.flatnonzero(
        np.abs(update) * np.linalg.norm(update) > tolerance
    ).tolist():
        if active:
            previous = active[-1]
            norm = math.hypot(update[previous], update[current])
            cos = update[current] / norm
            sin = update[previous] / norm
            if abs((eigvals[current] - eigvals[previous]) * cos * sin) <= tolerance:
                pair = [active.pop(), current]
                rotation = np.array([[cos, -sin], [sin, cos]])
                eigvecs[pair], eigvals[pair] = (
                    rotation @ eigvecs[pair],
                    rotation**2 @ eigvals[pair],
                )
                update[pair] = 0, norm
        active.append(current)
    return np.array(active, np.int64)


def rank_one_update(
    eigvals: np.ndarray, eigvecs: np.ndarray, vector: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add ``vector``'s outer product and return the ascending eigenvalues and row eigenvectors."""
    update = eigvecs @ vector
    scale = max(eigvals[-1], update @ update)
    if not scale:
        return eigvals, eigvecs
    eigvals = eigvals / scale
    eigvecs = eigvecs.copy()
    update = update / math.sqrt(scale)
    active = _deflate(eigvals, eigvecs, update)
    if len(active):
        poles = eigvals[active]
        gaps = _secular_gaps(poles, update[active] ** 2)
        # Recompute the update so that the rounded roots are exact, which keeps the eigenvectors
        # orthogonal (Gu and Eisenstat).
        pole_diffs = poles - poles[:, None] - np.eye(len(poles))
        corrected_update = np.copysign(
            np.sqrt((gaps / pole_diffs).prod(axis=0)), update[active]
        )
        rotation = corrected_update / gaps
        rotation /= np.linalg.norm(rotation, axis=1, keepdims=True)
        eigvals[active], eigvecs[active] = (
            poles - gaps.diagonal(),
            rotation @ eigvecs[active],
        )
    order = np.argsort(eigvals, kind="stable")
    return eigvals[order] * scale, eigvecs[order]


@dataclass
class Spectrum:
    """The ``count``, ``mean`` and centred scatter matrix eigenpairs of a set of vectors."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    @classmethod
    def empty(cls, dimensions: int) -> Spectrum:
        """Create an empty spectrum."""
        return cls(0, np.zeros(dimensions), np.zeros(dimensions), np.eye(dimensions))

    def add(self, vectors: np.ndarray) -> None:
        """Add the rows of a matrix, applying one rank-one update per centred row.

        If there are more rows than dimensions, a QR decomposition first reduces them to one row
        per dimension, which preserves the scatter matrix.
        """
        if len(vectors):
            mean = vectors[0] + (vectors - vectors[0]).mean(axis=0)
            centred = vectors - mean
            if len(centred) > len(mean):
                centred = np.linalg.qr(centred, mode="r")
            self._absorb(len(vectors), mean, centred)

    def merge(self, other: Spectrum) -> None:
        """Merge another spectrum into this one, applying one rank-one update per eigenpair."""
        if other.count:
            singular_values = np.sqrt(np.maximum(other.values, 0))
            self._absorb(other.count, other.mean, other.axes * singular_values[:, None])

    def _absorb(self, count: int, mean: np.ndarray, centred: np.ndarray) -> None:
        total = self.count + count
        delta = mean - self.mean
        for vector in (*centred, delta * math.sqrt(self.count * count / total)):
            self.values, self.axes = rank_one_update(self.values, self.axes, vector)
        self.count, self.mean = total, self.mean + delta * (count / total)

    def to_bytes(self) -> bytes:
        """Serialize the spectrum as a flat array of doubles."""
        return np.concatenate(
            [[self.count], self.mean, self.values, self.axes.ravel()]
        ).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Spectrum:
        """Deserialize a spectrum produced by :meth:`to_bytes`."""
        flat = np.frombuffer(data)
        rows = flat[1:].reshape(-1, math.isqrt(len(flat)) - 1)
        return cls(int(flat[0]), rows[0], rows[1], rows[2:])
