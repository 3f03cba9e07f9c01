"""A learned index from ranks to ascending offsets, using a piecewise linear model with residuals.

Offsets that grow at a fairly even rate, like the token boundaries of a text, are well approximated
by a few line segments. Once every offset is within ``max_error`` of its segment, each residual fits
in one byte, and prediction plus residual gives the exact offset (Boffa, Ferragina and Vinciguerra
2021).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from chaintally.llm.words import positions_in_lists

MAX_ERROR = 63

_RESIDUAL_DTYPE = np.int8


def _predict_linear(
    intercepts: np.ndarray, slopes: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    return intercepts + (slopes * positions).astype(np.int64)


@dataclass(frozen=True)
class RankIndex:
    """Per-segment ``first_ranks``, ``intercepts`` and ``slopes``, plus one residual per rank."""

    first_ranks: np.ndarray
    intercepts: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray

    @classmethod
    def fit(
        cls, offsets: np.ndarray, sizes: np.ndarray, max_error: int = MAX_ERROR
    ) -> RankIndex:
        """Fit an index to one or more concatenated, non-empty lists of offsets.

        Each list starts as one segment through its endpoints, and any segment whose error exceeds
        ``max_error`` is split in half. Each level is one vectorized pass, for at most log n levels.
        """
        if not 0 <= max_error <= np.iinfo(_RESIDUAL_DTYPE).max:
            raise ValueError(f"an error of {max_error} does not fit a residual")
        residuals = np.empty(len(offsets), _RESIDUAL_DTYPE)
        segments = []
        starts = np.cumsum(sizes) - sizes
        while len(sizes):
            intercepts = offsets[starts]
            slopes = (offsets[starts + sizes - 1] - intercepts) / np.maximum(
                sizes - 1, 1
            )
            positions = positions_in_lists(sizes)
            ranks = np.repeat(starts, sizes) + positions
            errors = offsets[ranks]
            errors -= _predict_linear(
                np.repeat(intercepts, sizes), np.repeat(slopes, sizes), positions
            )
            residuals[ranks] = errors
            in_tolerance = (
                np.maximum.reduceat(np.abs(errors), np.cumsum(sizes) - sizes)
                <= max_error
            )
            segments.append(
                (starts[in_tolerance], intercepts[in_tolerance], slopes[in_tolerance])
            )

            starts = starts[~in_tolerance]
            sizes = sizes[~in_tolerance]
            left_sizes = sizes // 2
            starts = np.append(starts, starts + left_sizes)
            sizes = np.append(left_sizes, sizes - left_sizes)
        starts, intercepts, slopes = map(np.concatenate, zip(*segments))
        order = np.argsort(starts)
        return cls(starts[order], intercepts[order], slopes[order], residuals)

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        """Return approximate offsets for ``ranks``, within the fitted error bound."""
        segments = np.searchsorted(self.first_ranks, ranks, side="right") - 1
        positions = ranks - self.first_ranks[segments]
        return _predict_linear(
            self.intercepts[segments], self.slopes[segments], positions
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the exact offsets for ``ranks``."""
        return self.predict(ranks) + self.residuals[ranks]
