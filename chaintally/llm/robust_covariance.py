"""Distributed minimum covariance determinant (MCD) estimation for many groups of any size.

A concentration step (Rousseeuw and Van Driessen 1999) refits a group's mean and covariance to the
rows nearest to the current estimate, which lowers the determinant. Each step is one aggregation:
rows are pre-aggregated into narrow distance bins (rings), so a task only receives a group's ring
totals. Steps run from two initial estimates until the determinant converges, and the estimate with
the lower determinant is selected. A final reweighting step refits to all of its inliers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintally.operators.joins import repeated_lookup
from chaintally.sources.scratch import discard, materialize_with_metric, written

_ESTIMATE_SCHEMA = (
    "scope long, start int, centre array<double>, whitening array<double>, "
    "log_determinant double, gain double"
)
_BINS_PER_STDDEV = 8
_RINGS_PER_DOUBLING = 16
_INLIER_FRACTION = 0.975


def chi_square_cdf(x: float, dof: int) -> float:
    """Evaluate the chi-square CDF at ``x`` using the incomplete gamma series."""
    if x <= 0:
        return 0.0
    exponents = (dof / 2 + n for n in range(200 + int(x)))
    return sum(
        math.exp(a * math.log(x / 2) - x / 2 - math.lgamma(a + 1)) for a in exponents
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert :func:`chi_square_cdf` by bisection."""
    low, high = 0.0, 200.0 + 2 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return low


def _consistency_factor(fraction: float, num_features: int) -> float:
    """Return the covariance correction for fitting only the central ``fraction`` of normal data."""
    return fraction / chi_square_cdf(
        chi_square_quantile(fraction, num_features), num_features + 2
    )


def squared_distance(features: Sequence[str]) -> Column:
    """Return the squared Mahalanobis distance for rows already joined to an estimate."""
    offsets = [f"({name} - centre[{i}])" for i, name in enumerate(features)]
    flat_indices = iter(range(len(features) ** 2))
    components = [
        " + ".join(
            f"whitening[{next(flat_indices)}] * {offset}" for offset in offsets[: i + 1]
        )
        for i in range(len(features))
    ]
    return F.expr(" + ".join(f"pow({component}, 2)" for component in components))


def _ring_moments(joined_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Aggregate the count, feature sums and pairwise product sums per estimate and ring."""
    terms = ["1D", *features]
    moments = [
        f"sum({terms[i]} * {terms[j]})" for i, j in zip(*np.tril_indices(len(terms)))
    ]
    ring = F.floor(
        F.log2(squared_distance(features) + 1e-6) * _RINGS_PER_DOUBLING
    ).alias("ring")
    grouped = joined_df.groupBy("scope", "start", "log_determinant", ring)
    return grouped.agg(F.expr(f"array({', '.join(moments)}) AS moments"))


def _refit(
    rings: pa.Table, fraction: float, correction: float, ridge: np.ndarray
) -> pa.Table:
    """Refit to the nearest ``fraction`` of rows, giving the boundary ring a partial weight."""
    rings = rings.sort_by("ring")
    num_features = len(ridge)
    moments = np.array(rings["moments"].to_pylist())
    counts = moments[:, 0]
    weights = np.clip((fraction * counts.sum() - np.cumsum(counts)) / counts + 1, 0, 1)
    means = np.zeros((num_features + 1, num_features + 1))
    means[np.tril_indices(num_features + 1)] = weights @ moments / (weights @ counts)
    centre = means[1:, 0]
    cholesky = np.linalg.cholesky(
        correction * (means[1:, 1:] - np.outer(centre, centre)) + ridge
    )
    log_determinant = 2 * np.log(cholesky.diagonal()).sum()
    return pa.table(
        {
            "scope": rings["scope"][:1],
            "start": rings["start"][:1],
            "centre": [centre],
            "whitening": [np.linalg.inv(cholesky)[np.tril_indices(num_features)]],
            "log_determinant": [log_determinant],
            "gain": [rings["log_determinant"][0].as_py() - log_determinant],
        }
    )


def _histograms(features_df: DataFrame, min_stddevs: dict[str, float]) -> DataFrame:
    """Compute the row count (``rows``) and ``mean`` per scope, feature (``axis``) and bin."""
    bin_widths = F.lit([stddev / _BINS_PER_STDDEV for stddev in min_stddevs.values()])
    return (
        features_df.select(
            "scope", F.posexplode(F.array(*min_stddevs)).alias("axis", "value")
        )
        .groupBy(
            "scope",
            "axis",
            F.floor(F.col("value") / F.get(bin_widths, "axis")).alias("bin"),
        )
        .agg(F.count("*").alias("rows"), F.avg("value").alias("mean"))
    )


def _starts(features_df: DataFrame, min_stddevs: dict[str, float]) -> DataFrame:
    """Build two initial estimates per scope, centred on the coordinate-wise median and the mean.

    Both are computed from histograms, so a task's input size depends only on the feature ranges.
    """
    num_features = len(min_stddevs)
    whitening = np.diag([1 / stddev for stddev in min_stddevs.values()])[
        np.tril_indices(num_features)
    ]

    def build_initial_estimates(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("bin")
        axes, counts, means = (
            bins[name].to_numpy() for name in ("axis", "rows", "mean")
        )
        median, mean = np.empty((2, num_features))
        for axis in range(num_features):
            mask = axes == axis
            median[axis] = means[mask][
                np.searchsorted(np.cumsum(counts[mask]), counts[mask].sum() / 2)
            ]
            mean[axis] = np.average(means[mask], weights=counts[mask])
        return pa.table(
            {
                "scope": bins["scope"].take([0, 0]),
                "start": np.int32([0, 1]),
                "centre": [median, mean],
                "whitening": [whitening] * 2,
                "log_determinant": [math.inf] * 2,
                "gain": [math.inf] * 2,
            }
        )

    return (
        _histograms(features_df, min_stddevs)
        .groupBy("scope")
        .applyInArrow(build_initial_estimates, _ESTIMATE_SCHEMA)
    )


def fit_robust_estimates(
    features_df: DataFrame,
    min_stddevs: dict[str, float],
    support: float = 0.7,
    tolerance: float = 0.01,
) -> DataFrame:
    """Fit a ``centre`` and ``whitening`` matrix per ``scope`` on all rows of a materialized table.

    ``min_stddevs`` maps each feature column to a minimum standard deviation. Its square is added to
    the variance, which keeps the covariance invertible when a feature is nearly constant. The
    estimate tolerates an outlier fraction of up to ``1 - support``. An estimate has converged once
    a step lowers its log determinant by no more than ``tolerance``.
    """
    features = list(min_stddevs)
    ridge = np.diag(np.square(list(min_stddevs.values())))

    def refit(joined_df: DataFrame, fraction: float, correction: float) -> DataFrame:
        rings = _ring_moments(joined_df, features).groupBy("scope", "start")
        return rings.applyInArrow(
            lambda group: _refit(group, fraction, correction, ridge), _ESTIMATE_SCHEMA
        )

    is_improving = f"gain > {tolerance}"
    correction = _consistency_factor(support, len(features))
    estimates, num_unconverged = materialize_with_metric(
        written, _starts(features_df, min_stddevs), "count(*)"
    )
    # For join sizing, count each estimate as roughly one narrow row per feature.
    lookup_rows = num_unconverged * len(features)
    with repeated_lookup(
        features_df, "scope", spread_by=features, table_rows=lookup_rows
    ) as join_estimates:
        while num_unconverged:
            previous = estimates
            updated = refit(
                join_estimates(previous.filter(is_improving)), support, correction
            )
            estimates = updated.unionByName(previous.filter(f"NOT {is_improving}"))
            estimates, num_unconverged = materialize_with_metric(
                written, estimates, f"count_if({is_improving})"
            )
            discard(previous)

        min_by_determinant = F.min_by(
            F.struct("*"), F.struct("log_determinant", "start")
        ).alias("lowest")
        best_estimates = (
            estimates.groupBy("scope").agg(min_by_determinant).select("lowest.*")
        )
        threshold = chi_square_quantile(_INLIER_FRACTION, len(features))
        inliers = join_estimates(best_estimates).filter(
            squared_distance(features) <= threshold
        )
        reweighted = refit(
            inliers, 1.0, _consistency_factor(_INLIER_FRACTION, len(features))
        )
        return written(reweighted.select("scope", "centre", "whitening"))


def shrink_estimates(scope_estimates: DataFrame, shrinkage_rows: int) -> DataFrame:
    """Shrink each group's estimate towards its parent scopes and return ``own, centre, whitening``.

    ``scope_estimates`` has one row per group (``own``) and scope, with the scope's hierarchy level
    (``width``) and row count (``rows``). Scopes are blended from broadest to narrowest: a scope of
    n rows has weight ``n**2`` and its parent has weight ``shrinkage_rows**2``. The covariance is
    inflated by the centre's shift from the higher-weighted estimate, so blending never turns that
    estimate's rows into outliers. The root scope has no parent, so its covariance is inflated more
    the fewer rows it has.
    """

    def unpack_moments(estimate: dict) -> tuple[np.ndarray, np.ndarray]:
        whitening = np.zeros((len(estimate["centre"]),) * 2)
        whitening[np.tril_indices_from(whitening)] = estimate["whitening"]
        return np.array(estimate["centre"]), np.linalg.inv(whitening.T @ whitening)

    def shrink_group(scopes: pa.Table) -> pa.Table:
        root_scope, *child_scopes = scopes.sort_by(
            [("width", "descending")]
        ).to_pylist()
        centre, covariance = unpack_moments(root_scope)
        covariance *= 1 + (shrinkage_rows / root_scope["rows"]) ** 2
        for scope in child_scopes:
            scope_centre, scope_covariance = unpack_moments(scope)
            weight = 1 / (1 + (shrinkage_rows / scope["rows"]) ** 2)
            delta = scope_centre - centre
            shift = min(weight, 1 - weight) * delta
            covariance += weight * (scope_covariance - covariance) + np.outer(
                shift, shift
            )
            centre += weight * delta
        whitening = np.linalg.inv(np.linalg.cholesky(covariance))[
            np.tril_indices(len(centre))
        ]
        return pa.table(
            {"own": scopes["own"][:1], "centre": [centre], "whitening": [whitening]}
        )

    schema = "own long, centre array<double>, whitening array<double>"
    return scope_estimates.groupBy("own").applyInArrow(shrink_group, schema)
