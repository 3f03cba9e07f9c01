"""Filter out documents whose text statistics are outliers for their language and source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_estimates,
    shrink_estimates,
    squared_distance,
)
from chaintally.llm.rows import group_key, row_key, drop_rejected
from chaintally.llm.text_statistics import COUNT_COLUMNS, text_statistics
from chaintally.operators.joins import lookup
from chaintally.sources.scratch import written

BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Feature name -> (SQL expression, minimum standard deviation). The arcsine square root transform
# stabilizes the variance of proportions. Most texts have no symbols or repeats, so the minimum
# standard deviation sets how many are tolerated. Length is excluded: long texts are not low quality.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.05),
    "symbols": ("asin(sqrt(n_symbols / word_chars))", 0.04),
    "capitals": ("asin(sqrt(n_capitals / word_chars))", 0.06),
    "marks": ("asin(sqrt(n_marks / word_chars))", 0.06),
    "repeated_lines": ("asin(sqrt(n_dup_lines / n_lines))", 0.16),
    "repeated_words": ("asin(sqrt(n_repeat_words / n_words))", 0.16),
    "stutters": ("asin(sqrt(n_stutters / n_words))", 0.08),
}


def _group_estimates(
    features_df: DataFrame, support: float, shrinkage_rows: int
) -> DataFrame:
    """Fit an estimate per group (``own``), shrunk towards its parent scopes (``around``)."""
    min_stddevs = {name: min_stddev for name, (_, min_stddev) in FEATURES.items()}
    scoped_df = written(
        features_df.select(F.explode("around").alias("scope"), *FEATURES)
    )
    scope_counts = scoped_df.groupBy("scope").agg(F.count("*").alias("rows"))
    estimates = written(
        fit_robust_estimates(scoped_df, min_stddevs, support).join(
            scope_counts, "scope"
        )
    )
    groups = features_df.select("own", "around").distinct()
    group_scopes = written(
        groups.selectExpr("own", "posexplode(around) AS (width, scope)")
    )
    return written(
        shrink_estimates(
            lookup(group_scopes, estimates, "scope", spread_by="own"), shrinkage_rows
        )
    )


def evaluate_quality(
    documents: DataFrame,
    *,
    support: float = 0.7,
    coverage: float = 0.9999,
    shrinkage_rows: int = 20,
) -> DataFrame:
    """Evaluate each document against the base quality rules and an outlier test.

    Returns ``doc_id, lang, row_key``, the text count columns and ``base_failed, distance, kept``.

    Very short or highly repetitive texts fail the base rules. The rest are compared with a minimum
    covariance determinant estimate fitted on the deduplicated texts of their language and source.
    That estimate is shrunk towards the language estimate, which is shrunk towards the corpus
    estimate. Shrinkage varies smoothly with group size, and a group and its parent have equal
    weight at ``shrinkage_rows`` texts. A text is kept unless its Mahalanobis ``distance`` exceeds
    the ``coverage`` quantile expected under a normal distribution.

    Null texts have no words and fail. Long texts are not truncated. A null language or source is
    treated as its own category. Null ids pass through and duplicate rows get identical results.
    Other columns are ignored, and empty input produces empty output.
    """
    scope_keys = F.array(
        group_key("lang", "source"), group_key("lang"), group_key()
    ).alias("around")
    keep_columns = [
        "doc_id",
        "lang",
        row_key(),
        group_key("lang", "source").alias("own"),
        scope_keys,
    ]
    stats_df = written(
        text_statistics(
            documents, [*keep_columns, F.xxhash64("text").alias("text_hash")]
        )
    )
    features = {
        name: F.expr(f"if(base_failed, NULL, {expr})")
        for name, (expr, _) in FEATURES.items()
    }
    stats_df = stats_df.withColumn(
        "base_failed", F.expr(BASE_FAILURE_CONDITION)
    ).withColumns(features)

    features_df = stats_df.filter("NOT base_failed").select(
        "own", "around", "text_hash", *FEATURES
    )
    estimates = _group_estimates(
        written(features_df.distinct().drop("text_hash")), support, shrinkage_rows
    )
    max_distance = chi_square_quantile(coverage, len(FEATURES)) ** 0.5
    return (
        lookup(stats_df, estimates, "own", "left", spread_by="row_key")
        .withColumn("distance", F.sqrt(squared_distance(list(FEATURES))))
        .withColumn("kept", F.expr(f"NOT base_failed AND distance <= {max_distance}"))
        .select(
            "doc_id",
            "lang",
            "row_key",
            *COUNT_COLUMNS,
            "base_failed",
            "distance",
            "kept",
        )
    )


def drop_outliers(documents: DataFrame, **options) -> DataFrame:
    """Return the documents that pass :func:`evaluate_quality`, preserving all columns."""
    return drop_rejected(
        documents, evaluate_quality(documents, **options).filter("NOT kept")
    )
