"""Estimate the distribution of payout amounts using mergeable quantile sketches to avoid a sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.amounts import BASE_UNITS_TYPE
from chaintally.operators.running import with_running_aggregates
from chaintally.sources.scratch import checkpoint, materialize_with_metric

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# An estimate's rank error is at most the group size divided by this value.
_ACCURACY = 2000

# The sketches use doubles, which represent all integers exactly up to this limit.
_MAX_EXACT_DOUBLE_INT = 2**53

_GROUP_KEYS = ["program", "year"]


def _compute_quantiles_by_rank(amounts: DataFrame) -> DataFrame:
    """Compute exact quantiles using a distributed ranking."""
    ranked = with_running_aggregates(
        amounts, _GROUP_KEYS, ["amount", "tx_id"], sums={"place": F.lit(1)}
    )
    quantile_exprs = [
        f"min(if(place >= {q} * place_total, amount, NULL))" for q in QUANTILES.values()
    ]
    return ranked.groupBy(*_GROUP_KEYS).agg(
        F.expr(f"array({', '.join(quantile_exprs)}) AS ranked")
    )


def compute_yearly_quantiles(payouts: DataFrame) -> DataFrame:
    """Compute the exact payout count, min and max, and approximate quantiles per program and year.

    Each estimate is an actual payout amount. The rare groups with amounts too large to represent
    exactly as doubles fall back to exact ranking.
    """
    amounts = payouts.selectExpr("program", "year(tx_time) AS year", "tx_id", "amount")
    probabilities = ", ".join(map(str, QUANTILES.values()))
    summary = amounts.groupBy(*_GROUP_KEYS).agg(
        F.expr("count(*) AS payouts"),
        F.expr("min(amount) AS smallest"),
        F.expr("max(amount) AS largest"),
        F.expr(
            f"percentile_approx(double(amount), array({probabilities}), {_ACCURACY})"
        )
        .cast(f"array<{BASE_UNITS_TYPE}>")
        .alias("estimates"),
    )
    exceeds_precision = f"largest > {_MAX_EXACT_DOUBLE_INT}"
    summary, inexact_count = materialize_with_metric(
        checkpoint, summary, f"count_if({exceeds_precision})"
    )
    if inexact_count:
        exact = _compute_quantiles_by_rank(
            amounts.join(summary.filter(exceeds_precision), _GROUP_KEYS, "left_semi")
        )
        summary = summary.join(exact, _GROUP_KEYS, "left")
        summary = summary.withColumn("estimates", F.coalesce("ranked", "estimates"))
    quantile_exprs = [f"estimates[{i}] AS {name}" for i, name in enumerate(QUANTILES)]
    return summary.selectExpr(
        *_GROUP_KEYS, "payouts", "smallest", *quantile_exprs, "largest"
    )
