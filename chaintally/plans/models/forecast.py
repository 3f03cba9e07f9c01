"""Forecast each wallet's next monthly airdrop.

Amounts vary around a per-wallet level, with a shared drift and occasional outliers and level
shifts. Least squares is not robust to the last two, so the model is selected by backtesting
instead: every combination of level estimator and drift is evaluated on all historical steps from
one paid month to the next, and the one with the lowest mean absolute error is chosen. Candidates
include the naive last-value forecast. All calculations are in log space.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintally.functions.times import month_index
from chaintally.plans.programs.payout_stats import compute_monthly_totals
from chaintally.sources.scratch import checkpoint

# Monthly growth rates, from -5% to 5%.
_DRIFT_CANDIDATES = [step / 200 for step in range(-10, 11)]

# Amounts within this log distance, a factor of about 2.2, count as the same level.
_LEVEL_TOLERANCE = 0.8

# The paid months that each estimator averages: the latest; those with amounts close to the latest;
# those with amounts close to the median of the last three, which is robust to a single outlier.
_ESTIMATOR_FILTERS = [
    "paid.month_no = month_no",
    f"abs(paid.level - level) < {_LEVEL_TOLERANCE}",
    f"abs(paid.level - recent_median) < {_LEVEL_TOLERANCE}",
]


def _build_estimate_expr(months: str) -> str:
    """Build SQL for matching months' mean offset from the last level and age at forecast time."""
    selected_months = f"filter(record, paid -> {months})"

    def build_mean_expr(term: str) -> str:
        return f"aggregate({selected_months}, 0D, (sum, paid) -> sum + ({term})) / size({selected_months})"

    shift = build_mean_expr("paid.level - level")
    age = build_mean_expr("next_month - paid.month_no")
    return f"struct({shift} AS shift, {age} AS age)"


def _build_backtest_steps(totals: DataFrame, month: date) -> DataFrame:
    """Return paid months before ``month`` with point-in-time ``estimates`` and the next ``change``.

    A wallet's history has at most one entry per month, so it is small enough to hold as an array.
    """
    running_window = Window.partitionBy("wallet").orderBy("month_no")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    history = (
        totals.withColumns(
            {"target": month_index(F.lit(month)), "level": F.ln("total")}
        )
        .withColumn(
            "actual",
            F.expr("max(if(month_no = target, total, NULL))").over(full_window),
        )
        .filter("month_no < target")
    )
    windowed = history.withColumns(
        {
            "record": F.collect_list(F.struct("month_no", "level")).over(
                running_window
            ),
            "recent": F.sort_array(
                F.collect_list("level").over(running_window.rowsBetween(-2, 0))
            ),
            "next_month": F.coalesce(F.lead("month_no").over(running_window), "target"),
            "change": F.lead("level").over(running_window) - F.col("level"),
        }
    ).withColumn("recent_median", F.expr("if(size(recent) = 3, recent[1], level)"))
    return windowed.selectExpr(
        "wallet",
        "bigint(size(record)) AS months_paid",
        "total",
        "actual",
        "change",
        f"array({', '.join(map(_build_estimate_expr, _ESTIMATOR_FILTERS))}) AS estimates",
    )


def _backtest(steps: DataFrame) -> tuple[int, float]:
    """Return the estimator index and drift with the lowest MAE, preferring the simplest on ties."""
    errors = (
        steps.filter("change IS NOT NULL")
        .selectExpr("change", "posexplode(estimates) AS (choice, estimate)")
        .withColumn("drift", F.explode(F.lit(_DRIFT_CANDIDATES)))
        .groupBy("choice", "drift")
        .agg(
            F.expr(
                "round(avg(abs(estimate.shift + drift * estimate.age - change)), 9) AS error"
            )
        )
    )
    best = errors.orderBy("error", "choice", F.abs("drift"), "drift").first()
    return (best.choice, best.drift) if best else (0, 0.0)


def forecast_month(payouts: DataFrame, month: date) -> DataFrame:
    """Return predicted and actual ``month`` totals for each previously paid wallet.

    ``payouts`` must be from one program. The forecast assumes a payout occurs and uses no data
    from ``month`` onward.
    """
    steps = checkpoint(_build_backtest_steps(compute_monthly_totals(payouts), month))
    best_index, drift = _backtest(steps)
    correction = (
        f"estimates[{best_index}].shift + {drift!r}D * estimates[{best_index}].age"
    )
    return steps.filter("change IS NULL").selectExpr(
        "wallet",
        "months_paid",
        "total AS last_total",
        f"double(total) * exp({correction}) AS predicted",
        "actual",
    )
