"""Predict wallet churn from reward programs."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.times import timestamp_literal
from chaintally.operators.programs import compute_program_activity
from chaintally.plans.models.training import fit_and_score, with_features
from chaintally.sources.inputs import Inputs
from chaintally.sources.scratch import checkpoint

HORIZON_DAYS = 90

# Training snapshots are taken this many days before the cutoff. Each is at least one horizon back,
# so its label is already known at the cutoff and no future data leaks into training.
_LOOKBACK_DAYS = [HORIZON_DAYS + 30 * months for months in range(7)]

FEATURES = [
    "ln(recent_txs)",
    "ln(1 + last_month_txs)",
    "ln(1 + previous_txs)",
    "active_months",
    f"idle_days / {HORIZON_DAYS}",
    "ln(1 + idle_days)",
    "ln(1 + idle_days * recent_txs)",
    "ln(1 + tenure_days)",
    "own_txs / recent_txs",
    "gains / recent_txs",
]


def _build_activity_snapshots(activity: DataFrame, cut: datetime) -> DataFrame:
    """Compute activity metrics and the churn label per wallet and ``look_back`` (0 at ``cut``)."""
    seconds_before_cutoff = (
        (timestamp_literal(cut) - F.col("tx_time")).cast("decimal(20,6)").cast("double")
    )
    activity_with_age = (
        activity.withColumn("seconds", seconds_before_cutoff)
        .withColumn("look_back", F.explode(F.lit([0, *_LOOKBACK_DAYS])))
        .withColumn("age", F.expr("(seconds - look_back * 86400) / 86400"))
    )
    is_recent = f"age > 0 AND age <= {HORIZON_DAYS}"
    active_month_flags = [
        f"max(int(age > {start} AND age <= {start + 30}))" for start in (0, 30, 60)
    ]
    snapshots = activity_with_age.groupBy("wallet", "look_back").agg(
        F.expr(f"count_if({is_recent}) AS recent_txs"),
        F.expr(f"count_if({is_recent} AND spends) AS own_txs"),
        F.expr(f"count_if({is_recent} AND net > 0) AS gains"),
        F.expr("count_if(age > 0 AND age <= 30) AS last_month_txs"),
        F.expr(
            f"count_if(age > {HORIZON_DAYS} AND age <= {2 * HORIZON_DAYS}) AS previous_txs"
        ),
        F.expr(f"{' + '.join(active_month_flags)} AS active_months"),
        F.expr("min(if(age > 0, age, NULL)) AS idle_days"),
        F.expr("max(age) AS tenure_days"),
        F.expr(f"int(count_if(age <= 0 AND age > -{HORIZON_DAYS}) = 0) AS label"),
    )
    return snapshots.filter("recent_txs > 0")


def predict_churn(inputs: Inputs, model_folder: str, cut: datetime) -> DataFrame:
    """Predict the churn probability of each wallet active in the horizon before ``cut``.

    ``label`` is 1 if the wallet has no program tx in the horizon after the cutoff. It is included
    for evaluation only; the model uses no data from the cutoff onward.
    """
    activity = compute_program_activity(
        inputs.ledger, inputs.required_wallets, inputs.watchlist
    )
    features_df = with_features(
        checkpoint(_build_activity_snapshots(activity, cut)), FEATURES
    )
    regression = LogisticRegression(regParam=0.003, maxIter=25, tol=1e-4)
    train_df = features_df.filter("look_back > 0")
    test_df = features_df.filter("look_back = 0")
    scored = fit_and_score(regression, train_df, test_df, model_folder)
    return scored.select("wallet", "recent_txs", "label", "score")
