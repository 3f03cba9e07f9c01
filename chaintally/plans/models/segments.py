"""Segment wallets with k-means on their activity, spending, program use and volume."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.amounts import to_whole_coins
from chaintally.operators import flows
from chaintally.operators.programs import flag_program_txs
from chaintally.plans.models.training import with_features
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import checkpoint, materialize_with_metric

FEATURES = ["txs", "spending_txs", "program_txs", "received"]

# k-means can converge to a poor local optimum, so try this many seeds and keep the lowest-cost fit.
_NUM_INITIALIZATIONS = 2


def compute_wallet_features(
    ledger: Ledger, wallets: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Compute ``FEATURES`` for every wallet that has a tx; ``received`` is in whole coins."""
    wallet_flows = flows.compute_wallet_flows(ledger, wallets)
    return (
        ledger.with_time(flag_program_txs(wallet_flows, ledger, watchlist))
        .groupBy("wallet")
        .agg(
            F.expr("count(*) AS txs"),
            F.expr("count_if(spends) AS spending_txs"),
            F.expr("count_if(in_program) AS program_txs"),
            to_whole_coins(F.sum("received")).alias("received"),
        )
    )


def segment_wallets(features_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a ``segment`` column, numbered from the least active cluster (0) to the most active.

    Features are log-transformed and standardised so that very large wallets, such as exchanges, do
    not form their own cluster.
    """
    log_exprs = [f"log1p({feature})" for feature in FEATURES]
    stats_expr = ", ".join(
        f"array(avg({log_expr}), stddev_pop({log_expr}))" for log_expr in log_exprs
    )
    features_df, stats = materialize_with_metric(
        checkpoint, features_df, f"array({stats_expr})"
    )
    scaled_exprs = [
        f"({log_expr} - {mean!r}D) / {stddev!r}D"
        for log_expr, (mean, stddev) in zip(log_exprs, stats)
        if stddev
    ]
    if not scaled_exprs:
        return features_df.withColumn("segment", F.lit(0))
    scaled_df = with_features(features_df, scaled_exprs)
    k_means = KMeans(k=num_segments, maxIter=40, tol=0.02)
    candidates = [
        k_means.setSeed(seed).fit(scaled_df) for seed in range(_NUM_INITIALIZATIONS)
    ]
    model = min(candidates, key=lambda candidate: candidate.summary.trainingCost)
    activity_scores = [float(centroid.sum()) for centroid in model.clusterCenters()]
    ranked_clusters = F.lit(
        sorted(range(len(activity_scores)), key=activity_scores.__getitem__)
    )
    segment = F.array_position(ranked_clusters, F.col("prediction")) - 1
    return model.transform(scaled_df).select(
        *features_df.columns, segment.cast("int").alias("segment")
    )
