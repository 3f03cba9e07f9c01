"""Graph queries over a directory of tables. All writes go to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chaintally.plans.graph import (
    communities,
    distance,
    owners,
    rank,
    similarity,
    tracing,
)
from chaintally.plans.graph.payments import PaymentGraph
from chaintally.sources.inputs import Inputs
from chaintally.sources.scratch import new_scratch_path


def address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster co-spent addresses by likely owner."""
    return owners.save_clusters(
        Inputs.in_folder(spark, data_dir), new_scratch_path(spark, "clusters")
    )


def owner_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rewards by likely owner to show who claims from one program with many wallets."""
    inputs = Inputs.in_folder(spark, data_dir)
    return owners.rewards_by_owner(inputs.ledger, inputs.wallets, inputs.watchlist)


def reward_forward_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace airdropped coin to the addresses that hold it after four further spends."""
    inputs = Inputs.in_folder(spark, data_dir)
    return tracing.trace_forward(inputs.ledger, inputs.watchlist)


def treasury_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each program tx back through change outputs to its original funding tx."""
    inputs = Inputs.in_folder(spark, data_dir)
    return tracing.trace_lineage(inputs.ledger, inputs.watchlist)


def program_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance, in payments, from each program to each wallet."""
    inputs = Inputs.in_folder(spark, data_dir)
    return distance.distances(
        PaymentGraph.of(inputs.ledger), inputs.wallets, inputs.watchlist
    )


def address_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of every address in the payment graph."""
    return rank.compute_page_rank(
        PaymentGraph.of(Inputs.in_folder(spark, data_dir).ledger)
    )


def payment_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of addresses that mostly pay each other."""
    inputs = Inputs.in_folder(spark, data_dir)
    return communities.find_communities(
        PaymentGraph.of(inputs.ledger), inputs.watchlist
    )


def similar_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of wallets mostly paid by the same txs, which suggests a common owner."""
    inputs = Inputs.in_folder(spark, data_dir)
    return similarity.find_similar_pairs(inputs.ledger, inputs.wallets)
