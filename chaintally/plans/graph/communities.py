"""Community detection: find groups of addresses that mostly pay each other.

The algorithm optimises modularity: the fraction of payments within communities minus the fraction
expected by chance. It alternates two steps, based on Blondel et al., "Fast unfolding of communities
in large networks" (2008). The merge step attaches each community to the neighbour with the highest
modularity gain, if that neighbour has a higher volume. The move step reassigns individual addresses
to a better community. High-degree addresses are expected to transact with everyone, so an exchange
does not collapse the graph into one community.

In a tx of any size, each payer makes one payment to each payee other than itself. These payments
are counted as payers times payees, without materialising the pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaintally.operators.forests import find_roots, replace_with_roots
from chaintally.operators.joins import broadcast_config_table, lookup, repeated_lookup
from chaintally.operators.programs import flag_listed
from chaintally.plans.graph.payments import PaymentGraph
from chaintally.sources.scratch import checkpoint, materialize_with_metric, written

# One in this many addresses skips each move step, to keep neighbours from swapping indefinitely.
_SKIP_MOVE_MODULUS = 5

# Joins the parties of all txs to a table of nodes.
_PartyJoin = Callable[[DataFrame], DataFrame]


def _count_payments_within(*partition_cols: str) -> Column:
    """Count a tx party's payments to and from the other parties in its window partition."""
    pays = F.col("pays")
    paid = F.col("paid")
    window = Window.partitionBy(*partition_cols)
    return pays * (F.sum(paid).over(window) - paid) + paid * (
        F.sum(pays).over(window) - pays
    )


def get_tx_parties(sides: DataFrame) -> DataFrame:
    """Return nonzero ``payments`` counts per tx and node, with ``pays`` and ``paid`` indicators."""
    role_aggs = [
        F.expr("count_if(is_spend) AS pays"),
        F.expr("count_if(NOT is_spend) AS paid"),
    ]
    parties = sides.repartition("tx_id").groupBy("tx_id", "node").agg(*role_aggs)
    return parties.withColumn("payments", _count_payments_within("tx_id")).filter(
        "payments > 0"
    )


def _ties(join_parties: _PartyJoin, members: DataFrame) -> DataFrame:
    """Return node-to-community edge weights as ``node, community, target, weight``.

    All payments within the node's own community are counted. Each tx also contributes the node's
    payments with up to two other communities: those with the most payers and the most payees in it.
    """
    tx_window = Window.partitionBy("tx_id")
    community_window = Window.partitionBy("tx_id", "community")
    parties = join_parties(members.select("node", "community"))
    parties = parties.repartition("tx_id").withColumn(
        "own", _count_payments_within("tx_id", "community")
    )
    side_counts = {
        "payers": F.sum("pays").over(community_window),
        "payees": F.sum("paid").over(community_window),
    }
    parties = parties.withColumns(side_counts)
    for side in side_counts:
        candidate = F.struct(F.col(side).alias("size"), "community", "payers", "payees")
        is_top = F.col("first.community") == F.col("community")
        top_external = F.when(
            is_top, F.max(F.when(~is_top, candidate)).over(tx_window)
        ).otherwise(F.col("first"))
        parties = parties.withColumn(
            "first", F.max(candidate).over(tx_window)
        ).withColumn(f"rival_{side}", top_external)
    neighbours = "array_distinct(array_compact(array(rival_payers, rival_payees)))"
    external_edge = "named_struct('target', r.community, 'weight', pays * r.payees + paid * r.payers)"
    internal_edge = "named_struct('target', community, 'weight', own)"
    edges_expr = f"inline(array_append(transform({neighbours}, r -> {external_edge}), {internal_edge}))"
    return checkpoint(
        parties.selectExpr("node", "community", edges_expr)
        .filter("weight > 0 OR target = community")
        .groupBy("node", "community", "target")
        .agg(F.expr("sum(weight) AS weight"))
    )


def _compute_community_volumes(members: DataFrame, key: str, name: str) -> DataFrame:
    return members.groupBy("community").sum("strength").toDF(key, name)


def _merge(edges: DataFrame, members: DataFrame, total_weight: int) -> DataFrame:
    """Merge each community into its highest-gain neighbour, if that neighbour has a higher volume.

    Merging only towards higher volume, with ties going to the smaller ID, prevents cycles.
    """
    external_edges = checkpoint(
        edges.filter("community != target")
        .groupBy(F.expr("community AS source"), "target")
        .agg(F.expr("sum(weight) AS weight"))
    )
    with_volumes = lookup(
        external_edges,
        _compute_community_volumes(members, "source", "own"),
        "source",
        spread_by="target",
    )
    with_volumes = lookup(
        with_volumes,
        _compute_community_volumes(members, "target", "other"),
        "target",
        spread_by="source",
    )
    gain = f"weight - own * (other / {total_weight})"
    target_is_larger = "other > own OR (other = own AND target < source)"
    best_targets = with_volumes.groupBy("source").agg(
        F.expr(
            f"max(struct({gain} AS gain, {target_is_larger} AS heavier, target)) AS best"
        )
    )
    parents = best_targets.filter("best.gain > 0 AND best.heavier")
    roots = find_roots(parents.selectExpr("source AS node", "best.target AS parent"))
    return written(replace_with_roots(members, "community", roots, spread_by="node"))


def _move(
    edges: DataFrame, members: DataFrame, total_weight: int, iteration: int
) -> DataFrame:
    """Assign each node to the current or neighbouring community with the best modularity gain."""
    with_volumes = lookup(
        edges,
        _compute_community_volumes(members, "target", "volume"),
        "target",
        spread_by="node",
    )
    volume_without_node = "volume - if(target = community, strength, 0)"
    gain = f"weight - strength * (({volume_without_node}) / {total_weight})"
    return written(
        lookup(
            with_volumes,
            members.drop("community"),
            "node",
            spread_by="target",
            measured_on=edges,
        )
        .filter(
            f"target = community OR pmod(xxhash64(seed, {iteration}), {_SKIP_MOVE_MODULUS}) > 0"
        )
        .groupBy("node", "seed", "strength")
        .agg(
            F.expr(
                f"max(struct({gain}, target = community, target)).target AS community"
            )
        )
    )


def _profiles(edges: DataFrame, members: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate payment ``volume``, its internal part ``inside`` and ``extra_aggs`` by community."""
    internal_edges = edges.filter("community = target").selectExpr(
        "community", "weight AS inside"
    )
    return (
        members.unionByName(internal_edges, allowMissingColumns=True)
        .groupBy("community")
        .agg(
            F.expr("sum(strength) AS volume"),
            F.expr("sum(inside) AS inside"),
            *extra_aggs,
        )
    )


def _optimise_modularity(
    join_parties: _PartyJoin, members: DataFrame, total_weight: int, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Merge and move until modularity converges; return the best membership and its edges."""

    def evaluate(members: DataFrame) -> tuple[float, DataFrame, DataFrame]:
        edges = _ties(join_parties, members)
        modularity_expr = f"coalesce(sum(inside / {total_weight} - pow(volume / {total_weight}, 2)), 0)"
        return (
            _profiles(edges, members).selectExpr(modularity_expr).first()[0],
            members,
            edges,
        )

    best_modularity, members, edges = evaluate(members)
    for iteration in count():
        merged = _merge(edges, members, total_weight)
        modularity, *candidate = evaluate(
            _move(_ties(join_parties, merged), merged, total_weight, iteration)
        )
        if modularity > best_modularity:
            members, edges = candidate
        if modularity <= best_modularity + tolerance:
            return members, edges
        best_modularity = modularity


def find_communities(
    graph: PaymentGraph, watchlist: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Assign each non-program address to a community, labelled by its smallest address.

    Program addresses pay everyone, so they are excluded before payments are counted. The search
    stops after the first iteration that improves modularity by no more than ``tolerance``.

    ``rewarded_members`` counts the community's addresses that a program has paid, and
    ``internal_share`` is the fraction of its payments that are internal, or null if it has no
    payments. A community that circulates rewards among its members scores high on both.
    """
    flagged_nodes = flag_listed(graph.nodes, watchlist)
    program_nodes = broadcast_config_table(
        flagged_nodes.filter("listed").select("node"), sized_like=watchlist
    )
    payout_txs = (
        graph.sides.filter("is_spend")
        .join(program_nodes, "node", "left_semi")
        .select("tx_id")
    )
    recipients = graph.sides.filter("NOT is_spend").join(
        payout_txs, "tx_id", "left_semi"
    )
    rewarded_nodes = recipients.selectExpr("node", "true AS is_rewarded").distinct()
    parties = get_tx_parties(graph.sides.join(program_nodes, "node", "left_anti"))
    parties, total_weight = materialize_with_metric(
        checkpoint, parties, "greatest(sum(payments), 1)"
    )

    singletons = (
        parties.groupBy("node")
        .agg(F.expr("sum(payments) AS strength"))
        .join(graph.nodes, "node")
        .selectExpr(
            "node",
            "xxhash64(address, strength) AS seed",
            "strength",
            "node AS community",
        )
    )
    roles = parties.drop("payments")
    with repeated_lookup(
        roles, "node", spread_by="tx_id", table_rows=graph.node_count
    ) as join_parties:
        members, edges = _optimise_modularity(
            join_parties, written(singletons), total_weight, tolerance
        )

    all_members = written(
        flagged_nodes.filter("NOT listed")
        .join(members, "node", "left")
        .join(rewarded_nodes, "node", "left")
        .withColumn("community", F.coalesce("community", "node"))
    )
    agg_exprs = [
        "min(node) AS smallest",
        "count(node) AS size",
        "count(is_rewarded) AS rewarded",
    ]
    community_stats = _profiles(edges, all_members, *map(F.expr, agg_exprs))
    with_stats = lookup(
        all_members,
        community_stats,
        "community",
        spread_by="node",
        sized_like=all_members,
    )
    result = with_stats.selectExpr(
        "address",
        "smallest AS community",
        "size AS community_size",
        "rewarded AS rewarded_members",
        "try_divide(inside, volume) AS internal_share",
    )
    return graph.with_address(result, "community", spread_by="address")
