"""Shortest-path distances, in payments, from each program to each wallet.

Breadth-first search takes one pass per hop, and coin often moves through long chains of single-use
addresses. An address with a single payer can only be reached through that payer, so such chains
are first collapsed by pointer jumping. The search then visits only the remaining addresses, the
*junctions*, over contracted edges that represent whole chains.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.operators.forests import find_roots
from chaintally.operators.joins import lookup, repeated_lookup
from chaintally.operators.programs import get_program_addresses
from chaintally.plans.graph.payments import PaymentGraph
from chaintally.sources.scratch import (
    checkpoint,
    materialize_with_metric,
    new_scratch_path,
)
from chaintally.sources.tables import KeyedTable

_REACHED_SCHEMA = (
    "node bigint, program string, hops bigint, via bigint, spreads boolean"
)
_SPREADS_EXPR = "node < 0 OR NOT (path.hops <=> known.hops) AS spreads"


def _search_shortest_paths(
    sources: DataFrame, edges: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``program, node, hops, via`` for every reachable junction.

    Each iteration looks up the junctions that have a candidate path and upserts those that improve.
    The next frontier contains only junctions whose distance decreased and relays whose ``via``
    changed, since a relay propagates its own ``via``.
    """
    spark = sources.sparkSession
    best_paths = KeyedTable(
        spark,
        new_scratch_path(spark, "distances"),
        _REACHED_SCHEMA,
        ["node", "program"],
    )
    updates = sources.selectExpr(
        "*", "0L AS hops", "bigint(NULL) AS via", "true AS spreads"
    )
    min_path_expr = (
        "min(struct(hops + length AS hops, if(src < 0, via, src) AS via)) AS path"
    )
    with repeated_lookup(
        edges, "node", spread_by="dst", table_rows=max_rows
    ) as join_edges:
        for hop in count():
            frontier = best_paths.upsert(updates, f"hop-{hop}").filter("spreads")
            candidates = join_edges(frontier).groupBy(F.expr("dst AS node"), "program")
            candidates, candidate_count = materialize_with_metric(
                checkpoint, candidates.agg(F.expr(min_path_expr)), "count(*)"
            )
            if not candidate_count:
                return best_paths.read().drop("spreads")
            known_paths = best_paths.look_up(candidates, candidate_count)
            known_paths = known_paths.selectExpr(
                *best_paths.key, "struct(hops, via) AS known"
            )
            updates = (
                candidates.join(known_paths, best_paths.key, "left")
                .filter("known IS NULL OR path < known")
                .selectExpr(*best_paths.key, "path.*", _SPREADS_EXPR)
            )


def distances(
    graph: PaymentGraph, wallets: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Return the minimum ``hops`` and the predecessor ``via`` per program and reachable wallet.

    If shortest paths have different predecessors, ``via`` is the smallest of those addresses.
    """
    program_nodes = graph.nodes.join(
        get_program_addresses(watchlist), "address"
    ).select("program", "node")
    sources, program_count = materialize_with_metric(
        checkpoint, program_nodes, "size(collect_set(program))"
    )
    edges = graph.relayed_edges()
    single_payer_nodes = (
        edges.groupBy(F.expr("dst AS node"))
        .agg(F.expr("min(src) AS parent"), F.expr("count(*) AS payers"))
        .filter("payers = 1 AND parent >= 0")
        .join(sources, "node", "left_anti")
    )
    chain_nodes = find_roots(single_payer_nodes)

    junction_edges = edges.join(
        chain_nodes.selectExpr("node AS dst"), "dst", "left_anti"
    )
    chain_roots = chain_nodes.selectExpr("node AS src", "root", "depth")
    contracted_edges = lookup(
        junction_edges, chain_roots, "src", "left", spread_by="dst"
    ).selectExpr(
        "coalesce(root, src) AS node",
        "src",
        "dst",
        "coalesce(depth, 0) + int(dst >= 0) AS length",
    )
    contracted_edges, relay_edge_count = materialize_with_metric(
        checkpoint, contracted_edges, "count_if(dst < 0)"
    )
    junction_paths = _search_shortest_paths(
        sources, contracted_edges, program_count * (graph.node_count + relay_edge_count)
    )

    targets = (
        graph.nodes.withColumnRenamed("address", "wallet")
        .join(wallets, "wallet", "left_semi")
        .join(chain_nodes, "node", "left")
        .selectExpr("wallet", "coalesce(root, node) AS node", "parent", "depth")
    )
    wallet_paths = lookup(
        checkpoint(targets), junction_paths, "node", spread_by="wallet"
    ).selectExpr(
        "program",
        "wallet",
        "int(hops + coalesce(depth, 0)) AS hops",
        "coalesce(parent, via) AS via",
    )
    # A program's own address is at distance 0 even if it was never paid and so is not in the graph.
    program_wallets = wallets.join(
        get_program_addresses(watchlist).toDF("program", "wallet"), "wallet"
    )
    return graph.with_address(
        wallet_paths.filter("hops > 0"), "via", spread_by="wallet"
    ).unionByName(
        program_wallets.withColumn("hops", F.lit(0)), allowMissingColumns=True
    )
