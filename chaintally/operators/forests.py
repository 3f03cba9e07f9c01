"""Find tree roots and connected components by pointer jumping, which takes O(log depth) passes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.operators.joins import fits_broadcast, lookup
from chaintally.sources.scratch import discard, materialize_with_metric, written

# Broadcast joins need no shuffle, so small forests get several pointer jumps per pass.
_BROADCAST_JUMPS = 7


def _jump_pointers(
    df: DataFrame, pointers: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Advance each row's ``root`` to that node's current ``root`` in ``pointers``."""
    next_hops = pointers.selectExpr(
        *keys, "node AS root", "root AS beyond", "depth AS further", "open AS goes_on"
    )
    return lookup(df, next_hops, [*keys, "root"], "left", spread_by="node").selectExpr(
        *keys,
        "node",
        "parent",
        "coalesce(beyond, root) AS root",
        "depth + coalesce(further, 0) AS depth",
        "coalesce(goes_on, false) AS open",
    )


def find_roots(parents: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``root`` and ``depth`` to each ``node, parent`` row, with one forest per ``keys`` group.

    A root is a node with no row of its own. Each pass at least doubles the distance covered
    (pointer jumping). Nodes that lead into a cycle have no root and are dropped.
    """
    initial = parents.selectExpr(
        *keys, "node", "parent", "parent AS root", "1L AS depth", "true AS open"
    )
    pointers, open_count = materialize_with_metric(written, initial, "count_if(open)")
    prev_open_count = None
    # If a pass resolves no nodes, all remaining nodes lead into cycles.
    while open_count not in (0, prev_open_count):
        prev_pointers = pointers
        prev_open_count = open_count
        for _ in range(_BROADCAST_JUMPS if fits_broadcast(prev_pointers) else 1):
            pointers = _jump_pointers(pointers, prev_pointers, keys)
        pointers, open_count = materialize_with_metric(
            written, pointers, "count_if(open)"
        )
        discard(prev_pointers)
    return pointers.filter("NOT open").drop("open")


def replace_with_roots(
    df: DataFrame, column: str, roots: DataFrame, spread_by: str
) -> DataFrame:
    """Replace the nodes in ``column`` with their roots, leaving unmatched nodes unchanged."""
    root_lookup = roots.selectExpr(f"node AS {column}", "root AS _root")
    joined = lookup(df, root_lookup, column, "left", spread_by=spread_by)
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_root")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for undirected edges ``a, b``; a root is its component's smallest node.

    Roots themselves have no row. Each pass attaches every node to its smallest neighbour and
    contracts the resulting trees to single nodes, so the graph shrinks geometrically.
    """

    def materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
        normalized = edges.filter("a != b").selectExpr(
            "greatest(a, b) AS a", "least(a, b) AS b"
        )
        return materialize_with_metric(written, normalized.distinct(), "count(*)")

    edges, edge_count = materialize_edges(input_edges)
    merges = [edges.selectExpr("a AS node", "b AS parent").limit(0)]
    while edge_count:
        roots = find_roots(
            edges.groupBy(F.expr("a AS node")).agg(F.expr("min(b) AS parent"))
        )
        merges.append(roots.selectExpr("node", "root AS parent"))
        edges, edge_count = materialize_edges(
            replace_with_roots(
                replace_with_roots(edges, "a", roots, "b"), "b", roots, "a"
            )
        )
    return find_roots(reduce(DataFrame.unionByName, merges)).select("node", "root")
