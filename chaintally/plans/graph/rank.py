"""PageRank of addresses, used to identify exchanges and other hubs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.operators.joins import lookup, repeated_lookup
from chaintally.plans.graph.payments import PaymentGraph
from chaintally.sources.files import create_empty_df
from chaintally.sources.scratch import checkpoint, materialize_with_metric


def compute_page_rank(
    graph: PaymentGraph, iterations: int = 15, damping: float = 0.85
) -> DataFrame:
    """Return each address's weighted PageRank, in-degree (``payers``) and out-degree (``payees``).

    A score is a ``base_score`` shared by all nodes plus the node's incoming contributions. Scores
    sum to 1, so any rank not propagated along an edge belongs to dangling nodes and is added to
    the next base score. This avoids a pass over all nodes in each iteration.
    """
    edges = graph.direct_edges()
    out_degrees = edges.groupBy("src").agg(
        F.expr("count(*) AS payees"), F.expr("sum(weight) AS all_weight")
    )
    in_degrees = edges.groupBy(F.expr("dst AS src")).agg(F.expr("count(*) AS payers"))
    edges_with_totals = lookup(edges, out_degrees, "src", spread_by="dst")
    transitions = checkpoint(
        edges_with_totals.selectExpr("src", "dst", "weight / all_weight AS share")
    )

    node_count = max(graph.node_count, 1)
    base_score, contribs = 1 / node_count, create_empty_df(
        transitions.sparkSession, "src bigint, sent double"
    )

    def build_score_expr() -> str:
        return f"({base_score!r}D + {damping!r}D * coalesce(sent, 0))"

    with repeated_lookup(
        transitions, "src", "left", spread_by="dst", table_rows=node_count
    ) as join_edges:
        for _ in range(iterations):
            new_contribs = (
                join_edges(contribs)
                .groupBy("dst")
                .agg(F.expr(f"sum(share * {build_score_expr()})"))
            )
            contribs, total_contrib = materialize_with_metric(
                checkpoint, new_contribs.toDF("src", "sent"), "sum(sent)"
            )
            base_score = (1 - damping * (total_contrib or 0)) / node_count

    return (
        graph.nodes.withColumnRenamed("node", "src")
        .join(contribs, "src", "left")
        .join(in_degrees, "src", "left")
        .join(out_degrees, "src", "left")
        .fillna(0)
        .selectExpr("address", f"{build_score_expr()} AS score", "payers", "payees")
    )
