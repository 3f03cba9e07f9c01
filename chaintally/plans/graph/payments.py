"""The payment graph: each input address of a tx has an edge to every other output address."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.operators.address_book import AddressIndex, with_address
from chaintally.operators.flows import build_legs
from chaintally.operators.joins import lookup
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import checkpoint, written

# If a tx's smaller side is within this limit, the payer-payee join fans out by at most this factor.
_MAX_SMALL_SIDE_SIZE = 4


def _build_weighted_edges(sides: DataFrame) -> DataFrame:
    payers = sides.filter("is_spend").selectExpr("tx_id", "node AS src")
    payees = sides.filter("NOT is_spend").selectExpr("tx_id", "node AS dst")
    payments = payers.join(payees, "tx_id").filter("src != dst")
    return payments.groupBy("src", "dst").agg(F.expr("count(*) AS weight"))


@dataclass(frozen=True)
class PaymentGraph:
    """A graph of ``nodes`` (``address, node``) and distinct ``sides`` (``tx_id, is_spend, node``).

    Iterative algorithms shuffle 8-byte node IDs instead of addresses. IDs increase from 0 in
    address order, so the smallest node ID corresponds to the smallest address.
    """

    nodes: DataFrame
    sides: DataFrame
    node_count: int

    @classmethod
    def of(cls, ledger: Ledger) -> PaymentGraph:
        """Build the graph by assigning node IDs to all addresses and listing each tx's nodes."""
        index = AddressIndex.of(ledger.outputs)
        outputs = index.numbered(ledger.linked_outputs, spread_by="output_id")
        sides = (
            build_legs(ledger, outputs).select("tx_id", "is_spend", "node").distinct()
        )
        return cls(index.entries.drop("code"), checkpoint(sides), index.size)

    def direct_edges(self) -> DataFrame:
        """Return ``src, dst, weight`` for every payer-payee pair, weighted by tx count.

        The number of edges per tx is bounded only by the chain's tx size limit. Use
        :meth:`relayed_edges` unless the result depends on the exact pairs.
        """
        return written(_build_weighted_edges(self.sides))

    def relayed_edges(self) -> DataFrame:
        """Return edges like :meth:`direct_edges`, but with an edge count linear in each tx's size.

        A tx with many payers and many payees becomes a *relay*: a virtual node with a negative ID,
        an edge from each payer and an edge to each payee. This preserves paths but not weights.
        """
        wide_txs = (
            self.sides.groupBy("tx_id")
            .agg(
                F.expr(
                    "least(count_if(is_spend), count_if(NOT is_spend)) AS shorter_side"
                )
            )
            .filter(f"shorter_side > {_MAX_SMALL_SIDE_SIZE}")
            .sortWithinPartitions("tx_id")
        )
        relays = written(
            wide_txs.selectExpr("tx_id", "~monotonically_increasing_id() AS relay")
        )
        sides = lookup(self.sides, relays, "tx_id", "left", spread_by="node")
        relay_edges = sides.filter("relay IS NOT NULL").selectExpr(
            "if(is_spend, node, relay) AS src",
            "if(is_spend, relay, node) AS dst",
            "1L AS weight",
        )
        return written(
            _build_weighted_edges(sides.filter("relay IS NULL")).unionByName(
                relay_edges
            )
        )

    def with_address(self, df: DataFrame, column: str, spread_by: str) -> DataFrame:
        """Replace the node IDs in ``column`` with their addresses."""
        return with_address(df, column, self.nodes, spread_by)
