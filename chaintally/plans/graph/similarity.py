"""Find wallet pairs with high Jaccard similarity between their sets of incoming transactions.

The similarity join is exact but avoids pairing all wallets in a tx. It uses the prefix, length and
position filters of Xiao et al., "Efficient similarity joins for near duplicate detection" (2008):
with each wallet's txs sorted by ascending recipient count, two similar wallets must share a tx in
the prefixes of both lists. High-fan-out airdrop txs sort last and generate no candidates.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.operators.flows import wallet_outputs
from chaintally.operators.joins import lookup
from chaintally.operators.running import with_running_aggregates
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import checkpoint


def _rank_wallet_txs(ledger: Ledger, wallets: DataFrame, min_txs: int) -> DataFrame:
    """Rank each wallet's txs by recipient count and return ``wallet, tx_id, size, remaining``.

    ``size`` is the wallet's tx count, and ``remaining`` counts the txs from the current one onward.
    Txs that pay only one wallet count towards both, but are filtered out because they cannot match.
    """
    received_txs = checkpoint(
        wallet_outputs(ledger, wallets).select("wallet", "tx_id").distinct()
    )
    with_counts = lookup(
        received_txs, received_txs.groupBy("tx_id").count(), "tx_id", spread_by="wallet"
    )
    ranked = with_running_aggregates(
        with_counts, ["wallet"], ["count", "tx_id"], sums={"place": F.lit(1)}
    )
    return ranked.filter(f"count > 1 AND place_total >= {min_txs}").selectExpr(
        "wallet", "tx_id", "place_total AS size", "place_total - place + 1 AS remaining"
    )


def find_similar_pairs(
    ledger: Ledger,
    wallets: DataFrame,
    threshold: Fraction = Fraction(2, 5),
    min_txs: int = 5,
) -> DataFrame:
    """Return all wallet pairs whose incoming txs have a Jaccard similarity of at least ``threshold``.

    Wallets with fewer than ``min_txs`` incoming txs are excluded as too sparse to compare.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def build_overlap_condition(
        overlap: str, size_sum: str = "small_size + large_size"
    ) -> str:
        return f"{numerator + denominator} * {overlap} >= {numerator} * ({size_sum})"

    def alias_join_side(df: DataFrame, side: str) -> DataFrame:
        return df.toDF(side, "tx_id", f"{side}_size", f"{side}_remaining")

    ranked = checkpoint(_rank_wallet_txs(ledger, wallets, min_txs))
    pair_columns = ["small", "large", "small_size", "large_size"]
    candidates = (
        alias_join_side(
            ranked.filter(build_overlap_condition("remaining", "2 * size")), "small"
        )
        .join(
            alias_join_side(
                ranked.filter(f"{denominator} * remaining >= {numerator} * size"),
                "large",
            ),
            "tx_id",
        )
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(build_overlap_condition("least(small_remaining, large_remaining)"))
        .select(*pair_columns)
        .distinct()
    )
    smaller_sets = ranked.selectExpr("wallet AS small", "tx_id")
    verified = (
        lookup(smaller_sets, candidates, "small", spread_by="tx_id")
        .join(
            ranked.selectExpr("wallet AS large", "tx_id"),
            ["large", "tx_id"],
            "left_semi",
        )
        .groupBy(*pair_columns)
        .agg(F.expr("count(*) AS shared"))
        .filter(build_overlap_condition("shared"))
    )
    return verified.selectExpr(
        "least(small, large) AS wallet_a",
        "greatest(small, large) AS wallet_b",
        "shared",
        "shared / (small_size + large_size - shared) AS jaccard",
    )
