"""Top counterparties per wallet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintally.operators import flows
from chaintally.operators.address_book import AddressIndex
from chaintally.operators.addresses import prefilter_by_wallets
from chaintally.operators.joins import lookup
from chaintally.operators.programs import flag_listed
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import checkpoint, written


def find_top_counterparties(
    ledger: Ledger, wallets: DataFrame, watchlist: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the addresses that each wallet most often receives ``from`` and pays ``to``.

    In a tx, the counterparties of an address with a net inflow are those with a net outflow, and
    vice versa. Netting first removes change and leaves one row per address, so a tx pairs only its
    tracked wallets with the addresses on the other side. Addresses are dictionary-encoded
    throughout, and only the ``top_n`` rows per wallet and direction are decoded.
    """
    address_index = AddressIndex.of(ledger.outputs)
    legs = flows.build_legs(ledger, address_index.coded(ledger.linked_outputs))
    net_flows = flows.aggregate_coin_flows(legs, "code").filter("net != 0")
    parties = checkpoint(net_flows.selectExpr("tx_id", "code", "net > 0 AS gains"))
    candidate_wallets = prefilter_by_wallets(address_index.entries, wallets).selectExpr(
        "address AS wallet", "code"
    )
    tracked_wallets = written(candidate_wallets.join(wallets, "wallet", "left_semi"))

    def join_address_index(df: DataFrame, column: str) -> DataFrame:
        entries = address_index.entries.select("code", column)
        return lookup(df, entries, "code", spread_by="wallet_code", measured_on=parties)

    tracked_parties = lookup(
        parties, tracked_wallets.select("code"), "code", "left_semi", spread_by="tx_id"
    )
    counterparties = parties.selectExpr("tx_id", "code", "NOT gains AS gains")
    pair_counts = (
        tracked_parties.withColumnRenamed("code", "wallet_code")
        .join(counterparties, ["tx_id", "gains"])
        .groupBy("wallet_code", "gains", "code")
        .agg(F.expr("count(*) AS txs"))
    )
    rank_window = Window.partitionBy("wallet_code", "gains").orderBy(
        F.desc("txs"), "node"
    )
    ranked_pairs = join_address_index(pair_counts, "node").withColumn(
        "position", F.row_number().over(rank_window)
    )
    top_pairs = join_address_index(
        ranked_pairs.filter(f"position <= {top_n}"), "address"
    )
    decoded_pairs = top_pairs.join(
        tracked_wallets.withColumnRenamed("code", "wallet_code"), "wallet_code"
    )
    return flag_listed(decoded_pairs, watchlist).selectExpr(
        "wallet",
        "if(gains, 'from', 'to') AS direction",
        "position",
        "address AS counterparty",
        "txs",
        "listed AS is_program",
    )
