"""Address clustering by common-input ownership: co-spent addresses usually share an owner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.operators.address_book import AddressIndex, with_address
from chaintally.operators.addresses import prefilter_by_wallets
from chaintally.operators.forests import connected_components
from chaintally.operators.joins import lookup, prefilter_by_keys
from chaintally.operators.months import with_month
from chaintally.operators.programs import payouts, watched_outputs
from chaintally.sources.inputs import Inputs
from chaintally.sources.ledger import OUTPOINT, Ledger
from chaintally.sources.scratch import checkpoint, materialize_with_metric, written
from chaintally.sources.tables import save_table


def _find_linking_txs(ledger: Ledger, watchlist: DataFrame) -> DataFrame:
    """Return ``spent_by`` for multi-input txs with no program input, since claims mix owners."""
    claim_inputs = ledger.inputs.join(
        watched_outputs(ledger, watchlist), OUTPOINT, "left_semi"
    )
    multi_input_txs = ledger.inputs.groupBy("spent_by").count().filter("count > 1")
    return multi_input_txs.join(
        claim_inputs.select("spent_by").distinct(), "spent_by", "left_anti"
    )


def cluster_linked_addresses(
    ledger: Ledger, watchlist: DataFrame, wallets: DataFrame | None = None
) -> DataFrame:
    """Map each linked address (``node``) to its connected component's smallest address (``root``).

    A tx links each of its funders to the smallest one, which connects them without enumerating
    every pair. Components are computed on numeric node IDs, then mapped back to addresses.
    If ``wallets`` is given, other addresses still link and label clusters, but may have no row.
    """
    linking_txs = _find_linking_txs(ledger, watchlist)
    inputs = lookup(
        ledger.inputs, linking_txs, "spent_by", "left_semi", spread_by=OUTPOINT
    )
    inputs, input_count = materialize_with_metric(written, inputs, "count(*)")
    outputs = prefilter_by_keys(ledger.outputs, inputs.select(*OUTPOINT), input_count)
    index = AddressIndex.of(outputs)
    spent_outputs = index.numbered(outputs, spread_by="output_id").join(
        inputs, OUTPOINT
    )
    funders = checkpoint(spent_outputs.selectExpr("spent_by", "node AS a").distinct())
    min_funders = funders.groupBy("spent_by").agg(F.expr("min(a) AS b"))
    roots = connected_components(
        lookup(funders, min_funders, "spent_by", spread_by="a")
    )
    members = (
        index.entries
        if wallets is None
        else prefilter_by_wallets(index.entries, wallets)
    )
    linked = written(roots.join(members, "node").selectExpr("address AS node", "root"))
    return with_address(linked, "root", index.entries, spread_by="node")


def clusters(ledger: Ledger, watchlist: DataFrame) -> DataFrame:
    """Return each address with its cluster, labelled by the smallest member, and cluster size."""
    linked = written(cluster_linked_addresses(ledger, watchlist))
    cluster_sizes = linked.groupBy("root").agg(F.expr("count(*) + 1 AS cluster_size"))
    members = lookup(linked, cluster_sizes, "root", spread_by="node").unionByName(
        cluster_sizes.withColumn("node", F.col("root"))
    )
    addresses = ledger.outputs.selectExpr("address AS node").distinct()
    return addresses.join(members, "node", "left").selectExpr(
        "node AS address",
        "coalesce(root, node) AS cluster",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def save_clusters(inputs: Inputs, output: str) -> DataFrame:
    """Write the clusters as a table."""
    return save_table(
        clusters(inputs.ledger, inputs.watchlist), output, "address_clusters"
    )


def rewards_by_owner(
    ledger: Ledger, wallets: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Aggregate payouts by likely owner and program, with the peak monthly count of paid wallets."""
    monthly_payouts = (
        with_month(payouts(ledger, wallets, watchlist))
        .groupBy("wallet", "program", "month_no")
        .agg(F.expr("count(*) AS payouts"), F.expr("sum(amount) AS total"))
    )
    owners = cluster_linked_addresses(ledger, watchlist, wallets).withColumnRenamed(
        "node", "wallet"
    )
    group_cols = ["owner", "program"]
    # The wallet grouping set gives the wallet count; the month grouping set gives the other metrics.
    subtotals = (
        monthly_payouts.join(owners, "wallet", "left")
        .withColumn("owner", F.coalesce("root", "wallet"))
        .groupingSets(
            [[*group_cols, "wallet"], [*group_cols, "month_no"]],
            *group_cols,
            "wallet",
            "month_no",
        )
        .agg(
            F.expr("count(*) AS paid"),
            F.expr("sum(payouts) AS payouts"),
            F.expr("sum(total) AS total"),
        )
    )
    return subtotals.groupBy(*group_cols).agg(
        F.expr("count(wallet) AS wallets"),
        F.expr("sum(if(wallet IS NULL, payouts, 0)) AS payouts"),
        F.expr("sum(if(wallet IS NULL, total, 0)) AS total"),
        F.expr("max(if(wallet IS NULL, paid, 0)) AS peak_wallets"),
    )
