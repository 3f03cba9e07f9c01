"""Compute the amounts that addresses receive and spend in each tx."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.amounts import BASE_UNITS_TYPE
from chaintally.operators.addresses import (
    address_digest,
    prefilter_by_wallets,
    collect_addresses_if_small,
    split_by_wallets,
    wallet_digests,
)
from chaintally.operators.joins import fits_broadcast, lookup, prefilter_by_keys
from chaintally.operators.ranges import is_worth_pruning
from chaintally.sources.ledger import OUTPOINT, Ledger
from chaintally.sources.scratch import written

# Aggregates over the legs of one owner in one tx. The optimizer prunes any that are unused.
COIN_FLOW_AGGREGATES = {
    "received": f"CAST(sum(if(is_spend, 0, value)) AS {BASE_UNITS_TYPE})",
    "spent": f"CAST(sum(if(is_spend, value, 0)) AS {BASE_UNITS_TYPE})",
    "net": f"CAST(sum(if(is_spend, -value, value)) AS {BASE_UNITS_TYPE})",
    "receives": "bool_or(NOT is_spend)",
    "spends": "bool_or(is_spend)",
}


def _filter_wallet_outputs(
    ledger: Ledger, outputs: DataFrame, wallets: DataFrame
) -> DataFrame:
    if (addresses := collect_addresses_if_small(wallets)) is not None:
        return outputs.filter(F.col("address").isin(addresses)).selectExpr(
            "address AS wallet", "* EXCEPT (address)"
        )
    tracked = wallets.selectExpr("wallet AS address")
    return lookup(
        outputs,
        tracked,
        "address",
        "left_semi",
        spread_by="output_id",
        measured_on=ledger.outputs,
    ).withColumnRenamed("address", "wallet")


def wallet_outputs(ledger: Ledger, wallets: DataFrame) -> DataFrame:
    """Return ``wallet, output_id, tx_id, out_index, value`` for outputs paid to tracked wallets.

    A short list is pushed down to the scan, where a snapshot's Bloom filters skip most row groups.
    """
    return _filter_wallet_outputs(
        ledger, prefilter_by_wallets(ledger.outputs, wallets), wallets
    )


def tag_wallet_outputs(outputs: DataFrame, wallets: DataFrame) -> DataFrame:
    """Replace ``address`` with ``wallet`` in all outputs, using null for untracked addresses."""
    tracked = wallets.selectExpr("wallet AS address", "true AS tracked")
    candidates, untracked = split_by_wallets(outputs, wallets)
    tagged = lookup(candidates, tracked, "address", "left", spread_by="output_id")
    tagged = tagged.unionByName(untracked, allowMissingColumns=True)
    return tagged.selectExpr(
        "* EXCEPT (address, tracked)", "if(tracked, address, NULL) AS wallet"
    )


def unspent(ledger: Ledger, outputs: DataFrame) -> DataFrame:
    """Return the outputs that are not referenced by any input."""
    return outputs.join(ledger.inputs, OUTPOINT, "left_anti")


def spends(ledger: Ledger, outputs: DataFrame) -> DataFrame:
    """Return the spent outputs, with ``tx_id`` set to the spending tx."""
    spent = outputs.join(ledger.inputs, OUTPOINT)
    return spent.drop(*OUTPOINT).withColumnRenamed("spent_by", "tx_id")


def with_spender(ledger: Ledger, outputs: DataFrame) -> DataFrame:
    """Add the ``spent_by`` column if it is missing. It is null for unspent outputs."""
    if "spent_by" in outputs.columns:
        return outputs
    return outputs.join(ledger.inputs, OUTPOINT, "left")


def build_legs(ledger: Ledger, outputs: DataFrame) -> DataFrame:
    """Expand each output into a leg for its creating tx and, if spent, one for its spending tx.

    ``is_spend`` flags the latter. Both come from a single scan of the outputs and at most one join
    to the inputs.
    """
    extra_columns = [
        name for name in outputs.columns if name not in (*OUTPOINT, "spent_by")
    ]
    stack_expr = "stack(2, tx_id, false, spent_by, true) AS (tx_id, is_spend)"
    return (
        with_spender(ledger, outputs)
        .selectExpr(*extra_columns, stack_expr)
        .filter("tx_id IS NOT NULL")
    )


def build_all_legs(ledger: Ledger) -> DataFrame:
    """Apply :func:`build_legs` to every output in the ledger."""
    return build_legs(ledger, ledger.linked_outputs)


def build_wallet_legs(ledger: Ledger, wallets: DataFrame) -> DataFrame:
    """Apply :func:`build_legs` to the tracked wallets' outputs."""
    outputs = prefilter_by_wallets(ledger.linked_outputs, wallets)
    return build_legs(ledger, _filter_wallet_outputs(ledger, outputs, wallets))


def _prefilter_by_txs(df: DataFrame, tx_column: str, txs: DataFrame) -> DataFrame:
    """Prefilter rows for a join to materialized ``txs``, unless the txs will be broadcast."""
    if fits_broadcast(txs):
        return df
    return prefilter_by_keys(df, txs.selectExpr(f"tx_id AS {tx_column}"), txs.count())


def get_tx_inputs(ledger: Ledger, txs: DataFrame) -> DataFrame:
    """Join each row of the materialized ``txs`` to its inputs, keeping its other columns."""
    inputs = _prefilter_by_txs(ledger.inputs, "spent_by", txs)
    return inputs.join(txs.withColumnRenamed("tx_id", "spent_by"), "spent_by")


def get_legs_for_txs(ledger: Ledger, outputs: DataFrame, txs: DataFrame) -> DataFrame:
    """Join each row of the materialized ``txs`` to its legs, keeping its columns.

    Legs are defined by :func:`build_legs`. The inputs scan is filtered to the given txs, and the
    outputs scan to those txs and the ones they spend from. Shuffle size therefore scales with
    ``txs`` rather than with the ledger.
    """
    if "spent_by" in outputs.columns:
        return _prefilter_by_txs(build_legs(ledger, outputs), "tx_id", txs).join(
            txs, "tx_id"
        )
    inputs = get_tx_inputs(ledger, txs).withColumnRenamed("out_index", "spent_index")
    output_refs = inputs.unionByName(txs, allowMissingColumns=True)
    if fits_broadcast(ledger.inputs) and fits_broadcast(txs):
        joined = outputs.join(F.broadcast(output_refs), "tx_id")
    else:
        output_refs = written(output_refs)
        joined = _prefilter_by_txs(outputs, "tx_id", output_refs).join(
            output_refs, "tx_id"
        )
    return joined.filter("spent_index IS NULL OR spent_index = out_index").selectExpr(
        "* EXCEPT (tx_id, out_index, spent_by, spent_index)",
        "coalesce(spent_by, tx_id) AS tx_id",
        "spent_by IS NOT NULL AS is_spend",
    )


def get_wallet_legs_for_txs(
    ledger: Ledger, wallets: DataFrame, txs: DataFrame
) -> DataFrame:
    """Return :func:`get_legs_for_txs` restricted to the tracked wallets' outputs."""
    outputs = prefilter_by_wallets(ledger.linked_outputs, wallets)
    return _filter_wallet_outputs(
        ledger, get_legs_for_txs(ledger, outputs, txs), wallets
    )


def aggregate_coin_flows(
    tx_legs: DataFrame, *keys: str, **extra_aggs: str
) -> DataFrame:
    """Group legs by tx and ``keys``, computing ``COIN_FLOW_AGGREGATES`` and any ``extra_aggs``."""
    aggregates = (
        F.expr(f"{sql} AS {name}")
        for name, sql in {**COIN_FLOW_AGGREGATES, **extra_aggs}.items()
    )
    return tx_legs.groupBy("tx_id", *keys).agg(*aggregates)


def compute_wallet_flows(ledger: Ledger, wallets: DataFrame) -> DataFrame:
    """Compute each wallet's coin flow in every tx that pays it or spends its outputs.

    The result is partitioned by ``tx_id``, so joins to tx tables do not shuffle it again.
    """
    return aggregate_coin_flows(
        build_wallet_legs(ledger, wallets).repartition("tx_id"), "wallet"
    )


def wallet_txs(ledger: Ledger, wallets: DataFrame) -> DataFrame:
    """Join :func:`compute_wallet_flows` to tx hash, block and time, dropping undated flows."""
    return ledger.with_time_in_bulk(compute_wallet_flows(ledger, wallets))


def get_wallet_txs_for_txs(
    ledger: Ledger, wallets: DataFrame, txs: DataFrame
) -> DataFrame:
    """Return the :func:`wallet_txs` for each row of the materialized ``txs``, keeping its columns.

    Legs are aggregated and timestamped in one shuffle that excludes the hashes of other txs.
    Wallets too numerous to broadcast are shuffled as digests; the final join restores addresses.
    """
    extra_columns = [name for name in txs.columns if name != "tx_id"]
    if is_worth_pruning(ledger.txs):
        tx_ids = txs.selectExpr("tx_id AS id")
        ledger = ledger.replacing(
            tx=prefilter_by_keys(ledger.table("tx"), tx_ids, txs.count())
        )

    def aggregate_with_time(tx_legs: DataFrame, owner_column: str) -> DataFrame:
        return ledger.with_time_in_bulk(
            aggregate_coin_flows(
                tx_legs.repartition("tx_id"), owner_column, *extra_columns
            )
        )

    if fits_broadcast(wallets) or collect_addresses_if_small(wallets) is not None:
        return aggregate_with_time(
            get_wallet_legs_for_txs(ledger, wallets, txs), "wallet"
        )
    outputs = prefilter_by_wallets(ledger.linked_outputs, wallets)
    outputs = outputs.withColumn("digest", address_digest()).drop("address")
    flows = aggregate_with_time(get_legs_for_txs(ledger, outputs, txs), "digest")
    joined = lookup(
        flows, wallet_digests(wallets), "digest", spread_by="tx_id", measured_on=outputs
    )
    return joined.select(
        *("wallet" if name == "digest" else name for name in flows.columns)
    )
