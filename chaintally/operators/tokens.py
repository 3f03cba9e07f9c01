"""Token names and per-output token summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.text import to_lower_hex
from chaintally.operators.joins import fits_broadcast, lookup, semi_join_keys
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import materialize_with_metric, written


def get_token_names(ledger: Ledger) -> DataFrame:
    """Return ``ident, policy_hex, name_hex``. Names stay hex because they may not be valid text."""
    return ledger.assets.select(
        "ident",
        to_lower_hex("policy").alias("policy_hex"),
        to_lower_hex("name").alias("name_hex"),
    )


def mint_route(ledger: Ledger) -> DataFrame:
    """Return ``ident, mint_route_ident``, the token mapping used by the classic staking metric.

    It treats the token's ident as the *row id* of a mint event and resolves to that event's asset.
    Tokens without such a row are dropped and others resolve to the wrong name. The classic reports
    keep this mapping so that their figures match those already filed.
    """
    mints = lookup(
        ledger.mints, ledger.assets, "ident", "left_semi", spread_by="mint_id"
    )
    return mints.selectExpr("mint_id AS ident", "ident AS mint_route_ident")


def prune_tokens_for_outputs(
    ledger: Ledger, outputs: DataFrame
) -> tuple[Ledger, DataFrame]:
    """Return a ledger with its tokens pruned to ``outputs``, and those outputs, both materialized.

    Other tokens are filtered out at the scan, so they are neither shuffled nor grouped. A token
    table small enough to broadcast does not justify the two writes and is left unpruned.
    """
    if fits_broadcast(ledger.tokens):
        return ledger, outputs
    outputs, output_count = materialize_with_metric(written, outputs, "count(*)")
    output_ids = outputs.selectExpr("output_id AS tx_out_id")
    tokens = semi_join_keys(ledger.table("ma_tx_out"), output_ids, output_count)
    return ledger.replacing(ma_tx_out=written(tokens)), outputs


def with_token_summary(
    ledger: Ledger, outputs: DataFrame, *, largest: bool = False
) -> DataFrame:
    """Add ``token_rows`` and ``token_total`` over each output's tokens, null if it has none.

    With ``largest``, the same pass adds ``token_max``, the largest quantity among the tokens that
    :func:`mint_route` resolves.
    """
    tokens = ledger.tokens
    aggregates = ["count(*) AS token_rows", "sum(quantity) AS token_total"]
    if largest:
        tokens = lookup(
            tokens, mint_route(ledger), "ident", "left", spread_by="output_id"
        )
        aggregates.append(
            "max(if(mint_route_ident IS NULL, NULL, quantity)) AS token_max"
        )
    return outputs.join(
        tokens.groupBy("output_id").agg(*map(F.expr, aggregates)), "output_id", "left"
    )
