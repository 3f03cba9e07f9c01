"""Classify reward txs by their structure to detect programs missing from the watchlist."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.times import timestamp_literal
from chaintally.operators.flows import build_legs
from chaintally.operators.joins import get_shuffle_partitions
from chaintally.operators.programs import flag_program_txs
from chaintally.operators.tokens import with_token_summary
from chaintally.plans.models.training import fit_and_score, with_features
from chaintally.sources.inputs import Inputs
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import checkpoint, materialize_with_metric

# Computed separately for a tx's inputs and outputs. No feature encodes participants or timing.
_SIDE_AGGREGATES = {
    "count": "count(*)",
    "value": "sum(coin)",
    "least_value": "min(coin)",
    "most_value": "max(coin)",
    "with_tokens": "count(token_rows)",
    "token_rows": "sum(token_rows)",
    "most_tokens": "max(double(token_total))",
}
_FEATURE_AGGREGATES = {
    f"{side}_{name}": f"{agg_sql} FILTER (WHERE {condition})"
    for side, condition in {"input": "is_spend", "output": "NOT is_spend"}.items()
    for name, agg_sql in _SIDE_AGGREGATES.items()
}
FEATURES = ["fee", *_FEATURE_AGGREGATES]

_MIN_ROWS_PER_TASK = 10_000


def extract_tx_features(ledger: Ledger) -> DataFrame:
    """Return every timestamped tx with the ``FEATURES`` columns."""
    outputs = with_token_summary(ledger, ledger.outputs).withColumn(
        "coin", F.expr("double(value)")
    )
    agg_exprs = (
        F.expr(f"{agg_sql} AS {name}") for name, agg_sql in _FEATURE_AGGREGATES.items()
    )
    tx_features = build_legs(ledger, outputs).groupBy("tx_id").agg(*agg_exprs)
    return ledger.dated_txs.join(tx_features, "tx_id", "left").fillna(0)


def classify_txs(inputs: Inputs, model_folder: str, cut: datetime) -> DataFrame:
    """Train on txs before ``cut`` and score those at or after it.

    ``label`` is 1 for txs of watchlisted programs. High-scoring txs with label 0 may belong to
    unlisted programs.
    """
    flagged = flag_program_txs(
        extract_tx_features(inputs.ledger), inputs.ledger, inputs.watchlist
    )
    split = flagged.withColumn("is_past", F.col("tx_time") < timestamp_literal(cut))
    labelled = split.selectExpr(
        "txid", "is_past", "int(in_program) AS label", *FEATURES
    )
    txs, train_count = materialize_with_metric(
        checkpoint, labelled, "count_if(is_past)"
    )
    # Random forests sample by row position, so fix partitioning and sort order for reproducibility.
    num_partitions = min(
        train_count // _MIN_ROWS_PER_TASK + 1, get_shuffle_partitions(txs)
    )
    train_txs = (
        txs.filter("is_past")
        .repartition(num_partitions, "txid")
        .sortWithinPartitions("txid")
    )
    train_df = with_features(train_txs, FEATURES)
    scoring_df = with_features(txs.filter("NOT is_past"), FEATURES)
    classifier = RandomForestClassifier(numTrees=12, maxDepth=7, seed=1)
    return fit_and_score(classifier, train_df, scoring_df, model_folder).select(
        "txid", "label", "score"
    )
