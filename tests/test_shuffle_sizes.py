"""Tests that jobs avoid shuffling an address per output, even when nothing can be broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from chaintally import Inputs
from chaintally.catalog import get_all_queries
from chaintally.operators import ranges
from chaintally.specs import prepend_shared_ctes
from chaintally.streaming.chain_tip import CHAIN_EVENTS, follow_chain_tip
from chaintally.streaming.feeds import read_feed_stream
from tests.ledgers import LedgerBuilder, build_dirty_ledger
from tests.support import STATEMENTS, assert_matches_sql, run_with_plan_metric, settings

TXS, PAYEES, ADDRESS_BYTES = 200, 4, 20_000
ALL_ADDRESS_BYTES = TXS * PAYEES * ADDRESS_BYTES
QUERIES = [
    "history_compaction",
    "wallet_lookup",
    "owner_rewards",
    "unspent_outputs_merge",
    "wallet_counterparties",
    "reward_holding_time",
    "reward_yield",
    "vote_before_reward",
    "refresh_and_report",
    "month_end_balances",
    "net_coin_and_tokens",
    "wallet_statement",
    "reward_reconciliation",
    "reward_stream",
    "reward_totals_merge",
    "realized_gains_fifo",
    "yearly_capital_gains",
]


def add_untracked_txs(builder: LedgerBuilder, spending: int = PAYEES) -> LedgerBuilder:
    """Add staking txs that transfer coin between a few very long synthetic addresses."""
    builder.block(1000, "2024-02-01").watch("staking", "coin", "stake_coin")
    for tx_id in range(10**6, 10**6 + TXS):
        tx_outputs = [
            (str((tx_id + n) % 6) * ADDRESS_BYTES, tx_id % 7 + n) for n in range(PAYEES)
        ]
        tx_inputs = [(tx_id - 1, n) for n in range(spending)]
        builder.tx(tx_id, 1000, tx_inputs, [*tx_outputs, ("stake_coin", 1)])
    return builder


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory) -> Inputs:
    builder = add_untracked_txs(build_dirty_ledger(seed=7))
    return Inputs.in_folder(spark, builder.write(tmp_path_factory.mktemp("crowded")))


@pytest.fixture
def bytes_shuffled(spark, as_if_large, monkeypatch):
    """Yield a function that sums shuffle bytes for a result and its materialized intermediates."""
    shuffle_sizes, df_class = [], type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_checkpoint = df_class.checkpoint

    def record_shuffle_bytes(df) -> int:
        shuffle_sizes.append(
            run_with_plan_metric(df.select("*"), "Exchange", "dataSize")[1]
        )
        return sum(shuffle_sizes)

    def write_with_metrics(writer, *args, **kwargs):
        record_shuffle_bytes(writer._df)
        original_write(writer, *args, **kwargs)

    def checkpoint_with_metrics(df):
        record_shuffle_bytes(df)
        return original_checkpoint(df)

    monkeypatch.setattr(ranges, "BYTES_PER_RANGE", 2000)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_metrics)
    monkeypatch.setattr(df_class, "checkpoint", checkpoint_with_metrics)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield record_shuffle_bytes


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_and_limits_address_shuffle(crowded, bytes_shuffled, name):
    result_df = get_all_queries()[name](crowded.spark, crowded.ledger_path)
    assert bytes_shuffled(result_df) < ALL_ADDRESS_BYTES / 2
    assert assert_matches_sql(result_df, crowded.ledger_path, STATEMENTS[name]) > 0


def test_reward_stream_limits_address_shuffle_for_tracked_wallets(load, bytes_shuffled):
    tracked_wallets = (n * ADDRESS_BYTES for n in "01234")
    inputs = load(
        add_untracked_txs(build_dirty_ledger(seed=7)).wallets(*tracked_wallets)
    )
    result_df = get_all_queries()["reward_stream"](inputs.spark, inputs.ledger_path)
    assert bytes_shuffled(result_df) < ALL_ADDRESS_BYTES / 4
    assert (
        assert_matches_sql(result_df, inputs.ledger_path, STATEMENTS["reward_stream"])
        > TXS
    )


def test_rule_inference_limits_address_shuffle(load, bytes_shuffled):
    inputs = load(add_untracked_txs(build_dirty_ledger(seed=7), spending=0))
    result_df = get_all_queries()["program_rule_inference"](
        inputs.spark, inputs.ledger_path
    )
    assert bytes_shuffled(result_df) < ALL_ADDRESS_BYTES / 2 and not result_df.isEmpty()


def test_follow_chain_tip_limits_address_shuffle(crowded, bytes_shuffled, tmp_path):
    events_df = crowded.ledger.blocks.selectExpr(
        "block_id event_no", "'forward' event", "block_id"
    )
    events_df.write.parquet(f"{tmp_path}/feed")
    stream_df = read_feed_stream(crowded.spark, f"{tmp_path}/feed", CHAIN_EVENTS)
    result_df = follow_chain_tip(stream_df, crowded, f"{tmp_path}/tip")
    assert bytes_shuffled(result_df) < ALL_ADDRESS_BYTES / 2
    history_df = result_df.filter("entry = 'history'").select("wallet", "txid")
    expected_sql = prepend_shared_ctes("SELECT wallet, txid FROM wallet_txs")
    assert assert_matches_sql(history_df, crowded.ledger_path, expected_sql) > 0


def test_payment_communities_limits_address_shuffle(load, bytes_shuffled):
    inputs = load(add_untracked_txs(LedgerBuilder()))
    result_df = get_all_queries()["payment_communities"](
        inputs.spark, inputs.ledger_path
    )
    assert bytes_shuffled(result_df) < ALL_ADDRESS_BYTES / 2
    assert sorted(row.address for row in result_df.collect()) == [
        n * ADDRESS_BYTES for n in "012345"
    ]
