"""Tests for stored payouts and reward streams when the wallets or watchlist change between runs."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from chaintally import Inputs
from chaintally.errors import InputError
from chaintally.plans.maintenance.payout_tables import merge_totals, upsert_payouts
from chaintally.sources.schemas import TABLES
from chaintally.streaming.chain_tip import CHAIN_EVENTS, follow_chain_tip
from chaintally.streaming.feeds import read_feed_stream
from chaintally.streaming.rewards import follow_program_activity, follow_txs
from tests.ledgers import LONG_CHAIN_TXS, LedgerBuilder, write_rows
from tests.support import contents, collect_sorted, stopping_at_commit


def payments(wallets: str, treasuries: str) -> LedgerBuilder:
    """Build a ledger in which treasuries ``p`` and ``q`` pay wallets ``v`` and ``w``.

    Each character of ``wallets`` is a tracked wallet, and each character of ``treasuries`` is a
    watchlist address.
    """
    builder = LedgerBuilder().wallets(*wallets).watch("drop", "coin", *treasuries)
    builder.block(1, "2024-01-01").tx(1, 1, [], [("v", 1), ("w", 20), ("p", 5)])
    return builder.block(2, "2024-02-01").tx(
        2, 2, [], [("v", 300), ("w", 4000), ("q", 5)]
    )


def merged(inputs: Inputs, table_path) -> list[tuple]:
    return collect_sorted(
        merge_totals(inputs, str(table_path)), "wallet", "payouts", "total"
    )


def test_totals_reflect_added_and_removed_wallets(load, tmp_path, either_size):
    assert merged(load(payments("w", "pq")), tmp_path) == [("w", 2, 4020)]
    assert merged(load(payments("vw", "pq")), tmp_path) == [
        ("v", 2, 301),
        ("w", 2, 4020),
    ]
    assert merged(load(payments("v", "pq")), tmp_path) == [("v", 2, 301)]
    before = contents(tmp_path)
    assert merged(load(payments("vv", "qp")), tmp_path) == [("v", 2, 301)]
    assert contents(tmp_path) == before


def test_recomputes_only_programs_with_changed_addresses(load, tmp_path):
    merge_totals(load(payments("w", "p").watch("other", "coin", "p")), str(tmp_path))
    totals_df = merge_totals(
        load(payments("w", "q").watch("other", "coin", "p")), str(tmp_path)
    )
    assert collect_sorted(totals_df, "program", "total", "loads") == [
        ("drop", 4000, 1),
        ("other", 20, 1),
    ]


@pytest.mark.parametrize("commit", [2, 3, 4])
def test_next_merge_completes_interrupted_recompute(load, tmp_path, commit):
    merged(load(payments("w", "p")), tmp_path)
    changed_inputs = load(payments("vw", "q"))
    with stopping_at_commit(commit):
        merged(changed_inputs, tmp_path)
    assert merged(changed_inputs, tmp_path) == [("v", 1, 300), ("w", 1, 4000)]


def test_backfills_all_payouts_for_new_wallet_on_long_chain(
    spark, long_dir, load, tmp_path
):
    inputs = Inputs.in_folder(spark, long_dir)
    unpaid_wallets_path = load(LedgerBuilder().wallets("stranger")).wallets_path
    assert merged(inputs.reopened(wallets_path=unpaid_wallets_path), tmp_path) == []
    amounts = range(200, 2 * LONG_CHAIN_TXS, 200)
    assert merged(inputs, tmp_path) == [("member", len(amounts), sum(amounts))]


def test_blank_watchlist_fails_without_modifying_stored_payouts(load, tmp_path):
    valid_inputs = load(payments("w", "p"))
    blank_inputs = load(payments("w", " "))
    totals_path = str(tmp_path / "totals")
    payouts_path = str(tmp_path / "payouts")
    merge_totals(valid_inputs, totals_path)
    upsert_payouts(valid_inputs, payouts_path, 1)
    before = contents(tmp_path)
    for job, *args in [(merge_totals, totals_path), (upsert_payouts, payouts_path, 2)]:
        with pytest.raises(InputError, match="no watchlist file"):
            job(blank_inputs, *args)
    assert contents(tmp_path) == before


@pytest.mark.parametrize(
    "stream, schema, rows, found",
    [
        (follow_txs, TABLES["tx"], payments("", "").rows["tx"], 1),
        (follow_program_activity, TABLES["tx_out"], payments("", "").rows["tx_out"], 4),
        (follow_chain_tip, CHAIN_EVENTS, [(1, "forward", 1), (2, "forward", 2)], 2),
    ],
    ids=["rewards", "activity", "tip"],
)
def test_micro_batch_is_retried_after_failing_on_blank_watchlist(
    spark, load, tmp_path, stream, schema, rows, found
):
    def run_stream(treasuries: str) -> int:
        feed_df = read_feed_stream(spark, f"{tmp_path}/feed", schema)
        return stream(
            feed_df, load(payments("w", treasuries)), f"{tmp_path}/live"
        ).count()

    write_rows(tmp_path / "feed/1.parquet", schema, rows[: len(rows) // 2])
    assert run_stream("pq") == found
    write_rows(tmp_path / "feed/2.parquet", schema, rows[len(rows) // 2 :])
    with pytest.raises(StreamingQueryException, match="no watchlist file"):
        run_stream(" ")
    assert run_stream("pq") == 2 * found
