"""Tests for stored tables under repeated, overlapping, out-of-order and interrupted loads."""

from __future__ import annotations

from datetime import datetime

import pytest

from chaintally.operators.increments import prune_ledger_for_blocks
from chaintally.operators.programs import payouts
from chaintally.plans.maintenance.payout_tables import merge_totals, upsert_payouts
from chaintally.plans.maintenance.restatement import PayoutStore, restate_payouts
from chaintally.plans.maintenance.unspent import merge_unspent_outputs
from tests.ledgers import txid, build_example_ledger
from tests.support import (
    contents,
    count_result_and_shuffled_rows,
    collect_sorted,
    stopping_at_commit,
)

FEBRUARY = datetime(2024, 2, 1)
MID_FEBRUARY = datetime(2024, 2, 10)


def test_overlapping_load_updates_payout_without_duplicating_it(worked, load, tmp_path):
    table_path = str(tmp_path / "table")
    columns = ["txid", "amount", "first_load", "last_load"]
    incomplete_ledger = build_example_ledger()
    incomplete_ledger.rows["tx_in"].remove((4, 1, 1))
    initial_rows = collect_sorted(
        upsert_payouts(load(incomplete_ledger), table_path, 1, until=MID_FEBRUARY),
        *columns,
    )
    assert initial_rows == [(txid(2), 7_500_001, 1, 1), (txid(4), 8_250_000, 1, 1)]

    with stopping_at_commit():
        upsert_payouts(worked, table_path, 2, since=FEBRUARY)
    assert (
        collect_sorted(upsert_payouts(worked, table_path, 1), *columns) == initial_rows
    )
    for _ in range(2):
        assert collect_sorted(
            upsert_payouts(worked, table_path, 2, since=FEBRUARY), *columns
        ) == [
            (txid(2), 7_500_001, 1, 1),
            (txid(4), 3_250_000, 1, 2),
            (txid(7), 1_500_000, 2, 2),
            (txid(8), 1_200_000, 2, 2),
        ]


def test_totals_count_each_period_exactly_once(worked, tmp_path):
    table_path = str(tmp_path / "table")
    merge_totals(worked, table_path, since=MID_FEBRUARY)
    with stopping_at_commit():
        merge_totals(worked, table_path, until=MID_FEBRUARY)
    merge_totals(worked, table_path, until=MID_FEBRUARY)
    before = contents(table_path)
    merge_totals(worked, table_path, since=FEBRUARY)
    totals_df = merge_totals(worked, table_path, since=MID_FEBRUARY)
    assert contents(table_path) == before
    assert collect_sorted(
        totals_df, "program", "payouts", "total", "largest", "loads"
    ) == [
        ("coin_airdrop", 1, 7_500_001, 7_500_001, 1),
        ("staking", 2, 4_750_000, 3_250_000, 2),
        ("token_airdrop", 1, 1_200_000, 1_200_000, 1),
    ]


def test_incremental_merge_does_not_reread_earlier_payouts(
    worked, stored_steps, tmp_path
):
    table_path = str(tmp_path / "table")
    merge_totals(worked, table_path, until=MID_FEBRUARY)
    stored_steps.clear()
    staking_df = merge_totals(worked, table_path, since=MID_FEBRUARY).filter(
        "program = 'staking'"
    )
    input_files = [path for df in stored_steps for path in df.inputFiles()]
    assert input_files and not any(
        "/counted/version=1/" in path for path in input_files
    )
    assert collect_sorted(staking_df, "payouts", "total", "largest", "loads") == [
        (2, 4_750_000, 3_250_000, 2)
    ]


def test_interrupted_correction_does_not_double_count_next_load(worked, load, tmp_path):
    table_path = str(tmp_path / "table")
    incomplete_ledger = build_example_ledger()
    incomplete_ledger.rows["tx_in"].remove((4, 1, 1))
    merge_totals(load(incomplete_ledger), table_path, until=MID_FEBRUARY)
    with stopping_at_commit(2):
        merge_totals(worked, table_path, until=MID_FEBRUARY)
    with stopping_at_commit(3):
        merge_totals(worked, table_path, since=MID_FEBRUARY)
    staking_df = merge_totals(worked, table_path, since=MID_FEBRUARY).filter(
        "program = 'staking'"
    )
    assert collect_sorted(staking_df, "payouts", "total", "largest", "loads") == [
        (2, 4_750_000, 3_250_000, 2)
    ]


def test_prunes_txs_by_block_without_shuffle(untidy, as_if_large):
    ledger = untidy.ledger
    predicate = "hash(block_id) % 2 = 0"
    pruned_ledger = prune_ledger_for_blocks(ledger, ledger.blocks.filter(predicate))
    result_count, shuffled_count = count_result_and_shuffled_rows(pruned_ledger.txs)
    assert result_count > 0 and shuffled_count == 0
    assert collect_sorted(pruned_ledger.dated_txs) == collect_sorted(
        ledger.dated_txs.filter(predicate)
    )


def test_merge_without_period_ingests_new_blocks(worked, load, tmp_path):
    table_path = str(tmp_path / "table")
    truncated_ledger = build_example_ledger()
    del truncated_ledger.rows["chain_block"][3:]
    merge_totals(load(truncated_ledger), table_path)
    for _ in range(2):
        staking_df = merge_totals(worked, table_path).filter("program = 'staking'")
        assert collect_sorted(staking_df, "payouts", "total", "loads") == [
            (2, 4_750_000, 2)
        ]


def test_totals_match_full_run_after_late_arriving_rows(
    worked, load, tmp_path, monkeypatch
):
    monkeypatch.setattr("chaintally.plans.maintenance.payout_tables._STRETCH", 2)
    table_path = str(tmp_path / "table")
    incomplete_ledger = build_example_ledger()
    # Drop the txs in the last blocks and the inputs of txs 4 and 5. Without their inputs, tx 4's
    # payout is overstated and tx 5, a vote, is counted as a payout.
    del incomplete_ledger.rows["tx"][7:]
    incomplete_ledger.rows["tx_in"] = [
        row for row in incomplete_ledger.rows["tx_in"] if row[0] not in (4, 5)
    ]
    assert collect_sorted(
        merge_totals(load(incomplete_ledger), table_path), "payouts"
    ) == [(1,), (3,)]
    with stopping_at_commit(3):
        merge_totals(worked, table_path)
    assert collect_sorted(
        merge_totals(worked, table_path), "program", "payouts", "total", "largest"
    ) == [
        ("coin_airdrop", 1, 7_500_001, 7_500_001),
        ("staking", 2, 4_750_000, 3_250_000),
        ("token_airdrop", 1, 1_200_000, 1_200_000),
    ]


def test_input_loaded_before_its_output_still_marks_it_spent(worked, tmp_path):
    table_path = str(tmp_path / "table")
    merge_unspent_outputs(worked, table_path, 1, since=FEBRUARY)
    with stopping_at_commit():
        merge_unspent_outputs(worked, table_path, 2, until=FEBRUARY)
    unspent_df = merge_unspent_outputs(worked, table_path, 2, until=FEBRUARY)
    expected = [
        (2, 0, 2),
        (2, 1, 2),
        (3, 1, 2),
        *((tx_id, 0, 1) for tx_id in range(5, 11)),
    ]
    assert collect_sorted(unspent_df, "tx_id", "out_index", "load_no") == expected

    before = contents(table_path)
    merge_unspent_outputs(worked, table_path, 2, until=FEBRUARY)
    assert contents(table_path) == before


@pytest.mark.parametrize("stop_at", [2, 3])
def test_restatement_matches_full_run_with_new_watchlist(
    spark, worked, load, tmp_path, stop_at
):
    store_path = str(tmp_path / "book")
    builder = build_example_ledger()
    builder.rows["watchlist_lines"].remove(("token_airdrop", "coin", "tokendrop"))
    inputs = load(builder.watch("coin_airdrop", "coin", "stake_b"))
    restate_payouts(worked, store_path, "january")
    with stopping_at_commit(stop_at):
        restate_payouts(inputs, store_path, "february")

    assert collect_sorted(restate_payouts(inputs, store_path, "february")) == [
        ("w", "coin_airdrop", txid(4), "added", 3_250_000),
        ("w", "token_airdrop", txid(8), "withdrawn", 1_200_000),
    ]
    payouts_table = PayoutStore(spark, store_path).payouts
    full_run_df = payouts(inputs.ledger, inputs.wallets, inputs.watchlist)
    assert collect_sorted(payouts_table.read()) == collect_sorted(
        full_run_df, *payouts_table.read().columns
    )
    assert spark.read.parquet(payouts_table.versions.committed[-1].path).count() == 2
