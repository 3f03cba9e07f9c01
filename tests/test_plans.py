"""Tests for physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

from chaintally.operators.addresses import SHORT_LIST_SETTING
from chaintally.operators.flows import get_tx_inputs
from chaintally.operators.increments import prune_ledger_for_txs
from chaintally.operators.programs import compute_participation, payouts, program_tx_ids
from chaintally.operators.saved_lines import marks
from chaintally.plans.accounting.coin import write_statements
from chaintally.plans.accounting.counterparties import find_top_counterparties
from chaintally.plans.history.refresh import refresh_history, refresh_preview
from chaintally.plans.history.saved import create_working_copy
from chaintally.plans.history.scan import build_received_history
from chaintally.plans.rewards import classic, rules
from chaintally.sources.scratch import written
from tests.ledgers import build_example_ledger
from tests.support import read_csv_rows, collect_sorted, settings


def get_scanned_tables(plan: str) -> list[str]:
    return sorted(re.findall(r"Location: .*/(\w+)\.parquet", plan))


def test_history_scan_prunes_unused_columns(worked, plan_of):
    with settings(worked.spark, {SHORT_LIST_SETTING: "0"}):
        plan = plan_of(build_received_history(worked.ledger, worked.wallets))
    assert "ReadSchema: struct<tx_id:bigint,address:string>" in plan
    assert get_scanned_tables(plan) == ["chain_block", "tx", "tx_out", "wallet_files"]


def test_coin_report_does_not_scan_token_tables(untidy, plan_of):
    measured_df = classic.measure_saved_txs(
        untidy.ledger, untidy.wallets, untidy.watchlist, untidy.history, "coin_airdrop"
    )
    tables = get_scanned_tables(plan_of(classic.coin_airdrop_rows(measured_df)))
    assert "tx_in" in tables and not {"ma_tx_out", "ma_tx_mint", "multi_asset"} & set(
        tables
    )


def test_only_watchlist_and_bloom_filter_are_broadcast_at_scale(
    worked, as_if_large, plan_of
):
    plan = plan_of(program_tx_ids(worked.ledger, worked.watchlist))
    plan += plan_of(payouts(worked.ledger, worked.wallets, worked.watchlist))
    broadcast_columns = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: \[(\w+)", plan
    )
    assert broadcast_columns == ["program", "_bloom_page"]
    assert "_salt" in plan


def test_reward_ledger_avoids_python_udfs_and_unscalable_operators(
    worked, as_if_large, plan_of, stored_steps
):
    rewards_df = rules.classic_ledger(
        worked.ledger, worked.wallets, worked.watchlist, worked.rules
    )
    plan = "".join(map(plan_of, [*stored_steps, rewards_df]))
    assert not re.search("Python|CartesianProduct|NestedLoop|SinglePartition", plan)
    assert (
        get_scanned_tables(plan).count("tx_in")
        == get_scanned_tables(plan).count("ma_tx_out")
        == 1
    )


def test_inputs_are_filtered_to_materialized_program_txs_before_output_join(
    untidy, as_if_large, plan_of
):
    tables = (untidy.ledger, untidy.wallets, untidy.watchlist)
    report_df = classic.measure_saved_txs(*tables, untidy.history, "coin_airdrop")
    for plan in map(plan_of, (report_df, compute_participation(*tables))):
        scanned_tables = get_scanned_tables(plan)
        assert (
            scanned_tables.count("tx_out") == 1
            and "watchlist_lines" not in scanned_tables
        )
        assert "tx_in" not in scanned_tables and "_bloom_words" in plan
    plan = plan_of(get_tx_inputs(untidy.ledger, written(program_tx_ids(*tables[::2]))))
    assert set(re.findall(r"hashpartitioning\((\w+)", plan)) == {
        "_bloom_page",
        "spent_by",
    }


def test_refresh_reads_stored_watermarks_without_scanning_history(untidy):
    working_copy = create_working_copy(untidy)
    refresh_history(working_copy)
    assert {path.split("/")[-2] for path in working_copy.marks.inputFiles()} == {
        "marks",
        "restarted",
    }
    assert collect_sorted(working_copy.marks) == collect_sorted(
        marks(working_copy.history)
    )


def test_statements_are_sorted_across_output_files(untidy, as_if_large, tmp_path):
    write_statements(untidy, str(tmp_path))
    sort_keys = [
        (row[0].encode(), int(row[1]))
        for row in read_csv_rows(tmp_path / "statements")[1]
    ]
    assert (
        sort_keys == sorted(sort_keys)
        and len(list(tmp_path.glob("statements/*.csv"))) > 1
    )


def test_top_n_limit_is_applied_before_shuffle(untidy, plan_of):
    for top_n_df in (
        refresh_preview(untidy.ledger, untidy.wallets, untidy.marks),
        find_top_counterparties(untidy.ledger, untidy.wallets, untidy.watchlist),
    ):
        assert "row_number(), 5, Partial" in plan_of(top_n_df)


def test_batch_id_ranges_are_pushed_down_to_scans(worked, plan_of):
    pruned_ledger = prune_ledger_for_txs(
        worked.ledger, worked.ledger.table("tx").filter("id IN (5, 6)")
    )
    plan = plan_of(payouts(pruned_ledger, worked.wallets, worked.watchlist))
    assert (
        "GreaterThanOrEqual(tx_in_id,5)" in plan and "LessThanOrEqual(tx_id,6)" in plan
    )


def test_opening_exported_tables_triggers_no_spark_jobs(spark, load):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    job_ids_before = set(get_job_ids())
    inputs = load(build_example_ledger())
    assert all(
        df.columns for df in (inputs.ledger.dated_txs, inputs.rules, inputs.prices)
    )
    assert set(get_job_ids()) <= job_ids_before
