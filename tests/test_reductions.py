"""Tests that reward jobs limit shuffles mostly to program txs when no table can be broadcast."""

from __future__ import annotations

import pytest

from chaintally import Inputs
from chaintally.operators import ranges
from chaintally.operators.bloom import SIZE_SETTING, bloom_split
from chaintally.operators.joins import anti_join_keys
from chaintally.operators.programs import compute_participation
from chaintally.plans.intake.snapshot import load_ledger
from chaintally.plans.rewards import classic, exact, rules
from tests.ledgers import LONG_CHAIN_TXS
from tests.support import (
    run_with_plan_metric,
    count_result_and_shuffled_rows,
    collect_sorted,
    settings,
)

KEYS, STRANGERS = 20_000, 100_000
JOBS = {
    "classic ledger": lambda inputs: rules.classic_ledger(
        inputs.ledger, inputs.wallets, inputs.watchlist, inputs.rules
    ),
    "exact ledger": lambda inputs: rules.exact_ledger(
        inputs.ledger, inputs.wallets, inputs.watchlist, inputs.rules
    ),
    "exact report": lambda inputs: exact.exact_staking_rows(
        inputs.ledger, inputs.wallets, inputs.watchlist, inputs.rules
    ),
}


@pytest.mark.parametrize(
    "most_bytes, passing",
    [(2**30, 0.01), (KEYS, 0.06), (KEYS // 3, 0.4), (KEYS // 5, 1)],
)
def test_bloom_filter_has_no_false_negatives_and_respects_size_limit(
    spark, most_bytes, passing
):
    df = spark.range(-KEYS, STRANGERS).selectExpr("id * 1000003 AS id")
    with settings(spark, {SIZE_SETTING: str(most_bytes)}):
        candidates_df, _ = bloom_split(df, df.filter("id < 0"), KEYS)
    row_count, page_count = run_with_plan_metric(
        candidates_df, "BroadcastExchange", "numOutputRows"
    )
    assert (
        candidates_df.filter("id < 0").count() == KEYS
        and row_count - KEYS <= passing * STRANGERS
    )
    assert 256 * page_count <= min(most_bytes, 2 * KEYS + 256)


def test_bloom_filter_handles_duplicate_composite_null_and_empty_keys(spark):
    df = spark.range(500).selectExpr(
        "id", "string(id % 50) AS name", "nullif(id % 3, 0) AS part"
    )
    keys_df = df.filter("id % 150 < 4").drop("id")
    candidates_df, _ = bloom_split(df, keys_df, 16)
    assert candidates_df.columns == df.columns and collect_sorted(
        candidates_df
    ) == collect_sorted(df.filter("id % 150 < 4"))
    assert bloom_split(df, keys_df.limit(0), 0)[0].isEmpty()


def test_anti_join_shuffles_only_candidate_matches(spark, either_size):
    df = spark.range(STRANGERS).selectExpr("nullif(id, 5) AS id")
    keys_df = spark.range(0, 4000, 2)
    row_count, shuffled_count = count_result_and_shuffled_rows(
        anti_join_keys(df, keys_df, 2000)
    )
    assert row_count == STRANGERS - 2000 and shuffled_count < 0.06 * STRANGERS


def count_shuffled_rows(*dfs) -> int:
    return sum(count_result_and_shuffled_rows(df.select("*"))[1] for df in dfs)


@pytest.mark.parametrize("job", JOBS)
def test_unrelated_inputs_outputs_and_tokens_are_filtered_before_shuffle(
    spark, long_dir, as_if_large, stored_steps, job
):
    result_df = JOBS[job](Inputs.in_folder(spark, long_dir))
    assert count_shuffled_rows(result_df, *stored_steps) < 1.4 * LONG_CHAIN_TXS
    *_, legs_df, tokens_df = stored_steps
    assert count_shuffled_rows(*stored_steps) < 0.2 * LONG_CHAIN_TXS
    assert collect_sorted(tokens_df, "tx_out_id") == collect_sorted(
        legs_df, "output_id"
    )

    stored_steps.clear()
    with settings(spark, {SIZE_SETTING: "0"}):
        unfiltered_df = JOBS[job](Inputs.in_folder(spark, long_dir))
    assert count_shuffled_rows(*stored_steps) > 5 * LONG_CHAIN_TXS
    assert (
        collect_sorted(result_df) == collect_sorted(unfiltered_df)
        and result_df.count() == LONG_CHAIN_TXS // 100
    )


def test_date_join_shuffles_only_program_txs(
    spark, long_dir, as_if_large, stored_steps, monkeypatch
):
    monkeypatch.setattr(ranges, "BYTES_PER_RANGE", 1000)
    inputs = Inputs.in_folder(spark, long_dir)
    participation_df = compute_participation(
        inputs.ledger, inputs.wallets, inputs.watchlist
    )
    assert count_shuffled_rows(participation_df, *stored_steps) < 0.4 * LONG_CHAIN_TXS
    assert participation_df.count() == LONG_CHAIN_TXS // 100


def test_classic_report_aggregates_only_referenced_tokens(
    spark, long_dir, as_if_large, stored_steps
):
    inputs = Inputs.in_folder(spark, long_dir)
    report_df = classic.measure_saved_txs(
        inputs.ledger, inputs.wallets, inputs.watchlist, inputs.history, "staking"
    )
    assert stored_steps[-1].count() == LONG_CHAIN_TXS // 100
    assert not any("ma_tx_out" in path for path in report_df.inputFiles())


def test_linked_outputs_are_filtered_before_shuffle(
    spark, long_dir, as_if_large, stored_steps, tmp_path
):
    load_ledger(spark, long_dir, str(tmp_path), link_spends=True)
    stored_steps.clear()
    inputs = Inputs.in_folder(spark, long_dir).reopened(ledger_path=str(tmp_path))
    assert JOBS["exact ledger"](inputs).count() == LONG_CHAIN_TXS // 100
    assert count_shuffled_rows(*stored_steps) < 0.2 * LONG_CHAIN_TXS
