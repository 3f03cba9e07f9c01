"""Tests for stored histories and reports after reruns on invalid, empty or corrected inputs."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from chaintally import Inputs
from chaintally.errors import InputError
from chaintally.plans.history.refresh import refresh_history
from chaintally.plans.history.scan import save_history
from chaintally.plans.maintenance.payout_tables import merge_totals, upsert_payouts
from chaintally.plans.maintenance.restatement import restate_payouts
from chaintally.plans.maintenance.unspent import merge_unspent_outputs
from chaintally.plans.rewards.classic import write_classic_report
from chaintally.plans.rewards.routine import refresh_and_report
from chaintally.plans.rewards.rules import write_reward_ledger
from chaintally.plans.valuation.income import write_income_statements
from chaintally.sources.checked import read_table
from chaintally.sources.schemas import TABLES
from chaintally.streaming.balances import follow_balances
from chaintally.streaming.chain_tip import CHAIN_EVENTS, follow_chain_tip
from chaintally.streaming.feeds import run_wallet_stream, read_feed_stream
from chaintally.streaming.histories import follow_outputs, follow_separate_feeds
from chaintally.streaming.rewards import follow_txs
from tests.ledgers import LedgerBuilder, build_example_ledger, write_rows
from tests.support import contents, read_csv_rows, collect_sorted


def test_invalid_input_fails_every_job_without_modifying_outputs(
    spark, worked, tmp_path
):
    output_dir = str(tmp_path / "reports")
    refresh_and_report(worked, output_dir)
    before = contents(output_dir), contents(worked.history_path)
    tx_out_rows = build_example_ledger().rows["tx_out"]
    error_cases = {
        "no column address": (
            "tx_out",
            TABLES["tx_out"].replace("address", "addr"),
            tx_out_rows,
        ),
        "time is bigint": ("chain_block", "id bigint, time bigint", [(1, 1)]),
        "no column content": (
            "wallet_files",
            "file_id bigint, text string",
            [(1, "w")],
        ),
        "holds an address": (
            "wallet_files",
            TABLES["wallet_files"],
            [(1, " \n"), (2, None)],
        ),
    }
    for index, (expected_error, (table, schema, rows)) in enumerate(
        error_cases.items()
    ):
        export_dir = tmp_path / f"export-{index}"
        inputs = Inputs.in_folder(spark, build_example_ledger().write(export_dir))
        inputs = inputs.reopened(history_path=worked.history_path)
        write_rows(export_dir / f"{table}.parquet", schema, rows)
        for job, *args in [
            (save_history,),
            (refresh_history,),
            (refresh_and_report, output_dir),
            (write_classic_report, output_dir, "staking"),
            (write_reward_ledger, output_dir),
        ]:
            with pytest.raises(InputError, match=expected_error):
                job(inputs, *args)
    assert (contents(output_dir), contents(worked.history_path)) == before


def test_blank_address_files_do_not_modify_maintained_tables(worked, load, tmp_path):
    table_path = str(tmp_path / "table")
    assert merge_totals(worked, table_path).count() > 0
    before = contents(table_path)
    blank_inputs = worked.reopened(
        wallets_path=load(LedgerBuilder().wallets(" ", None)).wallets_path
    )
    for job, *args in [
        (merge_totals, table_path),
        (upsert_payouts, f"{table_path}/payouts", 1),
        (merge_unspent_outputs, f"{table_path}/unspent", 1),
        (restate_payouts, f"{table_path}/restated", "first"),
    ]:
        with pytest.raises(InputError, match="holds an address"):
            job(blank_inputs, *args)
    assert contents(table_path) == before


def test_streams_fail_to_start_without_wallet_addresses(spark, worked, load, tmp_path):
    blank_inputs = worked.reopened(
        wallets_path=load(LedgerBuilder().wallets(" ")).wallets_path
    )
    for start_stream, *schemas in [
        (follow_outputs, TABLES["tx_out"]),
        (follow_separate_feeds, TABLES["tx_out"], TABLES["tx"], TABLES["chain_block"]),
        (follow_txs, TABLES["tx"]),
        (follow_balances, TABLES["tx_out"], TABLES["tx_in"]),
        (follow_chain_tip, CHAIN_EVENTS),
    ]:
        feeds = [read_feed_stream(spark, str(tmp_path), schema) for schema in schemas]
        with pytest.raises(InputError, match="holds an address"):
            start_stream(*feeds, blank_inputs, f"{tmp_path}/live")
    assert not contents(tmp_path)


def test_micro_batch_is_retried_after_failing_on_blank_address_files(
    spark, load, tmp_path
):
    inputs = load(build_example_ledger())
    processed_rows = []
    for file_id in (1, 2):
        write_rows(tmp_path / f"feed/{file_id}.parquet", "id bigint", [(file_id,)])

    def run_stream_and_overwrite_address(address: str) -> None:
        def process_batch(batch_df, batch_id, current_inputs) -> None:
            processed_rows.extend(collect_sorted(batch_df))
            write_rows(
                Path(inputs.wallets_path), TABLES["wallet_files"], [(1, address)]
            )

        write_rows(Path(inputs.wallets_path), TABLES["wallet_files"], [(1, "w")])
        feed_df = read_feed_stream(spark, f"{tmp_path}/feed", "id bigint", 1)
        run_wallet_stream(feed_df, inputs, f"{tmp_path}/live", process_batch)

    with pytest.raises(StreamingQueryException, match="holds an address"):
        run_stream_and_overwrite_address(" ")
    assert len(processed_rows) == 1
    run_stream_and_overwrite_address("w")
    assert sorted(processed_rows) == [(1,), (2,)]


def test_schema_is_revalidated_when_file_changes(spark, tmp_path):
    path = tmp_path / "price_ticks.parquet"
    write_rows(path, TABLES["price_ticks"], [])
    read_table(spark, str(path), "price_ticks")
    write_rows(path, "symbol string", [])
    for table_path in (path, tmp_path):
        with pytest.raises(InputError, match="no column quote_time"):
            read_table(spark, str(table_path), "price_ticks")


@pytest.mark.parametrize("year", [2024, None])
def test_year_partition_is_header_only_after_its_rewards_are_removed(
    worked, load, tmp_path, year
):
    prior_year_builder = (
        LedgerBuilder().wallets("w").watch("p", "coin", "p").block(1, "2023-05-01")
    )
    for inputs in (load(prior_year_builder.tx(1, 1, [], [("w", 1), ("p", 1)])), worked):
        write_income_statements(inputs, str(tmp_path))
    header, rows = read_csv_rows(tmp_path / "reward_income/year=2024")
    assert rows[0][2] == "13.450001"

    corrected_builder = build_example_ledger()
    corrected_builder.rows["watchlist_lines"].clear()
    write_income_statements(load(corrected_builder), str(tmp_path), year)
    assert read_csv_rows(tmp_path / "reward_income/year=2024") == (header, [])
    assert len(read_csv_rows(tmp_path / "reward_income/year=2023")[1]) == 1


def test_program_without_matches_gets_header_only_report(load, tmp_path):
    builder = build_example_ledger().rule("né*/w", "coin", "net_coin")
    write_reward_ledger(load(builder), str(tmp_path))
    (partition_dir,) = tmp_path.glob("reward_ledger/program=n*")
    header, rows = read_csv_rows(partition_dir)
    write_reward_ledger(load(builder.watch("né*/w", "coin", "airdrop")), str(tmp_path))
    assert (
        rows == []
        and read_csv_rows(partition_dir)[0] == header
        and len(read_csv_rows(partition_dir)[1]) == 3
    )


@pytest.mark.parametrize(
    "role, terms, complaint",
    [
        ("coin", {}, "more than once"),
        (None, {}, "no role"),
        ("other", {"priority": None}, "no priority"),
        ("other", {"positive_only": None}, "no positive_only"),
    ],
)
def test_duplicate_or_incomplete_rule_is_rejected(
    load, tmp_path, role, terms, complaint
):
    inputs = load(build_example_ledger().rule("staking", role, "net_coin", **terms))
    with pytest.raises(InputError, match=complaint):
        write_reward_ledger(inputs, str(tmp_path), exact=True)
