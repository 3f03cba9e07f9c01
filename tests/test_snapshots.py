"""What a snapshot's layout spares the jobs that read it, and where a consistent one is cut."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from chaintally import Inputs, Ledger
from chaintally.catalog import get_all_queries
from chaintally.operators import ranges
from chaintally.operators.addresses import SHORT_LIST_SETTING
from chaintally.operators.flows import spends, wallet_outputs, with_spender
from chaintally.plans.history.refresh import refresh_history
from chaintally.plans.history.saved import check_hashes, saved_txs
from chaintally.plans.history.scan import build_received_history
from chaintally.plans.intake import cut, snapshot
from chaintally.plans.intake.cut import Cut, cut_ledger
from chaintally.plans.intake.resolution import resolved_inputs
from chaintally.plans.rewards.classic import measure_saved_txs
from chaintally.sources.schemas import HISTORY_LINES, LEDGER_TABLES
from tests.ledgers import LONG_CHAIN_TXS, build_dirty_ledger, build_example_ledger
from tests.support import (
    STATEMENTS,
    assert_matches_sql,
    count_result_and_scanned_rows,
    collect_sorted,
    settings,
    stopping_at_commit,
)


@pytest.fixture(scope="module")
def long_snapshot(spark, long_dir, tmp_path_factory) -> Ledger:
    folder = str(tmp_path_factory.mktemp("snapshot"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(snapshot, "ROW_GROUP_ROWS", 2000)
        snapshot.load_ledger(spark, long_dir, folder, index_hashes=True)
    return Ledger.read(spark, folder)


@pytest.mark.parametrize("count", [1, 12])
def test_a_short_list_skips_most_row_groups_and_equals_the_join(
    spark, long_snapshot, count
):
    addresses = [(hashlib.md5(b"%d" % (77_102 + n)).hexdigest(),) for n in range(count)]
    wallets = spark.createDataFrame(addresses, "wallet string")
    outputs = wallet_outputs(long_snapshot, wallets)
    history = build_received_history(long_snapshot, wallets)
    found, read = count_result_and_scanned_rows(outputs)
    assert found == count and 0 < read <= 2 * LONG_CHAIN_TXS * 0.025 * (count + 1)
    assert count_result_and_scanned_rows(history)[1] < LONG_CHAIN_TXS / 3
    with settings(spark, {SHORT_LIST_SETTING: "0"}):
        assert collect_sorted(outputs) == collect_sorted(
            wallet_outputs(long_snapshot, wallets)
        )
        assert collect_sorted(history) == collect_sorted(
            build_received_history(long_snapshot, wallets)
        )


def test_only_a_short_list_becomes_a_filter(untidy, plan_of):
    count = untidy.wallets.count()
    for most in (count, count - 1):
        with settings(untidy.spark, {SHORT_LIST_SETTING: str(most)}):
            outputs = wallet_outputs(untidy.ledger, untidy.wallets)
        assert ("PushedFilters: [In(address" in plan_of(outputs)) == (most == count)
        assert_matches_sql(outputs, untidy.ledger_path, STATEMENTS["wallet_outputs"])


def test_a_short_history_reads_a_page_per_hash_and_no_tx(
    spark, long_dir, long_snapshot
):
    hashes = [hashlib.sha256(b"%d" % n).hexdigest() for n in (5, 50_000, 99_999, 5, -1)]
    lines = [("w", n, line) for n, line in enumerate([*hashes, "abcd", "a note", None])]
    history = spark.createDataFrame(lines, HISTORY_LINES)
    for job in (saved_txs, check_hashes):
        rows = job(long_snapshot, history)
        assert 0 < count_result_and_scanned_rows(rows)[1] <= LONG_CHAIN_TXS / 10
        assert collect_sorted(rows) == collect_sorted(
            job(Ledger.read(spark, long_dir), history)
        )
    assert collect_sorted(saved_txs(long_snapshot, history), "tx_id") == [
        (5,),
        (50_000,),
        (99_999,),
    ]


def test_one_wallets_report_reads_a_small_part_of_every_table(
    spark, long_dir, long_snapshot, stored_steps, monkeypatch
):
    monkeypatch.setattr(ranges, "BYTES_PER_RANGE", 1000)
    inputs = Inputs.in_folder(spark, long_dir)
    lines = [
        ("member", n, hashlib.sha256(b"%d" % n).hexdigest()) for n in (300, 90_500, 7)
    ]
    history = spark.createDataFrame(lines, HISTORY_LINES)
    rows = measure_saved_txs(
        long_snapshot, inputs.wallets, inputs.watchlist, history, "staking"
    )
    assert collect_sorted(rows, "tx_id", "net") == [(300, 600), (90_500, 181_000)]
    read = sum(
        count_result_and_scanned_rows(step.select("*"))[1]
        for step in (*stored_steps, rows)
    )
    assert read < 0.05 * 6 * LONG_CHAIN_TXS


def test_buckets_take_the_shuffle_out_of_the_outpoint_join(
    spark, as_if_large, plan_of, tmp_path
):
    folder = build_dirty_ledger(seed=3).write(tmp_path / "it's 100% odd")
    snapshot.load_ledger(spark, folder, folder, buckets=3, index_hashes=True)
    ledger = Ledger.read(spark, folder)
    for joined in (
        spends(ledger, ledger.outputs),
        with_spender(ledger, ledger.outputs),
    ):
        assert "SortMergeJoin" in plan_of(joined) and "Exchange" not in plan_of(joined)
    assert "hashpartitioning(tx_id" not in plan_of(resolved_inputs(ledger))
    assert spark.catalog.listTables() == []
    for name in ("resolve_inputs", "net_coin", "reward_ledger", "candidate_hashes"):
        assert_matches_sql(
            get_all_queries()[name](spark, folder), folder, STATEMENTS[name]
        )


def build_partially_copied_ledger(table: str = "tx_out", last_tx: int = 8):
    """The worked ledger, with one table copied when the index had got as far as a tx."""
    built = build_example_ledger()
    tx_of = {"tx_out": lambda row: row[1], "ma_tx_out": lambda row: row[0] // 10_000}
    position = tx_of.get(table, lambda row: row[0])
    built.rows[table] = [row for row in built.rows[table] if position(row) <= last_tx]
    return built


@pytest.mark.parametrize(
    "table, last, expected",
    [
        ("chain_block", 3, Cut(3, 3, 30_001)),
        ("tx", 6, Cut(4, 5, 50_001)),
        ("tx_out", 8, Cut(5, 7, 70_002)),
        ("tx_in", 3, Cut(2, 1, 10_005)),
        ("ma_tx_out", 1, Cut(1, None, None)),
        ("ma_tx_out", 0, Cut(6, 9, 90_003)),
    ],
)
def test_the_shortest_table_sets_the_cut(
    spark, tmp_path, monkeypatch, table, last, expected
):
    monkeypatch.setattr(cut, "FIRST_TAIL_BLOCKS", 2)
    source = build_partially_copied_ledger(table, last).write(tmp_path / "source")
    stored = f"{tmp_path}/snapshot"
    counts = cut_ledger(spark, source, stored)
    assert_matches_sql(counts, source, STATEMENTS["ledger_consistent_cut"])
    assert Cut.of_snapshot(spark, stored) == expected


def test_a_refresh_loses_a_half_copied_block_unless_the_snapshot_is_cut(
    spark, worked, tmp_path
):
    source = build_partially_copied_ledger().write(tmp_path / "source")

    def fetched_after(load) -> Counter:
        folder = f"{tmp_path}/{load.__name__}"
        load(spark, source, f"{folder}/ledger")
        later = worked.reopened(history_path=f"{folder}/history")
        runs = [later.reopened(ledger_path=f"{folder}/ledger"), later]
        return Counter(
            row for inputs in runs for row in collect_sorted(refresh_history(inputs))
        )

    everything = Counter(
        collect_sorted(build_received_history(worked.ledger, worked.wallets))
    )
    assert fetched_after(snapshot.load_ledger) < everything == fetched_after(cut_ledger)


def test_a_stopped_cut_leaves_all_tables_at_the_earlier_one(
    spark, worked_dir, tmp_path
):
    stored = f"{tmp_path}/snapshot"
    earlier = cut_ledger(
        spark, build_partially_copied_ledger().write(tmp_path / "source"), stored
    )
    with stopping_at_commit():
        cut_ledger(spark, worked_dir, stored)
    ledger = Ledger.read(spark, stored)
    counts = {table: ledger.table(table).count() for table in LEDGER_TABLES}
    assert counts == dict(collect_sorted(earlier, "table_name", "kept_rows"))
    assert Cut.of_snapshot(spark, stored).frontier == 5
    cut_ledger(spark, worked_dir, stored)
    assert Cut.of_snapshot(spark, stored).frontier == 6


def test_reaches_are_found_in_the_tail_of_a_long_chain(
    spark, long_dir, stored_steps, monkeypatch
):
    monkeypatch.setattr(cut, "FIRST_TAIL_BLOCKS", 50)
    assert set(cut.get_max_block_per_table(Ledger.read(spark, long_dir)).values()) == {
        LONG_CHAIN_TXS // 10 - 1
    }
    assert max(step.count() for step in stored_steps) == 1000
