from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from chaintally.errors import InputError
from chaintally.operators.saved_lines import marks
from chaintally.plans.history.refresh import refresh_history, refresh_preview
from chaintally.plans.history.repair import compute_repairs, repair_history
from chaintally.plans.history.saved import import_history, create_working_copy
from chaintally.plans.history.scan import (
    complete_history,
    build_received_history,
    save_history,
)
from chaintally.sources.tables import KeyedTable
from tests.ledgers import HEADER, LedgerBuilder, txid, build_example_ledger
from tests.support import (
    contents,
    read_csv_rows,
    sort_rows,
    collect_sorted,
    stopping_at_commit,
)

TIME = "2024-02-15 23:59:59"


def count_saved_lines(inputs) -> Counter:
    return Counter(row.line for row in inputs.reopened().history.collect())


def collect_tx_numbers(df) -> list[int]:
    return sorted(int(row.tx_hash[:16], 16) for row in df.collect())


def test_scan_writes_one_row_per_output_newest_first(worked):
    save_history(worked)
    header, rows = read_csv_rows(f"{worked.history_path}/version=1/rows")
    assert header == ["wallet", "tx_hash", "block_id", "timestamp"]
    assert rows[0] == ["w", txid(10), "6", "2024-03-10 02:30:00"]
    assert [row[1] for row in rows] == [
        txid(n) for n in [10, 8, 9, 6, 7, 4, 5, 2, 2, 3] + [1] * 6
    ]


def test_large_history_stays_sorted_across_files(untidy, as_if_large, tmp_path):
    save_history(untidy.reopened(history_path=str(tmp_path)))
    _, rows = read_csv_rows(tmp_path / "version=1/rows")
    timestamps = [row[3] for row in rows if row[0] == "exchange"]
    assert sum(b"exchange" in path.read_bytes() for path in tmp_path.rglob("*.csv")) > 1
    assert timestamps == sorted(timestamps, reverse=True)


def test_scan_fails_without_addresses_or_ledger(worked, load):
    blank_wallets_path = load(LedgerBuilder().wallets(None, " \n")).wallets_path
    with pytest.raises(InputError, match="no wallet file"):
        save_history(worked.reopened(wallets_path=blank_wallets_path))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        save_history(worked.reopened(ledger_path=f"{worked.ledger_path}/missing"))
    assert not Path(worked.history_path).exists()


def test_history_of_all_wallets_equals_union_of_subsets(untidy):
    subsets = [
        untidy.wallets.filter(predicate)
        for predicate in ("wallet < 'w3'", "wallet >= 'w3'")
    ]
    expected = [
        row
        for subset in subsets
        for row in collect_sorted(build_received_history(untidy.ledger, subset))
    ]
    assert collect_sorted(
        build_received_history(untidy.ledger, untidy.wallets)
    ) == sort_rows(expected)


def test_complete_history_includes_spend_only_tx(worked):
    history_df = complete_history(worked.ledger, worked.wallets)
    directions = dict(collect_sorted(history_df, "tx_hash", "direction"))
    assert len(directions) == 11
    assert [directions[txid(n)] for n in (2, 3, 11)] == ["in", "both", "out"]


def test_preview_is_limited_to_five_rows(worked):
    preview_df = refresh_preview(worked.ledger, worked.wallets, worked.marks)
    assert collect_sorted(preview_df, "position", "tx_hash", "more") == [
        (position, txid(n), 11) for position, n in enumerate([10, 8, 9, 6, 7], 1)
    ]


def test_incremental_refreshes_match_full_scan(worked, load, tmp_path):
    for num_blocks in (2, 4, 6):
        builder = build_example_ledger()
        del builder.rows["chain_block"][num_blocks:]
        before = contents(worked.history_path)
        added_df = refresh_history(
            load(builder).reopened(history_path=worked.history_path)
        )
        assert contents(worked.history_path).items() > before.items()
    assert collect_tx_numbers(added_df) == [8, 9, 10]

    full_scan_inputs = worked.reopened(history_path=str(tmp_path / "scanned"))
    save_history(full_scan_inputs)
    assert count_saved_lines(worked) == count_saved_lines(full_scan_inputs)


def test_refresh_without_new_data_writes_nothing(worked):
    refresh_history(worked)
    before = contents(worked.history_path)
    assert refresh_history(worked.reopened()).count() == 0
    assert contents(worked.history_path) == before


def test_interrupted_refresh_does_not_advance_watermark(load):
    inputs = create_working_copy(
        load(build_example_ledger().history("w", HEADER, f"{txid(6)},4,{TIME}"))
    )
    with stopping_at_commit():
        refresh_history(inputs)
    assert collect_sorted(marks(inputs.reopened().history)) == [("w", 4)]
    assert collect_tx_numbers(refresh_history(inputs.reopened())) == [8, 9, 10]
    assert count_saved_lines(inputs).total() == 5


def test_refresh_replaces_history_without_watermark(load, either_size):
    builder = (
        build_example_ledger()
        .history("w", HEADER, "junk,0,")
        .history("untracked", "kept")
    )
    inputs = create_working_copy(load(builder))
    refresh_history(inputs)
    line_counts = count_saved_lines(inputs)
    assert (line_counts.total(), line_counts["kept"], line_counts["junk,0,"]) == (
        17,
        1,
        0,
    )


def test_repair_is_atomic_and_recorded_in_change_log(load):
    valid, wrong_block, unknown_tx = (
        f"{txid(n)},{block},{TIME}" for n, block in [(3, 2), (1, 2), (99, 2)]
    )
    builder = build_example_ledger().history(
        "w", HEADER, valid, wrong_block, unknown_tx, "a note"
    )
    inputs = create_working_copy(load(builder))
    before = count_saved_lines(inputs)
    with stopping_at_commit():
        repair_history(inputs)
    assert count_saved_lines(inputs) == before

    expected = [(txid(1), "update"), (txid(2), "insert"), (txid(99), "delete")]
    assert collect_sorted(repair_history(inputs), "tx_hash", "action") == expected
    assert count_saved_lines(inputs) == {
        **dict.fromkeys([HEADER, valid, "a note"], 1),
        f"{txid(1)},1,2024-01-10 08:00:00": 6,
        f"{txid(2)},2,2024-01-15 13:37:59": 2,
    }
    assert repair_history(inputs).count() == 0
    assert (
        collect_sorted(inputs.history_folder.changes(), "tx_hash", "action") == expected
    )


def test_repair_backfills_txs_when_it_advances_watermark(load):
    inputs = create_working_copy(
        load(build_example_ledger().history("w", HEADER, f"{txid(3)},1,{TIME}"))
    )
    expected = [(txid(1), "insert"), (txid(2), "insert"), (txid(3), "update")]
    assert collect_sorted(repair_history(inputs), "tx_hash", "action") == expected
    assert count_saved_lines(inputs) == {
        HEADER: 1,
        f"{txid(1)},1,2024-01-10 08:00:00": 6,
        f"{txid(2)},2,2024-01-15 13:37:59": 2,
        f"{txid(3)},2,2024-01-15 13:37:59": 1,
    }
    assert (
        collect_sorted(inputs.history_folder.changes(), "tx_hash", "action") == expected
    )
    assert repair_history(inputs).count() == 0


def test_valid_tx_on_header_line_extends_repair_range(load):
    inputs = load(build_example_ledger().history("w", f"{txid(3)},2,{TIME}"))
    repairs_df = compute_repairs(inputs.ledger, inputs.wallets, inputs.history)
    assert collect_sorted(repairs_df, "tx_hash", "action") == [
        (txid(1), "insert"),
        (txid(2), "insert"),
    ]


def test_import_quarantines_invalid_lines_and_is_idempotent(spark, load, tmp_path):
    tx_hash = txid(1)
    valid_lines = [f"{tx_hash},1,{TIME}", rf"\x{tx_hash.upper()},2,{TIME},note"]
    skipped_lines = [HEADER, None, " "]
    invalid_lines = [
        "abc,1,",
        f"{tx_hash},-1,{TIME}",
        f"{tx_hash},1,2024-02-30 00:00:00",
    ]
    inputs = load(
        LedgerBuilder().history("w", *valid_lines, *skipped_lines, *invalid_lines)
    )
    with stopping_at_commit(2):
        import_history(inputs, str(tmp_path))
    for _ in range(2):
        imported_df = import_history(inputs, str(tmp_path))
        assert collect_sorted(imported_df, "tx_hash", "block_id", "line_count") == [
            (tx_hash, 2, 2)
        ]
    schema = "line_no bigint, reason string"
    quarantine = KeyedTable(spark, f"{tmp_path}/quarantine", schema, ["line_no"])
    assert collect_sorted(quarantine.read()) == [
        (6, "bad_hash"),
        (7, "bad_block_id"),
        (8, "bad_time"),
    ]
