"""Tests for the reward reports, using hand-computed amounts for ``build_example_ledger``."""

from __future__ import annotations

import pytest

from chaintally.errors import InputError
from chaintally.plans.history.saved import create_working_copy
from chaintally.plans.history.scan import save_history
from chaintally.plans.rewards.classic import (
    COIN_CLAIM_LABEL,
    HOLDER_AIRDROP_LABEL,
    REPORT_FORMATTERS,
    TOKEN_CLAIM_LABEL,
    VOTE_LABEL,
    run_counts,
    write_classic_report,
)
from chaintally.plans.rewards.exact import write_exact_report
from chaintally.plans.rewards.routine import refresh_and_report
from chaintally.plans.rewards.rules import write_reward_ledger
from tests.ledgers import HEADER, txid, build_example_ledger
from tests.support import read_csv_rows, collect_sorted, stopping_at_commit

HEADERS = {
    "coin_airdrop": "wallet,txid,tx_date,tx_time,ada_amount",
    "staking": "wallet,txid,tx_date,ada_amount,indy_amount,tx_type",
    "token_airdrop": "wallet,txid,tx_date,ada_amount,na_amount,tx_type",
}
EXPECTED_CLASSIC_ROWS = {
    "coin_airdrop": [(2, "2024-01-15", "13:37", "7.500001")],
    "staking": [
        (6, "2024-02-15", "0.000000", "50.000000", TOKEN_CLAIM_LABEL),
        (7, "2024-02-15", "0.000000", "0.000000", TOKEN_CLAIM_LABEL),
        (9, "2024-03-01", "0.000000", "0.000000", COIN_CLAIM_LABEL),
        (4, "2024-02-01", "3.250000", "0.000000", COIN_CLAIM_LABEL),
        (5, "2024-02-01", "-0.200000", "0.000000", VOTE_LABEL),
    ],
    "token_airdrop": [
        (10, "2024-03-10", "1.600000", "5.000002", HOLDER_AIRDROP_LABEL),
        (8, "2024-03-01", "2.400000", "40.000001", HOLDER_AIRDROP_LABEL),
        (9, "2024-03-01", "0.000000", "0.000000", HOLDER_AIRDROP_LABEL),
    ],
}
EXPECTED_EXACT_ROWS = {
    "staking": [
        (6, "2024-02-15", "0.000000", "12.000000", TOKEN_CLAIM_LABEL),
        (7, "2024-02-15", "0.000000", "0.000000", TOKEN_CLAIM_LABEL),
        (11, "2024-03-10", "-6.000000", "0.000000", VOTE_LABEL),
        *EXPECTED_CLASSIC_ROWS["staking"][2:],
    ],
    "token_airdrop": [
        (10, "2024-03-10", "-0.200000", "5.000000", VOTE_LABEL, "1.600000", "true"),
        (
            8,
            "2024-03-01",
            "1.200000",
            "40.000000",
            HOLDER_AIRDROP_LABEL,
            "2.400000",
            "false",
        ),
        (
            9,
            "2024-03-01",
            "0.000000",
            "0.000000",
            HOLDER_AIRDROP_LABEL,
            "0.000000",
            "false",
        ),
    ],
}


def to_csv_rows(rows: list[tuple]) -> list[list[str]]:
    return [["w", txid(tx_id), *fields] for tx_id, *fields in rows]


@pytest.mark.parametrize("program", EXPECTED_CLASSIC_ROWS)
def test_classic_report(worked, load, tmp_path, program):
    header = HEADERS[program].split(",")
    with pytest.raises(InputError, match="no history"):
        write_classic_report(worked, str(tmp_path), program)

    write_classic_report(
        load(build_example_ledger().history("w", HEADER)), str(tmp_path), program
    )
    assert read_csv_rows(tmp_path / program) == (header, [])

    save_history(worked)
    for _ in range(2):
        write_classic_report(worked, str(tmp_path), program)
    assert read_csv_rows(tmp_path / program) == (
        header,
        to_csv_rows(EXPECTED_CLASSIC_ROWS[program]),
    )


@pytest.mark.parametrize("program", EXPECTED_EXACT_ROWS)
def test_exact_report(worked, tmp_path, program):
    write_exact_report(worked, str(tmp_path), program)
    assert read_csv_rows(tmp_path / f"{program}_exact")[1] == to_csv_rows(
        EXPECTED_EXACT_ROWS[program]
    )


def test_exact_report_rejects_unsupported_program(worked, tmp_path):
    with pytest.raises(InputError, match="coin_airdrop"):
        write_exact_report(worked, str(tmp_path), "coin_airdrop")


def test_deduplicates_equivalent_hashes_and_counts_invalid_ones(load, tmp_path):
    lines = [
        HEADER,
        txid(2),
        txid(2).upper(),
        rf"\x{txid(2)},2",
        txid(99),
        "abc",
        "zz,1",
        "",
        None,
    ]
    inputs = load(build_example_ledger().history("w", *lines))
    result = write_classic_report(inputs, str(tmp_path), "coin_airdrop")
    assert (collect_sorted(result.rows, "txid"), result.invalid_hashes) == (
        [(txid(2),)],
        2,
    )


def test_control_counts(worked):
    save_history(worked)
    assert collect_sorted(
        run_counts(worked.ledger, worked.wallets, worked.watchlist, worked.history)
    ) == [
        ("w", "coin_airdrop", 16, 16, 3, 0, 1),
        ("w", "staking", 16, 16, 5, 2, 3),
        ("w", "token_airdrop", 16, 16, 3, 0, 3),
    ]


def test_program_partition_is_added_and_removed_with_its_config(worked, load, tmp_path):
    builder = build_example_ledger().watch("extra", "coin", "stake_b")
    builder.rule(
        "extra", "coin", "net_coin", positive_only=True, labels=(None, 'Yield, "flex"')
    )
    write_reward_ledger(load(builder), str(tmp_path))
    assert read_csv_rows(tmp_path / "reward_ledger/program=extra")[1] == [
        [
            "w",
            "coin",
            txid(4),
            "2024-02-01",
            "00:00",
            "3.250000",
            "0.000000",
            'Yield, "flex"',
        ]
    ]
    write_reward_ledger(worked, str(tmp_path))
    partitions = {path.name for path in tmp_path.glob("reward_ledger/program=*")}
    assert partitions == {f"program={program}" for program in REPORT_FORMATTERS}


@pytest.mark.parametrize(
    "measure, decimals", [("gross", 6), (None, 6), ("net_coin", 7)]
)
def test_invalid_rule_fails_before_writing_reward_ledger(
    load, tmp_path, measure, decimals
):
    inputs = load(
        build_example_ledger().rule("extra", "coin", measure, decimals=decimals)
    )
    with pytest.raises(InputError, match="extra/coin"):
        write_reward_ledger(inputs, str(tmp_path), exact=True)
    assert not list(tmp_path.iterdir())


def test_refresh_and_report_recovers_from_failure_in_either_stage(load, tmp_path):
    history_lines = [f"{txid(n)},4," for n in range(1, 8)]
    inputs = create_working_copy(
        load(build_example_ledger().history("w", HEADER, *history_lines))
    )
    with stopping_at_commit():
        refresh_and_report(inputs.reopened(), str(tmp_path), "nightly")
    assert not list(tmp_path.iterdir())

    (tmp_path / "blocked").write_text("a file where the reports should go")
    with pytest.raises(Exception, match="blocked"):
        refresh_and_report(inputs.reopened(), str(tmp_path / "blocked"), "nightly")

    reported_df = refresh_and_report(inputs.reopened(), str(tmp_path), "nightly")
    assert {row.txid for row in reported_df.filter("is_new").collect()} == {
        txid(8),
        txid(9),
        txid(10),
    }
    assert inputs.reopened().history.count() == 11
    for program, rows in EXPECTED_CLASSIC_ROWS.items():
        assert read_csv_rows(tmp_path / program)[1] == to_csv_rows(rows)
    assert read_csv_rows(tmp_path / "run_counts")[1] == [
        ["w", "3", "10", "3", "5", "3"]
    ]


def test_history_without_watermark_is_reported_unless_rebuilt_from_ledger(
    load, tmp_path
):
    builder = (
        build_example_ledger()
        .wallets("unpaid")
        .history("unpaid", HEADER, f"{txid(4)},0,")
    )
    builder.history("w", HEADER, f"{txid(11)},,")
    reported_df = refresh_and_report(create_working_copy(load(builder)), str(tmp_path))
    assert collect_sorted(
        reported_df.filter(f"wallet = 'unpaid' OR txid = '{txid(11)}'")
    ) == [("unpaid", "staking", txid(4), "2024-02-01", False)]


def test_refresh_and_report_writes_counts_and_latest_rows_per_wallet(load, tmp_path):
    builder = (
        build_example_ledger()
        .wallets("idle", "unused")
        .history("untracked", HEADER, f"{txid(2)},2,")
    )
    builder.history("idle", HEADER, f"{txid(8)},5,2024-03-01 12:00:00", f"{txid(1)},1,")
    refresh_and_report(create_working_copy(load(builder)), str(tmp_path))
    assert read_csv_rows(tmp_path / "run_counts") == (
        "wallet new_rows hashes_read coin_airdrop_txs staking_txs token_airdrop_txs".split(),
        ["idle 0 2 0 0 1".split(), "unused 0 0 0 0 0".split(), "w 16 16 3 5 3".split()],
    )
    assert read_csv_rows(tmp_path / "newest_rows")[1] == [
        ["idle", "1", txid(8), "5", "2024-03-01 12:00:00", "false"],
        ["w", "1", txid(10), "6", "2024-03-10 02:30:00", "true"],
        ["w", "2", txid(8), "5", "2024-03-01 12:00:00", "true"],
        ["w", "3", txid(9), "5", "2024-03-01 12:00:00", "true"],
        ["w", "4", txid(6), "4", "2024-02-15 23:59:59", "true"],
        ["w", "5", txid(7), "4", "2024-02-15 23:59:59", "true"],
    ]
