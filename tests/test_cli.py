from __future__ import annotations

import pytest

from chaintally.cli import COMMANDS, main
from chaintally.sources.schemas import TABLES
from tests.ledgers import HEADER, txid, build_example_ledger, write_rows
from tests.support import read_csv_rows, collect_sorted


@pytest.mark.parametrize("command", [[], *([name] for name in COMMANDS)])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*command, "--help"])
    assert "usage: chaintally" in capsys.readouterr().out


def test_generates_report_from_user_files_end_to_end(spark, worked_dir, tmp_path):
    user_dir = tmp_path / "users/ann"
    program_dir = tmp_path / "programs/token_airdrop"
    user_dir.mkdir(parents=True)
    program_dir.mkdir(parents=True)
    (user_dir / "own.addr").write_text("w\n")
    (user_dir / "saved.csv").write_text(f"{HEADER}\n{txid(8)},5,2024-03-01 12:00:00\n")
    (program_dir / "coin.addr").write_text("tokendrop\n")
    address_glob = f"{tmp_path}/users/*/own.addr"
    history_arg = f"--history={tmp_path}/history"

    commands = [
        ["load-ledger", f"--source={worked_dir}", f"--snapshot={tmp_path}/ledger"],
        [
            "adopt-history",
            history_arg,
            f"--files={tmp_path}/users/*/saved.csv",
            f"--addresses={address_glob}",
        ],
        [
            "refresh-and-report",
            history_arg,
            f"--ledger={tmp_path}/ledger",
            f"--wallets={address_glob}",
            f"--watchlist={tmp_path}/programs",
            f"--output={tmp_path}/reports",
        ],
    ]
    assert [main(command) for command in commands] == [0, 0, 0]
    _, rows = read_csv_rows(tmp_path / "reports/token_airdrop")
    assert [row[1] for row in rows] == [txid(10), txid(8)]


def test_history_commands_report_saved_and_pending_rows(
    spark, worked_dir, tmp_path, capsys, caplog
):
    (tmp_path / "own.addr").write_text("w\n")
    (tmp_path / "saved.csv").write_text(f"{HEADER}\n{txid(2)},2,2024-01-15 13:37:59\n")
    path_args = [f"--data={worked_dir}", f"--history={tmp_path}/history"]
    path_args.append(f"--wallets={tmp_path}/own.addr")

    def run_command(*command: str) -> list[list[str]]:
        assert main([*command, *path_args]) == 0
        lines = capsys.readouterr().out.splitlines()
        rows = (line.split("|")[2:-1] for line in lines if line.startswith("|w "))
        return [[cell.strip() for cell in row] for row in rows]

    run_command(
        "adopt-history",
        f"--files={tmp_path}/saved.csv",
        f"--addresses={tmp_path}/own.addr",
    )
    assert run_command("latest-saved") == [["2", "2", txid(2), "2024-01-15 13:37:59"]]
    assert run_command("refresh-summary") == [["2", "7", "7", "6", "append"]]
    assert min(run_command("refresh-preview")) == [
        "1",
        txid(10),
        "6",
        "2024-03-10 02:30:00",
        "2",
    ]
    run_command("refresh-history")
    assert "found 7 new history rows" in caplog.text
    assert run_command("refresh-summary") == [["6", "0", "0", "6", "none"]]
    assert ["staking", "9", "8", "5", "2", "3"] in run_command("run-counts")


def test_query_prints_and_saves_result(spark, worked_dir, tmp_path, capsys):
    options = ["--name=latest_tx", f"--data={worked_dir}", f"--save={tmp_path}/out"]
    assert main(["query", *options]) == 0
    assert txid(10) in capsys.readouterr().out
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/out"), "block_id") == [(6,)]


def test_follow_outputs_processes_all_available_data(spark, worked_dir, tmp_path):
    write_rows(
        tmp_path / "feed/first.parquet",
        TABLES["tx_out"],
        build_example_ledger().rows["tx_out"],
    )
    path_args = [
        f"--outputs={tmp_path}/feed",
        f"--data={worked_dir}",
        f"--folder={tmp_path}/job",
    ]
    assert main(["follow-outputs", *path_args]) == 0
    assert spark.read.parquet(f"{tmp_path}/job/history").count() == 16


def test_error_message_identifies_missing_input(spark, tmp_path, capsys):
    assert main(["statements", f"--output={tmp_path}"]) == 2
    assert "path of the ledger" in capsys.readouterr().err
    assert (
        main(["statements", f"--data={tmp_path}/nowhere", f"--output={tmp_path}"]) == 2
    )
    assert "PATH_NOT_FOUND" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command, rows",
    [
        ("balances --cut=2024-02-01 --output", 1),
        ("income --year=2024 --output", 1),
        ("reward-ledger --exact --output", 10),
        ("merge-unspent --load-no=1 --undated --table", 0),
        ("upsert-payouts --load-no=1 --since=2024-02-01T01:00+01:00 --table", 3),
    ],
)
def test_options_are_passed_to_job(spark, worked_dir, tmp_path, command, rows):
    path_args = [f"{tmp_path}/job", f"--data={worked_dir}", f"--save={tmp_path}/saved"]
    assert main([*command.split(), *path_args]) == 0
    assert spark.read.parquet(f"{tmp_path}/saved").count() == rows
