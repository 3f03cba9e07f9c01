from __future__ import annotations

import os
import shutil
import time
from pathlib import Path

import pytest

from chaintally import Inputs
from chaintally.cli import main
from chaintally.errors import InputError
from chaintally.plans.history.compaction import compact_history
from chaintally.plans.history.refresh import refresh_folder, refresh_history
from chaintally.plans.history.repair import repair_history
from chaintally.sources import history_folder
from tests.ledgers import HEADER, txid, build_example_ledger
from tests.support import contents, collect_sorted, stopping_at_commit


def refresh_up_to(inputs: Inputs, *block_ids: int) -> None:
    for block_id in block_ids:
        blocks_df = inputs.ledger.table("chain_block").filter(f"id <= {block_id}")
        ledger = inputs.ledger.replacing(chain_block=blocks_df)
        refresh_folder(inputs.reopened().history_folder, ledger, inputs.wallets)


def state(inputs: Inputs) -> tuple:
    folder = inputs.reopened().history_folder
    return (
        collect_sorted(folder.lines()),
        collect_sorted(folder.marks()),
        collect_sorted(folder.changes()),
    )


def compacted(inputs: Inputs, **options) -> list[int]:
    history_inputs = Inputs(inputs.spark, history_path=inputs.history_path)
    return [row.version for row in compact_history(history_inputs, **options).collect()]


def copy_history(inputs: Inputs, parent_dir: Path, *exclude_patterns: str) -> Inputs:
    ignore = shutil.ignore_patterns(*exclude_patterns)
    copy_path = shutil.copytree(
        inputs.history_path, f"{parent_dir}/copy", ignore=ignore
    )
    return inputs.reopened(history_path=copy_path)


@pytest.fixture
def adopted(load, tmp_path) -> Inputs:
    """Import three synthetic histories: one malformed, one reset at block 5 and one untracked."""
    builder = (
        build_example_ledger()
        .wallets("tokendrop")
        .history("tokendrop", HEADER, "junk,0,")
    )
    builder.history("w", HEADER, f"{txid(99)},1,", 'a "note"\n').history(
        "untracked", None, ""
    )
    source_inputs = load(builder)
    inputs = source_inputs.reopened(history_path=f"{tmp_path}/history")
    inputs.reopened().history_folder.adopt(source_inputs.history)
    return inputs


def test_compaction_preserves_state_and_subsequent_refresh_results(adopted, tmp_path):
    repair_history(adopted.reopened())
    refresh_up_to(adopted, 2, 5)
    uncompacted = copy_history(adopted, tmp_path)
    state_before = state(adopted)
    history_df = adopted.reopened().history
    with stopping_at_commit():
        compacted(adopted, retention_hours=0)
    assert state(adopted) == state_before

    assert compacted(adopted) == []
    assert (
        state(adopted) == state_before and collect_sorted(history_df) == state_before[0]
    )
    assert len(adopted.reopened().history_folder.versions.current()) == 1
    files_before = contents(adopted.history_path)
    assert compacted(adopted) == [] and contents(adopted.history_path) == files_before
    new_rows = collect_sorted(refresh_history(adopted.reopened()))
    assert new_rows and new_rows == collect_sorted(refresh_history(uncompacted))


def test_incremental_refreshes_keep_version_count_bounded(
    adopted, tmp_path, monkeypatch
):
    baseline = copy_history(adopted, tmp_path)
    refresh_history(baseline)
    monkeypatch.setattr(history_folder, "COMPACT_AFTER", 4)
    for block_id in range(2, 7):
        refresh_up_to(adopted, block_id)
        assert (
            len({path.split("/")[-3] for path in adopted.reopened().marks.inputFiles()})
            < 4
        )
    assert state(adopted) == state(baseline)


def test_partial_compaction_preserves_wallet_reset(adopted, monkeypatch):
    refresh_up_to(adopted, 2, 3, 4)
    compacted(adopted)
    monkeypatch.setattr(history_folder, "COMPACT_AFTER", 3)
    refresh_up_to(adopted, 5, 6)
    older, newer = adopted.reopened().history_folder.versions.current()
    assert older.number < newer.first < newer.number
    lines, watermarks, _ = state(adopted)
    assert sorted(line[:64] for wallet, _, line in lines if wallet == "tokendrop") == [
        txid(n) for n in (8, 9, 10)
    ]
    assert watermarks == [("tokendrop", 6), ("untracked", None), ("w", 6)]


def test_versions_expire_only_after_retention_and_are_safe_to_delete(adopted, tmp_path):
    repair_history(adopted.reopened())
    refresh_up_to(adopted, 2)
    stale_reader = adopted.reopened().history_folder
    commits_dir = Path(adopted.history_path, "_commits")
    one_year_ago = time.time() - 365 * 86400
    for marker in commits_dir.glob("[0-9]*"):
        os.utime(marker, (one_year_ago, one_year_ago))
    assert compacted(adopted) == [1]
    assert collect_sorted(stale_reader.lines()) == state(adopted)[0]

    (compaction_marker,) = commits_dir.glob("4.*")
    os.utime(compaction_marker, (one_year_ago, one_year_ago))
    refresh_up_to(adopted, 6)
    files_before = contents(adopted.history_path)
    assert compacted(adopted) == [1, 2, 3]
    assert contents(adopted.history_path).items() > files_before.items()
    with pytest.raises(InputError, match="version 2 .* has expired"):
        stale_reader.lines()

    vacuumed = copy_history(adopted, tmp_path, "version=[123]")
    assert state(vacuumed) == state(adopted)
    assert compacted(vacuumed, retention_hours=0) == [4, 5]


def test_missing_active_version_raises_instead_of_truncating_history(adopted, tmp_path):
    refresh_up_to(adopted, 2)
    corrupted = copy_history(adopted, tmp_path, "version=2")
    for job in (state, compacted, refresh_history):
        with pytest.raises(InputError, match="still in use"):
            job(corrupted)


def test_compaction_is_rejected_after_concurrent_refresh(adopted):
    stale_writer = adopted.reopened().history_folder
    refresh_up_to(adopted, 6)
    state_before = state(adopted)
    with pytest.raises(InputError, match="another job wrote"):
        stale_writer.compact()
    assert state(adopted) == state_before


def test_compact_command_is_noop_for_missing_history(spark, tmp_path):
    assert main(["compact-history", f"--history={tmp_path}/none", "--show=5"]) == 0
    assert not contents(tmp_path)
