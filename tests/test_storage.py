"""Tests for versioned tables, CSV I/O, scratch storage and manually maintained input files."""

from __future__ import annotations

from datetime import datetime
from types import SimpleNamespace

import pytest

from chaintally import Inputs
from chaintally.errors import InputError
from chaintally.sources import files, scratch, tables, versions
from chaintally.sources.csv_files import csv_reader, csv_writer
from chaintally.sources.tables import AppendTable, KeyedTable
from chaintally.sources.text_files import read_history_files
from tests.support import collect_sorted, settings, stopping_at_commit

SCHEMA = "key string, n bigint"


def make_df(spark, **rows: int):
    return spark.createDataFrame(list(rows.items()), SCHEMA)


def test_write_is_idempotent_per_label(spark, tmp_path):
    AppendTable(spark, str(tmp_path), SCHEMA).write(make_df(spark, a=1), "first")
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted(table.write(make_df(spark, b=2), "first")) == [("a", 1)]
    table.write(make_df(spark, c=3), "second")
    assert collect_sorted(table.read()) == [("a", 1), ("c", 3)]
    assert collect_sorted(table.read(before="second")) == [("a", 1)]


def test_uncommitted_write_is_invisible_and_can_be_retried(spark, tmp_path):
    with stopping_at_commit():
        AppendTable(spark, str(tmp_path), SCHEMA).write(make_df(spark, a=1), "load")
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted(table.read()) == []
    table.write(make_df(spark, a=1), "load")
    assert collect_sorted(table.read()) == [("a", 1)]


def test_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(InputError, match="label"):
        AppendTable(spark, str(tmp_path), SCHEMA).write(
            make_df(spark, a=1), "../elsewhere"
        )


def mark(folder: versions.VersionedFolder, label: str, **options) -> versions.Version:
    with folder.commit(label, **options) as version:
        files.create_folder(folder.spark, version.path)
    return version


def test_reopened_folder_avoids_listing_full_commit_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "PAGE_MARKERS", 2)
    folder = versions.VersionedFolder(spark, str(tmp_path))
    commits = [mark(folder, f"batch-{n}", full=n == 74) for n in range(80)]
    original_names_in = files.names_in
    listed_names = []

    def record_listing(*args) -> list[str]:
        listed_names.extend(names := original_names_in(*args))
        return names

    monkeypatch.setattr(files, "names_in", record_listing)
    reopened = versions.VersionedFolder(spark, str(tmp_path))
    assert reopened.current() == commits[74:]
    assert [reopened.find(f"batch-{n}") for n in (1, 47, 80)] == [
        commits[1],
        commits[47],
        None,
    ]
    commits.append(mark(reopened, "batch-80"))
    assert sum(".batch-" in name for name in listed_names) < 25
    assert list(versions.VersionedFolder(spark, str(tmp_path)).committed) == commits
    assert reopened.current(before=commits[9]) == commits[:9]
    assert len(folder.committed) == 80 and folder.find("batch-80") is None


def test_uncommitted_writes_are_skipped_on_any_commit_log_page(
    spark, tmp_path, monkeypatch
):
    def open_folder() -> versions.VersionedFolder:
        return versions.VersionedFolder(spark, str(tmp_path))

    commits = [mark(open_folder(), f"early-{n}") for n in range(3)]
    monkeypatch.setattr(versions, "PAGE_MARKERS", 2)
    for label in "abcde":
        with stopping_at_commit():
            mark(open_folder(), label)
        assert open_folder().find(label) is None and open_folder().current() == commits
        commits.append(mark(open_folder(), label))
        assert open_folder().find(label) == commits[-1]
    merged_commit = mark(open_folder(), "merged", replacing_from=commits[4])
    assert open_folder().current() == [*commits[:4], merged_commit]


def test_merges_deletes_and_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 3)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    batches = [{"a": 1, "b": 2}, {"b": -2, "c": 3}, {"a": 10}, {"b": 5}]
    for batch_id in (0, 1, 2, 3, 0):
        batch_df = make_df(spark, **batches[batch_id])
        table.merge(batch_df, f"load-{batch_id}", {"n": "sum(n)"}, delete_when="n = 0")
        if batch_id == 2:
            assert len(table.versions.current()) == 1
            assert collect_sorted(table.read()) == [("a", 11), ("c", 3)]
    assert collect_sorted(table.read()) == [("a", 11), ("b", 5), ("c", 3)]


def test_csv_round_trips_arbitrary_text(spark, tmp_path):
    texts = [
        None,
        "",
        " a ",
        'a,"b"',
        "a\r\nb\rc\n",
        "\\x",
        'a\\"',
        '""',
        "#a",
        "\0",
        "é" * 9000,
    ]
    texts += ["\N{ZERO WIDTH NO-BREAK SPACE}a", "key", "null"]
    df = spark.createDataFrame([(text, n) for n, text in enumerate(texts)], SCHEMA)
    csv_writer(df).save(str(tmp_path / "csv"))
    assert collect_sorted(
        csv_reader(spark, SCHEMA).load(str(tmp_path / "csv"))
    ) == collect_sorted(df)


def test_csv_writes_plain_timestamps_without_timezone_conversion(spark, tmp_path):
    df = spark.createDataFrame(
        [(datetime(2024, 3, 10, 2, 30, 5),)], "time timestamp_ntz"
    )
    csv_writer(df.coalesce(1)).save(str(tmp_path / "csv"))
    assert next(tmp_path.glob("csv/*.csv")).read_text() == "time\n2024-03-10 02:30:05\n"


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "test").startswith(
        scratch.get_checkpoint_dir(spark)
    )


def test_only_scratch_tables_can_be_discarded(spark, worked):
    scratch_df = scratch.written(spark.range(3))
    data_file = scratch_df.inputFiles()[0]
    scratch.discard(scratch_df)
    assert not files.exists(spark, data_file)
    with pytest.raises(KeyError):
        scratch.discard(worked.ledger.table("tx"))


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.TemporaryFolder(spark, str(tmp_path))


def test_reads_inputs_from_manually_maintained_files(spark, tmp_path):
    file_contents = {
        "wallets/ann.addr": b" w1\r\n",
        "wallets/team/bob.addr": b"w2",
        "wallets/broken.addr": b"\xff\xfe",
        "programs/a b+c/coin.addr": b"p1\r\n\n p2\np1\n",
        "programs/a b+c/token.addr": b"p3",
        "rules.csv": b"program,role,priority,measure,positive_only,label_neg,label_nonneg,"
        b"asset_ident,decimals,price_symbol,holder_policy\n"
        b'p,coin,1,net_coin,true,,"a, ""b""",,,,0aff\n',
    }
    for name, content in file_contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    inputs = Inputs(
        spark,
        wallets_path=f"{tmp_path}/wallets",
        watchlist_path=f"{tmp_path}/programs",
        rules_path=f"{tmp_path}/rules.csv",
    )
    assert collect_sorted(inputs.wallets) == [("w1",), ("w2",)]
    assert inputs.wallet_files.filter("content IS NULL").count() == 1
    assert collect_sorted(inputs.watchlist) == [
        ("a b+c", "coin", "p1"),
        ("a b+c", "coin", "p2"),
        ("a b+c", "token", "p3"),
    ]
    assert collect_sorted(
        inputs.rules, "label_neg", "label_nonneg", "holder_policy"
    ) == [(None, 'a, "b"', b"\x0a\xff")]
    with pytest.raises(InputError, match="ledger"):
        inputs.ledger.outputs.count()


def test_history_line_numbers_are_preserved_across_partitions(
    spark, as_if_large, tmp_path
):
    expected = []
    for wallet, line_count in {"long": 3000, "short": 2}.items():
        lines = ["" if n % 50 == 1 else f"{wallet},{n}" for n in range(line_count)]
        (tmp_path / wallet).mkdir()
        (tmp_path / wallet / "own.addr").write_text(f"{wallet}\n")
        (tmp_path / wallet / "saved.csv").write_text("\r\n".join(lines) + "\r\n")
        expected += [(wallet, *numbered_line) for numbered_line in enumerate(lines, 1)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        lines = read_history_files(
            spark, f"{tmp_path}/*/saved.csv", f"{tmp_path}/*/own.addr"
        )
        assert collect_sorted(lines) == expected
    with pytest.raises(InputError, match="short/saved.csv"):
        read_history_files(
            spark, f"{tmp_path}/*/saved.csv", f"{tmp_path}/long/own.addr"
        )
