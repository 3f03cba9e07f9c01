from __future__ import annotations

import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from chaintally import Ledger
from chaintally.catalog import get_all_queries
from chaintally.errors import InputError
from chaintally.plans.audits.ledger_checks import audit_integrity
from chaintally.plans.intake.address_files import take_in_wallets
from chaintally.plans.intake.snapshot import load_ledger
from chaintally.sources.checked import conform_to_schema
from chaintally.sources.database import SETTING_PREFIX, read_database_table
from chaintally.sources.schemas import LEDGER_TABLES
from tests.ledgers import LedgerBuilder, build_dirty_ledger
from tests.support import (
    STATEMENTS,
    assert_matches_sql,
    collect_sorted,
    stopping_at_commit,
)


def test_snapshot_is_replaced_only_by_completed_load(
    spark, worked_dir, untidy_dir, tmp_path
):
    snapshot_path = str(tmp_path)
    load_ledger(spark, worked_dir, snapshot_path)
    with stopping_at_commit():
        load_ledger(spark, untidy_dir, snapshot_path)
    assert Ledger.read(spark, snapshot_path).txs.count() == 11

    load_ledger(spark, untidy_dir, snapshot_path)
    snapshot = Ledger.read(spark, snapshot_path)
    source = Ledger.read(spark, untidy_dir)
    for table in LEDGER_TABLES:
        assert collect_sorted(snapshot.table(table)) == collect_sorted(
            source.table(table)
        )


def test_linked_spends_give_same_results_without_reading_tx_inputs(spark, tmp_path):
    data_dir = build_dirty_ledger(seed=3).write(tmp_path)
    load_ledger(spark, data_dir, data_dir, link_spends=True)
    queries = get_all_queries()
    for name in (
        "net_coin",
        "reward_ledger_exact",
        "reward_table_upsert",
        "program_distance",
    ):
        assert_matches_sql(queries[name](spark, data_dir), data_dir, STATEMENTS[name])
    assert all(
        "linked_outputs" in path
        for path in queries["net_coin"](spark, data_dir).inputFiles()
    )


def test_source_must_conform_to_declared_schema(worked):
    outputs_df = worked.ledger.table("tx_out")
    compatible_df = outputs_df.withColumns(
        {"index": F.expr("smallint(index)"), "extra": F.lit(1)}
    )
    assert conform_to_schema(compatible_df, "tx_out").dtypes == outputs_df.dtypes
    with pytest.raises(InputError, match="no column address"):
        conform_to_schema(outputs_df.drop("address"), "tx_out")
    for invalid_type in ("double", "decimal(21,0)", "decimal(20,6)"):
        with pytest.raises(InputError, match="tx_out.value is"):
            conform_to_schema(
                outputs_df.withColumn("value", F.col("value").cast(invalid_type)),
                "tx_out",
            )


def test_jdbc_read_is_partitioned_and_uses_configured_options():
    load_calls = []

    def fake_load(**options):
        load_calls.append(options)
        return SimpleNamespace(first=lambda: (5, 900))

    # These are dummy connection settings; the test never opens a connection.
    settings = {
        f"{SETTING_PREFIX}url": "jdbc:none",
        f"{SETTING_PREFIX}user": "nobody",
        "a": "b",
    }
    conf = SimpleNamespace(getAll=settings)
    session = SimpleNamespace(conf=conf, read=SimpleNamespace(load=fake_load))
    read_database_table(session, "chain_block")
    expected = {
        "url": "jdbc:none",
        "user": "nobody",
        "dbtable": "block",
        "partitionColumn": "id",
    }
    assert (
        load_calls[-1].items()
        >= {**expected, "lowerBound": "5", "upperBound": "900"}.items()
    )
    assert "a" not in load_calls[-1]


def test_database_source_requires_jdbc_url(spark, tmp_path):
    with pytest.raises(InputError, match="jdbc.url"):
        load_ledger(spark, "database", str(tmp_path))


def test_invalid_wallet_files_are_quarantined(spark, load, tmp_path):
    builder = (
        LedgerBuilder().wallets("w", " w ", None, "\t", "new").tx(1, 1, [], [("w", 1)])
    )
    status_df = take_in_wallets(load(builder), str(tmp_path))
    assert [row[2] for row in collect_sorted(status_df)] == [
        "ok",
        "repeat",
        "unreadable",
        "empty",
        "unseen",
    ]
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/wallets")) == [
        ("new",),
        ("w",),
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantined_wallet_files")
    assert collect_sorted(quarantined_df) == [(3, "unreadable"), (4, "empty")]


def test_audit_quarantines_keys_of_violating_rows(spark, load, tmp_path):
    builder = LedgerBuilder().block(1, "2024-01-02").block(2, "2024-01-01")
    builder.tx(1, 2, [], [("a", 1, {7: 1})]).tx(2, 1, [(1, 0), (9, 3)]).tx(3, 8)
    audit_integrity(load(builder), str(tmp_path))
    quarantined = collect_sorted(
        spark.read.parquet(f"{tmp_path}/quarantined_ledger_rows")
    )
    assert {check: json.loads(key) for check, key in quarantined} == {
        "block_order": {"block_id": 2},
        "input_output": {"tx_id": 9, "out_index": 3},
        "spend_order": {"tx_id": 1, "out_index": 0},
        "token_asset": {"output_id": 10_000, "ident": 7},
        "tx_block": {"tx_id": 3},
    }


def test_every_address_file_gets_status_regardless_of_name_or_size(
    spark, worked, tmp_path
):
    files = {
        "a.addr": b"w",
        "b.addr": b"",
        "c c.addr": b"\xff",
        "_d %.addr": b"airdrop",
    }
    for name, content in {**files, ".team/e.addr": b"nobody"}.items():
        (tmp_path / "files" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "files" / name).write_bytes(content)
    status_df = take_in_wallets(
        worked.reopened(wallets_path=f"{tmp_path}/files"), str(tmp_path)
    )
    assert collect_sorted(status_df, "wallet", "status") == [
        (None, "empty"),
        (None, "unreadable"),
        ("airdrop", "ok"),
        ("nobody", "unseen"),
        ("w", "ok"),
    ]
    assert spark.read.parquet(f"{tmp_path}/quarantined_wallet_files").count() == 2
