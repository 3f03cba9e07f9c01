from __future__ import annotations

import hashlib
import shutil
from decimal import Decimal

import pytest

from chaintally import Inputs, Ledger
from chaintally.cli import main
from chaintally.errors import InputError
from chaintally.plans.history.lookup import LookupStore, look_up_wallets
from chaintally.sources import key_index
from chaintally.sources.key_index import KeyIndex
from tests.ledgers import LONG_CHAIN_TXS, LedgerBuilder, txid
from tests.support import (
    sort_rows,
    count_result_and_scanned_rows,
    collect_sorted,
    stopping_at_commit,
)


@pytest.fixture(scope="module")
def store(spark, worked_dir, tmp_path_factory) -> str:
    store_path = str(tmp_path_factory.mktemp("store"))
    assert (
        main(["build-lookup", f"--ledger={worked_dir}", f"--store={store_path}"]) == 0
    )
    return store_path


@pytest.fixture
def asking(spark, worked) -> Inputs:
    """Return inputs with a watchlist but no ledger or wallets."""
    return Inputs(spark, watchlist_path=worked.watchlist_path)


def test_lookup_matches_hand_computed_result(asking, store):
    rows = look_up_wallets(asking, store, " w\n").collect()
    assert [row.tx_hash for row in rows] == [
        txid(n) for n in (10, 8, 9, 6, 7, 4, 5, 2, 3, 1)
    ]
    by_tx = {row.tx_hash: tuple(row[-3:]) for row in rows}
    assert by_tx[txid(1)] == (6, 30, None)
    assert by_tx[txid(3)] == (1, Decimal("-2.2"), "coin_airdrop")
    assert by_tx[txid(9)] == (1, 0, "coin_airdrop,staking,token_airdrop")


def test_batch_lookup_matches_individual_lookups(asking, store):
    addresses = ["w", "stake_b", "W", "never paid"]
    individual_rows = [
        row
        for address in addresses
        for row in collect_sorted(look_up_wallets(asking, store, address))
    ]
    assert collect_sorted(
        look_up_wallets(asking, store, [*addresses, "w", " "])
    ) == sort_rows(individual_rows)
    assert {row[0] for row in individual_rows} == {"w", "stake_b"}


def test_watchlist_change_does_not_require_store_rebuild(load, store, capsys):
    watchlist_path = load(
        LedgerBuilder().watch("new", "coin", "stake_token")
    ).watchlist_path
    assert (
        main(
            [
                "look-up",
                f"--store={store}",
                f"--watchlist={watchlist_path}",
                "--address",
                "w",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.count("|new ") == 2


def test_failed_lookup_raises_instead_of_returning_empty_result(
    asking, store, tmp_path
):
    for addresses in ([], " ", [None, "\t"]):
        with pytest.raises(InputError, match="no request holds an address"):
            look_up_wallets(asking, store, addresses)
    with pytest.raises(InputError, match="no lookup store"):
        look_up_wallets(asking, f"{tmp_path}/missing", "w")
    corrupt_store = shutil.copytree(
        store, f"{tmp_path}/copy", ignore=shutil.ignore_patterns("*.parquet")
    )
    with pytest.raises(InputError, match="no longer has the files"):
        look_up_wallets(asking, corrupt_store, "w")


def test_interrupted_rebuild_preserves_previous_store(asking, untidy, store):
    before = collect_sorted(look_up_wallets(asking, store, "w"))
    with stopping_at_commit():
        LookupStore.build(untidy.ledger, store)
    assert collect_sorted(look_up_wallets(asking, store, "w")) == before


def test_small_wallet_lookup_scans_fraction_of_large_store(
    spark, long_dir, tmp_path, stored_steps
):
    large_store = LookupStore.build(Ledger.read(spark, long_dir), str(tmp_path))
    wallets_df = spark.createDataFrame(
        [(hashlib.md5(b"77102").hexdigest(),)], "wallet string"
    )
    result_df = large_store.answer(
        wallets_df, Inputs.in_folder(spark, long_dir).watchlist
    )
    for df in (stored_steps[-1], result_df):
        result_count, scanned_count = count_result_and_scanned_rows(df)
        assert result_count == 1 and 0 < scanned_count < LONG_CHAIN_TXS / 20
        assert (
            len({path.split("/")[-2] for path in df.inputFiles() if "shard=" in path})
            == 1
        )


def test_index_spreads_hot_key_and_looks_up_any_number_of_keys(
    spark, as_if_large, tmp_path, monkeypatch
):
    skewed_df = spark.range(9000).selectExpr("if(id % 3 = 0, id, -1) AS key", "id")
    index = KeyIndex(spark, f"{tmp_path}/index", "key bigint, id bigint", "key")
    index.write(skewed_df, spread_by="id")
    rows_per_file_df = (
        index.whole().selectExpr("input_file_name() AS file").groupBy("file").count()
    )
    assert max(count for _, count in rows_per_file_df.collect()) < 3500

    monkeypatch.setattr(key_index, "MOST_KEYS", 300)
    for num_keys in (0, 1, 300, 301):
        keys_df = spark.range(-1, num_keys - 1).toDF("key")
        assert collect_sorted(
            index.near(keys_df).join(keys_df, "key")
        ) == collect_sorted(skewed_df.join(keys_df, "key"))
