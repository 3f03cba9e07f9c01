"""Tests that each address code maps to exactly one address. All addresses are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chaintally.errors import InputError
from chaintally.operators import address_book
from chaintally.operators.address_book import AddressIndex
from chaintally.plans.history.lookup import (
    LookupStore,
    build_lookup_store,
    look_up_wallets,
)
from chaintally.sources.versions import VersionedFolder
from tests.ledgers import LedgerBuilder
from tests.support import collect_sorted


@pytest.fixture
def equal_lengths_clash(monkeypatch):
    original_code = address_book._code
    monkeypatch.setattr(
        address_book,
        "_code",
        lambda n: original_code(n) if n else F.length("address").cast("bigint"),
    )


def test_hash_collisions_resolve_to_distinct_codes(spark, equal_lengths_clash):
    df = spark.createDataFrame(
        [*enumerate(["b", "a", "cc", "a"])], "id int, address string"
    )
    index = AddressIndex.of(df)
    assert index.size == index.coded(df).select("code").distinct().count() == 3
    assert [n for _, n in collect_sorted(index.numbered(df, "id"), "node", "id")] == [
        1,
        3,
        0,
        2,
    ]


def test_lookup_does_not_match_unknown_address_on_hash_collision(
    load, equal_lengths_clash, tmp_path
):
    builder = (
        LedgerBuilder().block(1, "2024-01-01").tx(1, 1, outputs=[("a", 5), ("bb", 1)])
    )
    inputs = load(builder.watch("program", "coin", "zz"))
    assert collect_sorted(build_lookup_store(inputs, str(tmp_path))) == [(2, 1)]
    result_df = look_up_wallets(inputs, str(tmp_path), ["a", "z"])
    assert collect_sorted(result_df, "wallet", "programs") == [("a", None)]


def test_store_without_address_codes_requires_rebuild(spark, tmp_path):
    with VersionedFolder(spark, str(tmp_path)).commit("lookup", full=True) as version:
        spark.range(1).write.parquet(f"{version.path}/receipts")
    with pytest.raises(InputError, match="build it again"):
        LookupStore.open(spark, str(tmp_path))
