"""Tests for repricing with late, corrected and duplicate quotes, using hand-computed values."""

from __future__ import annotations

from decimal import Decimal

import pytest

from chaintally.plans.valuation.repricing import RewardStore, restate_reward_prices
from tests.ledgers import LedgerBuilder, txid
from tests.support import contents, collect_sorted, stopping_at_commit

VALUE_COLUMNS = [
    "txid",
    "booked_price",
    "final_price",
    "usd_value",
    "adjustment_usd",
    "status",
]
CHANGE_COLUMNS = ["restatement", "txid", "previous_price", "final_price"]
BOOKED = [
    (txid(1), None, None, None, 0.0, "unpriced"),
    (txid(2), None, None, None, 0.0, "unpriced"),
    (txid(3), 3, 3, 6.0, 0.0, "unchanged"),
    (txid(4), 5, 5, 10.0, 0.0, "unchanged"),
]
RESTATED = [
    BOOKED[0],
    (txid(2), None, 2, 4.0, 4.0, "priced_late"),
    BOOKED[2],
    (txid(4), 5, Decimal("4.5"), 9.0, -1.0, "repriced"),
]
FIRST_CHANGES = [(1, txid(2), None, 2), (1, txid(4), 5, Decimal("4.5"))]


def build_four_reward_ledger() -> LedgerBuilder:
    """Build a ledger with a two-coin reward at noon on four days; each tx matches two programs."""
    builder = (
        LedgerBuilder().wallets("w").watch("one", "coin", "p").watch("two", "coin", "p")
    )
    for day in range(1, 5):
        builder.block(day, f"2024-01-0{day} 12:00").tx(
            day, day, [], [("w", 2_000_000), ("p", 1)]
        )
    # Arrives after the next day's quote but has an earlier quote time, so does not supersede it.
    builder.quote("COIN", "2024-01-02 11:00", "2", received="2024-01-03 11:30")
    builder.quote("COIN", "2024-01-03 11:00", "3").quote(
        "COIN", "2024-01-03 11:00", "2.5"
    )
    builder.quote("COIN", "2024-01-03 11:45", "0").quote("OTHER", "2024-01-01", "99")
    # Arrives before its quote time and is corrected later.
    builder.quote("COIN", "2024-01-04 12:00", "5", received="2024-01-01")
    return builder.quote("COIN", "2024-01-04 12:00", "4.5", received="2024-01-06")


def test_restatement_reprices_rewards_and_is_idempotent(spark, load, tmp_path):
    builder = build_four_reward_ledger()
    restated_df = restate_reward_prices(load(builder), str(tmp_path))
    assert collect_sorted(restated_df, *VALUE_COLUMNS) == RESTATED
    assert [dtype for _, dtype in restated_df.dtypes[2:8]] == [
        "timestamp_ntz",
        "decimal(38,6)",
        *["decimal(18,8)"] * 2,
        *["double"] * 2,
    ]
    assert (
        collect_sorted(
            RewardStore(spark, str(tmp_path)).changes.read(), *CHANGE_COLUMNS
        )
        == FIRST_CHANGES
    )

    before = contents(tmp_path)
    builder.rows["price_ticks"] *= 2
    restate_reward_prices(load(builder), str(tmp_path))
    assert contents(tmp_path) == before


@pytest.mark.parametrize("commit, readable", [(1, []), (2, BOOKED), (3, BOOKED)])
def test_interrupted_run_leaves_consistent_store_and_completes_on_retry(
    spark, load, tmp_path, commit, readable
):
    inputs = load(build_four_reward_ledger())
    store_dir = str(tmp_path)
    with stopping_at_commit(commit):
        restate_reward_prices(inputs, store_dir)
    assert (
        collect_sorted(RewardStore(spark, store_dir).rewards.read(), *VALUE_COLUMNS)
        == readable
    )
    assert (
        collect_sorted(restate_reward_prices(inputs, store_dir), *VALUE_COLUMNS)
        == RESTATED
    )
    assert (
        collect_sorted(RewardStore(spark, store_dir).changes.read(), *CHANGE_COLUMNS)
        == FIRST_CHANGES
    )


def test_restart_ingests_newly_arrived_rewards_and_quotes(spark, load, tmp_path):
    builder = build_four_reward_ledger()
    store_dir = str(tmp_path)
    with stopping_at_commit(3):
        restate_reward_prices(load(builder), store_dir)
    builder.quote("COIN", "2024-01-04 12:00", "5", received="2024-01-08")
    builder.block(7, "2024-01-07").tx(7, 7, [], [("w", 1_000_000), ("p", 1)])

    new_reward = (txid(7), Decimal("4.5"), 5, 5.0, 0.5, "repriced")
    restated_df = restate_reward_prices(load(builder), store_dir)
    assert collect_sorted(restated_df, *VALUE_COLUMNS) == [
        *RESTATED[:3],
        BOOKED[3],
        new_reward,
    ]
    new_changes = [(2, txid(n), Decimal("4.5"), 5) for n in (4, 7)]
    assert (
        collect_sorted(RewardStore(spark, store_dir).changes.read(), *CHANGE_COLUMNS)
        == FIRST_CHANGES + new_changes
    )
