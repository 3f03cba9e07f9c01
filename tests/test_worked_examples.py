"""Tests that compare catalog queries with hand-written expected rows and schemas."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from chaintally.catalog import get_all_queries
from tests.ledgers import HEADER, MAX_AMOUNT, LedgerBuilder, txid, build_example_ledger
from tests.support import collect_sorted

M = 1_000_000
COINS = "decimal(38,6)"
UNITS = "decimal(38,0)"
PRICE = "decimal(18,8)"
_BLOCK_TIMES = dict(build_example_ledger().rows["chain_block"])
_TX_TIMES = {row[0]: _BLOCK_TIMES[row[2]] for row in build_example_ledger().rows["tx"]}


def tx(tx_id: int) -> tuple[str, datetime]:
    """Return the hash and timestamp of a tx in the example ledger."""
    return txid(tx_id), _TX_TIMES[tx_id]


def build_priced_ledger() -> LedgerBuilder:
    builder = build_example_ledger()
    rule_symbol_pairs = zip(
        builder.rows["program_rules"], ["OWN", "T1", None, "UNQUOTED"]
    )
    builder.rows["program_rules"] = [
        (*rule[:-2], symbol, None) for rule, symbol in rule_symbol_pairs
    ]
    builder.quote("COIN", "2024-01-12", "0.5").quote("COIN", "2024-01-14", "0")
    builder.quote("COIN", "2024-01-15 13:38", "0.75").quote("COIN", "2024-04-01", "9")
    builder.quote("OWN", "2024-01-15 13:37:59", "0.25", "2024-01-17")
    return builder.quote("OWN", "2024-01-15 13:37:59", "7").quote(
        "T1", "2024-02-15 23:00", "2"
    )


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_result(
        name: str, builder: LedgerBuilder, expected_schema: str, *expected_rows: tuple
    ) -> None:
        result_df = get_all_queries()[name](spark, builder.write(tmp_path))
        assert ", ".join(map(" ".join, result_df.dtypes)) == expected_schema
        assert collect_sorted(result_df) == [
            tuple(
                pytest.approx(v, rel=1e-12) if isinstance(v, float) else v for v in row
            )
            for row in expected_rows
        ]

    return assert_query_result


def test_reward_reconciliation(expect):
    airdrop_key = ("w", "token_airdrop")
    parse_decimals = lambda text: map(Decimal, text.split())
    expect(
        "reward_reconciliation",
        build_example_ledger(),
        "wallet string, program string, txid string, tx_date string, difference string, "
        f"classic_ada {COINS}, exact_ada {COINS}, classic_tokens {COINS}, exact_tokens {COINS}",
        ("w", "staking", txid(6), "2024-02-15", "token", 0, 0, 50, 12),
        ("w", "staking", txid(11), "2024-03-10", "missed", None, -6, None, 0),
        (
            *airdrop_key,
            txid(8),
            "2024-03-01",
            "coin",
            *parse_decimals("2.4 1.2 40.000001 40"),
        ),
        (
            *airdrop_key,
            txid(10),
            "2024-03-10",
            "label",
            *parse_decimals("1.6 -0.2 5.000002 5"),
        ),
    )


def test_yearly_capital_gains(expect):
    builder = LedgerBuilder().wallets("w")
    for i, day in enumerate(["2022-01-01", "2022-06-01", "2023-06-01", "2024-01-01"]):
        builder.block(i, day).quote("COIN", day, str(i))
    builder.tx(0, 0, [], [("w", 10 * M)]).tx(1, 1, [], [("w", 10 * M)])
    builder.tx(2, 2, [(0, 0), (1, 0)], [("w", 5 * M)]).tx(
        3, 3, [(2, 0)], [("shop", 5 * M)]
    )
    expect(
        "yearly_capital_gains",
        builder,
        f"wallet string, year int, term string, units {UNITS}, unpriced_units {UNITS}, "
        "cost_usd double, proceeds_usd double",
        ("w", 2023, "long", 10 * M, 10 * M, 0, 0),
        ("w", 2023, "short", 5 * M, 0, 5.0, 10.0),
        ("w", 2024, "long", 5 * M, 0, 5.0, 15.0),
    )


def test_portfolio_value(expect):
    expect(
        "portfolio_value",
        build_priced_ledger(),
        f"wallet string, symbol string, amount {COINS}, usd {PRICE}, usd_value double",
        ("w", "COIN", Decimal("34.650001"), Decimal("0.75"), 25.98750075),
        ("w", "T1", 13, 2, 26.0),
        ("w", "UNQUOTED", 45, None, None),
    )


def test_coin_airdrop_valuation(expect):
    expect(
        "coin_airdrop_valuation",
        build_priced_ledger(),
        f"wallet string, txid string, tx_time timestamp_ntz, ada_amount {COINS}, "
        f"coin_usd {PRICE}, usd_value double, token_value double",
        ("w", *tx(2), Decimal("7.500001"), Decimal("0.5"), 3.7500005, 15.000002),
    )


def test_token_reward_valuation(expect):
    expect(
        "token_reward_valuation",
        build_priced_ledger(),
        "wallet string, program string, role string, txid string, tx_time timestamp_ntz, "
        f"token_amount {COINS}, token_usd {PRICE}, quote_age_seconds bigint, usd_value double",
        ("w", "staking", "token", *tx(6), 12, 2, 3599, 24.0),
        ("w", "token_airdrop", "coin", *tx(8), 40, None, None, None),
        ("w", "token_airdrop", "coin", *tx(10), 5, None, None, None),
    )


def test_reward_yield(expect):
    days_at_each_balance = [
        (5, 30 * M),
        (17, 35_300_001),
        (14, 38_350_001),
        (15, 39_650_001),
    ]
    days_at_each_balance += [(9, 40_850_001), (297, 34_650_001)]
    mean_balance = sum(days * balance for days, balance in days_at_each_balance) / 366
    expect(
        "reward_yield",
        build_example_ledger(),
        f"wallet string, year int, rewards {UNITS}, mean_balance double, reward_rate double",
        ("w", 2024, 13_450_001, mean_balance, 13_450_001 / mean_balance),
    )


def test_wallet_statement(expect):
    expect(
        "wallet_statement",
        build_example_ledger(),
        f"wallet string, position bigint, txid string, tx_time timestamp_ntz, net {UNITS}, "
        f"balance {UNITS}, programs string",
        ("w", 1, *tx(1), 30 * M, 30 * M, None),
        ("w", 2, *tx(2), 7_500_001, 37_500_001, "coin_airdrop"),
        ("w", 3, *tx(3), -2_200_000, 35_300_001, "coin_airdrop"),
        ("w", 4, *tx(4), 3_250_000, 38_550_001, "staking"),
        ("w", 5, *tx(5), -200_000, 38_350_001, "staking"),
        ("w", 6, *tx(6), -200_000, 38_150_001, "staking"),
        ("w", 7, *tx(7), 1_500_000, 39_650_001, "staking"),
        ("w", 8, *tx(8), 1_200_000, 40_850_001, "token_airdrop"),
        ("w", 9, *tx(9), 0, 40_850_001, "coin_airdrop,staking,token_airdrop"),
        ("w", 10, *tx(10), -200_000, 40_650_001, "token_airdrop"),
        ("w", 11, *tx(11), -6 * M, 34_650_001, "staking"),
    )


def test_program_txs(expect):
    expect(
        "program_txs",
        build_example_ledger(),
        "program string, txid string, tx_time timestamp_ntz, role string, address string, "
        f"out_index int, watched_outputs bigint, watched_value {UNITS}",
        ("coin_airdrop", *tx(2), "coin", "airdrop", 2, 1, 90 * M),
        ("coin_airdrop", *tx(3), "coin", "airdrop", 0, 1, 2 * M),
        ("coin_airdrop", *tx(9), "coin", "airdrop", 2, 1, M),
        ("staking", *tx(4), "coin", "stake_a", 1, 2, 2 * M),
        ("staking", *tx(5), "coin", "stake_b", 1, 1, M),
        ("staking", *tx(6), "token", "stake_token", 1, 1, M),
        ("staking", *tx(7), "token", "stake_token", 2, 2, 2 * M),
        ("staking", *tx(9), "coin", "stake_a", 1, 1, M),
        ("staking", *tx(11), "coin", "stake_a", 0, 1, 5_800_000),
        ("token_airdrop", *tx(8), "coin", "tokendrop", 1, 1, M),
        ("token_airdrop", *tx(9), "coin", "tokendrop", 3, 1, M),
        ("token_airdrop", *tx(10), "coin", "tokendrop", 1, 1, M),
    )


def test_latest_saved_tx(expect):
    builder = LedgerBuilder().history(
        "a", "h,99,t", "nine,9,t", "first,010,,note", "second,10,t"
    )
    expect(
        "latest_saved_tx",
        builder.history("b", HEADER, "short,3", "signed,+4,t").history(
            "c", HEADER, None, "h, 5,t"
        ),
        "wallet string, block_id bigint, line_no bigint, tx_hash string, saved_time string",
        ("a", 10, 3, "first", ""),
        ("b", 3, 2, "short", None),
        ("c", None, None, None, None),
    )


def test_token_metadata(expect):
    builder = LedgerBuilder().wallets("w")
    builder.tx(
        1, 1, [], [("w", 1, {1: 5, 2: MAX_AMOUNT, 3: 0}), ("stranger", 1, {1: 9})]
    )
    builder.rows["multi_asset"] = [(1, b"\xaa" * 28, b""), (2, b"\x0b" * 28, b"\xffA")]
    builder.rows["ma_tx_mint"] = [(1, 1, 1, 1), (2, 1, 1, 1), (3, 3, 1, 1)]
    expect(
        "token_metadata",
        builder,
        "output_id bigint, ident bigint, wallet string, tx_id bigint, quantity decimal(20,0), "
        "policy_hex string, name_hex string, mint_route_ident bigint, mint_route string",
        (10_000, 1, "w", 1, 5, "aa" * 28, "", 1, "same"),
        (10_000, 2, "w", 1, MAX_AMOUNT, "0b" * 28, "ff41", 1, "misnamed"),
        (10_000, 3, "w", 1, 0, None, None, None, "lost"),
    )


def test_wallet_counterparties(expect):
    builder = LedgerBuilder().wallets("w").watch("p", "coin", "p")
    builder.tx(1, 1, [], [("p", 50), ("even", 5)])
    builder.tx(2, 1, [(1, 0), (1, 1)], [("w", 40), ("p", 10), ("even", 5)])
    builder.tx(3, 1, [(2, 0)], [("w", 34), *((address, 1) for address in "fedcbZ")])
    expect(
        "wallet_counterparties",
        builder.tx(4, 1, [(3, 0)], [("f", 1), ("f", 33)]),
        "wallet string, direction string, position int, counterparty string, txs bigint, "
        "is_program boolean",
        ("w", "from", 1, "p", 1, True),
        ("w", "to", 1, "f", 2, False),
        ("w", "to", 2, "Z", 1, False),
        ("w", "to", 3, "b", 1, False),
        ("w", "to", 4, "c", 1, False),
        ("w", "to", 5, "d", 1, False),
    )


def test_owner_rewards(expect):
    builder = LedgerBuilder().wallets(*"bcde").watch("p", "coin", "p")
    builder.block(1, "2024-01-31").block(2, "2024-02-01")
    builder.tx(1, 1, [], [("b", 1), ("c", 2), ("e", 4), ("p", 9), ("a", 1), ("a", 1)])
    builder.tx(2, 2, [], [("b", 8), ("d", 16), ("p", 9)])
    builder.tx(3, 9, [(1, 0), (1, 1), (1, 4)]).tx(4, 9, [(1, 5), (2, 1)])
    expect(
        "owner_rewards",
        builder.tx(5, 2, [(1, 2), (1, 3), (2, 0)]),
        f"owner string, program string, wallets bigint, payouts bigint, total {UNITS}, "
        "peak_wallets bigint",
        ("a", "p", 3, 4, 27, 2),
        ("e", "p", 1, 1, 4, 1),
    )


def test_reward_holding_time(expect):
    builder = (
        build_example_ledger()
        .block(7, "2024-01-16 13:37:59")
        .block(8, "2024-01-22 13:37:59")
    )
    builder.block(9, "2024-03-31 12:00").tx(12, 7, [(2, 0)]).tx(13, 8, [(2, 1)]).tx(
        14, 9, [(8, 0)]
    )
    expect(
        "reward_holding_time",
        builder.tx(15, 99, [(7, 0)]),
        f"program string, bucket string, outputs bigint, value {UNITS}, share double",
        ("coin_airdrop", "month", 1, 500_001, 0.5),
        ("coin_airdrop", "week", 1, 7 * M, 0.5),
        ("staking", "day", 1, 8_250_000, 0.5),
        ("staking", "unspent", 1, 1_500_000, 0.5),
        ("token_airdrop", "longer", 1, 1_200_000, 1.0),
    )


def test_unbalanced_txs(expect):
    builder = (
        LedgerBuilder()
        .tx(1, 1, [], [("a", 10)] * 4)
        .tx(2, 1, [(1, 0)], [("b", 9)], fee=1)
    )
    builder.tx(3, 1, [(1, 1), (77, 0)], [("b", 10)]).tx(4, 1, [(1, 2)], [], fee=3)
    expect(
        "unbalanced_txs",
        builder.tx(5, 1, [(1, 3)], [("b", 6), ("b", 4)], fee=2),
        f"txid string, input_value {UNITS}, output_value {UNITS}, missing_inputs bigint, "
        f"difference {UNITS}, reason string",
        (txid(1), 0, 40, 0, -40, "no_inputs"),
        (txid(3), 10, 10, 1, 0, "missing_input"),
        (txid(4), 10, 0, 0, 7, "surplus"),
        (txid(5), 10, 10, 0, -2, "shortfall"),
    )


def test_token_supply_audit(expect):
    builder, max_amount = LedgerBuilder(), MAX_AMOUNT
    unspent_outputs = [
        ("a", 1, {1: max_amount}),
        ("a", 1, {1: max_amount - 5, 3: 2}),
        ("b", 1, {1: 0}),
    ]
    builder.tx(1, 1, [], [("spent", 1, {1: 7})]).tx(2, 1, [(1, 0)], unspent_outputs)
    builder.rows["ma_tx_out"].append((999, 4, 8))
    builder.rows["multi_asset"] = [(n, bytes(28), bytes([n])) for n in (1, 2)]
    builder.rows["ma_tx_mint"] = [
        (1, 1, max_amount, 1),
        (2, 1, max_amount, 1),
        (3, 1, -5, 2),
    ]
    expect(
        "token_supply_audit",
        builder,
        f"ident bigint, known boolean, minted {UNITS}, burned {UNITS}, held {UNITS}, "
        f"holders bigint, difference {UNITS}",
        (1, True, 2 * max_amount, 5, 2 * max_amount - 5, 1, 0),
        (2, True, 0, 0, 0, 0, 0),
        (3, False, 0, 0, 2, 1, -2),
        (4, False, 0, 0, 0, 0, 0),
    )
