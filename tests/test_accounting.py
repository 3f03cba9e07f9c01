from __future__ import annotations

from collections import Counter, defaultdict, deque
from datetime import date, datetime

from chaintally.plans.accounting import coin, tokens
from chaintally.plans.valuation.fifo import compute_realized_gains
from chaintally.plans.valuation.income import write_income_statements
from tests.ledgers import LedgerBuilder, txid
from tests.support import query_rows, contents, read_csv_rows, sort_rows, collect_sorted


def totals(rows) -> dict:
    totals_by_key = Counter()
    for *key, amount in rows:
        totals_by_key[tuple(key)] += int(amount)
    return {key: amount for key, amount in totals_by_key.items() if amount}


def test_net_coin_reconciles_with_unspent_outputs(untidy, untidy_dir):
    net_flows_df = coin.net_coin_by_address(untidy.ledger).selectExpr(
        "address", "received - spent"
    )
    utxos = query_rows(untidy_dir, "SELECT address, value FROM unspent_outputs")
    assert totals(net_flows_df.collect()) == totals(utxos)


def test_net_token_flows_reconcile_with_holdings(untidy):
    net_flows = collect_sorted(
        tokens.compute_net_token_flows(untidy.ledger, untidy.wallets),
        "wallet",
        "ident",
        "net",
    )
    holdings = collect_sorted(
        tokens.compute_holdings(untidy.ledger, untidy.wallets),
        "wallet",
        "ident",
        "quantity",
    )
    assert totals(net_flows) == totals(holdings)


def test_balance_excludes_txs_at_cutoff(worked):
    balances_df = coin.compute_balances_as_of(
        worked.ledger, worked.wallets, datetime(2024, 2, 1)
    )
    assert collect_sorted(balances_df) == [
        ("w", 8, 35_300_001, datetime(2024, 1, 10, 8))
    ]


def test_statements_are_written_in_order(untidy, either_size, tmp_path):
    statements_df = coin.write_statements(untidy, str(tmp_path))
    header, rows = read_csv_rows(tmp_path / "statements")
    assert header == statements_df.columns
    assert [(row[0], int(row[1])) for row in rows] == collect_sorted(
        statements_df, "wallet", "position"
    )


def test_fee_is_prorated_by_input_value(load):
    builder = (
        LedgerBuilder()
        .wallets("w")
        .block(1, "2024-01-01")
        .watch("p", "coin", "treasury")
    )
    builder.tx(1, 1, [], [("w", 300), ("other", 100), ("w", 50)])
    builder.tx(2, 1, [(1, 0), (1, 1)], [("treasury", 360)], fee=40).tx(
        3, 1, [(1, 2)], [], fee=50
    )
    inputs = load(builder)
    fees_df = coin.compute_monthly_fees(inputs.ledger, inputs.wallets, inputs.watchlist)
    assert collect_sorted(fees_df) == [("w", "2024-01", 2, 80.0, 1, 30.0)]


def test_disposal_consumes_oldest_lot_first(load):
    builder = LedgerBuilder().wallets("w").quote("COIN", "2024-01-02", "2")
    builder.block(1, "2024-01-01").block(2, "2024-01-03").block(3, "2024-01-11")
    builder.tx(1, 1, [], [("w", 2_000_000)]).tx(2, 2, [], [("w", 3_000_000)])
    builder.tx(3, 3, [(2, 0)], [("other", 3_000_000)]).quote("COIN", "2024-01-10", "5")
    inputs = load(builder)
    assert collect_sorted(
        compute_realized_gains(inputs.ledger, inputs.wallets, inputs.prices)
    ) == [
        ("w", txid(3), txid(1), date(2024, 1, 11), 2_000_000, 10, None, 10.0),
        ("w", txid(3), txid(2), date(2024, 1, 11), 1_000_000, 8, 2.0, 5.0),
    ]


def test_realized_gains_match_reference_fifo_queue(untidy, untidy_dir, as_if_large):
    wallet_txs = query_rows(
        untidy_dir, "SELECT tx_time, tx_id, wallet, txid, net::HUGEINT FROM wallet_txs"
    )
    lots, expected = defaultdict(deque), []
    for *_, wallet, tx_hash, net in sorted(wallet_txs):
        if net > 0:
            lots[wallet].append((tx_hash, net))
    for *_, wallet, tx_hash, net in sorted(wallet_txs):
        while net < 0 and lots[wallet]:
            acquisition_hash, remaining = lots[wallet].popleft()
            units = min(remaining, -net)
            expected.append((wallet, tx_hash, acquisition_hash, units))
            net += units
            if remaining > units:
                lots[wallet].appendleft((acquisition_hash, remaining - units))
    gains_df = compute_realized_gains(untidy.ledger, untidy.wallets, untidy.prices)
    actual = collect_sorted(
        gains_df, "wallet", "disposal_txid", "acquisition_txid", "units"
    )
    assert actual == sort_rows(expected)


def test_rerun_overwrites_only_target_year_partition(untidy, tmp_path):
    write_income_statements(untidy, str(tmp_path))
    dir_2023, dir_2024 = (
        tmp_path / f"reward_income/year={year}" for year in (2023, 2024)
    )
    files_2023 = contents(dir_2023)
    files_2024 = contents(dir_2024)
    statement = read_csv_rows(dir_2024)
    write_income_statements(untidy, str(tmp_path), 2024)
    assert contents(dir_2023) == files_2023
    assert not contents(dir_2024).keys() & files_2024.keys()
    assert [row[:3] for row in read_csv_rows(dir_2024)[1]] == [
        row[:3] for row in statement[1]
    ]
