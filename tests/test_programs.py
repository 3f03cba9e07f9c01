"""Tests for program analyses and audits, using small cases with hand-computed results."""

from __future__ import annotations

from collections import Counter

import pytest

from chaintally import Inputs
from chaintally.operators.programs import (
    STAKING,
    only,
    compute_participation,
    payouts,
    watched_outputs,
)
from chaintally.plans.audits import airdrops, payout_checks
from chaintally.plans.programs import participants, payout_stats
from chaintally.plans.programs.discovery import find_likely_distributors
from chaintally.plans.programs.inference import propose_rules
from chaintally.plans.programs.queries import program_rule_inference
from tests.ledgers import BADGE_POLICY, LedgerBuilder, txid
from tests.support import collect_sorted


def build_distribution_ledger(
    program: str, schedule: dict[str, dict[str, int]]
) -> LedgerBuilder:
    """Build a ledger with one treasury payout tx per scheduled date in 2024, numbered from 1."""
    builder = (
        LedgerBuilder()
        .watch(program, "coin", "treasury")
        .tx(0, 0, [], [("treasury", 10**6)])
    )
    balance = 10**6
    for tx_id, (day, amounts) in enumerate(schedule.items(), 1):
        balance -= sum(amounts.values())
        builder.block(tx_id, f"2024-{day}").wallets(*amounts)
        builder.tx(
            tx_id, tx_id, [(tx_id - 1, 0)], [("treasury", balance), *amounts.items()]
        )
    return builder


def get_payouts(inputs: Inputs):
    return payouts(inputs.ledger, inputs.wallets, inputs.watchlist)


def test_skipped_month_appears_in_schedule_gap_and_cohort_reports(load):
    schedule = {
        "01-15": {"a": 5, "b": 6},
        "03-15": {"a": 7},
        "03-16": {"a": 1},
        "04-15": {"b": 2},
    }
    inputs = load(build_distribution_ledger("coin_airdrop", schedule))
    monthly_df = airdrops.check_schedule(inputs.ledger, inputs.watchlist)
    assert collect_sorted(
        monthly_df, "month", "txs", "recipients", "total", "status"
    ) == [
        ("2024-01", 1, 2, 11, "on_time"),
        ("2024-02", 0, 0, 0, "missing"),
        ("2024-03", 2, 1, 8, "off_day"),
        ("2024-04", 1, 1, 2, "on_time"),
    ]
    assert collect_sorted(payout_stats.find_payout_gaps(get_payouts(inputs))) == [
        ("a", "2024-02", "2024-02", 1, 5, 8),
        ("b", "2024-02", "2024-03", 2, 6, 2),
    ]
    participation_df = compute_participation(
        inputs.ledger, inputs.wallets, inputs.watchlist
    )
    cohorts_df = participants.compute_cohort_retention(inputs.ledger, participation_df)
    assert collect_sorted(cohorts_df, "months_after", "retention") == [
        (0, 1),
        (1, 0),
        (2, 0.5),
        (3, 0.5),
    ]


def test_eligibility_uses_badge_holdings_just_before_distribution(load):
    builder = build_distribution_ledger(
        "token_airdrop", {"02-01": {"keeper": 1, "buyer": 1}}
    )
    builder.rule("token_airdrop", "coin", "net_coin", policy=BADGE_POLICY).block(
        9, "2024-01-01"
    )
    builder.rows["multi_asset"].append((4, BADGE_POLICY, b""))
    builder.tx(10, 9, [], [("keeper", 1, {4: 2}), ("seller", 1, {4: 1})])
    inputs = load(builder.tx(11, 1, [(10, 1)], [("buyer", 1, {4: 1})]))
    assert collect_sorted(
        airdrops.check_eligibility(inputs.ledger, inputs.watchlist, inputs.rules)
    ) == [
        ("2024-02", "buyer", 0, 1, "paid_non_holder"),
        ("2024-02", "keeper", 2, 1, "paid_holder"),
        ("2024-02", "seller", 1, 0, "unpaid_holder"),
    ]


def test_check_funding_classifies_payouts_by_funding_source(load):
    builder = build_distribution_ledger("p", {"01-01": {"w": 10}}).tx(
        9, 1, [], [("treasury", 5)]
    )
    builder.tx(2, 1, [(9, 0)], [("treasury", 1), ("w", 10)])
    builder.tx(3, 1, [], [("treasury", 1), ("w", 10)])
    inputs = load(builder.tx(4, 1, [(77, 0)], [("treasury", 1), ("w", 10)]))
    funding_df = payout_checks.check_funding(
        inputs.ledger, inputs.watchlist, get_payouts(inputs)
    )
    verdicts = [verdict for _, verdict in collect_sorted(funding_df, "txid", "verdict")]
    assert verdicts == ["funded", "partly_funded", "third_party", "unknown"]


def test_exactly_ten_times_median_is_not_an_outlier(load):
    amounts = [9, 10, 99, 101, 1000, 1001]
    inputs = load(
        build_distribution_ledger(
            "p", {f"01-1{n}": {"w": amount} for n, amount in enumerate(amounts)}
        )
    )
    outliers_df = payout_checks.find_outliers(get_payouts(inputs))
    assert collect_sorted(outliers_df, "amount", "median", "direction") == [
        (9, 100, "low"),
        (1001, 100, "high"),
    ]


def test_vote_counts_only_toward_next_claim(load, either_size):
    builder = (
        LedgerBuilder().wallets("w").block(1, "2024-01-01").tx(0, 1, [], [("w", 5)] * 9)
    )
    builder.watch(STAKING, "token", "claim").watch(STAKING, "coin", "vote")
    for tx_id, address in enumerate(
        ["claim", "vote", "vote", "claim", "claim", "vote"], 1
    ):
        builder.tx(tx_id, 1, [(0, tx_id)], [(address, 5)])
    inputs = load(builder)
    claims_df = payout_checks.match_claims_to_votes(
        inputs.ledger, inputs.wallets, inputs.watchlist
    )
    assert collect_sorted(
        claims_df, "txid", "vote_txid", "votes_since_claim", "status"
    ) == [
        (txid(1), None, 0, "never_voted"),
        (txid(4), txid(3), 2, "voted"),
        (txid(5), txid(3), 0, "no_new_vote"),
    ]


def test_distributor_discovery_excludes_watchlisted_addresses(load):
    recipients = {"01-05": "abcd", "02-05": "abef", "03-09": "aghi", "04-05": "abc"}
    inputs = load(
        build_distribution_ledger(
            "p", {day: dict.fromkeys(names, 1) for day, names in recipients.items()}
        )
    )
    assert (
        collect_sorted(find_likely_distributors(inputs.ledger, inputs.watchlist)) == []
    )
    candidates_df = find_likely_distributors(
        inputs.ledger, only(inputs.watchlist, "another")
    )
    assert collect_sorted(candidates_df) == [("treasury", 3, 3, 9, 2 / 9, 5, 2 / 3)]


def test_proposes_rule_for_unlisted_token_address(load):
    builder = LedgerBuilder().watch("new", "coin", "coins")
    builder.tx(0, 1, [], [("coins", 10_000), ("tokens", 5, {7: 1000})])
    for n in range(1, 9):
        change_outputs = [
            ("coins", 10_000 - 100 * n),
            ("tokens", 5, {7: 1000 - 10 * n}),
        ]
        builder.tx(
            n,
            1,
            [(n - 1, 0), (n - 1, 1)],
            [*change_outputs, (f"user{n}", 90, {7: 10})],
            fee=10,
        )
        builder.tx(100 + n, 1, [], [("voter", 50)]).tx(
            200 + n, 1, [(100 + n, 0)], [("coins", 50)]
        )
    inputs = load(builder)
    proposals_df = propose_rules(inputs.ledger, inputs.watchlist)
    assert collect_sorted(
        proposals_df, "address", "listed", "role", "measure", "asset_ident"
    ) == [
        ("coins", True, "coin", "net_coin", None),
        ("tokens", False, "token", "largest_token", 7),
    ]


@pytest.mark.parametrize("recipients", [2, 3, 100])
def test_proposes_co_funding_treasury_but_not_batch_payout_recipients(load, recipients):
    builder = LedgerBuilder().watch("new", "coin", "coins")
    builder.tx(0, 1, [], [("coins", 10**6), ("tokens", 5, {7: 10**6})])
    for n in range(1, 21):
        balance = 10**6 - n * recipients
        payments = [(f"user{user}", 1, {7: 1}) for user in range(recipients)]
        builder.tx(
            n,
            1,
            [(n - 1, 0), (n - 1, 1)],
            [("coins", balance), ("tokens", 5, {7: balance}), *payments],
        )
    inputs = load(builder)
    proposals_df = propose_rules(inputs.ledger, inputs.watchlist)
    assert collect_sorted(proposals_df, "address", "role") == [
        ("coins", "coin"),
        ("tokens", "token"),
    ]


def test_inference_recovers_held_out_program_addresses(spark, sample_data):
    inputs = Inputs.in_folder(spark, f"{sample_data}/sf0.1")
    staking_df = only(inputs.watchlist, STAKING)
    output_counts = (
        watched_outputs(inputs.ledger, staking_df).groupBy("address").count().collect()
    )
    seed_df = staking_df.filter(
        staking_df.address == max(output_counts, key=lambda row: row["count"]).address
    )
    assert collect_sorted(
        propose_rules(inputs.ledger, seed_df), "address", "role"
    ) == collect_sorted(staking_df, "address", "role")


def test_inferred_rules_agree_with_manual_rules(spark, sample_data):
    proposals = program_rule_inference(spark, f"{sample_data}/sf0.01").collect()
    verdicts = Counter(row.verdict for row in proposals)
    assert verdicts["new"] > 0
    assert (
        verdicts["confirmed"] >= 0.9 * (verdicts["confirmed"] + verdicts["differs"]) > 0
    )
