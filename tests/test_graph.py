"""Tests for the graph analyses, using synthetic ledgers with a known structure."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from chaintally.operators.joins import estimate_size_bytes
from chaintally.plans.graph import communities
from chaintally.plans.graph import queries as graph_queries
from chaintally.plans.graph.communities import find_communities, get_tx_parties
from chaintally.plans.graph.distance import distances
from chaintally.plans.graph.owners import clusters
from chaintally.plans.graph.payments import PaymentGraph
from chaintally.plans.graph.rank import compute_page_rank
from chaintally.plans.graph.similarity import find_similar_pairs
from chaintally.plans.graph.tracing import trace_lineage, trace_forward
from chaintally.sources.tables import KeyedTable
from tests.ledgers import LedgerBuilder
from tests.support import STATEMENTS, query_rows, assert_matches_sql, collect_sorted


def build_payments_ledger(payments) -> LedgerBuilder:
    """Build a ledger from (payer, payee) pairs, funding each payment with its own output."""
    builder = LedgerBuilder()
    for index, (payer, payee) in enumerate(payments):
        builder.tx(2 * index, 1, [], [(payer, 1)])
        builder.tx(2 * index + 1, 1, [(2 * index, 0)], [(payee, 1)])
    return builder


def test_clusters_co_spending_addresses_except_in_claims(load):
    builder = (
        LedgerBuilder()
        .watch("p", "coin", "p")
        .tx(1, 1, [], [(name, 1) for name in "cbbacdp"])
    )
    builder.tx(2, 1, [(1, 0), (1, 1)]).tx(3, 1, [(1, 2), (1, 3)]).tx(
        4, 1, [(1, 4), (1, 5), (1, 6)]
    )
    inputs = load(builder)
    assert collect_sorted(clusters(inputs.ledger, inputs.watchlist)) == [
        *((name, "a", 3) for name in "abc"),
        ("d", "d", 1),
        ("p", "p", 1),
    ]


def test_page_rank_single_iteration(load):
    graph = PaymentGraph.of(
        load(build_payments_ledger(["ab", "ab", "ab", "ac"])).ledger
    )
    base_rank = 0.15 / 3 + 0.85 * (2 / 3) / 3
    assert collect_sorted(compute_page_rank(graph, iterations=1)) == [
        ("a", pytest.approx(base_rank), 0, 2),
        ("b", pytest.approx(base_rank + 0.85 * 0.75 / 3), 1, 0),
        ("c", pytest.approx(base_rank + 0.85 * 0.25 / 3), 1, 0),
    ]


def test_detects_known_communities_despite_hub_and_program_addresses(load, either_size):
    rng = random.Random(3)
    groups = [[f"c{group_id}-{n}" for n in range(8)] for group_id in range(6)]
    addresses = [member for group in groups for member in group]
    payments = [rng.sample(group, 2) for group in groups for _ in range(60)]
    payments += [rng.sample(addresses, 2) for _ in range(20)]
    payments += [(member, "hub") for member in addresses] + [
        ("treasury", m) for m in addresses[:11]
    ]
    builder = build_payments_ledger([*payments, ("treasury", "loner")]).watch(
        "p", "coin", "treasury"
    )
    inputs = load(builder)
    communities_df = find_communities(PaymentGraph.of(inputs.ledger), inputs.watchlist)
    rows = {row.address: row for row in communities_df.collect()}

    assert rows.keys() == {*addresses, "hub", "loner"}
    for group, rewarded_count in zip(groups, [8, 3, 0, 0, 0, 0]):
        assert {rows[member].community for member in group} == {group[0]}
        assert rows[group[0]].rewarded_members == rewarded_count
        assert rows[group[0]].internal_share > 0.7
    assert tuple(rows["loner"]) == ("loner", "loner", 1, 1, None)


def test_sample_communities_have_high_modularity(spark, sample_data):
    data_dir = f"{sample_data}/sf0.01"
    communities_df = graph_queries.payment_communities(spark, data_dir)
    community = dict(collect_sorted(communities_df, "address", "community"))
    volumes, internal_weight = Counter(), 0
    for src, dst, weight in query_rows(data_dir, "FROM payment_edges"):
        if src in community and dst in community:
            volumes[community[src]] += weight
            volumes[community[dst]] += weight
            internal_weight += 2 * weight * (community[src] == community[dst])
    expected_share = sum((volume / volumes.total()) ** 2 for volume in volumes.values())
    assert internal_weight / volumes.total() - expected_share > 0.3


def test_distances_on_long_chain_with_shortcut(load):
    chain = [(f"a{n}", f"a{n + 1}") for n in range(600)]
    builder = build_payments_ledger([*chain, ("a10", "a500"), ("x", "y"), ("y", "x")])
    inputs = load(
        builder.watch("p", "coin", "a0").wallets("a0", "a499", "a500", "a600", "x")
    )
    assert collect_sorted(
        distances(PaymentGraph.of(inputs.ledger), inputs.wallets, inputs.watchlist)
    ) == [
        ("p", "a0", 0, None),
        ("p", "a499", 499, "a498"),
        ("p", "a500", 11, "a10"),
        ("p", "a600", 111, "a599"),
    ]


def build_wide_tx_ledger() -> LedgerBuilder:
    """Build a ledger that mixes single payments with txs that have many payers and payees."""
    rng = random.Random(5)
    addresses = [f"a{n}" for n in range(600)]
    builder = build_payments_ledger(rng.sample(addresses, 2) for _ in range(600))
    for tx_id in range(2000, 2030, 2):
        payers, payees = (rng.sample(addresses, rng.randint(5, 25)) for _ in range(2))
        builder.tx(tx_id, 1, [], [(payer, 1) for payer in payers])
        spends = [(tx_id, index) for index in range(len(payers))]
        builder.tx(tx_id + 1, 1, spends, [(payee, 1) for payee in payees + payers[:2]])
    return (
        builder.wallets(*addresses)
        .watch("p", "coin", *addresses[:3])
        .watch("q", "coin", payers[0])
    )


def test_relay_nodes_reduce_edge_count_and_preserve_distances(load):
    inputs = load(build_wide_tx_ledger())
    graph = PaymentGraph.of(inputs.ledger)
    assert graph.relayed_edges().count() < graph.direct_edges().count() / 3
    distances_df = distances(graph, inputs.wallets, inputs.watchlist)
    assert (
        assert_matches_sql(
            distances_df, inputs.ledger_path, STATEMENTS["program_distance"]
        )
        > 500
    )


def test_community_stats_for_wide_txs_match_direct_payment_edges(load):
    inputs = load(build_wide_tx_ledger())
    rows = find_communities(PaymentGraph.of(inputs.ledger), inputs.watchlist).collect()
    members = defaultdict(list)
    for row in rows:
        members[row.community, row.community_size].append(row.address)
    assert all(key == (min(group), len(group)) for key, group in members.items())
    community = {row.address: row.community for row in rows}
    volume = Counter()
    internal_weight = Counter()
    for *endpoints, weight in query_rows(inputs.ledger_path, "FROM payment_edges"):
        if set(endpoints) <= community.keys():
            for node in endpoints:
                volume[community[node]] += weight
                internal_weight[community[node]] += weight * (
                    community[endpoints[0]] == community[endpoints[1]]
                )
    shares = {
        row.community: row.internal_share for row in rows if row.community in volume
    }
    assert shares == pytest.approx(
        {name: internal_weight[name] / volume[name] for name in volume}
    )


def test_payout_does_not_link_recipients_regardless_of_funder_count(load):
    builder = LedgerBuilder().watch("p", "coin", *"ABCDE")
    for size in (4, 5):
        builder.tx(size, 1, [], [(funder, 9) for funder in "ABCDE"[:size]])
        outputs = [(f"s{size}-{n}", 1) for n in range(10)]
        builder.tx(10 + size, 1, [(size, index) for index in range(size)], outputs)
    inputs = load(builder)
    communities_df = find_communities(PaymentGraph.of(inputs.ledger), inputs.watchlist)
    assert [row[2:] for row in collect_sorted(communities_df)] == [(1, 1, None)] * 20


def test_tx_weight_equals_payer_count_times_payee_count(spark):
    sizes = range(1, 9)
    rows = [(size, node < size, node) for size in sizes for node in range(2 * size + 1)]
    parties_df = get_tx_parties(
        spark.createDataFrame(rows, "tx_id long, is_spend boolean, node long")
    )
    weights = collect_sorted(
        parties_df.filter("pays = 1").groupBy("tx_id").sum("payments")
    )
    assert weights == [(size, size * (size + 1)) for size in sizes]


def test_community_detection_iterates_while_modularity_improves(spark, monkeypatch):
    modularities = [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.45, 0.9]

    def fake_profiles(edges, state):
        return spark.sql(f"SELECT {modularities[state]}D AS inside, 0 AS volume")

    monkeypatch.setattr(communities, "_profiles", fake_profiles)
    monkeypatch.setattr(communities, "_ties", lambda parties, state: None)
    monkeypatch.setattr(communities, "_merge", lambda edges, state, weight: state)
    monkeypatch.setattr(
        communities, "_move", lambda edges, state, weight, step: state + 1
    )
    assert communities._optimise_modularity(None, 0, 1, 0.001)[0] == 5


def test_hop_cost_stays_bounded_on_bidirectional_chain(spark, load, monkeypatch):
    original_upsert = KeyedTable.upsert
    sizes = []
    upserted_dfs = []

    def spy_upsert(table, df, label):
        sizes.append(estimate_size_bytes(df))
        upserted_dfs.append(original_upsert(table, df, label))
        return upserted_dfs[-1]

    monkeypatch.setattr(KeyedTable, "upsert", spy_upsert)
    chain = [(f"a{n}", f"a{n + 1}") for n in range(12)]
    builder = build_payments_ledger(chain + [pair[::-1] for pair in chain])
    inputs = load(builder.watch("p", "coin", "a0").wallets("a12"))
    distances_df = distances(
        PaymentGraph.of(inputs.ledger), inputs.wallets, inputs.watchlist
    )
    assert collect_sorted(distances_df) == [("p", "a12", 12, "a11")]
    assert len(sizes) > 10 and sizes[-1] < 100 * sizes[2]
    assert max(df.count() for df in upserted_dfs) == 1


def test_lineage_follows_thousands_of_change_outputs(load, either_size):
    builder = (
        LedgerBuilder().watch("p", "coin", "treasury").tx(0, 1, [], [("treasury", 9)])
    )
    for tx_id in range(1, 5000):
        builder.tx(tx_id, 1, [(tx_id - 1, 0)], [("treasury", 9)])
    inputs = load(builder)
    lineage = collect_sorted(
        trace_lineage(inputs.ledger, inputs.watchlist), "tx_id", "root_tx_id", "depth"
    )
    assert lineage == [(tx_id, 0, tx_id) for tx_id in range(5000)]


@pytest.mark.parametrize("spends", [1, 6])
def test_tracing_conserves_total_value(untidy, untidy_dir, spends):
    seeds = query_rows(
        untidy_dir, "SELECT value FROM distributed WHERE program = 'coin_airdrop'"
    )
    traced_df = trace_forward(untidy.ledger, untidy.watchlist, spends=spends)
    total = sum(row.traced for row in traced_df.collect())
    assert total == pytest.approx(sum(float(value) for (value,) in seeds), rel=1e-12)


@pytest.mark.parametrize("threshold", [Fraction(1, 4), Fraction(2, 5), Fraction(1)])
def test_similar_pairs_match_brute_force_jaccard(load, threshold):
    rng = random.Random(4)
    tx_sets = {
        f"w{n:02}": {0, *rng.sample(range(1, 18), rng.randint(2, 13))}
        for n in range(70)
    }
    tx_sets["copy"] = max(tx_sets.values(), key=len)
    outputs_by_tx = defaultdict(list)
    for wallet, tx_ids in tx_sets.items():
        for tx_id in [*tx_ids, 0]:
            outputs_by_tx[tx_id].append((wallet, 1))
    builder = LedgerBuilder().wallets(*tx_sets)
    for tx_id, outputs in outputs_by_tx.items():
        builder.tx(tx_id, 1, [], outputs)
    inputs = load(builder)
    assert collect_sorted(
        find_similar_pairs(inputs.ledger, inputs.wallets, threshold)
    ) == [
        (
            a,
            b,
            len(tx_sets[a] & tx_sets[b]),
            len(tx_sets[a] & tx_sets[b]) / len(tx_sets[a] | tx_sets[b]),
        )
        for a, b in combinations(
            sorted(name for name in tx_sets if len(tx_sets[name]) >= 5), 2
        )
        if len(tx_sets[a] & tx_sets[b]) >= threshold * len(tx_sets[a] | tx_sets[b])
    ]
