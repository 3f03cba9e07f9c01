"""Tests that compare sketch-based estimates with exact results."""

from __future__ import annotations

from pathlib import Path

import pytest

from chaintally import Inputs
from chaintally.plans.sketches import queries
from chaintally.plans.sketches.busy import find_frequent_addresses
from chaintally.plans.sketches.month_index import MonthIndex
from chaintally.plans.sketches.quantiles import QUANTILES, compute_yearly_quantiles
from chaintally.plans.sketches.reach import reach_by_period, save_reach
from tests.ledgers import MAX_AMOUNT
from tests.support import query_rows, collect_sorted


@pytest.fixture(params=["sample", "untidy"])
def folder(request, sample_data, untidy_dir) -> str:
    return f"{sample_data}/sf0.1" if request.param == "sample" else untidy_dir


def test_reach_is_within_five_percent(spark, folder, tmp_path):
    exact = query_rows(
        folder,
        """SELECT program, period, count(*), count(DISTINCT address) FROM (
               SELECT *, unnest([month, left(month, 4), 'all']) AS period
               FROM program_tx_ids JOIN dated USING (tx_id) JOIN tx_out USING (tx_id)
               ANTI JOIN watchlist USING (program, address)) GROUP BY ALL""",
    )
    estimated = collect_sorted(
        save_reach(Inputs.in_folder(spark, folder), str(tmp_path))
    )
    assert estimated == [
        (*key, pytest.approx(n, rel=0.05, abs=2)) for *key, n in sorted(exact)
    ]
    assert (
        collect_sorted(
            reach_by_period(spark.read.parquet(f"{tmp_path}/reach_sketches"))
        )
        == estimated
    )


def assert_quantiles(row, amounts: list) -> None:
    count = len(amounts)
    assert (row.payouts, row.smallest, row.largest) == (
        count,
        min(amounts),
        max(amounts),
    )
    assert row.p10 <= row.p50 <= row.p90 <= row.p99
    for name, probability in QUANTILES.items():
        assert row[name] in amounts
        assert (
            sum(amount < row[name] for amount in amounts)
            <= (probability + 0.005) * count + 1
        )
        assert (
            sum(amount <= row[name] for amount in amounts)
            >= (probability - 0.005) * count - 1
        )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    groups = query_rows(
        folder, "SELECT program, year(tx_time), list(amount) FROM payouts GROUP BY ALL"
    )
    estimated = sorted(queries.approx_reward_quantiles(spark, folder).collect())
    for row, (program, year, amounts) in zip(estimated, sorted(groups), strict=True):
        assert (row.program, row.year) == (program, year)
        assert_quantiles(row, amounts)


def test_quantiles_handle_amounts_beyond_double_precision(spark):
    payouts_df = spark.range(1000).selectExpr(
        "'p' AS program",
        "TIMESTAMP_NTZ'2024-01-01' AS tx_time",
        "id AS tx_id",
        f"CAST({MAX_AMOUNT} - id AS decimal(38,0)) AS amount",
    )
    assert_quantiles(
        compute_yearly_quantiles(payouts_df).first(),
        [MAX_AMOUNT - n for n in range(1000)],
    )


def assert_heavy_hitters(
    heavy_hitters: list[tuple], exact_counts: dict[str, int]
) -> None:
    total = sum(exact_counts.values())
    assert {addr for addr, n in exact_counts.items() if n >= 0.002 * total} <= {
        row[0] for row in heavy_hitters
    }
    for address, estimate, total_outputs in heavy_hitters:
        assert exact_counts[address] >= 0.001 * total
        assert abs(estimate - exact_counts[address]) <= 0.001 * total
        assert total_outputs == total


def test_approx_busy_addresses_finds_heavy_hitters(spark, folder):
    exact_counts = dict(
        query_rows(folder, "SELECT address, count(*) FROM tx_out GROUP BY address")
    )
    assert_heavy_hitters(
        collect_sorted(queries.approx_busy_addresses(spark, folder)), exact_counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, worked):
    address_expr = "if(id % 500 < 100, 'busy' || id % 500, if(id % 1100 = 777, 'middling', string(id)))"
    outputs_df = spark.range(300_000).selectExpr(
        "id", "id AS tx_id", "0 AS index", f"{address_expr} AS address", "1 AS value"
    )
    heavy_hitters = collect_sorted(
        find_frequent_addresses(worked.ledger.replacing(tx_out=outputs_df))
    )
    assert_heavy_hitters(
        heavy_hitters, dict(outputs_df.groupBy("address").count().collect())
    )


def test_month_index_has_no_false_negatives_and_few_false_positives(spark, folder):
    expected = set(
        query_rows(folder, "SELECT wallet, month FROM wallet_txs WHERE receives")
    )
    ((total_pairs,),) = query_rows(
        folder,
        """SELECT count(DISTINCT month) * (SELECT count(*) FROM wallets)
           FROM tx_out JOIN dated USING (tx_id)""",
    )
    actual = collect_sorted(queries.address_month_index(spark, folder))
    assert len(actual) == len(set(actual)) and expected <= set(actual)
    assert len(actual) - len(expected) <= 0.02 * (total_pairs - len(expected))


def test_month_index_is_under_ten_percent_of_raw_address_size(
    spark, sample_data, tmp_path
):
    folder = f"{sample_data}/sf0.1"
    MonthIndex.build(Inputs.in_folder(spark, folder).ledger, str(tmp_path))
    address_months = query_rows(
        folder, "SELECT DISTINCT address, month FROM tx_out JOIN dated USING (tx_id)"
    )
    index_bytes = sum(path.stat().st_size for path in Path(tmp_path).rglob("*.parquet"))
    assert index_bytes < 0.1 * sum(len(address) for address, _ in address_months)
