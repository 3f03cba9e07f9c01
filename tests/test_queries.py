"""Compare each catalog query with its reference SQL on very different ledgers."""

from __future__ import annotations

import pytest

from chaintally.catalog import get_all_queries
from tests.support import STATEMENTS, assert_matches_sql

QUERIES = get_all_queries()

# Approximations, models and heuristics have no exact expected result and are tested separately.
QUERIES_WITHOUT_SQL = {
    "address_month_index",
    "approx_busy_addresses",
    "approx_program_reach",
    "approx_reward_quantiles",
    "next_airdrop_forecast",
    "participant_churn",
    "payment_communities",
    "program_rule_inference",
    "program_tx_classifier",
    "wallet_segments",
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_sample_ledger(spark, sample_data, name):
    data_dir = f"{sample_data}/sf0.001"
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, STATEMENTS[name])


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_dirty_ledger_with_large_scale_plan(
    spark, as_if_large, untidy_dir, name
):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, untidy_dir), untidy_dir, STATEMENTS[name]
        )
        > 0
    )
