"""Tests for the generic operators: correctness against naive implementations and skew handling."""

from __future__ import annotations

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from chaintally.operators.forests import connected_components, find_roots
from chaintally.operators.frequent import find_frequent_items, build_sketch_summaries
from chaintally.operators.increments import (
    ColumnBounds,
    prune_ledger_for_txs,
    tx_id_lower_bound,
)
from chaintally.operators.joins import (
    SaltPlan,
    fits_broadcast,
    lookup,
    repeated_lookup,
    semi_join_keys,
)
from chaintally.operators.months import fill_missing_months
from chaintally.operators.prices import with_quote
from chaintally.operators.running import with_running_aggregates
from chaintally.operators.saved_lines import marks, parse_lines
from chaintally.sources.scratch import checkpoint
from tests.ledgers import HEADER, LedgerBuilder, txid
from tests.support import sort_rows, collect_sorted, settings


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame where 50% of rows have key 0, 10% a null key, and the rest unique keys."""
    return spark.range(num_rows).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 = 1 THEN NULL ELSE id END AS key",
    )


def largest_task_share(df) -> float:
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, either_size, how):
    fact_df = make_skewed_df(spark, 500)
    lookup_df = spark.range(120).selectExpr("id % 100 AS key", "id AS tag")
    joined_df = lookup(fact_df, lookup_df, "key", how, spread_by="id")
    assert collect_sorted(joined_df) == collect_sorted(
        fact_df.join(lookup_df, "key", how), *joined_df.columns
    )


def test_lookup_distributes_hot_key_across_partitions(spark, as_if_large):
    fact_df = make_skewed_df(spark, 20_000)
    lookup_df = spark.range(20_000).selectExpr("id AS key", "id AS tag")
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert largest_task_share(fact_df.join(lookup_df, "key", "left")) > 0.5
        assert (
            largest_task_share(
                lookup(fact_df, lookup_df, "key", "left", spread_by="id")
            )
            < 0.2
        )


def test_uniform_keys_are_not_salted(spark):
    assert (
        SaltPlan.measure(
            spark.range(5000).selectExpr("id % 500 AS key"), "key"
        ).hot_hashes
        == []
    )


def test_semi_join_keys_matches_plain_semi_join(spark, either_size):
    df = make_skewed_df(spark, 300)
    keys_df = spark.range(20).toDF("key")
    assert collect_sorted(semi_join_keys(df, keys_df, 20)) == collect_sorted(
        df.join(keys_df, "key", "left_semi")
    )


def test_repeated_lookup_matches_plain_joins(spark, either_size):
    fact_df = make_skewed_df(spark, 300)
    with repeated_lookup(fact_df, "key", spread_by="id", table_rows=200) as join:
        for size in (5, 200):
            lookup_df = spark.range(size).toDF("key")
            assert collect_sorted(join(lookup_df)) == collect_sorted(
                fact_df.join(lookup_df, "key")
            )


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_match_sequential_computation(spark, either_size, inclusive):
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["a", "z", None]
    rows = [
        (rng.choice(keys), n, rng.randint(-9, 9), rng.random() < 0.1)
        for n in range(400)
    ]
    expected = []
    for _, group in groupby(sort_rows(rows), key=lambda row: row[0]):
        group = list(group)
        prefix_sums = [0, *accumulate(row[2] for row in group)]
        for position, row in enumerate(group, int(inclusive)):
            last_marked = max(
                (prior[1] for prior in group[:position] if prior[3]), default=None
            )
            expected.append(
                (row[1], prefix_sums[position], prefix_sums[-1], last_marked)
            )

    result_df = with_running_aggregates(
        spark.createDataFrame(rows, "key string, n int, amount int, marked boolean"),
        ["key"],
        ["n"],
        sums={"sum": F.col("amount")},
        maxima={"last_marked": F.expr("if(marked, n, NULL)")},
        inclusive=inclusive,
    )
    assert collect_sorted(
        result_df, "n", "sum", "sum_total", "last_marked"
    ) == sort_rows(expected)


def test_running_aggregates_distribute_hot_key_across_partitions(spark, as_if_large):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        numbered_df = with_running_aggregates(
            make_skewed_df(spark, 20_000), ["key"], ["id"], sums={"place": F.lit(1)}
        )
        assert largest_task_share(numbered_df) < 0.1


def test_find_roots_handles_long_chain_star_and_cycle(spark, either_size):
    chain = [(n, n - 1) for n in range(1, 700)]
    star = [(n, 1000) for n in range(1001, 1400)]
    cycle_with_tail = [(2000, 2001), (2001, 2002), (2002, 2000), (2003, 2002)]
    parents_df = spark.createDataFrame(
        chain + star + cycle_with_tail, "node bigint, parent bigint"
    )
    assert collect_sorted(find_roots(parents_df), "node", "root", "depth") == (
        [(n, 0, n) for n, _ in chain] + [(n, 1000, 1) for n, _ in star]
    )


def test_connected_components_match_brute_force(spark):
    rng = random.Random(2)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), (900, 900)]
    edges += [tuple(rng.sample(range(300, 600), 2)) for _ in range(170)]
    components: dict[int, set[int]] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        collect_sorted(
            connected_components(spark.createDataFrame(edges, "a int, b int"))
        )
        == expected
    )


def test_fill_missing_months_nulls_listed_columns_and_forward_fills_others(spark):
    schema = "key string, month_no int, n int, sum int"
    series_df = spark.createDataFrame([("a", 1, 5, 5), ("a", 3, 2, 7)], schema)
    filled = collect_sorted(
        fill_missing_months(series_df, ["key"], ["n"], through=F.lit(4)),
        "month_no",
        "n",
        "sum",
    )
    assert filled == [(1, 5, 5), (2, None, 5), (3, 2, 7), (4, None, 7)]


def test_with_quote_uses_latest_positive_quote_after_corrections(load, either_size):
    builder = (
        LedgerBuilder()
        .block(1, "2023-12-31")
        .block(2, "2024-01-01")
        .block(3, "2024-06-01")
    )
    builder.quote("A", "2024-01-01", "9").quote("B", "2023-01-01", "7").quote(
        "A", "2024-06-02", "8"
    )
    builder.quote("A", "2024-01-01", "2", "2024-01-03").quote(
        "A", "2024-01-01", "1", "2024-01-03"
    )
    builder.quote("A", "2024-02-01", "0").quote("A", "2024-03-01", None)
    inputs = load(builder)
    priced_df = with_quote(
        inputs.ledger.blocks.withColumn("symbol", F.lit("A")), inputs.prices
    )
    assert collect_sorted(priced_df, "block_id", "usd") == [(1, None), (2, 2), (3, 2)]


def test_watermark_is_max_unsigned_integer_after_first_line(load):
    fields = ["999", "9", "10", "-50", "x", "", " 70", "+80", "90\n", "1" * 19]
    lines = [f"h,{field},t" for field in fields]
    history_df = load(LedgerBuilder().history("w", *lines, None)).history
    assert collect_sorted(marks(history_df)) == [("w", 10)]


def test_parse_lines_normalizes_hash_formats(load):
    digest = txid(1)
    lines = [
        digest,
        digest.upper(),
        rf"\x{digest},1",
        "abcd",
        "abc",
        "zz",
        r"\x",
        HEADER,
    ]
    parsed_df = parse_lines(load(LedgerBuilder().history("w", *lines)).history)
    assert [
        row[1:] for row in collect_sorted(parsed_df, "line_no", "hex", "tx_hash")
    ] == ([(digest, digest)] * 3 + [("abcd", None)] + [(None, None)] * 4)


@pytest.mark.parametrize("low, high", [(0, 0), (-3, 7), (2**62, 2**62 + 100)])
def test_split_bounds_cover_each_id_exactly_once(low, high):
    splits = ColumnBounds(low, high).split(3)
    assert [n for bounds in splits for n in range(bounds.low, bounds.high + 1)] == [
        *range(low, high + 1)
    ]


@pytest.mark.parametrize("stretches", [7, 1000])
def test_tx_id_lower_bound_holds_from_start_block_onward(
    spark, untidy, monkeypatch, stretches
):
    monkeypatch.setattr("chaintally.operators.increments._CHAIN_STRETCHES", stretches)
    txs = collect_sorted(untidy.ledger.txs, "block_id", "tx_id")
    lower_bounds = collect_sorted(
        spark.range(-5, 250).select("id", tx_id_lower_bound(untidy.ledger, "id"))
    )
    assert all(
        bound <= tx_id
        for start, bound in lower_bounds
        for block, tx_id in txs
        if block >= start
    )
    assert len({bound for _, bound in lower_bounds}) >= 7


def test_small_batch_prunes_ledger_to_referenced_txs(worked):
    pruned_ledger = prune_ledger_for_txs(
        worked.ledger, worked.ledger.table("tx").filter("id IN (5, 6)")
    )
    assert collect_sorted(pruned_ledger.inputs, "spent_by", "tx_id") == [(5, 4), (6, 1)]
    assert {row.tx_id for row in pruned_ledger.outputs.collect()} == {1, 4, 5, 6}


def test_sketch_merge_respects_fan_in_and_preserves_counts(spark, monkeypatch):
    monkeypatch.setattr("chaintally.operators.frequent.FAN_IN", 3)
    df = spark.range(12_000, numPartitions=12)
    item_col = F.expr(
        "CASE WHEN id % 10 = 0 THEN -1 WHEN id < 1000 THEN -2 ELSE id END"
    )
    assert (
        collect_sorted(build_sketch_summaries(df, item_col, 0.05), "rows")
        == [(3000,)] * 4
    )
    assert collect_sorted(find_frequent_items(df, item_col, 0.05)) == [
        (-2, pytest.approx(900, abs=150), 12_000),
        (-1, pytest.approx(1200, abs=150), 12_000),
    ]


def test_fits_broadcast_is_false_for_size_estimate_with_thousands_of_digits(spark):
    df = spark.range(2, numPartitions=1)
    for _ in range(13):
        df = checkpoint(df.join(df.toDF("other"), F.expr("id = other")).select("id"))
    assert not fits_broadcast(df)
