"""Wallet overlap and cohort retention for reward programs.

These functions take the output of :func:`chaintally.operators.programs.compute_participation`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintally.functions.times import format_month
from chaintally.operators.months import (
    fill_missing_months,
    last_ledger_month,
    with_month,
)
from chaintally.sources.ledger import Ledger


def overlap(participation: DataFrame) -> DataFrame:
    """Count shared wallets per overlapping program pair, and how many joined each program first.

    Each wallet's collected array has one entry per program, so its size is bounded by the
    watchlist. Pairing a program with itself gives its total wallet count in the same pass.
    """
    memberships = (
        participation.groupBy("wallet", "program")
        .agg(F.expr("min(tx_time) AS joined"))
        .groupBy("wallet")
        .agg(F.expr("sort_array(collect_list(struct(program, joined))) AS programs"))
    )
    pair_counts = (
        memberships.selectExpr("programs", "posexplode(programs) AS (place, a)")
        .selectExpr("a", "explode(slice(programs, place + 1, size(programs))) AS b")
        .groupBy(F.expr("a.program AS program_a"), F.expr("b.program AS program_b"))
        .agg(
            F.expr("count(*) AS common"),
            F.expr("count_if(a.joined < b.joined) AS a_first"),
            F.expr("count_if(b.joined < a.joined) AS b_first"),
        )
    )
    with_wallet_counts = pair_counts.withColumns(
        {
            "wallets_a": F.max("common").over(Window.partitionBy("program_a")),
            "wallets_b": F.max("common").over(Window.partitionBy("program_b")),
        }
    )
    return with_wallet_counts.filter("program_a != program_b").selectExpr(
        "program_a",
        "program_b",
        "wallets_a",
        "wallets_b",
        "common",
        "common / (wallets_a + wallets_b - common) AS jaccard",
        "a_first",
        "b_first",
    )


def compute_cohort_retention(ledger: Ledger, participation: DataFrame) -> DataFrame:
    """Compute monthly wallet retention per program, with cohorts defined by first active month."""
    first_month = F.min("month_no").over(Window.partitionBy("program", "wallet"))
    cohort_keys = ["program", "cohort_no"]
    active_counts = (
        with_month(participation)
        .select("program", "wallet", "month_no")
        .distinct()
        .withColumn("cohort_no", first_month)
        .groupBy(*cohort_keys, "month_no")
        .agg(F.expr("count(*) AS active"))
        .withColumn(
            "cohort_size", F.max("active").over(Window.partitionBy(*cohort_keys))
        )
    )
    filled_counts = fill_missing_months(
        active_counts, cohort_keys, ["active"], last_ledger_month(ledger)
    ).fillna(0)
    return filled_counts.withColumn("cohort", format_month("cohort_no")).selectExpr(
        "program",
        "cohort",
        "month_no - cohort_no AS months_after",
        "cohort_size",
        "active",
        "active / cohort_size AS retention",
    )
