"""Find frequent items (heavy hitters) using top-k sketches merged in two stages."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of input partitions whose sketches are merged by one task.
FAN_IN = 64


def build_sketch_summaries(df: DataFrame, item: Column, support: float) -> DataFrame:
    """Return the row count (``rows``) and top items (``heaviest``) per ``FAN_IN`` partitions.

    As a fraction of the group's rows, an omitted item has a frequency below ``support / 8``, and a
    reported count has an error below ``support / 4``.
    """
    top_k = math.ceil(8 / support)
    max_tracked = math.ceil(16 / support)
    partition_group = F.expr(f"spark_partition_id() div {FAN_IN}").alias("lane")
    return (
        df.select(partition_group, item.alias("item"))
        .groupBy("lane")
        .agg(
            F.expr(f"approx_top_k(item, {top_k}, {max_tracked})").alias("heaviest"),
            F.count("*").alias("rows"),
        )
    )


def find_frequent_items(df: DataFrame, item: Column, support: float) -> DataFrame:
    """Return ``item, rows, total`` for every item in at least a ``support`` fraction of the rows.

    Runs in one pass with a fixed-size sketch per task. Sketches are merged in small groups, then
    the groups' counts are summed by item. The cutoff is ``0.75 * support``, and no item with a
    frequency below ``support / 2`` is returned.
    """
    # A sentinel row with a null item carries the total row count.
    counts_expr = "array_append(heaviest, named_struct('item', NULL, 'count', rows))"
    partial_counts = build_sketch_summaries(df, item, support).selectExpr(
        f"inline({counts_expr})"
    )
    item_counts = partial_counts.groupBy("item").agg(F.sum("count").alias("rows"))
    top_items = item_counts.orderBy(F.isnotnull("item"), F.desc("rows")).limit(
        math.ceil(2 / support) + 1
    )
    summary = top_items.selectExpr(
        "collect_list(struct(item, rows)) AS leading",
        "max(rows) FILTER (WHERE item IS NULL) AS total",
    )
    candidates = summary.selectExpr("inline(leading)", "total")
    return candidates.filter(f"item IS NOT NULL AND rows >= 0.75 * {support}D * total")
