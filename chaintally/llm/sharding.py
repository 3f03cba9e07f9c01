"""Build size-balanced shards without splitting groups, using Karmarkar-Karp differencing.

Each group starts as a k-way partition with that group in a single part. The two partitions with
the largest imbalance are merged, pairing the largest part of one with the smallest part of the
other, until one partition remains.

A single task cannot handle billions of groups, so blocks of groups are partitioned in parallel and
their parts become the items of the next level. A few blocks from each level are reserved for the
final level, giving it items of every size with which to balance the shards.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintally.llm.batches import text_bytes
from chaintally.llm.rows import numbered
from chaintally.operators.joins import lookup
from chaintally.sources.scratch import materialize_with_metric, written

BLOCK_ITEMS = 4096

_RESERVED_BLOCKS = 2
_MIN_ITEMS_PER_PART = 16


def difference(sizes: Sequence[int], num_parts: int) -> np.ndarray:
    """Assign each item to a part by the largest differencing method, breaking ties by position."""
    # Each partition lists its non-empty parts, largest first, as (size, representative item).
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, tiebreaker, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        left_unpaired = num_parts - len(right)
        right_unpaired = num_parts - len(left)
        merged = left[:left_unpaired] + right[:right_unpaired]
        for left_part, right_part in zip(
            left[left_unpaired:], reversed(right[right_unpaired:])
        ):
            merged.append((left_part[0] + right_part[0], left_part[1]))
            merges.append((right_part[1], left_part[1]))
        merged.sort(reverse=True)
        min_size = merged[-1][0] if len(merged) == num_parts else 0
        heapq.heappush(heap, (min_size - merged[0][0], tiebreaker, merged))

    assignments = np.zeros(len(sizes), np.int32)
    for part, (_, item) in enumerate(heap[0][2] if heap else []):
        assignments[item] = part
    for item, representative in reversed(merges):
        assignments[item] = assignments[representative]
    return assignments


def _partition_by_differencing(items: DataFrame, num_parts: int) -> DataFrame:
    """Partition each block of ``level, item, size, block`` rows, adding a ``part`` column."""

    def partition_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("level", "ascending"), ("item", "ascending")])
        return block.append_column(
            "part", [difference(block["size"].to_pylist(), num_parts)]
        )

    schema = "level int, item long, size long, block long, part int"
    return items.groupBy("block").applyInArrow(partition_block, schema)


def balance(
    group_sizes: DataFrame, num_shards: int, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return balanced ``item, shard`` assignments for distinct integer ``item, size`` rows."""
    block_items = max(block_items, _MIN_ITEMS_PER_PART * num_shards)
    initial_items = group_sizes.selectExpr("0 AS level", "item", "size")
    items, num_items = materialize_with_metric(written, initial_items, "count(*)")
    reserved_dfs, bundle_mappings = [], []
    while (num_blocks := math.ceil(num_items / block_items)) > _RESERVED_BLOCKS:
        items = items.withColumn(
            "block", F.pmod(F.xxhash64("level", "item"), F.lit(num_blocks))
        )
        reserved_dfs.append(
            items.filter(F.col("block") < _RESERVED_BLOCKS).drop("block")
        )
        partitioned_df = _partition_by_differencing(
            items.filter(F.col("block") >= _RESERVED_BLOCKS), num_shards
        )
        bundle_expr = f"block * {num_shards} + part AS bundle"
        bundle_mappings.append(
            written(partitioned_df.selectExpr("item", "size", bundle_expr))
        )
        items = bundle_mappings[-1].groupBy("bundle").agg(F.sum("size").alias("size"))
        items = items.selectExpr(
            f"{len(bundle_mappings)} AS level", "bundle AS item", "size"
        )
        num_items = (num_blocks - _RESERVED_BLOCKS) * num_shards

    final_block = reduce(DataFrame.unionByName, reserved_dfs, items).selectExpr(
        "*", "0L AS block"
    )
    final_assignments = written(
        _partition_by_differencing(final_block, num_shards).selectExpr(
            "level", "item", "part AS shard"
        )
    )

    def get_level_assignments(level: int) -> DataFrame:
        return final_assignments.filter(F.col("level") == level).drop("level")

    assignments = get_level_assignments(len(bundle_mappings))
    for level, mapping in reversed(list(enumerate(bundle_mappings))):
        inherited = mapping.join(assignments.toDF("bundle", "shard"), "bundle").select(
            "item", "shard"
        )
        assignments = get_level_assignments(level).unionByName(inherited)
    return assignments


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    keep_columns: Sequence[str | Column] = ("doc_id",),
    group_by: Column | None = None,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Assign each document a shard and a contiguous, zero-based slot within that shard.

    Returns ``keep_columns`` plus ``size``, ``shard`` and ``slot``. A document's size is its UTF-8
    byte length plus one. Documents with the same ``group_by`` value (the text by default) share a
    shard, and a group larger than the target shard size gets its own. Only sizes, hashes and
    ``keep_columns`` are shuffled, so include ``text`` only when writing the shards out.

    Null texts are treated as empty, null ids pass through, and each duplicate row gets its own
    slot. Ties are broken by hash. Other columns are ignored, and empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sized_df = documents.select(
        F.struct(*keep_columns).alias("kept"),
        (F.length(text_bytes()).cast("long") + 1).alias("size"),
        F.xxhash64(text_bytes() if group_by is None else group_by).alias("item"),
    )
    sized_df = written(sized_df.withColumn("tie", F.xxhash64("*")))
    group_sizes = sized_df.groupBy("item").agg(F.sum("size").alias("size"))
    assignments = balance(group_sizes, num_shards, block_items)
    sharded_df = lookup(
        sized_df, assignments, "item", spread_by="tie", sized_like=sized_df
    )
    numbered_df, _ = numbered(
        written(sharded_df.drop("item")), "shard", ["tie"], "slot"
    )
    return numbered_df.select("kept.*", "size", "shard", "slot")
