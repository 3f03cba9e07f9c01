"""Summarize a batch's ids as a few narrow ranges for Parquet file and page skipping."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintally.operators.joins import estimate_size_bytes

MOST_RANGES = 128
# Allow about one range per Parquet page; more would not skip any additional data.
BYTES_PER_RANGE = 2**20

_NUM_ID_BUCKETS = 2**14
# Each range adds per-row filter cost. A large batch may cover this fraction more ids to use fewer.
_SLACK = 0.25


def is_worth_pruning(table: DataFrame) -> bool:
    """Return whether a table is large enough to benefit from range pruning."""
    return estimate_size_bytes(table) >= 2 * BYTES_PER_RANGE


@dataclass(frozen=True)
class IdRanges:
    """Ascending ranges covering a set of ids. They may include extra ids but never miss one."""

    bounds: list[tuple[int, int]]

    @classmethod
    def of(
        cls, rows: DataFrame, ids: str | Column, target_table: DataFrame
    ) -> IdRanges:
        """Build ranges covering the ``ids`` in ``rows``, splitting at the widest gaps."""
        max_ranges = int(
            min(estimate_size_bytes(target_table) / BYTES_PER_RANGE, MOST_RANGES)
        )
        ids_df = rows.select(ids).toDF("id").filter("id IS NOT NULL")
        min_max_exprs = [F.min("id").alias("low"), F.max("id").alias("high")]
        low, high, count = ids_df.agg(*min_max_exprs, F.count("*")).first()
        if low is None or max_ranges < 2:
            return cls([] if low is None else [(low, high)])

        # Aggregate a large batch into id buckets to bound the rows collected to the driver.
        bucket_id = F.expr(
            f"id div {1 if count <= _NUM_ID_BUCKETS else (high - low) // _NUM_ID_BUCKETS + 1}"
        )
        buckets = sorted(
            ids_df.groupBy(bucket_id)
            .agg(*min_max_exprs)
            .select("low", "high")
            .collect()
        )
        gaps = {
            i: buckets[i].low - buckets[i - 1].high - 1 for i in range(1, len(buckets))
        }
        split_points = sorted(gaps, key=gaps.get, reverse=True)[: max_ranges - 1]
        slack = _SLACK * (high - low + 1 - sum(map(gaps.get, split_points)))
        while (
            count > _NUM_ID_BUCKETS and split_points and gaps[split_points[-1]] <= slack
        ):
            slack -= gaps[split_points.pop()]
        boundaries = [0, *sorted(split_points), len(buckets)]
        return cls(
            [
                (buckets[start].low, buckets[end - 1].high)
                for start, end in pairwise(boundaries)
            ]
        )

    def covers(self, column: str) -> Column:
        """Build a pushdown predicate, nested as a binary tree to limit comparisons per row."""

        def build_predicate(bounds: list[tuple[int, int]]) -> str:
            in_range = f"{column} >= {bounds[0][0]}L AND {column} <= {bounds[-1][1]}L"
            if mid := len(bounds) // 2:
                return f"{in_range} AND ({build_predicate(bounds[:mid])} OR {build_predicate(bounds[mid:])})"
            return in_range

        return F.expr(build_predicate(self.bounds)) if self.bounds else F.lit(False)
