"""Sum weights per document from a lookup table that is too large to broadcast.

Language models are tables of weights keyed by hashed words or n-grams. Their most frequent entries
would be hot keys in a join, so a bounded number of them are broadcast and looked up map-side. Only
the remaining keys are shuffled to the table's shards, after a Bloom filter has dropped most of those
that are not in the table. The sums do not depend on where the table is split.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.llm.batches import to_list_array, cache_per_worker
from chaintally.llm.rows import find_budget_cutoff, log_scale_level
from chaintally.llm.words import totals
from chaintally.operators.joins import lookup
from chaintally.sources.scratch import written

BROADCAST_ENTRIES = 2**19
PARTIAL_SCHEMA = "weight_sum double, n_found long, remote_keys array<long>"

# The Bloom filter has one 64-bit word per few entries, up to a size cap beyond which its false
# positive rate rises. Each key sets one bit per shift, all in the same word.
_FILTER_WORDS = 2**21
_ENTRIES_PER_WORD = 4
_BIT_SHIFTS = (12, 18, 24, 30)
_WORD_SHIFT = 36


class LocalWeights:
    """The broadcast entries, most frequent first, and a Bloom filter of the remaining keys."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray, bloom_filter: np.ndarray):
        self._index = pd.Index(keys.view(np.uint64))
        self._filter = bloom_filter.view(np.uint64)
        self._weights = np.append(weights, 0)

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's rank among the broadcast entries, or -1 if it is absent."""
        return self._index.get_indexer(keys)

    def _may_be_remote(self, keys: np.ndarray) -> np.ndarray:
        words = self._filter[
            ((keys >> _WORD_SHIFT) & (len(self._filter) - 1)).view(np.int64)
        ]
        bits = np.bitwise_and.reduce(
            [words >> ((keys >> shift) & 63) for shift in _BIT_SHIFTS]
        )
        return bits & 1 == 1

    def partial_sums(
        self, keys: np.ndarray, ranks: np.ndarray, key_counts: np.ndarray
    ) -> list[np.ndarray | pa.Array]:
        """Compute the ``PARTIAL_SCHEMA`` columns, given the number of keys in each document."""
        is_remote = ranks < 0
        found_counts = key_counts - totals(is_remote, key_counts)
        is_remote[is_remote] = self._may_be_remote(keys[is_remote])
        remote_keys = to_list_array(
            keys[is_remote].view(np.int64), totals(is_remote, key_counts)
        )
        return [totals(self._weights[ranks], key_counts), found_counts, remote_keys]


@dataclass(frozen=True)
class ShardedWeights:
    """A weight table split into a broadcast ``local`` part and a distributed ``remote`` part."""

    local: Callable[[], LocalWeights]
    local_keys: np.ndarray
    local_uses: np.ndarray
    remote: DataFrame | None

    @classmethod
    def split(
        cls, table: DataFrame, broadcast_entries: int = BROADCAST_ENTRIES
    ) -> ShardedWeights:
        """Split a materialized table of distinct ``key, weight`` rows by frequency (``uses`` > 0)."""
        frequency_level = log_scale_level(F.col("uses"))
        level_counts = sorted(
            table.groupBy(frequency_level).count().collect(), reverse=True
        )
        cutoff = find_budget_cutoff(level_counts, broadcast_entries)
        local_df = table if cutoff is None else table.where(frequency_level > cutoff)
        entries = local_df.select("key", "weight", "uses").toArrow()
        entries = entries.sort_by([("uses", "descending"), ("key", "ascending")])
        keys, weights, uses = (column.to_numpy() for column in entries.columns)

        remote_df = (
            None
            if cutoff is None
            else table.where(frequency_level <= cutoff).select("key", "weight")
        )
        bloom_filter = _build_bloom_filter(
            remote_df, sum(count for _, count in level_counts) - len(keys)
        )
        get_local_weights = cache_per_worker(
            table.sparkSession, LocalWeights, keys, weights, bloom_filter
        )
        return cls(get_local_weights, keys, uses, remote_df)

    def completed(self, partial_df: DataFrame) -> DataFrame:
        """Add the remote entries to ``weight_sum`` and ``n_found``. Requires a ``row_key`` column."""
        if self.remote is None:
            return partial_df.drop("remote_keys")
        partial_df = written(partial_df.withColumn("n_remote", F.size("remote_keys")))
        lookup_keys = partial_df.selectExpr("row_key", "explode(remote_keys) AS key")
        # Aggregate with means, because duplicate rows would inflate sums.
        means = (
            lookup(lookup_keys, self.remote, "key", "left", spread_by="row_key")
            .groupBy("row_key")
            .agg(
                F.expr("avg(coalesce(weight, 0)) AS mean_weight"),
                F.expr("count(weight) / count(*) AS found_share"),
            )
        )
        sums = {
            "weight_sum": F.expr("weight_sum + coalesce(mean_weight * n_remote, 0)"),
            "n_found": F.expr(
                "n_found + coalesce(bigint(round(found_share * n_remote)), 0)"
            ),
        }
        joined = partial_df.drop("remote_keys").join(means, "row_key", "left")
        return joined.withColumns(sums).drop("n_remote", "mean_weight", "found_share")


def _build_bloom_filter(table: DataFrame | None, num_entries: int) -> np.ndarray:
    num_words = min(2 ** (num_entries // _ENTRIES_PER_WORD).bit_length(), _FILTER_WORDS)
    words = np.zeros(num_words, np.int64)
    if table is not None:
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        word_index = F.expr(f"shiftright(key, {_WORD_SHIFT}) & {num_words - 1}")
        indices, values = (
            table.groupBy(word_index)
            .agg(F.expr(f"bit_or({bitmask})"))
            .toArrow()
            .columns
        )
        words[indices.to_numpy()] = values.to_numpy()
    return words
