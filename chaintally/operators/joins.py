"""Skew-resistant joins, for when one key, such as an exchange address, has a large share of rows."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.operators.bloom import bloom_split
from chaintally.operators.frequent import find_frequent_items

# Watchlists and rules are maintained manually. Up to this size they are always broadcast.
MAX_CONFIG_BROADCAST_BYTES = 16 * 2**20

# Maximum number of keys to salt. Any other key has under 1/1000 of the rows, and adaptive query
# execution splits its partition if it is still too large.
HOT_KEY_SLOTS = 1000

_NARROW_ROW_BYTES = 48
_SALT_COLUMN = "_salt"

_salt_cache: WeakKeyDictionary[DataFrame, dict[tuple, SaltPlan]] = WeakKeyDictionary()


def _as_column_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def estimate_size_bytes(table: DataFrame) -> float:
    """Return the optimizer's size estimate, rounded in the JVM as it can be huge after joins."""
    stats = table._jdf.queryExecution().optimizedPlan().stats().simpleString()
    amount, unit = re.match(r"sizeInBytes=(\S+) (\w)", stats).groups()
    return float(amount) * 1024 ** "BKMGTPE".index(unit)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return max(
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold(), 0
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table's estimated size is within the session's broadcast threshold."""
    return estimate_size_bytes(table) <= _get_broadcast_threshold(table.sparkSession)


def row_count_fits_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether ``row_count`` rows of a few numeric columns fit the broadcast threshold."""
    return row_count * _NARROW_ROW_BYTES <= _get_broadcast_threshold(spark)


def broadcast_config_table(
    table: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint to a watchlist or rules table, unless it exceeds the size limit.

    See :func:`lookup` for ``sized_like``.
    """
    size_bytes = estimate_size_bytes(table if sized_like is None else sized_like)
    return F.broadcast(table) if size_bytes <= MAX_CONFIG_BROADCAST_BYTES else table


def split_by_keys(
    df: DataFrame, keys: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match the materialized ``keys`` and rows that cannot.

    Avoids a shuffle by broadcasting the key hashes if there are few, and otherwise using a Bloom
    filter of bounded size.
    """
    if not row_count_fits_broadcast(df.sparkSession, key_count):
        return bloom_split(df, keys, key_count)
    key_hash = F.xxhash64(*keys.columns)
    hashes = F.broadcast(keys.select(key_hash.alias("_wanted")))
    hash_matches = key_hash == F.col("_wanted")
    return df.join(hashes, hash_matches, "left_semi"), df.join(
        hashes, hash_matches, "left_anti"
    )


def prefilter_by_keys(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Prefilter a large table before joining it to materialized ``keys``. Every match is kept."""
    return split_by_keys(df, keys, key_count)[0]


def semi_join_keys(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Return the rows of a large table that match one of a batch's ``keys``."""
    return prefilter_by_keys(df, keys, key_count).join(keys, keys.columns, "left_semi")


def anti_join_keys(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Return rows with no match in the materialized ``keys``, shuffling only possible matches."""
    if row_count_fits_broadcast(df.sparkSession, key_count):
        return df.join(F.broadcast(keys), keys.columns, "left_anti")
    candidate_df, unmatched_df = bloom_split(df, keys, key_count)
    return candidate_df.join(keys, keys.columns, "left_anti").unionByName(unmatched_df)


@dataclass(frozen=True)
class SaltPlan:
    """A table's hot keys and the number of salt buckets to spread them across."""

    keys: list[str]
    hot_hashes: list[int]
    ways: int

    @classmethod
    def measure(cls, facts: DataFrame, on: str | Sequence[str]) -> SaltPlan:
        """Find keys with over half an average partition's rows, in one pass per DataFrame."""
        cached_plans = _salt_cache.setdefault(facts, {})
        cache_key = (get_shuffle_partitions(facts), *_as_column_list(on))
        if cache_key not in cached_plans:
            cached_plans[cache_key] = cls._from_sketch(facts, _as_column_list(on))
        return cached_plans[cache_key]

    @classmethod
    def _from_sketch(cls, facts: DataFrame, keys: list[str]) -> SaltPlan:
        max_share = 1 / (2 * get_shuffle_partitions(facts))
        frequent_keys = find_frequent_items(
            facts, F.xxhash64(*keys), max(max_share, 1 / HOT_KEY_SLOTS)
        ).collect()
        salt_counts = {
            key_hash: math.ceil(count / max(max_share * total, 1))
            for key_hash, count, total in frequent_keys
        }
        hot_hashes = sorted(
            key_hash for key_hash in salt_counts if salt_counts[key_hash] > 1
        )
        return cls(keys, hot_hashes, max(salt_counts.values(), default=1))

    @property
    def columns(self) -> list[str]:
        """The join keys, including the salt column."""
        return [*self.keys, _SALT_COLUMN]

    def _is_hot(self) -> str:
        if not self.hot_hashes:
            return "false"
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.hot_hashes)
        return f"xxhash64({', '.join(self.keys)}) IN ({hashes})"

    def scatter(self, facts: DataFrame, spread_by: str | Sequence[str]) -> DataFrame:
        """Assign each row of a hot key to a salt bucket.

        The salt is a deterministic hash of ``spread_by``, so a retried task sends every row to the
        same partition.
        """
        salt_expr = (
            f"pmod(xxhash64({', '.join(_as_column_list(spread_by))}), {self.ways})"
        )
        return facts.selectExpr(
            "*", f"int(if({self._is_hot()}, {salt_expr}, 0)) AS {_SALT_COLUMN}"
        )

    def join(
        self, salted_df: DataFrame, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join salted rows to a table, replicating the table's hot-key rows once per salt."""
        salts_expr = f"explode(sequence(0, if({self._is_hot()}, {self.ways - 1}, 0))) AS {_SALT_COLUMN}"
        return salted_df.join(
            table.selectExpr("*", salts_expr), self.columns, how
        ).drop(_SALT_COLUMN)


def lookup(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | Sequence[str],
    sized_like: DataFrame | None = None,
    measured_on: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table with skewed keys to a lookup table that has few rows per key.

    A table within the broadcast threshold is broadcast. A larger one uses a shuffle join, with the
    hot keys of ``facts`` salted. Detecting them takes an extra pass over ``facts``, so it should be
    a scan or a checkpoint; otherwise pass one with the same keys as ``measured_on``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``spread_by`` names columns that
    vary among the rows of one key. ``sized_like`` is a table of about the same size as ``table``,
    for cases where joins or aggregates make the optimizer's size estimate unreliable.
    """
    if fits_broadcast(table if sized_like is None else sized_like):
        return facts.join(F.broadcast(table), _as_column_list(on), how)
    salt_plan = SaltPlan.measure(facts if measured_on is None else measured_on, on)
    return salt_plan.join(salt_plan.scatter(facts, spread_by), table, how)


@contextmanager
def repeated_lookup(
    facts: DataFrame,
    on: str,
    how: str = "inner",
    *,
    spread_by: str | Sequence[str],
    table_rows: int,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`lookup` function for joining ``facts`` to a new table on every iteration.

    ``table_rows`` is an upper bound on each table's row count. If they cannot be broadcast,
    ``facts`` is salted, repartitioned, sorted and persisted once, so each iteration shuffles only
    its lookup table.
    """
    if row_count_fits_broadcast(facts.sparkSession, table_rows):
        yield lambda table: facts.join(F.broadcast(table), on, how)
        return
    salt_plan = SaltPlan.measure(facts, on)
    salted_df = salt_plan.scatter(facts, spread_by).repartition(
        get_shuffle_partitions(facts), *salt_plan.columns
    )
    salted_df = salted_df.sortWithinPartitions(*salt_plan.columns).persist()
    try:
        salted_df.count()
        yield lambda table: salt_plan.join(salted_df, table, how)
    finally:
        salted_df.unpersist()
