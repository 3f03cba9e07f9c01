"""Build the tracked wallets and the watchlist from manually edited address files."""

from __future__ import annotations

from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintally.errors import InputError
from chaintally.functions.text import trim_to_null
from chaintally.operators.joins import (
    estimate_size_bytes,
    fits_broadcast,
    split_by_keys,
)
from chaintally.operators.ranges import is_worth_pruning
from chaintally.sources.scratch import checkpoint, materialize_with_metric

# Up to this many wallets are pushed down to the scans as a filter instead of being joined.
SHORT_LIST_SETTING = "spark.chaintally.shortList"
SHORT_LIST = 64

# Tables known to exceed _SHORT_LIST_BYTES are not counted. An estimate of _UNKNOWN_BYTES or more
# means that the size is unknown.
_SHORT_LIST_BYTES, _UNKNOWN_BYTES = 2**16, 2**56

_leading_addresses_cache: WeakKeyDictionary[DataFrame, dict[int, list[str]]] = (
    WeakKeyDictionary()
)
_materialized_addresses_cache: WeakKeyDictionary[DataFrame, tuple[DataFrame, int]] = (
    WeakKeyDictionary()
)


def clean_wallets(wallet_files: DataFrame) -> DataFrame:
    """Return distinct ``wallet`` values, reading each whole file as one case-sensitive address."""
    addresses = wallet_files.select(trim_to_null("content").alias("wallet"))
    return addresses.filter("wallet IS NOT NULL").distinct()


def collect_addresses_if_small(wallets: DataFrame) -> list[str] | None:
    """Collect the addresses if within the short-list limit, else None. Cached per DataFrame."""
    limit = int(wallets.sparkSession.conf.get(SHORT_LIST_SETTING, str(SHORT_LIST)))
    if not limit or _SHORT_LIST_BYTES < estimate_size_bytes(wallets) < _UNKNOWN_BYTES:
        return None
    cache = _leading_addresses_cache.setdefault(wallets, {})
    if limit not in cache:
        cache[limit] = [row.wallet for row in wallets.take(limit + 1)]
    return cache[limit] if len(cache[limit]) <= limit else None


def _materialize_addresses(wallets: DataFrame) -> tuple[DataFrame, int]:
    if wallets not in _materialized_addresses_cache:
        addresses = wallets.selectExpr("wallet AS address").distinct()
        _materialized_addresses_cache[wallets] = materialize_with_metric(
            checkpoint, addresses, "count(*)"
        )
    return _materialized_addresses_cache[wallets]


def address_digest() -> Column:
    """Return the SHA-256 digest of ``address``, a 32-byte identifier similar to a tx hash."""
    # Must be non-nullable, or a join on it would push down a null check and hash every scanned row.
    return F.coalesce(F.unhex(F.sha2("address", 256)), F.lit(b""))


def wallet_digests(wallets: DataFrame) -> DataFrame:
    """Return ``wallet, digest`` for each distinct tracked address; see :func:`address_digest`."""
    addresses = _materialize_addresses(wallets)[0].dropna()
    return addresses.select(
        F.col("address").alias("wallet"), address_digest().alias("digest")
    )


def split_by_wallets(df: DataFrame, wallets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows by ``address`` into possibly tracked and definitely untracked, without a shuffle.

    All rows count as possibly tracked if ``df`` is small or the wallets will be broadcast anyway.
    """
    if fits_broadcast(wallets) or not is_worth_pruning(df):
        return df, df.limit(0)
    return split_by_keys(df, *_materialize_addresses(wallets))


def prefilter_by_wallets(df: DataFrame, wallets: DataFrame) -> DataFrame:
    """Prefilter rows before joining to the wallets on ``address``. No matching row is dropped."""
    if (addresses := collect_addresses_if_small(wallets)) is not None:
        return df.filter(df.address.isin(addresses))
    return split_by_wallets(df, wallets)[0]


def require_any_address(wallet_files: DataFrame) -> None:
    """Stop a job that would otherwise save empty results because no file holds an address."""
    if wallet_files.filter(trim_to_null("content").isNotNull()).isEmpty():
        raise InputError("no wallet file holds an address")


def require_any_program(
    watchlist: DataFrame, load_existing_txs: Callable[[], DataFrame]
) -> None:
    """Raise ``InputError`` if the watchlist is empty but program txs have already been stored.

    The job would otherwise retract its earlier results, or permanently skip a load or batch.
    """
    if watchlist.isEmpty() and not load_existing_txs().isEmpty():
        raise InputError("no watchlist file holds an address")


def parse_watchlist(watchlist_lines: DataFrame) -> DataFrame:
    """Return ``program, role, address`` for each non-blank line."""
    entries = watchlist_lines.select(
        "program", "role", trim_to_null("line").alias("address")
    )
    return entries.filter("address IS NOT NULL")


def clean_watchlist(watchlist_lines: DataFrame) -> DataFrame:
    """Return distinct ``program, role, address`` rows, avoiding a shuffle for small inputs."""
    if estimate_size_bytes(watchlist_lines) <= _SHORT_LIST_BYTES:
        watchlist_lines = watchlist_lines.coalesce(1)
    return parse_watchlist(watchlist_lines).distinct()
