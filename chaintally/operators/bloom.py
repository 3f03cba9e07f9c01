"""A DataFrame-backed Bloom filter for prefiltering a scan by a key set too large to broadcast.

The filter is built with one aggregation and probed with one broadcast semi join, so it never leaves
the JVM. All bits of a key are in one 64-bit word, so a lookup takes a single memory access.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum size of one filter in bytes, regardless of the number of keys.
SIZE_SETTING = "spark.chaintally.bloomFilterBytes"
DEFAULT_BYTES = 128 * 2**20

# The false positive rate is about 0.5% at BITS_PER_KEY, and over 40% below LEAST_BITS_PER_KEY.
BITS_PER_KEY, LEAST_BITS_PER_KEY = 16, 2

# Words are broadcast in pages to reduce per-row and hash table overhead.
_PAGE_WORDS = 32
_PAGE_BITS = 64 * _PAGE_WORDS
_MAX_PROBES = 6


def bloom_split(
    df: DataFrame, keys: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys`` and rows that definitely do not.

    ``key_count`` is an upper bound on the number of keys. The key columns must have the same names
    and types in both tables. Once the filter reaches its maximum size, more keys mean fewer bits
    per key. If it would be too saturated to help, all rows are returned as possible matches.
    """
    max_bits = 8 * int(df.sparkSession.conf.get(SIZE_SETTING, str(DEFAULT_BYTES)))
    key_count = max(key_count, 1)
    num_pages = min(
        math.ceil(BITS_PER_KEY * key_count / _PAGE_BITS), max_bits // _PAGE_BITS
    )
    bits_per_key = num_pages * _PAGE_BITS / key_count
    if bits_per_key < LEAST_BITS_PER_KEY:
        return df, df.limit(0)

    key_columns = ", ".join(keys.columns)
    page = f"pmod(xxhash64({key_columns}), {num_pages})"
    probe_hash = f"xxhash64({key_columns}, 1)"
    word = f"int({probe_hash} & {_PAGE_WORDS - 1})"
    num_probes = min(int(0.6 * bits_per_key), _MAX_PROBES)
    bit_positions = [
        f"int(shiftright({probe_hash}, {6 * probe}) & 63)"
        for probe in range(1, num_probes + 1)
    ]

    mask = " | ".join(f"shiftleft(1L, {bit})" for bit in bit_positions)
    words = ", ".join(f"bit_or(if(word = {i}, mask, 0))" for i in range(_PAGE_WORDS))
    bloom = (
        keys.selectExpr(f"{page} AS _bloom_page", f"{word} AS word", f"{mask} AS mask")
        .groupBy("_bloom_page")
        .agg(F.expr(f"array({words}) AS _bloom_words"))
    )
    all_bits_set = " AND ".join(
        f"bit_get(_bloom_words[{word}], {bit}) = 1" for bit in bit_positions
    )
    bloom = F.broadcast(bloom)
    might_contain = F.expr(f"{page} = _bloom_page AND {all_bits_set}")
    return df.join(bloom, might_contain, "left_semi"), df.join(
        bloom, might_contain, "left_anti"
    )
