"""Making sense of saved history lines, ``tx_hash,block_id,timestamp``, which people also edit.

Lines are split at every comma, without quoting or trimming. Each field is judged on its own, so a
line with a broken hash can still hold the wallet's mark, and the other way about.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.operators.joins import lookup, prefilter_by_keys

HEADER = "tx_hash,block_id,timestamp"

# Field formats. A database export puts the prefix before a hash; 18 digits always fit a bigint.
_HASH_PREFIX = r"\x"
_BLOCK_ID_PATTERN = r"\A[0-9]{1,18}\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_HASH_DIGITS = 64


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's raw and parsed fields. A field that fails to parse is null.

    ``raw_hash`` and ``raw_time`` hold the original text. ``hex`` is the lowercased first field if
    it is a whole number of hex bytes, and ``tx_hash`` is the same if it has the length of a hash.
    ``saved_block`` and ``saved_time`` are the second and third fields. ``mark_block`` is
    ``saved_block``, but null on line 1, which is reserved for the header.
    """
    fields_df = lines.selectExpr(
        "*",
        "substring_index(line, ',', 1) AS raw_hash",
        "get(split(line, ',', 4), 1) AS raw_block",
        "get(split(line, ',', 4), 2) AS raw_time",
    ).selectExpr(
        "*",
        f"if(startswith(raw_hash, r'{_HASH_PREFIX}'), substr(raw_hash, 3), raw_hash) AS digits",
    )
    is_hex = "digits != '' AND 2 * length(unhex(digits)) = octet_length(digits)"
    is_hash = f"octet_length(digits) = {_HASH_DIGITS} AND unhex(digits) IS NOT NULL"
    parsed_df = fields_df.selectExpr(
        *lines.columns,
        "raw_hash",
        "raw_time",
        f"if({is_hex}, lower(digits), NULL) AS hex",
        f"if({is_hash}, lower(digits), NULL) AS tx_hash",
        f"if(raw_block RLIKE r'{_BLOCK_ID_PATTERN}', try_cast(raw_block AS bigint), NULL) AS saved_block",
        f"if(raw_time RLIKE r'{_TIMESTAMP_PATTERN}', try_cast(raw_time AS timestamp_ntz), NULL) AS saved_time",
    )
    return parsed_df.selectExpr("*", "if(line_no = 1, NULL, saved_block) AS mark_block")


def filter_tracked_lines(lines: DataFrame, wallets: DataFrame) -> DataFrame:
    """Return the lines that belong to tracked wallets."""
    return lookup(lines, wallets, "wallet", "left_semi", spread_by=["line_no", "line"])


def marks(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Return ``wallet, mark``: each history's high-water mark (max block id), null if none."""
    return (
        parse_lines(lines)
        .groupBy("wallet", *extra_keys)
        .agg(F.expr("max(mark_block) AS mark"))
    )


def get_saved_hashes(lines: DataFrame) -> DataFrame:
    """Return the normalized, deduplicated saved hashes as ``wallet, txid``."""
    valid_lines = parse_lines(lines).filter("tx_hash IS NOT NULL")
    return valid_lines.selectExpr("wallet", "tx_hash AS txid").distinct()


def prefilter_tracked_hashes(
    lines: DataFrame, wallets: DataFrame, txs: DataFrame
) -> DataFrame:
    """Return the tracked wallets' saved hashes that may match a ``txid`` in materialized ``txs``.

    The schema matches :func:`get_saved_hashes`. Other lines are filtered out during the scan.
    """
    # The explode ensures each line is parsed once, rather than again for each filter probe.
    hashes = parse_lines(lines).selectExpr("wallet", "explode(array(tx_hash)) AS txid")
    candidate_hashes = prefilter_by_keys(
        hashes.filter("txid IS NOT NULL"), txs.select("txid"), txs.count()
    )
    tracked_hashes = lookup(
        candidate_hashes,
        wallets,
        "wallet",
        "left_semi",
        spread_by="txid",
        measured_on=lines,
    )
    return tracked_hashes.distinct()


def count_invalid_hashes(lines: DataFrame) -> int:
    """Count lines that do not start with a valid tx hash, excluding headers and empty lines."""
    invalid_lines = parse_lines(lines).filter("tx_hash IS NULL")
    return invalid_lines.filter(~F.col("line").isin("", HEADER)).count()
