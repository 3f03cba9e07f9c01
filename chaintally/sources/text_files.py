"""Read user-maintained text files into the same schemas as the tracker's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.errors import InputError
from chaintally.functions.text import trim_to_null
from chaintally.operators.joins import lookup
from chaintally.operators.running import with_running_aggregates
from chaintally.sources.file_trees import PLAIN_PATH_EXPR, read_whole_files
from chaintally.sources.schemas import PROGRAM_RULES
from chaintally.sources.scratch import checkpoint

_PARENT_FOLDER_EXPR = "regexp_extract(path, '(?s)^(.*)/', 1)"


def _read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as ``path, content``, with null content if it cannot be read as UTF-8."""
    content_expr = "try_validate_utf8(string(content)) AS content"
    return read_whole_files(spark, path).selectExpr("path", content_expr)


def read_wallet_files(spark: SparkSession, path: str) -> DataFrame:
    """Read single-address files from a file, folder or glob path as ``file_id, content``."""
    return _read_whole_files(spark, path).selectExpr(
        "xxhash64(path) AS file_id", "content"
    )


def read_watchlist_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``<folder>/<program>/<role>.addr`` files as ``program, role, line``."""
    lines = spark.read.text(f"{folder}/*/*.addr")
    return lines.selectExpr(
        f"regexp_extract({PLAIN_PATH_EXPR}, '([^/]+)/[^/]+$', 1) AS program",
        f"regexp_extract({PLAIN_PATH_EXPR}, '([^/]+)[.]addr$', 1) AS role",
        "value AS line",
    )


def read_rules_file(spark: SparkSession, path: str) -> DataFrame:
    """Read program rules from a CSV file with a header, decoding ``holder_policy`` from hex."""
    schema = PROGRAM_RULES.replace("holder_policy binary", "holder_policy string")
    rules = spark.read.csv(
        path, schema, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    return rules.withColumn("holder_policy", F.expr("to_binary(holder_policy, 'hex')"))


def read_history_files(
    spark: SparkSession, history_glob: str, address_glob: str
) -> DataFrame:
    """``wallet, line_no, line`` of single-wallet history files (``tx_hash,block_id,timestamp``).

    Such a file does not name its wallet, so it takes the address file in the same folder. Both
    arguments are globs that match one file per folder. Long files are read in parallel.
    """
    lines = spark.read.text(history_glob).selectExpr(
        f"{PLAIN_PATH_EXPR} AS path",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS read_order",
        "value AS line",
    )
    numbered_lines = with_running_aggregates(
        lines, ["path"], ["split_start", "read_order"], sums={"line_no": F.lit(1)}
    )
    wallets = _read_whole_files(spark, address_glob).select(
        F.expr(f"{_PARENT_FOLDER_EXPR} AS folder"),
        trim_to_null("content").alias("wallet"),
    )
    lines_with_folder = numbered_lines.withColumn("folder", F.expr(_PARENT_FOLDER_EXPR))
    joined_df = checkpoint(
        lookup(lines_with_folder, wallets, "folder", "left", spread_by="line_no")
    )
    unmatched_row = joined_df.filter("wallet IS NULL").first()
    if unmatched_row is not None:
        raise InputError(f"no readable address file lies beside {unmatched_row.path}")
    return joined_df.select("wallet", "line_no", "line")
