"""Validate the address files submitted by users and program maintainers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintally.functions.text import trim_to_null
from chaintally.operators.addresses import clean_wallets, parse_watchlist
from chaintally.operators.flows import wallet_outputs
from chaintally.operators.joins import broadcast_config_table, lookup
from chaintally.sources.inputs import Inputs
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import checkpoint
from chaintally.sources.tables import save_table


def check_wallet_files(ledger: Ledger, wallet_files: DataFrame) -> DataFrame:
    """Return each file's address, received output count and validation ``status``."""
    files = wallet_files.withColumn("wallet", trim_to_null("content"))
    output_counts = (
        wallet_outputs(ledger, clean_wallets(wallet_files)).groupBy("wallet").count()
    )
    first_files = files.groupBy("wallet").agg(F.expr("min(file_id) AS first_file"))
    wallet_stats = first_files.join(output_counts, "wallet", "left")
    enriched = lookup(
        files,
        wallet_stats,
        "wallet",
        "left",
        spread_by="file_id",
        sized_like=wallet_files,
    )
    return enriched.selectExpr(
        "file_id",
        "wallet",
        """CASE WHEN content IS NULL THEN 'unreadable'
                WHEN wallet IS NULL THEN 'empty'
                WHEN file_id > first_file THEN 'repeat'
                WHEN count IS NULL THEN 'unseen'
                ELSE 'ok' END AS status""",
        "coalesce(count, 0) AS outputs",
    )


def take_in_wallets(inputs: Inputs, output: str) -> DataFrame:
    """Write the distinct wallets and quarantined files as tables, and return the validation results."""
    validation_results = checkpoint(
        check_wallet_files(inputs.ledger, inputs.wallet_files)
    )
    valid_files = validation_results.filter("status IN ('ok', 'unseen')")
    invalid_files = validation_results.filter("status IN ('unreadable', 'empty')")
    save_table(valid_files.select("wallet"), output, "wallets")
    save_table(
        invalid_files.select("file_id", "status"), output, "quarantined_wallet_files"
    )
    return validation_results


def check_watchlist(
    ledger: Ledger, watchlist_lines: DataFrame, rules: DataFrame
) -> DataFrame:
    """Check each watchlist entry for possible errors: a missing rule, multiple listings or no outputs."""
    watchlist = parse_watchlist(watchlist_lines)
    entries = (
        watchlist.groupBy("program", "role", "address")
        .agg(F.expr("count(*) AS line_count"))
        .withColumn(
            "other_listings", F.count("*").over(Window.partitionBy("address")) - 1
        )
    )
    watchlist_outputs = ledger.outputs.join(
        broadcast_config_table(watchlist), "address", "left_semi"
    )
    rule_flags = broadcast_config_table(
        rules.selectExpr("program", "role", "true AS has_rule")
    )
    return (
        entries.join(rule_flags, ["program", "role"], "left")
        .join(
            watchlist_outputs.groupBy("address").agg(F.expr("count(*) AS outputs")),
            "address",
            "left",
        )
        .fillna({"has_rule": False, "outputs": 0})
        .select(
            "program",
            "role",
            "address",
            "line_count",
            "has_rule",
            "other_listings",
            "outputs",
        )
    )


def take_in_watchlist(inputs: Inputs, output: str) -> DataFrame:
    """Write the cleaned watchlist and its validation results as a table."""
    validation_results = check_watchlist(
        inputs.ledger, inputs.watchlist_lines, inputs.rules
    )
    return save_table(validation_results, output, "watchlist")
