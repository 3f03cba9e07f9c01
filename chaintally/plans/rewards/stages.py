"""Individual reward report stages, run on a data directory to trace a value to its source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.functions.amounts import BASE_UNITS_TYPE, to_whole_coins
from chaintally.functions.times import format_date, format_hour_minute
from chaintally.operators import flows, programs
from chaintally.operators.address_book import AddressIndex
from chaintally.operators.joins import lookup
from chaintally.operators.programs import COIN_AIRDROP, STAKING, TOKEN_AIRDROP, only
from chaintally.operators.running import with_running_aggregates
from chaintally.plans.rewards import classic, rules
from chaintally.plans.rewards.measures import compute_classic_measures
from chaintally.sources.csv_files import csv_reader
from chaintally.sources.inputs import Inputs
from chaintally.sources.scratch import checkpoint, new_scratch_path


def _load_saved_tx_measures(
    spark: SparkSession, data_dir: str, *program_names: str
) -> DataFrame:
    inputs = Inputs.in_folder(spark, data_dir)
    return classic.measure_saved_txs(
        inputs.ledger, inputs.wallets, inputs.watchlist, inputs.history, *program_names
    )


def _load_all_tx_measures(
    spark: SparkSession, data_dir: str, *measure_names: str
) -> DataFrame:
    inputs = Inputs.in_folder(spark, data_dir)
    ledger = inputs.ledger
    address_index = AddressIndex.of(inputs.wallets.toDF("address"))
    legs = flows.build_wallet_legs(ledger, inputs.wallets).withColumnRenamed(
        "wallet", "address"
    )
    measures = compute_classic_measures(
        ledger, address_index.coded(legs), "code", wanted=measure_names
    )
    wallet_lookup = address_index.entries.selectExpr("code", "address AS wallet")
    output_codes = ledger.outputs.select(address_index.code.alias("code"))
    return lookup(
        measures, wallet_lookup, "code", spread_by="tx_id", measured_on=output_codes
    ).drop("code")


def union_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each program's combined roles and addresses, with the number of matching txs."""
    inputs = Inputs.in_folder(spark, data_dir)
    watchlists = inputs.watchlist.groupBy("program").agg(
        F.expr("array_join(sort_array(collect_set(role)), ', ') AS roles"),
        F.expr("array_join(sort_array(collect_set(address)), ', ') AS addresses"),
    )
    matches = programs.program_tx_ids(inputs.ledger, inputs.watchlist).groupBy(
        "program"
    )
    return watchlists.join(
        matches.agg(F.expr("count(*) AS txs")), "program", "left"
    ).fillna(0)


def watched_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all outputs paid to a program address, with the program and role."""
    inputs = Inputs.in_folder(spark, data_dir)
    return programs.watched_outputs(inputs.ledger, inputs.watchlist)


def one_match_per_tx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each program tx to the single role used to value it."""
    inputs = Inputs.in_folder(spark, data_dir)
    return rules.resolve_roles_by_priority(
        inputs.ledger, inputs.watchlist, inputs.rules
    )


def outputs_with_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per wallet output and token, with null token columns for coin-only outputs."""
    inputs = Inputs.in_folder(spark, data_dir)
    outputs = flows.wallet_outputs(inputs.ledger, inputs.wallets)
    return outputs.join(inputs.ledger.tokens, "output_id", "left")


def coin_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the coin received per wallet and tx, in base units."""
    inputs = Inputs.in_folder(spark, data_dir)
    grouped = flows.wallet_outputs(inputs.ledger, inputs.wallets).groupBy(
        "wallet", "tx_id"
    )
    return grouped.agg(F.sum("value").cast(BASE_UNITS_TYPE).alias("received"))


def coin_spent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the coin spent per wallet and tx, in base units."""
    inputs = Inputs.in_folder(spark, data_dir)
    spent = flows.spends(
        inputs.ledger, flows.wallet_outputs(inputs.ledger, inputs.wallets)
    )
    return spent.groupBy("wallet", "tx_id").agg(
        F.sum("value").cast(BASE_UNITS_TYPE).alias("spent")
    )


def net_coin_and_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classic token airdrop measures for all wallet txs."""
    return _load_all_tx_measures(spark, data_dir, "weighted_net", "token_net").select(
        "wallet",
        "tx_id",
        to_whole_coins("weighted_net").alias("ada_amount"),
        to_whole_coins("token_net").alias("token_amount"),
    )


def largest_token_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classic staking token measure for every tx that pays a wallet."""
    receipts = _load_all_tx_measures(spark, data_dir, "largest_token").filter(
        "receives"
    )
    return receipts.select(
        "wallet", "tx_id", to_whole_coins("largest_token").alias("token_amount")
    )


def pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coin received and spent for each saved tx of the three classic programs."""
    measures = _load_saved_tx_measures(spark, data_dir, *classic.REPORT_FORMATTERS)
    return measures.select("wallet", "program", "txid", "received", "spent")


def positive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved coin airdrop txs with a positive net amount, in base units."""
    gains = _load_saved_tx_measures(spark, data_dir, COIN_AIRDROP).filter("net > 0")
    return gains.select("wallet", "txid", "net")


def route_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved staking tx's role and the amount reported for that role, in base units."""
    units_expr = (
        f"CAST(if(role = 'token', largest_token, net) AS {BASE_UNITS_TYPE}) AS units"
    )
    return _load_saved_tx_measures(spark, data_dir, STAKING).selectExpr(
        "wallet", "txid", "role", units_expr
    )


def label_by_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``tx_type`` label of each saved staking and token airdrop tx."""
    labelled_programs = [STAKING, TOKEN_AIRDROP]
    measures = checkpoint(_load_saved_tx_measures(spark, data_dir, *labelled_programs))
    reports = (
        classic.REPORT_FORMATTERS[program](only(measures, program)).select(
            "wallet", F.lit(program).alias("program"), "txid", "tx_type"
        )
        for program in labelled_programs
    )
    return reduce(DataFrame.unionByName, reports)


def report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the saved txs of the classic programs as report columns, before any filtering."""
    return _load_saved_tx_measures(spark, data_dir, *classic.REPORT_FORMATTERS).select(
        "wallet",
        "program",
        "txid",
        format_date("tx_time").alias("tx_date"),
        format_hour_minute("tx_time").alias("tx_time"),
        to_whole_coins("net").alias("ada_amount"),
    )


def union_reward_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the staking report rows per wallet: token claims first, then by date descending."""
    report = classic.staking_rows(_load_saved_tx_measures(spark, data_dir, STAKING))
    flagged = report.withColumn(
        "is_coin", F.col("tx_type") != classic.TOKEN_CLAIM_LABEL
    )
    with_sort_keys = flagged.withColumn("age", -F.unix_date(F.to_date("tx_date")))
    numbered = with_running_aggregates(
        with_sort_keys,
        ["wallet"],
        ["is_coin", "age", "txid"],
        sums={"position": F.lit(1)},
    )
    return numbered.select(*report.columns, "position")


def report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staking report to CSV and read it back."""
    output = new_scratch_path(spark, "reports")
    result = classic.write_classic_report(
        Inputs.in_folder(spark, data_dir), output, STAKING
    )
    return csv_reader(spark, result.rows.schema.toDDL()).load(f"{output}/{STAKING}")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the control totals of the classic reports per program."""
    inputs = Inputs.in_folder(spark, data_dir)
    counts = classic.run_counts(
        inputs.ledger, inputs.wallets, inputs.watchlist, inputs.history
    )
    totals = (
        F.sum(name).alias(name) for name in counts.drop("wallet", "program").columns
    )
    return counts.groupBy("program").agg(
        F.expr("count_if(matched_txs > 0) AS matched_wallets"), *totals
    )
