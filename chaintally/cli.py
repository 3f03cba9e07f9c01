"""Command-line interface. Each command runs a job function and exposes its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from chaintally.catalog import get_all_queries
from chaintally.errors import InputError
from chaintally.plans.accounting import coin
from chaintally.plans.audits import ledger_checks
from chaintally.plans.graph import owners
from chaintally.plans.history import (
    compaction,
    lookup,
    refresh,
    repair,
    saved,
    scan,
    status,
)
from chaintally.plans.intake import address_files, cut, resolution, snapshot
from chaintally.plans.maintenance import payout_tables, restatement, unspent
from chaintally.plans.models import churn, tx_classifier
from chaintally.plans.rewards import classic, exact, routine, rules
from chaintally.plans.sketches import month_index, reach
from chaintally.plans.valuation import income, repricing
from chaintally.session import build_session
from chaintally.sources.inputs import Inputs
from chaintally.sources.schemas import TABLES
from chaintally.streaming import balances, chain_tip, histories, prices, rewards
from chaintally.streaming.feeds import read_feed_stream


def run_query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a built-in query on a directory of tables."""
    return get_all_queries()[name](spark, data)


COMMANDS: dict[str, tuple[Callable, str]] = {
    "query": (run_query, "run a ready-made query on a folder of tables"),
    "load-ledger": (snapshot.load_ledger, "copy the ledger into a snapshot"),
    "cut-ledger": (
        cut.cut_ledger,
        "the same, but only blocks that all tables hold completely",
    ),
    "build-lookup": (
        lookup.build_lookup_store,
        "prepare the ledger for lookups of any address",
    ),
    "look-up": (lookup.look_up_wallets, "show an address's txs and their programs"),
    "audit-ledger": (
        ledger_checks.audit_integrity,
        "find missing and misordered ledger rows",
    ),
    "resolve-inputs": (
        resolution.save_resolved_inputs,
        "store each input with its output",
    ),
    "check-wallets": (address_files.take_in_wallets, "check the users' address files"),
    "check-watchlist": (
        address_files.take_in_watchlist,
        "check the programs' address files",
    ),
    "adopt-history": (
        saved.adopt_history_files,
        "take over single-wallet history files",
    ),
    "scan-history": (scan.save_history, "build all histories from a full scan"),
    "refresh-history": (refresh.refresh_history, "append what is new to the histories"),
    "compact-history": (
        compaction.compact_history,
        "merge the versions that refreshes left",
    ),
    "refresh-summary": (status.summarise_refresh, "count what a refresh would add"),
    "refresh-preview": (
        status.preview_refresh,
        "show the newest rows that a refresh would add",
    ),
    "latest-saved": (status.latest_saved, "show the latest line of each history"),
    "repair-history": (
        repair.repair_history,
        "fix lost, rolled-back and outdated rows",
    ),
    "import-history": (saved.import_history, "move the histories into a typed table"),
    "complete-history": (
        scan.save_complete_history,
        "write histories that include spending",
    ),
    "report": (classic.write_classic_report, "write one program's classic report"),
    "run-counts": (
        classic.count_run,
        "count what the classic reports read, match and report",
    ),
    "exact-report": (
        exact.write_exact_report,
        "write one program's report for accounting",
    ),
    "reward-ledger": (
        rules.write_reward_ledger,
        "write a report for every program with rules",
    ),
    "refresh-and-report": (
        routine.refresh_and_report,
        "refresh, then write the classic reports",
    ),
    "balances": (coin.write_balances, "write all balances as of a chosen time"),
    "statements": (coin.write_statements, "write statements with running balances"),
    "income": (income.write_income_statements, "write yearly reward income in dollars"),
    "upsert-payouts": (
        payout_tables.upsert_payouts,
        "load a period into the payout table",
    ),
    "merge-totals": (payout_tables.merge_totals, "add a period to the yearly totals"),
    "merge-unspent": (
        unspent.merge_unspent_outputs,
        "apply a period to the unspent outputs",
    ),
    "restate-payouts": (
        restatement.restate_payouts,
        "bring payouts to a changed watchlist",
    ),
    "restate-prices": (
        repricing.restate_reward_prices,
        "book rewards and follow late quotes",
    ),
    "cluster-addresses": (owners.save_clusters, "group addresses into likely owners"),
    "sketch-reach": (reach.save_reach, "estimate how many addresses programs reach"),
    "index-months": (
        month_index.index_and_probe,
        "index the months that paid each address",
    ),
    "classify-txs": (
        tx_classifier.classify_txs,
        "score txs by how much they look like rewards",
    ),
    "predict-churn": (churn.predict_churn, "predict which wallets stop taking part"),
    "follow-outputs": (
        histories.follow_outputs,
        "keep histories from a feed of outputs",
    ),
    "follow-feeds": (
        histories.follow_separate_feeds,
        "the same, when txs or blocks can be late",
    ),
    "follow-uploads": (histories.follow_uploads, "take in a feed of history lines"),
    "follow-rewards": (rewards.follow_txs, "value program txs from a feed of txs"),
    "follow-programs": (
        rewards.follow_program_activity,
        "watch programs in one-day windows",
    ),
    "follow-balances": (balances.follow_balances, "keep live balances"),
    "follow-prices": (prices.follow_prices, "keep daily prices from a feed of quotes"),
    "follow-tip": (
        chain_tip.follow_chain_tip,
        "report at the tip and withdraw on rollbacks",
    ),
}

# These commands write nothing, so their results are printed by default.
_READ_ONLY_COMMANDS = {
    run_query,
    lookup.look_up_wallets,
    status.summarise_refresh,
    status.preview_refresh,
    status.latest_saved,
    classic.count_run,
}

_INPUT_PATHS = {
    "ledger": "folder of ledger tables, or a snapshot folder",
    "wallets": "address files (a file, folder or glob), or a .parquet table of them",
    "watchlist": "folder of <program>/<role>.addr files, or a .parquet table of their lines",
    "rules": "program rules as a CSV file or a .parquet table",
    "history": "history folder, or a .parquet table of history lines",
    "prices": "Parquet table of quotes",
}

_FEED_SCHEMAS = {
    "outputs": TABLES["tx_out"],
    "spends": TABLES["tx_in"],
    "txs": TABLES["tx"],
    "blocks": TABLES["chain_block"],
    "lines": TABLES["history_lines"],
    "ticks": TABLES["price_ticks"],
    "events": chain_tip.CHAIN_EVENTS,
}

_OPTIONS = {
    "name": {
        "choices": list(get_all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data": {"help": "folder with every input as <table>.parquet"},
    "source": {"help": f"folder of exported tables, or '{snapshot.DATABASE}'"},
    "snapshot": {"help": "folder that keeps the snapshots"},
    "store": {"help": "folder that keeps the lookup store"},
    "address": {"nargs": "+", "help": "one address or a few"},
    "output": {"help": "folder for the job's results"},
    "table": {"help": "folder of the stored table"},
    "folder": {"help": "folder for the job's tables and its progress"},
    "model_folder": {"help": "folder that keeps the saved models"},
    "files": {"help": "glob of single-wallet history files"},
    "addresses": {"help": "glob of the address files that lie beside them"},
    "program": {"choices": list(classic.REPORT_FORMATTERS)},
    "exact": {
        "action": "store_true",
        "help": "use the measures that are fit for accounting",
    },
    "link_spends": {
        "action": "store_true",
        "help": "join outputs to inputs once, for all jobs",
    },
    "buckets": {
        "type": int,
        "help": "file outputs and inputs alike in this many buckets",
    },
    "index_hashes": {
        "action": "store_true",
        "help": "store the txs' ids by their hashes",
    },
    "retention_hours": {
        "type": float,
        "help": "how long replaced versions stay readable",
    },
    "undated": {
        "action": "store_true",
        "help": "load the rows whose tx or block is missing",
    },
    "run_id": {"help": "name of this run; give the same one to resume it"},
    "edition": {"help": "name of this edition of the watchlist"},
    "load_no": {
        "type": int,
        "help": "number of this load; one already applied is skipped",
    },
    "year": {"type": int, "help": "write only this year"},
    "since": {"type": datetime.fromisoformat, "help": "start of the period, UTC"},
    "until": {
        "type": datetime.fromisoformat,
        "help": "end of the period, UTC, not included",
    },
    "cut": {
        "type": datetime.fromisoformat,
        "help": "only txs before this time count as known",
    },
    "every": {
        "help": "keep running at this interval, such as '1 minute'; else stop when drained"
    },
    **{
        name: {"help": f"feed of Parquet files ({ddl})"}
        for name, ddl in _FEED_SCHEMAS.items()
    },
}


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    for name, parameter in parameters.items():
        if name == "inputs":
            group = parser.add_argument_group(
                "inputs", "give --data, the paths in use, or both"
            )
            group.add_argument("--data", **_OPTIONS["data"])
            for input_name, help_text in _INPUT_PATHS.items():
                group.add_argument(f"--{input_name}", help=help_text)
        elif name != "spark":
            is_required = parameter.default is parameter.empty
            kwargs = (
                {"required": True} if is_required else {"default": parameter.default}
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}", **kwargs, **_OPTIONS[name]
            )
    if _FEED_SCHEMAS.keys() & parameters.keys():
        parser.add_argument(
            "--files-per-batch", type=int, help="most files per feed in a batch"
        )
    parser.add_argument(
        "--save", help="also write the returned rows to this new Parquet folder"
    )
    num_rows = 20 if job in _READ_ONLY_COMMANDS else 0
    parser.add_argument(
        "--show", type=int, default=num_rows, help="print this many returned rows"
    )
    parser.add_argument("--log-level", default="ERROR", help="level of Spark's own log")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        "chaintally", description="Ledger analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, summary) in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _resolve_argument(spark: SparkSession, options: dict, name: str):
    if name == "spark":
        return spark
    if name == "inputs":
        defaults = (
            Inputs.in_folder(spark, options["data"])
            if options["data"]
            else Inputs(spark)
        )
        return defaults.reopened(
            **{f"{p}_path": options[p] for p in _INPUT_PATHS if options[p]}
        )
    if name in _FEED_SCHEMAS:
        return read_feed_stream(
            spark, options[name], _FEED_SCHEMAS[name], options["files_per_batch"]
        )
    return options[name]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("chaintally").setLevel(logging.INFO)
    spark = build_session(f"chaintally {options['command']}")
    spark.sparkContext.setLogLevel(options["log_level"])
    job, _ = COMMANDS[options["command"]]
    try:
        parameters = inspect.signature(job).parameters
        result = job(*(_resolve_argument(spark, options, name) for name in parameters))
    except (InputError, AnalysisException) as error:
        print(f"chaintally: {error}", file=sys.stderr)
        return 2
    result_df = result.rows if isinstance(result, classic.ReportRun) else result
    if options["save"]:
        result_df.write.parquet(options["save"])
        result_df = spark.read.parquet(options["save"])
    if options["show"]:
        result_df.show(options["show"], truncate=False)
    return 0
