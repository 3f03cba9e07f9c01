"""A single reward ledger for all programs, driven by the rules table.

A rule defines how the txs of one program and role are valued, filtered and labelled. Adding a
program only requires new rows in the rules and the watchlist, and adds no scan or shuffle.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaintally.errors import InputError
from chaintally.functions.amounts import (
    COIN_DECIMALS,
    label_by_sign,
    to_whole_coins,
    to_whole_tokens,
)
from chaintally.functions.times import format_date, format_hour_minute
from chaintally.operators.extracts import extract_for_wallet_txs
from chaintally.operators.joins import broadcast_config_table
from chaintally.operators.programs import watched_outputs
from chaintally.plans.rewards.measures import (
    compute_classic_measures_for_txs,
    compute_exact_measures,
)
from chaintally.sources.csv_files import save_partitioned_report
from chaintally.sources.inputs import Inputs
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import written

# Maps each supported measure to the source columns for its coin and token amounts.
_CLASSIC_AMOUNTS = {
    "net_coin": {"coin": "net"},
    "largest_token": {"token": "largest_token"},
    "coin_and_tokens": {"coin": "weighted_net", "token": "token_net"},
}
_EXACT_AMOUNTS = {
    "net_coin": {"coin": "net"},
    "largest_token": {"token": "reward_net"},
    "coin_and_tokens": {"coin": "net", "token": "reward_net"},
}
MEASURES = list(_CLASSIC_AMOUNTS)
_REQUIRED_FIELDS = ["program", "role", "priority", "measure", "positive_only"]


def get_validated_programs(rules: DataFrame) -> DataFrame:
    """Validate the rules and return their distinct ``program`` values.

    Raises ``InputError`` for a rule that would silently produce zero amounts or duplicate rows.
    """
    checks = {f"has no {name}": F.isnull(name) for name in _REQUIRED_FIELDS} | {
        f"has a measure that is not one of {MEASURES}": ~F.col("measure").isin(
            MEASURES
        ),
        f"has decimals outside 0 to {COIN_DECIMALS}": ~F.col("decimals").between(
            0, COIN_DECIMALS
        ),
        "is given more than once": F.count("*").over(
            Window.partitionBy("program", "role")
        )
        > 1,
    }
    error_message = F.coalesce(
        *(F.when(condition, message) for message, condition in checks.items())
    )
    # The rules table is hand-written and small, so validate it in one partition to avoid a shuffle.
    checked_rules = rules.coalesce(1).withColumn("fault", error_message)
    first_invalid_expr = (
        "min(struct(program, role, measure, fault)) FILTER (WHERE fault IS NOT NULL)"
    )
    invalid, programs = checked_rules.selectExpr(
        first_invalid_expr, "collect_set(program)"
    ).first()
    if invalid is not None:
        raise InputError(
            f"rule {invalid.program}/{invalid.role} ({invalid.measure}) {invalid.fault}"
        )
    programs_table = pa.table({"program": pa.array(programs, pa.string())})
    return rules.sparkSession.createDataFrame(programs_table)


def resolve_roles_by_priority(
    ledger: Ledger, watchlist: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return ``tx_id, program, role``, choosing the matching rule with the lowest ``priority``."""
    priorities = broadcast_config_table(rules.select("program", "role", "priority"))
    return (
        watched_outputs(ledger, watchlist)
        .join(priorities, ["program", "role"])
        .groupBy("tx_id", "program")
        .agg(F.expr("min(struct(priority, role)).role AS role"))
    )


def _select_base_units(
    amount_columns: dict[str, dict[str, str]], asset_type: str
) -> Column:
    """Select the coin or token amount for the row's measure, in base units."""
    cases = [
        f"WHEN '{name}' THEN {cols.get(asset_type, 0)}"
        for name, cols in amount_columns.items()
    ]
    return F.expr(f"CASE measure {' '.join(cases)} END")


def _apply_rules(
    ledger: Ledger,
    measures: DataFrame,
    rules: DataFrame,
    coin_amount: Column,
    token_amount: Column,
) -> DataFrame:
    rewards = (
        measures.join(broadcast_config_table(rules), ["program", "role"])
        .withColumns({"ada_amount": coin_amount, "token_amount": token_amount})
        .filter("NOT positive_only OR ada_amount > 0")
    )
    return ledger.with_time(rewards).select(
        "wallet",
        "program",
        "role",
        "txid",
        format_date("tx_time").alias("tx_date"),
        format_hour_minute("tx_time").alias("tx_time"),
        "ada_amount",
        "token_amount",
        label_by_sign("ada_amount", F.col("label_neg"), F.col("label_nonneg")).alias(
            "tx_type"
        ),
    )


def classic_ledger(
    ledger: Ledger, wallets: DataFrame, watchlist: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the program txs with an output to a wallet, valued using the classic measures."""
    ledger = extract_for_wallet_txs(ledger, wallets, spending=False)
    matches = written(resolve_roles_by_priority(ledger, watchlist, rules))
    measures = compute_classic_measures_for_txs(ledger, wallets, matches).filter(
        "receives"
    )
    coin_amount = to_whole_coins(_select_base_units(_CLASSIC_AMOUNTS, "coin"))
    token_amount = to_whole_coins(_select_base_units(_CLASSIC_AMOUNTS, "token"))
    return _apply_rules(ledger, measures, rules, coin_amount, token_amount)


def exact_ledger(
    ledger: Ledger, wallets: DataFrame, watchlist: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the program txs involving a wallet, with exact net coin and reward token amounts."""
    ledger = extract_for_wallet_txs(ledger, wallets, spending=True)
    measures = compute_exact_measures(
        ledger, wallets, resolve_roles_by_priority(ledger, watchlist, rules), rules
    )
    coin_amount = to_whole_coins(_select_base_units(_EXACT_AMOUNTS, "coin"))
    token_amount = to_whole_tokens(
        _select_base_units(_EXACT_AMOUNTS, "token"), "decimals"
    )
    return _apply_rules(ledger, measures, rules, coin_amount, token_amount)


def reconcile(classic: DataFrame, exact: DataFrame) -> DataFrame:
    """Return the rows that differ between the ledgers, each with its most severe ``difference``.

    These rows need amending if a report based on the classic measures has already been filed.
    """
    join_keys = ["wallet", "program", "txid", "tx_date"]

    def nest_values(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(
            *join_keys, f"struct(ada_amount, token_amount, tx_type) AS {alias}"
        )

    joined = nest_values(classic, "classic").join(
        nest_values(exact, "exact"), join_keys, "full"
    )
    return joined.filter("NOT (classic <=> exact)").selectExpr(
        *join_keys,
        """CASE WHEN classic IS NULL THEN 'missed'
                WHEN exact IS NULL THEN 'spurious'
                WHEN NOT (classic.tx_type <=> exact.tx_type) THEN 'label'
                WHEN classic.ada_amount != exact.ada_amount THEN 'coin'
                ELSE 'token' END AS difference""",
        "classic.ada_amount AS classic_ada",
        "exact.ada_amount AS exact_ada",
        "classic.token_amount AS classic_tokens",
        "exact.token_amount AS exact_tokens",
    )


def write_reward_ledger(inputs: Inputs, output: str, exact: bool = False) -> DataFrame:
    """Overwrite one report per program under ``<output>/reward_ledger`` or ``..._exact``."""
    build_ledger, report_name = (
        (exact_ledger, "reward_ledger_exact")
        if exact
        else (classic_ledger, "reward_ledger")
    )
    programs = get_validated_programs(inputs.rules)
    rewards = build_ledger(
        inputs.ledger, inputs.required_wallets, inputs.watchlist, inputs.rules
    )
    sort_cols = ["wallet", F.desc("tx_date"), F.desc("tx_time"), "txid"]
    return save_partitioned_report(programs, rewards, output, report_name, sort_cols)
