"""Payout and payout totals tables, loaded incrementally by ledger period."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.errors import InputError
from chaintally.functions.times import timestamp_literal
from chaintally.operators.addresses import require_any_program, require_any_address
from chaintally.operators.extracts import extract_for_wallet_txs
from chaintally.operators.increments import prune_ledger_for_blocks
from chaintally.operators.joins import broadcast_config_table, lookup
from chaintally.operators.programs import payouts
from chaintally.sources.inputs import Inputs
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import (
    checkpoint,
    materialize_with_metric,
    scratch_scope,
    written,
)
from chaintally.sources.tables import AppendTable, KeyedTable

PAYOUT_KEY = ["wallet", "program", "txid"]
PAYOUT_SCHEMA = "wallet string, program string, txid string, tx_time timestamp_ntz, amount decimal(38,0)"

_TOTALS_KEY = ["wallet", "program", "year"]
_TOTALS_SCHEMA = (
    "wallet string, program string, year int, payouts bigint, total decimal(38,0), "
    "largest decimal(38,0), last_time timestamp_ntz, loads int"
)
_TOTALS_AGGREGATES = [
    "count(*) AS payouts",
    "sum(amount) AS total",
    "max(amount) AS largest",
    "max(tx_time) AS last_time",
    "int(count(DISTINCT load_no)) AS loads",
]
_TOTALS_MERGE_AGGREGATES = {
    "payouts": "sum(payouts)",
    "total": "sum(total)",
    "largest": "max(largest)",
    "last_time": "max(last_time)",
    "loads": "int(sum(loads))",
}
# Label prefix for every load, and label suffix for insert-only loads.
_LOAD, _ALL_NEW = "load-", "-new"

_BUCKET_COUNTS_SCHEMA = "source string, stretch bigint, row_count bigint"
_BUCKET_ID_COLUMNS = {
    "chain_block": "id",
    "tx": "id",
    "tx_out": "tx_id",
    "tx_in": "tx_in_id",
}
_STRETCH = 1024


def _get_payouts_between(
    inputs: Inputs, since: datetime | None, until: datetime | None
) -> DataFrame:
    ledger = prune_ledger_for_blocks(
        inputs.ledger, inputs.ledger.during(since, until).blocks
    )
    return payouts(ledger, inputs.required_wallets, inputs.watchlist)


def upsert_payouts(
    inputs: Inputs,
    table: str,
    load_no: int,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Upsert a period's payouts into the table at ``table`` and return the whole table.

    Periods may overlap to pick up late-arriving ledger rows: an existing payout is updated and
    keeps its ``first_load``. Load numbers must increase, and an already applied load is skipped.
    """
    schema = f"{PAYOUT_SCHEMA}, first_load int, last_load int"
    target = KeyedTable(inputs.spark, table, schema, PAYOUT_KEY)
    require_any_program(inputs.watchlist, target.read)
    updates = _get_payouts_between(inputs, since, until).selectExpr(
        *PAYOUT_KEY,
        "tx_time",
        "amount",
        f"{load_no} AS first_load",
        f"{load_no} AS last_load",
    )
    merge_aggregates = {
        "tx_time": "max_by(tx_time, last_load)",
        "amount": "max_by(amount, last_load)",
        "first_load": "min(first_load)",
        "last_load": "max(last_load)",
    }
    target.merge(updates, f"load-{load_no}", merge_aggregates)
    return target.read()


def _count_rows_per_bucket(ledger: Ledger) -> DataFrame:
    """Count each table's rows per bucket of block or tx ids, reading only one column per table."""
    counts = (
        ledger.table(table)
        .groupBy(
            F.lit(table).alias("source"),
            F.expr(f"{id_column} div {_STRETCH} AS stretch"),
        )
        .agg(F.expr("count(*) AS row_count"))
        for table, id_column in _BUCKET_ID_COLUMNS.items()
    )
    return reduce(DataFrame.unionByName, counts)


def _find_earliest_affected_time(
    ledger: Ledger, changed_buckets: DataFrame
) -> datetime | None:
    """Return the earliest block time that rows in the changed id buckets can affect."""
    first_block_bucket, first_tx_bucket = changed_buckets.selectExpr(
        "min(stretch) FILTER (WHERE source = 'chain_block')",
        "min(stretch) FILTER (WHERE source != 'chain_block')",
    ).first()
    txs = ledger.txs.filter(F.expr(f"tx_id div {_STRETCH}") >= first_tx_bucket)
    blocks = ledger.blocks.filter(
        F.expr(f"block_id div {_STRETCH}") >= first_block_bucket
    )
    affected = blocks.union(ledger.blocks.join(txs, "block_id", "left_semi"))
    return affected.agg(F.min("tx_time")).first()[0]


def _with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("tx_time"))


def _aggregate_yearly_totals(payouts_df: DataFrame) -> DataFrame:
    return (
        _with_year(payouts_df)
        .groupBy(*_TOTALS_KEY)
        .agg(*map(F.expr, _TOTALS_AGGREGATES))
    )


class _TotalsState:
    """State tables for the yearly totals, their underlying payouts and the addresses they cover.

    In ``covered``, rows with a null program are wallets.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.totals = KeyedTable(spark, path, _TOTALS_SCHEMA, _TOTALS_KEY)
        schema = f"{PAYOUT_SCHEMA}, load_no int"
        key = [*PAYOUT_KEY, "tx_time"]
        self.counted = KeyedTable(spark, f"{path}/counted", schema, key)
        self.covered = AppendTable(
            spark, f"{path}/covered", "program string, address string"
        )
        if self.totals.versions.committed and not self.counted.versions.committed:
            raise InputError(
                f"{path} does not record its payouts; merge into a new table"
            )

    def count(
        self, inputs: Inputs, since: datetime | None, until: datetime | None
    ) -> None:
        """Record any inserted, updated or deleted payouts in a period."""
        in_period = F.col("tx_time") >= timestamp_literal(since or datetime.min)
        in_period &= F.col("tx_time") < timestamp_literal(until or datetime.max)
        with scratch_scope():
            self._record(
                _get_payouts_between(inputs, since, until),
                lambda df: df.filter(in_period),
            )

    def follow_lists(self, inputs: Inputs, *, recount: bool) -> None:
        """Record changes to the wallet and program lists, recomputing their history if ``recount``.

        The lists are written last, so retrying an interrupted call completes the work.
        """
        wallets = inputs.wallets.selectExpr(
            "string(NULL) AS program", "wallet AS address"
        )
        entries = wallets.union(
            inputs.watchlist.select("program", "address").distinct()
        )
        entry_counts = (
            entries.unionByName(self.covered.read())
            .groupBy("program", "address")
            .count()
        )
        changed, (num_wallet_changes, num_program_changes) = materialize_with_metric(
            written,
            entry_counts.filter("count = 1"),
            "(count_if(program IS NULL), count(program))",
        )
        if recount and num_wallet_changes:
            changed_wallets = changed.filter("program IS NULL")
            self._recount_wallets(
                inputs, changed_wallets.selectExpr("address AS wallet")
            )
        if recount and num_program_changes:
            self._recount_programs(
                inputs, written(changed.select("program").dropna().distinct())
            )
        if num_wallet_changes or num_program_changes:
            label = f"lists-{len(self.covered.versions.committed)}"
            self.covered.write(entries, label, replace=True)

    def _recount_wallets(self, inputs: Inputs, changed_wallets: DataFrame) -> None:
        added_wallets = written(
            changed_wallets.join(inputs.wallets, "wallet", "left_semi")
        )
        ledger = extract_for_wallet_txs(inputs.ledger, added_wallets, spending=False)
        self._record(
            payouts(ledger, added_wallets, inputs.watchlist),
            lambda df: lookup(
                df, changed_wallets, "wallet", "left_semi", spread_by="txid"
            ),
        )

    def _recount_programs(self, inputs: Inputs, changed_programs: DataFrame) -> None:
        def filter_to_changed(df: DataFrame) -> DataFrame:
            return df.join(
                broadcast_config_table(changed_programs), "program", "left_semi"
            )

        recomputed = payouts(
            inputs.ledger, inputs.wallets, filter_to_changed(inputs.watchlist)
        )
        self._record(recomputed, filter_to_changed)

    def _record(
        self, incoming: DataFrame, scope_filter: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert and delete the stored payouts within ``scope_filter`` to match ``incoming``."""
        load_no = len(self.counted.versions.committed) + 1
        existing = self.counted.read(scope_filter)
        incoming = incoming.select(*self.counted.key, "amount")
        if existing.isEmpty():
            changes = incoming.selectExpr(
                "*", f"{load_no} AS load_no", "true AS is_new"
            )
        else:
            changes = (
                incoming.join(
                    existing.withColumnRenamed("amount", "was"),
                    self.counted.key,
                    "full",
                )
                .filter("NOT (amount <=> was)")
                .fillna({"load_no": load_no})
                .selectExpr("* EXCEPT (was)", "was IS NULL AS is_new")
            )
        changes, (count, is_insert_only) = materialize_with_metric(
            written, changes, "(count(*), bool_and(is_new))"
        )
        if count:
            label = f"{_LOAD}{load_no}{_ALL_NEW if is_insert_only else ''}"
            self.counted.upsert(changes, label, delete_when="amount IS NULL")

    def settle(self) -> DataFrame:
        """Apply pending loads to the totals, oldest first, and return the totals.

        Insert-only loads are merged into the stored totals without reading earlier payouts. If a
        load updates or deletes a payout, all totals affected by that load are recomputed.
        """
        labels = [version.label for version in self.counted.versions.committed]
        for label, next_label in pairwise([*labels, None]):
            if not label.startswith(_LOAD) or self.totals.versions.find(label):
                continue
            if label.endswith(_ALL_NEW):
                self.totals.merge(
                    self._added_by(label), label, _TOTALS_MERGE_AGGREGATES
                )
            else:
                recomputed = self._touched_by(label, next_label)
                self.totals.upsert(recomputed, label, delete_when="payouts IS NULL")
        return self.totals.read()

    def _added_by(self, label: str) -> DataFrame:
        inserted = self.counted.stored_as(label).dropna(subset="program")
        return _aggregate_yearly_totals(inserted.dropDuplicates(self.counted.key))

    def _touched_by(self, label: str, next_label: str | None) -> DataFrame:
        """Recompute the totals affected by a load, as of just before version ``next_label``."""
        affected_keys = (
            _with_year(self.counted.stored_as(label)).select(*_TOTALS_KEY).distinct()
        )

        def filter_to_affected(df: DataFrame) -> DataFrame:
            return lookup(
                _with_year(df),
                affected_keys,
                _TOTALS_KEY,
                "left_semi",
                spread_by="txid",
            )

        totals = _aggregate_yearly_totals(
            self.counted.read(filter_to_affected, before=next_label)
        )
        return affected_keys.join(totals, _TOTALS_KEY, "left")


def merge_totals(
    inputs: Inputs,
    table: str,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Merge a period's payouts into the yearly totals at ``table`` and return all totals.

    Every counted payout is recorded, so periods may repeat or overlap without double counting, and
    payouts inserted, updated or deleted by late-arriving ledger rows are reconciled. With neither
    bound, the period starts at the earliest point with new rows since the last unbounded merge.
    An unbounded merge also syncs with the address files: new wallets are backfilled, untracked
    wallets' payouts are deleted, and programs whose addresses changed are recomputed, so the
    totals match a full rebuild. Backfilling a few wallets needs only an extract of the ledger.
    """
    require_any_address(inputs.wallet_files)
    state = _TotalsState(inputs.spark, table)
    require_any_program(inputs.watchlist, state.counted.read)
    if since or until:
        state.count(inputs, since, until)
        return state.settle()

    bucket_counts = KeyedTable(
        inputs.spark, f"{table}/census", _BUCKET_COUNTS_SCHEMA, ["stretch", "source"]
    )
    state.follow_lists(inputs, recount=bool(bucket_counts.versions.committed))
    changed_buckets = checkpoint(
        _count_rows_per_bucket(inputs.ledger).subtract(bucket_counts.read())
    )
    if since := _find_earliest_affected_time(inputs.ledger, changed_buckets):
        state.count(inputs, since, None)
        bucket_counts.upsert(
            changed_buckets, f"census-{len(bucket_counts.versions.committed)}"
        )
    return state.settle()
