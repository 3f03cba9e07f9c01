"""Ledger tables with consistent, descriptive column names."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.functions.text import to_lower_hex
from chaintally.functions.times import timestamp_literal
from chaintally.sources.buckets import read_bucketed
from chaintally.sources.checked import read_table
from chaintally.sources.files import exists, read_json, table_path
from chaintally.sources.key_index import KeyIndex
from chaintally.sources.schemas import LEDGER_TABLES
from chaintally.sources.versions import VersionedFolder

# Composite key of an output: the tx that created it and its index within that tx.
OUTPOINT = ["tx_id", "out_index"]

# Optional eighth snapshot table: outputs pre-joined with their spending tx.
LINKED_OUTPUTS = "linked_outputs"
_LINKED_SCHEMA = (
    "tx_id bigint, out_index int, output_id bigint, address string, value decimal(20,0), "
    "spent_by bigint"
)

# Outpoint key columns in the raw chain index tables.
OUTPOINT_COLUMNS = {
    "tx_out": ["tx_id", "index"],
    "tx_in": ["tx_out_id", "tx_out_index"],
}

# Records how a snapshot was created.
METADATA_FILE = "_snapshot.json"


@dataclass(frozen=True)
class SnapshotLayout:
    """Optimizations applied once when writing a snapshot, to speed up downstream jobs.

    ``link_spends`` stores a copy of the outputs pre-joined with their spending tx. ``buckets``
    instead buckets outputs and inputs by outpoint, so joining them needs no shuffle or extra
    storage. ``index_hashes`` builds an index from tx hash to tx id.
    """

    link_spends: bool = False
    buckets: int | None = None
    index_hashes: bool = False


def open_hash_index(spark: SparkSession, root: str) -> KeyIndex:
    """Open the ``hash, tx_id`` index of a snapshot written with ``index_hashes``."""
    return KeyIndex(spark, f"{root}/tx_hashes", "hash binary, tx_id bigint", "hash")


def _newest(spark: SparkSession, folder: str) -> str:
    snapshots = VersionedFolder(spark, folder).current()
    return snapshots[-1].path if snapshots else folder


def _read_metadata(spark: SparkSession, root: str) -> dict:
    path = f"{root}/{METADATA_FILE}"
    return read_json(spark, path) if exists(spark, path) else {}


def read_snapshot_metadata(spark: SparkSession, folder: str) -> dict:
    """Return the metadata of a folder's latest snapshot, or an empty dict for exported tables."""
    return _read_metadata(spark, _newest(spark, folder))


class Ledger:
    """The seven tables of a chain index, each opened lazily on first use.

    The source schema uses ``tx_out_id`` or ``id`` for three different things. Here each column name
    has the same meaning in every table, so tables can be joined by column name.
    """

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        linked: DataFrame | None = None,
        hash_index: KeyIndex | None = None,
    ):
        self.table = cache(open_table)
        self._linked, self._hashes = linked, hash_index

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Ledger:
        """Open a folder of exported Parquet tables, or the latest snapshot in a snapshot folder."""
        root = _newest(spark, folder)
        layout = SnapshotLayout(**_read_metadata(spark, root).get("layout", {}))

        def open_table(name: str) -> DataFrame:
            path = table_path(root, name)
            bucket_columns = OUTPOINT_COLUMNS.get(name)
            if layout.buckets and bucket_columns:
                return read_bucketed(
                    spark, path, LEDGER_TABLES[name], bucket_columns, layout.buckets
                )
            return read_table(spark, path, name)

        linked_path = table_path(root, LINKED_OUTPUTS)
        return cls(
            open_table,
            (
                spark.read.schema(_LINKED_SCHEMA).parquet(linked_path)
                if exists(spark, linked_path)
                else None
            ),
            open_hash_index(spark, root) if layout.index_hashes else None,
        )

    def replacing(self, **overrides: DataFrame) -> Ledger:
        """Return a ledger with the given tables overridden, e.g. by a feed's micro-batch."""
        return Ledger(
            lambda name: overrides[name] if name in overrides else self.table(name),
            None if overrides.keys() & {"tx_out", "tx_in"} else self._linked,
            None if "tx" in overrides else self._hashes,
        )

    def tx_ids_near(self, txids: DataFrame) -> DataFrame:
        """Return candidate ``txid, tx_id`` rows to join with a column of hex hashes.

        The result may include other txs. With a hash index, a small lookup reads one page per hash
        and does not scan the tx table.
        """
        hashes = txids.select(F.unhex(txids.columns[0]).alias("hash"))
        txs = self.txs if self._hashes is None else self._hashes.near(hashes)
        return txs.select(to_lower_hex("hash").alias("txid"), "tx_id")

    def during(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> Ledger:
        """Return a ledger with its blocks filtered to the time range ``[since, until)``.

        Outputs of earlier blocks are retained, so spends within the range can still be valued.
        """
        blocks = self.table("chain_block")
        if since is not None:
            blocks = blocks.filter(F.col("time") >= timestamp_literal(since))
        if until is not None:
            blocks = blocks.filter(F.col("time") < timestamp_literal(until))
        return self.replacing(chain_block=blocks)

    @cached_property
    def blocks(self) -> DataFrame:
        """``block_id, tx_time``: every tx in a block shares the block's timestamp."""
        return self.table("chain_block").selectExpr("id AS block_id", "time AS tx_time")

    @cached_property
    def txs(self) -> DataFrame:
        """``tx_id, hash, block_id, fee``."""
        return self.table("tx").selectExpr("id AS tx_id", "hash", "block_id", "fee")

    @cached_property
    def outputs(self) -> DataFrame:
        """``output_id, tx_id, out_index, address, value``."""
        return self.table("tx_out").selectExpr(
            "id AS output_id", "tx_id", "index AS out_index", "address", "value"
        )

    @property
    def linked_outputs(self) -> DataFrame:
        """The :attr:`outputs`, including ``spent_by`` if the snapshot precomputed it."""
        return self.outputs if self._linked is None else self._linked

    @cached_property
    def inputs(self) -> DataFrame:
        """``tx_id, out_index, spent_by``: an outpoint and the id of the tx that spends it."""
        return self.table("tx_in").selectExpr(
            "tx_out_id AS tx_id", "tx_out_index AS out_index", "tx_in_id AS spent_by"
        )

    @cached_property
    def tokens(self) -> DataFrame:
        """``output_id, ident, quantity``: one row per token in an output."""
        return self.table("ma_tx_out").selectExpr(
            "tx_out_id AS output_id", "ident", "quantity"
        )

    @cached_property
    def mints(self) -> DataFrame:
        """``mint_id, ident, quantity``; a burn has a negative quantity."""
        return self.table("ma_tx_mint").selectExpr("id AS mint_id", "ident", "quantity")

    @cached_property
    def assets(self) -> DataFrame:
        """``ident, policy, name``: one row per token type."""
        return self.table("multi_asset").selectExpr("id AS ident", "policy", "name")

    @cached_property
    def dated_txs(self) -> DataFrame:
        """``tx_id, txid, fee, block_id, tx_time`` for txs with a matching block."""
        return self._dated(self.txs)

    @cached_property
    def tx_times(self) -> DataFrame:
        """``tx_id, tx_time`` for txs with a matching block."""
        return self.dated_txs.select("tx_id", "tx_time")

    def with_time(self, df: DataFrame) -> DataFrame:
        """Join on ``tx_id`` to add ``txid`` (the hex hash), ``fee``, ``block_id`` and ``tx_time``.

        The tables are exported at different times, so a tx or its block may be missing. Such a tx
        has no timestamp and its rows are dropped.
        """
        return self._dated(df.join(self.txs, "tx_id"))

    def with_time_in_bulk(
        self, df: DataFrame, per_block: DataFrame | None = None
    ) -> DataFrame:
        """Like :meth:`with_time`, but optimized for input that covers a large share of the txs.

        Txs are joined to blocks first, so ``df`` is shuffled at most once, and not at all if it is
        already partitioned by ``tx_id``. If given, ``per_block`` is also joined on ``block_id``.
        """
        txs = self.txs.join(self.blocks, "block_id")
        if per_block is not None:
            txs = txs.join(per_block, "block_id")
        return (
            df.join(txs, "tx_id").withColumn("txid", to_lower_hex("hash")).drop("hash")
        )

    def _dated(self, txs: DataFrame) -> DataFrame:
        return (
            txs.join(self.blocks, "block_id")
            .withColumn("txid", to_lower_hex("hash"))
            .drop("hash")
        )
