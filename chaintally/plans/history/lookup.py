"""Look up any address's history and program transactions without scanning the ledger.

One job indexes the full ledger, independently of wallets and programs. Each request then reads
about two pages of the store per wallet, one per tx and one per watchlist address, and always uses
the current watchlist.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.errors import InputError
from chaintally.functions.amounts import BASE_UNITS_TYPE, to_whole_coins
from chaintally.functions.text import to_lower_hex
from chaintally.operators.address_book import AddressIndex
from chaintally.operators.addresses import clean_wallets
from chaintally.operators.flows import aggregate_coin_flows, build_legs
from chaintally.operators.joins import broadcast_config_table, lookup, prefilter_by_keys
from chaintally.operators.programs import get_program_addresses
from chaintally.sources.history_folder import HISTORY_COLUMNS
from chaintally.sources.inputs import Inputs
from chaintally.sources.key_index import KeyIndex
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import discard, materialize_with_metric, written
from chaintally.sources.versions import VersionedFolder
from chaintally.threads import run_concurrently

_ADDRESSES_SCHEMA = "address string, code bigint"
_RECEIPTS_SCHEMA = f"tx_id bigint, code bigint, outputs bigint, net {BASE_UNITS_TYPE}"
_TXS_SCHEMA = "tx_id bigint, hash binary, block_id bigint, timestamp timestamp_ntz, payees array<bigint>"

# Commit label for store versions that use the schemas above.
_LAYOUT = "coded-lookup"


class LookupStore:
    """Store of all (address, incoming tx) pairs, indexed both by address and by tx.

    Pairs contain only numeric values. Each address, tx hash and tx timestamp is stored once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.addresses = KeyIndex(
            spark, f"{path}/addresses", _ADDRESSES_SCHEMA, "address"
        )
        self.receipts = KeyIndex(spark, f"{path}/receipts", _RECEIPTS_SCHEMA, "code")
        self.txs = KeyIndex(spark, f"{path}/txs", _TXS_SCHEMA, "tx_id")

    @classmethod
    def build(cls, ledger: Ledger, folder: str) -> LookupStore:
        """Write a new store version. Requests use the previous version until it is committed."""
        address_index = AddressIndex.of(ledger.outputs)
        legs_by_tx = build_legs(
            ledger, address_index.coded(ledger.linked_outputs)
        ).repartition("tx_id")
        payments = (
            aggregate_coin_flows(legs_by_tx, "code", outputs="count_if(NOT is_spend)")
            .filter("receives")
            .groupBy("tx_id")
            .agg(F.expr("collect_list(struct(code, outputs, net)) AS paid"))
        )
        staged = written(
            ledger.with_time_in_bulk(payments).selectExpr(
                "tx_id",
                "unhex(txid) AS hash",
                "block_id",
                "tx_time AS timestamp",
                "paid",
            )
        )
        receipts = staged.selectExpr("tx_id", "inline(paid)")
        txs = staged.selectExpr("* EXCEPT (paid)", "paid.code AS payees")
        with VersionedFolder(staged.sparkSession, folder).commit(
            _LAYOUT, full=True
        ) as version:
            store = cls(staged.sparkSession, version.path)
            run_concurrently(
                staged.sparkSession,
                partial(store.receipts.write, receipts, spread_by="tx_id"),
                partial(store.txs.write, txs, spread_by="block_id"),
                partial(
                    store.addresses.write,
                    address_index.entries.drop("node"),
                    spread_by="code",
                ),
            )
        discard(staged)
        return store

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> LookupStore:
        """Open the latest committed version of the store."""
        versions = VersionedFolder(spark, folder).current()
        if not versions:
            raise InputError(f"there is no lookup store at {folder}; build it first")
        if versions[-1].label != _LAYOUT:
            raise InputError(
                f"the lookup store at {folder} has another layout; build it again"
            )
        return cls(spark, versions[-1].path)

    def _with_code(self, addresses: DataFrame) -> DataFrame:
        """Replace ``address`` with ``code`` in a small DataFrame, dropping addresses with no outputs."""
        return written(
            self.addresses.near(addresses).join(addresses, "address").drop("address")
        )

    def answer(self, wallets: DataFrame, watchlist: DataFrame) -> DataFrame:
        """Return ``outputs``, net ``ada_amount`` and ``programs`` per wallet and incoming tx."""
        wallet_codes = self._with_code(
            wallets.selectExpr("wallet", "wallet AS address").distinct()
        )
        program_codes = self._with_code(get_program_addresses(watchlist))
        history = lookup(
            self.receipts.near(wallet_codes), wallet_codes, "code", spread_by="tx_id"
        )
        history, row_count = materialize_with_metric(
            written, history.drop("code"), "count(*)"
        )
        txs = (
            prefilter_by_keys(
                self.txs.near(history), history.select("tx_id"), row_count
            )
            .withColumn("code", F.explode("payees"))
            .join(broadcast_config_table(program_codes), "code", "left")
            .groupBy("tx_id", "hash", "block_id", "timestamp")
            .agg(F.expr("sort_array(collect_set(program)) AS programs"))
        )
        enriched = history.join(txs, "tx_id").withColumn(
            "tx_hash", to_lower_hex("hash")
        )
        return enriched.select(
            *HISTORY_COLUMNS,
            "outputs",
            to_whole_coins("net").alias("ada_amount"),
            F.expr(
                "if(size(programs) > 0, array_join(programs, ','), NULL) AS programs"
            ),
        )


def build_lookup_store(inputs: Inputs, store: str) -> DataFrame:
    """Index the full ledger for lookups and return the store's row count and last block."""
    txs = LookupStore.build(inputs.ledger, store).txs.whole()
    return txs.selectExpr(
        "nvl(sum(size(payees)), 0) AS row_count", "max(block_id) AS last_block"
    )


def look_up_wallets(
    inputs: Inputs, store: str, address: str | Sequence[str]
) -> DataFrame:
    """Return incoming txs for one or a few addresses, with net amount and programs, newest first.

    Only the store and the watchlist are read. An address that was never paid returns no rows. Raise an
    error if the request contains no address, or if the store or any of its files is missing.
    """
    requests = F.lit([address] if isinstance(address, str) else list(address)).cast(
        "array<string>"
    )
    wallets = clean_wallets(inputs.spark.tvf.explode(requests).toDF("content"))
    if wallets.isEmpty():
        raise InputError("no request holds an address")
    history = LookupStore.open(inputs.spark, store).answer(wallets, inputs.watchlist)
    return history.orderBy("wallet", F.desc("timestamp"), "tx_hash")
