"""Input paths and lazily loaded datasets for jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chaintally.errors import InputError
from chaintally.operators.addresses import (
    clean_wallets,
    clean_watchlist,
    require_any_address,
)
from chaintally.operators.saved_lines import marks
from chaintally.sources import text_files
from chaintally.sources.checked import read_table
from chaintally.sources.files import table_path
from chaintally.sources.history_folder import HistoryFolder
from chaintally.sources.ledger import Ledger


@dataclass(frozen=True)
class Inputs:
    """A job's input paths. Each input is loaded on first use, so unused paths can be omitted.

    A path ending in ``.parquet`` is read as a table. Otherwise ``wallets_path`` points to address
    files, ``watchlist_path`` to a directory of ``<program>/<role>.addr`` files, ``rules_path`` to a
    CSV file and ``history_path`` to a history folder.
    """

    spark: SparkSession
    ledger_path: str | None = None
    wallets_path: str | None = None
    watchlist_path: str | None = None
    rules_path: str | None = None
    history_path: str | None = None
    prices_path: str | None = None

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Inputs:
        """Create inputs that read each table from ``<folder>/<table>.parquet``."""
        return cls(
            spark,
            ledger_path=folder,
            wallets_path=table_path(folder, "wallet_files"),
            watchlist_path=table_path(folder, "watchlist_lines"),
            rules_path=table_path(folder, "program_rules"),
            history_path=table_path(folder, "history_lines"),
            prices_path=table_path(folder, "price_ticks"),
        )

    def reopened(self, **path_overrides: str) -> Inputs:
        """Return an uncached copy that picks up new files, with optional path overrides."""
        return replace(self, **path_overrides)

    @cached_property
    def ledger(self) -> Ledger:
        """The seven ledger tables."""
        return Ledger.read(self.spark, _require_path(self.ledger_path, "ledger"))

    @cached_property
    def wallet_files(self) -> DataFrame:
        """``file_id, content``: the raw contents of the users' address files."""
        path = _require_path(self.wallets_path, "wallets")
        if _is_parquet_path(path):
            return read_table(self.spark, path, "wallet_files")
        return text_files.read_wallet_files(self.spark, path)

    @cached_property
    def wallets(self) -> DataFrame:
        """``wallet``: the distinct tracked addresses."""
        return clean_wallets(self.wallet_files)

    @cached_property
    def required_wallets(self) -> DataFrame:
        """Like :attr:`wallets`, but raises if empty so that jobs cannot erase stored results."""
        require_any_address(self.wallet_files)
        return self.wallets

    @cached_property
    def watchlist_lines(self) -> DataFrame:
        """``program, role, line``: the raw lines of the programs' address files."""
        path = _require_path(self.watchlist_path, "watchlist")
        if _is_parquet_path(path):
            return read_table(self.spark, path, "watchlist_lines")
        return text_files.read_watchlist_files(self.spark, path)

    @cached_property
    def watchlist(self) -> DataFrame:
        """``program, role, address``: the deduplicated watchlist entries."""
        return clean_watchlist(self.watchlist_lines)

    @cached_property
    def rules(self) -> DataFrame:
        """One rule per program and role."""
        path = _require_path(self.rules_path, "rules")
        if _is_parquet_path(path):
            return read_table(self.spark, path, "program_rules")
        return text_files.read_rules_file(self.spark, path)

    @cached_property
    def history_folder(self) -> HistoryFolder:
        """The history store, for jobs that modify saved histories."""
        path = _require_path(self.history_path, "history")
        if _is_parquet_path(path):
            raise InputError(
                f"{path} is a table of lines; adopt it into a history folder first"
            )
        return HistoryFolder(self.spark, path)

    @property
    def history(self) -> DataFrame:
        """``wallet, line_no, line``: the current snapshot of the saved histories."""
        path = _require_path(self.history_path, "history")
        if _is_parquet_path(path):
            return read_table(self.spark, path, "history_lines")
        return self.history_folder.lines()

    @property
    def marks(self) -> DataFrame:
        """``wallet, mark``: the current watermark (highest block id) of each saved history."""
        if _is_parquet_path(_require_path(self.history_path, "history")):
            return marks(self.history)
        return self.history_folder.marks()

    @cached_property
    def prices(self) -> DataFrame:
        """``symbol, quote_time, usd, received_at``: the raw quotes."""
        path = _require_path(self.prices_path, "prices")
        return read_table(self.spark, path, "price_ticks")


def _require_path(path: str | None, input_name: str) -> str:
    if path is None:
        raise InputError(f"this job needs the path of the {input_name}")
    return path


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
