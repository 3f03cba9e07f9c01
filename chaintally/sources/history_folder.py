"""Storage for all wallet histories, as CSV files in one versioned directory.

Each run adds a version containing some of these parts:

``rows``
    ``wallet,tx_hash,block_id,timestamp``: rows found by the run, newest first within each wallet.
``lines``
    ``wallet,line_no,line``: raw lines from single-wallet history files, stored verbatim.
``restarted``
    ``wallet``: wallets whose history was reset, invalidating their earlier rows and lines.
``marks``
    ``wallet,mark``: the watermark (highest block id) of the version's rows and lines, so a refresh
    does not have to scan them.
``changes``
    The change log of a repair.
``past_changes``
    The ``changes`` of all repairs before a compaction, each tagged with its original version.

Compaction merges several versions into one. Refreshes trigger it automatically once
``COMPACT_AFTER`` versions have accumulated, so readers never open more than that many.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.errors import InputError
from chaintally.operators.joins import lookup
from chaintally.operators.saved_lines import marks
from chaintally.sources import files
from chaintally.sources.csv_files import csv_reader, csv_writer
from chaintally.sources.schemas import HISTORY_LINES
from chaintally.sources.versions import (
    Version,
    VersionedFolder,
    select_versions_to_compact,
)
from chaintally.threads import run_concurrently

HISTORY_COLUMNS = ["wallet", "tx_hash", "block_id", "timestamp"]

# Sentinel line number for rows written by a run, so they sort after all lines of an imported file.
APPENDED_LINE_NO = 2**63 - 1

COMPACT_AFTER = 16

_REPAIR, _COMPACTION = "repair", "compaction"
_CHANGES_SCHEMA = "wallet string, tx_hash string, action string, block_id bigint, timestamp timestamp_ntz"
_PART_SCHEMAS = {
    "rows": "wallet string, tx_hash string, block_id string, timestamp string",
    "lines": HISTORY_LINES,
    "restarted": "wallet string",
    "marks": "wallet string, mark bigint",
    "changes": _CHANGES_SCHEMA,
    "past_changes": f"{_CHANGES_SCHEMA}, repaired_in bigint",
}


def sort_newest_first(rows: DataFrame) -> DataFrame:
    """Sort history rows by wallet, then by block timestamp descending."""
    return rows.select(*HISTORY_COLUMNS).orderBy(
        "wallet", F.desc("timestamp"), "tx_hash"
    )


def _read_watermarks(parts: dict[str, DataFrame]) -> DataFrame:
    watermark_dfs = [marks(parts["lines"])] if "lines" in parts else []
    if "rows" in parts:
        watermark_dfs.append(
            parts["rows"].groupBy("wallet").agg(F.max("block_id").alias("mark"))
        )
    return reduce(DataFrame.unionByName, watermark_dfs)


class HistoryFolder:
    """Reads and updates the histories under ``path``. A missing directory is treated as empty."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = VersionedFolder(spark, path)

    def lines(self, before: Version | None = None) -> DataFrame:
        """Return ``wallet, line_no, line`` for all wallets, as of now or just before a version."""
        versions = self.versions.current(before)
        self.versions.require_retained(versions)
        return self._live(self._lines_in(versions), versions)

    def marks(self) -> DataFrame:
        """Return ``wallet, mark``: each wallet's watermark (highest block id), or null if none."""
        versions = self.versions.current()
        self.versions.require_retained(versions)
        return self._marks_in(versions)

    def _marks_in(self, versions: Sequence[Version]) -> DataFrame:
        versions_to_scan = [
            v for v in versions if not files.exists(self.spark, f"{v.path}/marks")
        ]
        parsed_df = marks(self._lines_in(versions_to_scan), "version")
        active_df = self._live(
            self._read("marks", versions).unionByName(parsed_df), versions
        )
        return active_df.groupBy("wallet").agg(F.max("mark").alias("mark"))

    def _lines_in(self, versions: Sequence[Version]) -> DataFrame:
        appended_df = self._read("rows", versions).selectExpr(
            "wallet",
            f"{APPENDED_LINE_NO} AS line_no",
            "array_join(array(tx_hash, block_id, timestamp), ',', '') AS line",
            "version",
        )
        return self._read("lines", versions).unionByName(appended_df)

    def _live(self, rows: DataFrame, versions: Sequence[Version]) -> DataFrame:
        """Filter out rows written before each wallet's most recent reset."""
        resets_by_wallet = self._read("restarted", versions).groupBy("wallet")
        resets_by_wallet = resets_by_wallet.agg(F.expr("max(version) AS restarted_in"))
        joined_df = lookup(
            rows, resets_by_wallet, "wallet", "left", spread_by=rows.columns
        )
        active_df = joined_df.filter("restarted_in IS NULL OR version >= restarted_in")
        return active_df.drop("version", "restarted_in")

    def added_in(self, version: Version | None) -> DataFrame:
        """Return the rows added in ``version`` with unparsed timestamps; empty if it is None."""
        versions = [version] if version else []
        self.versions.require_retained(versions)
        rows = self._read("rows", versions)
        return rows.withColumn("block_id", F.col("block_id").cast("bigint")).drop(
            "version"
        )

    def changes(self) -> DataFrame:
        """Return the change log of all repairs, with the ``version`` each repair wrote."""
        repair_versions, compacted_versions = [], []
        for version in reversed(self.versions.committed):
            if version.label == _REPAIR:
                repair_versions.append(version)
            elif version.label == _COMPACTION and version.first == 0:
                compacted_versions = [version]
                break
        past_changes_df = self._read("past_changes", compacted_versions).drop("version")
        return self._read("changes", repair_versions).union(past_changes_df)

    def adopt(self, lines: DataFrame) -> None:
        """Initialize the history by importing lines from existing single-wallet history files."""
        if self.versions.committed:
            raise InputError(f"{self.versions.root} already holds a history")
        self._commit("adoption", {"lines": lines}, full=True)

    def replace(self, rows: DataFrame) -> None:
        """Replace the history with the rows from a full scan."""
        self._commit("scan", {"rows": rows}, full=True)

    def append(self, rows: DataFrame, restarted: DataFrame, label: str) -> None:
        """Append rows, replacing the existing history of any wallet in ``restarted``."""
        parts = {"rows": rows}
        if not restarted.isEmpty():
            parts["restarted"] = restarted
        self._commit(label, parts)
        self._merge(select_versions_to_compact(self.versions.current(), COMPACT_AFTER))

    def compact(self) -> int:
        """Compact all current versions into one, if needed, and return the number merged."""
        versions = self.versions.current()
        is_compacted = [version.label for version in versions] == [_COMPACTION]
        self._merge(versions_to_merge := [] if is_compacted else versions)
        return len(versions_to_merge)

    def _merge(self, versions: list[Version]) -> None:
        """Merge the given most recent versions into one, preserving rows, lines and watermarks."""
        if not versions:
            return
        self.versions.require_retained(versions)
        parts = {name: self._read(name, versions) for name in ("rows", "lines")}
        parts = {
            name: self._live(df, versions) for name, df in parts.items() if df.head()
        }
        if is_full_compaction := versions == self.versions.current():
            metadata = {
                "past_changes": self.changes().withColumnRenamed(
                    "version", "repaired_in"
                )
            }
        else:
            # Keep the reset markers, since older versions still hold these wallets' pre-reset data.
            metadata = {
                "restarted": self._read("restarted", versions)
                .select("wallet")
                .distinct()
            }
        parts |= {name: df for name, df in metadata.items() if df.head()}
        parts["marks"] = self._marks_in(versions)
        self._commit(
            _COMPACTION, parts, full=is_full_compaction, replacing_from=versions[0]
        )

    def rewrite(
        self, kept: DataFrame, corrected: DataFrame, changes: DataFrame
    ) -> None:
        """Atomically replace the history with a repair's ``kept`` lines and ``corrected`` rows."""
        parts = {"lines": kept, "rows": corrected, "changes": changes}
        self._commit(_REPAIR, parts, full=True)

    def _commit(
        self, label: str, parts: dict[str, DataFrame], **commit_options
    ) -> None:
        def write_part(name: str, rows: DataFrame) -> None:
            output_df = sort_newest_first(rows) if name == "rows" else rows
            csv_writer(output_df).save(f"{version.path}/{name}")

        if "marks" not in parts:
            parts = {**parts, "marks": _read_watermarks(parts)}
        with self.versions.commit(label, **commit_options) as version:
            run_concurrently(
                self.spark, *(partial(write_part, *part) for part in parts.items())
            )
            if label == _COMPACTION and self.versions.is_outdated():
                raise InputError(
                    f"another job wrote to {self.versions.root}; compact it again"
                )

    def _read(self, part: str, versions: Sequence[Version]) -> DataFrame:
        schema = f"{_PART_SCHEMAS[part]}, version bigint"
        paths = [f"{version.path}/{part}" for version in versions]
        paths = [path for path in paths if files.exists(self.spark, path)]
        if not paths:
            return files.create_empty_df(self.spark, schema)
        return (
            csv_reader(self.spark, schema)
            .option("basePath", self.versions.root)
            .load(paths)
        )
