"""Versioned Parquet tables for incremental loads.

Every write has a label and is skipped if that label is already committed, so retried loads and
replayed micro-batches are idempotent. In both cases the write returns the rows stored under its
label, so a job that populates one table from another can be restarted between the two writes.

Keyed tables are sorted by the *locator*, a number derived from the key. A lookup pushes down the
batch's locators as range predicates, so it reads only nearby Parquet pages instead of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from chaintally.operators.joins import semi_join_keys
from chaintally.operators.ranges import IdRanges, is_worth_pruning
from chaintally.sources.files import create_empty_df
from chaintally.sources.scratch import checkpoint, materialize_with_metric
from chaintally.sources.versions import (
    Version,
    VersionedFolder,
    select_versions_to_compact,
)

# Number of active versions that triggers compaction of the newer ones.
COMPACT_AFTER = 24
# Keep Parquet pages small, since a page is the smallest unit that a lookup can read.
SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": 2000,
    "parquet.block.size": 32 * 2**20,
}

_COMPACTION = "compaction"
_LOCATOR = "_locator"


def _locator(key: StructType) -> Column:
    """Return the first key column if it is a bigint, else a hash that clusters by that column."""
    if key[0].dataType == LongType():
        return F.col(key[0].name)
    return F.expr(
        f"shiftleft(bigint(hash({key[0].name})), 30) + hash({', '.join(key.names)})"
    )


class AppendTable:
    """A table whose rows are immutable once written."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str] = ()
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.versions = VersionedFolder(spark, path)
        self._stored_schema = f"{schema}, {_LOCATOR} bigint, version bigint"
        self._key_schema = StructType([self.schema[name] for name in key])

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        if not versions:
            return create_empty_df(self.spark, self._stored_schema)
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.versions.root
        )
        return reader.parquet(*(version.path for version in versions))

    def _content(self, rows: DataFrame, versions: Sequence[Version]) -> DataFrame:
        return rows.select(*self.schema.names)

    def read(
        self,
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        before: str | None = None,
    ) -> DataFrame:
        """Read the current table, or its state just before the label ``before`` was committed.

        The result is empty if nothing has been written. ``key_filter`` is applied at the scan, so
        only the selected keys are shuffled.
        """
        versions = self.versions.current(self.versions.find(before))
        return self._content(key_filter(self._scan(versions)), versions)

    def look_up(self, keys: DataFrame, max_key_count: int) -> DataFrame:
        """Return the rows matching ``keys``, which holds at most ``max_key_count`` keys."""
        keys = keys.select(*self.key).to(self._key_schema)

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            if is_worth_pruning(rows):
                in_range = IdRanges.of(keys, _locator(self._key_schema), rows).covers(
                    _LOCATOR
                )
                rows = rows.filter(in_range | F.isnull(_LOCATOR))
            return semi_join_keys(rows, keys, max_key_count)

        return self.read(filter_by_keys)

    def latest(self) -> DataFrame:
        """Return the rows of the most recent write, ignoring compactions."""
        newest_first = reversed(self.versions.committed)
        writes = (
            version
            for version in newest_first
            if not version.label.startswith(_COMPACTION)
        )
        return self._scan(list(islice(writes, 1))).select(*self.schema.names)

    def stored_as(self, label: str) -> DataFrame:
        """Return the rows written under ``label``."""
        return self._scan([self.versions.find(label)]).select(*self.schema.names)

    def write(self, rows: DataFrame, label: str, *, replace: bool = False) -> DataFrame:
        """Append rows, or overwrite if ``replace`` is set, unless ``label`` is already committed."""
        if self.versions.find(label) is None:
            with self.versions.commit(label, full=replace) as version:
                self._store(rows, version)
            self._compact()
        return self.stored_as(label)

    def _store(self, rows: DataFrame, version: Version) -> None:
        rows = rows.to(self.schema)
        if self.key:
            rows = rows.withColumn(_LOCATOR, _locator(self._key_schema))
            rows = rows.sortWithinPartitions(_LOCATOR)
        rows.write.options(**SMALL_PAGE_OPTIONS).parquet(version.path)

    def _compacted(
        self, versions: Sequence[Version], is_full_compaction: bool
    ) -> DataFrame:
        return self._scan(versions)

    def _compact(self) -> None:
        active_versions = self.versions.current()
        if to_compact := select_versions_to_compact(active_versions, COMPACT_AFTER):
            rows = self._compacted(to_compact, to_compact == active_versions)
            if self.key:
                rows = rows.repartitionByRange(_locator(self._key_schema))
            label = f"{_COMPACTION}-{len(self.versions.committed)}"
            with self.versions.commit(label, replacing_from=to_compact[0]) as version:
                self._store(rows, version)


class KeyedTable(AppendTable):
    """A merge-on-read table exposing the latest row per key. Loads write only changed rows."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, f"{schema}, deleted boolean", key)

    def _newest(self, rows: DataFrame, versions: Sequence[Version]) -> DataFrame:
        if len(versions) > 1:
            key_window = Window.partitionBy(*self.key).orderBy(F.desc("version"))
            rows = rows.withColumn("age", F.row_number().over(key_window)).filter(
                "age = 1"
            )
        return rows.select(*self.schema.names)

    def _content(self, rows: DataFrame, versions: Sequence[Version]) -> DataFrame:
        return self._newest(rows, versions).filter("NOT deleted").drop("deleted")

    def _compacted(
        self, versions: Sequence[Version], is_full_compaction: bool
    ) -> DataFrame:
        # Tombstones must be retained while an older version may still contain their keys.
        latest_df = self._newest(self._scan(versions), versions)
        return latest_df.filter("NOT deleted") if is_full_compaction else latest_df

    def upsert(
        self, rows: DataFrame, label: str, *, delete_when: str = "false"
    ) -> DataFrame:
        """Upsert rows (at most one per key), deleting keys whose row matches ``delete_when``."""
        return self.write(rows.withColumn("deleted", F.expr(delete_when)), label).drop(
            "deleted"
        )

    def merge(
        self,
        rows: DataFrame,
        label: str,
        agg_exprs: Mapping[str, str],
        *,
        delete_when: str = "false",
    ) -> DataFrame:
        """Aggregate rows (at most one per key) with the existing rows and upsert the result.

        ``agg_exprs`` maps each non-key column to an aggregate over a key's existing and new rows.
        """
        if self.versions.current() and not self.versions.find(label):
            rows, row_count = materialize_with_metric(checkpoint, rows, "count(*)")
            rows = (
                self.look_up(rows, row_count)
                .unionByName(rows)
                .groupBy(*self.key)
                .agg(
                    *(
                        F.expr(f"{agg_expr} AS {name}")
                        for name, agg_expr in agg_exprs.items()
                    )
                )
            )
        return self.upsert(rows, label, delete_when=delete_when)


def save_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the Parquet table ``<folder>/<name>`` with a job's result and read it back."""
    path = f"{folder}/{name}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
