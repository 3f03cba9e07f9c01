"""A hash-sharded table that supports point lookups without a full scan or file listing.

Rows are sorted by a hash of their key, the *locator*, whose leading bits determine the shard
directory. A lookup opens only the shards for its keys, and Parquet page skipping prunes the
non-matching pages. A heavily skewed key is spread across multiple write tasks and files.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.errors import InputError
from chaintally.operators.joins import get_shuffle_partitions
from chaintally.operators.ranges import MOST_RANGES, IdRanges
from chaintally.sources import files
from chaintally.sources.tables import SMALL_PAGE_OPTIONS

# Above this many keys, a full scan is more efficient than point lookups.
MOST_KEYS = 2048

_MAX_SHARD_BITS = 14
_LOCATOR = "_locator"


class KeyIndex:
    """A table stored at ``path`` and indexed by the ``key`` column."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._key = key

    @property
    def _locator(self) -> Column:
        return F.shiftrightunsigned(F.xxhash64(self._key), 1).alias(_LOCATOR)

    def _read(self, *paths: str) -> DataFrame:
        reader = self._spark.read.schema(
            f"{self._schema}, {_LOCATOR} bigint, shard bigint"
        )
        return reader.option("basePath", self._path).parquet(*paths)

    def write(self, rows: DataFrame, spread_by: str) -> None:
        """Write the index to a new directory.

        ``spread_by`` names a column that varies within a key and is used to split skewed keys. The
        rows are read twice, so pass a scan or a checkpoint. The shard count is roughly the
        session's number of shuffle partitions.
        """
        shard_bits = min(get_shuffle_partitions(rows).bit_length() - 1, _MAX_SHARD_BITS)
        (
            rows.select("*", self._locator)
            .repartitionByRange(_LOCATOR, spread_by)
            .withColumn("shard", F.shiftright(_LOCATOR, 63 - shard_bits))
            .sortWithinPartitions("shard", _LOCATOR, spread_by)
            .write.options(**SMALL_PAGE_OPTIONS)
            .parquet(self._path, partitionBy="shard")
        )
        shard_files_df = (
            self._read(self._path).select("shard", "_metadata.file_name").distinct()
        )
        file_counts = dict(shard_files_df.groupBy("shard").count().collect())
        files_per_shard = [file_counts.get(shard, 0) for shard in range(2**shard_bits)]
        files.write_json(self._spark, f"{self._path}/_shards.json", files_per_shard)

    @cached_property
    def _files_per_shard(self) -> list[int]:
        return files.read_json(self._spark, f"{self._path}/_shards.json")

    def _shards(self, wanted: set[int]) -> DataFrame:
        """Read the requested shards, raising on missing files instead of silently dropping rows."""
        nonempty_shards = [
            shard for shard in sorted(wanted) if self._files_per_shard[shard]
        ]
        if not nonempty_shards:
            return files.create_empty_df(
                self._spark, f"{self._schema}, {_LOCATOR} bigint"
            )
        df = self._read(*(f"{self._path}/shard={shard}" for shard in nonempty_shards))
        if files.count_input_files(df) != sum(
            self._files_per_shard[shard] for shard in nonempty_shards
        ):
            raise InputError(
                f"{self._path} no longer has the files that it was written with"
            )
        return df.drop("shard")

    def whole(self) -> DataFrame:
        """Return all rows in the index."""
        return self._shards(set(range(len(self._files_per_shard)))).drop(_LOCATOR)

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows matching ``keys_df``. Join on the key for exact matches."""
        locators_df = keys_df.select(self._locator).distinct().limit(MOST_KEYS + 1)
        locators = sorted(locator for (locator,) in locators_df.collect())
        if len(locators) > MOST_KEYS:
            return self.whole()

        def fetch_batch(batch: list[int]) -> DataFrame:
            df = self._shards(
                {locator * len(self._files_per_shard) >> 63 for locator in batch}
            )
            return df.filter(IdRanges(list(zip(batch, batch))).covers(_LOCATOR)).drop(
                _LOCATOR
            )

        offsets = range(0, max(len(locators), 1), MOST_RANGES)
        return reduce(
            DataFrame.union,
            (fetch_batch(locators[i : i + MOST_RANGES]) for i in offsets),
        )
