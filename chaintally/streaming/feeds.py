"""Streaming Parquet sources (feeds) and helpers for running micro-batch jobs on them."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.errors import InputError
from chaintally.operators.addresses import require_any_address
from chaintally.operators.increments import ColumnBounds
from chaintally.sources.checked import read_table
from chaintally.sources.files import names_in, table_path
from chaintally.sources.inputs import Inputs
from chaintally.sources.schemas import OPTIONAL_FEED_COLUMNS, TABLES
from chaintally.sources.scratch import new_scratch_path, scratch_scope


def read_feed_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in a folder or its subfolders.

    A missing or null required column fails the job before the batch is written.
    """
    # Raise maxFileAge: by default Spark skips files over a week older than the newest one seen.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    feed = reader.parquet(folder)

    def require_not_null(name: str) -> Column:
        error_message = F.concat(
            F.col("_metadata.file_path"), F.lit(f" has no value for {name}")
        )
        return F.coalesce(name, F.raise_error(error_message)).alias(name)

    return feed.select(
        *(
            c if c in OPTIONAL_FEED_COLUMNS else require_not_null(c)
            for c in feed.columns
        )
    )


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    order: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Replay a stored table as a feed of about ``batches`` micro-batches, for backfills.

    Batches cover consecutive ranges of the id column ``order``, as in a live feed. Without it, rows
    are assigned to batches by hash and arrive in arbitrary order. Neither mode needs a shuffle.
    """
    schema = TABLES[table]
    folder = new_scratch_path(spark, f"{table}-feed")
    df = read_table(spark, table_path(data_dir, table), table)
    bounds = ColumnBounds.of(df, order) if order else ColumnBounds(None, None)
    if bounds.low is None:
        partition_id = F.pmod(F.xxhash64(*df.columns), F.lit(batches))
        df.withColumn("lot", partition_id).write.partitionBy("lot").parquet(folder)
    else:
        # Write the ranges sequentially, since the file source processes files in write order.
        for partition_id, id_range in enumerate(bounds.split(batches)):
            df.filter(id_range.covers(order)).write.parquet(
                f"{folder}/lot={partition_id}"
            )
    file_count = len(spark.read.schema(schema).parquet(folder).inputFiles())
    return read_feed_stream(
        spark, folder, schema, max(math.ceil(file_count / batches), 1)
    )


def union_feeds(**feeds: DataFrame) -> DataFrame:
    """Union several feeds into one stream so that a single checkpoint tracks all their offsets."""
    struct_dfs = (
        feed.select(F.struct("*").alias(name)) for name, feed in feeds.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        struct_dfs,
    )


def select_feed_rows(batch_df: DataFrame, feed_name: str) -> DataFrame:
    """Extract one feed's rows from a micro-batch of :func:`union_feeds`."""
    return batch_df.filter(f"{feed_name} IS NOT NULL").select(f"{feed_name}.*")


def run_stream(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> None:
    """Run ``process_batch`` on each micro-batch, checkpointing to ``<folder>/progress``.

    Without ``every``, process all available data and return. With a trigger interval such as
    ``"1 minute"``, run until stopped. After a restart, the last batch may be replayed with the same
    batch id; the tables deduplicate such writes by label.
    """
    existing_names = names_in(stream.sparkSession, folder)
    if existing_names and "progress" not in existing_names:
        raise InputError(f"{folder} is not empty but has no progress to resume from")
    writer = stream.writeStream.foreachBatch(scratch_scope()(process_batch))
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", f"{folder}/progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_wallet_stream(
    stream: DataFrame,
    inputs: Inputs,
    folder: str,
    process_batch: Callable[[DataFrame, int, Inputs], None],
    every: str | None = None,
) -> None:
    """Like :func:`run_stream`, but also pass freshly reloaded inputs to each batch.

    A batch processed with no wallets would be permanently lost, so blank address files fail the
    stream at startup or before the batch writes anything. A restart then reprocesses that batch.
    """

    def reload_inputs() -> Inputs:
        current_inputs = inputs.reopened()
        require_any_address(current_inputs.wallet_files)
        return current_inputs

    reload_inputs()
    run_stream(
        stream,
        folder,
        lambda batch_df, batch_id: process_batch(batch_df, batch_id, reload_inputs()),
        every,
    )
