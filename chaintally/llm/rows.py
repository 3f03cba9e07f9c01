"""Helpers to identify, sample and number documents without shuffling their text."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chaintally.llm.batches import ROW_BYTES, text_bytes
from chaintally.operators.joins import anti_join_keys, get_shuffle_partitions
from chaintally.sources.scratch import materialize_with_metric, written

_LEVELS_PER_DOUBLING = 64


def row_key() -> Column:
    """A hash of id and text. Unlike the id it is never null, and only repeated rows share it."""
    return F.xxhash64("doc_id", text_bytes()).alias("row_key")


def group_key(*columns: str) -> Column:
    """Hash the given columns into a null-safe grouping and join key."""
    return F.xxhash64(
        F.lit(len(columns)), *(F.isnull(name) for name in columns), *columns
    )


def row_identity(key: str | Column, *extra_columns: Column) -> list[Column]:
    """Return two non-null hashes that identify a row by id, ``key`` and ``extra_columns``.

    Distinct ids never collide on the first hash, so ``row_key`` only has to be unique per id.
    """
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64(key, *extra_columns).alias("row_hash"),
    ]


def drop_rejected(documents: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop documents matching ``rejected_df`` on ``doc_id, row_key, lang``, preserving all columns.

    Very few retained rows are shuffled, regardless of how many rows are rejected.
    """
    rejected_keys = rejected_df.select(
        *row_identity("row_key", group_key("lang"))
    ).distinct()
    keyed_df = documents.select(
        *row_identity(row_key(), group_key("lang")), F.struct("*").alias("row")
    )
    return anti_join_keys(
        keyed_df, *materialize_with_metric(written, rejected_keys, "count(*)")
    ).select("row.*")


def create_lookup_table(
    spark: SparkSession, rows: Sequence[Sequence[int]], *names: str
) -> DataFrame:
    """Create a broadcast lookup table from rows of integers. The caller must bound its size."""
    columns = [
        pa.array([row[i] for row in rows], pa.int64()) for i in range(len(names))
    ]
    return F.broadcast(spark.createDataFrame(pa.table(columns, names=names)))


def log_scale_level(value: Column) -> Column:
    """Bucket a positive 64-bit number into one of about 4,000 log-scale levels."""
    return F.floor(F.log2(value) * _LEVELS_PER_DOUBLING)


def find_budget_cutoff(
    level_costs: Iterable[tuple[int, int]], budget: int
) -> int | None:
    """Return the first level whose cumulative cost exceeds ``budget``, or None if all fit."""
    for level, cost in level_costs:
        budget -= cost
        if budget < 0:
            return level
    return None


def get_consistent_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return ``doc_id, label`` for ids whose non-null labels are all 0 or all 1."""
    label = F.col(label_column).cast("int")
    return (
        labels.groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter("doc_id IS NOT NULL AND label = highest AND label IN (0, 1)")
        .drop("highest")
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_bytes: Mapping[int, int]
) -> DataFrame:
    """Sample distinct, untruncated ``text, label`` rows, up to ``max_bytes[label]`` per label.

    ``labels`` comes from :func:`get_consistent_labels`. Documents are selected in id hash order,
    so the sample does not depend on partitioning or row order. A document that exceeds the budget
    on its own is skipped.
    """
    level = log_scale_level(F.shiftrightunsigned(F.xxhash64("doc_id"), 2) + 1).alias(
        "level"
    )
    sizes = documents.groupBy("doc_id").agg(
        F.sum(F.length(text_bytes()) + ROW_BYTES).alias("cost")
    )
    budget_map = F.create_map(
        *(F.lit(value) for pair in max_bytes.items() for value in pair)
    )
    candidates = sizes.join(labels, "doc_id").filter(
        F.col("cost") <= budget_map[F.col("label")]
    )
    candidates = written(candidates.select("doc_id", "label", "cost", level))
    level_costs = sorted(candidates.groupBy("label", "level").sum("cost").collect())
    for label, budget in max_bytes.items():
        cutoff = find_budget_cutoff(
            (row[1:] for row in level_costs if row.label == label), budget
        )
        if cutoff is not None:
            candidates = candidates.filter(f"label != {label} OR level < {cutoff}")
    # Safe to broadcast: at most max_bytes / ROW_BYTES ids remain per label.
    sampled_ids = F.broadcast(candidates.select("doc_id", "label"))
    texts = documents.select("doc_id", text_bytes().alias("text"))
    return texts.join(sampled_ids, "doc_id").select("text", "label").distinct()


def numbered(
    df: DataFrame, key: str, order_by: Sequence[str], output_column: str
) -> tuple[DataFrame, dict[int, int]]:
    """Return ``df`` with zero-based row numbers within each ``key``, and the row count per key.

    ``key`` must be a low-cardinality integer column and ``df`` must be materialized. Each key is
    salted into a number of buckets (``lanes``) proportional to its row count, and numbering
    continues from one bucket to the next. Rows that tie on ``order_by`` must be interchangeable so
    that task retries are deterministic. The driver collects one count per key and a few per
    shuffle partition.
    """
    spark = df.sparkSession
    counts = dict(df.groupBy(key).count().collect())
    rows_per_bucket = max(sum(counts.values()) / (8 * get_shuffle_partitions(df)), 1)
    buckets_per_key = [
        (value, math.ceil(count / rows_per_bucket)) for value, count in counts.items()
    ]
    salted_df = df.join(create_lookup_table(spark, buckets_per_key, key, "lanes"), key)
    salted_df = salted_df.withColumn("lane", F.pmod(F.xxhash64(*order_by), "lanes"))
    offsets, running_counts = [], Counter()
    for value, bucket, count in sorted(
        salted_df.groupBy(key, "lane").count().collect()
    ):
        offsets.append((value, bucket, running_counts[value]))
        running_counts[value] += count

    index_in_bucket = (
        F.row_number().over(Window.partitionBy(key, "lane").orderBy(*order_by)) - 1
    )
    offset_df = salted_df.join(
        create_lookup_table(spark, offsets, key, "lane", "first"), [key, "lane"]
    )
    return (
        offset_df.select(
            *df.columns, (F.col("first") + index_in_bucket).alias(output_column)
        ),
        counts,
    )
