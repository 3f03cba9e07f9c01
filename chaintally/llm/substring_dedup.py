"""Exact substring deduplication across documents, using fixed-size blocks as anchors.

Each text is indexed as consecutive blocks of half the minimum match length, so every duplicate span
contains a complete block of its source. A sliding window of the same size probes the index. The
source then sends the context around each matched block, and the matches are extended word by word
into exact duplicate spans.

A block is never joined to every text that contains it. If all occurrences have the same context, as
in exact copies, the earliest represents them. If the contexts differ, as at the edge of boilerplate,
a second lookup of the block with its flanking words selects the earliest source worth extending.
The cost of a passage therefore scales with the number of shards, not the number of copies.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.errors import InputError
from chaintally.llm.anchor_index import RESPONSES_SCHEMA, POSTINGS_SCHEMA, AnchorIndex
from chaintally.llm.batches import ROW_BYTES, prepare_text_batches
from chaintally.llm.passages import EXCERPTS_SCHEMA, REPEAT_TYPE, PassageSearch
from chaintally.operators.joins import get_shuffle_partitions

WINDOW_WORDS = 13
# Approximate amount of text a task processes at a time. Memory usage is about 20 times this.
SHARD_BYTES = 4 * 2**20

_MAX_WINDOW_WORDS = 500
_RESULT_SCHEMA = (
    f"n_words long, n_removed long, repeats array<{REPEAT_TYPE}>, text binary"
)


def deduplicate_substrings(
    documents: DataFrame,
    window_size: int = WINDOW_WORDS,
    keep: Sequence[str] = ("doc_id",),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove passages that already occur in an earlier document.

    Returns the ``keep`` columns and ``n_words, n_removed, repeats, text`` for every row.

    A word is removed if it is part of ``window_size`` consecutive words that also occur in a
    document with a smaller id. Words are split on ASCII whitespace and compared bytewise, always
    against the original input. ``text`` preserves the whitespace of the remaining content. Each
    entry in ``repeats`` gives the ``start`` and ``length`` of a removed span, measured in words,
    and its ``source_id`` and ``source_start``. A span ends where the texts diverge or an even
    earlier source matches.

    Texts are shuffled once, into shards that all four passes reuse. The index takes about seven
    bytes per word. Nothing is broadcast, and only the corpus size is collected to the driver.

    Null texts are treated as empty, and long texts are not truncated. Duplicates within a single
    text are kept. Rows with the same id, including duplicate rows, are not deduplicated against
    each other. A row with a null id has no ordering, so it is neither modified nor used as a
    source. Other columns are ignored, and empty input produces empty output.
    """
    if not 1 <= window_size <= _MAX_WINDOW_WORDS:
        raise InputError(
            f"a window has 1 to {_MAX_WINDOW_WORDS} words, not {window_size}"
        )
    texts_df = prepare_text_batches(
        documents, F.struct(*keep).alias("kept"), F.col("doc_id").cast("long")
    )
    total_bytes = texts_df.agg(F.sum(F.length("text") + ROW_BYTES)).first()[0] or 0
    num_partitions = get_shuffle_partitions(texts_df)
    num_shards = num_partitions * max(
        math.ceil(total_bytes / shard_bytes / num_partitions), 1
    )
    search = PassageSearch(window_size, bucket_bits=num_shards.bit_length())
    shard_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_shards)).cast("int")
    texts_by_shard = (
        texts_df.withColumn("shard", shard_id)
        .repartition(num_partitions, "shard")
        .groupBy("shard")
    )

    def cogroup_with_texts(
        func: Callable[..., pa.Table], other_df: DataFrame, schema: str
    ) -> DataFrame:
        cogrouped = texts_by_shard.cogroup(
            other_df.repartition(num_partitions, "shard").groupBy("shard")
        )
        return cogrouped.applyInArrow(lambda texts, others: func(texts, others), schema)

    def query_index(index: AnchorIndex, postings: DataFrame) -> DataFrame:
        buckets = postings.repartition(num_partitions, "bucket").groupBy("bucket")
        return buckets.applyInArrow(
            lambda bucket: index.answer(bucket), RESPONSES_SCHEMA
        )

    block_postings = texts_by_shard.applyInArrow(
        lambda texts: search.post_blocks(texts), POSTINGS_SCHEMA
    )
    responses = query_index(search.blocks, block_postings)
    flanked_postings = cogroup_with_texts(
        search.post_flanked_blocks, responses.drop("requests"), POSTINGS_SCHEMA
    )
    responses = responses.unionByName(
        query_index(search.flanked_blocks, flanked_postings)
    ).drop("ambiguous")
    excerpts = cogroup_with_texts(search.send_excerpts, responses, EXCERPTS_SCHEMA)

    passthrough_schema = texts_df.select("kept").schema.toNullable().toDDL()
    deduplicated = cogroup_with_texts(
        search.cut_repeats, excerpts, f"{passthrough_schema}, {_RESULT_SCHEMA}"
    )
    return deduplicated.select(
        "kept.*", "n_words", "n_removed", "repeats", F.col("text").cast("string")
    )
