"""Detect near-duplicate documents by the Hamming distance between SimHash fingerprints."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chaintally.llm.batches import map_texts
from chaintally.llm.popcount_grid import find_spanning_edges
from chaintally.llm.rows import row_identity, row_key
from chaintally.llm.words import WordSpans, positions_in_lists
from chaintally.operators.forests import connected_components
from chaintally.operators.joins import lookup, semi_join_keys, anti_join_keys
from chaintally.sources.scratch import materialize_with_metric, written

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
# Bits are counted with eight one-byte counters packed into a uint64. This is each counter's limit.
_BYTE_MAX = 255
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the strict bitwise majority of each consecutive hash list, sized by ``counts``."""
    chunk_starts = np.flatnonzero(positions_in_lists(counts) % _BYTE_MAX == 0)
    bit_counts = np.empty((len(chunk_starts), 8, 8), np.int64)
    for bit in range(8):
        packed_counts = np.add.reduceat(
            (hashes >> bit) & _LOW_BIT_OF_EACH_BYTE, chunk_starts
        )
        bit_counts[:, :, bit] = (
            packed_counts.astype("<u8").view(np.uint8).reshape(-1, 8)
        )
    prefix_sums = np.cumsum(
        np.vstack([np.zeros(64, np.int64), bit_counts.reshape(-1, 64)]), axis=0
    )
    votes = np.diff(prefix_sums[np.cumsum(-(-counts // _BYTE_MAX))], axis=0, prepend=0)
    return (
        np.packbits(2 * votes > counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _simhash_texts(texts: list[bytes], shingle_words: int) -> np.ndarray:
    words = WordSpans.of([b" ".join(text.lower().split()) for text in texts])
    shingle_widths = np.clip(words.counts, 1, shingle_words)
    shingle_counts = words.counts - shingle_widths + 1
    first_words = np.repeat(
        np.cumsum(words.counts) - words.counts, shingle_counts
    ) + positions_in_lists(shingle_counts)
    last_words = first_words + np.repeat(shingle_widths, shingle_counts) - 1
    data = words.data
    spans = zip(words.starts[first_words].tolist(), words.ends[last_words].tolist())
    hashes = [xxh64_intdigest(data[start:end], _SEED) for start, end in spans]
    return _majority_bits(np.array(hashes, np.uint64), shingle_counts)


def compute_simhashes(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Compute ``doc_id, row_key, fingerprint`` for each row without a shuffle.

    Text is ASCII-lowercased and split on ASCII whitespace. Every shingle of ``shingle_words`` words
    is hashed with XXH64, including duplicates. A fingerprint bit is set if it is set in more than
    half of the hashes. A shorter text forms a single shingle, and a text that is null or has no
    words gets fingerprint 0.
    """
    keep_columns = ["doc_id", row_key()]
    return map_texts(
        documents,
        keep_columns,
        lambda texts: [_simhash_texts(texts, shingle_words)],
        "fingerprint long",
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Extends :func:`compute_simhashes` with ``component_id``, the smallest id in the component.
    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and are
    deduplicated before the search. ``leads`` marks the component's representative row: the one with
    the smallest id (nulls last), with ties broken by the smallest ``row_key``.

    Long texts are not truncated, and texts with no words are matched like any other. Duplicate rows
    get identical results. A component with only null ids has a null ``component_id``. Other columns
    are ignored, and empty input produces empty output.
    """
    hashed_df = written(compute_simhashes(documents, shingle_words))
    first_row = F.expr(
        "min(struct(isnull(doc_id) AS unnamed, doc_id, row_key)) AS leader"
    )
    vertices = written(hashed_df.groupBy("fingerprint").agg(first_row))
    roots = connected_components(
        find_spanning_edges(vertices.select("fingerprint"), max_distance)
    )
    components = vertices.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    components = written(
        components.withColumn("root", F.coalesce("root", "fingerprint"))
    )

    representatives = components.groupBy("root").agg(F.min("leader").alias("leader"))
    membership = lookup(
        components.drop("leader"),
        representatives,
        "root",
        spread_by="fingerprint",
        sized_like=components,
    )
    return lookup(
        hashed_df, membership, "fingerprint", spread_by="row_key", sized_like=components
    ).selectExpr(
        *hashed_df.columns,
        "leader.doc_id AS component_id",
        "doc_id <=> leader.doc_id AND row_key = leader.row_key AS leads",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one representative row per :func:`near_duplicate_groups` component, with all columns.

    If several rows share the representative's id and text, an arbitrary one is kept. Only those
    duplicates and the dropped rows may be shuffled; all other rows pass through without a shuffle.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    counts = groups.groupBy(*row_identity("row_key"), "leads").count()
    duplicate_keys = counts.filter("NOT leads OR count > 1").drop("count")
    duplicate_keys, (num_keys, num_representatives) = materialize_with_metric(
        written, duplicate_keys, "struct(count(*), count_if(leads))"
    )
    keyed_df = documents.select(*row_identity(row_key()), F.struct("*").alias("row"))
    deduplicated_df = anti_join_keys(keyed_df, duplicate_keys.drop("leads"), num_keys)
    if num_representatives:
        representative_keys = duplicate_keys.filter("leads").drop("leads")
        representatives = semi_join_keys(
            keyed_df, representative_keys, num_representatives
        ).dropDuplicates(representative_keys.columns)
        deduplicated_df = deduplicated_df.unionByName(representatives)
    return deduplicated_df.select("row.*")
