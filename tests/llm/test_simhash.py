from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from chaintally.llm.popcount_grid import optimal_band_count, find_spanning_edges
from chaintally.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import make_documents_df, generate_text, split_words
from tests.support import sort_rows, count_result_and_shuffled_rows, collect_sorted


def reference_simhash(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, len(words) > 0))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    bits = sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def find_close_pairs(hashes, max_distance):
    return [
        (a, b)
        for a in hashes
        for b in hashes
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


@pytest.mark.parametrize(
    "distance, bands, block", [(2, None, 512), (2, 6, 4), (3, 5, 16), (0, None, 8)]
)
def test_spanning_edges_preserve_connected_components(
    spark, as_if_large, distance, bands, block
):
    rng = random.Random(4)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(350):
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    # These fingerprints all have the same popcount in every segment.
    fingerprints += [
        sum(rng.choice([1, 2]) << 2 * axis for axis in range(9)) for _ in range(60)
    ]
    fingerprints = np.unique(np.array(fingerprints, np.uint64).view(np.int64)).tolist()
    df = spark.createDataFrame(pa.table({"fingerprint": fingerprints})).coalesce(2)
    edges = collect_sorted(find_spanning_edges(df, distance, bands, block))
    close_pairs = find_close_pairs(fingerprints, distance)
    assert set(edges) <= set(close_pairs)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, close_pairs
    )


def test_band_count_grows_with_corpus_size():
    assert (
        optimal_band_count(10**3, 2)
        < optimal_band_count(10**7, 2)
        < optimal_band_count(10**11, 2)
    )


def test_groups_match_brute_force_on_edge_cases_and_edit_chains(
    spark, odd, as_if_large
):
    rng = random.Random(5)
    words = generate_text(rng, 300).split()
    rows = list(odd)
    for doc_id in range(1060, 1000, -1):
        words[rng.randrange(300)] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    doc_fingerprints = [(row[0], reference_simhash(row[1])) for row in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 2)
    )
    assert max(map(len, components.values())) > 3
    result = near_duplicate_groups(make_documents_df(spark, rows, clashing=True))
    assert collect_sorted(result, "doc_id", "fingerprint", "component_id") == sort_rows(
        (
            doc_id,
            fingerprint,
            min(
                n
                for n, other in doc_fingerprints
                if other in components[fingerprint] and n is not None
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    )


def test_keeps_one_row_per_group_and_preserves_columns(odd, odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    first_by_fingerprint = {
        reference_simhash(row[1]): row
        for row in reversed(sort_rows(odd))
        if row[0] is not None
    }
    assert deduplicated_df.columns == odd_documents.columns
    assert [row[:4] for row in collect_sorted(deduplicated_df)] == sort_rows(
        first_by_fingerprint.values()
    )


def test_unique_texts_are_not_shuffled(spark, as_if_large):
    rng = random.Random(6)
    texts = [generate_text(rng, 30) for _ in range(2000)]
    rows = [*enumerate(texts + texts[:40]), (0, texts[0])]
    num_rows, num_shuffled = count_result_and_shuffled_rows(
        drop_near_duplicates(make_documents_df(spark, rows))
    )
    assert num_rows == 2000 and num_shuffled < 200


def test_empty_input_returns_no_rows(no_documents):
    assert drop_near_duplicates(no_documents).collect() == []
