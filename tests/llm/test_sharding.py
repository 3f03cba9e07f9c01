from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from chaintally.llm.sharding import BLOCK_ITEMS, assign_shards, balance, difference
from tests.llm.corpora import make_documents_df
from tests.support import sort_rows, collect_sorted


def reference_karmarkar_karp(sizes: list[int], num_shards: int) -> list[int]:
    partitions = [
        (index, [size] + [0] * (num_shards - 1)) for index, size in enumerate(sizes)
    ]
    while len(partitions) > 1:
        partitions.sort(key=lambda entry: (entry[1][-1] - entry[1][0], entry[0]))
        (index, first), (_, second), *partitions = partitions
        partitions.append(
            (index, sorted(map(sum, zip(first, reversed(second))), reverse=True))
        )
    return partitions[0][1]


@settings(deadline=None)
@given(st.lists(st.integers(1, 500), min_size=1, max_size=50), st.integers(1, 7))
def test_differencing_matches_reference_karmarkar_karp(sizes, num_shards):
    loads = np.bincount(difference(sizes, num_shards), sizes, num_shards)
    assert loads.tolist() == reference_karmarkar_karp(sizes, num_shards)


def test_differencing_outperforms_greedy_assignment():
    assert np.bincount(difference([8, 7, 6, 5, 4], 2), [8, 7, 6, 5, 4]).tolist() == [
        16,
        14,
    ]


def validate_shard_loads(rows) -> list[int]:
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    loads = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text or ""].add(row.shard)
        loads[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    return sorted(loads.values())


def test_multilevel_balancing_handles_skewed_groups(spark, as_if_large):
    rng = random.Random(3)
    texts = [f"{n} " + "x" * int(rng.lognormvariate(4, 1)) for n in range(5000)]
    texts += ["copied" * 8] * 2500 + ["y" * 90_000]
    documents = make_documents_df(spark, list(enumerate(texts)))
    loads = validate_shard_loads(
        assign_shards(documents, 4, ["text"], block_items=64).collect()
    )
    assert sum(loads) == sum(len(text) + 1 for text in texts)
    assert len(loads) == 4 and loads[-1] - loads[0] <= 10


def test_blockwise_balancing_is_as_even_as_global_differencing(spark):
    sizes = (
        np.random.default_rng(1).lognormal(7, 1, 5 * BLOCK_ITEMS).astype(np.int64) + 1
    )
    groups = spark.createDataFrame(
        pa.table({"item": np.arange(len(sizes)), "size": sizes})
    )
    blockwise_shards = [shard for _, shard in collect_sorted(balance(groups, 16))]
    global_shards = difference(sizes.tolist(), 16)
    assert (
        np.ptp(np.bincount(blockwise_shards, sizes))
        <= np.ptp(np.bincount(global_shards, sizes)) + 2
    )


def test_assigns_all_edge_cases_and_isolates_oversized_document(odd, odd_documents):
    rows = assign_shards(odd_documents, 3, ["doc_id", "text"]).collect()
    sizes = sort_rows(
        (doc_id, len((text or "").encode()) + 1) for doc_id, text, *_ in odd
    )
    assert sort_rows((row.doc_id, row.size) for row in rows) == sizes
    min_load, median_load, max_load = validate_shard_loads(rows)
    assert median_load - min_load <= 1 and max_load == max(size for _, size in sizes)


def test_empty_input_returns_no_rows(no_documents):
    assert assign_shards(no_documents, 16).collect() == []
