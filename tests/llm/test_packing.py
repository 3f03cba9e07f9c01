from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chaintally.llm.bin_plans import plan_bins
from chaintally.llm.packing import (
    assemble_sequences,
    pack_pieces,
    pack_documents,
    tokenize_into_pieces,
)
from chaintally.llm.vocabularies import ID_TYPE, resolve_vocabulary_path
from tests.llm.corpora import make_documents_df
from tests.support import sort_rows, collect_sorted

WORD_TOKENIZER = resolve_vocabulary_path("word_bpe_49k.json")


def reference_bin_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    large = sorted((n for n in lengths if 3 * n > capacity), reverse=True)
    bins = []
    while large:
        bins.append([large.pop(0)])
        if best_fit := next((n for n in large if n + bins[-1][0] <= capacity), None):
            bins[-1].append(large.pop(large.index(best_fit)))
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if candidate_bins := [
            items for items in bins if sum(items) + length <= capacity
        ]:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return bins


def get_bin_loads(placements) -> list[int]:
    """Return sorted bin loads from ``bin, offset, length`` rows, asserting there are no gaps."""
    bins = defaultdict(list)
    for bin_id, offset, length in sorted(placements):
        bins[bin_id].append((offset, length))
    for offsets, lengths in (zip(*spans) for spans in bins.values()):
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
    return sorted(sum(spans[-1]) for spans in bins.values())


def expected_pieces(rows, path, capacity):
    tokenizer = Tokenizer.from_file(str(path))
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=80), st.integers(30, 64))
def test_plan_matches_reference_bin_packing(lengths, capacity):
    placements = {
        (run.length, run.first_number + n): (
            run.first_bin + n // run.per_bin,
            run.first_offset + n % run.per_bin * run.length,
            run.length,
        )
        for run in plan_bins(Counter(lengths), capacity)
        for n in range(run.pieces)
    }
    assert placements.keys() == {
        (size, n) for size in lengths for n in range(lengths.count(size))
    }
    assert get_bin_loads(placements.values()) == sorted(
        map(sum, reference_bin_packing(lengths, capacity))
    )


def test_plan_stays_small_for_a_trillion_pieces():
    assert len(plan_bins({n: 10**11 // n + n for n in range(1, 2049)}, 2048)) < 20_000


def test_packs_edge_cases_without_truncation_or_gaps(odd, odd_documents, as_if_large):
    packed_df = pack_documents(odd_documents, WORD_TOKENIZER, capacity=512)
    pieces = collect_sorted(packed_df, "doc_id", "piece", "start", "length", "ids")
    assert pieces == sort_rows(expected_pieces(odd, WORD_TOKENIZER, 512))
    loads = get_bin_loads(collect_sorted(packed_df, "sequence_id", "offset", "length"))
    assert loads == sorted(
        map(sum, reference_bin_packing([piece[3] for piece in pieces], 512))
    )
    expected_ids = b"".join(
        row[2] for row in collect_sorted(packed_df, "sequence_id", "offset", "ids")
    )
    assert (
        b"".join(
            row[1]
            for row in collect_sorted(
                assemble_sequences(packed_df), "sequence_id", "ids"
            )
        )
        == expected_ids
    )


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark, odd):
    path = resolve_vocabulary_path("byte_bpe_50k.json")
    pieces = tokenize_into_pieces(make_documents_df(spark, odd[:11]), path, capacity=4)
    assert collect_sorted(pieces) == sort_rows(expected_pieces(odd[:11], path, 4))


def test_skewed_piece_lengths_are_spread_across_partitions(spark, as_if_large):
    packed_df = pack_pieces(
        spark.range(3000).selectExpr("id", "if(id < 2900, 5, 7) AS length"), 20
    )
    rows = packed_df.selectExpr("spark_partition_id() AS task", "offset").collect()
    assert max(Counter(row.task for row in rows).values()) < 1500


def test_rejects_piece_longer_than_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_bins({9: 1}, 8)


def test_empty_input_returns_no_rows(no_documents):
    assert pack_documents(no_documents, WORD_TOKENIZER).collect() == []
