from __future__ import annotations

from functools import cache

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from chaintally.errors import InputError
from chaintally.llm import vocabularies
from chaintally.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode,
    encode,
    merge_piece,
    read_ranks,
)
from chaintally.llm.vocabularies import ID_TYPE, PieceCache, resolve_vocabulary_path
from chaintally.llm.words import WordSpans
from tests.llm.corpora import make_documents_df
from tests.support import sort_rows, collect_sorted

RANKS_FILE = resolve_vocabulary_path("byte_bpe_50k.tiktoken")
RANKS = read_ranks(RANKS_FILE)


@cache
def library(pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=RANKS, special_tokens={}
    )


def encode_with_tiktoken(text: str | None, pattern: str = SPLIT_PATTERN) -> list[int]:
    return library(pattern).encode_ordinary(text or "")


@settings(deadline=None)
@given(st.text("aeth é=-0\n", min_size=1, max_size=70) | st.text(min_size=1))
def test_merge_piece_matches_tiktoken(piece):
    assert merge_piece(piece.encode(), RANKS) == encode_with_tiktoken(piece, r"[\s\S]+")


def test_merges_leftmost_pair_first_on_rank_tie():
    assert merge_piece(b"aaaaa", {b"a": 0, b"aa": 1}) == [1, 1, 0]


def test_piece_cache_handles_slot_collisions(monkeypatch):
    monkeypatch.setattr(vocabularies, "_SLOT_BITS", 3)
    miss_counts = []

    def encode_pieces(pieces):
        miss_counts.append(len(pieces))
        return np.array(list(b"".join(pieces)), ID_TYPE), np.array(
            [*map(len, pieces)], np.int64
        )

    piece_cache = PieceCache(encode_pieces)
    prefixes = [byte * size for byte in (b"a", b"\0") for size in range(1, 30)]
    words = prefixes + [prefix + b"b" for prefix in prefixes]
    for texts in (
        [b" ".join(words), b""],
        [b" ".join(reversed(words))],
        [b"a a"],
        [b"a"],
    ):
        encoded = [
            np.frombuffer(ids, ID_TYPE).tolist()
            for ids in piece_cache.encode(WordSpans.of(texts))
        ]
        assert encoded == [list(text.replace(b" ", b"")) for text in texts]
    assert miss_counts[-1] == 0


def test_splitting_matches_tiktoken_for_all_code_points(spark):
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"a{char}1{char}'s " for char in characters[start : start + 4096])
        for start in range(0, len(characters), 4096)
    ]
    encoded = encode(
        make_documents_df(spark, list(enumerate(texts))).repartition(8), RANKS_FILE
    )
    mismatched_doc_ids = (
        doc_id
        for doc_id, ids in encoded.collect()
        if np.frombuffer(ids, ID_TYPE).tolist() != encode_with_tiktoken(texts[doc_id])
    )
    assert list(mismatched_doc_ids) == []


def test_edge_case_rows_match_tiktoken_and_round_trip(odd, odd_documents):
    encoded = encode(odd_documents, RANKS_FILE, round_trip=True)
    expected = sort_rows(
        (
            doc_id,
            np.array(encode_with_tiktoken(text), ID_TYPE).tobytes(),
            (text or "").encode(),
        )
        for doc_id, text, *_ in odd
    )
    assert collect_sorted(encoded) == expected
    assert collect_sorted(decode(encoded, RANKS_FILE)) == sort_rows(
        row[::2] for row in expected
    )


def test_empty_input_returns_no_rows(no_documents):
    assert decode(encode(no_documents, RANKS_FILE), RANKS_FILE).collect() == []


def test_decode_rejects_unknown_token_id(spark):
    with pytest.raises(Exception, match="id 65535 is not in the vocabulary"):
        decode(
            spark.sql("SELECT 1 AS doc_id, X'FFFF0000' AS ids"), RANKS_FILE
        ).collect()


def test_read_ranks_requires_all_single_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(InputError, match="every single byte"):
        read_ranks(tmp_path / "ranks")
