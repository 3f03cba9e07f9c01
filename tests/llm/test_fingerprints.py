from __future__ import annotations

import random
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chaintally.llm.fingerprints import (
    BINS,
    fingerprint,
    fingerprint_documents,
    phrase_boundaries,
    similarity,
)
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import sort_rows, collect_sorted


def extract_phrases(text: bytes) -> list[bytes]:
    phrases, current = {}, b""
    for byte in text:
        current += bytes([byte])
        if current not in phrases:
            phrases[current], current = None, b""
    return list(phrases)


@settings(deadline=None)
@given(st.text("ab", max_size=200).map(str.encode) | st.binary())
def test_phrase_boundaries_match_reference_parser(text):
    assert [
        text[start:end] for start, end in pairwise(phrase_boundaries(text))
    ] == extract_phrases(text)


def test_similarity_approximates_jaccard_index_of_phrase_sets(spark):
    rng = random.Random(2)
    text = generate_text(rng, 1500)
    mixed_text = text[:4000] + generate_text(rng, 700)
    foreign_text = generate_text(rng, 1500, "bb")
    other_texts = [text, text[:5000], mixed_text, foreign_text, "", "K"]
    rows = [(n, text, other) for n, other in enumerate(other_texts)] + [(9, None, "")]
    pairs = make_documents_df(spark, rows).withColumnRenamed("lang", "other")
    similarity_expr = similarity(fingerprint("text"), fingerprint("other"))
    scores = dict(pairs.select("doc_id", similarity_expr).collect())
    base_phrases = set(extract_phrases(text.encode()))
    for n, other_phrases in enumerate(
        set(extract_phrases(other.encode())) for other in other_texts
    ):
        assert scores[n] == pytest.approx(
            len(base_phrases & other_phrases) / len(base_phrases | other_phrases),
            abs=0.1,
        )
    assert (scores[0], scores[4], scores[9]) == (1, 0, 1)


def test_fingerprints_match_iff_texts_are_equal(odd, odd_documents):
    actual = collect_sorted(fingerprint_documents(odd_documents))
    assert [row[:1] for row in actual] == sort_rows(row[:1] for row in odd)
    assert len({bytes(row[1]) for row in actual}) == len(
        {text or "" for _, text, *_ in odd}
    )
    assert actual[0] == (None, bytes(2 * BINS))


def test_long_text_is_not_truncated(spark):
    documents = make_documents_df(
        spark, [(1, "a" * 700_000), (2, "a" * 700_000 + "the end")]
    )
    assert (
        fingerprint_documents(documents).select("fingerprint").distinct().count() == 2
    )


def test_empty_input_returns_no_rows(no_documents):
    assert fingerprint_documents(no_documents).collect() == []
