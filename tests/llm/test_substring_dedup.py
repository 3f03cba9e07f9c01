from __future__ import annotations

import random

import pyarrow as pa
import pytest

from chaintally.llm import queries
from chaintally.llm.passages import PassageSearch
from chaintally.llm.substring_dedup import deduplicate_substrings
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    query_duckdb,
    split_words,
)
from tests.support import sort_rows, collect_sorted


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    docs = [(row[0], split_words(row[1], lower=False)) for row in rows]

    def get_ngrams(doc_id, words):
        starts = range(len(words) - window + 1) if doc_id is not None else []
        return [(start, tuple(words[start : start + window])) for start in starts]

    min_doc_ids = {}
    for doc_id, words in docs:
        for _, ngram in get_ngrams(doc_id, words):
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    results = []
    for doc_id, words in docs:
        starts = [
            start
            for start, ngram in get_ngrams(doc_id, words)
            if min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        results.append((doc_id, len(words), len(removed_positions), remaining_words))
    return sort_rows(results)


def summary(rows) -> list[tuple]:
    return sort_rows((*row[:3], split_words(row.text, lower=False)) for row in rows)


def make_overlapping_documents(rng: random.Random, count: int) -> list[tuple]:
    """Generate documents that share boilerplate and passages of varying length and alignment."""
    texts = []
    boilerplate = generate_text(rng, 30).split()
    for _ in range(count):
        words = []
        for _ in range(rng.randint(1, 6)):
            source = rng.choice(
                [boilerplate, generate_text(rng, 40).split(), *texts[-20:]]
            )
            start = rng.randrange(len(source))
            words += source[start : start + rng.choice([1, 7, 12, 13, 14, 19, 20, 60])]
        texts.append(words)
    return list(zip(rng.sample(range(-count, count), count), map(" ".join, texts)))


@pytest.mark.parametrize("window", [1, 2, 8, 13])
def test_matches_reference_on_overlapping_documents(spark, window):
    rows = make_overlapping_documents(random.Random(window), 400)
    actual = deduplicate_substrings(
        make_documents_df(spark, rows), window, shard_bytes=8000
    ).collect()
    assert summary(actual) == reference_substring_dedup(rows, window)

    words_by_doc = {doc_id: text.split() for doc_id, text in rows}
    for row in actual:
        for start, length, source_id, source_start in row.repeats:
            assert length >= window and source_id < row.doc_id
            source_span = words_by_doc[source_id][source_start : source_start + length]
            assert words_by_doc[row.doc_id][start : start + length] == source_span
        covered = {
            repeat.start + offset
            for repeat in row.repeats
            for offset in range(repeat.length)
        }
        assert len(covered) == row.n_removed


def test_matches_reference_on_two_word_vocabulary_with_ambiguous_blocks(spark):
    rng = random.Random(5)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for n in range(200)]
    rows += [
        (300, "a " * 500),
        (301, "a " * 900),
        (302, "a b " * 400),
        (303, "b a " * 300),
    ]
    actual = deduplicate_substrings(
        make_documents_df(spark, rows), shard_bytes=3000
    ).collect()
    assert summary(actual) == reference_substring_dedup(rows, 13)


def test_extends_match_to_full_repeat_and_preserves_whitespace(spark):
    source = [f"w{n}" for n in range(200)]
    rows = [(1, " ".join(source))]
    rows += [(2, " Before\tit\n" + "\n".join(source[3:150]) + "  after\r\nthat ")]
    rows += [
        (3, "short " + " ".join(source[160:172])),
        (4, "x " + " ".join(source[-13:]) + " "),
    ]
    actual = {
        row.doc_id: row
        for row in deduplicate_substrings(make_documents_df(spark, rows)).collect()
    }
    assert (
        actual[2].repeats == [(2, 147, 1, 3)]
        and actual[2].text == " Before\tit\nafter\r\nthat "
    )
    assert actual[4].repeats == [(1, 13, 1, 187)] and actual[4].text == "x "
    assert [actual[n].text for n in (1, 3)] == [rows[0][1], rows[2][1]]


def test_matches_reference_on_edge_cases(spark, odd, odd_documents):
    actual = deduplicate_substrings(odd_documents).collect()
    assert summary(actual) == reference_substring_dedup(odd, 13) and any(
        row.n_removed for row in actual
    )


def test_empty_input_keeps_passthrough_columns(no_documents):
    result = deduplicate_substrings(no_documents, keep=["doc_id", "lang"])
    assert (
        result.columns[:3] == ["doc_id", "lang", "n_words"] and result.collect() == []
    )


def test_shard_postings_do_not_grow_with_duplicate_count():
    text = generate_text(random.Random(0), 300).encode()

    def get_postings_size(copies: int) -> int:
        columns = {
            "shard": [0] * copies,
            "doc_id": range(copies),
            "text": [text] * copies,
        }
        return PassageSearch(13, bucket_bits=3).post_blocks(pa.table(columns)).nbytes

    assert get_postings_size(1000) == get_postings_size(2) < 9 * 300


def test_query_matches_reference_sql_and_shuffles_texts_once(
    spark, sample_data, capsys
):
    data_dir = f"{sample_data}/sf0.01"
    result = queries.repeated_passage_digests(spark, data_dir)
    expected = query_duckdb(
        data_dir, queries.get_reference_sql("repeated_passage_digests")
    )
    assert collect_sorted(result) == sort_rows(expected)
    result.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1 and "Broadcast" not in final_plan
