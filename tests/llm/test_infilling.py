from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chaintally.errors import InputError
from chaintally.llm import queries
from chaintally.llm.infilling import Sentinels, fill_in_middle, restore_text
from chaintally.llm.learned_ranks import RankIndex
from tests.llm.corpora import make_documents_df, query_duckdb
from tests.support import sort_rows, collect_sorted


def reference_infill(doc_id, text, seed=1) -> tuple:
    text = text or ""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(
        f"{seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    cut_a, cut_b, rate_draw, mode_draw = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or rate_draw % 100 >= 90:
        return doc_id, len(tokens), "plain", None, None, text
    start, end = sorted(draw % (len(tokens) + 1) for draw in (cut_a, cut_b))
    prefix, middle, suffix = map(
        "".join, (tokens[:start], tokens[start:end], tokens[end:])
    )
    mode = "spm" if mode_draw % 100 < 20 else "psm"
    context = f"<S>{suffix}<P>{prefix}" if mode == "spm" else f"<P>{prefix}<S>{suffix}"
    return doc_id, len(tokens), mode, len(prefix), len(middle), f"{context}<M>{middle}"


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([1, 2, 9, 500, 10**6]), min_size=1),
        min_size=1,
        max_size=4,
    ),
    st.sampled_from([0, 1, 63, 127]),
)
def test_rank_index_predicts_within_max_error_and_selects_exactly(gaps, max_error):
    offsets = np.cumsum(np.concatenate(gaps))
    index = RankIndex.fit(
        offsets, np.array([len(doc_gaps) for doc_gaps in gaps]), max_error
    )
    ranks = np.arange(len(offsets))
    assert np.abs(index.predict(ranks) - offsets).max() <= max_error
    assert (index.select(ranks) == offsets).all()


def test_rank_index_uses_few_segments_for_near_linear_offsets():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 8, 100_000))
    index = RankIndex.fit(offsets, np.array([len(offsets)]))
    assert 1 < len(index.slopes) < 300 and index.residuals.nbytes == len(offsets)


@pytest.mark.parametrize("seed", [1, 2])
def test_edge_cases_match_reference_and_round_trip(spark, odd, seed):
    # Synthetic texts where a split point can fall inside a sentinel-like substring.
    tricky_texts = [
        "<P",
        "a<S b>M<M",
        "<<P<S<M",
        "has <M> inside",
        "<P>",
        "é😀x",
        "P>S>M>",
    ]
    rows = odd + [(1000 + n, text) for n, text in enumerate(tricky_texts * 12)]
    result = fill_in_middle(make_documents_df(spark, rows, clashing=True), seed=seed)
    expected = [(*reference_infill(*row[:2], seed), row[1] or "") for row in rows]
    assert collect_sorted(result.withColumn("text", restore_text())) == sort_rows(
        expected
    )
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}


def test_custom_sentinels_rates_and_passthrough_columns(spark):
    sentinels = Sentinels("<|pre|>", "<|suffix|>", "<|m|>")
    documents = make_documents_df(
        spark, [(n, f"def f(<P>): return {n}") for n in range(40)]
    )
    result = fill_in_middle(
        documents,
        ["lang", "text"],
        percent=100,
        suffix_first_percent=100,
        sentinels=sentinels,
    )
    for row in result.withColumn("back", restore_text(sentinels=sentinels)).collect():
        assert row.output.startswith("<|suffix|>") and (row.lang, row.back) == (
            "aa",
            row.text,
        )


@pytest.mark.parametrize(
    "marks", [("<A>", "<A>", "<B>"), ("ab", "bc", "<M>"), ("##", "S", "M")]
)
def test_rejects_overlapping_sentinels(marks):
    with pytest.raises(InputError, match="overlap"):
        Sentinels(*marks)


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    malformed_df = spark.range(30).selectExpr(
        "id AS doc_id", "string(x'61ff8062e220c3a9') AS text"
    )
    expected = [reference_infill(n, "a��b� é") for n in range(30)]
    assert collect_sorted(fill_in_middle(malformed_df)) == expected


def test_empty_input_returns_no_rows(no_documents):
    assert fill_in_middle(no_documents).collect() == []


def test_query_matches_reference_sql_with_one_python_pass(spark, sample_data, capsys):
    data_dir = f"{sample_data}/sf0.01"
    result = queries.infilling_digests(spark, data_dir)
    assert collect_sorted(result) == sort_rows(
        query_duckdb(data_dir, queries.get_reference_sql("infilling_digests"))
    )
    result.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("learned_token_cuts(") == 1
