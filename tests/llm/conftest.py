from __future__ import annotations

import pytest

from tests.llm.corpora import make_documents_df, make_edge_case_rows


@pytest.fixture(scope="session")
def odd() -> list[tuple]:
    return make_edge_case_rows()


@pytest.fixture(scope="session")
def odd_documents(spark, odd):
    """The edge-case rows, with extra columns that collide with the operators' own column names."""
    return make_documents_df(spark, odd, clashing=True)


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_documents_df(spark, [])
