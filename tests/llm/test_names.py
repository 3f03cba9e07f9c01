"""Tests for name pseudonymisation. All people in these tests are fictional."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest

from chaintally.llm.personal_data import GIVEN_NAMES
from chaintally.llm.surrogates import replace_personal_data
from tests.llm.corpora import make_documents_df

GIVEN = "Kevin Aisha Tomasz Ngozi Hiroshi Siobhan Rajesh Ingrid Mateo Yuki Rose Grant".split()
FAMILY_NAMES = "Okafor Lindqvist Tanaka O'Brien McAllister Nguyen Kowalski Baker Stone Hill".split()
SENTENCE_TEMPLATES = [
    "{} signed the contract.",
    "The parcel was sent to {} last week.",
    "Yesterday {} left early.",
    "According to {}, nothing changed.",
    "Members: {}; others may join.",
    "We thank Professor {} for the data.",
]
PEOPLE = [f"{given} {family}" for given, family in product(GIVEN, FAMILY_NAMES)]
SENTENCES = {
    name: SENTENCE_TEMPLATES[n % 6].format(name)
    for n, name in enumerate(PEOPLE[::3] + PEOPLE[1::7])
}
TEXT_WITHOUT_NAMES = "A baker will grant the professor a rose on the stone hill, and wins big prizes there."
CASES = [
    "Kevin Brown and Jennifer Brown met Steven Miller.",
    "Maria Quellmann signed.",
    "Quellmann wrote again, as QUELLMANN's friends know.",
    "Paul Will said: Will you come?",
    "Mrs Margaret Hill and Mr Joshua Hill",
    "Stone walls line the path. Big Prizes are rare on Baker Street.",
    "John Smith Wins Big Prizes",
    "Dr. Stone came. Later we saw Stone again. Stone walls fell.",
]


def generate_full_names(count: int) -> list[str]:
    rng = random.Random(0)
    words = (
        "".join(rng.choices("bdklmnrst", k=7)).capitalize() for _ in range(2 * count)
    )
    return [f"{given} {family}" for given, family in zip(words, words)]


DIRECTORY = ", ".join(generate_full_names(20_000))


@pytest.fixture(scope="module")
def rewritten(spark) -> dict[str, str]:
    texts = [*CASES, TEXT_WITHOUT_NAMES, *SENTENCES.values(), DIRECTORY]
    result = replace_personal_data(
        make_documents_df(spark, list(enumerate(texts))), "made-up key"
    )
    return {texts[row.doc_id]: row.text for row in result.collect()}


def changes(rewritten: dict[str, str], text: str) -> list[tuple[str, str]]:
    word_pairs = zip(
        *(re.findall(r"\w+", s) for s in (text, rewritten[text])), strict=True
    )
    return [(old, new) for old, new in word_pairs if old != new]


def test_detects_unlisted_names(rewritten):
    assert not set(GIVEN) & set(" ".join(GIVEN_NAMES.values()).split())
    is_replaced = [
        not set(name.split()) & set(re.findall(r"[\w']+", rewritten[sentence]))
        for name, sentence in SENTENCES.items()
    ]
    assert sum(is_replaced) >= 0.9 * len(is_replaced)
    for name, sentence in SENTENCES.items():
        assert all(old in name for old, _ in changes(rewritten, sentence))


@pytest.mark.parametrize(
    "case, expected",
    [
        (0, "Kevin Brown Jennifer Brown Steven Miller"),
        (2, "Quellmann QUELLMANN"),
        (3, "Paul Will"),
        (5, ""),
        (6, "John Smith"),
        (7, "Stone Stone"),
    ],
)
def test_replaces_names_and_preserves_common_words(rewritten, case, expected):
    assert [old for old, _ in changes(rewritten, CASES[case])] == expected.split()


def test_surrogates_are_consistent_across_documents(rewritten):
    pairs = {
        (a.lower(), b.lower())
        for text in rewritten
        for a, b in changes(rewritten, text)
    }
    pairs = {pair for pair in pairs if pair[0] != "o"}
    assert len(pairs) == len(dict(pairs)) == len({new for _, new in pairs})
    assert rewritten[CASES[3]].endswith(" said: Will you come?")


def test_infers_gender_of_unlisted_name_from_title(rewritten):
    surrogates = dict(changes(rewritten, CASES[4]))
    assert surrogates["Margaret"] in GIVEN_NAMES["Latin", "female"].split()
    assert surrogates["Joshua"] in GIVEN_NAMES["Latin", "male"].split()


def test_replaces_every_name_in_directory_page(rewritten):
    assert len(changes(rewritten, DIRECTORY)) == 40_000
