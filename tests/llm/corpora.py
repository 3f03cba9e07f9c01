"""Small corpora for tests. All words and malformed texts are synthetic."""

from __future__ import annotations

import random
import re
from itertools import accumulate, product

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": "ka ri to mu sen lo pa ni".split(),
    "bb": "zé wul ghö bry dax fe qui".split(),
}
_WORDS = {
    lang: [
        "".join(parts)
        for size in (1, 2, 3, 4)
        for parts in product(syllables, repeat=size)
    ]
    for lang, syllables in SYLLABLES.items()
}
_ZIPF = {
    lang: list(accumulate(1 / n for n in range(1, len(words) + 1)))
    for lang, words in _WORDS.items()
}

# Names that the operators use for their own columns.
CONFLICTING_COLUMNS = (
    "row_key key row score kept size shard slot length offset piece fingerprint label language "
    "threshold count own scope weight kind value text_key leads n_words _salt odd.name "
    "n_replaced draws cuts form output repeats n_removed bucket lane vector whitened"
).split()


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    words = rng.choices(_WORDS[lang], cum_weights=_ZIPF[lang], k=num_words)
    sentences = (
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, num_words, 11)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def split_words(text: str | None, lower: bool = True) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def make_edge_case_rows() -> list[tuple]:
    """Return ``doc_id, text, lang, source`` rows with nulls, duplicates, ties and edge-case texts."""
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "Two  WORDS",
        "a b c",
        "É é\N{NO-BREAK SPACE}É \x1c x",
    ]
    texts += [
        "nul\0 \0 in\0side",
        "日本語のテキスト 😀😀",
        "it's   they'll\n\n 12345 <|endoftext|> ",
    ]
    texts += ["e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}ΟΔΟΣ İ"]
    texts += ["ab" * 3000, "z " * 700]
    texts += [
        "same line\nother\nsame line\n \n \nsame line\r\n",
        generate_text(rng, 110_000),
    ]
    texts += [
        generate_text(rng, rng.randint(5, 400), lang) for lang in ("aa", "bb") * 10
    ]
    rows = [(3 * n - 9, text, "aa", "web") for n, text in enumerate(texts)]
    rows += [rows[-1]] * 3 + [(rows[-2][0], "same id, other text", "bb", None)]
    rows += [
        (None, None, None, None),
        (None, texts[-3], None, "web"),
        (2**62, texts[-4], "bb", ""),
    ]
    return rows


def make_documents_df(
    spark: SparkSession, rows: list[tuple], clashing: bool = False
) -> DataFrame:
    """Build a DataFrame of ``doc_id, text[, lang[, source]]`` rows, coalesced to two partitions."""
    padded_rows = [(*row, *("aa", "web")[len(row) - 2 :]) for row in rows]
    dtypes = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    columns = [
        pa.array([row[i] for row in padded_rows], dtype)
        for i, dtype in enumerate(dtypes.values())
    ]
    df = spark.createDataFrame(pa.table(columns, names=list(dtypes))).coalesce(2)
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS if clashing)
    )


def make_labels_df(spark: SparkSession, column: str, rows: list[tuple]) -> DataFrame:
    columns = [pa.array([row[i] for row in rows], pa.int64()) for i in range(2)]
    return spark.createDataFrame(pa.table(columns, names=["doc_id", column])).coalesce(
        1
    )


def query_duckdb(folder: str, statement: str) -> list[tuple]:
    """Run a DuckDB query against a folder's ``documents`` table and return the rows."""
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
        return connection.sql(statement).fetchall()
