"""Surface-level text statistics: word, symbol and repetition counts."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame

from chaintally.llm.batches import map_texts
from chaintally.llm.words import (
    WHITE_SPACE,
    WordSpans,
    chain,
    positions_in_lists,
    totals,
)

WINDOW_WORDS = 8

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# The bytes counted for each column. A UTF-8 code point has exactly one non-continuation byte.
_COUNTED_BYTES = {
    "word_chars": bytes(range(256)).translate(None, WHITE_SPACE + _CONTINUATION_BYTES),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_marks": (string.punctuation + string.digits).encode(),
}
COUNT_COLUMNS = [
    "n_words",
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
]


def _count_repeated_words(hashes: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Count the words covered by n-grams that repeat within each text, comparing n-grams by hash."""
    ngram_hashes, width = hashes, 1
    while width < WINDOW_WORDS:
        ngram_hashes = chain(ngram_hashes[:-width], ngram_hashes[width:])
        width = 2 * width
    text_indices = np.repeat(np.arange(len(word_counts)), word_counts)
    valid_starts = np.flatnonzero(
        positions_in_lists(word_counts) + WINDOW_WORDS <= word_counts[text_indices]
    )
    keys = pd.Series(
        chain(text_indices[valid_starts].view(np.uint64), ngram_hashes[valid_starts])
    )
    duplicate_starts = valid_starts[keys.duplicated(keep=False).to_numpy()]
    newly_covered = np.minimum(
        np.diff(duplicate_starts, prepend=-WINDOW_WORDS), WINDOW_WORDS
    )
    return totals(
        newly_covered,
        np.bincount(text_indices[duplicate_starts], minlength=len(word_counts)),
    )


def _compute_counts(texts: list[bytes]) -> list:
    words = WordSpans.of(texts)
    hashes = words.hashes()
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return [
        words.counts,
        *(
            [len(text) - len(text.translate(None, counted_bytes)) for text in texts]
            for counted_bytes in _COUNTED_BYTES.values()
        ),
        [len(lines) for lines in lines_per_text],
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        _count_repeated_words(hashes, words.counts),
        totals(
            (hashes == np.roll(hashes, 1)) & (positions_in_lists(words.counts) > 0),
            words.counts,
        ),
    ]


def text_statistics(
    documents: DataFrame, keep: Sequence[str | Column] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the ``COUNT_COLUMNS`` computed over each full text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_capitals``
    counts A-Z, and ``n_marks`` counts ASCII punctuation and digits. Blank lines are ignored, and
    ``n_dup_lines`` counts lines that duplicate an earlier one. ``n_repeat_words`` counts words in
    an 8-gram that occurs more than once in the text, and ``n_stutters`` counts words identical to
    the previous word. All counts are 0 for a null or empty text.
    """
    return map_texts(
        documents,
        keep,
        _compute_counts,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
    )
