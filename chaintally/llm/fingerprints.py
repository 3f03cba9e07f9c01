"""Lempel-Ziv phrase fingerprints for compression-based text similarity.

Each text is parsed with LZ78: a phrase is the shortest byte sequence not yet in the text's
dictionary. The phrases are hashed into bins, and the fingerprint holds each bin's minimum hash
(one-permutation hashing), reduced to 16 bits. The fraction of matching bins between two
fingerprints estimates the Jaccard similarity of their dictionaries.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType

from chaintally.llm.batches import iter_chunk_slices, text_bytes
from chaintally.llm.words import PADDING, hash_spans

# The standard error of a similarity estimate is at most 0.5 / sqrt(bins), about 0.03 for 256 bins.
BINS = 256

_BIN_TYPE = ">u2"
_EMPTY_BIN = 0
_NO_HASH = np.iinfo(np.uint64).max


def phrase_boundaries(text: bytes) -> np.ndarray:
    """Return 0 followed by each LZ78 phrase's end offset, omitting a trailing duplicate phrase."""
    # Trie edges, indexed by last byte, then prefix id. A phrase's id is the byte count after it.
    transitions = [{} for _ in range(256)]
    byte_iter = iter(text)
    bytes_remaining = byte_iter.__length_hint__
    phrase_ids = [len(text)]
    prefix_id = None
    for byte in byte_iter:
        extensions = transitions[byte]
        if prefix_id in extensions:
            prefix_id = extensions[prefix_id]
        else:
            extensions[prefix_id] = new_id = bytes_remaining()
            phrase_ids.append(new_id)
            prefix_id = None
    return len(text) - np.fromiter(phrase_ids, np.int64, len(phrase_ids))


def _compute_signatures(texts: list[bytes], bins: int) -> list[bytes]:
    boundaries_by_text = [phrase_boundaries(text) for text in texts]
    counts = [len(boundaries) - 1 for boundaries in boundaries_by_text]
    offsets = np.repeat(np.cumsum([0, *map(len, texts[:-1])]), counts)
    starts = (
        np.concatenate([boundaries[:-1] for boundaries in boundaries_by_text]) + offsets
    )
    ends = (
        np.concatenate([boundaries[1:] for boundaries in boundaries_by_text]) + offsets
    )
    hashes = hash_spans(b"".join([*texts, PADDING]), starts, ends)

    minima = np.full(len(texts) * bins, _NO_HASH)
    bin_ids = ((hashes >> 32) * bins >> 32).view(np.int64)
    np.minimum.at(
        minima, np.repeat(np.arange(len(texts)) * bins, counts) + bin_ids, hashes
    )
    signatures = np.where(minima == _NO_HASH, _EMPTY_BIN, minima % 0xFFFF + 1).astype(
        _BIN_TYPE
    )
    return [row.tobytes() for row in signatures.reshape(-1, bins)]


def fingerprints(*text_cols: str | Column, bins: int = BINS) -> Column:
    """Return an array of each column's :func:`fingerprint`. Duplicates in a chunk are parsed once."""

    @F.arrow_udf(ArrayType(BinaryType()))
    def lempel_ziv_fingerprints(*columns: pa.Array) -> pa.Array:
        results = []
        for chunk in iter_chunk_slices(columns[0]):
            rows = list(zip(*(column[chunk].to_pylist() for column in columns)))
            distinct_texts = list(set(chain.from_iterable(rows)))
            signature_by_text = dict(
                zip(distinct_texts, _compute_signatures(distinct_texts, bins))
            )
            results += [[signature_by_text[text] for text in row] for row in rows]
        return pa.array(results, pa.list_(pa.binary()))

    return lempel_ziv_fingerprints(*map(text_bytes, text_cols))


def fingerprint(text_col: str | Column = "text", bins: int = BINS) -> Column:
    """Fingerprint the full text, using two bytes per bin. Null or empty text yields all zeros."""
    return fingerprints(text_col, bins=bins)[0]


def _signature_similarity(first: bytes | None, second: bytes | None) -> float | None:
    if first is None or second is None:
        return None
    left = np.frombuffer(first, np.uint16)
    right = np.frombuffer(second, np.uint16)
    return 1 - np.count_nonzero(left != right) / max(np.count_nonzero(left | right), 1)


def similarity(first: str | Column, second: str | Column) -> Column:
    """Estimate Jaccard similarity (0 to 1) from two fingerprints with the same number of bins.

    The result is null if either is null. Bins that are empty in both are ignored. Identical texts
    score 1, even if both are empty.
    """

    @F.arrow_udf(DoubleType())
    def fingerprint_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(_signature_similarity, left.to_pylist(), right.to_pylist()),
            pa.float64(),
        )

    return fingerprint_similarity(first, second)


def fingerprint_documents(documents_df: DataFrame, bins: int = BINS) -> DataFrame:
    """Return ``doc_id, fingerprint`` for every row, without a shuffle.

    Null text is treated as empty, and each text is parsed in full with a single dictionary. Null
    document ids and duplicate rows are preserved, other columns are ignored, and empty input
    produces empty output.
    """
    return documents_df.select("doc_id", fingerprint("text", bins).alias("fingerprint"))
