"""Pack tokenized documents into training sequences, splitting only those that do not fit."""

from __future__ import annotations

from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chaintally.llm.batches import map_texts, cache_per_worker
from chaintally.llm.bin_plans import Placement, plan_bins
from chaintally.llm.rows import numbered, create_lookup_table
from chaintally.llm.vocabularies import ID_BYTES, ID_TYPE, PieceCache
from chaintally.llm.words import WordSpans
from chaintally.sources.scratch import written

SEQUENCE_LENGTH = 2048

# A tokenizer ignores whitespace if encoding this whole and word by word gives the same ids.
_SPACING_PROBE = b" One two\n\nthree's \t4,5  six. "
_WORD_SEPARATOR = b" \0 "
_WORDS_PER_CALL = 256


class _CachingEncoder:
    """Encoder that caches token ids per word when the tokenizer ignores whitespace."""

    def __init__(self, tokenizer_json: str, memo_bits: int | None = None):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider = self._ids(_WORD_SEPARATOR)
        per_word_ids = np.concatenate(
            [self._ids(word) for word in _SPACING_PROBE.split()]
        )
        self._by_word = np.array_equal(per_word_ids, self._ids(_SPACING_PROBE))
        self._memo = PieceCache(self._encode_words, memo_bits)

    def _ids(self, text: bytes) -> np.ndarray:
        batch = [text.decode(errors="replace")]
        (encoding,) = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE)

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in separator-delimited batches, returning token ids and counts per word.

        Falls back to one call per word if a word's tokens collide with the separator's.
        """
        ids, counts = [np.empty(0, ID_TYPE)], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            batch_ids = self._ids(_WORD_SEPARATOR.join(batch))
            boundaries = np.flatnonzero(np.isin(batch_ids, self._divider))
            if len(self._divider) == 1 and len(boundaries) == len(batch) - 1:
                ids.append(np.delete(batch_ids, boundaries))
                counts += (
                    np.diff(boundaries, prepend=-1, append=len(batch_ids)) - 1
                ).tolist()
            else:
                ids += map(self._ids, batch)
                counts += map(len, ids[-len(batch) :])
        return np.concatenate(ids), np.array(counts, np.int64)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if self._by_word:
            return self._memo.encode(WordSpans.of(texts))
        return [self._ids(text).tobytes() for text in texts]


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
    memo_bits: int | None = None,
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``. Each worker caches ``2 ** memo_bits`` words (a
    million by default) at 64 bytes each. A smaller cache is slower but produces the same ids.

    A null or empty text yields one piece containing only ``eos_id``, and texts are never
    truncated. Null ids pass through, duplicate rows each get their own pieces, other columns are
    ignored, and empty input produces empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        documents.sparkSession, _CachingEncoder, tokenizer_json, memo_bits
    )
    eos = np.array([eos_id], ID_TYPE).tobytes()
    max_bytes = capacity * ID_BYTES

    def encode_and_split(texts: list[bytes]) -> list[list[list[bytes]]]:
        encoded = [ids + eos for ids in get_encoder().encode(texts)]
        return [
            [
                [ids[i : i + max_bytes] for i in range(0, len(ids), max_bytes)]
                for ids in encoded
            ]
        ]

    pieces = map_texts(documents, ["doc_id"], encode_and_split, "pieces array<binary>")
    return pieces.selectExpr("doc_id", "posexplode(pieces) AS (piece, ids)").selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(ids) div {ID_BYTES} AS length",
        "ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Bin-pack rows by ``length``, adding or overwriting ``sequence_id`` and ``offset``.

    :func:`plan_bins` packs the whole table globally: only the count per length is collected, and
    the plan, whose size depends only on ``capacity``, is broadcast. Rows are shuffled once, to
    number them within each length. Ties are broken by the other columns, so a rerun with the same
    settings produces the same sequences. A length that is null or outside 1 to ``capacity`` raises
    an error.
    """
    pieces = pieces.drop("sequence_id", "offset")
    wrapped = pieces.selectExpr("length", "xxhash64(*) AS tie", "struct(*) AS piece")
    numbered_pieces, counts = numbered(written(wrapped), "length", ["tie"], "number")
    plan = create_lookup_table(
        pieces.sparkSession, plan_bins(counts, capacity), *Placement._fields
    )
    return (
        numbered_pieces.join(plan, "length")
        .withColumn("place", F.expr("number - first_number"))
        .filter("place >= 0 AND place < pieces")
        .selectExpr(
            "piece.*",
            "first_bin + place div per_bin AS sequence_id",
            "first_offset + place % per_bin * length AS offset",
        )
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
    memo_bits: int | None = None,
) -> DataFrame:
    """Tokenize documents with :func:`tokenize_into_pieces` and pack them with :func:`pack_pieces`."""
    return pack_pieces(
        tokenize_into_pieces(documents, tokenizer_path, capacity, eos_id, memo_bits),
        capacity,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.expr(
        "array_sort(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
