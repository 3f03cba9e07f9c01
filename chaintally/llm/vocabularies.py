"""Vocabulary file lookup and a tokenizer cache that avoids re-encoding repeated pieces."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np

from chaintally.llm.words import (
    WordSpans,
    chain,
    mix64,
    read_span_prefixes,
    expand_spans,
    totals,
)

# Token ids are stored as contiguous little-endian unsigned 32-bit integers, so a data loader can
# memory-map them directly.
ID_TYPE = "<u4"
ID_BYTES = 4

# A slot is 16 uint32 values: 6 for a piece's bytes and length, 1 for its token count, 9 for its ids.
_SLOT_BITS = 20
_SLOT_WIDTH = 16
_MAX_KEY_BYTES = 23
_COUNT_INDEX = 6
_MAX_IDS = 9


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class PieceCache:
    """Encodes texts piece by piece, storing short pieces in a fixed-size, direct-mapped cache.

    Each slot stores the piece's bytes alongside its token ids, so a cache hit is always exact. On a
    collision, the new piece evicts the old one.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
        slot_bits: int | None = None,
    ):
        """``encode_pieces`` must return the concatenated token ids and the token count per piece."""
        self._encode_pieces = encode_pieces
        self._bits = slot_bits or _SLOT_BITS
        self._slots = np.zeros((2**self._bits, _SLOT_WIDTH), ID_TYPE)

    def encode(self, pieces: WordSpans) -> list[bytes]:
        """Return the packed token ids of each text."""
        lengths = pieces.ends - pieces.starts
        keys = [
            read_span_prefixes(pieces.data, pieces.starts + offset, lengths - offset)
            for offset in (0, 8, 16)
        ]
        keys[-1] |= np.minimum(lengths, 255).view(np.uint64) << 56
        slot_indices = (
            chain(keys[0], keys[1] ^ mix64(keys[2])) >> (64 - self._bits)
        ).view(np.int64)
        cached = self._slots.take(slot_indices, axis=0)
        is_miss = lengths > _MAX_KEY_BYTES
        for key, cached_key in zip(keys, cached.view(np.uint64).T):
            is_miss |= key != cached_key

        misses = np.flatnonzero(is_miss)
        piece_to_index = {}
        spans = zip(pieces.starts[misses].tolist(), pieces.ends[misses].tolist())
        piece_indices = [
            piece_to_index.setdefault(pieces.data[start:end], len(piece_to_index))
            for start, end in spans
        ]
        new_ids, new_counts = self._encode_pieces(list(piece_to_index))
        id_buffer = np.concatenate([cached.ravel(), new_ids])
        counts = cached[:, _COUNT_INDEX].astype(np.int64)
        id_starts = np.arange(len(cached)) * _SLOT_WIDTH + _COUNT_INDEX + 1
        counts[misses] = new_counts[piece_indices]
        id_starts[misses] = (
            cached.size + (np.cumsum(new_counts) - new_counts)[piece_indices]
        )

        cacheable = misses[
            (lengths[misses] <= _MAX_KEY_BYTES) & (counts[misses] <= _MAX_IDS)
        ]
        entries = id_buffer.take(
            id_starts[cacheable, None] + np.arange(-_COUNT_INDEX - 1, _MAX_IDS),
            mode="clip",
        )
        entries[:, :_COUNT_INDEX] = np.column_stack(
            [key[cacheable] for key in keys]
        ).view(ID_TYPE)
        entries[:, _COUNT_INDEX] = counts[cacheable]
        self._slots[slot_indices[cacheable]] = entries

        ids = id_buffer[expand_spans(id_starts, counts)]
        return [
            token_ids.tobytes()
            for token_ids in np.split(ids, totals(counts, pieces.counts).cumsum()[:-1])
        ]
