"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WHITE_SPACE = b" \t\n\v\f\r"

# Spans are read eight bytes at a time, so a buffer needs this padding after its last span.
PADDING = b" " * 24

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + _GOLDEN
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    return mix64(left * _GOLDEN + right)


def expand_spans(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Return all positions covered by the spans with the given starts and sizes."""
    positions = np.repeat(starts + sizes - np.cumsum(sizes), sizes)
    positions += np.arange(len(positions))
    return positions


def positions_in_lists(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its list, for consecutive lists of the given sizes."""
    return expand_spans(0, sizes)


def totals(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each of the consecutive lists of the given sizes. An empty list sums to 0."""
    sums = np.zeros(len(sizes), np.float64 if values.dtype.kind == "f" else np.int64)
    non_empty = sizes > 0
    sums[non_empty] = np.add.reduceat(
        values, (np.cumsum(sizes) - sizes)[non_empty], dtype=sums.dtype
    )
    return sums


def read_span_prefixes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to eight leading bytes of each span as a uint64. ``data`` must end in ``PADDING``."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. ``data`` must end in ``PADDING``."""
    lengths = ends - starts
    hashes = mix64(read_span_prefixes(data, starts, lengths))

    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    chunk_offsets = 8 * expand_spans(1, extra_chunks)
    chunk_starts = np.repeat(starts[long_spans], extra_chunks) + chunk_offsets
    chunks = read_span_prefixes(
        data, chunk_starts, np.repeat(ends[long_spans], extra_chunks) - chunk_starts
    )
    chunks = chain(chunk_offsets.view(np.uint64), chunks)
    hashes[long_spans] += np.add.reduceat(
        chunks, np.cumsum(extra_chunks) - extra_chunks
    )
    return chain(lengths.view(np.uint64), hashes)


@dataclass(frozen=True)
class WordSpans:
    """Word offsets into a shared buffer for a batch of texts. Text ``i`` has ``counts[i]`` words."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], separators: bytes = WHITE_SPACE) -> WordSpans:
        """Split texts on runs of ``separators``, which must include the space character."""
        data = b" ".join([b"", *texts, PADDING])
        in_word = np.frombuffer(
            data.translate(bytes(b not in separators for b in range(256))), bool
        )
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        return cls(
            data, starts, ends, np.diff(np.searchsorted(starts, text_ends), prepend=0)
        )

    def hashes(self) -> np.ndarray:
        """Return one hash per word."""
        return hash_spans(self.data, self.starts, self.ends)


def add_boundary_markers(
    values: np.ndarray, sizes: np.ndarray, prefix: list, suffix: list
) -> np.ndarray:
    """Wrap each of the consecutive lists of the given sizes in ``prefix`` and ``suffix``."""
    num_markers = len(prefix) + len(suffix)
    ends = np.cumsum(sizes + num_markers)
    result = np.empty(len(values) + num_markers * len(sizes), values.dtype)
    is_value = np.ones(len(result), bool)
    for starts, markers in (
        (ends - sizes - num_markers, prefix),
        (ends - len(suffix), suffix),
    ):
        for offset, marker in enumerate(markers):
            result[starts + offset], is_value[starts + offset] = marker, False
    result[is_value] = values
    return result
