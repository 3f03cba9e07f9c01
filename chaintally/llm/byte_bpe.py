"""Byte-level BPE encoding and decoding, using a file of token ranks.

Each piece starts as single bytes, and the adjacent pair that forms the lowest-ranked token is merged
until no merges remain. A segment tree over the byte positions keeps that pair at its root, so a
piece of n bytes takes O(n log n) time, even for a megabyte of text without whitespace.
"""

from __future__ import annotations

import base64
import re
import sys
from functools import cache, partial
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.errors import InputError
from chaintally.llm.batches import map_texts, cache_per_worker
from chaintally.llm.vocabularies import ID_TYPE, PieceCache
from chaintally.llm.words import PADDING, WordSpans, expand_spans

# Pre-tokenization pattern for the common 50,000-token (GPT-2 style) byte-level vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_NO_RANK = 2**24
# A code point that no version of Unicode will ever assign.
_UNASSIGNED = "\uffff"


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file. Each line holds a Base64 token and its rank, which is also its id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if (
        any(bytes([byte]) not in ranks for byte in range(256))
        or max(ranks.values()) >= _NO_RANK
    ):
        raise InputError(
            f"{path} must rank every single byte, and keep ranks under {_NO_RANK}"
        )
    return ranks


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges to one piece and return its token ids.

    Leaf ``i`` holds ``rank * n + i`` for the pair starting at byte ``i``, and each internal node
    holds its subtree's minimum, so ties go to the leftmost pair. A merge updates three leaves:
    those of the two merged tokens and that of the preceding token.
    """
    if piece in ranks:
        return [ranks[piece]]
    n, get_rank = len(piece), ranks.get
    no_pair = _NO_RANK * n
    tree = [no_pair] * (2 * n)
    tree[n:-1] = [get_rank(piece[i : i + 2], _NO_RANK) * n + i for i in range(n - 1)]
    for node in range(n - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def update(position: int, value: int) -> None:
        node = n + position
        while tree[node] != value:
            tree[node] = value
            if node == 1:
                return
            if tree[node ^ 1] < value:
                value = tree[node ^ 1]
            node >>= 1

    next_pos = list(range(1, n + 1))
    prev_pos = list(range(-1, n))
    while tree[1] < no_pair:
        start = tree[1] % n
        right_start = next_pos[start]
        prev_start = prev_pos[start]
        end = next_pos[start] = next_pos[right_start]
        prev_pos[end] = start
        update(right_start, no_pair)
        if prev_start >= 0:
            update(
                prev_start, get_rank(piece[prev_start:end], _NO_RANK) * n + prev_start
            )
        rank = get_rank(piece[start : next_pos[end]], _NO_RANK) if end < n else _NO_RANK
        update(start, rank * n + start)

    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


@cache
def _newer_unicode_pattern() -> str:
    """Build a pattern for characters known to ``regex`` but not to tiktoken's older Unicode tables.

    Models are served with tiktoken, which treats these as neither letters nor numbers. It does not
    expose its Unicode version, so it is probed for the code points it considers unassigned.
    """
    code_points = chain(range(0xD800), range(0xE000, sys.maxunicode + 1))
    assigned = regex.sub(r"\p{Cn}+", "", "".join(map(chr, code_points)))
    ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "", pat_str=r"\p{Cn}", mergeable_ranks=ranks, special_tokens={}
    )
    unknown = {
        ord(character) for character in probe.decode(probe.encode_ordinary(assigned))
    }
    if not unknown:
        return _UNASSIGNED
    starts, ends = (
        sorted(cp for cp in unknown if cp + step not in unknown) for step in (-1, 1)
    )
    ranges = "".join(f"{chr(start)}-{chr(end)}" for start, end in zip(starts, ends))
    # Match a single broad range first as a prefilter, which makes scanning much faster.
    return f"[{chr(starts[0])}-{chr(ends[-1])}](?<=[{ranges}])"


class _Codec:
    def __init__(
        self, ranks: dict[bytes, int], pattern: str, unknown_pattern: str = _UNASSIGNED
    ):
        self._ranks = ranks
        self._unknown = re.compile(unknown_pattern)
        self._matches = partial(regex.compile(pattern).findall, concurrent=False)
        self._memo = PieceCache(self._merge_all)
        self._spelled = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)
        # The last entry is a sentinel for ids beyond the vocabulary.
        self._lengths = np.zeros(max(ranks.values()) + 2, np.int64)
        self._lengths[list(ranks.values())] = [len(token) for token in ranks]
        self._starts = np.cumsum(self._lengths) - self._lengths

    def _split(self, text: str) -> list[str]:
        masked, num_replaced = self._unknown.subn(_UNASSIGNED, text)
        pieces = self._matches(masked)
        if not num_replaced:
            return pieces
        return [
            text[start:end]
            for start, end in pairwise(accumulate(map(len, pieces), initial=0))
        ]

    def _merge_all(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = [merge_piece(piece, self._ranks) for piece in pieces]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), np.fromiter(
            map(len, ids), np.int64
        )

    def encode(self, texts: list[bytes]) -> list[bytes]:
        decoded = (text.decode(errors="replace") for text in texts)
        pieces_by_text = [
            pa.array(self._split(text), pa.large_string()) for text in decoded
        ]
        pieces = pa.concat_arrays(pieces_by_text)
        _, offset_buffer, data = pieces.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64, len(pieces) + 1)
        counts = np.fromiter(map(len, pieces_by_text), np.int64)
        return self._memo.encode(
            WordSpans(data.to_pybytes() + PADDING, offsets[:-1], offsets[1:], counts)
        )

    def decode(self, packed_ids: bytes) -> bytes:
        ids = np.frombuffer(packed_ids, ID_TYPE)
        lengths = self._lengths.take(ids, mode="clip")
        if not lengths.all():
            raise ValueError(f"id {ids[lengths == 0][0]} is not in the vocabulary")
        return self._spelled[expand_spans(self._starts[ids], lengths)].tobytes()


def encode(
    documents_df: DataFrame,
    ranks_path: str | Path,
    pattern: str = SPLIT_PATTERN,
    *,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row into ``doc_id, ids``, adding the ``decoded`` bytes if ``round_trip`` is set.

    Matches of ``pattern`` must cover the entire text. Pre-tokenization is consistent with the
    installed tiktoken, each piece is merged independently, and there are no special tokens.

    No shuffle is needed. Null or empty text produces no tokens, long text is never truncated, and
    invalid UTF-8 is replaced with U+FFFD. Null document ids and duplicate rows are preserved, other
    columns are ignored, and empty input produces empty output.
    """
    ranks = read_ranks(ranks_path)
    get_codec = cache_per_worker(
        documents_df.sparkSession, _Codec, ranks, pattern, _newer_unicode_pattern()
    )

    def encode_chunk(texts: list[bytes]) -> list[list[bytes]]:
        ids = get_codec().encode(texts)
        return [ids, list(map(get_codec().decode, ids))] if round_trip else [ids]

    schema = "ids binary, decoded binary" if round_trip else "ids binary"
    return map_texts(documents_df, ["doc_id"], encode_chunk, schema)


def decode(encoded_df: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Decode ``doc_id, ids`` rows into ``doc_id, decoded``.

    The result is binary because a token sequence may end mid-character. Null ``ids`` decode to
    empty bytes, and an out-of-vocabulary id raises an error.
    """
    get_codec = cache_per_worker(
        encoded_df.sparkSession, _Codec, read_ranks(ranks_path), SPLIT_PATTERN
    )
    input_df = encoded_df.select("doc_id", F.col("ids").alias("text"))
    return map_texts(
        input_df,
        ["doc_id"],
        lambda chunk: [list(map(get_codec().decode, chunk))],
        "decoded binary",
    )
