"""Per-shard steps of the search for repeated passages in a corpus.

A position is a word's index among all words in the shard, with rows sorted by ascending id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from chaintally.llm.anchor_index import (
    REQUEST_DTYPE,
    AnchorIndex,
    pack_records,
    run_start_mask,
    unpack_records,
)
from chaintally.llm.batches import to_list_array
from chaintally.llm.words import WordSpans, mix64

EXCERPTS_SCHEMA = "shard int, doc_id long, start long, text binary, anchors binary"
REPEAT_TYPE = "struct<start: long, length: long, source_id: long, source_start: long>"

# The rolling hash base can be any odd number, which makes it invertible modulo 2**64.
_HASH_BASE = 0x94D049BB133111EB


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _merge_overlapping_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans sorted by start, returning each group's first index and its end."""
    max_ends = np.maximum.accumulate(ends)
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] >= max_ends[:-1]
    return np.flatnonzero(is_group_start), max_ends[np.roll(is_group_start, -1)]


class _TokenizedTexts:
    """``doc_id, text`` rows split into words, with a rolling hash over any span of words."""

    def __init__(self, rows: pa.Table):
        self.words = WordSpans.of(rows["text"].to_pylist())
        self.ids = rows["doc_id"].fill_null(0).to_numpy()
        self.ends = np.cumsum(self.words.counts)
        self.starts = self.ends - self.words.counts
        self.row_at = np.repeat(np.arange(len(rows), dtype=np.int32), self.words.counts)
        self._named = rows["doc_id"].is_valid().to_numpy()
        n_words = len(self.row_at)
        self._sums = np.append(
            np.uint64(0), np.cumsum(self.words.hashes() * _powers(_HASH_BASE, n_words))
        )
        self._inverses = _powers(pow(_HASH_BASE, -1, 2**64), n_words)

    def windows(self, width: int) -> np.ndarray:
        """Return the start of every ``width``-word window within a text, skipping null ids."""
        last_starts = np.where(self._named, self.ends - width, -1)
        limits = np.repeat(last_starts, self.words.counts)
        return np.flatnonzero(np.arange(len(limits)) <= limits)

    def hashes(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        """Return the hash of each span of words."""
        return mix64(
            (self._sums[starts + widths] - self._sums[starts]) * self._inverses[starts]
        )

    def before(self, positions: np.ndarray) -> np.ndarray:
        """Return the word offset of each position within its text."""
        return positions - self.starts[self.row_at[positions]]

    def remaining(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of words from each position (inclusive) to the end of its text."""
        return self.ends[self.row_at[positions]] - positions

    def spellings(self) -> np.ndarray:
        """Dictionary-encode the words, so that only byte-identical words share an id."""
        offsets = np.append(0, np.column_stack([self.words.starts, self.words.ends]))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.words.data)]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        words = gaps_and_words.take(np.arange(1, len(gaps_and_words), 2))
        return words.dictionary_encode().indices.to_numpy()


def _sort_documents(rows: pa.Table) -> pa.Table:
    return rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _match_lengths(
    word_ids: np.ndarray,
    local_pos: np.ndarray,
    source_pos: np.ndarray,
    step: int,
    limits: np.ndarray,
) -> np.ndarray:
    """Count consecutive equal words from each position pair, moving by ``step``, up to ``limits``."""
    lengths = np.zeros(len(local_pos), np.int64)
    active = np.flatnonzero(limits)
    while len(active):
        offsets = step * lengths[active]
        active = active[
            word_ids[local_pos[active] + offsets]
            == word_ids[source_pos[active] + offsets]
        ]
        lengths[active] += 1
        active = active[lengths[active] < limits[active]]
    return lengths


@dataclass(frozen=True)
class PassageSearch:
    """The steps of a search for repeated passages of at least ``window`` words.

    A block is half a window, rounded up, so every window contains a complete block of its text.
    ``flank`` is how far a window can extend beyond that block on either side.
    """

    window: int
    bucket_bits: int

    @property
    def block(self) -> int:
        """The number of words in a block."""
        return (self.window + 1) // 2

    @property
    def flank(self) -> int:
        """The number of words in a window outside its block."""
        return self.window - self.block

    @property
    def blocks(self) -> AnchorIndex:
        """The block index. Short keys are safe because a hash collision only causes extra work."""
        return AnchorIndex(self.block, self.bucket_bits, key_bytes=4)

    @property
    def flanked_blocks(self) -> AnchorIndex:
        """The index of ambiguous blocks, each expanded to every window that contains it."""
        return AnchorIndex(self.window, self.bucket_bits, key_bytes=8)

    def post_blocks(self, rows: pa.Table) -> pa.Table:
        """Index each text's consecutive blocks, and probe with all other spans of that length."""
        texts = _TokenizedTexts(_sort_documents(rows))
        starts = texts.windows(self.block)
        hashes = texts.hashes(starts, self.block)
        is_block = texts.before(starts) % self.block == 0
        block_starts = starts[is_block]
        left_widths = np.minimum(texts.before(block_starts), self.flank)
        widths = left_widths + np.minimum(texts.remaining(block_starts), self.window)
        return self.blocks.post(
            rows["shard"][0].as_py(),
            hashes[is_block],
            contexts=texts.hashes(block_starts - left_widths, widths)
            + left_widths.view(np.uint64),
            doc_ids=texts.ids[texts.row_at[block_starts]],
            positions=block_starts,
            probes=hashes[~is_block],
        )

    def post_flanked_blocks(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        """Index and probe the ambiguous blocks again, this time with their surrounding words."""
        texts = _TokenizedTexts(_sort_documents(rows))
        starts = texts.windows(self.block)
        keys = pd.Series(self.blocks.keys(texts.hashes(starts, self.block)))
        starts = starts[
            keys.isin(
                unpack_records(responses["ambiguous"], np.dtype("<u8"))[0]
            ).to_numpy()
        ]
        block_starts = starts[texts.before(starts) % self.block == 0]

        windows = texts.windows(self.window)
        is_entry, is_candidate = np.zeros((2, len(texts.row_at) + self.flank), bool)
        for offset in range(self.flank + 1):
            is_entry[block_starts - offset] = is_candidate[starts - offset] = True
        entries = windows[is_entry[windows]]
        return self.flanked_blocks.post(
            rows["shard"][0].as_py(),
            texts.hashes(entries, self.window),
            contexts=np.ones(len(entries), np.uint64),
            doc_ids=texts.ids[texts.row_at[entries]],
            positions=entries,
            probes=texts.hashes(
                windows[(is_candidate & ~is_entry)[windows]], self.window
            ),
        )

    def send_excerpts(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        """Return the excerpts around matched entries as ``EXCERPTS_SCHEMA``, merging overlaps."""
        texts = _TokenizedTexts(_sort_documents(rows))
        requests, _ = unpack_records(responses["requests"], REQUEST_DTYPE)
        requests = requests[
            np.lexsort([requests[name] for name in REQUEST_DTYPE.names[::-1]])
        ]
        positions, requesters = (
            requests[name].astype(np.int64) for name in ("position", "asker")
        )
        starts = positions - np.minimum(texts.before(positions), self.flank)
        ends = positions + np.minimum(texts.remaining(positions), self.window)
        first_idx, ends = _merge_overlapping_spans(
            (requesters << 32) + starts, (requesters << 32) + ends
        )
        requesters, starts, ends = (
            requesters[first_idx],
            starts[first_idx],
            ends - (requesters[first_idx] << 32),
        )

        offsets = np.append(first_idx, len(requests))
        requests["position"] -= np.repeat(starts, np.diff(offsets))
        spans = zip(
            texts.words.starts[starts].tolist(), texts.words.ends[ends - 1].tolist()
        )
        return pa.table(
            {
                "shard": requesters.astype(np.int32),
                "doc_id": texts.ids[texts.row_at[starts]],
                "start": texts.before(starts),
                "text": pa.array(
                    [texts.words.data[slice(*span)] for span in spans], pa.binary()
                ),
                "anchors": pack_records(requests, offsets),
            }
        )

    def _hits(
        self, texts: _TokenizedTexts, n_local_rows: int, excerpts: pa.Table
    ) -> np.ndarray:
        """Return the local and source positions of matches against anchors in earlier texts."""
        anchors, excerpt_idx = unpack_records(excerpts["anchors"], REQUEST_DTYPE)
        positions = texts.starts[n_local_rows + excerpt_idx] + anchors["position"]
        matches = []
        for width in {self.block, self.window}:
            source_pos = positions[anchors["width"] == width]
            keys, first_idx = np.unique(
                texts.hashes(source_pos, width), return_index=True
            )
            local_pos = texts.windows(width)
            local_pos = local_pos[local_pos < texts.ends[n_local_rows - 1]]
            hits = pd.Index(keys).get_indexer(texts.hashes(local_pos, width))
            matches.append(
                [local_pos[hits >= 0], source_pos[first_idx[hits[hits >= 0]]]]
            )
        pairs = np.hstack(matches)
        local_ids, source_ids = texts.ids[texts.row_at[pairs]]
        return pairs[:, source_ids < local_ids]

    def _extended(
        self, texts: _TokenizedTexts, local_pos: np.ndarray, source_pos: np.ndarray
    ) -> np.ndarray:
        """Extend hits into repeats, returning ``start, end, source`` positions sorted by start.

        Each hit is extended word by word in both directions, until the texts differ or it merges
        with the next hit on the same diagonal (source position minus local position). Repeats
        contained in another repeat are dropped.
        """
        word_ids = texts.spellings()
        limits = np.minimum(
            np.minimum(texts.before(local_pos), texts.before(source_pos)), self.flank
        )
        starts = local_pos - _match_lengths(
            word_ids, local_pos - 1, source_pos - 1, -1, limits
        )
        limits = np.minimum(
            np.minimum(texts.remaining(local_pos), texts.remaining(source_pos)),
            self.window,
        )
        ends = local_pos + _match_lengths(word_ids, local_pos, source_pos, 1, limits)

        diagonals = (source_pos - local_pos) << 32
        order = np.argsort(diagonals + starts)
        diagonals = diagonals[order]
        starts = starts[order]
        ends = ends[order]
        first_idx, ends = _merge_overlapping_spans(diagonals + starts, diagonals + ends)
        starts = starts[first_idx]
        ends = ends - diagonals[first_idx]
        distances = diagonals[first_idx] >> 32

        repeats = np.stack([starts, ends, starts + distances])[
            :, ends - starts >= self.window
        ]
        repeats = repeats[:, np.lexsort((repeats[2], -repeats[1], repeats[0]))]
        return repeats[:, run_start_mask(np.maximum.accumulate(repeats[1]))]

    def cut_repeats(self, rows: pa.Table, excerpts: pa.Table) -> pa.Table:
        """Remove the passages that each row repeats from its matched excerpts.

        Returns ``kept, n_words, n_removed, repeats, text`` for every row.
        """
        excerpts = excerpts.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "text")]
        )
        tables = [table.select(["doc_id", "text"]) for table in (rows, excerpts)]
        texts = _TokenizedTexts(pa.concat_tables(tables, promote_options="permissive"))
        starts, ends, sources = self._extended(
            texts, *self._hits(texts, len(rows), excerpts)
        )
        excerpt_starts = excerpts["start"].to_numpy()[texts.row_at[sources] - len(rows)]
        repeats = pa.StructArray.from_arrays(
            [
                texts.before(starts),
                ends - starts,
                texts.ids[texts.row_at[sources]],
                excerpt_starts + texts.before(sources),
            ],
            names=["start", "length", "source_id", "source_start"],
        )
        repeats = to_list_array(
            repeats, np.bincount(texts.row_at[starts], minlength=len(rows))
        )

        first_idx, ends = _merge_overlapping_spans(starts, ends)
        starts = starts[first_idx]
        n_removed = np.bincount(texts.row_at[starts], ends - starts, len(rows)).astype(
            np.int64
        )
        return pa.table(
            {
                "kept": rows["kept"],
                "n_words": texts.words.counts[: len(rows)],
                "n_removed": n_removed,
                "repeats": repeats,
                "text": pa.array(
                    _remove_word_spans(rows, texts, starts, ends), pa.binary()
                ),
            }
        )


def _remove_word_spans(
    rows: pa.Table, texts: _TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    """Return each row's text with the given disjoint spans and their trailing whitespace removed."""
    row_texts = rows["text"].to_pylist()
    words = texts.words
    text_ends = np.cumsum([len(text) + 1 for text in row_texts]).tolist()
    offsets_by_row: dict[int, list[int]] = {}
    for row, start, end in zip(
        texts.row_at[starts].tolist(), starts.tolist(), ends.tolist()
    ):
        resume_offset = words.starts[end] if end < texts.ends[row] else text_ends[row]
        offsets = offsets_by_row.setdefault(row, [text_ends[row] - len(row_texts[row])])
        offsets += [words.starts[start], resume_offset]
    for row, offsets in offsets_by_row.items():
        segments = map(slice, offsets[::2], [*offsets[1::2], text_ends[row]])
        row_texts[row] = b"".join(words.data[segment] for segment in segments)
    return row_texts
