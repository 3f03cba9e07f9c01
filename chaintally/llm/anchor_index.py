"""A bucketed index of word n-gram hashes, populated and probed by corpus shards.

Each shard sends each bucket one packed row of deduplicated entries and probes. A key therefore
costs a few bytes rather than a row, and is shuffled once per shard regardless of its frequency.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

POSTINGS_SCHEMA = "bucket int, shard int, entries binary, probes binary"
RESPONSES_SCHEMA = "shard int, requests binary, ambiguous binary"

# Notifies a shard that shard ``asker`` matched its entry of ``width`` words at ``position``.
REQUEST_DTYPE = np.dtype([("asker", "<i4"), ("position", "<i4"), ("width", "<i2")])

_MULTIPLE_CONTEXTS = 0


def pack_records(records: np.ndarray, boundaries: np.ndarray) -> pa.Array:
    """Pack the records between each pair of consecutive ``boundaries`` into one binary value."""
    offsets = pa.array(boundaries * records.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers)


def unpack_records(
    column: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a :func:`pack_records` column into records and their source row indices."""
    values = column.to_pylist()
    counts = np.fromiter(map(len, values), np.int64) // dtype.itemsize
    return np.frombuffer(b"".join(values), dtype), np.repeat(
        np.arange(len(values)), counts
    )


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values in a sorted array."""
    mask = np.ones(len(sorted_values), bool)
    mask[1:] = sorted_values[1:] != sorted_values[:-1]
    return mask


def _common_contexts(contexts: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    common = contexts[is_first]
    group_ids = np.cumsum(is_first) - 1
    common[group_ids[contexts != common[group_ids]]] = _MULTIPLE_CONTEXTS
    return common


def _partition_records(*inputs: tuple[np.ndarray, np.ndarray]) -> list:
    """Group each ``(partition_ids, records)`` pair by partition.

    Return the distinct partition ids, followed by one column of packed records per pair.
    """
    orders = [np.argsort(ids, kind="stable") for ids, _ in inputs]
    inputs = [
        (ids[order], records[order]) for (ids, records), order in zip(inputs, orders)
    ]
    partitions = np.unique(
        np.concatenate([ids[run_start_mask(ids)] for ids, _ in inputs])
    )
    columns = [
        pack_records(records, np.append(np.searchsorted(ids, partitions), len(ids)))
        for ids, records in inputs
    ]
    return [partitions.astype(np.int32), *columns]


@dataclass(frozen=True)
class AnchorIndex:
    """An index of ``width``-word n-grams, hash-partitioned into ``2 ** bucket_bits`` buckets.

    A key is a hash prefix: the bucket bits followed by ``key_bytes`` more bytes, capped at the
    length of the hash.
    """

    width: int
    bucket_bits: int
    key_bytes: int

    @property
    def _bits_in_bucket(self) -> int:
        return min(8 * self.key_bytes, 64 - self.bucket_bits)

    @property
    def _entry(self) -> np.dtype:
        fields = {
            "key": f"u{self.key_bytes}",
            "context": "u8",
            "doc_id": "i8",
            "position": "i4",
        }
        return np.dtype([(name, f"<{type_code}") for name, type_code in fields.items()])

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate hashes to index keys."""
        return hashes >> (64 - self.bucket_bits - self._bits_in_bucket)

    def post(
        self,
        shard: int,
        hashes: np.ndarray,
        contexts: np.ndarray,
        doc_ids: np.ndarray,
        positions: np.ndarray,
        probes: np.ndarray,
    ) -> pa.Table:
        """Build a shard's ``POSTINGS_SCHEMA`` rows from its entries and hashed ``probes``.

        Entries must be sorted by ascending document id. Only the first entry for each key is sent
        as an entry; its duplicates are sent as a single probe.
        """
        order = np.argsort(keys := self.keys(hashes), kind="stable")
        is_first = run_start_mask(keys := keys[order])
        entries = np.empty(is_first.sum(), self._entry)
        first_indices = order[is_first]
        entries["key"] = keys[is_first]
        entries["context"] = _common_contexts(contexts[order], is_first)
        entries["doc_id"], entries["position"] = (
            doc_ids[first_indices],
            positions[first_indices],
        )

        probes = np.sort(np.append(self.keys(probes), keys[~is_first]))
        probes = probes[run_start_mask(probes)]
        buckets, *payloads = _partition_records(
            (keys[is_first] >> self._bits_in_bucket, entries),
            (probes >> self._bits_in_bucket, probes.astype(self._entry["key"])),
        )
        columns = [buckets, np.full_like(buckets, shard), *payloads]
        return pa.table(columns, names=["bucket", "shard", "entries", "probes"])

    def answer(self, postings: pa.Table) -> pa.Table:
        """Match one bucket's probes against its entries and return ``RESPONSES_SCHEMA`` rows.

        If all entries for a key share a context, the one with the lowest document id is canonical,
        and its shard receives a request for every shard that matched it. Otherwise the key is
        reported as ambiguous to every shard that contains it.
        """
        postings = postings.sort_by("shard")
        shards = postings["shard"].to_numpy()
        entries, entry_rows = unpack_records(postings["entries"], self._entry)
        probes, probe_rows = unpack_records(postings["probes"], self._entry["key"])

        order = np.lexsort((entries["doc_id"], entries["key"]))
        entries = entries[order]
        entry_shards = shards[entry_rows[order]]
        is_first = run_start_mask(entries["key"])
        is_ambiguous = (
            _common_contexts(entries["context"], is_first) == _MULTIPLE_CONTEXTS
        )
        probes = np.append(probes, entries["key"][~is_first])
        probe_shards = np.append(shards[probe_rows], entry_shards[~is_first])
        entries = entries[is_first]
        entry_shards = entry_shards[is_first]

        hits = pd.Index(entries["key"].copy()).get_indexer(probes)
        hits, probe_shards = hits[hits >= 0], probe_shards[hits >= 0]
        is_resolved = ~is_ambiguous[hits]
        requests = np.empty(is_resolved.sum(), REQUEST_DTYPE)
        requests["asker"], requests["width"] = probe_shards[is_resolved], self.width
        requests["position"] = entries["position"][hits[is_resolved]]

        notify_shards = np.append(
            probe_shards[~is_resolved], entry_shards[is_ambiguous]
        )
        keys = np.append(
            entries["key"][hits[~is_resolved]], entries["key"][is_ambiguous]
        )
        keys = (
            keys.astype("<u8") | postings["bucket"][0].as_py() << self._bits_in_bucket
        )
        columns = _partition_records(
            (entry_shards[hits[is_resolved]], requests), (notify_shards, keys)
        )
        return pa.table(columns, names=["shard", "requests", "ambiguous"])
