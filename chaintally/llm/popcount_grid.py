"""A Hamming-distance range join on 64-bit fingerprints, using per-segment popcounts.

Each fingerprint maps to a point with one axis per segment, whose coordinate is the segment's
popcount. Flipping a bit moves the point by one, so the Manhattan distance never exceeds the
Hamming distance.

The axes are assigned round-robin to bands. Points within Manhattan distance d differ in at most d
bands, so they share a unit cell in one of the grids that omit d bands. Joining on cells therefore
finds every such pair, without probing the hundreds of neighbouring cells. Candidate pairs within
the Manhattan distance are then verified by exact Hamming distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.operators.joins import lookup
from chaintally.sources.scratch import written

# Larger cells are split into blocks of about this many points, and the blocks compared pairwise.
BLOCK_POINTS = 512

# Segments are two bits wide. Each is replaced by its popcount in unary (00, 01, 11), so the
# Manhattan distance between two points is the number of bits in which they differ.
_NUM_SEGMENTS = 32
_LOW_BITS = 0x5555555555555555
_POINT_EXPR = (
    f"shiftleft(fingerprint & shiftrightunsigned(fingerprint, 1) & {_LOW_BITS}, 1)"
    f" | ((fingerprint | shiftrightunsigned(fingerprint, 1)) & {_LOW_BITS})"
)
_EQUAL_COUNTS_PROBABILITY = 3 / 8
_COLLISIONS_PER_CELL = 8


def optimal_band_count(n_points: int, max_distance: int) -> int:
    """Return the band count with the lowest estimated cost. It affects performance, not results."""

    def estimate_cost(n_bands: int) -> float:
        n_axes = _NUM_SEGMENTS * (1 - max_distance / n_bands)
        expected_collisions = n_points * _EQUAL_COUNTS_PROBABILITY**n_axes
        return math.comb(n_bands, max_distance) * (
            _COLLISIONS_PER_CELL + expected_collisions
        )

    return min(range(max_distance + 1, _NUM_SEGMENTS + 1), key=estimate_cost)


def _grid_masks(n_bands: int, max_distance: int) -> list[int]:
    """Return a signed 64-bit mask per grid, selecting the axes that the grid includes."""
    masks = [
        sum(
            0b11 << 2 * axis
            for axis in range(_NUM_SEGMENTS)
            if axis % n_bands not in omitted_bands
        )
        for omitted_bands in combinations(range(n_bands), max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _spanning_forest(pairs: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Yield the pairs that connect two separate components, using union-find."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parent:
            parent[node] = parent.get(parent[node], parent[node])
            node = parent[node]
        return node

    for left, right in pairs:
        left_root = find_root(left)
        right_root = find_root(right)
        if left_root != right_root:
            parent[right_root] = left_root
            yield left, right


def _find_close_pairs(
    tiles: pa.ListArray, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield each tile's pairs within ``max_distance``, comparing members at increasing offsets."""
    points, fingerprints = (
        column.to_numpy().view(np.uint64) for column in tiles.flatten().flatten()
    )
    sizes = tiles.value_lengths().to_numpy()
    tile_end = np.repeat(np.cumsum(sizes), sizes)
    active = np.arange(len(points))
    for offset in range(1, sizes.max(initial=0)):
        active = active[active + offset < tile_end[active]]
        matches = active[
            np.bitwise_count(points[active] ^ points[active + offset]) <= max_distance
        ]
        matches = matches[
            np.bitwise_count(fingerprints[matches] ^ fingerprints[matches + offset])
            <= max_distance
        ]
        yield from zip(
            *(
                fingerprints[idx].view(np.int64).tolist()
                for idx in (matches, matches + offset)
            )
        )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_bands: int | None = None,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Return edges ``a, b`` that span the connected components of near-duplicate fingerprints.

    ``fingerprints`` must be a materialised table of distinct values. Every pair within
    ``max_distance`` bits is found, but a pair is returned only if other pairs in its batch do not
    already connect it, so a dense cluster produces few edges.
    """
    if not 0 <= max_distance < _NUM_SEGMENTS:
        raise ValueError(f"the distance must be from 0 to {_NUM_SEGMENTS - 1}")
    masks = _grid_masks(
        n_bands or optimal_band_count(fingerprints.count(), max_distance), max_distance
    )
    cell_exprs = ", ".join(f"xxhash64({mask}L, point & {mask}L)" for mask in masks)
    points = fingerprints.selectExpr("fingerprint", f"{_POINT_EXPR} AS point")
    point_cells = points.selectExpr("*", f"explode(array({cell_exprs})) AS cell")

    shared_cells = point_cells.groupBy("cell").count().filter("count > 1")
    shared_cells = written(
        shared_cells.selectExpr("cell", f"int(ceil(count / {block_points})) AS blocks")
    )
    tiles = (
        lookup(point_cells, shared_cells, "cell", spread_by="fingerprint")
        .withColumn("own", F.expr("int(pmod(xxhash64(fingerprint), blocks))"))
        .withColumn("other", F.expr("explode(sequence(0, blocks - 1))"))
        .groupBy("cell", F.least("own", "other"), F.greatest("own", "other"))
        .agg(F.expr("collect_list(struct(point, fingerprint)) AS members"))
    )

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = list(
                _spanning_forest(_find_close_pairs(batch["members"], max_distance))
            )
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
            )

    return tiles.select("members").mapInArrow(find_edges, "a long, b long")
