"""PCA whitening: centre embeddings and scale their principal components to unit variance.

Each task accumulates its vectors into a :class:`Spectrum`, and the spectra are merged by tree
aggregation. A second pass projects all vectors onto the leading axes and eigendecomposes the
resulting small covariance matrix (Rayleigh-Ritz) to remove the rounding error accumulated by the
updates. Vectors are never shuffled: shuffle size depends only on the dimension and task counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from chaintally.llm.spectra import Spectrum
from chaintally.sources.scratch import discard, materialize_with_metric, written

NUM_COMPONENTS = 16
# Bytes of vector data that a task buffers at a time.
BLOCK_BYTES = 32 * 2**20
# Maximum number of partial summaries merged by one task.
FAN_IN = 16

# Refine a few extra axes so that components with similar variance can swap order at the cutoff.
_EXTRA_AXES = 8
# Directions below this fraction of the total variance contain only rounding error.
_MIN_VARIANCE = 1e-13


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted to ``count`` vectors.

    The rows of ``axes`` are unit vectors, ordered by descending ``variances``. The mean is
    ``origin + shift``; storing the terms separately gives much finer precision than the spacing
    of doubles at ``origin``.
    """

    count: int
    origin: np.ndarray
    shift: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten each row of a matrix."""
        return (
            (vectors - self.origin - self.shift) @ self.axes.T / np.sqrt(self.variances)
        )


def _to_double_array(column: str | Column) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("array<double>")


def _filter_valid_vectors(
    vectors: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the finite vectors of length ``dimensions``, and a matrix of them."""
    has_expected_length = pc.equal(pc.list_value_length(vectors), dimensions).fill_null(
        False
    )
    flat_values = (
        vectors.filter(has_expected_length).flatten().to_numpy(zero_copy_only=False)
    )
    is_valid = np.array(has_expected_length)
    matrix = flat_values.reshape(is_valid.sum(), dimensions)
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[is_valid] = is_finite
    return is_valid, matrix[is_finite]


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], dimensions: int
) -> Iterator[np.ndarray]:
    buffer = []
    for batch in batches:
        buffer.append(_filter_valid_vectors(batch[0], dimensions)[1])
        if sum(matrix.nbytes for matrix in buffer) >= BLOCK_BYTES:
            yield np.vstack(buffer)
            buffer = []
    if buffer:
        yield np.vstack(buffer)


def _tree_aggregate(
    vectors: DataFrame,
    dimensions: int,
    summarise: Callable[[Iterator[np.ndarray]], bytes],
    merge: Callable[[list[bytes]], bytes],
) -> bytes:
    """Summarise each partition's vector blocks, then merge ``FAN_IN`` summaries at a time."""
    schema = "lane long, summary binary"

    def summarise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"summary": [summarise(_iter_blocks(batches, dimensions))]}
        )

    def merge_group(group: pa.Table) -> pa.Table:
        merged = merge(group.sort_by("lane")["summary"].to_pylist())
        return pa.table({"lane": group["parent"][:1], "summary": [merged]})

    leaves = vectors.mapInArrow(summarise_partition, "summary binary")
    leaves = leaves.withColumn("lane", F.spark_partition_id().cast("long"))
    leaves, num_partitions = materialize_with_metric(
        written, leaves, "coalesce(max(lane) + 1, 0)"
    )
    level = leaves
    while num_partitions > 1:
        level = level.withColumn("parent", F.expr(f"lane div {FAN_IN}"))
        num_partitions = math.ceil(num_partitions / FAN_IN)
        level = (
            level.repartition(num_partitions, "parent")
            .groupBy("parent")
            .applyInArrow(merge_group, schema)
        )
    roots = level.collect()
    discard(leaves)
    return bytes(roots[0].summary) if roots else summarise(iter([]))


def _compute_spectrum(vectors: DataFrame, dimensions: int) -> Spectrum:
    def summarise(blocks: Iterator[np.ndarray]) -> bytes:
        spectrum = Spectrum.empty(dimensions)
        for block in blocks:
            spectrum.add(block)
        return spectrum.to_bytes()

    def merge(summaries: list[bytes]) -> bytes:
        spectrum, *others = map(Spectrum.from_bytes, summaries)
        for other in others:
            spectrum.merge(other)
        return spectrum.to_bytes()

    return Spectrum.from_bytes(_tree_aggregate(vectors, dimensions, summarise, merge))


def _total(
    vectors: DataFrame, dimensions: int, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``block_fn`` to each block of vectors and sum the results."""
    zero = block_fn(np.empty((0, dimensions)))
    total = _tree_aggregate(
        vectors,
        dimensions,
        lambda blocks: sum(map(block_fn, blocks), zero).tobytes(),
        lambda summaries: sum(map(np.frombuffer, summaries)).tobytes(),
    )
    return np.frombuffer(total).reshape(zero.shape)


def infer_dimensions(rows: DataFrame, column: str | Column = "embedding") -> int:
    """Return the most common non-zero vector length (the longest on ties), or 0 if none."""
    length_counts = (
        rows.groupBy(F.array_size(column).alias("length")).count().filter("length > 0")
    )
    most_common = length_counts.orderBy(F.desc("count"), F.desc("length")).first()
    return most_common.length if most_common else 0


def fit(
    rows: DataFrame,
    column: str | Column = "embedding",
    components: int = NUM_COMPONENTS,
    dimensions: int | None = None,
) -> WhiteningModel:
    """Fit a whitening model to the top ``components`` of the population covariance.

    ``rows`` is scanned twice, plus once to infer ``dimensions`` if not given. Vectors that are
    null, have the wrong length, or contain a null or non-finite entry are skipped. Duplicates count
    once per occurrence. Zero-variance directions cannot be scaled, so the model may have fewer
    components than requested, and has none for fewer than two distinct vectors. Components of equal
    variance form an arbitrary orthonormal basis of their eigenspace. Each axis is oriented so that
    its largest-magnitude entry is positive.
    """
    vectors = rows.select(_to_double_array(column).alias("vector"))
    num_dims = infer_dimensions(rows, column) if dimensions is None else dimensions
    spectrum = _compute_spectrum(vectors, num_dims) if num_dims else Spectrum.empty(0)
    origin = spectrum.mean
    if not spectrum.count:
        return WhiteningModel(
            0, origin, origin, np.empty((0, num_dims)), np.empty(0), 0.0
        )
    basis = np.linalg.qr(spectrum.axes[::-1][: components + _EXTRA_AXES].T).Q

    def compute_moments(block: np.ndarray) -> np.ndarray:
        centred = block - origin
        projected = centred @ basis
        products = (projected.T @ projected).ravel()
        return np.concatenate(
            [[np.square(centred).sum()], centred.sum(axis=0), products]
        )

    means = _total(vectors, num_dims, compute_moments) / spectrum.count
    shift = means[1 : num_dims + 1]
    products = means[num_dims + 1 :].reshape(basis.shape[1], -1)
    variances, rotation = np.linalg.eigh(
        products - np.outer(shift @ basis, shift @ basis)
    )
    top_indices = np.flatnonzero(variances > _MIN_VARIANCE * means[0])[::-1][
        :components
    ]
    axes = (basis @ rotation[:, top_indices]).T
    axes *= np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=1)[:, None], axis=1)
    )
    return WhiteningModel(
        spectrum.count,
        origin,
        shift,
        axes,
        variances[top_indices],
        means[0] - shift @ shift,
    )


def whitened(model: WhiteningModel, column: str | Column = "embedding") -> Column:
    """Return a column of whitened vectors, with null for any that :func:`fit` would skip."""

    @F.arrow_udf(ArrayType(DoubleType()))
    def whitened_components(vectors: pa.Array) -> pa.Array:
        is_valid, matrix = _filter_valid_vectors(vectors, len(model.origin))
        offsets = np.append(0, np.cumsum(is_valid) * len(model.axes)).astype(np.int32)
        values = model.apply(matrix).ravel()
        return pa.ListArray.from_arrays(offsets, values, mask=pa.array(~is_valid))

    return whitened_components(_to_double_array(column))


def identity_error(
    rows: DataFrame, model: WhiteningModel, column: str | Column = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    This measures rounding error on the training data and drift on new data. Returns 0 if the model
    has no components.
    """
    if not len(model.axes):
        return 0.0

    def compute_moments(block: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(block)), model.apply(block)])
        return augmented.T @ augmented

    sums = _total(
        rows.select(_to_double_array(column).alias("vector")),
        len(model.origin),
        compute_moments,
    )
    means = sums / max(sums[0, 0], 1)
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whiten(
    embeddings: DataFrame,
    keep: Sequence[str] = ("vec_id",),
    column: str = "embedding",
    components: int = NUM_COMPONENTS,
) -> DataFrame:
    """Run :func:`fit` on all rows and return their ``keep`` columns and ``whitened`` vectors.

    Rows with an invalid vector are kept with a null result. Null ids pass through, duplicate rows
    get identical results, other columns are ignored, and empty input gives empty output.
    """
    model = fit(embeddings, column, components)
    return embeddings.select(*keep, whitened(model, column).alias("whitened"))
