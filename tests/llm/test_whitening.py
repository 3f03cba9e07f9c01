from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chaintally.llm import queries, whitening
from chaintally.llm.spectra import Spectrum
from tests.llm.corpora import CONFLICTING_COLUMNS

RNG = np.random.default_rng(3)
POINT_CLOUDS = {
    "far from zero": np.floor(8 * RNG.normal(size=(150, 12))) + 1e6,
    "flat": RNG.normal(size=(80, 3)) @ RNG.normal(size=(3, 10)),
    "equal variances": np.vstack([np.eye(9), -np.eye(9)]),
    "graded": RNG.normal(size=(90, 14)) * 10.0 ** -np.arange(14),
    "one dimension": RNG.normal(size=(9, 1)),
    "repeated rows": np.tile(RNG.normal(size=(4, 6)), (10, 1)),
}
INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0],
    [None] * 5,
    [math.nan] * 5,
    [0.0, 0.0, 0.0, 0.0, -math.inf],
]


def make_embeddings_table(vectors: list, ids: list | None = None) -> pa.Table:
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    return pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
    )


def compute_top_eigenpairs(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.cov(points - points[0], rowvar=False, bias=True)
    )
    return eigenvalues[::-1][:k], eigenvectors.T[::-1][:k]


@pytest.mark.parametrize("rows_at_once", [1, 5, 1000])
@pytest.mark.parametrize("name", POINT_CLOUDS)
def test_merged_incremental_spectra_reconstruct_scatter_matrix(name, rows_at_once):
    points = POINT_CLOUDS[name]
    merged = Spectrum.empty(points.shape[1])
    for partition in np.split(points, [0, 2, len(points) // 2]):
        spectrum = Spectrum.empty(points.shape[1])
        for start in range(0, len(partition), rows_at_once):
            spectrum.add(partition[start : start + rows_at_once])
        merged.merge(Spectrum.from_bytes(spectrum.to_bytes()))
    centred = points - points.mean(axis=0)
    scatter = centred.T @ centred
    assert merged.count == len(points) and np.allclose(merged.mean, points.mean(axis=0))
    assert (
        np.abs(merged.axes.T * merged.values @ merged.axes - scatter).max()
        < 1e-9 * scatter.max()
    )
    assert np.abs(merged.axes @ merged.axes.T - np.eye(len(scatter))).max() < 1e-13


def test_tree_aggregated_fit_matches_direct_eigendecomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 3)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(900, 30)) @ rng.normal(size=(30, 30)) + 1e9
    df = spark.createDataFrame(make_embeddings_table(points.tolist())).repartition(10)
    model = whitening.fit(df, components=5)
    eigenvalues, axes = compute_top_eigenpairs(points, 5)
    assert model.count == 900 and model.variances == pytest.approx(
        eigenvalues, rel=1e-12
    )
    assert np.abs(model.axes @ axes.T) == pytest.approx(np.eye(5), abs=1e-11)
    assert model.total_variance == pytest.approx(
        (points - points[0]).var(axis=0).sum(), rel=1e-12
    )
    assert whitening.identity_error(df, model) < 1e-12
    drifted_df = df.selectExpr(
        "transform(embedding, entry -> 2 * entry - 1e9) AS embedding"
    )
    assert whitening.identity_error(drifted_df, model) == pytest.approx(3)


def test_whiten_keeps_invalid_rows_and_drops_zero_variance_components(spark):
    rng = np.random.default_rng(1)
    valid_vectors = (rng.normal(size=(20, 2)) @ rng.normal(size=(2, 5))).tolist()
    valid_vectors += valid_vectors[:1] * 3
    ids = [*range(20), 0, 0, None, *range(100, 106)]
    df = spark.createDataFrame(
        make_embeddings_table(valid_vectors + INVALID_EMBEDDINGS, ids)
    ).coalesce(2)
    df = df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))
    result = whitening.whiten(df).collect()
    assert [row.vec_id for row in result] == ids
    assert [row.whitened for row in result[23:]] == [None] * 6
    whitened = np.array([row.whitened for row in result[:23]])
    assert np.cov(whitened, rowvar=False, bias=True) == pytest.approx(
        np.eye(2), abs=1e-12
    )
    assert whitened[20:] == pytest.approx(np.tile(whitened[0], (3, 1)))


@pytest.mark.parametrize("vectors", [[], [None], [[math.nan]], [[0.1, 0.7]] * 3])
def test_fewer_than_two_distinct_vectors_yield_no_components(spark, tmp_path, vectors):
    pq.write_table(make_embeddings_table(vectors), tmp_path / "embeddings.parquet")
    result = whitening.whiten(
        spark.read.parquet(str(tmp_path / "embeddings.parquet"))
    ).collect()
    assert len(result) == len(vectors) and not any(row.whitened for row in result)
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_query_fits_on_distinct_vectors_and_returns_all_valid_rows(
    spark, sample_data, tmp_path
):
    valid_vectors = pq.read_table(f"{sample_data}/sf0.001/embeddings.parquet")[
        "embedding"
    ].to_pylist()
    valid_vectors += valid_vectors[:1] * 300
    invalid_vectors = [*INVALID_EMBEDDINGS, [1e300] * len(valid_vectors[0])]
    pq.write_table(
        make_embeddings_table(valid_vectors + invalid_vectors),
        tmp_path / "embeddings.parquet",
    )
    result = queries.whitened_embeddings(spark, str(tmp_path)).orderBy(
        "vec_id", "component"
    )
    result = {
        name: np.reshape(values, (-1, 16))
        for name, values in result.toArrow().to_pydict().items()
    }

    x = np.floor(64 * np.array(valid_vectors)).astype(np.int64) + 10**6
    distinct = np.unique(x, axis=0)
    n, (eigenvalues, axes) = len(distinct), compute_top_eigenpairs(distinct, 16)
    scaled = n * x - distinct.sum(axis=0)
    assert (result["vec_id"].T == np.arange(len(x))).all() and (result["n"] == n).all()
    assert (result["component"] == np.arange(1, 17)).all()
    assert (result["deviation"].T == np.square(scaled).sum(axis=1)).all()
    expected = scaled / n @ axes.T / np.sqrt(eigenvalues)
    expected *= np.sign(expected[0] * result["whitened"][0])
    assert result["whitened"] == pytest.approx(expected, abs=1e-10)
    assert result["explained"][0] == pytest.approx(
        eigenvalues / distinct.var(axis=0).sum(), rel=1e-12
    )
    assert result["identity_error"].max() < 1e-12
