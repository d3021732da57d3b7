"""Check eigenpair refinement on matrices with known eigenvectors, and whitening against an in-memory NumPy reference."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from staycast.errors import TooLargeError
from staycast.llm import queries, whitening
from staycast.llm.training import load_model, save_model
from tests.llm.corpus import assert_colliding_columns_preserved, add_colliding_columns
from tests.support import table, collect_sorted_tuples

SPECTRA = {
    "apart": np.linspace(50, 1, 40),
    "closer than single precision can tell": np.array(
        [7 + 2e-8, 7 + 1e-8, 7, 3, 1 + 1e-7, 1]
    ),
    "falling steeply": np.logspace(0, -7, 30),
    "beyond the range of single precision": np.array([3e60, 2e60, 1e60]),
    "one large cluster": 1 + np.linspace(1e-4, 0, 200),
}


def make_orthogonal_matrix(dim: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(dim).normal(size=(dim, dim)))[0]


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenvectors_are_refined_to_double_precision(name):
    spectrum = SPECTRA[name]
    basis = make_orthogonal_matrix(len(spectrum))
    eigenvalues, eigenvectors = whitening.compute_eigenpairs(basis * spectrum @ basis.T)
    tolerance = 1e-14 * spectrum[0] / -np.diff(spectrum).max()
    assert np.abs(eigenvalues - spectrum).max() < 1e-14 * spectrum[0]
    assert (
        np.abs(np.abs(eigenvectors.T @ basis) - np.eye(len(spectrum))).max() < tolerance
    )


@pytest.mark.parametrize("seed", range(60))
def test_equal_and_nearly_equal_eigenvalues_converge(seed):
    rng = np.random.default_rng(seed)
    dim = int(rng.integers(1, 70))
    jitter = rng.random(dim) * rng.choice([0, 10.0 ** -(seed % 16)], dim)
    spectrum = rng.choice([0, 1, 2.5], dim) + jitter
    matrix = make_orthogonal_matrix(dim) * spectrum @ make_orthogonal_matrix(dim).T
    eigenvalues, eigenvectors = whitening.compute_eigenpairs(matrix)
    np.testing.assert_allclose(
        eigenvectors * eigenvalues @ eigenvectors.T, matrix, atol=1e-12
    )
    np.testing.assert_allclose(eigenvectors.T @ eigenvectors, np.eye(dim), atol=1e-13)


def make_embeddings_df(spark, vectors):
    return table(spark, "vec_id long, embedding array<double>", enumerate(vectors))


def test_vectors_with_large_mean_whiten_to_identity_covariance(spark):
    points = 1e8 + np.random.default_rng(0).normal(size=(500, 6)) * [
        9,
        5,
        3,
        2,
        1,
        0.1,
    ] @ make_orthogonal_matrix(6)
    embeddings_df = make_embeddings_df(spark, points.tolist()).repartition(5)
    model = whitening.fit_whitening(embeddings_df)
    np.testing.assert_allclose(
        model.variances,
        np.linalg.eigvalsh(np.cov(points.T, bias=True))[::-1],
        rtol=1e-9,
    )
    whitened = np.array(
        [
            vector
            for (vector,) in whitening.whiten(embeddings_df, model)
            .select("whitened")
            .collect()
        ]
    )
    np.testing.assert_allclose(np.cov(whitened.T, bias=True), np.eye(6), atol=1e-9)
    assert (
        whitening.identity_error(embeddings_df, model)
        < 1e-9
        < whitening.identity_error(embeddings_df.where("vec_id < 99"), model)
    )


def test_reloaded_model_whitens_new_vectors_identically(spark, tmp_path):
    train_df, new_df = (
        make_embeddings_df(spark, vectors.tolist())
        for vectors in np.random.default_rng(0).normal(size=(2, 30, 5))
    )
    model = whitening.fit_whitening(train_df, n_components=3)
    path = f"{tmp_path}/whitening.json"
    save_model(spark, model, path)
    loaded_model = load_model(spark, whitening.WhiteningModel, path)
    assert (
        whitening.whiten(new_df, loaded_model).collect()
        == whitening.whiten(new_df, model).collect()
    )


def test_covariance_overflow_raises(spark):
    with pytest.raises(TooLargeError, match="covariance"):
        whitening.fit_whitening(
            make_embeddings_df(spark, [[1e200, 1.0], [-1e200, 2.0]])
        )


def test_handles_invalid_vectors_and_degenerate_input(spark):
    collinear_vectors = [[1.0, 2.0], [1.0, 2.0], [3.0, 6.0], [3.0, 6.0]]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [np.nan, 1.0],
        [-np.inf, 1.0],
        [1.0] * 100_000,
    ]
    embeddings_df = add_colliding_columns(
        make_embeddings_df(spark, collinear_vectors + invalid_vectors),
        "whitened",
        "vector",
        "width",
        "count",
    )
    model = whitening.fit_whitening(embeddings_df)
    assert model.n == 4 and model.explained == pytest.approx([1])
    whitened_df = whitening.whiten(embeddings_df, model)
    actual = [
        vector and round(*vector, 9)
        for _, vector in collect_sorted_tuples(whitened_df, "vec_id", "whitened")
    ]
    assert actual == [-1, -1, 1, 1] + [None] * len(invalid_vectors)
    assert_colliding_columns_preserved(whitened_df)

    for degenerate_df in (
        embeddings_df.limit(0),
        embeddings_df.where("vec_id < 2"),
        embeddings_df.where("embedding IS NULL"),
    ):
        model = whitening.fit_whitening(degenerate_df)
        assert (
            not len(model.variances)
            and whitening.identity_error(degenerate_df, model) == 0
        )
        assert not any(
            row.whitened for row in whitening.whiten(degenerate_df, model).collect()
        )


def test_whitened_embeddings_query_matches_numpy(spark, small_dir, tmp_path):
    embeddings = pq.read_table(f"{small_dir}/embeddings.parquet")["embedding"]
    finite_vectors = embeddings.to_pylist() + embeddings.to_pylist()[:1] * 200
    vectors = pa.array(
        [
            *finite_vectors,
            None,
            [None, *finite_vectors[0][1:]],
            [np.nan, *finite_vectors[0][1:]],
        ],
        embeddings.type,
    )
    input_table = pa.table({"vec_id": range(len(vectors)), "embedding": vectors})
    pq.write_table(input_table, tmp_path / "embeddings.parquet")
    actual = (
        queries.whitened_embeddings(spark, tmp_path)
        .toPandas()
        .sort_values(["vec_id", "component"])
    )

    x = np.floor(256 * np.array(finite_vectors)).astype(np.int64)
    distinct = np.unique(x, axis=0)
    variances, components = (
        array[..., :-5:-1] for array in np.linalg.eigh(np.cov(distinct.T, bias=True))
    )
    expected = (x - distinct.mean(axis=0)) @ components / np.sqrt(variances)
    whitened = actual.whitened.to_numpy().reshape(len(x), 4)
    np.testing.assert_allclose(
        whitened * np.sign(whitened[0] * expected[0]), expected, atol=1e-10
    )
    np.testing.assert_allclose(
        actual.explained[:4], variances / distinct.var(axis=0).sum()
    )
    assert list(actual.deviation[::4]) == list(
        np.square(len(distinct) * x - distinct.sum(axis=0)).sum(axis=1)
    )
    assert set(actual.n) == {len(distinct)} and list(actual.component[:4]) == [
        1,
        2,
        3,
        4,
    ]
    assert actual.identity_error.max() < 1e-12

    pq.write_table(input_table[:0], tmp_path / "embeddings.parquet")
    assert queries.whitened_embeddings(spark, tmp_path).collect() == []
