"""PCA whitening: rotate and scale embeddings so that their covariance is the identity.

Spark aggregates the covariance, centring before multiplying, so only that matrix is collected to the driver. Its
eigenvectors are computed in single precision and refined to double precision with matrix products (Ogita and Aishima,
2018 and 2019).
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.errors import StaycastError, TooLargeError
from staycast.llm.batches import limit_batch_size, to_list_array, with_arrow_columns

# Limits the size of the square matrix that each task and the driver hold in memory.
MAX_DIMENSIONS = 4096
MAX_REFINEMENTS = 12

# Eigenvalues are clustered unless their gap exceeds this multiple of their error.
_SEPARATION = 100
_EPSILON = np.finfo(np.float64).eps


def is_finite_vector(vector: Column | str) -> Column:
    """Return true unless the vector is null or contains a null, NaN or infinity. Spark orders NaN above infinity."""
    is_finite = F.forall(
        vector, lambda entry: F.abs(entry.cast("double")) < float("inf")
    )
    return F.coalesce(is_finite, F.lit(False))


def _filter_valid_vectors(vectors: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the finite vectors of length ``dim``, and a matrix with those vectors as rows."""
    is_valid = pc.list_value_length(vectors).fill_null(-1).to_numpy() == dim
    entries = (
        vectors.filter(is_valid)
        .flatten()
        .cast(pa.float64(), safe=False)
        .to_numpy(zero_copy_only=False)
    )
    matrix = entries.reshape(is_valid.sum(), dim)
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[is_valid] = is_finite
    return is_valid, matrix[is_finite]


def _sum_over_batches(
    vectors: DataFrame, dim: int, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the arrays returned by ``batch_fn`` over all batches of valid vectors, pre-aggregating in each partition."""
    result = batch_fn(np.empty((0, dim)))

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.ravel(
            sum(batch_fn(_filter_valid_vectors(batch[0], dim)[1]) for batch in batches)
        ).astype(np.float64)
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "value": total[total != 0]}
        )

    limit_batch_size(vectors.sparkSession)
    cell_sums = (
        vectors.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    np.put(result, cell_sums[0].to_numpy(), cell_sums[1].to_numpy())
    return result


def compute_covariance(
    df: DataFrame, column: str, dim: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, mean and population covariance of the finite vectors of length ``dim``."""
    vectors = df.select(F.col(column).alias("vector"))
    *sums, n = _sum_over_batches(
        vectors, dim, lambda matrix: np.append(matrix.sum(axis=0), len(matrix))
    )
    mean = np.array(sums) / max(n, 1)

    def compute_scatter_matrix(matrix: np.ndarray) -> np.ndarray:
        centred = matrix - mean
        return centred.T @ centred

    return (
        int(n),
        mean,
        _sum_over_batches(vectors, dim, compute_scatter_matrix) / max(n, 1),
    )


def _refine_eigenvectors(matrix: np.ndarray, eigvecs: np.ndarray) -> np.ndarray:
    """Apply one quadratically convergent refinement step to approximate eigenvectors, sorted by ascending eigenvalue.

    Within a cluster, the first-order correction would divide by a gap dominated by error, so it only restores
    orthogonality. Each cluster's eigenproblem is then solved separately, shifted by its mean to widen relative gaps.
    """
    ortho_error = np.eye(len(matrix)) - eigvecs.T @ eigvecs
    rotated = eigvecs.T @ matrix @ eigvecs
    rotated = (rotated + rotated.T) / 2
    eigvals = rotated.diagonal() / (1 - ortho_error.diagonal())
    error_bound = 2 * (
        np.linalg.norm(rotated - np.diag(eigvals))
        + np.abs(eigvals).max() * np.linalg.norm(ortho_error)
    )
    clusters = np.append(0, np.cumsum(np.diff(eigvals) > _SEPARATION * error_bound))
    is_separated = clusters[:, None] != clusters
    correction = np.divide(
        rotated + eigvals * ortho_error,
        eigvals - eigvals[:, None],
        out=ortho_error / 2,
        where=is_separated,
    )
    eigvecs = eigvecs + eigvecs @ correction

    for cluster_id in np.flatnonzero(np.bincount(clusters) > 1):
        basis = eigvecs[:, clusters == cluster_id]
        shifted = basis.T @ (
            matrix @ basis - eigvals[clusters == cluster_id].mean() * basis
        )
        eigvecs[:, clusters == cluster_id] = (
            basis @ np.linalg.eigh(shifted).eigenvectors
        )
    return eigvecs


def compute_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues of a symmetric matrix in descending order, and its unit eigenvectors as columns.

    Signs are chosen so that each eigenvector's largest-magnitude entry is positive.
    """
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    scaled = matrix / scale
    identity = np.eye(len(matrix))
    eigvecs = np.linalg.eigh(scaled.astype(np.float32)).eigenvectors.astype(np.float64)
    for _ in range(MAX_REFINEMENTS):
        eigvecs = _refine_eigenvectors(scaled, eigvecs)
        transformed = scaled @ eigvecs
        eigvals = np.einsum("ij,ij->j", eigvecs, transformed)
        residual = np.abs(transformed - eigvecs * eigvals).max() / np.abs(eigvals).max()
        if (
            max(residual, np.abs(eigvecs.T @ eigvecs - identity).max())
            <= 8 * np.sqrt(len(matrix)) * _EPSILON
        ):
            order = np.argsort(-eigvals, kind="stable")
            signs = np.sign(
                eigvecs[np.abs(eigvecs).argmax(axis=0), np.arange(len(matrix))]
            )
            return scale * eigvals[order], (eigvecs * signs)[:, order]
    raise StaycastError(
        f"the eigenvectors have not converged after {MAX_REFINEMENTS} refinements"
    )


class WhiteningModel(NamedTuple):
    """The ``mean``, principal ``components`` (as columns) and per-component ``variances`` fitted on ``n`` vectors.

    Save it with :func:`staycast.llm.training.save_model` to project new vectors, such as queries, into the same space.
    """

    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def fit_whitening(
    df: DataFrame, column: str = "embedding", n_components: int | None = None
) -> WhiteningModel:
    """Fit the top ``n_components`` (default: all) on every valid vector in a column. Scans the input three times.

    A vector is valid if all its entries are finite and it has the most common length, with ties going to the longest.
    Rows are not deduplicated. Zero-variance directions cannot be scaled and are dropped, so empty input or identical
    vectors yield no components. Raises ``TooLargeError`` if squaring the entries overflows a double.
    """
    length_counts = (
        df.filter(is_finite_vector(column))
        .groupBy(F.size(column).alias("width"))
        .count()
    )
    dim = length_counts.agg(F.max(F.struct("count", "width"))["width"]).first()[0] or 0
    if dim > MAX_DIMENSIONS:
        raise TooLargeError(f"more than {MAX_DIMENSIONS:,} dimensions")
    n, mean, covariance = compute_covariance(df, column, dim)
    if not np.isfinite(covariance).all():
        raise TooLargeError(
            "the vectors' covariance is beyond the range of double precision"
        )
    variances, components = compute_eigenpairs(covariance)
    tolerance = (
        dim * _EPSILON * (variances.max(initial=0) + _EPSILON * np.square(mean).sum())
    )
    top_indices = np.flatnonzero(variances > tolerance)[:n_components]
    return WhiteningModel(
        n,
        mean,
        components[:, top_indices],
        variances[top_indices],
        float(covariance.trace()),
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened``: each vector centred, projected onto the components and divided by their standard deviations.

    The result is null for null, non-finite or wrong-length vectors. Rows are processed independently, without a
    shuffle. An existing ``whitened`` column is replaced and others are preserved. Empty input returns an empty DataFrame.
    """
    mean = model.mean
    projection = model.components / np.sqrt(model.variances)

    def whiten_batch(vectors: pa.Array) -> list[pa.Array]:
        is_valid, matrix = _filter_valid_vectors(vectors, len(mean))
        whitened = to_list_array(
            ((matrix - mean) @ projection).ravel(),
            np.arange(len(matrix) + 1) * projection.shape[1],
        )
        return [whitened.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))]

    return with_arrow_columns(df, whiten_batch, "whitened array<double>", column)


def identity_error(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Whiten the vectors and return the maximum absolute difference between their covariance and the identity."""
    n_components = len(model.variances)
    _, _, covariance = compute_covariance(
        whiten(df, model, column), "whitened", n_components
    )
    return float(np.abs(covariance - np.eye(n_components)).max(initial=0))
