"""Compute Mahalanobis distances for batches of rows with missing values. Runs on the executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Floor for the correlation matrix eigenvalues: the minimum variance in any direction, relative to a single variable.
MIN_EIGENVALUE = 0.01


def precision_matrices(triangles: np.ndarray, observed_mask: np.ndarray) -> np.ndarray:
    """Invert each covariance matrix, given as an upper triangle, over its observed variables. Other entries are zero."""
    num_matrices, num_variables = observed_mask.shape
    row_indices, col_indices = np.triu_indices(num_variables)
    covariance = np.zeros((num_matrices, num_variables, num_variables))
    covariance[:, row_indices, col_indices] = covariance[
        :, col_indices, row_indices
    ] = np.nan_to_num(triangles)
    both_observed = observed_mask[:, :, None] & observed_mask[:, None, :]
    covariance = np.where(both_observed, covariance, np.eye(num_variables))
    stddev = np.sqrt(np.einsum("nii->ni", covariance))
    scale = stddev[:, :, None] * stddev[:, None, :]
    # Pairwise covariances come from different rows, so the matrix may not be positive definite. Floor the eigenvalues.
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / scale)
    inverse = np.einsum(
        "nik,nk,njk->nij",
        eigenvectors,
        1 / np.maximum(eigenvalues, MIN_EIGENVALUE),
        eigenvectors,
    )
    return np.where(both_observed, inverse / scale, 0.0)


def distances(
    groups: pa.Array, values: pa.Array, means: pa.Array, triangles: pa.Array
) -> pa.Array:
    """Return each row's ``count`` of variables used, ``squared`` distance and ``suspect`` variable index.

    Rows in a group share their means and covariances, so a matrix is inverted once per group and missing-value
    pattern. The suspect variable has the largest standardized residual given the other variables.
    """
    deviations = _to_matrix(values) - _to_matrix(means)
    observed_mask = ~np.isnan(deviations)
    num_variables = observed_mask.shape[1]
    group_ids = groups.dictionary_encode().indices.to_numpy().astype(np.int64)
    pattern_keys = (group_ids << num_variables) + observed_mask @ (
        1 << np.arange(num_variables)
    )
    _, first_indices, pattern_indices = np.unique(
        pattern_keys, return_index=True, return_inverse=True
    )
    precision = precision_matrices(
        _to_matrix(triangles.take(first_indices)), observed_mask[first_indices]
    )[pattern_indices]

    deviations = np.nan_to_num(deviations)
    weighted_deviations = np.einsum("nij,nj->ni", precision, deviations)
    squared_residuals = np.divide(
        weighted_deviations**2,
        np.einsum("nii->ni", precision),
        out=np.full_like(weighted_deviations, -1.0),
        where=observed_mask,
    )
    fields = {
        "count": observed_mask.sum(axis=1, dtype=np.int32),
        "squared": np.maximum((weighted_deviations * deviations).sum(axis=1), 0.0),
        "suspect": squared_residuals.argmax(axis=1).astype(np.int32),
    }
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert equal-length lists to the rows of a matrix, mapping nulls to NaN."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )
