"""Truncated SVD and PCA of arbitrarily wide sparse matrices, using subspace iteration."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    sqrt,
    substr,
    transform,
    zip_with,
)

from broadsheet.frames import materialize
from broadsheet.functions.hashing import seeded_vector
from broadsheet.models.power_iteration import (
    Grams,
    PowerIteration,
    start_power_iteration,
)
from broadsheet.operators.relational import flag_matching
from broadsheet.schemas import DEFAULT_SEED

# Oversampling: extra basis vectors widen the spectral gap that convergence depends on.
_GUARD_DIRECTIONS = 29
_MAX_PASSES = 200
# In a smaller matrix, merging features costs more than it saves.
_MIN_CELLS_TO_MERGE = 1_000_000
_NEGLIGIBLE = 1e-12
# Residuals come from a difference of squares, which loses half of the significant digits.
_MEASURABLE_RESIDUAL = 1e-7


def _top_eigenpairs(
    grams: Grams, n: int, noise: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the subspace's top ``n`` eigenvalues and their unit eigenvectors' basis coefficients.

    Both are zero-padded beyond the matrix's rank.
    """
    axes, norms = grams.basis_axes(np.sqrt(_NEGLIGIBLE))
    orthonormal = axes / norms
    ritz_values, rotation = np.linalg.eigh(orthonormal.T @ grams.cross @ orthonormal)
    top = np.flatnonzero(ritz_values > noise)[::-1][:n]
    eigvals = np.zeros(n)
    coeffs = np.zeros((len(axes), n))
    eigvals[: len(top)], coeffs[:, : len(top)] = (
        ritz_values[top],
        orthonormal @ rotation[:, top],
    )
    return eigvals, coeffs


@contextmanager
def _eigenvectors(
    entries: DataFrame, n: int, tolerance: float, seed: int
) -> Iterator[tuple[PowerIteration, np.ndarray, np.ndarray]]:
    """Iterate until the relative residuals are within ``tolerance`` for two consecutive passes."""
    entries = materialize(entries.withColumn("held_out", lit(0.0)))
    n_entries, sum_squares = entries.agg(count("*"), F.sum(F.pow("value", 2))).first()
    n_dims = n + _GUARD_DIRECTIONS
    centred = transform(
        seeded_vector(seed, "directions", n_dims, "column_id"), lambda x: x - 0.5
    )
    initial_basis = entries.select("column_id").distinct().withColumn("vector", centred)
    with closing(
        start_power_iteration(entries, n_entries, initial_basis, n_dims)
    ) as solver:
        grams, converged_passes = solver.advance(np.eye(n_dims)), 0
        for _ in range(_MAX_PASSES):
            grams = solver.advance(grams.conditioner()[0])
            eigvals, coeffs = _top_eigenpairs(
                grams, n, noise=(sum_squares or 0) * _NEGLIGIBLE
            )
            squared_residuals = np.diag(coeffs.T @ grams.image @ coeffs) - eigvals**2
            bounds = np.maximum(tolerance * eigvals, _MEASURABLE_RESIDUAL * eigvals[0])
            converged_passes = (
                converged_passes + 1 if np.all(squared_residuals <= bounds**2) else 0
            )
            if converged_passes == 2:
                break
        else:
            raise RuntimeError(
                f"The projection has not settled in {_MAX_PASSES} passes."
            )
        yield solver, eigvals, coeffs


def _merge_singleton_features(entries: DataFrame) -> DataFrame:
    """Merge the features unique to each item into a single feature with the same L2 norm.

    This preserves item norms and the dot products between items.
    """
    shared_features = entries.groupBy("row_id").count().filter("count > 1")
    flagged = flag_matching(entries, shared_features, ["row_id"], "is_shared")
    merged = (
        flagged.filter("NOT is_shared")
        .groupBy("column_id")
        .agg(
            F.min("row_id").alias("row_id"),
            sqrt(F.sum(F.pow("value", 2))).alias("value"),
        )
    )
    return flagged.filter("is_shared").drop("is_shared").unionByName(merged)


def svd_coordinates(
    matrix: DataFrame,
    n_components: int,
    tolerance: float = 2e-3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Project items onto the leading right singular vectors of an uncentred matrix.

    ``matrix`` has three columns: item, feature and value. Returns the item and its ``vector``.
    Iteration runs over the item dimension, as text has far more features than items.
    """
    entries = matrix.toDF("column_id", "row_id", "value")
    if entries.count() >= _MIN_CELLS_TO_MERGE:
        entries = _merge_singleton_features(entries)
    entries = entries.withColumn("row_weight", lit(1.0))
    with _eigenvectors(entries, n_components, tolerance, seed) as (
        solver,
        eigvals,
        coeffs,
    ):
        scaled_coeffs = coeffs / np.sqrt(np.where(eigvals > 0, eigvals, 1.0))
        return materialize(
            solver.column_vectors(scaled_coeffs).toDF(matrix.columns[0], "vector")
        )


def pca_coordinates(
    matrix: DataFrame,
    n_items: int,
    n_components: int,
    tolerance: float = 1e-6,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, list[float | None]]:
    """Return the principal component scores and each component's sample variance.

    ``matrix`` has three columns: a string id, feature and value. Centring would make it dense, so
    the mean is appended as an extra row with weight ``-n_items``, which has the same effect.
    """
    item, feature, value = matrix.columns
    items = matrix.select(concat(lit("+"), item), feature, value, lit(1.0))
    mean = matrix.groupBy(feature).agg((F.sum(value) / n_items).alias(value))
    augmented = items.union(mean.select(lit("-"), feature, value, lit(-float(n_items))))
    entries = augmented.toDF("row_id", "column_id", "value", "row_weight")
    with _eigenvectors(entries, n_components, tolerance, seed) as (
        solver,
        eigvals,
        coeffs,
    ):
        projected = materialize(solver.row_vectors(coeffs))
    is_mean = col("row_id") == "-"
    with_centre = projected.filter(~is_mean).withColumn(
        "centre", projected.filter(is_mean).select("vector").scalar()
    )
    scores = with_centre.select(
        substr("row_id", lit(2)).alias(item),
        zip_with("vector", "centre", lambda x, centre: x - centre).alias("vector"),
    )
    return scores, [
        float(eigval) / (n_items - 1) if n_items > 1 else None for eigval in eigvals
    ]
