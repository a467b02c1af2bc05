"""Principal component analysis of the daily relative changes of all series."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pleamar.models.moments import compute_moments
from pleamar.schemas import measure_columns

_LOADINGS_SCHEMA = pa.schema(
    {
        "component": pa.int32(),
        "serie": pa.string(),
        "loading": pa.float64(),
        "explained_share": pa.float64(),
    }
)


def compute_principal_components(changes: DataFrame, n_factors: int) -> DataFrame:
    """Return the top principal components of the changes' correlation matrix, pooled over feeds.

    Only dates with a non-null change in every measure are used. Each component is signed so that
    its largest-magnitude loading is positive. The result is empty if there are no such dates or
    any measure is constant.
    """
    names = measure_columns(changes)
    moments = compute_moments(changes, names)
    loadings = []
    if moments is not None and moments.deviation.all():
        correlation = moments.covariance / np.outer(
            moments.deviation, moments.deviation
        )
        eigenvalues, eigenvectors = np.linalg.eigh(correlation)
        for component, index in enumerate(
            np.argsort(-eigenvalues)[:n_factors], start=1
        ):
            eigenvector = eigenvectors[:, index]
            signed_vector = eigenvector * np.sign(
                eigenvector[np.abs(eigenvector).argmax()]
            )
            explained_share = eigenvalues[index] / len(names)
            loadings += [
                (component, name, loading, explained_share)
                for name, loading in zip(names, signed_vector)
            ]
    table = pa.Table.from_pylist(
        [dict(zip(_LOADINGS_SCHEMA.names, row)) for row in loadings], _LOADINGS_SCHEMA
    )
    return changes.sparkSession.createDataFrame(table)
