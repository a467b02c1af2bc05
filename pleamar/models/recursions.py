"""Apply a vectorised NumPy recursion to many series at once.

A recursion such as a smoother cannot be written as a window function. Spark still does the grouping
and sends each series as one array; the Python loop then iterates over time only, and each step
updates a whole block of series.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from pleamar.execution import register_module_by_value

register_module_by_value(__name__)

Recursion = Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]]
"""Takes a zero-padded (time, series) matrix of values and the length of each series.

Returns one array per result field: a matrix of the same shape, or a vector of one entry per series.
"""


def apply_recursion(
    recursion: Recursion, values: Column | str, result_ddl: str
) -> Column:
    """Apply ``recursion`` to non-empty double arrays, returning a ``result_ddl`` struct column."""
    result_type = StructType.fromDDL(result_ddl)
    names = result_type.names

    def process_batch(series: pa.Array) -> pa.Array:
        lengths = series.value_lengths().to_numpy()
        # Lengths within a block differ by less than a factor of two, which limits the padding.
        length_buckets = np.log2(lengths).astype(int)
        blocks = [
            np.flatnonzero(length_buckets == bucket)
            for bucket in np.unique(length_buckets)
        ]
        results = [
            _run_block(recursion, series.take(indices), names) for indices in blocks
        ]
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(blocks)))

    return arrow_udf(process_batch, result_type)(values)


def non_padding_mask(lengths: np.ndarray) -> np.ndarray:
    """Return a (time, series) mask that is True for entries that are not padding."""
    return np.arange(lengths.max())[:, None] < lengths


def _run_block(
    recursion: Recursion, series: pa.Array, names: list[str]
) -> pa.StructArray:
    lengths = series.value_lengths().to_numpy()
    mask = non_padding_mask(lengths)
    values = np.zeros(mask.shape)
    values.T[mask.T] = series.flatten().to_numpy()
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    fields = [
        (
            pa.ListArray.from_arrays(offsets, result.T[mask.T])
            if result.ndim == 2
            else result
        )
        for result in recursion(values, lengths)
    ]
    return pa.StructArray.from_arrays(fields, names)
