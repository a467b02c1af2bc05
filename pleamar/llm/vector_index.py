"""An inverted file (IVF) index of randomly rotated vectors, with each list stored in column blocks.

Each vector is assigned to the inverted list of its nearest centroid. Vectors are normalized and
rotated so that every dimension contributes equally to distances, then stored in blocks of a few
dimensions spanning the whole list. Lists are packed into size-limited cells, which are the unit of
work; large lists are hash-partitioned across several cells.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_distinct,
    exists,
    forall,
    xxhash64,
)
from pyspark.sql.types import FloatType

from pleamar.llm.batches import slice_by_cost
from pleamar.llm.frames import hash_sample
from pleamar.scratch import materialize

# Limits the size of the score matrices that a task holds in memory.
PAIRS_PER_BATCH = 1 << 17

_INVERTED_LISTS_SCHEMA = "cell long, list long, ids array<long>, norms binary, blocks array<binary>, vectors binary"


@dataclass(frozen=True)
class IndexSettings:
    """Index build settings. ``sample_rows`` limits centroid fitting; every vector is indexed."""

    sample_rows: int = 20_000
    fitting_steps: int = 10
    block_dimensions: int = 16
    cell_rows: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class IndexLayout:
    """Index metadata needed by tasks. Its size is bounded by the sample rather than the table."""

    rotation: np.ndarray
    centroids: np.ndarray
    block_dimensions: int
    element_type: type
    sizes: np.ndarray | None = None
    first_cells: np.ndarray | None = None
    n_cells: np.ndarray | None = None

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert a vector column to a float64 matrix, zero-padding short vectors."""
        vectors = (
            vectors.combine_chunks()
            if isinstance(vectors, pa.ChunkedArray)
            else vectors
        )
        padded = np.zeros((len(vectors), len(self.rotation)))
        has_value = (
            np.arange(len(self.rotation)) < vectors.value_lengths().to_numpy()[:, None]
        )
        padded[has_value] = vectors.flatten().to_numpy()
        return padded

    def affinities(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cosine similarity between each vector and each centroid."""
        return normalize_rows(vectors)[0] @ self.centroids.T

    def column_blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Normalize and rotate vectors, then split into blocks of ``block_dimensions`` columns."""
        rotated = (normalize_rows(vectors)[0] @ self.rotation).astype(np.float32)
        split_points = range(
            self.block_dimensions, len(self.rotation), self.block_dimensions
        )
        return [
            np.ascontiguousarray(block)
            for block in np.split(rotated, split_points, axis=1)
        ]

    def row_slabs(self, n_rows: int) -> list[slice]:
        """Return row slices small enough for their centroid similarities to fit in memory."""
        return list(
            slice_by_cost(np.full(n_rows, len(self.centroids)), 8 * PAIRS_PER_BATCH)
        )


@dataclass(frozen=True)
class VectorIndex:
    """An index layout and its materialized inverted ``lists``, with one row per (cell, list)."""

    layout: IndexLayout
    lists: DataFrame

    @classmethod
    def build(
        cls, embeddings: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> VectorIndex:
        """Index the n vectors that pass ``filter_valid_vectors`` into up to sqrt(n) lists."""
        vectors = filter_valid_vectors(embeddings)
        n_rows, n_dims = vectors.agg(count("*"), F.max(F.size("vector"))).first()
        sample = hash_sample(vectors, "vec_id", settings.sample_rows, n_rows).toArrow()[
            "vector"
        ]
        layout = _fit_layout(sample, n_dims or 1, math.isqrt(n_rows), settings)

        def find_nearest_list(column: pa.Array) -> pa.Array:
            batches = (
                layout.matrix(column[row_slice])
                for row_slice in layout.row_slabs(len(column))
            )
            return pa.array(
                np.concatenate(
                    [layout.affinities(batch).argmax(axis=1) for batch in batches]
                )
            )

        assigned_vectors = vectors.withColumn(
            "list", arrow_udf(find_nearest_list, "long")("vector")
        )
        list_sizes = dict(
            assigned_vectors.groupBy("list").agg(count_distinct("vec_id")).collect()
        )
        packed_layout = _assign_lists_to_cells(layout, list_sizes, settings.cell_rows)

        def assign_cells(lists: pa.Array, hashes: pa.Array) -> pa.Array:
            list_ids = lists.to_numpy()
            return pa.array(
                packed_layout.first_cells[list_ids]
                + hashes.to_numpy() % packed_layout.n_cells[list_ids]
            )

        cell = arrow_udf(assign_cells, "long")("list", xxhash64("vec_id"))
        cells = assigned_vectors.withColumn("cell", cell).distinct().groupBy("cell")
        lists = cells.applyInArrow(
            lambda table: _serialize_cell(table, packed_layout), _INVERTED_LISTS_SCHEMA
        )
        return cls(packed_layout, materialize(lists, "vector-index").rows)


@dataclass(frozen=True)
class InvertedList:
    """A deserialized row of ``VectorIndex.lists``, used within a task."""

    ids: np.ndarray
    norms: np.ndarray
    blocks: list[np.ndarray]
    vectors: np.ndarray

    @classmethod
    def of(cls, row: dict, layout: IndexLayout) -> InvertedList:
        """Deserialize a row, exposing its binary columns as NumPy views."""
        size = len(row["ids"])
        blocks = [
            np.frombuffer(block, np.float32).reshape(size, -1)
            for block in row["blocks"]
        ]
        vectors = np.frombuffer(row["vectors"], layout.element_type).reshape(size, -1)
        return cls(np.array(row["ids"]), np.frombuffer(row["norms"]), blocks, vectors)


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with an ID and a finite, non-zero ``embedding``."""
    is_float = embeddings.schema["embedding"].dataType.elementType == FloatType()
    vector = col("embedding").cast("array<float>" if is_float else "array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return embeddings.where(is_valid).select(
        col("vec_id").cast("long"), vector.alias("vector")
    )


def normalize_rows(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's unit vector and L2 norm, scaling first to avoid overflow when squaring."""
    scales = np.abs(vectors).max(axis=1, keepdims=True)
    scaled_norms = np.linalg.norm(vectors / scales, axis=1, keepdims=True)
    return vectors / scales / scaled_norms, (scales * scaled_norms).ravel()


def _fit_layout(
    sample: pa.ChunkedArray, n_dims: int, n_lists: int, settings: IndexSettings
) -> IndexLayout:
    """Generate a random rotation and fit centroids with fixed-iteration spherical k-means."""
    rotation = np.linalg.qr(
        np.random.default_rng(settings.seed).normal(size=(n_dims, n_dims))
    )[0]
    element_type = sample.type.value_type.to_pandas_dtype()
    layout = IndexLayout(
        rotation, np.empty((0, n_dims)), settings.block_dimensions, element_type
    )
    points = normalize_rows(layout.matrix(sample))[0]
    layout = replace(
        layout, centroids=points[: min(n_lists, len(points) // 8 + 1)].copy()
    )
    for _ in range(settings.fitting_steps):
        sums = np.zeros_like(layout.centroids)
        for row_slice in layout.row_slabs(len(points)):
            np.add.at(
                sums,
                layout.affinities(points[row_slice]).argmax(axis=1),
                points[row_slice],
            )
        is_nonzero = sums.any(axis=1)
        layout.centroids[is_nonzero] = normalize_rows(sums[is_nonzero])[0]
    return layout


def _assign_lists_to_cells(
    layout: IndexLayout, counts: dict[int, int], cell_rows: int
) -> IndexLayout:
    """Bin-pack small lists into shared cells and split large lists across multiple cells."""
    sizes = np.array(
        [counts.get(list_id, 0) for list_id in range(len(layout.centroids))], int
    )
    n_cells = np.maximum(-(-sizes // cell_rows), 1)
    first_cells = np.empty_like(sizes)
    last_cell = -1
    remaining_capacity = -1
    for list_id, (size, cells_needed) in enumerate(zip(sizes, n_cells)):
        if size > remaining_capacity:
            last_cell = last_cell + cells_needed
            remaining_capacity = cell_rows
        first_cells[list_id] = last_cell - cells_needed + 1
        remaining_capacity -= size
    return replace(layout, sizes=sizes, first_cells=first_cells, n_cells=n_cells)


def _serialize_cell(table: pa.Table, layout: IndexLayout) -> pa.Table:
    table = table.sort_by("vec_id")
    list_ids, records = table["list"].to_numpy(), []
    for list_id in np.unique(list_ids):
        list_rows = table.filter(list_ids == list_id)
        vectors = layout.matrix(list_rows["vector"])
        records.append(
            {
                "cell": table["cell"][0].as_py(),
                "list": list_id,
                "ids": list_rows["vec_id"].to_numpy(),
                "norms": normalize_rows(vectors)[1].tobytes(),
                "blocks": [block.tobytes() for block in layout.column_blocks(vectors)],
                "vectors": vectors.astype(layout.element_type).tobytes(),
            }
        )
    return pa.Table.from_pylist(records)
