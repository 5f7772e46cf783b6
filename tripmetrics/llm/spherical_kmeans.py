"""Spherical k-means: assign vectors to cells (clusters) by cosine similarity to unit centroids."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode

from tripmetrics.llm.arrays import to_list_array, segment_indices
from tripmetrics.llm.frames import (
    Columns,
    with_computed_columns,
    bounded_sample,
    map_blocks,
    per_block,
    deterministic_uniform,
)

# Maximum number of vector-centroid similarities that a task holds in memory at once.
_MAX_COSINES_PER_BATCH = 2**22


class Cells:
    """Centroids grouped into cells by label. A cell's similarity is that of its nearest centroid.

    ``sizes`` holds the number of centroids in each cell.
    """

    def __init__(self, centroids: np.ndarray, labels: np.ndarray):
        is_shared = np.bincount(labels)[labels] > 1
        label_order = np.flatnonzero(is_shared)[
            np.argsort(labels[is_shared], kind="stable")
        ]
        self._single = centroids[~is_shared]
        self._shared = centroids[label_order]
        _, self._starts, sizes = np.unique(
            labels[label_order], return_index=True, return_counts=True
        )
        self.sizes = np.concatenate([np.ones(len(self._single), np.int64), sizes])
        self.dimensions = centroids.shape[1]

    def __len__(self) -> int:
        return len(self.sizes)

    def cosines(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield cosine similarities in batches, with one row per vector and one column per cell."""
        batch_size = max(
            1, _MAX_COSINES_PER_BATCH // (len(self._single) + len(self._shared))
        )
        for start in range(0, len(unit_vectors), batch_size):
            batch = unit_vectors[start : start + batch_size].astype(np.float32)
            similarities = batch @ self._single.T
            if len(self._shared):
                max_per_cell = np.maximum.reduceat(
                    batch @ self._shared.T, self._starts, axis=1
                )
                similarities = np.hstack([similarities, max_per_cell])
            yield similarities


def fit_centroids(
    sample_df: DataFrame, cells: int, dimensions: int, iterations: int
) -> np.ndarray:
    """Run Lloyd's algorithm on the ``vector`` column, collecting only per-cell sums each pass."""
    seeds = bounded_sample(
        sample_df, cells, deterministic_uniform(lit("seed"), "vector")
    ).toArrow()
    centroids = to_unit_matrix(seeds["vector"].combine_chunks(), dimensions).astype(
        np.float32
    )
    for _ in range(iterations):
        totals = (
            map_blocks(
                sample_df,
                partial(_sum_by_cell, centroids),
                "cell int, sum array<double>",
            )
            .select("cell", posexplode("sum").alias("axis", "sum"))
            .groupBy("cell", "axis")
            .agg(F.sum("sum").cast("float").alias("sum"))
            .toArrow()
        )
        centroids = centroids.copy()
        centroids[totals["cell"].to_numpy(), totals["axis"].to_numpy()] = totals[
            "sum"
        ].to_numpy()
        centroids = normalize_rows(centroids)
    return centroids


def with_nearest_cells(df: DataFrame, cells: Cells, count: int) -> DataFrame:
    """Add a ``cells`` column with the ``count`` cells nearest to each ``vector``, nearest first."""
    assign_fn = per_block(_assign_cells, cells, min(count, len(cells)))
    return with_computed_columns(
        df, assign_fn, "cells array<int>", vector=col("vector")
    )


def to_unit_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert vectors to L2-normalized float64 rows, truncated or zero-padded to ``dimensions``."""
    row_idx, col_idx = segment_indices(pc.list_value_length(vectors).to_numpy())
    in_bounds = col_idx < dimensions
    matrix = np.zeros((len(vectors), dimensions))
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return normalize_rows(np.ldexp(matrix, -exponents))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _find_nearest_cells(
    unit_vectors: np.ndarray, cells: Cells, count: int
) -> np.ndarray:
    nearest = []
    for distances in map(np.negative, cells.cosines(unit_vectors)):
        top_k = np.argpartition(distances, count - 1, axis=1)[:, :count]
        order = np.take_along_axis(distances, top_k, axis=1).argsort(
            axis=1, kind="stable"
        )
        nearest.append(np.take_along_axis(top_k, order, axis=1))
    return np.concatenate(nearest)


def _assign_cells(block: pa.RecordBatch, cells: Cells, count: int) -> Columns:
    nearest = _find_nearest_cells(
        to_unit_matrix(block["vector"], cells.dimensions), cells, count
    )
    return {"cells": to_list_array(nearest.ravel(), np.full(len(block), count))}


def _sum_by_cell(
    centroids: np.ndarray, blocks: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    sums = np.zeros(centroids.shape)
    singleton_cells = Cells(centroids, np.arange(len(centroids)))
    for block in blocks:
        unit_vectors = to_unit_matrix(block["vector"], centroids.shape[1])
        np.add.at(
            sums,
            _find_nearest_cells(unit_vectors, singleton_cells, 1)[:, 0],
            unit_vectors,
        )
    nonzero_cells = np.flatnonzero(sums.any(axis=1))
    yield {"cell": nonzero_cells, "sum": list(sums[nonzero_cells])}
