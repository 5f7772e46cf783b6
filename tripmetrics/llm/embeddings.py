"""Embedding near-duplicate detection within k-means cells (Abbas et al., "SemDeDup", 2023).

Each vector is assigned to its nearest (home) cell and also probes the next nearest cells, to find
pairs across cell boundaries. Identical vectors are deduplicated first. Near-duplicate centroids
are merged into one cell, so a dense cluster stays together regardless of its size. Large cells are
split into blocks of home vectors and probe vectors, and each block pair is compared in its own
task by tiled matrix multiplication. Tasks return link counts and a spanning forest, so the pairs
of a large cluster are never materialized.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    exists,
    explode,
    expr,
    floor,
    forall,
    isnotnull,
    lit,
    mode,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tripmetrics.llm.frames import bounded_sample, deterministic_uniform
from tripmetrics.llm.spherical_kmeans import (
    Cells,
    fit_centroids,
    normalize_rows,
    to_unit_matrix,
    with_nearest_cells,
)
from tripmetrics.operators.graphs import connected_components
from tripmetrics.sources.scratch import Workspace, materialize, workspace

_FINDINGS = "vec_id long, links long, lowest long"

# Maximum number of vectors on each side of a matrix multiplication.
TILE_ROWS = 1024

# Cells are compared in waves to limit each shuffle to about this many copies of each vector.
_VISITS_PER_WAVE = 2

# Sample size for tuning the probe count, and a lower bound on that count, as a few probes are cheap.
_TRIAL_PAIRS = 4096
_MIN_PROBES = 8


@dataclass(frozen=True)
class CellIndex:
    """Configuration for partitioning vectors into k-means cells.

    Attributes:
        cell_size: Target number of distinct vectors per cell.
        probes: Number of cells each vector probes. If None, it is tuned to reach ``recall`` and
            grows with the number of cells.
        block_values: Approximate number of vector elements per block, which bounds task memory.
            Smaller blocks increase replication.
        iterations: Number of k-means iterations run on the sample before assigning all vectors.
        sample_per_cell: Approximate number of training vectors per centroid.
        max_centroid_values: Maximum number of elements across all centroids. Once it is reached,
            cells grow beyond ``cell_size``.
        recall: Target recall for the hardest pairs, those exactly at the similarity threshold.
    """

    cell_size: int = 256
    probes: int | None = None
    block_values: int = 2**22
    iterations: int = 4
    sample_per_cell: int = 64
    max_centroid_values: int = 2**23
    recall: float = 0.99


def embedding_near_duplicates(
    embeddings: DataFrame, threshold: float = 0.9, index: CellIndex = CellIndex()
) -> DataFrame:
    """Link vectors with cosine similarity >= ``threshold`` and keep the lowest id per component.

    Returns one row per ``vec_id`` with its direct link count ``n_links``, its ``component_id`` and
    a ``kept`` flag. Similarities are exact in double precision, but pairs that share no cell are
    missed.

    An ``embedding`` that is null, empty or zero, or has a null or non-finite element, is never
    linked. Vectors of different lengths are not compared. Rows with a null id are dropped, and
    duplicate ids resolve to the greatest valid vector. Other columns are ignored, and empty input
    returns an empty result.
    """
    with workspace(embeddings.sparkSession, "embeddings") as work:
        members, distinct, dimensions, probes = _build_index(
            embeddings, threshold, index, work
        )
        block_links = _compare_in_cells(
            distinct, dimensions, probes, threshold, index, work
        )
        components = connected_components(block_links.select("vec_id", "lowest"), work)
        link_counts = block_links.groupBy("vec_id").agg(F.sum("links").alias("links"))
        representatives = (
            distinct.select("vec_id", "copies", _vector_hash())
            .join(link_counts, "vec_id", "left")
            .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .withColumnRenamed("vec_id", "original")
        )
        assignments = members.join(representatives, "name", "left").selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
            "coalesce(component, original, vec_id) AS component_id",
        )
        return materialize(
            assignments.withColumn("kept", expr("vec_id = component_id"))
        )


def link_recall(
    embeddings: DataFrame,
    result_df: DataFrame,
    threshold: float = 0.9,
    query_step: int = 20,
    block_values: int = CellIndex.block_values,
) -> float:
    """Estimate the link recall of ``result_df``, the output of ``embedding_near_duplicates``.

    Every vector whose id is divisible by ``query_step`` is compared with all others, in blocks.
    The cost is quadratic, so increase the step for larger tables. If recall is too low, increase
    ``CellIndex.recall``. Returns 1.0 if the query vectors have no true links.
    """
    is_query = col("vec_id") % query_step == 0

    def count_links(block: pa.Table) -> pa.Table:
        ids = block["vec_id"].to_numpy()
        pairs = _iter_similar_pairs(block, threshold)
        return pa.table(
            {"links": [(ids[query] != ids[other]).sum() for query, other in pairs]}
        )

    with workspace(embeddings.sparkSession, "recall") as work:
        vectors, metrics = work.save_with(
            _select_vectors(embeddings).dropna(), length=F.max(size("vector"))
        )
        single_cell = vectors.withColumns({"cell": lit(0), "at_home": is_query})
        blocks = _group_block_pairs(
            single_cell, max(1, block_values // (metrics["length"] or 1))
        )
        (true_links,) = (
            blocks.applyInArrow(count_links, "links long").agg(F.sum("links")).first()
        )
    (found_links,) = result_df.filter(is_query).agg(F.sum("n_links")).first()
    return (found_links or 0) / true_links if true_links else 1.0


def _select_vectors(embeddings: DataFrame) -> DataFrame:
    """Select one ``vector`` per ``vec_id``, or null if the id has no valid vector."""
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid_vector = when(is_finite & exists(vector, lambda x: x != 0), vector)
    vectors = embeddings.select(
        col("vec_id").cast("long"), valid_vector.alias("vector")
    )
    return (
        vectors.dropna(subset="vec_id")
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _vector_hash() -> Column:
    """Return a 128-bit hash of ``vector`` for use as a join key."""
    hashes = (xxhash64(lit(seed), "vector") for seed in range(2))
    return when(isnotnull("vector"), struct(*hashes)).alias("name")


def _build_index(
    embeddings: DataFrame, threshold: float, index: CellIndex, work: Workspace
) -> tuple[DataFrame, DataFrame, int, int]:
    """Deduplicate the vectors and assign them to cells.

    Returns each id's vector hash (``name``), the distinct vectors with their ``cells``, the number
    of dimensions and the probe count.
    """
    with workspace(embeddings.sparkSession, "vectors") as scratch:
        vectors = scratch.save(_select_vectors(embeddings))
        members = work.save(vectors.select("vec_id", _vector_hash()))
        distinct = vectors.dropna().groupBy("vector").agg(F.min("vec_id"), count("*"))
        distinct = scratch.save(distinct.toDF("vector", "vec_id", "copies"))
        total, dimensions = distinct.agg(count("*"), mode(size("vector"), True)).first()
        if not total:
            return members, work.save(distinct.withColumn("cells", lit([0]))), 1, 1
        n_cells = max(
            1, min(total // index.cell_size, index.max_centroid_values // dimensions)
        )
        is_sampled = (
            deterministic_uniform("vec_id")
            < (n_cells * index.sample_per_cell + 100) / total
        )
        sample = scratch.save(distinct.filter(is_sampled).select("vector"))
        centroids = fit_centroids(sample, n_cells, dimensions, index.iterations)
        cells = _merge_similar_centroids(centroids, threshold)
        if (probes := index.probes) is None:
            tuning_sample = bounded_sample(
                distinct, _TRIAL_PAIRS, deterministic_uniform(lit("trial"), "vec_id")
            )
            unit_vectors = to_unit_matrix(
                tuning_sample.toArrow()["vector"].combine_chunks(), dimensions
            )
            probes = max(
                _MIN_PROBES,
                _probes_for_recall(cells, unit_vectors, threshold, index.recall),
            )
        probes = min(probes, len(cells))
        return (
            members,
            work.save(with_nearest_cells(distinct, cells, probes)),
            dimensions,
            probes,
        )


def _probes_for_recall(
    cells: Cells, unit_vectors: np.ndarray, threshold: float, recall: float
) -> int:
    """Return the minimum probe count that achieves ``recall`` for pairs at the threshold.

    Synthetic pairs are built by rotating each vector towards another, so that they differ along
    the same directions as the data. Pairs in a merged cell are down-weighted by its centroid count;
    otherwise the easy pairs of a dense cluster would mask recall loss elsewhere.
    """
    if recall >= 1:
        return len(cells)
    others = np.roll(unit_vectors, 1, axis=0)
    angle = np.arccos(np.clip(threshold, -1, 1))
    orthogonal = normalize_rows(
        others - (others * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    rotated = np.cos(angle) * unit_vectors + np.sin(angle) * orthogonal

    def rank_home_cell(probe: np.ndarray, home: np.ndarray) -> np.ndarray:
        return (probe > np.take_along_axis(probe, home.argmax(axis=1)[:, None], 1)).sum(
            axis=1
        )

    pairs_by_rank = np.zeros(len(cells))
    for cosines, rotated_cosines in zip(
        cells.cosines(unit_vectors), cells.cosines(rotated)
    ):
        rank = np.minimum(
            rank_home_cell(cosines, rotated_cosines),
            rank_home_cell(rotated_cosines, cosines),
        )
        np.add.at(pairs_by_rank, rank, 1 / cells.sizes[cosines.argmax(axis=1)])
    return 1 + int(
        np.searchsorted(pairs_by_rank.cumsum(), recall * pairs_by_rank.sum())
    )


def _merge_similar_centroids(centroids: np.ndarray, threshold: float) -> Cells:
    """Merge each group of centroids connected by cosine similarity >= ``threshold`` into a cell."""
    lowest = np.arange(len(centroids))
    for row_start, col_start in combinations_with_replacement(
        range(0, len(centroids), TILE_ROWS), 2
    ):
        cosines = (
            centroids[row_start : row_start + TILE_ROWS]
            @ centroids[col_start : col_start + TILE_ROWS].T
        )
        if (is_similar := cosines >= threshold).any():
            rows, columns = np.nonzero(is_similar)
            _union_components(lowest, row_start + rows, col_start + columns)
    return Cells(centroids, lowest)


def _compare_in_cells(
    distinct: DataFrame,
    dimensions: int,
    probes: int,
    threshold: float,
    index: CellIndex,
    work: Workspace,
) -> DataFrame:
    """Return the ``links`` count and ``lowest`` connected id per block and linked ``vec_id``."""

    def compare(block: pa.Table) -> pa.Table:
        return _compare_block(block, threshold)

    visits = distinct.select("*", posexplode("cells").alias("rank", "cell"))
    visits = visits.withColumn("at_home", col("rank") == 0).drop("rank")
    n_waves = -(-probes // _VISITS_PER_WAVE)
    block_rows = max(1, index.block_values // dimensions)
    results = []
    for wave in range(n_waves):
        blocks = _group_block_pairs(
            visits.filter(col("cell") % n_waves == wave), block_rows
        )
        results.append(work.save(blocks.applyInArrow(compare, _FINDINGS)))
    return reduce(DataFrame.union, results)


def _group_block_pairs(visits: DataFrame, block_rows: int) -> GroupedData:
    """Pair each block of home vectors (``at_home``) with each block of probe vectors per ``cell``.

    A vector is replicated once per block pair it belongs to. The ``hosts`` and ``visits`` flags
    mark whether it is on the home side, the probe side or both.
    """
    block_counts = visits.groupBy("cell").agg(
        ceil(count_if("at_home") / block_rows).alias("host_blocks"),
        ceil(count("*") / block_rows).alias("visitor_blocks"),
    )
    # Safe to broadcast: one row per cell, and the centroid size limit bounds the cell count.
    visits = visits.join(broadcast(block_counts.filter("host_blocks > 0")), "cell")

    # Block pairs are numbered in row-major order in a grid of home blocks by probe blocks.
    height = col("host_blocks")
    width = col("visitor_blocks")
    pair = col("pair")
    row, column = map(partial(pmod, xxhash64("cell", "vec_id")), (height, width))
    probe_pairs = sequence(column, height * width - 1, width)
    home_pairs = sequence(row * width, row * width + width - 1)
    pairs = when(col("at_home"), array_union(probe_pairs, home_pairs)).otherwise(
        probe_pairs
    )
    pair_columns = {
        "hosts": col("at_home") & (floor(pair / width) == row),
        "visits": pair % width == column,
        "length": size("vector"),
    }
    replicated = visits.withColumn("pair", explode(pairs)).withColumns(pair_columns)
    return replicated.drop("at_home", "host_blocks", "visitor_blocks").groupBy(
        "cell", "length", "pair"
    )


def _compare_block(block: pa.Table, threshold: float) -> pa.Table:
    ids = block["vec_id"].to_numpy()
    copies = block["copies"].to_numpy()
    cells = pc.list_flatten(block["cells"]).to_numpy().reshape(len(block), -1)
    home_cells = cells[:, 0].copy()
    nodes, node_indices = np.unique(ids, return_inverse=True)
    links = np.zeros(len(nodes), np.int64)
    lowest = np.arange(len(nodes))
    for home_rows, probe_rows in _iter_similar_pairs(block, threshold):
        # Vectors that probe each other's home cell are compared twice. Count the pair only when
        # the lower id is on the home side.
        is_mutual = home_cells[home_rows] == home_cells[probe_rows]
        cross_cell = np.flatnonzero(~is_mutual)
        cross_cell_rows = home_rows[cross_cell]
        probe_home_cells = home_cells[probe_rows[cross_cell]]
        for probed_cells in cells.T[1:]:
            is_mutual[cross_cell[probed_cells[cross_cell_rows] == probe_home_cells]] = (
                True
            )
        should_count = ~is_mutual | (ids[home_rows] < ids[probe_rows])
        home_rows = home_rows[should_count]
        probe_rows = probe_rows[should_count]
        np.add.at(links, node_indices[home_rows], copies[probe_rows])
        np.add.at(links, node_indices[probe_rows], copies[home_rows])
        _union_components(lowest, node_indices[home_rows], node_indices[probe_rows])
    return pa.table({"vec_id": nodes, "links": links, "lowest": nodes[lowest]}).filter(
        links > 0
    )


def _iter_similar_pairs(
    block: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per tile, the (home, probe) row indices with cosine similarity >= ``threshold``."""
    vectors = block["vector"].combine_chunks()
    dimensions = block["length"][0].as_py()

    def iter_tiles(mask: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows in np.split(
            np.flatnonzero(mask), range(TILE_ROWS, mask.sum(), TILE_ROWS)
        ):
            yield rows, to_unit_matrix(vectors.take(rows), dimensions)

    sides = (iter_tiles(block[role].to_numpy()) for role in ("hosts", "visits"))
    for (home_rows, home_vectors), (probe_rows, probe_vectors) in product(*sides):
        home_indices, probe_indices = np.nonzero(
            home_vectors @ probe_vectors.T >= threshold
        )
        yield home_rows[home_indices], probe_rows[probe_indices]


def _union_components(lowest: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components joined by these edges, updating each node's ``lowest`` root in place."""
    while (roots_differ := lowest[left] != lowest[right]).any():
        left = lowest[left[roots_differ]]
        right = lowest[right[roots_differ]]
        np.minimum.at(lowest, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := lowest[lowest]) != lowest).any():
            lowest[:] = grandparents
