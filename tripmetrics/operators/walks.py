"""PageRank over an edge list with ``source`` and ``target`` ids.

Each iteration is a join and a sum, and each pass of several iterations is checkpointed to shared
storage. A few rank sinks are enough to slow down plain power iteration, so each pass uses Anderson
acceleration: it starts from the combination of earlier results that minimizes the residual
(Anderson, "Iterative Procedures for Nonlinear Integral Equations", 1965). Only a few aggregates
for the weights and the convergence check are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_prepend, col, explode

from tripmetrics.operators.graphs import materialize_graph
from tripmetrics.sources.scratch import Workspace, cached, materialize, temporary_folder

_STEPS_PER_PASS = 8
_EXTRAPOLATION_WINDOW = 4


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute weighted PageRank, returning the stationary probability ``rank`` of each ``node``.

    With probability ``damping`` the random walk follows an edge, chosen in proportion to its
    ``weight``. Otherwise, and always from a dangling node, it teleports to a random node. Iteration
    stops when the L1 residual of a full pass is at most ``tolerance`` times the total rank.

    Teleportation adds the same mass to every node. Fixing that mass at 1 and normalizing only at
    the end gives the same ranks without a hot key or a global sum in each iteration.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    transitions = materialize_graph(_build_transitions(materialize(edges), damping))
    history = transitions.filter("chance = 0").selectExpr(
        "target AS node", "array(1D) AS ranks", "array(0D) AS changes"
    )
    rank = col("ranks")[0]
    residuals = col("changes")
    weights, depth, max_depth, prev_residual = [1.0], 0, _EXTRAPOLATION_WINDOW, math.inf
    # Partition by source so that each iteration shuffles only the summed ranks, not the edges.
    transitions = transitions.repartition("source")
    with cached(transitions), temporary_folder(
        edges.sparkSession, "walk"
    ) as checkpoint_dir:
        while True:
            depth = min(depth + 1, max_depth)
            dot_products = [
                F.sum(residuals[i] * residuals[j])
                for i in range(depth)
                for j in range(depth)
            ]
            history, metrics = Workspace(checkpoint_dir).save_with(
                _run_pass(transitions, history, weights),
                moved=F.sum(F.abs(residuals[0])),
                total=F.sum(rank),
                products=array(*dot_products),
            )
            if not metrics["total"] or metrics["moved"] <= tolerance * metrics["total"]:
                break
            if metrics["moved"] > damping * prev_residual:
                # Acceleration has stalled. Fall back to power iteration, which always converges.
                max_depth = 1
            weights, prev_residual = (
                _solve_extrapolation_weights(
                    np.reshape(metrics["products"], (depth, -1))
                ),
                metrics["moved"],
            )
        normalized_ranks = history.select(
            "node", (rank / metrics["total"]).alias("rank")
        )
        return materialize(normalized_ranks, edges.sparkSession)


def _run_pass(
    transitions: DataFrame, history: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Run one pass from a weighted sum of past ranks. ``ranks`` and ``changes`` are newest first."""
    extrapolated_rank = sum(
        col("ranks")[i] * weight for i, weight in enumerate(weights)
    )
    initial_state = history.withColumn("start", extrapolated_rank)
    ranks = initial_state.select("node", "start")
    rank_update = 1 + F.sum(col("rank") * col("chance"))
    for _ in range(_STEPS_PER_PASS):
        contributions = transitions.join(
            ranks.toDF("source", "rank").hint("shuffle_hash"), "source"
        )
        ranks = contributions.groupBy("target").agg(rank_update)
    latest = {"ranks": col("rank"), "changes": col("rank") - col("start")}
    history_cols = [
        F.slice(array_prepend(name, value), 1, _EXTRAPOLATION_WINDOW).alias(name)
        for name, value in latest.items()
    ]
    return (
        ranks.toDF("node", "rank")
        .join(initial_state, "node")
        .select("node", *history_cols)
    )


def _solve_extrapolation_weights(gram_matrix: np.ndarray) -> list[float]:
    """Solve for the weights, summing to 1, that minimize the norm of the combined residuals."""
    scale = 1 / np.sqrt(gram_matrix.diagonal())
    # The residuals become nearly collinear, so a small ridge term keeps the system non-singular.
    cosines = gram_matrix * np.outer(scale, scale) + 1e-10 * np.eye(len(scale))
    weights = scale * np.linalg.solve(cosines, scale)
    return (weights / weights.sum()).tolist()


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Compute the damped transition probability (``chance``) of each edge.

    Each node also gets a zero-probability self-loop so that it is never dropped from the sums.
    """
    out_weight = F.sum("weight").over(Window.partitionBy("source"))
    transitions = edges.select(
        "source", "target", (damping * col("weight") / out_weight).alias("chance")
    )
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    return transitions.filter("chance > 0").union(
        nodes.selectExpr("node", "node AS target", "0D")
    )
