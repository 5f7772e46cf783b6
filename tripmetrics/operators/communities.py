"""Community detection on a weighted, undirected graph by modularity optimization.

Implements the local search of the Louvain method (Blondel et al., 2008) with joins. Each iteration
scores candidate node moves and community merges. Applying all improving moves at once usually
raises modularity but can lower it, so that result is accepted only if modularity increased.
Otherwise, only changes that affect disjoint communities are applied, as their gains are additive.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, struct, when

from tripmetrics.operators.graphs import symmetrize_edges, materialize_graph
from tripmetrics.sources.scratch import materialize, materialize_with_metrics, measure


class _CommunityState(NamedTuple):
    """Search state. ``ties`` holds each node's ``own`` community and weight to each ``other``."""

    ties: DataFrame
    modularity: float
    best_move: float

    def after(self, changes: DataFrame, on: str = "node") -> DataFrame:
        """Return each node's community label after applying the moves or merges in ``changes``."""
        labels = self.ties.select("node", "own").distinct()
        joined = labels.join(changes.select(on, "other"), on, "left")
        return joined.select("node", coalesce("other", "own").alias("own"))


def detect_communities(
    edges: DataFrame, seeds: DataFrame, min_gain: float = 1e-4
) -> DataFrame:
    """Return each non-isolated ``node``, its total ``weight`` and ``community`` (lowest node id).

    ``edges`` must have an integer ``weight`` and no self-loops. The search starts from the
    assignment in ``seeds`` (``node``, ``seed``), never decreases modularity, and stops when no move
    or merge would gain more than ``min_gain``. The result is deterministic.
    """
    adjacency = symmetrize_edges(edges, "weight").groupBy("source", "target")
    adjacency = adjacency.agg(F.sum("weight").alias("weight")).withColumnRenamed(
        "source", "node"
    )
    adjacency = materialize_graph(adjacency)
    total_weight = float(measure(adjacency, weight=F.sum("weight"))["weight"] or 1)

    initial_labels = seeds.select(
        "node", F.min("node").over(Window.partitionBy("seed")).alias("own")
    )
    current = _score_communities(adjacency, initial_labels, total_weight)
    while True:
        if current.best_move > min_gain:
            candidate = _score_communities(
                adjacency, current.after(_best_moves(current.ties)), total_weight
            )
            if candidate.modularity > current.modularity + min_gain:
                current = candidate
                continue
            labels = current.after(_select_disjoint_changes(_best_moves(current.ties)))
        else:
            merges = _merge_candidates(current.ties, total_weight).filter(
                col("gain") > min_gain
            )
            if merges.isEmpty():
                break
            labels = current.after(_select_disjoint_changes(merges), on="own")
        current = _score_communities(adjacency, labels, total_weight)

    nodes = current.ties.groupBy("node", "own").agg(F.sum("weight").alias("weight"))
    community = F.min("node").over(Window.partitionBy("own"))
    assignments = nodes.select("node", "weight", community.alias("community"))
    return materialize(assignments, edges.sparkSession)


def _score_communities(
    adjacency: DataFrame, labels: DataFrame, total_weight: float
) -> _CommunityState:
    weight = col("weight")
    is_internal = col("own") == col("other")

    def weight_share(weight_expr, key: str):
        return F.sum(weight_expr).over(Window.partitionBy(key)) / total_weight

    community_weights = (
        adjacency.join(labels.toDF("target", "other"), "target")
        .join(labels, "node")
        .groupBy("node", "own", "other")
        .agg(F.sum(weight).alias("weight"))
        .withColumns(
            {
                "node_share": weight_share(weight, "node"),
                "home_share": weight_share(
                    when(is_internal, weight).otherwise(0), "node"
                ),
                "own_share": weight_share(weight, "own"),
                "other_share": weight_share(weight, "other"),
            }
        )
    )
    share_delta = col("other_share") - col("own_share") + col("node_share")
    gain = 2 * (
        weight / total_weight - col("home_share") - col("node_share") * share_delta
    )
    # Sum as decimals so that the result does not depend on row order.
    modularity_term = (
        weight / total_weight * (is_internal.cast("int") - col("own_share"))
    ).cast("decimal(20,18)")
    community_weights, metrics = materialize_with_metrics(
        community_weights.withColumn("gain", when(~is_internal, gain)),
        modularity=F.sum(modularity_term).cast("double"),
        best_move=F.max("gain"),
    )
    return _CommunityState(
        community_weights, metrics["modularity"] or 0.0, metrics["best_move"] or 0.0
    )


def _best_moves(community_weights: DataFrame) -> DataFrame:
    improving_moves = community_weights.filter(col("gain") > 0).groupBy("node", "own")
    best_moves = improving_moves.agg(F.max(struct("gain", "other")).alias("move"))
    return best_moves.select("node", "own", "move.*")


def _merge_candidates(community_weights: DataFrame, total_weight: float) -> DataFrame:
    gain = 2 * (
        F.sum("weight") / total_weight - F.max("own_share") * F.max("other_share")
    )
    return (
        community_weights.filter(col("own") > col("other"))
        .groupBy("own", "other")
        .agg(gain.alias("gain"))
    )


def _select_disjoint_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that have the highest gain for both communities they affect."""
    change = struct("gain", *(name for name in changes.columns if name != "gain"))
    return (
        changes.select(
            change.alias("change"), explode(array("own", "other")).alias("touched")
        )
        .groupBy("touched")
        .agg(F.max("change").alias("change"))
        .groupBy("change")
        .count()
        .filter(col("count") == 2)
        .select("change.*")
    )
