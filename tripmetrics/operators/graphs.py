"""Graph algorithms as iterative joins over an edge list with ``source`` and ``target`` ids.

Nodes and edges stay distributed. Each iteration is checkpointed to shared storage, so losing an
executor costs at most one iteration, and the convergence metric is observed during that write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    when,
)

from tripmetrics.functions.columns import explode_records
from tripmetrics.operators.joins import WORD_BYTES, Lookup, prepare_for_skew_join
from tripmetrics.session import create_isolated_session
from tripmetrics.sources.scratch import Workspace, materialize_with_metrics

# Path length is encoded as cost * _COST_UNIT + hops, so one value sorts by cost, then hop count.
_COST_UNIT = 2**24

# Iterations are short and similar, so replanning or recompiling each would dominate the runtime.
_ITERATION_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}
_EDGES_PER_TASK = 25_000


def materialize_graph(edges: DataFrame) -> DataFrame:
    """Materialize a graph in an isolated session, with shuffle partitions sized by edge count."""
    session = create_isolated_session(edges.sparkSession, _ITERATION_SPARK_CONF)
    edges, metrics = materialize_with_metrics(edges, session, edges=count("*"))
    conf_key = "spark.sql.shuffle.partitions"
    target_partitions = 1 + metrics["edges"] // _EDGES_PER_TASK
    session.conf.set(conf_key, min(target_partitions, int(session.conf.get(conf_key))))
    return edges


def symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Emit every edge once in each direction, keeping ``extra_cols``."""
    source, target = col("source"), col("target")
    directions = [
        {"source": source, "target": target},
        {"source": target, "target": source},
    ]
    return edges.select(explode_records(directions), *extra_cols)


def connected_components(edge_list: DataFrame, workspace: Workspace) -> DataFrame:
    """Label each ``node`` of the two-column ``edge_list`` with the lowest id in its ``component``.

    These root nodes are omitted from the result. Every edge points from a node to a parent with a
    lower id. Each iteration links a node's other parents to its lowest one and applies pointer
    jumping, until every component is a star. Neighbour lists are never collected: minima are
    partially aggregated before the shuffle, and skewed joins on a large star's root are split.
    """
    node, parent, min_parent, grandparent = map(
        col, ("node", "parent", "lowest", "above")
    )
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("parent")
    )
    edges = edges.filter(node != parent)
    while True:
        min_parents = prepare_for_skew_join(
            edges.groupBy(node).agg(F.min(parent).alias("lowest"))
        )
        updated_edges = (
            edges.join(min_parents, "node")
            .join(min_parents.toDF("lowest", "above"), "lowest", "left")
            .groupBy(
                when(parent == min_parent, node).otherwise(parent),
                coalesce(grandparent, min_parent),
            )
            .agg(bool_or((parent != min_parent) | grandparent.isNotNull()))
            .toDF("node", "parent", "moved")
        )
        edges, metrics = workspace.save_with(updated_edges, moved=count_if("moved"))
        if not metrics["moved"]:
            return edges.select(node, parent.alias("component"))


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute each connected pair's minimum ``cost`` and the fewest hops (``legs``) at that cost.

    Costs must be positive integers. A shortest path of more than n hops starts with a shortest path
    of exactly n, so each iteration extends only those by all known paths, doubling the hop count
    covered. Paths are partitioned by source, so the candidates for a pair are reduced before any
    further shuffle. A zero-hop path from each source carries known paths into the next iteration.
    """
    source = col("source")
    target = col("target")
    length = col("length")
    hops = length % _COST_UNIT
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    initial_paths = [
        {
            "source": source,
            "target": target,
            "length": col("cost").cast("long") * _COST_UNIT + 1,
        },
        {"source": source, "target": source, "length": 0},
    ]
    paths = edges.select(explode_records(initial_paths))
    max_hops = 1
    while True:
        best_paths, metrics = materialize_with_metrics(
            paths.groupBy(source, target).agg(F.min(length).alias("length")),
            paths=count("*"),
            extensible=count_if(hops == max_hops),
        )
        if not metrics["extensible"]:
            break
        prefixes = best_paths.filter(hops.isin(0, max_hops)).toDF(
            "source", "via", "head"
        )
        suffixes = Lookup(
            best_paths.withColumnRenamed("source", "via"),
            metrics["paths"] * 4 * WORD_BYTES,
        )
        paths = suffixes.join_to(
            prefixes.repartition(num_partitions, source), ["via"], "inner"
        )
        paths = paths.withColumn("length", col("head") + length)
        max_hops = max_hops * 2
    cost = floor(length / _COST_UNIT).alias("cost")
    return best_paths.filter(hops > 0).select(
        source, target, cost, hops.cast("int").alias("legs")
    )
