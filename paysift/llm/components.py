"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    when,
)

from paysift.session import broadcast_bytes
from paysift.sources.scratch import checkpoint

_BYTES_PER_NODE = 32


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``id`` in a two-column edge list to its ``component``, the smallest reachable id.

    The smallest id of a component has no output row. Neighbours are aggregated rather than
    collected into lists, so nodes may have any degree.
    """
    id_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*id_cols).alias("id"), least(*id_cols).alias("component")
    )
    while True:
        edges = checkpoint(edges.filter(col("id") != col("component")).distinct())
        n_nodes, n_unconverged = _progress(edges)
        if not n_unconverged:
            return edges
        can_broadcast = n_nodes * _BYTES_PER_NODE <= broadcast_bytes(
            edge_list.sparkSession
        )
        edges = _small_star(_large_star(edges, can_broadcast), can_broadcast)


def _min_neighbors(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Return each node's smallest neighbour, broadcast or checkpointed for skew join handling."""
    min_neighbors = edges.groupBy("id").agg(F.min("component").alias("lowest"))
    return (
        broadcast(min_neighbors)
        if can_broadcast
        else checkpoint(min_neighbors).hint("merge")
    )


def _large_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Redirect each edge from its smaller endpoint to that endpoint's smallest neighbour."""
    min_neighbors = _min_neighbors(edges, can_broadcast).toDF("component", "lowest")
    return edges.join(min_neighbors, "component", "left").select(
        "id", coalesce("lowest", "component").alias("component")
    )


def _small_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    src = when(col("component") == col("lowest"), col("id")).otherwise(col("component"))
    joined = edges.join(_min_neighbors(edges, can_broadcast), "id")
    return joined.select(src.alias("id"), col("lowest").alias("component"))


def _progress(edges: DataFrame) -> tuple[int, int]:
    """Count all nodes and the unconverged ones, which are not yet a star's centre or leaf."""
    endpoints = edges.selectExpr(
        "stack(2, id, 1, 0, component, 0, 1) AS (node, points, is_target)"
    )
    nodes = endpoints.groupBy("node").agg(
        (F.sum("points") + F.max("is_target")).alias("roles")
    )
    return nodes.agg(count("*"), count_if(col("roles") > 1)).first()
