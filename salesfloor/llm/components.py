"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame

from salesfloor.operators.grouping import aggregate
from salesfloor.operators.joins import join_lookup
from salesfloor.workspace import LoopState


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` has columns ``a`` and ``b``. Duplicate edges, self-loops and edges with a null endpoint
    are ignored. Alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), which halves long chains. Each step is a partially aggregated minimum
    and a splittable join, so the neighbours of a high-degree node are never collected in one task.
    """
    state = LoopState()
    edges = input_edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = state.store(edges.distinct())
    unchanged_steps = 0
    while True:
        for star_step in (_large_star, _small_star):
            edges = state.store(
                aggregate(star_step(edges), ["high", "low"], moved="bool_or(moved)")
            )
            unchanged_steps = (
                unchanged_steps + 1 if edges.filter("moved").isEmpty() else 0
            )
            if unchanged_steps == 2:
                return edges.selectExpr("high AS node", "low AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = aggregate(edges, ["high"], smallest="min(low)").withColumnRenamed(
        "high", "low"
    )
    return join_lookup(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(smallest, low) AS low", "smallest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = aggregate(
        edges, ["high"], smallest="min(low)", n_smaller="count(1)"
    ).filter("n_smaller > 1")
    return join_lookup(edges, min_neighbours, ["high"]).selectExpr(
        "if(low > smallest, low, high) AS high",
        "coalesce(smallest, low) AS low",
        "smallest IS NOT NULL AS moved",
    )
