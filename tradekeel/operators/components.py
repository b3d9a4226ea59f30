"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame

from tradekeel.functions.literals import exprs
from tradekeel.operators.lookup import lookup_join
from tradekeel.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest node it is connected to.

    ``edges`` has two columns, one per endpoint. Each component's smallest node gets no output row.

    Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). Edges are rewired towards smaller nodes until each
    component is a star. The edge count never grows, and even a long chain converges in a
    logarithmic number of iterations.
    """
    oriented_edges = (
        edges.toDF("one", "other")
        .filter("one != other")
        .selectExpr("greatest(one, other) AS high", "least(one, other) AS low")
    )
    while True:
        oriented_edges = materialize(oriented_edges.distinct())
        if _is_star_forest(oriented_edges):
            return oriented_edges.toDF("node", "component")
        oriented_edges = _rewire_lower_neighbours(
            materialize(_rewire_higher_neighbours(oriented_edges))
        )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(*exprs("min(low) AS lowest"))


def _rewire_higher_neighbours(edges: DataFrame) -> DataFrame:
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _rewire_lower_neighbours(edges: DataFrame) -> DataFrame:
    return lookup_join(edges, _get_min_neighbours(edges), ["high"]).selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: a node with a smaller neighbour must have no other neighbours."""
    return (
        edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
        .groupBy("node")
        .agg(*exprs("bool_or(is_leaf) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
