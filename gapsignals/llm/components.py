"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Edges are rewired towards the smallest node until every component is a star. The number of
iterations is logarithmic in the component size. A star's centre is a hot key, so its neighbours
are salted, and each iteration is materialised to truncate the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gapsignals.llm.tables import compute_group_minima, materialize, with_group_minimum


def _large_star(adjacency: DataFrame, minima: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = adjacency.filter("neighbour > node")
    with_minimum = with_group_minimum(
        larger_neighbours, "node", "neighbour", "smallest", minima
    )
    return with_minimum.selectExpr("neighbour AS high", "least(node, smallest) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    with_minimum = with_group_minimum(edges, "high", "low", "smallest")
    return with_minimum.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each non-root `node` to `root`, its component's smallest node."""
    edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        edges = materialize(edges.distinct(), "links")
        adjacency = edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, neighbour)"
        )
        minima = materialize(
            compute_group_minima(adjacency, "node", "neighbour"), "nearest"
        )
        # Converged once all components are stars: every node with a smaller neighbour has degree 1.
        if minima.filter("minimum < node AND size > 1").isEmpty():
            return edges.selectExpr("high AS node", "low AS root")
        edges = _small_star(materialize(_large_star(adjacency, minima), "links"))
