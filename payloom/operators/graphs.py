"""Graph algorithms that traverse to any depth in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.operators.windows import with_group_stats
from payloom.storage.scratch import materialize


def find_ancestors(tree: DataFrame) -> DataFrame:
    """Return all (``node``, ``ancestor``) pairs, given one row per ``node`` with its ``parent``.

    A null or unknown parent ends a path. In a cycle, each node has all the others as ancestors exactly once.
    Each iteration doubles the path length by extending from the farthest known ancestor (pointer jumping).
    """
    paths = tree.join(tree.selectExpr("node AS parent"), "parent", "left_semi").filter(
        "node != parent"
    )
    paths = paths.selectExpr("node", "parent AS ancestor", "1L AS steps")
    depth = 1
    while True:
        frontier = paths.filter(F.col("steps") == depth).selectExpr(
            "node AS start", "ancestor AS node"
        )
        extended_paths = frontier.join(paths, "node").selectExpr(
            "start AS node", "ancestor", f"steps + {depth} AS steps"
        )
        all_paths = paths.unionByName(extended_paths.filter("node != ancestor"))
        paths = materialize(
            all_paths.groupBy("node", "ancestor").agg(F.min("steps").alias("steps"))
        )
        depth *= 2
        if paths.filter(F.col("steps") == depth).isEmpty():
            return paths.drop("steps")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, given edges between ``a`` and ``b``.

    The minimum nodes themselves are omitted. Alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), until every component is a star.
    The edge count never grows, and no node's adjacency list is collected in one place.
    """
    edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        neighbours = materialize(_build_neighbourhoods(edges.distinct()))
        # Check convergence: in a star, a node with a smaller neighbour has degree 1.
        if neighbours.filter("least < node AND degree > 1").isEmpty():
            return neighbours.filter("least < node").selectExpr(
                "node", "least AS component"
            )
        edges = _small_star(_large_star(neighbours))


def _build_neighbourhoods(edges: DataFrame) -> DataFrame:
    bidirectional_edges = edges.selectExpr(
        "stack(2, high, low, low, high) AS (node, neighbour)"
    )
    return with_group_stats(
        bidirectional_edges,
        ["node"],
        {"least": F.min("neighbour"), "degree": F.count("*")},
    )


def _large_star(neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return neighbours.filter("neighbour > node").selectExpr(
        "neighbour AS high", "least(node, least) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    with_min_neighbour = with_group_stats(edges, ["high"], {"least": F.min("low")})
    return with_min_neighbour.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    )
