"""Connected components of a graph given as a DataFrame of edges."""

from pyspark.sql import DataFrame

from macroloom.functions.sql import named_columns
from macroloom.operators.skew import with_group_aggregates
from macroloom.sources.scratch import checkpoint_df


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

    ``edges`` has the columns ``a`` and ``b``. Uses the alternating large-star/small-star algorithm
    (Kiveris et al., 2014), which in practice converges in a logarithmic number of iterations, even
    for a chain, and never increases the edge count. High-degree nodes are salted to avoid skew.
    """
    parent_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    parent_edges = checkpoint_df(parent_edges.distinct())
    while not _is_star_forest(parent_edges):
        parent_edges = checkpoint_df(
            _small_star(checkpoint_df(_large_star(parent_edges)))
        )
    return parent_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency_df = edges.selectExpr(
        "stack(2, node, root, root, node) AS (centre, neighbour)"
    )
    return (
        with_group_aggregates(
            adjacency_df, ["centre"], "neighbour", lowest=("min", "neighbour")
        )
        .filter("neighbour > centre")
        .selectExpr("neighbour AS node", "least(lowest, centre) AS root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return (
        with_group_aggregates(edges, ["node"], "root", lowest=("min", "root"))
        .selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check convergence: every node is either a leaf with a single edge or only ever a root."""
    return (
        edges.selectExpr("stack(2, node, true, root, false) AS (id, is_upper)")
        .groupBy("id")
        .agg(*named_columns(unsettled="max(is_upper) AND count(*) > 1"))
        .filter("unsettled")
        .isEmpty()
    )
