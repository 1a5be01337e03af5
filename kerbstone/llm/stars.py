"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from kerbstone.llm.groups import with_group_totals
from kerbstone.operators.reshape import aggregate
from kerbstone.sources.parquet import materialise


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each non-root ``node`` to its ``root``, the smallest node in its component.

    Both steps preserve connectivity and never increase the edge count. They repeat until every component is a
    star, which takes O(log n) iterations in practice. Each iteration is materialised to shared storage.
    """
    edges = pairs.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges = materialise(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)).distinct())
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    directed_edges = edges.selectExpr(
        "stack(2, node, root, root, node) AS (centre, other)"
    )
    with_min = with_group_totals(
        directed_edges, ["centre"], "other", smallest="min(other)"
    )
    return with_min.filter("other > centre").selectExpr(
        "other AS node", "least(centre, smallest) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    with_min = with_group_totals(edges, ["node"], "root", smallest="min(root)")
    return with_min.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    nodes = aggregate(
        endpoints, ["node"], is_leaf="bool_or(is_leaf)", degree="count(*)"
    )
    return nodes.filter("is_leaf AND degree > 1").isEmpty()
