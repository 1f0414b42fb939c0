"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).

The number of iterations grows with the logarithm of a component's size rather than with its diameter.
No iteration builds adjacency lists or neighbour pairs: each edge is only redirected to a smaller node.
"""

from pyspark.sql import DataFrame

from pledgelens.errors import NotConverged
from pledgelens.functions.sql import project, summarise
from pledgelens.operators.skew import salted_join
from pledgelens.sources.scratch import Spool

MAX_ITERATIONS = 100


def build_edges(members: DataFrame, node_col: str, link_col: str) -> DataFrame:
    """Build distinct (``node``, ``hub``) edges from each node to the smallest node sharing its ``link_col`` value.

    ``members`` is read more than once.
    """
    hubs = summarise(
        members, [link_col], hub=f"min({node_col})", _size="count(*)"
    ).filter("_size > 1")
    joined = salted_join(members, hubs.drop("_size"), [link_col], sizes=hubs)
    return project(
        joined.filter(f"hub < {node_col}"), node=node_col, hub="hub"
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, as (``node``, ``hub``). Hubs have no row of their own.

    The input must have the same columns, with ``hub`` smaller than ``node``.
    """
    spool = Spool()
    edges = spool.write(edges)
    for _ in range(MAX_ITERATIONS):
        if _is_forest_of_stars(edges):
            return edges
        previous_spool, spool = spool, Spool()
        with previous_spool:
            edges = spool.write(_large_star(_small_star(edges)))
    raise NotConverged(
        f"connected components are not settled after {MAX_ITERATIONS} passes"
    )


def _find_parents(edges: DataFrame) -> DataFrame:
    return summarise(edges, ["node"], parent="min(hub)", _size="count(*)")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    parents = _find_parents(edges).filter("_size > 1")
    joined = salted_join(edges, parents.drop("_size"), ["node"], sizes=parents)
    return project(
        joined, node="if(hub > parent, hub, node)", hub="coalesce(parent, hub)"
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its hub to that hub's smallest neighbour, if it has a smaller one."""
    parents = project(_find_parents(edges), "parent", hub="node")
    joined = salted_join(
        edges, parents, ["hub"], sizes=summarise(edges, ["hub"], _size="count(*)")
    )
    return project(joined, "node", hub="coalesce(parent, hub)").distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.unpivot([], ["node", "hub"], "role", "vertex")
    degrees = summarise(
        endpoints,
        ["vertex"],
        hubs="count_if(role = 'node')",
        spokes="count_if(role = 'hub')",
    )
    return degrees.filter("hubs > 1 OR (hubs = 1 AND spokes > 0)").isEmpty()
