"""Connected components of a graph, by randomised contraction (Bögeholz, Brand and Todor, 2018).

Each iteration merges every node into its minimum neighbour under a random ordering, which shrinks the graph by a
constant factor on average. The number of iterations is therefore logarithmic, even for a long path graph.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from vacancylens.distributed.joins import join_sized_lookup
from vacancylens.sources.scratch import staged

# A star graph of any size contracts fully in two iterations under one ordering; a new ordering at each iteration
# would only halve it.
ITERATIONS_PER_ORDERING = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node connected to another node by the ``(source, target)`` edges.

    A component's ID is one of its nodes. The graph is contracted on the executors until no edges remain.
    """
    mappings = []
    edges = _to_simple_graph(edges)
    while max_nodes := 2 * edges.count():
        mapping = staged(
            _find_min_neighbours(edges, order=len(mappings) // ITERATIONS_PER_ORDERING)
        )
        edges = _to_simple_graph(
            _relabel_nodes(
                _relabel_nodes(edges, "source", mapping, max_nodes),
                "target",
                mapping,
                max_nodes,
            )
        )
        mappings.append((mapping, max_nodes))
    components = edges.toDF("node", "component")
    lookup_size = 0
    for mapping, max_nodes in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components, lookup_size)
        lookup_size = max_nodes
    return staged(components)


def _to_simple_graph(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    )
    return staged(canonical_edges.filter(col("source") != col("target")).distinct())


def _find_min_neighbours(edges: DataFrame, order: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours.

    Nodes are ranked by value when ``order`` is 0, and otherwise by a hash seeded with ``order``.
    """

    def rank(node: str) -> Column:
        return xxhash64(lit(order), node) if order else col(node)

    candidates = edges.select(
        explode(array("source", "target")).alias("node"),
        when(rank("source") <= rank("target"), col("source"))
        .otherwise(col("target"))
        .alias("offer"),
    )
    return candidates.groupBy("node").agg(
        min_by("offer", rank("offer")).alias("component")
    )


def _relabel_nodes(
    df: DataFrame, column: str, components: DataFrame, lookup_size: int
) -> DataFrame:
    """Replace each node in ``column`` with its component ID, leaving unmatched nodes unchanged.

    ``lookup_size`` is an upper bound on the number of rows in ``components``.
    """
    lookup_df = components.select(
        col("node").alias(column), col("component").alias("new_name")
    )
    joined_df = join_sized_lookup(df, lookup_df, [column], lookup_size, "left")
    return joined_df.withColumn(column, coalesce("new_name", column)).select(
        *df.columns
    )
