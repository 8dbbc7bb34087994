"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from newsflow.operators.frames import empty_dataframe
from newsflow.operators.joins import join_lookup
from newsflow.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each ``bigint`` node connected to another node by the edges ``(a, b)``.

    ``component`` is the ID of a representative node. Each iteration maps every node to the lowest-hash node among
    itself and its neighbors, applies that mapping twice, and merges nodes with the same result. This shrinks any
    graph by a constant factor on average, so the number of iterations is logarithmic even for a long path graph.
    """
    return _contract_graph(edges, seed=0)


def map_nodes_to_components(
    df: DataFrame, node_col: str, components: DataFrame, max_nodes: int | None = None
) -> DataFrame:
    """Replace each node ID in ``node_col`` with its component ID. Unmatched nodes keep their own ID."""
    mapping = components.select(
        col("node").alias(node_col), col("component").alias("_component")
    )
    joined = join_lookup(df, mapping, [node_col], max_rows=max_nodes)
    return joined.withColumn(node_col, coalesce("_component", node_col)).select(
        *df.columns
    )


def _contract_graph(edges: DataFrame, seed: int) -> DataFrame:
    """Run one contraction iteration, then recursively find the components of the contracted graph."""
    edges = materialize(_deduplicate_edges(edges))
    max_nodes = 2 * edges.count()
    if not max_nodes:
        return empty_dataframe(edges.sparkSession, "node bigint, component bigint")
    parents = materialize(_find_min_rank_neighbors(edges, seed))
    mapping = materialize(
        map_nodes_to_components(parents, "component", parents, max_nodes)
    )
    contracted_edges = map_nodes_to_components(
        map_nodes_to_components(edges, "a", mapping, max_nodes), "b", mapping, max_nodes
    )
    return materialize(
        map_nodes_to_components(
            mapping, "component", _contract_graph(contracted_edges, seed + 1), max_nodes
        )
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    normalized_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return normalized_edges.filter(col("a") != col("b")).distinct()


def _find_min_rank_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("end"))
        for endpoint in "ab"
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            least(*ranked_endpoints).alias("lowest"),
        )
        .groupBy("node")
        .agg(min_by("lowest.end", "lowest.rank").alias("component"))
    )
