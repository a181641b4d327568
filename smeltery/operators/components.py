"""Connected components by randomised contraction.

Each iteration maps every node to a representative, the node with the smallest hash among itself and
its neighbours, and rewrites the edges to connect those representatives. Reseeding the hash each
iteration shrinks any graph by a constant fraction on average, so a chain of n nodes takes about
log n iterations, compared with n for minimum-label propagation. See Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.session import limit_partitions, materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` for each node linked to another in a two-column edge list.

    Each component is identified by its smallest node id.
    """
    edges_df = materialize(_distinct_edges(edges_df.toDF("left", "right")), "edges")
    mappings, edge_count = [], edges_df.count()
    max_nodes = 2 * edge_count
    while edge_count or not mappings:
        mapping_df = _select_representatives(edges_df, seed=len(mappings))
        mappings.append(
            mapping_df := materialize(
                limit_partitions(mapping_df, 2 * edge_count), "leaders"
            )
        )
        contracted_df = _distinct_edges(
            _replace_with_representatives(
                _replace_with_representatives(edges_df, "left", mapping_df),
                "right",
                mapping_df,
            )
        )
        edges_df = materialize(limit_partitions(contracted_df, edge_count), "edges")
        edge_count = edges_df.count()

    # Later mappings are smaller, so resolving them first keeps the work linear in the node count.
    labels_df = mappings.pop()
    while mappings:
        labels_df = _replace_with_representatives(mappings.pop(), "leader", labels_df)
    labels_df = materialize(limit_partitions(labels_df, max_nodes), "component-labels")
    components_df = labels_df.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    components_df = materialize(
        limit_partitions(components_df, max_nodes), "components"
    )
    return labels_df.join(components_df, "leader").drop("leader")


def _distinct_edges(edges_df: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    normalized_df = edges_df.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    return normalized_df.where(F.col("left") != F.col("right")).distinct()


def _select_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("hash"), F.col(column).alias("node")
        )

    candidates_df = edges_df.select(
        F.explode(F.array("left", "right")).alias("node"),
        F.least(hash_node("left"), hash_node("right")).alias("offer"),
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("offer.node", "offer.hash").alias("leader")
    )


def _replace_with_representatives(
    df: DataFrame, column: str, mapping_df: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one.

    The join involves no aggregation, so adaptive query execution can split the skewed partitions
    of high-degree nodes.
    """
    lookup_df = mapping_df.select(
        F.col("node").alias(column), F.col("leader").alias("_leader")
    )
    joined_df = df.join(lookup_df, column, "left")
    return joined_df.withColumn(column, F.coalesce("_leader", column)).drop("_leader")
