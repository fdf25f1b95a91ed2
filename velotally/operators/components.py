"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
steps is logarithmic in the path length, and no step collects an adjacency list: a minimum is
aggregated and joined back, so even a hub with a third of all edges is spread across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.operators.joins import attach
from velotally.sources.scratch import checkpoint


def connected_components(links_df: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest node in its component.

    ``links_df`` has two columns of the same orderable type. Roots and isolated nodes are omitted.
    """
    src_col, dst_col = links_df.columns
    edges_df, fingerprint = _checkpoint_edges(
        links_df.select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("root"),
        )
    )
    while fingerprint["edges"]:
        edges_df, new_fingerprint = _checkpoint_edges(
            _small_star(_large_star(edges_df))
        )
        if new_fingerprint == fingerprint:
            break
        fingerprint = new_fingerprint
    return edges_df


def _checkpoint_edges(edges_df: DataFrame) -> tuple[DataFrame, dict]:
    """Checkpoint the distinct edges without self-loops, with a fingerprint to detect convergence."""
    distinct_edges_df = edges_df.filter(F.col("node") != F.col("root")).distinct()
    digest = F.bit_xor(F.xxhash64("node", "root"))
    return checkpoint(distinct_edges_df, edges=F.count("*"), digest=digest)


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    """Return the minimum neighbour of each node.

    Edges point from larger to smaller nodes, so only nodes with a smaller neighbour get a row.
    """
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = attach(edges_df, min_neighbours_df, ["root"], "left")
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = attach(edges_df, _find_min_neighbours(edges_df), ["node"])
    return joined_df.select(new_node.alias("node"), F.col("least").alias("root"))


def link_by_shared_value(
    members_df: DataFrame, keys: list[str], member_col: str
) -> DataFrame:
    """Link each member to the smallest member with the same ``keys``, avoiding all-pairs edges."""
    hubs_df = members_df.groupBy(*keys).agg(F.min(member_col).alias("hub"))
    return attach(members_df, hubs_df, keys).select(member_col, "hub")
