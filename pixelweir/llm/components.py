"""Compute the connected components of an edge table by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from pixelweir import storage
from pixelweir.llm.joins import skew_aware_join


def connected_components(
    edges_df: DataFrame, initial_labels_df: DataFrame | None = None
) -> DataFrame:
    """Map each ``node`` to its ``label``, the smallest node in its component, which has no row.

    ``edges_df`` has the columns ``left`` and ``right``, and ``initial_labels_df`` is an earlier
    result to extend. Each iteration points every node at its smallest neighbour and contracts the
    resulting trees to their roots. Two iterations at least halve the number of nodes that still
    have edges. High-degree nodes are aggregated map-side and salted in joins, and each step is
    staged in shared storage to truncate lineage.
    """
    labels_df = initial_labels_df
    edges_df = storage.stage(
        edges_df.select("left", "right").filter(col("left") != col("right"))
    )
    if labels_df is None:
        labels_df = edges_df.limit(0).toDF("node", "label")
    elif not edges_df.isEmpty():
        edges_df = _contract_edges(edges_df, labels_df)
    while not edges_df.isEmpty():
        edges_by_node = edges_df.groupBy(greatest("left", "right").alias("node"))
        roots_df = _find_roots(
            edges_by_node.agg(F.min(least("left", "right")).alias("label"))
        )
        labels_df = storage.stage(
            relabel_nodes(labels_df, roots_df, "label").unionByName(roots_df)
        )
        edges_df = _contract_edges(edges_df, roots_df)
    return labels_df


def relabel_nodes(df: DataFrame, labels_df: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in the given columns of a materialized DataFrame with their labels."""
    result_df = df
    for column in columns:
        lookup_df = labels_df.select(
            col("node").alias(column), col("label").alias("_label")
        )
        joined_df = skew_aware_join(result_df, lookup_df, column, "left", keys_like=df)
        result_df = joined_df.withColumn(column, coalesce("_label", column)).select(
            *df.columns
        )
    return result_df


def _contract_edges(edges_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    contracted_df = relabel_nodes(edges_df, labels_df, "left", "right").filter(
        col("left") != col("right")
    )
    return storage.stage(contracted_df.distinct())


def _find_roots(parents_df: DataFrame) -> DataFrame:
    """Map each node of a forest to its root by pointer jumping, halving the depth per iteration."""
    parents_df = storage.stage(parents_df)
    while True:
        non_roots_df = parents_df.select(col("node").alias("label"))
        if skew_aware_join(parents_df, non_roots_df, "label", "left_semi").isEmpty():
            return parents_df
        parents_df = storage.stage(relabel_nodes(parents_df, parents_df, "label"))
