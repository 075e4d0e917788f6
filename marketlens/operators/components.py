"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import join_parent
from marketlens.sources.scratch import checkpoint


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, component, size)`` for every node with an edge to another node.

    The component id is its smallest node id. Each iteration merges every node into the node with
    the lowest hash among itself and its neighbours, removing a constant fraction of nodes on
    average. The iteration count is therefore logarithmic even for long chains, and fully
    contracted components drop out immediately.
    """
    both_directions = F.array(_edge(src_col, dst_col), _edge(dst_col, src_col))
    edges = checkpoint(_deduplicate_edges(df.select(F.inline(both_directions))))
    leader_mappings: list[DataFrame] = []
    while not leader_mappings or not edges.isEmpty():
        # Use each hash seed for two consecutive iterations, which collapses a star of any size.
        leader_mappings.append(
            checkpoint(_choose_leaders(edges, seed=len(leader_mappings) // 2))
        )
        edges = checkpoint(_merge_ends(edges, leader_mappings[-1]))

    labels_df = leader_mappings.pop()
    for mapping_df in reversed(leader_mappings):
        labels_df = _compose_leader_mappings(mapping_df, labels_df)
    labels_df = checkpoint(labels_df)
    components_df = labels_df.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_parent(labels_df, components_df, "leader").drop("leader")


def _edge(node: str, neighbour: str) -> Column:
    return F.struct(F.col(node).alias("node"), F.col(neighbour).alias("neighbour"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("node") != F.col("neighbour")).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(name: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), name).alias("hash"), F.col(name).alias("id")
        )

    min_key = F.min(F.least(build_sort_key("node"), build_sort_key("neighbour")))
    return edges.groupBy("node").agg(min_key["id"].alias("leader"))


def _merge_ends(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint_col in ("node", "neighbour"):
        joined_df = join_parent(
            edges, leaders.toDF(endpoint_col, "leader"), endpoint_col
        )
        edges = joined_df.withColumn(endpoint_col, F.col("leader")).drop("leader")
    return _deduplicate_edges(edges)


def _compose_leader_mappings(
    mapping_df: DataFrame, next_mapping_df: DataFrame
) -> DataFrame:
    joined_df = join_parent(
        mapping_df, next_mapping_df.toDF("leader", "successor"), "leader", "left"
    )
    return joined_df.select("node", F.coalesce("successor", "leader").alias("leader"))
