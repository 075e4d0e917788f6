"""Compute connected components, mapping each node to the smallest node in its component."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import ColumnOrName
from marketlens.operators.joins import join_parent
from marketlens.sources.scratch import Staging


def find_roots(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in ``edges_df (left, right)``.

    Edges are directed towards their smaller endpoint. Each iteration redirects every edge from
    its parent to that parent's smallest parent (pointer jumping), which halves every path, and
    connects a node's parents to each other. This costs one join and one aggregation. Few
    iterations are needed because tasks have already reduced their local edges to shallow forests.
    Each iteration is materialized in the shared staging directory.
    """
    staging = Staging(edges_df.sparkSession)
    directed_df = edges_df.select(F.inline(F.array(_orient_edge("left", "right"))))
    while True:
        nodes_df = staging.keep(
            directed_df.filter(F.col("node") != F.col("parent"))
            .groupBy("node")
            .agg(
                F.min("parent").alias("root"), F.collect_set("parent").alias("parents")
            )
        )
        ancestors_df = join_parent(
            nodes_df.select("node", "root", F.explode("parents").alias("parent")),
            nodes_df.select("node", "root").toDF("parent", "grandparent"),
            "parent",
            "left",
        )
        is_forest = nodes_df.filter(F.size("parents") > 1).isEmpty()
        if is_forest and ancestors_df.filter(F.isnotnull("grandparent")).isEmpty():
            return nodes_df.select("node", "root")
        target = F.coalesce("grandparent", "parent")
        parent_edge = F.when(
            F.col("parent") != F.col("root"), _orient_edge("root", target)
        )
        directed_df = ancestors_df.select(
            F.inline(F.array(_orient_edge("node", target), parent_edge))
        )


def spanning_forest(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Compute the equivalent of :func:`find_roots` in memory for a single task's edges."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[roots]
    return [nodes[is_non_root], nodes[roots[is_non_root]]]


def _orient_edge(left: ColumnOrName, right: ColumnOrName) -> Column:
    return F.struct(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("parent")
    )
