"""Distributed connected components, computed without collecting the graph to the driver."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.operators.joins import join_salted
from reelstat.scratch import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Resolve edges (``node``, ``parent``), where the parent is smaller, to (``node``, ``root``).

    The root is the smallest node in a component and has no row of its own. Each iteration attaches
    every node to its smallest parent's parent and moves its other edges up in the same way, halving
    the length of long paths (Liu and Tarjan, 2019). Iterations are materialized, and none collects
    a node's adjacency list: minima are aggregated before the shuffle, and the join is salted to
    handle skew when many nodes share a parent.
    """
    edges = staged(edges.select("node", "parent").distinct())
    while True:
        edges = staged(_shortcut_links(edges))
        if edges.filter("moved").isEmpty():
            return edges.select("node", F.col("parent").alias("root"))


def union_sets(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of paired nodes within a task. ``root`` maps nodes to their set's minimum."""
    while (is_disjoint := root[left] != root[right]).any():
        left = root[left[is_disjoint]]
        right = root[right[is_disjoint]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := root[root]) != root).any():
            root[:] = grandparent


def _shortcut_links(edges: DataFrame) -> DataFrame:
    min_parents_df = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    grandparents_df = min_parents_df.toDF("parent", "grandparent")
    joined_df = join_salted(
        edges.select("node", "parent"), grandparents_df, ["parent"], "left"
    )
    is_tree_edge = F.col("parent") == F.col("smallest")
    endpoints = (
        F.when(is_tree_edge, F.col("node")).otherwise(F.col("smallest")),
        F.coalesce("grandparent", "parent"),
    )
    return (
        joined_df.join(min_parents_df, "node", "left")
        .select(
            F.greatest(*endpoints).alias("node"),
            F.least(*endpoints).alias("parent"),
            (~is_tree_edge | F.col("grandparent").isNotNull()).alias("moved"),
        )
        .filter(F.col("node") != F.col("parent"))
        .groupBy("node", "parent")
        .agg(F.bool_or("moved").alias("moved"))
    )
