"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.rows import materialise


def first_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that they lead
    to; used where a task compares a small block of rows at once."""
    linked = linked | np.eye(len(linked), dtype=bool)
    root = np.arange(len(linked))
    while True:
        new = np.where(linked, root[None, :], len(root)).min(1)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _toward_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest node among them and itself:
    the larger neighbours, or the smaller ones and the node itself.

    The smallest neighbour comes from an aggregate with partial results, and a
    node with very many neighbours is a skewed join that Spark can split.
    """
    both = edges if not larger else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    tied = both.join(least, "a")
    if larger:
        return tied.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    moved = tied.select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node has at most one smaller neighbour, which has none itself."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).unionByName(
        edges.select(F.col("b").alias("id"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")))
    each = ends.groupBy("id").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return each.where("smaller + larger > 1").count() == 0


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``edges`` (a, b), where component is the
    smallest node that links lead to.

    Two kinds of steps alternate until every component is a star around its
    smallest node: larger neighbours move to the smallest neighbour, then smaller
    ones do. Every step keeps what is connected, and the number of rounds grows
    with the logarithm of a component's size. Self links and repeated links do no
    harm; a null end makes no link.
    """
    now = materialise(edges.where("a <> b")
                      .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _are_stars(now):
        now = materialise(_toward_smallest(_toward_smallest(now, True), False))
    roots = now.select(F.col("b").alias("id")).distinct()
    return (now.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .unionByName(roots.select("id", F.col("id").alias("component"))))
