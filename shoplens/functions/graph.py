"""Connected components of a link table by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import new_run_dir
from shoplens.sources.storage import computed_once


def connected(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``links`` (a, b); root is the smallest node reachable.

    Every round hangs neighbours on the smallest node they know, until each
    component is one star.  Neighbour lists are never gathered: a node's minimum
    is a partial aggregate, so a node with very many links needs no large task.
    Every round's links are written to the shared folder, so a lost executor costs
    one round at most.  Links that name a null or join a node to itself add nothing.
    """
    target = new_run_dir(links.sparkSession, "links")
    edges = computed_once(_ordered(links.select("a", "b")), target)
    before = None
    while True:
        edges = computed_once(_small_star(_large_star(edges)), target)
        now = edges.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("a").alias("root")).distinct()
    return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
        roots.select(F.col("root").alias("node"), "root"))


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, the smaller node first."""
    return links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return _ordered(both.where("b > a").join(smallest, "a").select(F.col("least").alias("a"), "b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang every smaller neighbour of a node, and the node, on the smallest of them."""
    smallest = edges.groupBy("b").agg(F.min("a").alias("least"))
    moved = edges.join(smallest, "b").select(F.col("least").alias("a"), F.col("a").alias("b"))
    return _ordered(moved.union(smallest.select(F.col("least").alias("a"), "b")))
