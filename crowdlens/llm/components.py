"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.llm.durable import checkpointed, tasks_for


def _star(edges: DataFrame, larger: bool, tasks: int) -> DataFrame:
    """Link a node's larger (or smaller) neighbours to the smallest of all."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        both = both.where("b < a")
    low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = both.join(low, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            low.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").coalesce(tasks).distinct().coalesce(tasks)


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)``; component is its smallest node.

    Alternates two steps that pull neighbours towards the smallest node they
    know, until nothing moves. The number of rounds grows with the logarithm of
    the longest chain, and no step holds a component in one place. The number of
    tasks follows the number of edges, so a small graph makes few files.
    """
    now = checkpointed(edges.where("a <> b").select("a", "b").distinct())
    seen, tasks = None, tasks_for(now.count())
    now = now.coalesce(tasks)
    while True:
        now = checkpointed(_star(_star(now, True, tasks), False, tasks))
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return now.groupBy("a").agg(F.min("b").alias("component")).select(
        F.col("a").alias("node"), "component").unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()).coalesce(tasks)
