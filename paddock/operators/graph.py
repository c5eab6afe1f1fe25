"""Groups and shortest ways in a graph given as a table of links, by rounds of joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.sources.rounds import Rounds


def both_ways(links: DataFrame) -> DataFrame:
    """Every link (a, b) of two different nodes once in each direction."""
    turned = F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return links.where("a != b").select(turned).distinct()


def groups(links: DataFrame, rounds: Rounds) -> DataFrame:
    """(node, group) for every node of the links (a, b); the group is its smallest node.

    Each round first links the larger neighbours of a node to the smallest, then does the same
    with the smaller ones, which halves long ways. Neighbours are only ever reduced to a minimum,
    so a node with very many links is no bottleneck. It ends when no link changes.
    Joins are merge joins throughout: broadcasts of every round would add up in the driver.
    """
    edges, before = links, None
    while True:
        two_way = both_ways(edges)
        least = two_way.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = two_way.where("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        ends = F.explode(F.array("a", "b")).alias("a")
        edges = rounds.keep("edges", larger.join(least.hint("merge"), "a").select(ends, F.col("least").alias("b")).where("a != b").distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("group")).distinct()
        before = now


def steps_from(links: DataFrame, starts: DataFrame, rounds: Rounds) -> DataFrame:
    """(node, steps, previous) for every node that the two-way `links` join to a start.

    `steps` is the least number of links from the nearest start, `previous` the smallest
    neighbour on such a way (null for the starts). Each round goes one link further, from the
    nodes reached in the round before only.
    """
    none = F.lit(None).cast(starts.schema["node"].dataType)
    reached = [rounds.keep("step0", starts.select("node", F.lit(0).alias("steps"), none.alias("previous")))]
    while not reached[-1].isEmpty():
        edge = reached[-1].select(F.col("node").alias("a"))
        # A neighbour of the last nodes is one link further, or as far as them, or one link nearer.
        near = reduce(DataFrame.union, [nodes.select("node") for nodes in reached[-2:]])
        further = links.join(edge.hint("merge"), "a").groupBy(F.col("b").alias("node")).agg(F.min("a").alias("previous"))
        steps = len(reached)
        reached.append(rounds.keep(f"step{steps}", further.join(near.hint("merge"), "node", "left_anti").select("node", F.lit(steps).alias("steps"), "previous")))
    return reduce(DataFrame.union, reached)
