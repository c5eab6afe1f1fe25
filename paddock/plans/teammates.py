"""Which drivers can be compared at all: those whom a chain of shared teammates connects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.graph import both_ways, groups, steps_from
from paddock.plans.analytics import teammate_pairs
from paddock.plans.warehouse import Warehouse
from paddock.sources.rounds import Rounds


def teammate_links(wh: Warehouse, hub_driver_key: int | None = None) -> DataFrame:
    """Per driver with a teammate: the hub of the group, its size, and the shortest way there.

    The hub is the driver with the most different teammates, the lowest key among equals;
    `hub_driver_key` takes that place in its own group.
    """
    rounds = Rounds(wh.raw.spark)
    pairs = teammate_pairs(wh).select(F.col("driver_a_key").alias("a"), F.col("driver_b_key").alias("b"))
    links = rounds.keep("links", both_ways(pairs))
    members = rounds.keep("members", groups(links, rounds))
    teammates = links.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("teammates"))
    chosen = F.col("node").eqNullSafe(F.lit(hub_driver_key))
    first = F.struct((~chosen).alias("other"), (-F.col("teammates")).alias("fewer"), "node")
    hubs = rounds.keep("hubs", members.join(teammates, "node").groupBy("group").agg(
        F.min(first)["node"].alias("hub"), F.count(F.lit(1)).alias("group_size")
    ))
    steps = steps_from(links, hubs.select(F.col("hub").alias("node")), rounds)
    return (
        steps.join(members, "node").join(hubs, "group")
        .join(wh.dim_driver.withColumnRenamed("driver_key", "node"), "node")
        .select(F.col("node").alias("driver_key"), "forename", "surname", F.col("hub").alias("hub_driver_key"), "group_size",
                F.col("steps").alias("links"), F.col("previous").alias("previous_driver_key"))
    )
