"""Which drivers misspelled names in the career source may mean.

Two names are at most k edits apart only if one of k + 1 even parts of the first stands
unchanged in the second, at most k places off. Spark joins names on such parts, so edit
distances are computed for likely pairs only and no near pair is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.names import full_name, name_key


def _parts(rows: DataFrame, name: str, most: int) -> DataFrame:
    """`rows` with the text found in `name` for each part of a name of `length`, `shift` places off."""
    start = F.floor(F.col("part") * F.col("length") / (most + 1)).cast("int")
    size = F.floor((F.col("part") + 1) * F.col("length") / (most + 1)).cast("int") - start
    at = start + F.col("shift")
    inside = (at >= 0) & (at + size <= F.length(name))
    parts = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(most))))
    return parts.where(inside).select(name, "length", "part", F.col(name).substr(at + 1, size).alias("text")).distinct()


def near_names(loose: DataFrame, names: DataFrame, most: int) -> DataFrame:
    """(loose, name, distance) for all pairs of at most `most` edits; both tables hold distinct names."""
    indexed = _parts(names.select("name", F.length("name").alias("length"), F.lit(0).alias("shift")), "name", most)
    lengths = F.sequence(F.greatest(F.length("loose") - most, F.lit(0)), F.length("loose") + most)
    places = loose.select("loose", F.explode(lengths).alias("length")).withColumn("shift", F.explode(F.sequence(F.lit(-most), F.lit(most))))
    pairs = _parts(places, "loose", most).join(indexed, ["length", "part", "text"]).select("loose", "name").distinct()
    return pairs.withColumn("distance", F.levenshtein("loose", "name", most)).where("distance >= 0")


def career_link_candidates(dim_driver: DataFrame, careers: DataFrame, max_distance: int = 3) -> DataFrame:
    """The nearest drivers of every career name that no driver has, and whether both fit only each other."""
    rows = careers.distinct().select(name_key(F.col("Driver")).alias("loose")).where("loose is not null")
    per_name = rows.groupBy("loose").agg(F.count(F.lit(1)).alias("careers"))
    drivers = dim_driver.select("driver_id", name_key(full_name("forename", "surname")).alias("name")).where("name is not null")
    names = drivers.select("name").distinct()
    loose = per_name.join(names.withColumnRenamed("name", "loose"), "loose", "left_anti")
    near = near_names(loose.select("loose"), names, max_distance).join(drivers, "name")

    of_name = Window.partitionBy("loose")
    as_near = Window.partitionBy("driver_id").orderBy("distance")  # up to and including equal distances
    judged = near.withColumns({
        "least": F.min("distance").over(of_name),
        "names_as_near": F.count(F.lit(1)).over(as_near),
    }).where("distance = least").withColumn("drivers_as_near", F.count(F.lit(1)).over(of_name))
    matched = per_name.select(F.col("loose").alias("name"), F.lit(True).alias("has_career"))
    fits = (F.col("drivers_as_near") == 1) & (F.col("names_as_near") == 1) & (F.col("careers") == 1) & F.col("has_career").isNull()
    return judged.join(loose, "loose").join(matched, "name", "left").select(
        F.col("loose").alias("career_name"), "driver_id", "distance", fits.alias("linked")
    )
