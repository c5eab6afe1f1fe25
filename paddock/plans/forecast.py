"""Podium chances of the entries of a season, from what is known before each start.

An entry is described by its grid slot, the size of the field, and the record of its driver and
of its team up to the day before. A logistic regression learns from all earlier seasons.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.features import results_base
from paddock.plans.warehouse import Warehouse
from paddock.sources.rounds import Rounds

ENTRY = ["result_id", "race_key", "driver_key", "constructor_key", "grid"]

#: Days of the recent record; the other one goes back to the first race.
RECENT = 400
#: Average results mixed into a record, so that a short one says little.
PRIOR = 5.0


def podium() -> Column:
    return F.coalesce(F.col("position_order") <= 3, F.lit(False)).cast("int")


def log_odds(podiums: Column, entries: Column, share: Column) -> Column:
    """Log odds of a podium in a record that is mixed with `PRIOR` results of the field's share."""
    hits = F.coalesce(podiums, F.lit(0)) + PRIOR * share
    return F.log(hits / (F.coalesce(entries, F.lit(0)) + PRIOR - hits))


def sums_before(keys: list[str], name: str, entries: Column, podiums: Column) -> dict[str, Column]:
    """Entries and podiums of a key on the days before that of a row, in all and recently."""
    before = Window.partitionBy(*keys).orderBy("day")
    spans = {"all": before.rangeBetween(Window.unboundedPreceding, -1), "recent": before.rangeBetween(-RECENT, -1)}
    return {f"{name}_{when}_{what}": F.sum(value).over(span)
            for when, span in spans.items() for what, value in (("entries", entries), ("podiums", podiums))}


def with_records(rows: DataFrame) -> DataFrame:
    """Every entry with the record of its driver and of its team before that day.

    A driver's career is short, so it is summed up where its rows lie. The results of a team are
    added up by day first: one that enters every race is a few thousand rows then.
    """
    team = ["constructor_key", "series_id"]
    days = rows.groupBy(*team, "day").agg(F.count(F.lit(1)).alias("entries"), F.sum("podium").alias("podiums"))
    sums = sums_before(team, "team", F.col("entries"), F.col("podiums"))
    records = days.select(*team, "day", *[value.alias(name) for name, value in sums.items()])
    return rows.withColumns(sums_before(["driver_key"], "driver", F.lit(1), F.col("podium"))).join(records, [*team, "day"])


def entries_of(base: DataFrame) -> DataFrame:
    """What the features need of every result row: its day, outcome and size of field.

    The field is counted among the rows of a race, which a base ``by_race`` holds together.
    """
    day = F.coalesce(F.datediff("race_date", F.lit("1900-01-01")), F.lit(0)).alias("day")
    field = F.count(F.lit(1)).over(Window.partitionBy("race_id", "race_key")).alias("field")
    return base.select(*ENTRY, "series_id", "year", day, podium().alias("podium"), field)


def entry_features(rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Every entry with its features, which only look at earlier days, and their names."""
    share = F.least(3 / F.col("field"), F.lit(0.9))
    features = {
        "share": F.log(share / (1 - share)),
        "no_slot": (F.coalesce(F.col("grid"), F.lit(0)) <= 0).cast("double"),
        "slot": F.when(F.col("grid") > 0, F.log("grid")).otherwise(0.0),
        "slot_inverse": F.when(F.col("grid") > 0, 1 / F.col("grid")).otherwise(0.0),
        "slot_in_field": F.when(F.col("grid") > 0, F.col("grid") / F.col("field")).otherwise(0.0),
    }
    rows = with_records(rows)
    for name in ("driver", "team"):
        for when in ("all", "recent"):
            features[f"{name}_{when}"] = log_odds(F.col(f"{name}_{when}_podiums"), F.col(f"{name}_{when}_entries"), share)
    return rows.select("*", *[value.cast("double").alias(f"x_{name}") for name, value in features.items()]), [f"x_{name}" for name in features]


def podium_forecast(wh: Warehouse, test_year: int = 2024) -> DataFrame:
    """The chance of a podium for every entry of `test_year`; later seasons play no part.

    Without any earlier season each entry gets the share of its field that reaches the podium.
    """
    rounds = Rounds(wh.raw.spark)
    # The records of drivers and of teams both go over the results, so these are brought together once.
    results = rounds.keep("results", entries_of(results_base(wh, by_race=True).where(F.col("year") <= test_year)))
    rows, names = entry_features(results)
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    # Every round of the fit goes over the entries, so their features are stored once.
    rows = rounds.keep("entries", rows.select(*ENTRY, "year", "field", "podium", "features"))
    earlier, asked = rows.where(F.col("year") < test_year), rows.where(F.col("year") == test_year)
    if earlier.where("podium = 1").isEmpty() or earlier.where("podium = 0").isEmpty():
        chance = F.least(3 / F.col("field"), F.lit(1.0))
    else:
        model = LogisticRegression(labelCol="podium", regParam=1e-4, maxIter=50).fit(earlier.select("features", "podium"))
        # Spark adds up in no fixed order, so the last digits of a fit vary from run to run.
        values = vector_to_array("features")
        margin = sum((round(float(c), 6) * values[i] for i, c in enumerate(model.coefficients)), F.lit(round(model.intercept, 6)))
        chance = 1 / (1 + F.exp(-margin))
    return asked.select(*ENTRY, chance.alias("podium_probability"))
