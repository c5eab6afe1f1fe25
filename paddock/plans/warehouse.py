"""Conform raw tables into the star-schema warehouse.

Five dimensions (driver, constructor, circuit, status, race) and two facts
(race results, qualifying).  Every dimension gets a dense surrogate key by
natural id; facts translate natural ids to those keys with joins, so no key
map ever passes through the driver.  A fact row whose race, driver or
constructor is unknown is dropped (and counted); an unknown status keeps the
row with a NULL status key, and an unknown circuit keeps the race.

``results_enriched`` is the one join chain every analytical job starts from:
the conformed result rows with their race, driver, constructor and status
attributes.  Jobs select the columns they need, and Catalyst prunes the rest
and pushes their filters (a year, a surname) into the dimension side.  The
fixed-size lookups (status, circuits) are broadcast; the growing dimensions
are left to the planner and adaptive execution, which broadcasts them only
when their measured size is small and otherwise shuffles, splitting skewed
keys such as the works team that enters every race.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.laptime import lap_time_ms
from paddock.functions.status import status_category, status_category_bi
from paddock.functions.typed import as_date, as_decimal, as_double, as_int, as_long, as_text
from paddock.operators.keys import dense_keys, key_cuts
from paddock.sources.raw import RawTables
from paddock.sources.store import Store, checkpoint_root, file_state

DIMENSIONS = ["dim_driver", "dim_constructor", "dim_circuit", "dim_status", "dim_race"]
FACTS = ["fact_race_results", "fact_qualifying"]
#: Raw tables behind the dimensions, and a number to raise when a rule that shapes them changes.
DIMENSION_SOURCES = ["drivers", "constructors", "circuits", "status_codes", "races"]
KEYED_LAYOUT = 1
TABLES = DIMENSIONS + FACTS

NATURAL_IDS = {
    "dim_driver": "driver_id",
    "dim_constructor": "constructor_id",
    "dim_circuit": "circuit_id",
    "dim_status": "status_id",
    "dim_race": "race_id",
    "fact_race_results": "result_id",
    "fact_qualifying": "qualify_id",
}

SURROGATE_KEYS = {
    "dim_driver": "driver_key",
    "dim_constructor": "constructor_key",
    "dim_circuit": "circuit_key",
    "dim_status": "status_key",
    "dim_race": "race_key",
    "fact_race_results": "result_key",
    "fact_qualifying": "qualify_key",
}

FACT_RESULT_COLUMNS = [
    "result_key", "result_id", "race_key", "driver_key", "constructor_key", "status_key",
    "grid", "position", "position_order", "points", "laps", "time_text", "milliseconds",
    "fastest_lap", "rank", "fastest_lap_time_text", "fastest_lap_ms", "fastest_lap_speed",
]

FACT_QUALIFYING_COLUMNS = [
    "qualify_key", "qualify_id", "race_key", "driver_key", "constructor_key", "position",
    "q1_text", "q2_text", "q3_text", "q1_ms", "q2_ms", "q3_ms",
]


# ---------------------------------------------------------------- dimensions

def conform_drivers(drivers: DataFrame) -> DataFrame:
    d = drivers
    return d.select(
        as_long(d, "driverId").alias("driver_id"),
        as_text(d, "driverRef").alias("driver_ref"),
        as_text(d, "code").alias("code"),
        as_text(d, "forename").alias("forename"),
        as_text(d, "surname").alias("surname"),
        as_date(d, "dob").alias("dob"),
        as_text(d, "nationality").alias("nationality"),
    )


def conform_constructors(constructors: DataFrame) -> DataFrame:
    c = constructors
    return c.select(
        as_long(c, "constructorId").alias("constructor_id"),
        as_text(c, "constructorRef").alias("constructor_ref"),
        as_text(c, "name").alias("name"),
        as_text(c, "nationality").alias("nationality"),
    )


def conform_circuits(circuits: DataFrame) -> DataFrame:
    c = circuits
    return c.select(
        as_long(c, "circuitId").alias("circuit_id"),
        as_text(c, "circuitRef").alias("circuit_ref"),
        as_text(c, "name").alias("name"),
        as_text(c, "location").alias("location"),
        as_text(c, "country").alias("country"),
        as_double(c, "lat").alias("lat"),
        as_double(c, "lng").alias("lng"),
        as_int(c, "alt").alias("alt"),
    )


def conform_status(status_codes: DataFrame) -> DataFrame:
    """Status text exactly as given: case and trailing spaces distinguish statuses."""
    s = status_codes
    return s.select(as_long(s, "statusId").alias("status_id"), F.col("status").cast("string").alias("status"))


def conform_races(races: DataFrame, dim_circuit: DataFrame) -> DataFrame:
    r = races
    base = r.select(
        as_long(r, "raceId").alias("race_id"),
        as_long(r, "circuitId").alias("_circuit_id"),
        as_long(r, "seriesId").alias("series_id"),
        as_int(r, "year").alias("year"),
        as_int(r, "round").alias("round"),
        as_text(r, "name").alias("name"),
        as_date(r, "date").alias("race_date"),
    )
    # circuits is a fixed lookup of about a hundred rows: broadcast it.
    circuit_keys = F.broadcast(dim_circuit.select(F.col("circuit_id").alias("_circuit_id"), "circuit_key"))
    return base.join(circuit_keys, "_circuit_id", "left").select(
        "race_id", "circuit_key", "series_id", "year", "round", "name", "race_date"
    )


def load_dim_driver(drivers: DataFrame) -> DataFrame:
    return dense_keys(conform_drivers(drivers), "driver_id", "driver_key")


def load_dim_constructor(constructors: DataFrame) -> DataFrame:
    return dense_keys(conform_constructors(constructors), "constructor_id", "constructor_key")


def load_dim_circuit(circuits: DataFrame) -> DataFrame:
    return dense_keys(conform_circuits(circuits), "circuit_id", "circuit_key")


def load_dim_status(status_codes: DataFrame) -> DataFrame:
    return dense_keys(conform_status(status_codes), "status_id", "status_key")


def load_dim_race(races: DataFrame, dim_circuit: DataFrame) -> DataFrame:
    return dense_keys(conform_races(races, dim_circuit), "race_id", "race_key")


# --------------------------------------------------------------------- facts

def conform_result_rows(results: DataFrame, *kept: str) -> DataFrame:
    """Clean and type the result columns; natural ids kept for the key lookups, and any ``kept`` column.

    ``points_source`` and ``speed_source`` keep the values before narrowing to
    their decimal types, so the range rules can see what did not fit.
    """
    r = results
    return r.select(
        as_long(r, "resultId").alias("result_id"),
        as_long(r, "raceId").alias("race_id"),
        as_long(r, "driverId").alias("driver_id"),
        as_long(r, "constructorId").alias("constructor_id"),
        as_long(r, "statusId").alias("status_id"),
        as_int(r, "grid").alias("grid"),
        as_int(r, "position").alias("position"),
        as_int(r, "positionOrder").alias("position_order"),
        as_decimal(r, "points", 6, 2).alias("points"),
        as_double(r, "points").alias("points_source"),
        as_int(r, "laps").alias("laps"),
        as_text(r, "time").alias("time_text"),
        as_int(r, "milliseconds").alias("milliseconds"),
        as_int(r, "fastestLap").alias("fastest_lap"),
        as_int(r, "rank").alias("rank"),
        as_text(r, "fastestLapTime").alias("fastest_lap_time_text"),
        lap_time_ms(r["fastestLapTime"]).alias("fastest_lap_ms"),
        as_decimal(r, "fastestLapSpeed", 8, 3).alias("fastest_lap_speed"),
        as_double(r, "fastestLapSpeed").alias("speed_source"),
        *kept,
    )


def race_attributes(dim_race: DataFrame) -> DataFrame:
    return dim_race.select(
        "race_id", "race_key", "series_id", "year", "round", "race_date",
        F.col("name").alias("race_name"), "circuit_key",
    )


def driver_attributes(dim_driver: DataFrame) -> DataFrame:
    return dim_driver.select(
        "driver_id", "driver_key", "forename", "surname",
        F.col("nationality").alias("driver_nationality"),
    )


def constructor_attributes(dim_constructor: DataFrame) -> DataFrame:
    return dim_constructor.select(
        "constructor_id", "constructor_key",
        F.col("name").alias("constructor_name"),
        F.col("nationality").alias("constructor_nationality"),
    )


def status_attributes(dim_status: DataFrame) -> DataFrame:
    return dim_status.select(
        "status_id", "status_key", "status",
        status_category("status").alias("status_category"),
        status_category_bi("status").alias("status_category_bi"),
    )


def driver_team_attributes(entries: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """The attributes of every pair of driver and constructor that enters races together.

    A driver starts many races for a few teams. Rows that look up the pair are shuffled once
    instead of once for each table, and a team that enters every race is no hot key.
    """
    pairs = entries.select("driver_id", "constructor_id").distinct()
    return pairs.join(drivers, "driver_id", "inner").join(constructors, "constructor_id", "inner")


def enrich_results(
    result_rows: DataFrame,
    dim_race: DataFrame,
    dim_driver: DataFrame,
    dim_constructor: DataFrame,
    dim_status: DataFrame,
    by_race: bool = False,
    gathered_by: str | None = None,
) -> DataFrame:
    """Conformed result rows whose race, driver and constructor exist, with their attributes.

    The race join comes first so that a filter on the season reduces the rows
    before the other joins.  Status is a left join: an unknown status keeps
    the row with NULL status columns.

    ``by_race`` is for jobs that read all seasons: it looks up driver and constructor
    together, joins the races last and leaves the rows of a race together. ``gathered_by``
    brings the rows of a value together before the texts of small lookups make them wider.
    """
    races, drivers, constructors = race_attributes(dim_race), driver_attributes(dim_driver), constructor_attributes(dim_constructor)
    if by_race:
        entered = driver_team_attributes(result_rows, drivers, constructors)
        rows = result_rows.join(entered, ["driver_id", "constructor_id"], "inner")
        rows = rows.repartition("race_id").join(races, "race_id", "inner")
    else:
        rows = result_rows.join(races, "race_id", "inner").join(drivers, "driver_id", "inner").join(constructors, "constructor_id", "inner")
    if gathered_by:
        rows = rows.hint("rebalance", gathered_by)
    return rows.join(F.broadcast(status_attributes(dim_status)), "status_id", "left")


def conform_qualifying_rows(qualifying: DataFrame) -> DataFrame:
    q = qualifying
    cols = [
        as_long(q, "qualifyId").alias("qualify_id"),
        as_long(q, "raceId").alias("race_id"),
        as_long(q, "driverId").alias("driver_id"),
        as_long(q, "constructorId").alias("constructor_id"),
        as_int(q, "position").alias("position"),
    ]
    for s in ("q1", "q2", "q3"):
        cols.append(as_text(q, s).alias(f"{s}_text"))
    for s in ("q1", "q2", "q3"):
        cols.append(lap_time_ms(q[s]).alias(f"{s}_ms"))
    return q.select(cols)


def enrich_qualifying(
    qualifying_rows: DataFrame, dim_race: DataFrame, dim_driver: DataFrame, dim_constructor: DataFrame
) -> DataFrame:
    return (
        qualifying_rows
        .join(dim_race.select("race_id", "race_key"), "race_id", "inner")
        .join(dim_driver.select("driver_id", "driver_key"), "driver_id", "inner")
        .join(dim_constructor.select("constructor_id", "constructor_key"), "constructor_id", "inner")
    )


def load_fact_race_results(enriched_results: DataFrame, cuts=None) -> DataFrame:
    """Published shape of the results fact, keyed 1..n by result id."""
    cols = [c for c in FACT_RESULT_COLUMNS if c != "result_key"]
    return dense_keys(enriched_results.select(cols), "result_id", "result_key", "long", cuts=cuts)


def load_fact_qualifying(enriched_qualifying: DataFrame, cuts=None) -> DataFrame:
    cols = [c for c in FACT_QUALIFYING_COLUMNS if c != "qualify_key"]
    return dense_keys(enriched_qualifying.select(cols), "qualify_id", "qualify_key", "long", cuts=cuts)


# ----------------------------------------------------------------- warehouse

def _ids(df: DataFrame, source: str, name: str) -> DataFrame:
    return df.select(as_long(df, source).alias(name))


def fact_cuts(raw: RawTables) -> dict[str, list[int]]:
    """Ids that cut the two facts into even buckets, gathered together.

    Facts are cut by the raw ids: a superset of the kept rows, which is
    all that even buckets need, without running the key joins.
    """
    return key_cuts({
        "fact_race_results": (_ids(raw["results"], "resultId", "result_id"), "result_id"),
        "fact_qualifying": (_ids(raw["qualifying"], "qualifyId", "qualify_id"), "qualify_id"),
    })


@dataclass
class Warehouse:
    """The conformed warehouse of one delivery, as lazy DataFrames."""

    raw: RawTables
    dim_driver: DataFrame
    dim_constructor: DataFrame
    dim_circuit: DataFrame
    dim_status: DataFrame
    dim_race: DataFrame
    cuts: dict | None = None

    @classmethod
    def from_raw(cls, raw: RawTables) -> "Warehouse":
        """Key the five dimensions; the ids that cut them into buckets are gathered in a single job."""
        conformed = {
            "dim_driver": (conform_drivers(raw["drivers"]), "driver_id"),
            "dim_constructor": (conform_constructors(raw["constructors"]), "constructor_id"),
            "dim_circuit": (conform_circuits(raw["circuits"]), "circuit_id"),
            "dim_status": (conform_status(raw["status_codes"]), "status_id"),
            "dim_race": (raw["races"].select(as_long(raw["races"], "raceId").alias("race_id")), "race_id"),
        }
        cuts = key_cuts(conformed)

        def keyed(name: str, df: DataFrame) -> DataFrame:
            return dense_keys(df, NATURAL_IDS[name], SURROGATE_KEYS[name], cuts=cuts[name])

        dim_circuit = keyed("dim_circuit", conformed["dim_circuit"][0])
        return cls(
            raw=raw,
            dim_driver=keyed("dim_driver", conformed["dim_driver"][0]),
            dim_constructor=keyed("dim_constructor", conformed["dim_constructor"][0]),
            dim_circuit=dim_circuit,
            dim_status=keyed("dim_status", conformed["dim_status"][0]),
            dim_race=keyed("dim_race", conform_races(raw["races"], dim_circuit)),
            cuts=cuts,
        )

    @classmethod
    def of_delivery(cls, raw: RawTables) -> "Warehouse":
        """The same warehouse with its dimensions keyed once per session, whatever number of jobs read it.

        The first job stores them in the checkpoint folder, under a tag of the delivered files; a
        changed file gives a new tag.
        """
        spark = raw.spark
        tag = file_state(spark, [raw.path(name) for name in DIMENSION_SOURCES])
        store = Store(spark, f"{checkpoint_root(spark)}/keyed_dimensions/{KEYED_LAYOUT}-{tag}")
        if not store.current_versions():
            conformed = cls.from_raw(raw)
            return conformed.with_dimensions(store.publish(conformed.dimensions()))
        return cls(raw=raw, **{name: store.read(name) for name in DIMENSIONS})

    def results(self, by_race: bool = False, gathered_by: str | None = None) -> DataFrame:
        """Matched result rows with all dimension attributes (see ``enrich_results``)."""
        return enrich_results(
            conform_result_rows(self.raw["results"]),
            self.dim_race, self.dim_driver, self.dim_constructor, self.dim_status, by_race, gathered_by,
        )

    def qualifying(self) -> DataFrame:
        return enrich_qualifying(
            conform_qualifying_rows(self.raw["qualifying"]),
            self.dim_race, self.dim_driver, self.dim_constructor,
        )

    def _cuts(self, name: str):
        """Ids that cut a table into even buckets; the two facts' are gathered together on first use.

        Queries that never read fact keys never pay for this scan.
        """
        self.cuts = self.cuts or {}
        if name in FACTS and name not in self.cuts:
            self.cuts.update(fact_cuts(self.raw))
        return self.cuts.get(name)

    def fact_race_results(self) -> DataFrame:
        return load_fact_race_results(self.results(), self._cuts("fact_race_results"))

    def fact_qualifying(self) -> DataFrame:
        return load_fact_qualifying(self.qualifying(), self._cuts("fact_qualifying"))

    def with_dimensions(self, staged: dict[str, DataFrame]) -> "Warehouse":
        """The same delivery with its dimensions read from staged tables."""
        return replace(self, **{name: staged[name] for name in TABLES if name not in FACTS})

    def dimensions(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLES if name not in FACTS}

    def facts(self) -> dict[str, DataFrame]:
        return {"fact_race_results": self.fact_race_results(), "fact_qualifying": self.fact_qualifying()}

    def tables(self) -> dict[str, DataFrame]:
        return self.dimensions() | self.facts()


@dataclass
class PublishedWarehouse:
    """The tables that a store currently publishes, joined the way the conformed ones are."""

    store: Store

    @property
    def dim_circuit(self) -> DataFrame:
        return self.store.read("dim_circuit")

    def results(self) -> DataFrame:
        """Published result rows with all dimension attributes."""
        read = self.store.read
        return (
            read("fact_race_results")
            .join(race_attributes(read("dim_race")), "race_key", "inner")
            .join(driver_attributes(read("dim_driver")), "driver_key", "inner")
            .join(constructor_attributes(read("dim_constructor")), "constructor_key", "inner")
            .join(F.broadcast(status_attributes(read("dim_status"))), "status_key", "left")
        )
