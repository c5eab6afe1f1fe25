"""Links between drivers and misspelled names of the career source. All names are made up."""

import random
import unicodedata

from pyspark.sql import functions as F

from paddock.plans.career_links import career_link_candidates, near_names
from tests.builders import frame


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def damaged(rng, name, times):
    letters = list(name)
    for _ in range(times):
        at, kind = rng.randrange(len(letters) + 1), rng.randrange(3)
        letters[at : at + (kind > 0)] = [] if kind == 1 else [rng.choice("aeiouxé")]
    return "".join(letters)


def test_no_near_name_is_missed(spark):
    rng = random.Random(4)
    names = {"".join(rng.choices("abcdé ", k=rng.randint(1, 12))) for _ in range(150)}
    loose = {damaged(rng, name, rng.randint(0, 4)) or "a" for name in names}
    one, other = (spark.createDataFrame([(n,) for n in sorted(group)], f"{column} string") for group, column in ((loose, "loose"), (names, "name")))
    for most in (0, 1, 3):
        got = {tuple(r) for r in near_names(one, other, most).select("loose", "name", "distance").collect()}
        assert got == {(a, b, edits(a, b)) for a in loose for b in names if edits(a, b) <= most}


def test_only_names_that_fit_each_other_are_linked(spark):
    drivers = spark.createDataFrame([
        (1, "Orla", "Brandt"), (2, "Émile", "Okoro"), (3, "Tess", "Vance"), (4, "Tess", "Vanse"),
        (5, "Nils", "Haugen"), (6, "Rita", "Solberg"), (7, "Rita", "Solberg"), (8, "Ugo", "Marchetti"), (9, None, "Lone"),
    ], "driver_id long, forename string, surname string")
    careers = ["  ORLA   Brant ", "  ORLA   Brant ", unicodedata.normalize("NFD", "Emile Okoro"), "Tess Vanze", "Nils Haugen",
               "Nils Haugn", "Rita Solber", "Ugo Marcheti", "Ugo Marchett", "Somebody Else", None]
    table = frame(spark, "driver_careers", [{"Driver": name, "Nationality": "Invented"} for name in careers])
    got = {(r["career_name"], r["driver_id"]): (r["distance"], r["linked"]) for r in career_link_candidates(drivers, table).collect()}
    assert got == {
        ("orla brant", 1): (1, True), ("emile okoro", 2): (1, True),
        ("tess vanze", 3): (1, False), ("tess vanze", 4): (1, False),  # two drivers are as near
        ("nils haugn", 5): (1, False),  # the driver has a career row already
        ("rita solber", 6): (1, False), ("rita solber", 7): (1, False),
        ("ugo marcheti", 8): (1, False), ("ugo marchett", 8): (1, False),  # two names are as near
    }
    two_rows = table.unionByName(table.where("Driver like '%ORLA%'").withColumn("Seasons", F.lit(9).cast("long")))
    assert not career_link_candidates(drivers, two_rows).where("driver_id = 1 and linked").count()
