"""The network of inventors who invented together: who stands out, and who has several ids.

Pairs of inventors are made inside each patent, so they grow with the square of a team,
not with an inventor's number of patents. Ids are replaced by numbers in their order, since
every pass moves all pairs again; results name the ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlake.operators.graph import connected_components
from grantlake.operators.sentinels import UNKNOWN, UNKNOWN_ID
from grantlake.plans.tables import CleanTables
from grantlake.plans.trends import LOWER, UPPER
from grantlake.sources.storage import work_root

# Share of an inventor's standing that comes from the coinventors; the rest is equal for all.
DAMPING = 0.85


def _numbered_teams(t: CleanTables) -> tuple[DataFrame, DataFrame]:
    """``(patent_id, inventor)`` with a number for every known inventor, and ``(inventor, inventor_id)``.

    A greater number stands for a greater id. Teams are dealt by patent, so pairs are made without moving them again.
    """
    work_root(t.patent_inventor.sparkSession)
    teams = t.patent_inventor.where(F.col("rel_id") != UNKNOWN_ID).select("patent_id", F.col("rel_id").alias("inventor_id"))
    ids = teams.select("inventor_id").distinct().orderBy("inventor_id").select(F.monotonically_increasing_id().alias("inventor"), "inventor_id").checkpoint()
    return teams.join(ids, "inventor_id").select("patent_id", "inventor").repartition("patent_id").distinct(), ids


def coinventors(teams: DataFrame) -> DataFrame:
    """``(inventor, other)`` once for every two inventors of a common patent, in both directions."""
    return teams.join(teams.withColumnRenamed("inventor", "other"), "patent_id").where("other != inventor").select("inventor", "other").distinct()


def inventor_network_rank(t: CleanTables, tolerance: float = 1e-5) -> DataFrame:
    """Each inventor's standing: an equal base plus a share of the standing of every coinventor.

    Scores add up to 1 and each is within ``tolerance`` of the solution, relative to its own
    size: an inventor's score is a sum of what the bases pass on, so once no equation is off by
    more than ``tolerance`` bases, no score is off by more than that part of itself. Links have no
    direction, so Chebyshev steps apply, which need about a third of the plain repetitions.
    Inventors without a coinventor are left out.
    """
    teams, ids = _numbered_teams(t)
    links = coinventors(teams).checkpoint()
    people = links.groupBy("inventor").agg(F.count(F.lit(1)).alias("coinventor_count")).checkpoint()
    n = people.count()
    base = (1 - DAMPING) / n if n else 0.0
    state = people.select("inventor", "coinventor_count", F.lit(1 / n if n else 0.0).alias("score"), F.lit(0.0).alias("earlier"))
    weight = 1.0
    step = 0
    while n:
        passed = state.select(F.col("inventor").alias("other"), (F.col("score") / F.col("coinventor_count")).alias("part"))
        received = links.join(passed, "other").groupBy("inventor").agg(F.sum("part").alias("received"))
        # "solved" is what the equation gives for the present scores.
        state = state.join(received, "inventor").withColumn("solved", F.lit(base) + F.lit(DAMPING) * F.col("received")).drop("received").checkpoint()
        if state.agg(F.max(F.abs(F.col("solved") - F.col("score")))).first()[0] <= tolerance * base:
            break
        step += 1
        weight = 1.0 if step == 1 else 1 / (1 - DAMPING**2 * weight / (2 if step == 2 else 4))
        following = F.col("earlier") + F.lit(weight) * (F.col("solved") - F.col("earlier"))
        state = state.select("inventor", "coinventor_count", following.alias("score"), F.col("score").alias("earlier"))
    return state.join(ids, "inventor").select("inventor_id", "coinventor_count", "score")


def merge_split_inventors(t: CleanTables) -> DataFrame:
    """``(inventor_id, person_id)``: ids of one person share the smallest of them.

    Two ids are one person when their names agree, apart from the case of A-Z, and a coinventor of
    the one is also a coinventor of the other or the same person as one. Persons found in one
    pass can reveal more in the next, so passes repeat until the number of persons stays.
    """
    teams, numbers = _numbered_teams(t)
    ids = t.inventors.where("inventor_id IS NOT NULL").select("inventor_id", F.translate("name", UPPER, LOWER).alias("name"))
    # Ids without a patent have no coinventor and stay as they are.
    people = ids.where(F.col("name") != UNKNOWN.lower()).join(numbers, "inventor_id").select("inventor", "name")
    namesakes = people.groupBy("name").agg(F.count(F.lit(1)).alias("ids"), F.min("inventor").alias("namesake")).where("ids > 1")
    seen = people.join(namesakes, "name").select("inventor", "namesake").join(coinventors(teams), "inventor").checkpoint()
    persons, merged = None, 0
    while True:
        rows = seen.withColumnRenamed("other", "met")
        if persons is not None:
            rows = seen.join(persons.select(F.col("id").alias("other"), "component"), "other", "left").select(
                "inventor", "namesake", F.coalesce("component", "other").alias("met")
            )
        # Repeated rows give the same links, so rows move once, to those who met the same person.
        first = F.min("inventor").over(Window.partitionBy("namesake", "met"))
        links = rows.select("inventor", first.alias("first")).where("inventor != first").distinct()
        found = connected_components(links).where("id != component").checkpoint()
        now = found.count()
        if now == merged:
            break
        persons, merged = found, now
    ids = ids.select("inventor_id")
    if persons is None:
        return ids.withColumn("person_id", F.col("inventor_id"))
    named = persons.join(numbers.select(F.col("inventor").alias("id"), "inventor_id"), "id").join(
        numbers.select(F.col("inventor").alias("component"), F.col("inventor_id").alias("person_id")), "component"
    )
    return ids.join(named.select("inventor_id", "person_id"), "inventor_id", "left").select("inventor_id", F.coalesce("person_id", "inventor_id").alias("person_id"))
