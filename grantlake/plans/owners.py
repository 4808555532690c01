"""Owners that the newest disambiguation release leaves without a company id, and company profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlake.functions.missing import null_if_missing
from grantlake.operators.builders_sql import nz, with_clean
from grantlake.operators.sentinels import UNKNOWN, UNKNOWN_ID
from grantlake.plans.tables import CleanTables
from grantlake.plans.trends import COMPANY_ID_CROSSWALK_SQL, LOWER, UPPER, company_id_crosswalk
from grantlake.sources.columns import COMPANY_ID_PREFIX, latest_version_column
from grantlake.sources.raw import resolve_assignee_names

SLOT = ["patent_id", "assignee_sequence"]


def _most_frequent(counts: DataFrame, keys: list[str], value: str, count: str, out: str) -> DataFrame:
    """Per key the value with the greatest count, the smallest on ties."""
    best = F.min(F.struct((-F.col(count)).alias("less"), F.col(value).alias("value")))
    return counts.groupBy(*keys).agg(best.alias("best")).select(*keys, F.col("best.value").alias(out))


def recover_missing_company_ids(assignee_links: DataFrame, assignee_names: DataFrame) -> DataFrame:
    """A company id for every owner slot without one in the newest release, and where it was found.

    Takes the raw tables. ``release``: an older release names an id whose other slots mostly
    have this id now; newer releases go first. ``spelling``: most slots with the same printed
    organization have this id; case of A-Z, spaces, commas and full stops do not matter.
    ``none``: neither way gives an id.
    """
    newest = latest_version_column(assignee_links)
    older = sorted((c for c in assignee_links.columns if c.startswith(COMPANY_ID_PREFIX) and c != newest), reverse=True)
    slots = assignee_links.select(*SLOT, null_if_missing(newest).alias("known"), *[null_if_missing(c).alias(c) for c in older]).distinct()
    found = slots.where("known IS NULL")
    if older:
        successors = _most_frequent(company_id_crosswalk(assignee_links).where("new_id IS NOT NULL"), ["release", "old_id"], "new_id", "slot_count", "new_id")
        for c in older:
            of_release = successors.where(F.col("release") == c.removeprefix(COMPANY_ID_PREFIX))
            found = found.join(of_release.select(F.col("old_id").alias(c), F.col("new_id").alias(f"now_{c}")), c, "left")
    by_release = F.coalesce(*[F.col(f"now_{c}") for c in older], F.lit(None).cast("string"))

    spelling = F.nullif(F.translate("organization", UPPER + " ,.", LOWER), F.lit(""))
    printed = resolve_assignee_names(assignee_names).select(*SLOT, spelling.alias("spelling")).where("spelling IS NOT NULL").distinct()
    owners = slots.where("known IS NOT NULL").join(printed, SLOT).groupBy("spelling", "known").agg(F.count(F.lit(1)).alias("n"))
    by_spelling = _most_frequent(owners, ["spelling"], "known", "n", "spelled")
    found = found.select(*SLOT, by_release.alias("released")).join(printed, SLOT, "left").join(by_spelling, "spelling", "left")
    source = F.when(F.col("released").isNotNull(), "release").when(F.col("spelled").isNotNull(), "spelling").otherwise("none")
    return found.select(*SLOT, F.coalesce("released", "spelled").alias("company_id"), source.alias("source"))


def links_with_recovered_ids(links: DataFrame, patents: DataFrame, recovered: DataFrame) -> DataFrame:
    """``patent_assignee`` with recovered ids in place of 'UNKNOWN' where there is one.

    ``links`` are resolved owner links, ``recovered`` comes from :func:`recover_missing_company_ids`.
    """
    ids = recovered.where("company_id IS NOT NULL").select(*SLOT, F.col("company_id").alias("recovered_id"))
    known = links.join(patents.select("patent_id").hint("merge"), "patent_id", "left_semi")
    return known.join(ids, SLOT, "left").select("patent_id", F.coalesce("company_id", "recovered_id", F.lit(UNKNOWN_ID)).alias("company_id"))


def _leading(counts: DataFrame, item: str, k: int) -> DataFrame:
    """The ``k`` items with the most patents of each company, with their place from 1.

    The planner cuts every partition to ``k`` rows a company before it shuffles them.
    """
    order = Window.partitionBy("company_id").orderBy(F.col("patents").desc(), F.col(item))
    return counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def _as_list(rows: DataFrame, out: str, *fields: str | Column) -> DataFrame:
    """The rows of each company as one list in the order of their place."""
    ordered = F.sort_array(F.collect_list(F.struct("place", F.struct(*fields).alias("entry"))))
    return rows.groupBy("company_id").agg(F.transform(ordered, lambda x: x["entry"]).alias(out))


def company_profiles(t: CleanTables, names: DataFrame, k: int = 10) -> DataFrame:
    """Every company's patents per year, leading inventors, inventor countries and partners.

    ``names`` holds one name per company id. All counts are of distinct patents; a partner
    is another owner of the same patent. Lists without entries are empty.
    """
    owned = t.patent_assignee.where(F.col("company_id") != UNKNOWN_ID).distinct()
    inventors = t.inventor_links.where(F.col("rel_id") != UNKNOWN_ID).distinct()
    people = t.inventors.select(F.col("inventor_id").alias("rel_id"), "name", "country")
    patents = F.count(F.lit(1)).alias("patents")

    yearly = owned.join(t.dated_patents.select("patent_id", "year"), "patent_id").groupBy("company_id", "year").agg(patents)
    dated = F.when(F.col("year").isNotNull(), F.struct("year", "patents"))
    profile = yearly.groupBy("company_id").agg(F.sum("patents").alias("patent_count"), F.sort_array(F.collect_list(dated)).alias("per_year"))

    top = _leading(owned.join(inventors, "patent_id").groupBy("company_id", "rel_id").agg(patents), "rel_id", k)
    top_inventors = _as_list(top.join(people, "rel_id", "left"), "top_inventors", F.col("rel_id").alias("id"), "name", "patents")

    homes = inventors.join(people.where(F.col("country") != UNKNOWN), "rel_id").select("patent_id", "country").distinct()
    countries = _leading(owned.join(homes, "patent_id").groupBy("company_id", "country").agg(patents), "country", k)
    top_countries = _as_list(countries, "top_countries", "country", "patents")

    other = owned.select("patent_id", F.col("company_id").alias("partner"))
    shared = owned.join(other, "patent_id").where("partner != company_id").groupBy("company_id", "partner").agg(patents)
    partners = _leading(shared, "partner", k).join(names.select(F.col("company_id").alias("partner"), "name"), "partner", "left")
    top_partners = _as_list(partners, "top_partners", F.col("partner").alias("id"), "name", "patents")

    for part in (names.select("company_id", "name"), top_inventors, top_countries, top_partners):
        profile = profile.join(part, "company_id", "left")
    lists = {"top_inventors": "id:string,name:string", "top_countries": "country:string", "top_partners": "id:string,name:string"}
    return profile.select(
        "company_id", "name", "patent_count", "per_year",
        *[F.coalesce(c, F.array().cast(f"array<struct<{fields},patents:bigint>>")).alias(c) for c, fields in lists.items()],
    )


_PLAIN = "nullif(translate(replace(replace(replace({}, ' ', ''), ',', ''), '.', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')"

RECOVER_MISSING_COMPANY_IDS_SQL = f"""WITH crosswalk AS ({COMPANY_ID_CROSSWALK_SQL}),
  successor AS (SELECT * FROM crosswalk WHERE new_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY release, old_id ORDER BY slot_count DESC, new_id) = 1),
  slots AS (SELECT DISTINCT patent_id, assignee_sequence, {nz('disamb_assignee_id_20241231')} AS id, {nz('disamb_assignee_id_20240331')} AS a,
            {nz('disamb_assignee_id_20230630')} AS b FROM assignee_links),
  printed AS (SELECT DISTINCT patent_id, assignee_sequence, {_PLAIN.format(nz('raw_assignee_organization'))} AS s FROM assignee_names),
  spelled AS (SELECT s, id FROM slots JOIN printed USING (patent_id, assignee_sequence) WHERE id IS NOT NULL AND s IS NOT NULL GROUP BY s, id
              QUALIFY row_number() OVER (PARTITION BY s ORDER BY count(*) DESC, id) = 1)
  SELECT x.patent_id, x.assignee_sequence, coalesce(r.new_id, q.new_id, w.id) AS company_id,
    CASE WHEN coalesce(r.new_id, q.new_id) IS NOT NULL THEN 'release' WHEN w.id IS NOT NULL THEN 'spelling' ELSE 'none' END AS source
  FROM slots x LEFT JOIN successor r ON r.release = '20240331' AND r.old_id = x.a LEFT JOIN successor q ON q.release = '20230630' AND q.old_id = x.b
    LEFT JOIN printed p ON p.patent_id = x.patent_id AND p.assignee_sequence = x.assignee_sequence LEFT JOIN spelled w ON w.s = p.s
  WHERE x.id IS NULL"""


def _top_sql(entry: str, item: str, rows: str) -> str:
    return f"""(SELECT company_id, list({entry} ORDER BY n DESC, {item}) AS entries FROM (
      SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY n DESC, {item}) AS place FROM ({rows})) WHERE place <= 10 GROUP BY company_id)"""


_OWNED = "(SELECT DISTINCT * FROM patent_assignee WHERE company_id <> 'UNKNOWN')"
_CANONICAL = """(SELECT company_id, name FROM (SELECT c.company_id, c.name, row_number() OVER (PARTITION BY c.company_id ORDER BY count(s.organization) DESC, c.name) AS place
      FROM companies c LEFT JOIN candidates s ON s.company_id = c.company_id AND s.organization = c.name GROUP BY c.company_id, c.name) WHERE place = 1)"""

COMPANY_PROFILES_SQL = with_clean(
    f"""SELECT o.company_id, any_value(c.name) AS name, count(*) AS patent_count, coalesce(any_value(y.entries), []) AS per_year,
    coalesce(any_value(i.entries), []) AS top_inventors, coalesce(any_value(h.entries), []) AS top_countries, coalesce(any_value(b.entries), []) AS top_partners
  FROM {_OWNED} o LEFT JOIN {_CANONICAL} c ON c.company_id = o.company_id
  LEFT JOIN (SELECT company_id, list({{'year': year, 'patents': n}} ORDER BY year) AS entries FROM (
      SELECT company_id, year, count(*) AS n FROM {_OWNED} JOIN patents USING (patent_id) WHERE year IS NOT NULL GROUP BY ALL) GROUP BY company_id) y ON y.company_id = o.company_id
  LEFT JOIN {_top_sql("{'id': rel_id, 'name': name, 'patents': n}", "rel_id", f'''SELECT x.company_id, l.rel_id, any_value(v.name) AS name, count(DISTINCT x.patent_id) AS n
      FROM {_OWNED} x JOIN patent_inventor l ON l.patent_id = x.patent_id LEFT JOIN inventors v ON v.inventor_id = l.rel_id WHERE l.rel_id <> 'UNKNOWN' GROUP BY ALL''')} i ON i.company_id = o.company_id
  LEFT JOIN {_top_sql("{'country': country, 'patents': n}", "country", f'''SELECT x.company_id, v.country, count(DISTINCT x.patent_id) AS n
      FROM {_OWNED} x JOIN patent_inventor l ON l.patent_id = x.patent_id JOIN inventors v ON v.inventor_id = l.rel_id WHERE v.country <> 'Unknown' GROUP BY ALL''')} h ON h.company_id = o.company_id
  LEFT JOIN {_top_sql("{'id': partner, 'name': name, 'patents': n}", "partner", f'''SELECT x.company_id, z.company_id AS partner, any_value(c.name) AS name, count(*) AS n
      FROM {_OWNED} x JOIN {_OWNED} z ON z.patent_id = x.patent_id AND z.company_id <> x.company_id LEFT JOIN {_CANONICAL} c ON c.company_id = z.company_id GROUP BY ALL''')} b ON b.company_id = o.company_id
  GROUP BY o.company_id"""
)
