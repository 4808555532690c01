"""How technology, ownership and teamwork change over the years.

Every count is taken from rows that are combined before they are shuffled, so a very
common word, country or company is spread over many tasks until its count is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlake.functions.dates import grant_year, parse_grant_date
from grantlake.functions.missing import null_if_missing
from grantlake.operators.builders_sql import grant_date, nz, with_clean
from grantlake.operators.sentinels import NO_ABSTRACT, UNKNOWN, UNKNOWN_ID
from grantlake.plans.tables import CleanTables
from grantlake.sources.columns import COMPANY_ID_PREFIX, latest_version_column

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def inventor_company_moves(t: CleanTables) -> DataFrame:
    """How many inventors left one company for another, per pair of companies.

    An inventor's employers on a grant date are the owners of the patents granted that
    day. From one such date to the next the inventor moves from every company that is
    only among the first employers to every one that is only among the second.
    """
    dated = t.dated_patents.where("filing_date IS NOT NULL").select("patent_id", "filing_date")
    inventors = t.inventor_links.where(F.col("rel_id") != UNKNOWN_ID).select("patent_id", F.col("rel_id").alias("inventor_id"))
    owners = t.company_links.where(F.col("company_id") != UNKNOWN_ID).select("patent_id", "company_id")
    employed = inventors.join(dated, "patent_id").join(owners, "patent_id")
    # A set per inventor and day: no larger than the owners of one day's patents.
    days = employed.groupBy("inventor_id", "filing_date").agg(F.collect_set("company_id").alias("here"))
    following = F.lead("here").over(Window.partitionBy("inventor_id").orderBy("filing_date"))
    steps = days.withColumn("next", following).where("next IS NOT NULL AND here != next")
    moves = steps.select("inventor_id", F.explode(F.array_except("here", "next")).alias("from_company_id"), F.array_except("next", "here").alias("to")).select(
        "inventor_id", "from_company_id", F.explode("to").alias("to_company_id")
    )
    per_inventor = moves.groupBy("from_company_id", "to_company_id", "inventor_id").agg(F.count(F.lit(1)).alias("moves"))
    return per_inventor.groupBy("from_company_id", "to_company_id").agg(F.sum("moves").alias("move_count"), F.count(F.lit(1)).alias("inventor_count"))


def text_terms(*texts: Column) -> Column:
    """Distinct terms of the texts: unbroken runs of the letters A-Z, in lower case."""
    whole = F.translate(F.concat_ws(" ", *texts), UPPER, LOWER)
    return F.array_distinct(F.regexp_extract_all(whole, F.lit("[a-z]+"), F.lit(0)))


def term_trends_per_year(t: CleanTables) -> DataFrame:
    """Patents of each grant year that use a term in title or abstract, and their share of the year in percent."""
    patents = t.patents.where("year IS NOT NULL")
    abstract = F.nullif("abstract", F.lit(NO_ABSTRACT))
    counts = patents.select("year", F.explode(text_terms(F.col("title"), abstract)).alias("term")).groupBy("term", "year").agg(F.count(F.lit(1)).alias("patent_count"))
    years = t.dated_patents.where("year IS NOT NULL").groupBy("year").agg(F.count(F.lit(1)).alias("patents"))
    return counts.join(F.broadcast(years), "year").select(  # one row per grant year
        "term", "year", "patent_count", (F.col("patent_count") * 100 / F.col("patents")).alias("share_percent")
    )


def grant_lag_by_year(patents: DataFrame, applications: DataFrame) -> DataFrame:
    """Days from application to grant per grant year and patent type: exact median and 90th percentile.

    Takes raw ``patents`` (patent_id, patent_type, patent_date) and ``applications``
    (patent_id, filing_date). The percentiles are read off a running sum over the number
    of patents per day count, so no group's patents are gathered or sorted.
    """
    granted = patents.select("patent_id", "patent_type", parse_grant_date("patent_date").alias("granted")).where("granted IS NOT NULL")
    filed = applications.select("patent_id", parse_grant_date("filing_date").alias("filed")).where("filed IS NOT NULL")
    pairs = granted.join(filed, "patent_id").where("granted >= filed")
    group = ["year", "patent_type"]
    days = pairs.select(grant_year("granted").alias("year"), "patent_type", F.date_diff("granted", "filed").cast("long").alias("days"))
    histogram = days.groupBy(*group, "days").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*group)
    summed = histogram.withColumn("up_to", F.sum("n").over(whole.orderBy("days"))).withColumn("patent_count", F.sum("n").over(whole))

    def at(place: str) -> Column:
        """The value at a place, counted from 1, in ascending order."""
        return F.min(F.when(F.expr(f"up_to >= {place}"), F.col("days")))

    middle = (at("(patent_count + 1) div 2") + at("patent_count div 2 + 1")) / 2
    return summed.groupBy(*group).agg(
        F.max("patent_count").alias("patent_count"), middle.alias("median_days"), F.min(F.when(F.expr("10 * up_to >= 9 * patent_count"), F.col("days"))).alias("p90_days")
    )


def country_coinvention_per_year(t: CleanTables) -> DataFrame:
    """Patents per grant year with inventors from both countries of a pair.

    Pairs are made inside each patent, from its set of countries.
    """
    country = F.translate(F.trim("country"), LOWER, UPPER)
    homes = t.inventors.where(F.col("country") != UNKNOWN).select(F.col("inventor_id").alias("rel_id"), country.alias("country")).where("country != ''")
    years = t.dated_patents.where("year IS NOT NULL").select("patent_id", "year")
    found = t.inventor_links.join(homes, "rel_id").groupBy("patent_id").agg(F.array_sort(F.collect_set("country")).alias("countries")).where("size(countries) > 1")
    first = found.join(years, "patent_id").select("year", "countries", F.posexplode("countries").alias("at", "country_a"))
    pairs = first.select("country_a", F.explode(F.expr("slice(countries, at + 2, size(countries))")).alias("country_b"), "year")
    return pairs.groupBy("country_a", "country_b", "year").agg(F.count(F.lit(1)).alias("patent_count"))


def company_id_crosswalk(assignee_links: DataFrame) -> DataFrame:
    """Which newest company ids the owner slots of each older id have, per older release.

    ``share`` is the fraction of the old id's slots; a slot without a newest id has NULL.
    Ids that were merged share a ``new_id``; ids that were split have several.
    """
    newest = latest_version_column(assignee_links)
    older = [c for c in assignee_links.columns if c.startswith(COMPANY_ID_PREFIX) and c != newest]
    slots = assignee_links.select("patent_id", "assignee_sequence", newest, *older).distinct()
    ids = F.array(*[F.struct(F.lit(c.removeprefix(COMPANY_ID_PREFIX)).alias("release"), null_if_missing(c).alias("old_id")) for c in older])
    rows = slots.select(F.explode(ids).alias("old"), null_if_missing(newest).alias("new_id")).select("old.*", "new_id").where("old_id IS NOT NULL")
    counts = rows.groupBy("release", "old_id", "new_id").agg(F.count(F.lit(1)).alias("slot_count"))
    return counts.withColumn("share", F.col("slot_count") / F.sum("slot_count").over(Window.partitionBy("release", "old_id")))


INVENTOR_COMPANY_MOVES_SQL = with_clean(
    """SELECT a.company_id AS from_company_id, b.company_id AS to_company_id, count(*) AS move_count, count(DISTINCT a.rel_id) AS inventor_count
  FROM (SELECT rel_id, company_id, d, dense_rank() OVER (PARTITION BY rel_id ORDER BY d) AS n FROM employed) a
  JOIN (SELECT rel_id, company_id, d, dense_rank() OVER (PARTITION BY rel_id ORDER BY d) AS n FROM employed) b ON b.rel_id = a.rel_id AND b.n = a.n + 1
  WHERE NOT EXISTS (SELECT 1 FROM employed e WHERE e.rel_id = a.rel_id AND e.d = b.d AND e.company_id = a.company_id)
    AND NOT EXISTS (SELECT 1 FROM employed e WHERE e.rel_id = a.rel_id AND e.d = a.d AND e.company_id = b.company_id)
  GROUP BY ALL""".replace(
        "employed",
        """(SELECT DISTINCT i.rel_id, c.company_id, p.filing_date AS d FROM patent_inventor i JOIN patent_assignee c ON c.patent_id = i.patent_id
    JOIN patents p ON p.patent_id = i.patent_id WHERE i.rel_id <> 'UNKNOWN' AND c.company_id <> 'UNKNOWN' AND p.filing_date IS NOT NULL)""",
    )
)

TERM_TRENDS_PER_YEAR_SQL = with_clean(
    """SELECT term, year, count(*) AS patent_count, count(*) * 100 / any_value(total)::DOUBLE AS share_percent
  FROM (SELECT DISTINCT patent_id, year, total, unnest(regexp_extract_all(
          translate(coalesce(title, '') || '|' || CASE WHEN abstract = 'No abstract available' THEN '' ELSE abstract END,
                    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z]+')) AS term
        FROM (SELECT *, count(*) OVER (PARTITION BY year) AS total FROM patents WHERE year IS NOT NULL))
  GROUP BY term, year"""
)

GRANT_LAG_BY_YEAR_SQL = f"""SELECT CAST(year(g) AS INTEGER) AS year, patent_type, count(*) AS patent_count,
    median(g - f)::DOUBLE AS median_days, quantile_disc(g - f, 0.9)::BIGINT AS p90_days
  FROM (SELECT patent_type, {grant_date('patent_date')} AS g, {grant_date('a.filing_date')} AS f
        FROM patent_records p JOIN applications a ON a.patent_id = p.patent_id)
  WHERE g >= f GROUP BY ALL"""

COUNTRY_COINVENTION_PER_YEAR_SQL = with_clean(
    """SELECT a.c AS country_a, b.c AS country_b, a.year, count(DISTINCT a.patent_id) AS patent_count
  FROM homes a JOIN homes b ON b.patent_id = a.patent_id AND a.c < b.c GROUP BY ALL""".replace(
        "homes",
        """(SELECT DISTINCT l.patent_id, p.year, translate(trim(i.country, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS c
    FROM patent_inventor l JOIN inventors i ON i.inventor_id = l.rel_id JOIN patents p ON p.patent_id = l.patent_id
    WHERE i.country <> 'Unknown' AND trim(i.country, ' ') <> '' AND p.year IS NOT NULL)""",
    )
)

COMPANY_ID_CROSSWALK_SQL = f"""WITH slots AS (SELECT DISTINCT * FROM assignee_links),
  old AS (SELECT '20240331' AS release, {nz('disamb_assignee_id_20240331')} AS old_id, {nz('disamb_assignee_id_20241231')} AS new_id FROM slots
          UNION ALL SELECT '20230630', {nz('disamb_assignee_id_20230630')}, {nz('disamb_assignee_id_20241231')} FROM slots)
  SELECT release, old_id, new_id, count(*) AS slot_count, count(*) / sum(count(*)) OVER (PARTITION BY release, old_id) AS share
  FROM old WHERE old_id IS NOT NULL GROUP BY release, old_id, new_id"""
