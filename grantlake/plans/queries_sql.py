"""Reference SQL (DuckDB dialect) for the named queries, the report, the dashboard and the audits.

Each constant is one statement over the raw tables registered under their
own names, built on the clean-table CTEs of
:mod:`grantlake.operators.builders_sql`.  Tests compare every Spark result
with it.  Ties are broken as the queries define, and integer sums are cast
to BIGINT so the types line up.
"""

from __future__ import annotations

from grantlake.operators.builders_sql import grant_date, nz, with_clean


def _with(extra: str, select: str) -> str:
    return with_clean(f", {extra}\n{select}")


def _with_recursive(extra: str, select: str) -> str:
    return "WITH RECURSIVE" + _with(extra, select)[len("WITH"):]


PATENT_RELATIONSHIPS_VIEW_SQL = with_clean("SELECT * FROM patent_relationships")

PATENTS_PER_YEAR_SQL = with_clean(
    "SELECT year, count(*) AS patent_count FROM patents WHERE year IS NOT NULL GROUP BY year ORDER BY year"
)

_PROLIFIC = """prolific AS (
  SELECT rel_id, count(DISTINCT patent_id) AS n FROM patent_inventor
  WHERE rel_id <> 'UNKNOWN' GROUP BY rel_id HAVING count(DISTINCT patent_id) > 100)"""

PROLIFIC_INVENTORS_BY_COUNTRY_SQL = _with(
    _PROLIFIC,
    """SELECT i.country, count(DISTINCT p.rel_id) AS num_prolific_inventors, CAST(sum(p.n) AS BIGINT) AS total_patents_by_them
    FROM prolific p JOIN inventors i ON i.inventor_id = p.rel_id
    GROUP BY i.country ORDER BY num_prolific_inventors DESC, i.country""",
)

PROLIFIC_SUMMARY_BY_ID_SQL = _with(
    _PROLIFIC,
    """SELECT i.country, count(DISTINCT p.rel_id) AS num_prolific, CAST(sum(p.n) AS BIGINT) AS total_patents
    FROM prolific p JOIN inventors i ON i.inventor_id = p.rel_id
    GROUP BY i.country ORDER BY num_prolific DESC, i.country""",
)

RANK_INVENTORS_BY_NAME_SQL = with_clean(
    """SELECT inventor_name, patent_count, CAST(rank() OVER (ORDER BY patent_count DESC) AS INTEGER) AS rank
    FROM (SELECT i.name AS inventor_name, count(DISTINCT r.patent_id) AS patent_count
          FROM patent_relationships r JOIN inventors i ON i.inventor_id = r.inventor_id
          WHERE r.inventor_id <> 'UNKNOWN' GROUP BY i.name)
    ORDER BY rank, inventor_name"""
)

TOTAL_PATENTS_SQL = with_clean("SELECT count(*) AS total FROM patents")

TOP_K_DISTINCT_PER_GROUP_SQL = with_clean(
    """SELECT company_id, count(DISTINCT patent_id) AS patent_count FROM patent_assignee
    GROUP BY company_id ORDER BY patent_count DESC, company_id LIMIT 10"""
)

_TOP_INV_IDS = """top_ids AS (
  SELECT rel_id, count(DISTINCT patent_id) AS patent_count FROM patent_inventor
  GROUP BY rel_id ORDER BY patent_count DESC, rel_id LIMIT 10)"""

TOP_INVENTORS_BY_ID_SQL = _with(
    _TOP_INV_IDS,
    """SELECT i.name AS inventor_name, t.patent_count
    FROM top_ids t LEFT JOIN inventors i ON i.inventor_id = t.rel_id
    ORDER BY t.patent_count DESC, t.rel_id""",
)

TOP_INVENTORS_NUMBERED_SQL = _with(
    _TOP_INV_IDS,
    """SELECT i.name AS inventor_name, t.patent_count,
           CAST(row_number() OVER (ORDER BY t.patent_count DESC, t.rel_id) AS INTEGER) AS rank
    FROM top_ids t LEFT JOIN inventors i ON i.inventor_id = t.rel_id
    ORDER BY rank""",
)

_TOP_COMP_IDS = """top_ids AS (
  SELECT company_id, count(DISTINCT patent_id) AS patent_count FROM patent_assignee
  GROUP BY company_id ORDER BY patent_count DESC, company_id LIMIT 10)"""

TOP_COMPANIES_BY_ID_SQL = _with(
    _TOP_COMP_IDS,
    """SELECT c.name AS company_name, t.patent_count
    FROM top_ids t LEFT JOIN companies c ON c.company_id = t.company_id
    ORDER BY t.patent_count DESC, t.company_id, c.name NULLS FIRST""",
)

COUNTRY_SHARE_OF_TOTAL_SQL = with_clean(
    """SELECT i.country, count(DISTINCT pi.patent_id) AS patent_count,
           round_even(count(DISTINCT pi.patent_id)::DOUBLE / (SELECT count(*) FROM patents)::DOUBLE * 100.0 * 100.0, 0) / 100.0 AS share_percent
    FROM patent_inventor pi JOIN inventors i ON i.inventor_id = pi.rel_id
    WHERE i.country <> 'Unknown'
    GROUP BY i.country ORDER BY patent_count DESC, i.country LIMIT 10"""
)

YEAR_BOUNDS_SQL = with_clean(
    "SELECT CAST(coalesce(min(year), 1976) AS INTEGER) AS min_year, CAST(coalesce(max(year), 2024) AS INTEGER) AS max_year FROM patents"
)

_FACTS = """facts AS (
  SELECT p.patent_id, p.title, p.year,
         coalesce(i.name, 'Unknown Inventor') AS inventor_name,
         coalesce(c.name, 'Unknown Assignee') AS company_name,
         coalesce(i.country, 'Unknown') AS country
  FROM patents p
  LEFT JOIN patent_inventor pi ON pi.patent_id = p.patent_id
  LEFT JOIN patent_assignee pa ON pa.patent_id = p.patent_id
  LEFT JOIN inventors i ON i.inventor_id = pi.rel_id
  LEFT JOIN companies c ON c.company_id = pa.company_id
  WHERE p.year BETWEEN (SELECT coalesce(min(year), 1976) FROM patents) AND (SELECT coalesce(max(year), 2024) FROM patents))"""

PATENT_FACTS_RANGE_SQL = _with(_FACTS, "SELECT * FROM facts")

RANGE_SUMMARY_METRICS_SQL = _with(
    _FACTS,
    """SELECT count(DISTINCT patent_id) AS total_patents, count(DISTINCT inventor_name) AS unique_inventors,
           count(DISTINCT company_name) AS unique_companies FROM facts""",
)

RANGE_TOP_INVENTORS_SQL = _with(
    _FACTS,
    """SELECT inventor_name, count(DISTINCT patent_id) AS patent_count FROM facts
    WHERE inventor_name <> 'Unknown Inventor'
    GROUP BY inventor_name ORDER BY patent_count DESC, inventor_name LIMIT 10""",
)

RANGE_TOP_COUNTRIES_SQL = _with(
    _FACTS,
    """SELECT country, count(DISTINCT patent_id) AS patent_count FROM facts
    WHERE country <> 'Unknown'
    GROUP BY country ORDER BY patent_count DESC, country LIMIT 10""",
)

RANGE_COUNTRY_SHARE_TEXT_SQL = _with(
    _FACTS
    + """, top AS (
  SELECT country, count(DISTINCT patent_id) AS patent_count FROM facts
  WHERE country <> 'Unknown'
  GROUP BY country ORDER BY patent_count DESC, country LIMIT 10)""",
    """SELECT country AS "Country", patent_count AS "Patents",
           printf('%.1f', round_even(patent_count::DOUBLE / (SELECT sum(patent_count) FROM top)::DOUBLE * 100.0 * 10.0, 0) / 10.0) || '%' AS "Share"
    FROM top ORDER BY patent_count DESC, country""",
)

RANGE_PATENTS_PER_YEAR_SQL = _with(
    _FACTS, "SELECT year, count(DISTINCT patent_id) AS patent_count FROM facts GROUP BY year ORDER BY year"
)

PATENT_FACTS_INNER_RANGE_SQL = with_clean(
    """SELECT p.patent_id, p.title, p.filing_date, p.year, p.abstract, i.name AS inventor_name, c.name AS company_name, i.country
    FROM patents p
    JOIN patent_relationships r ON r.patent_id = p.patent_id
    JOIN inventors i ON i.inventor_id = r.inventor_id
    JOIN companies c ON c.company_id = r.company_id
    WHERE p.year BETWEEN 1976 AND 2024"""
)

DASHBOARD_YEAR_RANGE_SQL = _with(
    _FACTS,
    """SELECT 'metrics' AS panel, 'total_patents' AS label, count(DISTINCT patent_id) AS value FROM facts
    UNION ALL SELECT 'metrics', 'unique_inventors', count(DISTINCT inventor_name) FROM facts
    UNION ALL SELECT 'metrics', 'unique_companies', count(DISTINCT company_name) FROM facts
    UNION ALL SELECT * FROM (SELECT 'top_inventors', inventor_name, count(DISTINCT patent_id) AS n FROM facts
      WHERE inventor_name <> 'Unknown Inventor' GROUP BY inventor_name ORDER BY n DESC, inventor_name LIMIT 10)
    UNION ALL SELECT * FROM (SELECT 'top_countries', country, count(DISTINCT patent_id) AS n FROM facts
      WHERE country <> 'Unknown' GROUP BY country ORDER BY n DESC, country LIMIT 10)
    UNION ALL SELECT 'per_year', CAST(year AS VARCHAR), count(DISTINCT patent_id) FROM facts GROUP BY year""",
)

VALIDATE_PATENT_IDS_SQL = with_clean(
    "SELECT patent_id, count(*) AS occurrences FROM patents GROUP BY patent_id HAVING count(*) > 1"
)

COUNTRY_PATENTS_PER_YEAR_SQL = with_clean(
    """SELECT i.country, p.year, count(DISTINCT pi.patent_id) AS patent_count
    FROM patent_inventor pi JOIN inventors i ON i.inventor_id = pi.rel_id JOIN patents p ON p.patent_id = pi.patent_id
    WHERE i.country <> 'Unknown' AND p.year IS NOT NULL
    GROUP BY i.country, p.year"""
)

COMPANY_PATENTS_PER_YEAR_SQL = with_clean(
    """SELECT pa.company_id, p.year, count(DISTINCT pa.patent_id) AS patent_count
    FROM patent_assignee pa JOIN patents p ON p.patent_id = pa.patent_id
    WHERE pa.company_id <> 'UNKNOWN' AND p.year IS NOT NULL
    GROUP BY pa.company_id, p.year"""
)

INVENTOR_FIRST_LAST_YEAR_SQL = with_clean(
    """SELECT pi.rel_id AS inventor_id, min(p.year) AS first_year, max(p.year) AS last_year,
           count(DISTINCT pi.patent_id) AS patent_count
    FROM patent_inventor pi JOIN patents p ON p.patent_id = pi.patent_id
    WHERE pi.rel_id <> 'UNKNOWN' AND p.year IS NOT NULL
    GROUP BY pi.rel_id"""
)

INVENTOR_NAME_CONFLICTS_SQL = with_clean(
    """SELECT s.inventor_id, s.first_spellings, s.last_spellings, i.name
    FROM (SELECT inventor_id, count(DISTINCT name_first) AS first_spellings, count(DISTINCT name_last) AS last_spellings
          FROM r_inventors WHERE inventor_id IS NOT NULL GROUP BY inventor_id) s
    JOIN inventors i ON i.inventor_id = s.inventor_id
    WHERE s.first_spellings > 1 OR s.last_spellings > 1"""
)

NAMESAKE_INVENTOR_NAMES_SQL = with_clean(
    """SELECT name, count(DISTINCT inventor_id) AS inventor_count FROM inventors
    WHERE inventor_id IS NOT NULL GROUP BY name HAVING count(DISTINCT inventor_id) >= 2"""
)

COMPANY_SPELLING_COUNTS_SQL = with_clean(
    """SELECT company_id, count(*) AS spelling_count FROM companies
    WHERE company_id IS NOT NULL GROUP BY company_id HAVING count(*) >= 2"""
)

LINK_INTEGRITY_AUDIT_SQL = with_clean(
    """SELECT 'patent_inventor' AS source, (SELECT count(*) FROM inventor_rows) AS rows_read,
           (SELECT count(*) FROM patent_inventor) AS rows_kept,
           (SELECT count(*) FROM inventor_rows) - (SELECT count(*) FROM patent_inventor) AS rows_dropped,
           (SELECT count(*) FROM patent_inventor WHERE rel_id = 'UNKNOWN') AS unknown_ids
    UNION ALL
    SELECT 'patent_assignee', (SELECT count(*) FROM assignee_links), (SELECT count(*) FROM patent_assignee),
           (SELECT count(*) FROM assignee_links) - (SELECT count(*) FROM patent_assignee),
           (SELECT count(*) FROM patent_assignee WHERE company_id = 'UNKNOWN')"""
)

YEARLY_TOTAL_RECONCILE_SQL = with_clean(
    """SELECT (SELECT count(*) FROM patents) AS total_patents,
           (SELECT CAST(coalesce(sum(c), 0) AS BIGINT) FROM (SELECT count(*) AS c FROM patents WHERE year IS NOT NULL GROUP BY year)) AS dated_patents,
           (SELECT count(*) FROM patents WHERE year IS NULL) AS undated_patents"""
)

TOP_COMPANIES_CANONICAL_SQL = _with(
    _TOP_COMP_IDS
    + """, canon AS (
  SELECT company_id, organization FROM (
    SELECT company_id, organization,
           row_number() OVER (PARTITION BY company_id ORDER BY count(*) DESC, organization) AS rn
    FROM candidates WHERE company_id IS NOT NULL GROUP BY company_id, organization) WHERE rn = 1),
canon_names AS (
  SELECT ids.company_id, coalesce(c.organization, 'Unknown Assignee') AS name
  FROM (SELECT DISTINCT company_id FROM r_links) ids LEFT JOIN canon c ON c.company_id = ids.company_id)""",
    """SELECT t.company_id, n.name AS company_name, t.patent_count
    FROM top_ids t LEFT JOIN canon_names n ON n.company_id = t.company_id
    ORDER BY t.patent_count DESC, t.company_id""",
)

QUARANTINE_BAD_PATENT_DATES_SQL = with_clean(
    f"""SELECT patent_id, patent_date FROM patent_records
    WHERE {nz('patent_date')} IS NOT NULL AND {grant_date('patent_date')} IS NULL"""
)

_REPORT_LISTS = (
    _TOP_INV_IDS.replace("top_ids", "top_inv")
    + ",\n"
    + _TOP_COMP_IDS.replace("top_ids", "top_comp")
    + """,
inv_rows AS (
  SELECT i.name, t.patent_count, row_number() OVER (ORDER BY t.patent_count DESC, t.rel_id) AS pos
  FROM top_inv t LEFT JOIN inventors i ON i.inventor_id = t.rel_id),
comp_rows AS (
  SELECT c.name, t.patent_count,
         row_number() OVER (ORDER BY t.patent_count DESC, t.company_id, c.name NULLS FIRST) AS pos
  FROM top_comp t LEFT JOIN companies c ON c.company_id = t.company_id),
ctry_rows AS (
  SELECT country, round_even(n::DOUBLE / (SELECT count(*) FROM patents)::DOUBLE * 100.0 * 100.0, 0) / 100.0 AS share,
         row_number() OVER (ORDER BY n DESC, country) AS pos
  FROM (SELECT i.country, count(DISTINCT pi.patent_id) AS n
        FROM patent_inventor pi JOIN inventors i ON i.inventor_id = pi.rel_id
        WHERE i.country <> 'Unknown' GROUP BY i.country))"""
)

REPORT_DOCUMENT_SQL = _with(
    _REPORT_LISTS,
    """SELECT (SELECT count(*) FROM patents) AS total_patents,
      coalesce((SELECT list({'name': name, 'patents': patent_count} ORDER BY pos) FROM inv_rows WHERE pos <= 10), []) AS top_inventors,
      coalesce((SELECT list({'name': name, 'patents': patent_count} ORDER BY pos) FROM comp_rows WHERE pos <= 10), []) AS top_companies,
      coalesce((SELECT list({'country': country, 'share': share} ORDER BY pos) FROM ctry_rows WHERE pos <= 10), []) AS top_countries""",
)
EXPORT_REPORT_JSON_SQL = REPORT_DOCUMENT_SQL

WRITE_READ_TABLE_SQL = with_clean("SELECT * FROM patents UNION ALL SELECT * FROM patents")

EXPORT_CLEAN_CSV_SQL = with_clean(
    """SELECT 'clean_patents.csv' AS file_name, count(*) AS row_count FROM patents
    UNION ALL SELECT 'clean_inventors.csv', count(*) FROM inventors
    UNION ALL SELECT 'clean_companies.csv', count(*) FROM companies"""
)

WRITE_PATENTS_BY_YEAR_SQL = with_clean("SELECT year, count(*) AS row_count FROM patents GROUP BY year")

REPORT_EXPORT_SQL = _with(
    _TOP_INV_IDS + ",\n" + _TOP_COMP_IDS.replace("top_ids", "top_comp"),
    """SELECT 'top_inventors.csv' AS file_name, count(*) AS row_count FROM top_ids
    UNION ALL SELECT 'top_companies.csv', count(*) FROM top_comp t LEFT JOIN companies c ON c.company_id = t.company_id
    UNION ALL SELECT 'country_trends.csv', count(DISTINCT year) FROM patents WHERE year IS NOT NULL
    UNION ALL SELECT 'patent_report.json', 1""",
)

COMPANY_SPELLING_COMPONENTS_SQL = _with_recursive(
    """pairs AS (
  SELECT DISTINCT a.company_id AS a, b.company_id AS b
  FROM (SELECT DISTINCT company_id, organization FROM candidates WHERE company_id IS NOT NULL) a
  JOIN (SELECT DISTINCT company_id, organization FROM candidates WHERE company_id IS NOT NULL) b
    ON a.organization = b.organization),
reach AS (
  SELECT a, b FROM pairs
  UNION
  SELECT r.a, p.b FROM reach r JOIN pairs p ON p.a = r.b)""",
    "SELECT a AS company_id, min(b) AS component_id FROM reach GROUP BY a",
)
