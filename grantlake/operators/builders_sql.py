"""Reference SQL (DuckDB dialect) for the clean tables, written straight from their definitions.

Each constant is one SELECT over the raw tables registered under their own
names.  The tests run it in DuckDB and compare with the Spark result; it is
an independent statement of what each builder returns, not used by the jobs.
"""

from __future__ import annotations

from grantlake.functions.missing import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def nz(expr: str) -> str:
    """SQL: NULL when the value is a missing token."""
    return f"(CASE WHEN {expr} IN ({_TOKENS}) THEN NULL ELSE {expr} END)"


def grant_date(expr: str) -> str:
    """SQL: parsed grant date of raw text, NULL when it does not parse or is out of range."""
    s = f"regexp_replace({nz(expr)}, '^\\s+|\\s+$', '', 'g')"
    d = f"try_strptime(substr({s}, 1, 10), '%Y-%m-%d')::DATE"
    pattern = r"\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?"
    return (
        f"(CASE WHEN regexp_full_match({s}, '{pattern}') "
        f"AND {d} BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' THEN {d} END)"
    )


def display_name(first: str, last: str) -> str:
    """SQL: first + ' ' + last, NULL parts as '', spaces trimmed, 'Unknown' when empty."""
    return f"coalesce(nullif(trim(coalesce({first}, '') || ' ' || coalesce({last}, '')), ''), 'Unknown')"


# Raw inputs with missing tokens as NULL, one CTE per raw table.
RAW_CTES = f"""
r_patents AS (
  SELECT patent_id, {nz('patent_title')} AS title, {nz('patent_date')} AS patent_date FROM patent_records),
r_abstracts AS (
  SELECT patent_id, {nz('patent_abstract')} AS abstract FROM patent_abstracts),
r_inventors AS (
  SELECT patent_id, inventor_sequence, {nz('inventor_id')} AS inventor_id,
         {nz('disambig_inventor_name_first')} AS name_first, {nz('disambig_inventor_name_last')} AS name_last,
         {nz('location_id')} AS location_id FROM inventor_rows),
r_locations AS (
  SELECT location_id, {nz('disambig_country')} AS country FROM locations),
r_links AS (
  SELECT patent_id, assignee_sequence, {nz('disamb_assignee_id_20241231')} AS company_id FROM assignee_links),
r_names AS (
  SELECT patent_id, assignee_sequence, {nz('raw_assignee_organization')} AS organization FROM assignee_names)
"""

# The five clean tables and the relationship view, as CTEs over RAW_CTES.
CLEAN_CTES = f"""
patents AS (
  SELECT p.patent_id, p.title, {grant_date('p.patent_date')} AS filing_date,
         CAST(year({grant_date('p.patent_date')}) AS INTEGER) AS year,
         coalesce(a.abstract, 'No abstract available') AS abstract
  FROM r_patents p LEFT JOIN r_abstracts a ON a.patent_id = p.patent_id),
inventors AS (
  SELECT i.inventor_id, {display_name('max(i.name_first)', 'max(i.name_last)')} AS name,
         coalesce(max(l.country), 'Unknown') AS country
  FROM r_inventors i LEFT JOIN r_locations l ON l.location_id = i.location_id
  GROUP BY i.inventor_id),
candidates AS (
  SELECT l.company_id, n.organization
  FROM r_links l JOIN r_names n ON n.patent_id = l.patent_id AND n.assignee_sequence = l.assignee_sequence
  WHERE n.organization IS NOT NULL),
companies AS (
  SELECT DISTINCT ids.company_id, coalesce(s.organization, 'Unknown Assignee') AS name
  FROM (SELECT DISTINCT company_id FROM r_links) ids
  LEFT JOIN (SELECT DISTINCT company_id, organization FROM candidates WHERE company_id IS NOT NULL) s
    ON s.company_id = ids.company_id),
patent_inventor AS (
  SELECT patent_id, coalesce(inventor_id, 'UNKNOWN') AS rel_id FROM r_inventors
  WHERE patent_id IN (SELECT patent_id FROM patent_records)),
patent_assignee AS (
  SELECT patent_id, coalesce(company_id, 'UNKNOWN') AS company_id FROM r_links
  WHERE patent_id IN (SELECT patent_id FROM patent_records)),
patent_relationships AS (
  SELECT pi.patent_id, pi.rel_id AS inventor_id, pa.company_id
  FROM patent_inventor pi LEFT JOIN patent_assignee pa ON pa.patent_id = pi.patent_id)
"""


def with_clean(select: str) -> str:
    """A full statement: the raw and clean CTEs followed by ``select``."""
    return f"WITH {RAW_CTES.strip()},\n{CLEAN_CTES.strip()}\n{select.strip()}\n"


BUILD_PATENTS_SQL = with_clean("SELECT * FROM patents")
BUILD_INVENTORS_SQL = with_clean("SELECT * FROM inventors")
BUILD_INVENTORS_NO_LOCATION_SQL = with_clean(
    f"""SELECT inventor_id, {display_name('max(name_first)', 'max(name_last)')} AS name, 'Unknown' AS country
    FROM r_inventors GROUP BY inventor_id"""
)
COMPANY_NAME_CANDIDATES_SQL = with_clean("SELECT company_id, organization FROM candidates")
BUILD_COMPANIES_SQL = with_clean("SELECT * FROM companies")
BUILD_COMPANIES_UNNAMED_SQL = with_clean("SELECT DISTINCT company_id, 'Unknown Assignee' AS name FROM r_links")
BUILD_PATENT_INVENTOR_SQL = with_clean("SELECT * FROM patent_inventor")
BUILD_PATENT_ASSIGNEE_SQL = with_clean("SELECT * FROM patent_assignee")
CANONICAL_COMPANY_NAMES_SQL = with_clean(
    """SELECT ids.company_id, coalesce(b.organization, 'Unknown Assignee') AS name
    FROM (SELECT DISTINCT company_id FROM r_links) ids
    LEFT JOIN (
      SELECT company_id, organization FROM (
        SELECT company_id, organization,
               row_number() OVER (PARTITION BY company_id ORDER BY count(*) DESC, organization) AS rn
        FROM candidates WHERE company_id IS NOT NULL GROUP BY company_id, organization) WHERE rn = 1) b
    ON b.company_id = ids.company_id"""
)
INVENTOR_PATENT_COUNTS_SQL = with_clean(
    "SELECT rel_id, count(DISTINCT patent_id) AS patent_count FROM patent_inventor GROUP BY rel_id"
)
PARSE_PATENT_DATES_SQL = with_clean(
    f"SELECT patent_id, patent_date, {grant_date('patent_date')} AS filing_date FROM patent_records"
)
DERIVE_PATENT_YEAR_SQL = with_clean(
    f"SELECT patent_id, {grant_date('patent_date')} AS filing_date, "
    f"CAST(year({grant_date('patent_date')}) AS INTEGER) AS year FROM patent_records"
)
FILL_SENTINELS_SQL = with_clean("SELECT patent_id, coalesce(abstract, 'No abstract available') AS abstract FROM r_abstracts")
INVENTOR_FULL_NAME_SQL = with_clean(
    f"SELECT patent_id, inventor_sequence, {display_name('name_first', 'name_last')} AS name FROM r_inventors"
)
FILTER_KNOWN_VALUES_SQL = with_clean("SELECT * FROM patent_inventor WHERE rel_id IS NOT NULL AND rel_id <> 'UNKNOWN'")
FILTER_YEAR_RANGE_SQL = with_clean(
    """SELECT * FROM patents
    WHERE year BETWEEN (SELECT coalesce(min(year), 1976) FROM patents) AND (SELECT coalesce(max(year), 2024) FROM patents)"""
)
EXPLODE_APPLICATION_IDS_SQL = with_clean(
    f"""SELECT patent_id, i.inventor_id, c.company_id FROM applications,
    unnest(string_split(coalesce({nz('inventor_id')}, ''), '|')) AS i(inventor_id),
    unnest(string_split(coalesce({nz('assignee_id')}, ''), '|')) AS c(company_id)"""
)
DISTINCT_PROJECTION_SQL = with_clean("SELECT DISTINCT patent_id, inventor_id FROM r_inventors")
LATEST_ASSIGNEE_VERSION_SQL = with_clean("SELECT patent_id, assignee_sequence, company_id FROM r_links")

BUILD_PATENTS_LEGACY_SQL = with_clean(
    "SELECT patent_id, coalesce(title, 'Unknown') AS title, abstract, filing_date, year FROM patents"
)
BUILD_RELATIONSHIPS_EXPLODED_SQL = with_clean(
    f"""SELECT DISTINCT patent_id, i.inventor_id, c.company_id FROM applications,
    unnest(string_split(coalesce({nz('inventor_id')}, ''), '|')) AS i(inventor_id),
    unnest(string_split(coalesce({nz('assignee_id')}, ''), '|')) AS c(company_id)
    WHERE patent_id IN (SELECT patent_id FROM patent_records)"""
)
