"""Ready-to-run jobs: each takes a SparkSession and the folder holding the raw
tables as Parquet datasets (``patent_records.parquet``, ``inventor_rows.parquet``,
...) and returns the result DataFrame, unevaluated.

These are the entry points a scheduler or notebook calls; the operators they
compose live in :mod:`grantlake.operators` and :mod:`grantlake.plans`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlake.functions.missing import null_if_missing
from grantlake.functions.names import join_name_parts
from grantlake.operators import builders as B
from grantlake.operators import cleaning as P
from grantlake.operators.components import spelling_components
from grantlake.operators.sentinels import NO_ABSTRACT
from grantlake.plans import audits as A
from grantlake.plans import dashboard as D
from grantlake.plans import documents, file_profile, network, owners
from grantlake.plans import exports as X
from grantlake.plans import queries as Q
from grantlake.plans import report as R
from grantlake.plans import trends as T
from grantlake.plans.tables import CleanTables
from grantlake.sources import columns as C
from grantlake.sources.raw import RAW_TABLE_NAMES, RawTables, read_parquet_table
from grantlake.sources.sinks import export_json, read_report_json, read_table, write_table
from grantlake.sources.storage import new_work_dir

# Threshold of the prolific-inventor summaries when run as jobs.
PROLIFIC_THRESHOLD = 100


def _raw(spark: SparkSession, folder: str) -> RawTables:
    return RawTables.from_parquet(spark, folder)


def _clean(spark: SparkSession, folder: str) -> CleanTables:
    return CleanTables.build(_raw(spark, folder))


# --- clean tables -----------------------------------------------------------


def build_patents(spark: SparkSession, folder: str) -> DataFrame:
    """Clean patent table: parsed grant date, year and abstract per patent row."""
    r = _raw(spark, folder)
    return B.build_patents(r.patents, r.abstracts)


def build_inventors(spark: SparkSession, folder: str) -> DataFrame:
    """One row per inventor id with its name and country."""
    r = _raw(spark, folder)
    return B.build_inventors(r.inventors, r.locations)


def build_inventors_no_location(spark: SparkSession, folder: str) -> DataFrame:
    """Inventor table built without locations: every country is 'Unknown'."""
    return B.build_inventors_no_location(_raw(spark, folder).inventors)


def company_name_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Company id and printed organization name per matching owner slot."""
    r = _raw(spark, folder)
    return B.company_name_candidates(r.assignee_links, r.assignee_names)


def build_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Company table with one row per id and printed spelling."""
    r = _raw(spark, folder)
    return B.build_companies(r.assignee_links, r.assignee_names)


def build_companies_unnamed(spark: SparkSession, folder: str) -> DataFrame:
    """Company table without printed names: every id is 'Unknown Assignee'."""
    return B.build_companies_unnamed(_raw(spark, folder).assignee_links)


def build_patent_inventor(spark: SparkSession, folder: str) -> DataFrame:
    """Patent-to-inventor links of known patents, 'UNKNOWN' for missing ids."""
    r = _raw(spark, folder)
    return B.build_patent_inventor(r.inventors, r.patents)


def build_patent_assignee(spark: SparkSession, folder: str) -> DataFrame:
    """Patent-to-company links of known patents with the newest release id."""
    r = _raw(spark, folder)
    return B.build_patent_assignee(r.assignee_links, r.patents)


def canonical_company_names(spark: SparkSession, folder: str) -> DataFrame:
    """One name per company id: its most often printed spelling."""
    r = _raw(spark, folder)
    return B.canonical_company_names(r.assignee_links, r.assignee_names)


def inventor_patent_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct patents per inventor link id."""
    return Q.inventor_patent_counts(_clean(spark, folder))


# --- cleaning steps ---------------------------------------------------------


def _unnormalised_patents(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved patent rows with the raw text untouched (missing tokens kept)."""
    return C.resolve_columns(read_parquet_table(spark, folder, "patent_records"), C.PATENT_SPECS, "patents")


def parse_patent_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw grant-date text beside its parsed date."""
    return A.parse_patent_dates(_unnormalised_patents(spark, folder))


def derive_patent_year(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed grant date and its year per patent."""
    return A.derive_patent_year(_raw(spark, folder).patents)


def fill_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """Abstracts with missing values replaced by 'No abstract available'."""
    return P.fill_defaults(_raw(spark, folder).abstracts, {"abstract": NO_ABSTRACT})


def inventor_full_name(spark: SparkSession, folder: str) -> DataFrame:
    """Display name of every raw inventor row."""
    rows = read_parquet_table(spark, folder, "inventor_rows")
    specs = C.INVENTOR_SPECS + (C.ColumnSpec("inventor_sequence", ("inventor_sequence",)),)
    resolved = C.resolve_columns(rows, specs, "inventors")
    return resolved.select(
        "patent_id",
        "inventor_sequence",
        join_name_parts(null_if_missing("name_first"), null_if_missing("name_last")).alias("name"),
    )


def filter_known_values(spark: SparkSession, folder: str) -> DataFrame:
    """Inventor links whose id is known (not 'UNKNOWN')."""
    return P.filter_known(_clean(spark, folder).patent_inventor, "rel_id")


def filter_year_range(spark: SparkSession, folder: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Clean patents within an inclusive year range (default: all dated years)."""
    return D.in_years(_clean(spark, folder).patents, lo, hi)


def explode_application_ids(spark: SparkSession, folder: str) -> DataFrame:
    """One row per inventor and assignee id pair of the application id lists."""
    apps = read_parquet_table(spark, folder, "applications")
    return P.explode_id_lists(apps, "patent_id", {"inventor_id": "inventor_id", "company_id": "assignee_id"})


def distinct_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (patent, inventor id) pairs of the raw inventor rows."""
    return P.distinct_rows(_raw(spark, folder).inventors, ["patent_id", "inventor_id"])


# --- audits -----------------------------------------------------------------


def validate_patent_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Patent ids that occur more than once in the clean patent table."""
    return A.repeated_patent_ids(_clean(spark, folder).patents)


def country_patents_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct patents per inventor country and grant year."""
    return A.country_patents_per_year(_clean(spark, folder))


def company_patents_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct patents per company id and grant year."""
    return A.company_patents_per_year(_clean(spark, folder))


def inventor_first_last_year(spark: SparkSession, folder: str) -> DataFrame:
    """First and last grant year and dated patents per inventor link id."""
    return A.inventor_first_last_year(_clean(spark, folder))


def inventor_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Inventor ids spelled in more than one way, with the chosen name."""
    return A.inventor_name_conflicts(_raw(spark, folder))


def namesake_inventor_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names carried by two or more inventor ids."""
    return A.namesake_inventor_names(_clean(spark, folder))


def company_spelling_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Company ids printed under more than one spelling."""
    return A.company_spelling_counts(_clean(spark, folder))


def link_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw link rows read, kept, dropped and kept with an unknown id."""
    r = _raw(spark, folder)
    return A.link_integrity_audit(r, CleanTables.build(r))


def yearly_total_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Total patents beside the dated and undated counts that add up to it."""
    return A.yearly_total_reconcile(_clean(spark, folder))


def top_companies_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten company ids, each under its most frequent spelling."""
    r = _raw(spark, folder)
    return A.top_companies_canonical(r, CleanTables.build(r))


def approx_top_inventors_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten inventor ids by distinct patents, as double estimates."""
    return A.approx_top_inventors_by_id(_clean(spark, folder))


def approx_range_summary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard metrics for the default range as HyperLogLog estimates."""
    return D.approx_summary_metrics(_clean(spark, folder))


# --- views and named queries ------------------------------------------------


def patent_relationships_view(spark: SparkSession, folder: str) -> DataFrame:
    """Every inventor link paired with every assignee link of its patent."""
    return Q.patent_relationships(_clean(spark, folder))


def patent_details_left(spark: SparkSession, folder: str) -> DataFrame:
    """First 100 patent, inventor and company name rows, keeping unmatched patents."""
    return Q.patent_details_left(_clean(spark, folder))


def patent_details_inner(spark: SparkSession, folder: str) -> DataFrame:
    """First 100 patent, inventor and company name rows of fully matched patents."""
    return Q.patent_details_inner(_clean(spark, folder))


def top_inventors_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Ten inventor names with the most distinct patents."""
    return Q.top_inventors_by_name(_clean(spark, folder))


def top_companies_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Ten company spellings with the most distinct patents."""
    return Q.top_companies_by_name(_clean(spark, folder))


def top_countries_share(spark: SparkSession, folder: str) -> DataFrame:
    """Ten inventor countries by distinct patents with their share of all patents."""
    return Q.top_countries_share(_clean(spark, folder))


def patents_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Patent rows per grant year."""
    return Q.patents_per_year(_clean(spark, folder))


def prolific_inventors_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, inventors above the prolific threshold and their patents."""
    return Q.prolific_inventors_by_country(_clean(spark, folder), PROLIFIC_THRESHOLD)


def rank_inventors_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Every inventor name with its patent count and gapped rank."""
    return Q.rank_inventors_by_name(_clean(spark, folder))


# --- report -----------------------------------------------------------------


def total_patents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of rows in the clean patent table."""
    return R.total_patents(_clean(spark, folder))


def top_k_distinct_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Ten company ids with the most distinct patents."""
    return R.top_k_distinct_per_group(_clean(spark, folder).patent_assignee, "company_id", "patent_id", 10)


def top_inventors_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Ten inventor ids with the most distinct patents, shown by name."""
    return R.top_inventors_by_id(_clean(spark, folder))


def top_companies_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Ten company ids by distinct patents, one row per spelling."""
    return R.top_companies_by_id(_clean(spark, folder))


def country_share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    """Ten inventor countries by distinct patents with their share of all rows."""
    return R.country_share_of_total(_clean(spark, folder))


def prolific_summary_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Prolific-inventor summary read from the link table."""
    return R.prolific_summary(_clean(spark, folder), PROLIFIC_THRESHOLD)


def top_inventors_numbered(spark: SparkSession, folder: str) -> DataFrame:
    """Top inventor ids by name with positions 1 to n."""
    return R.top_inventors_numbered(_clean(spark, folder))


def report_document(spark: SparkSession, folder: str) -> DataFrame:
    """The one-row nested report."""
    return R.report_document(_clean(spark, folder))


# --- dashboard --------------------------------------------------------------


def year_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest grant year."""
    return D.year_bounds(_clean(spark, folder))


def patent_facts_range(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard fact rows for the default year range."""
    return D.patent_facts(_clean(spark, folder))


def range_summary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard metrics for the default year range."""
    return D.summary_metrics(_clean(spark, folder))


def range_top_inventors(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard top inventor names for the default year range."""
    return D.range_top_inventors(_clean(spark, folder))


def range_top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard top countries for the default year range."""
    return D.range_top_countries(_clean(spark, folder))


def range_country_share_text(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard country shares of the top-ten total, as text."""
    return D.range_country_share_text(_clean(spark, folder))


def range_patents_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard distinct patents per year for the default range."""
    return D.range_patents_per_year(_clean(spark, folder))


def patent_facts_inner_range(spark: SparkSession, folder: str) -> DataFrame:
    """Older dashboard facts by inner joins for 1976 to 2024."""
    return D.patent_facts_inner(_clean(spark, folder))


def dashboard_year_range(spark: SparkSession, folder: str) -> DataFrame:
    """Every dashboard number as (panel, label, value) rows."""
    return D.dashboard_view(_clean(spark, folder))


def latest_assignee_version(spark: SparkSession, folder: str) -> DataFrame:
    """Assignee links with the newest release's company id."""
    links = _raw(spark, folder).assignee_links
    return links.select("patent_id", "assignee_sequence", "company_id")


# --- jobs that write files (under a fresh folder in the shared work folder) --


def quarantine_bad_patent_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Write patent rows with a present but unreadable date to their own table; return it."""
    bad = A.bad_patent_dates(_unnormalised_patents(spark, folder))
    path = f"{new_work_dir(spark, 'quarantine')}/bad_patent_dates"
    write_table(bad, path)
    return read_table(spark, path)


def write_read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Clean patents replaced twice, appended once and read back."""
    patents = build_patents(spark, folder)
    return X.write_read_round_trip(patents, f"{new_work_dir(spark, 'table')}/patents")


def export_clean_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written to each clean CSV export."""
    return X.export_clean_csv(_clean(spark, folder), new_work_dir(spark, "csv"))


def export_report_json(spark: SparkSession, folder: str) -> DataFrame:
    """The report written as JSON and parsed back."""
    path = f"{new_work_dir(spark, 'report')}/patent_report.json"
    export_json(R.report_document(_clean(spark, folder)), path)
    return read_report_json(spark, path)


def write_patents_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per stored year partition of the clean patents."""
    return X.store_patents_by_year(build_patents(spark, folder), f"{new_work_dir(spark, 'by_year')}/patents")


def report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written to each report file."""
    return X.report_export(_clean(spark, folder), new_work_dir(spark, "report"))


def company_spelling_components(spark: SparkSession, folder: str) -> DataFrame:
    """Component of company ids linked by shared spellings."""
    r = _raw(spark, folder)
    return spelling_components(B.company_name_candidates(r.assignee_links, r.assignee_names))


def company_trends_by_component(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct patents per year for each group of company ids linked by shared spellings."""
    t = _clean(spark, folder)
    return A.trends_by_component(t.patents, t.patent_assignee, company_spelling_components(spark, folder))


# --- older layout -----------------------------------------------------------


def build_patents_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Older-layout patent table: missing titles become 'Unknown'."""
    r = _raw(spark, folder)
    return B.build_patents_legacy(r.patents, r.abstracts)


def build_relationships_exploded(spark: SparkSession, folder: str) -> DataFrame:
    """Older-layout relationships from the application id lists."""
    apps = read_parquet_table(spark, folder, "applications")
    return B.build_relationships_exploded(apps, read_parquet_table(spark, folder, "patent_records"))


# --- trends -----------------------------------------------------------------


def inventor_company_moves(spark: SparkSession, folder: str) -> DataFrame:
    """How many inventors left one company for another, per pair of companies."""
    return T.inventor_company_moves(_clean(spark, folder))


def term_trends_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Patents of each grant year that use a word, and their share of the year."""
    return T.term_trends_per_year(_clean(spark, folder))


def grant_lag_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Days from application to grant per grant year and patent type."""
    return T.grant_lag_by_year(read_parquet_table(spark, folder, "patent_records"), read_parquet_table(spark, folder, "applications"))


def country_coinvention_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Patents per grant year with inventors from both countries of a pair."""
    return T.country_coinvention_per_year(_clean(spark, folder))


def company_id_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Newest company ids of the ids of older disambiguation releases."""
    return T.company_id_crosswalk(read_parquet_table(spark, folder, "assignee_links"))


# --- look-up, owners and people ----------------------------------------------


def patent_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One record per patent with all its inventors and owners, from tables stored by patent."""
    path = new_work_dir(spark, "by_patent")
    documents.store_by_patent(_clean(spark, folder), path)
    return documents.patent_documents(spark, path)


def profile_bulk_files(spark: SparkSession, folder: str) -> DataFrame:
    """How full, varied and lopsided each column of each raw table is."""
    return file_profile.profile_columns({name: read_parquet_table(spark, folder, name) for name in RAW_TABLE_NAMES})


def recover_missing_company_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Company ids for owner slots without one; also writes the owner links with these ids."""
    r = _raw(spark, folder)
    path = new_work_dir(spark, "recovered")
    write_table(owners.recover_missing_company_ids(read_parquet_table(spark, folder, "assignee_links"), read_parquet_table(spark, folder, "assignee_names")), f"{path}/company_ids")
    found = read_table(spark, f"{path}/company_ids")
    write_table(owners.links_with_recovered_ids(r.assignee_links, r.patents, found), f"{path}/patent_assignee")
    return found


def company_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Patents per year, leading inventors, inventor countries and partners of every company."""
    return owners.company_profiles(_clean(spark, folder), canonical_company_names(spark, folder))


def inventor_network_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Inventors' standing in the network of everyone who invented together."""
    return network.inventor_network_rank(_clean(spark, folder))


def merge_split_inventors(spark: SparkSession, folder: str) -> DataFrame:
    """The person behind every inventor id, found by name and common coinventors."""
    return network.merge_split_inventors(_clean(spark, folder))
