"""The whole ingest: a folder of raw bulk files to the five clean tables and three CSV exports.

Steps:

1. Find each bulk file, plain or zipped (required: patents, abstracts,
   inventors, assignee links; optional: locations, printed names), resolve
   its columns by case-insensitive alias and turn missing tokens into NULL.
   A missing file or required column fails here, before anything is written.
2. Stage the resolved raw rows once as Parquet in a work folder, so the text
   files are parsed a single time; the folder is removed at the end.
3. Build the clean tables and check that no patent id repeats; a repeat fails
   the run before any output is written.
4. Write the tables, and CSV exports of patents, inventors and companies, into
   one run folder (see :mod:`grantlake.sources.published`).  Readers see it only
   when all of it is complete.  Link tables are not exported.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.operators.builders import build_patents
from grantlake.plans.audits import repeated_patent_ids
from grantlake.plans.tables import CLEAN_TABLE_NAMES, CleanTables
from grantlake.sources.published import latest_run, new_run
from grantlake.sources import columns as C
from grantlake.sources.raw import RawTables, resolve_abstracts, resolve_patents
from grantlake.sources.sinks import export_csv, write_by_year
from grantlake.sources.storage import exists, read_text_file, stage, temporary_work_dir, write_text_file
from grantlake.sources.tsv import broken_lines, scan_first_available, scan_tsv_tolerant

# Bulk file names of the current layout.
PATENT_FILE = "g_patent.tsv"
ABSTRACT_FILE = "g_patent_abstract.tsv"
INVENTOR_FILE = "g_inventor_disambiguated.tsv"
LOCATION_FILE = "g_location_disambiguated.tsv"
ASSIGNEE_LINK_FILE = "g_persistent_assignee.tsv"
ASSIGNEE_NAME_FILE = "g_assignee_not_disambiguated.tsv"

# Patents are stored with one folder per grant year, for year-range reads.
PATENTS_SCHEMA = "patent_id string, title string, filing_date date, year int, abstract string"

CSV_EXPORTS = {"patents": "clean_patents.csv", "inventors": "clean_inventors.csv", "companies": "clean_companies.csv"}


# Link tables hold patent ids, so they change with the patents.
LINK_TABLES = ("patent_inventor", "patent_assignee")
# In a run that holds only what changed: the run that has the rest, and the years rewritten.
BASE_FILE = "_BASE"


class DuplicatePatentError(ValueError):
    """The clean patent table would hold a patent id more than once."""


def read_bulk_folder(spark: SparkSession, raw_dir: str) -> RawTables:
    """Scan and resolve the bulk files of ``raw_dir`` (plain or zipped); only needed columns are parsed."""

    def scan(name: str, specs: tuple[C.ColumnSpec, ...], prefix: str | None = None, **options: bool) -> DataFrame | None:
        aliases = {a.lower() for s in specs for a in s.aliases}

        def needed(header: list[str]) -> list[str]:
            found = [h for h in header if h.lower() in aliases or (prefix and h.startswith(prefix))]
            return found or header[:1]

        return scan_first_available(spark, raw_dir, [name], columns=needed, **options)

    return RawTables.from_frames(
        patents=scan(PATENT_FILE, C.PATENT_SPECS, tolerant=True),
        abstracts=scan(ABSTRACT_FILE, C.ABSTRACT_SPECS, tolerant=True),
        inventors=scan(INVENTOR_FILE, C.INVENTOR_SPECS),
        assignee_links=scan(ASSIGNEE_LINK_FILE, C.ASSIGNEE_LINK_SPECS, prefix=C.COMPANY_ID_PREFIX),
        locations=scan(LOCATION_FILE, C.LOCATION_SPECS, required=False),
        assignee_names=scan(ASSIGNEE_NAME_FILE, C.ASSIGNEE_NAME_SPECS, required=False),
    ).resolve_all()


def stage_raw(raw: RawTables, work_dir: str) -> RawTables:
    """Write the resolved raw frames once and read them back (cuts lineage to the text scans)."""
    frames = {name: getattr(raw, name) for name in RawTables.NAMES}
    return RawTables(**{name: None if df is None else stage(df, f"{work_dir}/raw/{name}") for name, df in frames.items()})


@dataclass
class IngestResult:
    run: str
    tables: CleanTables
    counts: DataFrame


def ingest(spark: SparkSession, raw_dir: str, out_dir: str) -> IngestResult:
    """Run the whole ingest from ``raw_dir`` into a new run folder of ``out_dir``; returns row counts per table."""
    raw = read_bulk_folder(spark, raw_dir)
    with temporary_work_dir(spark, "ingest") as work:
        t = CleanTables.build(stage_raw(raw, work))
        dup = repeated_patent_ids(t.patents).limit(5).collect()
        if dup:
            ids = ", ".join(f"{r.patent_id} x{r.occurrences}" for r in dup)
            raise DuplicatePatentError(f"repeated patent ids, nothing written: {ids}")
        with new_run(spark, out_dir) as run:
            write_by_year(t.patents, f"{run}/patents")
            for name in CLEAN_TABLE_NAMES:
                if name != "patents":
                    getattr(t, name).write.parquet(f"{run}/{name}")
            stored = _read_run(spark, run)
            for name, file_name in CSV_EXPORTS.items():
                export_csv(getattr(stored, name), f"{run}/{file_name}")
    return IngestResult(run, stored, table_counts(stored))


def load_damaged_patents(spark: SparkSession, patent_file: str, abstract_file: str, out_dir: str) -> DataFrame:
    """Load patents from files with broken lines anywhere: writes ``patents`` and, for review, ``quarantine``.

    Only the broken lines are missing from the patents; ``quarantine`` holds them with their ``file``.
    """
    patents = resolve_patents(scan_tsv_tolerant(spark, patent_file))
    abstracts = resolve_abstracts(scan_tsv_tolerant(spark, abstract_file))
    with temporary_work_dir(spark, "load") as work, new_run(spark, out_dir) as run:
        patents, abstracts = stage(patents, f"{work}/patents"), stage(abstracts, f"{work}/abstracts")
        build_patents(patents, abstracts).write.parquet(f"{run}/patents")
        broken_lines(spark, patent_file).unionByName(broken_lines(spark, abstract_file)).write.parquet(f"{run}/quarantine")
    return spark.read.parquet(f"{run}/patents")


def table_counts(t: CleanTables) -> DataFrame:
    """``(table_name, row_count)`` for each clean table."""
    parts = [getattr(t, n).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for n in CLEAN_TABLE_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _in_years(years: list[int | None]) -> Column:
    """True for rows of the given grant years; None stands for undated patents."""
    return F.when(F.col("year").isNull(), F.lit(None in years)).otherwise(F.col("year").isin([y for y in years if y is not None]))


def _read_run(spark: SparkSession, run: str) -> CleanTables:
    patents = spark.read.schema(PATENTS_SCHEMA).parquet(f"{run}/patents").select("patent_id", "title", "filing_date", "year", "abstract")
    if not exists(spark, f"{run}/{BASE_FILE}"):
        return CleanTables(patents=patents, **{n: spark.read.parquet(f"{run}/{n}") for n in CLEAN_TABLE_NAMES if n != "patents"})
    base = json.loads(read_text_file(spark, f"{run}/{BASE_FILE}"))
    older = _read_run(spark, f"{run.rsplit('/', 1)[0]}/{base['run']}")
    links = {n: spark.read.parquet(f"{run}/{n}") for n in LINK_TABLES}
    return CleanTables(patents=patents.unionAll(older.patents.where(~_in_years(base["years"]))), inventors=older.inventors, companies=older.companies, **links)


def write_rebased_run(spark: SparkSession, out_dir: str, years: list[int | None], change: Callable[[DataFrame], DataFrame]) -> CleanTables:
    """Publish ``change`` of the patents of ``years`` and of the link tables as a new run.

    The run names the newest one before it as its base; readers take all other years and
    tables from there, so the base has to stay. The patents' CSV export is written in full.
    """
    base = latest_run(spark, out_dir)
    before = _read_run(spark, base)
    with new_run(spark, out_dir) as run:
        write_by_year(change(before.patents.where(_in_years(years))), f"{run}/patents")
        for name in LINK_TABLES:
            change(getattr(before, name)).write.parquet(f"{run}/{name}")
        write_text_file(spark, f"{run}/{BASE_FILE}", json.dumps({"run": base.rsplit("/", 1)[1], "years": years}))
        after = _read_run(spark, run)
        export_csv(after.patents, f"{run}/{CSV_EXPORTS['patents']}")
    return after


def read_ingested(spark: SparkSession, out_dir: str) -> CleanTables:
    """The clean tables of the newest complete run of :func:`ingest`, all of one run.

    ``patents`` is stored with one folder per grant year, so a year-range
    filter on it reads only the matching folders.
    """
    return _read_run(spark, latest_run(spark, out_dir))
