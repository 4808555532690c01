"""Moving the stored clean tables from one bulk release to the next.

:func:`release_changes` tells what a new release changed, :func:`ingest_release` does so
as part of an ingest, and :func:`retract_patents` takes patents out of the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.plans.ingest import CSV_EXPORTS, PATENTS_SCHEMA, ingest, read_ingested, table_counts, write_rebased_run
from grantlake.plans.tables import CleanTables
from grantlake.sources.published import new_run
from grantlake.sources.sinks import export_csv, read_csv

# Id column and columns of each exported table.
EXPORT_KEYS = {"patents": "patent_id", "inventors": "inventor_id", "companies": "company_id"}
EXPORT_SCHEMAS = {
    "patents": PATENTS_SCHEMA,
    "inventors": "inventor_id string, name string, country string",
    "companies": "company_id string, name string",
}


def read_exports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three CSV exports in ``folder``."""
    return {name: read_csv(spark, f"{folder.rstrip('/')}/{file}", EXPORT_SCHEMAS[name]) for name, file in CSV_EXPORTS.items()}


def _prints(table: DataFrame, name: str, old: bool) -> DataFrame:
    """Distinct rows as ``table_name, id, old`` and two hashes of all columns; empty text equals NULL."""
    values = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in table.columns]
    key = F.nullif(F.col(EXPORT_KEYS[name]), F.lit(""))
    hashes = [F.xxhash64(F.lit(seed), *values).alias(f"print{seed}") for seed in (1, 2)]
    return table.select(F.lit(name).alias("table_name"), key.alias("id"), F.lit(old).alias("old"), *hashes).distinct()


def release_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """``table_name, id, change`` for every id whose set of rows differs; 'added', 'removed' or 'changed'.

    Both sides are reduced to fingerprints first, so no text is shuffled, and the prints
    of an id's rows are folded into one, whatever their number and order.
    """
    sides = [_prints(side[name].select(*after[name].columns), name, old) for old, side in ((True, before), (False, after)) for name in EXPORT_KEYS]
    prints = sides[0]
    for side in sides[1:]:
        prints = prints.unionAll(side)
    fold = [f(F.when(F.col("old") == old, F.col(c))) for old in (True, False) for f, c in ((F.count, "print1"), (F.bit_xor, "print1"), (F.bit_xor, "print2"))]
    of = prints.groupBy("table_name", "id").agg(F.struct(*fold[:3]).alias("was"), F.struct(*fold[3:]).alias("is"))
    change = F.when(F.col("was")["col1"] == 0, "added").when(F.col("is")["col1"] == 0, "removed").when(F.col("was") != F.col("is"), "changed")
    return of.select("table_name", "id", change.alias("change")).where("change IS NOT NULL")


def exported_tables(t: CleanTables) -> dict[str, DataFrame]:
    return {name: getattr(t, name) for name in EXPORT_KEYS}


def export_release(t: CleanTables, folder: str) -> None:
    """Write the three CSV exports of ``t`` into ``folder``."""
    for name, file in CSV_EXPORTS.items():
        export_csv(getattr(t, name), f"{folder.rstrip('/')}/{file}")


def ingest_release(spark: SparkSession, raw_dir: str, out_dir: str, previous_exports: str) -> DataFrame:
    """Ingest a new release, publish its tables and exports, and store what changed since ``previous_exports``.

    The change table is a run of its own under ``<out_dir>/changes``.
    """
    result = ingest(spark, raw_dir, out_dir)
    changes = release_changes(read_exports(spark, previous_exports), exported_tables(result.tables))
    with new_run(spark, f"{out_dir.rstrip('/')}/changes") as run:
        changes.write.parquet(f"{run}/release_changes")
    return spark.read.parquet(f"{run}/release_changes")


def retract_patents(spark: SparkSession, out_dir: str, withdrawn: DataFrame) -> DataFrame:
    """Take the patents named in ``withdrawn`` (patent_id) out of the tables stored in ``out_dir``.

    Publishes a new run that holds only what changed: the grant years with such patents,
    both link tables and the patents' CSV export. Readers take the rest from the run
    before. Returns ``table_name, rows_removed, rows_left``; a second call removes nothing.
    """
    before = read_ingested(spark, out_dir)
    gone = withdrawn.select("patent_id").distinct()
    # At most one row per grant year, and one for undated patents.
    years = [r["year"] for r in before.patents.join(gone, "patent_id", "left_semi").select("year").distinct().collect()]
    counted = table_counts(before).withColumnRenamed("row_count", "rows_before")
    if years:
        after = write_rebased_run(spark, out_dir, years, lambda table: table.join(gone, "patent_id", "left_anti"))
    else:
        after = before
    left = table_counts(after).withColumnRenamed("row_count", "rows_left")
    return counted.join(left, "table_name").select("table_name", (F.col("rows_before") - F.col("rows_left")).alias("rows_removed"), "rows_left")
