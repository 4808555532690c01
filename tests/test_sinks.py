"""Stored tables, CSV and JSON exports, and the year-partitioned store."""

import csv
import glob
import json
import os

import pyarrow.parquet as pq

from grantlake.plans import exports as X
from grantlake.plans import report as R
from grantlake.sources import sinks, storage
from tests import micro

# Made-up values with every character the CSV dialect must protect.
TRICKY = [
    ("a", "plain", None),
    ("b", "comma, inside", "x"),
    ("c", 'quote " inside', " lead and trail "),
    ("d", "line\nbreak", "cr\rinside"),
    ("e", "", "Ünïcode"),
]


def test_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(TRICKY, "k string, a string, b string")
    path = os.path.join(scratch, "out.csv")
    sinks.export_csv(df, path)
    # The file keeps '' (written "") apart from NULL (an empty field).
    parsed = []
    for part in glob.glob(os.path.join(path, "part-*")):
        with open(part, encoding="utf-8", newline="") as f:
            records = list(csv.reader(f, quoting=csv.QUOTE_NOTNULL))
        assert records[0] == ["k", "a", "b"]
        parsed += [tuple(r) for r in records[1:]]
    assert sorted(parsed) == sorted(TRICKY)
    # Spark's own reader reads the folder back; it reads "" as NULL too.
    back = sinks.read_csv(spark, path, "k string, a string, b string")
    assert sorted(map(tuple, back.collect())) == sorted(tuple(v or None for v in r) for r in TRICKY)
    text = "".join(open(p, encoding="utf-8", newline="").read() for p in glob.glob(os.path.join(path, "part-*")))
    assert '"comma, inside"' in text and '"quote "" inside"' in text and " lead and trail " in text
    assert "a,plain,\n" in text


def test_write_read_round_trip(spark, scratch):
    t = micro.clean_tables(spark)
    back = X.write_read_round_trip(t.patents, os.path.join(scratch, "patents"))
    assert back.count() == 2 * t.patents.count()
    assert back.exceptAll(t.patents.unionByName(t.patents)).count() == 0


def test_report_json(spark, scratch):
    t = micro.clean_tables(spark)
    path = os.path.join(scratch, "patent_report.json")
    text = sinks.export_json(R.report_document(t), path)
    doc = json.loads(text)
    assert list(doc) == ["total_patents", "top_inventors", "top_companies", "top_countries"]
    assert doc["top_inventors"][1] == {"name": None, "patents": 1}
    assert '\n  "total_patents": 5' in text and "NaN" not in text
    back = sinks.read_report_json(spark, path).collect()[0]
    assert back == R.report_document(t).collect()[0]


def test_json_escapes_non_ascii(spark):
    df = spark.createDataFrame(
        [(1, [("Zoë", 2)], [], [])],
        R.REPORT_SCHEMA,
    )
    text = sinks.report_json_text(df)
    assert "Zo\\u00eb" in text and all(ord(ch) < 128 for ch in text)


def test_year_partitions_prune(spark, scratch):
    t = micro.clean_tables(spark)
    path = os.path.join(scratch, "by_year")
    counts = {r.year: r.row_count for r in X.store_patents_by_year(t.patents, path).collect()}
    assert counts == {2020: 2, 2021: 2, None: 1}
    subset = X.read_patents_in_range(spark, path, 2021, 2021)
    plan = subset._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan
    assert sorted(r.patent_id for r in subset.collect()) == ["p3", "p5"]


def test_report_export_files_hold_the_rankings_in_order(spark, scratch):
    from grantlake.plans import queries as Q

    t = micro.clean_tables(spark)
    out = os.path.join(scratch, "report")
    counts = {r.file_name: r.row_count for r in X.report_export(t, out).collect()}
    assert counts == {"top_inventors.csv": 5, "top_companies.csv": 4, "country_trends.csv": 2, "patent_report.json": 1}

    def read_parts(name):
        parts = sorted(glob.glob(os.path.join(out, name, "part-*")))
        assert len(parts) == 1
        with open(parts[0], encoding="utf-8", newline="") as f:
            return list(csv.reader(f, quoting=csv.QUOTE_NOTNULL))

    inv = read_parts("top_inventors.csv")
    assert inv[0] == ["inventor_name", "patent_count"]
    assert [(r[0], int(r[1])) for r in inv[1:]] == [tuple(r) for r in R.top_inventors_by_id(t).collect()]
    comp = read_parts("top_companies.csv")
    assert [(r[0], int(r[1])) for r in comp[1:]] == [tuple(r) for r in R.top_companies_by_id(t).collect()]
    years = read_parts("country_trends.csv")
    assert years[0] == ["year", "patent_count"]
    assert [(int(a), int(b)) for a, b in years[1:]] == [tuple(r) for r in Q.patents_per_year(t).collect()]


def test_texts_are_stored_densely(spark, scratch):
    rows = spark.createDataFrame([("a gear and a shaft", 2001), (None, None)], "text string, year int")
    assert sorted(storage.stage(rows, f"{scratch}/staged").collect(), key=str) == sorted(rows.collect(), key=str)
    sinks.write_by_year(rows, f"{scratch}/by_year")
    files = glob.glob(f"{scratch}/**/*.parquet", recursive=True)
    assert files
    assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files if pq.ParquetFile(f).metadata.num_rows} == {"ZSTD"}
