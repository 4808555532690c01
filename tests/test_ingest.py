"""The whole ingest over a small bulk folder written by the test (made-up rows)."""

import os
import zipfile

import pytest

from grantlake.plans import ingest as I
from grantlake.plans.tables import CLEAN_TABLE_NAMES
from grantlake.sources.columns import MissingColumnError
from grantlake.sources import storage
from tests import micro


def tsv(rows, header):
    lines = ["\t".join(header)]
    for r in rows:
        lines.append("\t".join('"' + v.replace('"', '""') + '"' if any(c in v for c in '\t\n\r"') else v for v in r))
    return "\n".join(lines) + "\n"


def write_bulk(folder, zipped=(), skip=(), patents=None):
    os.makedirs(folder, exist_ok=True)
    files = {
        I.PATENT_FILE: tsv(patents or micro.PATENTS, ["patent_id", "patent_title", "patent_date"]),
        I.ABSTRACT_FILE: tsv(micro.ABSTRACTS, ["patent_id", "patent_abstract"]),
        I.INVENTOR_FILE: tsv(micro.INVENTORS, ["PATENT_ID", "inventor_id", "name_first", "Last_Name", "location_id"]),
        I.LOCATION_FILE: tsv(micro.LOCATIONS, ["location_id", "disambig_country"]),
        I.ASSIGNEE_LINK_FILE: tsv(micro.LINKS, ["patent_id", "assignee_sequence", "disamb_assignee_id_20230101", "disamb_assignee_id_20240101"]),
        I.ASSIGNEE_NAME_FILE: tsv(micro.NAMES, ["patent_id", "assignee_sequence", "raw_assignee_organization"]),
    }
    for name, text in files.items():
        if name in skip:
            continue
        if name in zipped:
            with zipfile.ZipFile(os.path.join(folder, name + ".zip"), "w") as z:
                z.writestr(name, text)
        else:
            with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
                f.write(text)
    return folder


def bag(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


def test_ingest_matches_the_builders(spark, scratch):
    raw = write_bulk(os.path.join(scratch, "raw"), zipped=(I.ABSTRACT_FILE, I.LOCATION_FILE))
    out = os.path.join(scratch, "clean")
    result = I.ingest(spark, raw, out)
    expected = micro.clean_tables(spark)
    for name in CLEAN_TABLE_NAMES:
        assert bag(getattr(result.tables, name)) == bag(getattr(expected, name)), name
    counts = dict((r.table_name, r.row_count) for r in result.counts.collect())
    assert counts == {"patents": 5, "inventors": 5, "companies": 4, "patent_inventor": 7, "patent_assignee": 5}
    for csv_name in I.CSV_EXPORTS.values():
        rows = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(os.path.join(result.run, csv_name))
        assert rows.count() == counts[csv_name.removeprefix("clean_").removesuffix(".csv")]
    assert not os.path.exists(os.path.join(result.run, "patent_inventor.csv"))


def test_ingest_without_optional_files(spark, scratch):
    raw = write_bulk(os.path.join(scratch, "raw"), skip=(I.LOCATION_FILE, I.ASSIGNEE_NAME_FILE))
    result = I.ingest(spark, raw, os.path.join(scratch, "clean"))
    assert {r.country for r in result.tables.inventors.collect()} == {"Unknown"}
    assert {r.name for r in result.tables.companies.collect()} == {"Unknown Assignee"}


def test_repeated_patent_id_fails_before_writing(spark, scratch):
    raw = write_bulk(os.path.join(scratch, "raw"), patents=micro.PATENTS + [("p1", "Again", "2020-01-01")])
    out = os.path.join(scratch, "clean")
    with pytest.raises(I.DuplicatePatentError):
        I.ingest(spark, raw, out)
    assert files_below(out) == []


def test_missing_required_file_or_column_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        I.ingest(spark, write_bulk(os.path.join(scratch, "a"), skip=(I.INVENTOR_FILE,)), os.path.join(scratch, "o1"))
    raw = write_bulk(os.path.join(scratch, "b"))
    with open(os.path.join(raw, I.ASSIGNEE_LINK_FILE), "w") as f:
        f.write("patent_id\tassignee_sequence\tcompany\np1\t0\tc1\n")
    with pytest.raises(MissingColumnError):
        I.ingest(spark, raw, os.path.join(scratch, "o2"))


def files_below(folder):
    return [f for _, _, files in os.walk(folder) for f in files]


@pytest.mark.parametrize("stop_at", ["clean_patents.csv", "clean_companies.csv"])
def test_a_stopped_run_leaves_nothing_and_readers_keep_the_last_one(spark, scratch, monkeypatch, stop_at):
    raw = write_bulk(os.path.join(scratch, "raw"))
    out = os.path.join(scratch, "clean")
    first = I.ingest(spark, raw, out)
    before, staged = sorted(files_below(out)), sorted(files_below(storage.work_root(spark)))
    export = I.export_csv

    def stop(df, path, **options):
        if path.endswith(stop_at):
            raise KeyboardInterrupt
        return export(df, path, **options)

    monkeypatch.setattr(I, "export_csv", stop)
    with pytest.raises(KeyboardInterrupt):
        I.ingest(spark, raw, out)
    assert sorted(files_below(out)) == before
    assert sorted(files_below(storage.work_root(spark))) == staged
    monkeypatch.undo()
    # A killed process leaves a folder without its marker, which nobody reads.
    os.makedirs(os.path.join(out, "v-99999999T999999999999-killed", "patents"))
    second = I.ingest(spark, raw, out)
    assert second.run != first.run
    for name in CLEAN_TABLE_NAMES:
        assert bag(getattr(I.read_ingested(spark, out), name)) == bag(getattr(first.tables, name)), name


def test_ingested_patents_prune_by_year(spark, scratch):
    raw = write_bulk(os.path.join(scratch, "raw"))
    out = os.path.join(scratch, "clean")
    I.ingest(spark, raw, out)
    t = I.read_ingested(spark, out)
    assert t.patents.columns == ["patent_id", "title", "filing_date", "year", "abstract"]
    subset = t.patents.where("year BETWEEN 2021 AND 2021")
    plan = subset._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    assert sorted(r.patent_id for r in subset.collect()) == ["p3", "p5"]
