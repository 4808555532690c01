"""Comparing releases and taking patents out of the stored tables, on the hand-made micro set."""

from collections import Counter

from grantlake.plans.ingest import ingest, read_ingested
from grantlake.plans.releases import export_release, exported_tables, read_exports, release_changes, retract_patents
from grantlake.plans.tables import CLEAN_TABLE_NAMES, CleanTables
from grantlake.sources.raw import RawTables
from tests import micro

FILES = {
    "patents": "g_patent.tsv",
    "abstracts": "g_patent_abstract.tsv",
    "inventors": "g_inventor_disambiguated.tsv",
    "locations": "g_location_disambiguated.tsv",
    "assignee_links": "g_persistent_assignee.tsv",
    "assignee_names": "g_assignee_not_disambiguated.tsv",
}


def write_bulk(frames, folder):
    for name, file in FILES.items():
        frames[name].write.options(sep="\t", header=True, quote='"', escape='"', nullValue="").csv(f"{folder}/{file}")
    return folder


def content(t):
    return {n: Counter(map(tuple, getattr(t, n).collect())) for n in CLEAN_TABLE_NAMES}


def test_a_release_equals_its_own_exports(spark, scratch):
    frames = micro.raw_frames(spark)
    odd = [("q1", 'a "b",\r\n c\r d\\', "2020-01-07"), ("q2", " spaces ", ""), ("q3", "\\", "2020-01-07")]
    frames["patents"] = frames["patents"].unionAll(spark.createDataFrame(odd, frames["patents"].schema))
    t = CleanTables.build(RawTables.from_frames(**frames))
    export_release(t, scratch)
    assert release_changes(read_exports(spark, scratch), exported_tables(t)).collect() == []


def test_added_removed_changed_and_null_ids(spark):
    def side(patents, inventors, companies):
        return {
            "patents": spark.createDataFrame(patents, "patent_id string, title string"),
            "inventors": spark.createDataFrame(inventors, "inventor_id string, name string, country string"),
            "companies": spark.createDataFrame(companies, "company_id string, name string"),
        }

    old = side([("1", None), ("2", "x"), ("3", "y")], [("i", "a", None), ("j", None, "a")], [("c", "A"), ("c", "B"), ("d", "A"), (None, "A")])
    new = side([("1", ""), ("2", "X"), ("4", "y")], [("i", "a", ""), ("j", "a", None)], [("c", "B"), ("c", "A"), ("c", "A"), ("d", "A"), ("d", "B"), (None, "B")])
    found = {(r.table_name, r.id, r.change) for r in release_changes(old, new).collect()}
    assert found == {
        ("patents", "2", "changed"), ("patents", "3", "removed"), ("patents", "4", "added"),
        ("inventors", "j", "changed"), ("companies", "d", "changed"), ("companies", None, "changed"),
    }


def test_retracted_tables_equal_a_new_ingest(spark, scratch):
    frames = micro.raw_frames(spark)
    stored = f"{scratch}/stored"
    ingest(spark, write_bulk(frames, f"{scratch}/all"), stored)
    for step, ids in enumerate((["p2", "p4", "nowhere"], ["p5"])):
        gone = spark.createDataFrame([(i,) for i in ids * 2], "patent_id string")
        removed = {r.table_name: r.rows_removed for r in retract_patents(spark, stored, gone).collect()}
        assert removed["patents"] == len(ids) - (step == 0) and removed["inventors"] == removed["companies"] == 0
        frames["patents"] = frames["patents"].join(gone, "patent_id", "left_anti")
        fresh = ingest(spark, write_bulk(frames, f"{scratch}/left-{step}"), f"{scratch}/fresh-{step}").tables
        assert content(read_ingested(spark, stored)) == content(fresh)
        assert all(r.rows_removed == 0 for r in retract_patents(spark, stored, gone).collect())
