"""The older file layout and the row-wise cleaning steps, with expected rows written by hand."""

import datetime as dt
import os
import random
from collections import Counter

import pytest

from grantlake.operators import builders as B
from grantlake.operators import cleaning as P
from grantlake.plans import legacy
from grantlake.plans.ingest import load_damaged_patents
from tests import micro

NONE = "No abstract available"


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_patents_without_a_title_are_unknown(spark):
    raw = micro.raw_tables(spark)
    assert bag(B.build_patents_legacy(raw.patents, raw.abstracts)) == Counter([
        ("p1", "Widget", "A widget.", dt.date(2020, 1, 7), 2020),
        ("p2", 'Gear "X"', NONE, dt.date(2020, 6, 30), 2020),
        ("p3", "Unknown", NONE, dt.date(2021, 3, 2), 2021),
        ("p4", "Chair", NONE, None, None),
        ("p5", "Valve", NONE, dt.date(2021, 11, 9), 2021),
    ])


def test_flat_inventors_keep_every_row(spark):
    flat = spark.createDataFrame(
        [("i1", " Ann", "Lee\t", "US"), ("i1", "Ann", "", "NA"), ("i1", "Ann", "", "NA"), ("", "", None, None)],
        "inventor_id string, name_first string, name_last string, country string",
    )
    assert bag(B.build_inventors_flat(flat)) == Counter([("i1", "Ann Lee", "US"), ("i1", "Ann", "Unknown"), ("i1", "Ann", "Unknown"), (None, "Unknown", "Unknown")])
    assert bag(B.build_inventors_flat(flat.drop("country").limit(1))) == Counter([("i1", "Ann Lee", "Unknown")])


def test_flat_companies_without_an_id_drop_out(spark):
    flat = spark.createDataFrame([("c1", "Acme"), ("c1", "Acme"), ("c2", ""), ("NULL", "Ghost"), (None, "Ghost")], "assignee_id string, organization string")
    assert bag(B.build_companies_flat(flat)) == Counter([("c1", "Acme"), ("c1", "Acme"), ("c2", "Unknown Assignee")])


def test_relationships_of_two_link_files(spark):
    inventors = spark.createDataFrame([("p1", "i1"), ("p1", "i1"), ("p1", ""), ("p2", "i2"), ("p9", "i1")], "patent_id string, inventor_id string")
    owners = spark.createDataFrame([("p1", "c1"), ("p3", "c2"), ("p3", "NA"), ("p9", "c1")], "patent_id string, assignee_id string")
    patents = spark.createDataFrame([("p1",), ("p2",), ("p3",), ("p4",)], "patent_id string")
    assert bag(B.build_relationships_outer(inventors, owners, patents)) == Counter(
        [("p1", "i1", "c1"), ("p1", "UNKNOWN", "c1"), ("p2", "i2", "UNKNOWN"), ("p3", "UNKNOWN", "c2"), ("p3", "UNKNOWN", "UNKNOWN")]
    )


def test_relationships_of_application_lists(spark):
    columns = "patent_id string, inventor_id string, assignee_id string"
    applications = spark.createDataFrame([("p1", "a|b", "x|y"), ("p1", "a", "x"), ("p2", "a|", None), ("p9", "a", "x")], columns)
    pairs = [("p1", "a", "x"), ("p1", "a", "y"), ("p1", "b", "x"), ("p1", "b", "y"), ("p2", "a", ""), ("p2", "", "")]
    exploded = P.explode_id_lists(applications, "patent_id", {"inventor_id": "inventor_id", "company_id": "assignee_id"})
    assert bag(exploded) == Counter(pairs + [("p1", "a", "x"), ("p9", "a", "x")])
    patents = spark.createDataFrame([("p1",), ("p2",)], "patent_id string")
    assert bag(B.build_relationships_exploded(applications, patents)) == Counter(pairs)


@pytest.mark.parametrize("links", ["files", "lists"])
def test_ingest_and_report(spark, tmp_path, links):
    files = {
        "g_patent": ["patent_id\tpatent_title\tpatent_date", "p1\tWidget\t2020-01-07", "p2\t\t2021-03-02"],
        "g_patent_abstract": ["patent_id\tpatent_abstract", "p1\tA widget."],
        "g_persistent_inventor": ["inventor_id\tname_first\tname_last\tcountry", "i1\tAnn\tLee\tUS", "i1\tAnne\tLee\tUS", "i2\tBo\tChen\tNA"],
        "g_persistent_assignee": ["assignee_id\torganization", "c1\tAcme", "\tGhost"],
    }
    if links == "files":
        files |= {"g_patent_inventor": ["patent_id\tinventor_id", "p1\ti1", "p2\ti2"], "g_patent_assignee": ["patent_id\tassignee_id", "p1\tc1"]}
    else:
        files |= {"g_application": ["patent_id\tinventor_id\tassignee_id", "p1\ti1\tc1", "p2\ti2\tUNKNOWN"]}
    raw, out = tmp_path / "raw", tmp_path / "out"
    raw.mkdir()
    for name, lines in files.items():
        (raw / f"{name}.tsv").write_text("\n".join(lines) + "\n")
    counts = dict(map(tuple, legacy.legacy_ingest(spark, str(raw), str(out)).collect()))
    assert counts == {"patents": 2, "inventors": 3, "companies": 1, "patent_relationships": 2}
    tables = legacy.read_legacy(spark, str(out))
    assert bag(tables["patent_relationships"]) == Counter([("p1", "i1", "c1"), ("p2", "i2", "UNKNOWN")])
    report = legacy.legacy_report(tables).first()
    assert report.total_patents == 2
    assert [tuple(x) for x in report.top_inventors] == [("Ann Lee", 1), ("Anne Lee", 1), ("Bo Chen", 1)]
    assert [tuple(x) for x in report.top_companies] == [("Acme", 1)]
    assert [tuple(x) for x in report.top_countries] == [("US", 50.0)]


def test_row_wise_steps(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("UNKNOWN", " "), ("unknown", "x"), (None, "x")], "id string, v string")
    assert bag(P.fill_defaults(df, {"v": "none"})) == Counter([("a", "none"), ("a", "none"), ("UNKNOWN", " "), ("unknown", "x"), (None, "x")])
    assert bag(P.filter_known(df, "id")) == Counter([("a", None), ("a", None), ("unknown", "x")])
    assert bag(P.filter_known(df, "id", sentinel=None))[("UNKNOWN", " ")] == 1
    assert bag(P.distinct_rows(df, ["v"])) == Counter([(None,), (" ",), ("x",)])


def test_text_files_are_joined_by_their_true_size(spark, scratch):
    """Abstracts of 8 MB (random text made up for this test) are never sent whole to the driver."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "100k", "spark.sql.maxBroadcastTableSize": "6m"}
    before = {name: spark.conf.get(name) for name in settings}
    rng = random.Random(5)
    files = {
        "g_patent.tsv": ["patent_id\tpatent_title\tpatent_date"] + [f"p{i}\tt{i}\t2020-01-07" for i in range(2000)],
        "g_patent_abstract.tsv": ["patent_id\tpatent_abstract"] + [f"p{i}\t{rng.randbytes(2000).hex()}" for i in range(2000)],
        "g_persistent_inventor.tsv": ["inventor_id\tname_first\tname_last", "i1\tAnn\tLee"],
        "g_persistent_assignee.tsv": ["assignee_id\torganization", "c1\tAcme"],
        "g_application.tsv": ["patent_id\tinventor_id\tassignee_id", "p1\ti1|i2\tc1"],
    }
    for name, lines in files.items():
        with open(os.path.join(scratch, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        counts = legacy.legacy_ingest(spark, scratch, os.path.join(scratch, "out"))
        assert bag(counts) == Counter([("patents", 2000), ("inventors", 1), ("companies", 1), ("patent_relationships", 2)])
        loaded = load_damaged_patents(spark, *(os.path.join(scratch, n) for n in ("g_patent.tsv", "g_patent_abstract.tsv")), os.path.join(scratch, "loaded"))
        assert loaded.where("length(abstract) = 4000").count() == 2000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_dashboard_facts_never_send_all_patents(spark, capsys):
    facts = legacy.legacy_facts({
        "patents": spark.sql("SELECT * FROM VALUES ('p1', 't', 'a', DATE '2020-01-07', 2020) AS t(patent_id, title, abstract, filing_date, year)"),
        "patent_relationships": spark.sql("SELECT * FROM VALUES ('p1', 'i1', 'c1') AS t(patent_id, inventor_id, company_id)"),
        "inventors": spark.sql("SELECT * FROM VALUES ('i1', 'Ann', 'US') AS t(inventor_id, name, country)"),
        "companies": spark.sql("SELECT * FROM VALUES ('c1', 'Acme') AS t(company_id, name)"),
    })
    facts.explain()
    assert "BroadcastHashJoin [patent_id" not in capsys.readouterr().out
    assert facts.count() == 1
