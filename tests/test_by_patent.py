"""Tables stored by patent id: whole records, and joins that move no rows."""

from collections import Counter

import pytest

from grantlake.plans import documents
from grantlake.plans.queries import patent_relationships
from grantlake.plans.tables import CleanTables
from grantlake.sources.by_patent import read_by_patent, write_by_patent
from tests import micro


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("store") / "by_patent")
    documents.store_by_patent(micro.clean_tables(spark), path, buckets=3)
    return path


def plan_of(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_records_hold_every_link_once(spark, store):
    records = {r.patent_id: r for r in documents.patent_documents(spark, store).collect()}
    plain = {p: ([tuple(x) for x in r.inventors], [tuple(x) for x in r.companies]) for p, r in records.items()}
    acme = ("c1", ["ACME INC", "Acme, Inc."])
    assert plain == {
        "p1": ([("i1", "Anne Lee", "US")], [acme]),
        "p2": ([("i1", "Anne Lee", "US"), ("i2", "Bo Chen", "JP")], [acme, ("c2", ["Unknown Assignee"])]),
        "p3": ([("UNKNOWN", None, None), ("i3", "Bo Chen", "Unknown")], [("UNKNOWN", [])]),
        "p4": ([("i4", "Unknown", "Unknown")], []),
        "p5": ([], [acme]),
    }
    assert records["p1"].abstract == "A widget." and records["p4"].year is None


def test_questions_by_patent_move_no_rows(spark, store):
    stored = read_by_patent(spark, store)
    links = stored["patent_inventor"].select("patent_id", "rel_id"), stored["patent_assignee"].select("patent_id", "company_id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = patent_relationships(CleanTables(stored["patents"], None, None, *links))
        assert "Exchange" not in plan_of(pairs)
        assert "Exchange" not in plan_of(documents.patent_documents(spark, store))
        assert Counter(pairs.collect()) == Counter(patent_relationships(micro.clean_tables(spark)).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_another_session_finds_the_layout(spark, tmp_path):
    path = str(tmp_path / "store")
    write_by_patent({"ids": spark.createDataFrame([(str(i), i) for i in range(50)], "patent_id string, n int")}, path, buckets=4)
    for table in spark.catalog.listTables(pattern="by_patent_*"):
        if "ids" in spark.sql(f"DESCRIBE EXTENDED {table.name}").where("col_name = 'Location'").first().data_type:
            spark.sql(f"DROP TABLE {table.name}")
    counts = read_by_patent(spark, path)["ids"].groupBy("patent_id").count()
    assert "Exchange" not in plan_of(counts) and counts.count() == 50
    with pytest.raises(FileExistsError):
        write_by_patent({"ids": counts}, path)
    with pytest.raises(FileNotFoundError):
        read_by_patent(spark, str(tmp_path / "none"))
