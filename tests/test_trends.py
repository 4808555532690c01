"""Trends over the years on hand-made rows with hand-worked answers."""

import pytest

from grantlake.plans import trends as T
from grantlake.plans.tables import CleanTables

PATENT_COLUMNS = "patent_id string, title string, filing_date date, year int, abstract string"
NONE = "No abstract available"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def tables(spark, patents=(), inventors=(), inventor_links=(), company_links=()):
    dated = spark.createDataFrame([(i, t, d, int(d[:4]) if d else None, a) for i, t, d, a in patents], PATENT_COLUMNS.replace("date date", "date string"))
    return CleanTables(
        patents=dated.withColumn("filing_date", dated.filing_date.cast("date")),
        inventors=spark.createDataFrame(list(inventors), "inventor_id string, name string, country string"),
        companies=None,
        patent_inventor=spark.createDataFrame(list(inventor_links), "patent_id string, rel_id string"),
        patent_assignee=spark.createDataFrame(list(company_links), "patent_id string, company_id string"),
    )


def test_moves_between_companies(spark):
    patents = [(f"p{i}", "", d, NONE) for i, d in enumerate(["2001-01-02", "2001-01-02", "2002-01-01", "2003-01-07", None, "2004-01-06", "2005-01-04"])]
    owners = [("p0", "A"), ("p1", "B"), ("p1", "B"), ("p2", "B"), ("p2", "C"), ("p4", "X"), ("p5", "A"), ("p6", "UNKNOWN")]
    # "ann" works for A and B on one date, then for B and C; p3 has no owner, p4 no date.
    inventors = [(p, "ann") for p in ("p0", "p1", "p2", "p3", "p4", "p5", "p6")] + [("p0", "bo"), ("p2", "bo"), ("p2", "bo"), ("p0", "UNKNOWN"), ("p2", "UNKNOWN")]
    moves = T.inventor_company_moves(tables(spark, patents, inventor_links=inventors, company_links=owners))
    assert rows(moves) == [("A", "B", 1, 1), ("A", "C", 2, 2), ("B", "A", 1, 1), ("C", "A", 1, 1)]


def test_terms_of_accents_hyphens_and_empty_texts(spark):
    patents = [
        ("p1", "Café-Maker's GEAR", "2001-01-02", "gear, 3D gear"),
        ("p2", None, "2001-01-02", "Gear\nbox"),
        ("p3", "", "2001-01-02", NONE),
        ("p4", "no", "2002-01-01", NONE),
        ("p5", "gear", None, "undated"),
    ]
    trends = {(r.term, r.year): (r.patent_count, r.share_percent) for r in T.term_trends_per_year(tables(spark, patents)).collect()}
    third = pytest.approx(100 / 3)
    assert trends == {("gear", 2001): (2, pytest.approx(200 / 3)), ("no", 2002): (1, 100.0)} | {(t, 2001): (1, third) for t in ("caf", "maker", "s", "d", "box")}


@pytest.mark.parametrize("days, median, p90", [([5], 5.0, 5), ([1, 4], 2.5, 4), ([3, 1, 2], 2.0, 3), (list(range(10)), 4.5, 8), ([7] * 5 + [1] * 6, 1.0, 7), ([0, 0, 9, 9], 4.5, 9)])
def test_grant_lag_equals_a_plain_sort(spark, days, median, p90):
    patents = [(f"p{i}", "utility", "2001-01-30") for i in range(len(days))] + [("late", "utility", "2001-01-30"), ("undated", "utility", "soon")]
    filed = [(f"p{i}", f"2001-01-{30 - d:02d}") for i, d in enumerate(days)] + [("late", "2001-02-01"), ("undated", "2001-01-01"), ("other", "2001-01-01")]
    lag = T.grant_lag_by_year(spark.createDataFrame(patents, "patent_id string, patent_type string, patent_date string"), spark.createDataFrame(filed, "patent_id string, filing_date string"))
    assert rows(lag) == [(2001, "utility", len(days), median, p90)]


def test_three_countries_make_three_pairs(spark):
    inventors = [("a", "", "us"), ("b", "", " DE "), ("c", "", "JP"), ("d", "", "US "), ("e", "", "Unknown"), ("f", "", " ")]
    links = [("p1", i) for i in "abcdefa"] + [("p2", "a"), ("p2", "d"), ("p3", "a"), ("p3", "b")]
    patents = [("p1", "", "2001-01-02", ""), ("p2", "", "2001-01-02", ""), ("p3", "", None, "")]
    pairs = T.country_coinvention_per_year(tables(spark, patents, inventors, links))
    assert rows(pairs) == [("DE", "JP", 2001, 1), ("DE", "US", 2001, 1), ("JP", "US", 2001, 1)]


def test_crosswalk_of_merged_split_and_dropped_ids(spark):
    links = [("p1", "0", "a", "n"), ("p1", "0", "a", "n"), ("p2", "0", "a", "m"), ("p3", "0", "a", ""), ("p4", "0", "a", None), ("p5", "0", "b", "n"), ("p6", "0", "NA", "n")]
    columns = "patent_id string, assignee_sequence string, disamb_assignee_id_2001 string, disamb_assignee_id_2002 string"
    found = {(r.old_id, r.new_id): (r.slot_count, r.share) for r in T.company_id_crosswalk(spark.createDataFrame(links, columns)).collect()}
    assert found == {("a", "n"): (1, 0.25), ("a", "m"): (1, 0.25), ("a", None): (2, 0.5), ("b", "n"): (1, 1.0)}
