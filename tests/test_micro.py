"""Every builder, query, report and dashboard operator on the micro set, with hand-worked answers."""

from collections import Counter

import pytest

from grantlake.operators import builders as B
from grantlake.plans import dashboard as D
from grantlake.plans import queries as Q
from grantlake.plans import report as R
from tests import micro


@pytest.fixture(scope="module")
def t(spark):
    return micro.clean_tables(spark)


@pytest.fixture(scope="module")
def raw(spark):
    return micro.raw_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def bag(df):
    return Counter(rows(df))


def test_patents_dates_titles_abstracts(t):
    p = {r.patent_id: r for r in t.patents.collect()}
    assert len(p) == 5
    assert p["p4"].filing_date is None and p["p4"].year is None
    assert p["p3"].title is None
    assert p["p1"].abstract == "A widget."
    assert {p[k].abstract for k in ("p2", "p3", "p4", "p5")} == {"No abstract available"}


def test_inventors_independent_maxima(t):
    assert bag(t.inventors) == Counter(
        [
            ("i1", "Anne Lee", "US"),
            ("i2", "Bo Chen", "JP"),
            ("i3", "Bo Chen", "Unknown"),
            ("i4", "Unknown", "Unknown"),
            (None, "Cy Poe", "US"),
        ]
    )


def test_inventors_without_locations(raw):
    out = bag(B.build_inventors_no_location(raw.inventors))
    assert out[("i1", "Anne Lee", "Unknown")] == 1 and len(out) == 5


def test_companies_keep_every_spelling(t):
    assert bag(t.companies) == Counter(
        [("c1", "ACME INC"), ("c1", "Acme, Inc."), ("c2", "Unknown Assignee"), (None, "Unknown Assignee")]
    )


def test_canonical_names_most_frequent_then_smallest(raw):
    out = dict(rows(B.canonical_company_names(raw.assignee_links, raw.assignee_names)))
    assert out == {"c1": "ACME INC", "c2": "Unknown Assignee", None: "Unknown Assignee"}


def test_links_semi_join_and_unknown(t):
    pi = bag(t.patent_inventor)
    assert sum(pi.values()) == 7 and pi[("p2", "i1")] == 2 and pi[("p3", "UNKNOWN")] == 1
    assert all(p != "p9" for p, _ in pi)
    assert sum(bag(t.patent_assignee).values()) == 5
    assert t.patent_assignee.where("company_id = 'UNKNOWN'").count() == 1
    assert Q.patent_relationships(t).count() == 10


def test_top_inventors_by_name_merges_namesakes(t):
    assert rows(Q.top_inventors_by_name(t)) == [("Anne Lee", 2), ("Bo Chen", 2), ("Unknown", 1)]


def test_top_companies_by_name_misses_patents_without_inventors(t):
    assert rows(Q.top_companies_by_name(t)) == [("ACME INC", 2), ("Acme, Inc.", 2), ("Unknown Assignee", 1)]


def test_country_shares(t):
    assert rows(Q.top_countries_share(t)) == [("US", 2, 40.0), ("JP", 1, 20.0)]
    assert rows(R.country_share_of_total(t)) == [("US", 2, 40.0), ("JP", 1, 20.0)]


def test_patents_per_year(t):
    assert rows(Q.patents_per_year(t)) == [(2020, 2), (2021, 2)]


def test_details_row_counts(t):
    assert Q.patent_details_inner(t).count() == 11
    assert Q.patent_details_left(t).count() == 16


def test_details_left_equals_unlimited_join_cut(t, spark):
    from pyspark.sql import functions as F

    inv = t.inventors.select(F.col("inventor_id").alias("rel_id"), F.col("name").alias("inventor_name"))
    comp = t.companies.select("company_id", F.col("name").alias("company_name"))
    full = (
        t.patents.select("patent_id", "title")
        .join(t.patent_inventor, "patent_id", "left")
        .join(t.patent_assignee, "patent_id", "left")
        .join(inv, "rel_id", "left")
        .join(comp, "company_id", "left")
        .select(*Q.DETAIL_COLUMNS)
    )
    order = [F.col(c).asc_nulls_first() for c in Q.DETAIL_COLUMNS]
    for limit in (1, 3, 7, 100):
        assert rows(Q.patent_details_left(t, limit)) == rows(full.orderBy(*order).limit(limit))


def test_prolific_strictly_greater(t):
    assert rows(Q.prolific_inventors_by_country(t, threshold=1)) == [("US", 1, 2)]
    assert rows(R.prolific_summary(t, threshold=1)) == [("US", 1, 2)]
    assert rows(Q.prolific_inventors_by_country(t, threshold=2)) == []


def test_rank_with_gaps(t):
    assert rows(Q.rank_inventors_by_name(t)) == [("Anne Lee", 2, 1), ("Bo Chen", 2, 1), ("Unknown", 1, 3)]


def test_report_rankings_by_id(t):
    expected = [("Anne Lee", 2), (None, 1), ("Bo Chen", 1), ("Bo Chen", 1), ("Unknown", 1)]
    assert rows(R.top_inventors_by_id(t)) == expected
    assert rows(R.top_inventors_numbered(t)) == [e + (i + 1,) for i, e in enumerate(expected)]
    assert rows(R.top_companies_by_id(t)) == [("ACME INC", 3), ("Acme, Inc.", 3), (None, 1), ("Unknown Assignee", 1)]


def test_report_document_cuts_company_spellings(t):
    doc = R.report_document(t, k=3).collect()[0]
    assert doc.total_patents == 5
    assert [tuple(x) for x in doc.top_companies] == [("ACME INC", 3), ("Acme, Inc.", 3), (None, 1)]
    assert [tuple(x) for x in doc.top_countries] == [("US", 40.0), ("JP", 20.0)]


def test_dashboard(t):
    assert rows(D.year_bounds(t)) == [(2020, 2021)]
    assert D.patent_facts(t).count() == 15
    assert rows(D.summary_metrics(t)) == [(4, 3, 3)]
    assert rows(D.range_top_inventors(t)) == [("Anne Lee", 2), ("Bo Chen", 2)]
    assert rows(D.range_country_share_text(t)) == [("US", 2, "66.7%"), ("JP", 1, "33.3%")]
    assert rows(D.range_patents_per_year(t)) == [(2020, 2), (2021, 2)]


def test_dashboard_metrics_equal_counts_over_the_full_facts(t):
    from pyspark.sql import functions as F

    facts = D.patent_facts(t)
    direct = facts.agg(F.countDistinct("patent_id"), F.countDistinct("inventor_name"), F.countDistinct("company_name"))
    assert rows(D.summary_metrics(t)) == rows(direct)


def test_empty_and_reversed_ranges(t):
    assert rows(D.summary_metrics(t, 1990, 1991)) == [(0, 0, 0)]
    assert rows(D.dashboard_view(t, 2021, 2020)) == [
        ("metrics", "total_patents", 0),
        ("metrics", "unique_inventors", 0),
        ("metrics", "unique_companies", 0),
    ]
    assert D.patent_facts(t, 2021, 2021).select("patent_id").distinct().count() == 2


def test_canonical_company_table_has_one_row_per_id(raw):
    table = B.build_companies(raw.assignee_links, raw.assignee_names, canonical=True)
    assert bag(table) == Counter([("c1", "ACME INC"), ("c2", "Unknown Assignee"), (None, "Unknown Assignee")])
