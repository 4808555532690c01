"""Audits and yearly counts on the micro set, with hand-worked answers."""

import datetime as dt
from collections import Counter

import pytest

from grantlake.plans import audits as A
from grantlake.plans.dashboard import patent_facts_inner
from tests import micro


@pytest.fixture(scope="module")
def t(spark):
    return micro.clean_tables(spark)


@pytest.fixture(scope="module")
def raw(spark):
    return micro.raw_tables(spark)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_yearly_counts(t):
    assert bag(A.country_patents_per_year(t)) == Counter([("US", 2020, 2), ("JP", 2020, 1)])
    assert bag(A.company_patents_per_year(t)) == Counter([("c1", 2020, 2), ("c2", 2020, 1), ("c1", 2021, 1)])
    assert bag(A.inventor_first_last_year(t)) == Counter([("i1", 2020, 2020, 2), ("i2", 2020, 2020, 1), ("i3", 2021, 2021, 1)])
    assert bag(A.yearly_total_reconcile(t)) == Counter([(5, 4, 1)])


def test_names_and_spellings(t, raw):
    assert bag(A.inventor_name_conflicts(raw)) == Counter([("i1", 2, 2, "Anne Lee")])
    assert bag(A.namesake_inventor_names(t)) == Counter([("Bo Chen", 2)])
    assert bag(A.company_spelling_counts(t)) == Counter([("c1", 2)])
    assert [tuple(r) for r in A.top_companies_canonical(raw, t).collect()] == [("c1", "ACME INC", 3), ("UNKNOWN", None, 1), ("c2", "Unknown Assignee", 1)]


def test_links_and_dates_are_accounted_for(spark, t, raw):
    assert bag(A.link_integrity_audit(raw, t)) == Counter([("patent_inventor", 8, 7, 1, 1), ("patent_assignee", 5, 5, 0, 1)])
    assert bag(A.bad_patent_dates(micro.raw_frames(spark)["patents"])) == Counter([("p4", "2021-02-30")])


def test_older_dashboard_facts(t):
    widget = ("p1", "Widget", dt.date(2020, 1, 7), 2020, "A widget.")
    gear = ("p2", 'Gear "X"', dt.date(2020, 6, 30), 2020, "No abstract available")
    people = [("Anne Lee", "US"), ("Anne Lee", "US"), ("Bo Chen", "JP")]
    expected = [(*widget, "Anne Lee", c, "US") for c in ("ACME INC", "Acme, Inc.")]
    expected += [(*gear, n, c, home) for n, home in people for c in ("ACME INC", "Acme, Inc.", "Unknown Assignee")]
    assert bag(patent_facts_inner(t)) == Counter(expected)
