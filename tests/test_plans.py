"""Plan shapes that matter at scale: no Python in relational plans, pruned scans, bounded windows."""

import pytest

from grantlake import jobs
from tests.conftest import data_dir

RELATIONAL = [
    "build_patents",
    "build_inventors",
    "build_companies",
    "top_inventors_by_name",
    "top_companies_by_name",
    "top_countries_share",
    "rank_inventors_by_name",
    "top_inventors_by_id",
    "report_document",
    "patent_facts_range",
    "range_summary_metrics",
    "dashboard_year_range",
    "patent_details_inner",
]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", RELATIONAL)
def test_no_python_evaluation(spark, name):
    p = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in p


def test_scan_reads_only_needed_columns(spark):
    p = plan(jobs.patents_per_year(spark, data_dir("sf0.001")))
    assert "patent_type" not in p and "num_claims" not in p and "filename" not in p


def test_rank_has_no_window_over_all_names(spark):
    df = jobs.rank_inventors_by_name(spark, data_dir("sf0.001"))
    p = plan(df)
    # The only window runs over the histogram of counts, which is aggregated first.
    assert p.count("Window ") <= 1
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_top_k_before_name_lookup(spark):
    p = plan(jobs.top_inventors_by_id(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in p or "takeOrdered" in p.lower()
