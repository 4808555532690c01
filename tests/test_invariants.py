"""Laws that hold whatever the data: partitioning independence, agreeing summaries, totals."""

import pytest
from pyspark.sql import functions as F

from grantlake.plans import queries as Q
from grantlake.plans import report as R
from grantlake.plans.tables import CleanTables
from grantlake.sources.raw import RawTables, read_parquet_table
from tests.compare import normalise
from tests.conftest import data_dir

TABLES = {
    "patents": "patent_records",
    "abstracts": "patent_abstracts",
    "inventors": "inventor_rows",
    "assignee_links": "assignee_links",
    "locations": "locations",
    "assignee_names": "assignee_names",
}


def shuffled_raw(spark, folder, parts, seed):
    frames = {
        k: read_parquet_table(spark, folder, v).withColumn("_r", F.rand(seed)).repartition(parts).sortWithinPartitions("_r").drop("_r")
        for k, v in TABLES.items()
    }
    return RawTables.from_frames(**frames)


def bag(df):
    return normalise(df.collect())


@pytest.mark.parametrize(
    "query",
    [
        lambda t: t.inventors,
        lambda t: t.companies,
        lambda t: Q.top_inventors_by_name(t),
        lambda t: Q.rank_inventors_by_name(t),
        lambda t: R.top_companies_by_id(t),
        lambda t: R.report_document(t),
    ],
)
def test_results_do_not_depend_on_partitioning_or_order(spark, query):
    folder = data_dir("odd")
    base = bag(query(CleanTables.from_parquet_raw(spark, folder)))
    for parts, seed in ((1, 3), (7, 11)):
        assert bag(query(CleanTables.build(shuffled_raw(spark, folder, parts, seed)))) == base


def test_prolific_summaries_agree(spark):
    t = CleanTables.from_parquet_raw(spark, data_dir("sf0.01"))
    a = [tuple(r) for r in Q.prolific_inventors_by_country(t, threshold=15).collect()]
    b = [tuple(r) for r in R.prolific_summary(t, threshold=15).collect()]
    assert a == b and len(a) > 0


def test_yearly_counts_and_undated_add_up(spark):
    from grantlake.plans.audits import yearly_total_reconcile

    for scale in ("sf0.001", "odd"):
        r = yearly_total_reconcile(CleanTables.from_parquet_raw(spark, data_dir(scale))).collect()[0]
        assert r.total_patents == r.dated_patents + r.undated_patents


def test_every_kept_link_names_a_patent(spark):
    t = CleanTables.from_parquet_raw(spark, data_dir("odd"))
    for links in (t.patent_inventor, t.patent_assignee):
        assert links.join(t.patents.select("patent_id"), "patent_id", "left_anti").count() == 0
