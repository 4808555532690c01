"""Batch merges, spelling components and the approximate queries, each against a brute-force answer."""

import itertools
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from grantlake.operators import builders as B
from grantlake.operators.components import spelling_components
from grantlake.operators.merge import upsert_companies, upsert_inventors
from grantlake.plans import audits as A
from grantlake.plans import dashboard as D
from grantlake.plans.tables import CleanTables
from tests import micro
from tests.conftest import data_dir


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("split", [0, 1, 2])
def test_inventor_merge_equals_full_build(spark, scratch, split):
    raw = micro.raw_tables(spark)
    rows = raw.inventors.withColumn("_b", (F.abs(F.xxhash64(*raw.inventors.columns, F.lit(split))) % 2))
    store = os.path.join(scratch, "store")
    upsert_inventors(spark, store, rows.where("_b = 0").drop("_b"), raw.locations)
    merged = upsert_inventors(spark, store, rows.where("_b = 1").drop("_b"), raw.locations)
    assert bag(merged) == bag(B.build_inventors(raw.inventors, raw.locations))


@pytest.mark.parametrize("split", [0, 1, 2])
def test_company_merge_equals_full_build(spark, scratch, split):
    raw = micro.raw_tables(spark)
    links = raw.assignee_links.withColumn("_b", F.abs(F.xxhash64(*raw.assignee_links.columns, F.lit(split))) % 2)
    names = raw.assignee_names.withColumn("_b", F.abs(F.xxhash64(*raw.assignee_names.columns, F.lit(split + 7))) % 2)
    store = os.path.join(scratch, "store")
    upsert_companies(spark, store, links.where("_b = 0").drop("_b"), names.where("_b = 0").drop("_b"))
    merged = upsert_companies(spark, store, links.where("_b = 1").drop("_b"), names.where("_b = 1").drop("_b"))
    assert bag(merged) == bag(B.build_companies(raw.assignee_links, raw.assignee_names))


def brute_components(pairs):
    ids = sorted({i for i, _ in pairs if i is not None})
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for (a, oa), (b, ob) in itertools.product(pairs, pairs):
            if a and b and oa == ob and label[b] < label[a]:
                label[a] = label[b]
                changed = True
    return {(i, label[i]) for i in ids}


def test_components_against_brute_force(spark):
    # Made-up spelling graph: a chain c4-c3-c2 through shared names, a NULL id, a loner.
    pairs = [("c4", "Acme"), ("c3", "Acme"), ("c3", "ACME"), ("c2", "ACME"), ("c9", "Solo"), (None, "Acme"), ("c1", "Other")]
    df = spark.createDataFrame(pairs, "company_id string, organization string")
    assert set(map(tuple, spelling_components(df).collect())) == brute_components(pairs)


def test_approx_top_inventors_matches_exact_ranking(spark):
    t = CleanTables.from_parquet_raw(spark, data_dir("sf0.01"))
    exact = {r.rel_id: r.patent_count for r in A.distinct_count_by_inventor(t).collect()}
    tenth = sorted(exact.values(), reverse=True)[9]
    approx = A.approx_top_inventors_by_id(t).collect()
    assert len(approx) == 10 and len({r.inventor_id for r in approx}) == 10
    for r in approx:
        assert abs(r.patent_count - exact[r.inventor_id]) <= 0.02 * exact[r.inventor_id]
        assert exact[r.inventor_id] >= 0.98 * tenth


def test_approx_metrics_within_two_percent(spark):
    t = CleanTables.from_parquet_raw(spark, data_dir("sf0.01"))
    exact = D.summary_metrics(t).collect()[0]
    approx = D.approx_summary_metrics(t).collect()[0]
    for e, a in zip(exact, approx):
        assert abs(a - e) <= 0.02 * e
