"""Every job with a reference statement equals it, on the smallest scale and on the odd rows."""

import pytest

from grantlake import jobs
from grantlake.reference_sql import reference_sql
from tests.compare import diff, duckdb_rows, same_rows
from tests.conftest import data_dir

STATEMENTS = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_equals_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    got = df.collect()
    cols, want = duckdb_rows(folder, STATEMENTS[name])
    assert df.columns == cols
    assert same_rows(got, want), diff(got, want)


def test_ordered_results_keep_their_order(spark):
    folder = data_dir("sf0.001")
    for name in ("rank_inventors_by_name", "patents_per_year", "top_companies_by_id"):
        got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
        _, want = duckdb_rows(folder, STATEMENTS[name])
        assert got == [tuple(r) for r in want], name
