"""Streaming jobs over small made-up files arriving in two waves, with a restart in between."""

import os
from collections import Counter

from grantlake.streaming import jobs as S

PATENTS = [
    ("p1", "utility", "2020-01-07", "Widget", "B2", "3", "0", "f"),
    ("p2", "utility", "2021-02-30", "Gear", "B2", "3", "0", "f"),
    ("p3", "design", "2019-05-05", "Chair", "S1", "1", "0", "f"),
]


def patents_df(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in S.PATENT_COLUMNS))


def test_patents_per_year_restart_counts_each_row_once(spark, scratch):
    src = os.path.join(scratch, "in")
    paths = S.StreamPaths(os.path.join(scratch, "ck"), os.path.join(scratch, "out"))
    patents_df(spark, PATENTS[:2]).write.mode("append").parquet(src)
    S.patents_per_year_stream(spark, src, paths)
    patents_df(spark, PATENTS[2:] + [("p4", "utility", "2020-03-03", "Late", "B2", "1", "0", "f")]).write.mode("append").parquet(src)
    S.patents_per_year_stream(spark, src, paths)
    S.patents_per_year_stream(spark, src, paths)
    assert [tuple(r) for r in S.latest_counts(spark, paths.output).collect()] == [(2019, 1), (2020, 2)]


def test_late_abstract_updates_patent(spark, scratch):
    pat, ab = os.path.join(scratch, "p"), os.path.join(scratch, "a")
    paths = S.StreamPaths(os.path.join(scratch, "ck"), os.path.join(scratch, "out"))
    abstracts = spark.createDataFrame([("p3", "Early abstract.")], "patent_id string, patent_abstract string")
    abstracts.write.mode("append").parquet(ab)
    patents_df(spark, PATENTS).write.mode("append").parquet(pat)
    S.patent_ingest_stream(spark, pat, ab, paths)
    first = {r.patent_id: r.abstract for r in S.current_patents(spark, paths.output).collect()}
    assert first == {"p1": "No abstract available", "p2": "No abstract available", "p3": "Early abstract."}
    spark.createDataFrame([("p1", "Late abstract."), ("p7", "Orphan.")], "patent_id string, patent_abstract string").write.mode("append").parquet(ab)
    S.patent_ingest_stream(spark, pat, ab, paths)
    rows = {r.patent_id: r for r in S.current_patents(spark, paths.output).collect()}
    assert rows["p1"].abstract == "Late abstract." and "p7" not in rows
    assert rows["p2"].filing_date is None and rows["p1"].year == 2020


def test_links_wait_for_their_patent(spark, scratch):
    inv, pat = os.path.join(scratch, "i"), os.path.join(scratch, "p")
    paths = S.StreamPaths(os.path.join(scratch, "ck"), os.path.join(scratch, "out"))
    schema = ", ".join(f"{c} string" for c in S.INVENTOR_COLUMNS)
    links = [("p1", "0", "i1", "A", "B", None, None), ("p1", "0", "i1", "A", "B", None, None), ("p3", "0", "NA", "C", "D", None, None), ("p9", "0", "i9", "E", "F", None, None)]
    spark.createDataFrame(links, schema).write.mode("append").parquet(inv)
    patents_df(spark, PATENTS[:1]).write.mode("append").parquet(pat)
    S.link_ingest_stream(spark, inv, pat, paths)
    patents_df(spark, PATENTS[1:]).write.mode("append").parquet(pat)
    S.link_ingest_stream(spark, inv, pat, paths)
    got = Counter(tuple(r) for r in spark.read.parquet(paths.output).collect())
    assert got == Counter({("p1", "i1"): 2, ("p3", "UNKNOWN"): 1})
