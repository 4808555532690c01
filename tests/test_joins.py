from collections import Counter

import pytest

from grantlake.operators import builders as B
from grantlake.operators.joins import join_split_sentinel


@pytest.mark.parametrize("how", ["inner", "left"])
def test_split_join_equals_plain_join(spark, how):
    links = spark.createDataFrame(
        [("p1", "UNKNOWN"), ("p2", "UNKNOWN"), ("p3", "i1"), ("p4", None), ("p5", "i9"), ("p6", "i1")],
        "patent_id string, rel_id string",
    )
    lookup = spark.createDataFrame(
        [("UNKNOWN", "a literal id"), ("i1", "Ann"), ("i2", "Bo"), (None, "nameless")],
        "rel_id string, name string",
    )
    plain = Counter(map(tuple, links.join(lookup, "rel_id", how).collect()))
    split = Counter(map(tuple, join_split_sentinel(links, lookup, "rel_id", how).collect()))
    assert split == plain


def test_tables_that_grow_with_patents_are_never_sent_whole(spark, capsys):
    """However small a table looks, no task gets all patents or all printed names."""
    patents = spark.sql("SELECT * FROM VALUES ('p1') AS t(patent_id)")
    inventors = spark.sql("SELECT * FROM VALUES ('p1', 'i1') AS t(patent_id, inventor_id)")
    owners = spark.sql("SELECT * FROM VALUES ('p1', '0', 'c1', 'c1') AS t(patent_id, assignee_sequence, company_id, assignee_id)")
    names = spark.sql("SELECT * FROM VALUES ('p1', '0', 'Acme') AS t(patent_id, assignee_sequence, organization)")
    lists = spark.sql("SELECT * FROM VALUES ('p1', 'i1', 'c1') AS t(patent_id, inventor_id, assignee_id)")
    for joined in (
        B.build_patent_inventor(inventors, patents),
        B.build_patent_assignee(owners, patents),
        B.build_relationships_outer(inventors, owners, patents).select("patent_id"),
        B.build_relationships_exploded(lists, patents),
        B.company_name_candidates(owners, names),
    ):
        joined.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin [patent_id" in plan and "BroadcastHashJoin" not in plan
        assert joined.count() == 1
