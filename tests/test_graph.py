import random

from grantlake.operators.components import spelling_components
from grantlake.operators.graph import connected_components
from grantlake.plans.audits import trends_by_component
from grantlake.plans.legacy import legacy_dashboard, legacy_report


def plain_components(pairs):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(root)}


def test_random_graphs_equal_a_plain_search(spark):
    rng = random.Random(1)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(900, 900), (901, 7), (901, 7)]
    rows = connected_components(spark.createDataFrame([*pairs, (None, 1), (1, None)], "x long, y long")).collect()
    assert {r["id"]: r["component"] for r in rows} == plain_components(pairs)


def test_long_chain_of_spellings_is_one_component(spark):
    n = 5000
    order = list(range(n))
    random.Random(2).shuffle(order)
    rows = [(f"c{order[i]:05}", f"name {i + k}") for i in range(n) for k in (0, 1)]
    found = spelling_components(spark.createDataFrame([*rows, ("alone", None), (None, "name 1")], "company_id string, organization string"))
    assert {r["component_id"]: r["count"] for r in found.groupBy("component_id").count().collect()} == {"c00000": n, "alone": 1}


def test_trend_counts_a_patent_of_two_linked_ids_once(spark):
    patents = spark.createDataFrame([("p1", 2001), ("p2", 2001), ("p3", None), ("p4", 2002)], "patent_id string, year int")
    links = [("p1", "a"), ("p1", "b"), ("p1", "a"), ("p2", "b"), ("p2", "c"), ("p3", "a"), ("p4", "UNKNOWN"), ("p4", "c")]
    components = spark.createDataFrame([("a", "a"), ("b", "a")], "company_id string, component_id string")
    rows = trends_by_component(patents, spark.createDataFrame(links, "patent_id string, company_id string"), components).collect()
    assert sorted(map(tuple, rows)) == [("a", 2001, 2), ("c", 2001, 1), ("c", 2002, 1)]


def test_older_layout_counts_repeated_entity_rows_once(spark):
    many = 50
    tables = {
        "patents": spark.createDataFrame([("p1", "t", 2001), ("p2", "t", 2002)], "patent_id string, title string, year int").selectExpr("*", "DATE'2001-01-02' filing_date", "'-' abstract"),
        "patent_relationships": spark.createDataFrame([("p1", "i1", "c1"), ("p2", "i1", "c1"), ("p2", "i2", "UNKNOWN")], "patent_id string, inventor_id string, company_id string"),
        "inventors": spark.createDataFrame([("i1", "Ann", "US")] * many + [("i1", "Anne", "US"), ("i2", "Bo", "SE")], "inventor_id string, name string, country string"),
        "companies": spark.createDataFrame([("c1", "Co")] * many + [("c1", "CO.")], "company_id string, name string"),
    }
    row = legacy_report(tables).first()
    assert [tuple(x) for x in row.top_inventors] == [("Ann", 2), ("Anne", 2), ("Bo", 1)]
    assert [tuple(x) for x in row.top_companies] == [("CO.", 2), ("Co", 2)]
    assert [tuple(x) for x in row.top_countries] == [("US", 100.0), ("SE", 50.0)]
    panels = {(r.panel, r.label): r.value for r in legacy_dashboard(tables).collect()}
    assert panels[("top_inventors", "Ann")] == panels[("top_countries", "US")] == 2
    assert ("top_inventors", "Bo") not in panels
