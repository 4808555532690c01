"""Recovered owners, company profiles and column profiles on hand-made rows with hand-worked answers."""

from grantlake.operators.builders import canonical_company_names
from grantlake.plans import owners
from grantlake.plans.file_profile import profile_columns
from grantlake.sources.columns import resolve_assignee_links
from tests import micro


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_missing_owners_are_found_by_release_then_by_spelling(spark):
    links = [
        ("p1", "0", "a1", "a2", "n"), ("p2", "0", "a1", "a2", "n"), ("p3", "0", "a1", "a2", "m"),
        ("p4", "0", "a1", "", ""), ("p5", "0", "z", "", None), ("p5", "0", "z", "", None), ("p6", "0", "NA", "", ""), ("p7", "0", "z", "a2", ""),
    ]
    columns = "patent_id string, assignee_sequence string, disamb_assignee_id_2001 string, disamb_assignee_id_2002 string, disamb_assignee_id_2003 string"
    names = [("p1", "0", "acme inc."), ("p3", "0", "Other"), ("p5", "0", "ACME,  Inc"), ("p6", "0", " . ")]
    raw = spark.createDataFrame(links, columns)
    found = owners.recover_missing_company_ids(raw, spark.createDataFrame(names, "patent_id string, assignee_sequence string, organization string"))
    assert rows(found) == [("p4", "0", "n", "release"), ("p5", "0", "n", "spelling"), ("p6", "0", None, "none"), ("p7", "0", "n", "release")]
    patents = spark.createDataFrame([("p3",), ("p4",), ("p5",), ("p6",)], "patent_id string")
    resolved = resolve_assignee_links(raw).replace("", None)
    assert rows(owners.links_with_recovered_ids(resolved, patents, found)) == [("p3", "m"), ("p4", "n"), ("p5", "n"), ("p5", "n"), ("p6", "UNKNOWN")]


def test_company_profiles(spark):
    raw = micro.raw_tables(spark)
    profiles = owners.company_profiles(micro.clean_tables(spark), canonical_company_names(raw.assignee_links, raw.assignee_names))
    found = {r.company_id: (r.name, r.patent_count, *[[tuple(x) for x in c] for c in r[3:]]) for r in profiles.collect()}
    assert found == {
        "c1": ("ACME INC", 3, [(2020, 2), (2021, 1)], [("i1", "Anne Lee", 2), ("i2", "Bo Chen", 1)], [("US", 2), ("JP", 1)], [("c2", "Unknown Assignee", 1)]),
        "c2": ("Unknown Assignee", 1, [(2020, 1)], [("i1", "Anne Lee", 1), ("i2", "Bo Chen", 1)], [("JP", 1), ("US", 1)], [("c1", "ACME INC", 1)]),
    }


def test_only_the_leading_entries_stay(spark):
    counts = spark.createDataFrame([("c", f"i{n}", n // 2) for n in range(9)], "company_id string, item string, patents long")
    assert rows(owners._leading(counts, "item", 3)) == [("c", "i6", 3, 2), ("c", "i7", 3, 3), ("c", "i8", 4, 1)]


def test_column_profiles(spark):
    full = spark.createDataFrame([("b", "NA"), ("b", None), ("é", ""), ("a", "n/a"), ("a", "NaN")], "x string, y string")
    empty = spark.createDataFrame([], "z string")
    assert rows(profile_columns({"full": full, "empty": empty})) == [
        ("empty", "z", 0, 0, 0, None, 0, None, None, None),
        ("full", "x", 5, 0, 3, "a", 2, "a", "é", 1),
        ("full", "y", 5, 5, 0, None, 0, None, None, None),
    ]
