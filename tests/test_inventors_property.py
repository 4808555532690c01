"""Inventor consolidation against a plain-Python statement of the rule, on generated rows (made up)."""

from hypothesis import given, settings
from hypothesis import strategies as st

from grantlake.functions.missing import MISSING_TOKENS
from grantlake.operators.builders import build_inventors
from grantlake.sources.raw import resolve_inventors, resolve_locations

IDS = ["i1", "i2", "i3", "", "NA", None]
NAMES = ["Ann", "anne", "Zoë", "Zoë", " Bo", "Bo ", "", "NULL", None, "\tCy"]
LOCS = ["L1", "L2", "L3", "L9", "", None]
LOCATIONS = [("L1", "US"), ("L2", "us"), ("L3", "NA")]


def missing(v):
    return v is None or v in MISSING_TOKENS


def expected(rows):
    country_of = {loc: (None if missing(c) else c) for loc, c in LOCATIONS}
    groups = {}
    for inv_id, first, last, loc in rows:
        key = None if missing(inv_id) else inv_id
        g = groups.setdefault(key, {"f": [], "l": [], "c": []})
        if not missing(first):
            g["f"].append(first)
        if not missing(last):
            g["l"].append(last)
        c = None if missing(loc) else country_of.get(loc)
        if c is not None:
            g["c"].append(c)
    out = set()
    for key, g in groups.items():
        name = (max(g["f"], default="") + " " + max(g["l"], default="")).strip(" ") or "Unknown"
        out.add((key, name, max(g["c"], default="Unknown")))
    return out


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(IDS), st.sampled_from(NAMES), st.sampled_from(NAMES), st.sampled_from(LOCS)), min_size=1, max_size=60))
def test_consolidation_matches_rule(spark, rows):
    inv = spark.createDataFrame(
        [("p", r[0], r[1], r[2], r[3]) for r in rows],
        "patent_id string, inventor_id string, disambig_inventor_name_first string, disambig_inventor_name_last string, location_id string",
    )
    locs = spark.createDataFrame(LOCATIONS, "location_id string, disambig_country string")
    got = {tuple(r) for r in build_inventors(resolve_inventors(inv), resolve_locations(locs)).collect()}
    assert got == expected(rows)
