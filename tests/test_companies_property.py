"""Company tables against a plain-Python statement of their rules, on generated rows (made up)."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from grantlake.functions.missing import MISSING_TOKENS
from grantlake.operators.builders import build_companies, canonical_company_names
from grantlake.sources.raw import resolve_assignee_links, resolve_assignee_names

SLOTS = [("p1", "0"), ("p1", "1"), ("p2", "0"), ("p3", "0"), ("p4", "0")]
IDS = ["c1", "c2", "c3", "", "NA", None]
ORGS = ["ACME", "Acme", "ACME ", "Beta, Inc.", "", "null", None]


def missing(v):
    return v is None or v in MISSING_TOKENS


def clean(v):
    return None if missing(v) else v


def expected(links, names):
    pairs = [(clean(cid), org) for (p, s, cid) in links for (p2, s2, org) in names if (p, s) == (p2, s2) and not missing(org)]
    ids = {clean(cid) for _, _, cid in links}
    spellings = {}
    counts = Counter()
    for cid, org in pairs:
        if cid is not None:
            spellings.setdefault(cid, set()).add(org)
            counts[(cid, org)] += 1
    table = set()
    canon = set()
    for cid in ids:
        if cid is None or cid not in spellings:
            table.add((cid, "Unknown Assignee"))
            canon.add((cid, "Unknown Assignee"))
        else:
            table |= {(cid, org) for org in spellings[cid]}
            best = min(spellings[cid], key=lambda org: (-counts[(cid, org)], org))
            canon.add((cid, best))
    return table, canon


@settings(max_examples=5, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(SLOTS), st.sampled_from(IDS)), min_size=1, max_size=25),
    st.lists(st.tuples(st.sampled_from(SLOTS), st.sampled_from(ORGS)), max_size=25),
)
def test_companies_match_rule(spark, link_rows, name_rows):
    links = [(p, s, cid) for (p, s), cid in link_rows]
    names = [(p, s, org) for (p, s), org in name_rows]
    ldf = resolve_assignee_links(
        spark.createDataFrame(links, "patent_id string, assignee_sequence string, disamb_assignee_id_20240101 string")
    )
    ndf = resolve_assignee_names(
        spark.createDataFrame(names, "patent_id string, assignee_sequence string, raw_assignee_organization string")
    )
    table, canon = expected(links, names)
    got_table = [tuple(r) for r in build_companies(ldf, ndf).collect()]
    assert len(got_table) == len(set(got_table)) and set(got_table) == table
    assert {tuple(r) for r in canonical_company_names(ldf, ndf).collect()} == canon
