"""Exact round trip of generated text through a bulk TSV file and the scan (made-up values)."""

import os
import uuid

from hypothesis import given, settings
from hypothesis import strategies as st

from grantlake.functions.missing import MISSING_TOKENS
from grantlake.sources import tsv

PIECES = ["a", "Z", " ", "\t", "\n", "\r", "\r\n", '"', '""', "\\", "é", "Ω", "µ", "x y", "NA"]


def field():
    return st.one_of(st.none(), st.lists(st.sampled_from(PIECES), max_size=6).map("".join), st.text(max_size=8))


def quote(v):
    if v is None:
        return ""
    if any(c in v for c in '\t\n\r"'):
        return '"' + v.replace('"', '""') + '"'
    return v


def expected(v):
    return None if v is None or v in MISSING_TOKENS else v


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(field(), field()), min_size=1, max_size=40), st.sampled_from(["\n", "\r\n"]))
def test_round_trip(spark, tmp_path_factory, rows, line_end):
    # Surrogates cannot be written as UTF-8; the bulk files are UTF-8 text.
    rows = [tuple(v.encode("utf-8", "surrogatepass").decode("utf-8", "replace") if v else v for v in r) for r in rows]
    folder = tmp_path_factory.mktemp("tsv")
    path = os.path.join(folder, f"{uuid.uuid4().hex}.tsv")
    lines = ["id\tvalue\tother"] + [f"r{i}\t{quote(a)}\t{quote(b)}" for i, (a, b) in enumerate(rows)]
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(line_end.join(lines) + line_end)
    got = {r.id: (r.value, r.other) for r in tsv.scan_tsv(spark, path).collect()}
    assert got == {f"r{i}": (expected(a), expected(b)) for i, (a, b) in enumerate(rows)}
