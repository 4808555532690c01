"""The grant-date parser against a plain-Python statement of the same rule, on generated text."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from grantlake.functions import parse_grant_date
from grantlake.functions.dates import EARLIEST_DATE, LATEST_DATE
from grantlake.functions.missing import MISSING_TOKENS

EDGE = " \t\n\x0b\f\r"
ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?", re.ASCII)


def expected(raw):
    if raw is None or raw in MISSING_TOKENS:
        return None
    m = ISO.fullmatch(raw.strip(EDGE))
    if not m:
        return None
    try:
        d = dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None
    return d if EARLIEST_DATE <= d <= LATEST_DATE else None


def date_like():
    year = st.integers(0, 9999).map(lambda y: f"{y:04d}")
    two = st.integers(0, 39).map(lambda v: f"{v:02d}")
    sep = st.sampled_from(["-", "-", "-", "/", ".", ""])
    time = st.sampled_from(["", "", " 00:00:00", "T10:11", "T7:05:09.123", " 25:61", "Z", " x"])
    pad = st.sampled_from(["", "", " ", "  ", "\t", "\n"])
    return st.builds(lambda p, y, s1, m, s2, d, t, q: f"{p}{y}{s1}{m}{s2}{d}{t}{q}", pad, year, sep, two, sep, two, time, pad)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(date_like(), st.sampled_from(list(MISSING_TOKENS)), st.none(), st.text(max_size=12)), min_size=50, max_size=200))
def test_parser_matches_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.d for r in df.select("i", parse_grant_date("v").alias("d")).collect()}
    for i, v in enumerate(values):
        assert got[i] == expected(v), repr(v)


def test_non_ascii_digits_are_not_dates(spark):
    df = spark.createDataFrame([("２０２１-０３-０２",), ("٢٠٢١-٠٣-٠٢",)], "v string")
    assert [r[0] for r in df.select(parse_grant_date("v")).collect()] == [None, None]
