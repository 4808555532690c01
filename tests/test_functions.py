import datetime as dt

import pytest
from pyspark.sql import functions as F

from grantlake.functions import (
    MISSING_TOKENS,
    join_name_parts,
    null_if_missing,
    parse_grant_date,
    percent_text,
    round_half_even,
    round_half_up,
)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_every_missing_token_becomes_null(spark):
    out = one_col(spark, list(MISSING_TOKENS) + ["na", " NA", "Unknown", "x"], null_if_missing)
    assert out[: len(MISSING_TOKENS)] == [None] * len(MISSING_TOKENS)
    assert out[len(MISSING_TOKENS):] == ["na", " NA", "Unknown", "x"]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("2021-03-02", dt.date(2021, 3, 2)),
        ("  2021-03-02 ", dt.date(2021, 3, 2)),
        ("2021-03-02 00:00:00", dt.date(2021, 3, 2)),
        ("2021-03-02T10:11:12", dt.date(2021, 3, 2)),
        ("2021-02-30", None),
        ("2021-13-01", None),
        ("2021/03/02", None),
        ("1601-03-15", None),
        ("1677-09-21", None),
        ("1677-09-22", dt.date(1677, 9, 22)),
        ("2262-04-11", dt.date(2262, 4, 11)),
        ("2262-04-12", None),
        ("NA", None),
        ("", None),
        (None, None),
        ("20210302", None),
    ],
)
def test_grant_date_parsing(spark, raw, expected):
    assert one_col(spark, [raw], parse_grant_date) == [expected]


def test_grant_date_depends_on_each_value_alone(spark):
    values = ["2021/03/02", "2021-03-02", "03/02/2021", "2021-03-02"]
    alone = [one_col(spark, [v], parse_grant_date)[0] for v in values]
    together = one_col(spark, values, parse_grant_date)
    assert alone == together


def test_name_parts_trim_only_spaces(spark):
    df = spark.createDataFrame(
        [("Ann", "Lee"), (None, "Lee"), ("Ann", None), (None, None), (" ", " "), ("\tAnn", "Lee\t"), ("Éva", "Nagy ")],
        "f string, l string",
    )
    out = [r[0] for r in df.select(join_name_parts("f", "l")).collect()]
    assert out == ["Ann Lee", "Lee", "Ann", "Unknown", "Unknown", "\tAnn Lee\t", "Éva Nagy"]


def test_name_parts_strip_any_whitespace(spark):
    df = spark.createDataFrame([("\tAnn", "Lee "), ("　", None)], "f string, l string")
    out = [r[0] for r in df.select(join_name_parts("f", "l", strip_all_whitespace=True)).collect()]
    assert out == ["Ann Lee", "Unknown"]


def test_rounding_modes(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (2.5,), (66.65,)], "x double")
    up = [r[0] for r in df.select(round_half_up(F.col("x"), 2)).collect()]
    even = [r[0] for r in df.select(round_half_even(F.col("x"), 0)).collect()]
    assert up[0] == 0.13
    assert even[:3] == [0.0, 0.0, 2.0]
    text = [r[0] for r in df.select(percent_text(round_half_even(F.col("x"), 1))).collect()]
    assert text[2] == "2.5%" and text[3].endswith("%") and len(text[3].split(".")[1]) == 2
