"""Raw bulk-file scans: quoting, line ends, ragged rows, broken quotes, zips, aliases."""

import os
import zipfile

import pytest
from pyspark.sql import functions as F

from grantlake.sources import columns as C
from grantlake.sources import tsv

# Made-up bulk file content exercising the quoting rules.
TRICKY = (
    'patent_id\tpatent_title\tpatent_date\r\n'
    'p1\t"Gear ""X"""\t2020-01-07\r\n'
    'p2\t"tab\there"\t2020-01-08\n'
    'p3\t"line\r\nbreak"\tNA\n'
    'p4\ttrailing backslash\\\t\n'
    'p5\t  padded  \t2020-01-09\n'
)


def write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def as_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_quoting_line_ends_and_tokens(spark, scratch):
    path = write(os.path.join(scratch, "g_patent.tsv"), TRICKY)
    out = as_rows(tsv.scan_tsv(spark, path))
    assert out == [
        ("p1", 'Gear "X"', "2020-01-07"),
        ("p2", "tab\there", "2020-01-08"),
        ("p3", "line\r\nbreak", None),
        ("p4", "trailing backslash\\", None),
        ("p5", "  padded  ", "2020-01-09"),
    ]


def test_column_subset(spark, scratch):
    path = write(os.path.join(scratch, "g_patent.tsv"), TRICKY)
    assert tsv.scan_tsv(spark, path, ["patent_id"]).columns == ["patent_id"]


def test_missing_file_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        tsv.scan_tsv(spark, os.path.join(scratch, "absent.tsv"))


def test_unclosed_quote_fails_strict_and_is_skipped_tolerant(spark, scratch):
    text = "patent_id\tpatent_abstract\na\tfine\nshort-1\nlong-1\tx\textra\tmore\nbroken-1\t\"never closes\n"
    path = write(os.path.join(scratch, "g_patent_abstract.tsv"), text)
    with pytest.raises(Exception, match="never|unexpected end|Broken|quote"):
        tsv.scan_tsv(spark, path).collect()
    assert as_rows(tsv.scan_tsv_tolerant(spark, path)) == [("a", "fine"), ("long-1", "x"), ("short-1", None)]


def test_header_only_file(spark, scratch):
    path = write(os.path.join(scratch, "g_patent.tsv"), "patent_id\tpatent_title\n")
    assert tsv.scan_tsv(spark, path).count() == 0


def _zip(plain, archive):
    with zipfile.ZipFile(archive, "w") as z:
        z.write(plain, arcname=os.path.basename(plain))


def test_zip_only_and_plain_wins(spark, scratch):
    plain_dir = os.path.join(scratch, "plain")
    os.makedirs(plain_dir)
    a = write(os.path.join(plain_dir, "part_a.tsv"), "patent_id\tv\nx1\t1\n")
    b = write(os.path.join(plain_dir, "part_b.tsv"), "patent_id\tv\nx2\t2\r\nx3\t\"q\r\nr\"\n")
    zdir = os.path.join(scratch, "zips")
    os.makedirs(zdir)
    _zip(a, os.path.join(zdir, "part_a.tsv.zip"))
    _zip(b, os.path.join(zdir, "part_b.tsv.zip"))
    names = [os.path.join(zdir, "part_a.tsv"), os.path.join(zdir, "part_b.tsv")]
    assert as_rows(tsv.scan_zipped_tsv(spark, names)) == [("x1", "1"), ("x2", "2"), ("x3", "q\r\nr")]
    # A plain file beside its zip is read instead of the archive.
    write(os.path.join(zdir, "part_a.tsv"), "patent_id\tv\nplain\t9\n")
    assert ("plain", "9") in as_rows(tsv.scan_zipped_tsv(spark, names))


def test_zip_with_binary_member_fails(spark, scratch):
    member = os.path.join(scratch, "bad.tsv")
    with open(member, "wb") as f:
        f.write(b"\xff\xfe\x00binary")
    _zip(member, os.path.join(scratch, "bad.tsv.zip"))
    os.remove(member)
    with pytest.raises(Exception):
        tsv.scan_zipped_tsv(spark, [member]).collect()


def test_first_available(spark, scratch):
    write(os.path.join(scratch, "g_persistent_inventor.tsv"), "patent_id\tinventor_id\np1\ti1\n")
    df = tsv.scan_first_available(spark, scratch, ["g_inventor_disambiguated.tsv", "g_persistent_inventor.tsv"])
    assert as_rows(df) == [("p1", "i1")]
    write(os.path.join(scratch, "g_inventor_disambiguated.tsv"), "patent_id\tinventor_id\np2\ti2\n")
    df = tsv.scan_first_available(spark, scratch, ["g_inventor_disambiguated.tsv", "g_persistent_inventor.tsv"])
    assert as_rows(df) == [("p2", "i2")]
    assert tsv.scan_first_available(spark, scratch, ["nothing.tsv"], required=False) is None
    with pytest.raises(FileNotFoundError):
        tsv.scan_first_available(spark, scratch, ["nothing.tsv"], required=True)


def test_alias_resolution(spark):
    df = spark.createDataFrame([("p", "i", "F", "L", "x", "y")], "PATENT_ID string, Id string, first_name string, LAST_NAME string, extra string, Name_First string")
    out = C.resolve_columns(df, C.INVENTOR_SPECS)
    assert out.columns == ["patent_id", "inventor_id", "name_first", "name_last", "location_id"]
    # first_name comes before Name_First in header order, so it wins.
    assert tuple(out.collect()[0]) == ("p", "i", "F", "L", None)
    with pytest.raises(C.MissingColumnError):
        C.resolve_columns(df.drop("Id"), C.INVENTOR_SPECS)


def test_latest_version_column(spark):
    df = spark.createDataFrame([("p", "0", "a", "b", "c")], "patent_id string, assignee_sequence string, disamb_assignee_id_20240331 string, disamb_assignee_id_20241231 string, disamb_assignee_id_20230630 string")
    assert C.latest_version_column(df) == "disamb_assignee_id_20241231"
    assert tuple(C.resolve_assignee_links(df).collect()[0]) == ("p", "0", "b")
    with pytest.raises(C.MissingColumnError):
        C.latest_version_column(df.select("patent_id", F.col("disamb_assignee_id_20240331").alias("DISAMB_ASSIGNEE_ID_2025")))


def test_mixed_releases(spark, scratch):
    write(os.path.join(scratch, "r1.tsv"), "Patent_ID\tTITLE\tfiling_date\np1\tA\t2020-01-01\n")
    write(os.path.join(scratch, "r2.tsv"), "patent_date\tpatent_title\ttitle\tpatent_id\n2021-01-01\tB\tshadow\tp2\n")
    out = tsv.scan_mixed_releases(spark, [os.path.join(scratch, "r1.tsv"), os.path.join(scratch, "r2.tsv")], C.PATENT_SPECS)
    assert as_rows(out) == [("p1", "A", "2020-01-01"), ("p2", "B", "2021-01-01")]


@pytest.mark.parametrize("range_bytes", [7, 40, 1 << 20])
def test_ranges_of_any_length_give_the_same_rows(spark, scratch, range_bytes):
    path = write(os.path.join(scratch, "g_patent.tsv"), TRICKY)
    exact = as_rows(tsv.scan_tsv(spark, path))
    assert as_rows(tsv.scan_tsv(spark, path, range_bytes=range_bytes)) == exact and len(exact) == 5


def test_a_large_file_is_read_by_several_tasks(spark, scratch):
    path = write(os.path.join(scratch, "g_patent.tsv"), "patent_id\tv\n" + "".join(f"p{i}\t\"a\n{i}\"\n" for i in range(3000)))
    df = tsv.scan_tsv(spark, path, range_bytes=4096)
    assert df.count() == 3000
    assert df.select(F.spark_partition_id()).distinct().count() > 4


def test_a_file_without_a_needed_column_fails(spark, scratch):
    write(os.path.join(scratch, "a.tsv"), "patent_id\tv\np1\t1\n")
    write(os.path.join(scratch, "b.tsv"), "patent_id\tw\np2\t2\n")
    with pytest.raises(Exception, match="no column"):
        tsv.scan_tsv(spark, scratch).collect()


def test_mixed_releases_with_headers_differing_only_in_case(spark, scratch):
    # Both "Title" and "title" match the title aliases; the first in header order wins.
    write(os.path.join(scratch, "r.tsv"), "patent_id\tTitle\ttitle\tPATENT_DATE\np1\tfirst\tsecond\t2020-01-01\n")
    out = tsv.scan_mixed_releases(spark, [os.path.join(scratch, "r.tsv")], C.PATENT_SPECS)
    assert as_rows(out) == [("p1", "first", "2020-01-01")]


@pytest.mark.parametrize("range_bytes", [11, 1 << 20])
@pytest.mark.parametrize("at", [0, 5, 11])
def test_rows_behind_a_broken_quote_are_kept(spark, scratch, at, range_bytes):
    # The broken record is made up; its quote would otherwise run to the quoted row.
    lines = [f"a{i}\tx{i}" for i in range(10)] + ['q\t"say ""hi""\nagain"']
    lines.insert(at, 'broken\t"lost')
    path = f"{scratch}/broken.tsv"
    with open(path, "w", newline="") as f:
        f.write("patent_id\tpatent_abstract\n" + "\n".join(lines) + "\n")
    rows = {r.patent_id: r.patent_abstract for r in tsv.scan_tsv_tolerant(spark, path, range_bytes=range_bytes).collect()}
    assert [r.line for r in tsv.broken_lines(spark, path, range_bytes).collect()] == ['broken\t"lost']
    assert rows == {**{f"a{i}": f"x{i}" for i in range(10)}, "q": 'say "hi"\nagain'}


def test_every_range_has_a_task_of_its_own(spark, tmp_path):
    """Files of several tasks' listings, whole and split ones, are read one range at a time."""
    for n in range(40):
        (tmp_path / f"{n:02d}.tsv").write_text("id\n" + f"{n}\n" * (1 + n % 3))
    ranges, _ = tsv._ranges(spark, [str(tmp_path)], 6)
    per_task = ranges.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) > 40 and {r["count"] for r in per_task} == {1}
    assert tsv.scan_tsv(spark, str(tmp_path), range_bytes=6).count() == sum(1 + n % 3 for n in range(40))
