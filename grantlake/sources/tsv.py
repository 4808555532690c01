"""Scans of raw tab-separated bulk files, plain or zipped.

Bulk files are tab-separated with a header line; a field holding a tab, line
break, carriage return or double quote is enclosed in double quotes with inner
quotes doubled.  Spark's CSV reader rewrites CR LF inside quoted fields and
accepts a quote that never closes, so records are found here by
:mod:`grantlake.sources.records` inside Spark tasks.

Plain files are read in byte ranges, many tasks per file.  Files of more than
one range are read twice: a first pass finds out which ranges start inside a
quoted field, the second one parses.  A zip archive is read by one task.  Only
the number of ranges and one header reach the driver.  Missing tokens become
NULL afterwards, as Spark expressions.

Rows shorter than the header are padded with NULL; longer rows keep the
header's fields; a file without a needed column fails the scan.  A quote that
never closes is an error for :func:`scan_tsv`.  :func:`scan_tsv_tolerant` skips
the line that opens it and loses nothing behind it; :func:`broken_lines` gives
the skipped lines.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.sources import records
from grantlake.sources.columns import MissingColumnError, find_column
from grantlake.sources.raw import nullify

BATCH_ROWS = 20_000
RANGE_BYTES = 64 << 20
# More ranges than this share tasks.
MAX_TASKS = 20_000
ZIP_SUFFIX = ".zip"

# Names of the wanted columns, or a function that picks them from a header.
Columns = list[str] | Callable[[list[str]], list[str]] | None

# The reader runs in executor Python workers; ship this module's code
# with the task so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class BrokenQuotingError(ValueError):
    """A record opens a quote that never closes."""


def _open_raw(path: str):
    """Open ``path`` for binary reading on any file system pyarrow knows (local, HDFS, S3...)."""
    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return open(local, "rb")
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path)
    return io.BufferedReader(filesystem.open_input_file(inner), 1 << 20)


def _open(path: str) -> BinaryIO:
    """Bytes of a plain file, or of the single member of a zip archive."""
    raw = _open_raw(path)
    if not path.endswith(ZIP_SUFFIX):
        return raw
    archive = zipfile.ZipFile(raw)
    members = [m for m in archive.infolist() if not m.is_dir()]
    if len(members) != 1:
        raise ValueError(f"{path}: expected one file in the archive, found {len(members)}")
    return archive.open(members[0])


def read_header(path: str) -> list[str]:
    """Column names of a bulk file (its first record)."""
    with _open(path) as stream:
        for kind, text in records.read_range(stream, 0, None, False, False):
            if kind == records.RECORD:
                return records.split_fields(text)
    raise ValueError(f"{path}: empty file, no header")


def _batches(rows: Iterator[list], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of text rows."""
    block: list[list] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*block)], names=names)

    for row in rows:
        block.append(row)
        if len(block) >= BATCH_ROWS:
            yield batch()
            block = []
    if block:
        yield batch()


def _data_records(r: dict) -> Iterator[tuple[str, str]]:
    """``(kind, text)`` of what starts in a range, without the header and empty lines."""
    header_next = r["start"] == 0
    with _open(r["path"]) as stream:
        for kind, text in records.read_range(stream, r["start"], r["end"], r["before"], r["behind"]):
            if header_next and kind == records.RECORD:
                header_next = False
            elif text not in ("", "\r"):
                yield kind, text


def _parsed(r: dict, positions: Callable[[str, list[str]], list[int | None]], tolerant: bool) -> Iterator[list]:
    """The wanted fields of each record that starts in a range."""
    found = None
    for kind, text in _data_records(r):
        if kind == records.BROKEN:
            if tolerant:
                continue
            raise BrokenQuotingError(f"{r['path']}: a quote never closes in {text[:80]!r}")
        if found is None:
            found = positions(r["path"], read_header(r["path"]))
        fields = records.split_fields(text)
        yield [fields[i] if i is not None and i < len(fields) else None for i in found]


def _files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``(path, length)`` of the files that ``paths`` (files, folders or globs) stand for."""
    try:
        return spark.read.format("binaryFile").load(paths).select("path", "length")
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            raise FileNotFoundError(", ".join(paths)) from None
        raise


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for r in batch.to_pylist():
            with _open(r["path"]) as stream:
                summary = records.summarize(stream, r["start"], r["end"])
            yield pa.RecordBatch.from_pylist([r | summary._asdict()], schema=_SURVEYED)


_SURVEYED = pa.schema(
    [("path", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    + [(name, pa.bool_()) for name in records.Summary._fields]
)


def _resolve(ranges: pd.DataFrame) -> pd.DataFrame:
    """Which ranges of one file start or end inside a quoted field."""
    ranges = ranges.sort_values("start")
    rows = ranges[list(records.Summary._fields)].itertuples(index=False)
    states = records.resolve(records.Summary(None if pd.isna(c) else bool(c), bool(o), bool(i)) for c, o, i in rows)
    return ranges[["path", "start", "end"]].assign(before=[b for b, _ in states], behind=[b for _, b in states])


def _ranges(spark: SparkSession, paths: list[str], range_bytes: int) -> tuple[DataFrame, str]:
    """Byte ranges of all files, spread over tasks, and the first file's path."""
    whole = F.col("path").endswith(ZIP_SUFFIX) | (F.col("length") <= range_bytes)
    zero, step = F.lit(0).cast("long"), F.lit(range_bytes).cast("long")
    starts = F.when(whole, F.array(zero)).otherwise(F.sequence(zero, F.greatest(F.col("length") - 1, zero), step))
    ranges = _files(spark, paths).select("path", F.explode(starts).alias("start"), F.when(~whole, step).alias("end"))
    ranges = ranges.withColumn("end", F.col("start") + F.col("end"))
    count, first, last_start = ranges.agg(F.count("*"), F.min("path"), F.max("start")).first()
    if not count:
        raise FileNotFoundError(", ".join(paths))
    tasks = min(count, MAX_TASKS)
    split = ranges.where("end IS NOT NULL")
    no = F.lit(False)
    out = ranges.where("end IS NULL").select("*", no.alias("before"), no.alias("behind"))
    if last_start:
        surveyed = split.repartitionByRange(tasks, "path", "start").mapInArrow(_survey, "path string, start long, end long, closes_earlier boolean, open_from_outside boolean, open_from_inside boolean")
        out = out.unionByName(surveyed.groupBy("path").applyInPandas(_resolve, "path string, start long, end long, before boolean, behind boolean"))
    # Dealt round robin by several tasks, many ranges could meet in one.
    return out.repartitionByRange(tasks, "path", "start"), first


def _scan(spark: SparkSession, paths: list[str], columns: Columns, tolerant: bool, range_bytes: int = RANGE_BYTES) -> DataFrame:
    ranges, first = _ranges(spark, paths, range_bytes)
    header = read_header(first)
    names = list(dict.fromkeys(columns(header) if callable(columns) else header if columns is None else columns))

    def positions(path: str, header: list[str]) -> list[int | None]:
        missing = [n for n in names if n not in header]
        if missing:
            raise ValueError(f"{path}: no column {missing} in header {header}")
        return [header.index(n) for n in names]

    positions(first, header)
    return nullify(_read(ranges, names, lambda r: _parsed(r, positions, tolerant)))


def _read(ranges: DataFrame, names: list[str], rows_of: Callable[[dict], Iterator[list]]) -> DataFrame:
    """One text row for each that ``rows_of`` gives for a range."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                yield from _batches(rows_of(r), names)

    return ranges.mapInArrow(read, ", ".join(f"`{n.replace('`', '``')}` string" for n in names))


def scan_tsv(spark: SparkSession, path: str, columns: Columns = None, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read bulk TSV file(s) as text columns; missing tokens become NULL.

    ``path`` may be a file, a folder or a glob; columns are found by name in
    each file's own header, and the first file's header names all of them.  A
    missing file or a quote that never closes fails.
    """
    return _scan(spark, [path], columns, False, range_bytes)


def scan_tsv_tolerant(spark: SparkSession, path: str, columns: Columns = None, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """As :func:`scan_tsv`, but lines that open a quote that never closes are skipped."""
    return _scan(spark, [path], columns, True, range_bytes)


def broken_lines(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``(file, line)`` of what :func:`scan_tsv_tolerant` skips, for review."""
    ranges, _ = _ranges(spark, [path], range_bytes)

    def broken(r: dict) -> Iterator[list]:
        return ([r["path"], text] for kind, text in _data_records(r) if kind == records.BROKEN)

    return _read(ranges, ["file", "line"], broken)


def scan_zipped_tsv(spark: SparkSession, paths: list[str], columns: Columns = None, tolerant: bool = False) -> DataFrame:
    """Read bulk files given by their plain names, each stored as ``<name>.zip`` when the plain file is absent.

    When both exist only the plain file is read.  Each archive must hold one
    UTF-8 text file; anything else fails the job.
    """
    found = [_plain_or_zip(spark, p) for p in paths]
    missing = [p for p, c in zip(paths, found) if c is None]
    if missing:
        raise FileNotFoundError(", ".join(missing))
    return _scan(spark, found, columns, tolerant)


def _plain_or_zip(spark: SparkSession, path: str) -> str | None:
    """The plain file or folder if it holds anything, else ``<path>.zip``, else None."""
    for candidate in (path, path + ZIP_SUFFIX):
        try:
            if _files(spark, [candidate]).head(1):
                return candidate
        except FileNotFoundError:
            continue
    return None


def find_first_available(spark: SparkSession, folder: str, candidates: list[str], required: bool = True) -> str | None:
    """Path of the first candidate bulk file that exists in ``folder``, plain or zipped.

    Returns None when none exists and the input is optional; raises
    FileNotFoundError when it is required.
    """
    for name in candidates:
        found = _plain_or_zip(spark, f"{folder.rstrip('/')}/{name}")
        if found is not None:
            return found
    if required:
        raise FileNotFoundError(f"none of {candidates} in {folder}")
    return None


def scan_first_available(
    spark: SparkSession,
    folder: str,
    candidates: list[str],
    required: bool = True,
    tolerant: bool = False,
    columns: Columns = None,
) -> DataFrame | None:
    """Scan what :func:`find_first_available` finds."""
    found = find_first_available(spark, folder, candidates, required)
    return None if found is None else _scan(spark, [found], columns, tolerant)


def scan_mixed_releases(spark: SparkSession, paths: list[str], specs, tolerant: bool = False) -> DataFrame:
    """Read files whose headers differ, resolving each file's columns by alias, into one table.

    The first header, in header order, that matches a spec wins; an optional
    field that a file lacks is NULL in its rows.
    """
    ranges, first = _ranges(spark, paths, RANGE_BYTES)

    def positions(path: str, header: list[str]) -> list[int | None]:
        found = [find_column(header, spec.aliases) for spec in specs]
        for spec, name in zip(specs, found):
            if name is None and spec.required:
                raise MissingColumnError(f"{path}: no column for '{spec.name}'")
        return [None if name is None else header.index(name) for name in found]

    positions(first, read_header(first))
    return nullify(_read(ranges, [spec.name for spec in specs], lambda r: _parsed(r, positions, tolerant)))
