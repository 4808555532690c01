"""Published tables: each write is a new version folder, readers see only complete versions.

A table ``<root>/<name>`` holds version folders ``v-<UTC time>-<run id>``.
A version becomes visible when Spark's job commit writes its ``_SUCCESS``
marker, i.e. after every task's files are in place.  A run that is stopped
part way leaves a version without the marker, which readers ignore; a later
run simply writes a newer version.  So a reader always sees a table either as
it was or complete, and repeated or restarted runs never append to each other.

Jobs with several outputs put all of them into one run folder
``<root>/v-<UTC time>-<run id>`` (:func:`new_run`).  Its marker is written last,
so readers see either all outputs of a run or none.  A run that fails or is
cancelled removes its folder; one whose process is killed leaves it unseen.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from grantlake.sources.storage import exists, list_children, remove_own_folder, write_text_file

VERSION_PREFIX = "v-"
COMMIT_MARKER = "_SUCCESS"
RUN_MARKER = "_COMPLETE"


def new_version_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


@contextmanager
def new_run(spark: SparkSession, root: str) -> Iterator[str]:
    """Folder for all outputs of one run; readers see it once the block has ended without an error."""
    path = f"{root.rstrip('/')}/{VERSION_PREFIX}{new_version_id()}"
    try:
        yield path
        write_text_file(spark, f"{path}/{RUN_MARKER}", "")
    except BaseException:
        remove_own_folder(spark, path)
        raise


def latest_run(spark: SparkSession, root: str) -> str:
    """Folder of the newest complete run."""
    for child in reversed(list_children(spark, root)):
        if child.startswith(VERSION_PREFIX) and exists(spark, f"{root.rstrip('/')}/{child}/{RUN_MARKER}"):
            return f"{root.rstrip('/')}/{child}"
    raise FileNotFoundError(f"no complete run under {root}")


def publish(df: DataFrame, root: str, name: str, version: str) -> str:
    """Write ``df`` as version ``version`` of table ``name``; returns the version folder."""
    path = f"{root.rstrip('/')}/{name}/{VERSION_PREFIX}{version}"
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest complete version of a table, or None."""
    base = f"{root.rstrip('/')}/{name}"
    for child in reversed(list_children(spark, base)):
        if child.startswith(VERSION_PREFIX) and exists(spark, f"{base}/{child}/{COMMIT_MARKER}"):
            return f"{base}/{child}"
    return None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest complete version of a table."""
    path = latest_version(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no complete version of table '{name}' under {root}")
    return spark.read.parquet(path)
