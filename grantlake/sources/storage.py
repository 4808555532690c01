"""Shared work folders and small file-system helpers.

Jobs that must write intermediate or output files use a fresh folder under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``), so every
executor can reach it and lineage can be cut with ``checkpoint()``.  Only in
local mode, when the setting is absent, a private temporary folder is used.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Stored texts are long and alike; zstd keeps them smaller than Spark's default codec.
TEXT_CODEC = "zstd"

# Private folders chosen for local sessions without the setting, one per SparkContext.
_LOCAL_ROOTS: dict[int, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Without the setting, a session's own checkpoint folder is used; a local
    session without either gets a private temporary folder, while a cluster
    session fails, since executors could not share a machine-local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder shared by all executors")
        root = _LOCAL_ROOTS.setdefault(id(sc), tempfile.mkdtemp(prefix="grantlake-"))
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has itself made in this run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


@contextmanager
def temporary_work_dir(spark: SparkSession, label: str) -> Iterator[str]:
    """A :func:`new_work_dir` that is removed at the end, also after an error."""
    path = new_work_dir(spark, label)
    try:
        yield path
    finally:
        remove_own_folder(spark, path)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back.

    A scan of text files looks as small as its list of files, and a join would send the
    whole table to the driver and every executor. A staged one has its true size, and its
    text is parsed once.
    """
    df.write.mode("errorifexists").parquet(path, compression=TEXT_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` (file or folder) exists, checked through Spark's own file listing."""
    try:
        spark.read.format("binaryFile").load(path).select("path").limit(0).collect()
        return True
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return False
        raise


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside folder ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (replacing it) through the cluster file system."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode("utf-8")
    finally:
        stream.close()
