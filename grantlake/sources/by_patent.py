"""Tables stored in buckets by patent id, so that joins and groupings by it move no rows.

All tables of a store have the same number of buckets, which is part of the folder's
name: a reader in another session finds it there and declares the same layout.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from grantlake.sources.storage import list_children

KEY = "patent_id"
_SUFFIX = "-buckets"


def _table_name(path: str) -> str:
    return f"by_patent_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"


def write_by_patent(tables: dict[str, DataFrame], folder: str, buckets: int | None = None) -> None:
    """Store each table under ``folder`` in sorted buckets; an existing store is an error.

    ``buckets`` should make a bucket of the largest table fit one task; it defaults to the
    session's number of shuffle partitions.
    """
    spark = next(iter(tables.values())).sparkSession
    if list_children(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{n}{_SUFFIX}/{name}"
        # The shuffle deals rows as the buckets do, so every task writes one file.
        df.repartition(n, KEY).write.bucketBy(n, KEY).sortBy(KEY).option("path", path).saveAsTable(_table_name(path))


def read_by_patent(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables of a store by name, with their buckets known to the planner."""
    layout = [c for c in list_children(spark, folder) if c.endswith(_SUFFIX)]
    if len(layout) != 1:
        raise FileNotFoundError(f"no tables stored by patent in {folder}")
    n = int(layout[0].removesuffix(_SUFFIX))
    root = f"{folder.rstrip('/')}/{layout[0]}"
    tables = {}
    for name in list_children(spark, root):
        path = f"{root}/{name}"
        table = _table_name(path)
        if not spark.catalog.tableExists(table):
            columns = spark.read.parquet(path)._jdf.schema().toDDL()
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {n} BUCKETS LOCATION '{location}'")
        tables[name] = spark.table(table)
    return tables
