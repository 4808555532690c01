"""Connected components of an undirected graph given as pairs of ids.

Two steps alternate: every node hands the smallest id it knows to its larger
neighbours, then to its smaller ones. Chains halve each time, so the number of
rounds grows with the logarithm of the longest chain, and an edge list never grows.
Both steps are an aggregation with map-side combining and a join on the same id,
which adaptive execution splits for an id with very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.sources.storage import work_root


def _lower_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _lower_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionAll(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(pairs: DataFrame) -> DataFrame:
    """``id, component`` for every id in the two columns of ``pairs``; component is its smallest id.

    Pairs with a NULL are ignored, repeated pairs and pairs of an id with itself do no harm.
    """
    work_root(pairs.sparkSession)
    a, b = pairs.columns
    pairs = pairs.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL").checkpoint()
    edges = pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = _lower_smaller(_lower_larger(edges)).checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            break
        before = state
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    return ids.join(edges.select(F.col("a").alias("id"), F.col("b").alias("component")), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )
