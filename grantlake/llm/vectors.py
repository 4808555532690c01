"""Near-duplicate embeddings found with a forest of random-projection trees.

Every tree parts the vectors again and again along a random direction, where few of
them lie. Vectors close to a cut go to both sides; how close follows from the distance
that linked vectors can have. A group too narrow for such a cut stays whole. Near
vectors meet in a leaf of at least one tree; within leaves all pairs are compared
exactly. The trees are fitted on a bounded sample; all vectors pass through them.

A leaf that holds very many vectors, such as copies of one with small changes, is
dealt into blocks, and each pair of blocks is compared by a task of its own. Pairs
are never listed: a block returns the number of links of each vector and one
link to the smallest vector of its group. A pair that shares several leaves counts
in the first of them only.

Defined cases: vectors that are NULL, empty, zero or hold a NULL or non-finite
component link with nothing, and neither do vectors of different lengths; equal
vectors link with each other; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.llm.shingles import smallest_linked
from grantlake.llm.tables import settle
from grantlake.operators.graph import connected_components

TRIED = 4  # directions tried for a cut
PAYS = 0.85  # a cut must leave at most this share of a node's pairs

@dataclass
class Tree:
    """Cuts in breadth-first order: node ``i`` has the children ``2i+1`` and ``2i+2`` if it is cut."""

    directions: np.ndarray
    thresholds: np.ndarray
    cut: np.ndarray
    margin: float

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and their leaves; a row near a cut occurs once per leaf."""
        rows, nodes = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        done = []
        while len(rows):
            on = self.cut[nodes]
            done.append((rows[~on], nodes[~on]))
            rows, nodes = rows[on], nodes[on]
            along = np.einsum("ij,ij->i", vectors[rows], self.directions[nodes]) - self.thresholds[nodes]
            left, right = along <= self.margin, along >= -self.margin
            rows = np.concatenate([rows[left], rows[right]])
            nodes = np.concatenate([2 * nodes[left] + 1, 2 * nodes[right] + 2])
        return tuple(np.concatenate(c) for c in zip(*done)) if done else (rows, nodes)


def _best_cut(along: np.ndarray, reach: float) -> tuple[float, float]:
    """The share of pairs left to compare after the best cut, and its place.

    What lies within half of ``reach`` of the cut counts on both sides, so dense groups stay whole.
    """
    ordered = np.sort(along)
    places = np.linspace(*np.quantile(ordered, [0.1, 0.9]), 65)
    left = np.searchsorted(ordered, places + reach / 2, "right") / len(ordered)
    right = 1 - np.searchsorted(ordered, places - reach / 2) / len(ordered)
    work = left**2 + right**2
    best = int(np.argmin(work))
    return float(work[best]), float(places[best])


def fit_tree(sample: np.ndarray, depth: int, reach: float, least: float, seed: int) -> Tree:
    """Cut ``sample`` (unit vectors) up to ``depth`` times.

    ``reach`` is the greatest distance of linked vectors. Along a random direction they
    differ by a normal variable with this deviation, so the margin follows from it. A node
    stays whole if it has at most ``least`` vectors, or if it is so narrow that every cut
    would part many links or send most vectors both ways.
    """
    rng = np.random.default_rng(seed)
    n = 2**depth - 1
    directions, thresholds, cut = np.zeros((n, sample.shape[1])), np.zeros(n), np.zeros(2 * n + 1, bool)
    members = {0: sample}
    for node in range(n):
        here = members.pop(node, None)
        if here is None or len(here) <= least:
            continue
        tried = rng.standard_normal((TRIED, sample.shape[1]))
        along = here @ tried.T
        (work, place), best = min((_best_cut(along[:, i], reach), i) for i in range(TRIED))
        if work > PAYS:
            continue
        directions[node], thresholds[node], cut[node] = tried[best], place, True
        left = along[:, best] <= place
        members[2 * node + 1], members[2 * node + 2] = here[left], here[~left]
    return Tree(directions, thresholds, cut, reach / 3)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def near_duplicates(vectors: DataFrame, threshold: float = 0.9, trees: int = 10, leaf_rows: int = 1000, sample_rows: int = 50_000, seed: int = 0) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (vec_id, embedding).

    ``sample_rows`` bounds the vectors that the trees are fitted on.
    """
    usable = F.coalesce(
        (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )
    rows = settle(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), usable.alias("usable")), "vectors")
    alike = ["embedding"]
    distinct = settle(rows.where("usable").groupBy(*alike).agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    found = [_links_of_length(distinct.where(F.size("embedding") == r[0]), r["count"], threshold, trees, leaf_rows, sample_rows, seed) for r in distinct.groupBy(F.size("embedding")).count().collect()]
    if not found:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.unionAll(more)
    links = settle(links, "vector-links")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(links.select("id", "near").distinct())
    answers = distinct.join(counts, "id", "left").join(components, "id", "left").select(
        *alike, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    component = F.coalesce("component", "vec_id")
    return (
        rows.withColumn("_key", F.when(F.col("usable"), F.col("embedding")))
        .join(answers.withColumnRenamed("embedding", "_key"), "_key", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
    )


def _links_of_length(distinct: DataFrame, n: int, threshold: float, trees: int, leaf_rows: int, sample_rows: int, seed: int) -> DataFrame:
    """``id, near, links`` per vector and comparison: a link to its group's smallest id, and the copies linked."""
    sample = distinct.orderBy(F.xxhash64("id")).limit(sample_rows).select("embedding").toArrow()["embedding"].combine_chunks()
    unit = _matrix(sample)
    unit /= np.abs(unit).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    # A leaf gets at least 8 vectors of the sample, so its cuts fit more than a few vectors.
    depth = max(0, min(int(np.ceil(np.log2(max(1, n / leaf_rows)))), int(np.log2(max(1, len(unit) / 8)))))
    reach, least = float(np.sqrt(max(0.0, 2 - 2 * threshold))), max(8, leaf_rows * len(unit) / n)
    forest = [fit_tree(unit, depth, reach, least, seed + t) for t in range(trees)]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            v = _matrix(batch.column("embedding"))
            v /= np.abs(v).max(1, keepdims=True)
            v /= np.linalg.norm(v, axis=1, keepdims=True)
            found = [tree.leaves(v) for tree in forest]
            rows = np.concatenate([r for r, _ in found])
            leaves = np.concatenate([(t << 40) + leaf for t, (_, leaf) in enumerate(found)])
            order = np.lexsort((leaves, rows))
            ends = np.searchsorted(rows[order], np.arange(len(v) + 1)).astype(np.int32)
            yield pa.record_batch([batch.column("id"), batch.column("copies"), batch.column("embedding"), pa.ListArray.from_arrays(pa.array(ends), pa.array(leaves[order]))], names=["id", "copies", "embedding", "leaves"])

    routed = settle(distinct.select("id", "copies", "embedding").mapInArrow(route, "id long, copies long, embedding array<double>, leaves array<long>"), "routed-vectors")
    sizes = routed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().where("count > 1")
    blocks = settle(sizes.select("leaf", F.ceil(F.col("count") / (2 * leaf_rows)).cast("int").alias("blocks")), "leaf-blocks")
    placed = routed.withColumn("leaf", F.explode("leaves")).join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = placed.withColumn("other", other).select("leaf", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "copies", "embedding", "leaves")

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("id")
        leaf, low, high = (table[c][0].as_py() for c in ("leaf", "low", "high"))
        ids, copies, block = (table[c].to_numpy() for c in ("id", "copies", "block"))
        v = _matrix(table["embedding"].combine_chunks())
        v /= np.abs(v).max(1, keepdims=True)
        norms = np.linalg.norm(v, axis=1)
        linked = (v @ v.T) / np.outer(norms, norms) >= threshold
        np.fill_diagonal(linked, False)
        if low != high:
            linked &= block[:, None] != block[None, :]
        lists = table["leaves"].combine_chunks()
        owner = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
        values = lists.flatten().to_numpy()
        earlier = values < leaf
        names, column = np.unique(values[earlier], return_inverse=True)
        shared = np.zeros((len(ids), len(names)), np.float32)
        shared[owner[earlier], column] = 1
        first = linked & (shared @ shared.T == 0)
        near, count = ids[smallest_linked(linked)], first @ copies
        some = linked.any(1)
        return pa.table({"id": ids[some], "near": near[some], "links": count[some].astype(np.int64)})

    return pairs.groupBy("leaf", "low", "high").applyInArrow(compare, "id long, near long, links long")
