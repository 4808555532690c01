"""Exact Jaccard links between documents' shingle sets, using relations among sets.

Index lists by position: a set's minima under random orders are cut into short
runs, and each run's position and content name a list. Very similar sets share at
least one list (``miss`` bounds the chance that they don't). Each list ties members
that resemble each other, mostly through its smallest one, and tied sets form a family.

Skipping blocks: within a family, sets lie in blocks by size, and only neighbouring
blocks can hold similar sets. Large blocks are dealt into smaller ones, each pair of
which is a task of its own.

Answers from a similar set: a family differs little from its first set. The exact
overlap of any two members follows from what each adds to or lacks of that set, so
the shared bulk is never compared again.

Identical sets are represented by one of them. No pairs are listed: a block returns
one link per set, to the smallest set of its group.

Defined cases: a NULL text or one without words has an empty set and links with
nothing; documents that share an id count as one; an empty table gives an empty
result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.llm.shingles import shingle_set, smallest_linked
from grantlake.llm.tables import join_to_texts, settle
from grantlake.operators.graph import connected_components

RUN = 4  # minima that name a list
ROUNDS = 2  # how often a list is grouped around its smallest member


class _Signer:
    """Minima of a set under fixed random orders."""

    def __init__(self, lists: int):
        rng = np.random.default_rng(11)
        self._factor = rng.integers(1 << 31, size=lists * RUN, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self._shift = rng.integers(1 << 32, size=lists * RUN, dtype=np.uint32)

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        low = (shingles & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        parts = [(low[i : i + 2048, None] * self._factor + self._shift).min(0) for i in range(0, len(low), 2048)]
        return np.min(parts, axis=0)


def _signatures(docs: DataFrame, words: int, lists: int) -> DataFrame:
    """Per document: size and fingerprint of its set, the names of its lists, and one byte of each minimum."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = _Signer(lists)
        for batch in batches:
            sizes, prints, names, sketches = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                prints.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                if len(shingles):
                    minima = signer.minima(shingles)
                    runs = minima.reshape(lists, RUN)
                    names.append([xxhash.xxh3_64_intdigest(run.tobytes(), seed=i) - (1 << 63) for i, run in enumerate(runs)])
                    sketches.append((minima >> np.uint32(24)).astype(np.uint8).view(np.int8))
                else:
                    names.append([])
                    sketches.append([])
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(names, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int8()))]
            yield pa.record_batch(columns, names=["doc_id", "n_shingles", "print", "lists", "sketch"])

    wanted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return wanted.mapInArrow(sign, "doc_id long, n_shingles long, print binary, lists array<long>, sketch array<byte>")


def _most_apart(n: int, share: float, miss: float) -> int:
    """In how many of ``n`` minima two similar sets differ at most, but for a chance of ``miss``."""
    chance, k = 0.0, n + 1
    while chance <= miss:
        k -= 1
        chance += math.comb(n, k) * (1 - share) ** k * share ** (n - k)
    return k


def _tie(table: pa.Table) -> pa.Table:
    """Tie members of the same list that share half of their minima to the smallest of them."""
    table = table.sort_by([("list", "ascending"), ("id", "ascending")]).combine_chunks()
    lists, ids = table["list"].to_numpy(), table["id"].to_numpy()
    sketches = table["sketch"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    edges = [0, *(np.flatnonzero(lists[1:] != lists[:-1]) + 1), len(ids)]
    least = ids.copy()
    for low, high in zip(edges, edges[1:]):
        same = np.zeros((high - low, high - low), np.uint16)
        for minimum in np.ascontiguousarray(sketches[low:high].T):
            same += minimum[:, None] == minimum[None, :]
        least[low:high] = ids[low:high][smallest_linked(2 * same >= sketches.shape[1])]
    some = least != ids
    return pa.table({"id": ids[some], "least": least[some]})


def _families(sets: DataFrame, apart: int, block_sets: int) -> DataFrame:
    """``id, family`` of sets that may have a similar one.

    Members of a list that share half of their minima with its smallest one are tied to it.
    If that leaves any out, they and all that may be similar to them are grouped again
    around the smallest one left, and what then remains is compared in pairs. Similar sets
    differ in at most ``apart`` minima, so one that differs less from the smallest member
    than half by this number has all its similar sets tied to the same member.
    """
    rest = sets.select(F.explode("lists").alias("list"), "id")
    mine, theirs = sets.select("id", "sketch"), sets.select(F.col("id").alias("least"), F.col("sketch").alias("other"))
    agree = F.size(F.filter(F.zip_with("sketch", "other", lambda a, b: a == b), lambda same: same))
    half = F.size("sketch") / 2
    ties = []
    for _ in range(ROUNDS):
        least = rest.groupBy("list").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most").select("list", "least")
        members = settle(rest.join(least, "list").where("id != least"), "list-members")
        judged = members.select("id", "least").distinct().join(mine, "id").join(theirs, "least")
        judged = settle(judged.select("id", "least", (agree >= half).alias("near"), (agree >= half + apart).alias("done")), "judged-members")
        ties.append(judged.where("near").select("id", "least"))
        unfinished = members.join(judged.where("NOT near"), ["id", "least"], "left_semi").select("list").distinct()
        rest = settle(members.join(unfinished, "list", "left_semi").join(judged.where("done"), ["id", "least"], "left_anti").select("list", "id"), "members-left")
    blocks = settle(rest.groupBy("list").count().where("count > 1").select("list", F.ceil(2 * F.col("count") / block_sets).cast("int").alias("blocks")), "list-blocks")
    parts = max(1, rest.count() // 5000)
    # Short lists share tasks; each pair of blocks of a long one has its own.
    long = F.col("blocks") > 2
    placed = rest.join(blocks, "list").withColumn("blocks", F.when(long, F.col("blocks")).otherwise(1)).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    pairs = placed.join(mine, "id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.when(long, F.col("list")).otherwise(F.pmod(F.xxhash64("list"), F.lit(parts))).alias("part"),
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "list", "id", "sketch",
    )
    near = pairs.groupBy("part", "low", "high").applyInArrow(_tie, "id long, least long")
    for more in ties:
        near = near.unionAll(more)
    return connected_components(near.distinct()).select("id", F.col("component").alias("family"))


def _compare(percent: int):
    """Compare the sets of one pair of blocks; return a link for each set that has one."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        step, low, high = (table[c][0].as_py() for c in ("step", "low", "high"))
        ids, steps, block = (table[c].to_numpy() for c in ("id", "own_step", "block"))
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in table["shingles"]]
        sizes = np.array(list(map(len, sets)))
        names, column = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        in_first = np.zeros(len(names), bool)
        in_first[column[: sizes[0]]] = True
        # What differs from the first set: shingles added to it, and those of it that are missing.
        added = ~in_first[column]
        changes = sizes[0] + sizes - 2 * np.bincount(owner, ~added, len(sets)).astype(np.int64)
        times = np.bincount(column, minlength=len(names))
        shared = np.flatnonzero(np.where(in_first, len(sets) - times, times) > 1)  # others differ in one set alone
        place = np.full(len(names), -1)
        place[shared] = np.arange(len(shared))
        both = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(place[column], kind="stable")
        ranked = place[column][order]
        for at in range(0, len(shared), 4096):
            width = min(4096, len(shared) - at)
            differs = np.tile(in_first[shared[at : at + width]], (len(sets), 1))
            here = order[np.searchsorted(ranked, at) : np.searchsorted(ranked, at + width)]
            differs[owner[here], place[column[here]] - at] ^= True
            differs = differs.astype(np.float32)
            both += differs @ differs.T
        apart = changes[:, None] + changes[None, :] - 2 * both.astype(np.int64)
        total = sizes[:, None] + sizes[None, :]
        # Twice the overlap is total - apart, twice the union total + apart.
        linked = 100 * (total - apart) >= percent * (total + apart)
        np.fill_diagonal(linked, False)
        linked &= (steps[:, None] == step) | (steps[None, :] == step)
        if low != high:
            linked &= block[:, None] != block[None, :]
        some = linked.any(1)
        return pa.table({"id": ids[some], "near": ids[smallest_linked(linked)][some]})

    return compare


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, miss: float = 1e-9, block_sets: int = 1000, block_shingles: int = 1_000_000) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (doc_id, text).

    Two documents link when 100 times the overlap of their sets is at least
    ``percent`` times their union. ``component_id`` is the smallest id reachable by
    links. ``miss`` bounds the chance that a link exactly at the limit shares no list.
    """
    share = percent / 100
    lists = math.ceil(math.log(miss) / math.log(1 - share**RUN))
    signed = settle(_signatures(docs, words, lists), "set-signatures")
    sets = settle(signed.where("n_shingles > 0").groupBy("print").agg(F.min("doc_id").alias("id"), F.first("lists").alias("lists"), F.first("sketch").alias("sketch")), "distinct-sets")
    families = settle(_families(sets, _most_apart(lists * RUN, share, miss), block_sets), "set-families")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py(), words) for text in batch.column("text")]
            columns = [batch.column("id"), batch.column("family"), pa.array(map(len, found), pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())]
            yield pa.record_batch(columns, names=["id", "family", "size", "shingles"])

    texts = join_to_texts(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), families, "id", F.lit(40)).select("id", "family", "text")
    members = settle(texts.mapInArrow(shingles, "id long, family long, size long, shingles binary").where("size > 0"), "family-sets")
    # Sizes of one step differ by at most the factor that the limit allows.
    own = F.floor(F.log(F.col("size").cast("double")) / -math.log(share)).cast("int")
    stepped = members.withColumn("own_step", own).withColumn("step", F.explode(F.array("own_step", F.col("own_step") - 1)))
    heavy = F.greatest(F.count(F.lit(1)) / block_sets, F.sum("size") / block_shingles)
    blocks = settle(
        stepped.groupBy("family", "step").agg(F.ceil(2 * heavy).cast("int").alias("blocks"), F.count(F.lit(1)).alias("n"), F.min("own_step").alias("least")).where("n > 1 AND least = step").drop("n", "least"),
        "family-blocks",
    )
    placed = stepped.join(blocks, ["family", "step"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "family", "step", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "own_step", "block", "id", "shingles"
    )
    links = pairs.groupBy("family", "step", "low", "high").applyInArrow(_compare(percent), "id long, near long")
    components = connected_components(links.distinct())
    named = sets.select("print", "id").join(components, "id", "left").select("print", F.coalesce("component", "id").alias("component"))
    return signed.select("doc_id", "n_shingles", "print").join(named, "print", "left").select(
        "doc_id", "n_shingles", F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component")), F.col("doc_id")).alias("component_id")
    )
