"""Removing long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes holds an anchor: its 50-byte piece with the least
hash. Copies of the string hold the same anchor at the same place, so copies meet
when anchors are grouped by content, and only the surroundings of repeated anchors
are looked at again: the strings whose anchor it is. Equal surroundings are stored once
with their number.

The surroundings of a group of anchors form the text of a run-length index. Its
suffixes are sorted, the Burrows-Wheeler transform is cut into runs, and the match
length of a suffix with its neighbour is computed where a run starts. Elsewhere it
follows from the position before, one byte shorter; so the match lengths of the
whole text are streamed from the sampled runs. Starts whose match reaches
``length`` and that lie at two places of the corpus are marked.

An anchor found in very many different surroundings is dealt into blocks, and each
pair of blocks gets an index of its own.

Defined cases: a NULL text is empty; strings never cross documents; repeated rows
are copies of each other and need distinct ids or none; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.llm.shingles import mix
from grantlake.llm.tables import settle, with_row_keys

ANCHOR = 50
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_STRETCH = 1 << 16
_PACKED = 7  # bytes compared at once


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Hasher:
    """Hashes of all substrings of a text from running sums."""

    _up, _down = _powers(_FACTOR, 1), _powers(_INVERSE, 1)

    def __init__(self, data: np.ndarray):
        if len(_Hasher._up) <= len(data):
            size = 2 * len(data) + 1
            _Hasher._up, _Hasher._down = _powers(_FACTOR, size), _powers(_INVERSE, size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._up[: len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))


def anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the first least hash in every run of ``window`` hashes, and the first and last run of each."""
    found = [np.zeros(0, np.int64)]
    for at in range(0, max(0, len(hashes) - window + 1), _STRETCH - window + 1):
        part = hashes[at : at + _STRETCH]
        least = (part & ~np.uint64(0xFFFF)) | np.arange(len(part), dtype=np.uint64)
        width = 1
        while width < window:
            step = min(width, window - width)
            least = np.minimum(least[: len(least) - step], least[step:])
            width += step
        found.append((least & np.uint64(0xFFFF)).astype(np.int64) + at)
    places = np.concatenate(found)  # from run to run, the place stays or moves to the right
    first = np.flatnonzero(np.diff(places, prepend=-1))
    return places[first], first, np.append(first[1:], len(places))[: len(first)] - 1


def match_lengths(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of ``text`` and, in that order, the bytes each suffix shares with the one before."""
    n = len(text)
    padded = np.concatenate([text.astype(np.int64) + 1, np.zeros(_PACKED, np.int64)])
    key = np.zeros(n, np.int64)
    for i in range(_PACKED):  # the first bytes of every suffix in one number
        key = (key << 9) | padded[i : n + i]
    ranks, width = [], _PACKED
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if rank[order[-1]] == n - 1:
            break
        ranks.append((width, rank))
        key = rank << 32
        key[: n - width] |= rank[width:] + 1
        width *= 2
    # The transform's runs: only where one starts is a match measured.
    transform = text[order - 1]
    # Nothing stands before the whole text, so its row is a run of its own.
    whole = order == 0
    heads = np.flatnonzero(np.concatenate([[True], (transform[1:] != transform[:-1]) | whole[1:] | whole[:-1]]))
    here, before = order[heads], order[np.maximum(heads - 1, 0)]
    shared = np.zeros(len(heads), np.int64)
    for step, rank in [*reversed(ranks), *[(1, padded)] * (_PACKED - 1)]:
        a, b = here + shared, before + shared
        same = (np.maximum(a, b) < n) & (heads > 0)
        same[same] = rank[a[same]] == rank[b[same]]
        shared[same] += step
    # Stream them through the text: each next position matches one byte less.
    sample = np.full(n, -1, np.int64)
    sample[here] = shared
    last = np.maximum.accumulate(np.where(sample >= 0, np.arange(n), 0))
    lengths = np.maximum(sample[last] - (np.arange(n) - last), 0)
    return order, lengths[order]


def repeated_starts(contexts: list[bytes], places: np.ndarray, several: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Contexts and offsets at which a string of ``length`` bytes starts that also starts elsewhere.

    ``places`` tells where each context lies in the corpus, ``several`` whether it occurs more than once.
    """
    if not contexts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    sizes = np.array(list(map(len, contexts)))
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    text = np.zeros(starts[-1], np.int16)
    inside = np.ones(len(text), bool)
    inside[starts[1:] - 1] = False
    text[inside] = np.frombuffer(b"".join(contexts), np.uint8).astype(np.int16) + 1
    owner = np.repeat(np.arange(len(contexts)), sizes + 1)
    offset = np.arange(len(text)) - starts[owner]
    order, matches = match_lengths(text)
    group = np.cumsum(matches < length)
    full = (offset + length <= sizes[owner])[order]
    order, group = order[full], group[full]
    if not len(order):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    place = places[owner[order]] + offset[order]
    apart = np.minimum.reduceat(place, first) != np.maximum.reduceat(place, first)
    apart |= np.maximum.reduceat(several[owner[order]].astype(np.int8), first) > 0
    marked = order[np.repeat(apart, np.diff(np.append(first, len(order))))]
    return owner[marked], offset[marked]


def _merge(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Union of intervals, touching ones joined."""
    if not len(starts):
        return []
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]]))
    return list(zip(starts[new].tolist(), reach[np.append(new[1:] - 1, len(reach) - 1)].tolist()))


def _bytes(value: pa.Scalar) -> bytes:
    return (value.as_py() or "").encode()


def repeated_spans(docs: DataFrame, length: int = 200, block_contexts: int = 4000) -> DataFrame:
    """``doc_id, starts, ends`` of the byte ranges covered by repeated strings, for documents that have any."""
    side = length - ANCHOR

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list[np.ndarray]] = []
            counts: list[np.ndarray] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                data = np.frombuffer(_bytes(text), np.uint8)
                if len(data) < length:
                    continue
                hasher, places = _Hasher(data), np.arange(len(data) - ANCHOR + 1)
                hashes = hasher(places, places + ANCHOR)
                at, low, high = anchors(hashes, side + 1)
                high += length
                # Surroundings are equal if the anchor also lies at the same place in them.
                around = hasher(low, high) ^ mix((at - low).astype(np.uint64))
                anchor = hashes[at]
                order = np.lexsort((at, around, anchor))
                at, anchor, around, before, after = at[order], anchor[order], around[order], (at - low)[order], (high - at)[order]
                # A text that repeats itself has one row with many places.
                new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (around[1:] != around[:-1])]))
                counts.append(np.diff(np.append(new, len(at))))
                rows.append([np.full(len(new), doc_id), anchor[new].view(np.int64), around[new].view(np.int64), before[new], after[new], at])
            doc_ids, anchor, around, before, after, at = [np.concatenate(c) for c in zip(*rows)] or [np.zeros(0, np.int64)] * 6
            ends = np.concatenate([[0], *counts]).cumsum().astype(np.int32)
            places = pa.ListArray.from_arrays(pa.array(ends), pa.array(at))
            columns = [pa.array(doc_ids), pa.array(anchor), pa.array(around), pa.array(before.astype(np.int32)), pa.array(after.astype(np.int32)), places]
            yield pa.record_batch(columns, names=["doc_id", "anchor", "around", "before", "after", "places"])

    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = settle(texts.mapInArrow(find, "doc_id long, anchor long, around long, before int, after int, places array<long>"), "anchors")
    repeated = found.groupBy("anchor").agg(F.sum(F.size("places")).alias("n")).where("n > 1").select("anchor")
    found = settle(found.join(repeated, "anchor"), "repeated-anchors")
    contexts = settle(found.groupBy("anchor", "around").agg(F.min(F.struct("doc_id", F.col("places")[0].alias("at"), "before", "after")).alias("first"), F.sum(F.size("places")).alias("n")), "contexts")

    per_doc = settle(contexts.groupBy("first.doc_id").agg(F.collect_list(F.struct("first.at", "first.before", "first.after", "anchor", "around", "n")).alias("wanted")), "wanted-contexts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, wanted in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("wanted")):
                data = _bytes(text)
                for w in wanted.as_py():
                    low = w["at"] - w["before"]
                    rows.append((w["anchor"], w["around"], w["n"], doc_id, low, w["before"], data[low : w["at"] + w["after"]]))
            columns = list(zip(*rows)) or [()] * 7
            types = [pa.int64()] * 6 + [pa.binary()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["anchor", "around", "n", "doc_id", "low", "inner", "bytes"])

    # Both tables grow with the corpus, so texts and what is wanted of them meet in a shuffle at every size.
    wanted_texts = texts.join(per_doc.hint("merge"), "doc_id")
    cuts = wanted_texts.mapInArrow(cut, "anchor long, around long, n long, doc_id long, low long, inner long, bytes binary")
    groups = contexts.groupBy("anchor").agg(F.count(F.lit(1)).alias("size"))
    many = settle(groups.where(F.col("size") > block_contexts).select("anchor", F.ceil(2 * F.col("size") / block_contexts).cast("int").alias("blocks")), "common-anchors")
    n_groups = max(1, contexts.count() // (block_contexts // 2))
    placed = cuts.join(many, "anchor", "left").withColumn("block", F.coalesce(F.pmod(F.xxhash64("around"), "blocks"), F.lit(0)).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    dealt = placed.withColumn("other", other).select(
        F.when(F.col("blocks").isNull(), F.pmod(F.xxhash64("anchor"), F.lit(n_groups))).otherwise(F.col("anchor")).alias("part"),
        F.col("blocks").isNotNull().alias("common"),
        F.least("block", "other").alias("low_block"),
        F.greatest("block", "other").alias("high_block"),
        *cuts.columns,
    )

    def index(table: pa.Table) -> pa.Table:
        anchor, around, doc, low, inner, n = (table[c].to_numpy() for c in ("anchor", "around", "doc_id", "low", "inner", "n"))
        contexts, sizes = table["bytes"].to_pylist(), pc.binary_length(table["bytes"]).to_numpy().astype(np.int64)
        # A repeated string reaches up to ``side`` bytes to the left of its anchor and covers the
        # rest on the right. One of a few shorter strings at set places lies within it in any case.
        # Surroundings that share none of these are a run of their own: if they repeat, they match in full.
        step = max(1, side // 6)
        sizes_left, core = [*range(0, side - step, step), side - step], ANCHOR + side - step
        alone = np.ones(len(contexts), bool)
        for left in sizes_left:
            cores = [c[i - left : i - left + core] if left <= i <= len(c) - core + left else None for c, i in zip(contexts, inner)]
            times = Counter(cores)
            times[None] = 0
            alone &= np.fromiter((times[c] < 2 for c in cores), bool, len(cores))
        full = np.flatnonzero(alone & (n > 1) & (sizes >= length))
        rest = np.flatnonzero(~alone)
        # Documents lie far apart on one line, so a place tells the document and the byte.
        line = np.unique(doc, return_inverse=True)[1].astype(np.int64) << 40
        owner, offset = repeated_starts([contexts[i] for i in rest], (line + low)[rest], n[rest] > 1, length)
        order = np.lexsort((offset, owner))
        owner, offset = rest[owner[order]], offset[order]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (offset[1:] > offset[:-1] + length)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(owner))[: len(first)] - 1
        at = np.concatenate([full, owner[first]])
        start = np.concatenate([np.zeros(len(full), np.int64), offset[first]]) - inner[at]
        end = np.concatenate([sizes[full], offset[last] + length]) - inner[at]
        return pa.table({"anchor": anchor[at], "around": around[at], "start": start, "end": end})

    marks = dealt.groupBy("part", "common", "low_block", "high_block").applyInArrow(index, "anchor long, around long, start long, end long")
    spans = (
        found.join(marks, ["anchor", "around"])
        .withColumn("at", F.explode("places"))
        .select("doc_id", (F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("end")).alias("end"))
    )
    return spans.distinct().groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id, n_bytes, spans, kept`` of every document: merged byte ranges removed, and the bytes left."""
    keyed = with_row_keys(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "row_key", "text")
    spans = settle(repeated_spans(keyed.select(F.col("row_key").alias("doc_id"), "text"), length).withColumnRenamed("doc_id", "row_key"), "repeated-spans")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            sizes, merged, kept = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data, found = _bytes(text), spans.as_py() or []
                ranges = _merge(np.array([s["start"] for s in found]), np.array([s["end"] for s in found]))
                edges = [0, *(x for r in ranges for x in r), len(data)]
                sizes.append(len(data))
                merged.append([{"start": a, "end": b} for a, b in ranges])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(merged, kind), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])

    joined = keyed.join(spans.hint("merge"), "row_key", "left")
    return joined.mapInArrow(drop, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")

