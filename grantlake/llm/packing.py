"""Packing documents into as few sequences of a fixed size as possible.

How many sequences are needed depends only on how many pieces there are of each
length, and a length is one of ``capacity`` values. So the packing problem is
solved on that small table, whatever the corpus size, by bin completion. The first
plan fills one sequence after another around the largest length left, wasting as
little as possible, and repeats a filling while its lengths last. Then branch and
bound tries to save sequences: the ones with most waste, and a few others, are packed
again into one fewer, over all undominated fillings around each largest length. A
branch ends where its waste exceeds what the fewer sequences can spare. Every piece
finds its place from its rank among the pieces of its length.

Defined cases: a NULL or empty text is the end id alone; repeated rows are packed
like others; an empty table gives no rows.
"""

from __future__ import annotations

import random
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlake.llm.encode import text_encoder
from grantlake.llm.tables import settle

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Encode ``docs`` (doc_id, text), end each with ``end_id`` and cut only what exceeds ``capacity``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer_file), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECE_SCHEMA)


def _fill(counts: Counter, room: int) -> list[int]:
    """The filling of ``room`` that wastes least; of equal ones, that with the largest lengths."""
    lengths = sorted((n for n in counts if counts[n] and n <= room), reverse=True)
    # reach[i]: bit s is set if lengths[i:] can add up to s, each used as often as there are pieces.
    full = (1 << (room + 1)) - 1
    reach = [1] * (len(lengths) + 1)
    for i in range(len(lengths) - 1, -1, -1):
        sums, copies, take = reach[i + 1], min(counts[lengths[i]], room // lengths[i]), 1
        while copies:
            take = min(take, copies)
            sums |= (sums << (take * lengths[i])) & full
            copies -= take
            take *= 2
        reach[i] = sums
    left, chosen = reach[0].bit_length() - 1, []
    for i, length in enumerate(lengths):
        take = min(counts[length], left // length)
        while not reach[i + 1] >> (left - take * length) & 1:
            take -= 1
        chosen += [length] * take
        left -= take * length
    return chosen


def _fill_all(counts: Counter, capacity: int) -> Counter:
    """Fill sequence after sequence around the largest length left; how often each filling is used."""
    left, plan = +counts, Counter()
    while left:
        first = max(left)
        filling = (first, *_fill(left - Counter([first]), capacity - first))
        used = Counter(filling)
        times = min(left[k] // n for k, n in used.items())
        left -= Counter({k: n * times for k, n in used.items()})
        plan[filling] += times
    return plan


class _Search:
    """Branch and bound for packing a few sequences' lengths into ``bins`` sequences.

    Each level branches over the undominated fillings around the largest length left:
    those with no room for a length that was left out. Their waste is bounded by what
    ``bins`` sequences can spare in all. ``steps`` bounds the search.
    """

    def __init__(self, capacity: int, steps: int):
        self._capacity, self._steps = capacity, steps

    def pack(self, lengths: list[int], bins: int) -> list[tuple[int, ...]] | None:
        spare = bins * self._capacity - sum(lengths)
        return self._pack(sorted(lengths, reverse=True), spare) if spare >= 0 else None

    def _pack(self, lengths: list[int], spare: int) -> list[tuple[int, ...]] | None:
        if not lengths:
            return []
        rest = lengths[1:]
        for waste, chosen in sorted(self._fillings(rest, self._capacity - lengths[0], spare), key=lambda f: f[0]):
            if self._steps <= 0:
                return None
            places = set(chosen)
            others = self._pack([n for i, n in enumerate(rest) if i not in places], spare - waste)
            if others is not None:
                return [(lengths[0], *(rest[i] for i in chosen)), *others]
        return None

    def _fillings(self, rest: list[int], room: int, spare: int) -> list[tuple[int, tuple[int, ...]]]:
        """Waste and places in ``rest`` of fillings, those with the largest lengths first."""
        found = []
        # Place reached, room left, places chosen, and the smallest length left out although it fitted.
        stack = [(0, room, (), self._capacity + 1)]
        while stack and self._steps > 0:
            i, room, chosen, left_out = stack.pop()
            self._steps -= 1
            while i < len(rest) and rest[i] > room:
                i += 1
            if i < len(rest):
                other = next((j for j in range(i, len(rest)) if rest[j] != rest[i]), len(rest))
                stack.append((other, room, chosen, min(left_out, rest[i])))
                stack.append((i + 1, room - rest[i], (*chosen, i), left_out))
            elif room <= spare and room < left_out:
                found.append((room, chosen))
        return found


def _save_sequences(plan: Counter, capacity: int, tries: int, steps: int) -> Counter:
    """Repack the sequences with most waste, along with a few others, into one fewer.

    Where that fails they are filled anew, and what gathers the waste in fewer sequences
    is kept. This ends at the least number possible, or after ``tries`` without a saving.
    """
    total = sum(sum(filling) * times for filling, times in plan.items())
    rng, failed = random.Random(0), 0
    while plan.total() > -(-total // capacity) and failed < tries:
        picked, waste = Counter(), 0
        for filling in sorted(plan, key=sum):
            while picked[filling] < plan[filling] and waste <= capacity:
                picked[filling] += 1
                waste += capacity - sum(filling)
        others = sorted(plan - picked)
        picked += Counter(rng.sample(others, min(len(others), rng.randint(2, 6))))
        lengths = [n for filling in picked.elements() for n in filling]
        packed = _Search(capacity, steps).pack(lengths, picked.total() - 1)
        failed = failed + 1 if packed is None else 0
        if packed is None:
            rng.shuffle(lengths)
            kept = lengths[: len(lengths) // 4]  # a random start leads to other fillings
            packed = list(_fill_all(Counter(lengths), capacity).elements()) if failed % 2 else _mixed_fill(Counter(lengths), kept, capacity)
        uneven = lambda fillings: (-len(fillings), sum((capacity - sum(f)) ** 2 for f in fillings))
        if uneven(packed) >= uneven(list(picked.elements())):
            plan = plan - picked + Counter(packed)
    return plan


def _mixed_fill(left: Counter, firsts: list[int], capacity: int) -> list[tuple[int, ...]]:
    """Fill sequences around ``firsts`` in the given order, then around the largest length left."""
    packed = []
    for first in firsts:
        if left[first]:
            left = left - Counter([first])
            packed.append((first, *_fill(left, capacity - first)))
            left = left - Counter(packed[-1][1:])
    return packed + list(_fill_all(left, capacity).elements())


def plan_sequences(counts: dict[int, int], capacity: int, tries: int = 300, steps: int = 3000) -> list[tuple[list[int], int]]:
    """Fillings, and how many sequences use each.

    Bin packing is NP-hard, so the search for savings is bounded: it stops after ``tries``
    attempts in a row that save no sequence, each of at most ``steps`` steps.
    """
    plan = _save_sequences(_fill_all(Counter(counts), capacity), capacity, tries, steps)
    return [(list(filling), times) for filling, times in sorted(plan.items(), reverse=True)]


def pack(pieces: DataFrame, capacity: int, groups: int | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (doc_id, piece, length, ...).

    ``pieces`` is used several times and should be a stored table. ``groups``
    splits the pieces of one length for ranking (default: the session's shuffle
    partitions), so that a very common length does not meet in one task.
    """
    spark = pieces.sparkSession
    groups = groups or int(spark.conf.get("spark.sql.shuffle.partitions"))
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "start"), F.lit(groups)))
    sizes = settle(grouped.groupBy("length", "_group").count(), "piece-lengths")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # at most ``capacity`` rows

    places, sequence, rank = [], 0, Counter()
    for filling, times in plan_sequences(counts, capacity):
        offset = 0
        for length in filling:
            places.append((length, rank[length], rank[length] + times, sequence, offset))
            rank[length] += times
            offset += length
        sequence += times
    # At most a few fillings per length: the table's size depends on ``capacity`` alone.
    places = spark.createDataFrame(places, "length long, _from long, _to long, _sequence long, offset long")
    before = F.sum("count").over(Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("length", "_group", F.coalesce(before, F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "start")) - 1
    ranked = grouped.withColumn("_within", within).join(starts, ["length", "_group"]).withColumn("_rank", F.col("_before") + F.col("_within"))
    return (
        ranked.join(F.broadcast(places), "length")
        .where((F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
        .withColumn("sequence_id", F.col("_sequence") + F.col("_rank") - F.col("_from"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack ``docs`` (doc_id, text); one row per piece with its sequence and place there."""
    return pack(settle(token_pieces(docs, tokenizer_file, capacity, end_id), "token-pieces"), capacity)
