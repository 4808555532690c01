"""How the sources of each language differ in their use of terms.

Every partition folds its documents into stripes: per term and language the number of
documents that use it and its occurrences in each source. Stripes leave a worker each
time ``spill_bytes`` of text have been folded, and those of one term are merged by key.
A merged stripe holds all that its term adds to the divergence of any two sources, so
each task sums these parts up and keeps the terms that stand out most, and only sums
and leaders are brought together.

Rates are whole numbers, parts of a thousand million: 1 + floor(10^9 * (count + 5) /
(total + 5 * terms)), where total and terms cover the terms that ``min_docs`` documents
of the language use. Totals may reach 9 * 10^15.

Defined cases: a NULL text has no terms; NULL languages and sources count as empty
names; a language without kept terms has sources that do not differ; repeated rows
count each time; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlake.llm.tables import settle

#: Terms consist of ASCII letters, lowered, and of all characters beyond ASCII.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()

_STRIPE = "lang string, term string, docs long, sources array<struct<source:string,count:long>>"
_PART = "lang string, source string, part string, item string, value long"


def term_stripes(docs: DataFrame, spill_bytes: int = 64 << 20) -> DataFrame:
    """``lang, term, docs, sources`` of each fold; a term has one row per fold that saw it."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used: dict[str, Counter] = defaultdict(Counter)  # per language: documents with each term
        occurs: dict[tuple[str, str], Counter] = defaultdict(Counter)  # per language and source: occurrences
        folded = 0
        for batch in batches:
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text")):
                data = (text.as_py() or "").encode()
                terms = data.translate(_LETTERS).split()
                occurs[lang, source].update(terms)
                used[lang].update(set(terms))
                folded += len(data)
                if folded >= spill_bytes:
                    yield from _spill(used, occurs)
                    folded = 0
        yield from _spill(used, occurs)

    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")], "text")
    return named.mapInArrow(fold, _STRIPE)


def _spill(used: dict[str, Counter], occurs: dict[tuple[str, str], Counter], rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    """Write out all stripes and forget them."""
    kind = pa.list_(pa.struct([("source", pa.string()), ("count", pa.int64())]))
    for lang, docs in used.items():
        own = [(source, counts) for (of, source), counts in occurs.items() if of == lang]
        terms = list(docs)
        for at in range(0, len(terms), rows):
            part = terms[at : at + rows]
            sources = [[{"source": s, "count": counts[t]} for s, counts in own if t in counts] for t in part]
            columns = [pa.array([lang] * len(part)), pa.array(part, pa.binary()).cast(pa.string()), pa.array([docs[t] for t in part], pa.int64()), pa.array(sources, kind)]
            yield pa.record_batch(columns, names=["lang", "term", "docs", "sources"])
    used.clear()
    occurs.clear()


def merge_stripes(stripes: DataFrame, min_docs: int) -> DataFrame:
    """One stripe per term that ``min_docs`` documents of its language use."""
    keyed = stripes.repartition("lang", "term")  # the only shuffle of stripes; both steps below keep its partitions
    # Each source's share of a stripe, and the documents under no source.
    parts = F.concat("sources", F.array(F.struct(F.lit(None).cast("string").alias("source"), F.col("docs").alias("count"))))
    summed = keyed.select("lang", "term", F.explode(parts).alias("part")).groupBy("lang", "term", "part.source").agg(F.sum("part.count").alias("count"))
    return (
        summed.groupBy("lang", "term")
        .agg(F.max(F.when(F.col("source").isNull(), F.col("count"))).alias("docs"), F.collect_list(F.when(F.col("source").isNotNull(), F.struct("source", "count"))).alias("sources"))
        .where(F.col("docs") >= min_docs)
    )


def rates(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """Exact rates in parts of 10^9; a long division by thousands keeps all numbers small."""
    rest, below = counts + 5, total + 5 * terms
    quotient = np.zeros_like(rest)
    whole, rest = np.divmod(rest, below)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, below)
        quotient = quotient * 1000 + digit
    return whole * 10**9 + quotient + 1


def _emit(most_terms: int, rows: int = 2048):
    """Turn merged stripes into each task's sums per pair of sources and its leading terms per source."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        names: dict[str, list[str]] = {}
        leaders: dict[tuple[str, str], list[tuple]] = defaultdict(list)
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                langs = np.array(part.column("lang").to_pylist(), object)
                for lang in set(langs):
                    own = part.filter(pa.array(langs == lang))
                    groups, terms = own.column("groups")[0].as_py(), own.column("terms")[0].as_py()
                    names[lang] = [g["source"] for g in groups]
                    column = {s: i for i, s in enumerate(names[lang])}
                    counts = np.zeros((own.num_rows, len(groups)), np.int64)
                    for i, stripe in enumerate(own.column("sources").to_pylist()):
                        for s in stripe:
                            counts[i, column[s["source"]]] = s["count"]
                    total = np.array([g["total"] for g in groups])
                    rate = rates(counts, total[None, :], terms)
                    apart = np.stack([np.abs(rate - rate[:, i : i + 1]).sum(0) for i in range(len(groups))])
                    sums[lang] = sums.get(lang, 0) + apart
                    above = rate - rates(counts.sum(1, keepdims=True), total.sum(keepdims=True)[None, :], terms)
                    items = [t.encode() for t in own.column("term").to_pylist()]
                    for j, source in enumerate(names[lang]):
                        found = [(-int(above[i, j]), items[i]) for i in np.flatnonzero((counts[:, j] > 0) & (above[:, j] > 0))]
                        leaders[lang, source] = heapq.nsmallest(most_terms, leaders[lang, source] + found)
        out = [(lang, a, "pair", b, int(total[i, j])) for lang, total in sums.items() for i, a in enumerate(names[lang]) for j, b in enumerate(names[lang]) if i != j]
        out += [(lang, source, "term", item.decode(), -value) for (lang, source), found in leaders.items() for value, item in found]
        columns = list(zip(*out)) or [()] * 5
        yield pa.record_batch([pa.array(c, pa.int64() if i == 4 else pa.string()) for i, c in enumerate(columns)], names=["lang", "source", "part", "item", "value"])

    return emit


def source_divergence(docs: DataFrame, min_docs: int = 30, most_terms: int = 50, spill_bytes: int = 64 << 20) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of a language.

    Part ``pair`` compares it with each other source: ``value`` adds up the differences
    of their rates over all kept terms. Part ``term`` lists up to ``most_terms`` terms that
    it uses more than its language as a whole, and by how much.
    """
    stripes = settle(merge_stripes(term_stripes(docs, spill_bytes), min_docs), "term-stripes")
    names = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    groups = docs.select(*names).distinct()
    totals = stripes.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.count").alias("total"))
    # One row per language with all its sources: as small as the list of sources.
    terms = stripes.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    languages = groups.join(totals, ["lang", "source"], "left").groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total")))).alias("groups"))
    languages = settle(languages.join(terms, "lang", "left"), "language-totals")

    parts = stripes.join(languages, "lang").mapInArrow(_emit(most_terms), _PART)
    summed = settle(parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")), "divergences")
    source = F.explode("groups.source")
    alike = languages.where("terms IS NULL").select("lang", source.alias("source"), "groups").select("lang", "source", F.lit("pair").alias("part"), F.explode("groups.source").alias("item"), F.lit(0).cast("long").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    ranked = summed.unionAll(alike.where("source != item")).withColumn("rank", rank)
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= most_terms))
