"""Quality rules whose cutoffs adapt to each language and source.

Fixed cutoffs suit one kind of text. Here every language and source gets its own:
a mergeable quantile sketch (KLL) of each measure is built per group, and a
document is an outlier when a measure lies far outside its group's middle half.
Groups with few documents take the sketch of their language, merged from its
sources, or of the whole corpus. The sketches form a small table that is joined
back to the documents, so the texts are never shuffled.

Defined cases: a NULL or empty text has no words and fails the base rule; NULL
languages and sources form groups of their own; repeated rows are judged alike;
an empty table gives an empty result. Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.llm.tables import settle

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARACTERS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Per measure, the least width taken for a group's middle half. It keeps a group
#: of very even documents from rejecting small, harmless differences.
LEAST_SPREAD = {"word_length": 0.5, "symbol_share": 0.02, "dup_line_share": 0.12, "repeat_share": 0.12}


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` needs it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def _words_in_repeated_windows(words: Column) -> Column:
    """Words that stand in a 3-word window found twice or more in the text.

    Windows are compared by a 64-bit hash. Sorting (hash, place) pairs brings equal
    windows together, so the work grows as n log n with the text.
    """

    def windows(h: Column) -> Column:
        n = F.size(h) - 2
        pairs = F.zip_with(F.slice(h, 1, n), F.slice(h, 2, n), lambda a, b: F.xxhash64(a, b))
        return F.zip_with(pairs, F.slice(h, 3, n), lambda ab, c: F.xxhash64(ab, c))

    def covered(starts: Column) -> Column:
        gaps = F.zip_with(F.slice(starts, 1, F.size(starts) - 1), F.slice(starts, 2, F.size(starts) - 1), lambda a, b: F.least(b - a, F.lit(3)))
        return F.when(F.size(starts) == 0, 0).otherwise(F.aggregate(gaps, F.lit(3), lambda total, gap: total + gap))

    def repeated(ordered: Column) -> Column:
        n = F.size(ordered) - 1
        twins = F.zip_with(F.slice(ordered, 1, n), F.slice(ordered, 2, n), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
        return F.array_sort(F.array_distinct(F.flatten(F.filter(twins, lambda t: t.isNotNull()))))

    def count(w: Column) -> Column:
        placed = F.array_sort(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_let(_let(placed, repeated), covered))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < 3, 0).otherwise(_let(_let(hashes, windows), count))


def text_measures(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, lang, source``, the columns in ``carry`` and the five counts of every whole text."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACE_CHARACTERS, "") != "")
    return docs.select(
        "doc_id",
        "lang",
        "source",
        *carry,
        F.size(words).cast("long").alias("n_words"),
        F.length(F.translate(text, SPACE_CHARACTERS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _let(words, _words_in_repeated_windows).cast("long").alias("n_repeat_words"),
        _let(lines, F.size).cast("long").alias("n_lines"),
    )


def _shares() -> dict[str, Column]:
    words, chars, lines = (F.greatest(c, F.lit(1)) for c in ("n_words", "word_chars", "n_lines"))
    return {
        "word_length": F.col("word_chars") / words,
        "symbol_share": F.col("n_symbols") / chars,
        "dup_line_share": F.col("n_dup_lines") / lines,
        "repeat_share": F.col("n_repeat_words") / words,
    }


def adaptive_limits(measures: DataFrame, spreads: float = 3.0, min_docs: int = 200) -> DataFrame:
    """Lower and upper limit of every measure per ``_lang, _source``.

    A limit lies ``spreads`` widths of the middle half outside it. Groups of fewer
    than ``min_docs`` documents take their language's sketch, then the corpus's.
    """
    names = list(LEAST_SPREAD)
    groups = settle(
        measures.where(~F.col("base_failed"))
        .groupBy("_lang", "_source")
        .agg(F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in names]),
        "quality-sketches",
    )
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in names]]
    languages = groups.groupBy("_lang").agg(*merged).select("_lang", F.struct("n", *names).alias("language"))
    corpus = groups.agg(*merged).first()  # one small sketch per measure
    chosen = (
        groups.select("_lang", "_source", F.struct("n", *names).alias("own"))
        .join(languages, "_lang")
        .withColumn("corpus", F.struct(F.lit(corpus["n"]).cast("long").alias("n"), *[F.lit(corpus[m]).cast("binary").alias(m) for m in names]))
        .withColumn("used", F.when(F.col("own.n") >= min_docs, F.col("own")).when(F.col("language.n") >= min_docs, F.col("language")).otherwise(F.col("corpus")))
    )
    limits = []
    for m in names:
        q1, q3 = (F.kll_sketch_get_quantile_double(f"used.{m}", F.lit(q)) for q in (0.25, 0.75))
        width = F.greatest(q3 - q1, F.lit(LEAST_SPREAD[m])) * spreads
        limits += [(q1 - width).alias(f"{m}_low"), (q3 + width).alias(f"{m}_high")]
    return settle(chosen.select("_lang", "_source", *limits), "quality-limits")


def judge(docs: DataFrame, spreads: float = 3.0, min_docs: int = 200, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: its counts, ``base_failed`` and ``kept``, and the columns named in ``carry``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    3-word windows. ``kept``: not that, and every measure within its group's limits.
    """
    shares = _shares()
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # A leading mark keeps NULL apart from every real name, the empty one included.
    keys = {f"_{c}": F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in ("lang", "source")}
    measures = settle(text_measures(docs, carry), "text-measures").withColumns({**shares, **keys, "base_failed": failed})
    within = F.lit(True)
    for m in shares:
        within &= F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high"))
    limits = adaptive_limits(measures, spreads, min_docs)
    return measures.join(limits, ["_lang", "_source"], "left").select(
        "doc_id", "lang", "source", *carry, *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept")
    )
