"""Finding secrets: known forms, and strings that look random.

Assignments to secret names, access keys and long hexadecimal strings have known
forms. Other secrets are found by two character Markov models, one of random
strings and one of ordinary identifiers. A string is a secret if its characters'
transitions are more likely under the first: the log-likelihood ratios of its
neighbouring pairs add up to more than the threshold. Both models are trained from
labelled strings. All work is done by Spark's own functions.

Defined cases: a NULL or empty text has no secrets; repeated rows are scanned
alike; an empty table gives an empty result; without labelled strings of both kinds
only the known forms are found.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.llm.tables import settle

SECRET_NAMES = r"(?i:password|passwd|secret|token|api_?key)"
ASSIGNMENT = SECRET_NAMES + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEXADECIMAL = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
LEAST_SECRET = 12

#: Kinds of spans, in the order that ties of their starts take.
KINDS = ["assign", "access", "hex", "random"]

SPAN = "struct<start:long,kind:int,end:long,value:string>"


def _before(values: Column, combine, first: Column, at_once: int = 256) -> Column:
    """For each of ``values``, the result of ``combine`` over all values before it.

    Extending an array copies it, so results are gathered in parts of ``at_once`` values,
    each started from the parts before it. That keeps long arrays quick.
    """
    none = F.array().cast("array<long>")

    def gather(part: Column, start: Column) -> Column:
        step = lambda done, v: F.struct(combine(done["at"], v).alias("at"), F.concat(done["all"], F.array(done["at"])).alias("all"))
        return F.aggregate(part, F.struct(start.alias("at"), none.alias("all")), step)

    parts = F.when(F.size(values) > 0, F.transform(F.sequence(F.lit(1), F.size(values), F.lit(at_once)), lambda i: F.slice(values, i, at_once))).otherwise(F.array().cast("array<array<long>>"))

    def finish(parts: Column) -> Column:
        starts = gather(F.transform(parts, lambda part: F.aggregate(part, first, combine)), first)["all"]
        return F.flatten(F.zip_with(parts, starts, lambda part, start: gather(part, start)["all"]))

    return F.transform(F.array(parts), finish)[0]


def _spans(text: Column, pattern: str, kind: str, group: int = 0, least: int = 0) -> Column:
    """Places of all matches whose ``group`` has at least ``least`` characters.

    The text between the matches gives their places in characters.
    """
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap).cast("long"))
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = hits if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), values.alias("value"))

    def place(parts: Column) -> Column:
        lengths = F.transform(parts, lambda p: p["gap"] + F.coalesce(F.length(p["hit"]), F.lit(0)))
        return F.zip_with(parts, _before(lengths, lambda a, b: a + b, F.lit(0).cast("long")), span)

    def span(part: Column, at: Column) -> Column:
        start = at + part["gap"]
        return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (start + F.length(part["hit"])).alias("end"), part["value"].alias("value"))

    found = F.filter(F.transform(F.array(parts), place)[0], lambda s: s["value"].isNotNull() & (F.length(s["value"]) >= least))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def known_secrets(text: Column) -> Column:
    """Spans of the known forms: ``start``, ``kind`` (place in KINDS), ``end`` and ``value``."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(
        F.concat(
            _spans(text, ASSIGNMENT, "assign", group=1, least=LEAST_SECRET),
            _spans(text, ACCESS_KEY, "access"),
            _spans(text, HEXADECIMAL, "hex"),
        )
    )


def labelled_strings(docs: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """Training strings from the corpus itself: ``value`` and ``secret``.

    Values of known secrets are labelled true; other words of twelve or more
    characters are labelled false. ``max_rows`` bounds the strings of each label;
    which ones are taken depends on a hash of the string, not on their place.
    """
    text = F.coalesce("text", F.lit(""))
    secret = docs.where(text.rlike(f"{ASSIGNMENT}|{ACCESS_KEY}|{HEXADECIMAL}")).select(F.explode(known_secrets(F.col("text"))["value"]).alias("value"))
    plain = docs.select(F.explode(F.regexp_extract_all(text, F.lit(r"(?<![^\s])[A-Za-z_-]{12,}(?![^\s.,;:!?])"), F.lit(0))).alias("value"))

    def chosen(strings: DataFrame, label: bool) -> DataFrame:
        return strings.distinct().orderBy(F.xxhash64("value"), "value").limit(max_rows).select("value", F.lit(label).alias("secret"))

    return chosen(secret, True).unionAll(chosen(plain, False))


def transition_ratios(labelled: DataFrame, smoothing: float = 5.0) -> list[float] | None:
    """Log-likelihood ratio of each pair of ASCII characters, at 128 * first + second.

    A pair's count is smoothed by how common its second character is, so a
    character that a model has never seen is unlikely after any other.
    The table's size does not depend on the training strings.
    """
    pairs = labelled.select(
        "secret", F.explode(F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring("value", i, F.lit(2)))).alias("pair")
    ).where(F.col("pair").rlike(r"^[\x00-\x7F]{2}$"))
    counts: dict[bool, dict[int, int]] = {True: {}, False: {}}
    for row in pairs.groupBy("secret", "pair").count().collect():  # at most 2 * 128 * 128 rows
        counts[row["secret"]][128 * ord(row["pair"][0]) + ord(row["pair"][1])] = row["count"]
    if not counts[True] or not counts[False]:
        return None

    def log_likelihood(of: dict[int, int]) -> list[float]:
        firsts = [sum(of.get(128 * a + b, 0) for b in range(128)) for a in range(128)]
        seconds = [(sum(of.get(128 * a + b, 0) for a in range(128)) + 0.5) / (sum(firsts) + 64) for b in range(128)]
        return [math.log((of.get(128 * a + b, 0) + smoothing * seconds[b]) / (firsts[a] + smoothing)) for a in range(128) for b in range(128)]

    return [s - p for s, p in zip(log_likelihood(counts[True]), log_likelihood(counts[False]))]


def random_strings(text: Column, ratios: list[float], threshold: float = 12.0) -> Column:
    """Spans of strings that the model of random strings explains better."""
    # One text is a smaller plan than thousands of numbers; Spark turns it into an array once.
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")

    def score(value: Column) -> Column:
        def add_up(codes: Column) -> Column:
            n = F.size(codes) - 1
            return F.aggregate(F.zip_with(F.slice(codes, 1, n), F.slice(codes, 2, n), lambda a, b: F.get(table, 128 * a + b)), F.lit(0.0), lambda total, r: total + r)

        return F.transform(F.array(F.transform(F.split(value, ""), lambda c: F.ascii(c))), add_up)[0]

    return F.filter(_spans(F.coalesce(text, F.lit("")), CANDIDATE, "random"), lambda span: score(span["value"]) > threshold)


def find_secrets(docs: DataFrame, ratios: list[float] | None, threshold: float = 12.0) -> DataFrame:
    """``docs`` with ``known`` and ``secrets``, both arrays of spans in order of place.

    ``secrets`` adds to the known ones the random strings that overlap none of them.
    """
    found = docs.withColumn("known", known_secrets(F.col("text")))
    if ratios is None:
        return found.withColumn("secrets", F.col("known"))
    both = found.withColumn("secrets", F.array_sort(F.concat("known", random_strings(F.col("text"), ratios, threshold))))
    return both.withColumn("secrets", F.when(F.size("secrets") > F.size("known"), F.transform(F.array("secrets"), _without_overlaps)[0]).otherwise(F.col("known")))


def _larger(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def _without_overlaps(spans: Column) -> Column:
    """``spans``, in order of place, without random strings that overlap a known secret."""
    known, far = lambda s: s["kind"] < KINDS.index("random"), F.lit(-(1 << 62))
    ends = F.transform(spans, lambda s: F.when(known(s), s["end"]).otherwise(0))
    starts = F.transform(F.reverse(spans), lambda s: F.when(known(s), -s["start"]).otherwise(far))
    reached = _before(ends, _larger, F.lit(0).cast("long"))
    following = F.reverse(_before(starts, _larger, far))
    judged = F.zip_with(spans, F.zip_with(reached, following, lambda r, f: F.struct(r.alias("reached"), (-f).alias("next"))), lambda s, n: F.struct(s.alias("span"), n.alias("near")))
    kept = F.filter(judged, lambda x: known(x["span"]) | ((x["near"]["reached"] <= x["span"]["start"]) & (x["near"]["next"] >= x["span"]["end"])))
    return F.transform(kept, lambda x: x["span"])


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def train_and_find(docs: DataFrame, max_rows: int = 20_000, threshold: float = 12.0) -> DataFrame:
    """Train the models from the corpus's own labelled strings, then scan every text."""
    return find_secrets(docs, transition_ratios(settle(labelled_strings(docs, max_rows), "labelled-strings")), threshold)


def mask_secrets(text: Column, secrets: Column, mask: str = "<secret>") -> Column:
    """``text`` with every secret replaced by ``mask``; overlapping ones share one mask."""

    def write(chars: Column) -> Column:
        ends = F.transform(secrets, lambda s: s["end"])
        reached = _before(ends, _larger, F.lit(0).cast("long"))
        cut = lambda low, high: F.array_join(F.slice(chars, (low + 1).cast("int"), (high - low).cast("int")), "")
        parts = F.zip_with(secrets, reached, lambda s, at: F.when(s["start"] >= at, F.concat(cut(at, s["start"]), F.lit(mask))).otherwise(""))
        return F.concat(F.array_join(parts, ""), cut(F.array_max(ends), F.size(chars)))

    return F.when(F.size(secrets) > 0, F.transform(F.array(F.split(text, "")), write)[0]).otherwise(text)
