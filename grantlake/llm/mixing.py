"""Mixing sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 and 1 and the
results are normalised: 1 keeps the natural mix, 0 gives every source the same
weight. The exponent is found by bisection: the most even mix in which no source
is repeated more than ``max_repeats`` times, or the least change that reaches a
target entropy.

The weights are then realised in blocks. Documents are dealt into blocks by hash.
In every pass over a source its blocks come in a new random order, and blocks are
drawn until the source's token budget is spent. Only the block table is ordered
and summed; documents take their place from their block, so their texts are not
shuffled and a source that holds much of the corpus needs no task of its own.

Defined cases: tokens are words plus one for the document's end, so NULL and empty
texts count 1; a NULL source counts as the source ''; repeated rows are drawn
together; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlake.llm.tables import settle


def token_count(text: Column) -> Column:
    """Words of a text plus one for its end."""
    return (F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")) + 1).cast("long")


def mixing_exponent(totals: DataFrame, max_repeats: float = 2.0, target_entropy: float | None = None, steps: int = 50) -> float:
    """Bisect the exponent for ``totals`` (source, tokens); one row per source.

    ``target_entropy`` is a share of the greatest possible entropy (0 to 1) and,
    if given, replaces the repetition limit.
    """

    def fits(tokens: Column, x: Column) -> Column:
        largest = F.array_max(tokens)
        if target_entropy is None:
            # In the smallest mix that leaves nothing out, the largest source passes once.
            return F.pow(largest / F.array_min(tokens), 1 - x) <= max_repeats
        # Shares relative to the largest source keep the powers in range.
        powers = F.transform(tokens, lambda t: F.pow(t / largest, x))
        total = F.aggregate(powers, F.lit(0.0), lambda a, p: a + p)
        inner = F.aggregate(powers, F.lit(0.0), lambda a, p: a + F.when(p > 0, p * F.log(p)).otherwise(0.0))
        return F.log(total) - inner / total < target_entropy * F.log(F.size(tokens))

    def step(bounds: Column, tokens: Column) -> Column:
        middle = (bounds["low"] + bounds["high"]) / 2
        ok = fits(tokens, middle)
        return F.struct(F.when(ok, bounds["low"]).otherwise(middle).alias("low"), F.when(ok, middle).otherwise(bounds["high"]).alias("high"))

    start = F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high"))
    row = totals.agg(F.collect_list(F.col("tokens").cast("double")).alias("tokens")).where(F.size("tokens") > 0)
    found = row.select(F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, lambda b, _: step(b, F.col("tokens")))["high"].alias("x")).collect()
    return found[0]["x"] if found else 1.0


def mix_sources(docs: DataFrame, max_repeats: float = 2.0, target_entropy: float | None = None, budget: int | None = None, docs_per_block: int = 500, min_blocks: int = 50, seed: int = 0) -> DataFrame:
    """Every drawn copy of a document: the columns of ``docs``, ``epoch`` and ``drawn_at``.

    ``epoch`` counts the passes over the document's source from 0. Sorting by
    ``drawn_at`` (tokens of the whole mix before the document's block) interleaves the
    sources at their weights. ``budget`` is the size of the mix in tokens; by
    default it is the smallest that leaves no document out.
    """
    # The whole row travels as one value, so its column names cannot clash with those used here.
    marked = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("epoch", "drawn_at")]).alias("row"),
        "text",
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("_source"),
        F.xxhash64("doc_id", F.lit(seed)).alias("_hash"),
    )
    sizes = settle(marked.groupBy("_source").agg(F.sum(token_count(F.col("text"))).alias("tokens"), F.count(F.lit(1)).alias("n")), "source-sizes")
    x = mixing_exponent(sizes.select("tokens"), max_repeats, target_entropy)
    weighted = sizes.withColumn("_power", F.pow(F.col("tokens").cast("double"), F.lit(x)))
    norm = weighted.agg(F.sum("_power").alias("power"), F.max(F.col("tokens") / F.col("_power")).alias("most")).collect()[0]
    total = budget if budget is not None else (norm["most"] or 0.0) * (norm["power"] or 0.0)
    plan = settle(
        weighted.select(
            "_source",
            F.greatest(F.lit(min_blocks), F.ceil(F.col("n") / docs_per_block)).alias("_blocks"),
            (F.col("_power") / F.lit(norm["power"] or 1.0)).alias("weight"),
        ).withColumn("_wanted", F.col("weight") * F.lit(float(total))),
        "source-weights",
    )
    placed = marked.join(plan.select("_source", "_blocks"), "_source").withColumn("_block", F.pmod("_hash", "_blocks"))
    blocks = placed.groupBy("_source", "_block").agg(F.sum(token_count(F.col("text"))).alias("_tokens")).join(sizes.select("_source", "tokens"), "_source").join(plan, "_source")
    passes = blocks.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("_wanted") / F.col("tokens") - 1e-9).cast("int"), F.lit(1)) - 1)))
    order = Window.partitionBy("_source", "epoch").orderBy(F.xxhash64("_source", "_block", "epoch", F.lit(seed)), "_block")
    before = F.col("epoch") * F.col("tokens") + F.coalesce(F.sum("_tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # A block is drawn if at least half of it lies within the budget.
    drawn = passes.withColumn("_before", before).where(F.col("_before") + F.col("_tokens") / 2 <= F.col("_wanted") + 1e-6 * F.col("tokens"))
    draws = settle(drawn.select("_source", "_block", "epoch", (F.col("_before") / F.col("weight")).alias("drawn_at")), "block-draws")
    return placed.join(draws, ["_source", "_block"]).select("row.*", "epoch", "drawn_at")
