import math
from collections import Counter

import pytest

from grantlake.llm.mixing import mix_sources, mixing_exponent
from tests.llm.odd_rows import ODD, corpus, prose


def totals(spark, values):
    return spark.createDataFrame([(v,) for v in values], "tokens long")


def test_exponent_meets_the_repetition_limit(spark):
    x = mixing_exponent(totals(spark, [1000, 100, 10]), max_repeats=4.0)
    assert math.isclose((1000 / 10) ** (1 - x), 4.0, rel_tol=1e-6)
    assert mixing_exponent(totals(spark, [10, 10]), max_repeats=2.0) == pytest.approx(0, abs=1e-9)
    assert mixing_exponent(totals(spark, []), max_repeats=2.0) == 1.0


def test_exponent_meets_the_target_entropy(spark):
    values = [1000, 100, 10]
    x = mixing_exponent(totals(spark, values), target_entropy=0.9)
    powers = [v**x for v in values]
    entropy = -sum(p / sum(powers) * math.log(p / sum(powers)) for p in powers)
    assert entropy == pytest.approx(0.9 * math.log(3), rel=1e-6)


def test_mix_repeats_small_sources_and_drops_nothing(spark):
    texts = [*ODD, *(prose(i, 20) for i in range(900))]
    sources = {i: None if i < 5 else "small" if i % 9 == 0 else "large" for i in range(len(texts))}
    rows = mix_sources(corpus(spark, texts, sources), max_repeats=3.0, docs_per_block=10).collect()
    copies = Counter(r["doc_id"] for r in rows)
    assert set(copies) == set(range(len(texts)))
    assert max(copies.values()) <= 3
    tokens = Counter()
    for r in rows:
        tokens[r["source"]] += len((r["text"] or "").split()) + 1
    once = Counter()
    for i, t in enumerate(texts):
        once[sources[i]] += len((t or "").split()) + 1
    assert tokens["large"] == once["large"]
    assert all(r["word"] == "extra" for r in rows)


def test_budget_is_met_to_within_a_block(spark):
    docs = corpus(spark, [prose(i, 19) for i in range(1000)], {i: f"s{i % 4}" for i in range(1000)})
    rows = mix_sources(docs, budget=10_000, min_blocks=50).collect()
    assert abs(20 * len(rows) - 10_000) < 4 * 20 * 15
    assert mix_sources(docs.limit(0)).count() == 0
