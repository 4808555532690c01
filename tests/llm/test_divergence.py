import random
import re
from collections import Counter

import numpy as np

from grantlake.llm.divergence import rates, source_divergence
from tests.llm.odd_rows import ODD, corpus, prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_divergence(rows, min_docs, most_terms):
    groups, used = {}, {}
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        groups.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(terms)
        used.setdefault(lang or "", Counter()).update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in used[lang].items() if n >= min_docs]

        def rate(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = rate(sum(sources.values(), Counter()))
        for source, counts in sources.items():
            own = rate(counts)
            pairs = [(other, sum(abs(own[t] - q) for t, q in rate(c).items())) for other, c in sources.items() if other != source]
            terms = [(t, own[t] - whole[t]) for t in kept if counts[t] and own[t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, most_terms)):
                ordered = sorted(found, key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(ordered[:most])}
    return out


def test_divergences_equal_a_plain_count(spark):
    rng = random.Random(4)
    rows = [(t, "en", "web") for t in ODD]
    rows += [(prose(i, rng.randrange(80)) + rng.choice([" Élan", " l'eau", " 😀x", ""]), rng.choice(["en", "fr", None]), rng.choice(["web", "news", None, "é"])) for i in range(150)]
    rows += [("rare words only", "de", "a"), (None, "de", "b"), ("one source", "es", "a")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").withColumnRenamed("nothing", "rank")
    for spill in (1 << 20, 500):
        found = source_divergence(docs, min_docs=4, most_terms=7, spill_bytes=spill).collect()
        assert len(found) == len(set(found))
        assert {tuple(r) for r in found} == plain_divergence(rows, 4, 7)


def test_rates_are_exact_for_large_counts():
    counts, total = np.array([0, 7, 10**15, 8 * 10**15]), np.array([8 * 10**15 + 7 + 10**15])
    expected = [1 + 10**9 * (c + 5) // (int(total[0]) + 15) for c in counts.tolist()]
    assert rates(counts, total, 3).tolist() == expected
    assert rates(np.array([0]), np.array([0]), 1).tolist() == [1 + 10**9]


def test_empty_table_and_extra_columns(spark):
    docs = corpus(spark, ["a b", "b c"])
    assert source_divergence(docs.limit(0)).count() == 0
    assert source_divergence(docs.withColumnsRenamed({"word": "term", "count": "value"}), min_docs=1).count() == 0
