import random

from grantlake.llm.set_join import similar_documents
from tests.llm.odd_rows import ODD, WORDS, corpus, prose
from tests.test_graph import plain_components


def plain_set(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def variants(rng, text, n, most):
    """Copies of ``text`` with up to ``most`` words replaced."""
    for _ in range(n):
        words = text.split()
        for _ in range(rng.randrange(most + 1)):
            words[rng.randrange(len(words))] = rng.choice(WORDS) + str(rng.randrange(1000))
        yield " ".join(words)


def check(spark, texts, words, percent, **sizes):
    rows = {r["doc_id"]: r for r in similar_documents(corpus(spark, texts), words, percent, **sizes).collect()}
    sets = [plain_set(t, words) for t in texts]
    assert [rows[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= percent * len(a | b)]
    expected = plain_components([(i, i) for i in range(len(texts))] + links)
    assert {i: r["component_id"] for i, r in rows.items()} == expected
    return expected


def test_components_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [*ODD, "a b c", "A  b\nC", "a b c d", "a b c e"]
    for seed in range(6):
        texts += variants(rng, prose(100 + seed, 60 * (seed + 1)), 25, 9)
    texts += [prose(50, 30) + " " + prose(200 + i, 60) for i in range(60)]  # one shared passage
    rng.shuffle(texts)
    found = check(spark, texts, 4, 85, block_sets=8)
    assert len(set(found.values())) > 80
    check(spark, texts, 5, 80)


def test_links_survive_many_partly_similar_texts(spark):
    rng = random.Random(8)
    common = [f"common{i}" for i in range(60)]
    texts = [" ".join(rng.sample(common, 34) + [f"own{i}x{j}" for j in range(32)]) for i in range(1200)]
    texts += [" ".join(common), " ".join(common[1:])]
    found = check(spark, texts, 1, 80)
    assert found[1201] == 1200


def test_empty_table(spark):
    assert similar_documents(corpus(spark, ["x"]).limit(0)).count() == 0
