import numpy as np

from grantlake.llm.vectors import near_duplicates
from tests.test_graph import plain_components


def test_equals_brute_force_with_odd_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((300, 16))
    near = base[:80] + 0.15 * rng.standard_normal((80, 16))
    crowd = base[299] + 0.05 * rng.standard_normal((150, 16))
    vectors = [v.tolist() for v in np.concatenate([base, near, crowd])] + [base[0].tolist(), (7 * base[1]).tolist(), base[0].tolist()]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [1.0, 2.0]]
    docs = spark.createDataFrame([(i, v, 1, 5) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, label int, leaf int")
    rows = {r["vec_id"]: r for r in near_duplicates(docs, leaf_rows=30).collect()}
    v = np.array(vectors)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    linked = v @ v.T >= 0.9
    np.fill_diagonal(linked, False)
    n = len(vectors)
    expected = [*linked.sum(1).tolist(), 0, 0, 0, 0, 0, 0, 1, 1]
    assert len(rows) == len(expected)
    found = [rows[i]["n_links"] for i in range(len(expected))]
    assert all(f <= e for f, e in zip(found, expected))
    assert sum(found) >= 0.98 * sum(expected)
    components = plain_components([(i, i) for i in range(n + 8)] + [(int(a), int(b)) for a, b in zip(*np.nonzero(linked))] + [(n + 6, n + 7)])
    same = sum(rows[i]["component_id"] == components[i] for i in components)
    assert same >= 0.98 * len(components)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in rows.values())


def test_large_group_keeps_its_links_in_deep_trees(spark):
    rng = np.random.default_rng(5)
    v = rng.standard_normal((2400, 64))
    v[:800] = v[0] + 0.3 * rng.standard_normal((800, 64))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    expected = (v @ v.T >= 0.9).sum() - len(v)
    docs = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    found = near_duplicates(docs, trees=3, leaf_rows=20).groupBy().sum("n_links").first()[0]
    assert expected > 100_000 and 0.97 * expected <= found <= expected


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
