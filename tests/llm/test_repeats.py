import random
from collections import Counter

import numpy as np
import pytest

from grantlake.llm.repeats import match_lengths, remove_repeats
from tests.llm.odd_rows import ODD, corpus, prose


def plain_kept(texts, length):
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        covered = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if times[d[i : i + length]] > 1:
                covered[i : i + length] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[0], covered.astype(np.int8), [0]])))
        out.append((len(d), [tuple(e) for e in edges.reshape(-1, 2).tolist()], bytes(np.frombuffer(d, np.uint8)[~covered])))
    return out


def test_match_lengths_equal_a_plain_comparison():
    rng = random.Random(6)
    for size, letters in [(1, 1), (2, 1), (50, 1), (300, 2), (300, 4)]:
        text = np.array([rng.randrange(letters) for _ in range(size)], np.int16)
        order, lengths = match_lengths(text)
        suffixes = sorted(range(size), key=lambda i: text[i:].tolist())
        assert order.tolist() == suffixes
        for k in range(1, size):
            a, b = text[order[k - 1] :].tolist(), text[order[k] :].tolist()
            shared = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            assert lengths[k] == shared


@pytest.mark.parametrize("block_contexts", [4000, 6])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, block_contexts):
    rng = random.Random(8)
    passage, other = prose(900, 60), prose(901, 90)
    texts = [*ODD, "ab " * 300, "ä" * 100, "ä" * 250 + "x"]
    texts += [f"{prose(i, 30)} {passage if i % 2 else other} {prose(i + 500, 20)}" for i in range(30)]
    near = prose(902, 200).split()
    for _ in range(12):
        words = list(near)
        for _ in range(4):
            words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    texts.append(passage[:199])
    from grantlake.llm import repeats

    whole = repeats.repeated_spans
    monkeypatch.setattr(repeats, "repeated_spans", lambda docs, length: whole(docs, length, block_contexts))
    rows = {r["doc_id"]: r for r in remove_repeats(corpus(spark, texts)).collect()}
    for i, expected in enumerate(plain_kept(texts, 200)):
        assert (rows[i]["n_bytes"], [tuple(s) for s in rows[i]["spans"]], bytes(rows[i]["kept"])) == expected


def test_empty_table(spark):
    assert remove_repeats(corpus(spark, ["x"]).limit(0)).count() == 0


def test_documents_without_id_take_part(spark):
    shared = prose(1, 100)
    docs = spark.createDataFrame([(1, shared), (None, shared), (None, prose(2, 100))], "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, len(r["kept"])) for r in remove_repeats(docs).collect())
    assert found == [(0, 0), (0, len(prose(2, 100))), (1, 0)]
