import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantlake.llm.encode import TextEncoder
from grantlake.llm.packing import pack_documents, plan_sequences
from grantlake.llm.token_counts import CountTrie, count_tokens, piece_scores
from grantlake.llm.token_files import TokenShard, map_token_ids, write_token_files
from tests.llm.odd_rows import ODD, corpus, prose


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(name, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    encoder = TextEncoder(tokenizer_file(name), keep=10)
    for text in [*ODD, "a  b   c\t\td \n e", "it's we'll 's", " ́x é", "ΟΔΟΣ ΟΔΟΣ. İ"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library_ids(name, text)


def checksum(ids):
    return zlib.crc32(ids.astype("<u4").tobytes())


def test_token_files_round_trip(spark, scratch):
    docs = corpus(spark, ODD)
    index = write_token_files(docs.unionAll(docs.where("doc_id = 3")), tokenizer_file("byte_bpe_50k.json"), scratch + "/tokens", length=64).cache()
    rows = sorted(map(tuple, map_token_ids(index, checksum, "crc").collect()))
    start, expected = 0, []
    for i, text in sorted([*enumerate(ODD), (3, ODD[3])]):
        ids = np.array([*library_ids("byte_bpe_50k.json", text), 0])
        expected.append((i, start, len(ids), checksum(ids)))
        start += len(ids)
    assert rows == expected
    for path, total in index.groupBy("path").agg(F.sum("n_tokens")).collect():
        shard = TokenShard(path)
        last = -(-total // 64) - 1
        assert [shard.sequence(i)[1].sum() for i in range(last + 1)] == [64] * last + [total - 64 * last]
        assert shard.sequence(last)[0].tolist()[: total - 64 * last] == shard.ids(64 * last, total).tolist()


def test_empty_tables(spark, scratch):
    none = corpus(spark, ["x"]).limit(0)
    assert map_token_ids(write_token_files(none, tokenizer_file("byte_bpe_50k.json"), scratch + "/t"), checksum, "crc").count() == 0
    assert pack_documents(none, tokenizer_file("word_bpe_49k.json"), 64).count() == 0
    assert count_tokens(none, tokenizer_file("piece_bpe_32k.model")).count() == 0


def test_packing_keeps_every_token_once_and_leaves_no_gap(spark):
    texts = [*ODD, *(prose(i, 3 + i % 50) for i in range(150)), *[prose(7, 20)] * 60]
    rows = pack_documents(corpus(spark, texts), tokenizer_file("word_bpe_49k.json"), 64).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = np.array([*library_ids("word_bpe_49k.json", text), 0])
        pieces = [(p, at, len(ids[at : at + 64]), checksum(ids[at : at + 64])) for p, at in enumerate(range(0, len(ids), 64))]
        assert sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in by_doc[i]) == pieces
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(by_sequence) <= -(-sum(r["length"] for r in rows) // 64) + 1


def test_bin_completion_beats_best_fit():
    # Best fit takes 6 + 3 and wastes one; 6 + 2 + 2 and 4 + 3 + 3 waste nothing.
    plan = plan_sequences({6: 1, 4: 1, 3: 2, 2: 2}, 10)
    assert sum(times for _, times in plan) == 2
    assert plan_sequences({}, 10) == []


def plain_token_count(word, scores):
    low = 2 * min(scores.values()) - 1.0
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        size = len(word[end - 1].encode())
        options = [(best[end - 1][0] + size * low, best[end - 1][1] - size)]
        options += [(best[i][0] + scores[word[i:end]], best[i][1] - 1) for i in range(end) if word[i:end] in scores]
        best.append(max(options))
    return -best[-1][1]


def test_trie_counts_equal_a_plain_search(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    scores = piece_scores(model)
    small = CountTrie(scores, max_nodes=5)
    texts = [t for t in ODD if not t or len(t) < 1000] + [prose(3, 200)]
    rows = {r["doc_id"]: r for r in count_tokens(corpus(spark, texts), model).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        expected = [plain_token_count("▁" + w, scores) for w in words]
        assert (rows[i]["n_words"], rows[i]["n_tokens"]) == (len(words), sum(expected))
        assert [small.count(w) for w in words] == expected


def fewest_sequences(lengths, capacity):
    """The true minimum: for every subset, the fewest sequences and the least room used in the last."""
    best = [(0, capacity)] * (1 << len(lengths))
    for subset in range(1, 1 << len(lengths)):
        options = []
        for i, length in enumerate(lengths):
            if subset >> i & 1:
                n, used = best[subset ^ (1 << i)]
                options.append((n, used + length) if used + length <= capacity else (n + 1, length))
        best[subset] = min(options)
    return best[-1][0]


def test_small_plans_need_the_fewest_sequences():
    rng = random.Random(2)
    for _ in range(60):
        low = rng.choice([1, 20, 30])
        lengths = [rng.randint(low, rng.choice([50, 70, 100])) for _ in range(rng.randint(1, 11))]
        plan = plan_sequences(Counter(lengths), 100)
        assert sum((Counter(filling * times) for filling, times in plan), Counter()) == Counter(lengths)
        assert sum(times for _, times in plan) == fewest_sequences(lengths, 100) and all(sum(f) <= 100 for f, _ in plan)


@pytest.mark.parametrize("seed, most", [(3, 73), (5, 71), (7, 71)])
def test_lengths_that_hardly_fit_together(seed, most):
    rng = random.Random(seed)
    plan = plan_sequences(Counter(rng.randint(500, 900) for _ in range(200)), 2048)
    assert sum(times for _, times in plan) <= most
