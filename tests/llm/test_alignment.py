import base64
import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from grantlake.llm.alignment import align_tokens, group_ends
from tests.llm.odd_rows import ODD, corpus, prose

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(ids, pieces):
    at, out = 0, []
    for i, piece in zip(ids, pieces):
        out.append((i, at, at + len(piece)))
        at += len(piece)
    return out


def plain_tokens(text, first, second, first_bytes):
    """Whole-text tokens with their byte ranges, by the libraries' own decoding."""
    if not text:
        return [], []
    a = first.encode(" " + text, add_special_tokens=False).ids
    a_pieces = [first_bytes[i] for i in a]
    b = second.encode(text)
    b_pieces = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(second.id_to_piece, b))]
    if b"".join(a_pieces) != (" " + text).encode() or b"".join(b_pieces) != (" " + text).encode():
        return [], []
    return spans(a, a_pieces), spans(b, b_pieces)


def plain_alignment(texts):
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as ranks:  # the same vocabulary as plain bytes
        first_bytes = {int(i): base64.b64decode(token) for token, i in map(bytes.split, ranks)}
    tokens = [plain_tokens(t, first, second, first_bytes) for t in texts]
    links = [[(i, j) for i, s, e in a for j, u, v in b if s < v and u < e] for a, b in tokens]
    count = Counter(pair for own in links for pair in own)
    most = defaultdict(int)
    for (_, j), n in count.items():
        most[j] = max(most[j], n)
    rows = []
    for (a, b), own in zip(tokens, links):
        cuts = sorted({e for _, _, e in a} & {v for _, _, v in b})
        groups = []
        for low, high in zip([0, *cuts], cuts):
            sides = [",".join(str(i) for i, _, end in side if low < end <= high) for side in (a, b)]
            groups.append("|".join(sides))
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        rows.append((len(a), len(b), len(groups), len(own), sum(count[p] == most[p[1]] for p in own), sum(count[p] for p in own), digest))
    return rows


@pytest.mark.parametrize("block_chars", [1 << 20, 300])
def test_alignment_equals_a_plain_comparison_of_whole_texts(spark, block_chars):
    texts = [*(t[:2000] if t else t for t in ODD), "▁ mark", "a  b\n  c \n\n d\t e ", "don't 'tis 12,345 <s> <unk> x", "café \U0001f600\U0001f680 漢字", *(prose(i, 40) for i in range(12))]
    rows = {r["doc_id"]: tuple(r)[1:] for r in align_tokens(corpus(spark, texts), *FILES, block_chars).collect()}
    assert [rows[i] for i in range(len(texts))] == plain_alignment(texts)


def test_line_ends_after_the_last_word_belong_to_the_text(spark):
    texts = ["one line\n", "two\r\n", "tab\t ", "gap \n\n", "a\n\n \nb\n \n", "\n"]
    rows = {r["doc_id"]: tuple(r)[1:] for r in align_tokens(corpus(spark, texts), *FILES).collect()}
    assert [rows[i] for i in range(len(texts))] == plain_alignment(texts)
    assert all(row[0] for row in rows.values())


def test_tokens_reach_the_end_of_their_group():
    rng = np.random.default_rng(3)
    for size in (1, 5, 400):
        a, b = (np.unique(np.append(rng.integers(1, size + 1, size // 2), size)) for _ in range(2))
        shared = np.intersect1d(a, b)
        first, second = group_ends(a, b)
        assert b[first].tolist() == shared[np.searchsorted(shared, a)].tolist()
        assert b[second].tolist() == shared[np.searchsorted(shared, b)].tolist()


def test_long_words_and_empty_table(spark):
    docs = corpus(spark, ["x" * 300_000, "1" * 50_000, "\n" * 50_000])
    assert all(r["n_a"] and r["n_b"] for r in align_tokens(docs, *FILES).collect())
    assert align_tokens(docs.limit(0), *FILES).count() == 0
