import re
from collections import Counter

from grantlake.llm.quality import COUNTS, judge
from tests.llm.odd_rows import ODD, corpus, prose


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in (i, i + 1, i + 2)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)]


def test_counts_equal_a_plain_count(spark):
    texts = [*ODD, "a a a a", "a b a b a b c", prose(2, 400) + " " + prose(2, 300)]
    rows = {r["doc_id"]: r for r in judge(corpus(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        n_words, *_, repeated = expected = plain_counts(text)
        assert [rows[i][c] for c in COUNTS] == expected
        assert rows[i]["base_failed"] == (n_words < 50 or 100 * repeated > 50 * n_words)


def test_outliers_of_a_group_go_and_its_ordinary_documents_stay(spark):
    clean = [prose(i, 60 + i) for i in range(40)]
    tables = [" | ".join(prose(i, 120).split()) for i in range(100, 104)]
    marked = [" ".join(w + "###" for w in prose(i, 80).split()) for i in range(200, 203)]
    docs = corpus(spark, clean + tables + marked, {0: None, 1: None, 2: "rare"})
    kept = {r["doc_id"] for r in judge(docs).collect() if r["kept"]}
    assert kept == set(range(len(clean)))


def test_limits_follow_the_source(spark):
    prose_docs = [prose(i, 80) for i in range(60)]
    code_docs = [" ".join(w + "#" for w in prose(i, 80).split()) for i in range(60, 121)]
    # The last marked text stands among prose, the others in a source of their own.
    sources = {i: "marked" for i in range(60, 120)}
    kept = {r["doc_id"] for r in judge(corpus(spark, prose_docs + code_docs, sources), min_docs=20).collect() if r["kept"]}
    assert kept == set(range(120))


def test_empty_table(spark):
    assert judge(corpus(spark, ["x"]).limit(0)).count() == 0
