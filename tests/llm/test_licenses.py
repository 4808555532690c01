import re

from grantlake.llm.licenses import PHRASES, find_notices, scan_licenses
from tests.llm.odd_rows import ODD, corpus, prose


def plain_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = []
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(parts)] == parts]
    return len(words), sorted(found)


def test_exact_phrases_equal_a_plain_search(spark):
    texts = [
        *ODD,
        "Released UNDER the MIT-License. under the mit license under the mit license",
        "cc by nc cc-by-nc, apache license, version 2.0; Apache License Version 20",
        f"{prose(1, 50)} under the mit licenses {prose(2, 50)} cc by nc",
    ]
    rows = {r["doc_id"]: r for r in scan_licenses(corpus(spark, texts)).collect()}
    for i, text in enumerate(texts):
        exact = sorted((f["word"], f["label"]) for f in rows[i]["finds"] if f["exact"])
        assert (rows[i]["n_words"], exact) == plain_places(text)


def test_misspelt_notices_are_found_with_their_place():
    text = f"{prose(1, 30)} licensed under the MIT licence. {prose(2, 30)} GNU Genral Public License, version 3"
    _, finds = find_notices(text)
    assert [(f.word, f.label, f.exact) for f in finds] == [(31, "mit", False), (65, "gpl-3", False)]
    assert all(0.8 < f.score < 1 for f in finds)


def test_other_prose_is_left_alone():
    assert find_notices("the public gave a general license to print maps under the old rule " + prose(4, 500))[1] == []
