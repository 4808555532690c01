"""Small corpora for the tests. All texts, names and secrets are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, word string, count int"

WORDS = "amber brook cedar delta ember fjord grove haven islet jetty knoll larch marsh north ocean pearl quarry ridge shore tidal umber vale willow yarrow zephyr".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "ing", "ed", "s", ","]) for _ in range(n))


def corpus(spark, texts, sources=None):
    """One document per text, with extra columns whose names operators use themselves."""
    rows = [(i, t, "en", (sources or {}).get(i, "web"), None if t is None else len(t), "extra", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "word",
    "a b c a b c a b c",
    "line one\nline one\n\n \nline one \nend",
    "# *** $ % & | < > ###",
    "Émile 😀 naïve 漢字   wide space \x1c odd \x85 end",
    "same text here",
    "same text here",
    "x" * 5000,
    prose(1, 3000),
    "   three   leading spaces\n\n\nand lines  ",
    "<|endoftext|> inside <|endoftext|>",
]
