"""Finding short license notices, also misspelt ones.

A text is reduced to its words in lower case. Exact phrases are found by search. A
longer notice may differ in up to ``allowed_errors`` letters: it is split into one
part more than that, so at least one part must occur unchanged (pigeonhole). Each
exact occurrence of a part marks a place where the ``regex`` library then verifies
the whole notice with bounded errors. Of overlapping finds the closest one stays.

Defined cases: a NULL or empty text has no words and no finds; repeated rows are
scanned alike; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters and digits in lower case, and every character outside ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

#: Phrases whose exact words name a license.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices that are also found with errors.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license version 2": "mpl-2",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
}


def allowed_errors(notice: str) -> int:
    """One wrong, missing or added letter for every ten."""
    return len(notice) // 10


@dataclass(frozen=True)
class Find:
    """A notice in a text: its first word (from 0), number of words, label and errors."""

    word: int
    n_words: int
    label: str
    errors: int
    score: float
    exact: bool


class _Notice:
    def __init__(self, notice: str, label: str):
        import regex

        self.size, self.label, self.errors = len(notice), label, allowed_errors(notice)
        parts = self.errors + 1
        cuts = [self.size * i // parts for i in range(parts + 1)]
        self.seeds = [(notice[a:b].encode(), a) for a, b in zip(cuts, cuts[1:])]
        letters = r"[0-9a-z\x80-\xff]"
        self.pattern = regex.compile(rf"(?b)(?<!{letters})(?:{notice}){{e<={self.errors}}}(?!{letters})".encode())

    def search(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Start, end and errors of every verified place."""
        starts = set()
        for seed, at in self.seeds:
            found = text.find(seed)
            while found >= 0:
                starts.add(found - at)
                found = text.find(seed, found + 1)
        done = 0
        for start in sorted(starts):
            low, high = max(done, start - self.errors), start + self.size + 2 * self.errors
            match = self.pattern.search(text, low, high + 1) if low < high else None
            if match:
                yield match.start(), match.end(), sum(match.fuzzy_counts)
                done = match.end()


@lru_cache(maxsize=1)
def _notices() -> list[_Notice]:
    return [_Notice(notice, label) for notice, label in NOTICES.items()]


def find_notices(text: str | None) -> tuple[int, list[Find]]:
    """Number of words of ``text`` and its finds in order of place."""
    words = _WORD.findall((text or "").encode().lower())  # bytes.lower() changes A-Z only
    line = b" " + b" ".join(words) + b" "
    exact, close = [], []
    for phrase, label in PHRASES.items():
        key = f" {phrase} ".encode()
        at = line.find(key)
        while at >= 0:
            exact.append((at + 1, at + len(key) - 1, 0, label, 1.0))
            at = line.find(key, at + 1)
    for notice in _notices():
        close += [(a, b, errors, notice.label, 1 - errors / notice.size) for a, b, errors in notice.search(line)]
    taken = list(exact)
    for found in sorted(close, key=lambda x: (x[2], x[0] - x[1], x[0], x[3])):
        if all(found[1] <= a or b <= found[0] for a, b, *_ in taken):
            taken.append(found)
    finds = []
    n_exact = len(exact)
    for i, (a, b, errors, label, score) in enumerate(taken):
        finds.append(Find(line.count(b" ", 0, a + (line[a : a + 1] == b" ")) - 1, len(line[a:b].split()), label, errors, score, i < n_exact))
    return len(words), sorted(finds, key=lambda f: (f.word, f.label))


FINDS_SCHEMA = "doc_id long, n_words long, finds array<struct<word:long,n_words:long,label:string,errors:int,score:double,exact:boolean>>"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``finds`` of every whole text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(
            pa.struct([("word", pa.int64()), ("n_words", pa.int64()), ("label", pa.string()), ("errors", pa.int32()), ("score", pa.float64()), ("exact", pa.bool_())])
        )
        for batch in batches:
            found = [find_notices(text.as_py()) for text in batch.column("text")]
            finds = pa.array([[vars(f) for f in x] for _, x in found], kind)
            yield pa.record_batch([batch.column("doc_id"), pa.array([n for n, _ in found], pa.int64()), finds], names=["doc_id", "n_words", "finds"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, FINDS_SCHEMA)
