"""Token counts by dynamic programming over a trie of distinct words.

A word's best segmentation into vocabulary pieces follows from the best ones of
its prefixes. Words are kept in a trie whose nodes hold that forward score and its
number of tokens, so a prefix that many words share is scored once, and a word
seen before costs one lookup. Counts per document are sums over its words.

The vocabulary file ranks its pieces by frequency and has no probabilities; by
Zipf's law a piece of rank r has a probability in proportion to 1 / r.

Defined cases: a NULL or empty text has no words and no tokens; repeated rows are
counted alike; an empty table gives an empty result; characters outside the
vocabulary count one token per UTF-8 byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_START = "▁"  # how the vocabulary marks the start of a word


def piece_scores(model_file: str) -> dict[str, float]:
    """Log-probability of every ordinary piece of a sentencepiece model file, from its rank."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return {model.id_to_piece(i): -math.log(rank) for rank, i in enumerate(ids, start=2)}


class CountTrie:
    """Words inserted so far, with the token count of each.

    Of equally good segmentations the one with fewer tokens counts. At
    ``max_nodes`` nodes the trie starts anew, which bounds a worker's memory.
    """

    def __init__(self, scores: dict[str, float], max_nodes: int = 1_000_000):
        self._scores = scores
        self._longest = max(map(len, scores), default=1)
        self._byte_score = 2 * min(scores.values(), default=0.0) - 1.0  # worse than any piece
        self._max_nodes = max_nodes
        self._clear()

    def _clear(self) -> None:
        self._child: dict[tuple[int, str], int] = {}
        self._best = [(0.0, 0)]  # per node: score and minus the number of tokens
        self._counts: dict[str, int] = {}

    def count(self, word: str) -> int:
        """Tokens in the best segmentation of ``word``."""
        known = self._counts.get(word)
        if known is not None:
            return known
        if len(self._best) > self._max_nodes:
            self._clear()
        marked, node, path = WORD_START + word, 0, [self._best[0]]
        for end, letter in enumerate(marked, start=1):
            child = self._child.get((node, letter))
            if child is None:
                child = self._child[node, letter] = len(self._best)
                self._best.append(self._forward(marked, end, path))
            node = child
            path.append(self._best[node])
        self._counts[word] = -path[-1][1]
        return self._counts[word]

    def _forward(self, word: str, end: int, path: list[tuple[float, int]]) -> tuple[float, int]:
        size = len(word[end - 1].encode())
        score, tokens = path[end - 1]
        best = (score + size * self._byte_score, tokens - size)
        for start in range(max(0, end - self._longest), end):
            piece = self._scores.get(word[start:end])
            if piece is not None:
                score, tokens = path[start]
                best = max(best, (score + piece, tokens - 1))
        return best


@lru_cache(maxsize=2)
def _trie(model_file: str) -> CountTrie:
    return CountTrie(piece_scores(model_file))


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every whole text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _trie(model_file)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column("text"):
                found = (text.as_py() or "").split()
                words.append(len(found))
                tokens.append(sum(map(trie.count, found)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], names=["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")
