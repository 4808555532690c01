"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens. Where a token of each ends at the same
byte, the text falls into groups of tokens that cover the same bytes. Groups are found
by pointer jumping: every token points to the token of the other tokenizer that overlaps
it and reaches farthest to the right, and pointers are replaced by their pointers'
pointers until each token holds the last token of its group.

No token of either tokenizer crosses from a word into the space before the next one.
So a block of documents is aligned once per distinct word, and a document is the
sequence of its words. Documents and words of a block are stored together with the
distinct pairs of token ids that occur linked there. The pairs are counted over the
whole corpus, and their counts return to each block that asked for them.

Defined cases: NULL and empty texts have no tokens; neither do texts that one of the
tokenizers does not keep byte for byte; repeated rows count like others; an empty table
gives an empty result. A worker holds one block, or one document where that is longer.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.llm.tables import settle

# White space may only be cut before a space that follows a word; other white space stays
# with that word, at the end of a text too, so every part starts with a space.
_WORD = re.compile(r"\s*\S+(?:[^\S ]\s*\S+)*(?:[^\S ]\s*\Z)?|\s+")
# White space on which regular-expression libraries disagree; such texts are one word.
_UNUSUAL_SPACE = re.compile(r"[^\S \t\n\r]")

_WORDS_AT_ONCE = 20_000
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_BLOCK_SCHEMA = "block long, doc_id long, " + "".join(f"{c} long, " for c in COUNTS) + "groups_sha256 string, words binary, first_links binary, links binary, pairs array<long>, times array<long>"


class _Numbers(dict):
    """Numbers new keys in order of appearance."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


class TokenizerPair:
    """Token ids of words, and the bytes of every token, under both tokenizers."""

    def __init__(self, byte_level_file: str, sentencepiece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(byte_level_file)
        self._a.encode_special_tokens = True  # their strings in a text are ordinary text
        self._b = SentencePieceProcessor(model_file=sentencepiece_file)
        self._space = self._b.piece_to_id("▁")
        self.a_bytes = [_byte_level(self._a.id_to_token(i) or "") for i in range(self._a.get_vocab_size())]
        self.b_bytes = [_piece_bytes(self._b, i) for i in range(self._b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, tokens))) for tokens in (self.a_bytes, self.b_bytes))

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each word; none where the tokens of either tokenizer do not spell it. Words start with a space."""
        a = [e.ids for e in self._a.encode_batch_fast(words, add_special_tokens=False)]
        # This tokenizer adds the first space itself, but none to an empty text.
        b = [ids or [self._space] for ids in self._b.encode([w[1:] for w in words], num_threads=1)]
        for i, word in enumerate(words):
            spelt = word.encode()
            if b"".join(map(self.a_bytes.__getitem__, a[i])) != spelt or b"".join(map(self.b_bytes.__getitem__, b[i])) != spelt:
                a[i], b[i] = [], []
        return a, b


def _byte_level(token: str) -> bytes:
    return bytes(map(_byte_letters().__getitem__, token)) if all(c in _byte_letters() for c in token) else token.encode()


@lru_cache(maxsize=1)
def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _piece_bytes(model, i: int) -> bytes:
    piece = model.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()


@lru_cache(maxsize=1)
def tokenizer_pair(byte_level_file: str, sentencepiece_file: str) -> TokenizerPair:
    """One pair per worker process."""
    return TokenizerPair(byte_level_file, sentencepiece_file)


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of A and of B, the number of the B token that ends its group.

    ``a_ends`` and ``b_ends`` are the tokens' last byte offsets over the same bytes.
    """
    n = len(a_ends)
    over_a, over_b = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    # Tokens of A come first, then those of B. A token of B that ends a group points to itself.
    last = a_ends[over_b] == b_ends if n else np.zeros(0, bool)
    pointer = np.concatenate([over_a + n, np.where(last, np.arange(len(b_ends)) + n, over_b)])
    while True:
        farther = pointer[pointer]
        if (farther == pointer).all():
            return pointer[:n] - n, pointer[n:] - n
        pointer = farther


class AlignedWords:
    """Groups and links of distinct words, each with the counts and texts that documents add up."""

    def __init__(self, words: list[str], tokenizers: TokenizerPair):
        a, b = tokenizers.encode(words)
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (a, b))
        self.whole = n_a > 0
        a_ids, b_ids = (np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in ((a, n_a), (b, n_b)))
        a_ends = np.cumsum(tokenizers.a_sizes[a_ids])
        b_ends = np.cumsum(tokenizers.b_sizes[b_ids])
        a_group, b_group = group_ends(a_ends, b_ends)
        a_word, b_word = (np.repeat(np.arange(len(words)), n) for n in (n_a, n_b))
        ends = b_group == np.arange(len(b_group))
        # Two tokens overlap in one run of bytes, which ends where either of them does.
        cuts = np.union1d(a_ends, b_ends)
        left, right = np.searchsorted(a_ends, cuts), np.searchsorted(b_ends, cuts)
        self.links = (a_ids[left] << 32) | b_ids[right]
        self.counts = np.stack([n_a, n_b, np.bincount(b_word[ends], minlength=len(words)), np.bincount(a_word[left], minlength=len(words))])
        self.groups = self._write_groups(a_ids, b_ids, a_group, b_group, a_word, b_word, len(words))

    @staticmethod
    def _write_groups(a_ids, b_ids, a_group, b_group, a_word, b_word, n_words: int) -> list[bytes]:
        """``a1,a2|b1;a3|b2,b3`` of every word."""
        # Within a group the tokens of A stand before those of B.
        order = np.lexsort((np.concatenate([np.zeros(len(a_ids), np.int8), np.ones(len(b_ids), np.int8)]), np.concatenate([a_group, b_group])))
        ids, group = np.concatenate([a_ids, b_ids])[order], np.concatenate([a_group, b_group])[order]
        word, is_b = np.concatenate([a_word, b_word])[order], order >= len(a_ids)
        same_side = np.append(is_b[1:] == is_b[:-1], False) & np.append(group[1:] == group[:-1], False)
        mark = np.where(same_side, ord(","), np.where(is_b, ord(";"), ord("|"))).astype(np.uint8)
        width = len(str(ids.max(initial=0)))
        digits = (ids[:, None] // 10 ** np.arange(width - 1, -1, -1)) % 10 + ord("0")
        used = ids[:, None] >= 10 ** np.arange(width - 1, -1, -1)
        used[:, -1] = True
        text = np.column_stack([digits.astype(np.uint8), mark])[np.column_stack([used, np.ones(len(ids), bool)])].tobytes()
        sizes = np.bincount(word, used.sum(1) + 1, n_words).astype(np.int64)
        edges = np.concatenate([[0], np.cumsum(sizes)]).tolist()
        return [text[i : j - 1] for i, j in zip(edges, edges[1:])] if len(ids) else [b""] * n_words


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(values.astype(np.int32).tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.int32)


def _block_rows(block: int, doc_ids: list, docs: list[np.ndarray], words: list[str], tokenizers: TokenizerPair) -> pa.RecordBatch:
    """One row per document, and a last one with the block's words and pairs."""
    parts = [AlignedWords(words[i : i + _WORDS_AT_ONCE], tokenizers) for i in range(0, max(1, len(words)), _WORDS_AT_ONCE)]
    whole, counts, links = (np.concatenate([getattr(p, name) for p in parts], axis=-1) for name in ("whole", "counts", "links"))
    groups = list(chain.from_iterable(p.groups for p in parts))
    kept, rows = [np.zeros(0, np.int32)], []
    for doc_id, own in zip(doc_ids, docs):
        if len(own) and whole[own].all():
            kept.append(own)
            digest = hashlib.sha256(b";".join(map(groups.__getitem__, own.tolist()))).hexdigest()
            rows.append([block, doc_id, *counts[:, own].sum(1).tolist(), digest, _pack(own), None, None, None, None])
        else:
            rows.append([block, doc_id, 0, 0, 0, 0, "", _pack(own[:0]), None, None, None, None])
    used = np.bincount(np.concatenate(kept), minlength=len(words))
    pairs, link = np.unique(links, return_inverse=True)
    times = np.bincount(link, np.repeat(used, counts[3]), len(pairs)).astype(np.int64)
    rows.append([block, None, 0, 0, 0, 0, "", b"", _pack(np.concatenate([[0], np.cumsum(counts[3])])), _pack(link), pairs, times])
    kinds = [pa.int64()] * 6 + [pa.string()] + [pa.binary()] * 3 + [pa.list_(pa.int64())] * 2
    names = ["block", "doc_id", *COUNTS, "groups_sha256", "words", "first_links", "links", "pairs", "times"]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def _aligned_blocks(docs: DataFrame, byte_level_file: str, sentencepiece_file: str, block_chars: int) -> DataFrame:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = tokenizer_pair(byte_level_file, sentencepiece_file)
        block, chars = TaskContext.get().partitionId() << 32, 0
        doc_ids, found, words = [], [], _Numbers()
        for batch in batches:
            for doc_id, value in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = value.as_py()
                parts = [] if not text else [" " + text] if _UNUSUAL_SPACE.search(text) else _WORD.findall(" " + text)
                doc_ids.append(doc_id)
                found.append(np.fromiter(map(words.__getitem__, parts), np.int32, len(parts)))
                chars += len(text or "")
                if chars >= block_chars:
                    yield _block_rows(block, doc_ids, found, list(words), tokenizers)
                    block, chars = block + 1, 0
                    doc_ids, found, words = [], [], _Numbers()
        if doc_ids:
            yield _block_rows(block, doc_ids, found, list(words), tokenizers)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, _BLOCK_SCHEMA)


def _add_counts(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """Sum the corpus-wide counts of a block's pairs over the links of each of its documents."""
    at = answers["place"].to_numpy()
    count, best = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    count[at], best[at] = answers["count"].to_numpy(), answers["best"].to_numpy(zero_copy_only=False)
    own = rows["pairs"].is_valid().to_numpy()
    words = rows.filter(own)
    first, links = _unpack(words["first_links"][0].as_py()), _unpack(words["links"][0].as_py())
    per_word = [np.diff(np.concatenate([[0], np.cumsum(x[links])])[first]) for x in (best, count)]
    docs = rows.filter(~own)
    sums = [[int(x[_unpack(w.as_py())].sum()) for w in docs["words"]] for x in per_word]
    for name, values in zip(("n_best", "count_sum"), sums):
        docs = docs.append_column(name, pa.array(values, pa.int64()))
    return docs.select(["doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256"])


def align_tokens(docs: DataFrame, byte_level_file: str, sentencepiece_file: str, block_chars: int = 8 << 20) -> DataFrame:
    """One row per document: its tokens under both tokenizers, their groups and links.

    ``n_best`` counts links whose pair of ids occurs most often in the corpus among all
    pairs of its second id; ``count_sum`` adds up how often each link's pair occurs.
    ``groups_sha256`` is a checksum of the groups in order, '' without tokens.
    """
    blocks = settle(_aligned_blocks(docs, byte_level_file, sentencepiece_file, block_chars), "aligned-blocks")
    asked = (
        blocks.where("pairs IS NOT NULL")
        .select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "asked"))
        .select("block", "place", F.col("asked.pairs").alias("pair"), F.col("asked.times").alias("times"))
    )
    second = F.col("pair").bitwiseAND(0xFFFFFFFF).alias("second")
    counts = settle(asked.groupBy("pair").agg(F.sum("times").alias("count")).select("pair", second, "count"), "pair-counts")
    highest = counts.groupBy("second").agg(F.max("count").alias("most"))  # as many rows as the second vocabulary has
    known = counts.join(F.broadcast(highest), "second").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    answers = asked.join(known, "pair").select(F.col("block").alias("asked_by"), "place", "count", "best")
    result = "doc_id long, " + "".join(f"{c} long, " for c in COUNTS) + "n_best long, count_sum long, groups_sha256 string"
    return blocks.groupBy("block").cogroup(answers.groupBy("asked_by")).applyInArrow(_add_counts, result)
