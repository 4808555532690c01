"""The main text of web pages, chosen by a recurrent block labeller.

A page is a sequence of text blocks. Each is described by vectors of the tags around it,
of its words and of its shape, all looked up by hash. Two LSTM networks read the sequence,
one from each end, so every block is judged in the context of the whole page. Blocks
judged to be the article's are joined in page order.

The network is trained on the driver with ``n_pages`` made-up example pages, in a few
seconds and the same way each time; its size does not depend on the data. Pages are read
where they lie, without a shuffle.

Defined cases: a NULL, empty or text-free page has an empty text; repeated rows are read
alike; an empty table gives an empty result; columns other than ``html`` are kept.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructType

from grantlake.llm.page_blocks import Block, page_blocks
from grantlake.llm.page_examples import example_page

BUCKETS, WIDTH, HIDDEN = 4096, 32, 24


@lru_cache(maxsize=1 << 18)
def _word(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % (BUCKETS // 2)


@lru_cache(maxsize=1 << 16)
def _tag(name: str) -> int:
    return BUCKETS // 2 + zlib.crc32(name.encode("utf-8", "replace")) % (BUCKETS // 2)


def _features(block: Block) -> tuple[list[int], list[float]]:
    """Buckets of a block's tags, shape and words, and their weights. A few words alone weigh little."""
    n = len(block.text)
    words = list(map(_word, block.text.lower().split()))
    shape = (f"size {n.bit_length()}", f"linked {4 * block.linked // n}", f"words {len(words).bit_length()}")
    tags = [*map(_tag, block.path), *map(_tag, shape)]
    return tags + words, [0.4] * len(tags) + [1 / (len(words) + 8)] * len(words)


class Pages:
    """Blocks of several pages as one array, and the order in which a network reads them."""

    def __init__(self, pages: list[list[Block]]):
        found = [_features(b) for page in pages for b in page]
        sizes = np.fromiter((len(ids) for ids, _ in found), np.int64, len(found))
        self.ids = np.fromiter((i for ids, _ in found for i in ids), np.int32, sizes.sum())
        self.weights = np.fromiter((w for _, ws in found for w in ws), np.float32, sizes.sum())
        self.starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]) if len(found) else np.zeros(0, np.int64)
        self.block = np.repeat(np.arange(len(found)), sizes)
        self.by_id = np.argsort(self.ids, kind="stable")
        lengths = np.fromiter(map(len, pages), np.int64, len(pages))
        first = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        lengths, first = lengths[order], first[order]
        # Longer pages come first, so the pages still being read at any step are a prefix.
        active = [np.searchsorted(-lengths, -t) for t in range(lengths.max(initial=0))]
        self.steps = [first[:n] + t for t, n in enumerate(active)], [first[:n] + lengths[:n] - 1 - t for t, n in enumerate(active)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """A bidirectional LSTM network over blocks; ``weights`` are plain arrays."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    @classmethod
    def untrained(cls, seed: int) -> Labeller:
        rng = np.random.default_rng(seed)
        weights = {"vectors": rng.normal(0, 0.3, (BUCKETS, WIDTH)), "out": rng.normal(0, 0.1, 2 * HIDDEN + WIDTH), "bias": np.zeros(1)}
        for side in ("ahead", "back"):
            gates = np.zeros(4 * HIDDEN)
            gates[HIDDEN : 2 * HIDDEN] = 1.0  # remember at first
            weights |= {f"{side}_in": rng.normal(0, 0.2, (WIDTH, 4 * HIDDEN)), f"{side}_own": rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)), f"{side}_bias": gates}
        return cls({k: v.astype(np.float32) for k, v in weights.items()})

    def _read(self, side: str, x: np.ndarray, steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Outputs, memory and gates of one network at every block."""
        w = self.weights
        gates = x @ w[f"{side}_in"] + w[f"{side}_bias"]
        out, memory = np.zeros((len(x), HIDDEN), np.float32), np.zeros((len(x), HIDDEN), np.float32)
        before = None
        for rows in steps:
            g = gates[rows]
            if before is not None:
                g += out[before[: len(rows)]] @ w[f"{side}_own"]
            g[:, : 3 * HIDDEN] = _sigmoid(g[:, : 3 * HIDDEN])
            g[:, 3 * HIDDEN :] = np.tanh(g[:, 3 * HIDDEN :])
            enter, keep, show, new = np.split(g, 4, axis=1)
            m = enter * new
            if before is not None:
                m += keep * memory[before[: len(rows)]]
            gates[rows], memory[rows], out[rows] = g, m, show * np.tanh(m)
            before = rows
        return out, memory, gates

    def _judge(self, pages: Pages):
        w = self.weights
        x = np.add.reduceat(w["vectors"][pages.ids] * pages.weights[:, None], pages.starts) if len(pages.starts) else np.zeros((0, WIDTH), np.float32)
        sides = [self._read(side, x, steps) for side, steps in zip(("ahead", "back"), pages.steps)]
        seen = np.concatenate([sides[0][0], sides[1][0], x], axis=1)
        return _sigmoid(seen @ w["out"] + w["bias"]), seen, sides

    def probabilities(self, pages: Pages) -> np.ndarray:
        """For each block, how likely it belongs to the article."""
        return self._judge(pages)[0]

    def gradients(self, pages: Pages, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy, by back-propagation through both readings."""
        w = self.weights
        likely, seen, sides = self._judge(pages)
        error = ((likely - labels) / len(labels)).astype(np.float32)
        grads = {"out": seen.T @ error, "bias": error.sum(keepdims=True)}
        back = error[:, None] * w["out"]
        x, dx = seen[:, 2 * HIDDEN :], back[:, 2 * HIDDEN :].copy()
        for i, (side, steps) in enumerate(zip(("ahead", "back"), pages.steps)):
            out, memory, gates = sides[i]
            d_out, d_memory, d_gates = back[:, i * HIDDEN : (i + 1) * HIDDEN].copy(), np.zeros_like(memory), np.zeros_like(gates)
            own = np.zeros_like(w[f"{side}_own"])
            for t in range(len(steps) - 1, -1, -1):
                rows = steps[t]
                before = steps[t - 1][: len(rows)] if t else None
                enter, keep, show, new = np.split(gates[rows], 4, axis=1)
                shown = np.tanh(memory[rows])
                dm = d_memory[rows] + d_out[rows] * show * (1 - shown**2)
                old = memory[before] if t else 0
                g = np.concatenate([dm * new * enter * (1 - enter), dm * old * keep * (1 - keep), d_out[rows] * shown * show * (1 - show), dm * enter * (1 - new**2)], axis=1)
                d_gates[rows] = g
                if t:
                    own += out[before].T @ g
                    d_out[before] += g @ w[f"{side}_own"].T
                    d_memory[before] += dm * keep
            grads |= {f"{side}_own": own, f"{side}_in": x.T @ d_gates, f"{side}_bias": d_gates.sum(0)}
            dx += d_gates @ w[f"{side}_in"].T
        grads["vectors"] = np.zeros_like(w["vectors"])
        ids, first = np.unique(pages.ids[pages.by_id], return_index=True)
        grads["vectors"][ids] = np.add.reduceat(dx[pages.block[pages.by_id]] * pages.weights[pages.by_id, None], first)
        return grads


@lru_cache(maxsize=2)
def train_labeller(n_pages: int = 2000, rounds: int = 5, batch: int = 50, rate: float = 0.02) -> Labeller:
    """Train with made-up pages by Adam; the step shrinks to nothing at the end."""
    labeller = Labeller.untrained(seed=5)
    examples = [example_page(i) for i in range(n_pages)]
    batches = [examples[i : i + batch] for i in range(0, n_pages, batch)]
    data = [(Pages([blocks for blocks, _ in b]), np.array([x for _, labels in b for x in labels], np.float32)) for b in batches]
    mean, square = ({k: np.zeros_like(v) for k, v in labeller.weights.items()} for _ in range(2))
    total = rounds * len(data)
    for step in range(total):
        pages, labels = data[step % len(data)]
        for k, g in labeller.gradients(pages, labels).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            scale = rate * (1 - step / total) / (1 - 0.9 ** (step + 1)) * (1 - 0.99 ** (step + 1)) ** 0.5
            labeller.weights[k] -= scale * mean[k] / (np.sqrt(square[k]) + 1e-8)
    return labeller


def main_texts(pages: list[str | None], labeller: Labeller) -> list[str]:
    """The article's text of each page."""
    found = [page_blocks(p) for p in pages]
    chosen = iter((labeller.probabilities(Pages(found)) > 0.5).tolist())
    return [" ".join([b.text for b in blocks if next(chosen)]) for blocks in found]


def extract_main_text(pages: DataFrame, labeller: Labeller | None = None, chunk_chars: int = 2 << 20) -> DataFrame:
    """``pages`` with its column ``html`` replaced by ``text`` and ``n_chars``.

    Pages are judged together until they hold ``chunk_chars`` characters, which bounds a worker's memory.
    """
    weights = (labeller or train_labeller()).weights
    others = [f for f in pages.schema.fields if f.name not in ("html", "text", "n_chars")]
    schema = StructType([*others, *StructType().add("text", StringType()).add("n_chars", LongType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Labeller(weights)
        for batch in batches:
            texts, chunk, chars = [], [], 0
            for value in batch.column("html"):
                chunk.append(value.as_py())
                chars += len(chunk[-1] or "")
                if chars >= chunk_chars:
                    texts += main_texts(chunk, network)
                    chunk, chars = [], 0
            texts += main_texts(chunk, network)
            columns = [*(batch.column(f.name) for f in others), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.record_batch(columns, names=schema.names)

    return pages.select(*[f.name for f in others], "html").mapInArrow(extract, schema)
