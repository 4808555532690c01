"""Token ids as Arrow files of equal-length sequences.

Documents are encoded in the order of their ids and laid end to end. Each task
cuts its stretch into rows of ``length`` ids and writes one Arrow file of
record batches with two fixed-size-list columns, ``ids`` and ``mask``. Every row
has the same size, so row ``i`` lies at a known place: a reader maps the file and
takes any sequence without decoding or copying. Only the last row of a file is
padded; its mask tells which ids are real.

An index table lists the documents of each file. It names only files of tasks
that finished, so a repeated or lost attempt leaves at most an unused file.

Defined cases: a NULL or empty text is the end id alone; repeated ids are all
kept, ordered by text; a NULL id comes first; an empty table gives an empty index.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlake.llm.encode import text_encoder
from grantlake.llm.tables import settle

ROWS_PER_BATCH = 64

INDEX_SCHEMA = "doc_id long, shard int, path string, first long, n_tokens long"


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("/") else path.replace(":/", ":///", 1))


class _ShardWriter:
    """Collects ids and writes them as full rows; the last row is padded."""

    def __init__(self, path: str, length: int, id_type: pa.DataType):
        files, place = _file_system(path)
        files.create_dir(place.rpartition("/")[0], recursive=True)
        self._length, self._type = length, id_type
        self._schema = pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length))])
        self._out = files.open_output_stream(place)
        self._file = ipc.new_file(self._out, self._schema)
        self._waiting: list[np.ndarray] = []
        self._n_waiting = 0
        self.written = 0

    def add(self, ids: np.ndarray) -> None:
        self._waiting.append(ids.astype(self._type.to_pandas_dtype()))
        self._n_waiting += len(ids)
        self.written += len(ids)
        batch = ROWS_PER_BATCH * self._length
        if self._n_waiting >= batch:
            held = np.concatenate(self._waiting)
            full = len(held) // batch * batch
            for at in range(0, full, batch):
                self._write(held[at : at + batch], batch)
            self._waiting, self._n_waiting = [held[full:]], len(held) - full

    def _write(self, ids: np.ndarray, real: int) -> None:
        mask = np.arange(len(ids)) < real
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids, self._type), self._length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self._length),
        ]
        self._file.write_batch(pa.record_batch([c.cast(f.type) for c, f in zip(columns, self._schema)], schema=self._schema))

    def close(self) -> None:
        if self._n_waiting:
            held = np.concatenate(self._waiting)
            self._write(np.pad(held, (0, -len(held) % self._length)), len(held))
        self._file.close()
        self._out.close()


class TokenShard:
    """Random access to the sequences of one file; local files are mapped, not read."""

    def __init__(self, path: str):
        files, place = _file_system(path)
        source = pa.memory_map(place) if isinstance(files, fs.LocalFileSystem) else files.open_input_file(place)
        self._file = ipc.open_file(source)
        self.length = self._file.schema.field("ids").type.list_size
        self._batch = lru_cache(maxsize=2)(self._file.get_batch)

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of row ``i``."""
        batch, at = self._batch(i // ROWS_PER_BATCH), i % ROWS_PER_BATCH
        ids, mask = batch.column("ids")[at].values, batch.column("mask")[at].values
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def ids(self, first: int, stop: int) -> np.ndarray:
        """The ids from place ``first`` to before ``stop`` of the file."""
        size = ROWS_PER_BATCH * self.length
        parts = []
        for b in range(first // size, -(-stop // size)):
            flat = self._batch(b).column("ids").flatten().to_numpy()
            parts.append(flat[max(0, first - b * size) : stop - b * size])
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def write_token_files(docs: DataFrame, tokenizer_file: str, out_dir: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into token files under ``out_dir``; return their index.

    The index has one row per document: ``doc_id, shard, path, first, n_tokens``
    and ``start``, the number of ids of all documents before it.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        shard = TaskContext.get().partitionId()
        path = f"{out_dir}/tokens-{shard:06d}-{uuid.uuid4().hex}.arrow"
        id_type = pa.uint16() if max(encoder.vocabulary_size, end_id + 1) <= 1 << 16 else pa.uint32()
        end = np.array([end_id], dtype="<u4").tobytes()
        writer = None
        for batch in batches:
            writer = writer or _ShardWriter(path, length, id_type)
            first, sizes = [], []
            for text in batch.column("text"):
                ids = np.frombuffer(encoder.encode(text.as_py()) + end, dtype="<u4")
                first.append(writer.written)
                sizes.append(len(ids))
                writer.add(ids)
            n = len(sizes)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array([shard] * n, pa.int32()), pa.array([path] * n, pa.string()), pa.array(first, pa.int64()), pa.array(sizes, pa.int64())],
                names=["doc_id", "shard", "path", "first", "n_tokens"],
            )
        if writer:
            writer.close()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    index = settle(ordered.mapInArrow(write, INDEX_SCHEMA), "token-index")
    # One row per file, so this running total stays small however long the files are.
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = totals.select(
        "shard",
        F.coalesce(F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
    )
    return index.join(before, "shard").withColumn("start", F.col("before") + F.col("first")).drop("before")


def map_token_ids(index: DataFrame, summarise: Callable[[np.ndarray], int], name: str) -> DataFrame:
    """Read every document's ids back from the files of ``index``.

    Adds the long column ``name`` with what ``summarise`` makes of the ids.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = lru_cache(maxsize=2)(TokenShard)
        for batch in batches:
            places = zip(*(batch.column(c).to_pylist() for c in ("path", "first", "n_tokens")))
            values = [summarise(shard(path).ids(first, first + n)) for path, first, n in places]
            yield pa.record_batch([batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(values, pa.int64())], names=["doc_id", "start", "n_tokens", name])

    wanted = index.select("doc_id", "start", "n_tokens", "path", "first")
    return wanted.mapInArrow(read, f"doc_id long, start long, n_tokens long, {name} long")
