"""Token ids in wavelet matrix files: compressed, yet open to lookups.

A shard's ids are split into bit planes, highest bit first; after each plane
the ids are stably parted into those with a 0 and those with a 1. Counting
the ones before a place (rank) and finding the place of the k-th one (select)
in each plane then give any token, how often an id occurs before a place, and
where its k-th occurrence lies, without decoding the shard.

One file holds one shard: a header, the documents' ids and lengths, and the
compressed planes. Files sit in a shared folder and are named by their place,
so a repeated task writes the same file again.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.llm.common import bound_batches
from storeledger.llm.token_ids import tokenizer_file, word_encoder
from storeledger.settings import new_run_dir
from storeledger.sources.raw import read_raw

MAGIC = b"WVMX0001"
END_ID = 1
# A shard is closed once it holds this many ids; one document is never split.
SHARD_IDS = 4_000_000
_TEXTS_PER_CALL = 1000


class WaveletMatrix:
    """Bit planes of a sequence of unsigned integers, with rank and select."""

    def __init__(self, size: int, planes: list[np.ndarray]):
        """``planes``: one array of 64-bit words each, the first bit lowest."""
        self.size, self.planes = size, planes
        self.ones = [np.concatenate(([0], np.cumsum(np.bitwise_count(p), dtype=np.int64))) for p in planes]
        self.zeros = [size - int(o[-1]) for o in self.ones]

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(values.max()).bit_length()) if len(values) else 1
        values = values.astype(np.uint16 if bits <= 16 else np.uint32)
        planes = []
        for level in range(bits - 1, -1, -1):
            one = (values & values.dtype.type(1 << level)).astype(bool)
            packed = np.packbits(one, bitorder="little")
            planes.append(np.pad(packed, (0, -len(packed) % 8)).view(np.uint64))
            values = np.concatenate((values.compress(~one), values.compress(one)))
        return cls(len(values), planes)

    def values(self) -> np.ndarray:
        """All values in order, by undoing the partings from the last plane up."""
        values = np.zeros(self.size, dtype=np.uint32 if len(self.planes) > 16 else np.uint16)
        for level, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            one = np.unpackbits(plane.view(np.uint8), count=self.size, bitorder="little").astype(bool)
            values[zeros:] |= values.dtype.type(1 << level)
            before = np.empty_like(values)
            before[np.flatnonzero(~one)] = values[:zeros]
            before[np.flatnonzero(one)] = values[zeros:]
            values = before
        return values

    def _rank(self, level: int, at: np.ndarray) -> np.ndarray:
        """Ones of a plane before each place."""
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        padded = self.planes[level][np.minimum(word, len(self.planes[level]) - 1)] if self.size else np.zeros(len(at), np.uint64)
        below = padded & ((np.uint64(1) << bit) - np.uint64(1))
        return self.ones[level][word] + np.bitwise_count(below)

    def access(self, at: np.ndarray) -> np.ndarray:
        """Values at the given places."""
        at = np.asarray(at, dtype=np.int64)
        found = np.zeros(len(at), dtype=np.int64)
        for level, zeros in enumerate(self.zeros):
            one = (self.planes[level][at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1
            ones = self._rank(level, at)
            at = np.where(one, zeros + ones, at - ones)
            found = found << 1 | one
        return found

    def _descend(self, value: int, end: int) -> tuple[int, int]:
        """Range, after the last plane, of the occurrences of ``value`` before ``end``."""
        if value >> len(self.planes):
            return 0, 0
        span = np.array([0, end], dtype=np.int64)
        for level, zeros in enumerate(self.zeros):
            ones = self._rank(level, span)
            span = zeros + ones if value >> (len(self.planes) - 1 - level) & 1 else span - ones
        return int(span[0]), int(span[1])

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of ``value`` before place ``end``."""
        first, last = self._descend(value, self.size if end is None else end)
        return last - first

    def locate(self, value: int, k: int) -> int:
        """Place of the k-th occurrence (from 0) of ``value``; -1 if there are fewer."""
        first, last = self._descend(value, self.size)
        if not 0 <= k < last - first:
            return -1
        at = first + k
        for level in range(len(self.planes) - 1, -1, -1):
            one = value >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, at - self.zeros[level] if one else at, one)
        return at

    def _select(self, level: int, k: int, one: int) -> int:
        """Place of the k-th (from 0) one or zero of a plane."""
        ones = self.ones[level]
        before = ones if one else 64 * np.arange(len(ones)) - ones
        word = int(np.searchsorted(before, k, side="right")) - 1
        bits = np.unpackbits(self.planes[level][word : word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits == one)[k - int(before[word])])


def dump(docs: pa.Table, ids: np.ndarray) -> bytes:
    """File content of one shard; ``docs`` has ``doc_id`` and ``n_tokens`` in the order of the ids."""
    matrix, out = WaveletMatrix.build(ids), io.BytesIO()
    table = io.BytesIO()
    with pa.ipc.new_stream(table, docs.schema) as writer:
        writer.write_table(docs)
    parts = [table.getvalue(), *(p.tobytes() for p in matrix.planes)]
    out.write(MAGIC + struct.pack("<QI", matrix.size, len(parts)))
    for part in parts:
        packed = pa.compress(part, "zstd", asbytes=True)
        out.write(struct.pack("<QQ", len(part), len(packed)) + packed)
    return out.getvalue()


def load(data: bytes) -> tuple[pa.Table, WaveletMatrix]:
    """Documents and ids of a shard file."""
    if data[:8] != MAGIC:
        raise ValueError("not a wavelet matrix file")
    size, parts = struct.unpack_from("<QI", data, 8)
    at, found = 20, []
    for _ in range(parts):
        length, packed = struct.unpack_from("<QQ", data, at)
        found.append(pa.decompress(data[at + 16 : at + 16 + packed], length, "zstd", asbytes=True))
        at += 16 + packed
    return pa.ipc.open_stream(found[0]).read_all(), WaveletMatrix(size, [np.frombuffer(p, np.uint64) for p in found[1:]])


def read_shard(path: str) -> tuple[pa.Table, WaveletMatrix]:
    """A shard file from any store that Arrow knows by its address."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_stream(name) as f:
        return load(f.read())


def _write(path: str, data: bytes) -> None:
    store, name = fs.FileSystem.from_uri(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    # Another attempt of the task may write too: each to its own name, then moved whole.
    part = f"{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as f:
        f.write(data)
    store.move(part, name)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, shard_ids: int = SHARD_IDS) -> DataFrame:
    """Encode all texts into shard files under ``folder``, in ascending ``doc_id`` order.

    Returns the list of files, itself stored under ``folder``: path, start
    (ids in all files before it), n_docs and n_tokens. A NULL text counts as
    empty and an end id follows every text; rows with equal ids all stay, and
    NULL ids come first. No rows give no files. Other columns are not stored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, end = word_encoder(tokenizer, spaces=False), np.array([END_ID], dtype="<u4").tobytes()
        part, shard, held, keys, texts = TaskContext.get().partitionId(), 0, 0, [], []

        def close() -> pa.RecordBatch:
            nonlocal shard, held, keys, texts
            path = f"{folder}/shard-{part:06d}-{shard:06d}.wvm"
            sizes = pa.array([len(t) // 4 for t in texts], pa.int64())
            table = pa.table({"doc_id": pa.concat_arrays(keys), "n_tokens": sizes})
            _write(path, dump(table, np.frombuffer(b"".join(texts), dtype="<u4")))
            row = {"path": [path], "part": [part], "shard": [shard], "n_docs": [len(texts)], "n_tokens": [held]}
            shard, held, keys, texts = shard + 1, 0, [], []
            return pa.RecordBatch.from_pydict(row)

        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_PER_CALL):
                piece = batch.slice(at, _TEXTS_PER_CALL)
                keys.append(piece["doc_id"])
                texts += [ids + end for ids in encoder.encode(piece["text"].to_pylist())]
                held = held + sum(map(len, texts[-piece.num_rows :])) // 4
                if held >= shard_ids:
                    yield close()
        if texts:
            yield close()

    bound_batches(docs.sparkSession)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(encode, "path string, part long, shard long, n_docs long, n_tokens long")
    files.write.parquet(f"{folder}/files")
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    return docs.sparkSession.read.parquet(f"{folder}/files").select(
        "path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_docs", "n_tokens"
    )


def read_token_files(files: DataFrame, key_type: str = "bigint") -> DataFrame:
    """Documents of shard files: doc_id, start, n_tokens and their ids as little-endian 32-bit integers."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                docs, matrix = read_shard(path)
                raw = matrix.values().astype("<u4").tobytes()
                sizes = docs["n_tokens"].to_numpy()
                ends = np.cumsum(sizes)
                for at in range(0, len(sizes), _TEXTS_PER_CALL):
                    some = slice(at, at + _TEXTS_PER_CALL)
                    first = (ends - sizes)[some]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": docs["doc_id"].combine_chunks()[some],
                        "start": start + first,
                        "n_tokens": sizes[some],
                        "ids": pa.array([raw[4 * a : 4 * b] for a, b in zip(first, ends[some])], pa.binary()),
                    })

    # One task a file at most: adaptive execution would merge these few short rows into one task.
    spread = files.select("path", "start").repartition(max(1, files.count()), "path")
    return spread.mapInArrow(decode, f"doc_id {key_type}, start long, n_tokens long, ids binary")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into wavelet matrix files and report each document as read back from them."""
    docs = read_raw(spark, folder, "documents").select("doc_id", "text")
    files = write_token_files(docs, new_run_dir(spark, "token-files"), tokenizer_file("word_bpe_49k.json"))
    return read_token_files(files, dict(docs.dtypes)["doc_id"]).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
