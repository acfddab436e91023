"""Packing of tokenized documents into training sequences of fixed length, by best-fit decreasing.

Pieces are placed from the longest to the shortest, each into the open
sequence with the least room that still holds it. Sequences with equal room
are alike, and so are pieces of equal length. The whole order of placements
therefore follows from the number of pieces of each length: the driver takes
that small table, finds each tightest sequence in a segment tree over the
possible amounts of room, and places runs of equal pieces at once. The tasks
then look up each piece's place by its length and its number among the pieces
of that length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from storeledger.llm.common import Step, bound_batches, tidy
from storeledger.llm.token_ids import tokenizer_file, word_encoder
from storeledger.settings import new_run_dir
from storeledger.sources.raw import read_raw

CAPACITY = 2048
END_ID = 0
_TEXTS_PER_CALL = 500
_RANK_BITS = 48


class RoomTree:
    """Segment tree over amounts of room 0..capacity: which of them some open sequence has."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.leaves)

    def set(self, room: int, present: bool) -> None:
        node = self.leaves + room
        self.any[node] = present
        while node > 1:
            node >>= 1
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """Least room of at least ``length`` that a sequence has, in logarithmic time."""
        node = self.leaves + length
        while not self.any[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        return node - self.leaves


@dataclass
class Placements:
    """Runs of equal pieces, sorted by ``key`` (length, then number of the first piece).

    The run's pieces fill sequences from ``sequence`` on, ``each`` to a
    sequence, the first at ``offset``.
    """

    key: np.ndarray
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray
    sequences: int

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sequence, offset) of pieces by their length and number among the pieces of that length."""
        key = (length << _RANK_BITS) + number
        run = np.searchsorted(self.key, key, side="right") - 1
        within = key - self.key[run]
        return self.sequence[run] + within // self.each[run], self.offset[run] + within % self.each[run] * length


def best_fit_decreasing(pieces: dict[int, int], capacity: int = CAPACITY) -> Placements:
    """Places of all pieces, given the number of pieces of each length (1 to ``capacity``)."""
    if pieces and not 1 <= min(pieces) <= max(pieces) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    tree, runs, opened = RoomTree(capacity), [], 0
    alike: dict[int, list[tuple[int, int]]] = {}  # room: runs of sequences (first, number)
    for length in sorted(pieces, reverse=True):
        done = 0
        while left := pieces[length] - done:
            room = tree.tightest(length)
            if room is None:
                room, each = capacity, capacity // length
                first, number = opened, -(-left // each)
                opened += number
            else:
                each = room // length
                first, number = alike[room].pop()
                if not alike[room]:
                    tree.set(room, False)
            # A sequence takes pieces as long as they fit: what is left of it is tighter than any other.
            used, each = (min(number, left // each), each) if left >= each else (1, left)
            runs.append(((length << _RANK_BITS) + done, first, each, capacity - room))
            done += used * each
            for rest, start, n in ((room - each * length, first, used), (room, first + used, number - used)):
                if n and rest:
                    alike.setdefault(rest, []).append((start, n))
                    tree.set(rest, True)
    columns = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4).T
    return Placements(*columns, sequences=opened)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every text, cut where they exceed ``capacity``.

    Returns doc_id, piece (from 0), start (the document's ids before it),
    length and ids (little-endian unsigned 32-bit integers). An end id follows
    every text; a NULL text counts as empty. Of a longer document, only the
    first piece may be shorter than ``capacity``. Repeated rows stay repeated.
    """
    return docs.select("doc_id", "text").mapInArrow(*_cutting(docs, tokenizer, capacity))


def _cutting(docs: DataFrame, tokenizer: str, capacity: int) -> tuple[Step, StructType]:
    """The step that makes pieces of texts, and the columns of its result."""
    bound_batches(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer, spaces=True), np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_PER_CALL):
                some = batch.slice(at, _TEXTS_PER_CALL)
                rows = []
                for i, ids in enumerate(encoder.encode(some["text"].to_pylist())):
                    ids += end
                    n = len(ids) // 4
                    starts = [0, *range(n % capacity or capacity, n, capacity)]
                    rows += [(i, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(starts, [*starts[1:], n]))]
                doc, *columns = zip(*rows)
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"].take(pa.array(doc)), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    columns = [("piece", IntegerType()), ("start", LongType()), ("length", LongType()), ("ids", BinaryType())]
    return tidy(cut, keeps=word_encoder), StructType([StructField("doc_id", docs.schema["doc_id"].dataType), *[StructField(*c) for c in columns]])


def _numbering(pieces: StructType, capacity: int) -> tuple[Step, StructType]:
    """The step that numbers the pieces of each length within a task, and the columns of its result."""
    numbered = StructType([*pieces.fields, StructField("_part", LongType()), StructField("_number", LongType())])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, met = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            lengths = pd.Series(batch["length"].to_numpy())
            numbers = lengths.groupby(lengths).cumcount().to_numpy() + met[lengths]
            met += np.bincount(lengths, minlength=capacity + 1)
            columns = [*batch.columns, pa.array(np.full(len(lengths), part)), pa.array(numbers)]
            yield pa.RecordBatch.from_arrays(columns, names=numbered.names)

    return number, numbered


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, replacing columns of those names.

    ``length`` must lie between 1 and ``capacity``. Every row gets a place of
    its own; together a sequence's rows fill it from 0 without gaps. The rows
    are stored once in the shared folder with their numbers, so a repeated task
    finds the same places.
    """
    pieces = pieces.drop("sequence_id", "offset", "_part", "_number")
    return _placed(pieces.mapInArrow(*_numbering(pieces.schema, capacity)), capacity)


def pack_texts(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """:func:`pack` of the :func:`token_pieces` of all texts, ids included; one Python worker a task does both."""
    cut, pieces = _cutting(docs, tokenizer, capacity)
    number, numbered = _numbering(pieces, capacity)
    return _placed(docs.select("doc_id", "text").mapInArrow(lambda batches: number(cut(batches)), numbered), capacity)


def _placed(pieces: DataFrame, capacity: int) -> DataFrame:
    """Store numbered pieces and give each its place."""
    spark, numbered = pieces.sparkSession, pieces.schema
    path = f"{new_run_dir(spark, 'packing')}/pieces"
    pieces.write.parquet(path)
    stored = spark.read.schema(numbered).parquet(path)
    counts = stored.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("n"))
    sizes = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = best_fit_decreasing(sizes, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, at: pd.Series) -> pd.DataFrame:
        sequence, offset = places.find(length.to_numpy(np.int64), at.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    return (
        stored.join(before, ["length", "_part"])
        .withColumn("_place", place(F.col("length"), F.col("_before") + F.col("_number")))
        .select(*numbered.names[:-2], "_place.sequence_id", "_place.offset")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2048 tokens, and a checksum of their ids."""
    docs = read_raw(spark, folder, "documents")
    pieces = token_pieces(docs, tokenizer_file("byte_bpe_50k.json"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
