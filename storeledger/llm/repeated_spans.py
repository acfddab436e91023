"""Removal of passages that an earlier document, or the same one earlier, already has.

Passages are compared as bytes. Every string of ``SPAN`` bytes is dealt to a
task by the least hash among the short grams in it, so equal strings meet
whatever surrounds them. Spark's external sort brings them into the order of
the corpus, and each task marks all but the first of equal ones.

Texts travel only where they have to be compared: a first pass over all
documents counts the least hashes in cells of fixed number, a second one sends
digests, which settle passages that repeat as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.common import BITMAP_SLOTS, bound_batches, may_be_among, slot_bitmap, slot_of, tidy
from storeledger.llm.words import mix, range_hashes
from storeledger.settings import ensure_checkpoint_dir
from storeledger.sources.raw import read_raw

SPAN = 100
_GRAM = 16
_GRAMS = SPAN - _GRAM + 1
_BLOCK = 1 << 18
_CELL_BITS, _SEGMENTS = 26, 64
_ROWS_PER_CALL = 1_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one integer."""
    word = data.astype(np.uint64)
    for step in (1, 2, 4):
        word = word[:-step] | word[step:] << np.uint64(8 * step)
    return word


def _sliding(pick: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The least or greatest of each ``_GRAMS`` successive values."""
    width = 1
    while 2 * width <= _GRAMS:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = _GRAMS - width
    return pick(values[:-rest], values[rest:]) if rest else values


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    word = _words(data)
    return mix(word[:-8] * _ODD + word[8:])


def _chosen(data: np.ndarray) -> np.ndarray:
    """Hashes of the grams that are the least in some string of ``SPAN`` bytes, one for each place they have."""
    grams = _gram_hashes(data)
    least = np.pad(_sliding(np.minimum, grams), _GRAMS - 1)
    return grams[_sliding(np.maximum, least) == grams]


def _runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first start, end start, hash) of the runs of strings with one least hash."""
    least = _sliding(np.minimum, _gram_hashes(data))
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    return first, np.append(first[1:], len(least)), least[first]


def _string_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``SPAN`` bytes from each start on."""
    word, n = _words(data), len(data) - SPAN + 1
    total = np.zeros(n, dtype=np.uint64)
    for at in (*range(0, SPAN - 8, 8), SPAN - 8):
        total = mix(total * _ODD + word[at : at + n]) if at % 32 == 0 else total * _ODD + word[at : at + n]
    return mix(total)


def _blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """(number of the text, place, bytes) of blocks that together hold every string of ``SPAN`` bytes once."""
    for i, text in enumerate(texts.cast(pa.large_binary())):
        if text.is_valid and len(text.as_buffer()) >= SPAN:
            data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
            for at in range(0, len(data) - SPAN + 1, _BLOCK):
                yield i, at, data[at : at + _BLOCK + SPAN - 1]


def _has_bits(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Whether each cell's bit is set in a bitmap."""
    return (bits[cells >> np.uint64(3)] >> (7 - (cells & np.uint64(7))).astype(np.uint8) & 1).astype(bool)


def _set_bits(bits: np.ndarray, cells: np.ndarray) -> None:
    """Set the bits of cells, given in ascending order."""
    if len(cells):
        place = cells >> np.uint64(3)
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        bits[place[first]] |= np.bitwise_or.reduceat(np.uint8(128) >> (cells & np.uint64(7)).astype(np.uint8), first)


def _met_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compressed bitmaps of the cells on which chosen grams of a task's texts fall, once at least and more than once."""
    once, more = np.zeros((1 << _CELL_BITS) // 8, dtype=np.uint8), np.zeros((1 << _CELL_BITS) // 8, dtype=np.uint8)
    for batch in batches:
        chosen = [_chosen(data) >> np.uint64(64 - _CELL_BITS) for _, _, data in _blocks(batch["text"])]
        if chosen:
            cells, counts = np.unique(np.concatenate(chosen), return_counts=True)
            _set_bits(more, cells[(counts > 1) | _has_bits(once, cells)])
            _set_bits(once, cells)
    packed = [[pa.compress(p.tobytes(), "zstd", asbytes=True) for p in bits.reshape(_SEGMENTS, -1)] for bits in (once, more)]
    yield pa.RecordBatch.from_pydict({"segment": np.arange(_SEGMENTS), "once": packed[0], "more": packed[1]})


def repeated_cells(docs: DataFrame) -> np.ndarray:
    """Bitmap of the cells on which chosen grams fall more than once in all documents."""
    size = 1 << _CELL_BITS

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for segment, *packed in zip(batch["segment"].to_pylist(), batch["once"].to_pylist(), batch["more"].to_pylist()):
                once, more = (np.frombuffer(pa.decompress(p, size // 8 // _SEGMENTS, "zstd", asbytes=True), np.uint8) for p in packed)
                had, had_more = sums.get(segment, (np.zeros_like(once), np.zeros_like(more)))
                sums[segment] = had | once, had_more | more | (had & once)
        rows = [pa.compress(more.tobytes(), "zstd", asbytes=True) for _, more in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int64()), pa.array(rows, pa.binary())], names=["segment", "more"])

    rows = (
        docs.select("text").mapInArrow(tidy(_met_cells), "segment long, once binary, more binary")
        .repartition("segment").mapInArrow(tidy(add), "segment long, more binary").collect()
    )
    bits = np.zeros((_SEGMENTS, size // 8 // _SEGMENTS), dtype=np.uint8)
    for r in rows:
        bits[r["segment"]] = np.frombuffer(pa.decompress(bytes(r["more"]), bits.shape[1], "zstd", asbytes=True), np.uint8)
    return bits.reshape(-1)


def _settle(names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For runs sorted by least hash, digest and place: mark copies as repeated, and pass on what must be compared.

    Of runs with equal text only the first can hold anything new. It has to be
    compared if its least hash has other texts too, or comes back in its own.
    """

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, waiting, met = None, None, False  # last (hash, digest); first run that waits for its successor
        for batch in batches:
            if not batch.num_rows:
                continue
            least, digest = batch["least"].to_numpy(), batch["digest"].to_numpy()
            copy = np.zeros(len(least), dtype=bool)
            copy[1:] = (least[1:] == least[:-1]) & (digest[1:] == digest[:-1])
            copy[0] = seen == (least[0], digest[0])
            seen = (least[-1], digest[-1])
            yield batch.filter(pa.array(copy)).select(names).append_column("compare", pa.array(np.zeros(copy.sum(), dtype=bool)))
            firsts = pa.Table.from_batches([batch.filter(pa.array(~copy))])
            firsts = firsts if waiting is None else pa.concat_tables([waiting, firsts])
            if not len(firsts):
                continue
            keys = firsts["least"].to_numpy()
            same = keys[1:] == keys[:-1]
            compare = np.concatenate(([met], same)) | np.append(same, False) | firsts["again"].to_numpy()
            waiting, met = firsts.slice(len(firsts) - 1), bool(np.append(met, same)[-1])
            yield from _compared(firsts.slice(0, len(firsts) - 1), compare[:-1], names)
        if waiting is not None:
            yield from _compared(waiting, np.array([met]) | waiting["again"].to_numpy(), names)

    return settle


def _compared(rows: pa.Table, compare: np.ndarray, names: list[str]) -> Iterator[pa.RecordBatch]:
    picked = rows.filter(pa.array(compare)).select(names)
    yield from picked.append_column("compare", pa.array(np.ones(len(picked), dtype=bool))).to_batches()


def repeated_starts(docs: DataFrame) -> DataFrame:
    """(doc_id, first, end): starts of strings that also start earlier, in runs."""
    bits = repeated_cells(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def in_repeated_cells(least: np.ndarray) -> np.ndarray:
        return np.flatnonzero(_has_bits(bits, least >> np.uint64(64 - _CELL_BITS)))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for i, at, data in _blocks(batch["text"]):
                first, end, least = _runs(data)
                places, times = np.unique(_chosen(data), return_counts=True)
                kept = in_repeated_cells(least)
                first, end, least = first[kept], end[kept], least[kept]
                again = np.isin(least, places[times > 1])
                digest = range_hashes(data, first, end + SPAN - 1)
                parts.append((np.full(len(kept), i), least.view(np.int64), digest.view(np.int64), at + first, at + end, again))
            if parts:
                doc, *columns = (np.concatenate(c) for c in zip(*parts))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(doc)), *map(pa.array, columns)],
                    names=["doc_id", "least", "digest", "first", "end", "again"],
                )

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, slots = [], batch["slot"].to_numpy()
            for i, at, data in _blocks(batch["text"]):
                first, end, least = _runs(data)
                kept, raw = in_repeated_cells(least), data.data
                # Only runs that may have to be compared leave the task.
                place = (slots[i] + at + first[kept]) % BITMAP_SLOTS
                kept = kept[(asked[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)]
                rows += [(i, k, at + a, raw[a : b + SPAN - 1]) for k, a, b in zip(least[kept].view(np.int64).tolist(), first[kept].tolist(), end[kept].tolist())]
                if len(rows) > 10_000:
                    yield _contexts(batch["doc_id"], rows)
                    rows = []
            if rows:
                yield _contexts(batch["doc_id"], rows)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, met = None, []  # strings of the last key, which may go on
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS_PER_CALL):
                some = batch.slice(at, _ROWS_PER_CALL)
                keys = some["least"].to_numpy()
                text = some["text"].cast(pa.large_binary())
                offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
                data = np.frombuffer(text.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
                begins = offsets[:-1] - offsets[0]
                counts = np.diff(offsets) - SPAN + 1
                row = np.repeat(np.arange(len(keys)), counts)
                bases = np.concatenate(([0], np.cumsum(counts)))
                within = np.arange(len(row)) - bases[row]
                strings = mix(_string_hashes(data)[begins[row] + within] ^ keys.view(np.uint64)[row])
                _, first = np.unique(strings, return_index=True)  # rows are in text order
                repeated = np.ones(len(strings), dtype=bool)
                repeated[first] = False
                if last == keys[0]:
                    for part in met:
                        repeated[first] |= part.take(part.searchsorted(strings[first]), mode="clip") == strings[first]
                new = first[~repeated[first] & (keys[row[first]] == keys[-1])]
                met = _with_new(met if last == keys[-1] else [], strings[new])
                last = keys[-1]
                edge = np.diff(np.concatenate(([False], repeated, [False])).astype(np.int8))
                # A run ends where its row ends, too.
                opens = repeated & ((edge[:-1] == 1) | (within == 0))
                closes = repeated & ((edge[1:] == -1) | (within == counts[row] - 1))
                a, b = np.flatnonzero(opens), np.flatnonzero(closes)
                start = some["first"].to_numpy()[row[a]]
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"].take(pa.array(row[a])), pa.array(start + within[a]), pa.array(start + within[b] + 1)],
                    names=["doc_id", "first", "end"],
                )

    runs = docs.select("doc_id", "text").mapInArrow(
        tidy(digests), f"doc_id {kind}, least long, digest long, first long, end long, again boolean"
    ).repartition("least").sortWithinPartitions("least", "digest", "doc_id", "first")
    settled = runs.mapInArrow(
        tidy(_settle(["doc_id", "first", "end"])), f"doc_id {kind}, first long, end long, compare boolean"
    ).checkpoint()
    asked = slot_bitmap(settled.where("compare").select(F.pmod(slot_of("doc_id") + F.col("first"), F.lit(BITMAP_SLOTS)).alias("slot")))
    found = docs.select("doc_id", "text", slot_of("doc_id").alias("slot")).mapInArrow(
        tidy(contexts), f"doc_id {kind}, least long, first long, text binary"
    )
    ordered = found.repartition("least").sortWithinPartitions("least", "doc_id", "first")
    marked = ordered.mapInArrow(tidy(mark), f"doc_id {kind}, first long, end long")
    return marked.union(settled.where("NOT compare").drop("compare"))


def _with_new(parts: list[np.ndarray], new: np.ndarray) -> list[np.ndarray]:
    """Sorted arrays and one more, joined so that each is over twice as long as the next: a long key stays cheap to add to."""
    parts = list(parts)
    while parts and len(parts[-1]) <= 2 * len(new):
        new = np.sort(np.concatenate((parts.pop(), new)), kind="stable")
    return [*parts, new] if len(new) else parts


def _contexts(ids: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
    doc, least, first, text = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(doc)), pa.array(least, pa.int64()), pa.array(first, pa.int64()), pa.array(map(bytes, text), pa.binary())],
        names=["doc_id", "least", "first", "text"],
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``kept``, the text's remaining bytes, and ``removed``, the runs of bytes taken out.

    A byte goes if any ``SPAN`` bytes around it also start earlier: in a
    document with a smaller ``doc_id``, which must be unique, or earlier in the
    same one. Strings are judged by the texts as given, not by what is left. A
    NULL text counts as empty. ``removed`` holds (first, end) of maximal runs;
    columns of these names are replaced.
    """
    bound_batches(docs.sparkSession)
    ensure_checkpoint_dir(docs.sparkSession)
    # All strings of a copy start earlier, in the first text like it: only that one has to be searched.
    size = F.octet_length("text")
    texts = docs.where(size >= SPAN).select("doc_id", size.alias("size"), F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    firsts = texts.groupBy("size", "a", "b").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = texts.join(firsts, ["size", "a", "b"]).where("doc_id != first_id").select("doc_id", "size").checkpoint()
    may_be_copy = may_be_among(copies.select("doc_id"))
    searched = docs.select("doc_id", "text").where(size >= SPAN)
    searched = searched.where(~may_be_copy("doc_id")).union(
        searched.where(may_be_copy("doc_id")).join(copies, "doc_id", "left_anti")
    )
    whole = copies.select("doc_id", F.lit(0).cast("long").alias("first"), (F.col("size") - SPAN + 1).cast("long").alias("end"))
    spans = repeated_starts(searched).union(whole).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("first", "end"))).alias("_starts")
    ).checkpoint()

    @F.arrow_udf("struct<kept:binary,removed:array<struct<first:bigint,end:bigint>>>")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        out = []
        for text, runs in zip(texts, starts):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            merged: list[dict] = []
            for r in runs.as_py() or []:
                if merged and r["first"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], r["end"] + SPAN - 1)
                else:
                    merged.append({"first": r["first"], "end": r["end"] + SPAN - 1})
            borders = [0, *(b for m in merged for b in (m["first"], m["end"])), len(data)]
            out.append({"kept": b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2])), "removed": merged})
        span = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
        return pa.array(out, pa.struct([("kept", pa.binary()), ("removed", span)]))

    may_have_spans = may_be_among(spans.select("doc_id"))
    searched = docs.where(may_have_spans("doc_id")).join(spans, "doc_id", "left").withColumn("_cut", cut("text", "_starts"))
    searched = searched.withColumns({"kept": F.col("_cut.kept"), "removed": F.col("_cut.removed")}).drop("_cut", "_starts")
    # Nothing goes from the other texts, so they need no Python worker.
    return searched.unionByName(docs.where(~may_have_spans("doc_id")).withColumns({
        "kept": F.coalesce(F.col("text").cast("binary"), F.lit(b"")),
        "removed": F.array().cast(searched.schema["removed"].dataType),
    }))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once repeated passages are removed."""
    docs = read_raw(spark, folder, "documents").select("doc_id", "text")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["first"])
    return remove_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
