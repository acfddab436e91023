"""Documents linked by the Jaccard similarity of their word n-grams.

An exact prefix-filter join. N-grams are ordered rare first, by the count of
their rarest word, and only the first ones of each document are compared: two
sets as similar as asked must share one of these. Equal sets count as one
throughout. What meets in an n-gram is pruned by length and by the n-gram's
position; each remaining pair is verified once.

Copies of one text make huge groups, so links are found in two steps. First
every set is held against one set per n-gram, the one with the fewest n-grams
of its own, which ties nearly all copies together. Then sets of one n-gram
that are still unconnected are compared with each other, behind a suffix filter
that bounds their overlap by parity bitmaps; only pairs that pass leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.common import bound_batches, may_be_among, tidy
from storeledger.llm.words import NGRAM, ngram_hashes, word_hashes
from storeledger.operators.components import component_labels
from storeledger.settings import ensure_checkpoint_dir
from storeledger.sources.raw import read_raw

# Links need 100 * shared >= PERCENT * union.
PERCENT = 75
# Word counts are kept in this many cells, whatever the size of the corpus.
CELL_BITS, SEGMENT_BITS = 24, 17
# Cells of the bitmap of n-grams for each document.
_CELLS_PER_SET = 512
# Sets of one n-gram compared in one task; larger groups are split into pairs of blocks.
BLOCK_SETS = 4_000

_TEXTS_PER_CALL, _PAIRS_PER_CALL = 500, 250


def _least_overlap(a, b):
    """Smallest number of shared n-grams that links sets of sizes ``a`` and ``b``."""
    return -(-PERCENT * (a + b) // (100 + PERCENT))


def _sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text: its distinct n-grams, sorted; the first word of each; and the texts' words."""
    for at in range(0, len(texts), _TEXTS_PER_CALL):
        words, first = word_hashes(texts[at : at + _TEXTS_PER_CALL])
        grams, begins = ngram_hashes(words, first)
        for a, b, word in zip(begins, begins[1:], first):
            found, where = np.unique(grams[a:b], return_index=True)
            yield found, word + where, words


def _set_id(grams: np.ndarray) -> int:
    return int.from_bytes(blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def _parity(grams: np.ndarray) -> bytes:
    """Bitmap of at least two bits per n-gram; a bit tells whether an odd number of n-grams fall on it.

    It travels with every n-gram that a set is compared in. At this size it still tells unrelated sets apart.
    """
    bits = max(128, 1 << (2 * len(grams) - 1).bit_length())
    odd = np.bincount((grams % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def ngram_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_id, parity) of every document; set_id is NULL for an empty set."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(g), _set_id(g), _parity(g)) if len(g) else (0, None, None) for g, _, _ in _sets(batch["text"])]
            sizes, ids, parities = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(parities, pa.binary())],
                names=["doc_id", "n_shingles", "set_id", "parity"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        tidy(sets), f"doc_id {kind}, n_shingles long, set_id long, parity binary"
    )


def word_levels(docs: DataFrame) -> np.ndarray:
    """Binary digits of each word cell's count over all documents: 0 unseen, 1 once, 2 up to three times, and so on."""
    size = 1 << SEGMENT_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, dtype=np.uint32)
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_PER_CALL):
                words, _ = word_hashes(batch["text"][at : at + _TEXTS_PER_CALL])
                cells, found = np.unique(words >> np.uint64(64 - CELL_BITS), return_counts=True)
                counts[cells] += found.astype(np.uint32)
        packed = [pa.compress(c.tobytes(), "zstd", asbytes=True) for c in counts.reshape(-1, size)]
        yield pa.RecordBatch.from_pydict({"segment": np.arange(len(packed)), "counts": packed})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, packed in zip(batch["segment"].to_pylist(), batch["counts"]):
                counts = pa.decompress(packed.as_buffer(), 4 * size, "zstd", asbytes=True)
                sums[segment] = sums.get(segment, 0) + np.frombuffer(counts, dtype=np.uint32).astype(np.int64)
        levels = [pa.compress(np.frexp(c)[1].astype(np.uint8).tobytes(), "zstd", asbytes=True) for c in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int64()), pa.array(levels, pa.binary())], names=["segment", "levels"])

    segments = (1 << CELL_BITS) // size
    rows = (
        docs.select("text").mapInArrow(tidy(count), "segment long, counts binary")
        .repartition("segment").mapInArrow(tidy(add), "segment long, levels binary").collect()
    )
    levels = np.zeros((segments, size), dtype=np.uint8)
    for r in rows:
        levels[r["segment"]] = np.frombuffer(pa.decompress(bytes(r["levels"]), size, "zstd", asbytes=True), dtype=np.uint8)
    return levels.reshape(-1)


def _packed(array: np.ndarray) -> tuple[bytes, int]:
    """A compressed array of bytes, for tasks: workers hold what came with a task until their next one."""
    return pa.compress(array.tobytes(), "zstd", asbytes=True), len(array)


def _unpacked(packed: tuple[bytes, int]) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed[0], packed[1], "zstd", asbytes=True), np.uint8)


def _prefixes(texts: pa.Array, levels: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each distinct set: its id, its size, and its rare first n-grams with their places in the order of rarity.

    An n-gram with a word that occurs once in all documents is left out.
    """
    known, of_words = set(), None
    for grams, at, words in _sets(texts):
        size = len(grams)
        if not size or (key := _set_id(grams)) in known:
            continue
        known.add(key)
        if words is not of_words:
            of_words = words
            level = np.concatenate((levels[(words >> np.uint64(64 - CELL_BITS)).astype(np.int64)], np.full(NGRAM, 255, np.uint8)))
        # A text with fewer words than an n-gram has one n-gram: its first word's level orders it.
        span = range(NGRAM) if size > 1 or len(at) > 1 else range(1)
        rarest = np.minimum.reduce([level[at + k] for k in span]).astype(np.uint64)
        order = np.sort(rarest << np.uint64(58) | grams >> np.uint64(6))
        order = order[: size - -(-PERCENT * size // 100) + 1]
        places = np.flatnonzero(order >> np.uint64(58) > 1)
        yield key, size, order[places], places


def _gram_cells(grams: np.ndarray, size: int) -> np.ndarray:
    """Bit of each n-gram in a bitmap of ``size`` bytes, a power of two; the bits of its level don't count."""
    return (grams & np.uint64(8 * size - 1)).astype(np.int64)


def _mark(cells: np.ndarray, once: np.ndarray, twice: np.ndarray) -> None:
    """Enter ``cells`` into the bitmaps of those met and of those met more than once."""
    cells, counts = np.unique(cells, return_counts=True)
    if len(cells):
        bits = np.uint8(1) << (cells & 7).astype(np.uint8)
        starts = np.flatnonzero(np.diff(cells >> 3, prepend=-1))
        at, new = (cells >> 3)[starts], np.bitwise_or.reduceat(bits, starts)
        twice[at] |= np.bitwise_or.reduceat(np.where(counts > 1, bits, np.uint8(0)), starts) | (once[at] & new)
        once[at] |= new


def grams_met_twice(docs: DataFrame, levels: np.ndarray) -> np.ndarray:
    """Bitmap of the cells on which rare first n-grams of sets fall more than once.

    An n-gram on any other cell is in one set only and links nothing. The bitmap grows with the
    number of documents up to 128 MB; beyond that it spares fewer n-grams.
    """
    size = 1 << min(27, max(17, (docs.count() * _CELLS_PER_SET // 8).bit_length()))
    part, packed_levels = 1 << SEGMENT_BITS, _packed(levels)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, once, twice = _unpacked(packed_levels), np.zeros(size, np.uint8), np.zeros(size, np.uint8)
        for batch in batches:
            met = [_gram_cells(grams, size) for _, _, grams, _ in _prefixes(batch["text"], levels)]
            if met:
                _mark(np.concatenate(met), once, twice)
        for segment, pair in enumerate(zip(once.reshape(-1, part), twice.reshape(-1, part))):
            packed = [pa.array([pa.compress(p.tobytes(), "zstd", asbytes=True)]) for p in pair]
            yield pa.RecordBatch.from_arrays([pa.array([segment]), *packed], names=["segment", "once", "twice"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for segment, *packed in zip(batch["segment"].to_pylist(), batch["once"].to_pylist(), batch["twice"].to_pylist()):
                once, twice = (np.frombuffer(pa.decompress(p, part, "zstd", asbytes=True), np.uint8) for p in packed)
                had, had_twice = sums.get(segment, (np.zeros_like(once), np.zeros_like(twice)))
                sums[segment] = had | once, had_twice | twice | (had & once)
        rows = [pa.compress(twice.tobytes(), "zstd", asbytes=True) for _, twice in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int64()), pa.array(rows, pa.binary())], names=["segment", "twice"])

    rows = (
        docs.select("text").mapInArrow(tidy(count), "segment long, once binary, twice binary")
        .repartition("segment").mapInArrow(tidy(add), "segment long, twice binary").collect()
    )
    bitmap = np.zeros((size // part, part), dtype=np.uint8)
    for r in rows:
        bitmap[r["segment"]] = np.frombuffer(pa.decompress(bytes(r["twice"]), part, "zstd", asbytes=True), np.uint8)
    return bitmap.reshape(-1)


def shared_postings(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """(gram, set_id, size, at): the rare first n-grams of each set that are among those of another set too.

    The top bits of ``gram`` hold the level of its rarest word, so its order is
    the order of rarity.
    """

    packed = _packed(levels), _packed(grams_met_twice(docs, levels))

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, twice = map(_unpacked, packed)
        for batch in batches:
            out = []
            for key, size, grams, places in _prefixes(batch["text"], levels):
                cells = _gram_cells(grams, len(twice))
                met = (twice[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)
                grams, places = grams[met], places[met]
                out.append((grams.view(np.int64), np.full(len(places), key), np.full(len(places), size), places))
            columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["gram", "set_id", "size", "at"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last row waits for the next batch: only then is it known whether its n-gram goes on.
        last, goes_on = np.zeros((0, 4), dtype=np.int64), False
        for batch in batches:
            rows = np.concatenate((last, np.stack([c.to_numpy() for c in batch.columns], axis=1)))
            if not len(rows):
                continue
            new = np.ones(len(rows), dtype=bool)
            new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)  # copies of a set
            rows = rows[new]
            same = rows[1:, 0] == rows[:-1, 0]
            kept = np.concatenate(([goes_on], same)) | np.append(same, False)
            last, goes_on = rows[-1:], bool(kept[-1])
            found = rows[:-1][kept[:-1]].T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=batch.schema.names)
        if goes_on:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in last.T], names=["gram", "set_id", "size", "at"])

    schema = "gram long, set_id long, size long, at long"
    rare = docs.select("text").mapInArrow(tidy(postings), schema).repartition("gram")
    return rare.sortWithinPartitions("gram", "set_id").mapInArrow(tidy(shared), schema)


def _may_link(a: str, b: str) -> str:
    """SQL condition: the length and position filters let sets ``a`` and ``b`` of one n-gram pass."""
    least = f"{PERCENT} * ({a}.size + {b}.size)"
    return (
        f"100 * least({a}.size, {b}.size) >= {PERCENT} * greatest({a}.size, {b}.size)"
        f" AND {100 + PERCENT} * (least({a}.at, {b}.at) + least({a}.size - {a}.at, {b}.size - {b}.at)) >= {least}"
    )


def verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The distinct ``pairs`` (a, b) of set ids whose sets are linked."""
    pairs = pairs.distinct().checkpoint()
    ids = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    # A bitmap of fixed size lets tasks drop most texts that no pair asks for; the joins drop the rest.
    slots = F.pmod("set_id", F.lit(1 << 25)) + 1  # these functions count from 1
    rows = ids.groupBy(F.bitmap_bucket_number(slots).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slots)).alias("bits")
    ).collect()
    wanted = {r["bucket"]: bytes(r["bits"]) for r in rows}

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for text, (grams, _, _) in zip(batch["text"], _sets(batch["text"])):
                key = _set_id(grams)
                bucket, bit = divmod(key % (1 << 25), 1 << 15)
                bits = wanted.get(bucket + 1)
                if len(grams) and bits and bits[bit >> 3] >> (bit & 7) & 1:
                    data = text.as_buffer()
                    found[key] = (len(data), pa.compress(data, "zstd", asbytes=True))
            sizes, packed = zip(*found.values()) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.int64()), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())], names=["set_id", "bytes", "text"]
            )

    @F.arrow_udf("boolean")
    def linked(left: pa.Array, left_bytes: pa.Array, right: pa.Array, right_bytes: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(left), _PAIRS_PER_CALL):
            some = slice(at, at + _PAIRS_PER_CALL)
            # A set that is in many pairs is made once.
            packed = dict(zip(left[some].to_pylist() + right[some].to_pylist(), left_bytes[some].to_pylist() + right_bytes[some].to_pylist()))
            texts = [pa.decompress(p, size, "zstd", asbytes=True).decode("utf-8", "surrogatepass") for p, size in packed.items()]
            sets = dict(zip(packed, (grams for grams, _, _ in _sets(pa.array(texts, pa.large_string())))))
            for a, b in zip(left[some].to_pylist(), right[some].to_pylist()):
                a, b = sets[a], sets[b]
                shared = len(np.intersect1d(a, b, assume_unique=True))
                out.append(100 * shared >= PERCENT * (len(a) + len(b) - shared))
        return pa.array(out, pa.bool_())

    if not wanted:
        return pairs
    # Compressed texts take less than half the room of their n-grams.
    stored = docs.select("text").mapInArrow(tidy(sets), "set_id long, bytes long, text binary").join(ids, "set_id", "left_semi")
    stored = stored.dropDuplicates(["set_id"])  # one shuffle by set_id serves both joins
    left, right = (stored.select(F.col("set_id").alias(c), F.col("text").alias(f"{c}_text"), F.col("bytes").alias(f"{c}_bytes")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").where(linked("a_text", "a_bytes", "b_text", "b_bytes")).select("a", "b").checkpoint()


def _unconnected_pairs(postings: DataFrame, labels: DataFrame, parities: DataFrame) -> DataFrame:
    """(a, b): sets that share an n-gram, lie in different components and pass all filters."""
    labelled = postings.join(labels, postings["set_id"] == labels["node"], "left").select(
        postings["*"], F.coalesce("label", "set_id").alias("label")
    )
    opened = labelled.groupBy("gram").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.count(F.lit(1)).alias("sets")
    ).where("low != high")
    rows = labelled.join(opened.select("gram", F.ceil(F.col("sets") / BLOCK_SETS).alias("blocks")), "gram")
    rows = rows.join(parities, "set_id")
    own = F.pmod("set_id", "blocks")
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    group = F.xxhash64("gram", F.least(own, "other"), F.greatest(own, "other"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            groups = table["group"].to_numpy()
            # The last group may go on in the next batch.
            cut = int(np.searchsorted(-(groups != groups[-1]).astype(np.int8), 0)) if len(groups) else 0
            held = table.slice(cut)
            yield from _close_pairs(table.slice(0, cut))
        if held is not None:
            yield from _close_pairs(held)

    ordered = rows.select(group.alias("group"), "set_id", "label", "size", "at", "parity").repartition("group")
    return ordered.sortWithinPartitions("group").mapInArrow(tidy(compare), "a long, b long").distinct()


def _close_pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Pairs of sets in the same group that the filters let pass."""
    columns = [rows[c].to_numpy() for c in ("group", "set_id", "label", "size", "at")]
    parities = rows["parity"].combine_chunks()
    widths = pa.compute.binary_length(parities).to_numpy()
    # Sets that may link have bitmaps of equal or neighbouring width; the wider one is folded in half.
    for width in np.unique(widths).tolist():
        picked = np.flatnonzero((widths == width) | (widths == 2 * width))
        group, ids, labels, sizes, at = (c[picked] for c in columns)
        bits, folded = np.zeros((len(picked), width // 8), np.uint64), widths[picked] > width
        for i, p in enumerate(picked.tolist()):
            own = np.frombuffer(parities[p].as_buffer(), dtype=np.uint64)
            bits[i] = own[: width // 8] ^ own[width // 8 :] if folded[i] else own
        ends = np.searchsorted(group, group, side="right")
        found = []
        for step in range(1, int((ends - np.arange(len(group))).max(initial=0))):
            a = np.flatnonzero(np.arange(len(group)) + step < ends)
            b = a + step
            least = _least_overlap(sizes[a], sizes[b])
            passed = (labels[a] != labels[b]) & ~(folded[a] & folded[b])
            passed &= 100 * np.minimum(sizes[a], sizes[b]) >= PERCENT * np.maximum(sizes[a], sizes[b])
            passed &= np.minimum(at[a], at[b]) + np.minimum(sizes[a] - at[a], sizes[b] - at[b]) >= least
            a, b, least = a[passed], b[passed], least[passed]
            # Bits that differ are n-grams that only one of the two holds, at least.
            apart = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64)
            close = sizes[a] + sizes[b] - apart >= 2 * least
            found.append(np.stack((np.minimum(ids[a[close]], ids[b[close]]), np.maximum(ids[a[close]], ids[b[close]]))))
        if found:
            pairs = np.unique(np.concatenate(found, axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in pairs], names=["a", "b"])


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest doc_id reachable by links, itself included.

    Words are cut at ASCII white space after lower-casing A-Z. A text of fewer
    than five words has all of them as its one n-gram; a NULL or blank text has
    none and no links. Repeated rows stay repeated.
    """
    bound_batches(docs.sparkSession)
    ensure_checkpoint_dir(docs.sparkSession)
    sets = ngram_sets(docs).checkpoint()
    parities = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.first("parity").alias("parity"))
    shared = shared_postings(docs, word_levels(docs)).checkpoint()
    # How many of its first n-grams a set has to itself only serves to choose whom others are held against.
    prefix = F.col("size") - F.ceil(F.col("size") * PERCENT / 100) + 1
    own = shared.groupBy("set_id").agg((F.first(prefix) - F.count(F.lit(1))).alias("own"))
    # The n-grams of a shared passage have the same sets: one of them will do.
    members = shared.groupBy("gram").agg(
        F.bit_xor(F.xxhash64("set_id")).alias("members"), F.bit_xor(F.xxhash64("set_id", F.lit(1))).alias("again"),
        F.count(F.lit(1)).alias("sets"),
    )
    grams = members.groupBy("members", "again", "sets").agg(F.min("gram").alias("gram")).select("gram").checkpoint()
    shared = shared.where(may_be_among(grams)("gram")).join(grams, "gram").join(own, "set_id").checkpoint()
    first = F.min(F.struct("own", "set_id", "size", "at"))
    pivots = shared.groupBy("gram").agg(first.alias("pivot")).select("gram", "pivot.*")
    pairs = shared.alias("x").join(pivots.alias("p"), "gram").where("x.set_id != p.set_id AND " + _may_link("x", "p"))
    links = verified(docs, pairs.select(F.least("x.set_id", "p.set_id").alias("a"), F.greatest("x.set_id", "p.set_id").alias("b")))
    rest = _unconnected_pairs(shared, component_labels(links), parities)
    labels = component_labels(links.union(verified(docs, rest)))
    joined = sets.drop("parity").join(labels, sets["set_id"] == labels["node"], "left").withColumn("label", F.coalesce("label", "set_id"))
    smallest = joined.where("label IS NOT NULL").groupBy("label").agg(F.min("doc_id").alias("smallest"))
    return joined.join(smallest, "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return similar_documents(read_raw(spark, folder, "documents"))
