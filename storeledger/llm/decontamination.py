"""Documents that contain benchmark items, found by greedy string tiling.

Word n-grams that a document shares with an item are the seeds. Where there
is one, tiles are laid over both texts: the longest common run of words that
no tile covers yet is marked again and again, found by running Karp-Rabin
hashes. An item counts as contained when tiles cover enough of its words, in
whatever order the document has them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.words import LETTERS, NGRAM, ngram_hashes, word_hashes
from storeledger.sources.raw import read_raw

# Share of an item's words under tiles from which a document counts as containing it.
LEAST_COVERAGE = 0.5
# Benchmark text sent to the tasks at once; larger benchmarks go in several blocks.
BLOCK_CHARS = 8_000_000

_FIRST_LENGTH = 20
_PRIME = (1 << 61) - 1
_BASE = 1_000_003


def _running_hashes(words: list[int], marked: bytearray, size: int) -> Iterator[tuple[int, int]]:
    """(start, hash) of every run of ``size`` unmarked words, each hash rolled on from the one before."""
    top = pow(_BASE, size - 1, _PRIME)
    value = held = 0
    for at, word in enumerate(words):
        if marked[at]:
            value = held = 0
            continue
        if held == size:
            value -= words[at - size] * top
            held -= 1
        value = (value * _BASE + word) % _PRIME
        held += 1
        if held == size:
            yield at - size + 1, value


def tiles(item: list[int], text: list[int], least: int = NGRAM) -> list[tuple[int, int, int]]:
    """Tiles (start in item, start in text, length) of at least ``least`` words, longest first laid."""
    item_marked, text_marked = bytearray(len(item)), bytearray(len(text))
    laid, size = [], max(least, min(_FIRST_LENGTH, len(item)))
    while True:
        runs = defaultdict(list)
        for at, value in _running_hashes(item, item_marked, size):
            runs[value].append(at)
        found = []
        for b, value in _running_hashes(text, text_marked, size):
            for a in runs.get(value, ()):
                n = 0
                while (
                    a + n < len(item) and b + n < len(text) and item[a + n] == text[b + n]
                    and not item_marked[a + n] and not text_marked[b + n]
                ):
                    n += 1
                if n >= size:
                    found.append((n, a, b))
        longest = max(found, default=(0,))[0]
        if longest > 2 * size:
            size = longest  # look for the long ones alone first
            continue
        for n, a, b in sorted(found, key=lambda f: (-f[0], f[1], f[2])):
            if not any(item_marked[a : a + n]) and not any(text_marked[b : b + n]):
                item_marked[a : a + n] = text_marked[b : b + n] = b"\x01" * n
                laid.append((a, b, n))
        if not found:
            if size == least:
                return laid
            size = max(least, size // 2)


@dataclass
class Benchmark:
    """Word hashes of some items, and which items hold each word n-gram."""

    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray
    holders: np.ndarray
    short: dict[int, dict[int, list[int]]]  # by number of words: items too short for a seed, by the hash of all their words

    @classmethod
    def of(cls, ids: list, texts: pa.Array) -> Benchmark:
        words, first = word_hashes(texts, LETTERS)
        grams, begins = ngram_hashes(words, first)
        holders = np.repeat(np.arange(len(ids)), np.diff(begins))
        sizes = np.diff(first)
        long_enough = sizes[holders] >= NGRAM
        short = defaultdict(lambda: defaultdict(list))
        for i in np.flatnonzero((sizes > 0) & (sizes < NGRAM)).tolist():
            n = int(sizes[i])
            whole, _ = ngram_hashes(words[first[i] : first[i + 1]], np.array([0, n]), n)
            short[n][int(whole[0])].append(i)
        order = np.argsort(grams[long_enough], kind="stable")
        split = [words[a:b] for a, b in zip(first, first[1:])]
        return cls(ids, split, grams[long_enough][order], holders[long_enough][order], {n: dict(s) for n, s in short.items()})

    def short_ones(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, dict]]:
        """(text, item) for every short item whose words a text has one after the other."""
        for n, items in self.short.items():
            grams, begins = ngram_hashes(words, first, n)
            hits = np.flatnonzero(np.isin(grams, np.array(list(items), dtype=np.uint64)))
            owners = np.searchsorted(begins, hits, side="right") - 1
            for i, gram in sorted(set(zip(owners.tolist(), grams[hits].tolist()))):
                yield from ((i, {"item_id": self.ids[k], "coverage": 1.0}) for k in items[gram])

    def found_in(self, words: np.ndarray, seeds: np.ndarray, least_coverage: float) -> list[dict]:
        """Items contained in a text, given its words and the places of its seeds."""
        # Tiles lie within seeds: the words outside can be left out, with a gap between the parts kept.
        cover = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(cover, seeds, 1)
        np.add.at(cover, seeds + NGRAM, -1)
        kept = np.flatnonzero(np.cumsum(cover)[:-1])
        gaps = np.flatnonzero(np.diff(kept) > 1) + 1
        text = np.insert(words[kept].astype(object), gaps, -1).tolist()
        grams = ngram_hashes(words, np.array([0, len(words)]))[0][seeds]
        left, right = np.searchsorted(self.seeds, grams), np.searchsorted(self.seeds, grams, side="right")
        out = []
        for i in np.unique(np.concatenate([self.holders[a:b] for a, b in zip(left, right)])).tolist():
            item = self.words[i].tolist()
            covered = sum(n for _, _, n in tiles(item, text))
            if covered >= least_coverage * len(item):
                out.append({"item_id": self.ids[i], "coverage": covered / len(item)})
        return out


def benchmark_items(text: Column, items: DataFrame, least_coverage: float = LEAST_COVERAGE) -> Column:
    """Items contained in a text: an array of (item_id, coverage), empty for a NULL or clean text.

    ``items`` has item_id and text; NULL texts and items without a word
    never match, items of fewer than five words match where a text has all of
    them one after the other, and repeated items match each. The texts go to the tasks
    in blocks of bounded size, and every block meets every document.
    """
    kind = f"array<struct<item_id:{items.schema['item_id'].dataType.simpleString()},coverage:double>>"
    items = items.select("item_id", "text").where(F.col("text").isNotNull())
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1

    def search(benchmark: Benchmark, id_type: pa.DataType) -> Column:
        @F.arrow_udf(kind)
        def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            maybe = np.zeros(1 << 20, dtype=bool)  # most n-grams fail here, without a search
            maybe[benchmark.seeds >> np.uint64(44)] = True
            for texts in batches:
                out = [[] for _ in range(len(texts))]
                for at in range(0, len(texts), 500):
                    words, first = word_hashes(texts[at : at + 500], LETTERS)
                    for i, item in benchmark.short_ones(words, first):
                        out[at + i].append(item)
                    if not len(benchmark.seeds):
                        continue
                    grams, begins = ngram_hashes(words, first)
                    hits = np.flatnonzero(maybe[grams >> np.uint64(44)])
                    place = np.searchsorted(benchmark.seeds, grams[hits])
                    hits = hits[benchmark.seeds[np.minimum(place, len(benchmark.seeds) - 1)] == grams[hits]]
                    owner = np.searchsorted(begins, hits, side="right") - 1
                    for i in np.unique(owner).tolist():
                        if first[i + 1] - first[i] >= NGRAM:
                            seeds = hits[owner == i] - begins[i]
                            out[at + i] += benchmark.found_in(words[first[i] : first[i + 1]], seeds, least_coverage)
                yield pa.array(out, pa.list_(pa.struct([("item_id", id_type), ("coverage", pa.float64())])))

        return found(text)

    parts = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        benchmark = Benchmark.of(rows["item_id"].to_pylist(), rows["text"].combine_chunks())
        if len(benchmark.seeds) or benchmark.short:
            parts.append(search(benchmark, rows["item_id"].type))
    return F.concat(*parts) if parts else F.array().cast(kind)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, item_id, coverage) for every benchmark item that a document contains."""
    docs, items = read_raw(spark, folder, "documents"), read_raw(spark, folder, "benchmark")
    found = docs.select("doc_id", F.explode(benchmark_items(F.col("text"), items)).alias("found"))
    return found.select("doc_id", "found.item_id", "found.coverage")
