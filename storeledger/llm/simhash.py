"""Near-duplicate documents by SimHash.

A text's fingerprint has 64 bits, each the majority of that bit over the hashes
of all three-word shingles. Two fingerprints that differ in at most three bits
agree on a whole block when their bits are cut into four blocks. So
fingerprints meet by blocks, and only those that share one are compared. A
block that very many fingerprints share is cut again: the bits that are still
free are dealt into four blocks, one of which a close pair shares as well. This
goes on until every group is small, so no group is ever compared whole, however
the fingerprints are spread.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.common import bound_batches
from storeledger.operators.components import component_labels
from storeledger.settings import ensure_checkpoint_dir
from storeledger.sources.raw import read_raw

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_DISTANCE = 3
# Groups of up to this many fingerprints are compared directly; larger ones are cut again.
GROUP_SIZE = 1_024
# With this many free bits a group cannot grow any further than is fit to compare.
FEW_BITS = 12

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_BLOCK_BYTES = 1 << 20


def _word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words in blocks of about a megabyte, each led by the words whose shingles reach into it."""
    at, lead = 0, []
    while at < len(text):
        border = _SPACE.search(text, at + _BLOCK_BYTES)
        end = border.start() if border else len(text)
        words = lead + text[at:end].split()
        if len(words) >= SHINGLE_WORDS or end == len(text):
            yield words
            words = words[-SHINGLE_WORDS + 1 :]
        at, lead = end, words


def fingerprint(text: str | None) -> int:
    """SimHash of a text's shingles, repeats included, as an unsigned number; 0 without any word.

    Words are cut at ASCII white space after lower-casing A-Z. Fewer than three
    words count as one shingle.
    """
    ones, n = np.zeros(64, dtype=np.int64), 0
    for words in _word_blocks((text or "").encode().translate(_LOWER)):
        size = SHINGLE_WORDS if n else min(SHINGLE_WORDS, len(words))
        joined, ends = b" ".join(words), list(accumulate(len(w) + 1 for w in words))
        hashes = [xxhash.xxh64_intdigest(joined[a : b - 1], HASH_SEED) for a, b in zip([0, *ends], ends[size - 1 :])]
        if hashes:
            bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
            ones += bits.sum(axis=0, dtype=np.int32)
            n += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _block_masks(mask: int) -> list[int]:
    """``mask`` with one of four equal shares of its free bits added, for each share."""
    free = [b for b in range(64) if not mask >> b & 1]
    shares = MAX_DISTANCE + 1
    return [mask | sum(1 << b for b in free[i::shares]) for i in range(shares)]


def _close_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each group, links that connect its members wherever close pairs do: at most one a member."""
    for batch in batches:
        found = []
        for group in batch.column("members"):
            prints = group.values.field("fingerprint").to_numpy()
            nodes = group.values.field("node").to_numpy()
            while len(prints) > 1:
                reached, prints, nodes = [(prints[0], nodes[0])], prints[1:], nodes[1:]
                while reached and len(prints):
                    one, node = reached.pop()
                    near = np.bitwise_count((prints ^ one).view(np.uint64)) <= MAX_DISTANCE
                    if near.any():
                        found += [(node, other) for other in nodes[near]]
                        reached += zip(prints[near], nodes[near])
                        prints, nodes = prints[~near], nodes[~near]
        a, b = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """(a, b): links between the nodes of ``prints`` (node, fingerprint) whose fingerprints are close.

    Not every close pair is returned, but enough links to connect all that
    close pairs connect. ``prints`` holds each fingerprint once.
    """
    spark = prints.sparkSession
    rows, masks, links = prints.withColumn("mask", F.lit(0).cast("long")).checkpoint(), [0], None
    while masks:
        steps = [(_signed(m), _signed(c)) for m in masks for c in _block_masks(m)]
        narrower = spark.createDataFrame(steps, "mask long, narrower long")  # a few rows for each mask, whatever the data
        keyed = rows.join(F.broadcast(narrower), "mask").select(
            "node", "fingerprint", F.col("narrower").alias("mask"), F.col("fingerprint").bitwiseAND(F.col("narrower")).alias("block")
        )
        masks = [c for m in masks for c in _block_masks(m)]
        can_grow = 64 - masks[0].bit_count() > FEW_BITS
        sizes = keyed.groupBy("mask", "block").count()
        full = sizes.where(F.col("count") > GROUP_SIZE if can_grow else F.lit(False)).select("mask", "block").checkpoint()
        groups = keyed.join(full, ["mask", "block"], "left_anti").groupBy("mask", "block").agg(
            F.collect_list(F.struct("fingerprint", "node")).alias("members")
        ).where(F.size("members") > 1)
        found = groups.select("members").mapInArrow(_close_in_groups, "a long, b long").distinct().checkpoint()
        links = found if links is None else links.union(found)
        if full.isEmpty():
            return links
        rows = keyed.join(full, ["mask", "block"], "left_semi").select("node", "fingerprint", "mask").checkpoint()
    return links


def simhash_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id): the smallest doc_id reachable by links, itself included.

    ``fingerprint`` has 16 lower-case hex digits. A NULL, empty or blank text
    has fingerprint zero and is linked like any other. Repeated rows stay
    repeated; other columns are ignored. A row without doc_id gets the
    component of its fingerprint, but links nothing.
    """
    bound_batches(docs.sparkSession)
    ensure_checkpoint_dir(docs.sparkSession)

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([_signed(fingerprint(t.as_py())) for t in texts], pa.int64())

    prints = docs.select("doc_id", simhash("text").alias("fingerprint")).checkpoint()
    # Copies have one fingerprint, which stands for them all.
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    labels = component_labels(close_fingerprints(distinct.where("node IS NOT NULL")))
    components = distinct.join(labels, "node", "left").select("fingerprint", F.coalesce("label", "node").alias("component_id"))
    return prints.join(components, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints are close."""
    return simhash_groups(read_raw(spark, folder, "documents"))
