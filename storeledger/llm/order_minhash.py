"""Document fingerprints by Order MinHash, built from SQL functions alone.

A text is cut after fixed characters, so an insertion moves no cut elsewhere;
two successive pieces are a k-mer. A k-mer that occurs again counts as a new
one, by its occurrence number. For every hash
function the two least k-mers are taken in the order they have in the text, and
hashed together. Two texts agree in a hash function only if they share both
k-mers and their order, so moved passages tell as well as changed words.

The hash functions are turns of one: each counts from a start of its own, and
past the greatest hash goes on at the least. So one sorting of all k-mers
answers every function, however long the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.settings import ensure_checkpoint_dir

HASHES = 64
# A piece ends after every character but the letters from A to U and the scripts up to U+0DFF, which put blanks
# between words; further blanks stay with it. So texts without any blank have pieces too, and a Chinese or
# Japanese character is one of its own. Few ranges keep the search fast.
_INNER = r"a-uA-U\u00C0-\u0DFF"
PIECE = rf"[{_INNER}]*+[^{_INNER}] *+|[{_INNER}]+"
# K-mers are sorted as single numbers: their hash in the upper 33 bits, their place in the text, from 1, in the lower ones.
PLACE_BITS = 31


def _placed(hashed: Column, place: Column) -> Column:
    return F.shiftleft(hashed, PLACE_BITS).bitwiseOR(place)


def _key(kmer: Column) -> Column:
    return F.shiftright(kmer, PLACE_BITS)


def _place(kmer: Column) -> Column:
    return kmer.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))


def _same_key(a: Column, b: Column) -> Column:
    return F.shiftright(a.bitwiseXOR(b), PLACE_BITS) == 0


def _ordered_hash(a: Column, b: Column) -> Column:
    """Hash of two k-mers in text order."""
    return F.when(a == b, F.xxhash64(_key(a))).when(_place(a) < _place(b), F.xxhash64(_key(a), _key(b))).otherwise(F.xxhash64(_key(b), _key(a)))


def add_signature(rows: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` with an array ``name`` of ``HASHES`` numbers from 0 to 65535 for the column ``text``.

    Equal texts have equal signatures; those of an empty text and of NULL are
    all 0. The steps are columns of their own, as Spark sorts arrays of a
    column much faster than arrays inside another function.
    """
    steps = [f"{name}_{step}" for step in ("pieces", "kmers", "again", "firsts", "ranked", "mixed")]
    pieces, kmers, again, firsts, ranked, mixed = map(F.col, steps)
    # The functions' starts, evenly spaced, are sorted in among the k-mers; their place is 0.
    starts = [F.lit((f << 64) // HASHES - (1 << 63)).cast("bigint") for f in range(HASHES)]

    rows = rows.withColumn(f"{name}_pieces", F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)))
    # A k-mer is a piece with the one before it; the first piece stands alone.
    rows = rows.withColumn(f"{name}_kmers", F.sort_array(F.transform(
        pieces, lambda p, i: _placed(F.xxhash64(F.get(pieces, i - 1), p), (i + 1).cast("bigint"))
    )))
    # Equal k-mers follow each other, in text order. The first of them stays as it is, the others are numbered from 0.
    rows = rows.withColumn(f"{name}_again", F.filter(kmers, lambda k, i: _same_key(k, F.get(kmers, i - 1))))
    rows = rows.withColumn(f"{name}_firsts", F.filter(
        F.transform(again, lambda k, i: F.when(_same_key(k, F.get(again, i - 1)), None).otherwise(i)), lambda i: i.isNotNull()
    ))
    numbers = F.flatten(F.transform(firsts, lambda a, j: F.sequence(F.lit(0), F.coalesce(F.get(firsts, j + 1), F.size(again)) - a - 1)))
    numbered = F.transform(numbers, lambda n, i: _placed(F.xxhash64(_key(F.get(again, i)), n), F.coalesce(_place(F.get(again, i)), F.lit(0))))
    once = F.filter(kmers, lambda k, i: ~F.coalesce(_same_key(k, F.get(kmers, i - 1)), F.lit(False)))
    rows = rows.withColumn(f"{name}_ranked", F.sort_array(F.concat(once, numbered)))
    rows = rows.withColumn(f"{name}_mixed", F.sort_array(F.concat(ranked, F.array(*starts))))
    # Before the start of function f stand f other starts; the rest are k-mers. Its two least ones follow.
    starts_at = F.filter(F.sequence(F.lit(0), F.size(mixed) - 1), lambda i: _place(F.get(mixed, i)) == 0)
    hashes = F.transform(starts_at, lambda i, f: F.pmod(_ordered_hash(
        F.get(ranked, (i - f) % F.size(ranked)), F.get(ranked, (i - f + 1) % F.size(ranked))
    ), F.lit(1 << 16)).cast("int"))
    return rows.withColumn(name, F.when(F.length(text) > 0, hashes).otherwise(F.array_repeat(F.lit(0), HASHES))).drop(*steps)


def as_text(signature: Column) -> Column:
    """A signature as a string of hexadecimal digits, four a number."""
    return F.array_join(F.transform(signature, lambda n: F.lpad(F.lower(F.hex(n)), 4, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of the hash functions in which two signatures agree, from 0 to 1."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.when(x == y, 1.0).otherwise(0.0)), F.lit(0.0), lambda s, x: s + x) / HASHES


def fingerprint_report(versions: DataFrame) -> DataFrame:
    """Fingerprints of texts and of their edited versions, and how alike they are.

    ``versions`` has doc_id, text, edited_text and next_id. ``near_edited``
    compares a text with its edited version, ``near_next`` with the text of
    document ``next_id`` (NULL if there is none). NULL texts count as empty.
    """
    ensure_checkpoint_dir(versions.sparkSession)
    texts = versions.select("doc_id", "next_id", *(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "edited_text")))
    signed = add_signature(add_signature(texts, "text", "signature"), "edited_text", "edited_signature").select(
        "doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited_text", 256).alias("edited_sha256"),
        "signature", "edited_signature",
    ).checkpoint()
    following = signed.select(F.col("doc_id").alias("next_id"), F.col("signature").alias("next_signature"))
    return signed.join(following, "next_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("signature")).alias("fingerprint"),
        as_text(F.col("edited_signature")).alias("edited_fingerprint"),
        likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        likeness(F.col("signature"), F.col("next_signature")).alias("near_next"),
    )
