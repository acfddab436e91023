"""SimHash groups against a plain version that compares all pairs, on rows made up for the tests."""

import random
import re

import pytest
import xxhash

from storeledger.llm import simhash

DOCS = "doc_id long, text string, fingerprint string"  # `fingerprint` clashes with a result


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest key reachable from each key over fingerprints that differ in at most three bits."""
    group = {i: i for i in prints}
    for i in prints:
        for j in prints:
            if j < i and (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = sorted((group[i], group[j]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
    return group


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    base = [r.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(r.randint(0, 99)) for _ in range(600)]
    rows = [" ".join(base), " ".join(base).upper(), "\t".join(base), None, "", " \n", "one", "two words", "Two Words", "a\0 b", "a b", "é É"]
    for i in range(40):
        near = list(base)
        for _ in range(i % 5 + 1):
            near[r.randrange(600)] = f"changed{i}"
        rows.append(" ".join(near))
    return dict(enumerate(rows))


def test_groups_equal_all_pairs(spark, texts):
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    want = plain_components(prints)
    assert 3 < len(set(want.values())) < len(want) - 10
    docs = spark.createDataFrame([(i, t, "old") for i, t in texts.items()], DOCS).repartition(4)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_groups(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in texts}


def test_crowded_blocks_are_cut_again(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_SIZE", 8)
    r = random.Random(6)
    centres = [r.getrandbits(64) for _ in range(3)] + [0xFFFF << 48]
    prints = {c for c in centres}
    while len(prints) < 250:  # many share the upper bits, few are close
        changed = r.choice(centres)
        for bit in r.sample(range(40), r.randint(1, 6)):
            changed ^= 1 << bit
        prints.add(changed)
    prints = dict(enumerate(sorted(prints)))
    rows = [(i, simhash._signed(p)) for i, p in prints.items()]
    links = simhash.close_fingerprints(spark.createDataFrame(rows, "node long, fingerprint long")).collect()
    assert all((prints[a] ^ prints[b]).bit_count() <= 3 for a, b in links)
    group = {i: i for i in prints}
    for a, b in links:
        old, new = sorted((group[a], group[b]), reverse=True)
        group = {k: new if g == old else g for k, g in group.items()}
    assert group == plain_components(prints)


def test_long_texts_are_read_whole(monkeypatch):
    text = " ".join(f"word{i % 997}" for i in range(5_000)) + " " * 300 + "x" * 200 + "\n end"
    whole = simhash.fingerprint(text)
    assert whole == plain_fingerprint(text)
    for size in (1, 50, 1_000):
        monkeypatch.setattr(simhash, "_BLOCK_BYTES", size)
        assert simhash.fingerprint(text) == whole and simhash.fingerprint("a b") == plain_fingerprint("a b")


def test_empty_table(spark):
    got = simhash.simhash_groups(spark.createDataFrame([], DOCS))
    assert got.columns == ["doc_id", "fingerprint", "component_id"] and got.count() == 0
