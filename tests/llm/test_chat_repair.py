"""Repaired conversations against a plain search, on turns made up and damaged for the tests."""

import random
import re
from functools import lru_cache
from hashlib import sha256

import pytest

from storeledger.llm import chat_repair

ROWS = "conv_id long, turn long, role string, text string, cost string"  # `cost` clashes with a result
SPACE = " \t\n\x0b\x0c\r"


def plain_report(conv_id, rows):
    """The same report from all cheapest ways to repair, one conversation at a time."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", (r[2] or "")[:32], sha256((r[2] or "").encode()).digest()))
    rows = [(t, r or "", x or "") for t, r, x in rows]
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.strip(SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(i, said, inserts):
        """(cost, audit, turns) of the cheapest way on from row i, `said` being the last initial."""
        ways = [(0, "", ())] if i == len(rows) and said in ("", "a") else []
        follows = [("assistant" if said == "u" else "user")]
        if inserts < 3:
            cost, audit, out = best(i, follows[0][0], inserts + 1)
            ways.append((5 + cost, "I" + audit, (f"{follows[0]}:", *out)))
        if i < len(rows):
            _, role, text = rows[i]
            cost, audit, out = best(i + 1, said, 0)
            ways.append((2 + cost, "D" + audit, out))
            if faults[i] in ("", "truncated"):
                extra = 5 * (faults[i] == "truncated")
                kept = [(0, "K", role)] if role[:1] == follows[0][0] or (role[:1] == "s" and not said) else []
                for price, letter, new in [*kept, (1, "R", follows[0])]:
                    cost, audit, out = best(i + 1, new[0], 0)
                    ways.append((price + extra + cost, letter + audit, (f"{new}:{text}", *out)))
        return min(ways, default=(10**9, "", ()))

    cost, audit, out = best(0, "", 0)
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (
        conv_id, max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
        sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, sha256("\n".join(out).encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def conversations():
    """Clean, damaged, repetitive, empty and odd conversations."""
    r = random.Random(8)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", "Yes. ", "é。", "Long. " * 50, "Long. " * 50 + "tail"]
    out = {1: [], 2: [(None, None, None)], 3: [(0, "system", "Be kind.")], 4: [(i, "user", "Same.") for i in range(60)]}
    out[5] = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(90)]
    for c in range(10, 90):
        roles = r.choice([["system", "user", "assistant"], ["user", "assistant"], ["tool", "", "user", "assistant", "support"]])
        out[c] = [
            (r.choice([i, i, i, i + 3, None]), r.choice([roles[i % len(roles)], r.choice(roles)]), r.choice([f"Turn {i}.", r.choice(texts)]))
            for i in range(r.choice([1, 2, 3, 9, 40]))
        ]
    return out


@pytest.mark.parametrize("chunk_bits", [12, 2, 0])
def test_report_equals_a_plain_search(spark, conversations, chunk_bits, monkeypatch):
    monkeypatch.setattr(chat_repair, "_CHUNK_BITS", chunk_bits)
    rows = spark.createDataFrame([(c, *row, "old") for c, turns in conversations.items() for row in turns], ROWS).repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = {r.conv_id: tuple(r) for r in chat_repair.repaired_conversations(rows, ids.union(ids)).collect()}
    assert got == {c: plain_report(c, turns) for c, turns in conversations.items()}
    assert got[1] == (1, 0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())


def test_no_conversations(spark):
    none = spark.createDataFrame([], ROWS)
    assert chat_repair.repaired_conversations(none, none).count() == 0
