"""Cheapest repair of conversations whose turns are missing, repeated, cut off or under the wrong role.

A repaired conversation has an optional system turn, then pairs of a user and
an assistant turn. Which edits are cheapest is a shortest path over the rows with four
states: nothing said yet, after a system, a user or an assistant turn. Costs are
worked out from the end towards the start.

Long conversations are cut into chunks that Spark works on side by side. Each
chunk first assumes that its conversation ends with it. Then it takes the costs found at the start of the next
chunk and runs again, only until they differ from its former ones by a
constant: from there on, all its choices stay as they were. This is repeated until no
chunk changes. The choices themselves are then read off in one pass from the
start, which also takes up the texts.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.llm.common import bound_batches
from storeledger.settings import ensure_checkpoint_dir

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5

_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
# Cost of ending a conversation in each state: a system turn lacks two turns, a user turn one.
_END = (0, 2 * INSERT, INSERT, 0)
# Chunks hold up to 2 ** 12 rows.
_CHUNK_BITS = 12

# One letter stands for a row: b blank, d duplicate, else its role's initial, o for any other, in upper case if cut off.
_BLANK, _DUPLICATE = "b", "d"


def _next_turn(state: int) -> tuple[str, int]:
    """The role that may follow, apart from a first system turn, and the state after it."""
    return ("assistant", _ASSISTANT) if state == _USER else ("user", _USER)


@cache
def _edits(row: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], list[tuple]]:
    """Costs before a row from the costs after it, and for each state the cheapest edits.

    Costs are relative to the least of them. Edits are (audit, roles of inserted
    turns, the row's new role, state after the row, cost); the role is None for a
    deleted row and empty for a kept one. Of equally cheap edits the one that comes first in
    the alphabet is taken.
    """
    ways = []
    for state in range(4):
        own = [(DELETE + after[state], "D", None, state, DELETE)]
        if row not in (_BLANK, _DUPLICATE):
            extra = TRUNCATED if row.isupper() else 0
            role, then = _next_turn(state)
            if row.lower() == role[0]:
                own.append((extra + after[then], "K", "", then, extra))
            else:
                own.append((extra + REROLE + after[then], "R", role, then, extra + REROLE))
            if row.lower() == "s" and state == _NOTHING:
                own.append((extra + after[_SYSTEM], "K", "", _SYSTEM, extra))
        ways.append(own)
    costs = [min(w[0] for w in own) for own in ways]
    for _ in range(3):
        costs = [min(c, INSERT + costs[_next_turn(s)[1]]) for s, c in enumerate(costs)]

    def cheapest(state: int) -> tuple:
        role, then = _next_turn(state)
        own = [w for w in ways[state] if w[0] == costs[state]]
        if INSERT + costs[then] == costs[state] and not any(w[1] < "I" for w in own):
            audit, inserted, new_role, last, cost = cheapest(then)
            return "I" + audit, (role, *inserted), new_role, last, INSERT + cost
        _, audit, new_role, last, cost = min(own, key=lambda w: w[1])
        return audit, (), new_role, last, cost

    return tuple(c - min(costs) for c in costs), [cheapest(s) for s in range(4)]


def _costs_before(rows: str, after: tuple, known: tuple | None = None, known_before: tuple | None = None) -> tuple:
    """Relative costs before ``rows``; the work ends where they meet those that ``known`` led to."""
    for row in reversed(rows):
        if after == known:
            return known_before
        after = _edits(row, after)[0]
        if known:
            known = _edits(row, known)[0]
    return after


def _trace(rows: str, after: tuple, state: int) -> Iterator[tuple]:
    """The cheapest edits of each of ``rows``, from ``state``."""
    choices = []
    for row in reversed(rows):
        after, edits = _edits(row, after)
        choices.append(edits)
    for edits in reversed(choices):
        yield edits[state]
        state = edits[state][3]


def _sorted_rows(rows: DataFrame) -> DataFrame:
    """``rows`` with the columns that order them; rows equal in all of these are copies."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return rows.select(
        "conv_id", "turn", role.alias("role"), F.left(text, F.lit(32)).alias("head"), F.unhex(F.sha2(text, 256)).alias("digest"),
        text.alias("text"),
    )


_ORDER = ["conv_id", "turn", "role", "head", "digest"]


def _chunks(rows: DataFrame) -> DataFrame:
    """Letters of up to 4,096 successive rows of a conversation, with the order columns of the first."""
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    placed = (
        rows.select(*_ORDER, F.when(last == "", _BLANK).when(last.isin(".", "!", "?"), letter).otherwise(F.upper(letter)).alias("letter"))
        .withColumn("copy", F.monotonically_increasing_id())  # parts copies, so that many of them don't meet in one task
        .repartitionByRange(*_ORDER, "copy").sortWithinPartitions(*_ORDER, "copy").drop("copy")
        .withColumn("place", F.monotonically_increasing_id())
        .checkpoint()
    )
    firsts = placed.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    letter = F.when((F.col("letter") == _BLANK) | F.col("first").isNotNull(), F.col("letter")).otherwise(_DUPLICATE)
    chunk = F.shiftright("place", _CHUNK_BITS).alias("chunk")
    return placed.join(firsts, "place", "left").groupBy("conv_id", chunk).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", letter.alias("letter")))), lambda x: x["letter"]), "").alias("letters"),
        F.min_by(F.struct(*_ORDER[1:]), "place").alias("begins"),
    )


def _with_costs(chunks: DataFrame) -> DataFrame:
    """``chunks`` with the costs ``after`` their last row, relative to the least of them."""
    end = F.array(*[F.lit(c) for c in _END])

    @F.udf("array<int>")
    def before(letters: str, after: list, known: list | None, known_before: list | None) -> list | None:
        if not letters.strip(_BLANK + _DUPLICATE):
            return None  # rows that must go change nothing: what holds after them holds before
        return list(_costs_before(letters, tuple(after), tuple(known or ()) or None, tuple(known_before or ())))

    nothing = F.lit(None).cast("array<int>")
    chunks = chunks.withColumn("after", end).withColumn("before", before("letters", "after", nothing, nothing)).checkpoint()
    later = Window.partitionBy("conv_id").orderBy(F.desc("chunk")).rowsBetween(Window.unboundedPreceding, -1)
    while True:
        stitched = chunks.withColumn("next", F.coalesce(F.last("before", ignorenulls=True).over(later), end)).checkpoint()
        changed = F.col("next") != F.col("after")
        if stitched.where(changed).isEmpty():
            return chunks.drop("before")
        rerun = F.when(changed, before("letters", "next", "after", "before")).otherwise(F.col("before"))
        chunks = stitched.select("conv_id", "chunk", "letters", "begins", rerun.alias("before"), F.col("next").alias("after")).checkpoint()


class _Report:
    """What is found out about one conversation while its rows pass by in order."""

    def __init__(self, conv_id: object):
        self.conv_id = conv_id
        self.chunks: deque = deque()
        self.edits: Iterator[tuple] = iter(())
        self.state, self.cost, self.audit = _NOTHING, 0, []
        self.digest, self.filled = sha256(), False
        self.faults = dict.fromkeys("bdt", 0)
        self.turns, self.first_turn, self.last_turn = 0, None, None
        self.illegal, self.initial = 0, None

    def say(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) * self.filled}{role}:{text}".encode())
        self.filled = True

    def row(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.last_turn:
            self.turns, self.last_turn = self.turns + 1, turn
            self.first_turn = turn if self.first_turn is None else self.first_turn
        self.illegal += self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au")
        self.initial = role[:1]
        edit = next(self.edits, None)
        if edit is None:
            letters, after = self.chunks.popleft()
            for fault in self.faults:
                self.faults[fault] += sum(map(str.isupper, letters)) if fault == "t" else letters.count(fault)
            self.edits = _trace(letters, tuple(after), self.state)
            edit = next(self.edits)
        audit, inserted, new_role, self.state, cost = edit
        self.audit.append(audit)
        self.cost += cost
        for missing in inserted:
            self.say(missing, "")
        if new_role is not None:
            self.say(new_role or role, text)

    def result(self) -> tuple:
        while self.state in (_SYSTEM, _USER):
            role, self.state = _next_turn(self.state)
            self.audit.append("I")
            self.cost += INSERT
            self.say(role, "")
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def repaired_conversations(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """The faults of each conversation and its cheapest repair.

    ``rows`` have conv_id, turn, role and text; ``conversations`` has the conv_id of every conversation to
    report, also of those without rows. Rows are taken by turn, NULL first;
    those of one turn by role and text, as far as 32 characters of it tell them apart.
    A row's first fault counts: ``blank``, ``duplicate`` of an earlier role and text,
    or ``truncated``, when it does not end in a full stop, exclamation or question mark.
    Keeping a row costs 0, another role 1, deleting it 2 and a new empty turn 5;
    blank rows and duplicates must go, and each truncated row that stays costs 5 more.
    ``gaps`` counts turn numbers that are left out, ``illegal`` neighbouring
    rows whose roles may not follow each other. ``audit`` has the initial of every edit in order,
    ``repaired_sha256`` the digest of all that is left. A NULL role or text counts as
    empty. Other columns are ignored.

    A digest runs over its text in order, so one task reads the texts of a
    conversation; it keeps none of them.
    """
    spark = rows.sparkSession
    bound_batches(spark)
    ensure_checkpoint_dir(spark)
    ordered = _sorted_rows(rows)
    chunks = _with_costs(_chunks(ordered)).select("conv_id", "begins.*", "chunk", "letters", "after")
    every = conversations.select("conv_id").distinct()
    parts = chunks.unionByName(ordered, allowMissingColumns=True).unionByName(every, allowMissingColumns=True)
    streams = parts.repartition("conv_id").sortWithinPartitions(*_ORDER, F.asc_nulls_last("chunk"))
    key = rows.schema["conv_id"].dataType.simpleString()
    schema = (
        f"conv_id {key}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    )
    names = [c.split()[0] for c in schema.split(", ")]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report = None
        for batch in batches:
            done = []
            for conv_id, turn, role, text, letters, after in zip(*(batch.column(c).to_pylist() for c in columns)):
                if report is None or conv_id != report.conv_id:
                    if report:
                        done.append(report.result())
                    report = _Report(conv_id)
                if letters is not None:
                    report.chunks.append((letters, after))
                elif text is not None:
                    report.row(turn, role, text)
            yield _table(done)
        if report:
            yield _table([report.result()])

    def _table(reports: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in reports], schema=arrow)

    columns = ["conv_id", "turn", "role", "text", "letters", "after"]
    arrow = pa.schema([(n, pa.string() if n in ("audit", "repaired_sha256") else pa.int64()) for n in names])
    if key != "bigint":
        arrow = arrow.set(0, pa.field("conv_id", pa.string() if key == "string" else pa.int32()))
    return streams.select(*columns).mapInArrow(repair, schema)
