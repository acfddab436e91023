"""Chat transcripts rebuilt from event logs and rendered for training.

A log holds what happened to each turn of a conversation: the message itself,
streamed deltas that extend it, edits that replace it and regenerations that
start it anew. Events are folded per turn, so even a conversation with a great
share of all events spreads over the cluster. Each turn is rendered on its
own; a conversation's transcript is its turns in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

# Strings that this or other common templates give a meaning. Inside texts a
# backslash goes after their first character, also where some already stand
# there, so taking one away restores every text.
_CONTROL = r"(/?s>|\|[A-Za-z_]+\|>|/?INST\])"
_ESCAPE = rf"([<\[])(\\*){_CONTROL}"
_UNESCAPE = re.compile(rf"([<\[])\\(\\*){_CONTROL}")
_TURN = re.compile(rf"{re.escape(TURN_START)}([^\n]*)\n(.*){re.escape(TURN_END)}\n", re.DOTALL)


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, turn, copy, role, text) of a log.

    ``events`` has conv_id, turn, copy, seq, kind, role and text; ``copy``
    tells messages with the same turn apart. By ascending seq, a
    ``delta`` extends the turn's text and every other kind (``message``,
    ``edit``, ``regenerate``) replaces it. A NULL text counts as empty. The
    role is the latest one given, or empty. An event delivered twice counts
    once; of different events with equal seq, replacements come first, then
    deltas by text. Other columns are not kept.
    """
    extends = F.coalesce(F.col("kind") == "delta", F.lit(False))
    event = F.struct("seq", extends.alias("extends"), F.coalesce("text", F.lit("")).alias("text"), "role")
    log = events.groupBy("conv_id", "turn", "copy").agg(F.sort_array(F.collect_set(event)).alias("log"))
    last_start = F.coalesce(F.array_max(F.transform("log", lambda e, i: F.when(~e["extends"], i))), F.lit(0))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    current = F.slice("log", last_start + 1, F.size("log"))
    return log.select(
        "conv_id", "turn", "copy", F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
        F.array_join(F.transform(current, lambda e: e["text"]), "").alias("text"),
    )


def escape(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, _ESCAPE, r"$1\\$2$3")


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return _UNESCAPE.sub(r"\1\2\3", text)


def render_turns(messages: DataFrame) -> DataFrame:
    """Transcript rows of messages: conv_id, turn, copy, formatted, loss_start and
    loss_length.

    A transcript is the ``formatted`` texts of a conversation by turn. The loss
    counts on ``loss_length`` characters from ``loss_start`` on: the text of an
    assistant's turn, nothing of any other. A line break in a role becomes a
    blank.
    """
    body = escape(F.col("text"))
    head = F.concat(F.lit(TURN_START), escape(F.translate("role", "\n", " ")), F.lit("\n"))
    trained = F.col("role") == TRAINED_ROLE
    return messages.select(
        "conv_id", "turn", "copy", F.concat(head, body, F.lit(TURN_END + "\n")).alias("formatted"),
        F.when(trained, F.length(head)).otherwise(0).alias("loss_start"),
        F.when(trained, F.length(body)).otherwise(0).alias("loss_length"),
    )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation, read back from its transcript rows.

    n_turns; turns_sha256 over role, line break, text, line break of every
    turn; loss_chars and loss_sha256 of the text the loss counts on; and
    formatted_chars. Texts are unescaped and hashed turn by turn in sorted
    order, so no conversation has to fit in memory.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []

        def finish() -> None:
            if state:
                n, whole, loss_chars, loss, chars = state
                done.append((current[0], n, whole.hexdigest(), loss_chars, loss.hexdigest(), chars))

        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv, formatted, start, length in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_length"))):
                if current != (conv,):
                    finish()
                    current, state = (conv,), [0, sha256(), 0, sha256(), 0]
                role, text = map(unescape, _TURN.fullmatch(formatted).groups())
                trained = unescape(formatted[start : start + length])
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(trained)
                state[3].update(trained.encode())
                state[4] += len(formatted)
            if done:
                yield _record(done, names, kind)
                done = []
        finish()
        if done:
            yield _record(done, names, kind)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "copy")
    return ordered.mapInArrow(
        digest,
        f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def _record(rows: list[tuple], names: list[str], id_type: pa.DataType) -> pa.RecordBatch:
    kinds = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def conversation_transcripts(conversations: DataFrame) -> DataFrame:
    """Format finished conversations (conv_id, turn, role, text) and report each as read back from its transcript.

    Every row is a message. Rows with the same turn are ordered by role and
    text, rows without a turn come last.
    """
    same_turn = Window.partitionBy("conv_id", "turn").orderBy("role", "text")
    events = conversations.select(
        "conv_id", "turn", F.row_number().over(same_turn).alias("copy"), F.lit(0).alias("seq"),
        F.lit("message").alias("kind"), "role", "text",
    )
    return transcript_digests(render_turns(fold_events(events)))
