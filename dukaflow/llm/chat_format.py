"""Chat transcripts rebuilt from event logs and rendered for training.

A log holds what happened to each message: it was opened, text was streamed
into it, it was edited, or its answer was generated anew. Sorted by sequence
number, the events of a message are folded into its final text. Messages are
rendered one row each, so a conversation of any length is never a single row;
the transcript is its rows in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Events that set a message's text; every other event streams text onto its end.
SETS_TEXT = ("open", "edit", "regenerate")
#: The marks of a turn. Texts hold none of them, as their first characters are escaped.
START, END = "<s>", "</s>\n"
TURN = r"(?s)\A<s>([^\n]*)\n(.*)</s>\n\z"
#: Characters of the marks and what stands for them in a text; the escape character comes first.
ESCAPES = (("\\", "\\e"), ("<", "\\l"), ("[", "\\b"))


def escaped(text: Column) -> Column:
    """``text`` without the characters that begin control strings."""
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id, message, role, text``: the outcome of ``events`` (``conv_id, seq, message, event, role, text``).

    A message's text is what its last ``open``, ``edit`` or ``regenerate``
    event set, followed by what was streamed after it; its role is the first
    one given. A null text adds nothing. An event logged twice counts once,
    and events with equal ``seq`` are taken in the order of their names and texts.
    """
    event = F.struct("seq", "event", "role", F.coalesce("text", F.lit("")).alias("text"))
    logs = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_set(event)).alias("log"))

    def fold(text: Column, e: Column) -> Column:
        return F.when(e["event"].isin(*SETS_TEXT), e["text"]).otherwise(F.concat(text, e["text"]))

    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    return logs.select(
        "conv_id",
        "message",
        F.coalesce(F.get(roles, 0), F.lit("")).alias("role"),
        F.aggregate("log", F.lit(""), fold).alias("text"),
    )


def rendered(messages: DataFrame) -> DataFrame:
    """``conv_id, message, formatted, loss_start, loss_end``: each message as a piece of its transcript.

    The loss mask covers the code points from ``loss_start`` up to
    ``loss_end`` of a piece: the text of an assistant. Other roles have none.
    """
    head = F.concat(F.lit(START), escaped(F.translate(F.coalesce("role", F.lit("")), "\n", " ")), F.lit("\n"))
    text = escaped(F.coalesce("text", F.lit("")))
    answer = F.col("role") == "assistant"
    return messages.select(
        "conv_id",
        "message",
        F.concat(head, text, F.lit(END)).alias("formatted"),
        F.when(answer, F.length(head)).alias("loss_start"),
        F.when(answer, F.length(head) + F.length(text)).alias("loss_end"),
    )


def read_back(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the ``role`` and ``text`` they were made of, and the text under the loss mask."""
    masked = F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    return pieces.select(
        "*",
        unescaped(F.regexp_extract("formatted", TURN, 1)).alias("role"),
        unescaped(F.regexp_extract("formatted", TURN, 2)).alias("text"),
        unescaped(masked).alias("loss_text"),
    )


def transcript_digests(pieces: DataFrame) -> DataFrame:
    """Per conversation, counts and digests of what its rendered pieces say when read back.

    ``turns_sha256`` covers role, line break, text and line break of each
    turn, ``loss_sha256`` all text under the loss mask. Pieces stream through
    the digests in order, so a long conversation takes no more memory than its
    longest message.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != current:
                    done += [state] if state else []
                    current = row["conv_id"]
                    state = {"conv_id": current, "n_turns": 0, "turns": hashlib.sha256(), "loss_chars": 0}
                    state |= {"loss": hashlib.sha256(), "formatted_chars": 0}
                state["n_turns"] += 1
                state["turns"].update(f"{row['role']}\n{row['text']}\n".encode())
                state["loss"].update((row["loss_text"] or "").encode())
                state["loss_chars"] += len(row["loss_text"] or "")
                state["formatted_chars"] += len(row["formatted"])
            yield from packed(done)
        yield from packed([state] if state else [])

    def packed(states: list[dict]) -> Iterator[pa.RecordBatch]:
        if states:
            rows = [
                {
                    "conv_id": s["conv_id"],
                    "n_turns": s["n_turns"],
                    "turns_sha256": s["turns"].hexdigest(),
                    "loss_chars": s["loss_chars"],
                    "loss_sha256": s["loss"].hexdigest(),
                    "formatted_chars": s["formatted_chars"],
                }
                for s in states
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    numbers = {"conv_id", "n_turns", "loss_chars", "formatted_chars"}
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = pa.schema([(n, pa.int64() if n in numbers else pa.string()) for n in names])
    return (
        read_back(pieces)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "message")
        .select("conv_id", "role", "text", "loss_text", "formatted")
        .mapInArrow(digest, ", ".join(f"{n} {'long' if n in numbers else 'string'}" for n in names))
    )
