"""Training text from chat event logs.

A log holds what a chat client recorded: streamed parts of messages, edits and
regenerations. Events are partitioned by conversation, sorted and folded into
the final messages, which are rendered with a reversible template. Tasks hold
one message at a time, however long a conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Control strings of the template, then those of other common chat formats.
OPEN, MIDDLE, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
CONTROLS = [OPEN, MIDDLE, CLOSE, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]"]
CONTROL = "|".join(map(re.escape, CONTROLS))
PLAIN = re.compile(rf"(\\*)({CONTROL}|\Z)")

FOLDED = "conv_id bigint, message bigint, role string, formatted string, loss_start bigint, loss_end bigint"
DIGESTS = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def escape(text: str) -> str:
    """Put a backslash before control strings, and double backslashes before them and at the end."""
    if "\\" not in text and "<" not in text and "[" not in text:
        return text
    return PLAIN.sub(lambda m: m[1] * 2 + ("\\" + m[2] if m[2] else ""), text)


def unescape(text: str) -> str:
    if "\\" not in text:
        return text
    return PLAIN.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A message in the template, and the span of its text."""
    head = OPEN + escape(role) + MIDDLE
    body = escape(text)
    return head + body + CLOSE, len(head), len(head) + len(body)


def parse(formatted: str) -> tuple[str, str]:
    """Role and text of a rendered message."""
    marks = [m for m in PLAIN.finditer(formatted) if m[2] and len(m[1]) % 2 == 0]
    assert [m[2] for m in marks] == [OPEN, MIDDLE, CLOSE], "not one message of this template"
    return unescape(formatted[marks[0].end(2) : marks[1].start(2)]), unescape(formatted[marks[1].end(2) : marks[2].start(2)])


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns])


def batched(found: Iterator[tuple], schema: list[str], size: int = 1000) -> Iterator[pa.RecordBatch]:
    """Record batches of string columns and 64-bit numbers."""
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        kinds = [pa.string() if c.endswith("string") else pa.int64() for c in schema]
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*held), kinds)], [c.split()[0] for c in schema])

    for row in found:
        held.append(row)
        if len(held) == size:
            yield batch()
            held = []
    if held:
        yield batch()


def fold_events(events: DataFrame) -> DataFrame:
    """Fold an event log into final, rendered messages.

    ``events`` has ``conv_id``, ``message`` (its place in the conversation),
    ``seq`` (order of a message's events), ``kind``, ``role`` and ``text``.
    ``delta`` appends its text to the message, ``edit`` replaces what the
    message says so far, and ``regenerate`` empties it before a new answer
    streams in. The last role given holds. Null texts and roles count as empty.
    Events that repeat a place are applied in the order of kind and text.

    Returns one row for each message: ``formatted`` is its text in the
    template, and characters ``loss_start`` to ``loss_end`` of it, empty but
    for assistant messages, are what training should learn to write.
    """

    def messages(found: Iterator[tuple]) -> Iterator[tuple]:
        at, role, said = None, "", []

        def done() -> tuple:
            formatted, start, end = render(role, "".join(said))
            return *at, role, formatted, start, end if role == "assistant" else start

        for conv, message, kind, new_role, text in found:
            if at != (conv, message):
                if at:
                    yield done()
                at, role, said = (conv, message), "", []
            role = role if new_role is None else new_role
            if kind in ("edit", "regenerate"):
                said = []
            said.append(text or "")
        if at:
            yield done()

    return (
        events.repartition("conv_id")
        .sortWithinPartitions("conv_id", "message", "seq", "kind", "text")
        .select(F.col("conv_id").cast("long"), F.col("message").cast("long"), "kind", "role", "text")
        .mapInArrow(lambda batches: batched(messages(rows(batches)), FOLDED.split(", ")), FOLDED)
    )


def read_back(folded: DataFrame) -> DataFrame:
    """Digests of whole conversations, read from their rendered messages as ``fold_events`` returns them.

    Turns are hashed as role, line break, text, line break; what is under the
    loss mask is hashed unescaped and end to end.
    """

    def digests(found: Iterator[tuple]) -> Iterator[tuple]:
        at, turns, loss, sums = (), None, None, [0, 0, 0]
        for conv, formatted, start, end in found:
            if at != (conv,):
                if at:
                    yield at[0], sums[0], turns.hexdigest(), sums[1], loss.hexdigest(), sums[2]
                at, turns, loss, sums = (conv,), hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            role, text = parse(formatted)
            learnt = unescape(formatted[start:end])
            turns.update(f"{role}\n{text}\n".encode())
            loss.update(learnt.encode())
            sums = [sums[0] + 1, sums[1] + len(learnt), sums[2] + len(formatted)]
        if at:
            yield at[0], sums[0], turns.hexdigest(), sums[1], loss.hexdigest(), sums[2]

    return folded.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(
        lambda batches: batched(digests(rows(batches)), DIGESTS.split(", ")), DIGESTS
    )
