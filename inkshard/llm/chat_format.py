"""Chat transcripts rebuilt from event logs and formatted for training.

A chat service logs what happened rather than what was said: a message starts, text
streams in, an edit replaces it, a regeneration discards it and streams anew. The
log is partitioned by conversation and sorted by sequence number, and a fold over
it gives the final messages, which a template renders with a mask of the text that
training counts.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame

BEGIN, END = "<s>", "</s>"
# Strings with a meaning in this and other chat templates; inside texts they get a
# backslash after their first character, and one more for each they have already.
CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:s>|INST\]))")
TURN = re.compile(f"{BEGIN}(.*?)\n(.*?){END}", re.DOTALL)
FORMATTED = "conv_id long, formatted string, loss array<struct<start:int,end:int>>"


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def render(messages: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The transcript of (role, text) messages, and where the assistant's texts lie
    in it, in characters."""
    out, at, loss = [], 0, []
    for role, text in messages:
        head = BEGIN + escape(role).replace("\\", "\\\\").replace("\n", "\\n") + "\n"
        body = escape(text)
        if role == "assistant":
            loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
        out += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(out), loss


def parse(formatted: str) -> list[tuple[str, str]]:
    """The messages of a transcript: the inverse of ``render``."""
    role = lambda r: unescape(re.sub(r"\\(\\|n)", lambda m: "\n" if m[1] == "n" else "\\", r))
    return [(role(r), unescape(t)) for r, t in TURN.findall(formatted)]


class Conversation:
    """The messages of one conversation, while its events are folded in."""

    def __init__(self, conv_id):
        self.conv_id, self.order, self.roles, self.texts = conv_id, [], {}, {}

    def add(self, message, kind: str, role: str | None, text: str | None) -> None:
        if message not in self.texts:
            self.order.append(message)
            self.roles[message], self.texts[message] = "", []
        if kind == "start":
            self.roles[message] = role or ""
        elif kind == "regenerate":
            self.texts[message] = []
        elif kind == "edit":
            self.texts[message] = [text or ""]
        elif kind == "delta":
            self.texts[message].append(text or "")
        else:
            raise ValueError(f"unknown kind of event: {kind}")

    def rendered(self) -> pa.RecordBatch:
        text, loss = render([(self.roles[m], "".join(self.texts[m])) for m in self.order])
        return pa.RecordBatch.from_pydict({
            "conv_id": pa.array([self.conv_id], pa.int64()), "formatted": pa.array([text]),
            "loss": pa.array([loss], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))})


def format_conversations(events: DataFrame) -> DataFrame:
    """One row per conversation: its transcript and the spans under the loss mask.

    ``events`` has conv_id, seq, message, kind, role and text. Kinds are start (a
    message with a role), delta (more text), edit (a new text) and regenerate (text
    so far is void). Messages stand in the order of their first events. Null texts
    and roles are empty; rows with a null conv_id form one conversation. An event that
    was delivered again, equal in every column, counts once; different events with the
    same seq are taken by message, kind, role and text. Other columns are dropped. Events
    stream through a task, which holds the messages of one conversation at a time.
    """

    columns = ["conv_id", "seq", "message", "kind", "role", "text"]

    def fold(batches):
        current = last = None
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in columns)):
                if row == last:
                    continue
                last, (conv_id, _, *event) = row, row
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        yield current.rendered()
                    current = Conversation(conv_id)
                current.add(*event)
        if current is not None:
            yield current.rendered()

    return events.select(*columns).repartition("conv_id").sortWithinPartitions(*columns).mapInArrow(fold, FORMATTED)


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from transcripts: the number and digest of their turns
    and of the text under the loss mask."""

    def run(batches):
        for batch in batches:
            out = []
            for conv_id, text, loss in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss"))):
                turns = parse(text)
                learnt = "".join(unescape(text[s["start"]:s["end"]]) for s in loss)
                digest = lambda t: hashlib.sha256(t.encode("utf-8")).hexdigest()
                out.append((conv_id, len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)),
                            len(learnt), digest(learnt), len(text)))
            columns = list(zip(*out)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.string() if i in (2, 4) else pa.int64()) for i, c in enumerate(columns)],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
