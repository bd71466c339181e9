"""Formatting conversations with typed content parts for training.

A message holds parts: text, images, audio and documents, in order.  A
visitor flattens them: text stays text, and any other part becomes a
placeholder that is repeated for as many tokens as the attachment takes.
Each attachment is recorded with its reference, its place and its number of
tokens.

Messages stand between control strings that name the role.  Where a text
itself holds something that looks like a control string, it is escaped, so a
text can never end its own turn, and the formatted text can be read back.

Every message is formatted on its own, so a long conversation is spread over
many tasks; ``read_back`` goes through the messages of a conversation in
order, one at a time.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

PART = "struct<type:string,text:string,ref:string,n_tokens:int>"
ATTACHMENT = "struct<type:string,ref:string,start:int,n_tokens:int>"
START, ROLE_END, END = "<|start|>", "<|message|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
# Every control string begins with "<|"; in texts a backslash goes between, and one more where there are some.
TO_ESCAPE, ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
LEARNED_ROLES = ("assistant",)


def escape(text: str) -> str:
    return TO_ESCAPE.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


class Flattener:
    """Visits a message's parts and gathers the flat text and the attachments."""

    def __init__(self):
        self.flat: list[str] = []
        self.size = 0
        self.attachments: list[dict] = []
        self.text = ""  # of the text parts visited last

    def visit(self, part) -> None:
        getattr(self, f"visit_{part['type']}", self.visit_other)(part)

    def visit_text(self, part) -> None:
        self.text += part["text"] or ""

    def end_text(self) -> None:
        """Neighbouring text parts are escaped together, as a control string may be spread over them."""
        self._add(escape(self.text))
        self.text = ""

    def visit_image(self, part) -> None:
        self._attach(part)

    visit_audio = visit_document = visit_image

    def visit_other(self, part) -> None:
        raise ValueError(f"unknown type of content part: {part['type']!r}")

    def _attach(self, part) -> None:
        self.end_text()
        given = part["n_tokens"]
        tokens = max(1, int(given)) if given is not None and given == given else 1  # pandas may write NULL as NaN
        self.attachments.append({"type": part["type"], "ref": part["ref"], "start": self.size, "n_tokens": tokens})
        self._add(PLACEHOLDERS[part["type"]] * tokens)

    def _add(self, text: str) -> None:
        self.flat.append(text)
        self.size += len(text)


def text_parts(text: Column | str) -> Column:
    """A single text part for each value of a plain text column."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("int").alias("n_tokens")))


def format_messages(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, formatted, loss_start, loss_end, attachments`` for every row of ``messages``.

    ``messages`` has ``conv_id, turn, role`` and ``parts``, an array of
    ``PART``; NULL parts and NULL texts count as empty, a NULL role as an
    empty one.  Joining ``formatted`` over a conversation's turns gives the
    training text.  Code points from ``loss_start`` to ``loss_end`` count for
    the loss: the text of the assistant's messages, nothing (0 to 0) of
    others.  An attachment's ``start`` counts from the start of ``formatted``.
    """

    @F.pandas_udf(f"formatted string, loss_start int, loss_end int, attachments array<{ATTACHMENT}>")
    def formatted(roles: pd.Series, parts: pd.Series) -> pd.DataFrame:
        rows = []
        for role, content in zip(roles, parts):
            visitor = Flattener()
            head = f"{START}{escape(role or '')}{ROLE_END}"
            visitor._add(head)
            for part in content if content is not None else ():
                visitor.visit(part)
            visitor.end_text()
            span = (len(head), visitor.size) if role in LEARNED_ROLES else (0, 0)
            rows.append(("".join(visitor.flat) + END, *span, visitor.attachments))
        return pd.DataFrame(rows, columns=["formatted", "loss_start", "loss_end", "attachments"])

    return messages.select("conv_id", "turn", formatted("role", "parts").alias("_done")).select("conv_id", "turn", "_done.*")


class _Reader:
    """Digests of one conversation, kept up message by message."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.whole, self.loss = hashlib.sha256(), hashlib.sha256()

    def read(self, formatted: str, start: int, end: int) -> None:
        role, _, text = formatted[len(START):-len(END)].partition(ROLE_END)
        self.whole.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
        learned = unescape(formatted[start:end])
        self.loss.update(learned.encode())
        self.turns += 1
        self.chars += len(formatted)
        self.loss_chars += len(learned)

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.whole.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars)


def read_back(formatted: DataFrame) -> DataFrame:
    """``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars`` for every conversation.

    Everything is read from the output of ``format_messages``: roles and
    texts are taken apart and unescaped.  ``turns_sha256`` covers role, line
    feed, text, line feed of each turn, ``loss_sha256`` the text that counts
    for the loss.  Turns are taken in the order of ``turn`` (NULL first), and
    of ``formatted`` where turns are equal; repeated rows all count.  Rows
    without a ``conv_id`` make one conversation.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches):
        current = None
        for batch in batches:
            done = []
            for conv_id, _, text, start, end in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or conv_id != current.conv_id:
                    if current is not None:
                        done.append(current.row())
                    current = _Reader(conv_id)
                current.read(text, start, end)
            if done:
                yield batch_of(done)
        if current is not None:
            yield batch_of([current.row()])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], columns)

    field = to_arrow_type(formatted.schema["conv_id"].dataType)
    kinds = [field, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return (
        formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "formatted")
        .mapInArrow(read, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                          "loss_sha256 string, formatted_chars bigint")
    )
