"""Format conversations for training, so that the turns can be read back exactly.

Grammar of the formatted text, one production per turn:

    user turn       <s>[INST] text [/INST]
    assistant turn  (space) text </s>
    other turn      <s>[INST:role] text [/INST]

A text may itself contain these control strings. Every turn is therefore
parsed again right after rendering; if the parser does not return the very
same role and text, the control strings inside it are broken up by a
backslash (as in ``</\\s>``) and the turn is rendered once more. The parser
takes one backslash away from each broken string, so any text survives, also
one that already holds such escapes. The loss mask covers the assistant texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A control string in a text, up to the place where backslashes break it up.
_RAW = re.compile(r"(?:</?(?=\\*s>)|\[/?(?=\\*INST)|\](?=\\* ))\\*")
_ESCAPED = re.compile(r"(?:</?(?=\\+s>)|\[/?(?=\\+INST)|\](?=\\+ ))\\+")


def escape(text: str) -> str:
    return _RAW.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][:-1], text) if "\\" in text else text


def _write(role: str, text: str) -> str:
    if role == "assistant":
        return f" {text}</s>"
    return f"<s>[INST] {text} [/INST]" if role == "user" else f"<s>[INST:{role}] {text} [/INST]"


def parse(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn; raises ValueError where the grammar is broken."""
    turns, at = [], 0
    while at < len(formatted):
        if formatted.startswith("<s>[INST] ", at):
            role, start, close = "user", at + 10, " [/INST]"
        elif formatted.startswith("<s>[INST:", at):
            stop = formatted.find("] ", at)
            if stop < 0:
                raise ValueError(f"the role at character {at} does not end")
            role, start, close = unescape(formatted[at + 9:stop]), stop + 2, " [/INST]"
        elif formatted[at] == " ":
            role, start, close = "assistant", at + 1, "</s>"
        else:
            raise ValueError(f"no turn begins at character {at}")
        end = formatted.find(close, start)
        if end < 0:
            raise ValueError(f"the turn at character {at} does not end")
        turns.append((role, unescape(formatted[start:end])))
        at = end + len(close)
    return turns


def render(role: str, text: str) -> str:
    """One turn, escaped as far as the round trip needs it."""
    for attempt in ((role, text), (escape(role), escape(text))):
        formatted = _write(*attempt)
        try:
            if parse(formatted) == [(role, text)]:
                return formatted
        except ValueError:
            pass
    raise ValueError("a turn could not be formatted reversibly")


def format_turns(conversations: DataFrame) -> DataFrame:
    """One row per turn, in order within each partition: conv_id, formatted.

    A conversation's formatted text is the concatenation of its rows. It lies
    within one partition but is streamed, never held as a whole. Turns are
    ordered by ``turn``, then role, then text, so repeated turns are kept and
    have a place. Null roles and texts count as empty.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"conv_id": batch["conv_id"].astype("Int64"),
                                "formatted": [render(r, t) for r, t in zip(batch["role"], batch["text"])]})

    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInPandas(write, "conv_id long, formatted string"))


class _Digest:
    def __init__(self, conv_id):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str) -> None:
        for role, text in parse(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
            if role == "assistant":
                self.loss_chars += len(text)
                self.loss.update(text.encode())
        self.chars += len(formatted)

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars)


DIGEST_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                 "formatted_chars long")


def digest_formatted(formatted: DataFrame) -> DataFrame:
    """Parse the formatted turns again and digest each conversation.

    Takes the result of :func:`format_turns` as it is: the rows of a
    conversation follow each other. ``turns_sha256`` covers role, newline,
    text, newline of every turn; ``loss_sha256`` the text under the loss mask.
    """
    names = [c.split()[0] for c in DIGEST_SCHEMA.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = None
        for batch in batches:
            done = []
            for conv_id, text in zip(batch["conv_id"], batch["formatted"]):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if now is None or now.conv_id != conv_id:
                    if now is not None:
                        done.append(now.row())
                    now = _Digest(conv_id)
                now.add(text)
            yield pd.DataFrame(done, columns=names).astype({"conv_id": "Int64"})
        if now is not None:
            yield pd.DataFrame([now.row()], columns=names).astype({"conv_id": "Int64"})

    return formatted.mapInPandas(read, DIGEST_SCHEMA)


def format_and_digest(conversations: DataFrame) -> DataFrame:
    """Format all conversations and return the digests read back from the output."""
    return digest_formatted(format_turns(conversations))
