"""Conversations as one training text each, with a loss mask over the assistant's words.

A turn is written as ``### role: text</turn>`` and a line end. Text that contains the
template's own control strings would read back differently, so every rendered conversation
is parsed again and compared with its source: turns that do not come back as they were are
escaped, until all do. A backslash before a control string marks it as text; backslashes
that stood there already are doubled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.storage import with_computed

END = "</turn>"
_FORMATTED = "struct<formatted:string,loss:array<struct<start:int,end:int>>>"
_READ = "struct<turns:array<struct<role:string,text:string>>,learned:string>"
_CONTROL = re.compile(r"(?<!\\)(\\*)(###|</turn>)")
_LAST_SLASHES = re.compile(r"(?<!\\)\\+\Z")
_HEADER = re.compile(r"### ((?:[^\\:]|\\.)*): ", re.S)


def escape(text: str) -> str:
    """Mark control strings as text, and double backslashes that would touch the end mark."""
    marked = _CONTROL.sub(lambda m: m[1] * 2 + "\\" + m[2], text)
    return _LAST_SLASHES.sub(lambda m: m[0] * 2, marked)


def unescape(text: str) -> str:
    plain = _CONTROL.sub(lambda m: m[1][:len(m[1]) // 2] + m[2], text)
    return _LAST_SLASHES.sub(lambda m: m[0][:len(m[0]) // 2], plain)


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """The turns of a formatted conversation: role, text, and where the text stands. Every
    text has one reading; what the template cannot have written raises a ValueError."""
    turns, at = [], 0
    while at < len(formatted):
        header = _HEADER.match(formatted, at)
        if not header:
            raise ValueError(f"no turn begins at {at}")
        start = header.end()
        end = next((m.start(2) for m in _CONTROL.finditer(formatted, start) if len(m[1]) % 2 == 0), -1)
        if not formatted.startswith(END + "\n", end if end >= 0 else len(formatted)):
            raise ValueError(f"the turn at {at} has no end")
        turns.append((re.sub(r"\\(.)", r"\1", header[1], flags=re.S), unescape(formatted[start:end]), start, end))
        at = end + len(END) + 1
    return turns


def _reads_as(formatted: str, turns: list[tuple[str, str]]) -> bool:
    try:
        return [turn[:2] for turn in parse(formatted)] == turns
    except ValueError:
        return False


def render(turns: Iterable[tuple[str, str]]) -> str:
    """One text for the conversation, which ``parse`` reads back to the same turns."""
    turns, parts = list(turns), []
    for role, text in turns:
        header = "### " + re.sub(r"([\\:])", r"\\\1", role) + ": "
        plain = header + text + END + "\n"
        parts.append(plain if _reads_as(plain, [(role, text)]) else header + escape(text) + END + "\n")
    formatted = "".join(parts)
    if not _reads_as(formatted, turns):
        raise ValueError("a conversation does not read back as it was")
    return formatted


def _formatted(said: list[dict], trained_role: str) -> tuple[str, list[tuple[int, int]]]:
    formatted = render((turn["role"], turn["text"]) for turn in said)
    return formatted, [turn[2:] for turn in parse(formatted) if turn[0] == trained_role]


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text",
                         trained_role: str = "assistant") -> DataFrame:
    """One row for each conversation: its id, the ``formatted`` text and ``loss``, the
    (start, end) character offsets of the texts that the model is to learn.

    Turns stand in the order of their number, those without one first; equal numbers are
    ordered by role and text, and repeated rows stay repeated. A null role or text counts
    as empty. Rows without a conversation id form one conversation. Other columns of
    ``turns`` play no part. A conversation is one value of the result, so it has to fit
    into memory; different conversations never meet."""
    said = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    grouped = (turns.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
               .withColumn("trained", F.lit(trained_role)))
    return (with_computed(grouped, "out", _FORMATTED, _formatted, "turns", "trained")
            .select(F.col("id").alias(id_col), "out.*"))


def _read_back(formatted: str, loss: list[dict]) -> tuple[list[tuple[str, str]], str]:
    return ([turn[:2] for turn in parse(formatted)],
            "".join(unescape(formatted[span["start"]:span["end"]]) for span in loss))


def read_back(formatted: DataFrame, into: str = "back") -> DataFrame:
    """Formatted conversations with one more column, a struct: the ``turns`` that the text
    holds, and ``learned``, the plain text under its loss mask."""
    return with_computed(formatted, into, _READ, _read_back, "formatted", "loss")
