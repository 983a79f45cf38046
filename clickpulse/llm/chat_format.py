r"""Chats as training texts that can be read back exactly.

A turn is written as ``<turn ROLE>TEXT</turn>`` and a line end. What is written is read again with the
same grammar and compared with its source. Where a text holds marks of its own the two differ, and it is
escaped: a backslash goes before the mark, and backslashes already there are doubled. Texts without such
conflicts stay as they are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.rows import batch_rows, row_batches
from clickpulse.llm.storage import stored

OPEN, NAMED, CLOSE = "<turn ", ">", "</turn>"
# A run of backslashes counts as a whole: an even one leaves the mark after it in force, an odd one takes it away.
_IN_TEXT = re.compile(rf"(?<!\\)(\\*+)({OPEN}|{CLOSE}|\Z)")
_IN_ROLE = re.compile(rf"(?<!\\)(\\*+)({OPEN}|{CLOSE}|{NAMED}|\Z)")


def _escaped(text: str, marks: re.Pattern) -> str:
    return marks.sub(lambda m: m[1] * 2 + ("\\" + m[2] if m[2] else ""), text)


def _unescaped(text: str, marks: re.Pattern) -> str:
    return marks.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text) if "\\" in text else text


def _until_mark(chat: str, start: int, marks: re.Pattern, wanted: str) -> int:
    """Where the next mark in force begins; it must be the wanted one."""
    for found in marks.finditer(chat, start):
        if len(found[1]) % 2 == 0:
            if found[2] != wanted:
                break
            return found.start(2)
    raise ValueError(f"no {wanted!r} where the turn at {start} needs it")


def read_turns(chat: str) -> Iterator[tuple[str, str, int, int]]:
    """Role, text, and the place of the (escaped) text in the chat, of every turn; fails outside the grammar."""
    at = 0
    while at < len(chat):
        if not chat.startswith(OPEN, at):
            raise ValueError(f"no turn begins at {at}")
        role = at + len(OPEN)
        named = _until_mark(chat, role, _IN_ROLE, NAMED)
        text = named + len(NAMED)
        end = _until_mark(chat, text, _IN_TEXT, CLOSE)
        at = end + len(CLOSE) + 1
        if chat[at - 1 : at] != "\n":
            raise ValueError(f"no line end after the turn that ends at {end}")
        yield _unescaped(chat[role:named], _IN_ROLE), _unescaped(chat[text:end], _IN_TEXT), text, end


def write_turn(role: str, text: str) -> str:
    """A turn as text, escaped only as far as it takes to read the same turn back."""
    for named, said in ((role, text), (role, _escaped(text, _IN_TEXT)), (_escaped(role, _IN_ROLE), _escaped(text, _IN_TEXT))):
        turn = f"{OPEN}{named}{NAMED}{said}{CLOSE}\n"
        try:
            if [t[:2] for t in read_turns(turn)] == [(role, text)]:
                return turn
        except ValueError:
            pass
    raise ValueError(f"a turn of {role!r} cannot be read back")


_CHATS = pa.schema([("id", pa.int64()), ("chat", pa.string()), ("n_turns", pa.int64()),
                    ("loss_starts", pa.list_(pa.int64())), ("loss_ends", pa.list_(pa.int64()))])


def _written(turns: Iterable[tuple], learned: str) -> Iterator[tuple]:
    for conv, rows in groupby(turns, itemgetter(0)):
        source = [(role or "", text or "") for _, role, text in rows]
        chat = "".join(write_turn(*turn) for turn in source)
        back = list(read_turns(chat))
        if [t[:2] for t in back] != source:
            raise ValueError(f"conversation {conv} does not read back as it was")
        spans = [(start, end) for role, _, start, end in back if role == learned]
        yield conv, chat, len(source), [s for s, _ in spans], [e for _, e in spans]


def format_chats(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """Per conversation: its id, the whole ``chat``, ``n_turns`` and the loss mask.

    The mask is given as ``loss_starts`` and ``loss_ends``, the places (code points, end exclusive) of
    the texts of ``learned_role``. Turns follow ``turn_col``, null first; rows with equal turns all stay,
    ordered by role and text. Null roles and texts count as empty. Rows with a null id form a
    conversation of their own. An empty table gives no rows; other columns are ignored. A conversation is
    one text and so is written by one task, which holds that conversation alone.
    """
    own = turns.select(
        F.col(id_col).cast("long").alias("id"), F.col(turn_col).alias("turn"),
        F.col(role_col).cast("string").alias("role"), F.col(text_col).cast("string").alias("text"),
    )
    ordered = own.repartition("id").sortWithinPartitions("id", "turn", "role", "text").select("id", "role", "text")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return row_batches(_written(batch_rows(batches), learned_role), _CHATS)

    kind = "id long, chat string, n_turns long, loss_starts array<long>, loss_ends array<long>"
    return ordered.mapInArrow(written, kind).withColumnRenamed("id", id_col)


_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _digests(chats: Iterable[tuple]) -> Iterator[tuple]:
    for conv, chat, _, starts, ends in chats:
        turns = [t[:2] for t in read_turns(chat)]
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss = "".join(_unescaped(chat[start:end], _IN_TEXT) for start, end in zip(starts, ends))
        yield (conv, len(turns), hashlib.sha256(said.encode()).hexdigest(),
               len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(chat))


def chat_report(turns: DataFrame) -> DataFrame:
    """Write every conversation's chat, and report what reading the written chats gives.

    ``turns_sha256`` covers the roles and texts read back, each followed by a line end; ``loss_chars`` and
    ``loss_sha256`` the texts under the loss mask, without their escapes.
    """
    kind = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return stored(format_chats(turns), "chats").mapInArrow(lambda b: row_batches(_digests(batch_rows(b)), _DIGESTS), kind)
