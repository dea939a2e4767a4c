"""Chat formatting: turns with typed content parts become one marked-up text.

A turn holds a list of parts: text, image, audio or document.  A visitor
flattens them in order: text is escaped, every other part becomes a
placeholder, its reference is recorded as an attachment, and its expanded
size in tokens is counted.  The turns of a conversation, in order, joined
without anything between them, are its formatted text; each turn is a row
of its own, so a conversation of any length is never gathered.

Escaping is reversible: a backslash is put inside every control string that
a text contains, and inside every one already holding backslashes one more
is put.  So no text can open or close a turn, and ``read_turn`` gives each
text back exactly.  Null roles and texts are treated as empty.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|turn|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
# Tokens that one attachment takes where its part does not say so itself.
TOKENS = {"image": 576, "audio": 750, "document": 1024}

# What follows the first character (and backslashes) of a control string, ours or a common model's.
_REST = r"(?=\||/?s>|/?INST\]|<SYS>>|</SYS>>)"
_ESCAPE = r"([<\[])(\\*)" + _REST
_UNESCAPE = re.compile(r"([<\[])\\(\\*)" + _REST)
_TURN = re.compile(re.escape(OPEN) + r"([^\n]*)\n(.*)" + re.escape(CLOSE) + r"\n", re.S)

PARTS_TYPE = "array<struct<type:string,text:string,ref:string,tokens:bigint>>"


def text_part(text: Column) -> Column:
    """A list of parts that holds one text."""
    empty = F.lit(None)
    return F.array(F.struct(
        F.lit("text").alias("type"), text.alias("text"), empty.cast("string").alias("ref"),
        empty.cast("bigint").alias("tokens"))).cast(PARTS_TYPE)


def _visit(part: Column) -> Column:
    """One part as it stands in the formatted text; unknown types are read as text."""
    out = F.regexp_replace(F.coalesce(part["text"], F.lit("")), _ESCAPE, r"$1\\$2")
    for kind, mark in PLACEHOLDERS.items():
        out = F.when(part["type"] == kind, F.lit(mark)).otherwise(out)
    return out


def format_turns(turns: DataFrame, parts_col: str = "parts", role_col: str = "role",
                 learn_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Add to each turn its piece of the conversation's text and what a trainer needs.

    New columns, in one struct ``chat`` so that no input column can clash:
    ``formatted``; ``loss_start`` and ``loss_length``, the characters of the
    piece that count for the loss; ``attachments``, the references and their
    token counts in placeholder order; ``expanded_tokens``, their sum.
    """
    role = F.coalesce(F.col(role_col), F.lit(""))
    # A role is one line: its line breaks and backslashes are escaped.
    name = F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    body = F.array_join(F.transform(F.col(parts_col), _visit), "")
    attached = F.transform(
        F.filter(F.col(parts_col), lambda p: p["type"].isin(*PLACEHOLDERS)),
        lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), F.coalesce(
            p["tokens"], *[F.when(p["type"] == k, F.lit(n)) for k, n in TOKENS.items()])
            .cast("bigint").alias("tokens")))
    df = turns.select(F.struct("*").alias("row"), role.alias("role"),
                      F.concat(F.lit(OPEN), name, F.lit("\n")).alias("head"),
                      F.coalesce(body, F.lit("")).alias("body"),
                      F.coalesce(attached, F.array()).alias("attachments"))
    learned = F.col("role").isin(*learn_roles)
    return df.select("row.*", F.struct(
        F.concat("head", "body", F.lit(CLOSE + "\n")).alias("formatted"),
        F.char_length("head").alias("loss_start"),
        F.when(learned, F.char_length("body")).otherwise(0).alias("loss_length"),
        "attachments",
        F.aggregate("attachments", F.lit(0).cast("bigint"), lambda a, x: a + x["tokens"])
        .alias("expanded_tokens")).alias("chat"))


def unescape(text: str) -> str:
    """The text as it was before formatting."""
    return _UNESCAPE.sub(r"\1\2", text)


def read_turn(piece: str) -> tuple[str, str]:
    """Role and text of a formatted turn; attachments stay as their placeholders."""
    name, body = _TURN.fullmatch(piece).groups()
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], name)
    return role, unescape(body)


def digest_conversations(turns: DataFrame, conv_col: str = "conv_id",
                         turn_col: str = "turn") -> DataFrame:
    """One row per conversation: sizes and SHA-256 digests, read back from the formatted turns.

    ``turns`` is the result of ``format_turns``.  Turns stream through a task
    in order (by turn, ties by their formatted text), so no conversation is
    held in memory.  Rows without a conversation id form one conversation.
    """

    def run(batches):
        names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        state = None

        def closed(s):
            return [s[0], s[1], s[2].hexdigest(), s[3], s[4].hexdigest(), s[5]]

        for batch in batches:
            done = []
            for conv, piece, start, length in zip(*[batch.column(i).to_pylist() for i in (0, 2, 3, 4)],
                                                  strict=True):
                if state is None or state[0] != conv:
                    if state is not None:
                        done.append(closed(state))
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_turn(piece)
                learned = unescape(piece[start:start + length])
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                state[3] += len(learned)
                state[4].update(learned.encode())
                state[5] += len(piece)
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in done], t) for i, t in enumerate(types)], names)
        if state is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(closed(state), types, strict=True)], names)

    kind = turns.schema[conv_col].dataType.simpleString()
    types = [pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string(),
             pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    ordered = (turns.select(F.col(conv_col).alias("id"), F.col(turn_col).alias("turn"),
                            "chat.formatted", "chat.loss_start", "chat.loss_length")
               .repartition("id").sortWithinPartitions("id", "turn", "formatted"))
    return ordered.mapInArrow(run, f"id {kind}, n_turns bigint, turns_sha256 string, "
                              "loss_chars bigint, loss_sha256 string, formatted_chars bigint"
                              ).withColumnRenamed("id", conv_col)
