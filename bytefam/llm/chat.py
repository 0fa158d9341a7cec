r"""Chat transcripts for training, built from turns with Spark expressions only.

A formatted conversation is a run of blocks, one for each stretch of turns by the same role::

    ### user: first text<turn/>second text</turn>
    ### assistant: answer</turn>

``loss_spans`` lists where the assistant's texts stand, in code points. Control strings inside
texts and roles are escaped with a backslash code, so a transcript always reads back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, COLON, NEXT, CLOSE = "### ", ": ", "<turn/>", "</turn>\n"

#: What is written for each control string inside a text or role; the backslash comes first.
ESCAPES = {"\\": "\\b", "###": "\\h", "<turn/>": "\\n", "</turn>": "\\t"}
#: Roles are also kept free of the string that ends them.
ROLE_ESCAPES = ESCAPES | {": ": "\\c"}


def escape(text: Column, codes: dict[str, str] = ESCAPES) -> Column:
    for plain, code in codes.items():
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column, codes: dict[str, str] = ESCAPES) -> Column:
    for plain, code in reversed(codes.items()):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def _merge_turn(blocks: Column, turn: Column) -> Column:
    """Add a turn to the last block if the role is the same, else as a new block."""
    last = F.element_at(blocks, -1)
    joined = F.struct(last["role"].alias("role"), F.array_append(last["texts"], turn["text"]).alias("texts"))
    fresh = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
    same = (F.size(blocks) > 0) & (F.try_element_at(blocks, F.lit(-1))["role"] == turn["role"])
    return F.when(same, F.array_append(F.slice(blocks, 1, F.size(blocks) - 1), joined)).otherwise(F.array_append(blocks, fresh))


def _segments(block: Column) -> Column:
    """A block as strings in order, each with a mark for text under the loss."""

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    off = F.lit(False)
    texts = F.flatten(F.transform(block["texts"], lambda t: F.array(segment(F.lit(NEXT), off), segment(t, block["role"] == "assistant"))))
    head = F.array(segment(F.concat(F.lit(OPEN), block["role"], F.lit(COLON)), off))
    return F.concat(head, F.slice(texts, F.lit(2), F.size(texts)), F.array(segment(F.lit(CLOSE), off)))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id: conv_id, formatted, loss_spans (array of start from 1, length).

    ``turns`` has conv_id, turn, role and text. Turns go by number; equal numbers by role, then
    text, and a null number first. Null texts and roles are empty. Repeated rows are turns of their
    own. Rows with a null conv_id make one conversation.
    """
    row = F.struct(
        F.col("turn"),
        escape(F.coalesce("role", F.lit("")), ROLE_ESCAPES).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text"),
    )
    empty = F.array().cast("array<struct<role:string,texts:array<string>>>")
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    merged = sorted_turns.select("conv_id", F.aggregate("turns", empty, _merge_turn).alias("blocks"))
    parts = merged.select("conv_id", F.flatten(F.transform("blocks", _segments)).alias("parts"))
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int,loss:boolean>>").alias("spans"))

    def place(state: Column, part: Column) -> Column:
        size = F.length(part["text"])
        span = F.struct(state["at"].alias("start"), size.alias("length"), part["loss"].alias("loss"))
        return F.struct((state["at"] + size).alias("at"), F.when(part["loss"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate("parts", start, place, lambda s: F.transform(s["spans"], lambda x: F.struct(x["start"], x["length"])))
    return parts.select("conv_id", F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""

    def block_turns(block: Column) -> Column:
        role = unescape(F.substring_index(F.substring(block, len(OPEN) + 1, 1 << 30), COLON, 1), ROLE_ESCAPES)
        body = F.substring(block, F.locate(COLON, block) + len(COLON), F.lit(1 << 30))
        return F.transform(F.split(body, NEXT, -1), lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, CLOSE, -1)
    return F.flatten(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), block_turns))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined without anything between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))), "")


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe them by what reads back from the formatted text.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline for each turn),
    loss_chars, loss_sha256 and formatted_chars.
    """
    back = format_conversations(turns).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"), F.length("formatted").cast("long").alias("formatted_chars")
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
