"""Training examples from conversations: every assistant turn with all turns before it.

A turn is written as ``<|im_start|>role``, a line end, its text and ``<|im_end|>``.  Inside
texts ``<|`` becomes ``<\\|`` (one more backslash if there are some already), so texts can
hold no marker and the change can be undone.  Only the reply itself is trainable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
REPLY_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """Roles stand on a line of their own."""
    for plain, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def _unescape_role(role: Column) -> Column:
    for plain, code in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(plain))
    return role


def prefix_examples(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One example for each assistant turn: conv_id, example, text, loss_start, loss_length, closes.

    The characters from ``loss_start`` (from 0) on, ``loss_length`` of them, are trainable.
    Turns after the last reply are in one more example of the conversation, without
    anything trainable; ``closes`` marks the example that holds the whole conversation.
    Turns stand in the order of their number, then role and text; repeated rows are turns
    of their own, null roles and texts are empty, and rows without a conversation form
    one.  Other columns are ignored; an empty table gives an empty result.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("said"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "said")
    body = escape(F.col("said"))
    piece = F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n"), body, F.lit(END + "\n"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.select(
        "conv_id", "role", F.char_length(body).alias("body_length"), F.row_number().over(order).alias("example"),
        F.lead(F.lit(1)).over(order).isNull().alias("closes"), F.collect_list(piece).over(so_far).alias("pieces"))
    reply = F.col("role") == REPLY_ROLE
    examples = placed.where(reply | F.col("closes")).select("conv_id", "example", F.array_join("pieces", "").alias("text"), "body_length", reply.alias("reply"), "closes")
    return examples.select(
        "conv_id", "example", "text", (F.char_length("text") - len(END) - 1 - F.col("body_length")).alias("loss_start"),
        F.when(F.col("reply"), F.col("body_length")).otherwise(0).alias("loss_length"), "closes")


def trainable_text(text: str = "text", start: str = "loss_start", length: str = "loss_length") -> Column:
    """The original text under an example's loss mask."""
    return unescape(F.substring(text, F.col(start) + 1, F.col(length)))


def read_turns(text: Column) -> Column:
    """Turns of an example as they were: an array of (role, text)."""
    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        skip = F.char_length(role) + 1
        said = F.substring(piece, skip + 1, F.char_length(piece) - skip - len(END) - 1)
        return F.struct(_unescape_role(role).alias("role"), unescape(said).alias("text"))

    pieces = F.split(text, r"<\|im_start\|>")
    return F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read the examples back: one row of counts and digests for each conversation.

    conv_id, n_turns, turns_sha256 (role, line end, text, line end of every turn),
    loss_chars and loss_sha256 (all trainable text in order), formatted_chars.
    """
    examples = prefix_examples(turns)
    whole = examples.select("conv_id", "example", F.when(F.col("closes"), F.col("text")).alias("whole"), trainable_text().alias("loss"), F.char_length("text").alias("n_chars"))
    found = whole.groupBy("conv_id").agg(
        F.max("whole").alias("whole"), F.sort_array(F.collect_list(F.struct("example", "loss"))).alias("losses"), F.sum("n_chars").alias("formatted_chars"))
    read = found.select("conv_id", read_turns(F.col("whole")).alias("turns"), F.array_join(F.col("losses.loss"), "").alias("loss"), "formatted_chars")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
