r"""Chat formatting with typed content parts.

A message is a list of parts: text, image, audio or document.  Text goes into the
output as it is; every attachment becomes a numbered placeholder, recorded with its
reference and the number of tokens it will expand to.

The template is ``<|turn|>role<|says|>content<|end|>`` for each message.  Its control
strings all begin with ``<|``.  In roles and texts a backslash is doubled and every ``<``
gets a backslash behind it, so no text can imitate a control string, not even one that is
split over several parts, and every text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
# Tokens that stand for one square of an image, one second of sound and one page.
IMAGE_SQUARE = 28
AUDIO_TOKENS = 25
PAGE_TOKENS = 600


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<"), F.lit("<\\"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\"), F.lit("<")), F.lit("\\\\"), F.lit("\\"))


def text_part(text: Column) -> Column:
    """A text column as a list with one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *[
        F.lit(None).cast(kind).alias(name) for name, kind in
        (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]))


def expanded_tokens(part: Column) -> Column:
    """Tokens that an attachment takes in the model's input; unknown sizes count as one unit."""
    squares = F.ceil(F.coalesce(part["width"], F.lit(1)) / IMAGE_SQUARE) * F.ceil(F.coalesce(part["height"], F.lit(1)) / IMAGE_SQUARE)
    return (F.when(part["type"] == "image", squares)
            .when(part["type"] == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(1.0)) * AUDIO_TOKENS))
            .when(part["type"] == "document", F.coalesce(part["pages"], F.lit(1)) * PAGE_TOKENS)
            .otherwise(0).cast("long"))


def visit(part: Column, place: Column) -> Column:
    """What one part puts into the output: its text, or a placeholder with its place in the message."""
    return F.when(part["type"] == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(
        F.concat(F.lit("<|"), escape(F.coalesce(part["type"], F.lit("unknown"))), F.lit(":"), place.cast("string"), F.lit("|>")))


def formatted(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans, attachments``.

    ``messages`` has ``conv_id, turn, role`` and ``parts`` (an array of ``PART``).
    Messages come in order of turn; ties and null turns (first) are settled by role and
    content.  Null roles and texts count as empty, a null or empty list of parts gives
    an empty message.  Rows that repeat are messages of their own, and a null
    ``conv_id`` is a conversation like any other.

    ``loss_spans`` are the ranges to train on, ``start, length`` in bytes of the UTF-8
    output: the content of every assistant message.  ``attachments`` lists ``turn,
    place, type, ref, tokens`` in order.  One conversation must fit in one string.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{PART}>"))
    content = F.array_join(F.transform(parts, visit), "")
    found = F.transform(parts, lambda p, i: F.struct(
        F.col("turn").alias("turn"), i.alias("place"), F.coalesce(p["type"], F.lit("unknown")).alias("type"), p["ref"].alias("ref"), expanded_tokens(p).alias("tokens")))
    role = F.coalesce(F.col("role"), F.lit(""))
    rows = messages.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), content.alias("content"),
        F.filter(found, lambda a: a["type"] != "text").alias("attachments"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS))
    rows = rows.withColumn("head", F.octet_length(head)).withColumn("size", F.octet_length("content")).withColumn(
        "output", F.concat(head, "content", F.lit(END)))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.octet_length("output").cast("long")).over(order), F.lit(0))
    placed = rows.withColumn("start", before)
    # Messages in the order of where they start; equal ones have no length and can't occur.
    message = F.struct("start", "output", "role", "head", "size", "attachments")
    joined = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("all"))
    spans = F.transform(F.filter("all", lambda m: m["role"] == "assistant"), lambda m: F.struct(
        (m["start"] + m["head"]).alias("start"), m["size"].cast("long").alias("length")))
    return joined.select("conv_id", F.array_join("all.output", "").alias("formatted"), spans.alias("loss_spans"),
                         F.flatten("all.attachments").alias("attachments"))


def read_back(output: DataFrame) -> DataFrame:
    """Adds ``turns`` (``role, text`` of every message) and ``loss_text`` to :func:`formatted` rows.

    Both come from the output string alone; ``loss_text`` is the text under the loss
    spans.  Placeholders stay in the texts as they are.
    """
    # Every message ends in END, so the last piece is empty.
    pieces = F.split("formatted", r"<\|end\|>")
    turns = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda m: F.struct(
        unescape(F.substring_index(F.substring(m, F.lit(len(TURN) + 1), F.length(m)), SAYS, 1)).alias("role"),
        unescape(F.substring_index(m, SAYS, -1)).alias("text")))
    raw = F.col("formatted").cast("binary")
    loss = F.transform("loss_spans", lambda s: unescape(
        F.substring(raw, (s["start"] + 1).cast("int"), s["length"].cast("int")).cast("string")))
    return output.withColumn("turns", turns).withColumn("loss_text", F.array_join(loss, ""))


def digests(conversations: DataFrame) -> DataFrame:
    """Per plain-text conversation, digests of what is read back from its formatted form."""
    back = read_back(formatted(conversations.withColumn("parts", text_part(F.col("text")))))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
