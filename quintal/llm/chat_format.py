"""Chat conversations as training text, with typed content parts.

A turn's content is a list of parts: text, image, audio or document. A visitor
goes over the parts in order; text is escaped and attachments become numbered
placeholders, with a record of what they refer to and how many tokens the model
will see in their place. Everything is a DataFrame expression.

Control strings start with ``<|``. Inside texts and roles a backslash and a bar
are written with a backslash before them, so no text can forge a control string
and reading back restores every character.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
PATCH_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 1024


def text_part(text: F.Column) -> F.Column:
    """A plain text as a list with one text part."""
    empty = [F.lit(None).cast(kind).alias(name) for name, kind in (
        ("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *empty))


def escape(text: F.Column) -> F.Column:
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))


def unescape(text: F.Column) -> F.Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def expanded_tokens(part: F.Column) -> F.Column:
    """How many tokens an attachment takes up once the model has encoded it (at least one)."""
    def patches(side: str) -> F.Column:
        return F.ceil(F.coalesce(part[side], F.lit(0)) / PATCH_PIXELS)

    count = (F.when(part["type"] == "image", patches("width") * patches("height"))
             .when(part["type"] == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * AUDIO_TOKENS_PER_SECOND))
             .otherwise(F.coalesce(part["pages"], F.lit(0)) * TOKENS_PER_PAGE))
    return F.greatest(F.lit(1).cast("long"), count.cast("long"))


def _is_text(part: F.Column) -> F.Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: the formatted text, its loss mask and its attachments.

    ``turns`` has ``conv_id, turn, role, parts`` (an array of :data:`PART`).
    Rows go by turn; null turns come first, and rows of the same turn by role
    and content. Null roles, texts and part lists count as empty. Returns
    ``conv_id, formatted``; ``loss_spans``: start and length, in code points of
    ``formatted``, of each assistant turn's content; ``attachments``: number,
    type, reference, turn and expanded token count in the order of the
    placeholders. Conversations with a null id form one conversation.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("parts", F.from_json(F.lit("[]"), f"array<{PART}>")).alias("parts")).alias("said"))
    talks = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    attached = F.flatten(F.transform("said", lambda t: F.transform(
        F.filter(t["parts"], lambda p: ~_is_text(p)),
        lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), t["turn"].alias("turn"),
                           expanded_tokens(p).alias("tokens")))))
    talks = talks.withColumn("attachments", F.transform(attached, lambda a, i: F.struct(
        (i + 1).alias("number"), a["type"].alias("type"), a["ref"].alias("ref"), a["turn"].alias("turn"),
        a["tokens"].alias("tokens"))))

    def visit(state: F.Column, part: F.Column) -> F.Column:
        number = F.when(_is_text(part), state["number"]).otherwise(state["number"] + 1)
        mark = F.concat(F.lit("<|"), escape(part["type"]), F.lit(" "), number.cast("string"), F.lit("|>"))
        return F.struct(F.concat(state["content"], F.when(_is_text(part), escape(part["text"])).otherwise(mark))
                        .alias("content"), number.alias("number"))

    def flattened(turn: F.Column, index: F.Column) -> F.Column:
        earlier = F.aggregate(F.slice(F.col("said"), F.lit(1), index), F.lit(0), lambda n, t: n + F.size(
            F.filter(t["parts"], lambda p: ~_is_text(p))))
        start = F.struct(F.lit("").alias("content"), earlier.alias("number"))
        return F.struct(F.concat(F.lit(TURN), escape(turn["role"]), F.lit(SAYS)).alias("head"),
                        F.aggregate(turn["parts"], start, visit)["content"].alias("content"),
                        (turn["role"] == "assistant").alias("learned"))

    talks = talks.withColumn("pieces", F.transform("said", flattened))

    def span(state: F.Column, piece: F.Column) -> F.Column:
        start, length = state["at"] + F.length(piece["head"]), F.length(piece["content"])
        found = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct((start + length + len(END)).alias("at"),
                        F.when(piece["learned"], F.concat(state["spans"], found)).otherwise(state["spans"]).alias("spans"))

    none = F.from_json(F.lit("[]"), "array<struct<start:int,length:int>>")
    return talks.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["content"], F.lit(END))), "").alias("formatted"),
        F.aggregate("pieces", F.struct(F.lit(0).alias("at"), none.alias("spans")), span)["spans"].alias("loss_spans"),
        "attachments")


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns and learned texts, parsed from the formatted text and its loss mask.

    Returns ``conv_id, formatted``, ``turns`` (array of role and text, where
    placeholders stay in the text) and ``learned``: the text under the mask.
    """
    whole = F.filter(F.split("formatted", r"<\|end\|>"), lambda t: t != "")
    turns = F.transform(whole, lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(len(TURN) + 1)), SAYS, 1)).alias("role"),
        unescape(F.substring_index(t, SAYS, -1)).alias("text")))
    learned = F.transform("loss_spans", lambda s: unescape(F.substr("formatted", s["start"] + 1, s["length"])))
    return formatted.select("conv_id", "formatted", turns.alias("turns"), F.array_join(learned, "").alias("learned"))
