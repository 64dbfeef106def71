"""Format conversations of typed content parts as training text, with a loss mask, and read them back.

A visitor flattens each turn's parts: text is escaped, and an image, audio or document part becomes a placeholder.
The k-th placeholder of a conversation stands for its k-th attachment, which keeps the reference and the number of
tokens that the placeholder expands to. Built-in functions do all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Control strings of the template. All begin with ``<|``, which no escaped text holds.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
#: The type of a content part; a part fills in what its kind needs.
PART = "struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"


def escape(text: Column) -> Column:
    r"""Put a backslash into each ``<|``; one more into ``<\|``, ``<\\|`` and so on, so that ``unescape`` is exact."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


class Flatten:
    """Visits a content part by its kind: what stands in the text, and how many tokens it expands to.

    Subclass it for a model with other token counts. A kind that has no method is treated as text.
    """

    #: Side of the square of pixels that makes one token.
    PATCH = 28
    AUDIO_TOKENS_PER_SECOND = 25
    TOKENS_PER_PAGE = 768
    ATTACHED = ("image", "audio", "document")

    def image(self, part: Column) -> Column:
        return F.ceil(part["width"] / self.PATCH) * F.ceil(part["height"] / self.PATCH)

    def audio(self, part: Column) -> Column:
        return F.ceil(part["seconds"] * self.AUDIO_TOKENS_PER_SECOND)

    def document(self, part: Column) -> Column:
        return part["pages"] * self.TOKENS_PER_PAGE

    def visit(self, part: Column) -> Column:
        """text, attached, ref and tokens of one part; an attachment of unknown size counts as one token."""
        kind, tokens = part["kind"], F.when(F.lit(False), F.lit(0).cast("long"))
        for name in self.ATTACHED:
            tokens = tokens.when(kind == name, F.greatest(F.coalesce(getattr(self, name)(part).cast("long"), F.lit(1)), F.lit(1)))
        attached = F.coalesce(kind.isin(*self.ATTACHED), F.lit(False))
        text = F.when(attached, F.concat(F.lit("<|"), kind, F.lit("|>"))).otherwise(escape(F.coalesce(part["text"], F.lit(""))))
        return F.struct(text.alias("text"), attached.alias("attached"), F.when(attached, part["ref"]).alias("ref"), tokens.alias("tokens"))


def text_part(text: Column) -> Column:
    """A text as the only part of its turn."""
    return F.array(F.struct(F.lit("text"), text, *(F.lit(None) for _ in range(5))).cast(PART))


def format_chats(turns: DataFrame, visitor: Flatten = Flatten(), learned: str = "assistant") -> DataFrame:
    """One row for each conversation: conv_id, segments, attachments and attached_tokens.

    ``turns`` has conv_id, turn, role and text, and may have parts (an array of ``PART``), which count instead of the
    text where they aren't null; other columns are ignored. Turns follow their numbers, null first; those with one
    number follow role and text. A null role or text counts as empty.

    Segments are the formatted text, cut where the loss mask changes: text and loss, which is true for what ``learned``
    says and for nothing else. Attachments are kind, ref and tokens, in the placeholders' order; attached_tokens is
    their sum. A conversation is one row, so it has to fit into one.
    """
    role = F.coalesce("role", F.lit(""))
    parts = F.coalesce("parts", text_part(F.col("text"))) if "parts" in turns.columns else text_part(F.col("text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), F.transform(parts, visitor.visit).alias("parts"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "parts"))).alias("turns"))

    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    fixed = lambda text: F.array(segment(text, F.lit(False)))
    said = lambda turn: F.transform(turn["parts"], lambda p: segment(p["text"], ~p["attached"] & (turn["role"] == learned)))
    whole = lambda turn: F.concat(fixed(F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT))), said(turn), fixed(F.lit(END)))
    attached = F.filter(F.flatten(F.col("turns.parts")), lambda p: p["attached"])
    kind = lambda p: F.regexp_extract(p["text"], r"\w+", 0)
    attachments = F.transform(attached, lambda p: F.struct(kind(p).alias("kind"), p["ref"].alias("ref"), p["tokens"].alias("tokens")))
    chats = chats.select("conv_id", F.flatten(F.transform("turns", whole)).alias("segments"), attachments.alias("attachments"))
    return chats.withColumn("attached_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda total, a: total + a["tokens"]))


def formatted(segments: Column) -> Column:
    """The whole formatted text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """The text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of role and text; placeholders stay in the text."""
    turns = F.split(text, r"<\|turn\|>")
    role = lambda turn: unescape(F.substring_index(turn, TEXT, 1))
    said = lambda turn: unescape(F.substring_index(F.substring_index(turn, TEXT, -1), END, 1))
    return F.transform(F.slice(turns, 2, F.size(turns)), lambda turn: F.struct(role(turn).alias("role"), said(turn).alias("text")))


def chat_report(chats: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them: counts and digests for each.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break of every turn), loss_chars, loss_sha256
    (the text under the loss mask) and formatted_chars. Takes what ``format_chats`` returns.
    """
    read = chats.select("conv_id", formatted(F.col("segments")).alias("text"), learned_text(F.col("segments")).alias("learned"))
    read = read.select("conv_id", "text", "learned", read_turns(F.col("text")).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.length("text").cast("long").alias("formatted_chars"),
    )
