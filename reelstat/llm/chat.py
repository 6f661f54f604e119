r"""Apply a chat template to conversations for training, using only Spark SQL.

A turn is a list of typed parts. A visitor flattens them in order: text is escaped, and an image,
audio clip or document becomes a placeholder, with its URI and expanded token count recorded
alongside the text. The template is

    <s>[INST]user[/INST]What is this?\n<|image|></s>[INST]assistant[/INST]A cat.</s>

A control string inside a text is escaped with an extra backslash after its first character, so no
text can end a turn or inject a placeholder. All other text is left unchanged.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.llm.documents import evaluate_once, null_to_empty
from reelstat.operators.joins import join_lookup
from reelstat.operators.ranking import running_totals
from reelstat.scratch import staged

BEGIN = "<s>"
ROLE_OPEN = "[INST]"
ROLE_CLOSE = "[/INST]"
END_OF_TURN = "</s>"
PART_SEPARATOR = "\n"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
CONTROL_STRINGS = (BEGIN, ROLE_OPEN, ROLE_CLOSE, END_OF_TURN, *PLACEHOLDERS.values())
TRAINED_ROLE = "assistant"
PIECE_CHARS = 1 << 20

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


@dataclass(frozen=True)
class PartVisitor:
    """Converts a part to its ``content`` and ``attachment``, with one method per part type.

    Subclass it to support another model's rules. A null, non-positive or implausibly large size
    falls back to the default, and a part with a null or unknown type is treated as text.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256
    default_pixels: int = 448
    default_seconds: int = 30

    def visit(self, part: Column) -> Column:
        """Flatten a struct of ``PART_FIELDS``."""
        return (
            F.when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        content = escape(null_to_empty(part["text"]))
        return F.struct(content.alias("content"), F.lit(None).alias("attachment"))

    def visit_image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            F.ceil(_size(part[dimension], self.default_pixels) / self.patch_pixels)
            for dimension in ("width", "height")
        )
        return self.placeholder("image", part, patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        num_tokens = F.ceil(
            _size(part["seconds"], self.default_seconds) * self.tokens_per_second
        )
        return self.placeholder("audio", part, num_tokens)

    def visit_document(self, part: Column) -> Column:
        return self.placeholder(
            "document", part, _size(part["pages"], 1) * self.tokens_per_page
        )

    def placeholder(self, part_type: str, part: Column, num_tokens: Column) -> Column:
        """Build the placeholder content and attachment metadata for a non-text part."""
        attachment = F.struct(
            F.lit(part_type).alias("type"),
            part["uri"].alias("uri"),
            num_tokens.cast("long").alias("tokens"),
        )
        return F.struct(
            F.lit(PLACEHOLDERS[part_type]).alias("content"),
            attachment.alias("attachment"),
        )


def text_to_parts(text: Column | str) -> Column:
    """Wrap a text in an array with a single text part."""
    text_fields = {"type": F.lit("text"), "text": null_to_empty(text)}
    null_fields = {
        name: F.lit(None).cast(data_type) for name, data_type in PART_FIELDS.items()
    }
    return F.array(
        F.struct(
            *(value.alias(name) for name, value in (null_fields | text_fields).items())
        )
    )


def format_turns(
    turns: DataFrame,
    parts: Column | str | None = None,
    visitor: PartVisitor = PartVisitor(),
) -> DataFrame:
    """Format each turn independently, without a shuffle, regardless of conversation length.

    ``parts`` is an array of ``PART_FIELDS`` structs and defaults to the row's ``text``. Returns
    ``conv_id``, ``turn``, ``role``, ``content``, ``attachments`` and the full ``formatted`` turn.
    A null role, text or parts array is treated as empty, and other columns are ignored.
    """
    parts = text_to_parts("text") if parts is None else F.coalesce(parts, F.array())
    flat_parts = F.transform(parts, lambda part: visitor.visit(part))
    segments = (
        ROLE_OPEN,
        escape(F.col("role")),
        ROLE_CLOSE,
        F.col("content"),
        END_OF_TURN,
    )
    return (
        turns.select(
            "conv_id",
            "turn",
            null_to_empty("role").alias("role"),
            flat_parts.alias("flat"),
        )
        .withColumn("content", F.array_join("flat.content", PART_SEPARATOR))
        .withColumn("attachments", F.array_compact("flat.attachment"))
        .withColumn("formatted", F.concat(*map(F.lit, segments)))
        .drop("flat")
    )


def format_conversations(
    turns: DataFrame,
    parts: Column | str | None = None,
    visitor: PartVisitor = PartVisitor(),
) -> DataFrame:
    """Concatenate the output of ``format_turns`` into one row per conversation.

    Returns ``conv_id``, ``formatted``, ``loss_spans`` (zero-based, end-exclusive character ranges
    of the assistant content to train on), ``attachments`` in placeholder order, and their total
    token count, ``attachment_tokens``.

    Turns are ordered by ``turn`` (nulls last), then by role and content. Duplicate rows are kept as
    separate turns, and rows with a null ``conv_id`` form one conversation. Each conversation must
    fit in a single row; use ``format_conversation_chunks`` if one may be too long.
    """
    return _concat_turns(format_turns(turns, parts, visitor), ["conv_id"], F.lit(BEGIN))


def format_conversation_chunks(
    turns: DataFrame,
    parts: Column | str | None = None,
    visitor: PartVisitor = PartVisitor(),
    piece_chars: int = PIECE_CHARS,
) -> DataFrame:
    """Format conversations in chunks of whole turns, so no task holds an entire long conversation.

    Each turn is assigned to the chunk in which it starts. Chunks are numbered from 0 in the
    ``piece`` column and cover ``piece_chars`` characters each, exceeding that by at most one turn.
    Concatenating the texts and attachments in ``piece`` order reproduces those of
    ``format_conversations``, and nulls, ties and duplicate rows are handled the same way.
    ``loss_spans`` are relative to the start of their chunk. Chunk boundaries do not depend on
    partitioning. Long conversations are range-partitioned for sorting, even if many turns tie.
    """
    if piece_chars < 1:
        raise ValueError("A piece has at least one character.")
    formatted_df = format_turns(turns, parts, visitor).withColumn(
        "chars", F.length("formatted")
    )
    sizes_df = formatted_df.groupBy("conv_id").agg(F.sum("chars").alias("chars"))
    long_ids_df = staged(
        sizes_df.filter(F.col("chars") > piece_chars).select("conv_id")
    )
    short_df = join_lookup(
        formatted_df, long_ids_df, ["conv_id"], "left_anti"
    ).withColumn("piece", F.lit(0))
    long_df = (
        join_lookup(formatted_df, long_ids_df, ["conv_id"], "left_semi")
        .transform(running_totals, ["conv_id"], _turn_sort_order(), "chars", "through")
        .withColumn("piece", F.expr(f"(through - chars) div {piece_chars}"))
        .drop("through")
    )
    prefix = F.when(F.col("piece") == 0, BEGIN).otherwise("")
    return _concat_turns(long_df.unionByName(short_df), ["conv_id", "piece"], prefix)


def _turn_sort_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), *map(F.asc, ("role", "content", "attachments"))]


def _concat_turns(
    formatted_df: DataFrame, keys: list[str], prefix: Column
) -> DataFrame:
    """Concatenate each group's formatted turns into one row, starting with ``prefix``."""
    running_window = Window.partitionBy(keys).orderBy(_turn_sort_order())
    running_window = running_window.rowsBetween(Window.unboundedPreceding, 0)
    content_end = (
        F.length(prefix)
        + F.sum(F.length("formatted")).over(running_window)
        - len(END_OF_TURN)
    )
    span = F.struct((F.col("end") - F.length("content")).alias("start"), "end")
    loss_span = F.when(F.col("role") == TRAINED_ROLE, span)
    turn_struct = F.struct("end", "formatted", "attachments", loss_span.alias("loss"))
    attachments = F.flatten("turns.attachments")
    total_tokens = F.aggregate(
        attachments["tokens"], F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return (
        formatted_df.withColumn("end", content_end)
        .groupBy(keys)
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
        .select(
            *keys,
            F.concat(prefix, F.array_join("turns.formatted", "")).alias("formatted"),
            F.array_compact("turns.loss").alias("loss_spans"),
            attachments.alias("attachments"),
            total_tokens.alias("attachment_tokens"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (``role``, ``text``) structs."""

    def parse(turn: Column) -> Column:
        role = F.substring_index(F.substring_index(turn, ROLE_CLOSE, 1), ROLE_OPEN, -1)
        text = F.substring_index(turn, ROLE_CLOSE, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(END_OF_TURN)), ""), parse
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_span(utf32: Column, span: Column) -> Column:
        # Include the preceding character so a leading U+FEFF is not read as a byte order mark.
        span_bytes = F.substr(
            utf32, 4 * span["start"] - 3, 4 * (span["end"] - span["start"] + 1)
        )
        return unescape(F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2)))

    def concat_spans(utf32: Column) -> Column:
        return F.array_join(
            F.transform(loss_spans, lambda span: extract_span(utf32, span)), ""
        )

    # UTF-32 is fixed-width, so a span can be located without scanning the preceding text.
    return evaluate_once(F.encode(formatted, "UTF-32"), concat_spans)


def escape(text: Column) -> Column:
    """Escape the control strings in a text, including those that are already escaped."""
    return F.regexp_replace(text, _control_start_pattern(r"\\*+"), r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    escaped_start = _control_start_pattern(r"\\++")
    return F.regexp_replace(text, rf"({escaped_start})\\", "$1")


def _control_start_pattern(escape_pattern: str) -> str:
    """Build a regex matching a control string's first character if ``escape_pattern`` follows."""
    return "|".join(
        f"{re.escape(s[0])}(?={escape_pattern}{re.escape(s[1:])})"
        for s in CONTROL_STRINGS
    )


def _size(value: Column, default: int) -> Column:
    return F.when((value > 0) & (value < 1e7), value.cast("double")).otherwise(default)
