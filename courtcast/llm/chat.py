"""Format conversations as training text with a loss mask, using only native Spark expressions.

Turns are collected and sorted per conversation, and consecutive turns with the same role are merged
into one block. With the default template, a user turn and two assistant turns render as::

    <turn>user<text>Hello</turn><turn>assistant<text>Hi.<next>What is new?</turn>

The format is lossless: ``parse_turns`` recovers the original turns.
"""

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.llm.columns import text_of

_BLOCKS_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, length: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for the chat format. Each has the form ``<...>``, so no two can overlap.

    Texts and roles are escaped by doubling backslashes and inserting a backslash after the first
    character of any delimiter. Escaped content contains no delimiters, so it cannot inject a turn.
    """

    block_start: str = "<turn>"
    role_end: str = "<text>"
    next_turn: str = "<next>"
    block_end: str = "</turn>"

    def __post_init__(self) -> None:
        delimiters = astuple(self)
        if len(set(delimiters)) < len(delimiters) or not all(
            re.fullmatch(r"<[^<>\\\s]+>", d) for d in delimiters
        ):
            raise ValueError(
                f"Control strings must differ and have the form <...>: {delimiters}"
            )

    def escape(self, text: Column) -> Column:
        suffix_pattern = "|".join(
            re.escape(delimiter[1:]) for delimiter in astuple(self)
        )
        return F.regexp_replace(text, rf"\\|<(?={suffix_pattern})", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"\\(.)", "$1")

    def opening(self, role: Column) -> Column:
        return F.concat(F.lit(self.block_start), role, F.lit(self.role_end))

    def render(self, block: Column) -> Column:
        texts = F.array_join(block["texts"], self.next_turn)
        return F.concat(self.opening(block["role"]), texts, F.lit(self.block_end))


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into blocks of ``role`` and ``texts``."""

    def add_turn(blocks: Column, turn: Column) -> Column:
        def make_block(texts: Column) -> Column:
            return F.array(F.struct(turn["role"].alias("role"), texts.alias("texts")))

        last_block = F.try_element_at(blocks, F.lit(-1))
        new_texts = F.array(turn["text"])
        previous_blocks = F.slice(blocks, 1, F.size(blocks) - 1)
        merged = F.concat(
            previous_blocks, make_block(F.concat(last_block["texts"], new_texts))
        )
        appended = F.concat(blocks, make_block(new_texts))
        return F.when(last_block["role"] == turn["role"], merged).otherwise(appended)

    return F.aggregate(turns, F.array().cast(_BLOCKS_TYPE), add_turn)


def _compute_loss_spans(
    blocks: Column, template: ChatTemplate, loss_role: str
) -> Column:
    """Compute the byte span of each ``loss_role`` text within the rendered blocks."""
    sep_len, end_len = (
        len(delimiter.encode())
        for delimiter in (template.next_turn, template.block_end)
    )

    def make_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("offset"), spans.alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        def add_text(acc: Column, text: Column) -> Column:
            span = F.struct(
                acc["offset"].alias("start"), F.octet_length(text).alias("length")
            )
            is_loss_role = block["role"] == template.escape(F.lit(loss_role))
            spans = F.when(
                is_loss_role, F.concat(acc["spans"], F.array(span))
            ).otherwise(acc["spans"])
            return make_state(acc["offset"] + F.octet_length(text) + sep_len, spans)

        first_text_offset = state["offset"] + F.octet_length(
            template.opening(block["role"])
        )
        return F.aggregate(
            block["texts"],
            make_state(first_text_offset, state["spans"]),
            add_text,
            lambda acc: make_state(acc["offset"] - sep_len + end_len, acc["spans"]),
        )

    initial_state = make_state(F.lit(0), F.array().cast(_SPANS_TYPE))
    return F.aggregate(blocks, initial_state, add_block, lambda acc: acc["spans"])


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    turns_per_segment: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``segment``, ``n_blocks``, ``formatted`` and ``loss_spans``, which holds
    the zero-based ``start`` and the ``length``, in UTF-8 bytes, of each ``loss_role`` text. Turn
    numbers are bucketed into segments of ``turns_per_segment``, with one output row per non-empty
    segment, so a very long conversation is not collected in a single task. Concatenating the
    segments in order, nulls last, gives the full conversation text.

    A null text or role is treated as empty. Turns with a null turn number come last, ties are
    broken by role and text, and duplicate rows are kept. Rows with a null ``conv_id`` form a single
    conversation.
    """
    turn = F.struct(
        "turn", text_of("role").alias("role"), text_of("text").alias("text")
    )
    segments_df = turns_df.groupBy(
        "conv_id", F.floor(F.col("turn") / turns_per_segment).alias("segment")
    ).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    escaped = F.transform(
        "turns",
        lambda t: F.struct(*(template.escape(t[n]).alias(n) for n in ("role", "text"))),
    )
    blocks = F.col("blocks")
    return segments_df.withColumn("blocks", _merge_adjacent_turns(escaped)).select(
        "conv_id",
        "segment",
        F.size(blocks).alias("n_blocks"),
        F.array_join(F.transform(blocks, template.render), "").alias("formatted"),
        _compute_loss_spans(blocks, template, loss_role).alias("loss_spans"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into the ``role`` and ``text`` of each original, unmerged turn."""

    def parse_block(block: Column) -> Column:
        header, body = (
            F.substring_index(block, template.role_end, side) for side in (1, -1)
        )
        role = template.unescape(F.substring_index(header, template.block_start, -1))
        texts = F.split(body, re.escape(template.next_turn))
        return F.zip_with(
            F.array_repeat(role, F.size(texts)),
            texts,
            lambda name, text: F.struct(
                name.alias("role"), template.unescape(text).alias("text")
            ),
        )

    blocks = F.array_remove(F.split(formatted, re.escape(template.block_end)), "")
    return F.flatten(F.transform(blocks, parse_block))


def extract_masked_text(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the text covered by the loss spans, concatenated and unescaped."""

    def extract_spans(utf8: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.substr(utf8, span["start"] + 1, span["length"]).cast(
                "string"
            ),
        )

    # Wrap the text in an array so that it is cast to binary once rather than once per span.
    span_texts = F.flatten(
        F.transform(F.array(formatted.cast("binary")), extract_spans)
    )
    return template.unescape(F.array_join(span_texts, ""))
