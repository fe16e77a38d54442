"""Tests for chat formatting and parsing. All chat turns are synthetic."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtcast.llm import jobs
from courtcast.llm.chat import (
    ChatTemplate,
    format_chats,
    extract_masked_text,
    parse_turns,
)
from tests.comparing import collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PIPE_TEMPLATE = ChatTemplate("<|start|>", "<|sep|>", "<|é|>", "<|end|>")


def parse_formatted_chats(formatted_df, template=ChatTemplate()) -> list[tuple]:
    text = F.col("formatted")
    spans = F.col("loss_spans")
    parsed_cols = parse_turns(text, template), extract_masked_text(
        text, spans, template
    )
    return collect_sorted_rows(formatted_df.select("conv_id", "segment", *parsed_cols))


def test_merges_consecutive_same_role_turns_into_one_block(spark):
    turns = [
        (1, 2, "assistant", "Yes?"),
        (1, 0, "user", r"é\<turn>"),
        (1, 1, "assistant", "Hi"),
    ]
    (chat,) = format_chats(spark.createDataFrame(turns, TURNS_SCHEMA)).collect()
    assert chat.formatted == (
        r"<turn>user<text>é\\<\turn></turn><turn>assistant<text>Hi<next>Yes?</turn>"
    )
    assert chat.n_blocks == 2
    masked = [
        chat.formatted.encode()[start : start + length]
        for start, length in chat.loss_spans
    ]
    assert masked == [b"Hi", b"Yes?"]


@pytest.mark.parametrize("template", [ChatTemplate(), PIPE_TEMPLATE])
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = np.random.default_rng(0)
    markers = list(vars(template).values())
    fragments = [
        *markers,
        *(marker[1:] for marker in markers),
        "<",
        ">",
        "\\",
        "\n",
        "\r",
        "$1",
        "🙂",
        "",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choice(fragments, rng.integers(6)))

    def make_random_role() -> str:
        return str(rng.choice(["assistant", "user", make_adversarial_text()]))

    chats = [
        [(make_random_role(), make_adversarial_text()) for _ in range(1 + n % 7)]
        for n in range(300)
    ]
    rows = [
        (n, turn, *message)
        for n, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    formatted_df = format_chats(
        spark.createDataFrame(rows[::-1], TURNS_SCHEMA), template
    )
    assert parse_formatted_chats(formatted_df, template) == [
        (n, 0, chat, "".join(text for role, text in chat if role == "assistant"))
        for n, chat in enumerate(chats)
    ]


def test_handles_edge_case_rows(spark):
    long_text = "long " * 400_000
    rows = [(1, None, "user", "last"), *((1, 0, "user", text) for text in "baa")]
    rows += [(1, 5, None, None), (None, 0, "assistant", long_text)]
    turns = spark.createDataFrame(rows, TURNS_SCHEMA)
    turns = turns.withColumns(
        dict.fromkeys(["turns", "segment", "formatted"], F.lit("clash"))
    )
    assert parse_formatted_chats(format_chats(turns)) == [
        (None, 0, [("assistant", long_text)], long_text),
        (1, None, [("user", "last")], ""),
        (1, 0, [("user", "a"), ("user", "a"), ("user", "b"), ("", "")], ""),
    ]
    assert format_chats(turns.limit(0)).isEmpty()


def test_long_conversation_is_segmented_and_digest_covers_all_segments(spark):
    messages = [
        (["user", "assistant", "assistant"][n % 3], f"é{n}") for n in range(3001)
    ]
    rows = [
        (7, n if n < 3000 else None, *message) for n, message in enumerate(messages)
    ]
    turns = spark.createDataFrame(rows, TURNS_SCHEMA)
    assert format_chats(turns).count() == 4

    transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
    loss_text = "".join(text for role, text in messages if role == "assistant")
    digests = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    assert jobs.chat_digests(turns).first()[:5] == (
        7,
        3001,
        digests[0],
        len(loss_text),
        digests[1],
    )


def test_physical_plan_has_no_python_udfs(spark, small_dir):
    digests = jobs.chat_digests(jobs.read_table(spark, small_dir, "conversations"))
    plan = digests._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))


def test_rejects_control_strings_that_could_overlap():
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(block_start="### ")
