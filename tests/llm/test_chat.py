"""Tests for chat formatting. All chat turns here are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskweave.llm.chat import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    format_chats,
    summarize_formatted_chats,
)
from tests.llm.corpus import make_df, uses_python_udf, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
# A trailing "#" is ambiguous next to the closing marker, so escaping only whole markers is not enough here.
HASH_DELIMITED_TEMPLATE = ChatTemplate(
    {"user": ("<u>", "###"), "assistant": ("<a>", "###")}, other=("<o>", "###")
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def compute_digests(turns: list[tuple]) -> dict:
    chats = defaultdict(list)
    for conv_id, turn, role, text in turns:
        chats[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, chat in chats.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(chat))
        loss_text = "".join(
            text for *_, role, text in sorted(chat) if role == "assistant"
        )
        digests[conv_id] = (
            len(chat),
            sha256(full_text),
            len(loss_text),
            sha256(loss_text),
        )
    return digests


def test_plain_chat_is_not_escaped_and_loss_spans_cover_assistant_turns(spark):
    turns = [
        (1, 2, "assistant", "é😀 [1] <b>"),
        (1, 0, "system", "Brief."),
        (1, 1, "user", "Hi"),
        (1, 3, "tool", "7"),
    ]
    chat = format_chats(make_df(spark, turns, TURN_SCHEMA)).first()
    assert (
        chat.formatted
        == "<<SYS>>Brief.<</SYS>>[INST]Hi[/INST]<s>é😀 [1] <b></s>[TURN]tool\n7[/TURN]"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [
        "é😀 [1] <b>"
    ]
    assert chat.n_escaped == 0


def test_escapes_only_content_that_conflicts_with_markers(spark):
    turns = [(1, 0, "user", "a[0]<b </s>[INST] ok"), (1, 1, "assistant", r"C:\new")]
    chat = format_chats(make_df(spark, turns, TURN_SCHEMA)).first()
    assert [
        chat.formatted.count(marker)
        for marker in ("[INST]", "</s>", "a[0]<b", r"C:\new")
    ] == [1, 1, 1, 1]
    assert chat.n_escaped == 1


@pytest.mark.parametrize("template", [INSTRUCT_TEMPLATE, HASH_DELIMITED_TEMPLATE])
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.markers,
        *"\\\n<[#/>é😀$ ",
        "u003c",
        "u005c",
        "u000a",
        "u005b",
        "u0023",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    def random_role() -> str | None:
        return rng.choice(
            ["user", "assistant", "assistant", "system", None, random_text()]
        )

    turns = [
        (
            rng.choice([*range(80), None]),
            rng.choice([*range(9), None]),
            random_role(),
            random_text(),
        )
        for _ in range(900)
    ]
    turns += [
        *turns[:20],
        (3, 1, "assistant", None),
        (99, 0, "assistant", "long </s>" * 100_000),
    ]
    turns_df = with_conflicting_columns(
        make_df(spark, turns, TURN_SCHEMA), "part", "body", "end", "formatted"
    )
    summaries = summarize_formatted_chats(
        format_chats(turns_df, template), template
    ).collect()
    assert {row[0]: row[1:5] for row in summaries} == compute_digests(turns)


def test_splits_only_oversized_conversations(spark, as_if_large):
    turns = [
        (None, 10 * turn or None, "assistant", f"{turn:084}") for turn in range(250)
    ]
    turns += [(2, 10**15 * turn, "user", "short") for turn in range(3)]
    chats_df = format_chats(make_df(spark, turns, TURN_SCHEMA), part_bytes=10_000)
    *parts, short_chat = chats_df.orderBy("conv_id", "part").collect()
    assert [len(part.loss_spans) for part in parts] == pytest.approx(
        [83] * 3, abs=1
    ) and short_chat.n_parts == 1
    unsplit_chat = format_chats(make_df(spark, turns[:250], TURN_SCHEMA)).first()
    assert "".join(part.formatted for part in parts) == unsplit_chat.formatted
    assert {
        row[0]: row[1:5] for row in summarize_formatted_chats(chats_df).collect()
    } == compute_digests(turns)


def test_part_size_is_bounded_with_duplicate_null_or_sparse_turn_numbers(
    spark, as_if_large
):
    turns = [
        (1, turn_number, "assistant", f"{turn:<84}")
        for turn_number in (3, None)
        for turn in range(60)
    ]
    turns += [
        (1, 5, role, f"{turn:084}")
        for role in ("user", "r" * 70 + "a", "r" * 70 + "b")
        for turn in range(20)
    ]
    turns += [(1, 4, "assistant", "x" * 84)] * 59 + [(1, 10**15, "user", "y" * 84)]
    chats_df = format_chats(make_df(spark, turns, TURN_SCHEMA), part_bytes=2_000)
    part_sizes = [
        size
        for (size,) in chats_df.select(
            F.size(INSTRUCT_TEMPLATE.parse(F.col("formatted")))
        ).collect()
    ]
    assert part_sizes == pytest.approx([20] * 12, abs=1)
    assert {
        row[0]: row[1:5] for row in summarize_formatted_chats(chats_df).collect()
    } == compute_digests(turns)


def test_parse_returns_null_for_malformed_chats(spark):
    malformed = [
        "x<s>a</s>",
        "<s>a</s>x",
        "<s>a",
        "<s>a[/INST]",
        "</s>a<s>",
        "<s><s>a</s></s>",
        "[TURN]no role[/TURN]",
    ]
    parsed_df = make_df(spark, [(text,) for text in malformed], "text string").select(
        INSTRUCT_TEMPLATE.parse(F.col("text"))
    )
    assert [turns for (turns,) in parsed_df.collect()] == [None] * len(malformed)


@pytest.mark.parametrize("user", [("<o>", "</u>"), ("<o>>", "</u>"), ("user:", "</u>")])
def test_rejects_ambiguous_template(user):
    with pytest.raises(ValueError):
        ChatTemplate({"user": user}, other=("<o>", "</o>"))


def test_empty_input_returns_no_chats_and_uses_no_python_udf(spark):
    summary_df = summarize_formatted_chats(
        format_chats(make_df(spark, [], TURN_SCHEMA))
    )
    assert summary_df.isEmpty() and not uses_python_udf(summary_df)
