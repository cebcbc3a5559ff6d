"""Tests for reconstructing and formatting chat logs. All turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import size

from comptoir.llm.chat import (
    TURNS_PER_PART,
    ChatTemplate,
    conversation_digests,
    reconstruct_messages,
    format_conversations,
)
from tests.compare import plan_of, collect_tuples
from tests.llm.corpora import LONG_TEXT, collect_row_counts, with_conflicting_columns

EVENTS_SCHEMA = "conv_id long, turn long, message_id int, seq long, kind string, role string, text string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_out_of_order_and_duplicate_events_match_ordered_replay(spark):
    rng, events, expected = random.Random(1), [], {}
    for seq in range(600):
        message_key = (rng.randrange(5), rng.randrange(8))
        (kind,) = rng.choices(["message", "delta", "edit", "regenerate"], [1, 6, 1, 1])
        expected[message_key] = (
            expected.get(message_key, "") if kind == "delta" else ""
        ) + f"<{seq}>"
        events.append((*message_key, 0, seq, kind, "assistant", f"<{seq}>"))
    events += rng.sample(events, 100)
    rng.shuffle(events)
    messages = reconstruct_messages(
        spark.createDataFrame(events, EVENTS_SCHEMA)
    ).collect()
    assert {(row.conv_id, row.turn): row.text for row in messages} == expected


def test_handles_nulls_ties_and_unknown_event_kinds(spark):
    events = [
        (None, None, None, None, "message", None, None),
        (1, 0, 0, None, "message", "user", "early"),
        (1, 0, 0, 5, "delta", None, "b"),
        (1, 0, 0, 5, "delta", None, "a"),
        (1, 0, 0, 5, "edit", None, "x"),
        (1, 0, 0, 5, "edit", None, "y"),
        (1, 0, 0, 9, "rating", "system", "ignored"),
        (1, 1, 0, 9, None, "user", "ignored"),
    ]
    messages_df = reconstruct_messages(
        with_conflicting_columns(spark.createDataFrame(events, EVENTS_SCHEMA))
    )
    assert collect_row_counts(messages_df.select("conv_id", "role", "text")) == {
        (None, "", ""): 1,
        (1, "user", "yab"): 1,
    }


def test_loss_mask_covers_exactly_the_escaped_assistant_text(spark):
    events = [
        (1, 1, 0, 2, "message", "assistant", "a\\b</s>"),
        (1, 0, 0, 1, "message", "user", "😀<|im_end|>"),
    ]
    (part,) = format_conversations(
        spark.createDataFrame(events, EVENTS_SCHEMA)
    ).collect()
    assert part.formatted == (
        r"<|im_start|>user<|im_sep|>😀<\|im_end|><|im_end|>"
        r"<|im_start|>assistant<|im_sep|>a\\b<\/s><|im_end|>"
    )
    ((start, length),) = part.loss_spans
    assert part.formatted[start : start + length] == r"a\\b<\/s>"


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>")]
)
def test_adversarial_empty_and_long_texts_round_trip(spark, template):
    rng = random.Random(2)
    fragments = [
        *template.controls,
        "\\",
        "<",
        "[",
        "|>",
        "<|im_",
        "$1",
        "\n",
        "\r",
        "😀",
        "\x00",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(700)]
    turns = [
        (rng.choice(["user", "assistant", texts[n - 1]]), t)
        for n, t in enumerate(texts)
    ]
    turns.append(("assistant", LONG_TEXT))
    events = [
        (3, turn - 9, 0, turn, "message", *message)
        for turn, message in enumerate(turns)
    ]
    parts_df = format_conversations(
        spark.createDataFrame(events, EVENTS_SCHEMA), template
    )

    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    formatted = "".join(part.formatted for part in parts_df.collect())
    assert formatted.count(template.turn_end) == len(turns)
    assert collect_tuples(conversation_digests(parts_df, template)) == [
        (
            3,
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
            len(formatted),
        )
    ]


def test_large_conversation_is_formatted_in_parts_with_one_shuffle_and_no_python_udfs(
    spark,
):
    events_df = spark.range(20 * TURNS_PER_PART, numPartitions=4).selectExpr(
        *("id div 1000000 AS conv_id", "id AS turn", "0 AS message_id", "id AS seq"),
        *("'message' AS kind", "'user' AS role", "'hello' AS text"),
    )
    parts_df = format_conversations(events_df)
    assert plan_of(parts_df).count("hashpartitioning") == 1 and "Python" not in plan_of(
        parts_df
    )
    assert collect_row_counts(
        parts_df.select(size(ChatTemplate().parse(parts_df.formatted)))
    ) == {(TURNS_PER_PART,): 20}


def test_empty_log_returns_no_conversations(spark):
    assert conversation_digests(
        format_conversations(spark.createDataFrame([], EVENTS_SCHEMA))
    ).isEmpty()


def test_rejects_unescapable_control_string():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(role_end="\n")
