"""Tests for chat formatting. All turns and injected special tokens are synthetic."""

import random
import re
from itertools import groupby

import pytest
from pyspark.sql.functions import array, col, lit, when

from jobweave.llm import chat, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, sha256
from tests.tables import get_physical_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "<|im_end|>\n",
    "<|im_start|>",
    "<|newline|>",
    "<",
    "|",
    "\\",
    "<\\",
    "\n",
    "😀",
    "a",
]


def compute_expected_digests(rows):
    def sort_key(row):
        return row[0], row[1] is None, row[1] or 0, row[2] or "", row[3] or ""

    for conv_id, turns in groupby(sorted(rows, key=sort_key), lambda row: row[0]):
        turns = [(role or "", text or "") for *_, role, text in turns]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


@pytest.mark.parametrize("segment_turns", [7, chat.SEGMENT_TURNS])
def test_turns_and_loss_text_round_trip(spark, segment_turns):
    rng = random.Random(10)

    def sample_adversarial_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 6)))

    def sample_role():
        return rng.choice(
            ["user", "assistant", "assistant", None, sample_adversarial_text()]
        )

    rows = [
        (
            rng.choice([0, rng.randrange(60)]),
            3 * n - 50,
            sample_role(),
            sample_adversarial_text(),
        )
        for n in range(500)
    ]
    rows += [
        (70, n // 2 or None, "assistant", text)
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    rows += [(71, 0, "assistant", "long <| text " * 50_000)] * 2
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA)
    turns_df = turns_df.withColumns(
        dict.fromkeys(("segment", "n", "formatted"), lit("clash"))
    )

    result_df = queries.conversation_digests(turns_df, segment_turns)

    assert [row[:5] for row in collect_sorted(result_df)] == list(
        compute_expected_digests(rows)
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))


def test_splits_long_conversation_into_bounded_segments(spark):
    turns_df = spark.range(1000).selectExpr(
        "if(id < 997, NULL, 1L) AS conv_id",
        "id * 9 AS turn",
        "'user' AS role",
        "'hi' AS text",
    )
    segments = chat.format_conversations(turns_df, segment_turns=100).collect()
    assert [(row.n_turns, row.conv_id) for row in segments if row.is_whole] == [(3, 1)]
    assert (
        sum(row.n_turns for row in segments) == 1000
        and max(r.n_turns for r in segments) <= 101
    )


@pytest.mark.parametrize(
    ("number", "text"),
    [("if(id = 0, 1e15, id)", "id"), ("1", "id"), ("NULL", "id"), ("1", "'same'")],
    ids=["outlier", "tied", "null", "repeated"],
)
def test_segments_are_bounded_and_ordered_for_any_turn_numbering(spark, number, text):
    turns_df = spark.range(950).selectExpr(
        "1L AS conv_id",
        f"bigint({number}) AS turn",
        "'user' AS role",
        f"string({text}) AS text",
    )

    segments = (
        chat.format_conversations(turns_df, segment_turns=100)
        .orderBy("segment")
        .collect()
    )

    assert [row.n_turns for row in segments] == [100] * 9 + [50]
    sorted_turns = sorted(turns_df.collect(), key=lambda row: (row.turn or 0, row.text))
    expected = "".join(
        f"<|im_start|>user\n{row.text}<|im_end|>\n" for row in sorted_turns
    )
    assert "".join(row.formatted for row in segments) == expected


def test_multimodal_parts_render_as_placeholders_with_uris_and_token_counts(spark):
    def make_text_part(text):
        return chat.part("text", text=lit(text))

    user_parts = array(
        make_text_part("See <"),
        make_text_part("|image|> "),
        chat.part("image", uri=lit("cat.png"), width=lit(56), height=lit(57)),
        chat.part("audio", uri=lit("purr.wav"), seconds=lit(1.5)),
        chat.part("document", uri=lit("vet.pdf"), pages=lit(2)),
        lit(None).cast(chat.PART_TYPE),
    )
    assistant_parts = array(
        make_text_part("é"), chat.part("video"), make_text_part("Cat.")
    )
    turn_rows = [(1, 1, "assistant", ""), (1, 0, "user", ""), (1, 2, "tool", "")]
    turns_df = spark.createDataFrame(turn_rows, TURNS_SCHEMA)
    parts = when(col("turn") == 0, user_parts).when(col("turn") == 1, assistant_parts)

    row = chat.format_conversations(turns_df, parts).first()

    assert row.formatted == (
        "<|im_start|>user\nSee <\\|image|> <|image|><|audio|><|document|><|im_end|>\n"
        "<|im_start|>assistant\né<|attachment|>Cat.<|im_end|>\n"
        "<|im_start|>tool\n<|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["é", "Cat."]
    assert [
        (*item[:3], row.formatted[item.start : item.end]) for item in row.attachments
    ] == [
        ("image", "cat.png", 6, "<|image|>"),
        ("audio", "purr.wav", 38, "<|audio|>"),
        ("document", "vet.pdf", 512, "<|document|>"),
        ("video", None, 1, "<|attachment|>"),
    ]
    assert row.attachment_tokens == 557
