import random
import re

from pyspark.sql import functions as F

from reelstat.frames import create_local_df
from reelstat.llm.chat import (
    CONTROL_STRINGS,
    PART_FIELDS,
    PartVisitor,
    format_conversations,
    format_conversation_chunks,
    format_turns,
    extract_loss_text,
    parse_turns,
)
from reelstat.llm.tables import read_table
from tests.compare import get_final_plan
from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns

# All conversation turns in this file are synthetic test data.
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
PART_FIELDS_DDL = ", ".join(f"{name}: {dtype}" for name, dtype in PART_FIELDS.items())
MULTIPART_TURN_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_FIELDS_DDL}>>"
)


def collect_formatted_conversations(spark, rows):
    turns_df = with_conflicting_columns(
        create_local_df(spark, rows, TURN_SCHEMA), "formatted", "end", "content"
    )
    formatted_col = F.col("formatted")
    columns = (
        "conv_id",
        parse_turns(formatted_col),
        extract_loss_text(formatted_col, F.col("loss_spans")),
    )
    return {
        row[0]: row[1:]
        for row in format_conversations(turns_df).select(*columns).collect()
    }


def test_formats_parts_as_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "See <|image|>"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    rows = [
        (1, 2, "user", [{"type": "document", "uri": "c.pdf", "pages": 2}]),
        (1, 0, "user", user_parts),
        (
            1,
            1,
            "assistant",
            [{"type": "text", "text": "</"}, {"type": "text", "text": "s>"}],
        ),
    ]
    (result,) = format_conversations(
        create_local_df(spark, rows, MULTIPART_TURN_SCHEMA), "parts"
    ).collect()
    assert result.formatted == (
        "<s>[INST]user[/INST]See <\\|image|>\n<|image|>\n<|audio|></s>"
        "[INST]assistant[/INST]</\ns></s>[INST]user[/INST]<|document|></s>"
    )
    attachments = [
        ("image", "a.png", 3),
        ("audio", "b.wav", 38),
        ("document", "c.pdf", 512),
    ]
    assert (result.attachments, result.attachment_tokens) == (attachments, 553)
    assert [result.formatted[start:end] for start, end in result.loss_spans] == [
        "</\ns>"
    ]


def test_incomplete_parts_use_defaults_and_visitor_can_be_overridden(spark):
    class FixedTokenCountVisitor(PartVisitor):
        def visit_document(self, part):
            return self.placeholder("document", part, F.lit(7))

    parts = [{"type": "image", "width": -1}, {"type": "audio", "seconds": float("nan")}]
    parts += [{"type": "document"}, {"type": "video", "text": "x"}, None]
    turns_df = create_local_df(
        spark, [(1, 0, "user", parts), (1, 1, None, None)], MULTIPART_TURN_SCHEMA
    )
    first, second = format_turns(turns_df, "parts", FixedTokenCountVisitor()).collect()
    assert first.content == "<|image|>\n<|audio|>\n<|document|>\nx\n"
    assert [attachment.tokens for attachment in first.attachments] == [256, 750, 7]
    assert (second.formatted, second.attachments) == ("[INST][/INST]</s>", [])


def test_round_trip_preserves_arbitrary_roles_and_texts(spark):
    rng = random.Random(0)
    fragments = [
        *CONTROL_STRINGS,
        *(s[1:] for s in CONTROL_STRINGS),
        *"<[\\\\\n$ é🙂\ufeff",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    conversations = [
        [
            (rng.choice(["assistant", generate_text()]), generate_text())
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    conversations.append(
        [
            ("assistant", text or "")
            for text in [*EDGE_CASE_TEXTS, generate_prose(1, 100_000)]
        ]
    )
    conversations.append(
        [("assistant", f"Turn {number} of very many.") for number in range(30_000)]
    )
    rows = [
        (n, i, *turn)
        for n, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    assert collect_formatted_conversations(spark, rows) == {
        n: (turns, "".join(text for role, text in turns if role == "assistant"))
        for n, turns in enumerate(conversations)
    }


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(None, 0, "assistant", "x")] * 2
    assert collect_formatted_conversations(spark, rows) == {
        1: ([("", ""), ("user", "a"), ("user", "b"), ("user", "last")], ""),
        None: ([("assistant", "x")] * 2, "xx"),
    }
    assert collect_formatted_conversations(spark, []) == {}


def test_chunks_are_bounded_and_concatenate_to_full_conversation(spark):
    rows = [
        (1, n % 3 or None, ("user", "assistant")[n % 2], f"é</s>{n % 7}")
        for n in range(600)
    ]
    rows += [(None, 0, "assistant", "Again.")] * 100 + [
        (2, 0, None, None),
        (2, 1, "user", ""),
    ]
    rows += [(3, 0, "assistant", "a" * 2000), (3, 1, "user", "Thanks.")]
    turns_df = with_conflicting_columns(
        create_local_df(spark, rows, TURN_SCHEMA).coalesce(3), "piece", "chars"
    )
    loss_col = extract_loss_text(F.col("formatted"), F.col("loss_spans"))
    chunks_df = format_conversation_chunks(turns_df, piece_chars=500).withColumn(
        "loss", loss_col
    )
    chunks = sorted(chunks_df.collect(), key=lambda row: row.piece)
    for conversation in (
        format_conversations(turns_df).withColumn("loss", loss_col).collect()
    ):
        conversation_chunks = [
            row for row in chunks if row.conv_id == conversation.conv_id
        ]
        assert (
            "".join(row.formatted for row in conversation_chunks)
            == conversation.formatted
        )
        assert "".join(row.loss for row in conversation_chunks) == conversation.loss
    assert max(len(row.formatted) for row in chunks if row.conv_id != 3) < 550
    assert sorted(row[:2] for row in chunks if row.conv_id in (2, 3)) == [
        (2, 0),
        (3, 0),
        (3, 4),
    ]
    assert not re.search("Python|Arrow", get_final_plan(chunks_df))
    assert (
        format_conversation_chunks(create_local_df(spark, [], TURN_SCHEMA)).collect()
        == []
    )


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, small_data):
    plan = get_final_plan(
        format_conversations(read_table(spark, small_data, "conversations"))
    )
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow", plan)
