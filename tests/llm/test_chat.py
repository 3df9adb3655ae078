"""Tests for conversation formatting and parsing. All turns and attachments are synthetic."""

from hashlib import sha256
from random import Random

from pyspark.sql.functions import col, lit

from forecourt.llm.chat import (
    PART_SCHEMA,
    PartVisitor,
    format_conversations,
    extract_loss_text,
    parse_turns,
    text_parts,
)
from forecourt.llm.queries import conversation_digests
from tests.llm.support import PYTHON_NODES
from tests.support import create_df, get_physical_plan


def make_text_turns(spark, turns):
    return create_df(
        spark, "conv_id bigint, turn bigint, role string, text string", turns
    )


def make_typed_turns(spark, turns):
    return spark.createDataFrame(
        turns, f"conv_id long, turn long, role string, parts array<{PART_SCHEMA}>"
    )


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "What is <image> 😀?"},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    assistant_parts = [
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "text", "text": "A cat."},
    ]
    turns = make_typed_turns(
        spark, [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)]
    )
    (block,) = format_conversations(turns).collect()
    assert block.formatted == (
        "<turn>user<says>What is <\\image> 😀?\n<image>\n<audio></turn>\n"
        "<turn>assistant<says><document>\nA cat.</turn>\n"
    )
    attachments = [
        (
            block.formatted[attachment.start : attachment.end],
            attachment.uri,
            attachment.tokens,
        )
        for attachment in block.attachments
    ]
    assert attachments == [
        ("<image>", "a.png", 6),
        ("<audio>", "b.wav", 38),
        ("<document>", "c.pdf", 512),
    ]
    assert block.attachment_tokens == 556
    assert [block.formatted[start:end] for start, end in block.loss_spans] == ["A cat."]


def test_handles_missing_and_unknown_parts_with_custom_visitor(spark):
    class FixedImageTokensVisitor(PartVisitor):
        def visit_image(self, part):
            return self.placeholder("image", part, lit(99))

    parts = [
        None,
        {"type": "video", "text": "clip"},
        {"type": "image"},
        {"type": "audio", "seconds": float("nan")},
    ]
    turns = make_typed_turns(
        spark, [(1, 0, None, None), (1, 1, "user", []), (1, 2, "user", parts)]
    )
    (block,) = format_conversations(turns, FixedImageTokensVisitor()).collect()
    assert block.formatted == (
        "<turn><says></turn>\n<turn>user<says></turn>\n<turn>user<says>\nclip\n<image>\n<audio></turn>\n"
    )
    assert [attachment.tokens for attachment in block.attachments] == [99, 25]


def test_round_trip_preserves_arbitrary_text_and_roles(spark):
    rng = Random(1)
    fragments = [
        *"<<\\\\/>\n😀\ufeff$",
        "turn>",
        "</turn>\n",
        "<turn>",
        "<says>",
        "image>",
        "assistant",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(12)))

    turns = [
        (
            *divmod(i, 4),
            rng.choice(["assistant", generate_fuzz_text()]),
            generate_fuzz_text(),
        )
        for i in range(600)
    ]
    formatted = col("formatted")
    blocks = format_conversations(
        make_text_turns(spark, turns).withColumn("parts", text_parts("text"))
    )
    parsed_df = blocks.select(
        "conv_id",
        formatted,
        parse_turns(formatted),
        extract_loss_text(formatted, col("loss_spans")),
    )
    for conv_id, text, parsed_turns, loss_text in parsed_df.collect():
        expected_turns = [
            (role, content)
            for turn_conv_id, _, role, content in turns
            if turn_conv_id == conv_id
        ]
        assert list(map(tuple, parsed_turns)) == expected_turns
        assert loss_text == "".join(
            content for role, content in expected_turns if role == "assistant"
        )
        assert (text.count("</turn>"), text.count("<image>")) == (4, 0)


def test_nulls_ties_and_duplicates_are_ordered_deterministically(spark):
    turns = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    turns += [(None, -200, None, "first"), (None, 1, "assistant", None)]
    conflicting_columns = {
        name: lit(0) for name in ("parts", "block", "turns", "pieces", "formatted")
    }
    (row,) = conversation_digests(
        make_text_turns(spark, turns).withColumns(conflicting_columns)
    ).collect()
    transcript = b"\nfirst\nassistant\n\nuser\na\nuser\na\nuser\nb\nuser\nlast\n"
    assert row[:5] == (None, 6, sha256(transcript).hexdigest(), 0, sha256().hexdigest())


def test_long_conversation_is_formatted_in_blocks(spark):
    texts = [f"line {turn}" for turn in range(1000)] + ["é" * 10**6]
    turns = make_text_turns(
        spark, [(1, turn, "assistant", text) for turn, text in enumerate(texts)]
    )
    assert (
        format_conversations(turns.withColumn("parts", text_parts("text"))).count()
        == 16
    )
    assert (
        conversation_digests(turns).first().loss_sha256
        == sha256("".join(texts).encode()).hexdigest()
    )


def test_handles_empty_input_and_plan_has_no_python_nodes(spark, sample_dir):
    assert conversation_digests(make_text_turns(spark, [])).collect() == []
    conversations = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    assert not PYTHON_NODES.search(
        get_physical_plan(conversation_digests(conversations))
    )


def test_skewed_turn_numbers_are_not_aggregated_into_one_block(spark):
    skewed_turns = [(1, 70, "assistant", f"line {i % 400}") for i in range(600)]
    unnumbered_turns = [(1, None, "assistant", "again")] * 300
    ordered_turns = [
        (1, 0, "assistant", "first"),
        (1, 1, "assistant", "second"),
        *sorted(skewed_turns),
        *unnumbered_turns,
    ]
    turns = make_text_turns(
        spark,
        [
            *unnumbered_turns,
            *skewed_turns,
            *ordered_turns[:2],
            (2, 70, "user", "apart"),
        ],
    )
    blocks = format_conversations(
        turns.withColumn("parts", text_parts("text"))
    ).collect()
    assert sorted(block.formatted.count("<turn>") for block in blocks) == [1] * 901 + [
        2
    ]
    digests = conversation_digests(turns).filter("conv_id = 1").first()
    assert digests.n_turns == len(ordered_turns)
    assert (
        digests.loss_sha256
        == sha256("".join(text for *_, text in ordered_turns).encode()).hexdigest()
    )
