"""Round-trip tests for chat formatting. All conversation turns are synthetic."""

from itertools import product

from pyspark.sql import functions as F

from hearthline.llm.chat import (
    CONTROL_STRINGS,
    PARTS_TYPE,
    escape_control_strings,
    format_conversations,
    parse_turns,
    extract_trained_texts,
    unescape_control_strings,
)
from hearthline.operators.frames import literal_frame
from tests.llm.corpora import with_conflicting_columns


def formatted(spark, rows, content_schema="text string", **options):
    turns_df = with_conflicting_columns(
        literal_frame(
            spark, rows, f"conv_id long, turn long, role string, {content_schema}"
        )
    )
    result_df = format_conversations(
        turns_df.withColumn("segment", F.lit("clash")).repartition(3), **options
    )
    parsed_columns = {
        "turns": parse_turns(result_df.text),
        "trained": extract_trained_texts(result_df.text, result_df.loss_spans),
    }
    return (
        result_df.withColumns(parsed_columns)
        .orderBy("conv_id", F.asc_nulls_last("segment"))
        .collect()
    )


def test_typed_parts_become_numbered_placeholders_with_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "Compare 😀"},
        {"type": "image", "uri": "a.png", "width": 1025, "height": 512},
        {"type": "audio", "uri": "b.wav", "seconds": 2.5},
    ]
    assistant_parts = [
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"text": "See <|image_1|>"},
        {"type": "image"},
        None,
    ]

    [row] = formatted(
        spark,
        [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)],
        f"parts {PARTS_TYPE}",
    )

    assert row.text == (
        "<|turn|>user<|says|>Compare 😀\n<|image_1|>\n<|audio_2|><|end|>\n"
        "<|turn|>assistant<|says|><|document_3|>\nSee <\\|image_1|>\n<|image_4|>\n<|end|>\n"
    )
    expected = [
        (1, "image", "a.png", 768),
        (2, "audio", "b.wav", 75),
        (3, "document", "c.pdf", 2048),
    ]
    assert [attachment[:4] for attachment in row.attachments] == [
        *expected,
        (4, "image", None, 256),
    ]
    assert all(
        row.text.startswith(
            f"<|{attachment.type}_{attachment.number}|>", attachment.start
        )
        for attachment in row.attachments
    )
    assert row.attachment_tokens == 768 + 75 + 2048 + 256
    assert row.trained == ["See <|image_1|>", ""]


def test_text_round_trips_without_control_string_injection(spark):
    fragments = ["<", "[", "\\", "|end|>\n", "/s>", "INST]", "<SYS>>", "é😀", ""]
    texts = ["".join(combination) for combination in product(fragments, repeat=4)]

    rows = formatted(
        spark,
        [(conv_id, 0, text, text) for conv_id, text in enumerate(texts)],
        trained_role="<",
    )

    assert [row.turns for row in rows] == [[(text, text)] for text in texts]
    assert all(sum(map(row.text.count, CONTROL_STRINGS)) == 3 for row in rows)
    assert [row.trained for row in rows] == [
        ["<"] if text == "<" else [] for text in texts
    ]


def test_escape_patterns_match_single_character_before_control_strings(spark):
    escape_expr, unescape_expr = (
        literal_frame(spark, [], "text string")
        .select(escape_control_strings("text"), unescape_control_strings("text"))
        .columns
    )

    assert escape_expr.startswith(r"regexp_replace(text, [<\[](?:")
    assert unescape_expr.startswith(r"regexp_replace(text, \\(?<=")


def test_only_control_strings_are_escaped_and_unescaped(spark):
    unchanged = [
        None,
        "",
        "<",
        "\\",
        r"a<b [c] \| \<",
        r"[| [s> <INST] [\s> <\INST] </s",
    ]
    changed = {
        "😀<|": r"😀<\|",
        "<<SYS>><s>": r"<\<SYS>><\s>",
        r"[[\\/INST]": r"[[\\\/INST]",
        "<<|": r"<<\|",
    }
    pairs = [(text, text) for text in unchanged] + list(changed.items())

    texts_df = literal_frame(spark, pairs, "plain string, disarmed string")

    assert (
        texts_df.select(
            unescape_control_strings("disarmed"), escape_control_strings("plain")
        ).collect()
        == pairs
    )


def test_handles_nulls_ties_and_duplicates(spark):
    turns = [
        (None, "assistant", "last"),
        (1, "user", "b"),
        (1, "user", "a"),
        (1, "user", "a"),
        (0, None, None),
    ]

    null_id_row, numbered_row, null_turn_row = formatted(
        spark, [(7, *turn) for turn in turns] + [(None, 0, "user", "")]
    )

    assert null_id_row.turns == [("user", "")]
    assert numbered_row.turns == [("", ""), ("user", "a"), ("user", "a"), ("user", "b")]
    assert (null_turn_row.segment, null_turn_row.trained) == (None, ["last"])
    assert formatted(spark, [(1, 0, "user", None)], f"parts {PARTS_TYPE}")[0].turns == [
        ("user", "")
    ]
    assert formatted(spark, []) == []


def test_long_conversation_is_split_into_segments(spark):
    texts = [f"é{turn}" * (200_000 if turn == 5 else 1) for turn in range(2500)]

    segments = formatted(
        spark, [(1, turn, "assistant", text) for turn, text in enumerate(texts)]
    )

    assert [len(segment.turns) for segment in segments] == [1024, 1024, 452]
    assert [text for segment in segments for text in segment.trained] == texts
