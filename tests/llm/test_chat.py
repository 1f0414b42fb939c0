"""Tests for chat formatting, using synthetic conversation turns."""

import random
from collections import defaultdict

from pledgelens.llm import chat, queries
from tests.llm.corpora import with_conflicting_columns


def turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def render_chatml(messages):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def drop_prefix_conversations(rows):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(set(map(tuple, rows))):
        conversations[conv_id].append((role, text))
    return {
        conv_id: conv
        for conv_id, conv in conversations.items()
        if not any(
            other[: len(conv)] == conv and (other != conv or other_id < conv_id)
            for other_id, other in conversations.items()
        )
    }


def test_prefix_deduplication_matches_brute_force(spark, many_partitions):
    rng = random.Random(3)
    rows = []
    for conv_id in range(150):
        turn_numbers = sorted(rng.sample(range(-4, 30), rng.randint(1, 9)))
        rows += [
            (conv_id, n, role, rng.choice(["hi", "😀 b"]))
            for n, role in zip(turn_numbers, ["user", "assistant"] * 5)
        ]
    df = with_conflicting_columns(
        turns(spark, rows + rows[:40]),
        "position",
        "block",
        "part",
        "content_high",
        "turns",
    )
    texts = defaultdict(str)
    span_texts = defaultdict(list)
    for row in sorted(chat.format_conversations(df, block_turns=4).collect()):
        assert row.n_turns <= 4
        texts[row.conv_id] += row.text
        span_texts[row.conv_id] += [
            row.text[span.start : span.end] for span in row.trained_spans
        ]
    expected = drop_prefix_conversations(rows)
    assert 10 < len(expected) < 100
    assert texts == {conv_id: render_chatml(conv) for conv_id, conv in expected.items()}
    assert span_texts == {
        conv_id: [f"{text}<|im_end|>" for _, text in conv[1::2]]
        for conv_id, conv in expected.items()
    }


def test_formats_null_tied_and_oversized_turns(spark):
    long_text = "x" * 1_000_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, None, None),
        (None, 0, "user", "nobody's"),
        (2, 5000, "user", long_text),
    ]
    rows += [
        (3, 0, "user", "a"),
        (3, 1, "user", "b"),
        (4, 0, "user", "b"),
        (4, 1, "user", "a"),
    ]
    rows += [(5, 0, "user", "tie 1"), (5, 0, "user", "tie 2"), (6, 0, "use", "ra")]
    template = chat.ChatTemplate("[", "] ", "'$", "|")
    texts = {
        row.conv_id: row.text
        for row in chat.format_conversations(turns(spark, rows), template).collect()
    }
    assert sorted(texts.pop(5).split("|")) == ["", "[user] tie 1'$", "[user] tie 2'$"]
    assert texts == {
        1: "[unknown] '$|[assistant] last'$|",
        2: f"[user] {long_text}'$|",
        3: "[user] a'$|[user] b'$|",
        4: "[user] b'$|[user] a'$|",
        6: "[use] ra'$|",
    }


def test_skewed_turn_number_is_split_into_blocks_preserving_order(
    spark, many_partitions
):
    shared_prefix = [(0, "user", "hi"), *((7, "user", f"tie {n}") for n in range(2000))]
    rows = [(conv_id, *message) for conv_id in (1, 2) for message in shared_prefix]
    df = turns(
        spark,
        rows + rows[:500] + [(2, None, "assistant", f"late {n}") for n in range(1000)],
    )
    block_sizes = (
        chat._assign_blocks(chat._prepare_messages(df), 64)
        .distinct()
        .groupBy("conv_id", "block")
        .count()
    )
    assert max(row["count"] for row in block_sizes.collect()) < 2 * 64
    (unsplit,) = chat.format_conversations(df, block_turns=10_000).collect()
    parts = sorted(chat.format_conversations(df, block_turns=64).collect())
    assert (unsplit.conv_id, unsplit.n_turns) == (2, 3001)
    assert {part.conv_id for part in parts} == {2} and "".join(
        part.text for part in parts
    ) == unsplit.text


def test_renders_sample_conversations_without_python_udfs(spark, sample_dir):
    result = queries.chat_transcripts(spark, sample_dir)
    expected = drop_prefix_conversations(
        queries.table(spark, sample_dir, "conversations").collect()
    )
    assert {row.conv_id: row.text for row in result.collect()} == {
        conv_id: render_chatml(conv) for conv_id, conv in expected.items()
    }
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_rows(spark):
    assert chat.format_conversations(turns(spark, [])).collect() == []
