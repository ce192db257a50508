"""All chat turns here are made up for the tests."""

import hashlib
import random

import pytest

from tests.llm.corpora import collect_by_key, table, with_conflicting_columns
from tradeflow.llm.chat import ChatTemplate, format_chats, compute_transcript_digests

EVENT_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
EDGE_CASE_FRAGMENTS = [
    "\\",
    "<",
    ">",
    "<turn>",
    "</turn>",
    "<text>",
    "<\\turn>",
    "<|end|>",
    "\n",
    "é😀",
    "ok",
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def replay(events) -> dict[int, list[tuple[str, str]]]:
    """Apply the events in order and return the final turns of each conversation."""
    messages, conversations = {}, {}
    for conv_id, turn, _, _, kind, role, text in sorted(events):
        _, current_text = messages.get((conv_id, turn), (role, ""))
        if kind == "delta":
            text = None if current_text is None else current_text + text
        messages[conv_id, turn] = role, None if kind == "delete" else text
    for (conv_id, _), (role, text) in sorted(messages.items()):
        if text is not None:
            conversations.setdefault(conv_id, []).append((role, text))
    return conversations


def test_merges_deltas_edits_and_regenerations_into_one_transcript(spark):
    events = [
        (1, 1, 0, 7, "delta", None, "Four."),
        (1, 0, 0, 1, "message", "user", "2+3?"),
        (1, 1, 0, 2, "message", "assistant", "Fi"),
        (1, 1, 0, 3, "delta", None, "ve."),
        (1, 0, 0, 4, "edit", None, "2+2?"),
        (1, 1, 0, 5, "regenerate", None, None),
        (1, 1, 0, 6, "delta", None, "</turn>"),
        (1, 2, 0, 8, "message", "user", "oops"),
        (1, 2, 0, 9, "delete", None, None),
    ]
    (chat,) = format_chats(table(spark, EVENT_SCHEMA, events)).collect()
    assert chat.text == (
        "<turn>user<text>2+2?</turn>\n<turn>assistant<text><\\/turn>Four.</turn>\n"
    )
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [
        "<\\/turn>Four."
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|a|>", "<|b|>", "<|end|>")]
)
def test_out_of_order_and_duplicate_events_match_sequential_replay(spark, template):
    rng, events = random.Random(9), []
    kinds = ["message", "edit", "regenerate", "delete", *["delta"] * 6]
    for seq in range(3000):
        conv_id = rng.choice([0, rng.randrange(60)])
        turn = rng.randrange(6 if conv_id else 300)
        role = ["user", "assistant", "<text>\n"][turn % 3]
        text = "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(5)))
        events.append((conv_id, turn, 0, seq, rng.choice(kinds), role, text))
    delivered_events = rng.sample(events + events[::7], len(events + events[::7]))
    parts_df = format_chats(
        table(spark, EVENT_SCHEMA, delivered_events), template, turns_per_part=16
    )
    digests = collect_by_key(compute_transcript_digests(parts_df, template), "conv_id")

    expected = {}
    for conv_id, turns in replay(events).items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected[conv_id] = (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )
    assert {conv_id: row[1:5] for conv_id, row in digests.items()} == expected
    longest_chat_parts = parts_df.filter("conv_id = 0").collect()
    assert max(part.n_turns for part in longest_chat_parts) <= 16
    assert (
        sum(len(part.text) for part in longest_chat_parts) == digests[0].formatted_chars
    )


def test_handles_nulls_ties_and_very_long_texts(spark):
    events = [
        (None, 0, None, 1, "delta", None, "c"),
        (None, 0, None, 1, "delta", None, "b"),
        (None, 0, None, None, "delta", None, "a"),
        (None, 0, None, 2, None, "user", "lost"),
        (None, 0, None, 3, "rating", "user", "lost"),
        (None, 0, 5, 1, "message", "assistant", None),
        (None, None, 0, 1, "message", "user", "x" * 2_000_000),
        (2, 0, 0, 1, "delete", "user", None),
    ]
    parts_df = format_chats(
        with_conflicting_columns(table(spark, EVENT_SCHEMA, events))
    )
    first, last = sorted(parts_df.collect(), key=lambda row: row.part)
    turns = [*ChatTemplate().parse(first.text + last.text)]
    assert turns == [("assistant", ""), ("", "abc"), ("user", "x" * 2_000_000)]
    assert [row[:2] for row in compute_transcript_digests(parts_df).collect()] == [
        (None, 3)
    ]


def test_single_and_multi_part_conversations_each_produce_one_digest(spark):
    turn_keys = [(1, 0), (1, 1), (2, 0), (2, 9), (3, 9), (4, -1), (4, 0), (None, 0)]
    events = [(*key, 0, 0, "message", "assistant", str(key[1])) for key in turn_keys]
    digests_df = compute_transcript_digests(
        format_chats(table(spark, EVENT_SCHEMA, events), turns_per_part=4)
    )
    expected = [(1, "01"), (2, "09"), (3, "9"), (4, "-10"), (None, "0")]
    actual = [(row.conv_id, row.loss_sha256) for row in digests_df.collect()]
    assert sorted(actual, key=str) == [
        (conv_id, sha256(loss_text)) for conv_id, loss_text in expected
    ]


def test_messages_with_tied_or_null_turns_are_split_into_bounded_parts(spark):
    message_keys = [
        (turn, message_id)
        for turn in (0, 40, None)
        for message_id in [*range(100), None]
    ]
    events = [
        (conv_id, *key, seq, kind, "assistant", text)
        for conv_id in (1, None)
        for key in message_keys
        for seq, (kind, text) in enumerate([("message", str(key)), ("delta", "!")])
    ]
    events += [
        (2, 0, 0, 0, "message", "assistant", "alone"),
        (1, 0, -1, 0, "delete", None, None),
    ]
    random.Random(10).shuffle(events)
    parts_df = format_chats(table(spark, EVENT_SCHEMA, events), turns_per_part=16)
    parts = parts_df.collect()
    digests = collect_by_key(compute_transcript_digests(parts_df), "conv_id")
    for conv_id in (1, None):
        part_sizes = sorted(
            (row.part, row.n_turns) for row in parts if row.conv_id == conv_id
        )
        assert part_sizes == list(enumerate([16] * 18 + [15]))
        assert digests[conv_id].loss_sha256 == sha256(
            "".join(f"{key}!" for key in message_keys)
        )
    assert digests[2].loss_sha256 == sha256("alone")


def test_empty_input_returns_no_rows(spark):
    assert compute_transcript_digests(
        format_chats(table(spark, EVENT_SCHEMA, []))
    ).isEmpty()


def test_rejects_markers_that_message_text_could_complete():
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(closing="###")
