"""Round-trip tests for chat formatting. All conversations are synthetic."""

import hashlib
from itertools import groupby

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import collect_sorted
from tidecast.llm import queries
from tidecast.llm.chat import (
    ChatTemplate,
    ChatCodec,
    Turn,
    format_conversations,
    audit_segments,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATES = [ChatTemplate(), ChatTemplate("<s>", "\n", "<<", "~", labels={})]
TEXT_FRAGMENTS = [
    *"\\#<~: \nx😀",
    "### ",
    "</turn>",
    "<s>",
    "User",
    "user",
    "assistant",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=6).map("".join)


def expected_digests(conv_id, turns):
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    full_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    )
    return conv_id, len(turns), full_digest, len(loss_text), loss_digest


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(st.builds(Turn, ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4),
    st.sampled_from(TEMPLATES),
)
def test_turns_round_trip_and_loss_spans_cover_assistant_text(turns, template):
    codec = ChatCodec(template)
    text, loss_spans, _ = codec.render(turns)
    assert codec.parse(text) == turns
    assistant_texts = [turn.text for turn in turns if turn.role == "assistant"]
    assert [
        codec.unescape(text[start:end]) for start, end in loss_spans
    ] == assistant_texts


def test_escapes_only_text_that_conflicts_with_delimiters():
    turns = [
        Turn("user", r"a\n # <b>"),
        Turn("user", r"\n</turn>"),
        Turn("user", "ends in \\"),
    ]
    rendered = ChatCodec(ChatTemplate()).render(turns)
    assert rendered.n_escaped == 2
    assert rendered.text.splitlines() == [
        r"### User: a\n # <b></turn>",
        r"### User: \n\</turn></turn>",
        r"### User: ends in \\</turn>",
    ]


def test_handles_edge_case_rows_and_multi_segment_conversations(spark):
    long_turns = [
        (("user", "assistant")[n % 2], f"{n} </turn> " * 9) for n in range(500)
    ]
    long_turns.append(("assistant", "é\\" * 600_000))
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
    ]
    rows += [(2, n, *turn) for n, turn in enumerate(long_turns)] + [
        (None, 0, "assistant", "x")
    ] * 2
    turns_df = spark.createDataFrame(
        [(*row, "extra") for row in rows[::-1]], f"{TURNS_SCHEMA}, part string"
    )
    segments_df = format_conversations(turns_df, part_turns=64, piece_chars=2000)
    assert segments_df.filter("conv_id = 2 and part = 7 and piece > 0").count() > 0
    assert [
        row[:5] for row in collect_sorted(audit_segments(segments_df), "conv_id")
    ] == [
        expected_digests(1, [("", ""), ("user", "a"), ("user", "b"), ("user", "last")]),
        expected_digests(2, long_turns),
        expected_digests(None, [("assistant", "x")] * 2),
    ]
    assert queries.chat_digests(turns_df.limit(0)).isEmpty()


def test_whole_flag_is_set_only_for_single_segment_conversations(spark):
    turns_by_conv = {
        1: [0, 1],
        2: [0, 4],
        3: [5, 6],
        4: [-1, 0],
        5: [0, None],
        6: [0, 1, 2, 3],
    }
    rows = [
        (conv_id, n, "user", "hello")
        for conv_id, turns in turns_by_conv.items()
        for n in turns
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA)
    segments_df = format_conversations(turns_df, part_turns=4, piece_chars=20)
    assert [row.conv_id for row in segments_df.filter("whole").collect()] == [1]
    assert [
        row[:5]
        for row in collect_sorted(audit_segments(segments_df.repartition(5)), "conv_id")
    ] == [
        expected_digests(conv_id, [("user", "hello")] * len(turns))
        for conv_id, turns in turns_by_conv.items()
    ]


def test_stored_conversations_round_trip(spark, medium_data):
    table = pq.read_table(f"{medium_data}/conversations.parquet")
    rows = table.sort_by([("conv_id", "ascending"), ("turn", "ascending")]).to_pylist()
    expected = [
        expected_digests(conv_id, [(row["role"], row["text"]) for row in turns])
        for conv_id, turns in groupby(rows, lambda row: row["conv_id"])
    ]
    result_df = queries.chat_digests(
        queries.read_table(spark, medium_data, "conversations")
    )
    assert [row[:5] for row in collect_sorted(result_df, "conv_id")] == expected
