import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import collect_by_id, with_conflicting_columns
from tillflow.llm.chat import audit_chats, format_chats, to_text_turns
from tillflow.llm.chat_parts import PARTS_SCHEMA
from tillflow.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    get_role_markers,
    parse_turns,
    unescape,
)

# All conversations in this file are synthetic test data.
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*CONTROL_STRINGS, "[", "<", "\\", "INST]", "/s>", "é\n"])
).map("".join)


def make_conversations_df(
    spark, rows: list[tuple], content_column: str = "text string"
):
    schema = f"conv_id long, turn long, role string, {content_column}"
    return with_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(2))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        )
    )
)
def test_escaping_prevents_turn_injection_via_text_or_role(turns):
    assert (
        parse_turns(
            "".join(escape(text).join(get_role_markers(role)) for role, text in turns)
        )
        == turns
    )
    for _, text in turns:
        assert unescape(escape(text)) == text and not any(
            control in escape(text) for control in CONTROL_STRINGS
        )


def test_formats_parts_as_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "text", "text": "look"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 2.01},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "image", "width": -1},
    ]
    answer = [
        {"type": "text", "text": "yes"},
        {"type": "video", "uri": "d.mp4"},
        {"text": "no"},
        {"type": "text"},
    ]
    split_control = [{"type": "text", "text": "[IMA"}, {"type": "text", "text": "GE]"}]
    rows = [
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
        (2, 0, "user", split_control),
        (2, 1, "tool", None),
    ]
    actual = collect_by_id(
        format_chats(make_conversations_df(spark, rows, f"parts {PARTS_SCHEMA}")),
        "conv_id",
    )

    expected = (
        "<s>[INST]look[IMAGE][AUDIO][DOCUMENT][IMAGE][/INST][ANSWER]yes[DOCUMENT]no</s>"
    )
    assert actual[1]["formatted"] == expected
    assert [tuple(attachment.values()) for attachment in actual[1]["attachments"]] == [
        ("image", "a.png", 3, 13),
        ("audio", "b.wav", 51, 20),
        ("document", "c.pdf", 512, 27),
        ("image", None, 256, 37),
        ("document", "d.mp4", 256, 62),
    ]
    assert [
        expected[span["start"] : span["end"]] for span in actual[1]["loss_spans"]
    ] == ["yes", "no"]
    assert actual[1]["n_tokens"] == 5 + 3 + (3 + 51 + 512 + 256 + 256)
    assert actual[2]["formatted"] == "<s>[INST][\\IMAGE][/INST][ROLE]tool[TURN][/TURN]"


def test_edge_case_turns_and_multi_segment_conversation_round_trip(spark):
    edge_case_turns = [
        (0, None, "who"),
        (0, "user", None),
        (0, "user", "a"),
        (0, "user", "a"),
        (3, "assistant", "😀</s>" * 50_000),
    ]
    edge_case_turns.append((None, "assistant", "last"))
    long_conversation = [
        (n, "assistant" if n % 2 else "user", f"[INST] {n}") for n in range(500)
    ]
    rows = (
        [(1, *turn) for turn in edge_case_turns]
        + [(2, *turn) for turn in long_conversation]
        + [(None, 0, "user", "nobody")]
    )
    formatted_df = format_chats(
        to_text_turns(make_conversations_df(spark, rows[::-1])),
        section_turns=100,
        segment_chars=1_000,
    )
    actual = collect_by_id(audit_chats(formatted_df), "conv_id")
    assert set(actual) == {1, 2} and formatted_df.filter("conv_id = 2").count() > 10
    for conv_id, turns in ((1, edge_case_turns), (2, long_conversation)):
        answers = "".join(text for _, role, text in turns if role == "assistant")
        row = actual[conv_id]
        assert (row["n_turns"], row["loss_chars"], row["loss_sha256"]) == (
            len(turns),
            len(answers),
            digest(answers),
        )
        assert row["turns_sha256"] == digest(
            "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        )


def test_empty_input_returns_no_rows(spark):
    assert audit_chats(
        format_chats(to_text_turns(make_conversations_df(spark, [])))
    ).isEmpty()
