from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foldbook.llm.chat_format import PARTS_SCHEMA, format_chats, text_parts
from foldbook.llm.chat_template import (
    ChatTemplate,
    ChatRenderer,
    Text,
    parse_turns,
    parse_parts,
    unescape,
)
from tests.helpers import make_df

# All chat turns in this file are synthetic test data.
MARKUP_FRAGMENT_LISTS = st.lists(
    st.sampled_from(
        ["<", "\\", "/", "turn", ">", "</turn>\n", "<content>", "<image/>", "\n", "é"]
    )
)


def make_text_messages(spark, *rows):
    messages = make_df(
        spark, "conv_id bigint, turn bigint, role string, text string", *rows
    )
    return messages.withColumns(
        {
            "parts": text_parts("text"),
            "chunk": F.lit("theirs"),
            "message": F.lit("theirs"),
        }
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            MARKUP_FRAGMENT_LISTS.map("".join) | st.just("assistant"),
            MARKUP_FRAGMENT_LISTS,
        ),
        max_size=4,
    )
)
def test_turns_round_trip_and_loss_spans_cover_only_assistant_text(turns):
    renderer = ChatRenderer(ChatTemplate(), len)
    for role, texts in turns:
        renderer.add_turn(
            role, parse_parts({"type": "text", "text": text} for text in texts)
        )
    assert list(parse_turns(renderer.text)) == [
        (role, "".join(texts)) for role, texts in turns
    ]
    assert (
        renderer.text.count("</turn>") == len(turns) and "<image/>" not in renderer.text
    )
    loss_text = "".join(
        unescape(renderer.text[start:end]) for start, end in renderer.loss_spans
    )
    assert loss_text == "".join(
        text for role, texts in turns if role == "assistant" for text in texts
    )


def test_loss_spans_include_end_of_turn_when_enabled():
    renderer = ChatRenderer(ChatTemplate(learn_end_of_turn=True), len)
    for role in ("user", "assistant"):
        renderer.add_turn(role, [Text("hi")])
    assert (
        "".join(renderer.text[start:end] for start, end in renderer.loss_spans)
        == "hi</turn>"
    )


def test_attachments_render_as_ordered_placeholders_with_token_counts(
    spark, word_tokenizer
):
    user_parts = [
        {"type": "image", "uri": "a.png", "width": 56, "height": 30},
        {"type": "text", "text": "compare with"},
        {"type": "audio", "uri": "b.wav", "seconds": 2.0},
        None,
        {"type": "document", "uri": "c.pdf", "pages": 3},
    ]
    assistant_parts = [
        {"type": "text", "text": "the same"},
        {"type": "audio", "seconds": float("nan")},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    messages = make_df(
        spark, f"conv_id int, turn int, role string, parts {PARTS_SCHEMA}", *rows
    )
    [chat] = format_chats(messages, word_tokenizer).collect()
    assert chat.text == (
        "<turn>user<content><image/>compare with<audio/><document/></turn>\n"
        "<turn>assistant<content>the same<audio/></turn>\n"
        "<turn>user<content></turn>\n"
    )
    assert [
        (part.kind, part.uri, part.first_token, part.n_tokens)
        for part in chat.attachments
    ] == [
        ("image", "a.png", 3, 4),
        ("audio", "b.wav", 9, 50),
        ("document", "c.pdf", 59, 768),
        ("audio", None, 833, 25),
    ]
    assert all(
        chat.text.startswith(f"<{part.kind}/>", part.position)
        for part in chat.attachments
    )
    assert [chat.text[start:end] for start, end in chat.loss_spans] == ["the same"]
    assert (chat.n_turns, chat.n_tokens) == (3, 863)


def test_orders_nulls_ties_and_duplicates_deterministically(spark, word_tokenizer):
    long_text = "word " * 50_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    messages = make_text_messages(spark, *rows, rows[1], (None, 0, "user", long_text))
    chats = {
        row.conv_id: list(parse_turns(row.text))
        for row in format_chats(messages, word_tokenizer).collect()
    }
    assert chats == {
        1: [("user", "a"), ("user", "b"), ("user", "b"), ("", ""), ("user", "last")],
        None: [("user", long_text)],
    }
    assert format_chats(messages.limit(0), word_tokenizer).collect() == []


def test_splits_large_conversation_into_bounded_chunks_without_data_loss(
    spark, word_tokenizer, as_if_huge
):
    rows = [(1, turn, "user", f"turn {turn}") for turn in range(200)] + [
        (1, None, "user", "again")
    ] * 100
    messages = make_text_messages(spark, *reversed(rows), (2, 0, "user", "short"))
    *chunks, short_chat = sorted(
        format_chats(messages, word_tokenizer, chunk_bytes=1000).collect()
    )
    assert list(parse_turns("".join(chunk.text for chunk in chunks))) == [
        row[2:] for row in rows
    ]
    assert max(chunk.n_turns for chunk in chunks) <= 30
    assert (short_chat.conv_id, short_chat.chunk, short_chat.n_turns) == (2, 0, 1)
    assert all(chunk.is_long for chunk in chunks) and not short_chat.is_long
