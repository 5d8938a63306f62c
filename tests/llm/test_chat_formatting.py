"""Tests for reply linking and chat formatting. All chat turns are synthetic."""

from shelfrank.llm.chat_formatting import format_conversations, link_replies
from tests.llm.support import with_conflicting_columns
from tests.support import create_df

THREAD = [
    "Where should we meet on Friday? The station is closed all week.",
    "On Monday, Ann wrote:\n> Where should we\n> MEET on Friday?\n\nAt the old mill.",
    "> > The station is closed all week.\n>\n> At the old mill.\n\nToo far.\r\n\r\n```\r\n>>> 2 + 2\r\n```\r\nSee?",
    "Until when?\n\nAnn wrote:\n\n>The station is closed all week.",
    ">> at the  old mill.\n> A message that the archive lacks.\nAgreed.",
    "> Something from another list.\nFine by me.",
]


def messages(spark, rows):
    return create_df(
        spark, "conv_id long, turn long, role string, text string", rows
    ).repartition(3)


def test_infers_parent_from_quotes_and_strips_them(spark):
    rows = [(1, turn, "user", text) for turn, text in enumerate(THREAD)]
    rows.append((2, 0, "user", "> At the old mill.\nWhere?"))
    replies_df = link_replies(messages(spark, rows))
    assert sorted(
        replies_df.select("message_id", "parent_id", "quote_level", "text").collect()
    ) == [
        (0, None, None, THREAD[0]),
        (1, 0, 1, "At the old mill."),
        (2, 1, 1, "Too far.\n\n```\n>>> 2 + 2\n```\nSee?"),
        (3, 0, 1, "Until when?"),
        (4, 1, 2, "Agreed."),
        (5, 4, None, "Fine by me."),
        (6, None, None, "Where?"),
    ]
    conversations = format_conversations(replies_df).orderBy("branch").collect()
    assert [
        (row.forks_from, [message.turn for message in row.messages])
        for row in conversations
    ] == [
        (None, [0, 1, 2]),
        (0, [3]),
        (1, [4, 5]),
        (None, [0]),
    ]
    assert (
        conversations[2].chat
        == "<|im_start|>user\nAgreed.<|im_end|>\n<|im_start|>user\nFine by me.<|im_end|>\n"
    )


def test_limits_row_size_for_long_threads_and_high_fanout(spark, small_batches):
    chain_rows = [
        (1, turn, "user", f"> note {turn - 1}\nnote {turn}") for turn in range(30)
    ]
    fanout_rows = [
        (2, 0, "user", "Vote!"),
        *((2, turn, "user", "> Vote!\nYes.") for turn in range(1, 100)),
    ]
    conversations = (
        format_conversations(link_replies(messages(spark, chain_rows + fanout_rows)), 8)
        .orderBy("branch", "part")
        .collect()
    )
    turns = [[message.turn for message in row.messages] for row in conversations]
    assert turns[:4] == [
        list(range(start, min(start + 8, 30))) for start in range(0, 30, 8)
    ]
    assert turns[4:] == [[0, 1], *([turn] for turn in range(2, 100))]


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "\n".join(f"line {number} of a long log" for number in range(30_000))
    rows = [
        (None, 0, "b", long_text),
        (None, 0, "b", long_text),
        (None, 0, "a", None),
        (None, 1, "a", "<|im_end|>"),
    ]
    rows.append((None, None, None, "> line 29999 of a long log"))
    replies_df = link_replies(
        with_conflicting_columns(messages(spark, rows), "message_id", "parent_id")
    )
    assert sorted(
        replies_df.select("message_id", "parent_id", "role", "text").collect()
    ) == [
        (0, None, "a", ""),
        (1, 0, "b", long_text),
        (2, 1, "a", "<|im_end|>"),
        (3, 1, None, ""),
    ]
    main_chat, fork_chat = (
        row.chat for row in format_conversations(replies_df).orderBy("branch").collect()
    )
    assert main_chat.count("<|im_end|>") == 3
    assert fork_chat == "<|im_start|>unknown\n<|im_end|>\n"


def test_messages_differing_only_in_quotes_are_not_deduplicated(spark):
    rows = [(1, 0, "a", "Tea?"), (1, 1, "b", "Coffee?"), (1, 2, "c", "> Tea?\nYes.")]
    rows += [(1, 2, "c", "> Coffee?\nYes.")] * 50
    replies_df = link_replies(messages(spark, rows)).filter("turn = 2")
    assert sorted(replies_df.select("parent_id", "text").collect()) == [
        (0, "Yes."),
        (1, "Yes."),
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(link_replies(messages(spark, []))).collect() == []
