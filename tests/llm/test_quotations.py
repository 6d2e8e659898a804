"""Tests for linking replies by quoted text. All messages and chat turns here are synthetic."""

import random
import textwrap

import pytest

from deedbook.llm import jobs
from deedbook.llm.quotations import format_chats, link_replies
from deedbook.llm.quote_levels import split_message
from tests.llm import corpora
from tests.llm.corpora import create_df, generate_text

EMAILS_SCHEMA = "sent long, role string, text string"


def quote_reply(text):
    return "Someone wrote:\n" + textwrap.indent(text, "> ", lambda line: True)


@pytest.mark.parametrize(
    "text, levels",
    [
        ("", {}),
        ("a > b\n  indented", {0: "a > b\n  indented"}),
        (
            "On Monday, Kim wrote:\r\n> two\r\n>> one\r\n> > uno\r\n\r\nthree",
            {0: "three", 1: "two", 2: "one\nuno"},
        ),
        ("> Why?\nSo.\n> When?\nNow.", {0: "So.\n\nNow.", 1: "Why?\n\nWhen?"}),
        (
            "Fine.\n-----Original Message-----\nFrom: Kim\nTo: Lee\n\nWell?\n> Hi",
            {0: "Fine.", 1: "Well?", 2: "Hi"},
        ),
        ("```\n>>> 1 + 1\n```\n> Try it", {0: "```\n>>> 1 + 1\n```", 1: "Try it"}),
        ("As Kim wrote:\nnothing", {0: "As Kim wrote:\nnothing"}),
        (
            "Sure.\nOn 3 May 2021 at 10:15, Kim <kim@mail.example>\nwrote:\n> Well?",
            {0: "Sure.", 1: "Well?"},
        ),
        (
            f"On 3 May we met.\nKim wrote to {'Lee, ' * 99}Sam:\n> Well?",
            {0: "On 3 May we met.", 1: "Well?"},
        ),
        (">= 5 to filter\n> >= 6", {0: ">= 5 to filter", 1: ">= 6"}),
    ],
)
def test_splits_message_into_quote_levels(text, levels):
    assert split_message(text).levels == levels


@pytest.mark.scenario
def test_reconstructs_reply_trees_from_quotes_only(strained):
    rng = random.Random(0)
    bodies = []
    full_texts = []
    parents = []
    depths = []
    for sent in range(150):
        parent = (
            None if sent % 15 == 0 else rng.choice([0, sent - 1, rng.randrange(sent)])
        )
        bodies.append(
            f"Hello. {generate_text(sent, 12)}. {generate_text(1000 + sent, 25)}. Thanks."
        )
        if parent is None:
            full_texts.append(bodies[sent])
        else:
            rewrapped_quote = textwrap.fill(bodies[parent], 30).upper()
            partial_quote = f"{generate_text(parent, 12)}."
            parts = [
                bodies[sent],
                quote_reply(
                    rng.choice([full_texts[parent], rewrapped_quote, partial_quote])
                ),
            ]
            full_texts.append("\n\n".join(rng.sample(parts, 2)))
        parents.append(parent)
        depths.append(0 if parent is None else depths[parent] + 1)
    emails_df = create_df(
        strained,
        [(sent, "user", text) for sent, text in enumerate(full_texts)][::-1],
        EMAILS_SCHEMA,
    )
    linked = sorted(
        link_replies(emails_df, ["sent"]).collect(), key=lambda row: row.message_id
    )
    assert [row.reply_to and row.reply_to - 1 for row in linked] == parents
    assert [(row.content, row.depth) for row in linked] == list(zip(bodies, depths))
    for root_id in {row.conversation_id for row in linked}:
        positions = [row.position for row in linked if row.conversation_id == root_id]
        assert linked[root_id - 1].reply_to is None and positions == list(
            range(len(positions))
        )


@pytest.mark.scenario
def test_handles_ambiguous_missing_and_edge_case_messages(spark):
    lunch_text = "Lunch at noon?"
    walk_text = "A walk at six?"
    missing_text = "This mail never reached the archive."
    expected_parents = {
        lunch_text: None,
        walk_text: None,
        f"Yes.\n{quote_reply(lunch_text)}": 1,
        f"Yes.\n{quote_reply(walk_text)}": 2,
        f"See you there.\n> Yes.\n> > {lunch_text}": 3,
        f"Bridged.\n> {missing_text}\n> > {walk_text}": 2,
        f"A stray word is no link.\n> {generate_text(1, 40)}. Yes.": None,
        "Not to myself.\n> Not to myself.": None,
        f"{generate_text(2, 30_000)}\n{quote_reply(lunch_text)}": 1,
        "> > > only a quotation": None,
        "": None,
    }
    rows = [(sent, "user", text) for sent, text in enumerate(expected_parents)]
    emails_df = corpora.with_clashing_columns(
        create_df(spark, [*rows, rows[0], (99, None, None)], EMAILS_SCHEMA)
    )
    linked = link_replies(emails_df, ["sent"]).orderBy("message_id").collect()
    assert [row.reply_to for row in linked] == [*expected_parents.values(), None]
    assert [row.content for row in linked[-3:]] == ["> > > only a quotation", "", ""]


@pytest.mark.scenario
def test_keeps_quote_prefixed_lines_unless_linked_or_attributed(spark):
    repl_session = "Try this:\n>>> 1 + 1\n2\n\n\n>= 5 to filter"
    expected_contents = {
        repl_session: repl_session,
        f"Before\n\n{textwrap.indent(repl_session, '> ', lambda line: True)}\n\nAfter": "Before\n\nAfter",
        "Kim wrote:\n> Lost.\n\n> > Also lost.\nSee\n> dir": "See\n> dir",
    }
    emails_df = create_df(
        spark,
        [(sent, "user", text) for sent, text in enumerate(expected_contents)],
        EMAILS_SCHEMA,
    )
    linked = link_replies(emails_df, ["sent"]).orderBy("message_id").collect()
    assert [(row.reply_to, row.content) for row in linked] == list(
        zip([None, 1, None], expected_contents.values())
    )


@pytest.mark.scenario
def test_reply_links_match_brute_force_search(strained):
    rng = random.Random(0)
    bodies = []
    quotes = []
    expected = []

    def find_latest_id(predicate):
        return max(
            (index + 1 for index in range(len(bodies)) if predicate(index)),
            default=None,
        )

    for _ in range(200):
        body, direct_quote, nested_quote = (
            rng.sample([f"S{n}." for n in range(10, 22)], rng.randint(n, 2))
            for n in (1, 0, 0)
        )
        levels, candidate_ids = [direct_quote, nested_quote] if direct_quote else [], []
        for level, next_level in zip(levels, [nested_quote, []]):
            sentence_matches = [
                match_id
                for sentence in level
                if (match_id := find_latest_id(lambda index: sentence in bodies[index]))
            ]
            context_match = next_level and find_latest_id(
                lambda index: (bodies[index], quotes[index]) == (level, next_level)
            )
            candidate_ids.append(
                context_match
                or find_latest_id(lambda index: bodies[index] == level)
                or max(sentence_matches, default=None)
            )
        text = "\n".join(
            f"{'>' * depth} {' '.join(level)}"
            for depth, level in enumerate([body, *levels])
            if level
        )
        expected.append((text, next(filter(None, candidate_ids), None)))
        bodies.append(body)
        quotes.append(direct_quote)
    emails_df = create_df(
        strained,
        [(sent, "user", text) for sent, (text, _) in enumerate(expected)] * 2,
        EMAILS_SCHEMA,
    )
    linked = link_replies(emails_df, ["sent"]).orderBy("message_id").collect()
    assert [row.reply_to for row in linked] == [parent_id for _, parent_id in expected]


@pytest.mark.scenario
def test_timestamp_ties_are_ordered_deterministically(spark):
    rows = [(1, "user", f"Message {index}") for index in range(9)]
    results = (
        link_replies(create_df(spark, input_rows, EMAILS_SCHEMA), ["sent"]).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert sorted(next(results)) == sorted(next(results))


@pytest.mark.scenario
def test_preserves_order_without_quotes_and_splits_long_threads(spark):
    rows = [
        (7, 2, "user", "> Hi\nBye"),
        (7, 0, "user", "Hi"),
        (7, 1, "assistant", "Hey"),
        (None, None, None, "> Hi"),
    ]
    turns_df = create_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    chats = sorted(
        format_chats(
            link_replies(turns_df, ["turn"], ["conv_id"]), messages_per_part=2
        ).collect()
    )
    assert [(*chat[:4], chat.text) for chat in chats] == [
        (1, 0, 1, 0, "<|im_start|>user\n> Hi<|im_end|>\n"),
        (
            2,
            0,
            2,
            0,
            "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHey<|im_end|>\n",
        ),
        (2, 1, 1, 1, "<|im_start|>user\nBye<|im_end|>\n"),
    ]
    assert chats[2].messages[0].reply_to == 2


@pytest.mark.scenario
def test_empty_input_produces_no_chats(spark):
    assert (
        format_chats(
            link_replies(create_df(spark, [], EMAILS_SCHEMA), ["sent"])
        ).collect()
        == []
    )


@pytest.mark.scenario
def test_job_returns_all_sample_turns_in_order(spark):
    chats = sorted(jobs.threaded_chats(spark, corpora.get_sample_folder()).collect())
    turns = [
        (*message.source, message.role, message.content)
        for chat in chats
        for message in chat.messages
    ]
    assert turns == sorted(
        corpora.read_sample_rows("conversations", "conv_id", "turn", "role", "text")
    )
    assert len(chats) == len({conv_id for conv_id, *_ in turns})
