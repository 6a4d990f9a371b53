"""All messages in these tests are synthetic."""

import random
import textwrap
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from furrowlake.llm.quotes import parse_message, passages, parse_quote_levels
from furrowlake.llm.threads import link_quotations, with_chat_format
from furrowlake.session import create_small_dataframe
from tests.llm.corpus import prose, with_extra_columns
from tests.support import assert_rows_equal, at, collect_rows

SCHEMA = "message_id long, forum string, sent long, role string, text string"


def quote_text(text: str) -> str:
    return textwrap.indent(text, "> ", lambda line: True)


def test_parse_quote_levels():
    text = "On Monday, Kim wrote:\n\n> Lee wrote:\n> > first\n>> more\n > second\nthird > fourth\n"
    text += "--Original Message--\n>fifth"
    assert parse_quote_levels(text) == [
        (0, ""),
        (2, " first"),
        (2, " more"),
        (1, " second"),
        (0, "third > fourth"),
        (2, "fifth"),
    ]


@pytest.mark.parametrize(
    ("text", "own"),
    [
        ("> Why?\nBecause.\n> And how?\nLike so.", "Because.\n\nLike so."),
        ("Yes.\r\n\r\nKim schrieb am Montag:\r\n> Really?\r\n", "Yes."),
        ("Try\n```\n>>> 1 + 1\n```", "Try\n```\n>>> 1 + 1\n```"),
        ("This is what I wrote:\nnothing", "This is what I wrote:\nnothing"),
        ("> only a quotation", ""),
    ],
)
def test_parse_message_strips_quoted_text(text, own):
    assert parse_message(text)[0] == own


def test_passage_hash_ignores_wrapping_case_and_typography():
    _, original = parse_message("It’s a ﬁne day. Shall we go?")
    _, quoted = parse_message("> IT'S a\n> fine  day.\n> Shall we go")
    assert len(original) == 2 and [(1, *passage) for _, *passage in original] == quoted


def test_passages_split_on_sentence_boundaries_and_blank_lines():
    assert list(passages("It is 3.5 m!  Or\nmore \n \nYes。No")) == [
        "itis35m",
        "ormore",
        "yes",
        "no",
    ]


@given(st.text(st.characters(max_codepoint=127)))
def test_unicode_punctuation_does_not_change_passages_of_ascii_text(text):
    assert list(passages(f"“{text}")) == list(passages(text))


def test_threads_are_rebuilt_in_reply_order(spark, slicing):
    rng = random.Random(14)
    bodies = []
    texts = []
    parents = []
    replies = defaultdict(list)
    for message_id in range(150):
        # Generate a long reply chain, a message with high fan-out, and random trees.
        if message_id < 40:
            parent = message_id - 1 if message_id else None
        else:
            parent = rng.choice([None, 3, 3, rng.randrange(message_id)])
        body = f"{prose(rng, 18)} Thanks."
        quoted = "" if parent is None else textwrap.fill(bodies[parent], 30)
        if parent is not None and parents[parent] is not None:
            quoted = f"{quote_text(bodies[parents[parent]])}\n{quoted}"
        bodies.append(body)
        texts.append(
            f"Somebody wrote:\n{quote_text(quoted)}\n\n{body}" if quoted else body
        )
        parents.append(parent)
        replies[parent].append(message_id)

    def walk(message_id, depth):
        yield message_id, depth
        for reply in replies[message_id]:
            yield from walk(reply, depth + 1)

    messages_df = create_small_dataframe(
        spark,
        [(i, "list", i, "user", texts[i]) for i in rng.sample(range(150), 150)],
        SCHEMA,
    )
    threads = defaultdict(list)
    for thread_id, *turn in collect_rows(
        link_quotations(messages_df).select(
            "thread_id", "turn", "message_id", "depth", "parent_id", "text"
        )
    ):
        threads[thread_id].append(tuple(turn))
    assert sorted(map(sorted, threads.values())) == [
        [
            (turn, i, depth, parents[i], bodies[i])
            for turn, (i, depth) in enumerate(walk(root, 0))
        ]
        for root in replies[None]
    ]


def test_shared_footer_longer_than_body_does_not_merge_interleaved_threads(
    spark, slicing
):
    footer = "You receive this message because you have joined the list of growers and packers."
    order = f"Can you ship Monday? {footer}"
    invoice = f"Invoice attached. {footer}"
    texts = [
        order,
        invoice,
        f"> {order}\nWe can. {footer}",
        f"> {invoice}\nPaid. {footer}",
    ]
    texts += [
        f"> We can. {footer}\nGood.",
        f">> {invoice}\n> This message was lost.\nFiled.",
    ]
    linked_df = link_quotations(
        create_small_dataframe(
            spark, [(i, "f", i, "user", text) for i, text in enumerate(texts)], SCHEMA
        )
    )
    assert_rows_equal(
        linked_df.select("message_id", "parent_id"), enumerate([None, None, 0, 1, 2, 1])
    )


def test_parent_is_highest_scoring_earlier_message_when_all_passages_are_frequent(
    spark, monkeypatch
):
    monkeypatch.setattr("furrowlake.llm.threads._TILE_ROWS", 8, raising=False)
    rng = random.Random(16)
    phrases = [letter * (2 + index % 4) for index, letter in enumerate("abcdefghijkl")]
    authored, quoted = (
        [rng.sample(phrases, rng.randrange(1, 6)) for _ in range(120)] for _ in range(2)
    )

    def find_expected_parent(message_id):
        scores = [
            (sum(map(len, set(quoted[message_id]) & set(authored[i]))), i)
            for i in range(message_id)
        ]
        return max((score for score in scores if score[0]), default=(0, None))[1]

    rows = [
        (i, "f", i, "user", f"> {'. '.join(quoted[i])}\n{'. '.join(authored[i])}")
        for i in range(120)
    ]
    linked_df = link_quotations(create_small_dataframe(spark, rows + rows[::7], SCHEMA))
    assert_rows_equal(
        linked_df.select("message_id", "parent_id"),
        [(i, find_expected_parent(i)) for i in range(120)],
    )


def test_link_quotations_handles_edge_cases(spark):
    long_text = prose(random.Random(15), 30_000)
    rows = [
        *[(1, None, 1, None, long_text)] * 2,
        (2, None, 2, "user", f"> {long_text}\nToo long."),
        (3, None, 5, "user", ">> Too long.\n> This message was lost.\nAgreed."),
        (4, None, 5, "user", "> Agreed.\nAt the same time."),
        (5, "other forum", 9, "user", "> Agreed.\nElsewhere."),
        (6, None, None, "user", "> Agreed.\nUndated."),
        (None, None, 9, "user", "> Undated. Agreed.\nNameless."),
        (8, None, 9, "user", None),
    ]
    linked_df = link_quotations(
        with_extra_columns(
            create_small_dataframe(spark, rows, SCHEMA), "turn", "parent", "digest"
        )
    )
    assert_rows_equal(
        linked_df.select("message_id", "parent_id", "turn", "text"),
        [
            *[
                (1, None, 0, long_text),
                (2, 1, 1, "Too long."),
                (3, 2, 2, "Agreed."),
                (None, 3, 3, "Nameless."),
            ],
            *[
                (4, None, 0, "At the same time."),
                (5, None, 0, "Elsewhere."),
                (6, None, 0, "Undated."),
                (8, None, 0, ""),
            ],
        ],
    )


def test_duplicate_replies_are_deduplicated_and_can_be_parents(spark):
    rows = [
        (1, "f", 1, "user", "Rain?"),
        (2, "f", 2, "user", "> Rain?\nHail."),
        (3, "f", 3, "user", ">> Hail.\n> This message was lost.\nFrost."),
    ]
    linked_df = link_quotations(
        create_small_dataframe(spark, rows * 3, SCHEMA).repartition(4)
    )
    assert_rows_equal(
        linked_df.select("message_id", "parent_id", "turn"),
        [(1, None, 0), (2, 1, 1), (3, 2, 2)],
    )


def test_timestamped_messages_are_formatted_as_chat_transcript(spark):
    rows = [
        (2, "f", at("2026-01-02"), "assistant", "> Hello?\nHi."),
        (1, "f", at("2026-01-01"), None, "Hello?"),
    ]
    turns_df = with_chat_format(
        link_quotations(
            create_small_dataframe(
                spark, rows, SCHEMA.replace("sent long", "sent timestamp")
            )
        )
    )
    transcript = "".join(
        chat for (chat,) in collect_rows(turns_df.orderBy("turn").select("chat"))
    )
    assert (
        transcript
        == "<|im_start|>user\nHello?<|im_end|>\n<|im_start|>assistant\nHi.<|im_end|>\n"
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(link_quotations(create_small_dataframe(spark, [], SCHEMA)), [])
