"""Test quotation parsing and linking on synthetic messages."""

from __future__ import annotations

import random
import textwrap
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpora import prose
from voltrail.llm.quotations import link_quotations, parse_message

SCHEMA = "channel string, message_no long, text string"


def quote_message(text: str) -> str:
    return "Kim wrote:\n" + textwrap.indent(text, "> ", lambda line: True)


def get_quote_levels(text: str) -> dict[int, int]:
    return {passage.digest: passage.level for passage in parse_message(text)[1]}


def digest(sentence: str) -> int:
    (sentence_digest,) = get_quote_levels(sentence)
    return sentence_digest


def test_parses_nested_quotes_regardless_of_wrapping_and_marker_style():
    text = (
        "On Monday, Kim wrote:\r\n> Ada wrote:\r\n>> Is the\r\n> > PUMP on?\r\n>\r\n> It  is.\r\n"
        "\r\nGood.\r\n\r\n> Why? It is.\r\nJust asking."
    )
    assert parse_message(text)[0] == "Good.\n\nJust asking."
    assert get_quote_levels(text) == {
        digest("is the pump on?"): 2,
        digest("It is."): 1,
        digest("Why?"): 1,
        digest("Good."): 0,
        digest("Just asking."): 0,
    }


def test_treats_forwarded_messages_as_quotes_but_not_code_blocks():
    body = "As the manual said:\n```\n>>> 1 + 1\n```"
    text = f"{body}\n-----Original Message-----\nFrom: Kim\nSubject: Sums\n\nHow much?"
    assert parse_message(text)[0] == body
    assert get_quote_levels(text)[digest("How much?")] == 1


def test_reconstructs_interleaved_branching_threads(spark):
    rng = random.Random(0)
    rows, expected = [], []
    for channel, step in (("a", 1), (None, 1500)):
        bodies, thread_positions = {}, {}
        for message_no in range(-20 * step, 130 * step, step):
            body = f"Note {message_no}, {prose(rng, 40)}. Thanks."
            parent = (
                rng.choice(list(bodies)[-4:])
                if bodies and rng.random() < 0.95
                else None
            )
            root, turn, grandparent = thread_positions.get(
                parent, (message_no, -1, None)
            )
            text = body
            if parent is not None:
                nested = (
                    ""
                    if grandparent is None
                    else f"{quote_message(bodies[grandparent])}\n\n"
                )
                text = f"{quote_message(nested + textwrap.fill(bodies[parent], 40))}\n\n{body}"
            bodies[message_no], thread_positions[message_no] = body, (
                root,
                turn + 1,
                parent,
            )
            rows.append((channel, message_no, text))
            expected.append((channel, message_no, root, turn + 1, parent, body))
    results = link_quotations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter(row[:6] for row in results) == Counter(expected)
    assert max(row.turn for row in results) > 16
    assert all(row.n_traced == row.n_quoted for row in results)


def test_handles_edge_case_rows(spark):
    long_text = prose(random.Random(1), 100_000)
    cases = [
        ((1, "Yes."), (1, 0, None, "Yes.")),
        ((2, "Yes."), (2, 0, None, "Yes.")),
        ((3, "> yes.\nYes."), (2, 1, 2, "Yes.")),
        ((3, "> yes.\nYes."), (2, 1, 2, "Yes.")),
        ((4, None), (4, 0, None, "")),
        ((5, "> Later words.\nHm."), (5, 0, None, "Hm.")),
        ((6, "Later words. Oh."), (6, 0, None, "Later words. Oh.")),
        ((7, "> Hm. Oh."), (6, 1, 6, "")),
        ((8, "> Lost.\n>> Hm.\nSo."), (5, 1, 5, "So.")),
        ((None, "> Hm.\nWho?"), (None, None, None, "Who?")),
        ((9, long_text), (9, 0, None, long_text)),
        ((10, quote_message(long_text)), (9, 1, 9, "")),
    ]
    messages_df = spark.createDataFrame([("a", *row) for row, _ in cases], SCHEMA)
    result_df = link_quotations(
        messages_df.withColumns({"key": F.lit("mine"), "turn": F.lit("old")})
    )
    assert Counter(row[1:7] for row in result_df.collect()) == Counter(
        (message_no, "mine", *expected) for (message_no, _), expected in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert link_quotations(spark.createDataFrame([], SCHEMA)).collect() == []
