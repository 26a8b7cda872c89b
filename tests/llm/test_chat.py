"""Test that conversation snapshots are deduplicated to maximal conversations. All chat turns are synthetic."""

import random
from dataclasses import replace

import pytest

from tests.llm.corpus import assert_query_matches_sql, table, with_conflicting_columns
from tests.support import collect_sorted_rows, configure_small_slices
from waybill.llm.chat import ChatTemplate, format_conversations, rendered_conversations

pytestmark = pytest.mark.concurrent

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SIMPLE_TEMPLATE = ChatTemplate(opening="[", separator="]", closing=";")


def make_turn_rows(conv_id, *texts, first_turn=0):
    return [
        (conv_id, first_turn + n, ("user", "assistant")[n % 2], text)
        for n, text in enumerate(texts)
    ]


def test_only_maximal_conversations_are_rendered(spark):
    rows = [
        *make_turn_rows(1, "Hi"),
        *make_turn_rows(2, "Hi", "Hello"),
        *make_turn_rows(4, "Hi", "Hello", "Bye", "Ciao 😀", first_turn=50),
        *make_turn_rows(9, "Hi", "Hello", "Bye", "Ciao 😀"),
        *make_turn_rows(5, "Hi", "Hello", "Wait"),
        *make_turn_rows(6, "Hi", "Hell"),
        *make_turn_rows(7, "Bye", "Hello", "Hi"),
        (8, 0, "system", "Hi"),
    ]
    random.Random(0).shuffle(rows)
    rendered = {
        row.conv_id: row
        for row in format_conversations(
            table(spark, rows, TURNS_SCHEMA), SIMPLE_TEMPLATE
        ).collect()
    }
    assert sorted(rendered) == [4, 5, 6, 7, 8]
    longest = rendered[4]
    assert longest.text == "[user]Hi;[assistant]Hello;[user]Bye;[assistant]Ciao 😀;"
    assert [longest.text[span.start : span.end] for span in longest.trained_spans] == [
        "Hello;",
        "Ciao 😀;",
    ]


def test_handles_nulls_duplicates_and_long_texts(spark):
    long_text = "word " * 100_000
    rows = [
        (None, 0, "user", "belongs nowhere"),
        (1, None, "assistant", "unnumbered"),
        (1, 3, None, None),
        (1, -2, "user", ""),
        (1, -2, "user", ""),
        *make_turn_rows(2, long_text),
        *make_turn_rows(3, long_text + "!"),
    ]
    rendered = format_conversations(
        with_conflicting_columns(table(spark, rows, TURNS_SCHEMA)), SIMPLE_TEMPLATE
    )
    assert collect_sorted_rows(rendered, "conv_id", "n_turns", "text") == [
        (1, 3, "[user];[unknown];[assistant]unnumbered;"),
        (2, 1, f"[user]{long_text};"),
        (3, 1, f"[user]{long_text}!;"),
    ]


@pytest.mark.parametrize(
    ("first", "step"), [(0, 1), (999, 1), (1_000, 1_000), (-(2**40), 7)]
)
def test_splitting_uses_only_turn_order_and_keeps_responses_with_prompts(
    spark, first, step
):
    rows = [
        (conv_id, first + step * turn, *message)
        for conv_id, turn, *message in make_turn_rows(1, *"ab")
        + make_turn_rows(2, *"cdefghi")
    ]
    rows += [
        (1, None, "user", "z"),
        *((3, first + step * turn, "assistant", "") for turn in range(7)),
    ]
    rendered = format_conversations(
        table(spark, rows, TURNS_SCHEMA), replace(SIMPLE_TEMPLATE, turns_per_part=3)
    )
    assert collect_sorted_rows(rendered, "conv_id", "part", "text") == [
        (1, 0, "[user]a;[assistant]b;[user]z;"),
        (2, 0, "[user]c;[assistant]d;[user]e;[assistant]f;"),
        (2, 1, "[user]g;[assistant]h;"),
        (2, 2, "[user]i;"),
        (3, 0, "[assistant];" * 5),
        (3, 1, "[assistant];" * 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(table(spark, [], TURNS_SCHEMA)).count() == 0


def test_overlapping_snapshots_with_ties_and_long_conversations_match_sql(
    spark, tmp_path
):
    configure_small_slices(spark)
    rng = random.Random(1)
    rows = [
        turn
        for conv_id in range(300)
        for turn in make_turn_rows(conv_id, *rng.choices("ab", k=rng.randint(1, 7)))
    ]
    rows += [
        (conv_id, 1, "assistant", rng.choice(["a", "tied", None]))
        for conv_id in range(0, 300, 9)
    ]
    messages = [f"line {number}" for number in range(2_100)]
    rows += (
        make_turn_rows(1_000, *messages[:1_500])
        + make_turn_rows(1_001, *messages)
        + make_turn_rows(1_002, *messages[:700], "astray", *messages[701:1_200])
    )
    table(spark, rows, TURNS_SCHEMA).write.parquet(
        str(tmp_path / "conversations.parquet")
    )
    assert_query_matches_sql(
        spark, rendered_conversations, str(tmp_path), "conversations"
    )


def test_query_matches_sql(spark, sample_dir):
    assert_query_matches_sql(spark, rendered_conversations, sample_dir, "conversations")
