"""Chat formatting tests. All turns are synthetic, and many intentionally mimic template markers."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from routeflow.llm.chat_formatting import (
    format_conversations,
    compute_round_trip_digests,
)
from routeflow.llm.chat_templates import (
    Turn,
    marked_turns,
    parse_marked_turns,
    render_conversation,
    unescape,
)
from tests.support import collect_multiset, collect_dicts, make_df

_TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
_FRAGMENTS = [
    "a",
    "b",
    "\\",
    "#",
    "##",
    "### user:\n",
    "</turn>",
    "</",
    ":",
    "\n",
    "🙂",
]
_ADVERSARIAL_TEXT = st.lists(st.sampled_from(_FRAGMENTS), max_size=6).map("".join)
_CONVERSATION = list(map(Turn, ["user", "assistant"] * 2, ["hi", "a|yes", "b", "c|no"]))


def get_turn_texts(rendered):
    return [rendered.text[turn.text_start : turn.text_end] for turn in rendered.turns]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, max_examples=500)
@given(st.lists(st.builds(Turn, _ADVERSARIAL_TEXT, _ADVERSARIAL_TEXT), max_size=4))
def test_default_template_round_trips_with_correct_spans(turns):
    rendered = render_conversation(marked_turns, turns)
    assert parse_marked_turns(rendered.text) == turns and not rendered.rewrites_history
    assert rendered.text.count("</turn>") == rendered.text.count("###") == len(turns)
    assert list(map(unescape, get_turn_texts(rendered))) == [
        turn.text for turn in turns
    ]
    assert [rendered.text[t.start : t.end] for t in rendered.turns] == [
        marked_turns([t]) for t in turns
    ]


def test_preamble_footer_and_text_transforms_are_not_history_rewrites():
    def render_uppercase(turns):
        return (
            "BEGIN "
            + "".join(f"[{role}]{text.upper()};" for role, text in turns)
            + " END"
        )

    rendered = render_conversation(render_uppercase, _CONVERSATION)
    assert (
        get_turn_texts(rendered) == ["HI", "A|YES", "B", "C|NO"]
        and not rendered.rewrites_history
    )
    assert (
        rendered.text[rendered.turns[1].start : rendered.turns[1].end]
        == "[assistant]A|YES;"
    )


def test_detects_history_rewrite_and_locates_shortened_turns():
    def render_without_prior_reasoning(turns):
        visible_texts = [text.split("|")[-1] for _, text in turns[:-1]] + [
            turns[-1].text
        ]
        return "".join(
            f"<{turn.role}>{text}\n" for turn, text in zip(turns, visible_texts)
        )

    rendered = render_conversation(render_without_prior_reasoning, _CONVERSATION)
    assert (
        get_turn_texts(rendered) == ["hi", "yes", "b", "c|no"]
        and rendered.rewrites_history
    )


def test_turn_dropped_by_template_has_empty_span():
    def render_first_and_last_two(turns):
        return "".join(
            f"<{role}>{text}\n" for role, text in [turns[0], *turns[1:][-2:]]
        )

    rendered = render_conversation(render_first_and_last_two, _CONVERSATION)
    assert (
        get_turn_texts(rendered) == ["hi", "", "b", "c|no"]
        and rendered.rewrites_history
    )


def test_edge_case_rows_are_sorted_and_round_trip(spark):
    long_text = "é\\" * 700_000
    rows = [(1, None, "user", "last"), (1, 5, "user", "b"), (1, 5, "user", "a")]
    rows += [(1, -1, None, None), *[(1, 5, "assistant", "</turn>")] * 2]
    rows += [(None, 0, "assistant", long_text), (2, 0, "user", "")]
    turns = make_df(spark, rows, _TURNS_SCHEMA).withColumns(
        {"block": F.lit("x"), "n_blocks": F.lit("y")}
    )
    expected_transcript = (
        "\n\n" + "assistant\n</turn>\n" * 2 + "user\na\nuser\nb\nuser\nlast\n"
    )
    assert set(
        collect_multiset(
            compute_round_trip_digests(format_conversations(turns)).drop(
                "formatted_chars"
            )
        )
    ) == {
        (1, 6, sha256(expected_transcript), 14, sha256("</turn>" * 2)),
        (2, 1, sha256("user\n\n"), 0, sha256("")),
        (
            None,
            1,
            sha256(f"assistant\n{long_text}\n"),
            len(long_text),
            sha256(long_text),
        ),
    }
    assert (
        compute_round_trip_digests(
            format_conversations(make_df(spark, [], _TURNS_SCHEMA))
        ).count()
        == 0
    )


def test_oversized_conversations_are_split_without_losing_turns(spark):
    roles = ["user", "assistant"] * 50
    rows = [
        (conv_id, n * n if n % 7 else None, roles[n], f"t{n}")
        for conv_id in (1, None)
        for n in range(100)
    ]
    rows += [
        (0, 0, "user", "short"),
        (0, 10**12, "user", "too"),
        *[(2, 3, "user", "tied")] * 30,
    ]
    turns = make_df(spark, rows, _TURNS_SCHEMA)
    split_df = format_conversations(turns, max_turns=8)
    unsplit_df = format_conversations(turns)
    parts = collect_dicts(split_df.withColumn("task", F.spark_partition_id()))
    assert max(len(part["turns"]) for part in parts) == 8
    assert [part["conv_id"] for part in parts if part["is_whole"]] == [0]
    assert len({part["part"]["block"] for part in parts if part["conv_id"] == 1}) > 10
    assert collect_multiset(compute_round_trip_digests(split_df)) == collect_multiset(
        compute_round_trip_digests(unsplit_df)
    )
