"""Test participant views against hand-written cases and a reference renderer, on synthetic data."""

from collections import defaultdict

import pyarrow.parquet as pq

from tests.llm.corpus import to_sorted_tuples, frame, with_conflicting_columns
from unspent.llm import queries
from unspent.llm.chat_views import ChatTemplate, render_participant_views

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate("[", ":", "]", "$", " ")


def get_loss_span_texts(view):
    return [view.text[span.start : span.end] for span in view.loss_spans]


def test_query_matches_reference_renderer(spark, corpus_source):
    conversations = defaultdict(list)
    for row in (
        pq.read_table(f"{corpus_source}/conversations.parquet")
        .sort_by("turn")
        .to_pylist()
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))

    def render_view(turns, perspective):
        roles = {"system": "system", perspective: "assistant"}
        text = "".join(
            f"<|im_start|>{roles.get(speaker, f'user name={speaker}')}\n{content}<|im_end|>\n"
            for speaker, content in turns
        )
        return text, [
            f"{content}<|im_end|>"
            for speaker, content in turns
            if speaker == perspective
        ]

    actual = queries.chat_perspectives(spark, corpus_source).collect()
    assert to_sorted_tuples(
        (row.conv_id, row.perspective, row.text, get_loss_span_texts(row))
        for row in actual
    ) == to_sorted_tuples(
        (conv_id, perspective, *render_view(turns, perspective))
        for conv_id, turns in conversations.items()
        for perspective in {speaker for speaker, _ in turns} - {"system"}
    )


def test_each_speaker_is_rendered_as_assistant_in_own_view(spark):
    messages = [("system", "Be kind"), ("ada", "Hi 👋"), ("bo", "[assistant]$")]
    messages += [("cy", "Yo"), ("ada", "Bye")]
    turns = frame(
        spark,
        [(1, n, *message) for n, message in enumerate(messages)][::-1],
        TURNS_SCHEMA,
    )
    views = render_participant_views(
        turns.withColumnRenamed("role", "who"), "who", SHORT_TEMPLATE
    ).collect()
    assert {view.perspective: get_loss_span_texts(view) for view in views} == {
        "ada": ["Hi 👋$", "Bye$"],
        "bo": ["[assistant]$$"],
        "cy": ["Yo$"],
    }
    assert next(view.text for view in views if view.perspective == "cy") == (
        "[system]Be kind$ [user:ada]Hi 👋$ [user:bo][assistant]$$ [assistant]Yo$ [user:ada]Bye$ "
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        *[(None, None, "a", "last"), (None, 5, "b", "tie"), (None, 5, "a", None)],
        *[(1, 0, None, "again"), (1, 0, " ", "again"), (1, 1, " two\nwords ", "")],
        (2, 0, "system", "alone"),
    ]
    views = render_participant_views(
        with_conflicting_columns(frame(spark, rows, TURNS_SCHEMA)),
        template=SHORT_TEMPLATE,
    )
    assert to_sorted_tuples(
        views.selectExpr("conv_id", "perspective", "text", "size(loss_spans)")
    ) == to_sorted_tuples(
        [
            (None, "a", "[assistant]$ [user:b]tie$ [assistant]last$ ", 2),
            (None, "b", "[user:a]$ [assistant]tie$ [user:a]last$ ", 1),
            (1, "unknown", "[assistant]again$ [assistant]again$ [user:two_words]$ ", 2),
            (
                1,
                "two_words",
                "[user:unknown]again$ [user:unknown]again$ [assistant]$ ",
                1,
            ),
            (2, None, "[system]alone$ ", 0),
        ]
    )
    assert render_participant_views(frame(spark, [], TURNS_SCHEMA)).collect() == []


def test_splits_large_conversation_into_bounded_parts_without_data_loss(spark):
    rows = [(1, n, f"s{n % 3}", f"message {n}") for n in range(900)]
    rows += [rows[400], (2, 0, "s0", "small"), (3, 0, "s0", "x" * 300_000)]
    views = render_participant_views(
        frame(spark, rows, TURNS_SCHEMA), template=SHORT_TEMPLATE, part_chars=4_000
    )
    views = views.orderBy("conv_id", "part").collect()
    assert max(len(view.messages) for view in views) <= 4_000 // 64
    for speaker in ("s0", "s1", "s2"):
        loss_texts = [
            text
            for view in views
            if view.perspective == speaker
            for text in get_loss_span_texts(view)
        ]
        assert loss_texts == [
            f"{text}$" for _, _, role, text in sorted(rows) if role == speaker
        ]


def test_concatenated_parts_match_unsplit_view_for_each_participant(spark):
    # Synthetic turns covering a message longer than a part, rare speakers and system-only parts.
    rows = [
        (1, 0, "system", "Be kind"),
        (1, 1, "user", "x" * 1_200),
        (1, 2, "assistant", "Yes"),
    ]
    rows += [
        (None, n, {0: "early", 59: None}.get(n, f"s{n % 2}"), f"line {n}")
        for n in range(60)
    ]
    rows += [(2, 0, "system", "y" * 2_500), (2, 1, "ada", "Hi"), (2, 1, "ada", "Hi")]
    rows += [
        (3, 0, "system", "z" * 1_200),
        (3, 1, "system", "alone"),
        (4, 0, "bo", "small"),
    ]
    turns = frame(spark, rows, TURNS_SCHEMA)
    parts = (
        render_participant_views(turns, template=SHORT_TEMPLATE, part_chars=1_000)
        .orderBy("part")
        .collect()
    )
    assert {part.conv_id for part in parts if part.part > 0} == {None, 1, 2, 3}

    merged = defaultdict(lambda: ("", [], []))
    for part in parts:
        key = part.conv_id, part.perspective
        text, messages, loss_texts = merged[key]
        merged[key] = (
            text + part.text,
            messages + part.messages,
            loss_texts + get_loss_span_texts(part),
        )
    assert merged == {
        (view.conv_id, view.perspective): (
            view.text,
            view.messages,
            get_loss_span_texts(view),
        )
        for view in render_participant_views(turns, template=SHORT_TEMPLATE).collect()
    }
