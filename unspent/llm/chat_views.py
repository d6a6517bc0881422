"""Render chats from each participant's perspective, using only DataFrame functions.

A dialogue with any number of participants yields one training example per participant. That speaker
is the assistant, the others are named users, and only assistant messages contribute to the loss.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode_outer,
    floor,
    isnull,
    length,
    lit,
    nullif,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from unspent.llm.frames import salted_join
from unspent.llm.text import empty_if_null
from unspent.operators.joins import join_null_safe
from unspent.operators.ordered import with_sliced_running_totals
from unspent.sources.scratch import materialize_lookup

SYSTEM_SPEAKER = "system"
UNKNOWN_SPEAKER = "unknown"

# Longer conversations are split into consecutive parts to avoid collecting them into a single row.
# Each message's size includes a fixed overhead for markup.
PART_CHARS = 500_000
MARKUP_CHARS = 64

MESSAGE_SORT_KEYS = ("no_turn", "turn", "speaker", "text_hash")


class ChatTemplate(NamedTuple):
    """Message delimiters, rendered as `start`, role, [`name`, speaker], `body`, text, `end`, `gap`."""

    start: str = "<|im_start|>"
    name: str = " name="
    body: str = "\n"
    end: str = "<|im_end|>"
    gap: str = "\n"


def render_participant_views(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `text` and the `speaker_col` column once per participant.

    The output has `conv_id`, `part`, `perspective`, `messages` (role, name, content), the rendered
    `text`, and the loss mask `loss_spans`: zero-based, end-exclusive character ranges covering the
    assistant's content and end markers. Each participant message is therefore trained on once.

    Conversations longer than `part_chars` are split at message boundaries. Part numbers increase
    but may have gaps. Each part is rendered for every participant in the conversation, with an
    empty mask if they have no messages in it, so each participant's parts cover the full dialogue
    in order. The `system` speaker keeps its role, and a system-only conversation is rendered once,
    with a null perspective and an empty mask.

    Messages are sorted by turn (nulls last), speaker and text hash. Duplicate rows are preserved.
    Null text is treated as empty, a null or blank speaker becomes `unknown`, and whitespace within
    a name becomes `_`. Rows with a null `conv_id` form one conversation. Other columns are ignored.
    """
    name = regexp_replace(regexp_replace(speaker_col, r"^\s+|\s+$", ""), r"\s+", "_")
    messages = turns.select(
        "conv_id",
        isnull("turn").alias("no_turn"),
        coalesce("turn", lit(0)).alias("turn"),
        coalesce(nullif(name, lit("")), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        xxhash64(empty_if_null("text")).alias("text_hash"),
        empty_if_null("text").alias("content"),
    )
    views = _explode_by_participant(messages, part_chars).select(
        "conv_id",
        "part",
        "perspective",
        transform("dialogue", _to_perspective_message).alias("messages"),
    )
    return views.withColumns(
        {"text": _render_messages(template), "loss_spans": _loss_spans(template)}
    )


def _explode_by_participant(messages: DataFrame, part_chars: int) -> DataFrame:
    """Return one `dialogue` row per conversation, `part` and `perspective`."""
    sizes = messages.groupBy("conv_id").agg(
        F.sum(_estimate_message_chars()).alias("chars")
    )
    oversized_ids = materialize_lookup(
        sizes.where(col("chars") > part_chars).select("conv_id")
    )
    if oversized_ids is None:
        return _build_unsplit_dialogues(messages)
    unsplit = join_null_safe(messages, oversized_ids, ["conv_id"], "anti")
    to_split = join_null_safe(messages, oversized_ids, ["conv_id"], "semi")
    return _build_unsplit_dialogues(unsplit).unionByName(
        _build_split_dialogues(to_split, part_chars)
    )


def _build_unsplit_dialogues(messages: DataFrame) -> DataFrame:
    """Build single-part dialogues, reading participants from each dialogue to avoid a join."""
    dialogues = _aggregate_dialogues(messages, lit(0).cast("long"))
    participants = array_remove(array_distinct("dialogue.speaker"), SYSTEM_SPEAKER)
    return dialogues.withColumn("perspective", explode_outer(participants))


def _build_split_dialogues(messages: DataFrame, part_chars: int) -> DataFrame:
    """Split dialogues, setting `part` to the total size of preceding messages // `part_chars`."""
    with_totals = with_sliced_running_totals(
        messages, ["conv_id"], MESSAGE_SORT_KEYS, {"through": _estimate_message_chars()}
    )
    dialogues = _aggregate_dialogues(
        with_totals, floor((col("through") - _estimate_message_chars()) / part_chars)
    )
    non_system = messages.where(col("speaker") != SYSTEM_SPEAKER)
    participants = non_system.select(
        "conv_id", col("speaker").alias("perspective")
    ).distinct()
    return salted_join(dialogues, participants, ["conv_id"], "part", "left")


def _aggregate_dialogues(messages: DataFrame, part: Column) -> DataFrame:
    sorted_messages = sort_array(collect_list(struct(*MESSAGE_SORT_KEYS, "content")))
    return messages.groupBy("conv_id", part.alias("part")).agg(
        sorted_messages.alias("dialogue")
    )


def _estimate_message_chars() -> Column:
    return (length("content") + length("speaker")).cast("long") + MARKUP_CHARS


def _to_perspective_message(message: Column) -> Column:
    speaker = message["speaker"]
    is_assistant = speaker == col("perspective")
    role = (
        when(speaker == SYSTEM_SPEAKER, SYSTEM_SPEAKER)
        .when(is_assistant, "assistant")
        .otherwise("user")
    )
    name = when((speaker != SYSTEM_SPEAKER) & ~is_assistant, speaker)
    return struct(
        role.alias("role"), name.alias("name"), message["content"].alias("content")
    )


def _render_header(message: Column, template: ChatTemplate) -> Column:
    speaker_label = concat_ws(template.name, message["role"], message["name"])
    return concat(lit(template.start), speaker_label, lit(template.body))


def _render_messages(template: ChatTemplate) -> Column:
    def render_message(message: Column) -> Column:
        suffix = lit(template.end + template.gap)
        return concat(_render_header(message, template), message["content"], suffix)

    return array_join(transform("messages", render_message), "")


def _loss_spans(template: ChatTemplate) -> Column:
    """Compute loss spans from lengths only, so markup quoted in a message cannot shift them."""

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + length(_render_header(message, template))
        end = start + length(message["content"]) + len(template.end)
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["role"] == "assistant", appended).otherwise(acc["spans"])
        return struct((end + len(template.gap)).alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_state = struct(lit(0).alias("length"), empty_spans.alias("spans"))
    return aggregate("messages", initial_state, accumulate_spans)["spans"]
