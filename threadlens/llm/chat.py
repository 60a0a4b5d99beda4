"""Build training samples from multi-speaker dialogues, one per speaker's perspective."""

from dataclasses import dataclass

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
    explode_outer,
    expr,
    format_string,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from threadlens.llm.tasks import stored
from threadlens.operators.joins import lookup
from threadlens.operators.ranking import number_rows
from threadlens.operators.running import compute_running_totals

_MESSAGE_ORDER = ["is_unnumbered", "turn", "speaker", "text"]
_PARTS_PER_TASK = 2**16


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering messages. ``user`` is a format string taking the speaker's name."""

    assistant: str = "<|im_start|>assistant\n"
    user: str = "<|im_start|>user name=%s\n"
    system: str = "<|im_start|>system\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    system_speaker: str = "system"
    unknown_speaker: str = "unknown"


def rotate_perspectives(
    messages: DataFrame,
    speaker_column: str = "role",
    template: ChatTemplate = ChatTemplate(),
    messages_per_part: int = 512,
) -> DataFrame:
    """Render each dialogue once per participant, with them as assistant and others as named users.

    Reads ``conv_id``, ``turn``, the ``speaker_column`` and ``text``, and uses only built-in
    functions. Returns ``conv_id``, ``perspective``, ``part``, ``n_messages``, the rendered ``text``
    and ``loss_mask``: the ``start`` and exclusive ``end``, as 0-based code point offsets, of each
    of the participant's messages including its end marker. Masks are computed from lengths, so
    markers inside a message cannot shift them.

    A dialogue longer than ``messages_per_part`` continues in parts 1, 2 and so on, so that no task
    holds more than one part. The parts form a single sample: concatenate all ``n_parts`` in order
    for its text, and shift each part's mask by the part's ``offset`` in that text for its mask.

    The system is not a participant, so a system-only dialogue is rendered once, with a null
    perspective and an empty mask. Null speakers become ``unknown`` and null text becomes empty.
    Null turns sort last, ties are broken by speaker and text, and duplicate rows are all rendered.
    Rows with a null ``conv_id`` form one dialogue.
    """
    normalized = messages.select(
        "conv_id",
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        coalesce(
            col(speaker_column).cast("string"), lit(template.unknown_speaker)
        ).alias("speaker"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    message_counts = normalized.groupBy("conv_id").count()
    long_conv_ids = stored(
        message_counts.filter(col("count") > messages_per_part).drop("count"),
        "long-dialogues",
    )
    views = _single_part_views(
        lookup(normalized, long_conv_ids, ["conv_id"], "anti", match_nulls=True),
        template,
    )
    single_part_samples = _render(views, template).selectExpr(
        "*", "1L AS n_parts", "0L AS offset"
    )
    if long_conv_ids.isEmpty():
        return single_part_samples
    long_conv_messages = lookup(
        normalized, long_conv_ids, ["conv_id"], "semi", match_nulls=True
    )
    parts = _render(
        _multi_part_views(long_conv_messages, template, messages_per_part), template
    )
    return single_part_samples.unionByName(
        _with_part_offsets(stored(parts, "dialogue-parts"))
    )


def _with_part_offsets(parts: DataFrame) -> DataFrame:
    """Add ``n_parts`` and ``offset`` from the part lengths, keeping the text out of the sort."""
    sample_key = ["conv_id", "perspective"]
    offsets = compute_running_totals(
        parts.select(*sample_key, "part", length("text").alias("length")),
        sample_key,
        "part",
        expr(f"part div {_PARTS_PER_TASK}"),
        sums_before={"offset": col("length")},
        totals={"n_parts": lit(1)},
    )
    return lookup(
        parts, offsets.drop("length"), [*sample_key, "part"], match_nulls=True
    )


def _collect_messages(messages: DataFrame) -> DataFrame:
    sorted_messages = sort_array(collect_list(struct(*_MESSAGE_ORDER)))
    return messages.groupBy("conv_id", "part").agg(sorted_messages.alias("messages"))


def _single_part_views(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    """Explode single-part dialogues into one row per participant, using a single shuffle."""
    speakers = array_remove(array_distinct("messages.speaker"), template.system_speaker)
    dialogues = _collect_messages(messages.withColumn("part", lit(0).cast("long")))
    return dialogues.withColumn("perspective", explode_outer(speakers))


def _multi_part_views(
    messages: DataFrame, template: ChatTemplate, part_size: int
) -> DataFrame:
    """Split long dialogues into parts, with one row per part and participant.

    Messages are numbered with a range sort, which distributes a dialogue across many tasks.
    """
    with_partition_id = messages.withColumn("copy", spark_partition_id())
    numbered = number_rows(with_partition_id, ["conv_id", *_MESSAGE_ORDER, "copy"])
    first_positions = numbered.groupBy("conv_id").agg(F.min("position").alias("first"))
    joined = lookup(
        numbered,
        stored(first_positions, "first-messages"),
        ["conv_id"],
        match_nulls=True,
    )
    parts = _collect_messages(
        joined.withColumn("part", expr(f"(position - first) div {part_size}"))
    )
    non_system = numbered.filter(col("speaker") != template.system_speaker)
    speakers = stored(
        non_system.selectExpr("conv_id", "speaker AS perspective").distinct(), "voices"
    )
    return lookup(
        parts, speakers, ["conv_id"], "left", match_nulls=True, sample_from=numbered
    )


def _render(views: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_message(message: Column) -> Column:
        is_assistant = message.speaker.eqNullSafe(col("perspective"))
        name = regexp_replace(message.speaker, r"[\s<>|]", "_")
        header = (
            when(is_assistant, template.assistant)
            .when(message.speaker == template.system_speaker, template.system)
            .otherwise(format_string(template.user, name))
        )
        text = concat(header, message.text, lit(template.end + template.separator))
        return struct(
            text.alias("text"), when(is_assistant, length(header)).alias("learn_from")
        )

    def accumulate_spans(acc: Column, message: Column) -> Column:
        next_offset = acc.at + length(message.text)
        start = acc.at + message.learn_from
        end = next_offset - len(template.separator)
        appended = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(start.isNull(), acc.spans).otherwise(appended)
        return struct(next_offset.alias("at"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: long, end: long>>")
    initial_acc = struct(lit(0).cast("long").alias("at"), empty_spans.alias("spans"))
    return views.withColumn("written", transform("messages", render_message)).select(
        "conv_id",
        "perspective",
        "part",
        size("written").alias("n_messages"),
        array_join("written.text", "").alias("text"),
        aggregate("written", initial_acc, accumulate_spans).spans.alias("loss_mask"),
    )
