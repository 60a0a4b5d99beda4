"""Tests for chat sample rendering. All dialogues in this file are synthetic."""

import random
from collections import defaultdict

import pytest

from tests.llm.corpus import with_clashing_columns
from tests.support import get_physical_plan, collect_rows
from threadlens.llm import queries
from threadlens.llm.chat import ChatTemplate, rotate_perspectives

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"
COMPACT_TEMPLATE = ChatTemplate(
    assistant="A:", user="%s:", system="S:", end=".", separator="|"
)


def collect_samples(samples_df):
    """Return each sample's text and loss-mask spans, keyed by (conv_id, perspective, part)."""
    rows = samples_df.collect()
    samples = {
        row[:3]: (row.text, [row.text[a:b] for a, b in row.loss_mask]) for row in rows
    }
    assert len(samples) == len(rows)
    return samples


def test_each_of_three_speakers_becomes_the_assistant(spark):
    rows = [(1, 3, "cy", "hi 🙂"), (1, 0, "system", "be kind"), (1, 1, "ann", "é")]
    rows += [(1, 2, "bo", "x"), (1, 4, "ann", "bye")]
    samples_df = rotate_perspectives(
        spark.createDataFrame(rows, MESSAGES_SCHEMA), template=COMPACT_TEMPLATE
    )
    assert collect_samples(samples_df) == {
        (1, "ann", 0): ("S:be kind.|A:é.|bo:x.|cy:hi 🙂.|A:bye.|", ["é.", "bye."]),
        (1, "bo", 0): ("S:be kind.|ann:é.|A:x.|cy:hi 🙂.|ann:bye.|", ["x."]),
        (1, "cy", 0): ("S:be kind.|ann:é.|bo:x.|A:hi 🙂.|ann:bye.|", ["hi 🙂."]),
    }


def test_handles_edge_case_rows(spark):
    long_text = "word " * 400_000
    rows = [
        (1, None, "a b", "last"),
        (1, 5, None, None),
        (1, 5, "a b", "z"),
        (1, 5, "a b", "z"),
    ]
    rows += [(2, 0, "system", "alone"), (None, 0, "x", "A:.|"), (None, 1, "x", "")]
    rows += [(3, 0, "x", long_text)]
    messages = with_clashing_columns(spark.createDataFrame(rows, MESSAGES_SCHEMA))
    assert collect_samples(
        rotate_perspectives(messages, template=COMPACT_TEMPLATE)
    ) == {
        (1, "a b", 0): ("A:z.|A:z.|unknown:.|A:last.|", ["z.", "z.", "last."]),
        (1, "unknown", 0): ("a_b:z.|a_b:z.|A:.|a_b:last.|", ["."]),
        (2, None, 0): ("S:alone.|", []),
        (None, "x", 0): ("A:A:.|.|A:.|", ["A:.|.", "."]),
        (3, "x", 0): (f"A:{long_text}.|", [f"{long_text}."]),
    }


@pytest.mark.parametrize("turn", ["id", "7L"])
def test_concatenated_parts_match_unsplit_dialogue(spark, as_if_large, turn):
    messages = spark.range(300).selectExpr(
        "if(id < 205, NULL, id div 5) AS conv_id",
        f"{turn} AS turn",
        "if(id = 0, 'guest', concat('p', id % 3)) AS role",
        "string(id) AS text",
    )
    parts_df = rotate_perspectives(messages, messages_per_part=20)
    assert collect_rows(parts_df.selectExpr("max(n_messages)", "max(part)")) == [
        (20, 10)
    ]
    assert not any(
        node in get_physical_plan(parts_df) for node in ("Python", "Arrow", "Pandas")
    )
    concatenated = defaultdict(lambda: ("", []))
    for (*key, _), (text, spans) in sorted(
        collect_samples(parts_df).items(), key=lambda item: item[0][2]
    ):
        previous = concatenated[*key, 0]
        concatenated[*key, 0] = previous[0] + text, previous[1] + spans
    assert concatenated == collect_samples(rotate_perspectives(messages))


def reference_render(messages, perspective):
    """Render one dialogue message by message and return its text and loss mask."""
    text, mask = "", []
    for speaker, content in messages:
        header = {perspective: "assistant", "system": "system"}.get(
            speaker, f"user name={speaker}"
        )
        text += f"<|im_start|>{header}\n"
        start = len(text)
        text = f"{text}{content}<|im_end|>\n"
        mask += [(start, len(text) - 1)] * (speaker == perspective)
    return text, mask


def test_reassembled_random_dialogues_match_reference_renderer(spark):
    rng, expected, rows = random.Random(4), {}, []
    for conv_id, size in enumerate([3, 40, 512, 513, 1300]):
        speakers = rng.choices(["ann", "bo", "cy", "dee", "system"], k=size)
        texts = ("".join(rng.choices("aé🙂\n", k=n % 7)) for n in range(size))
        messages = list(zip(speakers, texts))
        rows += [(conv_id, turn, *message) for turn, message in enumerate(messages)]
        for speaker in set(speakers) - {"system"}:
            expected[conv_id, speaker] = reference_render(messages, speaker)
    rng.shuffle(rows)
    parts_by_key, actual = defaultdict(list), {}
    for row in (
        rotate_perspectives(spark.createDataFrame(rows, MESSAGES_SCHEMA))
        .sort("part")
        .collect()
    ):
        parts_by_key[row.conv_id, row.perspective].append(row)
    for key, parts in parts_by_key.items():
        assert {row.n_parts for row in parts} == {len(parts)}
        mask = [
            (row.offset + a, row.offset + b) for row in parts for a, b in row.loss_mask
        ]
        actual[key] = "".join(row.text for row in parts), mask
    assert actual == expected


def test_loss_masks_cover_every_non_system_message(spark, usual_site):
    expected = defaultdict(list)
    conversations = queries.read_corpus_table(spark, usual_site, "conversations")
    for conv_id, _, role, text in sorted(
        collect_rows(conversations.where("role <> 'system'"))
    ):
        expected[conv_id, role, 0].append(f"{text}<|im_end|>")
    samples = collect_samples(queries.dialogue_perspectives(spark, usual_site))
    assert {key: spans for key, (_, spans) in samples.items()} == expected
