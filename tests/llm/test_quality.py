import math
import random
import string
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_rows
from threadlens.llm import queries
from threadlens.llm.arrays import flatten_bytes
from threadlens.llm.line_features import extract_line_features
from threadlens.llm.quality import LineChains, fit_quality_model, score_quality

LABELS_SCHEMA = "doc_id long, label int"


def generate_garbled_line(rng):
    """Return a deliberately garbled line to use as low-quality test data."""
    return "$$ ".join(generate_prose(rng, 10).upper().split())


def test_forward_backward_matches_sum_over_all_label_sequences():
    rng = np.random.default_rng(10)
    doc_indices = np.array([0, 0, 0, 0, 1, 2, 2, 2])
    log_odds = rng.normal(size=8)
    transitions = rng.normal(size=(2, 2))
    positive_mass = np.zeros(8)
    counts = np.zeros((2, 2))
    total = 0
    for labels in product((0, 1), repeat=8):
        label_pairs = [
            (labels[a], labels[b])
            for a, b in pairwise(range(8))
            if doc_indices[a] == doc_indices[b]
        ]
        weight = np.exp(
            log_odds @ labels + sum(transitions[pair] for pair in label_pairs)
        )
        positive_mass = positive_mass + weight * np.array(labels)
        total = total + weight
        for pair in label_pairs:
            counts[pair] += weight
    marginals, expected_counts = LineChains(doc_indices).marginals(
        log_odds, transitions
    )
    assert marginals == pytest.approx(positive_mass / total)
    assert expected_counts == pytest.approx(counts / total)


@pytest.mark.parametrize("lines", [0, 1, 2, 1023, 5001])
def test_long_chains_with_extreme_log_odds_match_sequential_forward_backward(lines):
    rng = np.random.default_rng(lines)
    doc_indices = np.sort(rng.integers(3, size=lines))
    log_odds = rng.normal(size=lines) * rng.choice([1, 5, 1000], lines)
    transitions = np.array([[4.0, -5.0], [-3.0, 6.0]])
    forward = np.outer(log_odds, [0, 1])
    backward = np.outer(log_odds, [0, 1])
    non_first_lines = [
        line for line in range(1, lines) if doc_indices[line] == doc_indices[line - 1]
    ]
    for line in non_first_lines:
        forward[line] += np.logaddexp.reduce(forward[line - 1] + transitions.T, axis=1)
    for line in reversed(non_first_lines):
        backward[line - 1] += np.logaddexp.reduce(backward[line] + transitions, axis=1)
    expected = np.exp(-np.logaddexp(0, (forward + backward) @ [1, -1] + log_odds))
    assert LineChains(doc_indices).marginals(log_odds, transitions)[0] == pytest.approx(
        expected, abs=1e-7
    )


def test_log_odds_are_weighted_sum_of_line_and_neighbour_features():
    rng = np.random.default_rng(12)
    chains = LineChains(np.array([0, 0, 0, 1, 2, 2]))
    features = rng.normal(size=(6, 4))
    weights = rng.normal(size=14)
    expected = chains.with_neighbours(features) @ weights
    assert chains.odds(features, weights) == pytest.approx(expected)


def test_neighbour_features_do_not_cross_document_boundaries():
    features = LineChains(np.array([0, 0, 0, 1])).with_neighbours(
        np.array([[1], [2], [3], [4]])
    )
    assert features.tolist() == [
        [1, 1, 2, 1, 1],
        [2, 1, 3, 0, 1],
        [3, 2, 3, 0, 1],
        [4, 4, 4, 1, 1],
    ]


def test_held_out_accuracy(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    held_out_df = (
        queries.document_quality(spark, data_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    positive_rates = dict(collect_rows(held_out_df.groupBy("quality").avg("predicted")))
    assert positive_rates[1] > 0.99
    assert positive_rates[0] < 0.05


def test_handles_edge_case_rows_and_weights_lines_by_length(spark):
    rng = random.Random(11)
    train_texts = [
        "\n".join(
            generate_prose(rng, 15) if n % 2 else generate_garbled_line(rng)
            for _ in range(4)
        )
        for n in range(80)
    ]
    labels = [
        *((n, n % 2) for n in range(80)),
        (1, 1),
        (None, 0),
        (3, None),
        (80, 0),
        (999, 1),
    ]
    model = fit_quality_model(
        with_clashing_columns(documents(spark, [*train_texts, None])),
        with_clashing_columns(spark.createDataFrame(labels, LABELS_SCHEMA)),
    )
    mixed_lines = [generate_prose(rng, 60) for _ in range(5)] + [
        generate_garbled_line(rng) for _ in range(5)
    ]
    garbled_tail_lines = [generate_prose(rng, 15) for _ in range(2000)] + [
        generate_garbled_line(rng) for _ in range(9000)
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\n"),
        (4, "\n\n".join(mixed_lines)),
        (5, "\n".join(garbled_tail_lines)),
    ]
    rows += [
        (6, train_texts[1]),
        (6, train_texts[1]),
        (None, train_texts[0]),
        (7, generate_prose(rng, 5000)),
    ]
    scored_df = score_quality(
        with_clashing_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA)), model
    )
    scored_rows = collect_rows(scored_df)
    doc_scores, line_scores = (
        {row[0]: row[column] for row in scored_rows} for column in (1, 2)
    )
    assert len(scored_rows) == len(rows)
    assert [(doc_scores[n], line_scores[n]) for n in (1, 2, 3)] == [(0, [])] * 3
    assert min(line_scores[4][:4]) > 0.9 > 0.1 > max(line_scores[4][6:])
    assert doc_scores[4] == pytest.approx(
        np.average(line_scores[4], weights=[len(line) for line in mixed_lines])
    )
    assert len(line_scores[5]) == 11_000
    assert (
        max(doc_scores[5], doc_scores[None])
        < 0.3
        < 0.9
        < min(doc_scores[6], doc_scores[7])
    )


def test_training_uses_trailing_lines_of_long_texts(spark):
    rng = random.Random(13)

    def make_text(is_high_quality):
        trailing_lines = (
            generate_prose(rng, 10) if is_high_quality else generate_garbled_line(rng)
            for _ in range(3)
        )
        return "\n".join([" " * 100_000, *trailing_lines])

    labels_df = spark.createDataFrame([(n, n % 2) for n in range(20)], LABELS_SCHEMA)
    model = fit_quality_model(
        documents(spark, (make_text(n % 2) for n in range(20))), labels_df
    )
    scored_df = score_quality(
        documents(spark, [make_text(False), make_text(True)]), model, with_rows=True
    )
    assert collect_rows(scored_df.filter("score > 0.8").select("row.doc_id")) == [(1,)]
    assert collect_rows(scored_df.filter("score < 0.2").select("row.doc_id")) == [(0,)]
    assert (
        get_physical_plan(scored_df.filter("score > 0.8")).count("ArrowEvalPython") == 1
    )


def test_line_features_match_per_line_reference():
    texts = ["  The cat, the cat cat cat.\n\n a b a b a 42 é\r", "", "$$$ " + "x" * 300]
    lines = [
        (n, line.strip().encode())
        for n, t in enumerate(texts)
        for line in t.split("\n")
    ]
    lines = [(n, line) for n, line in lines if line]
    extracted = extract_line_features(*flatten_bytes(pa.array(texts)))
    assert list(zip(extracted.text, extracted.length)) == [
        (n, len(line)) for n, line in lines
    ]
    for features, (_, line) in zip(extracted.features, lines):
        words = line.split()
        trigrams = list(zip(words, words[1:], words[2:]))
        char_classes = string.ascii_lowercase, string.ascii_uppercase, ".", "!?", ",;:"
        char_ratios = [
            sum(chr(byte) in chars for byte in line) / len(line)
            for chars in char_classes
        ]
        pattern_counts = [
            sum(a == b for a, b in zip(words, words[1:])),
            sum(a == b for a, b in zip(words, words[2:])),
            len(trigrams) - len(set(trigrams)),
            sum(len(word) == 1 for word in words),
        ]
        other_features = [
            *(math.sqrt(count / len(words)) for count in pattern_counts),
            sum(min(len(word), 20) for word in words) / len(words) / 20,
            math.log(min(len(line), 200), 200),
            line[:1].isupper(),
            line.endswith(b"."),
        ]
        assert features[:5] == pytest.approx(np.sqrt(char_ratios))
        assert features[-8:] == pytest.approx(np.array(other_features))


def test_model_without_training_data_returns_neutral_score(spark):
    docs_df = documents(spark, ["Some text."])
    model = fit_quality_model(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert collect_rows(score_quality(docs_df, model)) == [(0, 0.5, [0.5])]
