import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import bag, collect_rows
from threadlens.llm import queries
from threadlens.llm.arrays import flatten_bytes
from threadlens.llm.byte_gru import PADDING, ByteGru
from threadlens.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    train_network,
)
from threadlens.llm.training import sample_texts

# Synthetic test languages. The first two differ only in letter order.
SYLLABLES = {"aa": "ba do ki", "bb": "ab od ik", "cc": "жа шо лю"}
TRAINING_SCHEMA = "doc_id long, text string, lang string"


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(7)
    network = ByteGru(
        *(w.astype(np.float64) for w in ByteGru.random(3, 2, rng).weights)
    )
    windows = rng.integers(0, 4, (6, 3))
    classes = np.array([0, 1, 1])
    windows[4:, 0] = PADDING
    loss_weights = rng.random(windows.shape) * (windows != PADDING)
    initial_states = rng.uniform(-1, 1, (2, 3, 3))

    def compute_loss():
        target_probs = network.probabilities(windows, initial_states)[
            classes, :, np.arange(3)
        ].T
        return -(np.log(target_probs) * loss_weights).sum()

    gradients = network.gradients(windows, classes, loss_weights, initial_states)
    for weight, gradient in zip(network.weights, gradients):
        step = 1e-6 * rng.normal(size=weight.shape)
        if weight is network.inputs:
            step[:, :, PADDING] = 0
        base_loss = compute_loss()
        weight += step
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
        weight -= step


def test_output_uses_bidirectional_context_and_ignores_padding():
    network = ByteGru.random(4, 3, np.random.default_rng(8))
    baseline, left_changed, right_changed = network.probabilities(
        np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    )[:, 1].T
    padded = network.probabilities(np.array([[1, 2, 3, PADDING, PADDING]]).T)[:, 1, 0]
    assert not np.allclose(baseline, left_changed)
    assert not np.allclose(baseline, right_changed)
    assert np.allclose(baseline, padded)


def reference_probabilities(network, text):
    """Compute the pooled probabilities of one text with a naive byte-by-byte GRU recurrence."""

    def iter_logits(direction, symbols):
        state = np.zeros(network.inputs.shape[-1])
        for symbol in symbols:
            input_proj, hidden_proj = (
                network.inputs[direction, :, symbol],
                state @ network.recurrent[direction],
            )
            update, reset = (
                0.5 + 0.5 * x / (1 + abs(x)) for x in (input_proj + hidden_proj)[:2]
            )
            candidate = input_proj[2] + reset * hidden_proj[2]
            state = (1 - update) * state + update * candidate / (1 + abs(candidate))
            yield network.outputs[direction] @ state

    data = text.encode()
    exp_logits = np.exp(
        np.add([*iter_logits(0, data)], [*iter_logits(1, data[::-1])][::-1])
        + network.bias.T
    )
    pooling_mask = [byte > 0x7F or chr(byte).isalpha() for byte in data]
    return (exp_logits / exp_logits.sum(axis=1, keepdims=True))[pooling_mask].mean(
        axis=0
    )


@pytest.mark.parametrize("stubbornness", [0, 30, 3000])
def test_long_texts_match_reference_for_any_update_gate_bias(stubbornness):
    network = ByteGru.random(5, 3, np.random.default_rng(1))
    rng = random.Random(1)
    network.inputs[:, 0, :PADDING] -= stubbornness
    texts = [generate_prose(rng, 700, syllables) for syllables in SYLLABLES.values()]
    texts = [" ".join(texts), "x" * 64, "y" * 65, "z"]
    pooled = LanguageModel(tuple("abc"), network).pool(*flatten_bytes(pa.array(texts)))
    assert pooled == pytest.approx(
        np.array([reference_probabilities(network, t) for t in texts]), abs=2e-5
    )


def test_learns_language_from_short_passages_in_long_numeric_texts():
    rng = random.Random(2)
    languages = [*SYLLABLES] * 8

    def generate_numbers():
        return " ".join(map(str, rng.choices(range(999), k=rng.randint(0, 900))))

    texts = [
        f"{generate_numbers()} {generate_prose(rng, 25, SYLLABLES[lang])} {generate_numbers()}"
        for lang in languages
    ]
    model = train_network(
        pa.table({"text": texts, "label": languages}), hidden=None, steps=80
    )
    held_out = pa.array(
        [generate_prose(rng, 25, SYLLABLES[lang]) for lang in languages]
    )
    assert [
        model.languages[n] for n in model.pool(*flatten_bytes(held_out)).argmax(axis=1)
    ] == languages


def test_tie_resolves_to_first_language(spark):
    network = ByteGru.random(2, 2, np.random.default_rng(0))
    network.outputs[:] = 0
    predictions = identify_languages(
        documents(spark, ["text"]), LanguageModel(("aa", "bb"), network)
    )
    assert collect_rows(predictions.drop("probabilities")) == [(0, "aa", 0.5)]


def test_held_out_accuracy(spark, usual_site):
    ground_truth = queries.read_corpus_table(spark, usual_site, "documents")
    predictions = queries.document_languages(spark, usual_site).join(
        ground_truth, "doc_id"
    )
    assert predictions.filter("score BETWEEN 0 AND 1").count() == ground_truth.count()
    assert (
        predictions.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )


def test_handles_edge_case_rows_and_scores_full_text(spark):
    rng = random.Random(9)
    text_by_lang = {
        lang: generate_prose(rng, 30, syllables) + " "
        for lang, syllables in SYLLABLES.items()
    }
    languages = [*SYLLABLES] * 20
    train_rows = [
        (n, generate_prose(rng, 30, SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    train_rows += [(70, None, "dd"), (71, "", "dd"), (None, "text", "dd")]
    train_rows += [(72, "text", None), train_rows[0]]
    model = fit_language_model(
        with_clashing_columns(spark.createDataFrame(train_rows, TRAINING_SCHEMA))
    )
    assert model.languages == ("aa", "bb", "cc")

    rows = [
        (1, None),
        (2, ""),
        (3, "12 € — 🙂"),
        (4, text_by_lang["aa"]),
        (4, text_by_lang["aa"]),
    ]
    rows += [
        (None, text_by_lang["cc"]),
        (5, text_by_lang["aa"] * 2000 + text_by_lang["bb"] * 4000),
    ]
    predictions = identify_languages(
        with_clashing_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA)), model
    )
    assert bag(predictions.filter("doc_id < 4")) == bag(
        (n, "und", 0.0, None) for n in (1, 2, 3)
    )
    identified = predictions.filter("score > 0").select("doc_id", "lang_pred")
    assert bag(identified) == bag([(4, "aa"), (4, "aa"), (None, "cc"), (5, "bb")])
    probabilities = predictions.filter("doc_id = 5").first().probabilities
    assert probabilities == pytest.approx({"aa": 1 / 3, "bb": 2 / 3, "cc": 0}, abs=0.08)


def test_model_without_labeled_examples_predicts_undetermined(spark):
    model = fit_language_model(
        spark.createDataFrame([(1, "text", None)], TRAINING_SCHEMA)
    )
    predictions = identify_languages(documents(spark, ["text"]), model).drop(
        "probabilities"
    )
    assert collect_rows(predictions) == [(0, "und", 0.0)]


def test_training_sample_is_bounded_balanced_and_deterministic(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "repeat(string(id), 5000) AS text"
    )
    labels = docs.selectExpr("doc_id", "if(doc_id < 200, 'rare', 'common') AS label")
    sample = sample_texts(docs, labels, 100)
    assert len(sample) == 100
    assert all(row["text"] == str(row["doc_id"]) * 5000 for row in sample.to_pylist())
    assert 30 < sample["label"].to_pylist().count("rare") < 70
    assert sample == sample_texts(docs.repartition(7), labels.repartition(3), 100)
